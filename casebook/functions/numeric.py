"""Arithmetic that returns null instead of failing under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def cap_upper(col: Column, cap: Column | float) -> Column:
    """Values above ``cap`` become ``cap``; nulls stay null (unlike ``least``)."""
    cap = cap if isinstance(cap, Column) else F.lit(cap)
    return F.when(col > cap, cap).otherwise(col)
