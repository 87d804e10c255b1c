"""Column expressions shared by the studies; all run inside Spark's codegen."""

from casebook.functions.hashing import uniform_hash
from casebook.functions.numeric import safe_ratio
from casebook.functions.timestamps import parse_day_first, parse_month_first, parse_ymd_hms

__all__ = [
    "uniform_hash",
    "safe_ratio",
    "parse_day_first",
    "parse_month_first",
    "parse_ymd_hms",
]
