"""0/1 indicator columns for categorical levels.

Levels are learnt once (a distinct aggregate; the level sets are small and
do not grow with the rows) and applied as column expressions, so the same
level lists can be saved and reused when scoring new rows. A level not seen
when fitting gives all-zero flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def learn_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted (code point order) distinct non-null values of each column, one pass."""
    row = df.agg(
        *[F.sort_array(F.collect_set(F.col(c).cast("string"))).alias(c) for c in columns]
    ).first()
    return {c: sorted(row[c] or []) for c in columns}


def flags_drop_last(levels: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """``(flag, column, level)`` for levels 1..k-1 named ``COLUMN_i``; the last level has none."""
    out = []
    for c, lv in levels.items():
        for i, v in enumerate(lv[:-1], start=1):
            out.append((f"{c}_{i}", c, v))
    return out


def flags_drop_first(levels: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """``(flag, column, level)`` for every level but the first, named ``COLUMN`` + level."""
    out = []
    for c, lv in levels.items():
        for v in lv[1:]:
            out.append((f"{c}{v}", c, v))
    return out


def add_flags(df: DataFrame, flags: Sequence[tuple[str, str, str]]) -> DataFrame:
    return df.withColumns(
        {
            name: (F.col(col).cast("string") == F.lit(level)).cast("int")
            for name, col, level in flags
        }
    ) if flags else df


def long_flags(df: DataFrame, key: str, flags: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``(key, feature, value)``: one row per row and flag."""
    if not flags:
        return df.sparkSession.createDataFrame([], f"{key} bigint, feature string, value int")
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature"),
                F.coalesce((F.col(col).cast("string") == F.lit(level)).cast("int"), F.lit(0)).alias(
                    "value"
                ),
            )
            for name, col, level in flags
        ]
    )
    return df.select(F.col(key), F.explode(cells).alias("f")).select(
        key, F.col("f.feature").alias("feature"), F.col("f.value").alias("value")
    )
