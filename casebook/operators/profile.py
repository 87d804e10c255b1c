"""Column profiles computed in one aggregate pass each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Row count and null count per column, from one aggregate."""
    columns = list(columns or df.columns)
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    ).first()
    return row["_rows"], {c: row[f"_n{i}"] for i, c in enumerate(columns)}


def all_null_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns whose every value is null (every column of an empty table)."""
    row = df.agg(*[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(columns)]).first()
    return [c for i, c in enumerate(columns) if (row[f"_c{i}"] or 0) == 0]


def single_valued_columns(df: DataFrame) -> list[tuple[str, str | None]]:
    """Columns with exactly one distinct value, counting null as a value.

    One aggregate of min, max and null count per column: a column qualifies
    when it is all null, or has no null and min equals max.
    """
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.min(F.col(c)).alias(f"_lo{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(c)).alias(f"_hi{i}") for i, c in enumerate(cols)],
        *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)],
    ).first()
    out = []
    rows = row["_rows"]
    if rows == 0:
        return out
    for i, c in enumerate(cols):
        nn = row[f"_nn{i}"]
        if nn == 0:
            out.append((c, None))
        elif nn == rows and row[f"_lo{i}"] == row[f"_hi{i}"]:
            out.append((c, str(row[f"_lo{i}"])))
    return out


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """rows, distinct non-null keys, null keys and whether the key is unique."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    ).withColumn(
        "unique", (F.col("rows") == F.col("distinct_keys")) & (F.col("null_keys") == 0)
    )
