"""Rows with a stable number, and tables written once between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from casebook.session import run_folder, write_table


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share, and read it back."""
    return write_table(df, run_folder(df.sparkSession, name))


def extended(schema: StructType, **types: str) -> StructType:
    """A copy of ``schema`` with more fields; any field may be null."""
    out = StructType([StructField(f.name, f.dataType) for f in schema])
    for name, kind in types.items():
        out = StructType([*out, *StructType.fromDDL(f"`{name}` {kind}")])
    return out


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Write every row as ``(row, doc)``: a unique number and all its columns.

    Row numbers from a running query can change when a lost task is run again;
    in a written table they stay. The columns sit in one struct, so no name of
    theirs can clash with a name an operator adds.
    """
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)
