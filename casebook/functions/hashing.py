"""Seeded pseudo-random numbers that depend only on a row's key.

``u(seed, key)`` is the first eight hex digits of ``md5('<seed>:<key>')``
read as an integer and divided by 2^32. It is the same on every run, every
partitioning and every engine that has md5, so splits and samples built on
it are reproducible and can be checked in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(seed: int, key: Column | str) -> Column:
    """Number in [0, 1) from ``md5('<seed>:<key>')``."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)


def uniform_hash_sql(seed: int, key_sql: str) -> str:
    """The same number as DuckDB SQL text."""
    return (
        f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8)) AS BIGINT)"
        f" / 4294967296.0)"
    )
