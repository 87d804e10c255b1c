"""All pairs of rows within a distance, without comparing every pair.

Points are placed in grid cells whose side is the radius. Any two points
within the radius lie in the same or adjacent cells, so each point is
joined only with the points of the 3^d cells around it: an equi-join on
the cell key. Rows are repeated a fixed 3^d times; the join output beyond
that is made of true near pairs and candidates from adjacent cells, and
the exact distance filter keeps the pairs within the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within(
    df: DataFrame, key: str, columns: Sequence[str], radius: float,
    left: str = "a", right: str = "b",
) -> DataFrame:
    """``(key_left, key_right, distance)`` for key_left < key_right within ``radius``.

    Rows with a null coordinate have no distance and take no part.
    """
    if radius <= 0:
        raise ValueError("radius must be positive")
    columns = list(columns)
    points = df.select(F.col(key).alias("_k"), *[F.col(c).cast("double").alias(c) for c in columns])
    points = points.dropna()
    cells = [F.floor(F.col(c) / F.lit(radius)).cast("long") for c in columns]
    home = points.select("*", F.array(*cells).alias("_cell"))
    offsets = F.array(*[F.array(*[F.lit(o) for o in combo])
                        for combo in itertools.product((-1, 0, 1), repeat=len(columns))])
    around = home.select(
        F.col("_k").alias("_k2"), *[F.col(c).alias(f"_{c}2") for c in columns],
        F.explode(offsets).alias("_off"), "_cell",
    ).select(
        "_k2", *[f"_{c}2" for c in columns],
        F.zip_with("_cell", "_off", lambda c, o: c + o).alias("_cell"),
    )
    joined = home.join(around, "_cell").where(F.col("_k") < F.col("_k2"))
    dist = F.sqrt(sum((F.col(c) - F.col(f"_{c}2")) ** 2 for c in columns))
    return joined.select(
        F.col("_k").alias(f"{key}_{left}"), F.col("_k2").alias(f"{key}_{right}"), dist.alias("distance")
    ).where(F.col("distance") <= F.lit(radius))
