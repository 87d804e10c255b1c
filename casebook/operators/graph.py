"""Connected components of links between rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import run_folder, write_table


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back."""
    return write_table(df, run_folder(df.sparkSession, name))


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, joined by a shuffle even while it is small.

    Loops join many tables that grow with the rows. Spark would send each that is
    small enough through the driver, which adds up over the passes.
    """
    return df.hint("merge")


def followed(up: DataFrame) -> DataFrame:
    """``up (node, to)`` with every chain of steps followed to its end; ends point to themselves."""
    while True:
        nxt = up.select(F.col("node").alias("to"), F.col("to").alias("end"))
        up = saved(up.join(shuffled(nxt), "to").select("node", F.col("end").alias("to"), (F.col("to") != F.col("end")).alias("moved")), "steps")
        if up.filter("moved").isEmpty():
            return up.select("node", "to")


def chosen(ways: DataFrame) -> DataFrame:
    """``ways (node, to)``, but of two nodes that chose each other the smaller one stays where it is."""
    back = ways.select(F.col("node").alias("to"), F.col("to").alias("back"))
    stays = (F.col("back") == F.col("node")) & (F.col("node") < F.col("to"))
    return ways.join(shuffled(back), "to").select("node", F.when(stays, F.col("node")).otherwise(F.col("to")).alias("to"))


#: Links that a task contracts together.
TASK_LINKS = 1_000_000


def _lowest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of some links, and the smallest node that each reaches over them."""
    ids, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = np.split(at, 2)
    low = np.arange(len(ids))
    while True:
        one, other = low[a], low[b]
        if np.array_equal(one, other):
            return ids, ids[low]
        np.minimum.at(low, one, np.minimum(one, other))
        np.minimum.at(low, other, np.minimum(one, other))
        while not np.array_equal(low, low[low]):
            low = low[low]


def contracted(links: DataFrame) -> DataFrame:
    """Fewer and shorter links with the same components: each task ties its nodes to the smallest one they reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def tied() -> pa.RecordBatch:
            node, low = _lowest_reached(*(np.concatenate([h.column(c).to_numpy() for h in held]) for c in "ab"))
            return pa.RecordBatch.from_arrays([pa.array(low[node != low]), pa.array(node[node != low])], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= TASK_LINKS:
                yield tied()
                held = []
        if held:
            yield tied()

    return links.select("a", "b").mapInArrow(run, "a long, b long")


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, root)`` for ``nodes (node)`` under ``links (a, b)``; the root is the smallest node reached.

    In each pass every group of nodes joins the smallest group linked to it, so
    at least half of the groups with links are gone after it.
    """
    roots = nodes.select("node", F.col("node").alias("root"))
    # The second time, links that a shuffle has brought together are contracted too.
    links = saved(contracted(contracted(links).distinct()), "group-links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter("a != b")
        lowest = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")), "lowest-links")
        if lowest.isEmpty():
            return roots
        ends = followed(chosen(lowest))
        low = ends.groupBy("to").agg(F.min("node").alias("low"))
        ends = saved(ends.join(shuffled(low), "to").select("node", F.col("low").alias("to")), "group-ends")
        moved = ends.select(F.col("node").alias("root"), "to")
        roots = saved(roots.join(shuffled(moved), "root", "left").select("node", F.coalesce("to", "root").alias("root")), "groups")
        left, right = ends.select(F.col("node").alias("a"), F.col("to").alias("_a")), ends.select(F.col("node").alias("b"), F.col("to").alias("_b"))
        links = links.join(shuffled(left), "a").join(shuffled(right), "b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).filter("a != b").distinct()
        links = saved(contracted(links), "group-links")
