"""Connected components of a graph whose nodes and links stay on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.frames import saved
from casebook.operators.graph import contracted


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for all nodes of ``links (a, b)``; the root is a node of the component.

    Every node hooks to its smallest neighbour, hooks are followed, and the
    links between what is left start the next pass. Passes end when no link
    joins two different roots; a node with very many links is only ever part of
    an aggregate or of a join between written tables.
    """
    links = links.filter("a != b")
    roots = saved(
        links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")),
        "roots",
    )
    # Tasks tie together what they have at hand, before and after a shuffle; few passes are left then.
    links = saved(contracted(contracted(links).distinct()), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")), "hooks")
        for _ in range(2):
            above = hook.select(F.col("a").alias("up"), F.col("up").alias("top"))
            hook = saved(hook.join(above, "up").select("a", F.col("top").alias("up")), "hooks")
        left = hook.select(F.col("a").alias("root"), F.col("up").alias("top"))
        roots = saved(
            roots.join(left, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "roots"
        )
        right = hook.select(F.col("a").alias("b"), F.col("up").alias("to"))
        links = saved(
            links.join(hook, "a")
            .join(right, "b")
            .select(F.col("up").alias("a"), F.col("to").alias("b"))
            .filter("a != b")
            .distinct(),
            "links",
        )
    return roots
