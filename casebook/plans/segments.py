"""Customer segments from single- and complete-linkage hierarchies of the RFM z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.operators.hierarchy import complete_linkage, cut, merge_table, spanning_tree
from casebook.plans import retail
from casebook.session import run_folder, write_table

SEGMENTS = 5


def _saved_hierarchy(z: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Customers as nodes, and the saved table of all single-linkage joins."""
    nodes = write_table(z.select(F.col("customer_id").alias("node")), f"{out}/customers")
    tree = spanning_tree(z, "customer_id", retail.Z_COLUMNS)
    return nodes, write_table(merge_table(tree), f"{out}/merges")


def single_linkage(z: DataFrame, out: str) -> DataFrame:
    """``(customer_id, cluster_id)``: five clusters; customers in one place are never parted."""
    nodes, merges = _saved_hierarchy(z, out)
    return cut(nodes, merges, [SEGMENTS], keep_equal=True).select(F.col("node").alias("customer_id"), F.col("cluster").alias("cluster_id"))


def farthest_linkage(z: DataFrame, out: str) -> DataFrame:
    """``(customer_id, cluster_id)``: five complete-linkage clusters.

    Exact while the customers have no more different places than
    ``hierarchy.BOXES``; the error beyond is told at ``complete_linkage``.
    """
    members, merges = complete_linkage(z, "customer_id", retail.Z_COLUMNS)
    members = write_table(members, f"{out}/members")
    clusters = cut(members.select("node").distinct(), write_table(merges, f"{out}/merges"), [SEGMENTS])
    return members.join(clusters, "node").select(F.col("id").alias("customer_id"), F.col("cluster").alias("cluster_id"))


def customer_single_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    return single_linkage(retail.rfm_standardize(spark, data_dir), run_folder(spark, "single_linkage"))


def customer_complete_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    return farthest_linkage(retail.rfm_standardize(spark, data_dir), run_folder(spark, "complete_linkage"))


def hierarchy_cut(spark: SparkSession, data_dir: str, groups: Sequence[int] = (2, 5, 10)) -> DataFrame:
    """Every customer's cluster at each number of groups, cut from one saved merge table."""
    nodes, merges = _saved_hierarchy(retail.rfm_standardize(spark, data_dir), run_folder(spark, "hierarchy_cut"))
    return cut(nodes, merges, groups).select("groups", F.col("node").alias("customer_id"), F.col("cluster").alias("cluster_id"))


def hierarchy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines to the profiles of five clusters under both linkages.

    Writes each customer's clusters and the profile table.
    """
    out = run_folder(spark, "hierarchy_job")
    lines = retail.ingest_job(spark, data_dir, f"{out}/ingest")["lines"]
    trimmed = retail.trim_outliers(write_table(retail.rfm_frame(lines), f"{out}/rfm"))
    z = write_table(retail.standardize(trimmed, retail.RFM_COLUMNS), f"{out}/rfm_z")
    labels = [
        find(z, f"{out}/{linkage}").withColumn("linkage", F.lit(linkage))
        for linkage, find in (("single", single_linkage), ("complete", farthest_linkage))
    ]
    placed = write_table(labels[0].unionByName(labels[1]).join(z, "customer_id"), f"{out}/clusters")
    profile = placed.groupBy("linkage", "cluster_id").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"mean_{c}") for c in retail.RFM_COLUMNS]
    )
    # Five rows for each linkage.
    number = F.row_number().over(Window.partitionBy("linkage").orderBy("mean_amount", "cluster_id"))
    profile = profile.select("linkage", number.alias("cluster"), "customers", *[f"mean_{c}" for c in retail.RFM_COLUMNS])
    return write_table(profile, f"{out}/profile")
