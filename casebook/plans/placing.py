"""Customers placed in the segments that a segmentation run has saved.

Nothing is fitted here. All customers are placed, large buyers included that
the segmentation trimmed as outliers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.timestamps import days_between
from casebook.operators.ranking import attach_scalars
from casebook.plans.retail import RFM_COLUMNS, line_amount, lines_table, rfm_frame, segmentation_job, trim_outliers
from casebook.session import latest_store_entry, run_folder, write_table


class Segments:
    """The means of the saved clusters, on the scale of the customers they were found with."""

    def __init__(self, spark: SparkSession, data_dir: str):
        store = latest_store_entry(spark, "segmentation", data_dir)
        if store is None:
            segmentation_job(spark, data_dir)
            store = latest_store_entry(spark, "segmentation", data_dir)
        scale = spark.read.parquet(f"{store}/scale").first()
        self.scale = {c: (scale[f"mean_{c}"], scale[f"sd_{c}"] or 0.0) for c in RFM_COLUMNS}
        clusters = spark.read.parquet(f"{store}/clusters").orderBy("cluster").collect()
        self.means = {r["cluster"]: [r[f"mean_{c}"] for c in RFM_COLUMNS] for r in clusters}

    def nearest(self) -> Column:
        """``(distance, cluster)`` of the nearest cluster mean, the lowest number on ties."""
        if not self.means:
            return F.lit(None).cast("struct<distance:double,cluster:int>")
        options = []
        for cluster, means in self.means.items():
            terms = [
                F.pow((F.col(c).cast("double") - F.lit(mean)) / F.lit(self.scale[c][1]), 2)
                for c, mean in zip(RFM_COLUMNS, means)
                if self.scale[c][1] > 0 and math.isfinite(self.scale[c][1])
            ]
            options.append(F.struct(F.sqrt(sum(terms, F.lit(0.0))).alias("distance"), F.lit(cluster).alias("cluster")))
        return F.array_min(F.array(*options))


def customer_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's cluster, the distance to its mean, and whether the study had left the customer out."""
    out = run_folder(spark, "customer_scoring_job")
    rfm = write_table(rfm_frame(lines_table(spark, data_dir)), f"{out}/rfm")
    kept = trim_outliers(rfm).select("customer_id", F.lit(False).alias("outlier"))
    placed = rfm.withColumn("near", Segments(spark, data_dir).nearest()).join(kept, "customer_id", "left")
    scored = placed.select("customer_id", "near.cluster", "near.distance", F.coalesce("outlier", F.lit(True)).alias("outlier"))
    return write_table(scored, f"{out}/scores")


def monthly_rfm(lines: DataFrame) -> DataFrame:
    """``(month, customer_id, amount, frequency, recency)`` over all lines up to each month's end.

    Only months with a line count. A customer has a row from the first own
    month on.
    """
    at = F.col("invoice_ts").cast("timestamp_ntz")
    # At most one row for each customer and month from here on.
    monthly = lines.groupBy("customer_id", F.trunc("invoice_ts", "month").alias("month")).agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("amount"), F.count(F.lit(1)).alias("lines"), F.max(at).alias("last")
    )
    monthly = write_table(monthly, f"{run_folder(lines.sparkSession, 'monthly_rfm')}/monthly")
    months = monthly.groupBy("month").agg(F.max("last").alias("anchor"))
    months = months.agg(F.sort_array(F.collect_list(F.struct("month", "anchor"))).alias("months"))
    first = attach_scalars(monthly.groupBy("customer_id").agg(F.min("month").alias("first")), months)
    grid = first.select("customer_id", F.inline(F.filter("months", lambda m: m["month"] >= F.col("first"))))
    upto = Window.partitionBy("customer_id").orderBy("month")
    so_far = grid.join(monthly, ["customer_id", "month"], "left").select(
        "month", "customer_id",
        F.sum("amount").over(upto).cast("double").alias("amount"),
        F.sum("lines").over(upto).alias("frequency"),
        F.max("last").over(upto).alias("last"),
        F.timestamp_add("SECOND", F.lit(1), F.col("anchor")).alias("anchor"),
    )
    return so_far.select("month", "customer_id", "amount", "frequency", F.bround(days_between(F.col("last"), F.col("anchor")), 0).cast("int").alias("recency"))


def segment_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(month, from_cluster, to_cluster, customers)``: moves between clusters; 0 is where new customers come from."""
    out = run_folder(spark, "segment_moves_job")
    rfm = monthly_rfm(lines_table(spark, data_dir))
    placed = write_table(rfm.select("month", "customer_id", Segments(spark, data_dir).nearest()["cluster"].alias("cluster")), f"{out}/clusters")
    before = F.lag("cluster", 1, 0).over(Window.partitionBy("customer_id").orderBy("month"))
    moves = placed.select("month", before.alias("from_cluster"), F.col("cluster").alias("to_cluster"))
    return write_table(moves.groupBy("month", "from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("customers")), f"{out}/moves")
