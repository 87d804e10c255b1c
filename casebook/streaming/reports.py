"""Reports kept current while rows arrive as a stream.

Sources are Parquet files read with ``readStream``; each micro-batch
updates a stateful aggregate whose complete result is written as a new
snapshot through ``foreachBatch``. No watermark is set: a late invoice
line or an out-of-order ride request must still count in its own day or
hour, and the group state stays small because days and hours per pickup
point grow only with time, not with the rows. Ride requests are made
unique by id across the whole stream, which keeps one state entry per
request id (a cluster should use the RocksDB state store for it).

The checkpoint under the job folder holds source offsets and state, so a
stopped query restarts where it left off: no row is lost or counted twice.
A snapshot is written per batch id with overwrite, so a batch replayed
after a failure replaces its own snapshot rather than adding a second one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.timestamps import parse_day_first, parse_month_first
from casebook.session import run_folder

#: Bytes of new files that a batch takes, or one larger file.
BATCH_BYTES = 1 << 30


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, path: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet folder at ``path`` (or one Parquet file), in batches of about ``bytes_per_batch``."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if _is_folder(spark, path):
        return reader.parquet(path)
    # A file source watches folders: watch the file's folder for that one name.
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def daily_invoice_report(lines: DataFrame) -> DataFrame:
    """Lines, amount and cancelled lines per calendar day of the invoice date."""
    day = F.to_date(parse_month_first(F.col("InvoiceDate")))
    amount = (F.col("Quantity").cast("double") * F.col("UnitPrice").cast("double")).cast(
        "decimal(38,6)"
    )
    return lines.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(amount).cast("double").alias("amount"),
        F.count_if(F.col("InvoiceNo").startswith("C")).alias("cancelled_lines"),
    )


def hourly_ride_report(requests: DataFrame) -> DataFrame:
    """Demand, completed trips and requests without a car per clock hour and pickup point.

    Repeated deliveries of a request id count once.
    """
    unique = requests.dropDuplicates(["request_id"])
    hour = F.date_trunc("hour", parse_day_first(F.col("request_timestamp"))).cast("timestamp")
    return unique.groupBy(hour.alias("hour_start"), F.col("pickup_point")).agg(
        F.count(F.lit(1)).alias("demand"),
        F.count_if(F.col("status") == "Trip Completed").alias("supply"),
        F.count_if(F.col("status") == "No Cars Available").alias("no_car"),
    )


def run_report(
    spark: SparkSession,
    source: str,
    report: Callable[[DataFrame], DataFrame],
    folder: str,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``report`` over the stream of ``source`` until it is caught up; return the latest snapshot.

    Running again with the same ``folder`` resumes from its checkpoint.
    """
    snapshots = f"{folder}/snapshots"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{snapshots}/batch={batch_id:012d}")

    query = (
        report(stream_table(spark, source, bytes_per_batch))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_snapshot(spark, snapshots)


def latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    written = spark.read.parquet(snapshots)
    last = written.agg(F.max("batch")).first()[0]
    return written.where(F.col("batch") == F.lit(last)).drop("batch")


def invoice_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily invoice report over the invoice lines read as a stream, then resumed once."""
    folder = run_folder(spark, "invoice_daily_stream")
    source = f"{data_dir.rstrip('/')}/invoice_lines.parquet"
    run_report(spark, source, daily_invoice_report, folder)
    # A second start finds nothing new in the source and must leave the result unchanged.
    return run_report(spark, source, daily_invoice_report, folder)


def ride_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ride demand over the requests read as a stream, then resumed once."""
    folder = run_folder(spark, "ride_demand_stream")
    source = f"{data_dir.rstrip('/')}/ride_requests.parquet"
    run_report(spark, source, hourly_ride_report, folder)
    return run_report(spark, source, hourly_ride_report, folder)


INVOICE_DAILY_STREAM_SQL = """
SELECT CAST(strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) AS day, count(*) AS lines,
  CAST(sum(CAST(CAST(Quantity AS DOUBLE) * UnitPrice AS DECIMAL(38, 6))) AS DOUBLE) AS amount,
  count(*) FILTER (WHERE InvoiceNo LIKE 'C%') AS cancelled_lines
FROM invoice_lines GROUP BY 1
"""

RIDE_DEMAND_STREAM_SQL = """
WITH u AS (SELECT DISTINCT ON (request_id) request_id, pickup_point, status,
             date_trunc('hour', try_strptime(trim(request_timestamp),
               ['%d/%m/%Y %H:%M', '%d-%m-%Y %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%d-%m-%Y %H:%M'])) AS hour_start
           FROM ride_requests)
SELECT hour_start, pickup_point, count(*) AS demand,
  count(*) FILTER (WHERE status = 'Trip Completed') AS supply,
  count(*) FILTER (WHERE status = 'No Cars Available') AS no_car
FROM u GROUP BY 1, 2
"""
