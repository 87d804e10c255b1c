"""Customer segmentation study on retail invoice lines.

Invoice lines are typed and cleaned, summarised per customer into
recency, frequency and monetary value (RFM), trimmed of outliers by Tukey
fences, standardised and clustered. Profiling queries (column summary,
duplicate lines, country frequencies, amount quantiles, top customers)
work on the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.timestamps import days_between, parse_month_first
from casebook.operators.clustering import multi_kmeans, nearest_centre
from casebook.operators.ranking import attach_scalars
from casebook.operators.stats import long_values, quantiles, tukey_hinges
from casebook.session import mark_complete, new_store_entry, run_folder, write_table
from casebook.sources import read_table

RFM_COLUMNS = ["amount", "frequency", "recency"]
Z_COLUMNS = ["amount_z", "frequency_z", "recency_z"]
#: Lines among which one task looks for copies, while there are no more than ``COUNTING_TASKS`` tasks.
COUNTED_LINES = 250_000
#: By default Spark sorts in memory what it deals to more than 200 tasks.
COUNTING_TASKS = 200


def line_amount(quantity, unit_price):
    """Quantity x price, summed exactly: decimal with six places."""
    return (quantity.cast("double") * unit_price.cast("double")).cast("decimal(38,6)")


# --------------------------------------------------------------------------- frames


def clean_lines(raw: DataFrame) -> DataFrame:
    """Typed lines with a customer; ``_unparsed`` marks dates that do not parse."""
    ts = parse_month_first(F.col("InvoiceDate"))
    return raw.where(F.col("CustomerID").isNotNull()).select(
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        F.col("Quantity").cast("int").alias("quantity"),
        F.col("UnitPrice").cast("double").alias("unit_price"),
        ts.cast("timestamp").alias("invoice_ts"),
        F.col("CustomerID").cast("bigint").alias("customer_id"),
        F.col("Country").alias("country"),
        F.col("InvoiceNo").startswith("C").alias("cancelled"),
        (F.col("Quantity").cast("double") * F.col("UnitPrice")).alias("amount"),
        ts.isNull().alias("_unparsed"),
    )


def rfm_frame(lines: DataFrame) -> DataFrame:
    """One row per customer: amount, line frequency and recency in days.

    ``lines`` are clean lines (``customer_id``, ``invoice_ts``, ``quantity``,
    ``unit_price``). The anchor is the latest line time plus one second; a
    single-row aggregate is broadcast to every line.
    """
    ts = F.col("invoice_ts").cast("timestamp_ntz")
    anchor = lines.agg(
        F.timestamp_add("SECOND", F.lit(1), F.max(F.col("invoice_ts").cast("timestamp_ntz"))).alias(
            "_anchor"
        )
    )
    with_anchor = attach_scalars(lines, anchor)
    days = F.bround(days_between(ts, F.col("_anchor")), 0)
    return with_anchor.groupBy("customer_id").agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).cast("double").alias("amount"),
        F.count(F.lit(1)).alias("frequency"),
        F.min(days).cast("int").alias("recency"),
    )


def trim_outliers(rfm: DataFrame, columns=RFM_COLUMNS, whisker: float = 1.5) -> DataFrame:
    """Drop rows beyond the Tukey fences of each column in turn, on the survivors."""
    survivors = rfm
    for col in columns:
        lower, upper, n = tukey_hinges(survivors, col)
        if n == 0:
            break
        spread = upper - lower
        lo, hi = lower - whisker * spread, upper + whisker * spread
        survivors = survivors.where(
            (F.col(col).cast("double") >= F.lit(lo)) & (F.col(col).cast("double") <= F.lit(hi))
        ).checkpoint(eager=True)
    return survivors


def standardize(df: DataFrame, columns, suffix: str = "_z") -> DataFrame:
    """``(x - mean) / sample sd`` over all rows; null when the sd is 0 or undefined."""
    moments = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in columns],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"_s_{c}") for c in columns],
    )
    joined = attach_scalars(df, moments)
    for c in columns:
        sd = F.col(f"_s_{c}")
        joined = joined.withColumn(
            f"{c}{suffix}",
            F.when(sd.isNotNull() & (sd > 0), (F.col(c).cast("double") - F.col(f"_m_{c}")) / sd),
        )
    return joined.drop(*[f"_m_{c}" for c in columns], *[f"_s_{c}" for c in columns])


def label_clusters(df: DataFrame, centres, columns=Z_COLUMNS) -> DataFrame:
    cluster, distance = nearest_centre(columns, centres)
    return df.withColumn("cluster", cluster).withColumn("distance", distance)


# --------------------------------------------------------------------------- queries


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(load_lines(spark, data_dir)).where(~F.col("_unparsed")).drop("_unparsed")


def retail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_job(spark, data_dir)["lines"]


def ingest_job(spark: SparkSession, data_dir: str, out: str | None = None) -> dict:
    """Write the clean invoice table, the quarantine and a count report."""
    out = out or run_folder(spark, "retail_ingest")
    raw = load_lines(spark, data_dir)
    typed = clean_lines(raw)
    quarantine = write_table(typed.where(F.col("_unparsed")).drop("_unparsed"), f"{out}/quarantine")
    lines = write_table(typed.where(~F.col("_unparsed")).drop("_unparsed"), f"{out}/lines")
    report = raw.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("CustomerID").isNull()).alias("dropped_no_customer"),
    )
    report = attach_scalars(
        report,
        quarantine.agg(F.count(F.lit(1)).alias("quarantined")),
    )
    report = attach_scalars(report, lines.agg(F.count(F.lit(1)).alias("written")))
    report = write_table(report, f"{out}/report")
    return {"lines": lines, "quarantine": quarantine, "report": report, "folder": out}


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_frame(lines_table(spark, data_dir))


def rfm_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    # Written first, as every pass of the trimming reads it again.
    return trim_outliers(write_table(rfm_table(spark, data_dir), f"{run_folder(spark, 'rfm')}/rfm"))


def rfm_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(rfm_outlier_trim(spark, data_dir), RFM_COLUMNS).select(
        "customer_id", *Z_COLUMNS
    )


def _standardized_with_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(rfm_outlier_trim(spark, data_dir), RFM_COLUMNS).checkpoint(eager=True)



def customer_neighbor_pairs(spark: SparkSession, data_dir: str, radius: float = 0.05) -> DataFrame:
    """Pairs of trimmed customers within ``radius`` of each other on the RFM z-scores."""
    from casebook.operators.neighbors import pairs_within

    z = rfm_standardize(spark, data_dir).withColumnRenamed("customer_id", "customer")
    return pairs_within(z, "customer", Z_COLUMNS, radius)


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest amount (a top-k, merged from per-task tops)."""
    order = [F.desc("amount"), F.asc("customer_id")]
    top = rfm_table(spark, data_dir).orderBy(*order).limit(n)
    # The window runs over the n kept rows only.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "amount",
        "frequency",
    )


def country_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_lines(spark, data_dir)
    per = raw.groupBy("Country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )
    total = per.agg(F.sum("lines").alias("_all"))
    return (
        attach_scalars(per, total)
        .where(F.col("Country").isNotNull())
        .select(
            F.col("Country").alias("country"),
            "lines",
            "invoices",
            "customers",
            (F.col("lines") / F.col("_all")).alias("share"),
        )
    )


def invoice_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal lines that occur more than once.

    Copies share an invoice and a product, so they meet in one task before any
    are counted. Counting first would hold the different lines of a whole file
    split in each task.
    """
    raw = load_lines(spark, data_dir)
    parts = min(1 + raw.count() // COUNTED_LINES, COUNTING_TASKS)
    met = raw.repartition(parts, "InvoiceNo", "StockCode")
    groups = met.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(
        "InvoiceNo", "StockCode", "Quantity", "copies", (F.col("copies") - 1).alias("extra")
    )


def invoice_amount_quantiles(
    spark: SparkSession, data_dir: str, probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of line amount, rank error at most 1/accuracy of the rows."""
    raw = load_lines(spark, data_dir)
    amount = F.col("Quantity").cast("double") * F.col("UnitPrice")
    got = raw.agg(
        F.percentile_approx(amount, [float(p) for p in probs], accuracy).alias("v")
    ).select(F.posexplode("v").alias("i", "value"))
    grid = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "i int, p double")
    return grid.join(got, "i").select("p", "value")


def table_summary(spark: SparkSession, data_dir: str, table: str = "invoice_lines") -> DataFrame:
    """Per column: type, non-null and null counts, distinct values, numeric summary."""
    df = read_table(spark, data_dir, table)
    fields = df.schema.fields
    numeric = [f.name for f in fields if f.dataType.typeName() in
               ("integer", "long", "double", "float", "short", "byte", "decimal")]
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"nn_{i}") for i, f in enumerate(fields)],
        *[F.count_distinct(F.col(f.name)).alias(f"dc_{i}") for i, f in enumerate(fields)],
        *[F.min(F.col(c).cast("double")).alias(f"mn_{c}") for c in numeric],
        *[F.max(F.col(c).cast("double")).alias(f"mx_{c}") for c in numeric],
        *[F.avg(F.col(c).cast("double")).alias(f"av_{c}") for c in numeric],
    ).first()
    rows = counts["_rows"]
    base = []
    for i, f in enumerate(fields):
        nn = counts[f"nn_{i}"]
        nulls = rows - nn
        distinct = counts[f"dc_{i}"] + (1 if nulls > 0 else 0)
        is_num = f.name in numeric
        base.append(
            (
                i + 1,
                f.name,
                f.dataType.simpleString(),
                nn,
                nulls,
                distinct,
                counts[f"mn_{f.name}"] if is_num else None,
                counts[f"av_{f.name}"] if is_num else None,
                counts[f"mx_{f.name}"] if is_num else None,
            )
        )
    head = spark.createDataFrame(
        base,
        "position int, column_name string, type string, non_null bigint, nulls bigint, "
        "distinct bigint, min double, mean double, max double",
    )
    if numeric:
        qs = quantiles(long_values(df, numeric), "value", [0.25, 0.5, 0.75], ["column_name"])
        wide = qs.groupBy("column_name").agg(
            F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
            F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median"),
            F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"),
        )
        head = head.join(F.broadcast(wide), "column_name", "left")
    else:
        head = head.select("*", *[F.lit(None).cast("double").alias(c) for c in ("q1", "median", "q3")])
    return head.select(
        "position", "column_name", "type", "non_null", "nulls", "distinct",
        "min", "q1", "median", "mean", "q3", "max",
    )


def cluster_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of five fixed centres (all coordinates c - 3) on the RFM z-scores."""
    import numpy as np

    centres = np.array([[c - 3.0] * 3 for c in range(1, 6)])
    z = _standardized_with_values(spark, data_dir)
    return label_clusters(z, centres).select(
        "customer_id", "cluster", "distance", "amount", "frequency", "recency"
    )


def kmeans_segments(z: DataFrame, k: int = 5, starts: int = 50, max_iter: int = 50, seed: int = 11):
    """Best-of-starts k-means on the z-scores; clusters numbered by ascending mean amount_z.

    A column with one value everywhere has no z-scores; it counts as 0 and parts no customers.
    """
    z = z.fillna(0.0, subset=Z_COLUMNS)
    (run,) = multi_kmeans(z, Z_COLUMNS, [k], starts, max_iter, seed, key="customer_id")
    order = sorted(range(len(run.centres)), key=lambda j: (run.centres[j][0], j))
    centres = run.centres[order]
    return label_clusters(z, centres), run


def customer_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    z = _standardized_with_values(spark, data_dir)
    labelled, _ = kmeans_segments(z)
    out = run_folder(spark, "customer_kmeans")
    return write_table(labelled.select("customer_id", "cluster"), f"{out}/segments")


def kmeans_elbow(spark: SparkSession, data_dir: str, ks=range(1, 21), starts: int = 50) -> DataFrame:
    z = _standardized_with_values(spark, data_dir)
    complete = z.fillna(0.0, subset=Z_COLUMNS)
    tss_row = complete.agg(
        *[F.var_samp(c).alias(c) for c in Z_COLUMNS], F.count(F.lit(1)).alias("n")
    ).first()
    n = tss_row["n"]
    tss = sum((tss_row[c] or 0.0) * (n - 1) for c in Z_COLUMNS)
    runs = multi_kmeans(complete, Z_COLUMNS, list(ks), starts, 50, 13, key="customer_id")
    rows = [
        (r.k, 0.0 if tss <= 0 or r.k == 1 else max(0.0, 1.0 - r.wss / tss)) for r in runs
    ]
    return spark.createDataFrame(rows, "k int, explained double")


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines, RFM, trim, scale, five k-means clusters, cluster profile.

    The profile and the scale of the three columns are saved for later placing.
    """
    out = run_folder(spark, "segmentation_job")
    lines = ingest_job(spark, data_dir, f"{out}/ingest")["lines"]
    rfm = write_table(rfm_frame(lines), f"{out}/rfm")
    trimmed = trim_outliers(rfm)
    z = write_table(standardize(trimmed, RFM_COLUMNS), f"{out}/rfm_z")
    labelled, _ = kmeans_segments(z)
    seg = write_table(
        labelled.select("customer_id", "cluster", *RFM_COLUMNS), f"{out}/segments"
    )
    profile = seg.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("amount").alias("mean_amount"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("recency").alias("mean_recency"),
    )
    profile = write_table(profile, f"{out}/profile")
    store = new_store_entry(spark, "segmentation", data_dir)
    write_table(profile, f"{store}/clusters")
    scale = trimmed.agg(*[f(c).alias(f"{n}_{c}") for c in RFM_COLUMNS for n, f in (("mean", F.avg), ("sd", F.stddev_samp))])
    write_table(scale, f"{store}/scale")
    mark_complete(spark, store)
    return profile


# --------------------------------------------------------------------------- SQL checks

_LINES_SQL = """
WITH l AS (
  SELECT CustomerID AS customer_id, Quantity AS quantity, UnitPrice AS unit_price,
         strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS ts
  FROM invoice_lines WHERE CustomerID IS NOT NULL),
a AS (SELECT max(ts) + INTERVAL 1 SECOND AS anchor FROM l),
r AS (
  SELECT customer_id,
    CAST(sum(CAST(CAST(quantity AS DOUBLE) * unit_price AS DECIMAL(38,6))) AS DOUBLE) AS amount,
    CAST(count(*) AS BIGINT) AS frequency,
    CAST(min(round_even(date_diff('second', ts, anchor) / 86400.0, 0)) AS INTEGER) AS recency
  FROM l, a GROUP BY customer_id)
"""

RFM_TABLE_SQL = _LINES_SQL + "SELECT customer_id, amount, frequency, recency FROM r"

TOP_CUSTOMERS_SQL = (
    _LINES_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, customer_id) AS INTEGER) AS rank,
  customer_id, amount, frequency
FROM r ORDER BY amount DESC, customer_id LIMIT 10
"""
)

COUNTRY_FREQUENCY_SQL = """
SELECT Country AS country, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS invoices,
  CAST(count(DISTINCT CustomerID) AS BIGINT) AS customers,
  count(*) / (SELECT count(*) FROM invoice_lines) AS share
FROM invoice_lines WHERE Country IS NOT NULL GROUP BY Country
"""

INVOICE_DUPLICATE_ROWS_SQL = """
SELECT InvoiceNo, StockCode, Quantity, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(*) - 1 AS BIGINT) AS extra
FROM invoice_lines
GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
HAVING count(*) > 1
"""

TABLE_SUMMARY_SQL = """
WITH t AS (SELECT count(*) AS n FROM invoice_lines),
num AS (
  SELECT 'Quantity' AS column_name, CAST(Quantity AS DOUBLE) AS v FROM invoice_lines
  UNION ALL SELECT 'UnitPrice', UnitPrice FROM invoice_lines
  UNION ALL SELECT 'CustomerID', CAST(CustomerID AS DOUBLE) FROM invoice_lines),
q AS (SELECT column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max
      FROM num WHERE v IS NOT NULL GROUP BY 1),
c AS (
  SELECT 1 AS position, 'InvoiceNo' AS column_name, 'string' AS type, count(InvoiceNo) AS nn,
    count(DISTINCT InvoiceNo) AS dc FROM invoice_lines
  UNION ALL SELECT 2, 'StockCode', 'string', count(StockCode), count(DISTINCT StockCode) FROM invoice_lines
  UNION ALL SELECT 3, 'Description', 'string', count(Description), count(DISTINCT Description) FROM invoice_lines
  UNION ALL SELECT 4, 'Quantity', 'int', count(Quantity), count(DISTINCT Quantity) FROM invoice_lines
  UNION ALL SELECT 5, 'InvoiceDate', 'string', count(InvoiceDate), count(DISTINCT InvoiceDate) FROM invoice_lines
  UNION ALL SELECT 6, 'UnitPrice', 'double', count(UnitPrice), count(DISTINCT UnitPrice) FROM invoice_lines
  UNION ALL SELECT 7, 'CustomerID', 'bigint', count(CustomerID), count(DISTINCT CustomerID) FROM invoice_lines
  UNION ALL SELECT 8, 'Country', 'string', count(Country), count(DISTINCT Country) FROM invoice_lines)
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.type, CAST(nn AS BIGINT) AS non_null,
  CAST(t.n - nn AS BIGINT) AS nulls,
  CAST(dc + CASE WHEN t.n > nn THEN 1 ELSE 0 END AS BIGINT) AS "distinct",
  q.min, q.q1, q.median, q.mean, q.q3, q.max
FROM c CROSS JOIN t LEFT JOIN q USING (column_name)
"""
