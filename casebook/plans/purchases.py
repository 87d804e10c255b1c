"""What customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.ranking import attach_scalars
from casebook.plans.retail import line_amount, lines_table, load_lines
from casebook.session import run_folder, write_table

#: Least share of baskets that a reported pair is in.
PAIR_SHARE = 0.01
#: Products of a basket whose pairs are made together.
PART_PRODUCTS = 200


def frequent_pairs(
    lines: DataFrame, basket: str, product: str, share: float = PAIR_SHARE, part: int = PART_PRODUCTS
) -> DataFrame:
    """``(product_a, product_b, baskets, support, confidence_ab, confidence_ba, lift)`` of pairs in enough baskets.

    A pair cannot be in more baskets than either of its products. So rare
    products go first; those left number at most the mean basket size divided
    by ``share``. The rest of a basket is cut into parts of ``part`` products,
    and each two parts are paired by a task of their own, so a very large
    basket is spread like many small ones. Lines without a basket or a product
    count for neither.
    """
    items = lines.select(F.col(basket).alias("basket"), F.col(product).alias("product")).dropna().distinct()
    items = write_table(items, f"{run_folder(lines.sparkSession, 'baskets')}/items")
    total = items.agg(F.count_distinct("basket").alias("n"))
    counted = attach_scalars(items.groupBy("product").agg(F.count(F.lit(1)).alias("own")), total)
    frequent = counted.filter(F.col("own") / F.col("n") >= share)
    # Bounded by the share, whatever the number of baskets.
    kept = items.join(F.broadcast(frequent.select("product")), "product")
    whole = kept.groupBy("basket").agg(F.sort_array(F.collect_list("product")).alias("products")).filter(F.size("products") > 1)
    last = F.floor((F.size("products") - 1) / part).cast("int")
    parts = whole.select("basket", "products", F.explode(F.sequence(F.lit(0), last)).alias("i"), last.alias("last"))
    parts = parts.select("basket", "products", "i", F.explode(F.sequence("i", "last")).alias("j"))
    of = lambda k: F.slice("products", F.col(k) * part + 1, F.lit(part))
    spread = parts.select("basket", "i", "j", of("i").alias("left"), of("j").alias("right")).repartition("basket", "i", "j")
    pairs = spread.select(F.explode("left").alias("product_a"), "right").select("product_a", F.explode("right").alias("product_b"))
    met = pairs.filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    one = frequent.select(F.col("product").alias("product_a"), F.col("own").alias("own_a"), "n")
    other = frequent.select(F.col("product").alias("product_b"), F.col("own").alias("own_b"))
    found = met.join(F.broadcast(one), "product_a").join(F.broadcast(other), "product_b").filter(F.col("baskets") / F.col("n") >= share)
    confidence = F.col("baskets") / F.col("own_a")
    return found.select(
        "product_a", "product_b", "baskets",
        (F.col("baskets") / F.col("n")).alias("support"),
        confidence.alias("confidence_ab"),
        (F.col("baskets") / F.col("own_b")).alias("confidence_ba"),
        (confidence / (F.col("own_b") / F.col("n"))).alias("lift"),
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together on at least one invoice in a hundred, returns left out."""
    bought = load_lines(spark, data_dir).filter((F.col("Quantity") > 0) & ~F.col("InvoiceNo").startswith("C"))
    return frequent_pairs(bought, "InvoiceNo", "StockCode")


def retention(purchases: DataFrame) -> DataFrame:
    """``(cohort_month, months_since, customers, active, retention, amount)`` of clean purchase lines.

    A cohort is the customers whose first purchase fell in the same month. It
    has a row for every month from its own to the latest with a purchase by
    anyone; where nobody bought, ``active`` and ``amount`` are 0.
    """
    month = F.trunc("invoice_ts", "month")
    # A customer has one row a month from here on, however many lines.
    monthly = purchases.groupBy("customer_id", month.alias("month")).agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("amount")
    )
    monthly = write_table(monthly, f"{run_folder(purchases.sparkSession, 'retention')}/monthly")
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = monthly.join(first, "customer_id").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("amount").alias("amount")
    )
    cohorts = attach_scalars(
        first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers")), monthly.agg(F.max("month").alias("latest"))
    )
    grid = cohorts.select("cohort_month", "customers", F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("month"))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customers",
        F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("retention"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("amount"),
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month buy again later, and for how much."""
    return retention(lines_table(spark, data_dir).filter("quantity > 0 and not cancelled"))


PRODUCT_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT InvoiceNo AS b, StockCode AS p FROM invoice_lines
           WHERE Quantity > 0 AND NOT starts_with(InvoiceNo, 'C')),
n AS (SELECT count(DISTINCT b) AS n FROM i),
o AS (SELECT p, count(*) AS own FROM i GROUP BY p),
m AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS baskets
      FROM i x JOIN i y ON x.b = y.b AND x.p < y.p GROUP BY 1, 2)
SELECT product_a, product_b, baskets, baskets / n AS support, baskets / a.own AS confidence_ab,
  baskets / c.own AS confidence_ba, (baskets / a.own) / (c.own / n) AS lift
FROM m JOIN o a ON a.p = product_a JOIN o c ON c.p = product_b, n WHERE baskets * 100 >= n
"""

CUSTOMER_RETENTION_SQL = """
WITH l AS (
  SELECT CustomerID AS c, CAST(date_trunc('month', strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS DATE) AS m,
    CAST(CAST(Quantity AS DOUBLE) * UnitPrice AS DECIMAL(38,6)) AS amount
  FROM invoice_lines WHERE CustomerID IS NOT NULL AND Quantity > 0 AND NOT starts_with(InvoiceNo, 'C')),
f AS (SELECT c, min(m) AS cohort FROM l GROUP BY c),
s AS (SELECT cohort, count(*) AS customers FROM f GROUP BY cohort),
a AS (SELECT cohort, m, count(DISTINCT l.c) AS active, sum(amount) AS amount FROM l JOIN f USING (c) GROUP BY 1, 2),
g AS (SELECT cohort, customers, CAST(unnest(generate_series(cohort, (SELECT max(m) FROM l), INTERVAL 1 MONTH)) AS DATE) AS m FROM s)
SELECT cohort AS cohort_month, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since, customers,
  coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention,
  coalesce(CAST(amount AS DOUBLE), 0) AS amount
FROM g LEFT JOIN a USING (cohort, m)
"""
