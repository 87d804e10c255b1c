"""Checks that span the studies' input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.profile import key_profile
from casebook.sources import read_table

# The raw inputs of the studies; each is checked on its first column.
STUDY_TABLES = [
    "invoice_lines", "ride_requests", "bank_contacts", "car_listings", "staff_general",
    "employee_survey", "manager_survey", "clock_in", "clock_out", "digit_images",
]


def key_uniqueness(spark: SparkSession, data_dir: str, tables=STUDY_TABLES) -> DataFrame:
    """Rows, distinct and null keys of each table's first column, and whether it is a key."""
    parts = []
    for name in tables:
        df = read_table(spark, data_dir, name)
        key = df.columns[0]
        parts.append(
            key_profile(df.select(key), key).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                F.col("rows").cast("bigint"), F.col("distinct_keys").cast("bigint"),
                F.col("null_keys").cast("bigint"), "unique",
            )
        )
    return reduce(DataFrame.unionByName, parts)


KEY_UNIQUENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS rows,
  count(DISTINCT {k}) AS distinct_keys, count(*) - count({k}) AS null_keys,
  count(*) = count(DISTINCT {k}) AND count(*) = count({k}) AS "unique" FROM {t}"""
    for t, k in [
        ("invoice_lines", "InvoiceNo"), ("ride_requests", "request_id"),
        ("bank_contacts", "contact_id"), ("car_listings", "car_ID"),
        ("staff_general", "EmployeeID"), ("employee_survey", "EmployeeID"),
        ("manager_survey", "EmployeeID"), ("clock_in", "EmployeeID"),
        ("clock_out", "EmployeeID"), ("digit_images", "image_id"),
    ]
)
