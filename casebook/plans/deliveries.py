"""The studies' input tables from delivered text files.

Each table is a folder of delimited text with a header line. It is loaded under
its own names and types into a folder of tables, from which every study runs
as it does from any other. Control totals of what was read let the sender and
the receiver compare a delivery without exchanging it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casebook.plans import rides
from casebook.session import run_folder, write_table
from casebook.sources.text import NULL_MARK, read_text

#: Separator of each table's files.
SEPARATORS = {
    "invoice_lines": ",", "ride_requests": ",", "bank_contacts": ";", "car_listings": ",", "staff_general": ",",
    "employee_survey": ",", "manager_survey": ",", "clock_in": ",", "clock_out": ",",
}
#: Types of the columns that don't hold text. A name means the same in every table.
TYPES = {
    "bigint": "CustomerID request_id driver_id contact_id car_ID EmployeeID",
    "double": "UnitPrice wheelbase carlength carwidth carheight boreratio stroke compressionratio price",
    "int": """
        Quantity age balance day duration campaign pdays previous
        symboling curbweight enginesize horsepower peakrpm citympg highwaympg
        Age DistanceFromHome Education EmployeeCount JobLevel MonthlyIncome NumCompaniesWorked PercentSalaryHike
        StandardHours StockOptionLevel TotalWorkingYears TrainingTimesLastYear YearsAtCompany
        YearsSinceLastPromotion YearsWithCurrManager
        EnvironmentSatisfaction JobSatisfaction WorkLifeBalance JobInvolvement PerformanceRating
    """,
}
_TYPE_OF = {name: kind for kind, names in TYPES.items() for name in names.split()}


def load_table(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """One delivered table under the names of its header.

    Text keeps its case, outer spaces, quotes and line breaks. Null, empty text
    and the text ``NA`` stay apart, as null has a mark of its own.
    """
    header = spark.read.options(header=True, sep=sep, escape='"').csv(path).columns
    schema = StructType.fromDDL(", ".join(f"`{c}` {_TYPE_OF.get(c, 'string')}" for c in header))
    return read_text(spark, path, sep, schema, missing=NULL_MARK, line_breaks=True)


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """``(table_name, column_name, rows, nulls, characters, total)`` for every column, in one pass."""
    cells = []
    for c, kind in table.dtypes:
        text, column = kind == "string", F.col(f"`{c}`")
        characters = F.coalesce(F.sum(F.length(column)), F.lit(0)) if text else F.lit(None)
        total = F.lit(None) if text else F.coalesce(F.sum(column.cast("double")), F.lit(0.0))
        cells.append(
            F.struct(
                F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(column.isNull()).alias("nulls"),
                characters.cast("bigint").alias("characters"), total.cast("double").alias("total"),
            )
        )
    return table.agg(F.array(*cells).alias("cells")).select(F.lit(name).alias("table_name"), F.inline("cells"))


def load_delivery(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    study: Callable[[SparkSession, str], DataFrame] = rides.ride_gap_job,
) -> dict[str, DataFrame | str]:
    """Load all tables under ``folder``, run ``study`` on them, and return the control totals.

    Writes the loaded tables to ``tables``, the study's result to ``study`` and
    the control totals to ``totals``.
    """
    out = out or run_folder(spark, "text_delivery")
    tables, totals = f"{out}/tables", None
    for name, sep in SEPARATORS.items():
        table = write_table(load_table(spark, f"{folder}/{name}", sep), f"{tables}/{name}.parquet")
        part = control_totals(table, name)
        totals = part if totals is None else totals.unionByName(part)
    result = write_table(study(spark, tables), f"{out}/study")
    return {"tables": tables, "study": result, "totals": write_table(totals, f"{out}/totals")}
