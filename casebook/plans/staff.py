"""Employee attrition study: attendance, assembly, profiling.

Five inputs keyed by employee: general data with the attrition label, two
surveys, and wide badge tables with one clock-in or clock-out text column
per weekday. The study derives hours on site per day, monthly and yearly
utilisation against eight-hour working days, assembles one employee table,
profiles and cleans it, and feeds the attrition model in
``casebook.plans.attrition``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.numeric import cap_upper, safe_ratio
from casebook.functions.timestamps import hours_between, parse_ymd_hms
from casebook.operators.profile import all_null_columns, key_profile, single_valued_columns
from casebook.operators.ranking import attach_scalars
from casebook.operators.stats import box_stats, pearson
from casebook.session import run_folder, write_table
from casebook.sources import read_table

DAY_COLUMN = re.compile(r"^day_(\d{4})_(\d{2})_(\d{2})$")
CONSTANT_STAFF_COLUMNS = ["EmployeeCount", "Over18", "StandardHours"]
CATEGORICAL = [
    "business_travel", "department", "education_field", "gender", "job_role",
    "marital_status", "education", "job_level", "stock_option_level",
]
# Upper caps of the long-tailed columns, each applied to the column it tests.
STAFF_CAPS = {
    "MonthlyIncome": 170000,
    "TotalWorkingYears": 26,
    "YearsAtCompany": 22,
    "YearsSinceLastPromotion": 11,
    "YearsWithCurrManager": 11,
}
HISTOGRAM_WIDTHS = {
    "Age": 5,
    "MonthlyIncome": 10000,
    "TotalWorkingYears": 2,
    "YearsAtCompany": 2,
    "DistanceFromHome": 2,
}
SEGMENT_FEATURES = [
    "BusinessTravel", "Department", "EducationField", "Gender", "JobRole", "MaritalStatus",
    "Education", "JobLevel", "StockOptionLevel",
]


def snake(name: str) -> str:
    """``YearsWithCurrManager`` -> ``years_with_curr_manager``; ``EmployeeID`` -> ``employee_id``."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.lower()


def day_columns(df: DataFrame) -> list[tuple[str, str]]:
    """``(column, 'YYYY-MM-DD')`` for every day column, in table order."""
    out = []
    for c in df.columns:
        m = DAY_COLUMN.match(c)
        if m:
            out.append((c, f"{m.group(1)}-{m.group(2)}-{m.group(3)}"))
    return out


# --------------------------------------------------------------------------- attendance


def holidays(clock_in: DataFrame) -> list[str]:
    """Day columns of the clock-in table that are null for every employee."""
    return all_null_columns(clock_in, [c for c, _ in day_columns(clock_in)])


def daily_hours_frame(clock_in: DataFrame, clock_out: DataFrame) -> DataFrame:
    """``(employee_id, day, hours)`` per employee and working day.

    The two wide tables meet once, on the employee (one shuffle of one row
    per employee); each day's in and out cells are then paired by the day in
    the column name and exploded, which needs no further shuffle.
    """
    skip = set(holidays(clock_in))
    in_days = {d: c for c, d in day_columns(clock_in) if c not in skip}
    out_days = {d: c for c, d in day_columns(clock_out)}
    ins = clock_in.select(
        F.col("EmployeeID").alias("employee_id"),
        *[F.col(c).alias(f"i_{c}") for c in in_days.values()],
    )
    outs = clock_out.select(
        F.col("EmployeeID").alias("employee_id"),
        *[F.col(c).alias(f"o_{c}") for c in out_days.values()],
    )
    both = ins.join(outs, "employee_id", "left")
    pairs = []
    for day, c in sorted(in_days.items()):
        out_col = F.col(f"o_{out_days[day]}") if day in out_days else F.lit(None).cast("string")
        pairs.append(
            F.struct(
                F.lit(day).cast("date").alias("day"),
                F.col(f"i_{c}").alias("t_in"),
                out_col.alias("t_out"),
            )
        )
    exploded = both.select("employee_id", F.explode(F.array(*pairs)).alias("d"))
    return exploded.select(
        F.col("employee_id").cast("bigint"),
        F.col("d.day").alias("day"),
        hours_between(parse_ymd_hms(F.col("d.t_in")), parse_ymd_hms(F.col("d.t_out"))).alias(
            "hours"
        ),
    )


def calendar_frame(spark: SparkSession, clock_in: DataFrame) -> DataFrame:
    """Working (non-holiday) days per year and month of the clock-in table."""
    skip = set(holidays(clock_in))
    days = [d for c, d in day_columns(clock_in) if c not in skip]
    counts: dict[tuple[int, int], int] = {}
    for d in days:
        y, m = int(d[:4]), int(d[5:7])
        counts[(y, m)] = counts.get((y, m), 0) + 1
    return spark.createDataFrame(
        [(y, m, n) for (y, m), n in sorted(counts.items())], "year int, month int, workdays bigint"
    )


def monthly_frame(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    grouped = daily.groupBy(
        "employee_id",
        F.year("day").cast("int").alias("year"),
        F.month("day").cast("int").alias("month"),
    ).agg(
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
        F.count_if(F.col("hours").isNull()).cast("bigint").alias("days_off"),
    )
    # The calendar has one row per month.
    joined = grouped.join(F.broadcast(calendar), ["year", "month"])
    return joined.select(
        "employee_id",
        "year",
        "month",
        "hours",
        "days_off",
        safe_ratio(F.col("hours"), F.col("workdays") * 8).alias("utilization"),
        "workdays",
    )


def yearly_frame(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    per_year = monthly.groupBy("employee_id").agg(
        F.sum("days_off").cast("bigint").alias("days_off"),
        safe_ratio(F.sum("hours"), F.sum("workdays") * 8).alias("utilization"),
    )
    mean_daily = daily.groupBy("employee_id").agg(F.avg("hours").alias("mean_daily_hours"))
    return per_year.join(mean_daily, "employee_id", "left")


def wide_monthly(monthly: DataFrame) -> DataFrame:
    """One column per month; the pivot values are fixed, so no extra pass finds them."""
    wide = monthly.groupBy("employee_id").pivot("month", list(range(1, 13))).agg(
        F.first("utilization")
    )
    return wide.select(
        "employee_id", *[F.col(str(m)).alias(f"util_{m:02d}") for m in range(1, 13)]
    )


def coverage_frame(clock_in: DataFrame, clock_out: DataFrame) -> DataFrame:
    """(employee, day) cells whose presence differs between the two badge tables."""
    in_days = {d: c for c, d in day_columns(clock_in)}
    out_days = {d: c for c, d in day_columns(clock_out)}
    ins = clock_in.select(
        F.col("EmployeeID").alias("_ie"), *[F.col(c).alias(f"i_{c}") for c in in_days.values()]
    )
    outs = clock_out.select(
        F.col("EmployeeID").alias("_oe"), *[F.col(c).alias(f"o_{c}") for c in out_days.values()]
    )
    both = ins.join(outs, F.col("_ie") == F.col("_oe"), "full")
    cells = []
    for day in sorted(set(in_days) | set(out_days)):
        ip = (
            F.when(F.col("_ie").isNotNull(), F.col(f"i_{in_days[day]}").isNotNull())
            if day in in_days
            else F.lit(None).cast("boolean")
        )
        op = (
            F.when(F.col("_oe").isNotNull(), F.col(f"o_{out_days[day]}").isNotNull())
            if day in out_days
            else F.lit(None).cast("boolean")
        )
        cells.append(F.struct(F.lit(day).cast("date").alias("day"), ip.alias("i"), op.alias("o")))
    exploded = both.select(
        F.coalesce("_ie", "_oe").cast("bigint").alias("employee_id"),
        F.explode(F.array(*cells)).alias("c"),
    )
    return exploded.where(
        F.col("c.i").isNull() | F.col("c.o").isNull() | (F.col("c.i") != F.col("c.o"))
    ).select(
        "employee_id",
        F.col("c.day").alias("day"),
        F.col("c.i").alias("in_present"),
        F.col("c.o").alias("out_present"),
    )


# --------------------------------------------------------------------------- assembly


class KeyNotUnique(ValueError):
    pass


def assemble_staff(general: DataFrame, survey: DataFrame, manager: DataFrame) -> DataFrame:
    """Full outer join of the three staff tables on the employee, snake_case names."""
    parts = []
    for df in (general, survey, manager):
        cols = [c for c in df.columns if c not in CONSTANT_STAFF_COLUMNS]
        parts.append(df.select(*[F.col(c).alias(snake(c)) for c in cols]))
    joined = parts[0].join(parts[1], "employee_id", "full").join(parts[2], "employee_id", "full")
    attrition = (
        F.when(F.col("attrition") == "Yes", F.lit(1))
        .when(F.col("attrition") == "No", F.lit(0))
        .cast("int")
    )
    ordered = [
        "employee_id", "attrition", "business_travel", "department", "education_field", "gender",
        "job_role", "marital_status", "age", "distance_from_home", "education", "job_level",
        "monthly_income", "num_companies_worked", "percent_salary_hike", "stock_option_level",
        "total_working_years", "training_times_last_year", "years_at_company",
        "years_since_last_promotion", "years_with_curr_manager", "environment_satisfaction",
        "job_satisfaction", "work_life_balance", "job_involvement", "performance_rating",
    ]
    return joined.withColumn("attrition", attrition).select(
        F.col("employee_id").cast("bigint"), *[F.col(c) for c in ordered[1:]]
    )


def check_unique(df: DataFrame, key: str, name: str) -> None:
    row = key_profile(df, key).first()
    if not row["unique"]:
        raise KeyNotUnique(f"{name}.{key} is not unique and non-null")


# --------------------------------------------------------------------------- queries


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "staff_general"),
        read_table(spark, data_dir, "employee_survey"),
        read_table(spark, data_dir, "manager_survey"),
    )


def staff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_staff(*_tables(spark, data_dir))


def staff_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_job(spark, data_dir)["staff"]


def ingest_job(spark: SparkSession, data_dir: str, out: str | None = None) -> dict:
    """Check keys, report survey gaps and write the assembled employee table."""
    out = out or run_folder(spark, "staff_ingest")
    general, survey, manager = _tables(spark, data_dir)
    for df, name in ((general, "staff_general"), (survey, "employee_survey"),
                     (manager, "manager_survey")):
        check_unique(df, "EmployeeID", name)
    ids = general.select("EmployeeID")
    missing = (
        ids.join(survey.select("EmployeeID"), "EmployeeID", "left_anti")
        .select(F.lit("employee_survey").alias("table_name"), "EmployeeID")
        .unionByName(
            ids.join(manager.select("EmployeeID"), "EmployeeID", "left_anti").select(
                F.lit("manager_survey").alias("table_name"), "EmployeeID"
            )
        )
    )
    missing = write_table(missing, f"{out}/missing_from_surveys")
    staff = write_table(assemble_staff(general, survey, manager), f"{out}/staff")
    return {"staff": staff, "missing": missing, "folder": out}


def _clock(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "clock_in"), read_table(spark, data_dir, "clock_out")


def daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_hours_frame(*_clock(spark, data_dir))


def clock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_frame(*_clock(spark, data_dir))


def working_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    clock_in, _ = _clock(spark, data_dir)
    return calendar_frame(spark, clock_in)


def monthly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    clock_in, clock_out = _clock(spark, data_dir)
    daily = daily_hours_frame(clock_in, clock_out)
    return monthly_frame(daily, calendar_frame(spark, clock_in)).drop("workdays")


def _monthly_and_daily(spark: SparkSession, data_dir: str):
    clock_in, clock_out = _clock(spark, data_dir)
    daily = daily_hours_frame(clock_in, clock_out).checkpoint(eager=True)
    return monthly_frame(daily, calendar_frame(spark, clock_in)), daily


def monthly_utilization_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly, _ = _monthly_and_daily(spark, data_dir)
    return wide_monthly(monthly)


def yearly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly, daily = _monthly_and_daily(spark, data_dir)
    return yearly_frame(monthly, daily)


def holiday_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = []
    for name in ("clock_in", "clock_out"):
        df = read_table(spark, data_dir, name)
        by_col = dict(day_columns(df))
        for c in all_null_columns(df, list(by_col)):
            rows.append((name, by_col[c]))
    return spark.createDataFrame(rows, "table_name string, day string").select(
        "table_name", F.col("day").cast("date")
    )


def staff_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = staff_ingest(spark, data_dir)
    cols = staff.columns
    per_col = staff.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = per_col.unpivot(["_rows"], cols, "column_name", "nulls")
    total = long.groupBy("_rows").agg(F.sum("nulls").alias("nulls")).select(
        "_rows", F.lit("*total").alias("column_name"), "nulls",
        (F.col("_rows") * F.lit(len(cols))).alias("_cells"),
    )
    return long.select(
        "column_name", F.col("nulls").cast("bigint"), safe_ratio(F.col("nulls"), F.col("_rows")).alias("share")
    ).unionByName(
        total.select(
            "column_name", F.col("nulls").cast("bigint"),
            safe_ratio(F.col("nulls"), F.col("_cells")).alias("share"),
        )
    )


def null_drop_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = staff_table(spark, data_dir)
    any_null = F.lit(False)
    for c in staff.columns:
        any_null = any_null | F.col(c).isNull()
    return staff.groupBy("attrition").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if(any_null).cast("bigint").alias("incomplete")
    ).withColumn("lost_share", safe_ratio(F.col("incomplete"), F.col("employees")))


def impute_years(general: DataFrame) -> DataFrame:
    both = F.col("Age").isNotNull() & F.col("TotalWorkingYears").isNotNull()
    offset = general.agg(
        F.bround(F.avg(F.when(both, F.col("Age") - F.col("TotalWorkingYears"))), 0).alias("_off")
    )
    filled = attach_scalars(general, offset)
    return filled.select(
        F.col("EmployeeID").cast("bigint").alias("employee_id"),
        F.coalesce(
            F.col("TotalWorkingYears"), (F.col("Age") - F.col("_off")).cast("int")
        ).cast("int").alias("total_working_years"),
        F.col("TotalWorkingYears").isNull().alias("imputed"),
    )


def impute_working_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_years(read_table(spark, data_dir, "staff_general"))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "staff_general")
    return spark.createDataFrame(single_valued_columns(df), "column_name string, value string")


def staff_cap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "staff_general")
    return df.select(
        F.col("EmployeeID").cast("bigint").alias("employee_id"),
        *[cap_upper(F.col(c), F.lit(v)).cast("int").alias(snake(c)) for c, v in STAFF_CAPS.items()],
    )


def employee_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled employees joined with their yearly attendance figures."""
    staff = staff_table(spark, data_dir)
    yearly = yearly_utilization(spark, data_dir)
    return staff.join(yearly, "employee_id", "left")


NUMERIC_FEATURES = [
    "age", "distance_from_home", "education", "job_level", "monthly_income",
    "num_companies_worked", "percent_salary_hike", "stock_option_level", "total_working_years",
    "training_times_last_year", "years_at_company", "years_since_last_promotion",
    "years_with_curr_manager", "environment_satisfaction", "job_satisfaction",
    "work_life_balance", "job_involvement", "performance_rating", "days_off", "utilization",
    "mean_daily_hours",
]


def correlation_pairs(df: DataFrame, columns) -> DataFrame:
    """Lower triangle of Pearson correlations in long form, from one aggregate."""
    columns = sorted(columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    row = df.agg(
        *[pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r{i}")
          for i, (a, b) in enumerate(pairs)]
    )
    long = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"r{i}").alias("r"))
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        ).alias("x")
    )
    return long.select("x.col_a", "x.col_b", "x.r")


def staff_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = employee_features(spark, data_dir).dropna(subset=NUMERIC_FEATURES)
    return correlation_pairs(feats, NUMERIC_FEATURES)


def correlation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by their loading on the first principal component of the correlations."""
    import numpy as np

    df = read_table(spark, data_dir, "staff_general")
    numeric = [
        f.name for f in df.schema.fields
        if f.dataType.typeName() in ("integer", "long", "double") and f.name != "EmployeeID"
    ]
    constant = {c for c, _ in single_valued_columns(df.select(*numeric))}
    cols = sorted(c for c in numeric if c not in constant)
    rows = df.dropna(subset=cols)
    pairs = correlation_pairs(rows, cols).collect()
    idx = {c: i for i, c in enumerate(cols)}
    m = np.eye(len(cols))
    for r in pairs:
        v = 0.0 if r["r"] is None else r["r"]
        m[idx[r["col_a"]], idx[r["col_b"]]] = m[idx[r["col_b"]], idx[r["col_a"]]] = v
    vals, vecs = np.linalg.eigh(m)
    first = vecs[:, int(np.argmax(vals))]
    if first.sum() < 0:
        first = -first
    order = sorted(range(len(cols)), key=lambda i: (-first[i], cols[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame(
        [(cols[i], float(first[i]), rank[i]) for i in range(len(cols))],
        "column_name string, loading double, rank int",
    )


def attrition_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "staff_general")
    long = df.select(
        "Attrition", *[F.col(c).cast("string").alias(c) for c in SEGMENT_FEATURES]
    ).unpivot(["Attrition"], SEGMENT_FEATURES, "feature", "level")
    counts = long.groupBy("feature", "level", "Attrition").agg(
        F.count(F.lit(1)).alias("employees")
    )
    # The window runs over the aggregated counts (features x levels x classes rows).
    level_total = F.sum("employees").over(Window.partitionBy("feature", "level"))
    return counts.select(
        "feature", "level", F.col("Attrition").alias("attrition"), "employees",
        (F.col("employees") / level_total).alias("share"),
    )


def attrition_histogram(spark: SparkSession, data_dir: str, widths=None) -> DataFrame:
    widths = widths or HISTOGRAM_WIDTHS
    df = read_table(spark, data_dir, "staff_general")
    long = df.select(
        "Attrition", *[F.col(c).cast("double").alias(c) for c in widths]
    ).unpivot(["Attrition"], list(widths), "feature", "x")
    width = F.lit(None).cast("double")
    for c, w in widths.items():
        width = F.when(F.col("feature") == c, F.lit(float(w))).otherwise(width)
    binned = long.where(F.col("x").isNotNull()).withColumn("w", width).withColumn(
        "bin", F.ceil(F.col("x") / F.col("w") - 0.5).cast("bigint")
    )
    return binned.groupBy("feature", "bin", "w", "Attrition").agg(
        F.count(F.lit(1)).alias("employees")
    ).select(
        "feature", "bin", (F.col("w") * F.col("bin")).alias("centre"),
        F.col("Attrition").alias("attrition"), "employees",
    )


def attrition_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    general = read_table(spark, data_dir, "staff_general")
    yearly = yearly_utilization(spark, data_dir)
    joined = general.select(
        F.col("EmployeeID").cast("bigint").alias("employee_id"), "Attrition", "MonthlyIncome"
    ).join(yearly.select("employee_id", "utilization"), "employee_id", "left")
    long = joined.select(
        "Attrition", F.col("utilization").cast("double"), F.col("MonthlyIncome").cast("double")
    ).unpivot(["Attrition"], ["utilization", "MonthlyIncome"], "feature", "v")
    stats = box_stats(long, "v", ["feature", "Attrition"])
    return stats.select(
        "feature", F.col("Attrition").alias("attrition"), "n", "q1", "median", "q3",
        "whisker_low", "whisker_high", "outliers",
    )


# --------------------------------------------------------------------------- SQL checks

_STAFF_SQL = """
WITH staff AS (
  SELECT CAST(COALESCE(g.EmployeeID, s.EmployeeID, m.EmployeeID) AS BIGINT) AS employee_id,
    CAST(CASE g.Attrition WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS attrition,
    g.BusinessTravel AS business_travel, g.Department AS department,
    g.EducationField AS education_field, g.Gender AS gender, g.JobRole AS job_role,
    g.MaritalStatus AS marital_status, g.Age AS age, g.DistanceFromHome AS distance_from_home,
    g.Education AS education, g.JobLevel AS job_level, g.MonthlyIncome AS monthly_income,
    g.NumCompaniesWorked AS num_companies_worked, g.PercentSalaryHike AS percent_salary_hike,
    g.StockOptionLevel AS stock_option_level, g.TotalWorkingYears AS total_working_years,
    g.TrainingTimesLastYear AS training_times_last_year, g.YearsAtCompany AS years_at_company,
    g.YearsSinceLastPromotion AS years_since_last_promotion,
    g.YearsWithCurrManager AS years_with_curr_manager,
    s.EnvironmentSatisfaction AS environment_satisfaction, s.JobSatisfaction AS job_satisfaction,
    s.WorkLifeBalance AS work_life_balance, m.JobInvolvement AS job_involvement,
    m.PerformanceRating AS performance_rating
  FROM staff_general g
  FULL JOIN employee_survey s ON g.EmployeeID = s.EmployeeID
  FULL JOIN manager_survey m ON COALESCE(g.EmployeeID, s.EmployeeID) = m.EmployeeID)
"""

STAFF_INGEST_SQL = _STAFF_SQL + "SELECT * FROM staff"

_STAFF_COLUMNS = [
    "employee_id", "attrition", "business_travel", "department", "education_field", "gender",
    "job_role", "marital_status", "age", "distance_from_home", "education", "job_level",
    "monthly_income", "num_companies_worked", "percent_salary_hike", "stock_option_level",
    "total_working_years", "training_times_last_year", "years_at_company",
    "years_since_last_promotion", "years_with_curr_manager", "environment_satisfaction",
    "job_satisfaction", "work_life_balance", "job_involvement", "performance_rating",
]
_ANY_NULL_SQL = " OR ".join(f"{c} IS NULL" for c in _STAFF_COLUMNS)

NULL_DROP_IMPACT_SQL = (
    _STAFF_SQL
    + f"""
SELECT attrition, CAST(count(*) AS BIGINT) AS employees,
  CAST(count(*) FILTER (WHERE {_ANY_NULL_SQL}) AS BIGINT) AS incomplete,
  count(*) FILTER (WHERE {_ANY_NULL_SQL}) / count(*) AS lost_share
FROM staff GROUP BY attrition
"""
)

_DAILY_SQL = """
WITH i AS (SELECT * FROM clock_in UNPIVOT INCLUDE NULLS (t_in FOR c IN (COLUMNS(* EXCLUDE (EmployeeID))))),
o AS (SELECT * FROM clock_out UNPIVOT INCLUDE NULLS (t_out FOR c IN (COLUMNS(* EXCLUDE (EmployeeID))))),
h AS (SELECT c FROM i GROUP BY c HAVING count(t_in) = 0),
daily AS (
  SELECT CAST(i.EmployeeID AS BIGINT) AS employee_id,
    CAST(strptime(substr(i.c, 5), '%Y_%m_%d') AS DATE) AS day,
    date_diff('second', CAST(t_in AS TIMESTAMP), CAST(t_out AS TIMESTAMP)) / 3600.0 AS hours
  FROM i LEFT JOIN o ON i.EmployeeID = o.EmployeeID AND i.c = o.c
  WHERE i.c NOT IN (SELECT c FROM h)),
cal AS (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
    CAST(count(DISTINCT day) AS BIGINT) AS workdays
  FROM daily GROUP BY 1, 2),
monthly AS (
  SELECT employee_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
    COALESCE(sum(hours), 0.0) AS hours, CAST(count(*) FILTER (WHERE hours IS NULL) AS BIGINT) AS days_off
  FROM daily GROUP BY 1, 2, 3)
"""

DAILY_HOURS_SQL = _DAILY_SQL + "SELECT employee_id, day, hours FROM daily"

WORKING_CALENDAR_SQL = _DAILY_SQL + "SELECT year, month, workdays FROM cal"

MONTHLY_UTILIZATION_SQL = (
    _DAILY_SQL
    + """
SELECT m.employee_id, m.year, m.month, m.hours, m.days_off, m.hours / (c.workdays * 8) AS utilization
FROM monthly m JOIN cal c USING (year, month)
"""
)

YEARLY_UTILIZATION_SQL = (
    _DAILY_SQL
    + """
, y AS (SELECT m.employee_id, CAST(sum(m.days_off) AS BIGINT) AS days_off,
          sum(m.hours) / (sum(c.workdays) * 8) AS utilization
        FROM monthly m JOIN cal c USING (year, month) GROUP BY 1),
d AS (SELECT employee_id, avg(hours) AS mean_daily_hours FROM daily GROUP BY 1)
SELECT y.employee_id, y.days_off, y.utilization, d.mean_daily_hours FROM y LEFT JOIN d USING (employee_id)
"""
)

MONTHLY_UTILIZATION_WIDE_SQL = (
    _DAILY_SQL
    + """
, u AS (SELECT m.employee_id, m.month, m.hours / (c.workdays * 8) AS utilization
        FROM monthly m JOIN cal c USING (year, month))
SELECT employee_id,
"""
    + ",\n".join(
        f"  max(utilization) FILTER (WHERE month = {m}) AS util_{m:02d}" for m in range(1, 13)
    )
    + "\nFROM u GROUP BY employee_id\n"
)

HOLIDAY_COLUMNS_SQL = """
WITH i AS (SELECT * FROM clock_in UNPIVOT INCLUDE NULLS (t FOR c IN (COLUMNS(* EXCLUDE (EmployeeID))))),
o AS (SELECT * FROM clock_out UNPIVOT INCLUDE NULLS (t FOR c IN (COLUMNS(* EXCLUDE (EmployeeID)))))
SELECT 'clock_in' AS table_name, CAST(strptime(substr(c, 5), '%Y_%m_%d') AS DATE) AS day
FROM i GROUP BY c HAVING count(t) = 0
UNION ALL
SELECT 'clock_out', CAST(strptime(substr(c, 5), '%Y_%m_%d') AS DATE) FROM o GROUP BY c HAVING count(t) = 0
"""

CLOCK_COVERAGE_SQL = """
WITH i AS (SELECT * FROM clock_in UNPIVOT INCLUDE NULLS (t FOR c IN (COLUMNS(* EXCLUDE (EmployeeID))))),
o AS (SELECT * FROM clock_out UNPIVOT INCLUDE NULLS (t FOR c IN (COLUMNS(* EXCLUDE (EmployeeID)))))
SELECT CAST(COALESCE(i.EmployeeID, o.EmployeeID) AS BIGINT) AS employee_id,
  CAST(strptime(substr(COALESCE(i.c, o.c), 5), '%Y_%m_%d') AS DATE) AS day,
  CASE WHEN i.c IS NULL THEN NULL ELSE i.t IS NOT NULL END AS in_present,
  CASE WHEN o.c IS NULL THEN NULL ELSE o.t IS NOT NULL END AS out_present
FROM i FULL JOIN o ON i.EmployeeID = o.EmployeeID AND i.c = o.c
WHERE i.c IS NULL OR o.c IS NULL OR (i.t IS NULL) <> (o.t IS NULL)
"""

IMPUTE_WORKING_YEARS_SQL = """
WITH off AS (SELECT round_even(avg(Age - TotalWorkingYears), 0) AS o FROM staff_general
             WHERE Age IS NOT NULL AND TotalWorkingYears IS NOT NULL)
SELECT CAST(EmployeeID AS BIGINT) AS employee_id,
  CAST(COALESCE(TotalWorkingYears, Age - o) AS INTEGER) AS total_working_years,
  TotalWorkingYears IS NULL AS imputed
FROM staff_general, off
"""

STAFF_CAP_VALUES_SQL = """
SELECT CAST(EmployeeID AS BIGINT) AS employee_id,
  CAST(CASE WHEN MonthlyIncome > 170000 THEN 170000 ELSE MonthlyIncome END AS INTEGER) AS monthly_income,
  CAST(CASE WHEN TotalWorkingYears > 26 THEN 26 ELSE TotalWorkingYears END AS INTEGER) AS total_working_years,
  CAST(CASE WHEN YearsAtCompany > 22 THEN 22 ELSE YearsAtCompany END AS INTEGER) AS years_at_company,
  CAST(CASE WHEN YearsSinceLastPromotion > 11 THEN 11 ELSE YearsSinceLastPromotion END AS INTEGER)
    AS years_since_last_promotion,
  CAST(CASE WHEN YearsWithCurrManager > 11 THEN 11 ELSE YearsWithCurrManager END AS INTEGER)
    AS years_with_curr_manager
FROM staff_general
"""

ATTRITION_SEGMENT_COUNTS_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT Attrition, BusinessTravel, Department, EducationField, Gender, JobRole, MaritalStatus,
      CAST(Education AS VARCHAR) AS Education, CAST(JobLevel AS VARCHAR) AS JobLevel,
      CAST(StockOptionLevel AS VARCHAR) AS StockOptionLevel
    FROM staff_general)
  UNPIVOT INCLUDE NULLS (level FOR feature IN (COLUMNS(* EXCLUDE (Attrition))))),
c AS (SELECT feature, level, Attrition AS attrition, count(*) AS employees FROM l GROUP BY 1, 2, 3)
SELECT feature, level, attrition, CAST(employees AS BIGINT) AS employees,
  employees / sum(employees) OVER (PARTITION BY feature, level) AS share
FROM c
"""

ATTRITION_HISTOGRAM_SQL = """
WITH l AS (
  SELECT 'Age' AS feature, CAST(Age AS DOUBLE) AS x, 5.0 AS w, Attrition FROM staff_general
  UNION ALL SELECT 'MonthlyIncome', MonthlyIncome, 10000.0, Attrition FROM staff_general
  UNION ALL SELECT 'TotalWorkingYears', TotalWorkingYears, 2.0, Attrition FROM staff_general
  UNION ALL SELECT 'YearsAtCompany', YearsAtCompany, 2.0, Attrition FROM staff_general
  UNION ALL SELECT 'DistanceFromHome', DistanceFromHome, 2.0, Attrition FROM staff_general),
b AS (SELECT feature, CAST(ceil(x / w - 0.5) AS BIGINT) AS bin, w, Attrition FROM l WHERE x IS NOT NULL)
SELECT feature, bin, w * bin AS centre, Attrition AS attrition, CAST(count(*) AS BIGINT) AS employees
FROM b GROUP BY feature, bin, w, Attrition
"""

ATTRITION_BOXPLOT_SQL = (
    _DAILY_SQL
    + """
, y AS (SELECT m.employee_id, sum(m.hours) / (sum(c.workdays) * 8) AS utilization
        FROM monthly m JOIN cal c USING (year, month) GROUP BY 1),
l AS (
  SELECT 'utilization' AS feature, g.Attrition AS attrition, y.utilization AS v
  FROM staff_general g LEFT JOIN y ON y.employee_id = g.EmployeeID
  UNION ALL SELECT 'MonthlyIncome', Attrition, CAST(MonthlyIncome AS DOUBLE) FROM staff_general),
f AS (SELECT * FROM l WHERE v IS NOT NULL),
q AS (SELECT feature, attrition, count(*) AS n, quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM f GROUP BY 1, 2)
SELECT q.feature, q.attrition, CAST(q.n AS BIGINT) AS n, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM q JOIN f ON f.feature = q.feature AND f.attrition IS NOT DISTINCT FROM q.attrition
GROUP BY q.feature, q.attrition, q.n, q1, median, q3
"""
)
