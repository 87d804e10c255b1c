"""Employee attrition model.

In the whole study, missing working years are filled in and long tails capped
first. Complete employee rows are split 70/30 within each attrition class. On the
training rows numeric features are standardised and categories flagged;
an unpenalised logistic model is chosen by stepwise AIC and then pruned
one term per refit by VIF and p-value. Cutoffs are chosen on training
scores and judged on the held-out employees with a gain table and ROC.
The fitted model, its feature statistics and the chosen cutoff are saved
so that current employees can be scored later without refitting.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.hashing import uniform_hash
from casebook.functions.numeric import cap_upper
from casebook.operators import evaluate
from casebook.operators.encode import add_flags, flags_drop_first, learn_levels
from casebook.operators.logistic import LogisticData, probability
from casebook.plans import staff
from casebook.session import (
    latest_store_entry,
    mark_complete,
    new_store_entry,
    run_folder,
    write_table,
)

KEY = "employee_id"
LABEL = "attrition"
SPLIT_SEED = 44
CUTOFF_POINTS = 500
CATEGORICAL = staff.CATEGORICAL
NUMERIC = [
    "age", "distance_from_home", "monthly_income", "num_companies_worked",
    "percent_salary_hike", "total_working_years", "training_times_last_year",
    "years_at_company", "years_since_last_promotion", "years_with_curr_manager",
    "environment_satisfaction", "job_satisfaction", "work_life_balance", "job_involvement",
    "performance_rating", "days_off", "utilization", "mean_daily_hours",
]
RULES = ("max_ks", "max_accuracy", "min_cost", "balanced")


# --------------------------------------------------------------------------- frames


def _num(x) -> float | None:
    return None if x is None else float(x)


def complete_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled employees with no null value."""
    return staff.staff_table(spark, data_dir).dropna()


def repaired_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled employees with missing working years filled in and long tails capped."""
    years = staff.impute_working_years(spark, data_dir).select(KEY, F.col("total_working_years").alias("_years"))
    rows = staff.staff_table(spark, data_dir).join(years, KEY, "left")
    rows = rows.withColumn("total_working_years", F.coalesce("total_working_years", "_years")).drop("_years")
    caps = {staff.snake(c): v for c, v in staff.STAFF_CAPS.items()}
    return rows.withColumns({c: cap_upper(F.col(c), v) for c, v in caps.items()})


def split_frame(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    from casebook.operators.ranking import exact_split

    return exact_split(rows, uniform_hash(seed, F.col(KEY)), KEY, 0.7, within=[LABEL],
                       rounding="half_even")


def with_attendance(rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.join(staff.yearly_utilization(spark, data_dir), KEY, "left")


def study_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired employees with their attendance; those who still lack a value are left out."""
    return with_attendance(repaired_staff(spark, data_dir), spark, data_dir).dropna()


def scaled(numeric: list[str], stats: dict[str, tuple[float, float]]) -> dict[str, Column]:
    """Standardised columns ``(x - mean) / sd`` with saved training statistics."""
    out = {}
    for c in numeric:
        mean, sd = stats[c]
        out[c] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd if sd else 1.0)
    return out


class AttritionModel:
    """Split, encoded and fitted attrition model with its selection log.

    ``employees`` come with their attendance; by default they are those whose
    other values are complete as delivered.
    """

    def __init__(self, spark: SparkSession, data_dir: str, employees: DataFrame | None = None):
        self.spark = spark
        if employees is None:
            employees = with_attendance(complete_staff(spark, data_dir), spark, data_dir)
        self.split = split_frame(employees).checkpoint(eager=True)
        train = self.split.where(F.col("subset") == "train")
        agg = train.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in NUMERIC],
            *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in NUMERIC],
        ).first()
        self.stats = {c: (agg[f"m_{c}"], agg[f"s_{c}"]) for c in NUMERIC}
        self.levels = learn_levels(train, CATEGORICAL)
        self.flags = flags_drop_first(self.levels)
        self.predictors = NUMERIC + [f for f, _, _ in self.flags]
        self.table = self.encode(self.split).checkpoint(eager=True)
        self.train = self.table.where(F.col("subset") == "train")
        self.test = self.table.where(F.col("subset") == "test")
        self.log: list[dict] = []
        data = LogisticData(self.train, LABEL, self.predictors)
        chosen = data.stepwise(self.predictors, self.log)
        self.fit = data.backward(chosen, log=self.log)

    def encode(self, rows: DataFrame) -> DataFrame:
        return add_flags(rows.withColumns(scaled(NUMERIC, self.stats)), self.flags)

    def cutoffs(self) -> DataFrame:
        """Rules chosen on training scores, judged on test rows."""
        p = probability(self.fit.terms, self.fit.beta)
        train = self.train.select(p.alias("score"), F.col(LABEL).alias("label"))
        bounds = train.agg(F.min("score").alias("lo"), F.max("score").alias("hi")).first()
        grid = evaluate.even_grid(bounds["lo"], bounds["hi"], CUTOFF_POINTS)
        metrics = evaluate.cutoff_metrics(evaluate.cutoff_sweep(train, "score", "label", grid))
        chosen = {r["rule"]: r["cutoff"] for r in evaluate.choose_cutoffs(metrics).collect()}
        test = self.test.select(p.alias("score"), F.col(LABEL).alias("label"))
        rows = []
        for rule in RULES:
            cut = chosen.get(rule)
            c = evaluate.confusion_at(test, F.col("score"), F.col("label"), cut).first()
            pos, neg = c["tp"] + c["fn"], c["tn"] + c["fp"]
            sens = c["tp"] / pos if pos else None
            spec = c["tn"] / neg if neg else None
            auc = (sens + spec) / 2 if sens is not None and spec is not None else None
            rows.append((rule, cut, c["tp"], c["fp"], c["tn"], c["fn"], c["accuracy"], sens,
                         spec, auc))
        return self.spark.createDataFrame(
            rows,
            "rule string, cutoff double, tp bigint, fp bigint, tn bigint, fn bigint, "
            "accuracy double, sensitivity double, specificity double, auc double",
        )

    def coefficient_frame(self) -> DataFrame:
        vifs = self.fit.vif()
        rows = [
            (r["term"], _num(r["estimate"]), _num(r["std_error"]), _num(r["p_value"]),
             _num(vifs.get(r["term"])))
            for r in self.fit.table()
        ]
        return self.spark.createDataFrame(
            rows, "term string, estimate double, std_error double, p_value double, vif double"
        )

    def log_frame(self) -> DataFrame:
        rows = [
            (i + 1, e["phase"], e["action"], e.get("term"), _num(e.get("vif")),
             _num(e.get("p_value")), _num(e["aic"]))
            for i, e in enumerate(self.log)
        ]
        return self.spark.createDataFrame(
            rows, "step int, phase string, action string, term string, vif double, "
            "p_value double, aic double",
        )

    def test_scores(self) -> DataFrame:
        return self.test.select(
            KEY, F.col(LABEL).alias("label"),
            probability(self.fit.terms, self.fit.beta).alias("probability"),
        )

    def meta(self, cutoff: float) -> str:
        return json.dumps({
            "stats": self.stats, "levels": self.levels, "terms": self.fit.terms,
            "beta": [float(b) for b in self.fit.beta], "cutoff": cutoff,
        })


# --------------------------------------------------------------------------- queries


def attrition_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_frame(complete_staff(spark, data_dir)).select(KEY, "subset")


def attrition_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    model = AttritionModel(spark, data_dir)
    out = run_folder(spark, "attrition_logistic")
    write_table(model.log_frame(), f"{out}/selection_log")
    # Means, deviations, levels and coefficients: all that scoring needs but a chosen cutoff.
    spark.createDataFrame([(model.meta(0.5),)], "meta string").write.json(f"{out}/scoring")
    return model.coefficient_frame()


def attrition_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return AttritionModel(spark, data_dir).cutoffs()


def attrition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study; returns the test gain table and saves the model for scoring."""
    out = run_folder(spark, "attrition_job")
    staff.ingest_job(spark, data_dir, f"{out}/ingest")
    model = AttritionModel(spark, data_dir, write_table(study_employees(spark, data_dir), f"{out}/employees"))
    write_table(model.table, f"{out}/features")
    write_table(model.log_frame(), f"{out}/selection_log")
    write_table(model.coefficient_frame(), f"{out}/coefficients")
    cutoffs = write_table(model.cutoffs(), f"{out}/cutoffs")
    scores = write_table(model.test_scores(), f"{out}/test_scores")
    write_table(evaluate.roc_curve(scores, "probability", "label"), f"{out}/roc_curve")
    write_table(evaluate.roc_auc(scores, "probability", "label"), f"{out}/auc")
    max_ks = cutoffs.where(F.col("rule") == "max_ks").first()["cutoff"]
    store = new_store_entry(spark, "attrition", data_dir)
    spark.createDataFrame([(model.meta(max_ks),)], "meta string").write.json(f"{store}/meta")
    mark_complete(spark, store)
    gains = evaluate.gain_table(scores, [F.desc("probability"), F.asc(KEY)], "label")
    return write_table(gains, f"{out}/gain_table")


def attrition_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every employee with the saved model; employees with a missing feature are reported."""
    store = latest_store_entry(spark, "attrition", data_dir)
    if store is None:
        attrition_job(spark, data_dir)
        store = latest_store_entry(spark, "attrition", data_dir)
    meta = json.loads(spark.read.json(f"{store}/meta").first()["meta"])
    stats = {c: tuple(v) for c, v in meta["stats"].items()}
    flags = flags_drop_first(meta["levels"])
    rows = with_attendance(repaired_staff(spark, data_dir), spark, data_dir)
    needed = NUMERIC + CATEGORICAL
    complete = F.lit(True)
    for c in needed:
        complete = complete & F.col(c).isNotNull()
    out = run_folder(spark, "attrition_scoring_job")
    write_table(rows.where(~complete).select(KEY), f"{out}/not_scored")
    encoded = add_flags(rows.where(complete).withColumns(scaled(NUMERIC, stats)), flags)
    p = probability(meta["terms"], meta["beta"])
    scored = encoded.select(KEY, p.alias("probability")).withColumn(
        "at_risk", F.col("probability") > F.lit(meta["cutoff"])
    )
    return write_table(scored, f"{out}/scores")


# --------------------------------------------------------------------------- SQL checks

ATTRITION_SPLIT_SQL = (
    staff._STAFF_SQL
    + """
, c AS (SELECT * FROM staff WHERE COLUMNS(*) IS NOT NULL),
u AS (SELECT employee_id, attrition,
        CAST(('0x' || substr(md5('44:' || CAST(employee_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u
      FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY attrition ORDER BY u, employee_id) AS rn,
        count(*) OVER (PARTITION BY attrition) AS n FROM u)
SELECT employee_id,
  CASE WHEN rn <= CASE WHEN 0.7 * n - floor(0.7 * n) = 0.5
                       THEN CASE WHEN floor(0.7 * n) % 2 = 0 THEN floor(0.7 * n) ELSE floor(0.7 * n) + 1 END
                       ELSE round(0.7 * n) END
       THEN 'train' ELSE 'test' END AS subset
FROM r
"""
)
