"""Term-deposit campaign response study.

Telemarketing contacts are validated, trimmed of age and balance outliers,
their sparse job and month levels merged and their categories encoded. An
exact seeded 70/30 split feeds a VIF-pruned logistic model with a KS-chosen
cutoff, a random forest, and a logistic refit on the forest's six most
important predictors; the three are compared by test error. The evaluation
queries (sweeps, confusion, gains, ROC) run on a fixed stand-in score so
that their output is exact.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from casebook.functions.hashing import uniform_hash
from casebook.operators import evaluate
from casebook.operators.encode import add_flags, flags_drop_last, learn_levels, long_flags
from casebook.operators.forest import Forest, trained_forest
from casebook.operators.linear import moments_of, vif
from casebook.operators.logistic import LogisticData, probability
from casebook.operators.ranking import exact_split
from casebook.operators.stats import long_values, quantiles
from casebook.session import (
    latest_store_entry,
    mark_complete,
    new_store_entry,
    run_folder,
    write_table,
)
from casebook.sources import read_table
from casebook.sources.text import round_trip_text

NUMERIC = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
CATEGORICAL = [
    "job_new", "marital", "education", "default", "housing", "loan", "contact", "month_new",
    "poutcome",
]
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Sparse levels merged into groups.
JOB_GROUPS = {"cat1": ["admin.", "self-employed", "unknown"], "cat2": ["housemaid", "services"]}
MONTH_GROUPS = {"month1": ["jan", "jun", "nov"]}
SPLIT_SEED = 42
BASELINE_SEED = 46
TYPED_SCHEMA = StructType(
    [
        StructField("contact_id", LongType()),
        StructField("age", IntegerType()),
        StructField("job", StringType()),
        StructField("marital", StringType()),
        StructField("education", StringType()),
        StructField("default", StringType()),
        StructField("balance", IntegerType()),
        StructField("housing", StringType()),
        StructField("loan", StringType()),
        StructField("contact", StringType()),
        StructField("day", IntegerType()),
        StructField("month", StringType()),
        StructField("duration", IntegerType()),
        StructField("campaign", IntegerType()),
        StructField("pdays", IntegerType()),
        StructField("previous", IntegerType()),
        StructField("poutcome", StringType()),
        StructField("y", StringType()),
    ]
)


# --------------------------------------------------------------------------- frames


def load_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_contacts")


def validity(df: DataFrame):
    return (
        F.col("y").isin("yes", "no")
        & F.col("month").isin(*MONTHS)
        & (F.col("age") >= 0)
        & (F.col("duration") >= 0)
        & (F.col("campaign") >= 0)
    )


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "label", F.when(F.col("y") == "yes", 1).when(F.col("y") == "no", 0).cast("int")
    )


def column_stats_frame(df: DataFrame, columns=NUMERIC) -> DataFrame:
    moments = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("double").alias("v"),
                    )
                    for c in columns
                ]
            )
        ).alias("x")
    ).select("x.*").groupBy("column_name").agg(
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd")
    )
    qs = quantiles(long_values(df, columns), "value", [0.25, 0.75], ["column_name"])
    wide = qs.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"),
    )
    return moments.join(wide, "column_name").select(
        "column_name", "mean", "sd", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr")
    )


def outlier_filter_frame(df: DataFrame, columns=("age", "balance"), whisker: float = 1.5) -> DataFrame:
    """Rows strictly inside the IQR fences of each column, all fences from the input."""
    stats = {r["column_name"]: r for r in column_stats_frame(df, list(columns)).collect()}
    cond = F.lit(True)
    for c in columns:
        r = stats[c]
        lo, hi = r["q1"] - whisker * r["iqr"], r["q3"] + whisker * r["iqr"]
        cond = cond & (F.col(c) > F.lit(lo)) & (F.col(c) < F.lit(hi))
    return df.where(cond)


def merge_levels_frame(df: DataFrame) -> DataFrame:
    job = F.col("job")
    for name, members in JOB_GROUPS.items():
        job = F.when(F.col("job").isin(*members), F.lit(name)).otherwise(job)
    month = F.col("month")
    for name, members in MONTH_GROUPS.items():
        month = F.when(F.col("month").isin(*members), F.lit(name)).otherwise(month)
    return df.withColumn("job_new", job).withColumn("month_new", month)


def prepared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier-trimmed contacts with merged levels and a 0/1 label."""
    return with_label(merge_levels_frame(outlier_filter_frame(load_contacts(spark, data_dir))))


def split_frame(df: DataFrame, key: str = "contact_id", seed: int = SPLIT_SEED) -> DataFrame:
    return exact_split(df, uniform_hash(seed, F.col(key)), key, 0.7)


def scored_standin(contacts: DataFrame) -> DataFrame:
    """A fixed score with signal: longer calls respond more often."""
    return contacts.select(
        "contact_id",
        (F.col("y") == "yes").cast("int").alias("label"),
        (F.col("duration").cast("double") / (F.col("duration").cast("double") + 250.0)).alias(
            "score"
        ),
    )


# --------------------------------------------------------------------------- models


class CampaignData:
    """Prepared, split and encoded contacts, kept for repeated model passes."""

    def __init__(self, spark: SparkSession, data_dir: str):
        prepared = prepared_contacts(spark, data_dir)
        split = split_frame(prepared).checkpoint(eager=True)
        self.levels = learn_levels(split, CATEGORICAL)
        self.flags = flags_drop_last(self.levels)
        self.predictors = NUMERIC + [f for f, _, _ in self.flags]
        # Written once: later filters then start from a plain relation instead of
        # dozens of derived flag columns, which keeps planning cheap.
        encoded = add_flags(split, self.flags).checkpoint(eager=True)
        self.table = encoded
        self.train = encoded.where(F.col("subset") == "train")
        self.test = encoded.where(F.col("subset") == "test")

    def vif_prune(self, limit: float = 5.0) -> tuple[list[str], dict[str, float]]:
        m = moments_of(self.train, self.predictors, "label")
        kept = list(self.predictors)
        while True:
            vals = vif(m, kept)
            top = max(vals[t] for t in kept)
            if top < limit:
                return kept, vals
            ties = sorted(t for t in kept if vals[t] == top)
            kept.remove(ties[0])

    def logistic(self, predictors):
        data = LogisticData(self.train, "label", predictors)
        (fit,) = data.fit([predictors])
        return fit

    def ks_cutoff(self, fit) -> tuple[float, float]:
        scored = self.train.select(
            probability(fit.terms, fit.beta).alias("score"), F.col("label")
        )
        grid = [i / 99 for i in range(100)]
        metrics = evaluate.cutoff_metrics(evaluate.cutoff_sweep(scored, "score", "label", grid))
        choice = {r["rule"]: r for r in evaluate.choose_cutoffs(metrics).collect()}["max_ks"]
        return choice["cutoff"], choice["value"]

    def test_confusion(self, score_col, cutoff: float):
        return evaluate.confusion_at(self.test, score_col, F.col("label"), cutoff).first()

    def forest(self, trees: int = 500) -> Forest:
        return trained_forest(self.train, "contact_id", self.predictors, trees=trees)


def _confusion_row(row, n_test) -> dict:
    return {
        "tp": row["tp"], "fp": row["fp"], "tn": row["tn"], "fn": row["fn"],
        "error_rate": (row["fp"] + row["fn"]) / n_test if n_test else None,
    }


# --------------------------------------------------------------------------- queries


def campaign_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_job(spark, data_dir)["contacts"]


def ingest_job(spark: SparkSession, data_dir: str, out: str | None = None) -> dict:
    """Round-trip the contacts through ';'-separated text, validate, write the typed table."""
    out = out or run_folder(spark, "campaign_ingest")
    raw = load_contacts(spark, data_dir)
    back = round_trip_text(raw, f"{out}/export", sep=";", schema=TYPED_SCHEMA)
    ok = validity(back)
    quarantine = write_table(back.where(~ok | ok.isNull()), f"{out}/quarantine")
    contacts = write_table(with_label(back.where(ok)).drop("y"), f"{out}/contacts")
    return {"contacts": contacts, "quarantine": quarantine, "folder": out}


def campaign_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_stats_frame(load_contacts(spark, data_dir))


def campaign_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_filter_frame(load_contacts(spark, data_dir)).select(
        "contact_id", "age", "balance"
    )


def campaign_merge_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_contacts(spark, data_dir).select("contact_id", "job_new", "month_new")


def campaign_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_contacts(spark, data_dir)
    flags = flags_drop_last(learn_levels(prepared, CATEGORICAL))
    return long_flags(prepared, "contact_id", flags)


def campaign_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_frame(prepared_contacts(spark, data_dir)).select("contact_id", "subset")


def campaign_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    contacts = load_contacts(spark, data_dir)
    ys = sorted(r["y"] for r in contacts.select("y").distinct().collect() if r["y"] is not None)
    wide = contacts.groupBy("job").pivot("y", ys).count().fillna(0, subset=ys)
    return wide.unpivot(["job"], ys, "y", "contacts").select(
        "job", "y", F.col("contacts").cast("bigint")
    )


def logistic_score_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    contacts = load_contacts(spark, data_dir)
    xb = (
        F.lit(-3.0)
        + F.lit(0.004) * F.col("duration")
        + F.when(F.col("poutcome") == "success", F.lit(2.0)).otherwise(F.lit(0.0))
        + F.when(F.col("housing") == "yes", F.lit(-0.7)).otherwise(F.lit(0.0))
    )
    return contacts.select(
        "contact_id", xb.alias("xb"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-xb))).alias("probability")
    )


def _standin(spark, data_dir):
    return scored_standin(load_contacts(spark, data_dir))


STANDIN_GRID = [i / 99 for i in range(100)]


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.cutoff_sweep(_standin(spark, data_dir), "score", "label", STANDIN_GRID)


def cutoff_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.cutoff_metrics(cutoff_sweep(spark, data_dir))


def cutoff_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.choose_cutoffs(cutoff_metrics(spark, data_dir))


def confusion_binary(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    s = _standin(spark, data_dir)
    return evaluate.confusion_at(s, F.col("score"), F.col("label"), cutoff)


def gain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _standin(spark, data_dir)
    return evaluate.gain_table(s, [F.desc("score"), F.asc("contact_id")], "label")


def gain_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _standin(spark, data_dir).withColumn("u", uniform_hash(BASELINE_SEED, F.col("contact_id")))
    return evaluate.gain_table(s, [F.asc("u"), F.asc("contact_id")], "label")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_curve(_standin(spark, data_dir), "score", "label")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_auc(_standin(spark, data_dir), "score", "label")


def campaign_vif_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CampaignData(spark, data_dir)
    kept, vals = data.vif_prune()
    return spark.createDataFrame([(t, float(vals[t])) for t in kept], "predictor string, vif double")


def _fit_table(spark, fit) -> DataFrame:
    return spark.createDataFrame(
        [(r["term"], r["estimate"], r["std_error"], r["z"], r["p_value"]) for r in fit.table()],
        "term string, estimate double, std_error double, z double, p_value double",
    )


def campaign_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CampaignData(spark, data_dir)
    kept, _ = data.vif_prune()
    return _fit_table(spark, data.logistic(kept))


def campaign_ks_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CampaignData(spark, data_dir)
    kept, _ = data.vif_prune()
    fit = data.logistic(kept)
    cutoff, ks = data.ks_cutoff(fit)
    row = data.test_confusion(probability(fit.terms, fit.beta), cutoff)
    n = row["tp"] + row["fp"] + row["tn"] + row["fn"]
    c = _confusion_row(row, n)
    return spark.createDataFrame(
        [(cutoff, ks, c["tp"], c["fp"], c["tn"], c["fn"], c["error_rate"])],
        "cutoff double, train_ks double, tp bigint, fp bigint, tn bigint, fn bigint, error_rate double",
    )


def _forest_confusion(data: CampaignData, forest: Forest):
    """Test confusion by majority vote; as many votes for as against count as against."""
    return evaluate.confusion_at(forest.voted(data.test), F.col("votes"), F.col("label"), 0.5).first()


def campaign_forest(spark: SparkSession, data_dir: str, trees: int = 500) -> DataFrame:
    data = CampaignData(spark, data_dir)
    row = _forest_confusion(data, data.forest(trees))
    n = row["tp"] + row["fp"] + row["tn"] + row["fn"]
    pos = row["tp"] + row["fn"]
    majority = min(pos, n - pos) / n if n else None
    return spark.createDataFrame(
        [(row["tp"], row["fp"], row["tn"], row["fn"], (row["fp"] + row["fn"]) / n, majority)],
        "tp bigint, fp bigint, tn bigint, fn bigint, error_rate double, majority_error double",
    )


def campaign_top_features(spark: SparkSession, data_dir: str, trees: int = 500) -> DataFrame:
    data = CampaignData(spark, data_dir)
    ranked = data.forest(trees).importances()
    fit = data.logistic([p for p, _ in ranked[:6]])
    cutoff, _ = data.ks_cutoff(fit)
    test = data.test_confusion(probability(fit.terms, fit.beta), cutoff)
    counts = [test[c] for c in ("tp", "fp", "tn", "fn")]
    error = (test["fp"] + test["fn"]) / sum(counts) if sum(counts) else None
    write_table(
        spark.createDataFrame(
            [(cutoff, *counts, error)], "cutoff double, tp long, fp long, tn long, fn long, error_rate double"
        ),
        f"{run_folder(spark, 'campaign_top_features')}/top_six_test",
    )
    return spark.createDataFrame(
        [(p, i + 1, v, i < 6) for i, (p, v) in enumerate(ranked)],
        "predictor string, rank int, importance double, in_top_six boolean",
    )


def campaign_job(spark: SparkSession, data_dir: str, trees: int = 500) -> DataFrame:
    """Prepare, split, prune, fit the three models, compare test errors; save the models."""
    out = run_folder(spark, "campaign_job")
    ingest_job(spark, data_dir, f"{out}/ingest")
    data = CampaignData(spark, data_dir)
    write_table(data.table, f"{out}/prepared")
    write_table(data.table.select("contact_id", "subset"), f"{out}/split")
    kept, _ = data.vif_prune()
    logit = data.logistic(kept)
    cut, _ = data.ks_cutoff(logit)
    forest = data.forest(trees)
    ranked = forest.importances()
    top6 = [p for p, _ in ranked[:6]]
    logit6 = data.logistic(top6)
    cut6, _ = data.ks_cutoff(logit6)
    scores = data.test.select(
        "contact_id",
        "label",
        probability(logit.terms, logit.beta).alias("logistic_probability"),
        probability(logit6.terms, logit6.beta).alias("top_six_probability"),
    )
    votes = forest.voted(data.test).select("contact_id", "label", "votes")
    scored = scores.join(votes, ["contact_id", "label"])
    scored = write_table(
        scored.select(
            "contact_id", "label", "logistic_probability", "top_six_probability",
            F.col("votes").alias("forest_votes"),
        ),
        f"{out}/test_scores",
    )
    n = scored.count()
    rows = []
    for name, col, cutoff in (
        ("logistic", F.col("logistic_probability"), cut),
        ("forest", F.col("forest_votes"), 0.5),
        ("top_six_logistic", F.col("top_six_probability"), cut6),
    ):
        r = evaluate.confusion_at(scored, col, F.col("label"), cutoff).first()
        err = (r["fp"] + r["fn"]) / n if n else None
        rows.append((name, None if name == "forest" else cutoff, r["tp"], r["fp"], r["tn"], r["fn"],
                     err, None if err is None else 1.0 - err))
    store = new_store_entry(spark, "campaign", data_dir)
    meta = {
        "forest": forest.path,
        "levels": data.levels, "predictors": data.predictors, "logit_terms": logit.terms,
        "logit_beta": [float(b) for b in logit.beta], "cutoff": cut,
    }
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.json(f"{store}/meta")
    mark_complete(spark, store)
    result = spark.createDataFrame(
        rows,
        "model string, cutoff double, tp bigint, fp bigint, tn bigint, fn bigint, "
        "error_rate double, accuracy double",
    )
    return write_table(result, f"{out}/comparison")


def campaign_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every contact with the saved forest and logistic model; nothing is refit."""
    store = latest_store_entry(spark, "campaign", data_dir)
    if store is None:
        campaign_job(spark, data_dir)
        store = latest_store_entry(spark, "campaign", data_dir)
    meta = json.loads(spark.read.json(f"{store}/meta").first()["meta"])
    forest = Forest.load(spark, meta["forest"], meta["predictors"])
    flags = flags_drop_last(meta["levels"])
    contacts = add_flags(merge_levels_frame(load_contacts(spark, data_dir)), flags)
    contacts = contacts.fillna(0, subset=[f for f, _, _ in flags])
    p = probability(meta["logit_terms"], meta["logit_beta"])
    scored = forest.voted(contacts.withColumn("logistic_probability", p))
    out = run_folder(spark, "campaign_scoring_job")
    return write_table(
        scored.select(
            "contact_id",
            "logistic_probability",
            (F.col("logistic_probability") > F.lit(meta["cutoff"])).alias("logistic_yes"),
            (F.col("votes") > 0.5).alias("forest_yes"),
        ),
        f"{out}/scores",
    )


# --------------------------------------------------------------------------- SQL checks

_STATS_SQL = """
WITH l AS (
  UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CAST(balance AS DOUBLE) AS balance,
             CAST(day AS DOUBLE) AS day, CAST(duration AS DOUBLE) AS duration,
             CAST(campaign AS DOUBLE) AS campaign, CAST(pdays AS DOUBLE) AS pdays,
             CAST(previous AS DOUBLE) AS previous FROM bank_contacts)
  ON COLUMNS(*) INTO NAME column_name VALUE v),
s AS (SELECT column_name, avg(v) AS mean, stddev_samp(v) AS sd, quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.75) AS q3 FROM l GROUP BY 1)
"""

CAMPAIGN_COLUMN_STATS_SQL = _STATS_SQL + "SELECT column_name, mean, sd, q1, q3, q3 - q1 AS iqr FROM s"

_FILTERED_SQL = (
    _STATS_SQL
    + """
, f AS (
  SELECT b.* FROM bank_contacts b,
    (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s WHERE column_name = 'age') a,
    (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s WHERE column_name = 'balance') bb
  WHERE b.age > a.lo AND b.age < a.hi AND b.balance > bb.lo AND b.balance < bb.hi),
m AS (
  SELECT f.*,
    CASE WHEN job IN ('admin.', 'self-employed', 'unknown') THEN 'cat1'
         WHEN job IN ('housemaid', 'services') THEN 'cat2' ELSE job END AS job_new,
    CASE WHEN month IN ('jan', 'jun', 'nov') THEN 'month1' ELSE month END AS month_new
  FROM f)
"""
)

CAMPAIGN_OUTLIER_FILTER_SQL = _FILTERED_SQL + "SELECT contact_id, age, balance FROM f"

CAMPAIGN_MERGE_LEVELS_SQL = _FILTERED_SQL + "SELECT contact_id, job_new, month_new FROM m"

CAMPAIGN_SPLIT_SQL = (
    _FILTERED_SQL
    + """
, u AS (SELECT contact_id,
          CAST(('0x' || substr(md5('42:' || CAST(contact_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u
        FROM m)
SELECT contact_id,
  CASE WHEN row_number() OVER (ORDER BY u, contact_id) <= floor(0.7 * (SELECT count(*) FROM m))
       THEN 'train' ELSE 'test' END AS subset
FROM u
"""
)

CAMPAIGN_CROSSTAB_SQL = """
WITH j AS (SELECT DISTINCT job FROM bank_contacts), y AS (SELECT DISTINCT y FROM bank_contacts),
c AS (SELECT job, y, count(*) AS n FROM bank_contacts GROUP BY 1, 2)
SELECT j.job, y.y, CAST(COALESCE(c.n, 0) AS BIGINT) AS contacts
FROM j CROSS JOIN y LEFT JOIN c ON c.job IS NOT DISTINCT FROM j.job AND c.y = y.y
"""

LOGISTIC_SCORE_FIXED_SQL = """
SELECT contact_id,
  -3.0 + 0.004 * duration + CASE WHEN poutcome = 'success' THEN 2.0 ELSE 0.0 END
       + CASE WHEN housing = 'yes' THEN -0.7 ELSE 0.0 END AS xb,
  1.0 / (1.0 + exp(-(-3.0 + 0.004 * duration + CASE WHEN poutcome = 'success' THEN 2.0 ELSE 0.0 END
       + CASE WHEN housing = 'yes' THEN -0.7 ELSE 0.0 END))) AS probability
FROM bank_contacts
"""

_STANDIN_SQL = """
WITH s AS (SELECT contact_id, CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label,
             CAST(duration AS DOUBLE) / (CAST(duration AS DOUBLE) + 250.0) AS score
           FROM bank_contacts),
g AS (SELECT CAST(i AS INTEGER) AS cutoff_index, i / 99 AS cutoff FROM range(0, 100) t(i)),
sw AS (
  SELECT g.cutoff_index, g.cutoff,
    CAST(count(*) FILTER (WHERE s.score > g.cutoff AND label = 1) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE s.score > g.cutoff AND label = 0) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE s.score <= g.cutoff AND label = 0) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE s.score <= g.cutoff AND label = 1) AS BIGINT) AS fn
  FROM g, s GROUP BY 1, 2)
"""

CUTOFF_SWEEP_SQL = _STANDIN_SQL + "SELECT * FROM sw"

CUTOFF_METRICS_SQL = (
    _STANDIN_SQL
    + """
SELECT cutoff_index, cutoff,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
  abs(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END - CASE WHEN tn + fp > 0 THEN fp / (tn + fp) END) AS ks,
  (tp + tn) / (tp + tn + fp + fn) AS accuracy,
  CASE WHEN tp + fp > 0 AND tp + fn > 0 THEN (tp / (tp + fn)) / ((tp + fp) / (tp + tn + fp + fn)) END AS lift,
  (8.0 * fn + 2.0 * fp) / (tp + tn + fp + fn) AS cost
FROM sw
"""
)

CONFUSION_BINARY_SQL = """
WITH s AS (SELECT CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label,
             CAST(duration AS DOUBLE) / (CAST(duration AS DOUBLE) + 250.0) AS score FROM bank_contacts)
SELECT CAST(count(*) FILTER (WHERE score > 0.5 AND label = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE score > 0.5 AND label = 0) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS BIGINT) AS fn,
  count(*) FILTER (WHERE (score > 0.5) = (label = 1)) / count(*) AS accuracy,
  1 - count(*) FILTER (WHERE (score > 0.5) = (label = 1)) / count(*) AS error_rate
FROM s
"""

_GAIN_SQL = """
WITH s AS (SELECT contact_id, CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label,
             CAST(duration AS DOUBLE) / (CAST(duration AS DOUBLE) + 250.0) AS score,
             CAST(('0x' || substr(md5('46:' || CAST(contact_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u
           FROM bank_contacts),
r AS (SELECT *, row_number() OVER (ORDER BY {order}) - 1 AS i, count(*) OVER () AS n FROM s),
d AS (SELECT CAST(floor(10 * i / n) + 1 AS INTEGER) AS decile, count(*) AS rows,
        count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negs
      FROM r GROUP BY 1)
SELECT decile, CAST(rows AS BIGINT) AS rows, CAST(positives AS BIGINT) AS positives,
  sum(positives) OVER (ORDER BY decile) / sum(positives) OVER () AS cum_positive_share,
  sum(negs) OVER (ORDER BY decile) / sum(negs) OVER () AS cum_negative_share,
  sum(positives) OVER (ORDER BY decile) / sum(positives) OVER ()
    - sum(negs) OVER (ORDER BY decile) / sum(negs) OVER () AS ks
FROM d
"""

GAIN_TABLE_SQL = _GAIN_SQL.replace("{order}", "score DESC, contact_id")
GAIN_BASELINE_SQL = _GAIN_SQL.replace("{order}", "u, contact_id")

ROC_CURVE_SQL = """
WITH s AS (SELECT CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label,
             CAST(duration AS DOUBLE) / (CAST(duration AS DOUBLE) + 250.0) AS score FROM bank_contacts),
h AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY 1)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS tpr, 0.0 AS fpr
UNION ALL
SELECT score, sum(pos) OVER (ORDER BY score DESC) / sum(pos) OVER (),
  sum(neg) OVER (ORDER BY score DESC) / sum(neg) OVER () FROM h
"""

ROC_AUC_SQL = """
WITH s AS (SELECT CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label,
             CAST(duration AS DOUBLE) / (CAST(duration AS DOUBLE) + 250.0) AS score FROM bank_contacts),
h AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY 1),
c AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS cpos FROM h)
SELECT sum(neg * (cpos - pos + pos / 2.0)) / (sum(pos) * sum(neg)) AS auc FROM c
"""
