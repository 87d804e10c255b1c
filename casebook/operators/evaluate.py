"""Evaluation of scored tables: cutoff sweeps, confusion tables, gains, ROC.

All operators take any DataFrame with a score and a 0/1 label. A sweep over
G cutoffs is one pass that records, per row, how many cutoffs it exceeds;
the counts at every cutoff then follow from suffix sums over at most G + 1
rows. ROC and AUC use the per-score histogram with exact running sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.numeric import safe_ratio
from casebook.operators.ranking import cumulative_sums, deciles


def even_grid(lo: float, hi: float, points: int) -> list[float]:
    """``points`` evenly spaced values from ``lo`` to ``hi``, both ends exact."""
    if points == 1:
        return [float(lo)]
    step = (hi - lo) / (points - 1)
    out = [lo + i * step for i in range(points)]
    out[-1] = float(hi)
    return out


def cutoffs_exceeded(score: Column, grid: Sequence[float]) -> Column:
    """Number of grid values strictly below ``score`` (the grid must be ascending)."""
    lo, hi, n = grid[0], grid[-1], len(grid)
    values = F.array(*[F.lit(float(g)) for g in grid])
    if n == 1 or hi == lo:
        count = F.lit(0)
        for g in grid:
            count = count + F.when(score > F.lit(float(g)), 1).otherwise(0)
        return count
    step = (hi - lo) / (n - 1)
    guess = F.floor((score - F.lit(lo)) / F.lit(step)).cast("int") - 1
    base = F.greatest(F.least(guess, F.lit(n)), F.lit(0))
    count = base
    for t in range(3):
        at = base + t
        inside = at < F.lit(n)
        count = count + F.when(
            inside & (score > F.element_at(values, F.least(at, F.lit(n - 1)) + 1)), 1
        ).otherwise(0)
    return count


def cutoff_sweep(
    scored: DataFrame, score: str, label: str, grid: Sequence[float]
) -> DataFrame:
    """tp, fp, tn, fn at every cutoff; predicted positive when score > cutoff."""
    spark = scored.sparkSession
    n = len(grid)
    hist = (
        scored.select(
            cutoffs_exceeded(F.col(score).cast("double"), grid).alias("k"),
            F.col(label).cast("int").alias("y"),
        )
        .groupBy("k")
        .agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    )
    ks = spark.range(0, n + 1).select(F.col("id").cast("int").alias("k"))
    dense = ks.join(hist, "k", "left").fillna(0, subset=["pos", "neg"])
    # At most n + 1 rows: the window stays small.
    suffix = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = Window.partitionBy()
    counted = dense.select(
        "k",
        F.sum("pos").over(suffix).alias("above_pos"),
        F.sum("neg").over(suffix).alias("above_neg"),
        F.sum("pos").over(totals).alias("P"),
        F.sum("neg").over(totals).alias("N"),
    )
    gridf = spark.createDataFrame(
        [(i, float(c)) for i, c in enumerate(grid)], "cutoff_index int, cutoff double"
    )
    # Row at cutoff i counts the rows that exceed at least i + 1 cutoffs.
    return gridf.join(counted, F.col("k") == F.col("cutoff_index") + 1).select(
        "cutoff_index",
        "cutoff",
        F.col("above_pos").cast("bigint").alias("tp"),
        F.col("above_neg").cast("bigint").alias("fp"),
        (F.col("N") - F.col("above_neg")).cast("bigint").alias("tn"),
        (F.col("P") - F.col("above_pos")).cast("bigint").alias("fn"),
    )


def cutoff_metrics(sweep: DataFrame, fn_weight: float = 8.0, fp_weight: float = 2.0) -> DataFrame:
    P = F.col("tp") + F.col("fn")
    N = F.col("tn") + F.col("fp")
    total = P + N
    sens = safe_ratio(F.col("tp"), P)
    spec = safe_ratio(F.col("tn"), N)
    return sweep.select(
        "cutoff_index",
        "cutoff",
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        F.abs(sens - safe_ratio(F.col("fp"), N)).alias("ks"),
        safe_ratio(F.col("tp") + F.col("tn"), total).alias("accuracy"),
        safe_ratio(sens, safe_ratio(F.col("tp") + F.col("fp"), total)).alias("lift"),
        safe_ratio(F.lit(fn_weight) * F.col("fn") + F.lit(fp_weight) * F.col("fp"), total).alias(
            "cost"
        ),
    )


def choose_cutoffs(metrics: DataFrame, balance_gap: float = 0.01) -> DataFrame:
    """Cutoffs by maximum KS, maximum accuracy, minimum cost and balanced rates.

    The metrics table has one row per grid point, so its rows are read on the
    driver.
    """
    rows = sorted(metrics.collect(), key=lambda r: r["cutoff"])

    def pick(key, largest):
        cands = [r for r in rows if r[key] is not None]
        if not cands:
            return (None, None)
        best = max(r[key] for r in cands) if largest else min(r[key] for r in cands)
        first = next(r for r in cands if r[key] == best)
        return (first["cutoff"], best)

    out = [
        ("max_ks", *pick("ks", True)),
        ("max_accuracy", *pick("accuracy", True)),
        ("min_cost", *pick("cost", False)),
    ]
    gaps = [
        (r["cutoff"], abs(r["sensitivity"] - r["specificity"]))
        for r in rows
        if r["sensitivity"] is not None and r["specificity"] is not None
    ]
    close = [g for g in gaps if g[1] < balance_gap]
    if len(close) >= 2:
        out.append(("balanced", close[1][0], close[1][1]))
    elif gaps:
        smallest = min(g[1] for g in gaps)
        out.append(("balanced", next(g for g in gaps if g[1] == smallest)[0], smallest))
    else:
        out.append(("balanced", None, None))
    return metrics.sparkSession.createDataFrame(out, "rule string, cutoff double, value double")


def confusion_at(scored: DataFrame, score: Column, label: Column, cutoff: float) -> DataFrame:
    pred = score > F.lit(float(cutoff))
    y = label == 1
    return scored.agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(~pred & y).alias("fn"),
    ).withColumn(
        "accuracy",
        safe_ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")),
    ).withColumn("error_rate", F.lit(1.0) - F.col("accuracy"))


def gain_table(scored: DataFrame, order: Sequence[Column], label: str, buckets: int = 10) -> DataFrame:
    """Rows, positives, cumulative shares and signed KS per bucket of ``order``."""
    bucketed = deciles(scored.select(*[c for c in scored.columns]), order, buckets, "decile")
    per = bucketed.groupBy("decile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    )
    # Ten rows: the windows are tiny.
    run = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    out = per.select(
        "decile",
        "rows",
        "positives",
        safe_ratio(F.sum("positives").over(run), F.sum("positives").over(everything)).alias(
            "cum_positive_share"
        ),
        safe_ratio(F.sum("_neg").over(run), F.sum("_neg").over(everything)).alias(
            "cum_negative_share"
        ),
    )
    return out.withColumn("ks", F.col("cum_positive_share") - F.col("cum_negative_share"))


def score_histogram(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_curve(scored: DataFrame, score: str, label: str) -> DataFrame:
    """tpr and fpr at every distinct score (positive when score >= threshold), plus (null, 0, 0)."""
    hist = score_histogram(scored.where(F.col(score).isNotNull()), score, label)
    cum = cumulative_sums(hist, [F.desc("s")], ["pos", "neg"])
    totals = hist.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    from casebook.operators.ranking import attach_scalars

    points = attach_scalars(cum, totals).select(
        F.col("s").alias("threshold"),
        safe_ratio(F.col("cum_pos"), F.col("P")).alias("tpr"),
        safe_ratio(F.col("cum_neg"), F.col("N")).alias("fpr"),
    )
    spark = scored.sparkSession
    origin = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, tpr double, fpr double")
    return origin.unionByName(points)


def roc_auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Area under the ROC curve: trapezoids, i.e. P(positive outscores negative) with ties 1/2."""
    hist = score_histogram(scored.where(F.col(score).isNotNull()), score, label)
    cum = cumulative_sums(hist, [F.desc("s")], ["pos"])
    return cum.agg(
        safe_ratio(
            F.sum(F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / 2.0)),
            F.sum("pos").cast("double") * F.sum("neg"),
        ).alias("auc")
    )


def confusion_multiclass(pairs: DataFrame, actual: str, predicted: str) -> DataFrame:
    """k x k counts with per-class sensitivity and specificity, accuracy and kappa.

    Only the k x k count table is windowed and aggregated after the first pass.
    """
    counts = pairs.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    all_rows = Window.partitionBy()
    by_actual = Window.partitionBy("actual")
    correct = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0))
    pred_tot = counts.groupBy(F.col("predicted").alias("cls")).agg(F.sum("count").alias("pred_n"))
    act_tot = counts.groupBy(F.col("actual").alias("cls")).agg(F.sum("count").alias("act_n"))
    margins = act_tot.join(pred_tot, "cls", "full").fillna(0)
    chance = margins.agg(F.sum(F.col("act_n").cast("double") * F.col("pred_n")).alias("_pe_num"))
    from casebook.operators.ranking import attach_scalars

    enriched = counts.select(
        "*",
        F.sum("count").over(all_rows).alias("_n"),
        correct.over(all_rows).alias("_correct"),
        F.sum("count").over(by_actual).alias("_act_n"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0))
        .over(by_actual)
        .alias("_tp"),
    )
    enriched = enriched.join(
        margins.select(F.col("cls").alias("actual"), F.col("pred_n").alias("_pred_n")), "actual",
        "left",
    )
    enriched = attach_scalars(enriched, chance)
    n = F.col("_n").cast("double")
    acc = F.col("_correct") / n
    pe = F.col("_pe_num") / (n * n)
    # True negatives of class c: rows neither actually nor predicted c.
    tn = n - F.col("_act_n") - F.col("_pred_n") + F.col("_tp")
    return enriched.select(
        "actual",
        "predicted",
        "count",
        safe_ratio(F.col("_tp"), F.col("_act_n")).alias("sensitivity"),
        safe_ratio(tn, n - F.col("_act_n")).alias("specificity"),
        acc.alias("accuracy"),
        safe_ratio(acc - pe, F.lit(1.0) - pe).alias("kappa"),
    )
