"""Exact order statistics and descriptive statistics.

Quantiles interpolate linearly between order statistics at the 0-based
position ``(n - 1) p``. They are computed from running counts over the distinct
values, which are spread over tasks; no task ever holds all distinct values of
a column, as an exact ``percentile`` aggregate would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.ranking import attach_scalars, cumulative_sums


def long_values(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` to ``(*keys, column_name, value double)``."""
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(keys), list(columns), "column_name", "value"
    )


def _value_ranks(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """``(*by, _value, _from, _to, _size)``: the 0-based ranks each distinct value takes in its group.

    Equal values are counted before anything is sorted, so a value that holds
    most of the rows is one row here. Nulls are left out.
    """
    counts = (
        df.select(*by, F.col(value).cast("double").alias("_value"))
        .where(F.col("_value").isNotNull())
        .groupBy(*by, "_value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    summed = cumulative_sums(counts, [*by, "_value"], ["_n"], "_upto")
    groups = summed.groupBy(*by).agg(
        F.min(F.col("_upto_n") - F.col("_n")).alias("_start"), F.sum("_n").alias("_size")
    )
    # One row per group: broadcast.
    joined = summed.join(F.broadcast(groups), list(by)) if by else attach_scalars(summed, groups)
    end = F.col("_upto_n") - F.col("_start")
    return joined.select(*by, "_value", (end - F.col("_n")).alias("_from"), end.alias("_to"), "_size")


def _holds(rank: Column) -> Column:
    return (rank >= F.col("_from")) & (rank < F.col("_to"))


def quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``by`` group, nulls left out.

    Returns ``(*by, p, quantile)``, one row per group and probability. The
    groups should be few (columns, classes).
    """
    last = F.col("_size") - 1

    def spot(p: Column) -> Column:
        return last.cast("double") * p

    def low(p: Column) -> Column:
        return F.least(F.floor(spot(p) + F.lit(1e-9)).cast("long"), last)

    def high(p: Column) -> Column:
        return F.least(low(p) + 1, last)

    wanted = F.array(*[F.lit(float(p)) for p in probs])
    p = F.col("p")
    found = (
        _value_ranks(df, value, by)
        .select("*", F.explode(F.filter(wanted, lambda q: _holds(low(q)) | _holds(high(q)))).alias("p"))
        .groupBy(*by, "p")
        .agg(
            F.max(F.when(_holds(low(p)), F.col("_value"))).alias("_low"),
            F.max(F.when(_holds(high(p)), F.col("_value"))).alias("_high"),
            F.max(F.greatest(spot(p) - low(p), F.lit(0.0))).alias("_share"),
        )
    )
    between = F.col("_low") + F.col("_share") * (F.col("_high") - F.col("_low"))
    return found.select(*by, "p", between.alias("quantile"))


def order_statistics(df: DataFrame, value: str, ranks: Sequence[int]) -> DataFrame:
    """``(rank, value)`` at the given 0-based ascending ranks."""
    wanted = F.array(*[F.lit(int(r)).cast("long") for r in ranks])
    return _value_ranks(df, value, ()).select(
        F.explode(F.filter(wanted, _holds)).alias("rank"), F.col("_value").alias("value")
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Box-plot statistics per group: n, q1, median, q3, whiskers, outlier count.

    Whiskers are the most extreme values inside the 1.5-IQR fences; outliers
    are the values outside them.
    """
    qs = quantiles(df, value, [0.25, 0.5, 0.75], by)
    wide = qs.groupBy(*by).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"),
    )
    fences = wide.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lo", F.col("q1") - 1.5 * F.col("_iqr")
    ).withColumn("_hi", F.col("q3") + 1.5 * F.col("_iqr"))
    v = F.col(value).cast("double")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    # One row per group: broadcast.
    tallies = (
        df.where(F.col(value).isNotNull())
        .join(F.broadcast(fences.select(*by, "_lo", "_hi")), list(by))
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.when(inside, v)).alias("whisker_low"),
            F.max(F.when(inside, v)).alias("whisker_high"),
            F.count_if(~inside).alias("outliers"),
        )
    )
    return fences.join(tallies, list(by)).select(
        *by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def tukey_hinges(df: DataFrame, value: str) -> tuple[float, float, int]:
    """Lower and upper hinge of ``value`` and the row count.

    Depth ``d = floor((n + 3) / 2) / 2``; each hinge averages the values at
    ranks ``floor(d)`` and ``ceil(d)`` (1-based) from its end.
    """
    n = df.where(F.col(value).isNotNull()).count()
    if n == 0:
        return (float("nan"), float("nan"), 0)
    d = ((n + 3) // 2) / 2.0
    import math

    lo_ranks = {math.floor(d) - 1, math.ceil(d) - 1}
    hi_ranks = {n - math.floor(d), n - math.ceil(d)}
    ranks = sorted(lo_ranks | hi_ranks)
    got = {r["rank"]: r["value"] for r in order_statistics(df, value, ranks).collect()}
    lower = sum(got[r] for r in (math.floor(d) - 1, math.ceil(d) - 1)) / 2.0
    upper = sum(got[r] for r in (n - math.floor(d), n - math.ceil(d))) / 2.0
    return (lower, upper, n)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation; null when either side is constant."""
    return F.try_divide(
        F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)
    )
