"""Operators on small rows that each test builds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.operators.clustering import multi_kmeans
from casebook.operators.moments import _emit, right_sized, sum_partials
from casebook.operators.stats import quantiles, tukey_hinges


def test_quantiles_when_one_value_holds_most_rows(spark):
    rng = np.random.default_rng(3)
    rows = [("a", -1.0)] * 900 + [("a", float(v)) for v in rng.normal(size=100)] + [("b", 2.0), ("b", None), ("b", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.0, 0.05, 0.5, 0.93, 0.999, 1.0]
    got = {(r["g"], r["p"]): r["quantile"] for r in quantiles(df, "v", probs, ["g"]).collect()}
    assert len(got) == 12
    for g in "ab":
        values = [v for k, v in rows if k == g and v is not None]
        for p in probs:
            assert got[g, p] == pytest.approx(np.quantile(values, p), abs=1e-12)
    low, high, n = tukey_hinges(df.where("g = 'a'"), "v")
    assert (low, n) == (-1.0, 1000) and high == -1.0


def test_quantiles_of_no_rows(spark):
    empty = spark.createDataFrame([], "v double")
    assert quantiles(empty, "v", [0.5]).count() == 0


def test_kmeans_finds_small_far_groups_and_reports_its_own_error(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0.0, 0.0], [50.0, 0.0], [0.0, 50.0]])
    x = np.vstack([rng.normal(c, 1, (n, 2)) for c, n in zip(centres, (3000, 5, 5))])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "id long, a double, b double")
    for max_iter in (1, 50):
        (run,) = multi_kmeans(df, ["a", "b"], [3], starts=5, max_iter=max_iter, key="id")
        d2 = ((x[:, None] - run.centres[None]) ** 2).sum(2).min(1)
        assert run.wss == pytest.approx(d2.sum())
        assert sorted(run.sizes) == [5, 5, 3000]


def test_kmeans_with_fewer_different_rows_than_clusters(spark):
    df = spark.range(20).select("id", (F.col("id") % 2).cast("double").alias("a"))
    (run,) = multi_kmeans(df, ["a"], [4], starts=2, key="id")
    assert run.wss == 0 and sorted(run.sizes) == [10, 10]


def test_large_design_tables_use_all_tasks(spark):
    rows = spark.range(1000).coalesce(1)
    spread = right_sized(rows, 20_000)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread.count() == 1000
    assert right_sized(spark.range(1000), 10).rdd.getNumPartitions() == 1


def test_driver_receives_one_long_vector(spark, monkeypatch):
    rows, received = spark.range(0, 40, 1, 4), []
    to_arrow = type(rows).toArrow

    def counted(df):
        received.append(to_arrow(df))
        return received[-1]

    def run(batches):
        yield _emit(np.full(10_000, float(sum(b.num_rows for b in batches))))

    monkeypatch.setattr(type(rows), "toArrow", counted)
    assert (sum_partials(rows, run, 10_000) == 40).all()
    assert sum(t.num_rows for t in received) == 10_000
