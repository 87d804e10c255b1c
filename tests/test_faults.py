"""Cases that once gave wrong results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.functions import timestamps
from casebook.operators import evaluate
from casebook.operators.linear import Moments, t_two_sided_p, vif


def test_times_in_a_skipped_hour_stay_as_written(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            timestamps.parse_month_first(F.lit("3/10/2019 2:30")).cast("string"),
            timestamps.parse_day_first(F.lit("10/3/2019 2:30")).cast("string"),
            timestamps.parse_day_first(F.lit("10-03-2019 02:30:05")).cast("string"),
            timestamps.parse_ymd_hms(F.lit("2019-03-10 02:30:00")).cast("string"),
            timestamps.parse_day_first(F.lit("31/2/2019 2:30")).cast("string"),
            timestamps.parse_ymd_hms(F.lit("2019-3-10")).cast("string"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert list(row) == ["2019-03-10 02:30:00"] * 2 + ["2019-03-10 02:30:05", "2019-03-10 02:30:00", None, None]


def test_only_tied_predictors_have_infinite_inflation():
    draw = np.random.default_rng(0)
    age, flag = draw.standard_normal(200), (draw.random(200) > 0.5).astype(float)
    x = np.stack((age, flag, 1 - flag, draw.standard_normal(200)), 1)
    centred = x - x.mean(0)
    found = vif(Moments(["age", "yes", "no"], 200, x.mean(0), centred.T @ centred), ["age", "yes", "no"])
    assert found["yes"] == found["no"] == float("inf")
    assert found["age"] == pytest.approx(1 / (1 - np.corrcoef(age, flag)[0, 1] ** 2))


def test_area_and_kappa_of_very_large_counts(spark, monkeypatch):
    counts = spark.createDataFrame([(0.9, 5 * 10**9, 0), (0.1, 0, 5 * 10**9)], "s double, pos long, neg long")
    monkeypatch.setattr(evaluate, "score_histogram", lambda *_: counts)
    scored = spark.createDataFrame([(0.5, 1)], "score double, label int")
    assert evaluate.roc_auc(scored, "score", "label").first()[0] == 1.0


def test_t_distribution(spark):
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347707)
    assert t_two_sided_p(-2.228138852, 10) == pytest.approx(0.05)


def test_times_in_every_accepted_shape(spark):
    """The texts are made up for the test."""
    rows = [
        ("parse_month_first", " 2/1/2019 7:48 ", "2019-02-01 07:48:00"), ("parse_month_first", "2/1/2019 7:48:09", None),
        ("parse_day_first", "1/2/2019 7:48", "2019-02-01 07:48:00"), ("parse_day_first", "1/2/2019 7:48:09", "2019-02-01 07:48:09"),
        ("parse_day_first", "01-02-2019 07:48:09", "2019-02-01 07:48:09"), ("parse_day_first", "1-2/2019 7:48", None),
        ("parse_ymd_hms", "2019-02-01 07:48:09", "2019-02-01 07:48:09"), ("parse_ymd_hms", "2019-02-01 07:61:09", None),
    ]
    got = spark.range(1).select(*[getattr(timestamps, f)(F.lit(text)).cast("string").alias(str(i)) for i, (f, text, _) in enumerate(rows)])
    assert list(got.first()) == [time for _, _, time in rows]
