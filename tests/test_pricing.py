import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from casebook.operators.linear import aic_of
from casebook.plans import pricing
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("car_brand_cleanup", "CAR_BRAND_CLEANUP_SQL"),
    ("car_percentile_profile", "CAR_PERCENTILE_PROFILE_SQL"),
    ("car_cap_outliers", "CAR_CAP_OUTLIERS_SQL"),
    ("car_encoding", "CAR_ENCODING_SQL"),
    ("price_scatter_bins", "PRICE_SCATTER_BINS_SQL"),
    ("holdout_r2", "HOLDOUT_R2_SQL"),
]


@pytest.mark.parametrize("func,sql", CASES)
def test_matches_sql(spark, sf001, func, sql):
    assert_same(getattr(pricing, func)(spark, sf001), getattr(pricing, sql), sf001)


def test_ingest_round_trip_changes_nothing(spark, sf0001):
    got = pricing.car_ingest(spark, sf0001).toPandas().sort_values("car_ID").reset_index(drop=True)
    raw = pd.read_parquet(f"{sf0001}/car_listings.parquet").sort_values("car_ID")
    raw = raw.reset_index(drop=True)
    assert list(got.columns) == list(pricing.CAR_TYPES)
    for c in got.columns:
        if got[c].dtype.kind == "f":
            assert np.allclose(got[c].values, raw[c].values.astype(float))
        else:
            assert (got[c].astype(str).values == raw[c].astype(str).values).all(), c


def test_ingest_quarantines_bad_rows(spark, sf0001, tmp_path):
    # Made-up faults: one car lacks a price, two share an id.
    cars = pd.read_parquet(f"{sf0001}/car_listings.parquet").head(6).copy()
    cars.loc[0, "price"] = None
    cars.loc[2, "car_ID"] = cars.loc[1, "car_ID"]
    folder = tmp_path / "cars"
    folder.mkdir()
    cars.to_parquet(folder / "car_listings.parquet")
    got = pricing.ingest_job(spark, str(folder), str(tmp_path / "out"))
    kept = sorted(r["car_ID"] for r in got["cars"].collect())
    bad = got["quarantine"].count()
    assert bad == 3
    assert kept == sorted(cars.car_ID.iloc[[3, 4, 5]].tolist())


def _design_frame(spark, data_dir):
    design = pricing.CarDesign(pricing.load_cars(spark, data_dir))
    return design, design.table.toPandas()


def test_ols_matches_numpy(spark, sf001):
    design, table = _design_frame(spark, sf001)
    got = {r["term"]: r for r in pricing.price_ols(spark, sf001).collect()}
    kept = [t for t in design.predictors if got[t]["estimate"] is not None]
    x = np.column_stack([np.ones(len(table)), table[kept].values.astype(float)])
    y = table.price.values.astype(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.linalg.matrix_rank(x) == x.shape[1]
    est = np.array([got["(Intercept)"]["estimate"]] + [got[t]["estimate"] for t in kept])
    assert np.allclose(est, beta, rtol=1e-6, atol=1e-6)
    rss = float(((y - x @ beta) ** 2).sum())
    stats = pricing.price_fit_stats(spark, sf001).first()
    assert math.isclose(stats["rss"], rss, rel_tol=1e-7)
    assert stats["rank"] == len(kept) + 1


def test_aliased_terms_follow_rotor_engines(spark, sf001):
    got = {r["predictor"]: r for r in pricing.price_aliased_terms(spark, sf001).collect()}
    if "enginetyperotor" in got and "cylindernumbertwo" in got:
        assert got["enginetyperotor"]["aliased"]
        assert "cylindernumbertwo" in got["enginetyperotor"]["depends_on"]
    for r in got.values():
        assert r["aliased"] or r["depends_on"] == []


def test_aic_of_a_candidate_equals_that_of_its_fit(spark, sf0001):
    m = pricing.CarDesign(pricing.load_cars(spark, sf0001)).moments()
    for terms in ([], m.names[:1], m.names[:12], m.names):
        assert math.isclose(aic_of(m, terms), pricing.ols(m, terms).aic, rel_tol=1e-9)


def test_vif_at_least_one(spark, sf001):
    assert all(r["vif"] >= 1 - 1e-9 for r in pricing.price_vif(spark, sf001).collect())


def test_stepwise_does_not_raise_aic(spark, sf001):
    rows = pricing.price_stepwise_aic(spark, sf001).collect()
    full = pricing.price_fit_stats(spark, sf001).first()["aic"]
    assert rows[0]["final_aic"] <= full + 1e-9
    assert len({r["final_aic"] for r in rows}) == 1


def _loess_brute(x, r, grid, span):
    n = len(x)
    k = math.ceil(span * n - 1e-9)
    out = []
    for g in grid:
        d = np.abs(x - g)
        reach = np.sort(d)[k - 1]
        w = np.where(d < reach, (1 - (d / reach) ** 3) ** 3, 0.0)
        t = x - g
        a = np.column_stack([np.ones(n), t, t * t])
        coef = np.linalg.lstsq(a * np.sqrt(w)[:, None], r * np.sqrt(w), rcond=None)[0]
        out.append(coef[0])
    return np.array(out)


def test_residual_trend_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.uniform(0, 100, 300), 1)
    x[:20] = 50.0  # a run of tied prices
    r = np.sin(x / 15) * 100 + rng.normal(0, 5, 300)
    rows = [(float(a), float(b)) for a, b in zip(x, r)] + [(None, 1.0), (3.0, None)]
    df = spark.createDataFrame(rows, "price double, residual double")
    got = pricing.residual_trend_frame(df, "price", "residual", points=12).toPandas()
    grid = np.linspace(x.min(), x.max(), 12)
    want = _loess_brute(x, r, grid, 0.75)
    assert np.allclose(got.sort_values("grid_index").price.values, grid)
    assert np.allclose(got.sort_values("grid_index").trend.values, want, rtol=1e-6, atol=1e-6)


def _u(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 4294967296.0


def test_repeated_holdout_samples_match_brute_force(spark, sf0001):
    design = pricing.CarDesign(pricing.load_cars(spark, sf0001))
    m = design.moments()
    fit = pricing.ols(m, design.predictors[:5])
    got = pricing.repeated_holdout_frame(design, fit, seeds=[1, 2, 3]).toPandas()
    table = design.table.toPandas()
    pred = np.full(len(table), fit.estimates["(Intercept)"])
    for t in fit.terms[1:]:
        pred = pred + table[t].values.astype(float) * fit.estimates[t]
    n = len(table)
    for seed in (1, 2, 3):
        order = sorted(range(n), key=lambda i: (_u(seed, table.car_ID.iloc[i]), table.car_ID.iloc[i]))
        sample = order[math.floor(0.7 * n + 1e-9):]
        a, p = table.price.values[sample], pred[sample]
        r2 = np.corrcoef(a, p)[0, 1] ** 2
        row = got[got.seed == seed].iloc[0]
        assert row["rows"] == len(sample)
        assert math.isclose(row["r2"], r2, rel_tol=1e-9)


def test_holdout_r2_in_unit_interval(spark, sf0001):
    for r in pricing.price_holdout_r2(spark, sf0001).collect():
        assert 0 <= r["test_r2"] <= 1


def test_split_is_seventy_percent(spark, sf001):
    design = pricing.CarDesign(pricing.load_cars(spark, sf001))
    split = pricing.split_cars(design.table).groupBy("subset").count().toPandas()
    n = int(split["count"].sum())
    assert int(split[split.subset == "train"]["count"].iloc[0]) == math.floor(0.7 * n)
    sql = duckdb_frame("SELECT count(*) AS n FROM car_listings", sf001)
    assert int(sql.n.iloc[0]) == n


def test_saved_model_prices_all_cars_as_the_study_did(spark, sf0001):
    pricing.pricing_job(spark, sf0001)
    priced = pricing.price_scoring_job(spark, sf0001).toPandas().set_index("car_ID")
    cars = pricing.load_cars(spark, sf0001)
    listed = cars.toPandas().set_index("car_ID").price
    assert np.allclose(listed[priced.index] - priced.predicted_price, priced.residual)
    design = pricing.CarDesign(cars)
    fit = pricing.holdout_models(design)["no_brand"]["fit"]
    want = design.table.select("car_ID", pricing.prediction(fit.terms, fit.estimates).alias("p")).toPandas().set_index("car_ID").p
    assert np.allclose(want[priced.index], priced.predicted_price)
    caps = pricing.capped_at(cars, {"horsepower": 100.0}).toPandas().horsepower
    assert caps.max() == 100.0
