"""Car price modelling study.

Car listings arrive as headered text. The study cleans brand names, caps
the upper tails of a few columns, encodes categories as 0/1 flags and
chooses least-squares price models on a 70% training split: first by
stepwise AIC, then by dropping terms on VIF and p-value. Holdout R² is
compared with and without brand flags, and the model without brand is
re-scored on 100 seeded samples.

Every fit is solved from one cross-product pass over the rows
(``operators.linear``), so model selection never rescans the data; only
scoring, splitting and sampling run over rows again.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from casebook.functions.hashing import uniform_hash
from casebook.functions.numeric import cap_upper
from casebook.operators.encode import add_flags, flags_drop_first, learn_levels, long_flags
from casebook.operators.linear import (
    OlsFit,
    alias_scan,
    backward_eliminate,
    moments_of,
    ols,
    stepwise_aic,
    vif,
)
from casebook.operators.ranking import attach_scalars, exact_split
from casebook.operators.stats import long_values, quantiles
from casebook.session import latest_store_entry, mark_complete, new_store_entry, run_folder, write_table
from casebook.sources import read_table
from casebook.sources.text import round_trip_text

KEY = "car_ID"
RESPONSE = "price"
# Column types of the typed car table.
CAR_TYPES = {
    "car_ID": LongType(), "symboling": IntegerType(), "CarName": StringType(),
    "fueltype": StringType(), "aspiration": StringType(), "doornumber": StringType(),
    "carbody": StringType(), "drivewheel": StringType(), "enginelocation": StringType(),
    "wheelbase": DoubleType(), "carlength": DoubleType(), "carwidth": DoubleType(),
    "carheight": DoubleType(), "curbweight": IntegerType(), "enginetype": StringType(),
    "cylindernumber": StringType(), "enginesize": IntegerType(), "fuelsystem": StringType(),
    "boreratio": DoubleType(), "stroke": DoubleType(), "compressionratio": DoubleType(),
    "horsepower": IntegerType(), "peakrpm": IntegerType(), "citympg": IntegerType(),
    "highwaympg": IntegerType(), "price": DoubleType(),
}
NUMERIC = [
    "wheelbase", "carlength", "carwidth", "carheight", "curbweight", "enginesize", "boreratio",
    "stroke", "compressionratio", "horsepower", "peakrpm", "citympg", "highwaympg", "price",
]
PREDICTOR_NUMERIC = [c for c in NUMERIC if c != RESPONSE]
CATEGORICAL = [
    "brand", "fueltype", "aspiration", "doornumber", "carbody", "drivewheel", "enginelocation",
    "enginetype", "cylindernumber", "fuelsystem",
]
# Known misspelt brand names and their corrections (whole values only).
BRAND_FIXES = {
    "mardan": "marden",
    "kestrel": "kestral",
    "tavorr": "tavor",
    "Norvik": "norvik",
    "vx": "vexa",
}
# Upper-tail caps: column -> percentile of its own values.
CAPS = {
    "enginesize": 98,
    "compressionratio": 90,
    "horsepower": 99,
    "peakrpm": 99,
    "citympg": 99,
}
SPLIT_SEED = 43
RESAMPLE_SEEDS = range(1, 101)
TREND_GRID = 50
TREND_SPAN = 0.75
SCATTER_BINS = 20


# --------------------------------------------------------------------------- frames


def load_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def brand_column(name: Column, fixes: dict[str, str] = BRAND_FIXES) -> Column:
    """Text before the first space of the name (all of it without a space), then corrected."""
    raw = F.substring_index(name, " ", 1)
    if not fixes:
        return raw
    table = F.create_map(*[F.lit(x) for kv in fixes.items() for x in kv])
    return F.coalesce(F.element_at(table, raw), raw)


def with_brand(cars: DataFrame, fixes: dict[str, str] = BRAND_FIXES) -> DataFrame:
    return cars.withColumn("brand", brand_column(F.col("CarName"), fixes))


def percentile_profile_frame(cars: DataFrame, columns=NUMERIC) -> DataFrame:
    probs = [p / 100 for p in range(101)]
    qs = quantiles(long_values(cars, list(columns)), "value", probs, ["column_name"])
    # 101 rows per column: a per-column window is tiny.
    from pyspark.sql import Window

    w = Window.partitionBy("column_name").orderBy("pct")
    return qs.select(
        "column_name", F.round(F.col("p") * 100).cast("int").alias("pct"),
        F.col("quantile").alias("value"),
    ).withColumn("jump", F.col("value") - F.lag("value").over(w))


def cap_values(cars: DataFrame, caps: dict[str, int] = CAPS) -> tuple[DataFrame, dict[str, float]]:
    """Replace values above each column's cap percentile by the cap; caps come first."""
    cols = list(caps)
    long = long_values(cars, cols)
    wanted = quantiles(long, "value", sorted({caps[c] / 100 for c in cols}),
                       ["column_name"]).collect()
    limit = {}
    for r in wanted:
        c = r["column_name"]
        if abs(r["p"] - caps[c] / 100) < 1e-12:
            limit[c] = float(r["quantile"])
    return capped_at(cars, limit), limit


def capped_at(cars: DataFrame, limits: dict[str, float]) -> DataFrame:
    return cars.withColumns({c: cap_upper(F.col(c).cast("double"), limit) for c, limit in limits.items()})


def risk_bands(cars: DataFrame) -> DataFrame:
    return cars.withColumns(
        {
            "moderate_risk": F.col("symboling").isin(0, 1).cast("int"),
            "high_risk": F.col("symboling").isin(2, 3).cast("int"),
        }
    )


class CarDesign:
    """Capped, branded, encoded cars with their flag lists, ready for fitting."""

    def __init__(self, cars: DataFrame, fixes=BRAND_FIXES, caps=CAPS):
        branded = with_brand(cars, fixes)
        capped, self.caps = cap_values(branded, caps)
        self.levels = learn_levels(capped, CATEGORICAL)
        self.flags = flags_drop_first(self.levels)
        self.brand_flags = sorted(f for f, c, _ in self.flags if c == "brand")
        other = [f for f, c, _ in self.flags if c != "brand"]
        self.predictors = sorted(PREDICTOR_NUMERIC + ["moderate_risk", "high_risk"] + other)
        self.with_brand_predictors = sorted(self.predictors + self.brand_flags)
        self.table = add_flags(risk_bands(capped), self.flags).checkpoint(eager=True)

    def moments(self, rows: DataFrame | None = None, brand: bool = False):
        cols = self.with_brand_predictors if brand else self.predictors
        return moments_of(self.table if rows is None else rows, cols, RESPONSE)


def encoding_frame(cars: DataFrame, fixes=BRAND_FIXES) -> DataFrame:
    branded = risk_bands(with_brand(cars, fixes))
    flags = flags_drop_first(learn_levels(branded, CATEGORICAL))
    bands = [("moderate_risk", None, None), ("high_risk", None, None)]
    coded = long_flags(branded, KEY, flags)
    extra = branded.select(
        KEY,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("feature"), F.col(name).alias("value"))
                    for name, _, _ in bands
                ]
            )
        ).alias("f"),
    ).select(KEY, "f.feature", F.col("f.value").cast("int").alias("value"))
    return coded.unionByName(extra)


def prediction(terms: Sequence[str], estimates: dict[str, float]) -> Column:
    """Fitted value as a column expression; the intercept is the first of the terms."""
    out = F.lit(estimates[terms[0]])
    for t in terms[1:]:
        out = out + F.col(t).cast("double") * F.lit(estimates[t])
    return out


def coefficient_frame(spark: SparkSession, fit: OlsFit, candidates=None) -> DataFrame:
    names = ["(Intercept)"] + list(candidates if candidates is not None else fit.terms[1:])
    rows = []
    for t in names:
        if t in fit.estimates:
            rows.append((t, fit.estimates[t], fit.std_errors[t], fit.t_values[t], fit.p_values[t]))
        else:
            rows.append((t, None, None, None, None))
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t_value double, p_value double"
    )


def r2_summary(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """rows, squared Pearson correlation, mean residual and RMSE of predictions."""
    a, p = actual.cast("double"), predicted.cast("double")
    return df.select(a.alias("_a"), p.alias("_p")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.pow(F.corr("_a", "_p"), 2).alias("r2"),
        F.avg(F.col("_a") - F.col("_p")).alias("mean_residual"),
        F.sqrt(F.avg(F.pow(F.col("_a") - F.col("_p"), 2))).alias("rmse"),
    )


def split_cars(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return exact_split(df, uniform_hash(seed, F.col(KEY)), KEY, 0.7)


def select_model(m, candidates, p_limit=0.05, vif_limit=2.0):
    """Stepwise AIC from the non-aliased candidates, then backward elimination."""
    kept, _ = alias_scan(m, candidates)
    chosen, aic = stepwise_aic(m, kept, kept)
    final, steps = backward_eliminate(m, chosen, p_limit, vif_limit)
    return {"candidates": kept, "stepwise": chosen, "stepwise_aic": aic, "final": final,
            "steps": steps, "fit": ols(m, final)}


def holdout_models(design: CarDesign) -> dict:
    """Select and fit both variants on the training split; score the test rows."""
    split = split_cars(design.table).checkpoint(eager=True)
    train = split.where(F.col("subset") == "train")
    test = split.where(F.col("subset") == "test")
    out = {"split": split}
    for variant, brand in (("no_brand", False), ("with_brand", True)):
        m = design.moments(train, brand)
        cands = design.with_brand_predictors if brand else design.predictors
        chosen = select_model(m, cands)
        fit = chosen["fit"]
        r2 = r2_summary(test, F.col(RESPONSE), prediction(fit.terms, fit.estimates)).first()["r2"]
        out[variant] = {**chosen, "test_r2": r2}
    return out


def repeated_holdout_frame(
    design: CarDesign, fit: OlsFit, seeds=RESAMPLE_SEEDS, buckets: int = 4096
) -> DataFrame:
    """Per seed: the 30% of cars outside the seed's 70% split, scored by one fixed model.

    Counts by bucket of hash value tell in which bucket each seed's split ends.
    Only that bucket's cars are ranked; all others are summed where they are read.
    """
    spark = design.table.sparkSession
    seeds = list(seeds)
    hashed = (
        design.table.select(KEY, F.col(RESPONSE).cast("double").alias("_a"), prediction(fit.terms, fit.estimates).alias("_p"))
        .select("*", F.explode(F.array(*[F.lit(s) for s in seeds])).alias("seed"))
        .withColumn("_u", uniform_hash_seeded(F.col("seed"), F.col(KEY)))
        .withColumn("_b", F.floor(F.col("_u") * buckets))
    )
    keep = math.floor(0.7 * design.table.count() + 1e-9)
    upto = Window.partitionBy("seed").orderBy("_b")
    ends = (
        hashed.groupBy("seed", "_b")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_upto", F.sum("_n").over(upto))
        .where(F.col("_upto") > keep)
        .groupBy("seed")
        .agg(F.min(F.struct("_b", (F.lit(keep) - F.col("_upto") + F.col("_n")).alias("_in"))).alias("_end"))
    )
    # One row per seed.
    placed = hashed.join(F.broadcast(ends), "seed")
    rank = F.row_number().over(Window.partitionBy("seed").orderBy("_u", KEY))
    last = placed.where(F.col("_b") == F.col("_end._b")).withColumn("_r", rank)
    sample = placed.where(F.col("_b") > F.col("_end._b")).select("seed", "_a", "_p").unionByName(
        last.where(F.col("_r") > F.col("_end._in")).select("seed", "_a", "_p")
    )
    got = sample.groupBy("seed").agg(
        F.count(F.lit(1)).alias("rows"), F.pow(F.corr("_a", "_p"), 2).alias("r2")
    )
    all_seeds = spark.createDataFrame([(s,) for s in seeds], "seed int")
    return all_seeds.join(got, "seed", "left").select(
        "seed", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "r2"
    )


def uniform_hash_seeded(seed: Column, key: Column) -> Column:
    """``uniform_hash`` with the seed taken from a column."""
    text = F.concat(seed.cast("string"), F.lit(":"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)


def _nth_distances(rows: DataFrame, points: int, k: int, buckets: int = 128) -> dict[int, float]:
    """The ``k``-th smallest ``_d`` of each ``grid_index``, exactly.

    Each pass counts the distances in equal buckets and goes on inside the one
    that holds the ``k``-th, until a single value is left in it.
    """
    left = {i: (0.0, math.inf, k) for i in range(points)}
    found: dict[int, float] = {}
    while left:
        spans = rows.sparkSession.createDataFrame([(i, lo, hi) for i, (lo, hi, _) in left.items()], "grid_index int, _lo double, _hi double")
        share = F.when(F.col("_hi") < math.inf, (F.col("_d") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).otherwise(0.0)
        # One row per grid point.
        inside = rows.join(F.broadcast(spans), "grid_index").where(F.col("_d").between(F.col("_lo"), F.col("_hi")))
        counted = inside.groupBy("grid_index", F.floor(share * buckets).alias("_b")).agg(
            F.count(F.lit(1)).alias("n"), F.min("_d").alias("lo"), F.max("_d").alias("hi")
        )
        spans_left = left
        left = {}
        for i, parts in itertools.groupby(sorted(counted.collect()), key=lambda part: part["grid_index"]):
            rank = spans_left[i][2]
            for part in parts:
                if rank <= part["n"]:
                    break
                rank -= part["n"]
            if part["lo"] == part["hi"]:
                found[i] = part["lo"]
            else:
                left[i] = part["lo"], part["hi"], rank
    return found


def residual_trend_frame(
    rows: DataFrame, x: str, r: str, points: int = TREND_GRID, span: float = TREND_SPAN
) -> DataFrame:
    """Local quadratic trend of ``r`` against ``x`` at ``points`` evenly spaced x values.

    At each grid point the nearest ``ceil(span * n)`` rows are weighted by the
    tricube of their distance over the largest such distance, and a weighted
    quadratic in ``x - grid`` is fitted; the trend is its value at the grid
    point. Rows at exactly the largest distance weigh zero, so the result
    depends only on that distance.
    """
    base = rows.select(F.col(x).cast("double").alias("_x"), F.col(r).cast("double").alias("_r")).dropna(subset=["_x", "_r"])
    base = base.checkpoint(eager=True)
    stats = base.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"),
                     F.count(F.lit(1)).alias("_n")).first()
    lo, hi, n = stats["_lo"], stats["_hi"], stats["_n"]
    spark = rows.sparkSession
    if not n:
        return spark.createDataFrame([], "grid_index int, price double, trend double")
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = [lo + i * step for i in range(points)]
    grid[-1] = hi
    k = math.ceil(span * n - 1e-9)
    gvals = F.array(*[F.struct(F.lit(i).alias("gi"), F.lit(float(g)).alias("gx"))
                      for i, g in enumerate(grid)])
    # Copies for the grid points live only within a task, where they are added up at once.
    expanded = base.select("_x", "_r", F.explode(gvals).alias("g")).select(
        "_x", "_r", F.col("g.gi").alias("grid_index"), F.col("g.gx").alias("gx")
    ).withColumn("_d", F.abs(F.col("_x") - F.col("gx")))
    reach = spark.createDataFrame(
        list(_nth_distances(expanded.select("grid_index", "_d"), points, k).items()), "grid_index int, _reach double"
    )
    # One row per grid point.
    near = expanded.join(F.broadcast(reach), "grid_index").where(F.col("_d") < F.col("_reach"))
    t = F.col("_x") - F.col("gx")
    w = F.pow(F.lit(1.0) - F.pow(F.col("_d") / F.col("_reach"), 3), 3)
    sums = near.groupBy("grid_index").agg(
        *[F.sum(w * F.pow(t, j)).alias(f"s{j}") for j in range(5)],
        *[F.sum(w * F.col("_r") * F.pow(t, j)).alias(f"r{j}") for j in range(3)],
    ).collect()
    trend = {}
    for row in sums:
        s = [row[f"s{j}"] for j in range(5)]
        a = np.array([[s[0], s[1], s[2]], [s[1], s[2], s[3]], [s[2], s[3], s[4]]])
        b = np.array([row["r0"], row["r1"], row["r2"]])
        try:
            coef = np.linalg.solve(a, b)
        except np.linalg.LinAlgError:
            coef = np.linalg.lstsq(a, b, rcond=None)[0]
        trend[row["grid_index"]] = float(coef[0])
    return spark.createDataFrame(
        [(i, float(g), trend.get(i)) for i, g in enumerate(grid)],
        "grid_index int, price double, trend double",
    )


def scatter_bins_frame(cars: DataFrame, x: str = "enginesize", y: str = "price",
                       bins: int = SCATTER_BINS) -> DataFrame:
    ranges = cars.agg(
        F.min(F.col(x).cast("double")).alias("_xlo"), F.max(F.col(x).cast("double")).alias("_xhi"),
        F.min(F.col(y).cast("double")).alias("_ylo"), F.max(F.col(y).cast("double")).alias("_yhi"),
    )

    def bin_of(v, lo, hi):
        raw = F.floor(F.lit(float(bins)) * (v - F.col(lo)) / (F.col(hi) - F.col(lo))) + 1
        return F.when(F.col(hi) == F.col(lo), F.lit(1)).otherwise(
            F.least(raw, F.lit(bins))
        ).cast("int")

    rows = attach_scalars(cars.select(F.col(x).cast("double").alias("_x"),
                                      F.col(y).cast("double").alias("_y")).dropna(), ranges)
    return rows.groupBy(
        bin_of(F.col("_x"), "_xlo", "_xhi").alias("size_bin"),
        bin_of(F.col("_y"), "_ylo", "_yhi").alias("price_bin"),
    ).agg(F.count(F.lit(1)).alias("cars"), F.avg("_y").alias("mean_price"))


# --------------------------------------------------------------------------- queries


def car_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_job(spark, data_dir)["cars"]


def ingest_job(spark: SparkSession, data_dir: str, out: str | None = None) -> dict:
    """Round-trip the listings through headered text with inferred types and validate them."""
    out = out or run_folder(spark, "car_ingest")
    raw = load_cars(spark, data_dir)
    back = round_trip_text(raw, f"{out}/export", sep=",")
    typed = back.select(*[F.col(c).cast(t).alias(c) for c, t in CAR_TYPES.items()])
    complete = F.lit(True)
    for c in CAR_TYPES:
        complete = complete & F.col(c).isNotNull()
    counts = typed.groupBy(KEY).agg(F.count(F.lit(1)).alias("_copies"))
    checked = typed.join(counts, KEY, "left").withColumn(
        "_ok", complete & (F.coalesce(F.col("_copies"), F.lit(0)) == 1)
    )
    quarantine = write_table(checked.where(~F.col("_ok")).drop("_ok", "_copies"),
                             f"{out}/quarantine")
    cars = write_table(checked.where(F.col("_ok")).drop("_ok", "_copies"), f"{out}/cars")
    return {"cars": cars, "quarantine": quarantine, "folder": out}


def car_brand_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_brand(load_cars(spark, data_dir)).select(KEY, "brand")


def car_percentile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return percentile_profile_frame(load_cars(spark, data_dir))


def car_cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    capped, _ = cap_values(load_cars(spark, data_dir))
    return capped.select(KEY, *CAPS)


def car_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding_frame(load_cars(spark, data_dir))


def _full_fit(spark, data_dir):
    design = CarDesign(load_cars(spark, data_dir))
    m = design.moments()
    return design, m, ols(m, design.predictors)


def price_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    design, _, fit = _full_fit(spark, data_dir)
    return coefficient_frame(spark, fit, design.predictors)


def price_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fit = _full_fit(spark, data_dir)
    return spark.createDataFrame(
        [(fit.n, fit.rank, fit.rss, fit.r2, fit.adj_r2, fit.f_stat, fit.aic)],
        "n bigint, rank int, rss double, r2 double, adj_r2 double, f_stat double, aic double",
    )


def price_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    _, m, fit = _full_fit(spark, data_dir)
    kept = fit.terms[1:]
    vals = vif(m, kept)
    return spark.createDataFrame([(t, vals[t]) for t in kept], "predictor string, vif double")


def price_aliased_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    design = CarDesign(load_cars(spark, data_dir))
    m = design.moments(brand=True)
    _, aliased = alias_scan(m, design.with_brand_predictors)
    return spark.createDataFrame(
        [(t, t in aliased, aliased.get(t, [])) for t in design.with_brand_predictors],
        "predictor string, aliased boolean, depends_on array<string>",
    )


def price_stepwise_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    design, m, _ = _full_fit(spark, data_dir)
    kept, _ = alias_scan(m, design.predictors)
    chosen, aic = stepwise_aic(m, kept, kept)
    return spark.createDataFrame(
        [(t, t in chosen, aic) for t in kept], "predictor string, in_model boolean, final_aic double"
    )


def price_backward_eliminate(spark: SparkSession, data_dir: str) -> DataFrame:
    design, m, _ = _full_fit(spark, data_dir)
    kept, _ = alias_scan(m, design.predictors)
    chosen, _ = stepwise_aic(m, kept, kept)
    _, steps = backward_eliminate(m, chosen)
    return spark.createDataFrame(
        [(s["step"], s["dropped"], s["vif"], s["p_value"], s["adj_r2"]) for s in steps],
        "step int, dropped string, vif double, p_value double, adj_r2 double",
    )


def _holdout_rows(models):
    return [
        (v, len(models[v]["final"]), models[v]["fit"].adj_r2, models[v]["test_r2"])
        for v in ("no_brand", "with_brand")
    ]


def price_holdout_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    models = holdout_models(CarDesign(load_cars(spark, data_dir)))
    return spark.createDataFrame(
        _holdout_rows(models), "variant string, terms int, train_adj_r2 double, test_r2 double"
    )


def price_repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    design = CarDesign(load_cars(spark, data_dir))
    models = holdout_models(design)
    out = run_folder(spark, "price_repeated_holdout")
    per_seed = write_table(repeated_holdout_frame(design, models["no_brand"]["fit"]), f"{out}/per_seed")
    write_table(repeated_holdout_summary(per_seed), f"{out}/summary")
    return per_seed


def repeated_holdout_summary(per_seed: DataFrame) -> DataFrame:
    """Minimum and mean R² over the seeds."""
    return per_seed.agg(F.min("r2").alias("min_r2"), F.avg("r2").alias("mean_r2"))


def price_residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    design, _, fit = _full_fit(spark, data_dir)
    resid = design.table.select(
        F.col(RESPONSE).cast("double").alias("price"),
        (F.col(RESPONSE).cast("double") - prediction(fit.terms, fit.estimates)).alias("residual"),
    )
    return residual_trend_frame(resid, "price", "residual")


def price_scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return scatter_bins_frame(load_cars(spark, data_dir))


def holdout_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of a fixed stand-in price prediction from engine size and weight."""
    cars = load_cars(spark, data_dir)
    predicted = F.lit(60.0) * F.col("enginesize") + F.lit(4.0) * F.col("curbweight")
    return r2_summary(cars, F.col(RESPONSE), predicted)


def pricing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean, cap, encode, select both variants, compare holdout and resampled R².

    The model without brands is saved with its caps and levels for later pricing.
    """
    out = run_folder(spark, "pricing_job")
    cars = ingest_job(spark, data_dir, f"{out}/ingest")["cars"]
    design = CarDesign(cars)
    write_table(design.table, f"{out}/prepared")
    models = holdout_models(design)
    for variant in ("no_brand", "with_brand"):
        fit = models[variant]["fit"]
        write_table(coefficient_frame(spark, fit), f"{out}/coefficients_{variant}")
    fit = models["no_brand"]["fit"]
    store = new_store_entry(spark, "pricing", data_dir)
    flags = [f for f in design.flags if f[0] in fit.terms]
    meta = {"caps": design.caps, "flags": flags, "terms": fit.terms, "estimates": fit.estimates}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.json(f"{store}/meta")
    mark_complete(spark, store)
    test = models["split"].where(F.col("subset") == "test")
    write_table(
        test.select(KEY, F.col(RESPONSE).alias("price"), prediction(fit.terms, fit.estimates).alias("predicted"),
                    (F.col(RESPONSE) - prediction(fit.terms, fit.estimates)).alias("residual")),
        f"{out}/test_predictions",
    )
    per_seed = write_table(repeated_holdout_frame(design, fit), f"{out}/repeated_holdout")
    summary = repeated_holdout_summary(per_seed).first()
    rows = []
    for variant, terms, adj, r2 in _holdout_rows(models):
        own = variant == "no_brand"
        rows.append((variant, terms, adj, r2, summary["min_r2"] if own else None,
                     summary["mean_r2"] if own else None))
    result = spark.createDataFrame(
        rows, "variant string, terms int, train_adj_r2 double, test_r2 double, "
        "min_r2 double, mean_r2 double",
    )
    return write_table(result, f"{out}/comparison")


def price_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(car_ID, predicted_price, residual)``: every car priced by the saved model; nothing is fitted.

    Cars are capped and flagged as in training. A level that training had not
    seen has no flag.
    """
    store = latest_store_entry(spark, "pricing", data_dir)
    if store is None:
        pricing_job(spark, data_dir)
        store = latest_store_entry(spark, "pricing", data_dir)
    meta = json.loads(spark.read.json(f"{store}/meta").first()["meta"])
    prepared = add_flags(risk_bands(capped_at(load_cars(spark, data_dir), meta["caps"])), [tuple(f) for f in meta["flags"]])
    price = prediction(meta["terms"], meta["estimates"])
    scored = prepared.select(KEY, price.alias("predicted_price"), (F.col(RESPONSE) - price).alias("residual"))
    return write_table(scored, f"{run_folder(spark, 'price_scoring_job')}/prices")


# --------------------------------------------------------------------------- SQL checks

CAR_BRAND_CLEANUP_SQL = """
WITH b AS (SELECT car_ID, CASE WHEN strpos(CarName, ' ') > 0
                               THEN substr(CarName, 1, strpos(CarName, ' ') - 1)
                               ELSE CarName END AS raw FROM car_listings)
SELECT car_ID, CASE raw WHEN 'mardan' THEN 'marden' WHEN 'kestrel' THEN 'kestral'
                        WHEN 'tavorr' THEN 'tavor' WHEN 'Norvik' THEN 'norvik'
                        WHEN 'vx' THEN 'vexa' ELSE raw END AS brand
FROM b
"""

_LONG_NUMERIC_SQL = """
WITH l AS (
  UNPIVOT (SELECT CAST(wheelbase AS DOUBLE) AS wheelbase, CAST(carlength AS DOUBLE) AS carlength,
             CAST(carwidth AS DOUBLE) AS carwidth, CAST(carheight AS DOUBLE) AS carheight,
             CAST(curbweight AS DOUBLE) AS curbweight, CAST(enginesize AS DOUBLE) AS enginesize,
             CAST(boreratio AS DOUBLE) AS boreratio, CAST(stroke AS DOUBLE) AS stroke,
             CAST(compressionratio AS DOUBLE) AS compressionratio,
             CAST(horsepower AS DOUBLE) AS horsepower, CAST(peakrpm AS DOUBLE) AS peakrpm,
             CAST(citympg AS DOUBLE) AS citympg, CAST(highwaympg AS DOUBLE) AS highwaympg,
             CAST(price AS DOUBLE) AS price FROM car_listings)
  ON COLUMNS(*) INTO NAME column_name VALUE v)
"""

CAR_PERCENTILE_PROFILE_SQL = (
    _LONG_NUMERIC_SQL
    + """
, q AS (SELECT column_name, unnest(range(0, 101)) AS pct,
          unnest(quantile_cont(v, [PROBS])) AS value FROM l GROUP BY column_name)
SELECT column_name, CAST(pct AS INTEGER) AS pct, value,
  value - lag(value) OVER (PARTITION BY column_name ORDER BY pct) AS jump FROM q
""".replace("PROBS", ", ".join(str(p / 100) for p in range(101)))
)

CAR_CAP_OUTLIERS_SQL = """
WITH c AS (SELECT quantile_cont(CAST(enginesize AS DOUBLE), 0.98) AS es,
             quantile_cont(compressionratio, 0.90) AS cr,
             quantile_cont(CAST(horsepower AS DOUBLE), 0.99) AS hp,
             quantile_cont(CAST(peakrpm AS DOUBLE), 0.99) AS pr,
             quantile_cont(CAST(citympg AS DOUBLE), 0.99) AS cm FROM car_listings)
SELECT car_ID, least(CAST(enginesize AS DOUBLE), es) AS enginesize,
  least(compressionratio, cr) AS compressionratio, least(CAST(horsepower AS DOUBLE), hp) AS horsepower,
  least(CAST(peakrpm AS DOUBLE), pr) AS peakrpm, least(CAST(citympg AS DOUBLE), cm) AS citympg
FROM car_listings, c
"""

CAR_ENCODING_SQL = (
    """
WITH b AS (
  SELECT car_ID, symboling, fueltype, aspiration, doornumber, carbody, drivewheel, enginelocation,
    enginetype, cylindernumber, fuelsystem,
    CASE raw WHEN 'mardan' THEN 'marden' WHEN 'kestrel' THEN 'kestral' WHEN 'tavorr' THEN 'tavor'
             WHEN 'Norvik' THEN 'norvik' WHEN 'vx' THEN 'vexa' ELSE raw END AS brand
  FROM (SELECT *, CASE WHEN strpos(CarName, ' ') > 0 THEN substr(CarName, 1, strpos(CarName, ' ') - 1)
                       ELSE CarName END AS raw FROM car_listings)),
l AS (UNPIVOT (SELECT car_ID, brand, fueltype, aspiration, doornumber, carbody, drivewheel,
                 enginelocation, enginetype, cylindernumber, fuelsystem FROM b)
      ON brand, fueltype, aspiration, doornumber, carbody, drivewheel, enginelocation, enginetype,
         cylindernumber, fuelsystem INTO NAME col VALUE val),
lv AS (SELECT DISTINCT col, val FROM l),
f AS (SELECT col, min(val COLLATE "C") AS first FROM lv GROUP BY col)
SELECT l.car_ID, lv.col || lv.val AS feature, CAST(l.val = lv.val AS INTEGER) AS value
FROM l JOIN lv ON l.col = lv.col JOIN f ON f.col = lv.col WHERE lv.val <> f.first
UNION ALL SELECT car_ID, 'moderate_risk', CAST(symboling IN (0, 1) AS INTEGER) FROM b
UNION ALL SELECT car_ID, 'high_risk', CAST(symboling IN (2, 3) AS INTEGER) FROM b
"""
)

PRICE_SCATTER_BINS_SQL = """
WITH r AS (SELECT min(CAST(enginesize AS DOUBLE)) AS xlo, max(CAST(enginesize AS DOUBLE)) AS xhi,
             min(price) AS ylo, max(price) AS yhi FROM car_listings),
b AS (SELECT CAST(CASE WHEN xhi = xlo THEN 1 ELSE least(floor(20 * (enginesize - xlo) / (xhi - xlo)) + 1, 20) END AS INTEGER) AS size_bin,
        CAST(CASE WHEN yhi = ylo THEN 1 ELSE least(floor(20 * (price - ylo) / (yhi - ylo)) + 1, 20) END AS INTEGER) AS price_bin,
        price FROM car_listings, r)
SELECT size_bin, price_bin, count(*) AS cars, avg(price) AS mean_price FROM b GROUP BY 1, 2
"""

HOLDOUT_R2_SQL = """
WITH s AS (SELECT price AS a, 60.0 * enginesize + 4.0 * curbweight AS p FROM car_listings)
SELECT count(*) AS rows, power(corr(a, p), 2) AS r2, avg(a - p) AS mean_residual,
  sqrt(avg((a - p) * (a - p))) AS rmse FROM s
"""
