"""k-means with many restarts and many k at once, and nearest-centre labels.

Each Lloyd iteration is one pass over the rows for every (k, start)
configuration together: tasks assign their rows to the nearest centre of
each configuration with NumPy and emit partial sums, which a ``groupBy``
adds up. The driver only holds the centres (configurations x k x d
numbers), so the row count never reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.hashing import uniform_hash


@dataclass
class KMeansRun:
    k: int
    start: int
    centres: np.ndarray
    wss: float
    sizes: np.ndarray


_PARTIAL_SCHEMA = "config int, cluster int, n long, sse double, sums array<double>"


def _nearest(x: Sequence[np.ndarray], centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each row, the first on ties, and the squared distance to it; ``x`` holds columns."""
    lab, best = np.zeros(len(x[0]), np.int64), np.full(len(x[0]), np.inf)
    for j, centre in enumerate(centres):
        d2 = sum((values - v) ** 2 for values, v in zip(x, centre, strict=True))
        lab[d2 < best] = j
        np.minimum(best, d2, out=best)
    return lab, best


def _partial_sums(columns: list[str], centres: list[np.ndarray]):
    """Per-partition counts, squared errors and coordinate sums per configuration."""

    def run(batches):
        acc_n = [np.zeros(len(c)) for c in centres]
        acc_sse = [np.zeros(len(c)) for c in centres]
        acc_sum = [np.zeros_like(c) for c in centres]
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = [batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns]
            for i, cen in enumerate(centres):
                lab, best = _nearest(x, cen)
                acc_n[i] += np.bincount(lab, minlength=len(cen))
                acc_sse[i] += np.bincount(lab, weights=best, minlength=len(cen))
                for j, values in enumerate(x):
                    acc_sum[i][:, j] += np.bincount(lab, weights=values, minlength=len(cen))
        cfg, clu, ns, sses, sums = [], [], [], [], []
        for i, cen in enumerate(centres):
            for j in range(len(cen)):
                if acc_n[i][j] > 0:
                    cfg.append(i)
                    clu.append(j)
                    ns.append(int(acc_n[i][j]))
                    sses.append(float(acc_sse[i][j]))
                    sums.append(acc_sum[i][j].tolist())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(cfg, pa.int32()),
                pa.array(clu, pa.int32()),
                pa.array(ns, pa.int64()),
                pa.array(sses, pa.float64()),
                pa.array(sums, pa.list_(pa.float64())),
            ],
            names=["config", "cluster", "n", "sse", "sums"],
        )

    return run


def _assigned(data: DataFrame, columns: list[str], centres: list[np.ndarray]) -> list:
    """Rows, squared error and coordinate sums of every cluster of every configuration."""
    return (
        data.mapInArrow(_partial_sums(columns, centres), _PARTIAL_SCHEMA)
        .groupBy("config", "cluster")
        .agg(
            F.sum("n").alias("n"),
            F.sum("sse").alias("sse"),
            F.array(*[F.sum(F.col("sums")[j]) for j in range(len(columns))]).alias("sums"),
        )
        .collect()
    )


def _far_rows(columns: list[str], centres: np.ndarray, rate: float):
    """Draw each row with a probability of ``rate`` times its squared distance to ``centres``."""

    def run(batches):
        for batch in batches:
            x = np.column_stack(
                [batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns]
            )
            d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).min(axis=1)
            drawn = batch.column("_draw").to_numpy(zero_copy_only=False) < rate * d2
            yield batch.select(columns).filter(pa.array(drawn))

    return run


def _candidates(
    data: DataFrame, columns: list[str], key: Column, k: int, seed: int, rounds: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Candidate centres drawn over all rows, and the number of rows nearest to each.

    Every round draws about ``2 k`` rows, far ones more likely than near ones,
    so the driver holds a few hundred rows whatever the size of the table.
    """
    first = data.orderBy(uniform_hash(seed, key), *columns).select(*columns).first()
    chosen = np.array([first], dtype=float)
    schema = ", ".join(f"`{c}` double" for c in columns)
    step = 0
    while True:
        weights = np.zeros(len(chosen))
        spread = 0.0
        for r in _assigned(data, columns, [chosen]):
            weights[r["cluster"]] = r["n"]
            spread += r["sse"]
        if spread <= 0 or (step >= rounds and len(chosen) >= k):
            return chosen[weights > 0], weights[weights > 0]
        step += 1
        drawn = data.select(*columns, uniform_hash(seed + step, key).alias("_draw")).mapInArrow(
            _far_rows(columns, chosen, 2 * k / spread), schema
        )
        chosen = np.unique(np.vstack([chosen, *[np.array([r], float) for r in drawn.collect()]]), axis=0)


def _seed_centres(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """k-means++ seeding on weighted candidates."""
    chosen = [candidates[rng.choice(len(candidates), p=weights / weights.sum())]]
    d2 = ((candidates - chosen[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        chance = weights * d2
        chosen.append(candidates[rng.choice(len(candidates), p=chance / chance.sum())])
        d2 = np.minimum(d2, ((candidates - chosen[-1]) ** 2).sum(axis=1))
    return np.array(chosen, dtype=float)


def multi_kmeans(
    df: DataFrame,
    columns: Sequence[str],
    ks: Sequence[int],
    starts: int = 50,
    max_iter: int = 50,
    seed: int = 7,
    key: str | None = None,
) -> list[KMeansRun]:
    """Best-of-``starts`` Lloyd k-means for each k in ``ks``; one pass per iteration.

    Starting centres come from candidates drawn over all rows. A run moves its
    centres at most ``max_iter`` times, and its squared error is that of the
    centres it returns. Returns the best run (lowest within-cluster sum of
    squares, all clusters non-empty when possible) for each k.
    """
    columns = list(columns)
    values = [F.col(c).cast("double").alias(c) for c in columns]
    row_key = F.col(key) if key else F.xxhash64(*columns)
    data = df.select(*values, row_key.alias("_key")).dropna(subset=columns)
    if data.isEmpty():
        return []
    candidates, weights = _candidates(data, columns, F.col("_key"), max(ks), seed)
    data = data.select(*columns)
    rng = np.random.default_rng(seed)
    configs = [(k, s) for k in ks for s in range(starts)]
    centres = [_seed_centres(candidates, weights, min(k, len(candidates)), rng) for k, _ in configs]
    sse = [np.zeros(len(c)) for c in centres]
    sizes = [np.zeros(len(c)) for c in centres]
    active = list(range(len(centres)))
    for step in range(max_iter + 1):
        moved = {i: centres[i].copy() for i in active}
        for i in active:
            sse[i][:], sizes[i][:] = 0, 0
        for r in _assigned(data, columns, [centres[i] for i in active]):
            i, j = active[r["config"]], r["cluster"]
            sse[i][j], sizes[i][j] = r["sse"], r["n"]
            moved[i][j] = np.array(r["sums"]) / r["n"]
        active = [i for i in active if not np.allclose(moved[i], centres[i], rtol=0, atol=1e-12)]
        if not active or step == max_iter:
            break
        for i in active:
            centres[i] = moved[i]
    best: dict[int, KMeansRun] = {}
    for i, (k, s) in enumerate(configs):
        run = KMeansRun(k, s, centres[i], float(sse[i].sum()), sizes[i])
        full = bool((run.sizes > 0).all())
        cur = best.get(k)
        cur_full = cur is not None and bool((cur.sizes > 0).all())
        if cur is None or (full and not cur_full) or (full == cur_full and run.wss < cur.wss):
            best[k] = run
    return [best[k] for k in ks]


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> tuple[Column, Column]:
    """1-based index of the nearest centre (lowest on ties) and the distance to it."""
    dists = []
    for c in centres:
        d2 = None
        for col, v in zip(columns, c):
            term = (F.col(col) - F.lit(float(v))) * (F.col(col) - F.lit(float(v)))
            d2 = term if d2 is None else d2 + term
        dists.append(d2)
    structs = [F.struct(d.alias("d2"), F.lit(i + 1).alias("c")) for i, d in enumerate(dists)]
    best = F.array_min(F.array(*structs)) if len(structs) > 1 else structs[0]
    return best["c"].cast("int"), F.sqrt(best["d2"])
