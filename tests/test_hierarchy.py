import itertools
import math

import numpy as np
import pytest

COLUMNS = ["x", "y", "z"]


def _points(spark, points):
    rows = [(i, *[None if v is None else float(v) for v in p]) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "id long, x double, y double, z double")


def _distances(points):
    p = np.array([[0.0 if v is None else float(v) for v in q] for q in points])
    return np.sqrt(((p[:, None] - p[None]) ** 2).sum(2))


def _merged(away, groups, join):
    """Join the two closest clusters again and again, comparing all of them."""
    left = {i: {i} for i in range(len(away))}
    away = away.copy()
    np.fill_diagonal(away, np.inf)
    while len(left) > groups:
        a, b = sorted(divmod(int(np.argmin(away)), len(away)))
        left[a] |= left.pop(b)
        away[a] = away[:, a] = join(away[a], away[b])
        away[a, a] = np.inf
        away[b] = away[:, b] = np.inf
    return {i: min(c) for c in left.values() for i in c}


def _cloud(rng, n):
    """Dense and thin places, gaps, a grid of tied distances and repeated points."""
    dense = rng.normal(0, 0.02, (n // 3, 3))
    thin = rng.uniform(-3, 3, (n // 3, 3))
    ties = np.array(list(itertools.product(range(6), range(5), range(2)))) * 0.25 + 4
    return np.concatenate([dense, thin, ties, ties[:20], thin[:10]])


def test_components_of_chains_stars_and_loops(spark, monkeypatch):
    from casebook.operators import graph

    monkeypatch.setattr(graph, "TASK_LINKS", 20)
    rng = np.random.default_rng(1)
    order = rng.permutation(400)
    chain = [(int(a), int(b)) for a, b in zip(order[:250], order[1:250])]
    star = [(int(order[250]), int(x)) for x in order[251:350]]
    links = spark.createDataFrame([*chain, *star, *star[:5], (int(order[399]),) * 2], "a long, b long").repartition(6)
    found = graph.components(spark.range(400).withColumnRenamed("id", "node"), links).toPandas()
    root = dict(zip(found.node, found.root))
    for part in (order[:250], order[250:350], *[[x] for x in order[350:]]):
        assert {root[int(x)] for x in part} == {int(min(part))}
