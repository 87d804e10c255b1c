import math
import random

from pyspark.sql import functions as F

from casebook.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, row string"


def _brute(rows, every, positives=5, negatives=3):
    rows = [
        (i, [math.floor(256 * x) for x in v], y)
        for i, v, y, *_ in rows
        if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, (i, v, y) in enumerate(rows):
        if i % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(v, w)), j, z) for b, (j, w, z) in enumerate(rows) if b != a)
        for s, p, _ in [r for r in scored if r[2] == y][:positives]:
            fits = [(t, n) for t, n, z in scored if z != y and 50 * -s <= 100 * -t <= 95 * -s]
            out += [(i, p, rank, n, -s, -t) for rank, (t, n) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def _mined(spark, rows, every):
    table = spark.createDataFrame(rows, ROWS)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % every == 0)
    return sorted(tuple(r) for r in got.collect())


def _float32(x):
    return round(x * 4096) / 4096


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 30)
    monkeypatch.setattr(hard_negatives, "TOGETHER", 7)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = [(i, [_float32(c + rng.gauss(0, 0.2)) for c in rng.choice(centres)], rng.randrange(3), "x") for i in range(400)]
    # Many equal vectors tie in every score.
    rows += [(400 + i, rows[0][1], i % 3, "x") for i in range(60)]
    assert _mined(spark, rows, 7) == _brute(rows, 7)


def test_search_ends_before_the_lists_do():
    """One strong dimension: a few rows settle the window."""
    import numpy as np
    import pyarrow as pa

    n = 4000
    points = [[i, 0] for i in range(n)]
    table = pa.table({"id": range(n), "row": range(n), "label": [0] * n, "vector": pa.array(points, pa.list_(pa.int64()))})
    block = hard_negatives.Block(table, 2)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                read.append(len(at))
            return super().__getitem__(at)

    block.points = block.points.view(Counted)
    one = np.array([0])
    found = block.search(np.array([[3.0, 0.0]]), hard_negatives.Windows(one, one + 1, one - 1, one, one + 2**40, False, 3))
    assert sorted(found[0] // n) == [3 * (n - 3), 3 * (n - 2), 3 * (n - 1)]
    assert sum(read) < 100


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [0.5, 0.5], 1, "x"), (1, [0.5, 0.25], 1, "x"), (2, [0.5, 0.125], 2, "x"), (3, None, 1, "x"), (4, [0.5, None], 2, "x"),
        (5, [nan, 0.5], 2, "x"), (6, [0.5, inf], 2, "x"), (7, [0.5, 0.5], None, "x"), (10, [0.0, 0.0], 1, "x"), (20, [-0.5, -0.5], 2, "x"),
        (30, [0.5], 2, "x"), (40, [], 1, "x"),
    ]
    padded = [(i, v and [*v, *[0.0] * (2 - len(v))] if v else v if v is None else [0.0, 0.0], y, x) for i, v, y, x in rows]
    assert _mined(spark, rows, 10) == _brute(padded, 10)
    assert _mined(spark, [], 10) == []
    twice = [rows[0], rows[0], rows[2], rows[2]]
    assert len(_mined(spark, twice, 10)) == 4
