"""Hard negatives for contrastive training, by the threshold algorithm.

For an anchor, good negatives are rows of another label that score nearly as
high as its positives. Rows are held in blocks with one sorted list for each
dimension. An anchor reads a list from the end where its own sign makes the
product largest. Each row met this way is scored in full, and what stands next
in all lists bounds the score of every row not met yet. A search ends when that
bound falls strictly below the last place of each of its windows, so nothing is
missed and ties are settled by key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.frames import saved

#: Rows whose lists one task holds, and anchors that it searches them for.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 65_536
#: Windows searched together.
TOGETHER = 256

_NONE = np.iinfo(np.int64).min


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(*columns: pa.ChunkedArray) -> int:
    return max([1, *(int(np.max(c.combine_chunks().value_lengths().to_numpy(zero_copy_only=False), initial=0)) for c in columns)])


@dataclass
class Windows:
    """What to look for: for each window its anchor's place, label and own row, and the scores it admits."""

    anchor: np.ndarray
    label: np.ndarray
    row: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


class Block:
    """Rows in the order of their keys, with a sorted list of places for each dimension."""

    def __init__(self, table: pa.Table, width: int):
        table = table.sort_by([("id", "ascending"), ("row", "ascending")])
        self.id, self.row, self.label = (table.column(c).to_numpy() for c in ("id", "row", "label"))
        self.points = _matrix(table.column("vector"), width)
        self.lists = np.argsort(self.points, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.points, self.lists, 0)

    def search(self, vectors: np.ndarray, windows: Windows) -> np.ndarray:
        """The ``k`` best entries of each window, ``score * rows + (rows - 1 - place)``, or ``_NONE``."""
        n = len(self.points)
        most = np.abs(self.points).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
        if most * n >= 2.0**52:
            raise ValueError("vector components are too large for exact scores")
        # A component of zero adds nothing from either end.
        top, bottom = (vectors >= 0).any(0), (vectors < 0).any(0)
        best = np.full((len(windows.anchor), windows.k), _NONE)
        seen = np.zeros(n, bool)
        depth = 0
        while depth < n:
            to = min(n, max(16, 2 * depth))
            met = np.zeros(n, bool)
            met[self.lists[n - to : n - depth, top]] = True
            met[self.lists[depth:to, bottom]] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            depth = to
            score = (vectors @ self.points[new].T)[windows.anchor].astype(np.int64)
            fits = (self.label[new] == windows.label[:, None]) == windows.same_label
            fits &= (self.row[new] != windows.row[:, None]) & (score >= windows.low[:, None]) & (score <= windows.high[:, None])
            entry = np.where(fits, score * n + (n - 1 - new), _NONE)
            best = np.partition(np.concatenate((best, entry), 1), -windows.k, axis=1)[:, -windows.k :]
            bound = (np.maximum(vectors, 0) @ self.sorted[n - to] + np.minimum(vectors, 0) @ self.sorted[to - 1])[windows.anchor]
            last = best.min(1)
            if np.all((bound < windows.low) | ((last != _NONE) & (bound < last // n))):
                break
        return best


def _searched(points: DataFrame, anchors: DataFrame, blocks: int, chunks: int, same_label: bool, k: int, bounds: Callable) -> DataFrame:
    """``(anchor, window, id, row, score)``: each block's ``k`` best rows for every window of every anchor.

    An anchor has a window for each entry of ``windows``, whose admitted scores ``bounds`` tells.
    """

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        width = _width(left.column("vector"), right.column("vector"))
        block, vectors = Block(left, width), _matrix(right.column("vector"), width)
        lists = right.column("windows").combine_chunks()
        size = lists.value_lengths().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(right)), size)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        low, high = bounds(lists.flatten().to_numpy(zero_copy_only=False))
        label, row = (right.column(c).to_numpy() for c in ("label", "row"))
        out = []
        for a in range(0, len(owner), TOGETHER):
            part = slice(a, a + TOGETHER)
            first, last = owner[part][0], owner[part][-1] + 1
            own = owner[part]
            found = block.search(vectors[first:last], Windows(own - first, label[own], row[own], low[part], high[part], same_label, k))
            at, _ = np.nonzero(found != _NONE)
            entry = found[found != _NONE]
            score, back = np.divmod(entry, len(block.id))
            to = len(block.id) - 1 - back
            out.append((row[own][at], place[part][at], block.id[to], block.row[to], score))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["anchor", "window", "id", "row", "score"])

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = points.select("id", "row", "label", "vector", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), each(chunks).alias("chunk"))
    # Named anew, so that Spark tells them from the points' columns.
    right = anchors.select(*[F.col(c).alias(c) for c in ("row", "label", "vector", "windows")], F.pmod(F.xxhash64("row"), F.lit(chunks)).cast("int").alias("chunk"), each(blocks).alias("block"))
    pairs = left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk"))
    return pairs.applyInArrow(search, "anchor long, window long, id long, row long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best entries of each window over all blocks, ranked from 1."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of ``floor(256 * x)`` over the components.
    Each row for which ``is_anchor`` holds takes its ``positives`` highest
    other rows of the same label, and for each of them the ``negatives``
    highest rows of other labels whose score is from ``least`` to ``most``
    per cent of the positive's. Equal scores go by ascending key. Where fewer
    rows fit, all are returned.

    Rows without a key, label or vector, or with a component that is null or
    not finite, take no part. Shorter vectors count as ending in zeros. Rows
    that repeat stand each for themselves. An empty table gives no rows.
    """
    number = F.col(vector)
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(number, lambda x: F.floor(x.cast("double") * 256))
    points = saved(
        rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & finite).select(
            F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.monotonically_increasing_id().alias("row"),
        ),
        "negative-points",
    )
    count, wanted = points.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks, chunks = count // BLOCK_ROWS + 1, wanted // BLOCK_ANCHORS + 1
    anchors = points.filter("anchor").select("row", "id", "label", "vector")

    def any_score(window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.full(len(window), -(2**62)), np.full(len(window), 2**62)

    def shares(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -((-least * score) // 100), most * score // 100

    one = anchors.withColumn("windows", F.array(F.lit(0).cast("long")))
    near = saved(_best(_searched(points, one, blocks, chunks, True, positives, any_score), positives), "positives")
    scores = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    ready = anchors.join(scores, anchors["row"] == scores["anchor"]).select(anchors["*"], F.col("found.score").alias("windows"))
    far = _best(_searched(points, ready, blocks, chunks, False, negatives, shares), negatives)
    own = near.select("anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        far.join(own, ["anchor", "window"])
        .join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
