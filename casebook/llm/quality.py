"""Text quality by ordinal regression on graded ratings.

A proportional-odds model gives each text one score from hashed features and
places ordered thresholds on it: ``P(grade > k) = sigmoid(score - threshold_k)``.
From these follow the expected grade and the chance of a grade that is good
enough.

The features say how a text is written: runs of three character kinds (lower
case, upper case, digits, each ASCII sign), hashed words and word repetitions,
each as a share of the text. A text's score is thus a mean of learned weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.bytetext import NONSPACE, find_words, hash_spans, mix, row_slices, sum_by_row, text_buffer
from casebook.llm.frames import extended
from casebook.llm.samples import labelled_sample
from casebook.sources import read_table

#: Labelled texts used for each grade at most.
TEXTS_PER_GRADE = 3000
_RUNS, _WORDS = 2048, 1024
_FEATURES = _RUNS + _WORDS + 1

_KIND = np.arange(256, dtype=np.uint64)
_KIND[0x30:0x3A] = ord("0")
_KIND[0x41:0x5B] = ord("A")
_KIND[0x61:0x7B] = ord("a")
_KIND[0x80:] = ord("a")


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of the character runs and of the words, and how many each row has."""
    kind = _KIND[data]
    runs = np.zeros(max(len(data) - 2, 0), np.int64)
    if len(runs):
        code = (kind[:-2] << np.uint64(16)) | (kind[1:-1] << np.uint64(8)) | kind[2:]
        runs = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(53)).astype(np.int64)
    bounds = np.minimum(offsets, len(runs))
    start, end, counts = find_words(data, offsets, NONSPACE)
    words = hash_spans(data, start, end)
    repeat = np.append(False, words[1:] == words[:-1]) if len(words) else np.zeros(0, bool)
    first = (np.cumsum(counts) - counts)[counts > 0]
    repeat[first] = False
    number = (mix(words) % np.uint64(_WORDS)).astype(np.int64) + _RUNS
    return runs, np.diff(bounds), np.where(repeat, _FEATURES - 1, number), counts


def feature_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """One dense feature vector per text."""
    data, offsets = text_buffer(column)
    for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
        runs, n_runs, words, n_words = _features(data[lo:hi], np.array([0, hi - lo]))
        yield np.bincount(runs, minlength=_FEATURES) / max(n_runs[0], 1) + np.bincount(
            words, minlength=_FEATURES
        ) / max(n_words[0], 1)


@dataclass
class OrdinalModel:
    """Grades in order, one weight per feature, and a threshold between adjacent grades."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        data, offsets = text_buffer(column)
        out = []
        for a, b in row_slices(offsets):
            runs, n_runs, words, n_words = _features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            out.append(
                sum_by_row(self.weights[runs], n_runs) / np.maximum(n_runs, 1)
                + sum_by_row(self.weights[words], n_words) / np.maximum(n_words, 1)
            )
        return np.concatenate(out) if out else np.zeros(0)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Chance that the grade lies above each threshold, one row per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, weight: np.ndarray, steps: int = 300) -> OrdinalModel:
    """Proportional-odds fit by Adam with a small ridge penalty."""
    grades, level = np.unique(grade, return_inverse=True)
    cuts = len(grades) - 1
    if cuts < 1:
        return OrdinalModel([int(g) for g in grades], np.zeros(x.shape[1]), np.zeros(0))
    scale = (1 / (x.std(0) + 1e-3)).astype(np.float32)
    x = (x * scale).astype(np.float32)
    centre = x.mean(0)
    weight = weight / weight.sum()
    # Thresholds are a first value and positive gaps, so they stay in order.
    p = np.zeros(x.shape[1] + cuts)
    p[x.shape[1] :] = 0.0
    m, v = np.zeros_like(p), np.zeros_like(p)
    rows = np.arange(len(level))
    for step in range(1, steps + 1):
        w, free = p[: x.shape[1]], p[x.shape[1] :]
        gaps = np.exp(free[1:])
        theta = free[0] + np.concatenate(([0], np.cumsum(gaps)))
        score = x @ w.astype(np.float32) - centre @ w
        # P(grade <= k) with the certain ends added.
        under = np.concatenate(
            (np.zeros((len(x), 1)), 1 / (1 + np.exp(np.clip(score[:, None] - theta, -50, 50))), np.ones((len(x), 1))), 1
        )
        slope = under * (1 - under)
        chance = np.maximum(under[rows, level + 1] - under[rows, level], 1e-12)
        upper, lower = slope[rows, level + 1] / chance * weight, slope[rows, level] / chance * weight
        by_cut = np.zeros((len(x), cuts + 2))
        by_cut[rows, level + 1] -= upper
        by_cut[rows, level] += lower
        d_theta = by_cut.sum(0)[1:-1]
        d_score = upper - lower
        g = np.concatenate((x.T @ d_score.astype(np.float32) - centre * d_score.sum() + 1e-4 * w, [d_theta.sum()], np.cumsum(d_theta[::-1])[::-1][1:] * gaps))
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        p -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    w, free = p[: x.shape[1]], p[x.shape[1] :]
    theta = free[0] + np.concatenate(([0], np.cumsum(np.exp(free[1:])))) + centre @ w
    return OrdinalModel([int(g) for g in grades], w * scale, theta)


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", per_grade: int = TEXTS_PER_GRADE, usable: Column | None = None
) -> OrdinalModel:
    """Fit on at most ``per_grade`` rated texts of each grade.

    With a single grade every text gets that one. With no rated text nothing
    can be told apart: every text gets grade 0 and counts as good.
    """
    sample = labelled_sample(docs, labels, label, per_grade, usable=usable)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, value = [], []
            for x in feature_rows(batch.column("text")):
                at.append(np.flatnonzero(x).astype(np.int16))
                value.append(x[at[-1]].astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(at, pa.list_(pa.int16())), pa.array(value, pa.list_(pa.float32())), batch.column("label"), batch.column("weight")],
                ["at", "value", "label", "weight"],
            )

    found = sample.withColumn("label", F.col("label").cast("long")).mapInArrow(vectors, "at array<short>, value array<float>, label long, weight double").toArrow()
    x = np.zeros((len(found), _FEATURES), np.float32)
    at, value = found["at"].combine_chunks(), found["value"].combine_chunks()
    if len(found):
        rows = np.repeat(np.arange(len(found)), np.diff(at.offsets.to_numpy()))
        x[rows, at.flatten().to_numpy()] = value.flatten().to_numpy()
    return fit_ordinal(x, found["label"].to_numpy(), found["weight"].to_numpy())


def graded(docs: DataFrame, model: OrdinalModel, text: str = "text", at_least: int = 1) -> DataFrame:
    """``(doc, expected_grade, good)`` for every row: ``good`` is the chance of ``at_least`` that grade.

    Null counts as the empty text, which scores 0 before the thresholds.
    """
    grades = np.array(model.grades or [0], float)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = model.above(model.scores(batch.column("doc").field(text)))
            expected = grades[0] + above @ np.diff(grades)
            cut = int(np.searchsorted(grades, at_least))
            good = np.ones(len(expected)) if cut == 0 or not model.grades else np.zeros(len(expected)) if cut == len(grades) else above[:, cut - 1]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(expected), pa.array(good)], ["doc", "expected_grade", "good"])

    rows = docs.select(F.struct("*").alias("doc"))
    return rows.mapInArrow(score, extended(rows.schema, expected_grade="double", good="double"))


def keep_good(docs: DataFrame, model: OrdinalModel, at_least: int = 1, chance: float = 0.5) -> DataFrame:
    """The input's rows whose chance of a good enough grade is at least ``chance``."""
    return graded(docs, model, at_least=at_least).filter(F.col("good") >= chance).select("doc.*")


def is_held_out(key: str = "doc_id") -> Column:
    """A quarter of the keys, left out of training to measure accuracy."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected quality grade, and whether it is good enough to train on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"), usable=~is_held_out())
    return graded(docs, model).select(
        "doc.doc_id",
        F.coalesce(is_held_out("doc.doc_id"), F.lit(False)).alias("held_out"),
        "expected_grade",
        F.col("good").alias("good_probability"),
        (F.col("good") >= 0.5).alias("selected"),
    )
