"""Toxic text found by a small recurrent network over all windows of a text.

Each word enters as a hashed word vector plus the mean of its hashed character
trigrams, so an unknown form of a known word still looks familiar. A gated
recurrent unit reads a window of words in both directions, attention pools what
it saw into one logit, and a text is as toxic as its most toxic window.

The network is trained in NumPy on texts that are labelled as a whole: each
round scores all windows and learns from the highest one of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.bytetext import ALNUM, LOWER, find_words, hash_spans, joined_ranges, mix, row_slices, text_buffer
from casebook.llm.frames import extended
from casebook.llm.samples import labelled_sample
from casebook.sources import read_table

WINDOW, STRIDE = 32, 24
#: Labelled texts of each label used for training at most, and the bytes after which no further one is taken.
TEXTS_PER_LABEL, TRAINING_BYTES = 2000, 8_000_000
_WORDS, _TRIGRAMS, _INPUT, _HIDDEN = 4096, 4096, 16, 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam steps on a dictionary of arrays."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.v = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.01 * (g * g - self.v[k])
            scale = np.sqrt(self.v[k] / (1 - 0.99**self.steps)) + 1e-8
            self.parameters[k] -= self.rate * self.m[k] / (1 - 0.9**self.steps) / scale


class WordBatch:
    """Distinct words of a slice of texts, and the windows of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = LOWER[data]
        start, end, counts = find_words(data, offsets, ALNUM)
        keys, lead, self.inverse = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        self.word = (keys % np.uint64(_WORDS)).astype(np.int64)
        # Trigrams of each distinct word with its ends marked.
        size = end[lead] - start[lead]
        at = joined_ranges(start[lead], size)
        self.trigrams = size
        first = np.cumsum(size) - size
        before, after = data[at - (at > 0)].astype(np.uint64), data[np.minimum(at + 1, len(data) - 1)].astype(np.uint64)
        before[first], after[first + size - 1] = 1, 2
        code = (before << np.uint64(16)) | (data[at].astype(np.uint64) << np.uint64(8)) | after
        self.trigram = (mix(code) % np.uint64(_TRIGRAMS)).astype(np.int64)
        # Windows overlap; the last one of a text ends with it.
        windows = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
        self.row = np.repeat(np.arange(len(counts)), windows)
        stop = np.cumsum(counts)
        begin = (stop - counts)[self.row] + STRIDE * joined_ranges(np.zeros_like(windows), windows)
        place = begin[:, None] + np.arange(WINDOW)
        padded = np.append(self.inverse, len(keys))
        self.windows = padded[np.where(place < stop[self.row][:, None], place, len(self.inverse))]


    def only(self, windows: np.ndarray) -> tuple[WordBatch, np.ndarray]:
        """The words of some windows alone, and these windows in their numbers."""
        used, at = np.unique(windows, return_inverse=True)
        words = used[used < len(self.word)]
        part = copy(self)
        first = (np.cumsum(self.trigrams) - self.trigrams)[words]
        part.word, part.trigrams = self.word[words], self.trigrams[words]
        part.trigram = self.trigram[joined_ranges(first, part.trigrams)]
        return part, at.reshape(windows.shape)


class AttentionGRU:
    """The network; ``parameters`` holds all that is learned."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        small = lambda *shape: (draw.standard_normal(shape) * 0.3 / np.sqrt(shape[0])).astype(np.float32)
        self.parameters = {
            "word": (draw.standard_normal((_WORDS, _INPUT)) * 0.3).astype(np.float32),
            "trigram": (draw.standard_normal((_TRIGRAMS, _INPUT)) * 0.3).astype(np.float32),
            "attend": small(2 * _HIDDEN), "out": small(2 * _HIDDEN), "bias": np.zeros(1, np.float32),
        }
        for side in "fb":
            self.parameters |= {
                f"in_{side}": small(_INPUT, 3 * _HIDDEN), f"state_{side}": small(_HIDDEN, 3 * _HIDDEN),
                f"gate_{side}": np.zeros(3 * _HIDDEN, np.float32),
            }

    def vectors(self, batch: WordBatch) -> np.ndarray:
        """One input vector per distinct word."""
        p = self.parameters
        if not len(batch.word):
            return np.zeros((0, _INPUT), np.float32)
        first = np.cumsum(batch.trigrams) - batch.trigrams
        return p["word"][batch.word] + np.add.reduceat(p["trigram"][batch.trigram], first) / batch.trigrams[:, None]

    def _run(self, side: str, steps: np.ndarray, windows: np.ndarray, real: np.ndarray, keep: list | None) -> np.ndarray:
        """States at every place for one direction; padding leaves a state as it is."""
        h = np.zeros((len(windows), _HIDDEN), np.float32)
        out = np.zeros((WINDOW, len(windows), _HIDDEN), np.float32)
        u = self.parameters[f"state_{side}"]
        for t in range(WINDOW) if side == "f" else reversed(range(WINDOW)):
            x, s, on = steps[windows[:, t]], h @ u, real[:, t, None]
            gates = _sigmoid(x[:, : 2 * _HIDDEN] + s[:, : 2 * _HIDDEN])
            z, r = gates[:, :_HIDDEN], gates[:, _HIDDEN:]
            n = np.tanh(x[:, 2 * _HIDDEN :] + r * s[:, 2 * _HIDDEN :])
            if keep is not None:
                keep.append((t, h, s, z, r, n, on))
            h = h + on * (1 - z) * (n - h)
            out[t] = h
        return out

    def logits(self, vectors: np.ndarray, windows: np.ndarray, tape: dict | None = None) -> np.ndarray:
        """One logit per window of word numbers; the number past the last word is padding."""
        p = self.parameters
        real = windows < len(vectors)
        states = []
        for side in "fb":
            steps = np.vstack((vectors @ p[f"in_{side}"] + p[f"gate_{side}"], np.zeros((1, 3 * _HIDDEN), np.float32)))
            kept = None if tape is None else tape.setdefault(side, [])
            states.append(self._run(side, steps, windows, real, kept))
        h = np.concatenate(states, 2)
        score = np.where(real.T, h @ p["attend"], -1e9)
        share = np.exp(score - score.max(0))
        share /= share.sum(0)
        pooled = (share[:, :, None] * h).sum(0)
        if tape is not None:
            tape.update(h=h, share=share, pooled=pooled, real=real)
        return pooled @ p["out"] + p["bias"]

    def gradients(self, batch: WordBatch, windows: np.ndarray, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of a loss whose slope in each window's logit is ``slope(logits)``."""
        p, tape = self.parameters, {}
        batch, windows = batch.only(windows)
        vectors = self.vectors(batch)
        d = slope(self.logits(vectors, windows, tape))
        h, share, pooled = tape["h"], tape["share"], tape["pooled"]
        g = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * p["out"]
        d_score = share * ((h - pooled) * d_pooled).sum(2)
        g["attend"] = np.einsum("tb,tbh->h", d_score, h)
        d_h = share[:, :, None] * d_pooled + d_score[:, :, None] * p["attend"]
        d_vectors = np.zeros((len(vectors) + 1, _INPUT), np.float32)
        for side, own in (("f", slice(0, _HIDDEN)), ("b", slice(_HIDDEN, None))):
            u = p[f"state_{side}"]
            d_u, d_steps = np.zeros_like(u), np.zeros((len(vectors) + 1, 3 * _HIDDEN), np.float32)
            back = np.zeros((len(windows), _HIDDEN), np.float32)
            for t, before, s, z, r, n, on in reversed(tape[side]):
                back = back + d_h[t, :, own]
                d_n = on * back * (1 - z) * (1 - n * n)
                d_z = on * back * (before - n) * z * (1 - z)
                d_r = d_n * s[:, 2 * _HIDDEN :] * r * (1 - r)
                d_s = np.concatenate((d_z, d_r, d_n * r), 1)
                np.add.at(d_steps, windows[:, t], np.concatenate((d_z, d_r, d_n), 1))
                d_u += before.T @ d_s
                back = back * (1 - on * (1 - z)) + d_s @ u.T
            g[f"state_{side}"], g[f"gate_{side}"] = d_u, d_steps[:-1].sum(0)
            g[f"in_{side}"] = vectors.T @ d_steps[:-1]
            d_vectors[:-1] += d_steps[:-1] @ p[f"in_{side}"].T
        g["word"], g["trigram"] = np.zeros_like(p["word"]), np.zeros_like(p["trigram"])
        np.add.at(g["word"], batch.word, d_vectors[:-1])
        np.add.at(g["trigram"], batch.trigram, np.repeat(d_vectors[:-1] / batch.trigrams[:, None], batch.trigrams, 0))
        return g

    def window_logits(self, batch: WordBatch) -> np.ndarray:
        vectors = self.vectors(batch)
        parts = [self.logits(vectors, batch.windows[i : i + 4096]) for i in range(0, len(batch.windows), 4096)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Chance that each text is toxic: that of its highest window, or 0 without words."""
        data, offsets = text_buffer(column)
        out = np.zeros(len(offsets) - 1)
        for a, b in row_slices(offsets):
            batch = WordBatch(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            np.maximum.at(out, a + batch.row, _sigmoid(self.window_logits(batch)).astype(float))
        return out


def train_toxicity(texts: pa.Array, toxic: np.ndarray, rounds: int = 8, seed: int = 0) -> AttentionGRU:
    """Fit the network to texts labelled 0 or 1 as a whole, in batches of 128 or a sixteenth of them."""
    model, draw = AttentionGRU(seed), np.random.default_rng(seed)
    batch = WordBatch(*text_buffer(texts))
    if not len(batch.windows):
        return model
    adam, size = Adam(model.parameters, 0.015), min(128, len(toxic) // 16 + 1)
    weight = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9)).astype(np.float32)
    for done in range(rounds):
        adam.rate = 0.015 * (1 - done / rounds)
        logit = model.window_logits(batch)
        order = np.lexsort((-logit, batch.row))
        top = order[np.append(True, np.diff(batch.row[order]) > 0)]
        for part in np.array_split(draw.permutation(top), -(-len(top) // size)):
            label, w = toxic[batch.row[part]], weight[batch.row[part]]
            slope = lambda x, label=label, w=w: ((_sigmoid(x) - label) * w / len(label)).astype(np.float32)
            adam.step(model.gradients(batch, batch.windows[part], slope))
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_label: int = TEXTS_PER_LABEL
) -> AttentionGRU:
    """Train on at most ``per_label`` texts of each label, each of them whole and of any length.

    Where texts are so long that fewer make up ``TRAINING_BYTES``, fewer are
    taken, in an order that does not depend on their length. Without labels of both kinds the network stays as it was drawn.
    """
    sample = labelled_sample(docs, labels, "toxic", per_label, usable=usable)
    # At most per_label rows for each label.
    earlier = Window.partitionBy("label").orderBy(F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, -1)
    sample = sample.withColumn("before", F.coalesce(F.sum(F.octet_length("text")).over(earlier), F.lit(0)))
    found = sample.filter(F.col("before") < TRAINING_BYTES).orderBy(F.xxhash64("text")).toArrow()
    return train_toxicity(found["text"].combine_chunks(), found["label"].to_numpy().astype(np.float32))


def toxicity_scores(docs: DataFrame, model: AttentionGRU, text: str = "text") -> DataFrame:
    """``(doc, score)`` for every row; null counts as empty, and texts without words score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(shared.value.scores(batch.column("text")))], ["doc", "score"]
            )

    keep = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*keep).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(score, extended(rows.drop("text").schema, score="double"))


def is_held_out(key: str = "doc_id") -> Column:
    """A quarter of the keys, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~is_held_out())
    return toxicity_scores(docs, model).select(
        "doc.doc_id",
        is_held_out("doc.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
