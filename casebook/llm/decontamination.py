"""Benchmark passages found in training text with an FM-index.

Each slice of a training shard is indexed: its words become integers, their
suffixes are sorted, and a wavelet matrix over the Burrows-Wheeler transform
answers how often a word occurs before any position. All phrases of the
benchmark are then searched backwards, word by word, at once; sampled suffix
positions tell where they occur, and overlapping places merge into spans.

The cost of a search depends on the phrases, not on how often the text repeats
them, and the index never leaves the task that built it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.bytetext import (
    ALNUM,
    LOWER,
    Lookup,
    find_words,
    hash_spans,
    joined_ranges,
    row_slices,
    text_buffer,
)
from casebook.sources import read_table

WINDOW = 10
#: Benchmark items searched in one pass; more items take more passes.
ITEMS_PER_PASS = 100_000
_SAMPLE = 8


class FMIndex:
    """Full-text index of a sequence of integers below ``symbols``; 0 separates."""

    def __init__(self, text: np.ndarray, symbols: int):
        self.text_length = n = len(text) + 1
        text = np.append(text + 1, 0).astype(np.int64)
        order = _suffix_order(text)
        last = text[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(last, minlength=symbols + 1))))
        self.last = last
        self.levels = []
        for bit in reversed(range(int(symbols).bit_length())):
            ones = (last >> bit) & 1
            self.levels.append((bit, n - int(ones.sum()), np.concatenate(([0], np.cumsum(ones)))))
            last = np.concatenate((last[ones == 0], last[ones == 1]))
        sampled = order % _SAMPLE == 0
        self.sampled, self.values = np.concatenate(([0], np.cumsum(sampled))), order[sampled]
        self.is_sampled = sampled

    def _before(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row that ``symbol`` leads to from row ``at``: its start plus its rank there."""
        start = np.zeros_like(at)
        for bit, zeros, ones in self.levels:
            is_one = ((symbol >> bit) & 1).astype(bool)
            at = np.where(is_one, zeros + ones[at], at - ones[at])
            start = np.where(is_one, zeros + ones[start], start - ones[start])
        return self.first[symbol] + at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of rows for each phrase, given as rows of symbols padded with 0 on the left."""
        lo = np.zeros(len(phrases), np.int64)
        hi = np.full(len(phrases), self.text_length, np.int64)
        live = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            live = live[(column[live] > 0) & (hi[live] > lo[live])]
            symbol = column[live].astype(np.int64) + 1
            lo[live], hi[live] = self._before(symbol, lo[live]), self._before(symbol, hi[live])
        return lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the index."""
        out, steps = np.zeros(len(rows), np.int64), 0
        at, left = rows.copy(), np.arange(len(rows))
        while len(left):
            done = self.is_sampled[at]
            out[left[done]] = self.values[self.sampled[at[done]]] + steps
            left, at = left[~done], at[~done]
            at = self._before(self.last[at], at)
            steps += 1
        return out


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    n, width = len(text), 1
    while rank.max() < n - 1:
        follow = np.zeros(n, np.int64)
        follow[: n - width] = rank[width:] + 1
        rank = np.unique(rank * (n + 1) + follow, return_inverse=True)[1].astype(np.int64)
        width *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


@dataclass
class Phrases:
    """Distinct benchmark phrases as rows of word numbers, and the items that hold each."""

    words: Lookup
    n_words: int
    symbols: np.ndarray
    items: list[list[str]]


def phrase_table(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Phrases | None:
    """All runs of ``window`` words of the items; a shorter item is one phrase whole."""
    data, offsets = text_buffer(pa.array([text for _, text in items], pa.string()))
    data = LOWER[data]
    start, end, counts = find_words(data, offsets, ALNUM)
    if not len(start):
        return None
    known, numbers = np.unique(hash_spans(data, start, end), return_inverse=True)
    holders: dict[tuple[int, ...], dict[str, None]] = {}
    stop = np.cumsum(counts)
    for (item, _), lo, hi in zip(items, stop - counts, stop, strict=True):
        ids = (numbers[lo:hi] + 1).tolist()
        for i in range(max(1, len(ids) - window + 1) if ids else 0):
            phrase = (0,) * (window - len(ids)) + tuple(ids[i : i + window])
            holders.setdefault(phrase, {}).update({} if item is None else {item: None})
    return Phrases(Lookup(known), len(known), np.array(list(holders), np.int32), [list(h) for h in holders.values()])


def find_phrases(column: pa.Array, found: list[dict], table: Phrases) -> Iterator[dict]:
    """Add to each text's ``found`` record what the phrases of ``table`` hit in it."""
    data, offsets = text_buffer(column)
    data = LOWER[data]
    width = (table.symbols > 0).sum(1)
    for a, b in row_slices(offsets):
        part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        start, end, counts = find_words(part, bounds, ALNUM)
        row = np.repeat(np.arange(b - a), counts)
        first = np.cumsum(counts) - counts
        new_row = np.diff(row, prepend=-1).astype(bool)
        hit = np.zeros(len(row), bool)
        items = [set(f["items"] or ()) for f in found[a:b]]
        for r in range(b - a):
            for span in found[a + r]["spans"] or ():
                hit[first[r] + span["word"] : first[r] + span["word"] + span["words"]] = True
        numbers = table.words(hash_spans(part, start, end)) + 1
        # A phrase lies within a stretch of benchmark words of one text; index those long enough.
        known = numbers > 0
        edge = np.flatnonzero(np.diff(known, prepend=False) | new_row)
        length = np.diff(np.append(edge, len(row)))
        keep = known[edge] & (length >= width.min())
        if keep.any():
            places = joined_ranges(edge[keep], length[keep])
            # A separator stands between stretches.
            spot = np.arange(len(places)) + np.repeat(np.arange(keep.sum()), length[keep])
            text, origin = np.zeros((2, spot[-1] + 1), np.int64)
            text[spot], origin[spot] = numbers[places], places
            index = FMIndex(text, table.n_words + 1)
            lo, hi = index.search(table.symbols)
            phrase = np.repeat(np.arange(len(lo)), hi - lo)
            at = origin[index.locate(joined_ranges(lo, hi - lo))]
            cover = np.zeros(len(row) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + width[phrase], -1)
            hit |= np.cumsum(cover[:-1]) > 0
            for r, p in np.unique(np.stack((row[at], phrase)), axis=1).T.tolist():
                items[r].update(table.items[p])
        opens = np.flatnonzero(hit & (~np.append(False, hit[:-1]) | new_row))
        closes = np.flatnonzero(hit & (~np.append(hit[1:], False) | np.append(new_row[1:], True)))
        spans: list[list[dict]] = [[] for _ in range(b - a)]
        for r, w, n, s, e in zip(
            row[opens], opens - first[row[opens]], closes - opens + 1,
            start[opens] - bounds[row[opens]], end[closes] - bounds[row[opens]], strict=True,
        ):
            spans[r].append({"word": int(w), "words": int(n), "start": int(s), "end": int(e)})
        for r, n in enumerate(counts.tolist()):
            yield {"n_words": n, "spans": spans[r], "items": sorted(items[r])}


_SPAN = pa.struct([(n, pa.int64()) for n in ("word", "words", "start", "end")])
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])
_FOUND_SQL = (
    "struct<n_words:bigint,spans:array<struct<word:bigint,words:bigint,start:bigint,end:bigint>>,items:array<string>>"
)


def _benchmark_passes(
    benchmark: DataFrame, item: str, text: str, size: int, window: int
) -> Iterator[Phrases]:
    """Phrase tables of at most ``size`` items each; one without phrases if there are none."""
    rows = benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).toLocalIterator()
    any_yet = False
    while batch := [tuple(r) for r in islice(rows, size)]:
        if table := phrase_table(batch, window):
            any_yet = True
            yield table
    if not any_yet:
        yield Phrases(Lookup(np.zeros(0, np.uint64)), 0, np.ones((1, window), np.int32), [[]])


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """``(doc, n_words, n_hit, spans, items)`` for every row of ``docs``.

    Words are runs of ASCII letters and digits and of all non-ASCII characters,
    with A-Z lower-cased. A word is hit when it lies inside an occurrence of
    ``window`` consecutive words of an item, or of a whole shorter item.
    ``spans`` are the merged byte ranges of hit words, ``items`` the sorted ids
    of the items found (an item without an id still hits). Null and wordless
    texts have no words, and an empty benchmark hits nothing. ``doc`` holds the
    input's columns, whatever their names.

    What is sent to the tasks is bounded by ``items_per_pass``: a larger
    benchmark takes more passes, each over all texts.
    """
    found = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(_FOUND_SQL).alias("found"))
    blank = {"spans": None, "items": None}
    for table in _benchmark_passes(benchmark, item, item_text, items_per_pass, window):
        shared = docs.sparkSession.sparkContext.broadcast(table)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc, before = batch.column("doc"), batch.column("found")
                earlier = [f or blank for f in before.to_pylist()]
                cells = list(find_phrases(doc.field(text), earlier, shared.value))
                yield pa.RecordBatch.from_arrays([doc, pa.array(cells, _FOUND)], ["doc", "found"])

        found = found.mapInArrow(search, found.schema)
    spans = F.transform("found.spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    hits = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return found.select("doc", "found.n_words", hits.alias("n_hit"), spans.alias("spans"), "found.items")


def without_spans(text: Column, spans: Column) -> Column:
    """The text with the given byte ranges cut out."""
    raw, n = text.cast("binary"), F.size(spans)
    kept = F.transform(
        F.sequence(F.lit(0), n),
        lambda i: F.substring(
            raw,
            (F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0) + 1).cast("int"),
            (
                F.when(i < n, F.get(spans, i)["start"]).otherwise(F.octet_length(text))
                - F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0)
            ).cast("int"),
        ).cast("string"),
    )
    return F.when(n > 0, F.array_join(kept, "")).otherwise(text)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words inside benchmark passages and the items found."""
    found = contamination(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_table(spark, data_dir, "benchmark"),
    )
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
