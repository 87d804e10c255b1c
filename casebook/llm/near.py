"""Near duplicates by consistent weighted sampling of TF-IDF shingles.

A text is a weighted set: its runs of five words, each weighing its count times
its inverse document frequency. Improved consistent weighted sampling draws
one shingle per slot of a sketch so that two texts agree in a slot with a
probability equal to their weighted Jaccard similarity. Slots are joined to
bands; texts that share a band are compared shingle by shingle.

Each shingle is drawn for one slot per round, and rounds go on only for texts
with empty slots, so a long text costs little more than reading it once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.bytetext import (
    ALNUM,
    LOWER,
    Lookup,
    find_words,
    hash_spans,
    joined_ranges,
    mix,
    row_slices,
    shingles,
    sum_by_row,
    text_buffer,
)
from casebook.llm.components import connected_components
from casebook.llm.frames import numbered, saved
from casebook.operators.ranking import with_next
from casebook.sources import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 25, 5
#: Shingles in this share of all texts or more have a document frequency of
#: their own, exact to a fifth of it; all others count as this frequent. There
#: are at most (mean shingles of a text) / (this share) such shingles.
COMMON = 1e-3
#: The least weight of a shingle, against 1 for a rare one.
LEAST_WEIGHT = 0.5
#: Texts that a task counts shingles over, where partitions are smaller.
TASK_TEXTS = 10_000
#: Different shingles whose counts a task holds before it reports early.
HELD_SHINGLES = 20_000_000
#: Counters by which rare shingles are told from frequent ones among texts left to compare.
COUNTERS = 1 << 18
#: Texts with the same leading shingle that a task compares with the others at a time.
KEY_TEXTS = 1000

_SLOTS = BANDS * BAND_SLOTS
_HASH = np.uint64((1 << 52) - 1)
_U = np.uint64


@dataclass
class Weights:
    """Inverse document frequencies of the common shingles; the rest weigh 1."""

    common: Lookup
    weight: np.ndarray

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.common(keys)
        return np.where(at >= 0, self.weight[at], 1.0)


def weighted_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, 52-bit key and count of the distinct shingles of at most 4096 rows."""
    data = LOWER[data]
    start, end, counts = find_words(data, offsets, ALNUM)
    keys, counts = shingles(hash_spans(data, start, end), counts, SHINGLE_WORDS)
    both = np.sort((np.repeat(np.arange(len(counts)), counts).astype(_U) << _U(52)) | (keys >> _U(12)))
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1])) if len(both) else np.zeros(0, np.int64)
    both, times = both[first], np.diff(np.append(first, len(both)))
    return (both >> _U(52)).astype(np.int64), both & _HASH, times


def _draws(keys: np.ndarray, log_weight: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """One improved consistent weighted draw per shingle: its rank (25 bits) and identity (20 bits)."""
    x = mix(keys ^ _U(mix(np.array([seed + 1], np.uint64))[0]))
    half, u = _U(32), np.float32(2.0**-32)

    def uniforms(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            ((bits >> half).astype(np.float32) + np.float32(0.5)) * u,
            ((bits & _U(0xFFFFFFFF)).astype(np.float32) + np.float32(0.5)) * u,
        )

    y = mix(x)
    z = mix(y)
    a, b = uniforms(x)
    r = -np.log(a * b)
    a, b = uniforms(y)
    c = -np.log(a * b)
    beta, _ = uniforms(z)
    t = np.floor(log_weight / r + beta)
    score = (np.log(c) - r * (t - beta + 1)).astype(np.float32)
    bits = score.view(np.uint32)
    order = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)) >> 7
    return order.astype(_U), mix(keys ^ (t.astype(np.int64).astype(_U) << _U(53))) & _U(0xFFFFF)


def sketch(rows: np.ndarray, keys: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """``n x slots`` identities of the shingles drawn; -1 throughout for a row without any."""
    out = np.full(n * _SLOTS, -1, np.int64)
    log_weight = np.log(weight).astype(np.float32)

    def fill(at: np.ndarray, slot: np.ndarray, seed: np.ndarray | int, extra: np.ndarray | None = None) -> None:
        order, identity = _draws(keys[at] if extra is None else mix(keys[at] ^ extra), log_weight[at], seed)
        best = np.sort((slot.astype(_U) << _U(45)) | (order << _U(20)) | identity)
        where = (best >> _U(45)).astype(np.int64)
        lead = np.append(True, where[1:] != where[:-1]) if len(where) else np.zeros(0, bool)
        where, identity = where[lead], (best[lead] & _U(0xFFFFF)).astype(np.int64)
        empty = out[where] < 0
        out[where[empty]] = identity[empty]

    at = np.arange(len(keys))
    for seed in range(4):
        if not len(at):
            break
        fill(at, rows[at] * _SLOTS + (mix(keys[at] + _U(seed)) % _U(_SLOTS)).astype(np.int64), seed)
        full = (out.reshape(n, _SLOTS) >= 0).all(1)
        at = at[~full[rows[at]]]
    # Slots still empty draw from all shingles of their row.
    size = np.bincount(rows, minlength=n)
    start = np.cumsum(size) - size
    empty = np.flatnonzero(out < 0)
    for part in np.array_split(empty, max(1, int(size[empty // _SLOTS].sum()) >> 20)):
        row = part // _SLOTS
        slot = np.repeat(part, size[row])
        fill(joined_ranges(start[row], size[row]), slot, 4, mix((slot % _SLOTS).astype(_U)))
    return out.reshape(n, _SLOTS)


def repeated_shingles(batches: Iterator[pa.RecordBatch], added: int = 5_000_000) -> Iterator[pa.RecordBatch]:
    """``(key, texts)``: shingles in more than a fifth of ``COMMON`` of the texts given, reported once.

    After every ``added`` shingles, those found in less than half that share so far are let go.
    What a shingle can have lost by then is remembered, so no count is short by more than that share.
    """
    held, size, seen, before = [], 0, 0, 0
    keys, times, lost = np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0)

    def add_up(share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        new = np.concatenate([keys[:0], *held])
        held.clear()
        new.sort()
        first = np.flatnonzero(np.append(True, new[1:] != new[:-1])) if len(new) else np.zeros(0, np.int64)
        new, n = new[first], np.diff(np.append(first, len(new)))
        # Most new shingles are rare and let go at once, so only the few others are put with those kept.
        at = np.searchsorted(new, keys)
        again = np.flatnonzero(at < len(new))
        again = again[new[at[again]] == keys[again]]
        total, missed = times.copy(), COMMON / 10 * before
        total[again] += n[at[again]]
        n[at[again]] = 0
        old, fresh = total + lost > share * seen, np.flatnonzero((n > 0) & (n > share * seen - missed))
        return (
            np.concatenate((keys[old], new[fresh])),
            np.concatenate((total[old], n[fresh])),
            np.concatenate((lost[old], np.full(len(fresh), missed))),
        )

    def report() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(times)], ["key", "texts"])

    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for a, b in row_slices(offsets):
            held.append(weighted_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])[1])
            size, seen = size + len(held[-1]), seen + b - a
            if size > added:
                keys, times, lost = add_up(COMMON / 10)
                size, before = 0, seen
                # Only among few and very long texts; nothing is rare there yet.
                if len(keys) > HELD_SHINGLES:
                    yield report()
                    keys, times, lost, seen, before = keys[:0], times[:0], lost[:0], 0, 0
    keys, times, lost = add_up(COMMON / 5)
    yield report()


def _common_shingles(texts: DataFrame) -> Weights:
    """Document frequencies over all texts, kept for common shingles only.

    A task reports the shingles found in more than a fifth of ``COMMON`` of its
    texts; a shingle that is common overall loses at most that share of its
    count. Among few texts every shingle looks common, so small partitions are
    read together.
    """
    total = texts.count()
    found = (
        texts.select("text")
        .coalesce(total // TASK_TEXTS + 1)
        .mapInArrow(repeated_shingles, "key long, texts long")
        .groupBy("key")
        .agg(F.sum("texts").alias("texts"))
        .filter(F.col("texts") >= COMMON * 0.8 * total)
        .toPandas()
    )
    share = np.maximum(found["texts"].to_numpy() / max(total, 1), COMMON)
    weight = (1 - np.log(share)) / (1 - np.log(COMMON))
    return Weights(Lookup(found["key"].to_numpy()), np.append(np.maximum(weight, LEAST_WEIGHT), 1.0))


def similarities(left: pa.Array, right: pa.Array, weights: Weights) -> np.ndarray:
    """The larger of weighted and plain Jaccard similarity of each pair of texts.

    Weights fall for shingles of a very large group of copies. The plain measure
    keeps such a group together.
    """
    one, other = text_buffer(left), text_buffer(right)
    out = []
    for a, b in row_slices(one[1] + other[1]):
        sides = [weighted_sets(d[o[a] : o[b]], o[a : b + 1] - o[a]) for d, o in (one, other)]
        both = np.concatenate([(r.astype(_U) << _U(52)) | k for r, k, _ in sides])
        order = np.argsort(both, kind="stable")
        both, times = both[order], np.concatenate([s[2] for s in sides])[order]
        first = np.append(True, both[1:] != both[:-1]) if len(both) else np.zeros(0, bool)
        shared = np.flatnonzero(~first)
        low, high = np.zeros(len(both)), times.astype(float)
        low[shared - 1] = np.minimum(times[shared - 1], times[shared])
        high[shared - 1] = np.maximum(times[shared - 1], times[shared])
        low, high, both = low[first], high[first], both[first]
        weight = weights(both & _HASH)
        counts = np.bincount((both >> _U(52)).astype(np.int64), minlength=b - a)
        weighted = sum_by_row(low * weight, counts) / np.maximum(sum_by_row(high * weight, counts), 1e-9)
        plain = sum_by_row((low > 0).astype(float), counts) / np.maximum(counts, 1)
        out.append(np.maximum(weighted, plain))
    return np.concatenate(out) if out else np.zeros(0)


def _bands(texts: DataFrame, weights: Broadcast[Weights]) -> DataFrame:
    """``(row, bands)``: one hash per band; texts without words have none."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for a, b in row_slices(offsets):
                rows, keys, times = weighted_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                slots = sketch(rows, keys, times * weights.value(keys), b - a).astype(_U)
                slots = slots.reshape(b - a, BANDS, BAND_SLOTS)
                total = np.broadcast_to(np.arange(BANDS, dtype=_U), (b - a, BANDS)).copy()
                for i in range(BAND_SLOTS):
                    total = mix(total * _U(31) + slots[:, :, i])
                some = np.flatnonzero(np.bincount(rows, minlength=b - a))
                flat = pa.array(total[some].ravel().view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), flat)
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(a, b - a).take(pa.array(some)), lists], ["row", "bands"])

    return texts.select("row", "text").mapInArrow(draw, "row long, bands array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, weights: Broadcast[Weights]) -> DataFrame:
    """The pairs whose texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = similarities(batch.column("left"), batch.column("right"), weights.value) >= SIMILARITY
            yield batch.select(["a", "b"]).filter(pa.array(close))

    # Few rows take part in later passes; then Spark can send their numbers to the texts instead of moving these.
    texts = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "row", "left_semi")
    left = texts.select(F.col("row").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("row").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """About how many of ``texts`` hold a shingle, at its key modulo ``COUNTERS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for a, b in row_slices(offsets):
                keys = weighted_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])[1]
                np.add.at(total, (keys % _U(COUNTERS)).astype(np.int64), 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["at", "n"])

    found = texts.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(COUNTERS, np.int32)
    out[found["at"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.int32).max)
    return out


def _leading_shingles(texts: DataFrame, weights: Broadcast[Weights]) -> DataFrame:
    """``(row, root, key, weight, weight_left, size, size_left)``: the shingles by which similar texts meet.

    All texts list their shingles in one order, rare ones first. The first one
    that two texts share has all that they share at or after it. So a text can
    leave out those after which too little is left for ``SIMILARITY``, by weight
    (``weight_left`` of ``weight``) and by number (``size_left`` of ``size``).
    """
    counts_of = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = counts_of.value
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for a, b in row_slices(offsets):
                rows, keys, times = weighted_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                order = np.lexsort((keys, often[(keys % _U(COUNTERS)).astype(np.int64)], rows))
                keys, weight = keys[order], (times * weights.value(keys))[order]
                counts = np.bincount(rows, minlength=b - a)
                columns, keep = [], np.zeros(len(keys), bool)
                for each in (weight, np.ones(len(keys))):
                    whole = sum_by_row(each, counts)
                    before = np.cumsum(each) - each - np.repeat(np.cumsum(whole) - whole, counts)
                    whole = np.repeat(whole, counts)
                    keep |= whole - before >= (SIMILARITY - 1e-6) * whole
                    columns += [whole, whole - before]
                own = batch.slice(a, b - a).select(["row", "root"]).take(pa.array(rows[keep]))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(keys[keep].astype(np.int64)), *(pa.array(c[keep]) for c in columns)],
                    ["row", "root", "key", "weight", "weight_left", "size", "size_left"],
                )

    return texts.select("row", "root", "text").mapInArrow(
        lead, "row long, root long, key long, weight double, weight_left double, size double, size_left double"
    )


def _possible_pairs(texts: DataFrame, weights: Broadcast[Weights]) -> DataFrame:
    """``(a, b)``: all pairs of ``texts (row, root, text)`` of different roots that can be similar enough."""
    leading = saved(_leading_shingles(texts, weights), "near-leading")
    # Texts of a key's largest class are only compared with the others, never among themselves.
    keys = (
        leading.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), (F.sum("n") - F.max("n")).alias("others"))
        .filter("others > 0")
    )
    leading = saved(leading.join(saved(keys, "near-keys"), "key"), "near-leading")
    parts = F.expr(f"others div {KEY_TEXTS} + 1")
    left = leading.filter("root != main").withColumn("part", F.pmod(F.xxhash64("row"), parts)).alias("l")
    right = leading.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).alias("r")
    least = SIMILARITY / (1 + SIMILARITY) - 1e-6
    enough = " or ".join(f"least(l.{c}_left, r.{c}_left) >= {least} * (l.{c} + r.{c})" for c in ("weight", "size"))
    once = "l.root != r.root and (r.root = r.main or l.row < r.row)"
    met = left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.part") == F.col("r.part")) & F.expr(f"{once} and ({enough})"))
    return met.select(F.least("l.row", "r.row").alias("a"), F.greatest("l.row", "r.row").alias("b")).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(doc, class_id, class_size, kept)`` for every row of ``docs``.

    Texts of a similarity of 0.8 or more, and chains of them, share a class. Its
    id is the smallest ``key`` in it, whose row stays. Words are compared without
    case and punctuation. Equal texts are one text; texts without words (null
    and empty ones too) are near only to equal texts. ``doc`` holds the input's
    columns.

    In a band shared by many texts each is compared with the band's first text
    and with its neighbour in the order of another band. Bands that still hold
    texts of different classes are gone through again in further orders, until
    a pass adds less than a tenth to the links. The texts of bands that are mixed even then meet
    by their rarest shingles, which leaves out no pair that is similar enough.
    """
    rows = numbered(docs, "near-rows")
    texts = rows.select("row", F.coalesce(F.col(f"doc.`{text}`"), F.lit("")).alias("text"))
    same = [F.xxhash64(F.lit(i), "text").alias(f"same{i}") for i in (0, 1)]
    copies = saved(texts.select("row", *same), "near-copies")
    firsts = saved(copies.groupBy("same0", "same1").agg(F.min("row").alias("first")), "near-firsts")
    copies = saved(copies.join(firsts, ["same0", "same1"]).select("row", "first"), "near-copies")
    # Sent once for all steps. The result reads written tables only, so it can go at the end.
    weights = docs.sparkSession.sparkContext.broadcast(_common_shingles(texts))
    bands = saved(_bands(texts, weights), "near-bands").join(copies.filter("row = first").select("row"), "row")
    # Each entry takes along two other bands, by which the texts of a band are put in order.
    entries = bands.select("row", "bands", F.posexplode("bands").alias("i", "band")).select(
        "row", "band", *[F.col("bands")[(F.col("i") + step) % BANDS].alias(f"by{step}") for step in (1, 8)]
    )
    crowded = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("lead")).filter("n > 1")
    # By text, so that each text's class is looked up once in a pass and not for each of its bands.
    entries = entries.join(saved(crowded, "near-crowded"), "band").groupBy("row").agg(
        F.collect_list(F.struct("band", "lead", "by1", "by8")).alias("entries")
    )
    entries = saved(entries, "near-entries")
    texts = saved(texts.join(entries.select("row"), "row", "left_semi"), "near-texts")
    links = tried = None
    roots = None
    order, few = 1, False
    while True:
        by = [F.xxhash64(F.lit(order // 2), f"by{step}") for step in ((1, 8) if order % 2 else (8, 1))]
        if roots is None:
            member = entries.withColumn("root", F.col("row"))
        else:
            member = entries.join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
        member = member.select("row", "root", F.inline("entries")).select("band", "row", "lead", by[0].alias("by"), by[1].alias("then"), "root")
        if roots is not None:
            mixed = member.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
            member = saved(member.join(saved(mixed.select("band"), "near-mixed"), "band"), "near-members")
        if few:
            break
        ordered = with_next(member, ["band"], ["by", "then", "row"], ["row", "root"])
        pairs = ordered.select("row", F.explode(F.array(F.struct(F.col("next_row").alias("to"), F.col("next_root").alias("at")), F.struct(F.col("lead").alias("to"), F.lit(None).cast("long").alias("at")))).alias("other"), "root")
        pairs = pairs.filter("other.to is not null and other.to != row and (other.at is null or other.at != root)").select(
            F.least("row", "other.to").alias("a"), F.greatest("row", "other.to").alias("b")
        ).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = saved(pairs, "near-pairs")
        if pairs.isEmpty():
            break
        tried = pairs if tried is None else tried.unionByName(pairs)
        new = saved(_verified(pairs, texts, weights), "near-links")
        if new.isEmpty():
            break
        links = new if links is None else links.unionByName(new)
        roots = connected_components(links)
        order, few = order + 1, 10 * new.count() < links.count()
    if tried is not None:
        left = saved(member.select("row", "root").distinct(), "near-left")
        pairs = _possible_pairs(texts.join(left, "row"), weights).join(tried, ["a", "b"], "left_anti")
        new = saved(_verified(saved(pairs, "near-pairs"), texts, weights), "near-links")
        if not new.isEmpty():
            links = new if links is None else links.unionByName(new)
            roots = connected_components(links)
    weights.destroy()
    if roots is None:
        classes = copies.select("row", F.col("first").alias("root"))
    else:
        classes = copies.join(roots.withColumnRenamed("node", "first"), "first", "left").select(
            "row", F.coalesce("root", "first").alias("root")
        )
    members = saved(rows.select("row", F.col(f"doc.`{key}`").alias("key")).join(classes, "row"), "near-members")
    sizes = saved(
        members.groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("keep"), F.count(F.lit(1)).alias("class_size")),
        "near-classes",
    )
    chosen = members.join(sizes, "root").select(
        "row", F.col("keep.key").alias("class_id"), "class_size", (F.col("row") == F.col("keep.row")).alias("kept")
    )
    return rows.join(chosen, "row").drop("row")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The input's rows with one row of each class of near duplicates."""
    return near_duplicates(docs, text, key).filter("kept").select("doc.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "class_id", "class_size", "kept")
