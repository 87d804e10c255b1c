"""Text probabilities by context-tree weighting, beside a word-count baseline.

The model reads a text byte by byte. Each byte is eight binary decisions, each
with its own context tree over the bytes before it. A node of a tree estimates
its decision by the Krichevsky-Trofimov rule, and context-tree weighting mixes
the estimates of all depths by how well each has described the corpus so far.

All counts come from one pass over the texts, and every context counts. Longer
contexts that end in the same two bytes form trees of their own, so tasks build
them side by side; only those of up to one byte are joined on the driver. Runs of
bytes that are frequent are then looked up in the tasks, all others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.bytetext import LOWER, NONSPACE, Lookup, find_words, hash_spans, row_slices, sum_by_row, text_buffer
from casebook.llm.frames import extended, saved
from casebook.sources import read_table

#: Bytes of context.
DEPTH = 3
#: Contexts of fewer bytes form the trees' top, of at most 255 * 256 nodes for each depth.
TOP = 2
#: Runs of bytes of at least this share of all are looked up in the tasks, the rest by a join.
GRAM_SHARE = 1e-7
#: Runs of bytes whose trees a task builds at once; those that end in the same context are at most 65,536.
GROUP_GRAMS = 250_000
#: Tokens of at least this share of all tokens are looked up in the tasks, the rest by a join.
TOKEN_SHARE = 1e-6
_END = np.uint64(0x5851F42D4C957F2D)
_FLUSH = 4_000_000


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of each text, its end included last, and how many it has."""
    data = LOWER[data]
    start, end, counts = find_words(data, offsets, NONSPACE)
    return np.insert(hash_spans(data, start, end), np.cumsum(counts), _END), counts + 1


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte below the ``DEPTH`` bytes before it, as one number; a zero byte ends a text."""
    data = np.insert(data, offsets[1:], 0).astype(np.uint32)
    size = np.diff(offsets) + 1
    first = np.cumsum(size) - size
    grams = data.copy()
    for back in range(1, DEPTH + 1):
        before = np.zeros_like(data)
        before[back:] = data[:-back]
        for j in range(back):
            before[first[size > j] + j] = 0
        grams |= before << np.uint32(8 * back)
    return grams, size


def corpus_counts(texts: DataFrame) -> DataFrame:
    """``(kind, key, times, seen)``: how often each token and each run of bytes occurs in ``text``.

    ``times`` counts the texts for which ``learn`` holds, ``seen`` all of them.
    Tokens are counted where ``learn`` holds only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, bool], list[np.ndarray]] = {("token", True): [], ("bytes", True): [], ("bytes", False): []}

        def report(kind: str, learn: bool) -> pa.RecordBatch:
            keys, seen = np.unique(np.concatenate(held[kind, learn]), return_counts=True)
            held[kind, learn] = []
            return pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(keys)), pa.array(keys.astype(np.int64)), pa.array(seen * learn), pa.array(seen)],
                ["kind", "key", "times", "seen"],
            )

        for batch in batches:
            for learn in (True, False):
                data, offsets = text_buffer(batch.filter(pc.equal(batch.column("learn"), learn)).column("text"))
                for a, b in row_slices(offsets):
                    part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                    if learn:
                        held["token", learn].append(_tokens(part, bounds)[0])
                    held["bytes", learn].append(_grams(part, bounds)[0])
                    for kind, arrays in held.items():
                        if sum(map(len, arrays)) > _FLUSH:
                            yield report(*kind)
        for kind in held:
            if held[kind]:
                yield report(*kind)

    counted = texts.select("text", "learn").mapInArrow(count, "kind string, key long, times long, seen long")
    return counted.groupBy("kind", "key").agg(F.sum("times").alias("times"), F.sum("seen").alias("seen"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series above 8."""
    shift = np.zeros_like(x)
    for i in range(8):
        shift += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov rule gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


class ContextTrees:
    """Weighted context trees; ``levels[i]`` has ``(gram, times)`` for contexts of ``first + i`` bytes.

    A gram is the context above the byte that followed. Trees can be built in
    parts: ``below`` has the nodes of the last level and the log probability of
    all decisions in longer contexts, ``above`` are the trees of shorter ones.
    """

    def __init__(
        self,
        levels: list[tuple[np.ndarray, np.ndarray]],
        first: int = 0,
        below: tuple[np.ndarray, np.ndarray] | None = None,
        above: ContextTrees | None = None,
    ):
        keys, counts = [], []
        for grams, times in levels:
            byte, context = grams & 0xFF, grams >> 8
            nodes, ones = [], []
            for i in range(8):
                nodes.append((context << 8) | (1 << i) | (byte >> (8 - i)))
                ones.append((byte >> (7 - i)) & 1)
            node, at = np.unique(np.concatenate(nodes), return_inverse=True)
            both = np.bincount(2 * at + np.concatenate(ones), np.tile(times, 8).astype(float), 2 * len(node))
            keys.append(node)
            counts.append(both.reshape(-1, 2).astype(float))
        parents = [None] + [
            np.searchsorted(keys[d - 1], keys[d] & ((1 << (8 * (first + d))) - 1)) for d in range(1, len(keys))
        ]
        # From the leaves up: the probability of all decisions below a node, and the share its own rule has in it.
        last = len(keys) - 1
        total = [_kt(*c.T) for c in counts]
        own = [np.ones(len(k)) for k in keys]
        rest = [c.copy() for c in counts]

        def weigh(d: int, split: np.ndarray) -> None:
            alone = total[d]
            total[d] = np.logaddexp(alone, split) - np.log(2)
            own[d] = np.exp(alone - np.log(2) - total[d])

        if below is not None:
            rest[last][:] = 0
            weigh(last, np.bincount(np.searchsorted(keys[last], below[0]), below[1], len(keys[last])))
        for d in range(last, 0, -1):
            n = len(keys[d - 1])
            for side in (0, 1):
                rest[d - 1][:, side] -= np.bincount(parents[d], counts[d][:, side], n)
            weigh(d - 1, np.bincount(parents[d], total[d], n) + _kt(*np.maximum(rest[d - 1], 0).T))
        self.first, self.above, self.top = first, above, (keys[0], total[0])
        # From the root down: the chance of a one when the known context ends at a node.
        self.nodes, self.chance = [Lookup(k) for k in keys], []
        gathered, open_share = np.zeros(len(keys[0])), np.ones(len(keys[0]))
        if above is not None:
            at = above.nodes[-1](keys[0] & ((1 << (8 * first)) - 1))
            gathered, open_share = above.gathered[at], above.open_share[at]
        for d, c in enumerate(counts):
            if d:
                gathered, open_share = gathered[parents[d]], open_share[parents[d]]
            rule = (c[:, 1] + 0.5) / (c.sum(1) + 1)
            leaf = (rest[d][:, 1] + 0.5) / (rest[d].sum(1) + 1)
            self.chance.append(gathered + open_share * (own[d] * rule + (1 - own[d]) * leaf))
            gathered, open_share = gathered + open_share * own[d] * rule, open_share * (1 - own[d])
        self.gathered, self.open_share = gathered, open_share

    def _one(self, context: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The chance of a one at each node, by the longest context known there."""
        chance, left = np.full(len(node), 0.5), np.arange(len(node))
        for d in reversed(range(len(self.nodes))):
            at = self.nodes[d](((context[left] & ((1 << (8 * (self.first + d))) - 1)) << 8) | node[left])
            chance[left[at >= 0]] = self.chance[d][at[at >= 0]]
            left = left[at < 0]
        if self.above is not None:
            chance[left] = self.above._one(context[left], node[left])
        return chance

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's byte after its context."""
        grams = grams.astype(np.int64)
        byte, context, out = grams & 0xFF, grams >> 8, np.zeros(len(grams))
        for i in range(8):
            chance = self._one(context, (1 << i) | (byte >> (8 - i)))
            out += np.log10(np.where((byte >> (7 - i)) & 1, chance, 1 - chance))
        return out


def _levels(grams: np.ndarray, times: np.ndarray, depths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Grams that occur, with their contexts cut to each of ``depths`` bytes, and how often they do."""
    grams, times, levels = grams[times > 0], times[times > 0], []
    for depth in depths:
        short, at = np.unique(grams & ((1 << (8 * (depth + 1))) - 1), return_inverse=True)
        levels.append((short, np.bincount(at, times, len(short))))
    return levels


def gram_chances(grams: DataFrame, count: int) -> DataFrame:
    """``(key, seen, log10)``: the log10 probability of the last byte of each of ``count`` grams after the others.

    ``grams`` has ``key``, ``times`` and ``seen`` as in ``corpus_counts``.
    """
    context = F.col("key").bitwiseAND(((1 << (8 * TOP)) - 1) << 8)
    groups = grams.groupBy(F.pmod(F.hash(context), F.lit(1 + count // GROUP_GRAMS)))

    def trees(group: pa.Table, above: ContextTrees | None = None) -> ContextTrees:
        key, times = (group.column(c).to_numpy() for c in ("key", "times"))
        return ContextTrees(_levels(key, times, range(TOP, DEPTH + 1)), TOP, above=above)

    def totals(group: pa.Table) -> pa.Table:
        node, total = trees(group).top
        node, at = np.unique(node & ((1 << (8 * TOP)) - 1), return_inverse=True)
        return pa.table({"node": node, "total": np.bincount(at, total, len(node)).astype(float)})

    # At most 255 * 256 nodes and 256 * 256 grams.
    below = groups.applyInArrow(totals, "node long, total double").groupBy("node").agg(F.sum("total").alias("total")).toPandas()
    short = grams.groupBy(F.col("key").bitwiseAND((1 << (8 * TOP)) - 1).alias("key")).agg(F.sum("times").alias("times")).toPandas()
    levels = _levels(short["key"].to_numpy(np.int64), short["times"].to_numpy(np.int64), range(TOP))
    top = ContextTrees(levels, below=(below["node"].to_numpy(np.int64), below["total"].to_numpy(float)))
    shared = grams.sparkSession.sparkContext.broadcast(top)

    def chances(group: pa.Table) -> pa.Table:
        key = group.column("key")
        return pa.table({"key": key, "seen": group.column("seen"), "log10": trees(group, shared.value)(key.to_numpy())})

    return groups.applyInArrow(chances, "key long, seen long, log10 double")


def score_texts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """``(doc, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``doc`` holds the input's columns but the text.

    Rows for which ``learn`` holds are the corpus. ``score`` is the trees' log10
    probability of the text's bytes and its end; per byte, and in bits, it is the
    code length. ``base_score`` sums the add-one log10 shares of the text's tokens
    (parted by white space, A-Z lower-cased, the end being one more). Null counts
    as empty. With no rows to learn from, every decision is even.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = saved(corpus_counts(texts), "corpus-counts")
    sizes = counts.groupBy("kind").agg(F.sum("times"), F.sum("seen"), F.count(F.lit(1))).collect()
    sizes = {kind: numbers for kind, *numbers in sizes}
    n, _, distinct = sizes.get("token", (0, 0, 0))
    _, all_bytes, distinct_grams = sizes.get("bytes", (0, 0, 0))
    grams = saved(gram_chances(counts.filter("kind = 'bytes'").drop("kind"), distinct_grams), "gram-chances")
    tokens = counts.filter("kind = 'token'").select("key", "times", F.log10(F.col("times") + 1).alias("log10"))
    often, usual = F.col("times") >= TOKEN_SHARE * n, F.col("seen") >= GRAM_SHARE * all_bytes
    # At most 1 / TOKEN_SHARE tokens and 1 / GRAM_SHARE runs of bytes.
    frequent = [t.select("key", "log10").toPandas() for t in (tokens.filter(often), grams.filter(usual))]
    shared = spark.sparkContext.broadcast(
        [(Lookup(t["key"].to_numpy()), np.append(t["log10"].to_numpy(float), 0.0)) for t in frequent]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, log10), (usual, chance) = shared.value
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for a, b in row_slices(offsets):
                part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                keys, sizes = _tokens(part, bounds)
                at = known(keys)
                grams, lengths = _grams(part, bounds)
                gram_at = usual(grams)
                rare, odd = np.flatnonzero(at < 0), np.flatnonzero(gram_at < 0)
                each = np.arange(b - a)
                rows = np.concatenate([each, np.repeat(each, sizes)[rare], np.repeat(each, lengths)[odd]])
                own = batch.slice(a, b - a)
                count = len(rare) + len(odd)
                filled = lambda values, count=count: pa.array(np.append(values, np.zeros(count, values.dtype)))
                number = own.column("row").to_numpy()
                docs = pa.concat_arrays([own.column("doc"), pa.nulls(count, own.column("doc").type)])
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("row").take(pa.array(rows)),
                        docs,
                        filled(sizes.astype(np.int64)),
                        filled(sum_by_row((at >= 0).astype(np.int64), sizes)),
                        filled(sum_by_row(log10[at], sizes)),
                        filled(sum_by_row(chance[gram_at], lengths)),
                        # A text's own row has a key that spreads it in the join and counts for nothing.
                        pa.array(np.concatenate([number * 0x9E3779B1, keys[rare].astype(np.int64), grams[odd].astype(np.int64)])),
                        pa.array(np.repeat(np.arange(3), [b - a, len(rare), len(odd)])),
                    ],
                    ["row", "doc", "n_tokens", "n_known", "logs", "score", "key", "rare"],
                )

    keep = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("doc"), F.col(text).alias("text")
    )
    fields = extended(
        rows.drop("text").schema,
        n_tokens="long", n_known="long", logs="double", score="double", key="long", rare="long",
    )
    parts = rows.mapInArrow(score, fields)
    joined = tokens.filter(~often).select(F.lit(1).cast("long").alias("rare"), "key", "log10").unionByName(
        grams.filter(~usual).select(F.lit(2).cast("long").alias("rare"), "key", "log10")
    )
    found = parts.join(joined, ["rare", "key"], "left")
    from_join = lambda kind: F.coalesce(F.sum(F.when(F.col("rare") == kind, F.col("log10"))), F.lit(0.0))
    whole = found.groupBy("row").agg(
        F.first("doc", ignorenulls=True).alias("doc"),
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count_if((F.col("rare") == 1) & F.col("log10").isNotNull())).alias("n_known"),
        (F.sum("logs") + from_join(1)).alias("logs"),
        (F.sum("score") + from_join(2)).alias("score"),
    )
    return whole.select(
        "doc",
        "n_tokens",
        "n_known",
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(n + distinct + 1))).alias("base_score"),
        "score",
    )


def is_held_out(key: str = "doc_id") -> Column:
    """A seventh of the keys, which the model does not learn from. A null key is learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under the context trees and under token counts."""
    found = score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ~is_held_out())
    return found.select(
        "doc.doc_id", is_held_out("doc.doc_id").alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )
