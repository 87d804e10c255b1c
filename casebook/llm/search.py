"""Ranked full-text search: every document against many queries, by Block-Max MaxScore.

Documents are held in shards. A shard keeps one list of occurrences for each
query term, cut into blocks of documents and packed to two bytes an occurrence,
with the highest score of each block. For a query, terms whose highest scores
together cannot reach the present last place need not produce candidates. Only
documents with one of the other, essential terms are looked at, and of the
remaining lists only blocks that can still lift a candidate into the result are
unpacked. The best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.bytetext import ALNUM, LOWER, Lookup, find_words, hash_spans, joined_ranges, row_slices, text_buffer
from casebook.llm.frames import saved
from casebook.sources import read_table

#: Documents of a block, whose places in it take one byte each.
BLOCK = 256
#: Blocks looked at together.
STEP = 8
#: A shard ends at so many documents or occurrences.
SHARD_DOCS, SHARD_HITS = 1 << 15, 4_000_000
#: Query words that are searched for in one pass over the documents.
PASS_WORDS = 50_000


@dataclass
class Queries:
    """Query terms by number, and for each query its terms and how often it has them."""

    terms: Lookup
    size: int
    ids: np.ndarray
    wanted: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: pa.Table) -> Queries:
        hashes, counts = _terms(*text_buffer(items.column("text")))
        distinct, number = np.unique(hashes, return_inverse=True)
        ends = np.cumsum(counts)
        wanted = [np.unique(number[end - n : end], return_counts=True) for end, n in zip(ends, counts)]
        return cls(Lookup(distinct), len(distinct), items.column("item").to_numpy(), wanted)


@dataclass
class Corpus:
    """Weights of the query terms, and what a document's length adds to its scores' divisor."""

    weight: np.ndarray
    docs: int
    words: int

    def length_part(self, n: np.ndarray) -> np.ndarray:
        return 12 * (75 + 25 * n * self.docs // max(self.words, 1))

    def score(self, term: np.ndarray, times: np.ndarray, length_part: np.ndarray) -> np.ndarray:
        return self.weight[term] * (1_000_000_000 * times // (1000 * times + length_part))


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of some rows, and each row's number of them."""
    data = LOWER[data]
    start, end, counts = find_words(data, offsets, ALNUM)
    return hash_spans(data, start, end), counts


def _hits(column: pa.Array, queries: Queries) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of rows: the first row, each row's terms, and row, query term and times of what is found."""
    data, offsets = text_buffer(column)
    for a, b in row_slices(offsets):
        hashes, counts = _terms(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        number = queries.terms(hashes)
        some = np.flatnonzero(number >= 0)
        both = np.repeat(np.arange(b - a), counts)[some] * queries.size + number[some]
        both, times = np.unique(both, return_counts=True)
        yield a, counts, *np.divmod(both, max(queries.size, 1)), times


class Shard:
    """Packed lists of the query terms over some documents."""

    def __init__(
        self, corpus: Corpus, terms: int, keys: np.ndarray, rows: np.ndarray, lengths: np.ndarray,
        doc: np.ndarray, term: np.ndarray, times: np.ndarray,
    ):
        self.keys, self.rows = keys, rows
        order = np.lexsort((doc, term))
        doc, term, times = doc[order], term[order], times[order]
        self.corpus, self.length_part = corpus, corpus.length_part(lengths)
        self.blocks = -(-len(lengths) // BLOCK)
        cell = term * self.blocks + doc // BLOCK
        #: Where the occurrences of each term and block start.
        self.start = np.searchsorted(cell, np.arange(terms * self.blocks + 1))
        self.place, self.times = (doc % BLOCK).astype(np.uint8), np.minimum(times, 255).astype(np.uint8)
        self.many = np.flatnonzero(times >= 255)
        self.many_times = times[self.many]
        self.highest = np.zeros(terms * self.blocks, np.int64)
        np.maximum.at(self.highest, cell, corpus.score(term, times, self.length_part[doc]))
        self.highest = self.highest.reshape(terms, self.blocks)

    def unpack(self, term: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the given pairs of term and block, document and score of all their occurrences."""
        cell = term * self.blocks + block
        size = self.start[cell + 1] - self.start[cell]
        at = joined_ranges(self.start[cell], size)
        pair = np.repeat(np.arange(len(cell)), size)
        doc = block[pair] * BLOCK + self.place[at]
        times = self.times[at].astype(np.int64)
        full = np.flatnonzero(times == 255)
        times[full] = self.many_times[np.searchsorted(self.many, at[full])]
        return pair, doc, self.corpus.score(term[pair], times, self.length_part[doc])

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: Best) -> None:
        """Offer to ``best`` all documents that can have a place in it."""
        highest = self.highest[terms] * repeats[:, None]
        bound = highest.max(1, initial=0)
        order = np.argsort(bound, kind="stable")
        terms, repeats, highest = terms[order], repeats[order], highest[order]
        upto = np.cumsum(bound[order])
        for first in range(0, self.blocks, STEP):
            blocks = np.arange(first, min(first + STEP, self.blocks))
            # Documents with none of the essential terms stay below the last place.
            split = int(np.searchsorted(upto, best.least, "left"))
            essential = np.repeat(np.arange(split, len(terms)), len(blocks))
            pair, doc, score = self.unpack(terms[essential], np.tile(blocks, len(terms) - split))
            total = np.zeros(len(blocks) * BLOCK, np.int64)
            np.add.at(total, doc - first * BLOCK, score * repeats[essential[pair]])
            left = np.flatnonzero(total)
            for i in range(split - 1, -1, -1):
                rest = upto[i - 1] if i else 0
                left = left[total[left] + highest[i, first + left // BLOCK] + rest >= best.least]
                if not len(left):
                    break
                needed = np.unique(first + left // BLOCK)
                _, doc, score = self.unpack(np.full(len(needed), terms[i]), needed)
                total[doc - first * BLOCK] += score * repeats[i]
            doc = first * BLOCK + left
            best.offer(total[left], self.keys[doc], self.rows[doc])


class Best:
    """The ``k`` highest scores so far and their documents; ties go by key."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.score = self.key = self.row = np.zeros(0, np.int64)

    def offer(self, score: np.ndarray, key: np.ndarray, row: np.ndarray) -> None:
        good = score >= self.least
        if not good.any():
            return
        score, key, row = (np.concatenate((old, new[good])) for old, new in ((self.score, score), (self.key, key), (self.row, row)))
        order = np.lexsort((row, key, -score))[: self.k]
        self.score, self.key, self.row = score[order], key[order], row[order]
        if len(order) == self.k:
            self.least = int(self.score[-1])


def _corpus(texts: DataFrame, queries: Queries) -> Corpus:
    """Document frequencies of the query terms, and the corpus's size, over all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        total = np.zeros(queries.size + 2, np.int64)
        for batch in batches:
            for _, counts, _, term, _ in _hits(batch.column("text"), queries):
                total[:-2] += np.bincount(term, minlength=queries.size)
                total[-2:] += np.count_nonzero(counts), counts.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["at", "n"])

    found = texts.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(queries.size + 2, np.int64)
    total[found["at"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    docs, words = int(total[-2]), int(total[-1])
    weight = np.floor(1000 * np.log((2 * docs + 2) / (2 * total[:-2] + 1))).astype(np.int64)
    return Corpus(weight, docs, words)


def _search(texts: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``(item, key, row, score)``: the ``k`` best documents of each task for every query."""
    shared = texts.sparkSession.sparkContext.broadcast((queries, _corpus(texts, queries)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus = shared.value
        best = [Best(k) for _ in queries.wanted]
        held: list[tuple[np.ndarray, ...]] = []
        docs = hits = 0

        def finish() -> None:
            shard = Shard(corpus, queries.size, *(np.concatenate(c) for c in zip(*held)))
            for (terms, repeats), found in zip(queries.wanted, best):
                shard.search(terms, repeats, found)

        for batch in batches:
            key, row = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "row"))
            for a, counts, doc, term, times in _hits(batch.column("text"), queries):
                part = slice(a, a + len(counts))
                held.append((key[part], row[part], counts, doc + docs, term, times))
                docs, hits = docs + len(counts), hits + len(doc)
                if docs >= SHARD_DOCS or hits >= SHARD_HITS:
                    finish()
                    held, docs, hits = [], 0, 0
        if held:
            finish()
        for item, found in zip(queries.ids, best):
            columns = [np.full(len(found.score), item), found.key, found.row, found.score]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "key", "row", "score"])

    return texts.filter("key is not null").mapInArrow(search, "item long, key long, row long, score long")


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = 20, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id"
) -> DataFrame:
    """``(item, rank, doc, score)``: for each row of ``items`` the ``k`` rows of ``docs`` that score highest.

    ``item`` and ``doc`` hold the keys. Terms are runs of letters and digits
    and of all non-ASCII characters; only A-Z are lower-cased. A document's
    score adds up, over the item's terms and their repeats, the term's weight
    times its share of a document of that length. Scores are whole numbers
    above 0; equal ones go by ascending key. Fewer than ``k`` documents with a
    common term are all returned.

    Null and empty texts have no terms, on either side. Rows without a key take
    no part as documents, though their words count. Rows that repeat stand each
    for themselves. Items are searched for in as many passes as their words
    need, so what is sent to the executors stays small.
    """
    ready = saved(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_key).alias("id"), F.col(item_text).alias("text")), "search-items")
    words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0)))
    passes = (ready.agg(F.sum(F.greatest(words, F.lit(0)))).first()[0] or 0) // PASS_WORDS + 1
    texts = docs.select(F.col(key).cast("long").alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    found = None
    for i in range(passes):
        part = ready.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).select("item", "text")
        some = _search(texts, Queries.of(part.toArrow()), k)
        found = some if found is None else found.unionByName(some)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "key", "row")
    top = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.join(ready.select("item", "id"), "item").select(F.col("id").alias("item"), "rank", F.col("key").alias("doc"), "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    found = ranked_search(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
