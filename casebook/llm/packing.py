"""Packing tokenized documents into training sequences by best fit over length counts.

Only the number of pieces of each length is needed to plan the packing. The
plan goes through lengths from long to short and fills the fullest sequence
that still has room, for whole groups of equal sequences at once. Pieces then
take the planned places by joining on their rank among pieces of their length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.bytetext import find_words, hash_spans, joined_ranges, row_slices, text_buffer
from casebook.llm.frames import extended, saved
from casebook.operators.ranking import with_positions
from casebook.sources import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: How byte-level BPE vocabularies of this family split text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PLAIN = np.ones(256, bool)
_PLAIN[[0x20, 0x0A]] = False
_OTHER_SPACE = re.compile(r"[^\S \n]")


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE ranks, and the ids of added tokens, which stand for their whole text."""

    ranks: bytes
    added: dict[str, int]


class WordTokenizer:
    """Token ids of many texts, encoding each distinct word once per slice.

    Tokens never reach over the end of a run of non-space characters, so words
    with the space before them can be encoded apart from each other. Texts with
    white space other than spaces and line ends, or with added tokens, are
    encoded whole.
    """

    def __init__(self, vocabulary: Vocabulary):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.ranks.splitlines())}
        encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=vocabulary.added
        )
        self.encode = encoding.encode_ordinary
        self.encode_whole = lambda text: encoding.encode(text, allowed_special="all")
        self.added = list(vocabulary.added)
        self.width = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self.width[rank] = len(token)

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = text_buffer(column)
        for a, b in row_slices(offsets):
            yield from self._slice(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        raw = data.tobytes()
        start, end, counts = find_words(data, offsets, _PLAIN)
        # A word takes the white space before it along; what follows a text's last word is left over.
        first = np.cumsum(counts) - counts
        begin = np.append(0, end[:-1]) if len(end) else end
        begin[first[counts > 0]] = offsets[:-1][counts > 0]
        keys = hash_spans(data, begin, end)
        _, lead, inverse = np.unique(keys, return_index=True, return_inverse=True)
        # With a line end before it, a text's bare first word keeps its own tokens.
        bare = begin[lead] == start[lead]
        words = [b"\n" * n + raw[i:j] for n, i, j in zip(bare.tolist(), begin[lead].tolist(), end[lead].tolist(), strict=True)]
        ids = np.array(self.encode(b"".join(words).decode("utf-8")), np.int64)
        stop = np.cumsum([len(w) for w in words])
        last = np.searchsorted(np.cumsum(self.width[ids]), stop) + 1 if len(words) else stop
        head = np.append(0, last[:-1]) + bare if len(words) else last
        size = last - head
        per_word = size[inverse]
        flat = ids[joined_ranges(head[inverse], per_word)]
        upto = np.append(0, np.cumsum(per_word))
        for r, n in enumerate(counts.tolist()):
            lo, hi = int(offsets[r]), int(offsets[r + 1])
            text = raw[lo:hi].decode("utf-8")
            if _OTHER_SPACE.search(text) or any(token in text for token in self.added):
                yield np.array(self.encode_whole(text), np.int64)
                continue
            own = flat[upto[first[r]] : upto[first[r] + n]]
            tail = raw[int(end[first[r] + n - 1]) if n else lo : hi]
            yield np.append(own, self.encode(tail.decode("utf-8"))).astype(np.int64) if tail else own


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Each entry ``(length, first, pieces, sequences, sequence, offset)`` places
    the pieces of ranks ``first`` to ``first + pieces - 1``: they fill
    ``sequences`` sequences in turn, numbered from ``sequence`` on, starting at
    ``offset`` and again after every round.
    """
    plan, opened = [], 0
    room: dict[int, list[tuple[int, int]]] = {}
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            free = min((r for r in room if r >= length), default=capacity)
            each = free // length
            if free in room:
                sequence, n = room[free].pop()
                if not room[free]:
                    del room[free]
            else:
                sequence, n = opened, -(-left // each)
                opened += n
            used = min(n, left // each)
            if used:
                plan.append((length, rank, used * each, used, sequence, capacity - free))
                rank, left = rank + used * each, left - used * each
                if free > each * length:
                    room.setdefault(free - each * length, []).append((sequence, used))
            if used < n and left:
                plan.append((length, rank, left, 1, sequence + used, capacity - free))
                if free > left * length:
                    room.setdefault(free - left * length, []).append((sequence + used, 1))
                used, left = used + 1, 0
            if used < n:
                room.setdefault(free, []).append((sequence + used, n - used))
    return plan


def token_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``(row, key, piece, start, length, ids_crc32)``: each document's tokens, cut where too long.

    An end token closes every document, also an empty one. Only the first piece
    of a long document may be shorter than ``capacity``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(shared.value)
        for batch in batches:
            out = []
            for row, ids in enumerate(tokenizer(batch.column("text"))):
                ids = np.append(ids, END_TOKEN).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    out.append((row, piece, lo, hi - lo, zlib.crc32(ids[lo:hi].tobytes())))
            rows, *rest = np.array(out, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows)) for c in ("row", "key")), *map(pa.array, rest)],
                ["row", "key", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(
        cut, extended(rows.drop("text").schema, piece="long", start="long", length="long", ids_crc32="long")
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` in it.

    Every sequence is filled from 0 without gaps and holds at most ``capacity``
    tokens. Null texts count as empty; repeated rows are packed each.
    """
    pieces = saved(token_pieces(docs, vocabulary, capacity, text, key), "token-pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    plan = docs.sparkSession.createDataFrame(
        plan_packing(counts, capacity),
        "length long, first long, pieces long, sequences long, sequence long, base long",
    )
    ranked = with_positions(pieces, ["row", "piece"], ["length"], "rank")
    # The plan's size depends on the capacity, not on the number of documents.
    placed = ranked.join(F.broadcast(plan), "length").filter("rank >= first and rank < first + pieces")
    return placed.select(
        "key",
        F.col("piece").cast("int").alias("piece"),
        "start",
        "length",
        "ids_crc32",
        F.expr("sequence + (rank - first) % sequences").alias("sequence_id"),
        F.expr("base + (rank - first) div sequences * length").alias("offset"),
    ).withColumnRenamed("key", key)


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The byte-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as tokenizer:
        return Vocabulary(ranks.read(), {t["content"]: t["id"] for t in json.load(tokenizer)["added_tokens"]})


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of at most 1024 tokens, packed into sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary())
