"""Placing documents in shards by a weighted hash tree.

A document descends from region to rack to shard. At each level every child
draws ``-ln(u) / weight`` with ``u`` hashed from the document's key and the
child's name, and the smallest draw wins. A child is thus chosen in proportion
to its weight, and a change of weights moves documents only into or out of the
subtrees whose weights changed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.bytetext import mix
from casebook.operators.ranking import with_positions
from casebook.sources import read_table

#: Region name -> rack name -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, racks: int = 2, per_rack: int = 5) -> Tree:
    """Shards 0 to ``shards - 1`` of weight 1 in racks and regions of fixed size."""
    tree: Tree = {}
    for s in range(shards):
        rack = s // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[s] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own.

    No other subtree's weight changes, so documents move into the new shard only.
    """
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _descend(keys: np.ndarray, node: dict, shards: np.ndarray, rows: np.ndarray) -> None:
    """Write the shard of each of ``rows`` below ``node`` into ``shards``."""
    children = [(name, below, _weight(below)) for name, below in node.items()]
    children = [child for child in children if child[2] > 0]
    best, won = np.full(len(rows), np.inf), np.zeros(len(rows), np.int32)
    for i, (name, _, weight) in enumerate(children):
        seed = int.from_bytes(hashlib.blake2b(str(name).encode(), digest_size=8).digest(), "big")
        bits = mix(mix(keys[rows]) ^ np.uint64(seed)) >> np.uint64(11)
        draw = -np.log((bits + 0.5) / (1 << 53)) / weight
        won[draw < best] = i
        best = np.minimum(best, draw)
    for i, (name, below, _) in enumerate(children):
        here = rows[won == i]
        if isinstance(below, dict):
            _descend(keys, below, shards, here)
        else:
            shards[here] = name


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` belongs to. A null key is a key like any other."""
    if _weight(tree) <= 0:
        raise ValueError("the tree has no weight")

    @F.pandas_udf("int")
    def descend(keys: pd.Series) -> pd.Series:
        shards = np.zeros(len(keys), np.int32)
        _descend(keys.to_numpy().astype(np.uint64), tree, shards, np.arange(len(keys)))
        return pd.Series(shards)

    return descend(F.xxhash64(key.cast("string")))


def place_documents(docs: DataFrame, tree: Tree, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, size, text_crc32, shard, slot)`` for every row.

    ``size`` is the text's UTF-8 bytes plus 16 (a null text has none), ``slot``
    the gapless place within the shard in order of the key. Repeated rows take
    a slot each.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(value) + 16).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"),
    )
    return with_positions(placed, [key, "size", "text_crc32"], ["shard"], "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards 0 to 39, and where they would be with one shard more."""
    tree = even_tree(40)
    placed = place_documents(read_table(spark, data_dir, "documents"), tree)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), with_new_region(tree, 40)).alias("grown_shard"),
    )
