"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of fixed size. Equal blocks get one integer
name, in the order of a sort. Adjacent names are then paired and each distinct
pair gets a new name, level by level, until one name stands for the whole
text. Two texts of equally many blocks are identical exactly when their last
names are equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.frames import numbered, saved
from casebook.sources import read_table

BLOCK_BYTES = 4096


def fingerprint(block: Column, attempt: int) -> list[Column]:
    """128 bits of a block, from two hashes seeded by the attempt."""
    return [F.xxhash64(F.lit(2 * attempt + i), block) for i in (0, 1)]


def _named(keys: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``keys`` with increasing integer names in sorted order."""
    return saved(keys.orderBy(*columns).withColumn("name", F.monotonically_increasing_id()), "block-names")


def _name_blocks(
    blocks: DataFrame, fingerprints: Callable[[Column, int], list[Column]]
) -> tuple[DataFrame, list[Column]]:
    """Names of the blocks, and the key columns that find a block's name.

    Blocks meet by fingerprint. The smallest and the largest content under each
    fingerprint are compared; only when they are equal everywhere does a
    fingerprint stand for one content. Otherwise new fingerprints are taken.
    """
    attempt = 0
    while True:
        key = [c.alias(f"key{i}") for i, c in enumerate(fingerprints(F.col("block"), attempt))]
        names = [f"key{i}" for i in range(len(key))]
        found = blocks.select(*key, "block").groupBy(*names).agg(
            (F.min("block") != F.max("block")).alias("clash")
        )
        named = _named(found, names)
        if named.filter("clash").isEmpty():
            return named.drop("clash"), key
        attempt += 1


def text_identities(
    rows: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    fingerprints: Callable[[Column, int], list[Column]] = fingerprint,
) -> DataFrame:
    """``(row, blocks, name)`` for rows ``(row, text)``: equal pairs mean equal texts.

    Null counts as the empty text, which is one empty block. Texts are compared
    byte for byte, with no change.
    """
    size = F.greatest(F.ceil(F.octet_length("text") / block_bytes), F.lit(1)).cast("int")
    raw = F.col("text").cast("binary")
    cut = F.transform(
        F.sequence(F.lit(0), size - 1), lambda i: F.substring(raw, i * block_bytes + 1, F.lit(block_bytes))
    )
    whole = rows.select("row", F.coalesce("text", F.lit("")).alias("text"))
    blocks = whole.select("row", size.alias("blocks"), F.posexplode(cut).alias("pos", "block"))
    names, key = _name_blocks(blocks, fingerprints)
    level = saved(
        blocks.select("row", "blocks", "pos", *key)
        .join(names, names.columns[:-1])
        .select("row", "blocks", "pos", "name"),
        "block-level",
    )
    done = level.filter("blocks = 1").select("row", "blocks", "name")
    longest = level.agg(F.max("blocks")).first()[0] or 1
    width = 1
    while width < longest:
        # A text of so many blocks has one name left once width reaches them.
        even = F.col("pos") % 2 == 0
        pairs = (
            level.filter(F.col("blocks") > width)
            .groupBy("row", "blocks", F.floor(F.col("pos") / 2).alias("pos"))
            .agg(
                F.max(F.when(even, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        names = _named(pairs.select("left", "right").distinct(), ["left", "right"])
        level = saved(pairs.join(names, ["left", "right"]).select("row", "blocks", "pos", "name"), "block-level")
        width *= 2
        done = done.unionByName(
            level.filter(F.col("blocks") <= width).select("row", "blocks", "name")
        )
    return done


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group rows by identical text: ``(row, doc, keep_id, group_size, kept)``.

    Of equal texts the row with the largest ``key`` stays (null keys are
    smallest); rows repeated whole count as members, and one of them stays.
    ``doc`` holds the input's columns, whatever their names. An empty table
    gives an empty result.
    """
    rows = numbered(docs, "exact-rows")
    names = text_identities(rows.select("row", F.col(f"doc.`{text}`").alias("text")))
    members = saved(
        rows.select("row", F.col(f"doc.`{key}`").alias("key")).join(names, "row"), "exact-members"
    )
    groups = saved(
        members.groupBy("blocks", "name").agg(
            F.max(F.struct("key", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
        ),
        "exact-groups",
    )
    # Written on both sides, so a very large group's join partition can be split.
    chosen = members.join(groups, ["blocks", "name"]).select(
        "row",
        F.col("keep.key").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
    )
    return rows.join(chosen, "row")


def drop_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The input's rows without all but one of each group of equal texts."""
    return exact_duplicates(docs, text, key).filter("kept").select("doc.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it and its text's SHA-256."""
    found = exact_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc.doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2(F.coalesce("doc.text", F.lit("")).cast("binary"), 256).alias("text_sha256"),
    )
