"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``. ``run`` writes what a
stage returns and hands the written table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import decontamination, exact, near, packing, quality
from casebook.llm.frames import saved
from casebook.sources import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is likely to be rated good."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.keep_good(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return exact.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each class of near duplicates."""
    return near.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with benchmark passages cut out of their texts."""
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"))
    text = decontamination.without_spans(F.col("doc.text"), F.col("spans"))
    cleaned = found.select("doc", text.alias("cleaned"), "n_hit")
    columns = {c: F.col(f"doc.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        length = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_hit") > 0, length).otherwise(columns["n_chars"])
    columns["text"] = F.col("cleaned")
    return cleaned.select(*[value.alias(c) for c, value in columns.items()])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences."""
    return packing.pack_documents(docs, packing.vocabulary())


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
