"""Bounded samples of labelled texts to train small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    per_label: int,
    key: str = "doc_id",
    text: str = "text",
    usable: Column | None = None,
) -> DataFrame:
    """``(text, label, weight)`` of at most ``per_label`` labelled rows for each value of ``label``.

    Rows are chosen by a hash of their key among those for which ``usable``, a
    condition on the key, holds. ``weight`` restores the labels' shares. A key
    with several labels takes the largest; null labels are left out.
    """
    one = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    if usable is not None:
        one = one.filter(usable)
    counts = {r[0]: r[1] for r in one.groupBy("label").count().collect()}
    chosen = one.limit(0).withColumn("weight", F.lit(0.0))
    for value, n in sorted(counts.items()):
        part = one.filter(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(per_label)
        chosen = chosen.unionByName(part.withColumn("weight", F.lit(max(1.0, n / per_label))))
    # At most per_label rows for each label.
    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), key)
    return texts.select("text", "label", "weight")
