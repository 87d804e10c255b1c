"""Chat logs as training text, one copy of each conversation.

A logger that writes a conversation after every turn leaves snapshots, each a
prefix of the next. A rolling hash over the turns finds them: a conversation
whose whole hash equals the hash of a longer one's first turns is left out, and
the rest are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.frames import saved
from casebook.operators.ranking import cumulative_sums, with_positions
from casebook.sources import read_table

#: Turns rendered into one part of a conversation. Longer ones have several parts.
TURNS_PER_PART = 64


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` with their place, the conversation's length and the hash of all turns so far.

    Running sums go over the order of all turns at once, so a conversation that
    holds a large share of the rows is spread over tasks like any other.
    """
    placed = with_positions(turns, ["conv", "turn", "role", "text"], (), "at")
    spans = saved(placed.groupBy("conv").agg(F.min("at").alias("begin"), F.count(F.lit(1)).alias("turns")), "chat-spans")
    placed = placed.join(spans, "conv").withColumn("place", F.col("at") - F.col("begin"))
    # Each turn counts with its place in it, so the sum depends on the order.
    parts = {f"h{i}": F.xxhash64(F.lit(i), "place", "role", "text").cast("decimal(20,0)") for i in (0, 1)}
    summed = cumulative_sums(placed.withColumns(parts), ["at"], ["h0", "h1"], "sum_")
    summed = saved(summed, "chat-sums")
    before = summed.filter("place = 0").select(
        "conv", (F.col("sum_h0") - F.col("h0")).alias("b0"), (F.col("sum_h1") - F.col("h1")).alias("b1")
    )
    return summed.join(saved(before, "chat-starts"), "conv").select(
        "conv", "place", "turns", "role", "text",
        (F.col("sum_h0") - F.col("b0")).alias("h0"),
        (F.col("sum_h1") - F.col("b1")).alias("h1"),
    )


def maximal_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Turns ``(conv, place, turns, role, text)`` of conversations that no longer one begins with.

    ``turns`` has the columns turn, role and text beside the conversation's id.
    Of equal conversations the one with the smallest id stays. Turns are ordered
    by number, null first; ties go by role and text, and a repeated row is one
    turn. Null roles, texts and ids count as empty.
    """
    empty = F.lit("")
    clean = turns.select(
        F.coalesce(F.col(conversation).cast("string"), empty).alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
    ).distinct()
    hashed = saved(_prefix_hashes(clean), "chat-prefixes")
    key = ["length", "h0", "h1"]
    at = (F.col("place") + 1).alias("length")
    whole = hashed.filter("place = turns - 1").groupBy(at, "h0", "h1").agg(
        F.min(F.struct(F.length("conv").alias("digits"), "conv")).alias("first")
    )
    prefixes = saved(hashed.filter("place < turns - 1").select(at, "h0", "h1").distinct(), "chat-shorter")
    kept = whole.join(prefixes, key, "left_anti").select(F.col("first.conv").alias("conv"))
    return hashed.join(saved(kept, "chat-kept"), "conv").select("conv", "place", "turns", "role", "text")


def rendered(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """``(conv, part, turns, text)``: the turns of each part in order, with role markers.

    The parts of a conversation joined in order are its whole text.
    """
    line = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("<|end|>\n"))
    part = F.floor(F.col("place") / turns_per_part).cast("int").alias("part")
    return (
        turns.groupBy("conv", "turns", part)
        .agg(F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
        .select("conv", "part", "turns", F.array_join("lines.line", "").alias("text"))
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations, without their earlier snapshots, as training text.

    Turns without an id make up one conversation, whose id is null.
    """
    turns = read_table(spark, data_dir, "conversations")
    texts = rendered(maximal_conversations(turns))
    return texts.withColumn("conv", F.col("conv").try_cast(turns.schema["conv_id"].dataType)).withColumnRenamed(
        "conv", "conv_id"
    )
