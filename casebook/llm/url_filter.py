"""Allow and block rules for urls, looked up in Bloom filter cascades.

A rule names a host and the start of a path. A url can only fit rules that are
made of an end of its host and a start of its path, so its possible keys are
few. All keys that occur in the corpus are known, which makes a Bloom filter
exact: the first level holds the listed keys, the second the corpus keys that
the first lets through by mistake, the third the listed keys that the second
lets through, and so on until no mistake is left. Urls are then judged by
column expressions alone, with no join.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.frames import saved
from casebook.sources import read_table

#: Rules on hosts and the start of paths.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass
class Level:
    """One Bloom filter: ``words`` of 64 bits, ``hashes`` bits for a key."""

    number: int
    hashes: int
    words: list[int]

    @staticmethod
    def bits(key: Column, number: int, hashes: int, size: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(number), F.lit(i), key), F.lit(size)) for i in range(hashes)]

    @classmethod
    def of(cls, keys: DataFrame, number: int, n: int, wrong: float) -> Level:
        """A filter of the ``n`` keys that lets through about the share ``wrong`` of others."""
        hashes = max(1, round(-math.log2(wrong)))
        count = math.ceil(n * hashes / math.log(2) / 64)
        at = F.explode(F.array(*cls.bits(F.col("key"), number, hashes, 64 * count)))
        set_bits = (
            keys.select(at.alias("bit"))
            .groupBy(F.expr("bit div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits"))
        )
        words = [0] * count
        for word, bits in set_bits.collect():
            words[word] = bits
        return cls(number, hashes, words)

    def passes(self, key: Column) -> Column:
        # One literal text, which Spark turns into an array once for each plan.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        found = F.lit(True)
        for bit in self.bits(key, self.number, self.hashes, 64 * len(self.words)):
            word = F.get(words, F.floor(bit / 64).cast("int"))
            found = found & (F.getbit(word, (bit % 64).cast("int")) == 1)
        return found


def cascade(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for the listed ones among ``keys (key, listed)``, right for each of these keys.

    The filters' size follows the number of listed keys, about two bytes each,
    and is the only thing that reaches the driver.
    """
    keys = saved(keys.groupBy("key").agg(F.bool_or("listed").alias("listed")), "url-keys")
    sides = [keys.filter("listed").select("key"), keys.filter("not listed").select("key")]
    listed, others = (side.count() for side in sides)
    wrong = min(0.5, listed / (math.sqrt(2) * max(others, 1)))
    levels: list[Level] = []
    n = listed
    while n:
        turn = len(levels) % 2
        levels.append(Level.of(sides[turn], len(levels), n, wrong))
        wrong = 0.5
        sides[1 - turn] = saved(sides[1 - turn].filter(levels[-1].passes(F.col("key"))), "url-mistakes")
        n = sides[1 - turn].count()

    def holds(key: Column) -> Column:
        # The first level that stops a key tells its side: odd levels hold listed keys.
        answer = F.lit(len(levels) % 2 == 1)
        for level in reversed(levels):
            answer = F.when(level.passes(key), answer).otherwise(F.lit(level.number % 2 == 1))
        return answer

    return holds


def url_verdicts(pages: DataFrame, rules: DataFrame, url: str = "url", unlisted: str = "allow") -> DataFrame:
    """``(page, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules (host, path, verdict)`` with the verdict ``allow`` or ``block`` fit
    their host and its subdomains where the url's path starts with theirs. The
    longest fitting rule decides, of equally long ones that with the longer
    host; its text is ``rule``. Where one rule is listed with both verdicts,
    ``block`` holds. Urls that no listed rule fits get ``unlisted``. Null urls
    and those without ``://`` have an empty host and path, which no rule fits;
    rules with a null or empty host fit nothing. ``page`` holds the input's
    columns, whatever their names; repeated rows all stay.
    """
    host, path = lower_ascii(F.col("host")), F.coalesce("path", F.lit(""))
    listed = saved(
        rules.filter("host != '' and (path is null or path = '' or startswith(path, '/'))")
        .groupBy(F.concat(host, path).alias("key"), F.size(F.split(host, "[.]")).alias("labels"), F.length(path).alias("start"))
        .agg(F.bool_or(F.col("verdict") == "block").alias("block")),
        "url-rules",
    )
    # How many labels of the host and characters of the path a rule can have.
    shapes = [F.struct(F.lit(labels).alias("labels"), F.lit(start).alias("start")) for labels, start in listed.select("labels", "start").distinct().collect()]
    parts = pages.select(F.struct("*").alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    if not shapes:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))
    keys = F.transform(
        F.array(*shapes),
        lambda s: F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]), F.substring("path", F.lit(1), s["start"])),
    )
    corpus = parts.select(F.explode(keys).alias("key")).distinct().withColumn("listed", F.lit(False))
    is_listed = cascade(corpus.unionByName(listed.select("key", F.lit(True).alias("listed"))))
    is_blocked = cascade(listed.select("key", F.col("block").alias("listed")))
    sized = F.transform(
        F.filter(keys, is_listed),
        lambda k: F.struct(F.length(k).alias("n"), F.length(F.substring_index(k, "/", 1)).alias("host"), k.alias("key")),
    )
    verdict = F.when(F.col("rule").isNull(), unlisted).when(is_blocked(F.col("rule")), "block").otherwise("allow")
    return parts.withColumn("rule", F.array_max(sized)["key"]).withColumn("verdict", verdict)


def allowed_pages(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """The rows of ``pages`` that the rules don't block."""
    return url_verdicts(pages, rules, url).filter("verdict = 'allow'").select("page.*")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under ``RULES``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_verdicts(read_table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return found.select("page.page_id", "host", "path", "rule", "verdict")
