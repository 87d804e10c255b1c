import math
import random
import re
from collections import Counter

from casebook.llm import search

DOCS = "doc_id long, text string, item string, score int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _brute(docs, items, k):
    docs = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, words = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    seen = Counter(w for _, c in docs for w in c)
    out = []
    for item, text in items:
        found = []
        for i, c in docs:
            m = 75 + 25 * c.total() * n_docs // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * seen[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                for w in _terms(text)
            )
            if score > 0 and i is not None:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def _check(spark, docs, items, k=20, parts=3):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS).repartition(parts)
    got = search.ranked_search(table, spark.createDataFrame(items, "item_id long, text string"), k).collect()
    assert sorted(tuple(r) for r in got) == _brute(docs, items, k)


def _text(rng, words, most):
    return " ".join(words[min(int(rng.expovariate(0.03)), len(words) - 1)] for _ in range(rng.randint(0, most)))


def test_equals_scoring_every_document(spark, monkeypatch):
    for name, value in (("BLOCK", 16), ("STEP", 2), ("SHARD_DOCS", 300)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    docs = [(i, _text(rng, words, 60)) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(40)]
    _check(spark, docs, [(i, _text(rng, words, 12)) for i in range(40)] + [(50, docs[7][1])], k=5)


def test_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "PASS_WORDS", 10)
    _check(spark, [(i, f"a{i % 7} b{i % 3} c") for i in range(60)], [(i, f"a{i} b1 c") for i in range(12)], k=4)


def test_odd_texts(spark):
    docs = [
        (1, None), (2, ""), (3, "?!"), (4, "Été ÉTÉ été"), (5, "one-two ONE"), (5, "one-two ONE"), (None, "one"),
        (6, "one " * 3000 + "two"), (7, "x" * 200_000 + " two"), (8, "\x00one\x7ftwo"),
    ]
    items = [(1, "ÉTÉ"), (2, "one one two"), (3, None), (4, ""), (5, "unseen"), (6, "x" * 200_000)]
    _check(spark, docs, items)
    _check(spark, docs, items, k=1, parts=1)
    _check(spark, [], items)
    _check(spark, docs, [])


def test_hopeless_blocks_stay_packed(monkeypatch):
    """A common word is unpacked only where a document with the rare one can gain by it."""
    import numpy as np
    import pyarrow as pa

    texts = ["common rare" if i == 3 else "common filler" for i in range(search.BLOCK * 40)]
    queries = search.Queries.of(pa.table({"item": [0], "text": ["rare common"]}))
    found = list(search._hits(pa.array(texts), queries))
    parts = [(np.arange(len(c)) + a, np.arange(len(c)) + a, c, d + a, t, n) for a, c, d, t, n in found]
    weight = np.where(np.bincount(np.concatenate([p[4] for p in parts])) == 1, 9000, 1)
    shard = search.Shard(search.Corpus(weight, len(texts), 2 * len(texts)), 2, *(np.concatenate(c) for c in zip(*parts)))
    read = []
    unpack = search.Shard.unpack

    def counted(self, *cells):
        out = unpack(self, *cells)
        read.append(len(out[1]))
        return out

    monkeypatch.setattr(search.Shard, "unpack", counted)
    best = search.Best(1)
    shard.search(*queries.wanted[0], best)
    assert best.key.tolist() == [3]
    assert sum(read) <= search.BLOCK * search.STEP + 1
