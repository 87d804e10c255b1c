"""Operators that read or write texts, against plain versions on small made-up rows."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casebook.llm import chat, decontamination, language_model, packing, personal_data, quality, sharding, toxicity
from casebook.llm.frames import saved


def test_benchmark_passages_are_found_and_cut_out(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame(
        [(1, f"Start. {item.upper()}! end"), (2, "Tiny, item here"), (3, None), (4, "alpha beta gamma"), (5, f"é {item[6:]} é tiny item"), (6, "")],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(9, item), (10, "tiny item"), (11, None), (None, "alpha beta gamma")], "item_id long, text string")
    for size in (100, 1):
        found = decontamination.contamination(docs, benchmark, items_per_pass=size)
        cut = decontamination.without_spans(found["doc.text"], found["spans"]).alias("left")
        rows = {r.doc_id: r for r in found.select("doc.doc_id", "n_words", "n_hit", "items", cut).collect()}
        assert [(rows[i].n_words, rows[i].n_hit, rows[i]["items"]) for i in range(1, 7)] == [
            (13, 11, ["9"]), (3, 2, ["10"]), (0, 0, []), (3, 3, []), (14, 12, ["10", "9"]), (0, 0, []),
        ]
        assert rows[1].left == "Start. ! end" and rows[2].left == " here" and rows[5].left == "é  é "
    empty = decontamination.contamination(docs, benchmark.limit(0))
    assert sum(r.n_hit for r in empty.collect()) == 0


def test_fm_index_counts_and_locates():
    text = np.random.default_rng(1).integers(1, 5, 500)
    index = decontamination.FMIndex(text, 6)
    phrases = np.array([[0, 1, 2], [3, 3, 3], [4, 1, 4]])
    lo, hi = index.search(phrases)
    for phrase, a, b in zip(phrases, lo, hi, strict=True):
        want = phrase[phrase > 0]
        places = [i for i in range(500) if list(text[i : i + len(want)]) == list(want)]
        assert sorted(index.locate(np.arange(a, b))) == places


def test_packing_places_every_piece_once():
    counts = {1024: 3, 700: 5, 300: 9, 100: 21, 7: 400, 1: 11}
    places = []
    for length, first, pieces, sequences, sequence, offset in packing.plan_packing(counts):
        places += [(length, first + i, sequence + i % sequences, offset + i // sequences * length) for i in range(pieces)]
    assert Counter(p[0] for p in places) == counts and len({p[:2] for p in places}) == len(places)
    used = Counter()
    for length, _, sequence, offset in sorted(places, key=lambda p: p[2:]):
        assert offset == used[sequence]
        used[sequence] += length
    total = sum(k * n for k, n in counts.items())
    assert max(used.values()) <= 1024 and len(used) <= total / 1024 * 11 / 9 + 1


def test_word_tokenizer_equals_whole_text_encoding():
    texts = ["", " ", "a  b\n\n c \n", "don't  stop", "tab\there  now", "x  y", "é   ü 12", "same same", "\n\nsame", "<|endoftext|>", None]
    texts += ["one  <|endoftext|> two\n<|endoftext|><|endoftext|>", "<|endoftext| >"]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    fast = packing.WordTokenizer(packing.vocabulary())(pa.array(texts))
    assert [list(ids) for ids in fast] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_chat_snapshots_collapse(spark):
    # Made-up turns: 1 and 2 are snapshots of 3, 4 equals 3, and 5 only shares a turn with it.
    turns = ["hi", "hello", "bye"]
    rows = [(c, i, "user", turns[i]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for i in range(n)]
    rows += [(5, 0, "user", "hello"), (3, 1, "user", "hello"), (6, None, None, None)]
    logs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    texts = chat.rendered(chat.maximal_conversations(logs), turns_per_part=2).orderBy("conv", "part").collect()
    assert [(r.conv, r.part, r.turns) for r in texts] == [("3", 0, 3), ("3", 1, 3), ("5", 0, 1), ("6", 0, 1)]
    assert texts[0].text + texts[1].text == "".join(f"<|user|>\n{t}<|end|>\n" for t in turns)
    assert chat.maximal_conversations(logs.limit(0)).count() == 0


def test_ordinal_model_orders_three_grades():
    draw = np.random.default_rng(0)
    x = np.abs(draw.standard_normal((900, 6)))
    grade = np.digitize(x[:, 0] - x[:, 1], [-0.5, 0.5]) * 2
    model = quality.fit_ordinal(x, grade, np.ones(900))
    above = model.above(x @ model.weights)
    assert model.grades == [0, 2, 4] and model.thresholds[0] < model.thresholds[1]
    assert ((above > 0.5).sum(1) * 2 == grade).mean() > 0.95


def test_quality_of_unlabelled_and_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b"), (2, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(2, 1), (2, None)], "doc_id long, quality int")
    assert quality.keep_good(docs, quality.fit_quality(docs, labels)).count() == 3
    assert quality.keep_good(docs, quality.fit_quality(docs, labels.limit(0))).count() == docs.count()


def test_new_shard_takes_documents_only_into_itself(spark):
    docs = spark.createDataFrame([(i, "é" * (i % 5)) for i in range(4000)] + [(None, None)], "doc_id long, text string")
    tree = sharding.even_tree(40)
    placed = saved(sharding.place_documents(docs, tree), "test-shards").toPandas()
    grown = docs.select("doc_id", sharding.shard_of(docs["doc_id"], sharding.with_new_region(tree, 40)).alias("grown")).toPandas()
    both = placed.merge(grown, on="doc_id")
    moved = both[both.shard != both.grown]
    assert set(moved.grown) == {40} and 40 < len(moved) < 200
    counts = placed.groupby("shard").slot.agg(["min", "max", "count"])
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all() and counts["count"].min() > 50


def test_toxic_windows_are_learned():
    # Made-up texts: a marked word anywhere makes a text toxic.
    draw = np.random.default_rng(2)
    plain = [f"word{i}" for i in range(60)]
    texts, toxic = [], []
    for i in range(400):
        words = list(draw.choice(plain, 50))
        if i % 2:
            words[draw.integers(50)] = "blargh"
        texts.append(" ".join(words))
        toxic.append(i % 2)
    model = toxicity.train_toxicity(pa.array(texts[:300]), np.array(toxic[:300], np.float32))
    scores = model.scores(pa.array([*texts[300:], None, "", "?"]))
    assert ((scores[:100] > 0.5) == np.array(toxic[300:])).mean() > 0.95 and list(scores[100:]) == [0, 0, 0]


def test_toxic_texts_of_any_length_are_learned_from(spark):
    # Made-up long texts: toxic ones have a marked word in five places.
    draw = np.random.default_rng(4)
    rows = []
    for i in range(300):
        words = [f"word{n}" for n in draw.integers(60, size=700)]
        if i % 2:
            for at in draw.integers(700, size=5):
                words[at] = "blargh"
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text"))
    scores = model.scores(pa.array([r[1] for r in rows]))
    assert ((scores > 0.5) == np.array([r[2] for r in rows])).mean() > 0.95


def test_personal_data_patterns_and_tagger():
    # All numbers and addresses are made up.
    text = "Mail a.b@mail.example.com, call +1 (269) 555-3296; host 10.0.0.256 or 10.0.0.25, card 4539 1488 0343 6467."
    found = {k: text[s:e] for k, s, e in personal_data.pattern_spans(text)}
    assert found == {"email": "a.b@mail.example.com", "phone": "+1 (269) 555-3296", "ip": "10.0.0.25", "card": "4539 1488 0343 6467"}
    for odd in ("", "@", "a@b@c.de", "..x@y.z.@q.r", "9" * 5000, "a@b.c@d.e"):
        emails = [("email", *m.span()) for m in personal_data._EMAIL.finditer(odd)]
        assert [s for s in personal_data.pattern_spans(odd) if s[0] == "email"] == emails
    draw = np.random.default_rng(3)
    made = ["see " * draw.integers(1, 9) + f"u{i}@mail{i % 7}.example.com now " * (i % 3 > 0) + f"room {i}" for i in range(300)]
    windows = [personal_data.labelled_windows(t, personal_data.pattern_spans(t)) for t in made[:250]]
    model = personal_data.train_tagger(*map(np.concatenate, zip(*windows)))
    want = [personal_data.pattern_spans(t) for t in made[250:]]
    got = [sorted(s) for s in model.spans(made[250:])]
    assert sum(a == b for a, b in zip(want, got, strict=True)) > 45


def test_language_model_scores(spark):
    rows = [(i, f"the cat sat on mat {i % 9}") for i in range(80)] + [(100, "the cat"), (101, "zq xj"), (102, None), (102, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, docs.doc_id < 80).select("doc.doc_id", "*").collect()}
    counts = Counter(w for i, t in rows[:80] for w in [*re.findall(r"\S+", t), "\n"])
    n, v = sum(counts.values()), len(counts)
    assert found[100].train_tokens == n and (found[100].n_tokens, found[101].n_known) == (3, 1)
    assert math.isclose(found[100].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ("the", "cat", "\n")))
    assert found[100].score / 8 > found[101].score / 6
    # Over all next bytes after any context the chances sum to one.
    data, offsets = np.frombuffer(b"abracadabra" * 20, np.uint8), np.array([0, 220])
    grams, times = np.unique(language_model._grams(data, offsets)[0].astype(np.int64), return_counts=True)
    levels = []
    for depth in range(4):
        keys, at = np.unique(grams & ((1 << (8 * depth + 8)) - 1), return_inverse=True)
        levels.append((keys, np.bincount(at, times).astype(np.int64)))
    trees = language_model.ContextTrees(levels)
    for context in (b"abr", b"zzz", b"xab"):
        every = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert math.isclose((10.0 ** trees(every)).sum(), 1, rel_tol=1e-4)


@pytest.mark.parametrize("share", [1e-7, 0.01, 2])
def test_rare_contexts_count_as_frequent_ones_do(spark, monkeypatch, share):
    """Frequent runs of bytes are looked up and rare ones joined; the scores are those of whole trees."""
    monkeypatch.setattr(language_model, "GRAM_SHARE", share)
    monkeypatch.setattr(language_model, "GROUP_GRAMS", 50)
    # Made-up texts: one word fills nearly all of them.
    texts = ["aaaa " * 3000, "the cat sat on the mat", "a quick brown fox", "the cat ran", "zq\u00e9 the", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.doc_id: r.score for r in language_model.score_texts(docs, docs.doc_id < 3).collect()}

    def grams(part):
        data = [np.frombuffer(t.encode(), np.uint8) for t in part]
        return language_model._grams(np.concatenate(data), np.cumsum([0, *map(len, data)]))[0].astype(np.int64)

    keys, times = np.unique(grams(texts[:3]), return_counts=True)
    trees = language_model.ContextTrees(language_model._levels(keys, times, range(language_model.DEPTH + 1)))
    for i, text in enumerate(texts):
        assert math.isclose(found[i], trees(grams([text])).sum(), rel_tol=1e-7)


def test_personal_data_of_rows(spark):
    # The address is made up.
    docs = spark.createDataFrame([(1, "é a.b@mail.example.com"), (2, None), (3, "plain")], "doc_id long, text string")
    found = personal_data.personal_data(docs, personal_data.fit_tagger(docs)).select("doc.doc_id", "base").collect()
    assert {r.doc_id: [tuple(s) for s in r.base] for r in found} == {1: [("email", 2, 22)], 2: [], 3: []}


def test_turns_without_an_id_are_one_conversation(spark, tmp_path):
    """The turns are made up for the test."""
    rows = [(None, 0, "user", "hello"), (None, 1, "bot", "hi"), (4, 0, "user", "hello")]
    spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").write.parquet(f"{tmp_path}/conversations.parquet")
    assert [(r.conv_id, r.turns) for r in chat.chat_texts(spark, str(tmp_path)).collect()] == [(None, 2)]


def test_language_model_of_no_texts(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    untrained = {r.doc.doc_id: r for r in language_model.score_texts(docs, F.lit(False)).collect()}
    assert untrained[1].train_tokens == 0 and abs(untrained[1].score - 80 * np.log10(0.5)) < 1e-6


def test_long_runs_of_digits_and_many_spans_take_little_time():
    import time

    start = time.perf_counter()
    assert personal_data.pattern_spans("7" * 200_000) == []
    spans = [("ip", 3 * i, 3 * i + 2) for i in range(100_000)]
    assert personal_data.apart(spans, spans[::2]) == spans[1::2]
    assert time.perf_counter() - start < 10


def test_spans_apart_equal_comparing_all():
    rng = np.random.default_rng(2)
    spans = [("ip", int(s), int(s + n)) for s, n in zip(rng.integers(0, 200, 90), rng.integers(1, 12, 90))]
    taken, rest = spans[:20], spans[20:]
    kept = []
    for s in rest:
        if all(s[2] <= o[1] or o[2] <= s[1] for o in (*taken, *kept)):
            kept.append(s)
    assert personal_data.apart(rest, taken) == kept


def test_tagger_learns_from_long_texts_too(spark, monkeypatch):
    """The address is made up for the test."""
    text = "word " * 3000 + "write to a.b@mail.example.com now " + "word " * 3000 + "room 7 " * 400
    seen = []
    monkeypatch.setattr(personal_data, "train_tagger", lambda x, y: seen.append((x, y)))
    personal_data.fit_tagger(spark.createDataFrame([(1, text), (2, "no such thing"), (3, None)], "doc_id long, text string"))
    (x, y), = seen
    assert x.shape == y.shape == (personal_data.TEXT_WINDOWS, personal_data.WINDOW)
    assert "".join(map(chr, x[0][y[0] > 0])) in "a.b@mail.example.com" and (y[0] > 0).any() and not y[1:].all(1).any()
    personal_data.fit_tagger(spark.createDataFrame([], "doc_id long, text string"))
    assert seen[1][0].shape == (0, personal_data.WINDOW)


def test_spans_longer_than_a_window_are_put_together():
    """The address is made up for the test; every window tags its letters as an address."""
    name = "a" * 150
    text = "x " * 40 + name + "@mail.example.com" + " x" * 40
    first, last = text.index(name), text.index(" x", 90)

    class Sure(personal_data.Tagger):
        def decode(self, windows):
            starts = personal_data.window_starts(text)
            tags = np.zeros((len(windows), personal_data.WINDOW), np.int64)
            for row, start in zip(tags, starts, strict=True):
                inside = np.arange(start, start + len(row))
                row[(inside >= first) & (inside < last)] = 2
                row[np.flatnonzero(row)[:1]] = 1
            return tags

    (spans,) = Sure(0).spans([text])
    assert len(spans) == 1 and spans[0][0] == "email" and spans[0][2] == last and last - spans[0][1] > 32
    assert personal_data.rejoined([("ip", 5, 9), ("email", 0, 6), ("email", 4, 9), ("ip", 9, 12)]) == [("email", 0, 9), ("ip", 5, 9), ("ip", 9, 12)]
