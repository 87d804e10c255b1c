"""Exact and near duplicates on small made-up texts."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from casebook.llm import exact, near
from casebook.llm.components import connected_components

SCHEMA = "doc_id long, text string, row string, blocks int"


def _docs(spark, rows):
    # The extra columns have names that the operators use for their own.
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], SCHEMA)


def test_exact_groups_keep_the_largest_id(spark):
    long = "ab" * 9000
    rows = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (6, long), (7, long), (8, long + "b"), (None, "a"), (2, "a")]
    found = exact.exact_duplicates(_docs(spark, rows)).select("doc.doc_id", "keep_id", "group_size", "kept").collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: (r.keep_id, r.group_size) for r in found}
    assert by_id[1] == by_id[2] == by_id[None] == (2, 4)
    assert by_id[3] == (3, 1) and by_id[4] == by_id[5] == (5, 2)
    assert by_id[6] == by_id[7] == (7, 2) and by_id[8] == (8, 1)
    assert sum(r.kept for r in found) == 5


def test_block_names_survive_clashing_fingerprints(spark):
    texts = ["one", "two", "six", "one", "seven and more", "seven and four"]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    attempts = []

    def weak(block, attempt):
        attempts.append(attempt)
        return [F.octet_length(block)] if attempt == 0 else exact.fingerprint(block, attempt)

    names = exact.text_identities(rows, block_bytes=4, fingerprints=weak).collect()
    identity = {r.row: (r.blocks, r.name) for r in names}
    assert attempts == [0, 1]
    assert all((identity[a] == identity[b]) == (texts[a] == texts[b]) for a in identity for b in identity)


def test_exact_drop_keeps_columns_and_empty_tables(spark):
    docs = _docs(spark, [(1, "a"), (1, "a"), (2, "b")])
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == ["a", "b"]
    assert exact.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_near_classes_match_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        text = [draw.choice(words) for _ in range(draw.choice([3, 40, 200]))]
        for _ in range(draw.choice([1, 4])):
            copy = list(text)
            for _ in range(len(text) // 60):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, "..!"), (903, rows[0][1]), (903, rows[0][1])]
    sets = {}
    for i, text in rows:
        w = (text or "").split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w and text != "..!" else {(i,)}
    root = {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root[max(top(a), top(b))] = min(top(a), top(b))
    found = near.near_duplicates(_docs(spark, rows)).select("doc.doc_id", "class_id", "kept").collect()
    assert len(found) == len(rows)
    # Null and the empty text are equal texts.
    root[901] = 900
    assert {r.doc_id: r.class_id for r in found} == {i: top(i) for i in sets}
    assert sum(r.kept for r in found) == len({top(i) for i in sets})


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[i] for i in range(21)}) == 1 and len({roots[i] for i in range(100, 130)}) == 1
    assert roots[0] != roots[100]


def test_near_copies_meet_inside_a_family_of_one_form(spark):
    # Made-up texts of one form: any two are about 0.6 alike, each and its own copy above 0.8.
    draw = random.Random(8)
    form = [f"f{i}" for i in range(200)]
    rows = []
    for i in range(700):
        own = list(form)
        own[150:] = [f"v{draw.randrange(10**9)}" for _ in range(50)]
        copy = list(own)
        copy[155:186:10] = ["other"] * 4
        rows += [(2 * i, " ".join(own)), (2 * i + 1, " ".join(copy))]
    draw.shuffle(rows)
    found = near.near_duplicates(_docs(spark, rows)).select("doc.doc_id", "class_id", "class_size").collect()
    assert all((r.class_id, r.class_size) == (r.doc_id // 2 * 2, 2) for r in found) and len(found) == 1400


def test_rare_shingles_are_not_reported_from_the_last_texts():
    # Every text has two runs of five words of its own; every hundredth text also has a common one.
    texts = [f"a{i} b{i} c{i} d{i} e{i} f{i}" + " one two three four five" * (i % 100 == 0) for i in range(12_000)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=1000)
    found = pa.Table.from_batches(near.repeated_shingles(iter(batches), added=20_000))
    assert found.column("texts").to_pylist() == [120]
    whole = pa.Table.from_batches(near.repeated_shingles(iter(batches)))
    assert whole.equals(found)
