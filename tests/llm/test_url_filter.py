import random
import re

from casebook.llm import url_filter

RULES = "host string, path string, verdict string"


def _verdict(url, rules, unlisted="allow"):
    """Try every rule on one url."""
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    host = found[1].translate(str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})) if found else ""
    path = found[2] if found else ""
    fits = [
        (len(h) + len(p), len(h), h + p, v)
        for h, p, v in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    if not fits:
        return host, path, None, unlisted
    rule = max(fits)[2]
    return host, path, rule, "block" if "block" in {f[3] for f in fits if f[2] == rule} else "allow"


def _check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "id long, url string, verdict string")
    got = url_filter.url_verdicts(pages, spark.createDataFrame(rules, RULES)).orderBy("page.id").collect()
    assert [tuple(r[1:]) for r in got] == [_verdict(u, rules) for u in urls]
    assert [r.page.verdict for r in got] == ["x"] * len(urls)


def test_many_rules_match_trying_each_rule(spark):
    rng = random.Random(3)
    names = [f"{a}{b}" for a in "abcdefgh" for b in "xyz"]
    hosts = [".".join(rng.choices(names, k=rng.randint(1, 3))) + rng.choice([".com", ".org"]) for _ in range(600)]
    paths = ["", "/", "/en/", "/en/a", "/de", "/deep/er"]
    rules = [(rng.choice(hosts).split(".", 1)[-1], rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(150)]
    _check(spark, [f"http://{h}{rng.choice(paths)}{rng.choice(['', '1', '?q=/en/', '#top'])}" for h in hosts], rules)


def test_odd_urls(spark):
    urls = [
        None, "", "no scheme", "://", "HTTP://A.NET/EN/", "http://net", "http://net/", "http://x.net?u=://b.com/de/",
        "http://notexample.net/en/", "http://example.net/en/1", "http://example.net/en", "http://é.example.com/de/ü",
        "http://example.org/fr/\n2", "http://user@example.com:80/de/", "http://example.com/de/", "http://example.com/de/",
        "http://" + "a." * 5000 + "org/fr/" + "b" * 100000,
    ]
    _check(spark, urls, url_filter.RULES)


def test_equal_rules_and_empty_tables(spark):
    _check(spark, ["http://a.b/c", "http://b/c"], [("b", "/c", "allow"), ("b", "/c", "block"), ("a.b", "/", "allow")])
    rules = spark.createDataFrame([(None, "/", "block"), ("", "/", "block"), ("b", "c", "block")], RULES)
    pages = spark.createDataFrame([("http://b/c",)], "url string")
    assert [tuple(r[1:]) for r in url_filter.url_verdicts(pages, rules).collect()] == [("b", "/c", None, "allow")]
    some = spark.createDataFrame(url_filter.RULES, RULES)
    assert url_filter.url_verdicts(pages.limit(0), some).count() == 0
    assert url_filter.allowed_pages(spark.createDataFrame([("http://a.net/x",), ("http://a.org/x",)], "url string"), some).collect() == [("http://a.org/x",)]
