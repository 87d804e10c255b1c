import itertools
import random
from collections import Counter
from datetime import date

import pytest

from casebook.plans import purchases
from tests.oracle import assert_same

CASES = [("product_pairs", "PRODUCT_PAIRS_SQL"), ("customer_retention", "CUSTOMER_RETENTION_SQL")]


@pytest.mark.parametrize("func,sql", CASES)
def test_matches_sql(spark, sf001, odd, func, sql):
    for folder in (sf001, odd):
        assert_same(getattr(purchases, func)(spark, folder), getattr(purchases, sql), folder)


def test_pairs_of_large_baskets_equal_counting_each_basket(spark):
    rng = random.Random(2)
    names = [f"p{i}" for i in range(40)] + ["É", "a'b"]
    baskets = [set(rng.sample(names, rng.randint(1, 8))) for _ in range(99)] + [{*names, *(f"rare{i}" for i in range(300))}]
    rows = [(f"b{i}", p) for i, b in enumerate(baskets) for p in b] * 2 + [(None, "p1"), ("b1", None)]
    lines = spark.createDataFrame(rows, "basket string, product string")
    got = purchases.frequent_pairs(lines, "basket", "product", share=0.04, part=5).collect()
    own = Counter(p for b in baskets for p in b)
    met = Counter(pair for b in baskets for pair in itertools.combinations(sorted(b), 2))
    want = {(a, b): (n, n / 100, n / own[a], n / own[b]) for (a, b), n in met.items() if n >= 4}
    assert {(r.product_a, r.product_b): (r.baskets, r.support, r.confidence_ab, r.confidence_ba) for r in got} == want
    assert all(abs(r.lift - r.baskets * 100 / own[r.product_a] / own[r.product_b]) < 1e-9 for r in got)


def test_months_without_purchases_are_filled(spark):
    rows = [(1, "2019-01-31 23:59:00", 2, 1.5), (1, "2019-04-01 00:00:00", 1, 1.0), (2, "2019-03-05 10:00:00", 1, 4.0), (1, "2019-01-02 00:00:00", 1, 1.0)]
    lines = spark.createDataFrame(rows, "customer_id long, invoice_ts string, quantity int, unit_price double")
    got = purchases.retention(lines.withColumn("invoice_ts", lines.invoice_ts.cast("timestamp")))
    january, march = date(2019, 1, 1), date(2019, 3, 1)
    assert sorted(tuple(r) for r in got.collect()) == [
        (january, 0, 1, 1, 1.0, 4.0), (january, 1, 1, 0, 0.0, 0.0), (january, 2, 1, 0, 0.0, 0.0), (january, 3, 1, 1, 1.0, 1.0),
        (march, 0, 1, 1, 1.0, 4.0), (march, 1, 1, 0, 0.0, 0.0),
    ]
