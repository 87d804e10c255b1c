import numpy as np
from pyspark.sql import functions as F

from casebook.plans import retail
from tests.oracle import assert_same, duckdb_frame


def test_rfm_table_matches_sql(spark, sf001):
    assert_same(retail.rfm_table(spark, sf001), retail.RFM_TABLE_SQL, sf001)


def test_rfm_table_on_odd_rows(spark, odd):
    assert_same(retail.rfm_table(spark, odd), retail.RFM_TABLE_SQL, odd)


def test_top_customers_matches_sql(spark, sf001):
    assert_same(retail.top_customers(spark, sf001), retail.TOP_CUSTOMERS_SQL, sf001)


def test_country_frequency_matches_sql(spark, odd):
    assert_same(retail.country_frequency(spark, odd), retail.COUNTRY_FREQUENCY_SQL, odd)


def test_duplicate_rows_matches_sql(spark, odd):
    assert_same(
        retail.invoice_duplicate_rows(spark, odd), retail.INVOICE_DUPLICATE_ROWS_SQL, odd
    )


def test_table_summary_matches_sql(spark, odd):
    assert_same(retail.table_summary(spark, odd), retail.TABLE_SUMMARY_SQL, odd)


def _hinges(v):
    v = np.sort(np.asarray(v, dtype=float))
    n = len(v)
    d = ((n + 3) // 2) / 2.0
    lo = (v[int(np.floor(d)) - 1] + v[int(np.ceil(d)) - 1]) / 2
    hi = (v[n - int(np.floor(d))] + v[n - int(np.ceil(d))]) / 2
    return lo, hi


def test_outlier_trim_matches_numpy(spark, sf001):
    rfm = duckdb_frame(retail.RFM_TABLE_SQL, sf001)
    keep = rfm
    for col in ["amount", "frequency", "recency"]:
        lo, hi = _hinges(keep[col])
        s = hi - lo
        keep = keep[(keep[col] >= lo - 1.5 * s) & (keep[col] <= hi + 1.5 * s)]
    got = retail.rfm_outlier_trim(spark, sf001).select("customer_id").toPandas()
    assert sorted(got.customer_id) == sorted(keep.customer_id)


def test_standardize_moments(spark, sf001):
    z = retail.rfm_standardize(spark, sf001).toPandas()
    for c in ["amount_z", "frequency_z", "recency_z"]:
        assert abs(z[c].mean()) < 1e-9
        assert abs(z[c].std(ddof=1) - 1) < 1e-9


def test_amount_quantiles_rank_error(spark, sf001):
    got = retail.invoice_amount_quantiles(spark, sf001).toPandas()
    raw = duckdb_frame("SELECT Quantity * UnitPrice AS a FROM invoice_lines", sf001).a.values
    a = np.sort(raw)
    n = len(a)
    for p, v in zip(got.p, got.value):
        assert v in set(raw)
        lo = np.searchsorted(a, v, "left")
        hi = np.searchsorted(a, v, "right")
        target = p * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_cluster_assign_nearest(spark, sf001):
    got = retail.cluster_assign(spark, sf001).toPandas()
    z = retail.rfm_standardize(spark, sf001).toPandas().set_index("customer_id")
    centres = np.array([[c - 3.0] * 3 for c in range(1, 6)])
    zz = z.loc[got.customer_id, ["amount_z", "frequency_z", "recency_z"]].values
    d = np.sqrt(((zz[:, None, :] - centres[None]) ** 2).sum(axis=2))
    assert (np.argmin(d, axis=1) + 1 == got.cluster.values).all()
    assert np.allclose(d.min(axis=1), got.distance.values)


def test_kmeans_laws(spark, sf001):
    got = retail.customer_kmeans(spark, sf001).toPandas()
    z = retail.rfm_standardize(spark, sf001).toPandas().set_index("customer_id")
    x = z.loc[got.customer_id, ["amount_z", "frequency_z", "recency_z"]].values
    labels = got.cluster.values
    assert sorted(set(labels)) == [1, 2, 3, 4, 5]
    means = np.array([x[labels == c].mean(axis=0) for c in range(1, 6)])
    assert (np.diff(means[:, 0]) > 0).all()
    d = ((x[:, None, :] - means[None]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels - 1]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_neighbor_pairs_match_brute_force(spark, sf001):
    import numpy as np

    z = retail.rfm_standardize(spark, sf001).toPandas().dropna()
    got = retail.customer_neighbor_pairs(spark, sf001, radius=0.2).toPandas()
    pts = z[["amount_z", "frequency_z", "recency_z"]].values
    ids = z.customer_id.values
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    want = {(int(ids[i]), int(ids[j])) for i, j in zip(*np.nonzero(d <= 0.2))
            if ids[i] < ids[j]}
    assert set(zip(got.customer_a.astype(int), got.customer_b.astype(int))) == want
    assert (got.distance <= 0.2).all()


def test_key_uniqueness_matches_sql(spark, odd):
    from casebook.plans import quality

    assert_same(quality.key_uniqueness(spark, odd), quality.KEY_UNIQUENESS_SQL, odd)


def test_constant_column_does_not_stop_the_clusters(spark):
    rows = [(i, float(i // 10), 0.1 * (i % 10), None) for i in range(30)]
    z = spark.createDataFrame(rows, "customer_id long, amount_z double, frequency_z double, recency_z double")
    labelled, _ = retail.kmeans_segments(z, k=3, starts=5)
    found = labelled.toPandas()
    assert found.groupby(found.customer_id // 10).cluster.nunique().tolist() == [1, 1, 1] and found.cluster.nunique() == 3


def test_copies_meet_before_they_are_counted(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(retail, "COUNTED_LINES", 10)
    # Made-up lines: number i occurs i % 4 times, with a null and a negative zero among them.
    lines = [(f"A{i // 3}", f"P{i}", i, -0.0 if j else 0.0, None) for i in range(30) for j in range(i % 4)]
    raw = spark.createDataFrame(lines, "InvoiceNo string, StockCode string, Quantity int, UnitPrice double, CustomerID double")
    raw.repartition(5).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    found = retail.invoice_duplicate_rows(spark, str(tmp_path))
    found.explain()
    # Plans are printed from the result down to the files.
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]
    assert {(r.StockCode, r.copies, r.extra) for r in found.collect()} == {(f"P{i}", i % 4, i % 4 - 1) for i in range(30) if i % 4 > 1}
