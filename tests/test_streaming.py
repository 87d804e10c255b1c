import pandas as pd

from casebook.streaming import reports
from tests.oracle import assert_same, rows_of


def test_invoice_stream_matches_sql(spark, sf001):
    assert_same(reports.invoice_daily_stream(spark, sf001), reports.INVOICE_DAILY_STREAM_SQL, sf001)


def test_ride_stream_matches_sql(spark, sf001):
    assert_same(reports.ride_demand_stream(spark, sf001), reports.RIDE_DEMAND_STREAM_SQL, sf001)


def _write_parts(frame, folder, parts):
    folder.mkdir(parents=True, exist_ok=True)
    for i, part in enumerate(parts):
        frame.iloc[part].to_parquet(folder / f"part-{i:03d}.parquet", index=False)


def test_resume_counts_new_files_once(spark, odd, tmp_path):
    lines = pd.read_parquet(f"{odd}/invoice_lines.parquet")
    # Later files hold lines of early days: they arrive late and must still count.
    order = lines.sort_values("InvoiceDate", key=lambda s: s.str[-5:]).index.tolist()
    n = len(order)
    source = tmp_path / "lines"
    _write_parts(lines, source, [order[: n // 3], order[n // 3: 2 * n // 3]])
    folder = str(tmp_path / "job")
    reports.run_report(spark, str(source), reports.daily_invoice_report, folder)
    lines.iloc[order[2 * n // 3:]].to_parquet(source / "part-late.parquet", index=False)
    got = reports.run_report(spark, str(source), reports.daily_invoice_report, folder)
    again = reports.run_report(spark, str(source), reports.daily_invoice_report, folder)
    batch = reports.daily_invoice_report(spark.read.parquet(str(source)))
    want = rows_of(batch.toPandas(), 6)
    assert rows_of(got.toPandas(), 6) == want
    assert rows_of(again.toPandas(), 6) == want
    assert sum(r[1] for r in want) == n


def test_ride_stream_counts_repeats_once(spark, odd, tmp_path):
    rides = pd.read_parquet(f"{odd}/ride_requests.parquet")
    n = len(rides)
    source = tmp_path / "rides"
    # The same rows delivered in three files, the last repeating the first.
    _write_parts(rides, source, [list(range(n // 2)), list(range(n // 2, n)), list(range(n // 4))])
    got = reports.run_report(spark, str(source), reports.hourly_ride_report, str(tmp_path / "job"))
    batch = reports.hourly_ride_report(spark.read.parquet(str(source)))
    assert rows_of(got.toPandas(), 6) == rows_of(batch.toPandas(), 6)
    assert int(got.toPandas().demand.sum()) == rides.request_id.nunique(dropna=False)
