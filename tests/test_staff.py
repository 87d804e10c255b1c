import numpy as np
import pytest

from casebook.plans import staff
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("staff_table", "STAFF_INGEST_SQL"),
    ("null_drop_impact", "NULL_DROP_IMPACT_SQL"),
    ("daily_hours", "DAILY_HOURS_SQL"),
    ("working_calendar", "WORKING_CALENDAR_SQL"),
    ("monthly_utilization", "MONTHLY_UTILIZATION_SQL"),
    ("yearly_utilization", "YEARLY_UTILIZATION_SQL"),
    ("monthly_utilization_wide", "MONTHLY_UTILIZATION_WIDE_SQL"),
    ("holiday_columns", "HOLIDAY_COLUMNS_SQL"),
    ("clock_coverage", "CLOCK_COVERAGE_SQL"),
    ("impute_working_years", "IMPUTE_WORKING_YEARS_SQL"),
    ("staff_cap_values", "STAFF_CAP_VALUES_SQL"),
    ("attrition_segment_counts", "ATTRITION_SEGMENT_COUNTS_SQL"),
    ("attrition_histogram", "ATTRITION_HISTOGRAM_SQL"),
    ("attrition_boxplot", "ATTRITION_BOXPLOT_SQL"),
]


@pytest.mark.parametrize("func,sql", CASES)
def test_matches_sql(spark, odd, func, sql):
    assert_same(getattr(staff, func)(spark, odd), getattr(staff, sql), odd)


def test_snake_case():
    assert staff.snake("EmployeeID") == "employee_id"
    assert staff.snake("YearsWithCurrManager") == "years_with_curr_manager"
    assert staff.snake("BusinessTravel") == "business_travel"


def test_constant_columns(spark, odd):
    got = {r["column_name"]: r["value"] for r in staff.constant_columns(spark, odd).collect()}
    assert {"EmployeeCount", "Over18", "StandardHours"} <= set(got)


def test_null_profile_total(spark, odd):
    got = staff.staff_null_profile(spark, odd).toPandas().set_index("column_name")
    body = got.drop("*total")
    assert got.loc["*total", "nulls"] == body.nulls.sum()
    assert len(body) == 26


def test_correlation_matrix_matches_numpy(spark, sf001):
    got = staff.staff_correlation_matrix(spark, sf001).toPandas()
    feats = staff.employee_features(spark, sf001).dropna(subset=staff.NUMERIC_FEATURES).toPandas()
    for r in got.itertuples():
        a, b = feats[r.col_a].astype(float), feats[r.col_b].astype(float)
        if a.std() == 0 or b.std() == 0:
            assert r.r is None or np.isnan(r.r)
        else:
            assert abs(np.corrcoef(a, b)[0, 1] - r.r) < 1e-9


def test_correlation_order_ranks(spark, sf001):
    got = staff.correlation_order(spark, sf001).toPandas().sort_values("rank")
    assert list(got["rank"]) == list(range(1, len(got) + 1))
    assert got.loading.sum() > 0
    assert (np.diff(got.loading.values) <= 1e-12).all()
