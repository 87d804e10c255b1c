import numpy as np
import pytest

from casebook.plans import campaign
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("campaign_column_stats", "CAMPAIGN_COLUMN_STATS_SQL"),
    ("campaign_outlier_filter", "CAMPAIGN_OUTLIER_FILTER_SQL"),
    ("campaign_merge_levels", "CAMPAIGN_MERGE_LEVELS_SQL"),
    ("campaign_split", "CAMPAIGN_SPLIT_SQL"),
    ("campaign_crosstab", "CAMPAIGN_CROSSTAB_SQL"),
    ("logistic_score_fixed", "LOGISTIC_SCORE_FIXED_SQL"),
    ("cutoff_sweep", "CUTOFF_SWEEP_SQL"),
    ("cutoff_metrics", "CUTOFF_METRICS_SQL"),
    ("confusion_binary", "CONFUSION_BINARY_SQL"),
    ("gain_table", "GAIN_TABLE_SQL"),
    ("gain_baseline", "GAIN_BASELINE_SQL"),
    ("roc_curve", "ROC_CURVE_SQL"),
    ("roc_auc", "ROC_AUC_SQL"),
]


@pytest.mark.parametrize("func,sql", CASES)
def test_matches_sql(spark, sf001, func, sql):
    assert_same(getattr(campaign, func)(spark, sf001), getattr(campaign, sql), sf001)


def test_dummies_drop_last_level(spark, sf001):
    got = campaign.campaign_dummies(spark, sf001).toPandas()
    merged = duckdb_frame(campaign.CAMPAIGN_MERGE_LEVELS_SQL, sf001)
    assert got.contact_id.nunique() == len(merged)
    assert set(got.value) <= {0, 1}
    jobs = sorted(merged.job_new.unique())
    feats = sorted(f for f in got.feature.unique() if f.startswith("job_new_"))
    assert len(feats) == len(jobs) - 1
    # Each contact has at most one job flag set.
    per = got[got.feature.str.startswith("job_new_")].groupby("contact_id").value.sum()
    assert per.max() <= 1


def test_cutoff_choices_rules(spark, sf001):
    got = {r["rule"]: r for r in campaign.cutoff_choices(spark, sf001).collect()}
    m = duckdb_frame(campaign.CUTOFF_METRICS_SQL, sf001).sort_values("cutoff")
    best_ks = m.ks.max()
    assert got["max_ks"]["cutoff"] == m[m.ks == best_ks].cutoff.min()
    assert got["min_cost"]["cutoff"] == m[m.cost == m.cost.min()].cutoff.min()


def _irls(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        h = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(h, x.T @ (y - p))
        b += step
        if np.abs(step).max() < 1e-12:
            break
    return b


def test_logistic_matches_numpy(spark, sf001):
    data = campaign.CampaignData(spark, sf001)
    kept, vals = data.vif_prune()
    assert max(vals[t] for t in kept) < 5
    fit = data.logistic(kept)
    train = data.train.select("label", *kept).toPandas()
    x = np.column_stack([np.ones(len(train)), train[kept].values.astype(float)])
    ref = _irls(x, train.label.values.astype(float))
    assert np.allclose(fit.beta, ref, rtol=1e-4, atol=1e-8)


def test_forest_queries_share_one_forest(spark, sf0001):
    trees = 20
    row = campaign.campaign_forest(spark, sf0001, trees).first()
    data = campaign.CampaignData(spark, sf0001)
    assert row.tp + row.fp + row.tn + row.fn == data.test.count()
    assert row.error_rate <= row.majority_error + 0.05
    ranked = campaign.campaign_top_features(spark, sf0001, trees).toPandas()
    assert ranked["rank"].tolist() == list(range(1, len(ranked) + 1)) and ranked.in_top_six.sum() == 6
    compared = {r.model: r for r in campaign.campaign_job(spark, sf0001, trees).collect()}
    assert compared["forest"].error_rate == row.error_rate
    scored = campaign.campaign_scoring_job(spark, sf0001).toPandas().set_index("contact_id")
    test = data.forest(trees).voted(data.test).toPandas()
    assert ((test.votes > 0.5).to_numpy() == scored.loc[test.contact_id].forest_yes.to_numpy()).all()
