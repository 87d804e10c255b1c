import numpy as np
import pandas as pd

from casebook.plans import placing, retail


def test_placed_customers_keep_their_segment(spark, sf0001):
    profile = retail.segmentation_job(spark, sf0001).toPandas().set_index("cluster").sort_index()
    scored = placing.customer_scoring_job(spark, sf0001).toPandas().set_index("customer_id").sort_index()
    rfm = retail.rfm_table(spark, sf0001).toPandas().set_index("customer_id").sort_index()
    trimmed = rfm.loc[retail.rfm_outlier_trim(spark, sf0001).toPandas().customer_id]
    assert scored.index.tolist() == rfm.index.tolist()
    assert set(scored.index[~scored.outlier]) == set(trimmed.index)
    sd = trimmed[retail.RFM_COLUMNS].std()
    means = profile[[f"mean_{c}" for c in retail.RFM_COLUMNS]].to_numpy()
    away = np.sqrt((((rfm[retail.RFM_COLUMNS].to_numpy()[:, None] - means) / sd.to_numpy()) ** 2).sum(2))
    assert np.allclose(scored.distance, away.min(1))
    assert (scored.cluster.to_numpy() == profile.index.to_numpy()[away.argmin(1)]).all()
    sizes = scored[~scored.outlier].cluster.value_counts()
    assert (sizes.reindex(profile.index).to_numpy() == profile.customers.to_numpy()).mean() > 0.5


def test_moves_add_up(spark, sf0001):
    moves = placing.segment_moves_job(spark, sf0001).toPandas()
    lines = retail.lines_table(spark, sf0001).toPandas()
    month = lines.invoice_ts.dt.to_period("M")
    before = pd.Series(dtype=int)
    for m in sorted(month.unique()):
        now = moves[pd.to_datetime(moves.month).dt.to_period("M") == m]
        assert now.customers.sum() == lines[month <= m].customer_id.nunique()
        left = now[now.from_cluster > 0].groupby("from_cluster").customers.sum()
        assert left.to_dict() == before.to_dict()
        before = now.groupby("to_cluster").customers.sum()
    scored = placing.customer_scoring_job(spark, sf0001).toPandas()
    assert scored.cluster.value_counts().to_dict() == before.to_dict()
