import numpy as np
import pytest

from casebook.plans import retail, segments
from tests.test_hierarchy import _distances, _merged


@pytest.fixture(scope="module")
def z(spark, sf001):
    return retail.rfm_standardize(spark, sf001).fillna(0.0).orderBy("customer_id").toPandas()


def _clusters(found):
    return dict(zip(found.customer_id, found.cluster_id))


def _brute(z, groups, join):
    ids = z.customer_id.to_numpy()
    merged = _merged(_distances(z[retail.Z_COLUMNS].to_numpy()), groups, join)
    return {int(ids[i]): int(ids[c]) for i, c in merged.items()}


def test_cuts_equal_brute_force_and_nest(spark, sf001, z):
    found = segments.hierarchy_cut(spark, sf001).toPandas()
    at = {g: _clusters(found[found.groups == g]) for g in (2, 5, 10)}
    for g, clusters in at.items():
        assert clusters == _brute(z, g, np.minimum)
    for fine, coarse in ((10, 5), (5, 2)):
        assert len({(at[fine][c], at[coarse][c]) for c in at[fine]}) == fine
    assert _clusters(segments.customer_single_linkage(spark, sf001).toPandas()) == at[5]


def test_job_profiles_both_linkages(spark, sf001, z):
    profile = segments.hierarchy_job(spark, sf001).toPandas()
    trimmed = retail.rfm_outlier_trim(spark, sf001).toPandas()
    sizes = {"single": _brute(z, 5, np.minimum), "complete": _brute(z, 5, np.maximum)}
    for linkage, part in profile.groupby("linkage"):
        part = part.sort_values("cluster")
        assert part.cluster.tolist() == [1, 2, 3, 4, 5] and part.mean_amount.is_monotonic_increasing
        assert sorted(part.customers) == sorted(np.unique(list(sizes[linkage].values()), return_counts=True)[1])
        for c in retail.RFM_COLUMNS:
            assert np.isclose((part[f"mean_{c}"] * part.customers).sum(), trimmed[c].sum())
