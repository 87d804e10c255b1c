import numpy as np

from casebook.operators import moments
from casebook.operators.svm import _lbfgs


def test_functions_are_minimised_on_their_own():
    rng = np.random.default_rng(4)
    bends, goal = 10.0 ** rng.uniform(-1, 3, (6, 5)), rng.normal(size=(6, 5))
    asked = []

    def fun(x, which):
        asked.append(len(which))
        off = x - goal[:, which]
        return (bends[:, which] * off**2).sum(axis=0) / 2, bends[:, which] * off

    x, values, steps, converged = _lbfgs(fun, np.zeros((6, 5)), tol=1e-9, rel_change=0)
    assert converged and np.allclose(x, goal, atol=1e-5) and np.allclose(values, 0, atol=1e-8)
    assert asked[0] == 5 and asked[-1] < 5  # converged ones drop out
    assert not _lbfgs(fun, np.zeros((6, 5)), max_iter=2)[3]


def test_the_driver_gets_one_long_vector_from_many_partitions(spark, monkeypatch):
    size, received = 30_000, []

    def ones(batches):
        for _ in batches:
            pass
        yield moments._emit(np.ones(size))

    frame = type(spark.range(1))
    fetch = frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda self: received.append(fetch(self)) or received[-1])
    assert (moments.sum_partials(spark.range(0, 80, 1, 8), ones, size) == 8).all()
    assert [t.num_rows for t in received] == [size]
