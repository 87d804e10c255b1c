import numpy as np
import pytest

from casebook.operators.svm import SvmConfig, fit_linear_svm, predict


def _objective_grad(x, y, classes, cost, w, b):
    t = np.where(y[:, None] == np.asarray(classes)[None, :], 1.0, -1.0)
    margin = np.maximum(0.0, 1.0 - t * (x @ w + b))
    coef = -2.0 * cost * margin * t
    return w + x.T @ coef, coef.sum(axis=0)


def test_svm_reaches_the_optimum(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (3, 5))
    y = rng.integers(0, 3, 120)
    x = centres[y] + rng.normal(0, 0.8, (120, 5)) + 5.0  # offset far from zero
    rows = [(i, int(c), [float(v) for v in r], i % 3 + 1) for i, (c, r) in enumerate(zip(y, x))]
    df = spark.createDataFrame(rows, "image_id long, label int, x array<double>, fold int")
    df = df.repartition(4).checkpoint(eager=True)
    fit = fit_linear_svm(df, "x", "label", [0, 1, 2], [SvmConfig(2.0), SvmConfig(1.0, 2)],
                         fold="fold", tol=1e-9, rel_change=1e-15)
    w, b = fit.block(0)
    gw, gb = _objective_grad(x, y, [0, 1, 2], 2.0, w, b)
    assert np.abs(gw).max() < 1e-3 and np.abs(gb).max() < 1e-3
    keep = np.arange(120) % 3 + 1 != 2
    w2, b2 = fit.block(1)
    gw2, gb2 = _objective_grad(x[keep], y[keep], [0, 1, 2], 1.0, w2, b2)
    assert np.abs(gw2).max() < 1e-3 and np.abs(gb2).max() < 1e-3
    got = predict(df, fit, "x", ["image_id", "label"]).toPandas().sort_values("image_id")
    assert (got.predicted.values == np.argmax(x @ w + b, axis=1)).all()


def _accuracy(preds):
    p = preds.toPandas()
    return (p.label == p.predicted).mean(), len(p)
