"""One-vs-rest linear support vector machines, many models per data pass.

Each binary model minimises ``1/2 |w|^2 + C * sum(max(0, 1 - y (w.x + b))^2)``
(the squared-hinge, L2-regularised SVM; the bias is not penalised). A task
turns its Arrow batches into one NumPy block and evaluates every model's
loss and gradient at once, a matrix product with the weights of all
models; a ``groupBy(slot)`` adds the partials. The driver runs L-BFGS for
all classes, cost values and cross-validation folds side by side, so one
iteration costs one pass over the rows, and models that have converged drop
out. The driver only holds weight vectors: features x models.

Kernels enter through explicit feature maps (``features.py``), so every
model here is linear in the columns it is given.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casebook.operators.moments import _emit, right_sized, sum_partials


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    arr = batch.column(column)
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(batch.num_rows, width)


@dataclass
class SvmConfig:
    """One multiclass model: its cost and the fold held out from training (None: all rows)."""

    cost: float
    held_out: int | None = None


@dataclass
class SvmFit:
    classes: list[int]
    configs: list[SvmConfig]
    weights: np.ndarray  # width x (configs * classes), config-major
    bias: np.ndarray  # configs * classes
    iterations: int
    objective: float

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        k = len(self.classes)
        return self.weights[:, i * k:(i + 1) * k], self.bias[i * k:(i + 1) * k]


def _loss_and_grad(features: str, label: str, fold: str | None, classes: np.ndarray, costs: np.ndarray,
                   held: np.ndarray, w: np.ndarray, b: np.ndarray, centre: np.ndarray):
    """Each binary model's loss and gradient; models have a column of ``w`` and an entry elsewhere."""
    width, m = w.shape

    def run(batches):
        gw = np.zeros((width, m))
        gb = np.zeros(m)
        loss = np.zeros(m)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch, features, width) - centre
            y = batch.column(label).to_numpy(zero_copy_only=False)
            t = np.where(y[:, None] == classes[None, :], 1.0, -1.0)
            use = np.ones((batch.num_rows, m))
            if fold is not None:
                f = batch.column(fold).to_numpy(zero_copy_only=False)
                use = (f[:, None] != held[None, :]).astype(float)
            margin = 1.0 - t * (x @ w + b)
            active = np.where(margin > 0, margin, 0.0) * use
            loss += costs * np.sum(active * active, axis=0)
            coef = -2.0 * costs[None, :] * active * t
            gw += x.T @ coef
            gb += coef.sum(axis=0)
        yield _emit(np.concatenate([gw.ravel(), gb, loss]))

    return run


# Training steps after which a fit ends with a warning.
MAX_STEPS = 1000


def _lbfgs(fun, x0: np.ndarray, memory: int = 10, tol: float = 1e-6, max_iter: int = MAX_STEPS,
           rel_change: float = 1e-7):
    """Minimise many functions side by side with L-BFGS and Armijo backtracking.

    Column ``j`` of ``x0`` belongs to function ``j``, which has its own curvature
    and step length and ends on its own, after two steps in a row that hardly
    change it. ``fun(x, which)`` returns the values and gradients of the
    functions ``which`` at the columns of ``x``; while some of them shorten a
    step, the others take their next one.
    """
    x = x0.copy()
    f, g = fun(x, np.arange(x.shape[1]))
    scale = np.maximum(1.0, np.abs(g).max(axis=0))
    # The last moves and gradient changes, newest last; the weight is 0 where there is none.
    moves, turns = np.zeros((memory, *x.shape)), np.zeros((memory, *x.shape))
    weight, curve = np.zeros((memory, x.shape[1])), np.zeros(x.shape[1])
    d, slope, step = np.zeros_like(x), np.zeros_like(f), np.zeros_like(f)
    steps, calm = np.zeros(x.shape[1], int), np.zeros(x.shape[1], int)
    left = new = np.flatnonzero(np.abs(g).max(axis=0) > tol * scale)
    converged = True
    while len(left):
        q, alphas = g[:, new], np.zeros((memory, len(new)))
        for i in reversed(range(memory)):
            alphas[i] = weight[i, new] * (moves[i][:, new] * q).sum(axis=0)
            q = q - alphas[i] * turns[i][:, new]
        q = q * np.where(curve[new] > 0, curve[new], 1.0)
        for i in range(memory):
            q = q + moves[i][:, new] * (alphas[i] - weight[i, new] * (turns[i][:, new] * q).sum(axis=0))
        uphill = (g[:, new] * q).sum(axis=0) <= 0
        q[:, uphill] = g[:, new[uphill]]
        weight[:, new[uphill]], curve[new[uphill]] = 0, 0
        d[:, new], slope[new] = -q, -(g[:, new] * q).sum(axis=0)
        first = np.minimum(1.0, 1.0 / np.maximum(np.abs(g[:, new]).max(axis=0), 1e-12))
        step[new] = np.where(curve[new] > 0, 1.0, first)

        xn = x[:, left] + step[left] * d[:, left]
        fn, gn = fun(xn, left)
        taken = (fn <= f[left] + 1e-4 * step[left] * slope[left]) | (step[left] < 1e-12)
        step[left[~taken]] *= 0.5
        new, xn, fn, gn = left[taken], xn[:, taken], fn[taken], gn[:, taken]
        s, yv = xn - x[:, new], gn - g[:, new]
        sy = (s * yv).sum(axis=0)
        usable = sy > 1e-12 * np.maximum(1.0, (s * s).sum(axis=0))
        at = new[usable]
        for held, latest in ((moves, s[:, usable]), (turns, yv[:, usable]), (weight, 1.0 / sy[usable])):
            held[:-1, ..., at] = held[1:, ..., at]
            held[-1][..., at] = latest
        curve[at] = sy[usable] / (yv[:, usable] ** 2).sum(axis=0)
        calm[new] = np.where(np.abs(f[new] - fn) <= rel_change * np.maximum(1.0, np.abs(f[new])), calm[new] + 1, 0)
        x[:, new], f[new], g[:, new] = xn, fn, gn
        steps[new] += 1
        ended = (calm[new] > 1) | (np.abs(gn).max(axis=0) <= tol * scale[new])
        stopped = ~ended & (steps[new] >= max_iter)
        converged &= not stopped.any()
        left, new = np.setdiff1d(left, new[ended | stopped]), new[~ended & ~stopped]
    return x, f, int(steps.max(initial=0)), converged


def fit_linear_svm(
    df: DataFrame,
    features: str,
    label: str,
    classes: Sequence[int],
    configs: Sequence[SvmConfig],
    fold: str | None = None,
    tol: float = 1e-6,
    rel_change: float = 1e-7,
) -> SvmFit:
    """Train one-vs-rest squared-hinge SVMs for every config together.

    ``df`` holds ``features`` (array<double> of one fixed width), an integer
    ``label`` and, when configs hold folds out, an integer ``fold``. The
    input should be a written or checkpointed table: it is read once per
    iteration. A model's training stops when its largest gradient entry falls
    below ``tol`` times its first value or its objective changes by less than
    ``rel_change`` relative to itself. It warns if ``MAX_STEPS`` come first.
    """
    width = len(df.select(features).first()[0])
    m = len(configs) * len(classes)
    cols = [features, label] + ([fold] if fold else [])
    data = right_sized(df.select(*cols), width + 2)
    # Columns are centred on their means: with an unpenalised bias the optimal
    # weights are unchanged, and the problem is far better conditioned
    # (pixel backgrounds sit near one).
    centre = column_means(data, features, width)

    k = len(classes)
    of_class = np.tile(np.asarray(classes), len(configs))
    costs = np.repeat([float(c.cost) for c in configs], k)
    held = np.repeat([-1 if c.held_out is None else c.held_out for c in configs], k)

    def fun(theta, which):
        w, n = theta[:width], len(which)
        run = _loss_and_grad(features, label, fold, of_class[which], costs[which], held[which], w, theta[width], centre)
        flat = sum_partials(data, run, (width + 2) * n).reshape(width + 2, n)
        grad = flat[: width + 1].copy()
        grad[:width] += w
        return flat[width + 1] + 0.5 * np.sum(w * w, axis=0), grad

    theta, values, iters, converged = _lbfgs(fun, np.zeros((width + 1, m)), tol=tol, rel_change=rel_change)
    if not converged:
        warnings.warn(f"training stopped after {iters} steps before it had converged", RuntimeWarning, stacklevel=2)
    w = theta[:width]
    return SvmFit(list(classes), list(configs), w, theta[width] - centre @ w, iters, float(values.sum()))


def column_means(df: DataFrame, features: str, width: int) -> np.ndarray:
    """Mean of every position of an array column, one pass."""

    def run(batches):
        acc = np.zeros(width + 1)
        for batch in batches:
            if batch.num_rows:
                acc[:width] += _matrix(batch, features, width).sum(axis=0)
                acc[width] += batch.num_rows
        yield _emit(acc)

    flat = sum_partials(df.select(features), run, width + 1)
    return flat[:width] / max(flat[width], 1.0)


def predict(df: DataFrame, fit: SvmFit, features: str, keep: Sequence[str],
            config: int = 0, name: str = "predicted") -> DataFrame:
    """Class with the largest decision value, for the rows of ``df``."""
    w, b = fit.block(config)
    classes = np.asarray(fit.classes)
    width = w.shape[0]
    keep = list(keep)
    out_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in df.select(*keep).schema.fields) + f", {name} int"

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch, features, width)
            best = classes[np.argmax(x @ w + b, axis=1)].astype(np.int32)
            arrays = [batch.column(c) for c in keep] + [pa.array(best, pa.int32())]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [name])

    return df.select(*keep, features).mapInArrow(run, out_schema)
