"""Least squares from a cross-product matrix: fits, aliasing, VIF and selection.

One pass over the rows (``moments.cross_products``) gives ``Z'Z`` for the
intercept, every candidate predictor and the response. Any subset model is
then solved from the centred matrix on the driver, so stepwise selection,
backward elimination and variance inflation never rescan the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import SparkSession

from casebook.operators.moments import cross_products

ALIAS_TOLERANCE = 1e-9


def t_two_sided_ps(values: Sequence[float], df: float) -> list[float]:
    """Two-sided p-values of Student's t with ``df`` degrees of freedom."""
    if df <= 0:
        return [float("nan")] * len(values)
    jvm = SparkSession.active().sparkContext._jvm
    student = jvm.org.apache.commons.math3.distribution.TDistribution(float(df))
    return [2.0 * student.cumulativeProbability(-abs(float(t))) if math.isfinite(t) else float("nan") for t in values]


def t_two_sided_p(t: float, df: float) -> float:
    return t_two_sided_ps([t], df)[0]


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


@dataclass
class Moments:
    """Centred cross products of predictors and response."""

    names: list[str]
    n: int
    means: np.ndarray  # predictors then response
    centred: np.ndarray  # (p+1) x (p+1), response last

    @property
    def p(self) -> int:
        return len(self.names)

    def index(self, terms: Sequence[str]) -> list[int]:
        pos = {n: i for i, n in enumerate(self.names)}
        return [pos[t] for t in terms]


def moments_of(df, predictors: Sequence[str], response: str) -> Moments:
    cols = list(predictors) + [response]
    n, g = cross_products(df, cols)
    sums = g[0, 1:]
    means = sums / n
    centred = g[1:, 1:] - np.outer(sums, sums) / n
    return Moments(list(predictors), n, means, centred)


@dataclass
class OlsFit:
    terms: list[str]
    n: int
    rank: int
    estimates: dict[str, float]
    std_errors: dict[str, float]
    t_values: dict[str, float]
    rss: float
    tss: float
    aliased: list[str] = field(default_factory=list)

    @cached_property
    def p_values(self) -> dict[str, float]:
        """Worked out only for fits that are reported or tested, as it calls the JVM for each term."""
        return dict(zip(self.t_values, t_two_sided_ps(list(self.t_values.values()), self.n - self.rank)))

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        if self.n - self.rank <= 0:
            return float("nan")
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / (self.n - self.rank)

    @property
    def f_stat(self) -> float:
        if self.rank <= 1 or self.n - self.rank <= 0 or self.rss <= 0:
            return float("nan")
        return ((self.tss - self.rss) / (self.rank - 1)) / (self.rss / (self.n - self.rank))

    @property
    def aic(self) -> float:
        return self.n * math.log(self.rss / self.n) + 2 * self.rank if self.rss > 0 else -math.inf


def alias_scan(m: Moments, terms: Sequence[str]) -> tuple[list[str], dict[str, list[str]]]:
    """Split ``terms`` (in order) into kept ones and aliased ones with what they depend on.

    A term is aliased when its centred column is, within a relative residual
    of ``ALIAS_TOLERANCE``, a combination of the intercept and the kept terms
    before it.
    """
    kept: list[str] = []
    aliased: dict[str, list[str]] = {}
    for t in terms:
        j = m.index([t])[0]
        ss = float(m.centred[j, j])
        raw = ss + m.n * float(m.means[j]) ** 2
        if raw <= 0 or ss <= ALIAS_TOLERANCE * raw:
            aliased[t] = []
            continue
        if not kept:
            kept.append(t)
            continue
        a = m.index(kept)
        caa = m.centred[np.ix_(a, a)]
        caj = m.centred[a, j]
        w = np.linalg.solve(caa, caj)
        resid = ss - caj @ w
        if resid <= ALIAS_TOLERANCE * ss:
            scale = np.sqrt(np.clip(np.diag(caa), 0, None)) / math.sqrt(ss)
            aliased[t] = sorted(
                kept[i] for i in range(len(kept)) if abs(w[i] * scale[i]) > 1e-7
            )
        else:
            kept.append(t)
    return kept, aliased


def ols(m: Moments, terms: Sequence[str]) -> OlsFit:
    """Least squares of the response on the intercept and ``terms`` (aliased ones dropped)."""
    kept, aliased = alias_scan(m, terms)
    y = m.p
    tss = float(m.centred[y, y])
    names = ["(Intercept)"] + kept
    if kept:
        a = m.index(kept)
        caa = m.centred[np.ix_(a, a)]
        cay = m.centred[a, y]
        inv = np.linalg.inv(caa)
        beta = inv @ cay
        rss = float(max(tss - cay @ beta, 0.0))
        xbar = m.means[a]
    else:
        inv = np.zeros((0, 0))
        beta = np.zeros(0)
        rss = tss
        xbar = np.zeros(0)
    rank = len(kept) + 1
    dof = m.n - rank
    sigma2 = rss / dof if dof > 0 else float("nan")
    intercept = float(m.means[y] - xbar @ beta)
    var_int = sigma2 * (1.0 / m.n + xbar @ inv @ xbar) if kept else sigma2 / m.n
    est = {"(Intercept)": intercept, **{t: float(b) for t, b in zip(kept, beta)}}
    se = {"(Intercept)": math.sqrt(var_int) if var_int >= 0 else float("nan")}
    for i, t in enumerate(kept):
        v = sigma2 * inv[i, i]
        se[t] = math.sqrt(v) if v >= 0 else float("nan")
    tv = {t: (est[t] / se[t] if se[t] and se[t] > 0 else float("nan")) for t in names}
    return OlsFit(names, m.n, rank, est, se, tv, rss, tss, list(aliased))


def vif(m: Moments, terms: Sequence[str]) -> dict[str, float]:
    """``1 / (1 - R^2_j)`` of each term on the others: the inverse correlation diagonal."""
    terms = list(terms)
    if len(terms) == 1:
        return {terms[0]: 1.0}
    a = m.index(terms)
    c = m.centred[np.ix_(a, a)]
    d = np.sqrt(np.clip(np.diag(c), 0, None))
    flat = d <= 1e-12 * max(1.0, float(d.max()))
    if flat.any():
        # A constant predictor is explained by the intercept alone: R^2 = 1.
        rest = [t for t, f in zip(terms, flat) if not f]
        out = {t: float("inf") for t, f in zip(terms, flat) if f}
        if rest:
            out.update(vif(m, rest))
        return {t: out[t] for t in terms}
    corr = c / np.outer(d, d)
    # Only terms in a combination that adds up to nothing are explained in full by others.
    size, axes = np.linalg.eigh(corr)
    void = size <= 1e-10 * size.max()
    tied = (axes[:, void] ** 2).sum(1) > 1e-8
    vals = (axes[:, ~void] ** 2 / size[~void]).sum(1)
    out = {t: float("inf") if full else float(v) for t, v, full in zip(terms, vals, tied)}
    return out


def aic_of(m: Moments, terms: Sequence[str]) -> float:
    """AIC of the fit on ``terms``, from its residual sum of squares and rank alone."""
    kept, _ = alias_scan(m, terms)
    rss = float(m.centred[m.p, m.p])
    if kept:
        a = m.index(kept)
        cay = m.centred[a, m.p]
        rss = max(rss - float(cay @ np.linalg.solve(m.centred[np.ix_(a, a)], cay)), 0.0)
    return m.n * math.log(rss / m.n) + 2 * (len(kept) + 1) if rss > 0 else -math.inf


def stepwise_aic(m: Moments, start: Sequence[str], scope: Sequence[str]) -> tuple[list[str], float]:
    """Both-direction selection by AIC from ``start`` over ``scope``; ties by term name."""
    current = list(start)
    best = aic_of(m, current)
    while True:
        options = []
        for t in current:
            cand = [x for x in current if x != t]
            options.append((aic_of(m, cand), t, cand))
        for t in scope:
            if t not in current:
                cand = [x for x in scope if x in current or x == t]
                options.append((aic_of(m, cand), t, cand))
        if not options:
            break
        aic, _, cand = min(options, key=lambda o: (o[0], o[1]))
        if aic < best - 1e-12:
            best, current = aic, cand
        else:
            break
    return current, best


def backward_eliminate(
    m: Moments, start: Sequence[str], p_limit: float = 0.05, vif_limit: float = 2.0
) -> tuple[list[str], list[dict]]:
    """Drop one term per refit until every p <= ``p_limit``.

    Among terms with p above the limit: the largest VIF if it exceeds
    ``vif_limit``, else the largest p.
    """
    current = list(start)
    steps = []
    fit = ols(m, current)
    while current:
        current = [t for t in current if t in fit.estimates]
        vifs = vif(m, current)
        weak = [t for t in current if not fit.p_values[t] <= p_limit]
        if not weak:
            break
        top_vif = max(weak, key=lambda t: (vifs[t], t))
        if vifs[top_vif] > vif_limit:
            drop = top_vif
        else:
            drop = max(weak, key=lambda t: (fit.p_values[t], t))
        current = [t for t in current if t != drop]
        dropped, fit = fit, ols(m, current)
        steps.append(
            {
                "step": len(steps) + 1,
                "dropped": drop,
                "vif": vifs[drop],
                "p_value": dropped.p_values[drop],
                "adj_r2": fit.adj_r2,
                "aic": fit.aic,
            }
        )
    return current, steps
