"""The imputer equals a direct chained regression on the data matrix."""

import numpy as np
import pytest

from cohortspark.operators import iterative
from cohortspark.operators.iterative import fit_iterative_imputer


def _bayes_ridge_direct(x, y, max_iter=300, tol=1e-3):
    n, p = x.shape
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    _, s, vt = np.linalg.svd(xc, full_matrices=False)
    eig = s ** 2
    alpha, lam = 1.0 / (yc.var() + np.finfo(float).eps), 1.0
    coef = np.zeros(p)
    for _ in range(max_iter):
        new = vt.T @ ((vt @ xc.T @ yc) / (eig + lam / alpha))
        rss = ((yc - xc @ new) ** 2).sum()
        gamma = (alpha * eig / (lam + alpha * eig)).sum()
        lam = (gamma + 2e-6) / ((new ** 2).sum() + 2e-6)
        alpha = (n - gamma + 2e-6) / (rss + 2e-6)
        done = np.abs(coef - new).sum() < tol
        coef = new
        if done:
            break
    coef = vt.T @ ((vt @ xc.T @ yc) / (eig + lam / alpha))
    return ym - xm @ coef, coef


def _direct(data, rounds):
    miss = np.isnan(data)
    x = np.where(miss, np.nanmean(data, axis=0), data)
    order = sorted(range(data.shape[1]), key=lambda j: (miss[:, j].sum(), j))
    order = [j for j in order if miss[:, j].any()]
    for _ in range(rounds):
        for j in order:
            others = [k for k in range(data.shape[1]) if k != j]
            obs = ~miss[:, j]
            b0, w = _bayes_ridge_direct(x[obs][:, others], x[obs, j])
            x[miss[:, j], j] = b0 + x[miss[:, j]][:, others] @ w
    return x


def test_matches_direct_chained_regressions(spark):
    rng = np.random.default_rng(5)
    n = 300
    base = rng.normal(size=(n, 1))
    data = np.hstack([base + rng.normal(scale=0.3, size=(n, 1)) for _ in range(4)]) * [1, 2, 3, 4] + [10, 0, -5, 2]
    # Block-missing cells, made up for the test.
    data[rng.random(n) < 0.2, 1] = np.nan
    data[rng.random(n) < 0.3, 2] = np.nan
    data[rng.random(n) < 0.1, 3] = np.nan
    cols = ["a", "b", "c", "d"]
    rows = [(str(i), *[None if np.isnan(v) else float(v) for v in r]) for i, r in enumerate(data)]
    df = spark.createDataFrame(rows, "id string, a double, b double, c double, d double")
    model = fit_iterative_imputer(df, cols, max_iter=3, tol=None)
    got = {r["id"]: [r[c] for c in cols] for r in model.transform(df).collect()}
    want = _direct(data, 3)
    for i in range(n):
        assert got[str(i)] == pytest.approx(list(want[i]), rel=1e-7, abs=1e-7)
    for i in range(n):
        for j, c in enumerate(cols):
            if not np.isnan(data[i, j]):
                assert got[str(i)][j] == data[i, j]


def test_many_patterns_of_gaps_need_few_matrices(spark, monkeypatch):
    rng = np.random.default_rng(6)
    data = rng.normal(size=(400, 1)) + rng.normal(scale=0.5, size=(400, 10))
    data[rng.random(data.shape) < 0.3] = np.nan  # made up for the test: rows miss many different sets of columns
    assert len(np.unique(np.isnan(data), axis=0)) > 100
    cols = [f"c{j}" for j in range(10)]
    df = spark.createDataFrame([(i, *[None if np.isnan(v) else float(v) for v in r]) for i, r in enumerate(data)],
                               "id int, " + ", ".join(f"{c} double" for c in cols))
    sizes, fit = [], iterative._fit_group
    monkeypatch.setattr(iterative, "GROUP", 3)
    monkeypatch.setattr(iterative, "_fit_group", lambda group, moments: sizes.append(len(moments)) or fit(group, moments))
    filled = fit_iterative_imputer(df, cols, max_iter=2, tol=None).transform(df).orderBy("id").select(cols).toPandas().to_numpy()
    assert len(sizes) == 8 and max(sizes) <= 8
    np.testing.assert_allclose(filled, _direct(data, 2), rtol=1e-7, atol=1e-7)
