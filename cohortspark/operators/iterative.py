"""Iterative imputation by chained Bayesian ridge regressions.

Every missing cell starts at its column's mean.  Then each column in turn is regressed on all others,
over the rows that have it, and its missing cells take the predicted values.

A regression needs only sums of products, and a few columns can be fitted from one pass: rows that miss the
same of these columns get their fills by the same linear maps, so the sums after each step follow from
one moment matrix for each such set of rows.  The matrices are added up in Spark; at most
``2 ** GROUP`` of them reach the Spark driver at a time, whatever the table holds.  Rows stay in the tasks, as
deviations from the column means, and are brought up to date once a round.

Bayesian ridge follows the evidence-maximisation updates of MacKay (1992) with Gamma(1e-6,
1e-6) priors on both precisions, computed from the same sufficient statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = 8  # columns fitted from one pass over the rows


def bayesian_ridge(xtx: np.ndarray, xty: np.ndarray, yty: float, n: float, sx: np.ndarray, sy: float,
                   max_iter: int = 300, tol: float = 1e-3) -> tuple[float, np.ndarray]:
    """Bayesian ridge with intercept from raw sums; returns (intercept, weights)."""
    p = len(xty)
    if n < 1:
        return 0.0, np.zeros(p)
    mx, my = sx / n, sy / n
    cxx = xtx - n * np.outer(mx, mx)
    cxy = xty - n * mx * my
    cyy = max(yty - n * my * my, 0.0)
    if p == 0:
        return my, np.zeros(0)
    eig, vec = np.linalg.eigh(cxx)
    eig = np.maximum(eig, 0.0)
    a1 = a2 = l1 = l2 = 1e-6
    var_y = cyy / n
    alpha = 1.0 / (var_y + np.finfo(float).eps)
    lam = 1.0
    proj = vec.T @ cxy

    def solve(lam_, alpha_):
        denom = eig + lam_ / alpha_
        safe = np.where(denom > 0, denom, 1.0)
        return vec @ np.where(denom > 0, proj / safe, 0.0)

    coef = np.zeros(p)
    for _ in range(max_iter):
        c_new = solve(lam, alpha)
        rss = max(cyy - 2 * c_new @ cxy + c_new @ cxx @ c_new, 0.0)
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2 * l1) / (float(c_new @ c_new) + 2 * l2)
        alpha = (n - gamma + 2 * a1) / (rss + 2 * a2)
        done = np.sum(np.abs(coef - c_new)) < tol
        coef = c_new
        if done:
            break
    coef = solve(lam, alpha)
    if not np.all(np.isfinite(coef)):
        coef = np.zeros(p)
    return float(my - mx @ coef), coef


Step = tuple[int, float, np.ndarray]  # column, intercept, and a weight for every column (0 for its own)


def _replay(z: np.ndarray, miss: np.ndarray, steps: Sequence[Step]) -> np.ndarray:
    """Put the missing cells of ``z`` (columns x rows) through regressions, one after the other."""
    for j, b0, w in steps:
        np.copyto(z[j], w @ z + b0, where=miss[j])
    return z


def _matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Columns x rows, missing values as NaN."""
    return np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in columns])


def _deviations(x: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values less their column's mean (columns x rows, missing ones 0), and which are missing."""
    z = x - means[:, None]
    miss = np.isnan(z)
    z[miss] = 0.0
    return z, miss


@dataclass
class IterativeImputerModel:
    cols: list[str]
    means: np.ndarray
    steps: list[Step] = field(default_factory=list)

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill missing cells of ``cols``; observed cells are returned unchanged."""
        means, steps = self.means, self.steps

        @F.arrow_udf("array<double>")
        def fill(rows: pa.Array) -> pa.Array:
            if not len(rows):
                return pa.array([], pa.list_(pa.float64()))
            z = _replay(*_deviations(_matrix(rows.flatten()), means), steps) + means[:, None]
            z = np.where(np.isnan(z), means[:, None], z)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(means), pa.int32()), pa.array(z.T.ravel()))

        values = [F.col(c).cast("double") for c in self.cols]
        filled = df.withColumn("_filled", fill(F.struct(*[v.alias(f"x{i}") for i, v in enumerate(values)])))
        return filled.withColumns({c: F.coalesce(v, F.col("_filled")[i]) for i, (c, v) in enumerate(zip(self.cols, values))}).drop("_filled")


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as the bytes of one matrix, columns x rows."""
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.columns).tobytes()], pa.binary())], ["x"])


def _moments(group: Sequence[int], steps: Sequence[Step]):
    """Task function: sums of products of ``[values, 1]`` after ``steps``, for each set of columns of ``group`` that rows miss."""
    def run(blocks):
        total: dict[int, np.ndarray] = {}
        for z, miss in blocks:
            z = np.vstack([_replay(z.copy(), miss, steps), np.ones(z.shape[1])])
            lacks = (1 << np.arange(len(group))) @ miss[group]
            for key in np.unique(lacks).tolist():
                rows = z[:, lacks == key]
                total[key] = total.get(key, 0.0) + rows @ rows.T
        return iter(total.items())

    return run


def _changes(steps: Sequence[Step]):
    """Task function: for rows that miss the same columns, the sum of what ``steps`` change, and the number of rows."""
    def run(blocks):
        for z, miss in blocks:
            change = np.vstack([_replay(z.copy(), miss, steps) - z, np.ones(z.shape[1])])
            names, of = np.unique(np.packbits(miss, axis=0).T, axis=0, return_inverse=True)
            order = np.argsort(of.ravel(), kind="stable")
            sums = np.add.reduceat(change[:, order], np.searchsorted(of.ravel()[order], np.arange(len(names))), axis=1)
            yield from zip(map(bytes, names), sums.T)

    return run


def _fit_group(group: Sequence[int], moments: dict[int, np.ndarray]) -> list[Step]:
    """Regress the columns of ``group`` one after the other, from the moments of rows that miss the same of them."""
    m = np.stack(list(moments.values()))
    p = m.shape[1] - 1
    miss = np.array([[key >> i & 1 for i in range(len(group))] for key in moments], dtype=bool)
    maps = np.tile(np.eye(p + 1), (len(m), 1, 1))  # current values = map @ values before the group's first step
    now = m.copy()
    steps = []
    for i, j in enumerate(group):
        g = now[~miss[:, i]].sum(axis=0)
        others = np.delete(np.arange(p), j)
        b0, coef = bayesian_ridge(g[np.ix_(others, others)], g[others, j], g[j, j], g[p, p], g[others, p], g[j, p])
        w = np.insert(coef, j, 0.0)
        steps.append((j, b0, w))
        lack = np.flatnonzero(miss[:, i])
        row = w @ maps[lack, :p]
        row[:, p] += b0
        maps[lack, j] = row
        cross = np.einsum("sab,sb->sa", maps[lack], np.einsum("sab,sb->sa", m[lack], row))
        now[lack, j] = cross
        now[lack, :, j] = cross
    return steps


def fit_iterative_imputer(df: DataFrame, cols: Sequence[str], max_iter: int = 10, tol: float | None = 1e-3) -> IterativeImputerModel:
    """Fit the chained imputer: columns visited from least to most missing, up to ``max_iter`` rounds.

    Stops early when the largest change of the imputed values falls below ``tol`` times the
    largest observed magnitude; the change is measured at the mean of all rows that miss the same columns
    (an approximation of the per-row maximum).  ``tol=None`` always runs ``max_iter`` rounds.
    """
    cols = list(cols)
    p = len(cols)
    wide = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    stats = wide.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{name}{c}") for c in wide.columns
                                                     for name, f in (("m", F.avg), ("c", F.count), ("a", lambda c: F.max(F.abs(c))))]).first()
    means = np.array([stats[f"m{c}"] or 0.0 for c in wide.columns])
    scale = max([stats[f"a{c}"] or 0.0 for c in wide.columns] + [0.0])
    counts = [stats[f"c{c}"] for c in wide.columns]
    order = [j for j in sorted(range(p), key=lambda j: (-counts[j], j)) if counts[j] < stats["n"]]
    model = IterativeImputerModel(cols, means)
    if not order:
        return model

    dealt = wide.repartition(F.xxhash64(*wide.columns)).mapInArrow(_matrices, "x binary")
    rows = dealt.rdd.map(lambda row: _deviations(np.frombuffer(row.x).reshape(p, -1), means)).persist(StorageLevel.MEMORY_AND_DISK)
    for turn in range(max_iter):
        steps: list[Step] = []
        for at in range(0, len(order), GROUP):
            group = order[at:at + GROUP]
            sums = rows.mapPartitions(_moments(group, steps)).reduceByKey(np.add)
            steps = steps + _fit_group(group, sums.collectAsMap())
            if at == 0 and turn:
                before.unpersist()
        model.steps += steps
        if turn == max_iter - 1:
            break
        if tol is not None and scale > 0:
            mean_changes = rows.mapPartitions(_changes(steps)).reduceByKey(np.add).map(lambda kv: float(np.abs(kv[1][:-1]).max() / kv[1][-1]))
            if mean_changes.max() < tol * scale:
                break
        before = rows
        rows = before.map(lambda b, steps=steps: (_replay(b[0].copy(), b[1], steps), b[1])).persist(StorageLevel.MEMORY_AND_DISK)
    rows.unpersist()
    return model
