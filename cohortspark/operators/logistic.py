"""Many penalised logistic models of an ordered class fitted together.

Penalties, thresholds and folds multiply into hundreds of small models over the same rows.  One pass over the rows
gives every model its gradient and curvature, so all of them take a Newton step in a single Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators import metrics


class OrdinalFolds:
    """Models of "above class i", for every left-out fold and penalty.

    ``rows`` has an integer ``fold`` from 0, a ``label`` from 0 to ``classes - 1``, a ``weight`` that says how often a training row counts, and the
    predictors x0, x1, ... with gaps.  Whatever is learned - means for the gaps, scales, coefficients - comes from the rows outside the fold.
    """

    def __init__(self, rows: DataFrame, n_cols: int, folds: int, classes: int, penalties: Sequence[float]):
        self.rows, self.p, self.folds, self.levels = rows, n_cols, folds, classes - 1
        self.penalties = np.asarray(penalties, float)
        self._learn_scales()

    def __getstate__(self) -> dict:
        """Tasks get the learned numbers, not the rows."""
        return {name: value for name, value in self.__dict__.items() if name != "rows"}

    def _sums(self, of_fold, width: int) -> np.ndarray:
        """Sum over all rows of what ``of_fold(fold, x, folds, label, weight)`` returns for each left-out fold."""
        p, folds = self.p, self.folds

        def add(batches):
            total = np.zeros((folds, width))
            for batch in batches:
                columns = [np.asarray(c.cast(pa.float64()).fill_null(np.nan)) for c in batch.columns]
                x, (fold, label, weight) = np.stack(columns[3:], axis=1), columns[:3]
                for k in range(folds):
                    total[k] += of_fold(k, x, fold, label, weight)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["place", "value"])

        sums = self.rows.select("fold", "label", "weight", *[f"x{i}" for i in range(p)]).mapInArrow(add, "place long, value double")
        sums = sums.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        out = np.zeros(folds * width)
        out[sums["place"]] = sums["value"]
        return out.reshape(folds, width)

    def _learn_scales(self) -> None:
        def of_fold(k, x, fold, label, weight):
            train = fold != k
            x, label, weight = x[train], label[train], weight[train]
            here, filled = ~np.isnan(x), np.nan_to_num(x)
            return np.concatenate([here.sum(0), filled.sum(0), weight @ here, weight @ filled, weight @ filled ** 2,
                                   [weight.sum()], [weight[label > i].sum() for i in range(self.levels)]])

        sums = self._sums(of_fold, 5 * self.p + 1 + self.levels)
        n, total, w, wx, wxx = sums[:, : 5 * self.p].reshape(self.folds, 5, self.p).transpose(1, 0, 2)
        size = np.maximum(sums[:, 5 * self.p, None], 1e-300)
        self.fill = np.where(n > 0, total / np.maximum(n, 1), 0.0)
        self.mean = (wx + self.fill * (size - w)) / size
        variance = (wxx + self.fill ** 2 * (size - w)) / size - self.mean ** 2
        sd = np.sqrt(np.where(variance > 1e-12 * np.maximum(self.mean ** 2, 1e-300), variance, 0.0))
        self.scale = np.where(sd > 0, 1 / np.where(sd > 0, sd, 1.0), 0.0)
        above = sums[:, 5 * self.p + 1:] / size
        self.constant = np.where(above <= 0, 0.0, np.where(above >= 1 - 1e-15, 1.0, np.nan))  # where all rows agree

    def _design(self, k: int, x: np.ndarray) -> np.ndarray:
        z = (np.where(np.isnan(x), self.fill[k], x) - self.mean[k]) * self.scale[k]
        return np.concatenate([np.ones((len(x), 1)), z], axis=1)

    def fit(self, tolerance: float = 1e-9, steps: int = 100) -> "OrdinalFolds":
        """Minimise half the squared coefficients plus penalty x summed log-loss, intercept free, for all models at once."""
        levels, n_c, q = self.levels, len(self.penalties), self.p + 1
        upper = np.triu_indices(q)
        beta = np.zeros((self.folds, levels, n_c, q))
        best, least = beta.copy(), np.full(beta.shape[:3], np.inf)
        open_ = np.broadcast_to(np.isnan(self.constant)[:, :, None], least.shape).copy()
        free = np.append(0.0, np.ones(self.p))
        for _ in range(steps):
            def of_fold(k, x, fold, label, weight, beta=beta):
                train = fold != k
                a, label, weight = self._design(k, x[train]), label[train], weight[train]
                squares = a[:, upper[0]] * a[:, upper[1]]
                out = []
                for i in range(levels):
                    score, y = a @ beta[k, i].T, (label > i)[:, None]
                    chance = 1 / (1 + np.exp(-score))
                    loss = weight @ (np.logaddexp(0, score) - y * score)
                    slope = ((chance - y) * weight[:, None]).T @ a
                    out.append(np.concatenate([loss[:, None], slope, (chance * (1 - chance) * weight[:, None]).T @ squares], axis=1))
                return np.concatenate(out).ravel()

            sums = self._sums(of_fold, levels * n_c * (1 + q + len(upper[0]))).reshape(self.folds, levels, n_c, -1)
            loss = self.penalties * sums[..., 0] + (beta ** 2 @ free) / 2
            better = open_ & (loss <= least + 1e-12 * np.abs(loss))
            for at in zip(*np.nonzero(open_)):
                if not better[at]:
                    beta[at] = (beta[at] + best[at]) / 2  # the step went too far
                    continue
                best[at], least[at], c = beta[at], loss[at], self.penalties[at[2]]
                curve = np.zeros((q, q))
                curve[upper] = c * sums[at][1 + q:]
                curve += np.triu(curve, 1).T + np.diag(free)
                step = np.linalg.solve(curve + 1e-12 * np.eye(q), c * sums[at][1: 1 + q] + free * beta[at])
                beta[at] = beta[at] - step
                open_[at] = np.abs(step).max() > tolerance
            if not open_.any():
                break
        self.beta = beta
        return self

    def kappas(self) -> DataFrame:
        """Quadratic weighted kappa of every penalty (``c``) on the rows it was fitted on and on the left-out fold: c, fold, held_out, kappa."""
        levels, n_c, beta = self.levels, len(self.penalties), self.beta
        size = levels + 1

        def of_fold(k, x, fold, label, weight):
            a = self._design(k, x)
            above = np.stack([np.full((len(x), n_c), self.constant[k, i]) if not np.isnan(self.constant[k, i]) else 1 / (1 + np.exp(-a @ beta[k, i].T)) for i in range(levels)])
            edge = np.ones((1, len(x), n_c))
            chances = np.concatenate([edge, above]) - np.concatenate([above, 0 * edge])
            predicted = chances.argmax(axis=0)
            cell = ((np.arange(n_c) * 2 + (fold == k)[:, None]) * size + label.astype(int)[:, None]) * size + predicted
            return np.bincount(cell.ravel(), minlength=n_c * 2 * size * size)

        sums = self._sums(of_fold, n_c * 2 * size * size).reshape(self.folds, n_c, 2, size, size)
        rows = [(float(self.penalties[c]), int(k), bool(h), int(i), int(j), int(sums[k, c, h, i, j])) for k, c, h, i, j in np.argwhere(sums)]
        counts = self.rows.sparkSession.createDataFrame(rows, "c double, fold int, held_out boolean, label int, predicted int, count long")
        return metrics.quadratic_kappa_from_counts(counts, by=["c", "fold", "held_out"])
