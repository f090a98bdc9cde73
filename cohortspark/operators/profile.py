"""Profiling: missing values, descriptive statistics, histograms, box plots, correlations.

Per-column statistics are computed in long form - one ``(column_name, value)`` row per
cell, produced inside the scan stage by ``unpivot`` - and aggregated by column name.
Partial aggregation runs map-side, and the final step spreads the columns over tasks
instead of computing hundreds of aggregates in one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cohortspark.functions.columns import present_count
from cohortspark.operators.quantiles import exact_quantiles


def long_values(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), name: str = "column_name",
                value: str = "value", drop_null: bool = True) -> DataFrame:
    """One row per cell of ``cols`` (as double), keeping ``ids``."""
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    out = wide.unpivot(list(ids), list(cols), name, value)
    return out.where(F.col(value).isNotNull()) if drop_null else out


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Present and missing counts per column (one aggregate, then unpivot)."""
    cols = list(cols or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    stacked = counts.unpivot(["__rows"], cols, "column_name", "present")
    return stacked.select("column_name", F.col("present").cast("long").alias("present"),
                          (F.col("__rows") - F.col("present")).cast("long").alias("missing"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample SD, min, exact linear quartiles and max per column."""
    longv = long_values(df, cols)
    stats = longv.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    quartiles = exact_quantiles(longv, ["column_name"], [0.25, 0.5, 0.75]).withColumnRenamed("quantiles", "_q")
    full = names.join(stats, "column_name", "left").join(quartiles, "column_name", "left")
    return full.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "sd", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
    )


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max, the last closed; empty bins included.

    The two bounds come from one aggregate and are inlined as constants.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    b = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count long"
    if b["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(b["lo"]), float(b["hi"])
    spread = hi - lo
    if spread == 0:
        idx = F.lit(0)
    else:
        idx = F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(float(bins)) / F.lit(spread)), F.lit(bins - 1)).cast("int")
    counted = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    width = spread / bins
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counted, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def box_stats(df: DataFrame, col: str, by: str, k: float = 1.5) -> DataFrame:
    """Quartiles, Tukey whiskers and outlier count per group."""
    vals = df.select(by, F.col(col).cast("double").alias("v")).where(F.col(by).isNotNull() & F.col("v").isNotNull())
    q = exact_quantiles(vals, [by], [0.25, 0.5, 0.75], "v")
    q = q.select(by, *[F.col("quantiles")[i].alias(c) for i, c in enumerate(["q1", "median", "q3"])])
    fenced = vals.join(q, by)
    lo = F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))
    inside = (F.col("v") >= lo) & (F.col("v") <= hi)
    return fenced.groupBy(by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
        F.count_if(~inside).cast("long").alias("outliers"),
    ).select(by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def value_shares(df: DataFrame, by: str, col: str) -> DataFrame:
    """Frequencies of ``col`` within each ``by`` group, with the share of the group."""
    counts = df.where(F.col(by).isNotNull() & F.col(col).isNotNull()).groupBy(by, col).agg(
        F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(by))
    return counts.withColumn("share", F.col("count") / total)


def missing_counts_by_group(df: DataFrame, groups: dict[str, Sequence[str]], by: str) -> DataFrame:
    """Rows per ``(group, by, n_missing)``: how many of a group's cells are missing in a row."""
    per_row = df.select(
        F.col(by).alias(by),
        F.explode(F.array(*[
            F.struct(F.lit(g).alias("instrument"),
                     (F.lit(len(cs)) - present_count(cs)).cast("int").alias("n_missing"),
                     F.lit(len(cs)).alias("width"))
            for g, cs in groups.items()
        ])).alias("_g"),
    )
    return per_row.groupBy(F.col("_g.instrument").alias("instrument"), F.col(by).alias(by),
                           F.col("_g.n_missing").alias("n_missing"), F.col("_g.width").alias("width")).agg(
        F.count(F.lit(1)).alias("rows"))


_MOMENT_SCHEMA = StructType([
    StructField("a", LongType()), StructField("b", LongType()), StructField("n", LongType()),
    StructField("sx", DoubleType()), StructField("sxx", DoubleType()), StructField("sxy", DoubleType()),
    StructField("mn", DoubleType()), StructField("mx", DoubleType()),
])


def _moment_blocks(shift: np.ndarray):
    p = len(shift)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((p, p))
        sx = np.zeros((p, p))
        sxx = np.zeros((p, p))
        sxy = np.zeros((p, p))
        mn = np.full((p, p), np.inf)
        mx = np.full((p, p), -np.inf)
        seen = False
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan)
            if x.shape[0] == 0:
                continue
            seen = True
            m = ~np.isnan(x)
            mf = m.astype(float)
            x0 = np.where(m, x - shift, 0.0)
            n += mf.T @ mf
            sx += x0.T @ mf
            sxx += (x0 * x0).T @ mf
            sxy += x0.T @ x0
            for b in range(p):
                rows = m[:, b]
                if rows.any():
                    sub = x[rows]
                    sm = m[rows]
                    mn[:, b] = np.minimum(mn[:, b], np.where(sm, sub, np.inf).min(axis=0))
                    mx[:, b] = np.maximum(mx[:, b], np.where(sm, sub, -np.inf).max(axis=0))
        if not seen:
            return
        a_idx, b_idx = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        yield pd.DataFrame({
            "a": a_idx.ravel(), "b": b_idx.ravel(), "n": n.ravel().astype(np.int64),
            "sx": sx.ravel(), "sxx": sxx.ravel(), "sxy": sxy.ravel(),
            "mn": np.where(np.isfinite(mn), mn, np.nan).ravel(), "mx": np.where(np.isfinite(mx), mx, np.nan).ravel(),
        })

    return run


def pairwise_correlations(df: DataFrame, cols: Sequence[str], pairs: str = "upper") -> DataFrame:
    """Pairwise-complete Pearson correlation for column pairs, long form ``(col_a, col_b, n, r)``.

    Each task folds its rows into p x p co-moment matrices with NumPy (complete pairs only,
    values shifted by the column means for precision) and emits p^2 rows; Spark sums them
    by pair.  The work is linear in rows and never needs all rows of a column in one task.
    ``r`` is NULL when fewer than two complete rows exist or either side is constant there.
    """
    cols = sorted(cols)
    p = len(cols)
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = wide.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shift = np.array([0.0 if means[c] is None else float(means[c]) for c in cols])
    parts = wide.mapInPandas(_moment_blocks(shift), _MOMENT_SCHEMA)
    sums = parts.groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sxx").alias("sxx"), F.sum("sxy").alias("sxy"),
        F.min("mn").alias("mn"), F.max("mx").alias("mx"),
    )
    if pairs == "upper":
        left = sums.where(F.col("a") < F.col("b"))
    else:
        left = sums.where(F.col("a") != F.col("b"))
    right = sums.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("sx").alias("sy"),
                        F.col("sxx").alias("syy"), F.col("mn").alias("mny"), F.col("mx").alias("mxy"))
    j = left.join(right, ["a", "b"])
    n = F.col("n").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    constant = (F.col("mn") == F.col("mx")) | (F.col("mny") == F.col("mxy"))
    r = F.when((F.col("n") >= 2) & ~constant, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(vx * vy))))
    names = F.array(*[F.lit(c) for c in cols])
    return j.select(
        F.element_at(names, (F.col("a") + 1).cast("int")).alias("col_a"),
        F.element_at(names, (F.col("b") + 1).cast("int")).alias("col_b"),
        F.col("n").cast("long").alias("n"),
        r.alias("r"),
    )
