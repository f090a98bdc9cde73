"""Cleaning: masking negatives, zeros and extreme values, Tukey fences.

Column statistics are computed in one aggregate and returned to the Spark driver as a
handful of numbers (two per column); they are inlined into the masking expressions as
constants, so the masking pass is a plain projection inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.profile import long_values
from cohortspark.operators.quantiles import exact_quantiles


def column_moments(df: DataFrame, cols: Sequence[str], ddof: int = 0) -> dict[str, tuple[float | None, float | None]]:
    """Mean and standard deviation (population for ddof 0, sample for 1) of each column."""
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"m{i}"), sd(c).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def extreme(value: Column, mean: float | None, sd: float | None, k: float) -> Column:
    """``|value - mean| > k * sd``; a zero or undefined SD flags nothing."""
    if mean is None or sd is None or sd == 0:
        return F.lit(False)
    return F.abs(value - F.lit(mean)) > F.lit(k * sd)


def mask_reasons(df: DataFrame, cols: Sequence[str], key: str = "id", k: float = 5.0) -> DataFrame:
    """Cells to mask in one pass: ``negative`` below 0, else ``zscore`` beyond k population SDs."""
    stats = column_moments(df, cols, ddof=0)
    reasons = {}
    for c in cols:
        m, s = stats[c]
        reasons[c] = F.when(F.col(c) < 0, F.lit("negative")).when(extreme(F.col(c), m, s, k), F.lit("zscore"))
    flagged = df.select(key, *[F.struct(F.col(c).cast("double").alias("value"), reasons[c].alias("reason")).alias(c)
                               for c in cols])
    cells = flagged.unpivot([key], list(cols), "column_name", "cell")
    return cells.where(F.col("cell.reason").isNotNull()).select(key, "column_name", "cell.value", "cell.reason")


def outlier_row_flag(df: DataFrame, cols: Sequence[str], k: float = 5.0, negatives: bool = True) -> Column:
    """True when any of ``cols`` is negative or beyond k population SDs (statistics from ``df``)."""
    stats = column_moments(df, cols, ddof=0)
    flag = F.lit(False)
    for c in cols:
        m, s = stats[c]
        cond = extreme(F.col(c), m, s, k)
        if negatives:
            cond = cond | (F.col(c) < 0)
        flag = flag | F.coalesce(cond, F.lit(False))
    return flag


def mask_zscore(df: DataFrame, cols: Sequence[str], k: float = 5.0) -> DataFrame:
    """Set negative and extreme cells (population SD) to NULL in one pass."""
    stats = column_moments(df, cols, ddof=0)
    fixes = {}
    for c in cols:
        m, s = stats[c]
        fixes[c] = F.when((F.col(c) >= 0) & ~extreme(F.col(c), m, s, k), F.col(c))
    return df.withColumns(fixes)


def mask_sigma(df: DataFrame, cols: Sequence[str], k: float = 5.0) -> DataFrame:
    """Mask above mean + k sample SDs, recompute the statistics, then mask below mean - k SDs."""
    upper = column_moments(df, cols, ddof=1)
    fixes = {}
    for c in cols:
        m, s = upper[c]
        fixes[c] = F.col(c) if m is None or s is None else F.when(~(F.col(c) > F.lit(m + k * s)), F.col(c))
    masked = df.withColumns(fixes)
    lower = column_moments(masked, cols, ddof=1)
    fixes = {}
    for c in cols:
        m, s = lower[c]
        fixes[c] = F.col(c) if m is None or s is None else F.when(~(F.col(c) < F.lit(m - k * s)), F.col(c))
    return masked.withColumns(fixes)


def mask_invalid(df: DataFrame, cols: Sequence[str], k: float = 5.0, zero_cols: Sequence[str] = ()) -> DataFrame:
    """Negatives, zeros of ``zero_cols`` and values beyond k sample SDs become NULL, in one projection.

    Same result as masking negatives, then zeros, then :func:`mask_sigma`: the upper and
    lower bounds come from two aggregates over conditional expressions of the original
    column, so each column stays one flat CASE instead of a chain of nested ones.
    """
    zero_cols = set(zero_cols)
    base = {c: (F.col(c) >= 0) & ((F.col(c) != 0) if c in zero_cols else F.lit(True)) for c in cols}
    kept = {c: F.when(base[c], F.col(c)) for c in cols}
    up_aggs = []
    for i, c in enumerate(cols):
        up_aggs += [F.avg(kept[c]).alias(f"m{i}"), F.stddev_samp(kept[c]).alias(f"s{i}")]
    up = df.agg(*up_aggs).first() if cols else None
    upper = {}
    for i, c in enumerate(cols):
        m, sd = up[f"m{i}"], up[f"s{i}"]
        upper[c] = F.lit(True) if m is None or sd is None else ~(F.col(c) > F.lit(m + k * sd))
    lo_aggs = []
    for i, c in enumerate(cols):
        v = F.when(base[c] & upper[c], F.col(c))
        lo_aggs += [F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    lo = df.agg(*lo_aggs).first() if cols else None
    fixes = {}
    for i, c in enumerate(cols):
        m, sd = lo[f"m{i}"], lo[f"s{i}"]
        lower = F.lit(True) if m is None or sd is None else ~(F.col(c) < F.lit(m - k * sd))
        fixes[c] = F.when(base[c] & upper[c] & lower, F.col(c))
    return df.withColumns(fixes)


def null_negatives(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in cols})


def null_zeros(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.nullif(F.col(c), F.lit(0.0)) for c in cols})


def tukey_fences(df: DataFrame, col: str, k: float = 1.5) -> tuple[float, float] | None:
    """``(Q1 - k IQR, Q3 + k IQR)`` with linear quantiles, or None without values."""
    found = exact_quantiles(df.select(F.lit(0).alias("all"), col), ["all"], [0.25, 0.75], col).first()
    if found is None:
        return None
    q1, q3 = found["quantiles"]
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def iqr_filter(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``col`` lies inside the Tukey fences (rows missing it are dropped)."""
    fences = tukey_fences(df, col, k)
    present = df.where(F.col(col).isNotNull())
    if fences is None:
        return present
    lo, hi = fences
    return present.where((F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi)))


def per_column_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return long_values(df, cols)
