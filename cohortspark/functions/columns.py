"""Row-wise column expressions.

All of them are plain Catalyst expressions, so they stay inside whole-stage codegen
and cost nothing extra at scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType,
)

NUMERIC_TYPES = (DoubleType, FloatType, IntegerType, LongType, ShortType, ByteType, DecimalType)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present_count(cols: Sequence[str | Column]) -> Column:
    """Number of non-null values among ``cols``."""
    return sum((_c(c).isNotNull().cast("int") for c in cols), F.lit(0))


def row_sum(cols: Sequence[str | Column], skip_null: bool = True) -> Column:
    """Sum across columns; with ``skip_null`` missing counts as 0, else any missing gives NULL."""
    if skip_null:
        return sum((F.coalesce(_c(c).cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))
    out = _c(cols[0]).cast("double")
    for c in cols[1:]:
        out = out + _c(c)
    return out


def row_mean(cols: Sequence[str | Column]) -> Column:
    """Mean of the present values of a row; NULL if none is present."""
    return F.try_divide(row_sum(cols), present_count(cols).cast("double"))


def bin_digitize(value: str | Column, edges: Sequence[float]) -> Column:
    """Number of edges ``<= value`` minus one (so -1 below the first edge); NULL stays NULL."""
    v = _c(value)
    n = sum(((v >= F.lit(e)).cast("int") for e in edges), F.lit(0)) - 1
    return F.when(v.isNotNull(), n)


def bin_cut(value: str | Column, edges: Sequence[float]) -> Column:
    """Left-closed bins ``[e_i, e_{i+1})``; values outside every bin are NULL."""
    v = _c(value)
    out = None
    for i in range(len(edges) - 1):
        cond = (v >= F.lit(edges[i])) & (v < F.lit(edges[i + 1]))
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def hash_uniform(salt: str | Column, key: str | Column) -> Column:
    """Uniform draw in [0, 1) from the first 32 bits of md5(salt + ':' + key).

    It depends only on the salt and the key, never on partitioning or row order, so
    splits and samples are reproducible on any cluster layout.
    """
    s = F.lit(salt) if isinstance(salt, str) else salt
    digest = F.md5(F.concat(s, F.lit(":"), _c(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_fold(key: str | Column, k: int = 5, salt: str = "fold") -> Column:
    """Fold number ``floor(k * u(salt, key))``."""
    return F.floor(F.lit(float(k)) * hash_uniform(salt, key)).cast("int")


def is_numeric(dtype) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns, in table order."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def double_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType) and f.name not in exclude]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def select_columns(
    df: DataFrame,
    prefix: str | None = None,
    suffix: str | None = None,
    contains: str | None = None,
    regex: str | None = None,
    numeric: bool | None = None,
    invert: bool = False,
) -> list[str]:
    """Column names chosen by name pattern and type (all given tests must hold)."""
    import re

    out = []
    for f in df.schema.fields:
        ok = True
        if prefix is not None:
            ok &= f.name.startswith(prefix)
        if suffix is not None:
            ok &= f.name.endswith(suffix)
        if contains is not None:
            ok &= contains in f.name
        if regex is not None:
            ok &= re.search(regex, f.name) is not None
        if numeric is not None:
            ok &= is_numeric(f.dataType) == numeric
        if ok != invert:
            out.append(f.name)
    return out


def season_columns(df: DataFrame) -> list[str]:
    """The instrument season columns, sorted by name."""
    return sorted(c for c in df.columns if c.endswith("_season"))


def instrument_columns(df: DataFrame, instrument: str) -> list[str]:
    return [c for c in df.columns if c.startswith(instrument + "_")]


def stand_in_total(items: Sequence[str]) -> Column:
    """A cheap stand-in prediction of the item total: twice the sum of the odd-numbered items.

    It lets the metric operators be checked against an exact SQL statement without a model.
    """
    return F.lit(2.0) * row_sum([items[i] for i in range(0, len(items), 2)])


def transform_target(value: str | Column, kind: str) -> Column:
    """``raw``, ``log`` (natural log with log(0) = -1) or ``square``."""
    v = _c(value)
    if kind == "raw":
        return v
    if kind == "log":
        return F.when(v == 0, F.lit(-1.0)).otherwise(F.ln(v))
    if kind == "square":
        return v * v
    raise ValueError(f"unknown transform {kind!r}")


def to_seconds(minutes: str | Column, seconds: str | Column) -> Column:
    """``60 * minutes + seconds``; NULL if either part is missing."""
    return F.lit(60.0) * _c(minutes) + _c(seconds)


def threshold_flag(value: str | Column, cutoff: float, op: str = ">=") -> Column:
    """0/1 flag of a comparison; missing stays missing."""
    v = _c(value)
    cond = {">=": v >= cutoff, ">": v > cutoff, "<=": v <= cutoff, "<": v < cutoff}[op]
    return cond.cast("int")


def vector_magnitude(x: str | Column, y: str | Column, z: str | Column) -> Column:
    """Euclidean norm of three axes, in double."""
    xs, ys, zs = (_c(a).cast("double") for a in (x, y, z))
    return F.sqrt(xs * xs + ys * ys + zs * zs)
