"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import ensure_checkpoint_dir


def exact_quantiles(values: DataFrame, by: Sequence[str], fractions: Sequence[float], value: str = "value",
                    accuracy: int = 10_000, broadcast_rows: int = 100_000) -> DataFrame:
    """``quantiles``, with linear interpolation, of the present values of each group; groups with a null key are left out.

    A sketch of fixed size cuts each group's values just below and above every wanted quantile.  Counting
    the values between cuts tells which stretch holds it, and only that stretch is sorted.  The sketch decides how
    short the stretches are, never the result.
    """
    by = list(by)
    values = values.select(*by, F.col(value).cast("double").alias("_v")).dropna()
    ensure_checkpoint_dir(values.sparkSession)
    edges = sorted({min(max(f + side * 3 / accuracy, 0.0), 1.0) for f in fractions for side in (-1, 1)})
    cuts = values.groupBy(*by).agg(F.percentile_approx("_v", edges, accuracy).alias("_cuts")).checkpoint()
    small = cuts.count() <= broadcast_rows

    def beside(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if small else table

    stretch = F.size(F.filter("_cuts", lambda cut: cut < F.col("_v"))).alias("_stretch")
    placed = values.join(beside(cuts), by).select(*by, "_v", stretch)

    group = Window.partitionBy(*by)
    counts = placed.groupBy(*by, "_stretch").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_before", F.sum("_n").over(group.orderBy("_stretch")) - F.col("_n"))
    counts = counts.withColumn("_last", F.sum("_n").over(group) - 1)
    ranks = F.array(*[F.struct(F.lit(i).alias("_i"), (F.col("_last") * F.lit(float(f))).alias("_rank"))
                      for i, f in enumerate(fractions)])
    wanted = counts.select("*", F.inline(ranks)).where("floor(_rank) < _before + _n and ceil(_rank) >= _before")
    wanted = wanted.select(*by, "_stretch", "_before", "_i", "_rank").checkpoint()

    searched = wanted.select(*by, "_stretch", "_before").distinct()
    tally = placed.join(beside(searched), [*by, "_stretch"]).groupBy(*by, "_stretch", "_before", "_v").agg(
        F.count(F.lit(1)).alias("_n"))
    running = F.sum("_n").over(Window.partitionBy(*by, "_stretch").orderBy("_v"))
    tally = tally.select(*by, "_stretch", "_v", "_n", (F.col("_before") + running).alias("_end"))
    found = tally.join(beside(wanted.drop("_before")), [*by, "_stretch"]).where(
        "floor(_rank) < _end and ceil(_rank) >= _end - _n")
    ends = found.groupBy(*by, "_i", "_rank").agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    between = F.expr("if(_low = _high, _low, (ceil(_rank) - _rank) * _low + (_rank - floor(_rank)) * _high)")
    listed = F.array_sort(F.collect_list(F.struct("_i", between.alias("_q"))))
    return ends.groupBy(*by).agg(listed.alias("_all")).select(*by, F.col("_all._q").alias("quantiles"))
