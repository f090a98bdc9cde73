"""Comparison of the same measures in two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.profile import long_values
from cohortspark.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Replace each of ``sums`` by its running total within ``groups`` along ``order``.

    A group may hold any share of the rows: they are dealt out by range, added up inside
    each part, and started from the totals of the parts before it - one row per part and group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Parts are stored once, so that both readings below see the same ones.
    parts = df.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("_part", *groups).agg(*[F.sum(c).alias(f"_start_{c}") for c in sums])
    starts = starts.withColumns({f"_start_{c}": F.coalesce(F.sum(f"_start_{c}").over(before), F.lit(0)) for c in sums})
    inside = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = parts.withColumns({c: F.sum(c).over(inside) for c in sums})
    return local.join(starts, ["_part", *groups]).withColumns({c: F.col(c) + F.col(f"_start_{c}") for c in sums}).select(*df.columns)


def distribution_gaps(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Largest difference between the two tables' shares of values up to v, over all v, for each column.

    Equal values are counted before anything is sorted; a column that either table has no value of is left out.
    """
    side = lambda df, a, b: long_values(df, cols).select("column_name", "value", F.lit(a).alias("a"), F.lit(b).alias("b"))
    values = side(left, 1, 0).union(side(right, 0, 1)).groupBy("column_name", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = values.groupBy("column_name").agg(F.sum("a").alias("_a"), F.sum("b").alias("_b")).where("_a > 0 and _b > 0")
    running = running_totals(values, ["column_name"], ["value"], ["a", "b"]).join(totals, "column_name")
    return running.groupBy("column_name").agg(F.max(F.abs(F.col("a") / F.col("_a") - F.col("b") / F.col("_b"))).alias("max_gap"))


def compare_columns(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing shares, means, shift in units of the left table's sample SD, and largest distribution gap of each column."""
    def profile(df: DataFrame, tag: str) -> DataFrame:
        rows = df.count()
        stats = long_values(df, cols).groupBy("column_name").agg(F.count("value").alias("n"), F.avg("value").alias(f"{tag}_mean"), F.stddev_samp("value").alias(f"{tag}_sd"))
        missing = F.lit(1.0) - F.col("n") / F.lit(float(rows)) if rows else F.lit(None).cast("double")
        return stats.select("column_name", missing.alias(f"{tag}_missing"), f"{tag}_mean", f"{tag}_sd")

    names = left.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(profile(left, "left"), "column_name", "left").join(profile(right, "right"), "column_name", "left")
    out = out.join(distribution_gaps(left, right, cols), "column_name", "left")
    shift = F.when(F.col("left_sd") > 0, (F.col("right_mean") - F.col("left_mean")) / F.col("left_sd"))
    return out.select("column_name", F.coalesce("left_missing", F.lit(1.0)).alias("left_missing"), F.coalesce("right_missing", F.lit(1.0)).alias("right_missing"),
                      "left_mean", "right_mean", shift.alias("shift"), "max_gap")
