"""Wrist-sensor series: bouts, gap filling, daily counts and per-subject features.

Scale notes.  Raw samples are shuffled exactly once, keyed by ``(id, step)`` to drop
repeated samples; that key is fine-grained, so a subject holding a third of all rows
still spreads over every task.  Bouts are then partially aggregated map-side before the
second, much smaller shuffle.  Only bouts - bounded by the recording span, about 300 a
day per subject whatever the sample volume - are ever windowed per subject.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark import preset


def event_seconds(day: str | Column = "relative_date_pciat", time_of_day: str | Column = "time_of_day") -> Column:
    """Whole seconds since day 0 of the recording calendar: ``day * 86400 + time_of_day_ns / 1e9``.

    Times of day are multiples of 5 s, so integer arithmetic is exact; days may be negative.
    """
    d = F.col(day) if isinstance(day, str) else day
    t = F.col(time_of_day) if isinstance(time_of_day, str) else time_of_day
    return d.cast("long") * F.lit(86400) + F.floor(t / F.lit(1_000_000_000)).cast("long")


def bucket_start(seconds: str | Column, every: int) -> Column:
    """Left-closed tumbling bucket start, aligned to midnight; correct for negative times."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return s - F.pmod(s, F.lit(every).cast("long"))


def event_time(day: str | Column = "relative_date_pciat", time_of_day: str | Column = "time_of_day") -> Column:
    """The sample time as a UTC timestamp, day 0 being 1970-01-01."""
    return F.timestamp_seconds(event_seconds(day, time_of_day))


def worn_samples(series: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Samples taken while the device was worn, a repeated ``(key, step)`` kept once.

    The filter runs before the de-duplication, so it is pushed into the Parquet scan.
    """
    worn = series.where(F.col("non_wear_flag") == 0)
    return worn.dropDuplicates([*keys, "step"])


def resample_bouts(samples: DataFrame, keys: Sequence[str] = ("id",), every: int = preset.BOUT_SECONDS) -> DataFrame:
    """Non-empty bouts: sample count and mean ENMO and arm angle (as doubles) per bucket."""
    t = event_seconds()
    return (
        samples.select(*keys, bucket_start(t, every).alias("bout_start"), "enmo", "anglez")
        .groupBy(*keys, "bout_start")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("enmo").cast("double")).alias("enmo_mean"),
            F.avg(F.col("anglez").cast("double")).alias("anglez_mean"),
        )
    )


def densify(bouts: DataFrame, keys: Sequence[str] = ("id",), every: int = preset.BOUT_SECONDS) -> DataFrame:
    """Insert empty bouts (n = 0, means NULL) between a subject's first and last bout.

    Each bout spawns the empty slots up to the next bout with ``lead`` + ``sequence``,
    so no join back to a calendar table is needed.
    """
    w = Window.partitionBy(*keys).orderBy("bout_start")
    nxt = F.lead("bout_start").over(w)
    step = F.lit(every).cast("long")
    spans = bouts.withColumn("_next", nxt)
    gap_end = F.coalesce(F.col("_next") - step, F.col("bout_start"))
    filled = spans.withColumn("_slot", F.explode(F.sequence(F.col("bout_start"), gap_end, step)))
    is_self = F.col("_slot") == F.col("bout_start")
    return filled.select(
        *keys,
        F.col("_slot").alias("bout_start"),
        F.when(is_self, F.col("n")).otherwise(F.lit(0)).cast("long").alias("n"),
        F.when(is_self, F.col("enmo_mean")).alias("enmo_mean"),
        F.when(is_self, F.col("anglez_mean")).alias("anglez_mean"),
    )


def dense_bouts(series: DataFrame, keys: Sequence[str] = ("id",), every: int = preset.BOUT_SECONDS) -> DataFrame:
    """Worn samples resampled into dense bouts, with the calendar day of each bout."""
    bouts = densify(resample_bouts(worn_samples(series, keys), keys, every), keys, every)
    return bouts.withColumn("day", F.floor(F.col("bout_start") / F.lit(86400)).cast("int"))


def gap_runs(bouts: DataFrame, keys: Sequence[str] = ("id",), value: str = "enmo_mean") -> DataFrame:
    """Run id and run size per bout.

    A run is a bout with ``value`` present plus the missing bouts after it; bouts before
    the first present value form run 0.  Run size is the number of bouts in the run.
    """
    w = Window.partitionBy(*keys).orderBy("bout_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_run = bouts.withColumn("run", F.count(value).over(w))
    wr = Window.partitionBy(*keys, "run")
    return with_run.withColumns({
        "run_size": F.count(F.lit(1)).over(wr),
        "run_first": F.first(value, ignorenulls=True).over(wr),
    })


def fill_gaps_zero(value: str = "enmo_mean", max_gap: int = preset.MAX_GAP, min_samples: int = preset.MIN_SAMPLES) -> Column:
    """Missing value becomes 0 when its run is shorter than ``max_gap + 2`` and the bout has enough samples."""
    short = (F.col("run_size") < max_gap + 2) & (F.col("n") >= min_samples)
    return F.when(F.col(value).isNull() & short, F.lit(0.0)).otherwise(F.col(value))


def fill_gaps_forward(value: str = "enmo_mean", max_gap: int = preset.MAX_GAP) -> Column:
    """Carry the run's first value across a short gap; a longer gap stays wholly empty."""
    return F.when(F.col(value).isNotNull(), F.col(value)).when(F.col("run_size") < max_gap + 2, F.col("run_first"))


def mask_low_coverage(value: str = "anglez_mean", min_samples: int = preset.MIN_SAMPLES) -> Column:
    return F.when(F.col("n") >= min_samples, F.col(value))


def daily_counts(
    bouts: DataFrame,
    keys: Sequence[str] = ("id",),
    cutoffs: Sequence[float] = (preset.CUTOFF_HIGH, preset.CUTOFF_LOW),
    names: Sequence[str] = ("c192", "c110"),
    max_gap: int = preset.MAX_GAP,
    min_samples: int = preset.MIN_SAMPLES,
    min_valid: int = preset.MIN_VALID_BOUTS,
) -> DataFrame:
    """Per subject and day: valid bouts, bouts at or above each cut-off, positive-angle bouts.

    All counts come from one aggregate; the day keeps the per-subject partitioning of
    the bout windows, so no further exchange of bouts is needed.
    """
    runs = gap_runs(bouts, keys)
    prepared = runs.select(
        *keys, "day",
        fill_gaps_zero("enmo_mean", max_gap, min_samples).alias("e"),
        mask_low_coverage("anglez_mean", min_samples).alias("a"),
    )
    aggs = [F.count("e").alias("valid")]
    aggs += [F.count_if(F.col("e") >= F.lit(c)).alias(nm) for c, nm in zip(cutoffs, names)]
    aggs.append(F.count_if(F.col("a") > 0).alias("pos"))
    daily = prepared.groupBy(*keys, "day").agg(*aggs)
    return daily.withColumn("included", F.col("valid") >= min_valid)


def valid_day_means(daily: DataFrame, counts: dict[str, str], keys: Sequence[str] = ("id",), count_zero_days: bool = False) -> DataFrame:
    """Per subject: mean daily count over included days, skipping days with no hit; 0 when none is left.

    ``count_zero_days`` keeps included days with a zero count in the mean instead.
    """
    aggs = []
    for out, src in counts.items():
        keep = F.col("included") if count_zero_days else F.col("included") & (F.col(src) > 0)
        aggs.append(F.coalesce(F.avg(F.when(keep, F.col(src).cast("double"))), F.lit(0.0)).alias(out))
    return daily.groupBy(*keys).agg(*aggs)


FEATURE_COUNTS = {
    "ENMO_Avg_Active_Days_MVPA192": "c192",
    "ENMO_Avg_Active_Days_MVPA110": "c110",
    "Positive_Anglez_Active_Days": "pos",
}


def activity_features(series: DataFrame, keys: Sequence[str] = ("id",), count_zero_days: bool = False) -> DataFrame:
    """Three activity features per subject, including subjects never worn (all 0).

    The subject list is a separate, id-only scan with map-side distinct, far cheaper
    than carrying non-worn samples through the bout shuffle.
    """
    daily = daily_counts(dense_bouts(series, keys), keys)
    feats = valid_day_means(daily, FEATURE_COUNTS, keys, count_zero_days)
    subjects = series.select(*keys).distinct()
    out = subjects.join(feats, list(keys), "left")
    return out.select(*keys, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURE_COUNTS])


def epoch_index(series: DataFrame, every: int = 60, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Sample times rounded to the nearest epoch (halves to even); distinct epochs with counts."""
    t = event_seconds()
    ep = (F.bround(t.cast("double") / F.lit(float(every)), 0) * F.lit(every)).cast("long")
    dedup = series.select(*keys, "step", "relative_date_pciat", "time_of_day").dropDuplicates([*keys, "step"])
    return dedup.select(*keys, ep.alias("epoch")).groupBy(*keys, "epoch").agg(F.count(F.lit(1)).alias("samples"))
