"""Sensor jobs: subject listing, bouts, gap filling, daily counts and activity features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.columns import vector_magnitude
from cohortspark.operators import timeseries as ts
from cohortspark.sources import tables


def sensor_activity_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean active bouts per valid day at both cut-offs and mean positive-angle bouts, per subject."""
    return ts.activity_features(tables.read_series(spark, root))


def combined_root_features(spark: SparkSession, root: str) -> DataFrame:
    """Activity features over both upload roots, computed per (root, id) so roots never pool."""
    both = tables.read_series_roots(spark, root)
    return ts.activity_features(both, keys=("root", "id"))


def sensor_bouts(spark: SparkSession, root: str) -> DataFrame:
    """Dense 5-minute bouts of worn samples per subject."""
    bouts = ts.dense_bouts(tables.read_series(spark, root))
    return bouts.select("id", "bout_start", "day", "n", "enmo_mean", "anglez_mean")


def forward_filled_bouts(spark: SparkSession, root: str) -> DataFrame:
    """Bout intensity carried across gaps of up to six bouts."""
    runs = ts.gap_runs(ts.dense_bouts(tables.read_series(spark, root)))
    return runs.select("id", "bout_start", ts.fill_gaps_forward().alias("enmo_filled"))


def daily_bout_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid, active and positive-angle bouts per subject and day, with the included-day flag."""
    return ts.daily_counts(ts.dense_bouts(tables.read_series(spark, root)))


def epoch_index(spark: SparkSession, root: str) -> DataFrame:
    """Distinct one-minute epochs of every subject with their sample counts."""
    return ts.epoch_index(tables.read_series(spark, root), every=60)


def list_series_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Subjects with an uploaded sample folder; other listing entries are skipped."""
    folders = tables.read_table(spark, root, tables.SERIES_FOLDERS)
    subject = F.substring(F.col("entry"), 4, 1 << 30)
    keep = F.col("entry").startswith("id=") & (F.length("entry") > 3)
    return folders.where(keep).select("root", subject.alias("id")).distinct()


def unmatched_series_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Subjects with samples but no labelled participant row, and their sample counts."""
    per_subject = tables.read_series(spark, root).groupBy("id").agg(F.count(F.lit(1)).alias("samples"))
    labelled = tables.read_table(spark, root, tables.PARTICIPANTS).select("id")
    scoring = tables.read_table(spark, root, tables.SCORING_PARTICIPANTS).select("id").distinct()
    orphans = per_subject.join(labelled, "id", "left_anti")
    flagged = orphans.join(scoring.withColumn("in_scoring", F.lit(True)), "id", "left")
    return flagged.select("id", F.coalesce("in_scoring", F.lit(False)).alias("in_scoring"), "samples")


def sample_magnitude(spark: SparkSession, root: str) -> DataFrame:
    """Acceleration magnitude per sample and whether the stored ENMO agrees with it."""
    series = tables.read_series(spark, root, keep_nan_enmo=True)
    dedup = series.select("id", "step", "x", "y", "z", "enmo").dropDuplicates(["id", "step"])
    mag = vector_magnitude("x", "y", "z")
    recomputed = F.greatest(F.lit(0.0), mag - F.lit(1.0))
    stored = F.col("enmo").cast("double")
    ok = F.when(F.isnan("enmo") | F.col("enmo").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.abs(stored - recomputed) <= F.lit(1e-5)
    )
    return dedup.select("id", "step", mag.alias("magnitude"), recomputed.alias("enmo_recomputed"), ok.alias("enmo_ok"))


def activity_by_outcome_class(spark: SparkSession, root: str) -> DataFrame:
    """Share of participants with sensor data and their mean activity features, per class."""
    people = tables.distinct_participants(spark, root).select("id", "sii")
    feats = sensor_activity_features(spark, root).withColumn("_has", F.lit(1))
    joined = people.join(feats, "id", "left")
    return joined.groupBy("sii").agg(
        F.count(F.lit(1)).alias("participants"),
        F.count("_has").alias("with_series"),
        F.avg("ENMO_Avg_Active_Days_MVPA192").alias("mean_mvpa192"),
        F.avg("ENMO_Avg_Active_Days_MVPA110").alias("mean_mvpa110"),
        F.avg("Positive_Anglez_Active_Days").alias("mean_positive_anglez"),
    )


def approx_enmo_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of worn-sample ENMO per subject.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    ``1 / accuracy``), merged map-side, so no group is ever sorted whole.
    """
    worn = ts.worn_samples(tables.read_series(spark, root)).where(F.col("enmo").isNotNull())
    qs = F.percentile_approx("enmo", [0.5, 0.9, 0.99], accuracy)
    out = worn.groupBy("id").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return out.select("id", "n", *[F.col("_q")[i].cast("float").alias(nm) for i, nm in enumerate(["q50", "q90", "q99"])])
