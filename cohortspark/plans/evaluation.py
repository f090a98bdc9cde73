"""Evaluation jobs: kappa, confusion, regression and classification reports, cut-point search.

These score a stand-in prediction (twice the sum of the odd-numbered items) against the
stored labels, which exercises the metric operators on real label distributions with a
result that can be stated exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark import preset
from cohortspark.functions.columns import bin_digitize, hash_fold, stand_in_total
from cohortspark.operators import metrics
from cohortspark.sources import tables


def _scored(spark: SparkSession, root: str, edges=preset.TUNED_EDGES) -> DataFrame:
    people = tables.distinct_participants(spark, root).where(F.col("sii").isNotNull())
    p = stand_in_total(preset.ITEMS)
    return people.select("id", "sii", preset.ENROLL_SEASON, preset.TOTAL, p.alias("p"),
                         bin_digitize(p, edges).alias("pred"))


def weighted_kappa(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic weighted kappa of the stand-in class, per enrolment season and overall ('*')."""
    scored = _scored(spark, root)
    per = metrics.weighted_kappa(scored, "sii", "pred", by=[preset.ENROLL_SEASON]).withColumnRenamed(preset.ENROLL_SEASON, "season")
    overall = metrics.weighted_kappa(scored.withColumn("season", F.lit("*")), "sii", "pred", by=["season"])
    return per.unionByName(overall).select("season", "n", "kappa")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True class against stand-in class, zero cells included."""
    counts = metrics.confusion_counts(_scored(spark, root), "sii", "pred")
    return metrics.full_confusion(counts).select(F.col("label").cast("int"), F.col("predicted").cast("int"), "count")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE and R squared of the stand-in total."""
    people = tables.distinct_participants(spark, root)
    df = people.select(preset.TOTAL, stand_in_total(preset.ITEMS).alias("p"))
    return metrics.regression_metrics(df, preset.TOTAL, "p")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the stand-in class."""
    counts = metrics.confusion_counts(_scored(spark, root), "sii", "pred")
    return metrics.classification_report(counts)


def residual_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Signed class error of the stand-in class with the mean total residual per error."""
    df = _scored(spark, root).select((F.col("pred") - F.col("sii")).alias("class_error"),
                                     (F.col(preset.TOTAL) - F.col("p")).alias("residual"))
    return df.groupBy("class_error").agg(F.count(F.lit(1)).alias("count"), F.avg("residual").alias("mean_residual"))


def constant_baseline(spark: SparkSession, root: str) -> DataFrame:
    """MSE of predicting the questionnaire total by its mode, mean or median."""
    vals = tables.distinct_participants(spark, root).select(F.col(preset.TOTAL).alias("v")).where(F.col("v").isNotNull())
    s = vals.agg(F.avg("v").alias("mean"), F.percentile("v", 0.5).alias("median")).first()
    mode = vals.groupBy("v").count().orderBy(F.col("count").desc(), F.col("v")).limit(1).first()
    preds = {"mode": None if mode is None else mode["v"], "mean": s["mean"], "median": s["median"]}
    aggs = [F.avg((F.col("v") - F.lit(pv)) ** 2).alias(k) for k, pv in preds.items() if pv is not None]
    mse = vals.agg(*aggs).first() if aggs else {}
    rows = [(k, preds[k], mse[k] if preds[k] is not None else None) for k in preds]
    return spark.createDataFrame(rows, "stat string, prediction double, mse double")


def cutpoint_search(spark: SparkSession, root: str, steps: int = 15, top: int = 20) -> DataFrame:
    """Rank all ``steps^3`` edge sets ``[0, 30-r, 49-s, 79-t, 100]`` by mean fold kappa.

    Predictions are first reduced to counts per ``(fold, label, predicted total)``; that
    table is bounded by folds x classes x distinct totals, whatever the row count, and is
    the only input expanded over the candidate grid.
    """
    people = tables.distinct_participants(spark, root).where(F.col("sii").isNotNull())
    counts = people.groupBy(hash_fold("id", 5).alias("fold"), F.col("sii").alias("label"),
                            stand_in_total(preset.ITEMS).alias("p")).agg(F.count(F.lit(1)).alias("count"))
    n_cand = steps ** 3
    cand = counts.withColumn("cand", F.explode(F.sequence(F.lit(0), F.lit(n_cand - 1))))
    r = (F.col("cand") / (steps * steps)).cast("int")
    s = (F.pmod((F.col("cand") / steps).cast("int"), F.lit(steps))).cast("int")
    t = F.pmod(F.col("cand"), F.lit(steps)).cast("int")
    cand = cand.select("fold", "label", "count", r.alias("r"), s.alias("s"), t.alias("t"), "p")
    edges = [F.lit(0), F.lit(30) - F.col("r"), F.lit(49) - F.col("s"), F.lit(79) - F.col("t"), F.lit(100)]
    pred = sum(((F.col("p") >= e).cast("int") for e in edges), F.lit(0)) - 1
    binned = cand.groupBy("r", "s", "t", "fold", "label", pred.alias("predicted")).agg(F.sum("count").alias("count"))
    kappas = metrics.quadratic_kappa_from_counts(binned, by=["r", "s", "t", "fold"])
    scores = kappas.groupBy("r", "s", "t").agg(F.avg("kappa").alias("mean_kappa"))
    # Scores equal in exact arithmetic can differ in the last bits; rank on a rounded score.
    score = F.round("mean_kappa", 10).desc()
    best = scores.where(F.col("mean_kappa").isNotNull()).orderBy(score, "r", "s", "t").limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(score, "r", "s", "t")))
    nearest_rank = F.first("rank").over(Window.orderBy(F.col("r") + F.col("s") + F.col("t"), "rank")
                                        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ranked.select(
        F.col("rank").cast("int"), "r", "s", "t",
        F.lit(30) - F.col("r"), F.lit(49) - F.col("s"), F.lit(79) - F.col("t"),
        "mean_kappa", (F.col("rank") == nearest_rank).alias("nearest"),
    ).toDF("rank", "r", "s", "t", "edge1", "edge2", "edge3", "mean_kappa", "nearest")
