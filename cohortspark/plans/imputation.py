"""Imputation jobs: simple, grouped, nearest-neighbour and iterative fills of participant cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import preset
from cohortspark.operators import impute
from cohortspark.sources import tables


def _people(spark: SparkSession, root: str) -> DataFrame:
    return tables.distinct_participants(spark, root)


def simple_impute(spark: SparkSession, root: str) -> DataFrame:
    """BMI by its mean, height by its median, internet hours by its most frequent value."""
    df = _people(spark, root)
    strategies = {"physical_bmi": "mean", "physical_height": "median", preset.HOURS: "most_frequent"}
    filled = impute.simple_impute(df, strategies)
    return filled.select("id", *strategies)


def group_impute(spark: SparkSession, root: str) -> DataFrame:
    """Missing weight from the mean weight of the same sex and age."""
    df = _people(spark, root)
    out = impute.group_impute(df, [preset.SEX, preset.AGE], "physical_weight", flag="filled")
    return out.select("id", F.col("physical_weight").alias("weight"), "filled")


def standardize_measures(spark: SparkSession, root: str) -> DataFrame:
    """Physical measures as z-scores with population standard deviation."""
    df = _people(spark, root)
    z = impute.standardize(df, preset.PHYSICAL_MEASURES)
    return z.select("id", *preset.PHYSICAL_MEASURES)


def imputable_predictors(df: DataFrame) -> list[str]:
    """Numeric predictors other than the questionnaire, the label and the zone flags."""
    from cohortspark.functions.columns import numeric_columns

    return [c for c in numeric_columns(df) if not c.startswith("pciat_") and c != "sii" and not c.endswith("_zone")]


def iterative_impute(spark: SparkSession, root: str, max_iter: int = 10) -> DataFrame:
    """Every missing predictor cell filled by chained Bayesian ridge regressions; observed cells unchanged."""
    from cohortspark.operators.iterative import fit_iterative_imputer

    df = _people(spark, root)
    cols = imputable_predictors(df)
    model = fit_iterative_imputer(df, cols, max_iter=max_iter)
    return model.transform(df.select("id", *cols)).select("id", *cols)
