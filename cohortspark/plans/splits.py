"""Holdout splits, folds, samples and class replication of labelled participants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import preset
from cohortspark.operators import sampling
from cohortspark.sources import tables


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return tables.distinct_participants(spark, root).where(F.col("sii").isNotNull())


def stratified_holdout_split(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Hold out ``fraction`` of participants with the same share of each age."""
    people = tables.distinct_participants(spark, root).select("id", preset.AGE)
    out = sampling.stratified_split(people, "id", preset.AGE, fraction, seed, flag="holdout")
    return out.select("id", "holdout")


def write_holdout_split(spark: SparkSession, root: str, out_dir: str, fraction: float = 0.2, seed: int = 0) -> None:
    """Write the training and holdout participant tables of the age-stratified split."""
    people = tables.distinct_participants(spark, root)
    flags = stratified_holdout_split(spark, root, fraction, seed)
    tagged = people.join(flags, "id")
    tables.write_table(tagged.where(~F.col("holdout")).drop("holdout"), f"{out_dir}/training")
    tables.write_table(tagged.where(F.col("holdout")).drop("holdout"), f"{out_dir}/holdout")


def random_holdout_split(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Shuffle labelled participants into training and a ``fraction`` test split."""
    return sampling.random_split(_labelled(spark, root).select("id"), "id", fraction, seed, flag="test")


def kfold_assignment(spark: SparkSession, root: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Five shuffled folds of near-equal size."""
    return sampling.kfold(_labelled(spark, root).select("id"), "id", k, seed)


def stratified_kfold_assignment(spark: SparkSession, root: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Five folds keeping each severity class's share."""
    return sampling.stratified_kfold(_labelled(spark, root).select("id", "sii"), "id", "sii", k, seed).select("id", "sii", "fold")


def sample_participants(spark: SparkSession, root: str, n: int = 100, seed: int = 0) -> DataFrame:
    """A reproducible random sample of ``n`` participants."""
    people = tables.distinct_participants(spark, root).select("id", F.col(preset.AGE).alias("age"))
    return sampling.sample_rows(people, "id", n, seed)


def replicate_rare_class(spark: SparkSession, root: str, value: int = 3, copies: int = 4) -> DataFrame:
    """Every labelled participant, plus four extra copies of those in the most severe class."""
    out = sampling.replicate_class(_labelled(spark, root).select("id", "sii"), "sii", value, copies)
    return out.select("id", F.col("copy").cast("int"), "sii")
