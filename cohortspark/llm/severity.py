"""Toxicity as an ordinal severity, from a cumulative-link regression on sparse words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortspark.llm.labelled import labelled_sample
from cohortspark.llm.words import LETTER_OR_DIGIT, Words, lists, text_function
from cohortspark.session import ensure_checkpoint_dir


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """P(grade > k) = sigmoid(weights . words - thresholds[k]), with one weight per word for all thresholds."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, texts: pa.Array) -> pa.Array:
        """Expected grade of each text."""
        words = Words(texts, LETTER_OR_DIGIT, lower=True)
        if not len(self.words):
            return pa.array(np.zeros(len(texts)))
        at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        known = self.words[at] == words.hashes
        cells = np.unique(words.text_of_word()[known] * len(self.words) + at[known])
        score = np.bincount(cells // len(self.words), self.weights[cells % len(self.words)], minlength=len(texts))
        return pa.array(_sigmoid(score[:, None] - self.thresholds).sum(axis=1))


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = Words(texts, LETTER_OR_DIGIT, lower=True)
    return pa.array([np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:])], pa.list_(pa.int64()))


def fit_severity(docs: DataFrame, labels: DataFrame, rows: int = 8000, evidence: float = 4.0, steps: int = 600) -> SeverityModel:
    """Fit on at most ``rows`` labelled documents.

    Words enter when their share among toxic documents differs from that among others by ``evidence`` standard errors.
    Labels say only toxic or not; toxic documents that hold more of these words than the median one get
    grade 2, other toxic ones grade 1.  Without both kinds of label the model finds nothing toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", rows)
    ensure_checkpoint_dir(docs.sparkSession)
    sample = sample.select((F.col("label") > 0).cast("int").alias("toxic"), text_function("array<bigint>", _distinct_words)("text").alias("words")).checkpoint()
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    empty = SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([40.0, 40.0]))
    if n_toxic in (0, n):
        return empty
    seen = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("docs"), F.sum("toxic").alias("toxic"))
    share = F.col("docs") / n
    error = F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / (n - n_toxic))) + 1e-9
    apart = F.abs(F.col("toxic") / n_toxic - (F.col("docs") - F.col("toxic")) / (n - n_toxic))
    chosen = seen.where((F.col("docs") >= 3) & (apart > evidence * error)).toPandas()
    if not len(chosen):
        return empty
    names = chosen["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    names, hints = names[order], (chosen["toxic"] / chosen["docs"] > n_toxic / n).to_numpy()[order]

    def known_words(batches):
        for batch in batches:
            words, of = lists(batch.column("words"))
            known = np.isin(words, names)
            ends = np.searchsorted(of[known], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[known].view(np.int64)))], ["toxic", "words"])

    table = sample.mapInArrow(known_words, "toxic int, words array<long>").toArrow()
    toxic = table["toxic"].to_numpy()
    words, row = lists(table["words"].combine_chunks())
    column = np.searchsorted(names, words)  # with row: the cells of a sparse documents x words matrix of ones
    telling = np.bincount(row, hints[column], n)
    grade = toxic * (1 + (telling > np.median(telling[toxic > 0])))
    above = grade[:, None] > np.arange(2)
    weights, thresholds = np.zeros(len(names)), np.array([1.0, 2.0])
    pace_w, pace_t = np.zeros(len(names)), np.zeros(2)
    for _ in range(steps):
        miss = (_sigmoid(np.bincount(row, weights[column], n)[:, None] - thresholds) - above) / n
        slope_w, slope_t = np.bincount(column, miss.sum(axis=1)[row], len(names)) + 1e-5 * weights, -miss.sum(axis=0)
        pace_w, pace_t = pace_w + slope_w**2, pace_t + slope_t**2
        weights -= 0.3 * slope_w / np.sqrt(pace_w + 1e-12)
        thresholds = np.sort(thresholds - 0.3 * slope_t / np.sqrt(pace_t + 1e-12))
    return SeverityModel(names, weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity``, the expected grade from 0 (clean) to 2, of every whole text; null and empty texts get the grade of no words."""
    return docs.withColumn("severity", text_function("double", model.expected)("text"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_severity(docs.select("doc_id", "text"), model).select("doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic"))
