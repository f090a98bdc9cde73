"""Bounded samples of labelled documents that text classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, where: Column | None = None) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled ids, the ones with the smallest hash; null labels are left out.

    Only ids are sorted, so the cost of the choice does not depend on the texts.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = chosen if where is None else chosen.where(where)
    chosen = chosen.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
