"""Ranked search of documents for whole passages: the documents that share most with each item, rare words counting most.

Documents are split over tasks, and each task answers every item for its own documents with the corpus's statistics.
An item's terms are taken one at a time, rarest first.  A term gives scores to documents that have none yet only while
the terms still to come could lift such a document among the best; after that, only documents with a score are updated.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cohortspark.llm.words import LETTER_OR_DIGIT, Words, slices
from cohortspark.session import ensure_checkpoint_dir


class Items:
    """A block of items and the vocabulary they are made of."""

    def __init__(self, items: pd.DataFrame):
        words = Words(pa.array(items["text"], pa.string()), LETTER_OR_DIGIT, lower=True)
        self.keys = items["key"].to_numpy(np.int64)
        self.vocabulary, terms = np.unique(words.hashes, return_inverse=True)
        self.terms = [np.unique(terms[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])]

    def postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms in each text, then text, term and number of occurrences for every term of the vocabulary in a text."""
        words, size = Words(texts, LETTER_OR_DIGIT, lower=True), len(self.vocabulary)
        place = np.minimum(np.searchsorted(self.vocabulary, words.hashes), size - 1)
        known = self.vocabulary[place] == words.hashes
        pairs, times = np.unique(words.text_of_word()[known] * size + place[known], return_counts=True)
        return words.counts, pairs // size, pairs % size, times


class Statistics:
    """Numbers of documents with terms, of all their terms, and of documents that hold each term of the vocabulary."""

    def __init__(self, documents: int, length: int, holding: np.ndarray):
        self.documents, self.length = documents, length
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)

    def scores(self, lengths: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What occurrences of terms add to the score of documents with ``lengths`` terms."""
        size = 75 + 25 * lengths * self.documents // self.length
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * size))


def _statistics(docs: DataFrame, items: Items) -> Statistics:
    size = len(items.vocabulary)

    def count(batches):
        total = np.zeros(size + 2, np.int64)
        for piece in slices(batches):
            lengths, _, terms, _ = items.postings(piece.column("text"))
            total[:size] += np.bincount(terms, minlength=size)
            total[size:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "amount"])

    found = docs.select("text").mapInArrow(count, "place long, amount long").groupBy("place").agg(F.sum("amount").alias("amount")).toPandas()
    total = np.zeros(size + 2, np.int64)
    total[found["place"]] = found["amount"]
    return Statistics(int(total[size]), int(total[size + 1]), total[:size])


class Best:
    """The ``top`` best documents so far for one item."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def bar(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        some = np.flatnonzero(scores >= self.bar())
        scores, ids = np.append(self.scores, scores[some]), np.append(self.ids, ids[some])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]


def rank_shard(terms: np.ndarray, times: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], bounds: np.ndarray, best: Best, scores: np.ndarray) -> int:
    """Score documents for one item, and return how many documents were given a score.

    ``terms`` come rarest first and ``times`` says how often each stands in the item; ``lists`` has the documents and the
    score parts of each term; ``bounds`` are the highest parts.  ``scores`` is an array to work in, one place a document.
    """
    scores[:] = 0
    rest = np.append(np.cumsum((bounds[terms] * times)[::-1])[::-1], 0)
    growing = True
    for k, term in enumerate(terms):
        docs, parts = lists[term]
        if growing:
            bar = best.bar()
            if rest[k] >= bar and len(scores) >= best.top:
                bar = max(bar, int(np.partition(scores, -best.top)[-best.top]))
            growing = rest[k] >= bar
        if not growing:
            scored = scores[docs] > 0
            docs, parts = docs[scored], parts[scored]
        scores[docs] += parts * times[k]
    return int(np.count_nonzero(scores))


def search(docs: DataFrame, items: DataFrame, top: int = 20, block_chars: int = 1 << 22, shard_postings: int = 1 << 21) -> DataFrame:
    """The ``top`` best documents for each item: item_id, rank, doc_id, score.

    Terms are runs of letters and digits, without regard to the case of A to Z.  A term's part of the score grows with its rarity and,
    ever more slowly, with its occurrences, and shrinks with the document's length.  Every document is ranked on its whole text.  Equal scores
    are ordered by ``doc_id``; documents that share no term that counts are left out, so an item may have fewer rows or none.

    Items are searched in blocks of about ``block_chars`` characters, so tasks and the Spark driver hold one block at a time, and each
    block's result is checkpointed.  A task ranks up to about ``shard_postings`` pairs of document and term at a time.
    Repeated rows of ``items`` count once, and texts that share an id are searched one by one; null and empty texts match
    nothing.  Documents without an id count in the statistics but are not ranked; repeated rows of ``docs`` are ranked one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = items.select("item_id", "text").where("text is not null").distinct().withColumn("key", F.xxhash64("item_id", "text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    found = None
    for block in range(blocks):
        part = _search_block(docs, Items(items.where(F.pmod("key", F.lit(blocks)) == block).select("key", "text").toPandas()), top, shard_postings)
        found = part if found is None else found.unionByName(part)
    return items.select("key", "item_id").join(found, "key").select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, items: Items, top: int, shard_postings: int) -> DataFrame:
    if not len(items.vocabulary):
        return docs.sparkSession.createDataFrame([], "key long, rank int, doc_id long, score long")
    statistics = _statistics(docs, items)
    order = np.argsort(-statistics.weights, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))

    def rank(batches):
        best = [Best(top) for _ in items.keys]
        ids, parts, n_docs, n_postings = [], [], 0, 0

        def answer():
            doc, term, part = (np.concatenate(x) for x in zip(*parts))
            by = np.argsort(term, kind="stable")
            doc, part, ends = doc[by], part[by], np.searchsorted(term[by], np.arange(len(items.vocabulary) + 1))
            lists = [(doc[a:b], part[a:b]) for a, b in zip(ends, ends[1:])]
            bounds = np.array([x.max(initial=0) for _, x in lists], np.int64)
            names, scores = np.concatenate(ids), np.zeros(n_docs, np.int64)
            for (terms, times), top_docs in zip(items.terms, best):
                rarest = np.argsort(place[terms])
                rank_shard(terms[rarest], times[rarest], lists, bounds, top_docs, scores)
                top_docs.add(scores, names)

        for piece in slices(batches):
            lengths, text, term, times = items.postings(piece.column("text"))
            parts.append((text + n_docs, term, statistics.scores(lengths[text], term, times)))
            ids.append(np.asarray(piece.column("doc_id")))
            n_docs, n_postings = n_docs + piece.num_rows, n_postings + len(text)
            if n_postings >= shard_postings:
                answer()
                ids, parts, n_docs, n_postings = [], [], 0, 0
        if parts:
            answer()
        sizes = [len(b.ids) for b in best]
        columns = [np.repeat(items.keys, sizes), np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best]), np.full(sum(sizes), TaskContext.get().partitionId() // 256)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "doc_id", "score", "tasks"])

    found = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(rank, "key long, doc_id long, score long, tasks long")
    for group in (["key", "tasks"], ["key"]):  # first the best of 256 tasks, so that no task sorts what all tasks found
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= top)
    return found.select("key", "rank", "doc_id", "score").checkpoint()


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return search(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
