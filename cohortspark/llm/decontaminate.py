"""Removal of documents that hold passages of a benchmark, found with suffix arrays."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortspark.llm.words import LETTER_OR_DIGIT, Words, text_function
from cohortspark.session import ensure_checkpoint_dir


class BenchmarkSuffixes:
    """The benchmark's side of the search: every item's suffixes, as ranks in the benchmark's own vocabulary."""

    def __init__(self, items: pd.DataFrame, length: int):
        words = Words(pa.array(items["text"], pa.string()), LETTER_OR_DIGIT, lower=True)
        self.length = length
        self.vocabulary = np.unique(words.hashes)
        size = np.minimum(words.counts, length)[words.text_of_word()]
        starts = np.flatnonzero(np.arange(len(words)) + size <= words.first[1:][words.text_of_word()])
        self.sizes = size[starts]
        self.items = items["item_id"].to_numpy()[words.text_of_word()[starts]]
        ranks = np.append(self.rank(words.hashes), np.zeros(length, np.int64))
        keys = ranks[starts[:, None] + np.arange(length)] * (np.arange(length) < self.sizes[:, None])
        self.low = self.pack(keys)
        keys[np.arange(len(keys)), self.sizes - 1] += 1
        self.high = self.pack(keys)

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary, from 1; 0 for words the benchmark lacks."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def pack(self, ranks: np.ndarray) -> np.ndarray:
        """Rows of ranks as byte strings that sort as the rows do."""
        return np.ascontiguousarray(ranks.astype(">u4")).view(f"S{4 * self.length}").ravel()

    def search(self, texts: pa.Array) -> pa.Array:
        """Number of words, places of hit words, and items found, for each text of a shard."""
        words = Words(texts, LETTER_OR_DIGIT, lower=True)
        of, n = words.text_of_word(), self.length
        hits, items = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
        if len(self.low) and len(words):
            ranks = np.append(self.rank(words.hashes), np.zeros(n, np.int64))
            least = self.sizes.min()
            unknown = np.concatenate([[0], np.cumsum(ranks == 0)])
            at = np.flatnonzero(unknown[least: least + len(words)] == unknown[: len(words)])  # no other suffix can match
            inside = at[:, None] + np.arange(n) < words.first[1:][of[at]][:, None]
            suffixes = self.pack(ranks[at[:, None] + np.arange(n)] * inside)
            order = np.argsort(suffixes, kind="stable")
            left = np.searchsorted(suffixes, self.low, "left", sorter=order)
            right = np.searchsorted(suffixes, self.high, "left", sorter=order)
            for test in np.flatnonzero(right > left):
                found = at[order[left[test]: right[test]]]
                hits.append((found[:, None] + np.arange(self.sizes[test])).ravel())
                texts_hit = np.unique(of[found])
                items.append(np.stack([texts_hit, np.full(len(texts_hit), self.items[test])], 1))
        hits, items = np.unique(np.concatenate(hits)), np.unique(np.concatenate(items), axis=0)
        place = hits - words.first[of[hits]] if len(hits) else hits
        return pa.StructArray.from_arrays([
            pa.array(words.counts),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(hits, words.first), pa.int32()), pa.array(place)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(items[:, 0], np.arange(len(texts) + 1)), pa.int32()), pa.array(items[:, 1])),
        ], ["n_words", "hits", "items"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, block_chars: int = 1 << 22) -> DataFrame:
    """Add ``found``: number of words, places of the words inside matches, and the items matched.

    A match is ``length`` consecutive words of an item, or a whole shorter item, found verbatim but for letter case.
    Each task sorts the suffixes of its shard of texts and binary-searches every test suffix in them.
    The benchmark is taken in blocks of about ``block_chars`` characters.  Each block's result is checkpointed before the
    next block is loaded, so the Spark driver and the tasks hold one block at a time.  Null texts have no words; items without words or id match nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    shape = "struct<n_words:bigint,hits:array<bigint>,items:array<bigint>>"
    found = None
    for block in range(blocks):
        tests = BenchmarkSuffixes(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas(), length)
        new = text_function(shape, tests.search)("text")
        docs = docs.withColumn("_found" if found else "found", new)
        if found:
            merged = F.struct(F.col("found.n_words").alias("n_words"), F.array_union("found.hits", "_found.hits").alias("hits"),
                              F.array_union("found.items", "_found.items").alias("items"))
            docs = docs.withColumn("found", merged).drop("_found")
        found = True
        if block < blocks - 1:
            docs = docs.checkpoint()
    return docs


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id", "found.*")
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
