"""Removal of word passages that already stand in an earlier document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortspark.llm.marks import Marks
from cohortspark.llm.words import Words, lists, mix, slices
from cohortspark.session import ensure_checkpoint_dir

_LAST = (1 << 63) - 1


def _short_and_long(words: Words, short: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and hash of every window of ``length`` words, with the smallest hash among its runs of ``short`` words."""
    starts, hashes = words.runs(length)
    runs = np.full(len(words) + 1, np.iinfo(np.uint64).max, np.uint64)
    at, values = words.runs(short)
    runs[at] = values
    least = runs[starts]
    for step in range(1, length - short + 1):
        np.minimum(least, runs[starts + step], out=least)
    return starts, hashes, least


def _distinct(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of the first of equal values in each row."""
    order = np.lexsort((values, rows))
    new = np.ones(len(rows), bool)
    new[1:] = (rows[order][1:] != rows[order][:-1]) | (values[order][1:] != values[order][:-1])
    return order[new]


def remove_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Replace ``text`` by the words that no repeated window covers, and add ``n_words`` and ``n_removed``.

    A window is ``length`` consecutive words; it is repeated when a document with a smaller ``doc_id`` holds the same
    words.  Short runs of about half the length are compared first: every window is named by the smallest hash among
    its runs, so equal windows have equal names.  Windows whose short run stands in one document alone are out;
    only the others, and a few that look like them, are extended to the full length and compared again.

    Null and empty texts come back as empty text.  Rows with equal ``doc_id`` never shorten each other;
    a null ``doc_id`` counts as the last one.  Other columns are kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    short = (length + 1) // 2
    names = [name for name in docs.columns if name not in ("n_words", "n_removed")]
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    texts = rows.select(F.col("_key").alias("key"), F.coalesce("doc_id", F.lit(_LAST)).cast("long").alias("doc"), "text")

    def short_runs(batches):
        for piece in slices(batches):
            words = Words(piece.column("text"))
            starts, _, least = _short_and_long(words, short, length)
            yield pa.RecordBatch.from_arrays([pa.array(least[_distinct(words.text_of_word()[starts], least)].view(np.int64))], ["hash"])

    def cut(batches):
        for piece in slices(batches):
            words = Words(piece.column("text"))
            starts, hashes = words.runs(length)
            # A mark is the first place of a repeated window; the same words may come again in the text.
            of, (marks, row) = words.text_of_word()[starts], lists(piece.column("_marks"))
            marked = np.searchsorted(starts, words.first[row] + marks.astype(np.int64))
            name = lambda at: mix(hashes[at] ^ mix(of[at].astype(np.uint64)))
            hit = starts[np.isin(name(np.arange(len(starts))), name(marked))]
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, hit, 1)
            np.add.at(cover, hit + length, -1)
            keep = np.cumsum(cover)[:-1] == 0
            kept = np.bincount(words.text_of_word()[keep], minlength=piece.num_rows)
            out = {name: piece.column(name) for name in names}
            out |= {"text": words.joined(keep), "n_words": pa.array(words.counts), "n_removed": pa.array(words.counts - kept)}
            yield pa.RecordBatch.from_pydict(out)

    repeated = Marks(texts.mapInArrow(short_runs, "hash long").groupBy("hash").count().where("count > 1"), "hash")

    def windows(batches):
        for piece in slices(batches):
            words = Words(piece.column("text"))
            starts, hashes, least = _short_and_long(words, short, length)
            live = repeated.may_have(least)
            starts, hashes = starts[live], hashes[live]
            one = _distinct(words.text_of_word()[starts], hashes)
            of = words.text_of_word()[starts[one]]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[one].view(np.int64)), piece.column("key").take(pa.array(of)), piece.column("doc").take(pa.array(of)),
                                              pa.array(starts[one] - words.first[of], pa.int32())], ["hash", "key", "doc", "at"])

    found = texts.mapInArrow(windows, "hash long, key long, doc long, at int")
    first = found.groupBy("hash").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    found = found.join(first, "hash").where(F.col("low") < F.col("doc"))
    last = found.groupBy(F.col("key").alias("_key")).agg(F.sort_array(F.collect_set("at")).alias("_marks")).checkpoint()
    touched = Marks(last, "_key")

    def part(batches, hit):
        for batch in batches:
            yield batch.filter(pa.array(touched.may_have(np.asarray(batch.column("_key"))) == hit))

    def whole(batches):
        for batch in part(batches, False):
            yield from cut([batch.append_column("_marks", pa.nulls(batch.num_rows, pa.list_(pa.int32())))])

    # Only texts that lose words travel to their marks; all others are finished where they are read.
    rows, columns = rows.select("_key", *names), docs.select(names).schema.add("n_words", "long").add("n_removed", "long")
    hit = rows.mapInArrow(lambda batches: part(batches, True), rows.schema)
    return rows.mapInArrow(whole, columns).union(hit.join(last, "_key", "left").mapInArrow(cut, columns))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of 13 words seen in earlier documents are gone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
