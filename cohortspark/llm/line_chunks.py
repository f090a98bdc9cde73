"""Removal of multi-line blocks that repeat across documents, such as licences, menus and footers."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortspark.llm.marks import Marks
from cohortspark.llm.near_duplicates import shingles
from cohortspark.llm.words import Words, slices
from cohortspark.session import ensure_checkpoint_dir

_NOT_BREAK = np.arange(256) != 0x0A


def _line_pairs(lines: Words) -> tuple[np.ndarray, pa.Array]:
    """Every line that another follows in its text, and a 128-bit digest of the bytes of both."""
    of, data = lines.text_of_word(), lines.data.tobytes()
    at = np.flatnonzero(of[1:] == of[:-1])
    each = [data[start:end] for start, end in zip(lines.starts.tolist(), lines.ends.tolist())]
    return at, pa.array([blake2b(each[i] + b"\n" + each[i + 1], digest_size=16).digest() for i in at.tolist()], pa.binary())


def _near_copies(rows: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (_key, source) of rows whose full sets of shingles share at least ``percent`` % of their union."""
    def sizes_of(batches):
        for piece in slices(batches):
            yield pa.RecordBatch.from_arrays([piece.column("_key"), pa.array(np.bincount(shingles(piece.column("text"), size)[0], minlength=piece.num_rows))], ["_key", "n"])

    def sets_of(batches):
        for batch in batches:
            for piece in slices([batch.filter(pa.array(involved.may_have(np.asarray(batch.column("_key")))))]):
                of, hashes = shingles(piece.column("text"), size)
                ends = np.searchsorted(of, np.arange(piece.num_rows + 1))
                yield pa.RecordBatch.from_arrays([piece.column("_key"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))], ["_key", "set"])

    texts = rows.select("_key", "text")
    sizes = texts.mapInArrow(sizes_of, "_key long, n long").distinct()
    pairs = pairs.join(sizes, "_key").join(sizes.select(F.col("_key").alias("source"), F.col("n").alias("n_source")), "source")
    pairs = pairs.where(f"100 * least(n, n_source) >= {percent} * greatest(n, n_source)").checkpoint()
    # Only texts of about one length can be near copies; the sets of all others are never built.
    involved = Marks(pairs.select(F.explode(F.array("_key", "source")).alias("key")), "key")
    sets = texts.mapInArrow(sets_of, "_key long, set array<long>")
    sets = sets.dropDuplicates(["_key"])
    pairs = pairs.join(sets, "_key").join(sets.select(F.col("_key").alias("source"), F.col("set").alias("set_source")), "source")
    same = F.size(F.array_intersect("set", "set_source"))
    return pairs.where(100 * same >= percent * (F.col("n") + F.col("n_source") - same)).select("_key", "source")


def remove_repeated_chunks(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Take out of ``text`` every run of two or more lines that stands earlier in the table, by ``doc_id`` and place.

    Adds ``removed_chunks``, the number of places where lines went.  A run repeats when each two neighbouring lines of it
    do, so runs of any length are found to their first and last line; two lines are the same when their
    128-bit digests are.  Runs go whatever their share of a document.  Only those first seen in an earlier document of
    which this one is a near copy stay, for near-duplicate removal to judge: their sets of ``size``-word shingles
    share at least ``percent`` % of their union.  Lines that stay keep their text; null texts stay null.  Rows equal in
    ``doc_id`` and text count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [name for name in docs.columns if name != "removed_chunks"]
    rows = docs.select(F.xxhash64("doc_id", "text").alias("_key"), *names)

    def pairs(batches):
        for piece in slices(batches):
            lines = Words(piece.column("text"), _NOT_BREAK)
            at, digests = _line_pairs(lines)
            of = lines.text_of_word()[at]
            yield pa.RecordBatch.from_arrays([digests, piece.column("doc_id").take(pa.array(of)), piece.column("key").take(pa.array(of)), pa.array(at - lines.first[of])],
                                             ["digest", "doc_id", "key", "number"])

    def cut(batches):
        for piece in slices(batches):
            texts, drops = piece.column("text"), piece.column("_drops").to_pylist()
            lines = Words(texts, _NOT_BREAK)
            out, removed = texts.to_pylist(), np.zeros(piece.num_rows, np.int64)
            for row in [r for r, d in enumerate(drops) if d]:
                first, last = lines.first[row], lines.first[row + 1]
                keep = np.ones(last - first, bool)
                keep[drops[row]] = keep[np.array(drops[row]) + 1] = False
                out[row] = b"\n".join(lines.data[lines.starts[i]: lines.ends[i]].tobytes() for i in first + np.flatnonzero(keep)).decode()
                removed[row] = np.count_nonzero(~keep & np.append(True, keep[:-1]))
            columns = {name: piece.column(name) for name in names} | {"text": pa.array(out, pa.string()), "removed_chunks": pa.array(removed)}
            yield pa.RecordBatch.from_pydict(columns)

    place = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), "key", "number")
    found = (rows.select("doc_id", F.col("_key").alias("key"), "text").mapInArrow(pairs, "digest binary, doc_id long, key long, number long")
             .select("digest", place.alias("place")))
    first = found.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last").select("digest", "first")
    # Of three equal lines, the second and third overlap the first two and do not repeat them.
    repeats = found.join(first, "digest").where("place > first and (place.key <> first.key or place.number > first.number + 1)")
    drops = repeats.groupBy(F.col("place.key").alias("_key")).agg(F.collect_set(F.struct("place.number", F.col("first.key").alias("source"))).alias("_drops")).checkpoint()
    copies = _near_copies(rows, drops.select("_key", F.explode(F.array_distinct("_drops.source")).alias("source")).where("_key <> source"), size, percent)
    drops = drops.join(copies.groupBy("_key").agg(F.collect_set("source").alias("_copied")), "_key", "left")
    drops = drops.select("_key", F.expr("filter(_drops, d -> _copied is null or not array_contains(_copied, d.source)).number").alias("_drops"))
    return rows.join(drops, "_key", "left").mapInArrow(cut, docs.select(names).schema.add("removed_chunks", "long"))


def repeated_line_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one holds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_chunks(docs).select("doc_id", "text", "removed_chunks")
