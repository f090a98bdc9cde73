"""Near-duplicate documents by MinHash with tensored tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortspark.llm.components import connected_components
from cohortspark.llm.words import Words, lists, mix, range_hashes, slices
from cohortspark.session import ensure_checkpoint_dir

HEADS = 4  # sets that the others of a table are compared with
_SEEDS = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as (text, hash) in order; a shorter text is one shingle."""
    words = Words(texts, lower=True)
    starts, hashes = words.runs(size)
    of = words.text_of_word()[starts]
    brief = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(brief):
        of = np.concatenate([of, brief])
        hashes = np.concatenate([hashes, range_hashes(words.hashes, words.first[brief], words.first[brief + 1])])
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return of[new], hashes[new]


def _sketch(texts: pa.Array, size: int, side: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set size, name of the set, and the table keys of each text.

    Two collections of ``side`` short hashes, each made of ``width`` minima, are paired in every way, so
    ``side`` squared tables cost only twice ``side`` times ``width`` minima.
    """
    of, hashes = shingles(texts, size)
    n = np.bincount(of, minlength=len(texts))
    some = np.flatnonzero(n)
    first = np.searchsorted(of, some)
    name, keys = np.zeros(len(texts), np.uint64), np.zeros((len(texts), side * side), np.uint64)
    if len(some):
        name[some] = mix(np.add.reduceat(mix(hashes ^ _SEEDS[-1]), first) + mix(np.bitwise_xor.reduceat(mix(hashes ^ _SEEDS[-2]), first)))
        minima = np.stack([np.minimum.reduceat(mix(hashes ^ seed), first) for seed in _SEEDS[: 2 * side * width]], 1).reshape(len(some), 2, side, width)
        short = np.zeros(minima.shape[:3], np.uint64)
        for i in range(width):
            short = mix(short + minima[..., i])
        tables = np.arange(side * side, dtype=np.uint64).reshape(side, side)
        keys[some] = mix(mix(short[:, 0, :, None] + tables) ^ short[:, 1, None, :]).reshape(len(some), -1)
    return n, name, keys


def _rarest_shingles(sets: DataFrame, percent: int, cells: int = 1 << 18) -> DataFrame:
    """The front (name, n, own, front, places) of every set (name, shingles) when shingles are listed rarest first.

    Sets that share ``percent`` % of their union have a shingle in common in their fronts.  Rarity is counted over all
    sets in a table of ``cells`` counters; shingles that meet in a counter only make the order less sharp, so larger corpora want more.
    ``places`` are the shingles' places in the list; shingles of one set alone are left out, and ``own`` is their number.
    """
    def count(batches):
        total = np.zeros(cells, np.int64)
        for batch in batches:
            total += np.bincount((lists(batch.column("shingles"))[0] % np.uint64(cells)).astype(np.int64), minlength=cells)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "times"])

    counted = sets.select("shingles").mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).where("times > 1").toPandas()
    times = np.ones(cells, np.int32)
    times[counted["cell"]] = np.minimum(counted["times"], np.iinfo(np.int32).max)

    def fronts(batches):
        for batch in batches:
            values, of = lists(batch.column("shingles"))
            often = times[(values % np.uint64(cells)).astype(np.int64)]
            order = np.lexsort((values, often, of))
            n = np.bincount(of, minlength=batch.num_rows)
            place = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
            front = (100 * place <= (100 - percent) * n[of]) & (often[order] > 1)
            ends = pa.array(np.searchsorted(of[front], np.arange(batch.num_rows + 1)), pa.int32())
            listed = [pa.ListArray.from_arrays(ends, pa.array(x[front])) for x in (values[order].view(np.int64), place)]
            own = np.bincount(of[often == 1], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(n), pa.array(own), *listed], ["name", "n", "own", "front", "places"])

    return sets.mapInArrow(fronts, "name long, n long, own long, front array<long>, places array<long>")


def _across_components(fronts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may reach ``percent`` %, from fronts with a ``component``."""
    front = fronts.select("name", "component", "n", F.explode(F.arrays_zip("front", "places")).alias("at")).select("name", "component", "n", "at.*")
    a, b = (front.select(*[F.col(c).alias(f"{c}_{side}") for c in front.columns]) for side in "ab")
    # Linked sets share at least percent / (100 + percent) of the sum of their sizes, all of it from the first common shingle on.
    room = f"(100 + {percent}) * least(n_a - places_a, n_b - places_b) >= {percent} * (n_a + n_b)"
    near = F.expr(f"component_a < component_b and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) and {room}")
    return a.join(b, (a["front_a"] == b["front_b"]) & near).select(F.col("name_a").alias("a"), F.col("name_b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, side: int = 7, width: int = 2) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row.

    Two documents are linked when their sets of ``size``-word shingles share at least ``percent`` % of their union, which
    is confirmed on the full sets.  ``component_id`` is the smallest ``doc_id`` reachable over links, and ``kept`` is
    true for that document.  Documents without words are linked with nothing.  Equal sets are merged before
    the search, so copies are never compared with each other.

    Candidates share a table key.  In every table each set is compared with a few heads, which have the fewest shingles of
    their own: such sets lie in the middle of their group, so most of it is linked to them.  Tables that are still in several components after that have their sets compared across components, but only
    where two sets share one of their rarest shingles, as any two linked sets do.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [name for name in docs.columns if name not in ("n_shingles", "component_id", "kept")]
    key = F.xxhash64("doc_id", "text").alias("key")

    def sketch(batches):
        for piece in slices(batches):
            n, name, keys = _sketch(piece.column("text"), size, side, width)
            tables = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * keys.shape[1], pa.int32()), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([piece.column("key"), piece.column("doc_id"), pa.array(n), pa.array(name.view(np.int64)), tables], ["key", "doc_id", "n", "name", "tables"])

    rows = docs.select(key, "doc_id", "text")
    sketches = rows.mapInArrow(sketch, "key long, doc_id long, n long, name long, tables array<long>").checkpoint()
    sets = sketches.where("n > 0").groupBy("name").agg(F.min("doc_id").alias("low"), F.min("key").alias("key"), F.first("tables").alias("tables"))
    members = sets.select("name", F.explode("tables").alias("table"))
    shared = members.groupBy("table").agg(F.min("name").alias("low"), F.max("name").alias("high")).where("low < high").select("table")
    members = members.join(shared, "table").checkpoint()

    def sets_of(batches):
        for piece in slices(batches):
            of, hashes = shingles(piece.column("text"), size)
            ends = np.searchsorted(of, np.arange(piece.num_rows + 1))
            yield pa.RecordBatch.from_arrays([piece.column("name"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))], ["name", "shingles"])

    def confirm(batches):
        for batch in batches:
            a, of_a = lists(batch.column("left"))
            b, of_b = lists(batch.column("right"))
            both = np.concatenate([a, b]), np.concatenate([of_a, of_b])
            order = np.lexsort(both)
            values, of = both[0][order], both[1][order]
            same = np.bincount(of[1:][(values[1:] == values[:-1]) & (of[1:] == of[:-1])], minlength=batch.num_rows)
            union = np.bincount(both[1], minlength=batch.num_rows) - same
            yield batch.select(["a", "b"]).filter(pa.array(100 * same >= percent * union))

    involved = members.select("name").distinct().join(sets.select("name", "key"), "name")
    full = rows.join(involved, "key").dropDuplicates(["name"]).select("name", "text").mapInArrow(sets_of, "name long, shingles array<long>").checkpoint()

    fronts = _rarest_shingles(full, percent).checkpoint()

    def links(pairs: DataFrame) -> DataFrame:
        """Pairs whose full sets are alike."""
        pairs = pairs.join(full.select(F.col("name").alias("a"), F.col("shingles").alias("left")), "a")
        pairs = pairs.join(full.select(F.col("name").alias("b"), F.col("shingles").alias("right")), "b")
        return pairs.mapInArrow(confirm, "a long, b long")

    # Tables take turns in how they deal their sets into parts with a head each, so that a large group has several heads.
    part = F.pmod(F.xxhash64(F.col("table").bitwiseAND(F.lit(3)), "name"), F.lit(HEADS)).alias("part")
    heads = members.join(fronts.select("name", (F.col("own") / F.col("n")).alias("own")), "name").groupBy("table", part).agg(F.min(F.struct("own", "name")).alias("head"))
    near_head = members.join(heads.select("table", F.col("head.name").alias("head")), "table").where("name <> head").select("head", "name").distinct()
    near_head = near_head.join(fronts.select(F.col("name").alias("head"), F.col("n").alias("n_head"), F.col("front").alias("front_head")), "head").join(fronts, "name")
    alike = F.expr(f"100 * least(n, n_head) >= {percent} * greatest(n, n_head)") & F.arrays_overlap("front", "front_head")
    found = links(near_head.where(alike).select(F.least("head", "name").alias("a"), F.greatest("head", "name").alias("b")).distinct()).checkpoint()
    component = connected_components(found)
    placed = members.join(component, members["name"] == component["node"], "left").select("table", "name", F.coalesce("component", "name").alias("component"))
    split = placed.groupBy("table").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("table")
    unsettled = placed.join(split, "table").select("name", "component").distinct().join(fronts, "name")
    across = links(_across_components(unsettled, percent))
    component = connected_components(component.select(F.col("node").alias("a"), F.col("component").alias("b")).union(across))

    sets = sets.select("name", "low").join(component, sets["name"] == component["node"], "left").select("name", "low", F.coalesce("component", "name").alias("component"))
    lowest = sets.groupBy("component").agg(F.min("low").alias("component_id"))
    sets = sets.join(lowest, "component").select("name", "component_id")
    marks = sketches.select("key", "n", "name").distinct().join(sets, "name", "left").select("key", F.col("n").alias("n_shingles"), "component_id")
    marks = marks.select(F.col("key").alias("_key"), "n_shingles", F.col("component_id").alias("_low"))
    out = docs.select(key.alias("_key"), *names).join(marks, "_key").drop("_key")
    return out.withColumn("component_id", F.coalesce("_low", "doc_id")).drop("_low").withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near copies that every document belongs to, on three-word shingles at 85 %."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, size=3, percent=85).select("doc_id", "n_shingles", "component_id", "kept")
