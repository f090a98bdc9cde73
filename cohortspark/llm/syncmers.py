"""Document fingerprints from closed syncmers, compared by the order in which their anchors stand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cohortspark.session import ensure_checkpoint_dir

# Word runs serve texts of at least LONG words, letter runs those below SHORT.  A text between the two has both,
# so that a text and one half or twice as long always have one of them in common.
LONG, SHORT = 32, 64


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def syncmers(units: Column, run: int) -> Column:
    """Every closed syncmer of an array of strings, as (place, anchor) in order.

    The inner substrings are pairs of neighbouring units.  ``run`` consecutive pairs are chosen when the smallest is the first or the
    last, which depends on those units alone, and of any ``run`` - 1 consecutive runs at least one is chosen.
    """
    def chosen(pairs: Column) -> Column:
        def anchor(i: Column) -> Column:
            inner = [F.get(pairs, i + step) for step in range(run)]
            return F.when(F.least(inner[0], inner[-1]) <= F.least(*inner), F.struct(i.alias("place"), F.hash(*inner).alias("anchor")))
        # The last pair lacks its second unit.
        places = F.when(F.size(pairs) > run, F.sequence(F.lit(0), F.size(pairs) - run - 1)).otherwise(F.array().cast("array<int>"))
        return F.array_compact(F.transform(places, anchor))

    pairs = _bind(units, lambda u: F.zip_with(u, F.slice(u, 2, F.size(u)), lambda a, b: F.xxhash64(a, b)))
    return _bind(pairs, chosen)


def syncmer_sketch(text: Column) -> Column:
    """All anchors of a text with their places: ``words`` from runs of eight words, ``letters`` from runs of five characters.

    Short texts, and those written without spaces, have ``letters``; one too short for any anchor is an anchor by itself.
    """
    none = F.array().cast("array<struct<place:int,anchor:int>>")
    whole = F.array(F.struct(F.lit(0).alias("place"), F.hash(text).alias("anchor")))

    def scales(words: Column) -> Column:
        letters = _bind(syncmers(F.split(text, ""), 4), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))
        return F.struct(F.when(F.size(words) >= LONG, syncmers(words, 7)).otherwise(none).alias("words"), F.when(F.size(words) < SHORT, letters).otherwise(none).alias("letters"))

    return _bind(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), scales)


def likeness(a: Column, b: Column) -> Column:
    """Share of two sketches' anchors that both have, in the same order, from 0 to 1.

    A common anchor counts when the common anchor before it is the same in both texts, so a passage that moved as a whole
    loses only its first anchor, and anchors that meet by chance in another order count for nothing.
    """
    def after(anchors: Column) -> Column:
        return _bind(anchors, lambda v: F.transform(v, lambda anchor, i: F.xxhash64(F.when(i > 0, F.get(v, i - 1)), anchor)))

    def alike(x: Column, y: Column) -> Column:
        return F.size(F.array_intersect(after(F.array_intersect(x, y)), after(F.array_intersect(y, x)))) / F.size(F.array_union(x, y))

    both = (F.size(a["words"]) > 0) & (F.size(b["words"]) > 0)
    letters = (F.size(a["letters"]) > 0) & (F.size(b["letters"]) > 0)
    return F.when(both, alike(a["words"]["anchor"], b["words"]["anchor"])).when(letters, alike(a["letters"]["anchor"], b["letters"]["anchor"])).otherwise(0.0)


def fingerprint_text(sketch: Column) -> Column:
    """The sketch as text: ``place:anchor`` for every anchor, those of words before those of letters."""
    listed = lambda part: F.array_join(F.transform(part, lambda s: F.concat(s["place"].cast("string"), F.lit(":"), F.lower(F.hex(s["anchor"].bitwiseAND(F.lit(0xFFFFFFFF)))))), " ")
    return F.concat(listed(sketch["words"]), F.lit("|"), listed(sketch["letters"]))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``sketch`` to every row, from its whole text; null texts count as empty."""
    return docs.withColumn("sketch", syncmer_sketch(F.coalesce("text", F.lit(""))))


def following(values: DataFrame) -> DataFrame:
    """For each distinct ``block`` the ``next`` smaller one; the largest follows the smallest.

    Values are sorted across tasks; only each part's first one is compared between parts.
    """
    ensure_checkpoint_dir(values.sparkSession)
    parts = values.select("block").distinct().repartitionByRange(F.desc("block")).withColumn("part", F.spark_partition_id()).checkpoint()
    after = Window.orderBy("part")
    heads = parts.groupBy("part").agg(F.max("block").alias("head"))
    heads = heads.select("part", F.coalesce(F.lead("head").over(after), F.first("head").over(after)).alias("head"))
    within = F.lead("block").over(Window.partitionBy("part").orderBy(F.desc("block")))
    return parts.withColumn("within", within).join(F.broadcast(heads), "part").select("block", F.coalesce("within", "head").alias("next"))


def with_next_text(docs: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """(doc_id, text, next_text, block, place, copy) of every row, ``next_text`` being that of the next row by descending ``doc_id``.

    Rows without an id come last, equal ids and repeated rows stand side by side, and the first row follows the last.  Ids are cut
    into blocks of 1,024, and each block gets a copy of the row after its end (``copy``), so texts are shuffled only once.
    """
    hashed = F.xxhash64("text")
    # Rows without an id are spread over a million blocks below all others.
    block = F.coalesce(F.shiftright("doc_id", 10), F.lit(-(1 << 60)) + F.shiftright(hashed, 44))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("*", block.alias("block"), F.struct("doc_id", hashed.alias("hash")).alias("place"))
    ensure_checkpoint_dir(docs.sparkSession)
    heads = docs.groupBy("block").agg(F.max("place").alias("place")).checkpoint()
    ends = following(heads).select(F.col("next").alias("block"), F.col("block").alias("before"))
    ends = heads.join(ends, "block").select(F.col("block").alias("end_block"), F.col("place").alias("end"), "before").checkpoint()
    small = ends.count() <= broadcast_rows
    rows = docs.join(F.broadcast(ends) if small else ends, F.expr("block = end_block and place = end"), "left")
    rows = rows.select("doc_id", "text", "place", F.posexplode(F.array_compact(F.array("block", "before"))).alias("copy", "block"))
    return rows.withColumn("next_text", F.lead("text").over(_in_order()))


def _in_order():
    return Window.partitionBy("block").orderBy("copy", F.desc("place"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited form whose second half comes from the next document."""
    rows = with_next_text(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = fingerprints(rows).withColumn("next_sketch", F.lead("sketch").over(_in_order())).where("copy = 0")
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.col("sketch").alias("own"), "next_sketch", edited.alias("text"))
    own, other = F.col("own"), F.col("sketch")
    return fingerprints(rows).select("doc_id", "n_chars", F.sha2("text", 256).alias("edited_sha256"), fingerprint_text(own).alias("fingerprint"), fingerprint_text(other).alias("edited_fingerprint"),
                                     likeness(own, other).alias("near_edited"), likeness(own, F.col("next_sketch")).alias("near_next"))
