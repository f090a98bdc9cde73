"""Quality rules that compare a document's make-up with its language's.

Menus, tables, shouting, symbol noise and text in another language than stated differ from ordinary prose in the kinds
of characters and in the common words they hold.  Both are compared as distributions, beside plain counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cohortspark.llm.words import LETTER_OR_DIGIT, Words, range_hashes, slices, text_buffer
from cohortspark.session import ensure_checkpoint_dir

# Kinds of characters, by the first byte of a character in UTF-8; the bytes that follow it count for nothing.
CLASSES = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\n\v\f\r",
           "stop": b".,;:", "mark": b"!?\"'()-", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~"}
_FIRST = (np.arange(256) & 0xC0) != 0x80
_CLASS = np.where(_FIRST, len(CLASSES), len(CLASSES) + 1)  # other letters, and bytes that follow
for _number, _bytes in enumerate(CLASSES.values()):
    _CLASS[list(_bytes)] = _number
N_CLASSES = len(CLASSES) + 1
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
SCALE = 1000  # steps in which shares of characters are counted
WORD_SCALE = 1_000_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sums(flags: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Number of true flags in each stretch between two begins."""
    return np.diff(np.append(0, np.cumsum(flags))[begins])


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated triples of each text."""
    words, n = Words(texts), len(texts)
    data, begins = text_buffer(texts)
    characters = np.append(0, np.cumsum(_FIRST[data]))

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.union1d(breaks + 1, begins[:-1])
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, starts)])
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    of = np.searchsorted(begins, starts, side="right") - 1
    lines = range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends) if len(starts) else np.zeros(0, np.uint64)
    different = np.unique(np.stack([of.astype(np.uint64), lines], 1), axis=0)[:, 0].astype(np.int64)

    at, runs = words.runs(3)
    order = np.lexsort((runs, words.text_of_word()[at]))
    same = np.zeros(len(at) + 1, bool)
    same[1:-1] = (runs[order][1:] == runs[order][:-1]) & (words.text_of_word()[at[order]][1:] == words.text_of_word()[at[order]][:-1])
    again = at[order[same[1:] | same[:-1]]]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True
    return {
        "n_words": words.counts,
        "word_chars": np.diff(np.append(0, np.cumsum(characters[words.ends] - characters[words.starts]))[words.first]),
        "n_symbols": _sums(_SYMBOL[data], begins),
        "n_dup_lines": np.bincount(of, minlength=n) - np.bincount(different, minlength=n),
        "n_repeat_words": _sums(covered, words.first),
    }


def class_shares(texts: pa.Array) -> np.ndarray:
    """Share of each kind of character in each text; 0 throughout for an empty text."""
    data, begins = text_buffer(texts)
    of = np.repeat(np.arange(len(texts)), np.diff(begins))
    table = np.bincount(of * (N_CLASSES + 1) + _CLASS[data], minlength=len(texts) * (N_CLASSES + 1)).reshape(len(texts), -1)[:, :N_CLASSES]
    return table / np.maximum(table.sum(axis=1, keepdims=True), 1)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, from 0 for equal distributions to 1 for disjoint ones, along the last axis."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(parts.sum(axis=-1) / 2, 0, 1))


@dataclass(frozen=True)
class Language:
    """What ordinary documents of a language look like."""

    classes: np.ndarray  # share of each kind of character
    words: np.ndarray  # hashes of its commonest words, sorted
    shares: np.ndarray  # their shares of a document's words, and the share of all other words


def _failed(n_words, n_repeat_words, min_words: int, repeat_percent: int):
    """Too short, or mostly the same few words again; for arrays and for columns."""
    return (n_words < min_words) | (100 * n_repeat_words > repeat_percent * n_words)


def fit_languages(docs: DataFrame, min_words: int = 50, repeat_percent: int = 50, common: int = 100, min_documents: int = 20) -> dict[str, Language]:
    """Median shares of characters, and mean shares of the ``common`` commonest words, over all documents of each language that pass the plain rules.

    Every document counts alike, however long.  A language gets a reference if it has ``min_documents`` such documents and
    one in a thousand of all, so there are a thousand at most; a null language is one like any other.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def measure(batches):
        for piece in slices(batches):
            texts, lang = piece.column("text"), np.asarray(piece.column("lang"))
            found, words = counts(texts), Words(texts, LETTER_OR_DIGIT, lower=True)
            shares = np.rint(class_shares(texts) * SCALE).astype(np.int64)
            good = ~_failed(found["n_words"], found["n_repeat_words"], min_words, repeat_percent)
            of = words.text_of_word()
            weight = WORD_SCALE / np.maximum(words.counts, 1)
            for name in np.unique(lang[good]):
                mine = good & (lang == name)
                for kind in range(N_CLASSES):
                    value, times = np.unique(shares[mine, kind], return_counts=True)
                    yield _rows(name, kind, value, times)
                value, back = np.unique(words.hashes[mine[of]], return_inverse=True)
                yield _rows(name, -1, value.view(np.int64), np.rint(np.bincount(back, weight[of[mine[of]]], len(value))).astype(np.int64))

    rows = docs.select("text", F.coalesce("lang", F.lit("")).alias("lang")).mapInArrow(measure, "lang string, kind long, value long, amount long")
    rows = rows.groupBy("lang", "kind", "value").agg(F.sum("amount").alias("amount")).checkpoint()
    sizes = rows.where("kind = 0").groupBy("lang").agg(F.sum("amount").alias("documents"))
    total = sizes.agg(F.sum("documents")).first()[0] or 0
    sizes = F.broadcast(sizes.where(F.col("documents") >= max(min_documents, total / 1000)))
    by_value = Window.partitionBy("lang", "kind").orderBy("value")
    medians = (rows.where("kind >= 0").join(sizes, "lang").withColumn("so_far", F.sum("amount").over(by_value))
               .where("2 * so_far >= documents").groupBy("lang", "kind").agg(F.min("value").alias("value")).toPandas())
    by_amount = Window.partitionBy("lang").orderBy(F.desc("amount"), "value")
    words = (rows.where("kind < 0").join(sizes, "lang").withColumn("place", F.row_number().over(by_amount)).where(F.col("place") <= common)
             .select("lang", "value", (F.col("amount") / F.col("documents") / WORD_SCALE).alias("share")).toPandas())
    return {name: _language(medians[medians["lang"] == name], words[words["lang"] == name]) for name in medians["lang"].unique()}


def _rows(lang: str, kind: int, value: np.ndarray, amount: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(value), pa.string()), pa.array(np.full(len(value), kind)), pa.array(value), pa.array(amount)],
                                      ["lang", "kind", "value", "amount"])


def _language(medians: pd.DataFrame, words: pd.DataFrame) -> Language:
    classes = medians.sort_values("kind")["value"].to_numpy(float)
    hashes, shares = words["value"].to_numpy(np.int64).view(np.uint64), words["share"].to_numpy(float)
    order = np.argsort(hashes)
    return Language(classes / classes.sum(), hashes[order], np.append(shares[order], max(0.0, 1 - shares.sum())))


def apply_rules(docs: DataFrame, languages: dict[str, Language], min_words: int = 50, repeat_percent: int = 50,
                class_limit: float = 0.18, word_limit: float = 0.4, word_min_words: int = 200) -> DataFrame:
    """Add plain counts, ``class_distance``, ``word_distance``, ``base_failed`` and ``kept``; columns of these names are replaced.

    Words stand between spaces and line breaks.  ``base_failed`` marks texts of fewer than ``min_words`` words and those
    with over ``repeat_percent`` % of their words in triples of words that come again.  The distances from 0 to 1 compare a text with its
    language, and are null where no reference or too little text exists: ``word_min_words`` words are needed to compare common words.
    A document is kept if it passes the plain rules and no distance is above its limit.  Null and empty texts have no
    words and are not kept.  Rows are judged one by one, so repeated rows get equal results.
    """
    def of_piece(texts: pa.Array, lang: np.ndarray) -> pa.Array:
        found, words = counts(texts), Words(texts, LETTER_OR_DIGIT, lower=True)
        classes, of = class_shares(texts), words.text_of_word()
        by_class, by_word = np.full(len(texts), np.nan), np.full(len(texts), np.nan)
        for name in np.unique(lang):
            known = languages.get(name)
            if known is None or not len(known.words):
                continue
            mine = np.flatnonzero((lang == name) & (found["n_words"] >= min_words))
            by_class[mine] = distance(classes[mine], known.classes)
            mine = np.flatnonzero((lang == name) & (found["n_words"] >= word_min_words) & (words.counts > 0))
            place = np.full(len(texts), -1)
            place[mine] = np.arange(len(mine))
            inside = place[of] >= 0
            hashes, width = words.hashes[inside], len(known.shares)
            cell = np.minimum(np.searchsorted(known.words, hashes), width - 2)
            cell = np.where(known.words[cell] == hashes, cell, width - 1)
            table = np.bincount(place[of[inside]] * width + cell, minlength=len(mine) * width).reshape(len(mine), width)
            by_word[mine] = distance(table / table.sum(axis=1, keepdims=True), known.shares)
        arrays = [pa.array(found[name].astype(np.int64)) for name in COUNTS] + [pa.array(x, from_pandas=True) for x in (by_class, by_word)]
        return pa.StructArray.from_arrays(arrays, [*COUNTS, "class_distance", "word_distance"])

    @F.arrow_udf(f"struct<{','.join(f'{name}:bigint' for name in COUNTS)},class_distance:double,word_distance:double>")
    def measure(texts: pa.Array, lang: pa.Array) -> pa.Array:
        pieces = slices([pa.RecordBatch.from_arrays([texts, lang], ["text", "lang"])])
        out = [of_piece(piece.column("text"), np.asarray(piece.column("lang"))) for piece in pieces]
        return pa.concat_arrays(out) if out else of_piece(texts, np.asarray(lang))

    new = (*COUNTS, "class_distance", "word_distance", "base_failed", "kept")
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name not in new])
    found = docs.select(others.alias("row"), measure("text", F.coalesce("lang", F.lit(""))).alias("found")).select("row.*", "found.*")
    ordinary = (F.coalesce("class_distance", F.lit(0.0)) <= class_limit) & (F.coalesce("word_distance", F.lit(0.0)) <= word_limit)
    found = found.withColumn("base_failed", _failed(F.col("n_words"), F.col("n_repeat_words"), min_words, repeat_percent))
    return found.withColumn("kept", ~F.col("base_failed") & ordinary)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plain counts of every document, and whether it passes them and looks like its language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = apply_rules(docs, fit_languages(docs))
    return found.select("doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance")
