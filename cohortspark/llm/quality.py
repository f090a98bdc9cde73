"""Text quality from random-indexing word vectors and a small neural network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortspark.llm.labelled import labelled_sample
from cohortspark.llm.words import Words, mix, slices, text_function

DIMENSIONS, FORMS, SPELLINGS = 48, 1 << 13, 1 << 14
_index = np.random.default_rng(7).choice([-1.0, 0.0, 1.0], (FORMS + SPELLINGS, DIMENSIONS), p=[0.1, 0.8, 0.1]).astype(np.float32)
# One bit for each kind of byte: small letters, capitals, digits, bytes beyond ASCII, and every other ASCII character by itself.
_KIND = np.array([3 if b >= 128 else 0 if 97 <= b < 123 else 1 if 65 <= b < 91 else 2 if 48 <= b < 58 else 4 + b % 60 for b in range(256)], np.uint64)
_BIT = np.uint64(1) << _KIND


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two terms for each word: its form and its spelling.

    The form is made of the kinds of characters in a word and whether it repeats the word before it in the same text; words never seen
    in training have it too.
    """
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    forms = np.bitwise_or.reduceat(np.append(_BIT[words.data], np.uint64(0)), np.stack([words.starts, words.ends], 1).ravel())[::2]
    again = np.zeros(len(words), np.uint64)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & _neighbours(words)
    forms = mix(forms * np.uint64(2) + again) % np.uint64(FORMS)
    return forms.astype(np.int64), (words.hashes % np.uint64(SPELLINGS)).astype(np.int64) + FORMS


def _neighbours(words: Words) -> np.ndarray:
    """For every word but the first: whether the word before it stands in the same text."""
    of = words.text_of_word()
    return of[1:] == of[:-1]


def _contexts(batches):
    """Sum of the random vectors of all terms beside each term, one row for every number that isn't 0."""
    total = np.zeros((len(_index), DIMENSIONS))
    for piece in slices(batches):
        words = Words(piece.column("text"))
        beside = _neighbours(words)
        for terms in _terms(words):
            left, right = terms[:-1][beside], terms[1:][beside]
            to, other = np.concatenate([left, right]), np.concatenate([right, left])
            for d in range(DIMENSIONS):
                total[:, d] += np.bincount(to, _index[other, d], len(_index))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells].astype(np.int64))], ["cell", "total"])


def _pool(vectors: np.ndarray, words: Words) -> np.ndarray:
    """Mean vector of each text's forms and of its spellings, with its logarithmic length as one more feature."""
    n = words.counts[:, None]
    some = words.counts > 0
    means = np.zeros((2, len(n), DIMENSIONS))
    if some.any():
        for mean, terms in zip(means, _terms(words)):
            mean[some] = np.add.reduceat(vectors[terms], words.first[:-1][some], axis=0, dtype=float) / n[some]
    return np.hstack([*means, np.log1p(n) / 10])


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((pooled - self.mean) / self.scale @ w + b) @ v + c

    def score(self, texts: pa.Array) -> pa.Array:
        logits = self.logits(_pool(self.vectors, Words(texts))) / self.temperature
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -40, 40))))


def fit_quality(sample: DataFrame, hidden: int = 16, steps: int = 1500) -> QualityModel:
    """Fit on ``sample`` (text, label), which must be bounded; a fifth of it sets the temperature only.

    A term's vector is the sum of the sparse random vectors of the terms around it, scaled to length 1, and its own.  A spelling
    that the sample lacks has no vector.  Without rows every text scores 0.5.
    """
    sums = sample.select("text").mapInArrow(_contexts, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    vectors = np.zeros(_index.shape)
    vectors.ravel()[sums["cell"].to_numpy(np.int64)] = sums["total"]
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    own = _index / np.linalg.norm(_index, axis=1, keepdims=True).clip(1)
    own[FORMS:][length[FORMS:, 0] == 0] = 0
    vectors = (vectors / np.maximum(length, 1e-9) + own).astype(np.float32)

    def pool(texts: pa.Array) -> pa.Array:
        return pa.array(list(_pool(vectors, Words(texts))), pa.list_(pa.float64()))

    # In the order of their hashes, so that the fit doesn't depend on how rows lie in files.
    rows = sample.select("label", F.xxhash64("text").alias("place"), text_function("array<double>", pool)("text").alias("pooled")).toPandas().sort_values(["place", "label"])
    y = rows["label"].to_numpy(float)
    width = 2 * DIMENSIONS + 1
    x = np.array(rows["pooled"].to_list()).reshape(len(y), width)
    rng = np.random.default_rng(11)
    w, b = rng.normal(0, 0.2, (width, hidden)), np.zeros(hidden)
    v, c = rng.normal(0, 0.2, hidden), 0.0
    if not len(y):
        return QualityModel(vectors, np.zeros(width), np.ones(width), (w, b, v * 0, c))
    model = QualityModel(vectors, x.mean(axis=0), x.std(axis=0) + 1e-3, (w, b, v, c))
    tune = np.arange(len(y)) % 5 == 4
    z, t = ((x - model.mean) / model.scale)[~tune], y[~tune]
    parts = [w, b, v, np.array(c)]
    speed, power = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        w, b, v, c = parts
        h = np.tanh(z @ w + b)
        miss = (1 / (1 + np.exp(-np.clip(h @ v + c, -40, 40))) - t) / len(t)
        back = miss[:, None] * v * (1 - h**2)
        slopes = [z.T @ back + 1e-4 * w, back.sum(axis=0), h.T @ miss + 1e-4 * v, miss.sum()]
        speed = [0.9 * s + 0.1 * g for s, g in zip(speed, slopes)]
        power = [0.999 * s + 0.001 * g**2 for s, g in zip(power, slopes)]
        parts = [p - 0.01 * (s / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.999**step)) + 1e-8) for p, s, q in zip(parts, speed, power)]
    model.layers = (*parts[:3], float(parts[3]))
    if tune.any():
        logits = model.logits(x[tune])
        loss = lambda k: np.logaddexp(0, np.where(y[tune] > 0, -logits, logits) / k).mean()
        model.temperature = min(np.geomspace(0.5, 8, 41), key=loss)
    return model


def quality_scores(spark: SparkSession, sf_dir: str, rows: int = 6000) -> DataFrame:
    """Score every document, with a model fitted on at most ``rows`` labelled ones that are not held out.

    A score depends on the text alone: equal texts have equal scores.  Null texts count as empty, and rows without an id are never held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality", rows, ~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), text_function("double", model.score)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
