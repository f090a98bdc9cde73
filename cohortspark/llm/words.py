"""Words of whole texts as NumPy arrays, read straight from Arrow buffers inside Spark tasks.

A task works on slices of a few hundred kilobytes of text, so its memory does not grow with the
number of documents; one document is never cut, however long it is.  Words, and runs of
words, are known by 64-bit hashes that depend on their bytes alone, so equal words have equal
hashes in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

_U = np.uint64
_BYTES = np.arange(256)

# Which bytes of UTF-8 text belong to a word, and the lower-case form of each byte.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
LETTER_OR_DIGIT = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next slice."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for every range, at a cost independent of the range lengths."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(codes)), dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(codes) + 1)[starts])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each text begins (one entry more than texts)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow strings from their joined UTF-8 bytes."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))


class Words:
    """All words of a slice of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; ``first[d]`` is the index of the first word of
    text ``d`` and ``first[-1]`` the number of words; ``hashes`` names each word.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False):
        data, begins = text_buffer(texts)
        self.data = LOWER[data] if lower else data
        inside = word_bytes[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        # A word never runs on into the next text.
        borders = begins[(begins > 0) & (begins < len(data))]
        opens[borders] = inside[borders]
        closes[borders - 1] = inside[borders - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, begins)
        self.hashes = range_hashes(_BYTE_CODES[self.data], self.starts, self.ends) if len(data) else np.zeros(0, np.uint64)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start index and hash of every run of ``length`` words that lies within one text."""
        last = np.repeat(self.first[1:], self.counts) - length
        starts = np.flatnonzero(np.arange(len(self)) <= last)
        return starts, range_hashes(self.hashes, starts, starts + length) if len(starts) else np.zeros(0, np.uint64)

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's kept words joined by one space."""
        starts, lengths = self.starts[keep], (self.ends - self.starts)[keep]
        texts = self.text_of_word()[keep]
        follows = np.zeros(len(starts), bool)
        follows[:-1] = texts[1:] == texts[:-1]
        widths = lengths + follows
        out = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(widths, out=out[1:])
        source = np.repeat(starts - out[:-1], widths) + np.arange(out[-1])
        data = np.append(self.data, np.uint8(0x20))[source]
        data[out[1:][follows] - 1] = 0x20
        return string_array(data, out[np.searchsorted(texts, np.arange(len(self.first)))])


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, begins = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(begins, begins[at] + limit, side="right")) - 1)
            yield batch.slice(at, min(to, batch.num_rows) - at)
            at = to


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of an array<bigint> column as unsigned numbers, and the row each value stands in; null rows are empty."""
    sizes = np.asarray(column.value_lengths().fill_null(0)).astype(np.int64)
    values = np.asarray(column.flatten()).astype(np.int64, copy=False).view(np.uint64)
    return values, np.repeat(np.arange(len(column)), sizes)


def text_function(returns: str, of_slice: Callable[[pa.Array], pa.Array]):
    """A column function that applies ``of_slice`` to whole texts, a bounded slice at a time."""
    @F.arrow_udf(returns)
    def run(texts: pa.Array) -> pa.Array:
        pieces = slices([pa.RecordBatch.from_arrays([texts], ["text"])])
        out = [of_slice(piece.column("text")) for piece in pieces]
        return pa.concat_arrays(out) if out else of_slice(texts)

    return run
