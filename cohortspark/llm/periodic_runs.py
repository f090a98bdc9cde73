"""Repetitions in text: stretches of words that go through the same cycle again and again.

Pages that repeat a menu, a table row or a stuck sentence teach a model to repeat itself.  Every such stretch is
found with its exact bounds and shortest cycle, and can be cut down to one pass through the cycle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cohortspark.llm.words import Words, text_function

# Any two residues modulo CYCLE reach COVER by one common shift, so any two places in a text are a few words before two sampled ones.
CYCLE, COVER = 7, (0, 1, 3)
_SHIFT = np.array([[next(d for d in range(CYCLE) if (i + d) % CYCLE in COVER and (j + d) % CYCLE in COVER) for j in range(CYCLE)] for i in range(CYCLE)])


class CommonExtensions:
    """How many words two places of one text have in common from there on.

    ``codes`` holds the words of several texts as numbers, with a 0 before, between and after texts; ``text`` names the
    text of each place, and each 0 belongs to one of the texts beside it or to none.
    Only suffixes at sampled places are sorted.  A question compares at most six words to reach two of them, and reads
    the rest off the least value between their ranks.
    """

    def __init__(self, codes: np.ndarray, text: np.ndarray):
        self.codes = np.append(codes, np.zeros(CYCLE, np.int64))
        places = np.flatnonzero(np.isin(np.arange(len(codes)) % CYCLE, COVER))
        self.sample = np.full(len(codes) + CYCLE, -1, np.int32)
        self.sample[places] = np.arange(len(places))
        levels = self._sort(places, text)
        self.minima = [self._neighbours(places, text, levels)]
        while 2 ** len(self.minima) <= len(places):
            least, half = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(least[:-half], least[half:]))

    def _sort(self, places: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
        """Ranks of the suffixes by their first 7, 14, 28, ... words, until no two of a text are equal."""
        word = [self.codes[places + k] for k in range(CYCLE)]
        keys = [text[places] << 32 | word[0], word[1] << 32 | word[2], word[3] << 32 | word[4], word[5] << 32 | word[6]]
        self.order = np.lexsort(keys[::-1])
        new = np.ones(len(places), bool)
        new[1:] = np.any([key[self.order[1:]] != key[self.order[:-1]] for key in keys], axis=0)
        rank, levels, size = np.empty(len(places), np.int32), [], CYCLE
        rank[self.order] = np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))
        while True:
            levels.append(rank)
            alone = new & np.append(new[1:], True)
            tied = np.flatnonzero(~alone)
            if not len(tied):
                self.rank = rank
                return levels
            members = self.order[tied]
            rest = rank[self.sample[places[members] + size]]
            by = np.lexsort((rest, rank[members]))
            members, rest = members[by], rest[by]
            self.order[tied] = members
            new[tied[1:]] |= rest[1:] != rest[:-1]
            rank = rank.copy()
            rank[members] = np.maximum.accumulate(np.where(new[tied], tied, 0))
            size *= 2

    def _neighbours(self, places: np.ndarray, text: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words that each suffix shares with the one before it in order; 0 for the first of a text."""
        a, b = places[self.order[:-1]], places[self.order[1:]]
        common = np.zeros(len(places), np.int64)
        same = np.flatnonzero(text[a] == text[b])
        a, b = a[same], b[same]
        length = np.zeros(len(same), np.int64)
        for k in reversed(range(len(levels))):
            level = levels[k]
            equal = level[self.sample[a + length]] == level[self.sample[b + length]]
            length += equal * (CYCLE << k)
        common[same + 1] = length + self._equal(a + length, b + length, CYCLE)
        return common

    def _equal(self, a: np.ndarray, b: np.ndarray, most: np.ndarray | int) -> np.ndarray:
        """Equal words from a and b on, ``most`` (up to 7) at most."""
        length, going = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for k in range(CYCLE):
            going &= (k < most) & (self.codes[np.minimum(a + k, len(self.codes) - 1)] == self.codes[np.minimum(b + k, len(self.codes) - 1)])
            length += going
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from ``a`` and from ``b`` on; each b stands after its a in the same text."""
        shift = _SHIFT[a % CYCLE, b % CYCLE]
        length = self._equal(a, b, shift)
        on = np.flatnonzero(length == shift)
        x, y = (self.rank[self.sample[at[on] + shift[on]]] for at in (a, b))
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        least = np.empty(len(on), np.int64)
        for k in np.unique(level):
            at = level == k
            least[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        length[on] += least
        return length


def _grid(starts: np.ndarray, counts: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places at multiples of every possible cycle length, and that length, ``limit`` or a few more at a time.

    A stretch that holds a cycle of q words twice holds two places in a row of the grid with step q.
    """
    halves = counts // 2
    of = np.repeat(np.arange(len(counts)), halves)
    step = np.arange(len(of)) - np.repeat(np.cumsum(halves) - halves, halves) + 1
    pairs = (counts[of] - 1) // step
    total = np.cumsum(pairs)
    at = 0
    while at < len(of):
        to = max(at + 1, int(np.searchsorted(total, total[at] - pairs[at] + limit, side="right")))
        n = pairs[at:to]
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        q = np.repeat(step[at:to], n)
        yield np.repeat(starts[of[at:to]], n) + k * q, q
        at = to


def runs_of(words: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and cycle length of every run, as word numbers of the slice, in order."""
    n_texts = len(words.counts)
    text = words.text_of_word()
    codes = np.zeros(len(words) + n_texts + 1, np.int64)
    codes[np.arange(len(words)) + text + 1] = np.unique(words.hashes, return_inverse=True)[1] + 1
    of = np.append(-1, np.repeat(np.arange(n_texts), words.counts + 1))
    long = np.flatnonzero(words.counts >= least)
    found = [np.zeros((0, 3), np.int64)]
    ahead = back = None
    for a, q in _grid(words.first[long] + long + 1, words.counts[long]):
        same = codes[a] == codes[a + q]
        a, q = a[same], q[same]
        if len(a):
            ahead = ahead or CommonExtensions(codes, of)
            back = back or CommonExtensions(codes[::-1], of[::-1])
            start = a - back(len(codes) - a - q, len(codes) - a)
            end = a + q + ahead(a, a + q)
            whole = end - start >= np.maximum(least, 2 * q)
            found.append(np.unique(np.stack([start, end, q], 1)[whole], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)  # a stretch is found at multiples of its cycle too: the shortest comes first
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    start, end, period = runs[new].T
    return start - of[start] - 1, end - of[start] - 1, period


def find_periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Add ``runs`` (start, length, period) and ``collapsed`` to every row; columns of these names are replaced.

    Words are whatever stands between spaces and line breaks.  A run is a stretch of at least ``least`` words that goes
    through its shortest cycle, of ``period`` words, twice or more, and that no neighbouring word continues; ``start`` counts words from 0, and runs
    are listed by start, then period.  ``collapsed`` is the text with one pass through the cycle left of every run, its
    words joined by single spaces.  Null, empty and blank texts have no runs and an empty ``collapsed``.  Rows are
    treated one by one, so repeated rows, null ids and any other columns come back as they are.
    """
    def of_slice(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        start, end, period = runs_of(words, least)
        order = np.lexsort((period, start))
        start, end, period = start[order], end[order], period[order]
        text = np.searchsorted(words.first, start, side="right") - 1
        listed = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[text], end - start, period)], ["start", "length", "period"])
        ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        repeats = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeats, start + period, 1)
        np.add.at(repeats, end, -1)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, listed), words.joined(np.cumsum(repeats)[:-1] == 0)], ["runs", "collapsed"])

    shape = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name not in ("runs", "collapsed")])
    return docs.select(others.alias("row"), text_function(shape, of_slice)("text").alias("found")).select("row.*", "found.*")
