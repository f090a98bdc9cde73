"""A set of hashes in fixed space, to leave out early what cannot matter later."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

_PART = 1 << 15  # bits in one of Spark's bitmaps


class Marks:
    """Tells which hashes may be among ``column`` of ``found``: never misses one, and lets a few others pass.

    It always takes ``bits`` bits (16 MB), so it can be sent to every task.  The more hashes it holds, the more others pass;
    whoever asks must compare exactly afterwards.
    """

    def __init__(self, found: DataFrame, column: str | Column, bits: int = 1 << 27):
        cell = F.pmod(F.col(column) if isinstance(column, str) else column, F.lit(bits))
        parts = found.select(F.floor(cell / _PART).alias("part"), (cell % _PART).alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
        self.bits = np.zeros(bits // 8, np.uint8)
        for part, packed in parts.collect():
            self.bits[part * _PART // 8: (part + 1) * _PART // 8] = np.frombuffer(packed, np.uint8)

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        cell = hashes.view(np.int64) & (8 * len(self.bits) - 1)
        return (self.bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 > 0
