"""A bitmap of hashes, of bounded size however many hashes there are.

Tasks use it to leave out what surely has no partner before anything is shuffled.
A hash that is in the set always passes; others pass by chance, more of them as the
bitmap fills. What passes is still joined exactly, so results never depend on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Bitmap:
    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    @classmethod
    def of(cls, hashes: DataFrame, column: str | Column = "hash", bits: int = 1 << 25) -> Bitmap:
        """The bitmap of a bigint column: at most ``bits / 8`` bytes on the driver and in each task."""
        value = F.col(column) if isinstance(column, str) else column
        place = F.shiftrightunsigned(value, 6).bitwiseAND(bits // 64 - 1)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int"))
        table = hashes.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("word")).toArrow()
        words = np.zeros(bits // 64, dtype=np.uint64)
        words[table["place"].to_numpy()] = table["word"].to_numpy().astype(np.int64).view(np.uint64)
        # few hashes need few bits: fold one half onto the other while it stays sparse
        while len(words) > 1024 and 2 * int(np.bitwise_count(words).sum()) < len(words):
            words = words[:len(words) // 2] | words[len(words) // 2:]
        return cls(words)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = (hashes >> np.uint64(6)) & np.uint64(len(self.words) - 1)
        return (self.words[place] >> (hashes & np.uint64(63))) & np.uint64(1) > 0
