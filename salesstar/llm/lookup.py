"""Look up 64-bit keys in a value table of any size without shipping all of it.

The most frequent keys, at most ``limit`` of them, go to every task as a compact
index.  What a task does not find there it returns, to be joined with the full
table.  Results do not depend on where a key is found.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.text import mix


class KeyIndex:
    """Keys in hash order with a directory over their leading bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix(keys.astype(np.uint64))
        order = np.argsort(hashes)
        self.values = np.r_[values[order], np.nan].astype(np.float32)
        self.hashes = np.r_[hashes[order], np.uint64(2**64 - 1)]
        self.shift = np.uint64(64 - max(1, int(len(keys)).bit_length()))
        edges = np.arange((1 << (64 - int(self.shift))), dtype=np.uint64) << self.shift
        self.first = np.searchsorted(hashes[order], edges).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; NaN where it is not in the index."""
        hashes = mix(keys)
        at = self.first[hashes >> self.shift]
        found = self.hashes[at]
        behind = np.flatnonzero(found < hashes)
        while len(behind):
            at[behind] += 1
            found[behind] = step = self.hashes[at[behind]]
            behind = behind[step < hashes[behind]]
        return np.where(found == hashes, self.values[at], np.float32(np.nan))


def frequent_index(table: DataFrame, limit: int) -> KeyIndex:
    """An index of the most frequent keys of ``table`` (``key``, ``n``, ``value``): whole classes of frequency, at most ``limit`` keys."""
    level = F.floor(F.log2(F.greatest("n", F.lit(1)))).cast("int")
    classes = table.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("keys")).collect()  # one row per power of two
    room, lowest = limit, 64
    for name, keys in sorted(classes, reverse=True):
        room -= keys
        if room < 0:
            break
        lowest = name
    chosen = table.where(level >= lowest).select("key", "value").toArrow()
    return KeyIndex(chosen["key"].to_numpy(), chosen["value"].to_numpy())
