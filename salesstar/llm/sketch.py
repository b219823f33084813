"""A count-min sketch of hashes, merged from the sketches of all partitions.

Each hash adds to one cell in each of ``depth`` rows; the smallest of its cells
is never below its true count.  Partitions send only the cells they touched,
Spark adds them up, and what returns to the tasks is one bit per cell: whether
it was hit at least twice.  These bits take ``depth * 2**bits / 8`` bytes.  Where
most cells fill, more hashes pass the filter than need to; none that repeats is
ever lost.  ``sized_for`` keeps the cells in step with the number of hashes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_SCHEMA = "cell long, n long"


class RepeatSketch:
    """Layout of the sketch: its cells, and the test against the merged bits."""

    def __init__(self, bits: int = 25, depth: int = 2):
        self.bits, self.depth = bits, depth

    @classmethod
    def sized_for(cls, hashes: int, least: int = 27, most: int = 30) -> RepeatSketch:
        """One row of at least four cells for each of ``hashes``, between ``2**least`` and ``2**most`` cells."""
        return cls(bits=min(most, max(least, (4 * hashes - 1).bit_length())), depth=1)

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        """The cells of each hash, one line per row of the sketch."""
        rows = [(hashes >> np.uint64(r * 7)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits) for r in range(self.depth)]
        return np.stack([row.astype(np.int64) + (r << self.bits) for r, row in enumerate(rows)])

    def partial(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cells touched by ``hashes`` and how often."""
        return np.unique(self.cells(hashes), return_counts=True)

    def merge(self, partials: DataFrame) -> np.ndarray:
        """The bits of all cells that ``partials`` (``cell``, ``n``) hit at least twice."""
        words = (
            partials.groupBy("cell").agg(F.sum("n").alias("n")).where("n >= 2")
            .groupBy(F.shiftright("cell", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 AS int))")).alias("bits"))
        ).toArrow()
        bits = np.zeros(self.depth << (self.bits - 6), dtype=np.uint64)
        bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
        return bits

    def repeated(self, bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Which hashes have an estimated count of two or more."""
        cells = self.cells(hashes)
        hit = bits[cells >> 6] >> (cells & 63).astype(np.uint64) & np.uint64(1)
        return hit.all(axis=0)
