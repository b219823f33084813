"""Group the overlapping windows of a text by the smallest gram inside each.

Every window of ``window`` symbols holds many grams of ``gram`` symbols; the one
with the smallest hash is its anchor.  Neighbouring windows mostly share an
anchor, so a text falls into runs of windows, about one for every half window.
The anchor depends on a window's content alone: equal windows have equal
anchors wherever they stand, and only runs with equal anchors need comparing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.llm.text import RollingHash, mix

_CHUNK = 1 << 18
_POSITION = np.uint64((1 << 20) - 1)


class Runs(NamedTuple):
    """Consecutive windows with one anchor: first window, number of windows, anchor hash, hash of all they cover."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    span: np.ndarray
    windows: np.ndarray | None


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def window_runs(symbols: np.ndarray, window: int, gram: int, hashes: bool = False) -> Iterator[Runs]:
    """The runs of a sequence of 64-bit symbols, long sequences in chunks; none if shorter than a window.

    With ``hashes``, ``windows`` has the hash of every window of the chunk.
    """
    total = len(symbols) - window + 1
    for origin in range(0, total, _CHUNK):
        rolling = RollingHash(symbols[origin:origin + _CHUNK + window - 1])
        grams = mix(rolling.windows(gram))
        placed = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        anchors = (sliding_min(placed, window - gram + 1) & _POSITION).astype(np.int64)
        changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        first, end = np.r_[0, changes], np.r_[changes, len(anchors)]
        yield Runs(
            first + origin, end - first, grams[anchors[first]], mix(rolling.spans(first, end + window - 1)),
            mix(rolling.windows(window)) if hashes else None,
        )


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_doc``, which orders documents (a null id comes last), and ``_print``, which tells texts of one id apart."""
    return docs.withColumns({
        "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        "_print": F.xxhash64("text"),
    })


def cut(start: Column, length: Column) -> Column:
    """A removed stretch as one number."""
    return F.shiftleft(start.cast("long"), 20) + length


def covered(cuts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in any of the ``cuts``."""
    edges = np.zeros(length + 1, dtype=np.int64)
    np.add.at(edges, cuts >> 20, 1)
    np.subtract.at(edges, (cuts >> 20) + (cuts & ((1 << 20) - 1)), 1)
    return np.cumsum(edges[:-1]) > 0


def with_cuts(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """``docs`` (identified) with the list of their ``cuts``, null where there are none."""
    lists = cuts.groupBy("_doc", "_print").agg(F.collect_list("cut").alias("_cuts"))
    return docs.join(lists, ["_doc", "_print"], "left")
