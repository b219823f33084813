"""Word and byte hashing of whole texts, vectorised over each text.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Hashes are 64-bit polynomials over random byte
values; a hash depends on the content alone, not on where it stands, so equal
passages hash alike in every document.  Texts are read in segments of bounded
length, so a very long document needs little memory beyond its own bytes.
"""

from __future__ import annotations

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SEGMENT_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SYMBOLS = np.random.default_rng(20240611).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_UPPER_TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def lower_ascii(text: bytes) -> bytes:
    """``text`` with A-Z in lower case and every other byte unchanged."""
    return text.translate(_UPPER_TO_LOWER)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, dtype=np.uint64)], dtype=np.uint64)
        inverse = np.uint64(pow(_BASE, -1, 2**64))
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, inverse, dtype=np.uint64)], dtype=np.uint64)
    return _powers[:n], _inverses[:n]


class RollingHash:
    """Hashes of any span of a sequence of 64-bit symbols, from one running sum."""

    def __init__(self, symbols: np.ndarray):
        powers, self.inverse = _tables(len(symbols) + 1)
        self.total = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * powers[:-1], dtype=np.uint64, out=self.total[1:])

    def spans(self, start, end) -> np.ndarray:
        """Unmixed hashes of the symbols from each ``start`` up to each ``end``."""
        return (self.total[end] - self.total[start]) * self.inverse[start]

    def windows(self, length: int) -> np.ndarray:
        """Unmixed hashes of every ``length`` consecutive symbols."""
        n = len(self.total) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return (self.total[length:] - self.total[:n]) * self.inverse[:n]


def byte_symbols(text: bytes) -> np.ndarray:
    return _SYMBOLS[np.frombuffer(text, dtype=np.uint8)]


def segments(text: bytes, size: int = SEGMENT_BYTES):
    """``text`` in pieces of about ``size`` bytes that end at white space (a longer word stays whole)."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and not _IS_SPACE[text[end]]:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def _segment_words(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    rolling = RollingHash(_SYMBOLS[data])
    return mix(rolling.spans(edges[::2], edges[1::2]))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order."""
    parts = [_segment_words(s) for s in segments(text)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; of the whole sequence if it is shorter; none without words."""
    if not len(words):
        return words
    return mix(RollingHash(words).windows(min(size, len(words))))
