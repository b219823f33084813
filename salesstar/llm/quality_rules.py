"""Reject texts that compress far better or worse than texts of their length do.

Repetitive text compresses too well, noise such as keys or encoded data hardly at
all.  How well ordinary text compresses depends on its length, so every length class
(two to a doubling) has its own band.  The bands are fences around the quartiles of
the compression ratios of all distinct texts of that class; copies count once, so
a text with many copies does not move them.  Each text is judged as a whole and in
fixed chunks, which are held to the band of their own length: a repetitive stretch in
an otherwise ordinary text shows there.

Texts that are too short or repeat most of their words are rejected without regard to
compression.  Null and empty texts have no words and are rejected as too short.
Repeated rows get equal verdicts.  Columns of the input that share a name with a
result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.llm.text import shingle_hashes, word_hashes
from salesstar.session import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CHUNK = 4096
FENCE = 2.0  # how many quartile distances a ratio may lie outside the quartiles
NARROWEST = 0.03  # least quartile distance, as a share of the median
MAX_BAD_CHUNKS = 0.25
CLASS_TEXTS = 30  # classes with fewer distinct texts take the band of the next shorter class

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[*b"#*$%&|<>"]] = True
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: np.ndarray, window: int = 3) -> int:
    """How many words stand in a window of words that the text holds twice or more."""
    if len(words) <= window:
        return 0
    _, index, times = np.unique(shingle_hashes(words, window), return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    found = np.flatnonzero(times[index] > 1)
    np.add.at(edges, found, 1)
    np.subtract.at(edges, found + window, 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    return len(lines) - len(set(lines))


def length_class(size: int) -> int:
    """Two classes to a doubling of the length."""
    return int(2 * log2(size)) if size else 0


def text_counts(text: bytes) -> list[int]:
    data = np.frombuffer(text, np.uint8)
    words = word_hashes(text)
    letters = np.count_nonzero(~_SPACE[data] & (data & 0xC0 != 0x80))
    return [len(words), letters, int(np.count_nonzero(_SYMBOLS[data])), repeated_lines(text), repeated_words(words)]


def measure(docs: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``docs`` with their counts, and the length class and compression ratio of the whole text and of each chunk."""
    schema = f"{', '.join(f'{c} long' for c in _COUNTS)}, classes array<int>, ratios array<float>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdCompressor

        compress = ZstdCompressor(level=3).compress
        for batch in batches:
            counts, classes, ratios = [], [], []
            for text in batch.column(batch.num_columns - 1):
                text = text.as_py() or b""
                # the last chunk takes the rest, so none is shorter than the others
                starts = [chunk * i for i in range(len(text) // chunk)] if len(text) >= 2 * chunk else []
                parts = [text, *(text[s:e] for s, e in zip(starts, [*starts[1:], len(text)]))]
                counts.append(text_counts(text))
                classes.append([length_class(len(p)) for p in parts])
                ratios.append([len(p) / len(compress(p)) for p in parts])
            columns = [*(list(c) for c in zip(*counts))] or [[]] * len(_COUNTS)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(c, pa.int64()) for c in columns), pa.array(classes, pa.list_(pa.int32())),
                 pa.array(ratios, pa.list_(pa.float32()))],
                [*batch.schema.names[:-1], *_COUNTS, "classes", "ratios"])

    kept = docs.drop(*_COUNTS, "base_failed", "kept", "classes", "ratios", "_text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.withColumn("_text", F.col("text").cast("binary")).mapInArrow(read, f"{fields}, {schema}")


def learn_bands(measured: DataFrame, fence: float = FENCE, narrowest: float = NARROWEST) -> dict[int, tuple[float, float]]:
    """Lowest and highest ordinary ratio of every length class, from all distinct texts with enough words and their chunks."""
    parts = F.inline(F.arrays_zip("classes", "ratios")).alias("size", "ratio")
    quartiles = measured.where(F.col("n_words") >= MIN_WORDS).select(*_COUNTS, parts).distinct().groupBy("size").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("ratio", [0.25, 0.5, 0.75]).alias("q")).collect()  # at most 62 classes
    bands = {}
    for size, n, (low, middle, high) in sorted(quartiles):
        width = fence * max(high - low, narrowest * middle)
        if n >= CLASS_TEXTS or not bands:
            bands[size] = low - width, high + width
        else:
            bands[size] = bands[max(bands)]
    return bands


def outside(bands: dict[int, tuple[float, float]]) -> Column:
    """Per entry of ``ratios`` whether it lies outside the band of its class; a class without a band takes the nearest shorter one."""
    table, known = [], (0.0, float("inf"))
    for size in range(64):
        known = bands.get(size, known)
        table.append(F.struct(F.lit(float(known[0])).alias("low"), F.lit(float(known[1])).alias("high")))
    limits = F.array(*table)
    return F.zip_with("classes", "ratios", lambda c, r: ~r.between(F.get(limits, c)["low"], F.get(limits, c)["high"]))


def judge_texts(docs: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``docs`` with their counts, ``base_failed`` and ``kept``."""
    measured = stage(measure(docs, chunk))
    judged = measured.withColumn("_outside", outside(learn_bands(measured)))
    bad_chunks = F.size(F.filter(F.slice("_outside", 2, 1 << 30), lambda x: x))
    ordinary = ~F.col("_outside")[0] & (bad_chunks <= MAX_BAD_CHUNKS * (F.size("_outside") - 1))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ordinary).drop("classes", "ratios", "_outside")


def document_quality(spark, folder: str) -> DataFrame:
    """All documents with their counts and whether they are fit to keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_texts(docs).select("doc_id", *_COUNTS, "base_failed", "kept")
