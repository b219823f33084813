"""Find phrases whose words stand together far more often than chance would have them.

Frequent phrases are mined as in a relational database: the occurrences of all
frequent phrases of one length are a stored relation, ordered by piece and position.
It is merge-joined with itself at adjacent positions, which gives the occurrences of
phrases one word longer; those are grouped and counted, and a semi-join with the
frequent groups leaves the relation for the next length.

* A row of the relation holds about a hundred frequent words, whether each follows
  directly on the one before, and how long a frequent phrase starts at it.  No phrase
  crosses the end of a row.  Ordered rows make the merge-join a comparison of
  neighbours, so occurrences are never shuffled; only counts are, summed up per task.
* A phrase is counted by its first part, a frequent phrase itself, and its last word.
  So the frequent groups of all lengths, joined along their first parts, spell every
  phrase, and no occurrence is counted twice.
* The semi-join uses a bitmap of hashed phrases of at most ``FILTER_BITS`` bits, whatever
  the number of frequent phrases.  What passes by chance only costs time: the threshold
  is applied to the counts of each length.

Null texts are empty; a null language counts as ``und``.  Repeated rows count again.
Where no phrase is frequent the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.llm.text import RollingHash, byte_symbols, lower_ascii, mix, segments
from salesstar.session import discard, stage

MIN_COUNT = 100
LONGEST = 5
REPORTED = 2000
COVERED = 100  # percent of a phrase's occurrences inside a longer candidate at which it is left out
FILTER_BITS = 1 << 28
BLOCK_BYTES = 1 << 22
ROW_WORDS = 128
READ_ROWS = 4096
UNKNOWN_LANGUAGE = "und"

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True
_BUCKET_BITS = 1 << 15  # bits of one row of Spark's bitmap aggregate
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, position, first byte and length of every word; positions skip one number between pieces."""
    parts, begin, breaks = [], 0, 0
    for segment in segments(text):
        data = np.frombuffer(segment, np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~_BETWEEN[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, end = edges[::2], edges[1::2]
        seen = np.r_[0, np.cumsum(_BREAKS[data])] + breaks
        parts.append((mix(RollingHash(byte_symbols(segment)).spans(first, end)), seen[first], first + begin, end - first))
        begin, breaks = begin + len(data), seen[-1]
    hashes, piece, first, length = map(np.concatenate, zip(*parts))
    return hashes, np.arange(len(piece)) + np.cumsum(np.diff(piece, prepend=0) > 0), first, length


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.uint64, bytes]]:
    """Texts of one language in lower case, about ``BLOCK_BYTES`` at a time, with a hash of the language."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def block(language: str) -> tuple[str, np.uint64, bytes]:
        name = language.encode("utf-8", "replace")
        return language, RollingHash(byte_symbols(name)).windows(max(1, len(name)))[:1].sum(), lower_ascii(b"\n".join(held.pop(language)))

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if text:
                held.setdefault(language, []).append(text)
                sizes[language] = sizes.get(language, 0) + len(text)
                if sizes[language] >= BLOCK_BYTES:
                    sizes[language] = 0
                    yield block(language)
    for language in list(held):
        yield block(language)


def texts_by_language(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``key`` and number ``n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, seed, text in blocks(batches):
            hashes, _, first, length = words(text)
            keys, at, n = np.unique(hashes, return_index=True, return_counts=True)
            found = [text[s:s + k] for s, k in zip(first[at].tolist(), length[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(keys), pa.string()), pa.array(found, pa.binary()), pa.array(mix(keys + seed).view(np.int64)), pa.array(n)],
                ["lang", "word", "key", "n"])

    counted = texts.mapInArrow(count, "lang string, word binary, key long, n long")
    return counted.groupBy("lang", "word").agg(F.first("key").alias("key"), F.sum("n").alias("n"))


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of the hashed ``key`` column, of a size that suits their number up to ``FILTER_BITS`` bits."""
    size = _BUCKET_BITS
    number = keys.count()
    while size < min(32 * number, FILTER_BITS):
        size *= 2
    place = F.pmod("key", F.lit(size)) + 1
    rows = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()  # FILTER_BITS / 8 bytes at most
    bits = np.zeros((size // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for bucket, row in rows:
        bits[bucket - 1] = np.frombuffer(row, np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are in the bitmap."""
    place = (keys & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return bits[place >> 3] >> (place & 7) & 1 == 1


def phrase_keys(keys: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each of ``first`` on."""
    out = keys[first]
    for i in range(1, length):
        out = mix(out * _STEP + keys[first + i])
    return out


_RELATION = "key array<long>, mark binary"
_APART = 128  # added to the mark of a word that does not follow directly on the one before; the rest is its reach


def _cuts(at: np.ndarray) -> np.ndarray:
    """Where to start rows of about ``ROW_WORDS`` words: only between words that do not follow one another."""
    gaps = np.flatnonzero(np.diff(at) != 1) + 1
    wanted = np.searchsorted(gaps, np.arange(ROW_WORDS, len(at), ROW_WORDS))
    return np.unique(np.r_[0, gaps[wanted[wanted < len(gaps)]]])


def _relation_rows(starts: np.ndarray, keys: np.ndarray, at: np.ndarray, reach: np.ndarray) -> pa.RecordBatch:
    """Rows from each of ``starts`` up to the next; the other arguments have one entry per word."""
    starts = starts[starts < len(at)]
    ends = np.r_[starts, len(at)]
    marks = (reach + _APART * (np.diff(at, prepend=-1) != 1)).astype(np.uint8).tobytes()
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64))),
         pa.array([marks[i:j] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())], ["key", "mark"])


def _read_relation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row, key, position and reach of the words of many rows; words of different rows never follow one another."""
    for batch in batches:
        for start in range(0, batch.num_rows, READ_ROWS):
            lists, marks = batch.slice(start, READ_ROWS).columns
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            marks = np.frombuffer(b"".join(marks.to_pylist()), np.uint8)
            apart = (marks >= _APART) | (np.diff(row, prepend=-1) != 0)
            yield row, lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.cumsum(1 + apart), marks % _APART


def frequent_words(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """The occurrences of frequent words, ordered by piece and position."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, seed, text in blocks(batches):
            hashes, at, _, _ = words(text)
            keys = mix(hashes + seed)
            kept = passes(bits, keys)
            yield _relation_rows(_cuts(at[kept]), keys[kept], at[kept], np.ones(kept.sum(), np.int64))

    return texts.mapInArrow(read, _RELATION)


def extended(at: np.ndarray, reach: np.ndarray, length: int) -> np.ndarray:
    """Merge-join at adjacent positions: where a phrase of ``length`` words may start, as both its parts are frequent."""
    joins = (reach[:-1] >= length - 1) & (reach[1:] >= length - 1) & (at[1:] - at[:-1] == 1)
    return np.flatnonzero(joins)


def count_phrases(relation: DataFrame, length: int, min_count: int) -> DataFrame:
    """Every phrase of ``length`` words found ``n`` times, at least ``min_count``: its ``key``, that of its first part (``head``) and its ``last`` word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, at, reach in _read_relation(batches):
            first = extended(at, reach, length)
            heads = phrase_keys(keys, first, length - 1)
            _, index, n = np.unique(mix(heads * _STEP + keys[first + length - 1]), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(heads[index].view(np.int64)), pa.array(keys[first[index] + length - 1].view(np.int64)), pa.array(n)], ["head", "last", "n"])

    def add_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, last = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            yield batch.append_column("key", pa.array(mix(head * _STEP + last).view(np.int64)))

    counted = relation.mapInArrow(count, "head long, last long, n long").groupBy("head", "last").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count).mapInArrow(add_key, "head long, last long, n long, key long")


def semi_join(relation: DataFrame, length: int, bits: np.ndarray) -> DataFrame:
    """The relation with ``reach`` raised to ``length`` where a frequent phrase starts, without words that no such phrase covers."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, keys, at, reach in _read_relation(batches):
            first = extended(at, reach, length)
            first = first[passes(bits, phrase_keys(keys, first, length))]
            reach = np.ones(len(keys), np.int64)
            reach[first] = length
            kept = np.zeros(len(keys), bool)
            for i in range(length):
                kept[first + i] = True
            yield _relation_rows(np.flatnonzero(np.diff(row[kept], prepend=-1)), keys[kept], at[kept], reach[kept])

    return relation.mapInArrow(join, _RELATION)


def association(together: Column, total: Column, left: Column, right: Column) -> Column:
    """How many thousandths of its chance frequency a phrase reaches, rounded down; exact for any counts."""
    wide = lambda c: c.cast("decimal(19,0)").cast("decimal(38,0)")
    return F.call_function("div", F.lit(1000).cast("decimal(38,0)") * wide(together) * wide(total), wide(left) * wide(right))


def weakest_cuts(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase of several words (``lang``, ``words``, ``a``) with the counts and ``score`` of its weakest cut, the earliest if tied."""
    part = lambda name: counts.select(F.col("lang").alias("_lang"), F.col("words").alias(f"_{name}"), F.col("n").alias(name[0]))
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).withColumns({
        "left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size(words))")})
    for name in ("left", "right"):
        other = part(name)
        cuts = cuts.join(other, (cuts["lang"] == other["_lang"]) & (cuts[name] == other[f"_{name}"])).drop("_lang", f"_{name}", name)
    scored = cuts.join(totals.withColumnRenamed("n", "total"), "lang").withColumn(
        "score", association(F.col("a"), F.col("total"), F.col("l"), F.col("r")))
    return scored.groupBy("lang", "words").agg(F.first("a").alias("a"), F.first("total").alias("n"), F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "words", "a", "n", "cut.score", "cut.l", "cut.r")


def without_covered(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases of which fewer than ``percent`` percent stand inside one longer phrase.

    One word more is enough to look at: between a phrase and any longer one lie
    phrases that are at least as frequent as the longer one.
    """
    parts = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    longer = phrases.where(F.size("words") > 2).select("lang", parts.alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("_longer"))
    return phrases.join(longer, ["lang", "words"], "left").where(
        F.col("_longer").isNull() | (100 * F.col("_longer") < percent * F.col("a"))).drop("_longer")


def spelled(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``phrases`` with their text in ``phrase`` instead of the keys of their words."""
    kept = [c for c in phrases.columns if c != "words"]
    listed = phrases.select("*", F.posexplode("words").alias("place", "key"))
    named = listed.join(vocabulary.select("lang", "key", F.col("word").cast("string").alias("word")), ["lang", "key"])
    in_order = F.array_sort(F.collect_list(F.struct("place", "word")))
    return named.groupBy("words", *kept).agg(F.array_join(in_order["word"], " ").alias("phrase")).select("phrase", *kept)


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, reported: int = REPORTED,
                      covered: int = COVERED) -> DataFrame:
    """The ``reported`` strongest phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut and
    ``n`` all words of the language.
    """
    texts = texts_by_language(docs)
    counted = stage(count_words(texts))
    vocabulary = counted.where(F.col("n") >= min_count)
    relation = stage(frequent_words(texts, bitmap(vocabulary.select("key"))))
    found = [vocabulary.select("lang", F.array("key").alias("words"), "key", "n")]
    for length in range(2, longest + 1):
        frequent = stage(count_phrases(relation, length, min_count))
        heads = found[-1].select("lang", "words", F.col("key").alias("head"))
        found.append(stage(frequent.join(heads, "head").select("lang", F.concat("words", F.array("last")).alias("words"), "key", "n")))
        if length < longest:
            shorter, relation = relation, stage(semi_join(relation, length, bitmap(frequent.select("key"))))
            discard(shorter)
        discard(frequent)
    discard(relation)

    counts = reduce(DataFrame.unionByName, found).drop("key")
    phrases = stage(weakest_cuts(counts, counted.groupBy("lang").agg(F.sum("n").alias("n"))))
    chosen = spelled(without_covered(phrases, covered), vocabulary)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in every language of the documents."""
    return find_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
