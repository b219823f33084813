"""Link documents whose sets of word shingles are nearly equal, and group them.

Two sets with a Jaccard similarity of at least ``threshold`` share, under any
order of all shingles, one of the first ``n - ceil(threshold * n) + 1`` of each.
Several different orders are used one after another, and only documents that
meet under every one of them are compared:

1. Shingles known to occur in one set only come first, tried on a fixed share of
   all shingles.  A set whose prefix is filled with them has no partner; this
   settles nearly all documents after one pass.
2. The rest are ordered by exact frequency, rare shingles first, and equal ones
   by a hash; then by frequency and another hash.  Documents that share a prefix
   shingle fall into one group, and each order splits the groups of the last.

Unlike documents can be chained into one large group by shingles that each link a few
of them.  Where that costs less, only documents that share a prefix shingle are
compared, not the whole group.  All these pairs are verified exactly, in blocks.  Equal sets
are one node throughout, so copies cost nothing however many there are.

Null and empty texts have no shingles and link with nothing.  A document without
id takes part, but never names a group that has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.blocks import pair_blocks
from salesstar.llm.components import connected_components
from salesstar.llm.text import lower_ascii, mix, shingle_hashes, word_hashes
from salesstar.llm.windows import identified
from salesstar.session import discard, stage

WORDS = 3
THRESHOLD = 0.9
ORDERS = (3, 5)
SHARE = 4  # one in SHARE shingles is tried in the first order
BLOCK_ROWS = 256
_COLUMNS = 1 << 14


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(lower_ascii(text or b"")), words))


def set_digest(shingles: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    if not len(shingles):
        return 0
    folded = np.array([len(shingles), shingles.sum(), np.bitwise_xor.reduce(mix(shingles))], np.uint64)
    return int(mix(folded * np.array([3, 5, 7], np.uint64)).sum().astype(np.int64))


def summarise(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set size and digest, and the shingles in the share that the first order tries."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(2)]
            tried = [s[s % np.uint64(SHARE) == 0].view(np.int64) for s in sets]
            offsets = pa.array(np.r_[0, np.cumsum([len(t) for t in tried])], pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*tried, np.zeros(0, np.int64)]), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_digest, sets), pa.int64()), lists],
                ["_doc", "_print", "n_shingles", "digest", "tried"])

    return docs.select("_doc", "_print", F.col("text").cast("binary")).mapInArrow(
        read, "_doc long, _print long, n_shingles long, digest long, tried array<long>")


def prefix_length(size, threshold: Fraction):
    """How many leading shingles of a set must meet those of any partner."""
    return size - F.ceil(size * threshold.numerator / threshold.denominator - F.lit(1e-9)) + 1


def candidate_sets(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Digests of the sets whose prefix is not filled by shingles that no other set has."""
    alone = (
        summaries.select("digest", F.explode("tried").alias("shingle"))
        .groupBy("shingle").agg(F.min("digest").alias("digest"), F.max("digest").alias("_other")).where("digest = _other")
        .groupBy("digest").agg(F.count(F.lit(1)).alias("alone"))
    )
    sets = summaries.where("n_shingles > 0").groupBy("digest").agg(
        F.min("n_shingles").alias("n_shingles"), F.min(F.struct("_doc", "_print")).alias("first"))
    return sets.join(alone, "digest", "left").where(
        F.coalesce("alone", F.lit(0)) < prefix_length(F.col("n_shingles"), threshold)
    ).select("digest", "n_shingles", "first._doc", "first._print")


def split_groups(postings: DataFrame, seed: int, threshold: Fraction) -> tuple[DataFrame, DataFrame]:
    """``digest`` and ``group`` of the sets that share a prefix shingle with another of their group, under one order; and those shingles."""
    frequency = postings.groupBy("group", "shingle").agg(F.count(F.lit(1)).alias("n"))
    # shingles of one set alone come first in its order and meet nothing, so their number is enough
    placed = postings.join(frequency, ["group", "shingle"]).groupBy("group", "digest").agg(
        F.count(F.lit(1)).alias("size"), F.collect_list(F.when(F.col("n") > 1, F.struct("n", "shingle"))).alias("shared"))
    ordered = F.array_sort(F.transform("shared", lambda s: F.struct(
        s["n"].alias("n"), F.xxhash64(F.lit(seed), s["shingle"]).alias("h"), s["shingle"].alias("shingle"))))
    left = prefix_length(F.col("size"), threshold) - (F.col("size") - F.size("shared"))
    prefix = placed.select("group", "digest", F.explode(F.slice(ordered, F.lit(1), F.greatest(left, F.lit(0)).cast("int"))).alias("s"))
    met = stage(prefix.select("group", "digest", F.col("s.shingle").alias("shingle")))
    hubs = met.groupBy("group", "shingle").agg(F.min("digest").alias("hub"))
    groups = connected_components(met.join(hubs, ["group", "shingle"]).select(F.col("digest").alias("a"), F.col("hub").alias("b")))
    named = groups.select(F.col("node").alias("digest"), F.col("component").alias("group")).unionByName(
        groups.select(F.col("component").alias("digest"), F.col("component").alias("group")).distinct())
    return named, met.select("digest", "shingle")


def comparison_units(groups: DataFrame, met: DataFrame) -> DataFrame:
    """``digest`` and ``group`` of what to compare: whole groups, or the sets behind each shared shingle where that is fewer pairs.

    Shingles shared by exactly the same sets count once.
    """
    placed = stage(met.join(groups, "digest"))
    shared = placed.groupBy("group", "shingle").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("digest")).alias("members"))
    shared = shared.groupBy("group", "members", "n").agg(F.min("shingle").alias("shingle"))
    pairs = lambda n: F.pow(F.col(n).cast("double"), 2)
    narrow = shared.groupBy("group").agg(F.sum(pairs("n")).alias("narrow"))
    chained = stage(groups.groupBy("group").agg(F.count(F.lit(1)).alias("size")).join(narrow, "group").where(F.col("narrow") < pairs("size")).select("group"))
    behind = placed.join(chained, "group", "left_semi").join(shared, ["group", "shingle"], "left_semi")
    return groups.join(chained, "group", "left_anti").select("digest", "group").unionByName(
        behind.select("digest", F.xxhash64("group", "shingle").alias("group")))


def linked(left: list[np.ndarray], right: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have at least the threshold's similarity."""
    parts = []
    for sets in (left, right):
        values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        parts.append((values, rows))
    common, ids = np.unique(np.concatenate([parts[0][0], parts[1][0]]), return_inverse=True)
    ids = ids[:len(parts[0][0])], ids[len(parts[0][0]):]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), _COLUMNS):
        tables = []
        for (_, rows), column, sets in zip(parts, ids, (left, right)):
            inside = (column >= start) & (column < start + _COLUMNS)
            table = np.zeros((len(sets), min(_COLUMNS, len(common) - start)), np.float32)
            table[rows[inside], column[inside] - start] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    sizes = [np.array([len(s) for s in sets]) for sets in (left, right)]
    shared = np.rint(shared).astype(np.int64)
    union = sizes[0][:, None] + sizes[1] - shared
    return shared * threshold.denominator >= union * threshold.numerator


def spanning_links(a: np.ndarray, b: np.ndarray, hit: np.ndarray) -> list[tuple[int, int]]:
    """Links that hold together what ``hit`` links, at most one fewer than there are nodes."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    out = []
    for i, j in zip(*np.nonzero(hit)):
        x, y = find(int(a[i])), find(int(b[j]))
        if x != y:
            root[max(x, y)] = min(x, y)
            out.append((max(x, y), min(x, y)))
    return out


def verified_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Links ``a``, ``b`` between digests of one group whose ``shingles`` are similar enough."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows._block == rows._left.iloc[0]], rows[rows._block == rows._right.iloc[0]]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        hit = linked(list(left.shingles), list(right.shingles), threshold)
        return pd.DataFrame(spanning_links(left.digest.to_numpy(), right.digest.to_numpy(), hit), columns=["a", "b"], dtype="int64")

    return pair_blocks(sets, ["group"], "digest", BLOCK_ROWS).groupBy("group", "_left", "_right").applyInPandas(compare, "a long, b long")


def group_near_copies(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD, one_each: bool = False) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``component_id``, the smallest id that links reach.

    With ``one_each`` only the document that names its group is returned, once.
    """
    limit = Fraction(threshold).limit_denominator(1000)
    docs = identified(docs.drop("n_shingles", "component_id"))
    summaries = stage(summarise(docs, words))
    chosen = stage(candidate_sets(summaries, limit))
    known = stage(summaries.select("_doc", "_print", "n_shingles", "digest").distinct())
    discard(summaries)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["digest", "shingles"])

    texts = docs.select("_doc", "_print", "text").join(chosen.select("_doc", "_print", "digest"), ["_doc", "_print"])
    sets = stage(texts.dropDuplicates(["digest"]).select("digest", F.col("text").cast("binary")).mapInArrow(collect, "digest long, shingles array<long>"))
    grouped = sets.withColumn("group", F.lit(0).cast("long"))
    for seed in ORDERS:
        postings = grouped.select("group", "digest", F.explode("shingles").alias("shingle"))
        groups, met = split_groups(postings, seed, limit)
        grouped = sets.join(groups, "digest")

    links = verified_links(sets.join(comparison_units(groups, met), "digest"), limit)
    classes = connected_components(links).select(F.col("node").alias("digest"), F.col("component").alias("_class"))
    members = known.join(classes, "digest", "left").withColumn(
        "_class", F.coalesce("_class", "digest"))
    names = members.where("n_shingles > 0").groupBy("_class").agg(F.min("_doc").alias("_name"))
    named = members.join(names, "_class", "left").select(
        "_doc", "_print", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("_name")).otherwise(F.col("_doc")).alias("_name"))
    nameless = F.lit(2**63 - 1)
    joined = docs.join(named, ["_doc", "_print"])
    if one_each:
        joined = joined.where("_doc = _name").dropDuplicates(["_doc", "_print"])
    return joined.withColumn("component_id", F.when(F.col("_name") < nameless, F.col("_name"))).drop(
        "_doc", "_print", "_name")


def document_groups(spark, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest document of its group of near copies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return group_near_copies(docs).select("doc_id", "n_shingles", "component_id")
