"""Link near-duplicate embeddings of one label by iterative quantisation and multi-index Hamming tables.

A rotation learned from a bounded sample turns every vector into a balanced
binary code.  Several tables each index some bits of the code; two vectors are
candidates if they agree on all bits of any table.  The number of bits grows
with the number of vectors, so buckets keep their size, and the number of tables
follows from the wanted recall and from how often a bit is equal for partners at the
threshold's angle, tried on the sample.  Candidates are ranked again by the cosine of the
original vectors.  A pair is counted in the first table where it meets.

Buckets are compared in blocks; what leaves a block is a count per vector and
the links that hold its groups together.  Equal vectors are one node throughout.
Vectors that are null, zero or hold null or non-finite components, and vectors
without label, link with nothing.  A null id never names a group that has an id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.blocks import pair_blocks
from salesstar.llm.components import connected_components
from salesstar.llm.near_copies import spanning_links
from salesstar.llm.nearest import usable
from salesstar.llm.sampling import hash_sample
from salesstar.session import stage

THRESHOLD = 0.98
SAMPLE_ROWS = 20_000
BUCKET_ROWS = 4_096
BLOCK_ROWS = 1_024
MISSED = 0.001
LINKS = "a long, b long, n long"


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are balanced codes: principal axes, then rotated towards the corners of a cube."""
    mean = sample.mean(0)
    axes = np.linalg.svd(np.cov((sample - mean).T) + np.eye(sample.shape[1]) * 1e-12)[0]
    projected = (sample - mean) @ axes
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=axes.shape))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = right.T @ left.T
    return mean, axes @ rotation


def agreement(points: np.ndarray, mean: np.ndarray, projection: np.ndarray, threshold: float) -> float:
    """How often a code bit is equal for two vectors of just the ``threshold``'s cosine, tried on partners made for ``points``."""
    away = np.random.default_rng(3).normal(size=points.shape)
    away -= (away * points).sum(1)[:, None] * points
    away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
    partners = threshold * points + math.sqrt(1 - threshold**2) * away
    codes = [(side - mean) @ projection >= 0 for side in (points, partners)]
    return float((codes[0] == codes[1]).mean())


def table_bits(total: int, dim: int, equal: float) -> np.ndarray:
    """The code bits of each table, one line per table, if near vectors have a share of ``equal`` bits in common."""
    bits = min(dim, max(1, math.ceil(math.log2(max(2, total / BUCKET_ROWS)))))
    agree = min(max(equal, 0.5) ** bits, 1 - 1e-9)
    tables = max(2, math.ceil(math.log(MISSED) / math.log(1 - agree)))
    chance = np.random.default_rng(9)
    order = np.concatenate([chance.permutation(dim) for _ in range(-(-tables * bits // dim) + 1)])
    whole = dim // bits  # tables that fit into one permutation share no bit
    return np.array([order[(t // whole) * dim + (t % whole) * bits:][:bits] for t in range(tables)])


def linked_vectors(nodes: DataFrame, threshold: float) -> DataFrame:
    """For ``nodes`` (``node``, ``copies``, ``label``, ``embedding``): rows with equal ``a`` and ``b`` whose ``n`` add up to links, and links ``a``, ``b``.

    Vectors of different lengths, as of different models, have codes of their own.
    """
    found = nodes.sparkSession.createDataFrame([], LINKS)
    for dim, total in nodes.groupBy(F.size("embedding")).count().collect():  # one row per length
        found = found.unionByName(linked_vectors_of(nodes.where(F.size("embedding") == dim), dim, total, threshold))
    return found


def linked_vectors_of(nodes: DataFrame, dim: int, total: int, threshold: float) -> DataFrame:
    """The links among the ``total`` vectors of one length."""
    sample = hash_sample(nodes, "node", SAMPLE_ROWS).select("embedding").toPandas()
    points = np.stack(sample.embedding).astype(np.float64)
    points /= np.linalg.norm(points, axis=1)[:, None]
    mean, projection = learn_rotation(points)
    tables = table_bits(total, dim, agreement(points, mean, projection, threshold))

    def encode(batches):
        for rows in batches:
            if len(rows):
                points = np.stack(rows.embedding).astype(np.float64)
                code = ((points / np.linalg.norm(points, axis=1)[:, None] - mean) @ projection >= 0).astype(np.int64)
                keys = np.stack([code[:, t] @ (1 << np.arange(len(t))) for t in tables], axis=1)
                yield rows.assign(keys=list(keys))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = (rows[rows._block == rows[side].iloc[0]] for side in ("_left", "_right"))
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        x, y = (np.stack(side.embedding).astype(np.float64) for side in (left, right))
        cosine = (x @ y.T) / np.linalg.norm(x, axis=1)[:, None] / np.linalg.norm(y, axis=1)
        hit = cosine >= threshold
        if rows._left.iloc[0] == rows._right.iloc[0]:
            hit = np.triu(hit, 1)
        i, j = np.nonzero(hit)
        earlier = (np.stack(left["keys"])[i] == np.stack(right["keys"])[j]).argmax(1) == rows.table.iloc[0]
        hit[i[~earlier], j[~earlier]] = False
        a, b = left.node.to_numpy(), right.node.to_numpy()
        counts = [(a, hit @ right.copies.to_numpy()), (b, hit.T @ left.copies.to_numpy())]
        out = [(node, node, n) for side, many in counts for node, n in zip(side.tolist(), many.tolist()) if n]
        out += [(p, q, 0) for p, q in spanning_links(a, b, hit)]
        return pd.DataFrame(out, columns=["a", "b", "n"], dtype="int64")

    coded = nodes.mapInPandas(encode, nodes.withColumn("keys", F.array(F.lit(0).cast("long"))).schema)
    placed = stage(coded).select("*", F.posexplode("keys").alias("table", "bucket"))
    units = pair_blocks(placed, ["label", "table", "bucket"], "node", BLOCK_ROWS)
    return units.groupBy("label", "table", "bucket", "_left", "_right").applyInPandas(compare, LINKS)


def group_near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` (the smallest id that links reach) and ``kept`` (one per group)."""
    results = ["n_links", "component_id", "kept"]
    vectors = vectors.drop(*results)
    fit = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    node = F.when(fit, F.xxhash64("label", "embedding"))
    rows = vectors.withColumns({"_node": node, "_id": F.coalesce(F.col("vec_id").cast("long"), F.lit(2**63 - 1))})
    nodes = stage(
        rows.where("_node IS NOT NULL").groupBy(F.col("_node").alias("node"), "label", "embedding")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_id").alias("first")))
    found = stage(linked_vectors(nodes.drop("first"), threshold))
    counts = found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("a != b").select("a", "b"))
    members = nodes.select("node", "copies", "first").join(groups, "node", "left").withColumn("_group", F.coalesce("component", "node"))
    names = members.groupBy("_group").agg(F.min("first").alias("_name"))
    looked_up = members.join(counts, "node", "left").join(names, "_group").select(
        F.col("node").alias("_node"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "_name")
    lone = F.coalesce("_name", "_id")
    return (
        rows.join(looked_up, "_node", "left")
        .withColumns({"n_links": F.coalesce("n_links", F.lit(0)), "component_id": F.when(lone < 2**63 - 1, lone)})
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        .select(*vectors.columns, *results)
    )


def embedding_groups(spark, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates of the same label and the smallest id of its group."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return group_near_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")
