"""Exact top-k search by inner product with M-trees.

Vectors become whole numbers, ``floor(scale * x)`` per component, so scores are
exact.  One added component turns the largest inner product into the smallest
Euclidean distance, which is a metric.  Every vector belongs to the region of its
nearest pivot, and the vectors of a region are dealt into trees of bounded size.
A tree has pages of vectors around a routing vector, with their covering radius
and the distance of every entry to its routing vector, and upper pages over
those.  A query opens pages best first and stops when no page can hold a better
score; by the triangle inequality, the stored distances rule out most entries and
pages before any distance to them is computed.

A query first searches one tree of its own region.  The k-th score found there
rules out every region whose covering radius cannot reach it, so the query is sent
only to the trees of the others.  Vectors without any structure leave little to
rule out; then most queries visit most trees.
Vectors that are null or hold a null or non-finite component take no part.
Vectors only meet vectors of their own length.  Of a repeated query id the
smallest vector counts; repeated candidates are rows of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from salesstar.session import stage

TREE_ROWS = 16_384
PAGE_ROWS = 256
QUERY_ROWS = 8_192  # queries that one task puts to one tree
REGIONS = 1_024  # at most so many pivots for the vectors of one length
TREE = ["dim", "region", "tree"]
PAGE_SCHEMA = "dim int, region int, tree int, node int, parent int, leaf boolean, lift double, center array<double>, radius double, to_parent double, ids array<long>, vectors binary, distances array<double>"
SLACK = 1e-3  # above the rounding errors of distances between ordinary vectors
RELATIVE_SLACK = 1e-6  # the same for large components, as a share of the vectors' length


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _cluster(points: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """``rows`` in groups of at most ``size``, near points together where they differ."""
    if len(rows) <= size:
        return [rows]
    seeds = points[rows[np.linspace(0, len(rows) - 1, min(16, -(-len(rows) // size) + 1)).astype(int)]]
    nearest = ((seeds**2).sum(1) - 2 * points[rows] @ seeds.T).argmin(1)
    groups = [rows[nearest == k] for k in np.unique(nearest)]
    if len(groups) == 1:  # equal or nearly equal points
        return np.array_split(rows, -(-len(rows) // size))
    return [part for g in groups for part in _cluster(points, g, size)]


def narrow(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers in 32 bits where all fit, else in 64."""
    small = vectors.astype(np.int32)
    return small if np.array_equal(small, vectors) else vectors.astype(np.int64)


def widen(page, dim: int) -> np.ndarray:
    """The vectors of a page that ``narrow`` stored."""
    size = len(page.vectors) // (len(page.ids) * dim)
    return np.frombuffer(page.vectors, np.dtype(f"i{size}")).reshape(-1, dim).astype(np.int64)


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_rows: int = PAGE_ROWS) -> list[tuple]:
    """The pages of one tree; upper pages route to ``page_rows`` pages below them."""
    norms = (vectors.astype(np.float64) ** 2).sum(1)
    lift = norms.max()
    points = np.c_[vectors, np.sqrt(lift - norms)]
    pages = []
    for rows in _cluster(points, np.arange(len(ids)), page_rows):
        center = points[rows].mean(0)
        distances = np.sqrt(((points[rows] - center) ** 2).sum(1))
        pages.append((center, distances.max(), ids[rows], narrow(vectors[rows]).tobytes(), distances))
    centers = np.array([p[0] for p in pages])
    out, node = [], 0
    for group in _cluster(centers, np.arange(len(pages)), 16):
        center = centers[group].mean(0)
        away = np.sqrt(((centers[group] - center) ** 2).sum(1))
        radius = max(a + pages[g][1] for a, g in zip(away, group))
        upper = node
        out.append((upper, -1, False, lift, center, radius, 0.0, [], b"", []))
        for a, g in zip(away, group):
            node += 1
            out.append((node, upper, True, lift, pages[g][0], pages[g][1], a, pages[g][2], pages[g][3], pages[g][4]))
        node += 1
    return out


class Tree:
    """Search over the pages of one tree."""

    def __init__(self, pages: pd.DataFrame, dim: int):
        self.pages = {p.node: p for p in pages.itertuples()}
        self.vectors = {n: widen(p, dim) for n, p in self.pages.items() if p.leaf}
        self.children: dict[int, list] = {}
        for p in self.pages.values():
            self.children.setdefault(p.parent, []).append(p.node)
        self.routes = {n: tuple(np.array([getattr(self.pages[c], f) for c in kids]) for f in ("center", "radius", "to_parent"))
                       for n, kids in self.children.items()}
        self.lift = next(iter(self.pages.values())).lift

    def search(self, own: int, query: np.ndarray, k: int, floor: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best entries but ``own``; ties go to smaller ids.  Scores below ``floor`` may be left out."""
        norm, target = float(np.square(query.astype(np.float64)).sum()) + self.lift, np.r_[query.astype(np.float64), 0.0]
        slack = max(SLACK, RELATIVE_SLACK * np.sqrt(norm))
        ids, scores, reach = np.zeros(0, np.int64), np.zeros(0, np.int64), np.sqrt(max(0.0, norm - 2.0 * floor))
        queue = [(0.0, -1, 0.0)]
        while queue:
            bound, node, away = heapq.heappop(queue)
            if bound > reach + slack:
                break
            if node in self.vectors:
                page = self.pages[node]
                near = np.abs(away - page.distances) <= reach + slack
                found = page.ids[near]
                score = self.vectors[node][near] @ query
                other = found != own
                ids, scores = np.r_[ids, found[other]], np.r_[scores, score[other]]
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    reach = min(reach, np.sqrt(max(0.0, norm - 2.0 * scores[-1])))
                continue
            centers, radii, to_parent = self.routes[node]
            open_ = np.flatnonzero(np.abs(away - to_parent) - radii <= reach + slack) if node >= 0 else np.arange(len(radii))
            distances = np.sqrt(((centers[open_] - target) ** 2).sum(1))
            for i, d in zip(open_.tolist(), distances.tolist()):
                heapq.heappush(queue, (max(0.0, d - radii[i]), self.children[node][i], d))
        return ids, scores


def index_vectors(vectors: DataFrame) -> DataFrame:
    """The pages of M-trees over all ``vectors`` (``vec_id``, ``dim``, ``region``, ``tree``, ``whole``)."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pages = build_tree(rows.vec_id.to_numpy(), np.stack(rows.whole).astype(np.int64))
        return pd.DataFrame([(*key, *p) for p in pages], columns=[c.split()[0] for c in PAGE_SCHEMA.split(", ")])

    return vectors.groupBy(*TREE).applyInPandas(build, PAGE_SCHEMA)


def choose_pivots(rows: DataFrame, number: int) -> dict[int, np.ndarray]:
    """Up to ``number`` different vectors of every length, one of each share of the hashes."""
    share = F.pmod(F.xxhash64("whole"), F.lit(number))
    chosen = rows.groupBy("dim", share.alias("share")).agg(F.min_by("whole", F.xxhash64(F.lit(1), "whole")).alias("whole")).collect()
    by_length: dict[int, list] = {}
    for r in sorted(chosen, key=lambda r: r.share):
        by_length.setdefault(r.dim, []).append(r.whole)
    return {dim: np.array(whole, float) for dim, whole in by_length.items()}


def with_region(rows: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``rows`` with the number of their nearest pivot, and the distance to it."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            region, distance = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            for dim, at in batch.groupby("dim").indices.items():
                points, centers = np.stack(batch.whole.to_numpy()[at]).astype(float), pivots[dim]
                region[at] = ((centers**2).sum(1) - 2 * points @ centers.T).argmin(1)
                distance[at] = np.sqrt(((points - centers[region[at]]) ** 2).sum(1))
            yield batch.assign(region=region, distance=distance)

    return rows.mapInPandas(assign, StructType([*rows.schema, StructField("region", IntegerType()), StructField("distance", DoubleType())]))


def open_trees(queries: DataFrame, pivots: dict[int, np.ndarray], regions: dict[int, list[tuple]]) -> DataFrame:
    """Every query with each tree that may hold a score of at least its ``floor``, but the one it has searched.

    ``regions`` has number, covering radius and number of trees of the regions of each length.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                points = np.stack(rows.whole).astype(float)
                norms, floor = np.sqrt((points**2).sum(1)), rows.floor.fillna(-np.inf).to_numpy(float)
                for region, radius, trees in regions[dim]:
                    center = pivots[dim][region]
                    best = points @ center + norms * radius
                    slack = 1 + RELATIVE_SLACK * norms * (np.sqrt((center**2).sum()) + radius)
                    reached = rows[best + slack >= floor]
                    for tree in range(trees):
                        yield reached[(reached.region != region) | (reached.tree != tree)].assign(region=region, tree=tree)

    return queries.mapInPandas(send, queries.schema)


def search_trees(queries: DataFrame, pages: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the ``k`` best entries of the tree that each row of ``queries`` names."""

    def search(asked: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(pages):
            tree = Tree(pages, int(pages.dim.iloc[0]))
            for own, query, floor in zip(asked.vec_id, asked.whole, asked.floor.fillna(-np.inf)):
                ids, scores = tree.search(own, np.asarray(query, np.int64), k, floor)
                out += zip([own] * len(ids), ids.tolist(), scores.tolist())
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"], dtype="int64")

    load = queries.groupBy(*TREE).agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("blocks"))
    asked = queries.join(load, TREE).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).drop("blocks")
    pages = pages.join(load, TREE).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    keys = [*TREE, "block"]
    return asked.groupBy(*keys).cogroup(pages.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")


def search_top(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, tree_rows: int = TREE_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best other vectors for each query.

    Scores must fit into 64 bits, as components below about 10**8 / ``scale`` ensure.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = stage(
        vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
        .select(F.col("vec_id").cast("long"), whole.alias("whole"), F.size("embedding").alias("dim"), is_query.alias("asked")))
    pivots = choose_pivots(rows, min(REGIONS, -(-rows.count() // tree_rows) or 1))
    rows = stage(with_region(rows, pivots))
    regions: dict[int, list[tuple]] = {}
    for r in rows.groupBy("dim", "region").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect():
        regions.setdefault(r.dim, []).append((r.region, r.radius, -(-r.n // tree_rows)))
    trees = rows.sparkSession.createDataFrame(
        [(dim, region, n) for dim, found in regions.items() for region, _, n in found], "dim int, region int, trees int")
    dealt = rows.join(F.broadcast(trees), ["dim", "region"])  # one row per region
    pages = stage(index_vectors(dealt.withColumn("tree", F.pmod(F.xxhash64("vec_id", "whole"), "trees").cast("int"))))

    own_tree = F.pmod(F.xxhash64("vec_id"), "trees").cast("int").alias("tree")
    queries = dealt.where("asked").groupBy("vec_id", "dim").agg(F.min(F.struct("whole", "region", "trees")).alias("q")).select(
        "vec_id", "dim", "q.*").select("vec_id", "dim", "whole", "region", own_tree)
    first = stage(search_trees(queries.withColumn("floor", F.lit(None).cast("double")), pages, k))
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("floor"))
    others = stage(open_trees(queries.join(floors, "vec_id", "left"), pivots, regions))
    found = first.unionByName(search_trees(others, pages, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return search_top(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
