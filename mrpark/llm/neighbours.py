"""Nearest vectors by inner product, through a forest of random-projection trees.

Each tree cuts the vectors in two at every level by their projection on a
random direction, at the median of a sample.  A search keeps the open branches
of all trees in one priority queue and always follows the one whose cuts it
would cross by the smallest margin.  The leaves it reaches name the candidates,
which are then compared exactly.

The cuts are fitted on a bounded sample; every vector is put into its leaf in
every tree.  How deep the trees go and how many leaves a search reads follow from
the recall that some of the queries reach on that sample.  Leaves, not vectors, meet queries in the shuffle, and large leaves
are split into parts that are searched separately.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrpark.llm.common import read_table, written

TREES = 4
LEAF_VECTORS = 256
# Looking up one more leaf costs a search about as much as comparing this many vectors.
LOOKUP_VECTORS = 64
PART_VECTORS = 8_192
BLOCK_QUERIES = 32_768
QUERIES_AT_ONCE = 256
SAMPLE_VECTORS = 20_000
# Queries whose nearest vectors of the sample decide how much all searches read.
SAMPLE_QUERIES = 100
# Nodes with fewer sample vectors than this are cut at the median of their whole level.
LEAST_SAMPLE = 8


@dataclass(frozen=True)
class Forest:
    """Directions (tree, level, dimension) and cuts (tree, node) of all trees."""

    directions: np.ndarray
    cuts: list[dict[int, float]]
    level_cuts: np.ndarray

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def cut_to(self, depth: int) -> Forest:
        return Forest(self.directions[:, :depth], self.cuts, self.level_cuts[:, :depth])

    def cut(self, tree: int, level: int, node: int) -> float:
        return self.cuts[tree].get(node, self.level_cuts[tree, level])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of every vector in every tree; nodes are numbered 1, then 2n and 2n + 1 below n."""
        nodes = np.ones((len(vectors), len(self.cuts)), np.int64)
        for tree, cuts in enumerate(self.cuts):
            heights = vectors @ self.directions[tree].T
            for level in range(self.depth):
                at = nodes[:, tree]
                distinct, places = np.unique(at, return_inverse=True)
                limits = np.array([cuts.get(int(n), self.level_cuts[tree, level]) for n in distinct])
                nodes[:, tree] = 2 * at + (heights[:, level] > limits[places])
        return nodes

    def search(self, vector: np.ndarray, n_leaves: int) -> list[tuple[int, int]]:
        """The first ``n_leaves`` (tree, leaf) pairs in the order of the shared priority queue.

        As many leaves as one tree has are that tree, which holds every vector once.
        """
        if n_leaves == 2**self.depth:
            return [(0, leaf) for leaf in range(n_leaves, 2 * n_leaves)]
        heights = self.directions @ vector
        queue = [(0.0, tree, 0, 1) for tree in range(len(self.cuts))]
        found: list[tuple[int, int]] = []
        while queue and len(found) < n_leaves:
            margin, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                over = float(heights[tree, level]) - self.cut(tree, level, node)
                far = 2 * node + (over <= 0)
                heapq.heappush(queue, (margin + over * over, tree, level + 1, far))
                node, level = 2 * node + (over > 0), level + 1
            found.append((tree, node))
        return found


def fit_forest(sample: np.ndarray, n_vectors: int, trees: int = TREES, seed: int = 11) -> Forest:
    """Trees for ``n_vectors`` vectors, with cuts at the medians of ``sample``."""
    # Leaves hold LEAF_VECTORS vectors, and enough of the sample to measure recall by.
    leaves = min(n_vectors / LEAF_VECTORS, len(sample) / LEAST_SAMPLE)
    depth = max(0, ceil(log2(leaves))) if leaves > 0 else 0
    directions = np.random.default_rng(seed).normal(size=(trees, depth, sample.shape[1]))
    if depth and depth <= sample.shape[1]:
        directions = np.stack([np.linalg.qr(d.T)[0].T for d in directions])
    cuts: list[dict[int, float]] = [{} for _ in range(trees)]
    level_cuts = np.zeros((trees, depth))
    for tree in range(trees):
        nodes = np.ones(len(sample), np.int64)
        for level in range(depth):
            heights = sample @ directions[tree, level]
            level_cuts[tree, level] = np.median(heights)
            order = np.argsort(nodes, kind="stable")
            distinct, starts = np.unique(nodes[order], return_index=True)
            limits = np.full(len(sample), level_cuts[tree, level])
            for node, members in zip(distinct.tolist(), np.split(order, starts[1:]), strict=True):
                if len(members) >= LEAST_SAMPLE:
                    cuts[tree][node] = limits[members] = float(np.median(heights[members]))
            nodes = 2 * nodes + (heights > limits)
    return Forest(directions, cuts, level_cuts)


def fit_search(
    forest: Forest, n_vectors: int, sample: np.ndarray, nearest: list[np.ndarray], points: np.ndarray, recall: float
) -> tuple[Forest, int]:
    """The forest cut to its cheapest depth, and the leaves to read there, for ``recall`` on a sample.

    ``nearest`` has the places in ``sample`` of each point's nearest vectors.
    No search reads more than the table once.
    """
    leaves, tried = forest.leaves(sample), []
    for depth in range(forest.depth + 1):
        cut, ranks = forest.cut_to(depth), [np.zeros(0, int)]
        for point, near in zip(points, nearest, strict=True):
            # One leaf more than all, so that the queue gives the order of every tree.
            order = {leaf: rank for rank, leaf in enumerate(cut.search(point, len(forest.cuts) * 2**depth + 1))}
            at = leaves[near] >> (forest.depth - depth)
            ranks.append(np.array([min(order[tree, leaf] for tree, leaf in enumerate(row)) for row in at.tolist()], int))
        reached = np.sort(np.concatenate(ranks))
        needed = int(reached[ceil(recall * len(reached)) - 1]) + 1 if len(reached) else 2**depth
        tried.append((min(needed, 2**depth), cut))
    n_leaves, cut = min(tried, key=lambda t: t[0] * (n_vectors / 2 ** t[1].depth + LOOKUP_VECTORS))
    return cut, n_leaves


def usable(vector: Column | str) -> Column:
    """Whether a vector has finite components, not all zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_in_part(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` to each query, ties to the smaller id, with exact scores."""
    names = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(vectors):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    ids = vectors["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    rows = np.stack(vectors["vector"].to_numpy())[order].astype(np.float64)
    found = []
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        asked = queries.iloc[first : first + QUERIES_AT_ONCE]
        query_ids = asked["query_id"].to_numpy()
        points = np.stack(asked["vector"].to_numpy()).astype(np.float64)
        # Rounding makes equal vectors tie whatever order the products were summed in.
        rough = np.round(points @ rows.T, 12)
        rough[query_ids[:, None] == ids] = -np.inf
        limits = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asked), -np.inf)
        near = (rough >= limits[:, None]) & (rough > -np.inf)
        for row in np.flatnonzero(near.sum(axis=1) > k):
            ties = np.flatnonzero(rough[row] == limits[row])
            near[row, ties[k - np.count_nonzero(rough[row] > limits[row]) :]] = False
        query, vector = np.nonzero(near)
        scores = (rows[vector] * points[query]).sum(axis=1)
        found.append(pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[vector], "score": scores}))
    return pd.concat(found)[names]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95, sample_vectors: int = SAMPLE_VECTORS
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector, ``queries`` query_id and vector.  A query
    does not find the vector with its own id.  Ids that are null, and vectors
    that are null, zero, not finite or of another length than the first of the
    sample, take no part.  Searches read as many leaves as SAMPLE_QUERIES of the
    queries need to find ``recall`` of their ``k`` nearest within the sample.  In
    the whole table the nearest are nearer still, so recall holds as it grows.
    """
    spark = vectors.sparkSession
    stored = written(vectors.where(usable("vector") & F.col("vec_id").isNotNull()).select("vec_id", "vector"), "vectors")
    asked = queries.where(usable("vector") & F.col("query_id").isNotNull()).select("query_id", "vector")
    n_vectors = stored.count()
    drawn = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_vectors).toPandas()
    dimension = len(drawn["vector"].iloc[0]) if len(drawn) else 1
    drawn = drawn[drawn["vector"].str.len() == dimension]
    tried = asked.where(F.size("vector") == dimension).orderBy(F.xxhash64("query_id"), "query_id").limit(SAMPLE_QUERIES).toPandas()
    sample, points = (np.array(d["vector"].tolist(), np.float64).reshape(-1, dimension) for d in (drawn, tried))
    places = pd.Series(np.arange(len(drawn)), index=drawn["vec_id"])
    near = nearest_in_part(tried.drop_duplicates("query_id"), drawn.drop_duplicates("vec_id"), k).groupby("query_id")["vec_id"]
    places, near = places[~places.index.duplicated()], {q: v.to_numpy() for q, v in near}
    nearest = [places[near[q]].to_numpy() if q in near else np.zeros(0, int) for q in tried["query_id"]]
    fitted, n_leaves = fit_search(fit_forest(sample, n_vectors), n_vectors, sample, nearest, points, recall)
    forest = spark.sparkContext.broadcast(fitted)

    def index(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            leaves = forest.value.leaves(np.stack(batch.to_numpy()).astype(np.float64)) if len(batch) else []
            yield pd.Series(list(leaves), dtype="object")

    def probe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [forest.value.search(np.asarray(v, np.float64), n_leaves) for v in batch]
            yield pd.Series([[{"tree": t, "leaf": n} for t, n in leaves] for leaves in found], dtype="object")

    for function in (index, probe):
        function.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    fits = F.size("vector") == dimension
    placed = stored.where(fits).select(
        "vec_id", "vector", F.posexplode(F.pandas_udf(index, "array<long>")("vector")).alias("tree", "leaf")
    )
    probes = asked.where(fits).select(
        "query_id", "vector", F.inline(F.pandas_udf(probe, "array<struct<tree:int,leaf:long>>")("vector"))
    )
    if n_leaves == 2**fitted.depth:
        placed = placed.where("tree = 0")
    placed, probes = written(placed, "vector-leaves"), written(probes, "query-leaves")

    # Leaves with many vectors are searched in parts, those with many queries in blocks.
    def split(rows: DataFrame, most: int, name: str) -> DataFrame:
        sizes = rows.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / most).alias(name))
        return written(sizes.where(F.col(name) > 1), f"leaves-in-{name}")

    large, busy = split(placed, PART_VECTORS, "parts"), split(probes, BLOCK_QUERIES, "blocks")
    keys, leaf = ["tree", "leaf", "part", "block"], ["tree", "leaf"]
    parts, blocks = (F.coalesce(c, F.lit(1)) for c in ("parts", "blocks"))

    def each(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    rows, wanted = (df.join(large, leaf, "left").join(busy, leaf, "left") for df in (placed, probes))
    rows = rows.select(*leaf, "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), parts).alias("part"), each(blocks).alias("block"))
    wanted = wanted.select(*leaf, "query_id", "vector", F.pmod(F.xxhash64("query_id"), blocks).alias("block"), each(parts).alias("part"))
    found = wanted.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(
        lambda q, v: nearest_in_part(q, v, k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(
    spark: SparkSession, base_dir: str, k: int = 20, recall: float = 0.95, every: int = 20
) -> DataFrame:
    """Nearest embeddings of every row whose vec_id is divisible by ``every``, among all other rows."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    queries = vectors.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    return nearest_vectors(vectors, queries, k, recall)
