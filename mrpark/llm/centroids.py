"""Centroid clustering of vectors by exact k-means in whole numbers.

Each vector remembers its nearest and second-nearest centroid with an upper and
a lower bound on the distances, so most vectors need no comparison after the
centroids have moved a little.  For the others the scan starts from the closer
of the two remembered centroids and walks its neighbours from near to far.  The
search ball around it shrinks with every better centroid found, and the scan
ends where the ball does.  Candidates inside the ball are compared in integers,
so ties and sums are exact.

A round is one pass over the vectors in Spark, and its result a written table:
a lost executor costs part of a round.  Only the centroids, their number times
their length, are sent to the tasks and back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.llm.common import read_table, written

CLUSTERS = 16
DIMENSIONS = 64
ROUNDS = 3
SCALE = 64
# Bounds are floats and are kept this much, relative to their size, on the safe side.
SLACK = 1e-9
VECTORS_AT_ONCE = 1 << 14

STATE = {"nearest": "int", "second": "int", "upper": "double", "lower": "double"}


@dataclass(frozen=True)
class Centroids:
    """Centroids, their neighbours from near to far, and how far each moved in the last round."""

    points: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray
    moved: np.ndarray

    @staticmethod
    def of(points: np.ndarray, before: np.ndarray | None = None) -> Centroids:
        apart = np.stack([np.sqrt(((points - p).astype(float) ** 2).sum(axis=1)) for p in points])
        order = np.argsort(apart, axis=1, kind="stable")
        old = points if before is None else before
        moved = np.sqrt(((points - old).astype(float) ** 2).sum(axis=1))
        return Centroids(points, order, np.take_along_axis(apart, order, axis=1), moved)


def squared(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances between matching rows."""
    apart = vectors - points
    return np.einsum("ij,ij->i", apart, apart)


def search(vectors: np.ndarray, first: np.ndarray, second: np.ndarray, c: Centroids) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each vector and their squared distances.

    ``first`` and ``second`` are the two remembered centroids.  Ties go to the
    smaller number.
    """
    if len(c.points) == 1:
        only = np.zeros(len(vectors), np.int64)
        return only, only, squared(vectors, c.points[only]), np.full(len(vectors), np.iinfo(np.int64).max)
    d1, d2 = squared(vectors, c.points[first]), squared(vectors, c.points[second])
    swap = (d2 < d1) | ((d2 == d1) & (second < first))
    n1, n2 = np.where(swap, second, first), np.where(swap, first, second)
    d1, d2 = np.where(swap, d2, d1), np.where(swap, d1, d2)
    start, known = n1.copy(), n2.copy()
    reach = np.sqrt(d1.astype(float))
    active = np.arange(len(vectors))
    for rank in range(c.neighbours.shape[1]):
        # No centroid further from the start than this can be as near as the second-nearest so far.
        ball = (reach[active] + np.sqrt(d2[active].astype(float))) * (1 + SLACK)
        active = active[c.gaps[start[active], rank] <= ball]
        if not len(active):
            break
        other = c.neighbours[start[active], rank]
        fresh = (other != start[active]) & (other != known[active])
        rows, other = active[fresh], other[fresh]
        d = squared(vectors[rows], c.points[other])
        best = (d < d1[rows]) | ((d == d1[rows]) & (other < n1[rows]))
        better = ~best & ((d < d2[rows]) | ((d == d2[rows]) & (other < n2[rows])))
        top, next_ = rows[best], rows[better]
        n2[top], d2[top] = n1[top], d1[top]
        n1[top], d1[top] = other[best], d[best]
        n2[next_], d2[next_] = other[better], d[better]
    return n1, n2, d1, d2


def assign(vectors: np.ndarray, state: tuple[np.ndarray, ...] | None, c: Centroids) -> tuple[np.ndarray, ...]:
    """Move vectors to their nearest centroid; returns nearest, second, upper and lower bound.

    ``state`` is the result of the round before, None in the first round.
    """
    if state is None:
        first = np.zeros(len(vectors), np.int64)
        state = (first, np.minimum(first + 1, len(c.points) - 1), np.full(len(vectors), np.inf), np.zeros(len(vectors)))
    nearest, second, upper, lower = (a.copy() for a in state)
    # Any centroid but the nearest may have come closer by the largest move of the others.
    largest = np.argmax(c.moved)
    others = np.full(len(c.points), c.moved[largest])
    others[largest] = np.delete(c.moved, largest).max(initial=0.0)
    upper = (upper + c.moved[nearest]) * (1 + SLACK)
    lower = lower * (1 - SLACK) - others[nearest] * (1 + SLACK)
    if len(c.points) > 1:
        lower = np.maximum(lower, c.gaps[nearest, 1] * (1 - SLACK) - upper)
    unsure = np.flatnonzero(upper >= lower)
    upper[unsure] = np.sqrt(squared(vectors[unsure], c.points[nearest[unsure]]).astype(float)) * (1 + SLACK)
    unsure = unsure[upper[unsure] >= lower[unsure]]
    n1, n2, d1, d2 = search(vectors[unsure], nearest[unsure], second[unsure], c)
    nearest[unsure], second[unsure] = n1, n2
    upper[unsure], lower[unsure] = np.sqrt(d1.astype(float)), np.sqrt(d2.astype(float))
    return nearest, second, upper, lower


def _pass(centroids: Centroids, first: bool, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One round over batches of vectors; the last one returns clusters and exact distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, VECTORS_AT_ONCE):
                batch = whole.slice(at, VECTORS_AT_ONCE)
                flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
                vectors = flat.astype(np.int64).reshape(-1, centroids.points.shape[1])
                found = assign(vectors, None if first else tuple(batch[c].to_numpy() for c in STATE), centroids)
                if last:
                    columns = {"cluster": found[0].astype("i4"), "distance": squared(vectors, centroids.points[found[0]])}
                else:
                    columns = {"vector": batch["vector"], **dict(zip(STATE, found, strict=True))}
                    columns |= {c: columns[c].astype("i4") for c in ("nearest", "second")}
                yield pa.RecordBatch.from_pydict({"id": batch["id"], **columns})

    return run


def whole_vectors(table: DataFrame, key: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """id and vector, as floor(scale * x), of the rows with ``dimensions`` finite components."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    # Squared distances of larger components could overflow 64 bits.
    bound = 1 << (62 - dimensions.bit_length()) // 2
    fits = F.forall(x, lambda v: F.abs(v.cast("double") * scale) < bound)
    scaled = F.when(fits, F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int"))).otherwise(
        F.raise_error(F.lit(f"a scaled component reaches {bound}, too large for exact distances"))
    )
    return table.where((F.size(x) == dimensions) & finite).select(F.col(key).alias("id"), scaled.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id has the smallest digests, in that order."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = vectors.orderBy(digest, "vector").limit(clusters).select("vector").collect()
    return np.array([r["vector"] for r in chosen], np.int64)


def moved_centroids(state: DataFrame, points: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; those without vectors stay."""
    sums = [F.sum(F.col("vector")[i].cast("long")).cast("decimal(38,0)") for i in range(points.shape[1])]
    moved = points.copy()
    for row in state.groupBy("nearest").agg(F.count("*").alias("n"), F.array(*sums).alias("sums")).collect():
        moved[row["nearest"]] = [int(s) // row["n"] for s in row["sums"]]
    return moved


def cluster_vectors(
    table: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = 1,
    key: str = "vec_id",
    vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of the usable vectors of ``table``, and the final centroids.

    Vectors with other than ``dimensions`` components, or with a null or
    non-finite one, take no part.  Components become floor(scale * x).  After
    ``rounds`` rounds of assigning and moving, all vectors are assigned once
    more.  Returns id, cluster and distance (squared) for every vector; repeated
    rows are vectors of their own.  With fewer vectors than ``clusters``, each
    starts a cluster.  Components whose squared distances might not fit 64 bits
    raise an error.  Other columns of ``table`` are not read.
    """
    vectors = written(whole_vectors(table, key, vector, dimensions, scale), "vectors")
    points = first_centroids(vectors, clusters, seed)
    if not len(points):
        nothing = vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return nothing, points.reshape(0, dimensions)
    id_type = vectors.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, vector array<int>, " + ", ".join(map(" ".join, STATE.items()))
    centroids, state = Centroids.of(points), vectors
    for n in range(rounds):
        state = written(state.mapInArrow(_pass(centroids, n == 0, last=False), schema), "clusters")
        centroids = Centroids.of(moved_centroids(state, centroids.points), centroids.points)
    final = state.mapInArrow(_pass(centroids, rounds == 0, last=True), f"id {id_type}, cluster int, distance long")
    return final, centroids.points


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster, distances and a digest of the centroid for every usable embedding."""
    clustered, centroids = cluster_vectors(read_table(spark, base_dir, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, p.tolist())).encode()).hexdigest() for p in centroids]
    found = written(clustered, "embedding-clusters")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    digest = F.array(*map(F.lit, digests)).cast("array<string>")
    return found.join(F.broadcast(inertia), "cluster").select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        "cluster_inertia",
        F.lit(total).cast("long").alias("inertia"),
        F.get(digest, F.col("cluster")).alias("centroid_sha256"),
    )
