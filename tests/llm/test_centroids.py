"""Clustering against plain k-means in Python integers; all vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from mrpark.llm.centroids import Centroids, assign, cluster_vectors, embedding_clusters


def plain_clusters(rows: list, clusters: int = 16, rounds: int = 3, dimensions: int = 64):
    """(id, cluster, squared distance) of every usable row, and the final centroids."""
    kept = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    digest = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:clusters]]
    for n in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]
        if n == rounds:
            return [(i, k, d) for (i, _), (d, k) in zip(kept, found)], centroids
        for k in range(len(centroids)):
            own = [v for (_, v), (_, place) in zip(kept, found) if place == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]


def made_up_vectors(rng: random.Random) -> list:
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(9)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.4))) for x in rng.choice(centres)]) for i in range(500)]
    coarse = [(500 + i, [float(rng.choice([0, 1])) if j < 3 else 0.0 for j in range(64)]) for i in range(200)]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [math.nan] * 64), (904, [math.inf] + [0.0] * 63), (905, [None] * 64)]
    return rows + coarse + odd + [rows[3], rows[3]]


def test_clusters_equal_plain_k_means_with_ties_and_repeats(spark, tmp_path):
    rows = made_up_vectors(random.Random(5))
    table = spark.createDataFrame([(i, v, "kept") for i, v in rows], "vec_id long, embedding array<float>, cluster string")
    expected, centroids = plain_clusters(rows)
    found, points = cluster_vectors(table)
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert points.tolist() == centroids

    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    inertia = Counter()
    for _, k, d in expected:
        inertia[k] += d
    for row in embedding_clusters(spark, str(tmp_path)).collect():
        assert row["cluster_inertia"] == inertia[row["cluster"]] and row["inertia"] == sum(inertia.values())
        text = ",".join(map(str, centroids[row["cluster"]]))
        assert row["centroid_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_few_or_no_vectors_and_components_too_large(spark):
    schema = "vec_id long, embedding array<double>"
    few = [(i, [float(i)] * 64) for i in range(3)]
    found, points = cluster_vectors(spark.createDataFrame(few, schema))
    assert Counter(map(tuple, found.collect())) == Counter(plain_clusters(few)[0]) and len(points) == 3
    assert cluster_vectors(spark.createDataFrame([], schema))[0].collect() == []
    with pytest.raises(Exception, match="too large for exact distances"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], schema))


def test_remembered_bounds_never_change_the_nearest_centroid():
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(size=(4000, 3)) * 6).astype(np.int64)
    points, before, state = vectors[:40].copy(), None, None
    for _ in range(12):
        centroids = Centroids.of(points, before)
        state = assign(vectors, state, centroids)
        apart = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
        assert np.array_equal(state[0], apart.argmin(axis=1))
        before = points
        points = points + rng.integers(-1, 2, points.shape) * (rng.random((len(points), 1)) < 0.4)
