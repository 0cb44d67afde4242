"""Connected groups of a large set of links, found in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrpark.llm.common import written


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the given ones, one per node but the smallest of its group."""
    nodes, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = places[: len(left)], places[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(before, root):
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has columns a and b, in any direction and with repeats.  Returns
    (node, root), without the roots themselves.  Each pass points all
    neighbours of a node at its smallest one, first those above the node, then
    those below.  The number of passes grows with the logarithm of the longest
    chain; the minima are combined before each shuffle, and every pass is a
    written table, so a lost executor costs one pass.
    """
    a, b = F.col("a"), F.col("b")
    pairs = written(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        above = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a").where(b != F.col("m")).select("b", "m").toDF("a", "b")
        pairs = written(below.unionByName(least.toDF("a", "b")).distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.toDF("node", "root")
        state = now
