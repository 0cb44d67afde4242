"""Near-duplicate documents by SimHash, linked through a self-join of binary tries.

A fingerprint has a bit for every bit position of the shingle hashes: 1 if over
half of the hashes have it set.  Documents whose fingerprints differ in a few
bits are near copies.

The distinct fingerprints form a binary trie.  The join walks pairs of trie
nodes from the top, adds up the bits in which the two paths differ, and drops
a pair as soon as these exceed the allowed distance.  Spark cuts the trie at a
depth where a node holds a bounded number of fingerprints on average, and splits
the nodes that hold more into parts.  Each pair of parts whose nodes are still
within the distance is one unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.llm.common import read_table, words_of, written
from mrpark.llm.links import smallest_reachable, spanning_links

HASH_SEED = 42
NODE_FINGERPRINTS = 1 << 15
# Below this size two nodes are compared fingerprint by fingerprint.
LEAF_FINGERPRINTS = 96
HASHES_AT_ONCE = 1 << 17
LINKS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of all word shingles of a text, repeats included.

    A to Z are lower-cased.  A text with fewer words than a shingle gives one
    shingle of all its words; a text without words has fingerprint 0.
    """
    words = [w for w in words_of(text)]
    if not words:
        return 0
    joined = b" ".join(words).lower()
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate([[0], ends[: n - 1]]).tolist()
    stops = (ends[-n:] - 1).tolist()
    hash_of, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE], stops[at : at + HASHES_AT_ONCE], strict=True)
        hashes = np.array([hash_of(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def with_fingerprint(documents: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """Add long column ``fingerprint``, the 64 bits of the SimHash of each whole text."""

    def hashed(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    hashed.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return documents.withColumn("fingerprint", F.pandas_udf(hashed, "long")(F.col(text)))


def trie_links(a: np.ndarray, b: np.ndarray, bit: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs from two sorted trie nodes that differ in at most ``budget`` of the undecided bits.

    ``bit`` is the highest bit not yet decided by the nodes' paths; the caller
    has taken the bits in which the paths differ off the budget.  Comparing a
    node with itself gives each pair once or twice.
    """
    if not len(a) or not len(b):
        return
    if bit < 0 or (len(a) <= LEAF_FINGERPRINTS and len(b) <= LEAF_FINGERPRINTS):
        undecided = np.uint64((1 << (bit + 1)) - 1)
        near = np.bitwise_count((a[:, None] ^ b[None, :]) & undecided) <= budget
        rows, cols = np.nonzero(near)
        if len(rows):
            yield a[rows], b[cols]
        return
    middle = np.uint64(1 << bit)
    cut_a = int(np.searchsorted(a & (middle | (middle - np.uint64(1))), middle))
    if a is b:
        low, high = a[:cut_a], a[cut_a:]
        yield from trie_links(low, low, bit - 1, budget)
        yield from trie_links(high, high, bit - 1, budget)
        if budget:
            yield from trie_links(low, high, bit - 1, budget - 1)
        return
    cut_b = int(np.searchsorted(b & (middle | (middle - np.uint64(1))), middle))
    yield from trie_links(a[:cut_a], b[:cut_b], bit - 1, budget)
    yield from trie_links(a[cut_a:], b[cut_b:], bit - 1, budget)
    if budget:
        yield from trie_links(a[:cut_a], b[cut_b:], bit - 1, budget - 1)
        yield from trie_links(a[cut_a:], b[:cut_b], bit - 1, budget - 1)


def node_pair_links(a: np.ndarray, b: np.ndarray, depth: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two nodes at ``depth``, thinned to the fewest that connect the same fingerprints."""
    differing = int(np.bitwise_count((a[0] ^ b[0]) >> np.uint64(64 - depth))) if depth else 0
    left, right, size = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], 0
    for x, y in trie_links(a, b, 63 - depth, distance - differing):
        other = x != y
        left.append(x[other])
        right.append(y[other])
        size += len(left[-1])
        if size >= LINKS_AT_ONCE:
            x, y = spanning_links(np.concatenate(left), np.concatenate(right))
            left, right, size = [x], [y], 0
    return spanning_links(np.concatenate(left), np.concatenate(right))


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits of each other.

    Any two fingerprints within the distance end up in one connected group;
    of a dense group only a spanning set of links is returned.
    """
    distinct = written(fingerprints.select("fingerprint").distinct(), "fingerprints")
    depth = max(0, ceil(log2(max(1, distinct.count()) / NODE_FINGERPRINTS)))
    masks = [sum(1 << i for i in c) for n in range(min(depth, distance) + 1) for c in combinations(range(depth), n)]
    node = F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
    placed = distinct.withColumn("node", node)
    # Near copies share their upper bits, so one node can hold far more than the average.
    parts = F.ceil(F.count("*") / (2 * NODE_FINGERPRINTS)).alias("parts")
    crowded = placed.groupBy("node").agg(parts).where("parts > 1")
    part = F.coalesce(F.pmod(F.xxhash64("fingerprint"), "parts"), F.lit(0)).alias("part")
    nodes = written(
        placed.join(crowded, "node", "left")
        .groupBy("node", part)
        .agg(F.collect_list("fingerprint").alias("members")),
        "trie-nodes",
    )
    partner = F.explode(F.array(*[F.lit(m).cast("long") for m in masks]))
    pairs = (
        nodes.select("node").distinct()
        .select("node", partner.alias("mask"))
        .select("node", F.col("node").bitwiseXOR(F.col("mask")).alias("other"))
        .where("other >= node")
        .join(nodes.toDF("node", "part", "a"), "node")
        .join(nodes.toDF("other", "other_part", "b"), "other")
        .where("other > node or other_part >= part")
        .groupBy("node", "part", "other", "other_part")
    )

    def join(pair: pd.DataFrame) -> pd.DataFrame:
        a = np.sort(np.asarray(pair["a"][0], np.int64).view(np.uint64))
        same = pair["node"][0] == pair["other"][0] and pair["part"][0] == pair["other_part"][0]
        b = a if same else np.sort(np.asarray(pair["b"][0], np.int64).view(np.uint64))
        x, y = node_pair_links(a, b, depth, distance)
        return pd.DataFrame({"a": x.view(np.int64), "b": y.view(np.int64)})

    return pairs.applyInPandas(join, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """Replace ``text`` by fingerprint, group_id and component_id for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and all that can be reached over links form a group.  group_id names the
    group; component_id is its smallest doc_id.  Null and empty texts have
    fingerprint 0 and are linked like others; a row without doc_id can link
    documents but gives no component_id.  Columns of these names are replaced,
    others stay.
    """
    hashed = written(with_fingerprint(documents.drop("group_id", "component_id"), shingle_words).drop("text"), "simhash")
    roots = smallest_reachable(fingerprint_links(hashed, distance)).toDF("fingerprint", "root")
    first = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = first.join(roots, "fingerprint", "left").withColumn("group_id", F.coalesce("root", "fingerprint"))
    groups = written(rooted.drop("root"), "simhash-groups")
    smallest = groups.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    return hashed.join(groups.drop("first_id").join(smallest, "group_id"), "fingerprint")


def keep_one_per_group(documents: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """Of each group of near-duplicates only the document with the smallest doc_id.

    Rows are told apart by id and text, so a repeated row stays once, and a
    repeated id with another text is judged on its own.
    """
    # The id itself with a hash of the text: only rows that share the id could be mistaken for each other.
    keyed = documents.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = near_duplicate_groups(keyed.select("doc_id", "text", "_row"), shingle_words, distance)
    order = F.struct(F.isnull("doc_id"), "doc_id", "_row")
    chosen = groups.groupBy("group_id").agg(F.min_by("_row", order).alias("_row")).select("_row")
    return keyed.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def document_near_duplicates(
    spark: SparkSession, base_dir: str, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(documents, shingle_words, distance)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
