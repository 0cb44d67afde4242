"""Documents with nearly the same word shingles, joined through prefix filters under several orders.

Put the shingles of all documents in one order, any order.  Two sets whose
Jaccard similarity reaches a threshold then share one of their first shingles,
and how many count as first follows from the size of a set.  That holds under
each order by itself, so a pair must pass the filter of every order before its
sets are compared.

1. Equal sets become one.
2. The first order is by hash.  It needs no statistics, so only the front part of
   each set is counted over all documents.  A set that shares too little of it
   with any other has no partner and leaves.
3. The other orders go from rare to frequent shingles and break ties by
   different hashes.  Very common passages come last and hardly ever count.
4. Each set is compared with one likely partner, the set with the fewest shingles
   of its own, which joins even a large group of copies by one link each.
5. Between the groups so far, all pairs that pass every filter are compared.
   Shingles that no other set has bound the similarity from above, so a set that
   could not reach the threshold with any partner is not paired at all.
6. Many near copies of one text share nearly all shingles, so common shingles say
   little about which of them are similar.  There, sets are described by how they
   differ from one set in their middle, and looked up by common differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrpark.llm.common import MIX, read_table, shingle_hashes, word_hashes, written
from mrpark.llm.links import smallest_reachable

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Share of all shingles in the front part of the order by hash.
FRONT_SHARE = 0.3
# Orders from rare to frequent shingles.
ORDERS = 3
# Bits of a hash by which the front filter tells shingles apart.  Equal bits by
# chance only let a set pass, and shorter values take less room in the shuffle.
FRONT_BITS = 48
# Shingles that more sets have among their first are looked up by differences.
CROWDED_SETS = 20
# 64-bit numbers in the sketch of a set.
SKETCH_LONGS = 16
_SECOND_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a text, A to Z lower-cased."""
    if not text:
        return np.zeros(0, np.uint64)
    hashes = np.sort(shingle_hashes(word_hashes(text.encode("utf-8", "replace").lower()), shingle_words))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def set_key(hashes: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set."""
    first = ((hashes ^ (hashes >> np.uint64(32))) * MIX).sum(dtype=np.uint64)
    second = ((hashes ^ (hashes >> np.uint64(27))) * _SECOND_MIX).sum(dtype=np.uint64)
    return int(first.view(np.int64)), int(second.view(np.int64))


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """For each of 1,024 ranges of hashes, one bit: whether the set has an odd number there.

    A shingle that only one of two sets has flips one bit, so sketches differ in
    at most as many bits as the sets differ in shingles.
    """
    bits = 64 * SKETCH_LONGS
    places = (hashes >> np.uint64(65 - bits.bit_length())).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1).view(np.int64)


def spare(n: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """How many shingles of a set of ``n`` a linked set may lack."""
    return (n * (100 - percent) - n * (100 - percent) % 100) / 100


def hashed_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, set size n and set key (k1, k2) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch["text"].to_pylist()]
            k1, k2 = np.array([set_key(s) for s in sets], np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n": pa.array(map(len, sets), pa.int64()), "k1": k1, "k2": k2})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n long, k1 long, k2 long")


def batch_fronts(texts: list[str | None], shingle_words: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(shingle, set, in a set, score) for the front parts of a batch of texts.

    Shingles of several sets in the batch are known to be shared: they have one
    row without a set, and each set's score counts them.  A shingle of one set
    has a row with score 0.  One more row per set, under its own key, has the
    score: the shared shingles so far less those it needs to have a partner.
    """
    limit = np.uint64(int(FRONT_SHARE * (1 << 64)))
    sets = {set_key(s)[0]: s for s in (shingle_set(t, shingle_words) for t in texts) if len(s)}
    spares = [int(spare(len(s), percent)) for s in sets.values()]
    # Sets with few shingles below the limit go on by hash until enough count as first.
    cleared = np.uint64(64 - FRONT_BITS)
    fronts = [s[: max(np.searchsorted(s, limit), m + 1)] >> cleared << cleared for s, m in zip(sets.values(), spares, strict=True)]
    sizes = np.array(list(map(len, fronts)), np.int64)
    keys, owner = np.array(list(sets), np.int64), np.repeat(np.arange(len(fronts)), sizes)
    shingles, first, place, count = np.unique(
        np.concatenate([np.zeros(0, np.uint64), *fronts]), return_index=True, return_inverse=True, return_counts=True
    )
    single = count == 1
    known = np.bincount(owner[~single[place]], minlength=len(fronts))
    owners = np.where(single, keys[owner[first]], 0) if len(keys) else keys
    return (
        np.concatenate([shingles.view(np.int64), keys]),
        np.concatenate([owners, keys]),
        np.concatenate([single, np.ones(len(keys), np.bool_)]),
        np.concatenate([np.zeros(len(shingles), np.int32), (known - (sizes - np.array(spares, np.int64))).astype(np.int32)]),
    )


def keys_with_shared_front(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """k1 of the sets that share enough of their front part with others to have a partner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sets, in_set, score = batch_fronts(batch["text"].to_pylist(), shingle_words, percent)
            yield pa.RecordBatch.from_pydict({"shingle": shingles, "k1": pa.array(sets, mask=~in_set), "score": score})

    # A batch sends each shingle once, so even the most frequent one has few rows.
    same = Window.partitionBy("shingle")
    elsewhere = (F.min("k1").over(same) != F.max("k1").over(same)) | (F.count("*").over(same) > F.count("k1").over(same))
    rows = documents.where("doc_id is not null").select("text").mapInArrow(run, "shingle long, k1 long, score int")
    scored = rows.select("shingle", "k1", (F.col("score") + F.coalesce(elsewhere, F.lit(False)).cast("int")).alias("score"))
    counted = scored.where("k1 is not null and (score != 0 or shingle = k1)").groupBy("k1").agg(F.sum("score").alias("score"))
    return counted.where("score >= 0").select("k1")


def full_sets(documents: DataFrame, chosen: DataFrame, shingle_words: int) -> DataFrame:
    """node, n, sketch and all shingles, as 56 bits of their hashes, of the chosen sets, read again from one document each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch["text"].to_pylist()]
            # Another row may have the same doc_id and another text.
            keys = zip(batch["k1"].to_pylist(), batch["k2"].to_pylist(), strict=True)
            same = [set_key(s) == k for s, k in zip(sets, keys, strict=True)]
            sets = [s for s, is_same in zip(sets, same, strict=True) if is_same]
            kept = [(s >> np.uint64(8)).view(np.int64) for s in sets]
            sketches = pa.array(map(parity_sketch, sets), pa.list_(pa.int64()))
            nodes = batch["node"].filter(pa.array(same, pa.bool_()))
            columns = [nodes, pa.array(map(len, kept), pa.int64()), sketches, pa.array(kept, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "n", "sketch", "shingles"])

    wanted = chosen.select(F.col("first_id").alias("doc_id"), "node", "k1", "k2")
    texts = documents.select("doc_id", "text").join(wanted, "doc_id").select("text", "node", "k1", "k2")
    return texts.mapInArrow(run, "node long, n long, sketch array<long>, shingles array<long>")


def ranked_shingle(shingle: Column, n_sets: Column) -> Column:
    """One number for a shingle: how frequent it is in the top byte, its 56 bits below."""
    frequency = F.least(F.floor(4 * F.log2(n_sets)), F.lit(127)).cast("long")
    return F.shiftleft(frequency, 56).bitwiseOR(shingle)


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Per set: n, shared, own and, for each order from rare to frequent, its first shingles.

    ``shared`` has the shingles that other sets have too, ``own`` counts the rest.
    The latter come first in every order and match nothing, so they are counted
    but not kept.  Sets with no others among their first have no row.
    """
    shingles = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    frequent = shingles.groupBy("shingle").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    ranked = shingles.join(frequent, "shingle").select("node", "n", ranked_shingle(F.col("shingle"), F.col("n_sets")).alias("shingle"))
    found = ranked.groupBy("node", "n").agg(F.collect_set("shingle").alias("shared"))
    own = F.col("n") - F.size("shared")
    length = (spare(F.col("n"), percent) + 1 - own).cast("int")

    def prefix(order: int) -> Column:
        placed = F.transform("shared", lambda s: F.struct(F.shiftright(s, 56), F.xxhash64(s, F.lit(order)), s.alias("shingle")))
        return F.transform(F.slice(F.sort_array(placed), F.lit(1), length), lambda s: s["shingle"])

    first = [prefix(i).alias(f"prefix{i}") for i in range(ORDERS)]
    return found.where(length > 0).select("node", "n", own.alias("own"), "shared", *first)


def with_both_sides(pairs: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs (a, b) with the named columns of a's set in struct x and of b's in struct y."""
    side = F.struct(*columns)
    return pairs.join(sets.select(F.col("node").alias("b"), side.alias("y")), "b").join(sets.select(F.col("node").alias("a"), side.alias("x")), "a")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that share a first shingle under every order and whose sets are similar enough.

    Only pairs that pass all orders have their sets brought together.
    """
    others = [f"prefix{i}" for i in range(1, ORDERS)]
    passed = with_both_sides(written(pairs, "set-pairs"), sets, others)
    for p in others:
        passed = passed.where(F.arrays_overlap(f"x.{p}", f"y.{p}"))
    both = with_both_sides(written(passed.select("a", "b"), "set-candidates"), sets, ["n", "shared"])
    common = F.size(F.array_intersect("x.shared", "y.shared"))
    return both.where(common * 100 >= (F.col("x.n") + F.col("y.n") - common) * percent).select("a", "b")


def likely_partners(postings: DataFrame) -> DataFrame:
    """One pair (a, b) for each set: of the sets that stand for its lists, the one that stands for most."""
    hub = F.min_by("node", F.struct(F.col("own") / F.col("n"), "node"))
    hubs = postings.groupBy("shingle").agg(hub.alias("b"))
    met = postings.join(hubs, "shingle").where("node != b").groupBy(F.col("node").alias("a"), "b").count()
    return met.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def sets_around_centers(members: DataFrame, first: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` (center, node, root) with how each set differs from the shared shingles of its center.

    Two sets differ in their own shingles and in those differences from the center
    that only one of them has.  With d common differences they are similar enough
    exactly if their ``excess`` adds up to 2 * (100 + percent) * d at most.
    """
    middle = first.select(F.col("node").alias("center"), F.col("shared").alias("middle"))
    both = members.join(first.select("node", "n", "own", "shared"), "node").join(middle, "center")
    differing = F.sort_array(F.concat(F.array_except("shared", "middle"), F.array_except("middle", "shared")))
    found = both.select("center", "node", "root", "n", "own", differing.alias("differing"))
    excess = (100 + percent) * (F.size("differing") + F.col("own")) - (100 - percent) * F.col("n")
    return found.withColumn("excess", excess).join(sets.select("node", "sketch"), "node")


def pairs_around_centers(around: DataFrame, percent: int) -> DataFrame:
    """Pairs in different groups that connect all similar sets with the same center.

    Similar sets without a common difference are both similar to the set with the
    least excess, so one pair with that set is enough for each.  The others are
    looked up by their first differences, as many as their size makes necessary.
    """
    groups = around.groupBy("center", "root").agg(
        F.count("*").alias("size"), F.max("n").alias("most"), F.min(F.struct("excess", "node", "root")).alias("nearest")
    )
    centers = groups.groupBy("center").agg(
        F.max_by("root", F.struct("size", "root")).alias("largest"), F.max("most").alias("most"), F.min("nearest").alias("nearest")
    )
    placed = around.join(centers, "center")
    plain = placed.where("root != nearest.root and excess + nearest.excess <= 0").select(F.col("node").alias("a"), F.col("nearest.node").alias("b"))

    common = F.greatest(F.lit(1), F.ceil((F.col("excess") - (100 - percent) * F.col("most")) / (100 + percent)))
    length = F.greatest(F.lit(0), F.size("differing") + 1 - common).cast("int")
    side = F.struct("node", "root", "n", "excess", F.size("differing").alias("differences"), "sketch")
    lookups = placed.select("center", (F.col("root") != F.col("largest")).alias("searches"), side.alias("x"), F.explode(F.slice("differing", F.lit(1), length)).alias("shingle"))
    others = lookups.select("center", "shingle", F.col("x").alias("y"))
    flipped = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
    met = (
        lookups.where("searches")
        .join(others, ["center", "shingle"])
        .where("x.root != y.root")
        .where(F.col("x.excess") + F.col("y.excess") <= 2 * (100 + percent) * F.least("x.differences", "y.differences"))
        .where(flipped * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent))
    )
    return plain.unionByName(met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def pairs_between_groups(postings: DataFrame, roots: DataFrame, first: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that share a shingle and could be similar enough.

    They connect all similar sets.  In each list only the sets outside its largest
    group look for partners.  Similar sets differ in few shingles, at least in those
    that no other set has.  Lists of many sets are gathered by the set that stands
    for them, and their sets are paired by common differences from it.
    """
    placed = postings.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = placed.groupBy("shingle", "root").agg(
        F.count("*").alias("size"), F.min("own").alias("own"), F.min(F.struct(F.col("own") / F.col("n"), "node")).alias("hub")
    )
    lists = groups.groupBy("shingle").agg(
        F.max_by("root", F.struct("size", "root")).alias("largest"),
        F.min("own").alias("least"),
        F.count("*").alias("groups"),
        F.sum("size").alias("size"),
        F.min("hub")["node"].alias("center"),
    )
    lists = written(lists.where("groups > 1"), "shared-shingle-lists")

    def may_differ(n: Column, apart: Column) -> Column:
        return apart * percent <= n * (100 - percent)

    searching = (
        placed.join(lists.where(F.col("size") <= CROWDED_SETS).drop("size"), "shingle")
        .where((F.col("root") != F.col("largest")) & may_differ(F.col("n"), F.col("own") + F.col("least")))
        .select("shingle", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("own").alias("own_a"), F.col("root").alias("root_a"))
    )
    close = may_differ(F.least("n", "n_a"), F.greatest(F.col("own") + F.col("own_a"), F.abs(F.col("n") - F.col("n_a"))))
    met = searching.join(placed, "shingle").where((F.col("root") != F.col("root_a")) & close).select("a", F.col("node").alias("b"))

    crowded = lists.where(F.col("size") > CROWDED_SETS).select("shingle", "center")
    members = placed.join(crowded, "shingle").select("center", "node", "root").distinct()
    around = written(sets_around_centers(members, first, sets, percent), "sets-around-centers")
    pairs = met.unionByName(pairs_around_centers(around, percent))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def set_links(sets: DataFrame, percent: int) -> DataFrame:
    """node and root of every set that is connected with a smaller one by links between similar sets."""
    first = written(prefixes(sets, percent), "shingle-prefixes")
    postings = written(first.select("node", "n", "own", F.explode("prefix0").alias("shingle")), "shingle-lists")
    links = written(similar_pairs(likely_partners(postings), first, percent), "similar-sets")
    rest = pairs_between_groups(postings, smallest_reachable(links), first, sets, percent)
    return smallest_reachable(links.unionByName(similar_pairs(rest, first, percent)))


def near_equal_sets(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``documents``.

    Two documents are linked if their sets of distinct word shingles have a
    Jaccard similarity of at least ``percent``; component_id is the smallest
    doc_id that can be reached over links.  Texts shorter than a shingle give
    one shingle of all their words.  Null texts and texts without words have no
    shingles and are linked with nothing.  A row without doc_id is linked with
    nothing and has no component_id.  Other columns are not read.
    """
    hashed = written(hashed_sets(documents, shingle_words), "shingle-set-keys")
    distinct = hashed.where("n > 0 and doc_id is not null").groupBy("n", "k1", "k2").agg(F.min("doc_id").alias("first_id"))
    sets = written(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    chosen = sets.join(keys_with_shared_front(documents, shingle_words, percent), "k1", "left_semi")
    roots = set_links(written(full_sets(documents, chosen, shingle_words), "shingle-sets"), percent)
    rooted = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("n", "k1", "k2", "component_id")
    found = hashed.join(named, ["n", "k1", "k2"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def document_shingle_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and group of near-equal documents for every document."""
    return near_equal_sets(read_table(spark, base_dir, "documents"))
