"""Shards of near-equal size that hold documents with similar metadata, by a k-d tree.

The documents are points in a space of metadata.  A node that should give k
shards is cut in two, at the weighted quantile of its widest dimension, until
each leaf is one shard.  The quantiles come from histograms summed in Spark and
refined around the cut.  Only node bounds and cuts, a few numbers per shard,
reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrpark.llm.common import read_table, written

CELLS = 4096
BINS = 2048
MAX_REFINEMENTS = 5
ROW_BYTES = 16


def with_metadata_point(documents: DataFrame) -> DataFrame:
    """Add array ``_point``: language, source and length, each on a scale of 0 to CELLS.

    Equal values share a cell.  A fraction made from the id spreads them inside
    it, so that a cut can pass through a language or source of any size.
    """
    spread = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40)) / float(1 << 40)).alias("spread")
    named = [F.crc32(F.coalesce(F.col(c).cast("string"), F.lit(""))) % CELLS for c in ("lang", "source")]
    length = F.least(F.floor(F.log2(F.col("size") + 1.0) * (CELLS / 40)), F.lit(CELLS - 1))
    return documents.withColumn("_point", F.array(*[(d + spread).cast("double") for d in (*named, length)]))


def lookup(values: list, kind: str) -> Column:
    """A constant array with one value per node; None gives null."""
    text = ",".join("" if v is None else repr(v) for v in values)
    return F.split(F.lit(text), ",").try_cast(f"array<{kind}>")


@dataclass
class Tree:
    """Nodes in the order they were made; node 0 is the root.

    Points whose value in dimension ``dim`` is below ``cut`` go on to node
    ``below``, others to ``beyond``.  An uncut node leads to itself.  A node
    stands for ``shards`` shards from number ``first``.
    """

    shards: list[int]
    first: list[int] = field(default_factory=lambda: [0])
    dim: list[int] = field(default_factory=lambda: [0])
    cut: list[float] = field(default_factory=lambda: [float("inf")])
    below: list[int] = field(default_factory=lambda: [0])
    beyond: list[int] = field(default_factory=lambda: [0])
    depth: int = 0

    def split(self, node: int, dim: int, cut: float) -> None:
        """Cut a node in two, each with half of its shards."""
        left, made = self.shards[node] // 2, len(self.first)
        self.dim[node], self.cut[node], self.below[node], self.beyond[node] = dim, cut, made, made + 1
        self.shards += [left, self.shards[node] - left]
        self.first += [self.first[node], self.first[node] + left]
        self.dim += [0, 0]
        self.cut += [float("inf")] * 2
        self.below += [made, made + 1]
        self.beyond += [made, made + 1]

    def leaf(self) -> Column:
        """The node in which ``_point`` ends up, found from the root down in one expression."""
        dim, cut = lookup(self.dim, "int"), lookup(self.cut, "double")
        below, beyond = lookup(self.below, "int"), lookup(self.beyond, "int")

        def step(node: Column, _: Column) -> Column:
            low = F.get("_point", F.get(dim, node)) < F.get(cut, node)
            return F.when(low, F.get(below, node)).otherwise(F.get(beyond, node))

        return F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), step)


def find_cuts(placed: DataFrame, n_nodes: int, wanted: dict[int, tuple[int, float, float, float]]) -> dict[int, float]:
    """Where to cut each node: {node: (dimension, low, high, size to the left)} gives {node: cut}.

    Each pass sums sizes in BINS bins between the bounds, and in one bin on
    either side of them.  It goes on inside the bin that holds the cut, until
    that bin holds a single document or too little to matter.
    """
    cuts: dict[int, float] = {}
    for _ in range(MAX_REFINEMENTS):
        if not wanted:
            break
        columns = zip(*[wanted.get(node, (None,) * 4) for node in range(n_nodes)])
        kinds = ("int", "double", "double", "double")
        dim, low, high, left = (F.get(lookup(list(c), kind), F.col("_node")) for c, kind in zip(columns, kinds))
        bin_number = F.floor((F.get("_point", dim) - low) / (high - low) * BINS)
        crossing = (
            placed.withColumn("bin", F.when(low.isNotNull(), F.greatest(F.lit(-1), F.least(F.lit(BINS), bin_number))))
            .groupBy("_node", "bin")
            .agg(F.sum("size").alias("own"), F.count("*").alias("n"))
            .withColumn("upto", F.sum("own").over(Window.partitionBy("_node").orderBy("bin")))
            .where((F.col("upto") >= left) & (F.col("upto") - F.col("own") < left))
            .collect()
        )
        finer = {}
        for row in crossing:
            dim_of, start, stop, size_left = wanted[row["_node"]]
            width = (stop - start) / BINS
            start += row["bin"] * width
            before = row["upto"] - row["own"]
            cuts[row["_node"]] = start if 2 * (size_left - before) < row["own"] else start + width
            if row["n"] > 1 and row["own"] > size_left / 1000 and width > 1e-9:
                finer[row["_node"]] = (dim_of, start, start + width, size_left)
        wanted = finer
    return cuts


def fit_shards(points: DataFrame, target_bytes: float | None = None, n_shards: int | None = None) -> Tree:
    """The tree that splits the points into shards of near-equal size.

    Give the number of shards, or the size that a shard should have.
    """
    points = written(points, "shard-points")
    if not n_shards:
        n_shards = max(1, ceil((points.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    tree, grown = Tree([n_shards]), 0
    while any(k > 1 for k in tree.shards[grown:]):
        placed = points.withColumn("_node", tree.leaf())
        spans = [F.struct(F.min(F.get("_point", F.lit(i))), F.max(F.get("_point", F.lit(i)))) for i in range(3)]
        wanted = {}
        for node in placed.groupBy("_node").agg(F.sum("size").alias("size"), F.array(*spans).alias("spans")).collect():
            k = tree.shards[node["_node"]]
            if k > 1:
                widths = [high - low for low, high in node["spans"]]
                dim = widths.index(max(widths))
                low, high = node["spans"][dim]
                wanted[node["_node"]] = (dim, low, high + 1e-6, node["size"] * (k // 2) / k)
        # Nodes without documents are not cut; their shards stay empty.
        grown = len(tree.first)
        for node, cut in sorted(find_cuts(placed, grown, wanted).items()):
            tree.split(node, wanted[node][0], cut)
        tree.depth += 1
    return tree


def assign_shards(
    documents: DataFrame,
    target_bytes: float | None = None,
    n_shards: int | None = None,
    text: str = "text",
    order: Sequence[str] = ("doc_id", "size"),
) -> DataFrame:
    """Add size (UTF-8 bytes of the text plus a fixed cost per row), shard and slot to ``documents``.

    Slots number the documents of a shard from 0 by the columns ``order``.  Null texts have
    no bytes; null metadata counts as empty.  An empty table gives no rows.
    """
    sized = documents.withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES)
    pointed = with_metadata_point(sized)
    tree = fit_shards(pointed.select("size", "_point"), target_bytes, n_shards)
    in_shard = Window.partitionBy("shard").orderBy(*order)
    return (
        pointed.withColumn("shard", F.get(lookup(tree.first, "int"), tree.leaf()))
        .withColumn("slot", (F.row_number().over(in_shard) - 1).cast("long"))
        .drop("_point")
    )


def document_shards(spark: SparkSession, base_dir: str, n_shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with shards near-equal in bytes."""
    documents = read_table(spark, base_dir, "documents")
    slim = documents.select(
        "doc_id", "lang", "source", F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"), "text"
    )
    return assign_shards(slim, n_shards=n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
