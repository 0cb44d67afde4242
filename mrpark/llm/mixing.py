"""Mixing sources to target weights along a training curriculum.

Each source has a weight schedule over training progress (0 to 1).  The area
under it sets the source's share of all words.  Laid end to end in a fixed
random order, and repeated as often as needed, the documents of a source cover
its demand; the schedule's running area, inverted, tells at which progress each
copy is due.  Sorting copies by that position gives the training order, in
which the mix of sources changes as scheduled.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrpark.llm.common import read_table, word_count, written

ROWS_PER_BUCKET = 5_000
MAX_REPEATS = 3.0
# Weights by source, in turn, and the two shapes of schedule they come in: the
# heaviest kind of source fades over the course of training, the others grow.
CYCLE_WEIGHTS = (5.0, 2.0, 1.0)
FADING, GROWING = (1.5, 1.0, 0.5), (0.5, 1.0, 1.5)


def cycled_schedules(sources: DataFrame) -> DataFrame:
    """Schedules for sources in code point order, null last: column ``weights`` at even steps of progress."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(CYCLE_WEIGHTS)
    curves = [
        F.array(*[F.lit(weight * part) for part in (GROWING if i else FADING)])
        for i, weight in enumerate(CYCLE_WEIGHTS)
    ]
    return sources.select("source", F.element_at(F.array(*curves), (turn + 1).cast("int")).alias("weights"))


def source_targets(totals: DataFrame, schedules: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, at most ``max_repeats`` times its size.

    ``totals`` has source, source_size and n_rows, one row per source.  All
    sources together give as many words as they hold.  What a source cannot
    give is shared among the others by weight.  Adds ``area``, the running
    share of demand at each step of the schedule.
    """
    steps = F.size("weights") - 1
    running = F.transform(
        F.sequence(F.lit(0), steps),
        lambda i: F.aggregate(
            F.slice("weights", 1, i + 1),
            F.struct((-F.get("weights", F.lit(0))).alias("area"), F.get("weights", F.lit(0)).alias("last")),
            lambda s, w: F.struct((s["area"] + (s["last"] + w) / 2).alias("area"), w.alias("last")),
            lambda s: s["area"],
        ),
    )
    weighed = (
        totals.join(schedules, totals["source"].eqNullSafe(schedules["source"]))
        .drop(schedules["source"])
        .withColumn("running", running)
        .withColumn("weight", F.element_at("running", -1) / steps)
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("fullness", F.try_divide("cap", "weight"))
    )
    # One row per source: sources fill up in this order as the level rises.
    order = Window.orderBy(F.col("fullness").asc_nulls_last(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", F.try_divide(rest, F.sum("weight").over(onward)))
    level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return levels.select(
        "source",
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_id"),
        "source_size",
        "n_rows",
        F.least("cap", level * F.col("weight")).alias("target"),
        "weights",
        F.transform("running", lambda a: F.coalesce(F.try_divide(a, F.element_at("running", -1)), F.lit(0.0))).alias(
            "area"
        ),
    )


def due_position(share: Column) -> Column:
    """Progress at which the source's running demand reaches ``share`` of its total."""
    step = F.greatest(F.size(F.filter("area", lambda a: a <= share)), F.lit(1))
    step = F.least(step, F.size("area") - 1)
    first, last = F.get("weights", step - 1), F.get("weights", step)
    spacing = F.size("area") - 1
    missing = (share - F.get("area", step - 1)) * _full_area()
    root = F.sqrt(F.greatest(first * first + 2 * (last - first) * missing, F.lit(0.0)))
    inside = F.coalesce(F.try_divide(2 * missing, first + root), F.lit(0.0))
    return (step - 1 + inside) / spacing


def _full_area() -> Column:
    """Area under the schedule, with steps of length 1."""
    halves = F.get("weights", F.lit(0)) + F.element_at("weights", -1)
    return F.aggregate("weights", F.lit(0.0), lambda total, w: total + w) - halves / 2


def mix_documents(documents: DataFrame, schedules: DataFrame | None = None) -> DataFrame:
    """Add the mix to ``documents``, which must have doc_id, source and ``size`` (words).

    Added columns: source_size, target (of the document's source) and
    ``positions``, one training position for each time the document is taken.
    A copy is taken if its middle lies within the target, so a source misses
    its target by less than its largest document.  The order inside a source
    depends on ids only, so reruns agree.  Null sources form a source of their
    own; documents without words take no part in the balance.
    """
    totals = written(
        documents.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows")), "mix-totals"
    )
    schedules = cycled_schedules(totals) if schedules is None else schedules
    targets = written(source_targets(totals, schedules), "mix-targets").withColumnRenamed("source", "_source")
    order = F.xxhash64("doc_id")
    placed = (
        documents.join(targets, documents["source"].eqNullSafe(targets["_source"]))
        .drop("_source")
        .withColumn("_order", order)
        .withColumn("_bucket", F.pmod("_order", F.ceil(F.col("n_rows") / ROWS_PER_BUCKET)))
    )
    # A large source is many buckets: totals per bucket first, then sums inside.
    sizes = placed.groupBy("source_id", "_bucket").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(
        sizes.select("source_id", "_bucket", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset")),
        "mix-offsets",
    )
    inside = (
        Window.partitionBy("source_id", "_bucket")
        .orderBy("_order", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    middle = F.col("_offset") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    copies = F.ceil(F.try_divide(F.col("target") - F.col("_middle"), F.col("source_size")))

    def due(copy: Column) -> Column:
        return due_position(F.try_divide(copy * F.col("source_size") + F.col("_middle"), "target"))

    return (
        placed.join(offsets, ["source_id", "_bucket"])
        .withColumn("_middle", middle)
        .withColumn("_copies", F.greatest(F.coalesce(copies, F.lit(0)), F.lit(0)).cast("int"))
        .withColumn(
            "positions",
            F.when(F.col("_copies") == 0, F.array().cast("array<double>")).otherwise(
                F.transform(F.sequence(F.lit(0), F.col("_copies") - 1), due)
            ),
        )
        .drop("_order", "_bucket", "_offset", "_middle", "_copies", "source_id", "n_rows", "weights", "area")
    )


def training_order(documents: DataFrame, schedules: DataFrame | None = None) -> DataFrame:
    """The mixed corpus: a row for each copy taken, with its ``position``, sorted by it over all partitions."""
    mixed = mix_documents(documents, schedules).withColumn("position", F.explode("positions"))
    return mixed.drop("positions", "source_size", "target").orderBy("position", "doc_id")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from every document, in order of first use."""
    documents = read_table(spark, base_dir, "documents")
    sized = written(documents.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    mixed = mix_documents(sized)
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.get("positions", F.lit(0)).alias("first_position"),
    ).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
