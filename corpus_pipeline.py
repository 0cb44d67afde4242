"""From raw documents to training shards.

Low-quality texts go, near-duplicates and texts with benchmark items go, the
rest is mixed by source, and the mix is cut into shards.  Every stage works on
what the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.llm.benchmarks import drop_benchmark_documents
from mrpark.llm.common import read_table, word_count, written
from mrpark.llm.kd_shards import assign_shards
from mrpark.llm.mixing import training_order
from mrpark.llm.quality import fit_on_known_labels, score_quality
from mrpark.llm.simhash import keep_one_per_group

LEAST_QUALITY = 0.7
SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4
SHARD_BYTES = 16 << 20


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold, under a model trained on the known labels."""
    model = fit_on_known_labels(spark, sf_dir, docs)
    return score_quality(docs, model, score="_quality").where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs, SHINGLE_WORDS, SIMHASH_DISTANCE)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the benchmark table."""
    return drop_benchmark_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus in training order; documents of sources in demand recur, others may be left out."""
    # Whole rows travel in one column, whose fields cannot clash with those of the mix.
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*docs.columns).alias("document"))
    return training_order(sized).select("document.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed corpus with the shard and slot of every document.

    ``docs`` is a stored table; slots follow its stored order, the training order.
    Columns named shard or slot are replaced.
    """
    name = F.col("_metadata.file_name")
    # From 100,000 files on, the numbers in their names get longer.
    place = {"_length": F.length(name), "_file": name, "_row": F.col("_metadata.row_index")}
    used = ["doc_id", "lang", "source", "text"]
    others = [c for c in docs.columns if c not in (*used, "shard", "slot")]
    slim = docs.select(*used, F.struct(F.lit(0), *others).alias("others"), *[c.alias(n) for n, c in place.items()])
    placed = assign_shards(slim, target_bytes=SHARD_BYTES, order=tuple(place))
    kept = [F.col(f"others.{c}") if c in others else F.col(c) for c in docs.columns if c in (*used, *others)]
    return placed.select(*kept, "shard", "slot")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
