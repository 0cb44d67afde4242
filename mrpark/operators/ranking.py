"""Exact global ranks and running totals without a single-partition window.

Rows are cut into buckets of the ordering key at approximate quantiles, so
buckets hold about the same number of rows however the keys cluster; bucket
sizes (a table of at most a few thousand rows) give each bucket its offset,
and rows are numbered inside their bucket.  Every step is partitioned, so the
work spreads over the cluster while the result equals a global
``row_number``.  Rows sharing one key value share a bucket.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000


def _with_bucket(df: DataFrame, key: str, rows_per_bucket: int, descending: bool) -> tuple[DataFrame, int]:
    """Add ``_bucket`` (0-based, in key order or its reverse) and return the row count."""
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    cuts: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * buckets))))
    if not cuts:
        return df.withColumn("_bucket", F.lit(0)), n
    splits = [-math.inf, *cuts, math.inf]
    keyed = df.withColumn("_bucket_key", F.col(key).cast("double"))
    placed = Bucketizer(splits=splits, inputCol="_bucket_key", outputCol="_bucket_pos").transform(keyed)
    pos = F.col("_bucket_pos").cast("int")
    bucket = (F.lit(len(splits) - 2) - pos) if descending else pos
    return placed.withColumn("_bucket", bucket).drop("_bucket_key", "_bucket_pos"), n


def with_rank(
    df: DataFrame,
    key: str,
    tiebreak: str,
    rank_col: str = "rank",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> tuple[DataFrame, int]:
    """Add ``rank_col``, the 1-based position of each row in (key, tiebreak) order.

    Returns the ranked frame and the row count.  ``key`` must not be null.
    """
    tagged, n = _with_bucket(df, key, rows_per_bucket, descending=False)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most ``buckets`` rows: a global window over it is cheap.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(F.col(key), F.col(tiebreak))
    ranked = tagged.join(F.broadcast(offsets), "_bucket").withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint")
    )
    return ranked.drop("_bucket", "_offset"), n


def cumulative_from_top(
    df: DataFrame, key: str, cols: list[str], rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """For rows with distinct ``key`` values, add ``cum_<c>`` = sum of ``c`` over
    all rows whose key is greater than or equal to the row's key."""
    tagged, _ = _with_bucket(df, key, rows_per_bucket, descending=True)
    totals = tagged.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols]
    )
    within = Window.partitionBy("_bucket").orderBy(F.col(key).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = tagged.join(F.broadcast(offsets), "_bucket")
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop("_bucket", *[f"_o_{c}" for c in cols])
