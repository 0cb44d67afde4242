"""Join helpers: size-checked broadcasts and join audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables (states, counties, model cells) are bounded by geography;
# a side is broadcast only after its row count is checked against this bound,
# otherwise the join is left to a shuffle (and adaptive execution).
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` when it has at most ``max_rows`` rows.

    The check runs a count of ``df``, so use it on dimension-sized inputs.
    Larger inputs are returned unhinted and join by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition matching ``keys`` where null equals null."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def join_audit(
    left: DataFrame, right: DataFrame, keys: list[str], name: str
) -> DataFrame:
    """Match counts of a left join of ``left`` to ``right`` on ``keys``.

    Both sides are first reduced to one row per key, so the audit shuffles
    key counts, not rows.  Null keys never match.  Returns one row:
    join_name, left_rows, matched_rows, left_only_rows, right_only_keys,
    output_rows (the size of the left join).
    """
    lk = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nl"))
    rk = (
        right.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_nr"))
    )
    cond = reduce(lambda a, b: a & b, [lk[k] == rk[k] for k in keys])
    both = lk.join(rk, cond, "full_outer")
    nl, nr = F.col("_nl"), F.col("_nr")
    return both.agg(
        F.lit(name).alias("join_name"),
        F.coalesce(F.sum(nl), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum(F.when(nr.isNotNull(), nl)), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce(F.sum(F.when(nr.isNull(), nl)), F.lit(0)).cast("bigint").alias("left_only_rows"),
        F.count(F.when(nl.isNull(), F.lit(1))).cast("bigint").alias("right_only_keys"),
        F.coalesce(F.sum(nl * F.coalesce(nr, F.lit(1))), F.lit(0)).cast("bigint").alias("output_rows"),
    )
