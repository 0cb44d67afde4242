"""How many of a group's members say yes, when each does so with a probability of their own.

The count of a group has as its distribution the convolution of those of its
parts, so tasks reduce their members to one short distribution per group and
these are merged, in two steps for groups that many tasks hold.  Tails of no
weight are cut off, which keeps a distribution's length in line with its spread,
not with the number of members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrpark.functions.numbers import sum_or_zero
from mrpark.operators.households import HOUSEHOLD_ID

# Smaller probabilities at either end of a distribution are cut off; rounding alone gives about 1e-17.
NO_WEIGHT = 1e-16
# By how much a cumulative probability may fall short of a quantile's.
SHORTFALL = 1e-9
MERGED_IN_PARTS = 64
PART_SCHEMA = "first long, probabilities array<double>"


def trimmed(first: int, p: np.ndarray) -> tuple[int, np.ndarray]:
    """A distribution over first, first + 1, ... without its weightless tails."""
    used = np.flatnonzero(p > NO_WEIGHT)
    return first + int(used[0]), p[used[0] : used[-1] + 1]


def count_distribution(p: np.ndarray) -> tuple[int, np.ndarray]:
    """Distribution of the number of successes in independent trials with probabilities ``p``."""
    parts = np.stack([1 - p, p], axis=1)
    while len(parts) > 1:
        if len(parts) % 2:
            parts = np.concatenate([parts, np.eye(1, parts.shape[1])])
        a, b = parts[::2], parts[1::2]
        width = 2 * parts.shape[1] - 1
        if parts.shape[1] <= 16:
            merged = np.zeros((len(a), width))
            for i in range(parts.shape[1]):
                merged[:, i : i + parts.shape[1]] += a[:, i, None] * b
        else:
            merged = np.fft.irfft(np.fft.rfft(a, width) * np.fft.rfft(b, width), width)
        used = np.flatnonzero(merged.max(axis=0) > NO_WEIGHT)
        parts = np.maximum(merged[:, : used[-1] + 1], 0)
    return trimmed(0, parts[0]) if len(parts) else (0, np.ones(1))


def merged(parts: Iterator[tuple[int, np.ndarray]]) -> tuple[int, np.ndarray]:
    """Distribution of the sum of independent counts."""
    first, p = 0, np.ones(1)
    for other_first, other in parts:
        if min(len(p), len(other)) <= 64:
            p = np.convolve(p, other)
        else:
            width = len(p) + len(other) - 1
            p = np.maximum(np.fft.irfft(np.fft.rfft(p, width) * np.fft.rfft(other, width), width), 0)
        first, p = trimmed(first + other_first, p)
    return first, p


def group_distributions(members: DataFrame, keys: list[str], p: str) -> DataFrame:
    """For each group of ``members``: ``first`` and the probabilities of first, first + 1, ... successes."""
    types = [f"{k} {members.schema[k].dataType.simpleString()}" for k in keys]
    schema = ", ".join([*types, PART_SCHEMA])

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*key, *count_distribution(part.to_numpy(float))) for key, part in batch.groupby(keys, dropna=False)[p]]
            yield pd.DataFrame(rows, columns=[*keys, "first", "probabilities"]).replace({np.nan: None})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        first, probabilities = merged(zip(group["first"].tolist(), group["probabilities"], strict=True))
        return group[keys].head(1).assign(first=first, probabilities=[probabilities])

    parts = members.select(*keys, p).mapInPandas(reduce, schema)
    part = F.pmod(F.spark_partition_id(), F.lit(MERGED_IN_PARTS)).alias("part")
    return parts.groupBy(*keys, part).applyInPandas(merge, schema).groupBy(*keys).applyInPandas(merge, schema)


def quantile(level: float):
    """Smallest count whose cumulative probability reaches ``level``."""
    reached = F.aggregate(
        "probabilities",
        F.struct(F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("below")),
        lambda acc, p: F.struct(
            (acc["total"] + p).alias("total"),
            (acc["below"] + F.when(acc["total"] + p < level - SHORTFALL, 1).otherwise(0)).alias("below"),
        ),
    )
    return F.col("first") + reached["below"]


def eligible_b_voters(members: DataFrame, households: DataFrame, p: str = "p_voted_b_corrected") -> DataFrame:
    """Per state and county of eligible households: how many of their members choose candidate B.

    ``members`` are scored household members, ``households`` the result of
    ``household_eligibility``.  A household's members count in its county,
    wherever they are listed.  Null counties form a group of their own.
    """
    homes = households.where("stimulus_eligible = 1").select(
        F.col("state").alias("_state"), F.col(HOUSEHOLD_ID).alias("_id"), "county_fips"
    )
    same = (F.col("state") == F.col("_state")) & F.col(HOUSEHOLD_ID).eqNullSafe(F.col("_id"))
    living = members.select("state", HOUSEHOLD_ID, F.col(p).alias("p")).join(homes, same).select("state", HOUSEHOLD_ID, "county_fips", "p")
    keys = ["state", "county_fips"]
    each = living.groupBy(*keys, HOUSEHOLD_ID).agg(
        F.count("*").alias("members"), F.sum("p").alias("expected"), F.sum(F.col("p") * (1 - F.col("p"))).alias("variance"),
        F.product(1 - F.col("p")).alias("none"),
    )
    sums = each.groupBy(*keys).agg(
        F.count("*").alias("households"), sum_or_zero(F.col("members")).alias("members"), F.sum("expected").alias("expected_b"),
        F.sqrt(F.sum("variance")).alias("sd_b"), F.sum(1 - F.col("none")).alias("households_with_b"),
    )
    counts = group_distributions(living, keys, "p").select(
        F.col("state").alias("_state"), F.col("county_fips").alias("_county"),
        *[quantile(q).alias(name) for name, q in (("b_05", 0.05), ("b_50", 0.5), ("b_95", 0.95))],
    )
    joined = sums.join(counts, (F.col("state") == F.col("_state")) & F.col("county_fips").eqNullSafe(F.col("_county")))
    return joined.select(*keys, "households", "members", "expected_b", "sd_b", "b_05", "b_50", "b_95", "households_with_b")
