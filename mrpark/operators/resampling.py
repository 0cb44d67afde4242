"""Bootstrap intervals for the area under the ROC curve of several scores on the same rows.

Every row's share in every resample follows from a hash of the seed and the
row's id, so resamples need no shuffle of their own, agree between scores and
repeat in any partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 2_000
ROWS_AT_ONCE = 1_000
# Chances of at most 0, 1, ... copies of a row: Poisson with mean 1.
COPIES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
PART_SCHEMA = "part int, yes array<double>, no array<double>, pairs array<double>"


def copies(hashes: np.ndarray, resamples: int) -> np.ndarray:
    """How often each row is in the whole table (column 0: once) and in each resample.

    The bits of a row's hash and a resample's number are mixed (the SplitMix64
    finaliser) into one uniform number.
    """
    with np.errstate(over="ignore"):
        z = hashes.view(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    uniform = ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    drawn = np.searchsorted(COPIES, uniform.ravel(), side="right").reshape(uniform.shape)
    return np.concatenate([np.ones((len(hashes), 1)), drawn], axis=1)


def _count_pairs(resamples: int):
    """Per partition sorted by score: rows of either label, and pairs in which the 1 scores higher (ties: one half)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yes, no, pairs, tied_yes, tied_no = np.zeros((5, resamples + 1))
        part, last = None, None
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[at : at + ROWS_AT_ONCE]
                part = int(rows["part"].iloc[0])
                drawn = copies(rows["hash"].to_numpy(), resamples)
                scores, label = rows["score"].to_numpy(), rows["label"].to_numpy()[:, None]
                starts = np.flatnonzero(np.r_[True, scores[1:] != scores[:-1]])
                ones = np.add.reduceat(drawn * (label == 1), starts)
                zeros = np.add.reduceat(drawn * (label == 0), starts)
                for score, one, zero in zip(scores[starts], ones, zeros, strict=True):
                    if score != last:
                        yes, no, last = yes + tied_yes, no + tied_no, score
                        tied_yes, tied_no = np.zeros((2, resamples + 1))
                    # Pairs within the batch's rows of this score, with its earlier rows, and with lower scores.
                    pairs = pairs + one * (no + tied_no / 2 + zero / 2) + zero * tied_yes / 2
                    tied_yes, tied_no = tied_yes + one, tied_no + zero
        if part is not None:
            yield pd.DataFrame({"part": [part], "yes": [yes + tied_yes], "no": [no + tied_no], "pairs": [pairs]})

    return run


def resampled_auc(scored: DataFrame, score: str, label: str, key: str, seed: int, resamples: int = RESAMPLES) -> np.ndarray:
    """The AUC of ``score`` over all rows, then over each resample; NaN where a label is absent.

    Rows are sorted once over the cluster, and each partition sends back three
    numbers per resample.  Rows without a score or label do not count.
    """
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("score"), F.col(label).cast("int").alias("label"), F.xxhash64(F.lit(seed), key).alias("hash")
    )
    ordered = rows.repartitionByRange("score").sortWithinPartitions("score").withColumn("part", F.spark_partition_id())
    yes, no, pairs = np.zeros((3, resamples + 1))
    for part in sorted(ordered.mapInPandas(_count_pairs(resamples), PART_SCHEMA).toLocalIterator(), key=lambda r: r["part"]):
        one, zero = np.array(part["yes"]), np.array(part["no"])
        pairs += np.array(part["pairs"]) + one * no
        yes, no = yes + one, no + zero
    return np.divide(pairs, yes * no, out=np.full(resamples + 1, np.nan), where=yes * no > 0)


def auc_gain(
    scored: DataFrame, better: str, baseline: str, label: str, key: str, seed: int = 1, resamples: int = RESAMPLES, level: float = 0.95
) -> DataFrame:
    """The AUC of two scores and their difference (``gain``), each with its central ``level`` bootstrap interval.

    All three rows share their resamples.  Each row is in a resample a
    Poisson(1) number of times, so resamples have about as many rows as the
    table.  Only rows with both scores and a label count; a resample without
    either label does not, and without either label in the table all is null.
    """
    rows = scored.where(F.col(better).isNotNull() & F.col(baseline).isNotNull())
    first, second = (resampled_auc(rows, s, label, key, seed, resamples) for s in (better, baseline))
    found = []
    for name, values in ((better, first), (baseline, second), ("gain", first - second)):
        drawn = values[1:][~np.isnan(values[1:])]
        if np.isnan(values[0]) or not len(drawn):
            found.append((name, None, None, None))
        else:
            low, high = np.quantile(drawn, [(1 - level) / 2, (1 + level) / 2])
            found.append((name, float(values[0]), float(low), float(high)))
    return scored.sparkSession.createDataFrame(found, "score string, auc double, low double, high double")
