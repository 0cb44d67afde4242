"""Best-fitting step functions: rising steps over a score, and groups of neighbouring ages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "score_from double, score_to double, n long, positives long, score_sum double"


def merge_falling(blocks: Iterator[tuple]) -> list[list]:
    """Merge neighbouring blocks (from, to, n, positives, score sum) until the share of positives rises."""
    kept: list[list] = []
    for block in blocks:
        kept.append(list(block))
        # Shares are compared as whole numbers, so equal ones always merge.
        while len(kept) > 1 and kept[-2][3] * kept[-1][2] >= kept[-1][3] * kept[-2][2]:
            _, high, n, positives, total = kept.pop()
            last = kept[-1]
            last[1:] = [high, last[2] + n, last[3] + positives, last[4] + total]
    return kept


def rising_steps(scored: DataFrame, score: str, label: str) -> DataFrame:
    """The never-falling function of ``score`` with the least squared error from the 0/1 ``label``.

    One row per step: step, score_from, score_to, respondents, predicted (mean
    score) and observed.  Equal scores are summed first.  Each sorted partition
    is merged to its own steps; these few blocks are then merged in order.  Rows
    without a score or label do not count.
    """
    known = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    s = F.col(score).cast("double")
    values = known.groupBy(s.alias("score_from")).agg(
        F.first(s).alias("score_to"), F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("positives"), F.sum(s).alias("score_sum")
    )

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        yield pd.DataFrame(merge_falling(rows), columns=["score_from", "score_to", "n", "positives", "score_sum"])

    parts = values.repartitionByRange("score_from").sortWithinPartitions("score_from").mapInPandas(merge, BLOCK_SCHEMA)
    steps = parts.coalesce(1).sortWithinPartitions("score_from").mapInPandas(merge, BLOCK_SCHEMA)
    return steps.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("step"), "score_from", "score_to", F.col("n").alias("respondents"),
        (F.col("score_sum") / F.col("n")).alias("predicted"), (F.col("positives") / F.col("n")).alias("observed"),
    )


def best_breaks(values: pd.DataFrame, most_groups: int, least_share: float, tolerance: float = 1e-9) -> list[tuple]:
    """Cuts of ordered values into 1 to ``most_groups`` runs with the least weighted squared error.

    ``values`` has value, n, w and wy (sum of weight, and of weight times a 0/1
    outcome), in order.  A run has at least ``least_share`` of the rows.  Of cuts
    within ``tolerance`` of the least error, relative to the total weight, the one
    with the smallest ends wins, from the first run on.  Returns (groups,
    position, from, to, n, share, loss).
    """
    m = len(values)
    n, w, wy = (np.concatenate([[0], np.cumsum(values[c].to_numpy())]) for c in ("n", "w", "wy"))
    i, j = np.meshgrid(np.arange(m + 1), np.arange(m + 1), indexing="ij")
    weight, yes = w[j] - w[i], wy[j] - wy[i]
    # Sum of w (y - mean)^2 for a 0/1 outcome.
    loss = np.where(weight > 0, yes - yes**2 / np.where(weight > 0, weight, 1), 0.0)
    loss[(j <= i) | (n[j] - n[i] < least_share * n[-1] - 1e-9)] = np.inf
    rest = [np.where(np.arange(m + 1) == m, 0.0, np.inf)]  # least loss from each place on, with 0, 1, ... runs
    rows = []
    for groups in range(1, most_groups + 1):
        rest.append((loss + rest[-1][None, :]).min(axis=1))
        least = rest[groups][0]
        if not np.isfinite(least):
            continue
        at, spent, cuts = 0, 0.0, []
        for left in range(groups - 1, -1, -1):
            stop = int(np.argmax(spent + loss[at] + rest[left] <= least + tolerance * w[-1]))
            cuts.append((at, stop))
            spent, at = spent + loss[at, stop], stop
        for position, (a, b) in enumerate(cuts, 1):
            low, high = values["value"].iloc[a], values["value"].iloc[b - 1]
            rows.append((groups, position, int(low), int(high), int(n[b] - n[a]), float((wy[b] - wy[a]) / (w[b] - w[a])), float(spent)))
    return rows
