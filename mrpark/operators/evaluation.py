"""Train/test splits of the survey and ROC evaluation of scores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrpark.operators.ranking import cumulative_from_top, with_rank

TRAIN_FRACTION = 0.8


def ordered_split(
    frame: DataFrame, order: str = "row_id", tiebreak: str = "caseid",
    fraction: float = TRAIN_FRACTION, overlap: bool = False,
) -> DataFrame:
    """Add ``split``: the first floor(fraction * n) rows in file order are
    'train', the rest 'test'.  With ``overlap`` the boundary row is also a
    test row (returned twice)."""
    ranked, n = with_rank(frame, order, tiebreak, "_rank")
    k = math.floor(fraction * n)
    out = ranked.withColumn("split", F.when(F.col("_rank") <= k, "train").otherwise("test"))
    if overlap and k > 0:
        out = out.unionByName(ranked.where(F.col("_rank") == k).withColumn("split", F.lit("test")))
    return out.drop("_rank")


def seeded_split(
    frame: DataFrame, seed: int, key: str = "caseid", fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Random split that ``seed`` repeats: rows ordered by a seeded hash of
    ``key``; exactly floor(fraction * n) rows are 'train'.  The assignment
    depends only on the seed and the key, never on row order or partitioning."""
    hashed = frame.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked, n = with_rank(hashed, "_h", key, "_rank")
    k = math.floor(fraction * n)
    return ranked.withColumn("split", F.when(F.col("_rank") <= k, "train").otherwise("test")).drop(
        "_h", "_rank"
    )


def _score_table(scored: DataFrame, score: str, label: str, weight: str | None) -> DataFrame:
    w = F.col(weight) if weight else F.lit(1.0)
    lab = F.col(label)
    return scored.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.when(lab == 1, w).otherwise(0.0)).alias("pos"),
        F.sum(F.when(lab == 0, w).otherwise(0.0)).alias("neg"),
    )


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC points: one per distinct score s (rates of rows scoring >= s) plus
    the (0, 0) point at threshold +infinity.  Null rates when a class is empty."""
    per_score = _score_table(scored.where(F.col(score).isNotNull()), score, label, None)
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = totals["P"] or 0.0, totals["N"] or 0.0
    cum = cumulative_from_top(per_score, "s", ["pos", "neg"])
    pts = cum.select(F.col("s").alias("threshold"), "cum_pos", "cum_neg").unionByName(
        per_score.sparkSession.range(1).select(
            F.lit(float("inf")).alias("threshold"),
            F.lit(0.0).alias("cum_pos"),
            F.lit(0.0).alias("cum_neg"),
        )
    )
    return pts.select(
        "threshold",
        (F.col("cum_neg") / F.lit(N) if N > 0 else F.lit(None).cast("double")).alias("fpr"),
        (F.col("cum_pos") / F.lit(P) if P > 0 else F.lit(None).cast("double")).alias("tpr"),
    )


def auc(
    scored: DataFrame, score: str = "score", label: str = "label", weight: str | None = None
) -> DataFrame:
    """Area under the ROC curve, ties counting one half (Mann-Whitney form).

    One row: auc, and the positive and negative totals (counts, or weight
    sums when ``weight`` is given).  auc is null when a class is empty.
    """
    per_score = _score_table(scored.where(F.col(score).isNotNull()), score, label, weight)
    cum = cumulative_from_top(per_score, "s", ["pos"])
    out = cum.agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_pairs"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    p, n = F.coalesce(F.col("_p"), F.lit(0.0)), F.coalesce(F.col("_n"), F.lit(0.0))
    return out.select(
        F.when((p > 0) & (n > 0), F.col("_pairs") / (p * n)).alias("auc"), p.alias("_p"), n.alias("_n")
    )
