"""Logit-shift calibration of cell probabilities to known area totals.

Within each area a single shift ``d`` moves every cell on the logit scale,
``p' = s(logit(p) + d)``, so that the count-weighted mean of ``p'`` equals the
area's official share.  The shift keeps the order of cells, keeps every
probability inside (0, 1), has a unique solution and leaves already
calibrated cells unchanged.

Each area's cells (at most 72 per county, after merging equal probabilities)
are collected into one array and the shift is found by bisection inside a
native ``aggregate`` expression: no UDF and no driver loop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrpark.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small, null_safe_on

P_CLIP = 1e-12
SHIFT_BOUND = 64.0
BISECTION_STEPS = 100


def logit(p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(P_CLIP)), F.lit(1.0 - P_CLIP))
    return F.log(q / (F.lit(1.0) - q))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def solve_shift(cells: Column, total: Column, target: Column, steps: int = BISECTION_STEPS) -> Column:
    """The shift ``d`` with sum(n * s(lp + d)) / total = target, by bisection
    on [-64, 64]; ``cells`` is an array of (n, lp) structs."""

    def mean_at(d: Column) -> Column:
        return F.aggregate(cells, F.lit(0.0), lambda acc, c: acc + c["n"] * sigmoid(c["lp"] + d)) / total

    def step(state: Column, _i: Column) -> Column:
        mid = (state["lo"] + state["hi"]) / 2.0
        # A one-element array binds the mean at ``mid`` to a lambda variable,
        # so it is evaluated once per step.
        return F.transform(
            F.array(mean_at(mid)),
            lambda m: F.struct(
                F.when(m < target, mid).otherwise(state["lo"]).alias("lo"),
                F.when(m < target, state["hi"]).otherwise(mid).alias("hi"),
            ),
        )[0]

    start = F.struct(F.lit(-SHIFT_BOUND).alias("lo"), F.lit(SHIFT_BOUND).alias("hi"))
    final = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)
    return (final["lo"] + final["hi"]) / 2.0


def logit_shift(
    cells: DataFrame,
    area: str,
    n: str,
    p: str,
    targets: DataFrame,
    target: str,
    out: str = "p_corrected",
) -> DataFrame:
    """Add ``shift`` and ``out`` to ``cells``.  Areas without people get no shift.

    ``targets`` holds one row per area with the target share in ``target``.
    A target of 0 or 1 gives that constant with a null shift; a missing
    target or a null area gives nulls.
    """
    lp = logit(F.col(p).cast("double"))
    per_value = (
        cells.where(F.col(area).isNotNull())
        .groupBy(area, lp.alias("lp"))
        .agg(F.sum(n).cast("double").alias("n"))
    )
    per_area = per_value.groupBy(area).agg(
        F.collect_list(F.struct("n", "lp")).alias("_cells"), F.sum("n").alias("_total")
    ).where(F.col("_total") > 0)
    t = F.col("_t")
    goals = targets.where(F.col(area).isNotNull()).select(area, F.col(target).cast("double").alias("_t"))
    # One shift per area with a target: the size check runs on the targets,
    # so the shifts themselves are computed only once, inside the join.
    small = goals.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    shifts = per_area.join(F.broadcast(goals) if small else goals, area, "inner").select(
        area,
        t,
        F.when((t > 0) & (t < 1), solve_shift(F.col("_cells"), F.col("_total"), t)).alias("shift"),
    )
    joined = cells.join(F.broadcast(shifts) if small else shifts, area, "left")
    corrected = (
        F.when((t == 0) | (t == 1), t)
        .when(F.col("shift").isNotNull(), sigmoid(logit(F.col(p).cast("double")) + F.col("shift")))
    )
    return joined.select(*cells.columns, "shift", corrected.alias(out))


def shift_draws(p: np.ndarray, n: np.ndarray, target: float) -> np.ndarray:
    """Shift the probabilities of one area's cells (rows) so that the ``n``-weighted mean of every draw (column) is ``target``."""
    if np.isnan(target) or n.sum() <= 0:
        return np.full(p.shape, np.nan)
    if target in (0.0, 1.0):
        return np.full(p.shape, target)
    clipped = np.clip(p, P_CLIP, 1.0 - P_CLIP)
    lp = np.log(clipped / (1.0 - clipped))
    low, high = np.full(p.shape[1], -SHIFT_BOUND), np.full(p.shape[1], SHIFT_BOUND)
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2.0
        under = n @ (1.0 / (1.0 + np.exp(-lp - middle))) / n.sum() < target
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    return 1.0 / (1.0 + np.exp(-lp - (low + high) / 2.0))


def logit_shift_draws(cells: DataFrame, area: str, n: str, probs: str, targets: DataFrame, target: str) -> DataFrame:
    """``logit_shift`` for arrays of probabilities: every draw in ``probs`` gets a shift of its own per area.

    Cells of an area without a target, or without an area, get null.  One
    area's cells, whose number geography bounds, meet in one task.
    """
    goals = targets.select(area, F.col(target).cast("double").alias("_target"))
    joined = cells.where(F.col(area).isNotNull()).join(goals, area).where(F.col("_target").isNotNull()).select(*cells.columns, "_target")

    def shift(part: pd.DataFrame) -> pd.DataFrame:
        p = shift_draws(np.stack(part[probs].to_numpy()), part[n].to_numpy(float), part["_target"].iloc[0])
        return part.drop(columns="_target").assign(**{probs: list(p)})

    return joined.groupBy(area).applyInPandas(shift, cells.schema)


def cells_to_people(
    people: DataFrame,
    cells: DataFrame,
    p: str,
    p_corrected: str,
    keys: tuple[str, ...] = ("county_fips", "race", "age_bucket", "gender"),
    keep: tuple[str, ...] = ("lalvoterid",),
) -> DataFrame:
    """Give each person the probabilities of their cell; keys match where
    null equals null.  Cells are bounded by geography and broadcast after a
    size check, so the hot county never concentrates in one task."""
    c = broadcast_if_small(cells.select(*keys, p, p_corrected))
    joined = people.join(c, null_safe_on(people, c, list(keys)), "left")
    return joined.select(
        *[people[k] for k in keep], c[p].alias("p_voted_b"), c[p_corrected].alias("p_voted_b_corrected")
    )


def calibration_summary(
    calibrated: DataFrame, area: str, n: str, p: str, p_corrected: str = "p_corrected"
) -> DataFrame:
    """Per area: people, the count-weighted share before and after
    calibration, and the logit shift that moved one to the other."""
    weight = F.col(n).cast("double")
    return calibrated.where(F.col(area).isNotNull()).groupBy(area).agg(
        F.sum(n).cast("bigint").alias("n"),
        (F.sum(weight * F.col(p)) / F.sum(weight)).alias("modelled"),
        F.max("shift").alias("shift"),
        (F.sum(weight * F.col(p_corrected)) / F.sum(weight)).alias("calibrated"),
    )
