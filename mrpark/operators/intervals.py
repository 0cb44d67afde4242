"""Area estimates with posterior intervals from cells scored over draws.

A scored cell carries one probability per posterior draw.  Under draw d an
area's estimate is sum(n * p_d) / sum(n) over its cells; the quantiles of
that over d form the interval.  Summing per draw before taking quantiles
keeps the correlation between cells of one area, which share the draws of
the same effects; intervals of separate cells cannot be combined that way.

Draws are exploded to rows and summed per (area, draw) with partial
aggregation before the shuffle, so no group holds more than one area's
draws and no array of cells is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def area_draw_estimates(scored: DataFrame, area: str, n: str = "n", probs: str = "_probs") -> DataFrame:
    """One row per (area, draw): the count-weighted mean probability under that draw."""
    exploded = scored.select(area, n, F.posexplode(probs).alias("draw", "_p"))
    return exploded.groupBy(area, "draw").agg(
        F.sum(F.col(n) * F.col("_p")).alias("_num"), F.sum(n).alias("_n")
    ).select(area, "draw", (F.col("_num") / F.col("_n")).alias("estimate"), "_n")


def area_intervals(
    scored: DataFrame, area: str, n: str = "n", probs: str = "_probs", level: float = 0.9
) -> DataFrame:
    """Per area: people, posterior mean estimate, and the central ``level`` interval.

    Quantiles interpolate linearly between the sorted draw estimates.
    """
    tail = (1.0 - level) / 2.0
    per_draw = area_draw_estimates(scored, area, n, probs)
    bounds = F.percentile("estimate", [tail, 1.0 - tail])
    return per_draw.groupBy(area).agg(
        F.max("_n").cast("bigint").alias("n"),
        F.avg("estimate").alias("estimate"),
        bounds.alias("_bounds"),
        F.count("estimate").alias("draws"),
    ).select(
        area,
        "n",
        "estimate",
        F.col("_bounds")[0].alias("lower"),
        F.col("_bounds")[1].alias("upper"),
        "draws",
    )
