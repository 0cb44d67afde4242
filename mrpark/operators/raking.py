"""Survey weights raked to the margins of a population.

Respondents and population are first counted per combination of categories,
whose number the categories bound.  The factors come from these counts on the
driver: they minimise a convex function, by Newton's method, and are joined back
to the respondents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrpark.operators.joins import broadcast_if_small

STEPS = 200
# A combination may lose all but this share of its weight; less means that it would have to lose all.
LEAST_FACTOR = 1e-9


@dataclass(frozen=True)
class Raking:
    """``cells`` with the factor of each combination (null if there is none), and two reports."""

    cells: pd.DataFrame
    left_out: pd.DataFrame  # margin, level, missing_in
    margins: pd.DataFrame  # margin, level, wanted, reached


def level_names(cells: pd.DataFrame, margin: tuple[str, ...]) -> pd.Series:
    return cells[list(margin)].astype(str).agg(":".join, axis=1) if len(cells) else pd.Series([], dtype=str)


def shared_levels(sample: pd.DataFrame, population: pd.DataFrame, margins: list[tuple[str, ...]]):
    """Both sides without levels that the other lacks, repeated until they agree, and the levels left out."""
    left_out = []
    while True:
        before = len(left_out)
        for margin in margins:
            a, b = level_names(sample, margin), level_names(population, margin)
            for level in sorted(set(a) ^ set(b)):
                left_out.append((":".join(margin), level, "population" if level in set(a) else "survey"))
            sample, population = sample[a.isin(set(b)).to_numpy(bool)], population[b.isin(set(a)).to_numpy(bool)]
        if len(left_out) == before:
            return sample, population, pd.DataFrame(left_out, columns=["margin", "level", "missing_in"])


def raking_factors(weight: np.ndarray, design: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, bool]:
    """Factors exp(design @ u) after which each column of ``design`` has its ``wanted`` share of the weight.

    Also says whether such factors exist.  If not, they are as near as the steps came.
    """
    share = weight / weight.sum()
    u = np.zeros(design.shape[1])

    def objective(v: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return float(share @ np.exp(design @ v) - wanted @ v)

    for _ in range(STEPS):
        fitted = share * np.exp(design @ u)
        gradient = design.T @ fitted - wanted
        step = np.linalg.lstsq((design * fitted[:, None]).T @ design, -gradient, rcond=1e-13)[0]
        size, now = 1.0, objective(u)
        while size > 1e-10 and not objective(u + size * step) <= now + 1e-4 * size * float(gradient @ step) + 1e-15:
            size /= 2
        u = u + size * step
        if np.abs(design @ step).max() < 1e-11:
            break
    factors = np.exp(design @ u)
    reached = np.abs(design.T @ (share * factors) - wanted).max() < 1e-9
    return factors, bool(reached and factors.min() > LEAST_FACTOR * factors.max())


def rake_cells(sample: pd.DataFrame, population: pd.DataFrame, margins: list[tuple[str, ...]]) -> Raking:
    """Factors per combination of the sample.

    ``sample`` has the category columns, n and weight; ``population`` the category
    columns and n.
    """
    sample, population, left_out = shared_levels(sample, population, margins)
    sample = sample.reset_index(drop=True)
    columns, wanted, names = [], [], []
    for margin in margins:
        own, shares = level_names(sample, margin), population.groupby(level_names(population, margin))["n"].sum()
        for level, n in shares.items():
            columns.append((own == level).to_numpy(float))
            wanted.append(n / population["n"].sum())
            names.append((":".join(margin), level))
    if not len(sample):
        return Raking(sample.assign(factor=[]), left_out, pd.DataFrame([], columns=["margin", "level", "wanted", "reached"]))
    design, weight = np.stack(columns, axis=1), sample["weight"].to_numpy(float)
    factors, exist = raking_factors(weight, design, np.array(wanted))
    reached = design.T @ (weight * factors) / (weight @ factors)
    # Raked weights average 1 over the respondents.
    scaled = factors * sample["n"].sum() / (weight @ factors) if exist else np.full(len(sample), np.nan)
    report = pd.DataFrame([(*n, w, r) for n, w, r in zip(names, wanted, reached, strict=True)], columns=["margin", "level", "wanted", "reached"])
    return Raking(sample.assign(factor=scaled), left_out, report)


def rake_weights(
    respondents: DataFrame, population: DataFrame, margins: list[tuple[str, ...]], weight: str, out: str = "raked"
) -> tuple[DataFrame, Raking]:
    """Respondents with weights ``out`` whose margins are those of the population, and how they were found.

    Rows of either side must have all categories.  Respondents with a level that
    the population lacks are left out, and the other way round.  ``out`` is null
    in every row if no positive factors meet all margins.
    """
    keys = list(dict.fromkeys(k for margin in margins for k in margin))
    counted = respondents.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(weight).alias("weight"))
    raking = rake_cells(counted.toPandas(), population.groupBy(*keys).agg(F.count("*").alias("n")).toPandas(), margins)
    types = ", ".join(f"{k} {respondents.schema[k].dataType.simpleString()}" for k in keys)
    cells = raking.cells[[*keys, "factor"]].astype(object).where(lambda c: c.notna(), None)
    rows = [tuple(r) for r in cells.itertuples(index=False)]
    factors = respondents.sparkSession.createDataFrame(rows, f"{types}, _factor double")
    raked = respondents.join(broadcast_if_small(factors), keys).withColumn(out, F.col(weight) * F.col("_factor"))
    return raked.drop("_factor"), raking
