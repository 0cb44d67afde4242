"""Predictions for respondents as if the model had not seen them, without fitting it again.

Given the fitted variances, the posterior of a respondent's linear predictor is
close to normal.  Dividing it by the respondent's own likelihood gives the
posterior without them, an integral in one dimension.  A second estimate moves
the normal distribution to where the fit would settle without the respondent.
Where both agree and the respondent does not dominate their own prediction, the
result can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINTS = 401
# Two estimates that differ by more are not trusted, nor those of respondents with more leverage.
MOST_APART = 0.02
MOST_LEVERAGE = 0.35


def _mean_probability(eta: np.ndarray, log_density: np.ndarray) -> np.ndarray:
    density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
    return (density / (1 + np.exp(-eta))).sum(axis=1) / density.sum(axis=1)


def left_out_probabilities(
    mean: np.ndarray, sd: np.ndarray, weight: np.ndarray, outcome: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability with and without a respondent's row, and whether the latter is reliable.

    ``mean`` and ``sd`` describe the fitted posterior of the linear predictor.
    """
    mean, sd, weight, outcome = (a[:, None] for a in (mean, np.maximum(sd, 1e-6), weight, outcome))
    towards = np.where(outcome == 1, -1.0, 1.0)
    # Without the respondent the distribution lies up to weight * variance further on.
    shift = weight * sd**2
    span = np.linspace(0, 1, POINTS)[None, :]
    low, high = mean - 8 * sd + np.minimum(towards * shift, 0), mean + 8 * sd + np.maximum(towards * shift, 0)
    eta = low + (high - low) * span
    prior = -(((eta - mean) / sd) ** 2) / 2
    fitted = _mean_probability(eta, prior)
    without = _mean_probability(eta, prior + weight * np.logaddexp(0, towards * eta))

    p = 1 / (1 + np.exp(-mean))
    leverage = weight * p * (1 - p) * sd**2
    rest = sd**2 / np.maximum(1 - leverage, 1e-3)
    moved = mean - rest * weight * (outcome - p)
    eta = moved + np.sqrt(rest) * (16 * span - 8)
    second = _mean_probability(eta, -((eta - moved) ** 2) / (2 * rest))
    return fitted, without, (np.abs(second - without) <= MOST_APART) & (leverage[:, 0] <= MOST_LEVERAGE)


def leave_one_out(rows: DataFrame, weight: str, outcome: str, probabilities: str = "_probs") -> DataFrame:
    """Add p_fitted, p_left_out and reliable to respondents that carry their probability under each draw."""

    def total(of) -> Column:
        return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc + of(F.log(p / (1 - p))))

    n = F.size(probabilities)
    mean = total(lambda e: e) / n
    sd = F.sqrt(F.greatest((total(lambda e: e * e) - n * mean * mean) / (n - 1), F.lit(0.0)))

    def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            found = left_out_probabilities(*(c.to_numpy(float) for c in columns))
            yield pd.DataFrame(dict(zip(("p_fitted", "p_left_out", "reliable"), found, strict=True)))

    predict.__annotations__ = {"batches": Iterator[tuple[pd.Series, ...]], "return": Iterator[pd.DataFrame]}
    found = F.pandas_udf(predict, "p_fitted double, p_left_out double, reliable boolean")(
        mean, sd, F.col(weight).cast("double"), F.col(outcome).cast("double")
    )
    return rows.withColumn("_found", found).select(*[c for c in rows.columns if c != probabilities], "_found.*")
