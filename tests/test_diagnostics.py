"""Steps, age breaks and left-out scores against exhaustive search and real refits, on rows made up for the test."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
from mrpark.operators.leave_out import left_out_probabilities
from mrpark.operators.steps import best_breaks, rising_steps

def test_steps_equal_the_minimax_formula_of_isotonic_regression(spark):
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 60, 400) / 60
    labels = (rng.random(400) < scores * 0.6 + 0.2).astype(int)
    table = spark.createDataFrame([(float(s), int(v)) for s, v in zip(scores, labels)] + [(None, 1)], "s double, y int").repartition(7)
    found = rising_steps(table, "s", "y").orderBy("step").collect()
    values = np.unique(scores)
    n, yes = (np.array([f(scores == v) for v in values]) for f in (np.sum, lambda at: labels[at].sum()))
    # r_k is the largest, over starts, of the least share of any run from there that covers k.
    share = lambda a, b: Fraction(int(yes[a : b + 1].sum()), int(n[a : b + 1].sum()))
    best = [max(min(share(a, b) for b in range(k, len(values))) for a in range(k + 1)) for k in range(len(values))]
    assert [r["step"] for r in found] == list(range(1, len(set(best)) + 1))
    for row, level in zip(found, sorted(set(best))):
        inside = [v for v, b in zip(values, best) if b == level]
        rows = (scores >= inside[0]) & (scores <= inside[-1])
        assert (row["score_from"], row["score_to"], row["respondents"]) == (inside[0], inside[-1], rows.sum())
        assert abs(row["observed"] - float(level)) < 1e-12 and abs(row["predicted"] - scores[rows].mean()) < 1e-12
    small = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.3, 1), (0.9, 1)], "s double, y int")
    assert [(r["respondents"], r["observed"]) for r in rising_steps(small, "s", "y").orderBy("step").collect()] == [(1, 0.0), (3, 2 / 3), (1, 1.0)]
    assert rising_steps(small.limit(0), "s", "y").collect() == []


def test_breaks_equal_exhaustive_search():
    rng = np.random.default_rng(2)
    for ties in (False, True):
        n = rng.integers(1, 9, 13)
        w = n * 1.0 if ties else rng.uniform(0.5, 2, 13) * n
        wy = w * (0.5 if ties else rng.random(13))
        values = pd.DataFrame({"value": np.arange(20, 33), "n": n, "w": w, "wy": wy})
        found = best_breaks(values, 5, 0.05)
        for groups in range(1, 6):
            cuts = []
            for ends in combinations(range(1, 13), groups - 1):
                runs = list(zip((0, *ends), (*ends, 13)))
                if all(n[a:b].sum() >= 0.05 * n.sum() for a, b in runs):
                    cuts.append((sum(wy[a:b].sum() - wy[a:b].sum() ** 2 / w[a:b].sum() for a, b in runs), [19 + b for _, b in runs]))
            least = min(loss for loss, _ in cuts)
            expected = min(ends for loss, ends in cuts if loss <= least + 1e-9 * w.sum())
            own = [r for r in found if r[0] == groups]
            assert [r[3] for r in own] == expected and abs(own[0][6] - least) < 1e-8


def normal_fit(x: np.ndarray, weight: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mode and covariance of a logistic fit with standard normal priors."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        covariance = np.linalg.inv(x.T @ (x * (weight * p * (1 - p))[:, None]) + np.eye(len(beta)))
        beta = beta + covariance @ (x.T @ (weight * (y - p)) - beta)
    return beta, covariance


def test_left_out_scores_agree_with_real_refits():
    rng = np.random.default_rng(3)
    x = np.eye(4)[rng.integers(4, size=80)]
    x = np.concatenate([np.ones((80, 1)), x, np.eye(9)[rng.integers(9, size=80)]], axis=1)
    weight, y = rng.uniform(0.2, 3, 80), (rng.random(80) < 0.6).astype(float)
    weight[7] = 0
    beta, covariance = normal_fit(x, weight, y)
    sd = np.sqrt(np.einsum("ij,jk,ik->i", x, covariance, x))
    fitted, without, reliable = left_out_probabilities(x @ beta, sd, weight, y)
    assert reliable.sum() >= 40 and fitted[7] == without[7]
    assert np.all(np.where(y == 1, without <= fitted + 1e-9, without >= fitted - 1e-9))
    normal = rng.normal(size=200_000)
    for i in np.flatnonzero(reliable):
        kept = np.arange(80) != i
        beta, covariance = normal_fit(x[kept], weight[kept], y[kept])
        eta = x[i] @ beta + np.sqrt(x[i] @ covariance @ x[i]) * normal
        assert abs((1 / (1 + np.exp(-eta))).mean() - without[i]) < 0.03
