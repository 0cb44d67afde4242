"""The distributed model fit against a dense Newton solve of the same objective.

With fixed prior variances the fit is the unique maximum of the weighted
log-likelihood minus the normal penalty on group effects, so a brute-force
solve over all parameters at once must give the same estimates.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mrpark.operators.design import GroupTerm, ModelSpec
from mrpark.operators.multilevel import fit_multilevel, model_tables, new_level_places, score_cells

SPEC = ModelSpec(
    fixed=(("intercept", None), ("slope", "x")),
    groups=(
        GroupTerm("g", ("a",)),
        GroupTerm("gb", ("a", "b")),
        GroupTerm("area", ("c",)),
        GroupTerm("area_slope", ("c",), "x"),
    ),
    pairs=(("area", "area_slope"),),
    blocked_pair=("area", "area_slope"),
    variables=("a", "b", "c", "x"),
)


def _cells(seed=5, n=160):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        a, b, c = rng.choice("pqr"), rng.choice([1, 2]), rng.choice(["c1", "c2", "c3", "c4", "c5"])
        x = rng.uniform(-1, 1)
        w = rng.uniform(0.5, 3.0)
        eta = -0.3 + 0.8 * x + {"p": 0.5, "q": -0.4, "r": 0.0}[a] + (0.3 if c == "c2" else 0.0)
        y = 1.0 if rng.random() < 1 / (1 + math.exp(-eta)) else 0.0
        out.append((a, b, c, x, w, w * y))
    return out


def _brute(cells, prior_sd):
    names = [("intercept", ""), ("slope", "")]
    levels = {
        "g": sorted({r[0] for r in cells}),
        "gb": sorted({f"{r[0]}:{r[1]}" for r in cells}),
        "area": sorted({r[2] for r in cells}),
    }
    levels["area_slope"] = levels["area"]
    for t in ["g", "gb", "area", "area_slope"]:
        names += [(t, lv) for lv in levels[t]]
    idx = {nm: i for i, nm in enumerate(names)}
    X = np.zeros((len(cells), len(names)))
    for i, (a, b, c, x, _, _) in enumerate(cells):
        for nm, v in [(("intercept", ""), 1.0), (("slope", ""), x), (("g", a), 1.0),
                      (("gb", f"{a}:{b}"), 1.0), (("area", c), 1.0), (("area_slope", c), x)]:
            X[i, idx[nm]] += v
    w = np.array([r[4] for r in cells])
    wy = np.array([r[5] for r in cells])
    prec = np.full(len(names), 1.0 / prior_sd**2)
    prec[:2] = 0.0
    beta = np.zeros(len(names))
    for _ in range(50):
        mu = 1 / (1 + np.exp(-(X @ beta)))
        grad = X.T @ (wy - w * mu) - prec * beta
        hess = X.T @ (X * (w * mu * (1 - mu))[:, None]) + np.diag(prec)
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.abs(step).max() < 1e-13:
            break
    return {nm: beta[i] for nm, i in idx.items()}


@pytest.fixture(scope="module")
def cells_df(spark):
    return spark.createDataFrame(_cells(), "a string, b int, c string, x double, sum_w double, sum_wy double")


@pytest.mark.parametrize("prior_sd", [1.0, 0.3])
def test_fit_equals_dense_newton(spark, cells_df, prior_sd):
    fit = fit_multilevel(spark, cells_df, SPEC, estimate_variances=False, prior_sd=prior_sd, n_draws=0)
    assert fit.converged
    est = fit.estimates_frame()
    est = est[est["level"] != "*"]
    got = {(r.term, r.level): r.estimate for r in est.itertuples()}
    want = _brute(_cells(), prior_sd)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-7), k


def test_estimated_variances_are_positive_and_scoring_uses_draws(spark, cells_df):
    fit = fit_multilevel(spark, cells_df, SPEC, n_draws=200, seed=3)
    var = fit.variances_frame()
    assert (var.loc[var["term"] == var["term2"], "value"] > 0).all()
    stored = model_tables(spark, fit)
    grid = spark.createDataFrame(
        [("p", 1, "c2", 0.5), ("q", 2, "c9", -0.5), (None, 1, "c1", 0.0)], "a string, b int, c string, x double"
    )
    scored = {
        (r["a"], r["c"]): r["p"] for r in score_cells(grid, stored.draws, ["a", "b", "c", "x"], SPEC).collect()
    }
    assert len(scored) == 3
    assert all(0.0 < p < 1.0 for p in scored.values())
    assert scored[("p", "c2")] > scored[("q", "c9")]


def test_new_levels_pick_draws_as_the_sql_hash_does(spark):
    rows = spark.createDataFrame([("a",), ("36:7",), (None,)], "level string").select(
        F.xxhash64("level").alias("h"), *[F.pmod(F.xxhash64("level", F.lit(i)), F.lit(200)).alias(f"p{i}") for i in (1, 2, 150)]
    ).collect()
    hashes = np.array([r["h"] for r in rows], np.int64)
    assert new_level_places(hashes, np.array([1, 2, 150]), 200).tolist() == [list(r[1:]) for r in rows]
