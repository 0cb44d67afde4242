"""Sampled posteriors against weighted draws from the prior; the survey cells are made up for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
from mrpark.operators.design import GroupTerm, ModelSpec
from mrpark.operators.multilevel import build_layout
from mrpark.operators.posterior import NormalStep, SurveyCells, convergence, polya_gamma, run_chain

SPEC = ModelSpec(
    fixed=(("intercept", None), ("lean", "lean")),
    groups=(GroupTerm("race", ("race",)), GroupTerm("county", ("county",)), GroupTerm("county_slope", ("county",), "share")),
    pairs=(("county", "county_slope"),),
    blocked_pair=("county", "county_slope"),
)


def made_up_cells() -> SurveyCells:
    levels = [("race", str(i)) for i in range(3)] + [(t, str(i)) for t in ("county", "county_slope") for i in range(3)]
    layout = build_layout(pd.DataFrame(levels, columns=["term", "level"]), SPEC)
    rng = np.random.default_rng(7)
    race, county = np.divmod(np.arange(9), 3)
    lean, share = np.repeat(rng.normal(size=3), 3), np.tile([0.2, 0.5, 0.9], 3)
    weight = np.append(rng.uniform(0.3, 4, 8), 0.0)
    index = np.stack([layout.term_indices(t)[level] for t, level in (
        ("intercept", np.zeros(9, int)), ("lean", np.zeros(9, int)), ("race", race), ("county", county), ("county_slope", county)
    )], axis=1)
    x = np.stack([np.ones(9), lean - lean.mean(), np.ones(9), np.ones(9), share], axis=1)
    yes = weight * np.array([1, 1, 0.8, 1, 0.2, 0, 0.9, 0, 0])
    return SurveyCells(
        layout, index, x, weight, yes, np.arange(1.0, 10), county, ["a", "b", "c"],
        {"lean": float(lean.mean())}, {"intercept": 2.5**-2, "lean": lean.var() * 9 / 8 / 2.5**2},
    )


def weighted_prior_draws(cells: SurveyCells, n: int = 600_000) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sd of each area's mean probability, by importance sampling from the prior."""
    rng = np.random.default_rng(8)
    layout, beta = cells.layout, np.zeros((n, cells.layout.n))
    for term, precision in cells.precisions.items():
        beta[:, layout.term_indices(term)] = rng.normal(size=(n, 1)) * precision**-0.5
    beta[:, layout.term_indices("race")] = rng.exponential(size=(n, 1)) * rng.normal(size=(n, 3))
    t, split, correlation = rng.exponential(size=(n, 1)), rng.uniform(size=(n, 1)), rng.uniform(-1, 1, size=(n, 1))
    z1, z2 = rng.normal(size=(2, n, 3))
    beta[:, layout.term_indices("county")] = np.sqrt(2 * split) * t * z1
    beta[:, layout.term_indices("county_slope")] = np.sqrt(2 * (1 - split)) * t * (correlation * z1 + np.sqrt(1 - correlation**2) * z2)
    eta = np.einsum("cj,ncj->nc", cells.x, beta[:, cells.index])
    loglik = eta @ cells.weighted_yes - np.logaddexp(0, eta) @ cells.weight
    p = np.stack([np.average(1 / (1 + np.exp(-eta[:, cells.area == k])), axis=1, weights=cells.rows[cells.area == k]) for k in range(3)])
    weights = np.exp(loglik - loglik.max())
    mean = np.average(p, axis=1, weights=weights)
    return mean, np.sqrt(np.average((p - mean[:, None]) ** 2, axis=1, weights=weights))


def test_a_chain_reaches_the_exact_posterior_and_repeats_itself():
    cells = made_up_cells()
    found = run_chain(cells, [1, 0], 6000, 300)
    areas = np.stack(found.loc[found["kind"] == "area", "draws"])
    mean, sd = weighted_prior_draws(cells)
    assert np.all(np.abs(areas.mean(axis=1) - mean) < 0.15 * sd)
    assert np.all(np.abs(areas.std(axis=1) / sd - 1) < 0.12)
    again, other = (run_chain(cells, [1, k], 20, 300) for k in (0, 1))
    first = lambda frame: np.stack(frame["draws"])[:, :20]
    assert np.array_equal(first(again), first(found)) and not np.array_equal(first(again), first(other))


def test_polya_gamma_moments():
    rng = np.random.default_rng(9)
    for b, c in [(0.2, 0.0), (1.0, 1.5), (7.5, -4.0), (120.0, 0.5)]:
        drawn = polya_gamma(np.full(200_000, b), np.full(200_000, c), rng)
        mean = b / 4 if c == 0 else b * np.tanh(c / 2) / (2 * c)
        variance = b / 24 if c == 0 else b * (np.sinh(c) - c) / (4 * c**3 * np.cosh(c / 2) ** 2)
        assert abs(drawn.mean() / mean - 1) < 0.02 and abs(drawn.var() / variance - 1) < 0.05


def test_convergence_equals_the_textbook_formula(spark):
    rng = np.random.default_rng(10)
    draws = rng.normal(size=(4, 100)) + np.array([[0], [0], [0], [0.8]])
    rows = [(k, "area", "a", "", d.tolist()) for k, d in enumerate(draws)] + [(k, "area", "b", "", [1.0] * 100) for k in range(4)]
    table = spark.createDataFrame(rows, "chain int, kind string, term string, level string, draws array<double>")
    found = {r["term"]: r for r in convergence(table).collect()}
    halves = draws.reshape(8, 50)
    within, between = halves.var(axis=1, ddof=1).mean(), halves.mean(axis=1).var(ddof=1)
    assert abs(found["a"]["rhat"] - np.sqrt((within * 49 / 50 + between) / within)) < 1e-9
    assert abs(found["a"]["sd"] - draws.std(ddof=1)) < 1e-9 and abs(found["a"]["mean"] - draws.mean()) < 1e-9
    assert found["b"]["rhat"] == 1.0


class NoNoise:
    def standard_normal(self, size):
        return np.zeros(size)


def test_counties_are_eliminated_with_the_parameters_of_their_own_state_only():
    spec = ModelSpec(
        fixed=(("intercept", None),),
        groups=(GroupTerm("state", ("state",)), GroupTerm("county", ("county",)), GroupTerm("county_slope", ("county",), "share")),
        pairs=(("county", "county_slope"),),
        blocked_pair=("county", "county_slope"),
    )
    levels = [("state", str(i)) for i in range(4)] + [(t, str(i)) for t in ("county", "county_slope") for i in range(8)]
    layout = build_layout(pd.DataFrame(levels, columns=["term", "level"]), spec)
    rng = np.random.default_rng(3)
    county = np.repeat(np.arange(8), 3)
    index = np.stack([layout.term_indices(t)[level] for t, level in (
        ("intercept", np.zeros(24, int)), ("state", county // 2), ("county", county), ("county_slope", county)
    )], axis=1)
    x = np.stack([np.ones(24), np.ones(24), np.ones(24), rng.uniform(size=24)], axis=1)
    weight, omega = rng.uniform(1, 2, 24), rng.uniform(0.1, 0.3, 24)
    cells = SurveyCells(layout, index, x, weight, weight * rng.uniform(size=24), np.ones(24), county, list("abcdefgh"), {}, {})
    step = NormalStep(cells)
    assert [(len(dense), len(blocks)) for dense, blocks in step.coupled] == [(2, 2)] * 4

    block = np.array([[2.0, 0.5], [0.5, 1.0]])
    drawn = step.draw(omega, (np.ones(layout.n_dense), [], block), NoNoise())
    design = np.zeros((24, layout.n))
    np.put_along_axis(design, index, x, axis=1)
    precision = np.eye(layout.n)
    for k in range(layout.n_dense, layout.n, 2):
        precision[k : k + 2, k : k + 2] = block
    expected = np.linalg.solve(design.T @ (omega[:, None] * design) + precision, design.T @ (cells.weighted_yes - weight / 2))
    np.testing.assert_allclose(drawn, expected, atol=1e-10)
