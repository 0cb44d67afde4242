"""Sampled posterior of the weighted multilevel logistic model.

Each Markov chain is one Spark task over the survey's model cells, of which
geography and categories allow only so many.  A step of the chain draws, in turn:

1. a Polya-Gamma weight per cell, under which the likelihood is normal
   (Polson, Scott and Windle, 2013);
2. all coefficients at once from their joint normal distribution, the county
   blocks eliminated first;
3. the variances, once given the effects and once given the effects divided by
   their spread (Yu and Meng, 2011), which keeps small variances from sticking.

Priors: coefficients of covariates normal with sd 2.5 over the covariate's own;
the intercept, covariates centred, normal with sd 2.5; the sd of a group term
exponential(1).  The two variances of an intercept-slope pair sum to 2 t^2 with t
exponential(1); their split and the correlation are uniform.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.operators.multilevel import STAR, Layout, _cell_arrays, fit_table

CHAINS = 4
KEPT = 1_000
WARM_UP = 250
PRIOR_SD = 2.5
# Chains get all cells, so there must not be more than this many.
MOST_CELLS = 1_000_000
SMALLEST_SD = 1e-3
# Terms of a Polya-Gamma variable that are drawn one by one; a gamma variable stands for the rest.
SERIES = 12
DRAWS_SCHEMA = "chain int, kind string, term string, level string, draws array<double>"


def polya_gamma(b: np.ndarray, c: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draws from PG(b, c) for real b > 0."""
    c = np.maximum(np.abs(c), 1e-4)
    scale = 1 / (2 * math.pi**2 * ((np.arange(SERIES) + 0.5)[:, None] ** 2 + (c / (2 * math.pi)) ** 2))
    drawn = (rng.standard_gamma(np.broadcast_to(b, scale.shape)) * scale).sum(axis=0)
    small = c < 0.05
    safe = np.where(small, 1.0, np.minimum(c, 300.0))
    mean = b * np.where(small, 0.25 - c**2 / 48, np.tanh(safe / 2) / (2 * safe))
    variance = b * np.where(small, 1 / 24 - c**2 / 120, (np.sinh(safe) - safe) / (4 * safe**3 * np.cosh(safe / 2) ** 2))
    rest_mean = np.maximum(mean - b * scale.sum(axis=0), 1e-12 * mean)
    rest_variance = np.maximum(variance - b * (scale**2).sum(axis=0), 1e-12 * variance)
    return drawn + rng.standard_gamma(rest_mean**2 / rest_variance) * rest_variance / rest_mean


def slice_step(value: float, low: float, high: float, log_density: Callable[[float], float], rng: np.random.Generator) -> float:
    """One slice-sampling update of ``value`` inside (low, high) (Neal, 2003)."""
    level = log_density(value) - rng.exponential()
    while True:
        proposal = rng.uniform(low, high)
        if log_density(proposal) >= level:
            return proposal
        low, high = (proposal, high) if proposal < value else (low, proposal)


@dataclass(frozen=True)
class SurveyCells:
    """What a chain needs of the survey: design, weights and rows per cell, covariates centred."""

    layout: Layout
    index: np.ndarray
    x: np.ndarray
    weight: np.ndarray
    weighted_yes: np.ndarray
    rows: np.ndarray
    area: np.ndarray
    areas: list[str]
    centres: dict[str, float]
    precisions: dict[str, float]


def survey_cells(cells: DataFrame, layout: Layout, area: str) -> SurveyCells:
    """Bring the model cells to the driver, to be sent to the chains."""
    spec = layout.spec
    table = fit_table(cells, spec, keep=(area, "n")).limit(MOST_CELLS + 1).toArrow().to_pandas()
    if len(table) > MOST_CELLS:
        raise ValueError(f"the survey has more than {MOST_CELLS} model cells; sample from fewer categories")
    table = table.iloc[np.lexsort((table["sum_wy"], table["sum_w"], table["lv"].map("\x00".join)))].reset_index(drop=True)
    index, x = _cell_arrays(table, layout)
    x = np.where(index < 0, 0.0, x)
    rows = table["n"].to_numpy(float)
    centres, precisions = {}, {}
    for place, (term, column) in enumerate(spec.fixed):
        if column is None:
            precisions[term] = PRIOR_SD**-2
            continue
        centres[term] = float(np.average(x[:, place], weights=rows))
        x[:, place] -= centres[term]
        spread = float((rows * x[:, place] ** 2).sum() / max(rows.sum() - 1, 1))
        precisions[term] = max(spread, 1e-12) / PRIOR_SD**2
    areas, codes = np.unique(table[area].to_numpy(str), return_inverse=True)
    return SurveyCells(
        # Sums of weights differ in their last digits from run to run.
        layout, np.maximum(index, 0), x, table["sum_w"].to_numpy(float).round(9), table["sum_wy"].to_numpy(float).round(9),
        rows, codes, areas.tolist(), centres, precisions,
    )


class NormalStep:
    """Joint draws of all coefficients, given the normal likelihood of the cells."""

    def __init__(self, cells: SurveyCells):
        lay, index, x = cells.layout, cells.index, cells.x
        self.cells, self.n, self.n_dense, self.blocks = cells, lay.n, lay.n_dense, len(lay.block_levels)
        i, j = np.triu_indices(index.shape[1])
        low, high = np.minimum(index[:, i], index[:, j]), np.maximum(index[:, i], index[:, j])
        # Off-diagonal products of different terms that share a parameter count twice.
        products = x[:, i] * x[:, j] * np.where((low == high) & (i != j), 2.0, 1.0)
        # Products of one pair of parameters lie together, so that they are summed in one go.
        cell, pair = np.nonzero(products)
        places = (low * lay.n + high)[cell, pair]
        order = np.argsort(places, kind="stable")
        self.cell, self.products = cell[order], products[cell, pair][order]
        keys, self.starts, n_cells = np.unique(places[order], return_index=True, return_counts=True)
        self.at = np.divmod(keys, lay.n)
        self.coupled = self.coupled_parts(n_cells)

    def coupled_parts(self, n_cells: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Blocks in sets, each with the dense parameters that share a cell with any of them.

        A county meets few dense parameters outside its own state.  Blocks are put
        together by the rarest parameter that all their cells have, the state.
        """
        i, j = self.at
        met = np.zeros((self.n_dense, self.blocks))
        meets = (i < self.n_dense) & (j >= self.n_dense)
        np.maximum.at(met, (i[meets], (j[meets] - self.n_dense) // 2), n_cells[meets])
        if not met.size:
            return []
        rarity = np.where(met == met.max(axis=0), (met > 0).sum(axis=1)[:, None], self.blocks + 1)
        shared = rarity.argmin(axis=0)
        sets = [np.flatnonzero(shared == s) for s in np.unique(shared)]
        return [(np.flatnonzero(met[:, blocks].any(axis=1)), blocks) for blocks in sets]

    def information(self, omega: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """X'WX as the dense part, its coupling with the blocks, and the blocks."""
        values = np.add.reduceat(self.products * omega[self.cell], self.starts)
        i, j = self.at
        nd = self.n_dense
        dense, coupled = j < nd, (i < nd) & (j >= nd)
        A, B, C = np.zeros((nd, nd)), np.zeros((nd, 2 * self.blocks)), np.zeros((self.blocks, 2, 2))
        A[i[dense], j[dense]] = A[j[dense], i[dense]] = values[dense]
        B[i[coupled], j[coupled] - nd] = values[coupled]
        own = i >= nd
        k, a, b = (i[own] - nd) // 2, (i[own] - nd) % 2, (j[own] - nd) % 2
        C[k, a, b] = C[k, b, a] = values[own]
        return A, B, C

    def draw(self, omega: np.ndarray, prior: tuple, rng: np.random.Generator) -> np.ndarray:
        cells, nd, K = self.cells, self.n_dense, self.blocks
        A, B, C = self.information(omega)
        diagonal, pairs, block = prior
        A[np.diag_indices(nd)] += diagonal
        for first, second, precision in pairs:
            A[first, first] += precision[0, 0]
            A[second, second] += precision[1, 1]
            A[first, second] += precision[0, 1]
            A[second, first] += precision[1, 0]
        kappa = cells.weighted_yes - cells.weight / 2
        g = np.bincount(cells.index.ravel(), weights=(cells.x * kappa[:, None]).ravel(), minlength=self.n)
        beta = np.empty(self.n)
        right = g[:nd]
        if K:
            C_inv = np.linalg.inv(C + block)
            g_block = g[nd:].reshape(K, 2)
            right = right - B @ (C_inv @ g_block[:, :, None]).ravel()
            B_blocks = B.reshape(nd, K, 2)
            for dense, blocks in self.coupled:
                part = B_blocks[np.ix_(dense, blocks)]
                solved = (part[:, :, None, :] @ C_inv[blocks]).reshape(len(dense), -1)
                A[np.ix_(dense, dense)] -= solved @ part.reshape(len(dense), -1).T
        A = (A + A.T) / 2
        beta[:nd] = np.linalg.solve(A, right + np.linalg.cholesky(A) @ rng.standard_normal(nd))
        if K:
            left = g_block - (B.T @ beta[:nd]).reshape(K, 2)
            noise = np.linalg.cholesky(C_inv) @ rng.standard_normal((K, 2, 1))
            beta[nd:] = ((C_inv @ left[:, :, None]) + noise).ravel()
        return beta


def covariance(t: float, split: float, correlation: float) -> np.ndarray:
    """Covariance of an intercept-slope pair: variances 2 t^2 split and 2 t^2 (1 - split)."""
    a, b = math.sqrt(2 * split) * t, math.sqrt(2 * (1 - split)) * t
    return np.array([[a * a, correlation * a * b], [correlation * a * b, b * b]])


class Chain:
    """One Markov chain: coefficients and the spread of every group term."""

    def __init__(self, cells: SurveyCells, rng: np.random.Generator):
        self.cells, self.rng, self.step = cells, rng, NormalStep(cells)
        lay = cells.layout
        paired = {t for pair in lay.spec.pairs for t in pair}
        self.places = {t: k for k, t in enumerate(lay.terms)}
        self.single = {g.name: 0.5 for g in lay.spec.groups if g.name not in paired}
        self.paired = {pair: (0.5, 0.5, 0.0) for pair in lay.spec.pairs}
        self.beta = rng.normal(0, 0.5, lay.n)
        self.eta = self.predictor(self.beta)

    def predictor(self, beta: np.ndarray) -> np.ndarray:
        return (self.cells.x * beta[self.cells.index]).sum(axis=1)

    def prior(self) -> tuple:
        """Prior precision: dense diagonal, dense pairs and the county block."""
        lay = self.cells.layout
        diagonal, pairs, block = np.zeros(lay.n_dense), [], np.zeros((2, 2))
        for term, precision in self.cells.precisions.items():
            diagonal[lay.term_indices(term)] = precision
        for term, sd in self.single.items():
            diagonal[lay.term_indices(term)] = sd**-2
        for pair, spread in self.paired.items():
            precision = np.linalg.inv(covariance(*spread))
            if pair == lay.spec.blocked_pair:
                block = precision
            else:
                pairs.append((*map(lay.term_indices, pair), precision))
        return diagonal, pairs, block

    def part(self, term: str, values: np.ndarray) -> np.ndarray:
        """What a term adds to each cell if its levels have ``values``, laid out like the coefficients."""
        at = self.places[term]
        return self.cells.x[:, at] * values[self.cells.index[:, at]]

    def update_single(self, term: str, omega: np.ndarray) -> None:
        """The sd of a term: given its effects, then given its effects over their sd."""
        at, rng = self.cells.layout.term_indices(term), self.rng
        squares, levels = float((self.beta[at] ** 2).sum()), len(at)
        log_sd, offset = math.log(self.single[term]), rng.uniform(0, 3)

        def density(v: float) -> float:
            return v - levels * v - squares / 2 * math.exp(-2 * v) - math.exp(v)

        sd = math.exp(slice_step(log_sd, max(log_sd - offset, math.log(SMALLEST_SD)), log_sd - offset + 3, density, rng))
        standard = np.zeros(len(self.beta))
        standard[at] = self.beta[at] / sd
        feature = self.part(term, standard)
        others = self.eta - feature * sd
        kappa = self.cells.weighted_yes - self.cells.weight / 2
        a, b = float(omega @ feature**2), float(feature @ (kappa - omega * others))
        new = slice_step(sd, SMALLEST_SD, max(2 * sd, sd + 8 / math.sqrt(a + 0.1)) + 3, lambda s: b * s - a * s * s / 2 - s, rng)
        self.single[term] = new
        self.beta[at] = standard[at] * new
        self.eta = others + feature * new

    def update_pair(self, pair: tuple[str, str], omega: np.ndarray) -> None:
        """The covariance of an intercept-slope pair, in the same two ways."""
        lay, rng = self.cells.layout, self.rng
        first, second = (lay.term_indices(t) for t in pair)
        effects = np.stack([self.beta[first], self.beta[second]])
        moments, levels = effects @ effects.T, effects.shape[1]

        def given_effects(spread: tuple[float, float, float]) -> float:
            cov = covariance(*spread)
            det = cov[0, 0] * cov[1, 1] - cov[0, 1] ** 2
            inverse = np.array([[cov[1, 1], -cov[0, 1]], [-cov[0, 1], cov[0, 0]]]) / det
            return -levels / 2 * math.log(det) - float((inverse * moments).sum()) / 2

        spread = self.slice_spread(self.paired[pair], given_effects)
        standard = np.linalg.solve(np.linalg.cholesky(covariance(*spread)), effects)
        z1, z2 = np.zeros(len(self.beta)), np.zeros(len(self.beta))
        z1[first] = z1[second] = standard[0]
        z2[second] = standard[1]
        features = np.stack([self.part(pair[0], z1), self.part(pair[1], z1), self.part(pair[1], z2)])

        def factors(values: tuple[float, float, float]) -> np.ndarray:
            lower = np.linalg.cholesky(covariance(*values))
            return np.array([lower[0, 0], lower[1, 0], lower[1, 1]])

        others = self.eta - factors(spread) @ features
        kappa = self.cells.weighted_yes - self.cells.weight / 2
        a, b = (features * omega) @ features.T, features @ (kappa - omega * others)

        def given_standard(values: tuple[float, float, float]) -> float:
            lower = factors(values)
            return float(b @ lower - lower @ a @ lower / 2)

        spread = self.slice_spread(spread, given_standard)
        self.paired[pair] = spread
        self.beta[first], self.beta[second] = np.linalg.cholesky(covariance(*spread)) @ standard
        self.eta = others + factors(spread) @ features

    def slice_spread(self, spread: tuple[float, float, float], likelihood: Callable[[tuple], float]) -> tuple[float, float, float]:
        """Update t, the split and the correlation of a pair one after the other."""
        t, split, correlation = spread
        log_t, offset = math.log(t), self.rng.uniform(0, 3)
        log_t = slice_step(
            log_t, max(log_t - offset, math.log(SMALLEST_SD)), log_t - offset + 3,
            lambda v: likelihood((math.exp(v), split, correlation)) - math.exp(v) + v, self.rng,
        )
        t = math.exp(log_t)
        split = slice_step(split, 1e-4, 1 - 1e-4, lambda v: likelihood((t, v, correlation)), self.rng)
        correlation = slice_step(correlation, -0.9999, 0.9999, lambda v: likelihood((t, split, v)), self.rng)
        return t, split, correlation

    def advance(self) -> None:
        omega = polya_gamma(self.cells.weight, self.eta, self.rng)
        self.beta = self.step.draw(omega, self.prior(), self.rng)
        self.eta = self.predictor(self.beta)
        for term in self.single:
            self.update_single(term, omega)
        for pair in self.paired:
            self.update_pair(pair, omega)

    def new_levels(self) -> dict[str, float]:
        """An effect of each group term for a level that the survey lacks."""
        found = {t: sd * self.rng.standard_normal() for t, sd in self.single.items()}
        for pair, spread in self.paired.items():
            found |= dict(zip(pair, np.linalg.cholesky(covariance(*spread)) @ self.rng.standard_normal(2), strict=True))
        return found

    def variances(self) -> dict[tuple[str, str], float]:
        found = {(t, t): sd * sd for t, sd in self.single.items()}
        for (a, s), spread in self.paired.items():
            cov = covariance(*spread)
            found |= {(a, a): cov[0, 0], (a, s): cov[0, 1], (s, s): cov[1, 1]}
        return found


def run_chain(cells: SurveyCells, seed: list[int], kept: int, warm_up: int) -> pd.DataFrame:
    """kind, term, level and draws of everything a chain keeps: effects, new levels, variances and areas."""
    used = cells.weight > 0
    chain = Chain(
        SurveyCells(
            cells.layout, cells.index[used], cells.x[used], cells.weight[used], cells.weighted_yes[used],
            cells.rows[used], cells.area[used], cells.areas, cells.centres, cells.precisions,
        ),
        np.random.default_rng(seed),
    )
    lay = cells.layout
    effects, areas = np.empty((lay.n, kept)), np.empty((len(cells.areas), kept))
    stars, variances = [], []
    total = np.bincount(cells.area, weights=cells.rows)
    for n in range(-warm_up, kept):
        chain.advance()
        if n < 0:
            continue
        effects[:, n] = chain.beta
        p = 1 / (1 + np.exp(-(cells.x * chain.beta[cells.index]).sum(axis=1)))
        areas[:, n] = np.bincount(cells.area, weights=cells.rows * p) / total
        stars.append(chain.new_levels())
        variances.append(chain.variances())
    # Back from centred covariates.
    intercept = next(t for t, column in lay.spec.fixed if column is None)
    for term, centre in cells.centres.items():
        effects[lay.index[intercept][""]] -= centre * effects[lay.index[term][""]]
    rows = [("effect", t, level, d) for (t, level), d in zip(lay.names(), effects, strict=True)]
    rows += [("effect", t, STAR, np.array([s[t] for s in stars])) for t in stars[0]]
    rows += [("variance", a, b, np.array([v[a, b] for v in variances])) for a, b in variances[0]]
    rows += [("area", name, "", d) for name, d in zip(cells.areas, areas, strict=True)]
    return pd.DataFrame(rows, columns=["kind", "term", "level", "draws"])


def sample_posterior(
    spark: SparkSession,
    cells: DataFrame,
    layout: Layout,
    area: str = "county_fips",
    chains: int = CHAINS,
    kept: int = KEPT,
    warm_up: int = WARM_UP,
    seed: int = 2020,
) -> DataFrame:
    """Draws of every chain: chain, kind, term, level, draws.

    ``cells`` is the output of ``survey_cell_sums`` and ``layout`` that of a fit to
    them.  ``area`` rows hold the mean probability over the rows of each area.
    Every chain has its own seed and starting point, so a chain that is run again
    after a lost executor repeats its draws.
    """
    sent = spark.sparkContext.broadcast(survey_cells(cells, layout, area))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chain in batch["id"].tolist():
                found = run_chain(sent.value, [seed, chain], kept, warm_up)
                found.insert(0, "chain", chain)
                yield found

    return spark.range(0, chains, 1, chains).mapInPandas(run, DRAWS_SCHEMA)


def convergence(draws: DataFrame) -> DataFrame:
    """Mean, sd and split-chain R-hat over all chains for every kind, term and level."""
    half = F.floor(F.size("draws") / 2).cast("int")
    halves = draws.select(
        "kind", "term", "level", half.alias("n"), F.explode(F.array(F.slice("draws", F.lit(1), half), F.slice("draws", half + 1, half))).alias("part")
    )

    def total(values: Column, of: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + of(v))

    means = halves.withColumn("mean", total(F.col("part"), lambda v: v) / F.col("n"))
    spread = total(F.col("part"), lambda v: (v - F.col("mean")) * (v - F.col("mean"))) / (F.col("n") - 1)
    moments = means.withColumn("variance", spread).groupBy("kind", "term", "level").agg(
        F.avg("mean").alias("mean"), F.avg("variance").alias("within"), F.var_samp("mean").alias("between"),
        F.first("n").alias("n"), F.count("*").alias("parts"),
    )
    within = F.col("within") * (F.col("n") - 1) / F.col("n")
    r_hat = F.when(F.col("within") > 0, F.sqrt((within + F.col("between")) / F.col("within"))).otherwise(F.lit(1.0))
    all_draws = F.col("n") * F.col("parts")
    variance = (within + F.col("between") * (F.col("parts") - 1) / F.col("parts")) * all_draws / (all_draws - 1)
    return moments.select("kind", "term", "level", "mean", F.sqrt(variance).alias("sd"), r_hat.alias("rhat"))


def save_sampled_model(draws: DataFrame, summary: DataFrame, n_cells: int, path: str, most_r_hat: float = 1.05) -> None:
    """Write the draws as the model tables that the scoring jobs load, and ``convergence`` beside them.

    ``summary`` is the ``convergence`` of the draws.  The model counts as
    converged if R-hat is at most ``most_r_hat`` for every effect and variance.
    """
    effects = draws.where("kind = 'effect'").groupBy("term", "level").agg(F.sort_array(F.collect_list(F.struct("chain", "draws"))).alias("parts"))
    effects.select("term", "level", F.flatten(F.col("parts.draws")).alias("draws")).write.parquet(f"{path}/draws")
    found = summary.where("kind = 'effect'")
    known = found.where(F.col("level") != STAR).select("term", "level", F.col("mean").alias("estimate"), "sd")
    # The row of a new level holds the spread of its term.
    new = found.where(F.col("level") == STAR).select("term", "level", F.col("sd").alias("estimate"), F.lit(None).cast("double").alias("sd"))
    known.unionByName(new).write.parquet(f"{path}/estimates")
    variances = summary.where("kind = 'variance'")
    variances.select("term", F.col("level").alias("term2"), F.col("mean").alias("value")).write.parquet(f"{path}/variances")
    summary.where("kind != 'area'").drop("kind").write.parquet(f"{path}/convergence")
    spark = draws.sparkSession
    sizes = spark.read.parquet(f"{path}/draws").agg(F.max(F.size("draws")), F.count_if(F.col("level") != STAR)).first()
    worst = summary.where("kind != 'area'").agg(F.max("rhat")).first()[0]
    spark.createDataFrame(
        [(worst <= most_r_hat, sizes[0], None, sizes[1], n_cells, sizes[0])],
        "converged boolean, iterations int, objective double, n_params int, n_cells bigint, n_draws int",
    ).write.parquet(f"{path}/fit_info")
