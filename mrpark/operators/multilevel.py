"""Weighted multilevel logistic regression, fitted and scored on Spark.

Fitting (penalised Newton with a Laplace approximation):

1. Survey rows are collapsed to cells holding sum(w) and sum(w * y); the
   weighted likelihood depends on nothing else.
2. Each Newton pass runs one Spark job over the cells: every partition
   evaluates its cells with NumPy and emits partial sums of the gradient,
   the (upper) Hessian entries and the log-likelihood; Spark adds them up by
   key.  Only parameter-sized sums reach the driver.
3. The driver solves for the step.  County effects form independent 2 x 2
   blocks, which are eliminated first (Schur complement), so the dense solve
   has only the state, region and interaction levels.
4. Between steps each group term's variance (a 2 x 2 covariance for the
   correlated intercept/slope pairs) is set to the mean over its levels of
   u u' + Cov(u), the EM update of the Laplace approximation.
5. Draws from the normal approximation are stored beside the estimates; a
   new level of a term draws its effect from the term's fitted distribution.

Scoring sends the draws of all levels to the tasks, where each batch of cells
adds up its 18 terms for all draws at once and averages the inverse logit.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.operators.design import VOTE_MODEL, ModelSpec, entry_structs, term_names

DEFAULT_DRAWS = 200
# Survey cells per partition in the Newton passes.
CELLS_PER_PARTITION = 4_000
# While variances still move, they are updated this close to the mode (in log-likelihood).
NEAR_MODE = 1e-4
DEFAULT_SEED = 2020
# Smallest group-term variance (sd about 0.03 on the logit scale).
VARIANCE_FLOOR = 1e-3
STAR = "*"
# Larger draw tables are sent to the tasks in several slices.
DRAW_BROADCAST_BYTES = 256 * 1024 * 1024
# Cells times draws that a task works on at once.
SCORED_AT_ONCE = 1 << 21
# The five primes of the XXH64 hash.
XXH_PRIMES = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)


# --------------------------------------------------------------------------
# Parameter layout


@dataclass
class Layout:
    """Index of every (term, level) parameter.

    Dense parameters come first; the blocked pair (county intercept and
    slope) follows as consecutive pairs, one per level.
    """

    spec: ModelSpec
    terms: list[str]
    levels: dict[str, list[str]]
    index: dict[str, dict[str, int]]
    n_dense: int
    block_levels: list[str] = field(default_factory=list)

    @property
    def n(self) -> int:
        return self.n_dense + 2 * len(self.block_levels)

    def term_indices(self, term: str) -> np.ndarray:
        return np.array([self.index[term][lv] for lv in self.levels[term]], dtype=np.int64)

    def names(self) -> list[tuple[str, str]]:
        by_position = {i: (t, lv) for t in self.terms for lv, i in self.index[t].items()}
        return [by_position[i] for i in range(self.n)]


def build_layout(levels: pd.DataFrame, spec: ModelSpec = VOTE_MODEL) -> Layout:
    """Layout from a table of observed (term, level) pairs."""
    terms = [t for t, _ in spec.fixed] + [g.name for g in spec.groups]
    by_term = {t: sorted(set(levels.loc[levels["term"] == t, "level"])) for t in terms}
    for t, _ in spec.fixed:
        by_term[t] = [""]
    blocked = set(spec.blocked_pair or ())
    index: dict[str, dict[str, int]] = {}
    pos = 0
    for t in terms:
        if t in blocked:
            continue
        index[t] = {}
        for lv in by_term[t]:
            index[t][lv] = pos
            pos += 1
    n_dense = pos
    block_levels: list[str] = []
    if spec.blocked_pair:
        a, s = spec.blocked_pair
        block_levels = sorted(set(by_term[a]) | set(by_term[s]))
        index[a] = {lv: n_dense + 2 * k for k, lv in enumerate(block_levels)}
        index[s] = {lv: n_dense + 2 * k + 1 for k, lv in enumerate(block_levels)}
        by_term[a] = by_term[s] = block_levels
    return Layout(spec, terms, by_term, index, n_dense, block_levels)


# --------------------------------------------------------------------------
# Variance components


@dataclass
class Priors:
    """Prior variances: one per independent group term, 2 x 2 per pair."""

    single: dict[str, float]
    paired: dict[tuple[str, str], np.ndarray]

    @staticmethod
    def initial(spec: ModelSpec, sd: float = 1.0, correlated: bool = True) -> "Priors":
        paired_terms = {t for p in spec.pairs for t in p} if correlated else set()
        single = {g.name: sd * sd for g in spec.groups if g.name not in paired_terms}
        paired = {p: np.eye(2) * sd * sd for p in spec.pairs} if correlated else {}
        return Priors(single, paired)

    def precision(self, lay: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prior precision split as (dense diagonal, dense pair entries, block 2 x 2)."""
        diag = np.zeros(lay.n_dense)
        pair_entries = []
        block = np.zeros((2, 2))
        for t, v in self.single.items():
            idx = lay.term_indices(t)
            diag[idx[idx < lay.n_dense]] += 1.0 / v
        for (a, s), cov in self.paired.items():
            prec = np.linalg.inv(cov)
            if lay.spec.blocked_pair == (a, s):
                block = prec
                continue
            ia = np.array([lay.index[a][lv] for lv in lay.levels[a]], dtype=np.int64)
            is_ = np.array([lay.index[s][lv] for lv in lay.levels[a]], dtype=np.int64)
            pair_entries.append((ia, is_, prec))
        if lay.spec.blocked_pair and lay.spec.blocked_pair not in self.paired:
            a, s = lay.spec.blocked_pair
            block = np.diag([1.0 / self.single[a], 1.0 / self.single[s]])
        return diag, pair_entries, block

    def sd_scale(self) -> np.ndarray:
        """Standard deviations, and signed square roots of covariances."""
        out = [math.sqrt(v) for v in self.single.values()]
        for m in self.paired.values():
            out += [math.sqrt(m[0, 0]), math.sqrt(m[1, 1]), math.copysign(math.sqrt(abs(m[0, 1])), m[0, 1])]
        return np.array(out)

    def max_change(self, other: "Priors") -> float:
        """Largest change on the standard-deviation scale (logit units)."""
        a, b = self.sd_scale(), other.sd_scale()
        return float(np.max(np.abs(a - b))) if len(a) else 0.0


# --------------------------------------------------------------------------
# One distributed pass: log-likelihood, gradient and Hessian partial sums


def _cell_arrays(pdf: pd.DataFrame, lay: Layout) -> tuple[np.ndarray, np.ndarray]:
    lv = np.stack(pdf["lv"].to_numpy())
    xv = np.stack(pdf["xv"].to_numpy()).astype(float)
    idx = np.empty(lv.shape, dtype=np.int64)
    for j, t in enumerate(lay.terms):
        idx[:, j] = pd.Series(lv[:, j]).map(lay.index[t]).fillna(-1).to_numpy(dtype=np.int64)
    xv = np.where(np.isnan(xv), 0.0, xv)
    return idx, xv


def _pass_function(layout_bc, beta_bc):
    def run(batches):
        lay: Layout = layout_bc.value
        beta: np.ndarray = beta_bc.value
        n = lay.n
        grad = np.zeros(n)
        loglik = 0.0
        keys, vals = [], []
        for pdf in batches:
            if len(pdf) == 0:
                continue
            idx, x = _cell_arrays(pdf, lay)
            x = np.where(idx < 0, 0.0, x)
            idx = np.where(idx < 0, 0, idx)
            sw = pdf["sum_w"].to_numpy(dtype=float)
            swy = pdf["sum_wy"].to_numpy(dtype=float)
            eta = (x * beta[idx]).sum(axis=1)
            mu = 1.0 / (1.0 + np.exp(-eta))
            loglik += float(np.sum(swy * eta - sw * np.logaddexp(0.0, eta)))
            np.add.at(grad, idx.ravel(), (x * (swy - sw * mu)[:, None]).ravel())
            w = sw * mu * (1.0 - mu)
            ii = np.broadcast_to(idx[:, :, None], (len(pdf), idx.shape[1], idx.shape[1]))
            jj = np.broadcast_to(idx[:, None, :], ii.shape)
            upper = ii <= jj
            k = (ii * n + jj)[upper]
            v = (w[:, None, None] * x[:, :, None] * x[:, None, :])[upper]
            u, inv = np.unique(k, return_inverse=True)
            keys.append(u)
            vals.append(np.bincount(inv, weights=v))
        frames = []
        if keys:
            u, inv = np.unique(np.concatenate(keys), return_inverse=True)
            s = np.bincount(inv, weights=np.concatenate(vals))
            frames.append(pd.DataFrame({"kind": np.zeros(len(u), np.int32), "key": u, "v": s}))
        nz = np.nonzero(grad)[0]
        frames.append(pd.DataFrame({"kind": np.ones(len(nz), np.int32), "key": nz.astype(np.int64), "v": grad[nz]}))
        frames.append(pd.DataFrame({"kind": np.array([2], np.int32), "key": np.array([0], np.int64), "v": [loglik]}))
        yield pd.concat(frames, ignore_index=True)

    return run


def fit_table(cells: DataFrame, spec: ModelSpec = VOTE_MODEL, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cells as model input: level and x arrays in term order plus the sums and the ``keep`` columns."""
    entries = entry_structs(spec)
    return cells.select(
        *keep,
        F.array(*[e["level"] for e in entries]).alias("lv"),
        F.array(*[e["x"] for e in entries]).alias("xv"),
        F.col("sum_w").cast("double").alias("sum_w"),
        F.col("sum_wy").cast("double").alias("sum_wy"),
    )


@dataclass
class PassResult:
    loglik: float
    grad: np.ndarray
    A: np.ndarray  # dense-dense information
    B: np.ndarray  # dense x block coupling (n_dense x 2K)
    C: np.ndarray  # K x 2 x 2 block information


def _distributed_pass(spark: SparkSession, table: DataFrame, lay: Layout, beta: np.ndarray) -> PassResult:
    sc = spark.sparkContext
    layout_bc = sc.broadcast(lay)
    beta_bc = sc.broadcast(beta)
    try:
        sums = (
            table.mapInPandas(_pass_function(layout_bc, beta_bc), "kind int, key long, v double")
            .groupBy("kind", "key")
            .agg(F.sum("v").alias("v"))
            .toArrow()
            .to_pandas()
        )
    finally:
        layout_bc.unpersist()
        beta_bc.unpersist()
    n, nd, K = lay.n, lay.n_dense, len(lay.block_levels)
    grad = np.zeros(n)
    g = sums[sums["kind"] == 1]
    grad[g["key"].to_numpy()] = g["v"].to_numpy()
    loglik = float(sums.loc[sums["kind"] == 2, "v"].sum())
    h = sums[sums["kind"] == 0]
    i = (h["key"].to_numpy() // n).astype(np.int64)
    j = (h["key"].to_numpy() % n).astype(np.int64)
    v = h["v"].to_numpy()
    A = np.zeros((nd, nd))
    B = np.zeros((nd, 2 * K))
    C = np.zeros((K, 2, 2))
    dd = (i < nd) & (j < nd)
    np.add.at(A, (i[dd], j[dd]), v[dd])
    off = dd & (i != j)
    np.add.at(A, (j[off], i[off]), v[off])
    db = (i < nd) & (j >= nd)
    np.add.at(B, (i[db], j[db] - nd), v[db])
    bb = (i >= nd) & (j >= nd)
    bi, bj = i[bb] - nd, j[bb] - nd
    same = (bi // 2) == (bj // 2)
    bi, bj, bv = bi[same], bj[same], v[bb][same]
    np.add.at(C, (bi // 2, bi % 2, bj % 2), bv)
    offb = (bi % 2) != (bj % 2)
    np.add.at(C, (bj[offb] // 2, bj[offb] % 2, bi[offb] % 2), bv[offb])
    return PassResult(loglik, grad, A, B, C)


# --------------------------------------------------------------------------
# Driver-side linear algebra on parameter-sized matrices


@dataclass
class Solved:
    step: np.ndarray
    S_inv: np.ndarray
    C_inv: np.ndarray
    BC: np.ndarray  # n_dense x K x 2: B_k C_k^-1
    cov_blocks: np.ndarray  # K x 2 x 2 posterior covariance of block pairs
    chol_S: np.ndarray


def _penalised(res: PassResult, lay: Layout, pri: Priors, beta: np.ndarray):
    diag, pairs, block = pri.precision(lay)
    nd, K = lay.n_dense, len(lay.block_levels)
    A = res.A.copy()
    A[np.diag_indices(nd)] += diag
    pen_grad = np.zeros(lay.n)
    pen_grad[:nd] = diag * beta[:nd]
    for ia, is_, prec in pairs:
        A[ia, ia] += prec[0, 0]
        A[is_, is_] += prec[1, 1]
        A[ia, is_] += prec[0, 1]
        A[is_, ia] += prec[1, 0]
        pen_grad[ia] += prec[0, 0] * beta[ia] + prec[0, 1] * beta[is_]
        pen_grad[is_] += prec[1, 0] * beta[ia] + prec[1, 1] * beta[is_]
    C = res.C + block[None, :, :]
    if K:
        bb = beta[nd:].reshape(K, 2)
        pen_grad[nd:] = (bb @ block.T).ravel()
    penalty = 0.5 * float(beta @ pen_grad)
    return A, C, res.grad - pen_grad, res.loglik - penalty


def _solve(A: np.ndarray, B: np.ndarray, C: np.ndarray, g: np.ndarray, nd: int) -> Solved:
    """Newton step and posterior covariance pieces, eliminating the 2 x 2
    blocks first: S = A - B C^-1 B' is the only dense system."""
    K = C.shape[0]
    C_inv = np.linalg.inv(C) if K else np.zeros((0, 2, 2))
    B3 = B.reshape(nd, K, 2)
    # BC[d, k, j] = sum_i B[d, k, i] C_inv[k, i, j], written out for 2 x 2 blocks.
    BC = np.empty_like(B3)
    for j in range(2):
        BC[:, :, j] = B3[:, :, 0] * C_inv[None, :, 0, j] + B3[:, :, 1] * C_inv[None, :, 1, j]
    S = A - BC.reshape(nd, 2 * K) @ B.T if K else A.copy()
    S = 0.5 * (S + S.T)
    chol = np.linalg.cholesky(S)
    gD, gC = g[:nd], g[nd:].reshape(K, 2)
    rhs = gD - BC.reshape(nd, 2 * K) @ gC.ravel() if K else gD
    S_inv = np.linalg.inv(S)
    S_inv = 0.5 * (S_inv + S_inv.T)
    dD = S_inv @ rhs
    if K:
        r = gC - (B.T @ dD).reshape(K, 2)
        dC = np.einsum("kij,kj->ki", C_inv, r)
        Q = (S_inv @ BC.reshape(nd, 2 * K)).reshape(nd, K, 2)
        cov_blocks = C_inv.copy()
        for i in range(2):
            for j in range(2):
                cov_blocks[:, i, j] += (BC[:, :, i] * Q[:, :, j]).sum(axis=0)
    else:
        dC = np.zeros((0, 2))
        cov_blocks = np.zeros((0, 2, 2))
    return Solved(np.concatenate([dD, dC.ravel()]), S_inv, C_inv, BC, cov_blocks, chol)


def _posterior_var(lay: Layout, sol: Solved) -> np.ndarray:
    var = np.empty(lay.n)
    var[: lay.n_dense] = np.diag(sol.S_inv)
    if len(lay.block_levels):
        var[lay.n_dense :: 2] = sol.cov_blocks[:, 0, 0]
        var[lay.n_dense + 1 :: 2] = sol.cov_blocks[:, 1, 1]
    return var


def _update_priors(lay: Layout, pri: Priors, beta: np.ndarray, sol: Solved) -> Priors:
    var = _posterior_var(lay, sol)
    single = {}
    for t in pri.single:
        idx = lay.term_indices(t)
        single[t] = max(float(np.mean(beta[idx] ** 2 + var[idx])), VARIANCE_FLOOR)
    paired = {}
    for (a, s) in pri.paired:
        ia = np.array([lay.index[a][lv] for lv in lay.levels[a]], dtype=np.int64)
        is_ = np.array([lay.index[s][lv] for lv in lay.levels[a]], dtype=np.int64)
        u = np.stack([beta[ia], beta[is_]], axis=1)
        if lay.spec.blocked_pair == (a, s):
            cov = sol.cov_blocks
        else:
            S = sol.S_inv
            cov = np.stack(
                [np.stack([S[ia, ia], S[ia, is_]], axis=1), np.stack([S[is_, ia], S[is_, is_]], axis=1)],
                axis=1,
            )
        m = (u[:, :, None] * u[:, None, :] + cov).mean(axis=0)
        m = 0.5 * (m + m.T)
        w, V = np.linalg.eigh(m)
        m = (V * np.maximum(w, VARIANCE_FLOOR)) @ V.T
        paired[(a, s)] = m
    return Priors(single, paired)


def _encode(pri: Priors) -> np.ndarray:
    vec = [math.log(v) for v in pri.single.values()]
    for m in pri.paired.values():
        s1, s2 = math.sqrt(m[0, 0]), math.sqrt(m[1, 1])
        rho = min(max(m[0, 1] / (s1 * s2), -0.999999), 0.999999)
        vec += [math.log(m[0, 0]), math.log(m[1, 1]), math.atanh(rho)]
    return np.array(vec)


def _decode(vec: np.ndarray, like: Priors) -> Priors:
    single = {t: max(math.exp(v), VARIANCE_FLOOR) for t, v in zip(like.single, vec)}
    paired = {}
    rest = vec[len(like.single):]
    for k, p in enumerate(like.paired):
        a, b, r = rest[3 * k: 3 * k + 3]
        v1, v2, rho = math.exp(a), math.exp(b), math.tanh(r)
        c = rho * math.sqrt(v1 * v2)
        paired[p] = np.array([[v1, c], [c, v2]])
    return Priors(single, paired)


def _priors_fixed_point(
    res: "PassResult", lay: Layout, pri: Priors, beta: np.ndarray, tol: float = 1e-4, max_cycles: int = 15
) -> Priors:
    """Variance components at the EM fixed point of the quadratic model of
    the log-likelihood around ``beta`` (no pass over the data).

    Each map solves for the mode under the current variances and applies the
    EM update; SQUAREM extrapolation (Varadhan and Roland, 2008) speeds it up.
    """

    def em(vec: np.ndarray) -> np.ndarray:
        p = _decode(vec, pri)
        A, C, g, _ = _penalised(res, lay, p, beta)
        sol = _solve(A, res.B, C, g, lay.n_dense)
        return _encode(_update_priors(lay, p, beta + sol.step, sol))

    theta = _encode(pri)
    for _ in range(max_cycles):
        t1 = em(theta)
        t2 = em(t1)
        r = t1 - theta
        v = t2 - t1 - r
        nv = float(np.linalg.norm(v))
        if nv > 0:
            alpha = min(-float(np.linalg.norm(r)) / nv, -1.0)
            cand = theta - 2 * alpha * r + alpha * alpha * v
            try:
                new = em(cand)
                if not np.all(np.isfinite(new)):
                    new = t2
            except np.linalg.LinAlgError:
                new = t2
        else:
            new = t2
        done = _decode(new, pri).max_change(_decode(theta, pri)) < tol
        theta = new
        if done:
            break
    return _decode(theta, pri)


# --------------------------------------------------------------------------
# Fitted model


@dataclass
class FittedModel:
    layout: Layout
    beta: np.ndarray
    sd: np.ndarray
    priors: Priors
    converged: bool
    iterations: int
    objective: float
    n_cells: int
    draws: np.ndarray | None = None  # n x D
    star_draws: dict[str, np.ndarray] = field(default_factory=dict)

    def estimates_frame(self) -> pd.DataFrame:
        names = self.layout.names()
        rows = pd.DataFrame(
            {
                "term": [t for t, _ in names],
                "level": [lv for _, lv in names],
                "estimate": self.beta,
                "sd": self.sd,
            }
        )
        stars = []
        for t in self.layout.terms:
            if t in {name for name, _ in self.layout.spec.fixed}:
                continue
            v = _term_variance(self.priors, t)
            L = max(len(self.layout.levels[t]), 1)
            stars.append({"term": t, "level": STAR, "estimate": math.sqrt(v), "sd": math.sqrt(v) / math.sqrt(2 * L)})
        return pd.concat([rows, pd.DataFrame(stars)], ignore_index=True)

    def variances_frame(self) -> pd.DataFrame:
        out = [{"term": t, "term2": t, "value": v} for t, v in self.priors.single.items()]
        for (a, s), m in self.priors.paired.items():
            out += [
                {"term": a, "term2": a, "value": float(m[0, 0])},
                {"term": a, "term2": s, "value": float(m[0, 1])},
                {"term": s, "term2": s, "value": float(m[1, 1])},
            ]
        return pd.DataFrame(out)

    def draws_frame(self) -> pd.DataFrame:
        names = self.layout.names()
        rows = pd.DataFrame(
            {
                "term": [t for t, _ in names],
                "level": [lv for _, lv in names],
                "draws": [d.tolist() for d in self.draws],
            }
        )
        stars = pd.DataFrame(
            {"term": list(self.star_draws), "level": STAR, "draws": [d.tolist() for d in self.star_draws.values()]}
        )
        return pd.concat([rows, stars], ignore_index=True)

    def info_frame(self) -> pd.DataFrame:
        return pd.DataFrame(
            [
                {
                    "converged": bool(self.converged),
                    "iterations": int(self.iterations),
                    "objective": float(self.objective),
                    "n_params": int(self.layout.n),
                    "n_cells": int(self.n_cells),
                    "n_draws": int(0 if self.draws is None else self.draws.shape[1]),
                }
            ]
        )


def _term_variance(pri: Priors, term: str) -> float:
    if term in pri.single:
        return pri.single[term]
    for (a, s), m in pri.paired.items():
        if term == a:
            return float(m[0, 0])
        if term == s:
            return float(m[1, 1])
    raise KeyError(term)


def _draw(lay: Layout, beta: np.ndarray, sol: Solved, pri: Priors, n_draws: int, seed: int):
    rng = np.random.default_rng(seed)
    nd, K = lay.n_dense, len(lay.block_levels)
    eps = rng.standard_normal((nd, n_draws))
    dD = np.linalg.solve(sol.chol_S.T, eps)  # covariance S^-1
    draws = np.empty((lay.n, n_draws))
    draws[:nd] = beta[:nd, None] + dD
    if K:
        shift = np.einsum("dki,dn->kin", sol.BC, dD)  # C^-1 B^T dD
        L = np.linalg.cholesky(sol.C_inv)
        e = rng.standard_normal((K, 2, n_draws))
        block = beta[nd:].reshape(K, 2)[:, :, None] - shift + np.einsum("kij,kjn->kin", L, e)
        draws[nd:] = block.reshape(2 * K, n_draws)
    stars: dict[str, np.ndarray] = {}
    for t, v in pri.single.items():
        stars[t] = rng.standard_normal(n_draws) * math.sqrt(v)
    for (a, s), m in pri.paired.items():
        z = np.linalg.cholesky(m) @ rng.standard_normal((2, n_draws))
        stars[a], stars[s] = z[0], z[1]
    return draws, stars


def fit_multilevel(
    spark: SparkSession,
    cells: DataFrame,
    spec: ModelSpec = VOTE_MODEL,
    estimate_variances: bool = True,
    prior_sd: float = 1.0,
    correlated: bool = True,
    max_passes: int = 200,
    tol: float = 1e-10,
    variance_tol: float = 2e-3,
    n_draws: int = DEFAULT_DRAWS,
    seed: int = DEFAULT_SEED,
) -> FittedModel:
    """Fit the model to survey cells (``survey_cell_sums`` output).

    With ``estimate_variances=False`` the group effects keep independent
    normal priors of standard deviation ``prior_sd`` and the result is the
    unique penalised maximum-likelihood estimate.

    The fit runs until the mode and the variances (on the standard-deviation
    scale, in logits) have settled.  ``max_passes`` only guards against a fit
    that never does; reaching it gives a warning and ``converged=False``.
    """
    # The cells feed the pass table, the level list and the totals; they are
    # as small as the survey, so they are cached for the fit.
    cells = cells.persist()
    table = fit_table(cells, spec)
    n_cells = table.count()
    table = table.coalesce(max(1, math.ceil(n_cells / CELLS_PER_PARTITION))).persist()
    try:
        levels = (
            cells.select(
                F.inline(
                    F.array(
                        *[F.struct(e["term"].alias("term"), e["level"].alias("level")) for e in entry_structs(spec)]
                    )
                )
            )
            .where(F.col("level").isNotNull())
            .distinct()
            .toArrow()
            .to_pandas()
        )
        lay = build_layout(levels, spec)
        pri = Priors.initial(spec, prior_sd, correlated and estimate_variances)
        beta = np.zeros(lay.n)
        tot = cells.agg(F.sum("sum_w").alias("w"), F.sum("sum_wy").alias("wy")).first()
        if tot["w"]:
            ybar = min(max(tot["wy"] / tot["w"], 1e-6), 1 - 1e-6)
            beta[lay.index["intercept"][""]] = math.log(ybar / (1 - ybar))

        # Rounds: Newton passes find the mode under the current variances;
        # at the mode the variances move to their fixed point under the
        # quadratic model of that pass; repeat until they settle.
        prev = None  # (beta, pass result, step, step scale) of the last accepted point
        settled = not estimate_variances
        converged, passes = False, 0
        while passes < max_passes:
            res = _distributed_pass(spark, table, lay, beta)
            passes += 1
            A, C, g, obj = _penalised(res, lay, pri, beta)
            if prev is not None:
                pb, pres, pstep, scale = prev
                prev_obj = _penalised(pres, lay, pri, pb)[3]
                if obj < prev_obj - 1e-9 * abs(prev_obj) and scale > 1e-4:
                    # The step overshot: retry a shorter one from the last point.
                    scale *= 0.5
                    beta = pb + scale * pstep
                    prev = (pb, pres, pstep, scale)
                    continue
            sol = _solve(A, res.B, C, g, lay.n_dense)
            decrement = float(sol.step @ g)
            if decrement < (tol if settled else NEAR_MODE):
                beta = beta + sol.step
                if settled:
                    converged = True
                    break
                new_pri = _priors_fixed_point(res, lay, pri, beta)
                change = new_pri.max_change(pri)
                pri, prev = new_pri, None
                settled = change < variance_tol
                continue
            prev = (beta.copy(), res, sol.step, 1.0)
            beta = beta + sol.step
        if not converged:
            warnings.warn(f"the fit has not converged after {passes} passes over the cells", stacklevel=2)

        # Posterior at the final estimate.
        res = _distributed_pass(spark, table, lay, beta)
        A, C, g, obj = _penalised(res, lay, pri, beta)
        sol = _solve(A, res.B, C, g, lay.n_dense)
        sd = np.sqrt(_posterior_var(lay, sol))
        model = FittedModel(lay, beta, sd, pri, converged, passes, obj, n_cells)
        if n_draws:
            model.draws, model.star_draws = _draw(lay, beta, sol, pri, n_draws, seed)
        return model
    finally:
        table.unpersist()
        cells.unpersist()


# --------------------------------------------------------------------------
# Storing and loading model tables


MODEL_TABLES = ("estimates", "variances", "draws", "fit_info")


def save_model(spark: SparkSession, model: FittedModel, path: str) -> None:
    """Write the model as Parquet tables: estimates, variances, draws, fit_info.

    ``path`` must not hold a model already; nothing there is replaced."""
    tables = {
        "estimates": (model.estimates_frame(), "term string, level string, estimate double, sd double"),
        "variances": (model.variances_frame(), "term string, term2 string, value double"),
        "draws": (model.draws_frame(), "term string, level string, draws array<double>"),
        "fit_info": (
            model.info_frame(),
            "converged boolean, iterations int, objective double, n_params int, n_cells bigint, n_draws int",
        ),
    }
    for name, (frame, schema) in tables.items():
        spark.createDataFrame(frame, schema).write.parquet(f"{path}/{name}")


@dataclass
class StoredModel:
    """Model tables as DataFrames, as read back from storage."""

    estimates: DataFrame
    variances: DataFrame
    draws: DataFrame
    info: DataFrame


def load_model(spark: SparkSession, path: str) -> StoredModel:
    return StoredModel(
        spark.read.parquet(f"{path}/estimates"),
        spark.read.parquet(f"{path}/variances"),
        spark.read.parquet(f"{path}/draws"),
        spark.read.parquet(f"{path}/fit_info"),
    )


def model_tables(spark: SparkSession, model: FittedModel) -> StoredModel:
    """The in-memory model as DataFrames, without writing it."""
    return StoredModel(
        spark.createDataFrame(model.estimates_frame(), "term string, level string, estimate double, sd double"),
        spark.createDataFrame(model.variances_frame(), "term string, term2 string, value double"),
        spark.createDataFrame(model.draws_frame(), "term string, level string, draws array<double>"),
        spark.createDataFrame(
            model.info_frame(),
            "converged boolean, iterations int, objective double, n_params int, n_cells bigint, n_draws int",
        ),
    )


# --------------------------------------------------------------------------
# Scoring


def new_level_places(hashes: np.ndarray, numbers: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` draws stands for draw number i of a new level: ``pmod(xxhash64(level, i), size)``.

    ``hashes`` has ``xxhash64(level)`` of each level, the seed for hashing the number.
    """
    h = hashes.view(np.uint64)[:, None] + np.uint64((XXH_PRIMES[4] + 4) % (1 << 64))
    h = h ^ (numbers.astype(np.uint64) * np.uint64(XXH_PRIMES[0]))
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * np.uint64(XXH_PRIMES[1]) + np.uint64(XXH_PRIMES[2])
    h = (h ^ (h >> np.uint64(33))) * np.uint64(XXH_PRIMES[1])
    h = (h ^ (h >> np.uint64(29))) * np.uint64(XXH_PRIMES[2])
    return (h ^ (h >> np.uint64(32))).view(np.int64) % size


def _scoring_pass(spark: SparkSession, known: pd.DataFrame, star: pd.DataFrame, numbers: np.ndarray, terms: list[str]):
    """Adds one slice of the draws to the sum of probabilities and, if wanted, to their list."""
    places = {t: dict(zip(part["level"], part.index, strict=True)) for t, part in known.groupby("term")}
    stars = {t: np.asarray(d) for t, d in zip(star["term"], star["draws"], strict=True)}
    matrix = np.array(known["draws"].tolist(), float).reshape(len(known), len(numbers))
    sent = spark.sparkContext.broadcast((places, matrix, stars))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, matrix, stars = sent.value
        width = len(numbers)

        def draws(term: str, levels: np.ndarray, hashes: np.ndarray) -> np.ndarray:
            at = pd.Series(levels).map(places.get(term, {})).fillna(-1).to_numpy(np.int64)
            new = at < 0
            found = np.empty((len(at), width))
            found[~new] = matrix[at[~new]]
            if new.any():
                found[new] = stars[term][new_level_places(hashes[new], numbers, len(stars[term]))]
            return found

        for whole in batches:
            for at in range(0, whole.num_rows, max(1, SCORED_AT_ONCE // width)):
                batch = whole.slice(at, max(1, SCORED_AT_ONCE // width))
                levels, hashes, x = (
                    batch[c].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(terms)) for c in ("_levels", "_hashes", "_x")
                )
                eta = np.zeros((len(x), width))
                for j, term in enumerate(terms):
                    eta += draws(term, levels[:, j], np.ascontiguousarray(hashes[:, j])) * x[:, j, None]
                probs = 1.0 / (1.0 + np.exp(-eta))
                columns = {k: batch[k] for k in batch.schema.names}
                columns["_sum"] = pa.array(batch["_sum"].to_numpy() + probs.sum(axis=1))
                if "_probs" in columns:
                    before = batch["_probs"].flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
                    together = np.concatenate([before, probs], axis=1)
                    offsets = np.arange(len(x) + 1, dtype=np.int32) * together.shape[1]
                    columns["_probs"] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(together.ravel()))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def score_cells(
    cells: DataFrame,
    draws: DataFrame,
    keys: list[str],
    spec: ModelSpec = VOTE_MODEL,
    n_draws: int | None = None,
    out_col: str = "p",
    keep_draws: bool = False,
) -> DataFrame:
    """Posterior mean probability of each cell, averaging the inverse logit over draws.

    ``cells`` carries the model variables; its ``keys`` columns stay.  A level the
    model never saw, or a null level, gets draws of its own from the term's
    distribution for new levels: picked by a hash of the level, so that reruns
    agree, new levels vary independently, and the intercept and slope of one
    level stay paired.  A missing covariate contributes 0.  With ``n_draws`` only
    the first ``n_draws`` draws are used; ``keep_draws`` adds ``_probs`` with the
    probability under each.

    Cells are neither exploded nor shuffled.  The draws of the model's levels,
    whose number geography bounds, are sent to the tasks in slices of at most
    DRAW_BROADCAST_BYTES.
    """
    spark = cells.sparkSession
    d = draws if n_draws is None else draws.select("term", "level", F.slice("draws", 1, n_draws).alias("draws"))
    found = d.agg(F.count("*").alias("n"), F.max(F.size("draws")).alias("size")).first()
    size = found["size"] or 0
    width = max(1, DRAW_BROADCAST_BYTES // (8 * max(found["n"], 1)))
    structs = entry_structs(spec)
    table = cells.select(
        *keys,
        F.array(*[e["level"] for e in structs]).alias("_levels"),
        F.array(*[F.xxhash64(e["level"]) for e in structs]).alias("_hashes"),
        F.array(*[F.coalesce(e["x"], F.lit(0.0)) for e in structs]).alias("_x"),
        F.lit(0.0).alias("_sum"),
        *([F.array().cast("array<double>").alias("_probs")] if keep_draws else []),
    )
    star = d.where(F.col("level") == STAR).toArrow().to_pandas()
    for at in range(0, size, width):
        part = d.where(F.col("level") != STAR).select("term", "level", F.slice("draws", at + 1, width).alias("draws"))
        numbers = np.arange(at, min(at + width, size)) + 1
        table = table.mapInArrow(_scoring_pass(spark, part.toArrow().to_pandas(), star, numbers, term_names(spec)), table.schema)
    mean = F.col("_sum") / F.lit(float(size or 1))
    return table.select(*keys, mean.alias(out_col), *(["_probs"] if keep_draws else []))


def with_monte_carlo_error(scored: DataFrame, p_col: str = "p") -> DataFrame:
    """Add ``mc_se``: the standard error of the posterior mean from its draws."""
    probs = F.col("_probs")
    n = F.size(probs).cast("double")
    sq = F.aggregate(probs, F.lit(0.0), lambda acc, p: acc + (p - F.col(p_col)) * (p - F.col(p_col)))
    return scored.withColumn("mc_se", F.sqrt(sq / (n - 1)) / F.sqrt(n))
