"""Area intervals from scored cells against a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest

from mrpark.operators.intervals import area_intervals


def _brute(rows, level):
    out = {}
    areas = {r[0] for r in rows}
    for a in areas:
        cells = [r for r in rows if r[0] == a]
        n = np.array([c[1] for c in cells], dtype=float)
        p = np.array([c[2] for c in cells], dtype=float)
        per_draw = (n[:, None] * p).sum(axis=0) / n.sum()
        tail = (1 - level) / 2
        out[a] = (
            int(n.sum()),
            per_draw.mean(),
            np.percentile(per_draw, 100 * tail),
            np.percentile(per_draw, 100 * (1 - tail)),
            len(per_draw),
        )
    return out


@pytest.mark.parametrize("level", [0.9, 0.5])
def test_area_intervals_match_numpy(spark, level):
    rng = np.random.default_rng(7)
    rows = []
    # Made-up scored cells: three areas (one null), cells of very different size.
    for area, n_cells in [("001", 5), ("002", 1), (None, 3)]:
        for _ in range(n_cells):
            n = int(rng.integers(1, 500))
            probs = rng.uniform(0.01, 0.99, size=37).tolist()
            rows.append((area, n, probs))
    df = spark.createDataFrame(rows, "area string, n bigint, _probs array<double>")
    got = {r["area"]: r for r in area_intervals(df, "area", "n", level=level).collect()}
    want = _brute(rows, level)
    assert set(got) == set(want)
    for a, (n, est, lo, hi, draws) in want.items():
        r = got[a]
        assert r["n"] == n
        assert r["draws"] == draws
        assert r["estimate"] == pytest.approx(est, rel=1e-12)
        assert r["lower"] == pytest.approx(lo, rel=1e-12)
        assert r["upper"] == pytest.approx(hi, rel=1e-12)
        assert r["lower"] <= r["estimate"] <= r["upper"]


def test_one_cell_area_interval_is_its_draw_quantiles(spark):
    probs = [0.1, 0.2, 0.3, 0.4, 0.5]
    df = spark.createDataFrame([("x", 10, probs)], "area string, n bigint, _probs array<double>")
    r = area_intervals(df, "area", "n", level=0.5).first()
    assert r["estimate"] == pytest.approx(0.3)
    assert r["lower"] == pytest.approx(0.2)
    assert r["upper"] == pytest.approx(0.4)
