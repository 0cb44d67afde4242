"""Bootstrap intervals of the AUC against plain resampling in NumPy, on scores made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from mrpark.operators.resampling import auc_gain, copies


def plain_auc(score: np.ndarray, label: np.ndarray) -> float:
    ones, zeros = score[label == 1][:, None], score[label == 0]
    return float(((ones > zeros) + 0.5 * (ones == zeros)).mean())


def test_intervals_are_near_a_plain_bootstrap_and_repeat(spark):
    rng = np.random.default_rng(5)
    label = rng.integers(0, 2, 1_500)
    # The baseline has many ties.
    model, share = label * 0.5 + rng.normal(size=1_500), np.round(label * 0.3 + rng.normal(size=1_500))
    rows = [(i, float(m), float(s), int(y)) for i, (m, s, y) in enumerate(zip(model, share, label))]
    table = spark.createDataFrame([*rows, (-1, None, 0.0, 1), (-2, 5.0, None, 0), (-3, 0.1, 0.1, None)], "id long, model double, share double, y int")
    found = auc_gain(table.repartition(5), "model", "share", "y", "id").collect()
    assert found == auc_gain(table.repartition(2), "model", "share", "y", "id").collect()
    drawn = [rng.integers(0, 1_500, 1_500) for _ in range(1_000)]
    plain = np.array([(plain_auc(model[d], label[d]), plain_auc(share[d], label[d])) for d in drawn])
    whole = (plain_auc(model, label), plain_auc(share, label))
    expected = {"model": (whole[0], plain[:, 0]), "share": (whole[1], plain[:, 1]), "gain": (whole[0] - whole[1], plain[:, 0] - plain[:, 1])}
    for row in found:
        auc, values = expected[row["score"]]
        assert row["auc"] == pytest.approx(auc, abs=1e-12)
        assert [row["low"], row["high"]] == pytest.approx(list(np.quantile(values, [0.025, 0.975])), abs=0.008)


def test_rows_without_either_choice_have_no_auc(spark):
    table = spark.createDataFrame([(1, 0.2, 0.3, 1), (2, 0.4, 0.1, 1)], "id long, a double, b double, y int")
    for rows in (table, table.limit(0)):
        assert [tuple(r) for r in auc_gain(rows, "a", "b", "y", "id").collect()] == [(s, None, None, None) for s in ("a", "b", "gain")]


def test_rows_are_drawn_independently_once_on_average():
    drawn = copies(np.random.default_rng(6).integers(-(2**62), 2**62, 2_000), 500)[:, 1:]
    assert abs(drawn.mean() - 1) < 0.01 and abs(drawn.var() - 1) < 0.01
    assert np.abs(np.corrcoef(drawn[:, :40].T) - np.eye(40)).max() < 0.12
