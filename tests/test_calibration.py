"""Logit-shift calibration: corrected cell shares meet each area's target."""

from __future__ import annotations

import math

import pytest

from mrpark.operators.calibration import cells_to_people, logit_shift

CELLS = [
    # area, cell, n, p
    ("a", 1, 10, 0.2), ("a", 2, 30, 0.6), ("a", 3, 5, 0.6), ("a", 4, 1, 0.95),
    ("b", 1, 4, 0.5), ("b", 2, 4, 0.5),
    ("c", 1, 7, 0.3),            # target 1: every cell becomes 1
    ("d", 1, 3, 0.4),            # no target
    (None, 1, 9, 0.5),           # no area
]
TARGETS = [("a", 0.41), ("b", 0.7), ("c", 1.0), ("e", 0.3)]


@pytest.fixture()
def calibrated(spark):
    cells = spark.createDataFrame(CELLS, "area string, cell int, n long, p double")
    targets = spark.createDataFrame(TARGETS, "area string, share double")
    return {(r["area"], r["cell"]): r for r in logit_shift(cells, "area", "n", "p", targets, "share").collect()}


def test_weighted_mean_meets_target(calibrated):
    for area, target in [("a", 0.41), ("b", 0.7)]:
        rows = [calibrated[(a, c)] for a, c, _, _ in CELLS if a == area]
        mean = sum(r["n"] * r["p_corrected"] for r in rows) / sum(r["n"] for r in rows)
        assert mean == pytest.approx(target, abs=1e-9)


def test_one_shift_per_area_on_the_logit_scale(calibrated):
    rows = [calibrated[(a, c)] for a, c, _, _ in CELLS if a == "a"]
    shift = rows[0]["shift"]
    for r in rows:
        assert r["shift"] == shift
        z = math.log(r["p"] / (1 - r["p"])) + shift
        assert r["p_corrected"] == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-12)


def test_edge_targets_and_missing_areas(calibrated):
    assert calibrated[("c", 1)]["p_corrected"] == 1.0
    assert calibrated[("c", 1)]["shift"] is None
    assert calibrated[("d", 1)]["p_corrected"] is None
    assert calibrated[(None, 1)]["p_corrected"] is None
    assert len(calibrated) == len(CELLS)


def test_people_take_their_cell_with_null_keys_matching(spark):
    people = spark.createDataFrame(
        [("p1", "01001", 1), ("p2", "01001", None), ("p3", "09999", 2)],
        "lalvoterid string, county_fips string, race int",
    )
    cells = spark.createDataFrame(
        [("01001", 1, 0.2, 0.3), ("01001", None, 0.4, 0.5)],
        "county_fips string, race int, p double, p_corrected double",
    )
    got = {
        r["lalvoterid"]: (r["p_voted_b"], r["p_voted_b_corrected"])
        for r in cells_to_people(people, cells, "p", "p_corrected", keys=("county_fips", "race")).collect()
    }
    assert got == {"p1": (0.2, 0.3), "p2": (0.4, 0.5), "p3": (None, None)}


def test_calibration_summary_reports_before_and_after(spark):
    from mrpark.operators.calibration import calibration_summary

    # Made-up cells of two areas and a null area, with targets the shift must meet.
    cells = spark.createDataFrame(
        [("a", 10, 0.2), ("a", 30, 0.6), ("b", 5, 0.5), (None, 7, 0.3)],
        "area string, n bigint, p double",
    )
    targets = spark.createDataFrame([("a", 0.7), ("b", 0.25)], "area string, t double")
    calibrated = logit_shift(cells, "area", "n", "p", targets, "t")
    got = {r["area"]: r for r in calibration_summary(calibrated, "area", "n", "p").collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["n"] == 40
    assert got["a"]["modelled"] == pytest.approx((10 * 0.2 + 30 * 0.6) / 40)
    assert got["a"]["calibrated"] == pytest.approx(0.7, abs=1e-9)
    assert got["b"]["calibrated"] == pytest.approx(0.25, abs=1e-9)
    # Raising a share needs a positive shift on the logit scale; lowering one a negative shift.
    assert got["b"]["shift"] < 0 < got["a"]["shift"]
    assert got["b"]["shift"] == pytest.approx(math.log(0.25 / 0.75), abs=1e-9)
