"""Published county figures: no hidden value follows from the others, on households made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from mrpark.operators.suppression import safe_county_totals
from mrpark.plans.report import publish_safe_counties

SCHEMA = "state string, county_fips string, stimulus_eligible int, expected_b_corrected double"


def households(spark, sizes: dict):
    rows = [(s, c, i % 2, 0.5 + i) for (s, c), n in sizes.items() for i in range(n)]
    return spark.createDataFrame([*rows, ("AL", "001", None, 9.0)], SCHEMA)


def hidden_rows(found) -> set:
    return {(r["level"], r["state"], r["county_fips"]) for r in found if r["hidden"]}


def derivable(found) -> set:
    """Hidden rows whose value the published ones fix, by the rank of all sums together."""
    counties = [(r["state"], r["county_fips"]) for r in found if r["level"] == "county"]
    covers = {
        "county": lambda r, c: c == (r["state"], r["county_fips"]),
        "state": lambda r, c: c[0] == r["state"],
        "all": lambda r, c: True,
    }
    lines = [(r, [float(covers[r["level"]](r, c)) for c in counties]) for r in found]
    known = np.array([line for r, line in lines if not r["hidden"]] or [[0.0] * len(counties)])
    rank = np.linalg.matrix_rank(known)
    return {
        (r["level"], r["state"], r["county_fips"])
        for r, line in lines
        if r["hidden"] and np.linalg.matrix_rank(np.vstack([known, line])) == rank
    }


def test_the_smallest_visible_row_is_hidden_beside_a_lone_one(spark):
    sizes = {("AL", "001"): 5, ("AL", "003"): 12, ("AL", None): 12, ("AL", "005"): 40, ("GA", "001"): 30, ("GA", "003"): 20, ("WV", "001"): 4}
    found = safe_county_totals(households(spark, sizes)).collect()
    assert hidden_rows(found) == {
        ("county", "AL", "001"), ("county", "AL", "003"),
        ("county", "WV", "001"), ("state", "WV", None),
        # Georgia is the smallest state beside the hidden one, and then needs a hidden county.
        ("state", "GA", None), ("county", "GA", "003"),
    }
    rows = {(r["level"], r["state"], r["county_fips"]): r for r in found}
    assert len(rows) == len(found) == 7 + 3 + 1
    assert rows["county", "AL", None]["households"] == 12 and rows["all", None, None]["households"] == 123
    assert rows["county", "AL", "005"]["eligible_b"] == sum(0.5 + i for i in range(1, 40, 2))
    assert all((r["households"] is None) == r["hidden"] and (r["expected_b"] is None) == r["hidden"] for r in found)


def test_no_hidden_value_can_be_derived(spark):
    rng = np.random.default_rng(4)
    for _ in range(8):
        sizes = {(s, f"{c:03}"): int(rng.choice([2, 9, 10, 11, 25])) for s in ("AL", "GA", "KY")[: rng.integers(1, 4)] for c in range(rng.integers(1, 5))}
        found = safe_county_totals(households(spark, sizes).where("state <> 'AL' OR stimulus_eligible IS NOT NULL")).collect()
        assert derivable(found) == set(), sizes
        assert all(r["hidden"] for r in found if r["level"] == "county" and sizes[r["state"], r["county_fips"]] < 10)


@pytest.mark.parametrize("sizes", [{}, {("AL", "001"): 11, ("AL", "003"): 3, ("GA", "001"): 15, ("GA", None): 50}])
def test_the_published_file_holds_no_hidden_figure(spark, tmp_path, sizes):
    eligible = households(spark, sizes)
    found = publish_safe_counties(eligible, str(tmp_path / "safe")).collect()
    assert sorted(map(str, found)) == sorted(map(str, safe_county_totals(eligible).collect()))
    lines = [line for part in (tmp_path / "safe").glob("*.csv") for line in part.read_text().splitlines()]
    assert lines[0] == "level,state,county_fips,hidden,households,expected_b,eligible_b,share"
    assert all(line.endswith(",NA,NA,NA,NA") for line in lines[1:] if ",true," in line)
