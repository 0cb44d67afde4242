"""Household rollup, the person fallback and the stimulus eligibility rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mrpark.functions.eligibility import band_upper, stimulus_eligible
from mrpark.operators import households

MEMBERS = "row_id long, lalvoterid string, state string, voters_fips string, general_2020 string, " \
    "residence_families_householdid string, commercialdata_estimatedhhincome string, residence_families_hhcount int"

ROWS = [
    (1, "v1", "AL", "001", "Y", "h1", "50000-74999", 2),
    (2, "v2", "AL", "001", None, "h1", "75000-99999", 2),
    (3, "v1", "AL", "003", "Y", "h9", "1000-14999", 1),   # repeated person: first row wins
    (4, "v3", "AL", "003", "Y", None, "NA", None),
    (5, "v4", "AL", "005", "Y", None, "250000+", 1),
    (6, "v5", "GA", "001", "Y", "h1", None, 3),            # same id, other state
]
SCORES = [("v1", 0.5, 0.6), ("v3", 0.25, 0.2), ("v5", 0.9, 0.8)]


@pytest.fixture()
def scored(spark):
    members = spark.createDataFrame(ROWS, MEMBERS)
    scores = spark.createDataFrame(SCORES, "lalvoterid string, p_voted_b double, p_voted_b_corrected double")
    return households.attach_person_scores(members, scores)


def test_first_row_per_person_and_zero_for_unscored(scored):
    got = {r["lalvoterid"]: r for r in scored.collect()}
    assert len(got) == 5 and scored.count() == 5
    assert got["v1"]["row_id"] == 1
    assert got["v2"]["p_voted_b"] == 0.0
    assert got["v2"]["voted"] is None
    assert got["v4"]["voted"] == 1


def test_odd_rows_keep_their_first_member(spark):
    rows = [
        (4, None, "AL", "001", "Y", "h1", "NA", 1),
        (3, None, "GA", None, None, None, None, None),        # rows without a person count as one person
        (None, "v1", "AL", "001", "Y", "h1", "NA", 2),        # a row without a number is never the first
        (7, "v1", "AL", None, "N", "h2", "", None),
        (7, "v1", "AL", None, "N", "h2", "", None),
        (None, "v2", "AL", "001", "Y", "h1", "NA", 2),
    ]
    scores = spark.createDataFrame([("v1", None, 0.5), ("v9", 0.5, 0.5)], "lalvoterid string, p_voted_b double, p_voted_b_corrected double")
    found = households.attach_person_scores(spark.createDataFrame(rows, MEMBERS), scores)
    assert {r["lalvoterid"]: tuple(r) for r in found.collect()} == {
        None: (3, None, "GA", None, None, None, None, None, 0.0, 0.0),
        "v1": (7, "v1", "AL", None, "h2", "", None, 0, 0.0, 0.5),
        "v2": (None, "v2", None, None, None, None, None, None, 0.0, 0.0),
    }
    assert households.attach_person_scores(spark.createDataFrame([], MEMBERS), scores).count() == 0


def test_members_are_shuffled_with_needed_columns_once(scored, capsys):
    scored.explain()
    shuffled = next(line for line in capsys.readouterr().out.splitlines() if "key=[lalvoterid" in line and "partial_min" in line)
    assert "struct(row_id" in shuffled and "general_2020" not in shuffled and "partial_min_by" not in shuffled


def test_rollup_merges_members_without_id(scored):
    got = {(r["state"], r["residence_families_householdid"]): r for r in households.household_rollup(scored).collect()}
    assert set(got) == {("AL", "h1"), ("AL", None), ("GA", "h1")}
    h1 = got[("AL", "h1")]
    assert (h1["n_voted"], h1["expected_b"], h1["hh_income"]) == (1, 0.5, "50000-74999")
    none = got[("AL", None)]
    assert none["n_voted"] == 2 and none["hh_income"] == "NA" and none["county_fips"] == "003"


def test_person_fallback_splits_members_without_id(scored):
    keys = {r["household_key"] for r in households.household_rollup_person_fallback(scored).collect()}
    assert keys == {"H:h1", "P:v3", "P:v4"}


def test_eligibility_drops_unknown_bands(scored):
    out = households.household_eligibility(households.household_rollup(scored)).collect()
    got = {(r["state"], r["residence_families_householdid"]): r["stimulus_eligible"] for r in out}
    assert got == {("AL", "h1"): 1}


@pytest.mark.parametrize(
    "band, size, upper, eligible",
    [
        ("50000-74999", 1.0, 74999.0, 1),
        ("75000-99999", 1.0, 99999.0, 0),
        ("125000-149999", 4.0, 149999.0, 1),
        ("150000-174999", None, 174999.0, 0),
        ("50000-74999", None, 74999.0, None),
        ("250000+", 2.0, float("inf"), 0),
        ("$99999-x", 2.0, None, None),
    ],
)
def test_band_upper_and_rule(spark, band, size, upper, eligible):
    row = spark.createDataFrame([(band, size)], "band string, size double").select(
        band_upper(F.col("band")).alias("u"),
        stimulus_eligible(F.col("size"), band_upper(F.col("band"))).alias("e"),
    ).first()
    assert (row["u"], row["e"]) == (upper, eligible)
