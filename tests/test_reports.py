"""County, state and total reports against values worked out by hand; all rows are made up for the test."""

from __future__ import annotations

import pytest

from mrpark.operators import geography, households
from mrpark.plans import report
from mrpark.sources.tables import TABLE_SCHEMAS

STATES = [("AL", "01"), ("GA", "13"), ("KY", "21"), ("TX", "48")]
AREA = [("01001", "Alpha County"), ("01003", "Beta County"), (" 13001 ", "Gamma County"), ("21001", "Kappa County")]
RETURNS = [
    ("FIPS", "Geographic Name", "Geographic Subtype", "Total Vote", "Dem. Candidate", "Rep. Candidate"),
    ("1", "Alabama", "State", "9999", "999", "9000"),
    ("1001", "Alpha", "County", "1000", "300", "650"),
    ("1003", "Beta", "County", "200", "50", "140"),
    ("1005", "Outside", "County", "100", "40", "60"),
    ("13001", "Gamma", "County", "500", "250", "240"),
    ("21001", "Kappa", "County", "400", "100", "290"),
    ("48001", "Unmapped", "County", "10", "5", "5"),
]
HOUSEHOLDS = [
    ("AL", "h1", "001", 2, 1.0, 0.8, 1),
    ("AL", "h2", "001", 1, 0.5, 0.2, 0),
    ("AL", "h3", "003", 1, 0.4, 0.4, None),
    ("GA", "h1", "001", 3, 2.0, 1.5, 0),
    ("KY", None, "001", 1, 0.6, 0.5, 1),
]
HOUSEHOLD_SCHEMA = (
    "state string, residence_families_householdid string, county_fips string, n_voted bigint, "
    "expected_b double, expected_b_corrected double, stimulus_eligible int"
)


@pytest.fixture(scope="module")
def tables(spark):
    def frame(name, rows):
        return spark.createDataFrame(rows, TABLE_SCHEMAS[name])

    codes = frame("state_codes", STATES)
    return {
        "codes": codes,
        "area": geography.area_dimension(frame("area_counties", AREA), codes),
        "county": geography.county_returns_frame(frame("county_returns", RETURNS)),
        "eligible": spark.createDataFrame(HOUSEHOLDS, HOUSEHOLD_SCHEMA),
    }


def values(rows) -> list:
    """Rows as tuples, with fractions rounded so that they compare equal."""
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]


MEMBERS = [
    (1, "v1", "AL", "001", "Y", "h1", "50000-74999", 2),
    (2, "v2", "AL", "001", "Y", "h1", "50000-74999", 2),
    (3, "v3", "GA", "001", "Y", "h1", "175000-199999", 1),
    (4, "v4", "AL", "003", None, "h2", None, 1),
    (5, "v5", "GA", "001", "Y", "h2", "NA", 1),
]
SCORES = [("v1", 0.5, 0.6), ("v2", 0.25, 0.2), ("v3", 0.9, 0.8), ("v9", 0.1, 0.1)]


def test_audit_counts_both_sides_of_the_score_match(spark):
    members = spark.createDataFrame(MEMBERS, TABLE_SCHEMAS["voter_households"])
    scores = spark.createDataFrame(SCORES, report.PERSON_SCORE_SCHEMA)
    audit = report.person_score_audit(households.match_person_scores(members, scores)).first()
    assert audit.asDict() == {"members": 5, "matched": 3, "unmatched": 2, "unmatched_voted": 1, "scores_without_member": 1}


def test_whole_report_job_from_scores_to_export(spark, tmp_path):
    inputs = {"state_codes": STATES, "area_counties": AREA, "county_returns": RETURNS, "voter_households": MEMBERS}
    for name, rows in inputs.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    scores = spark.createDataFrame(SCORES, report.PERSON_SCORE_SCHEMA)
    scores.write.csv(f"{tmp_path}/scores", header=True)
    export = report.household_stimulus_report(spark, str(tmp_path), f"{tmp_path}/scores", f"{tmp_path}/out")
    assert values(export.collect()) == [
        ("AL", "01001", "Alpha County", 1.0, 1000, 0.65), ("GA", "13001", "Gamma County", 0.0, 500, 0.48),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/out/totals").collect()) == [(0.8, 1030, 1.6)]
