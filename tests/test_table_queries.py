"""Table-level jobs against their reference SQL, run in DuckDB on the same files.

Each job runs over whole tables at the 0.01 scale and over the small copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from mrpark.plans import audits, ingest, inputs, model
from mrpark.plans.expected_sql import EXPECTED_SQL

JOBS = {
    "area_dimension": inputs.area_dimension,
    "county_returns_frame": inputs.county_returns_frame,
    "state_returns": inputs.state_returns,
    "state_covariates_frame": inputs.state_covariates_frame,
    "survey_frame": inputs.survey_frame,
    "voter_frame": inputs.voter_frame,
    "county_code_crosswalk": audits.county_code_crosswalk,
    "state_crosswalk_audit": audits.state_crosswalk_audit,
    "age_bucket_counts": audits.age_bucket_counts,
    "race_recode_counts": audits.race_recode_counts,
    "gender_recode_counts": audits.gender_recode_counts,
    "income_band_parse": audits.income_band_parse,
    "county_turnout_counts": audits.county_turnout_counts,
    "county_coverage": audits.county_coverage,
    "age18_voters_effect": audits.age18_voters_effect,
    "area_voters": audits.area_voters,
    "unmatched_area_counties": audits.unmatched_area_counties,
    "returns_state_rows_check": audits.returns_state_rows_check,
    "returns_validation": audits.returns_validation,
    "survey_validation": audits.survey_validation,
    "voter_file_validation": audits.voter_file_validation,
    "duplicate_person_audit": audits.duplicate_person_audit,
    "household_size_audit": audits.household_size_audit,
    "household_income_conflicts": audits.household_income_conflicts,
    "null_household_merge_effect": audits.null_household_merge_effect,
    "join_audit_voter_dimensions": audits.join_audit_voter_dimensions,
    "poststrat_cells": model.poststrat_cells,
    "poststrat_cells_reduced": model.poststrat_cells_reduced,
    "survey_cell_sums": model.survey_cell_sums,
    "design_matrix": model.design_matrix,
    "survey_ordered_split": model.survey_ordered_split,
    "holdout_complete_cases": model.holdout_complete_cases,
    "roc_curve_county_share": model.roc_curve_county_share,
    "roc_auc_county_share": model.roc_auc_county_share,
    "weighted_roc_auc": model.weighted_roc_auc,
    "survey_weighted_state_share": model.survey_weighted_state_share,
    "direct_vs_official_county_share": model.direct_vs_official_county_share,
    "unseen_levels_report": model.unseen_levels_report,
    "voter_file_to_table": ingest.voter_file_to_table,
}

SCALES = ["sf0.01", "odd"]


def test_every_reference_query_has_a_job():
    assert set(EXPECTED_SQL) == set(JOBS)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(JOBS[name](spark, base), EXPECTED_SQL[name], base)
