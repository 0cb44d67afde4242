"""Audit and validation jobs over the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.operators import audits, frames, geography
from mrpark.operators.joins import join_audit
from mrpark.plans import inputs
from mrpark.sources.tables import Tables
from mrpark.sources.workspace import run_dir


def county_code_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw full county code text of the sources mapped to one code."""
    t = Tables(spark, base_dir)
    return audits.county_code_crosswalk(t.county_returns, t.area_counties, t.survey)


def state_crosswalk_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """State texts of the voter-file tables with the codes they map to."""
    t = Tables(spark, base_dir)
    return audits.state_crosswalk_audit(t.voters, t.households, t.state_codes)


def age_bucket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voter-file rows per state and age bucket."""
    return audits.age_bucket_counts(Tables(spark, base_dir).voters)


def race_recode_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race codes and ethnic labels with the shared codes they map to."""
    t = Tables(spark, base_dir)
    return audits.race_recode_counts(t.survey, t.voters)


def gender_recode_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender codes and letters with the shared codes they map to."""
    t = Tables(spark, base_dir)
    return audits.gender_recode_counts(t.survey, t.voters)


def income_band_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct income band texts with their parsed upper bound."""
    return audits.income_band_parse(Tables(spark, base_dir).households)


def county_turnout_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered and voting people per voter-file county."""
    return audits.county_turnout_counts(Tables(spark, base_dir).voters)


def county_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voter-file voters against official total votes per county."""
    t = Tables(spark, base_dir)
    return audits.county_coverage(t.voters, t.state_codes, geography.county_returns_frame(t.county_returns))


def age18_voters_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per county, voters the scoring drops for lack of an age bucket."""
    t = Tables(spark, base_dir)
    return audits.age18_voters_effect(t.voters, t.state_codes)


def area_voters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voter-file rows in study-area counties."""
    t = Tables(spark, base_dir)
    return audits.area_voters(t.voters, geography.area_dimension(t.area_counties, t.state_codes))


def unmatched_area_counties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study-area counties lacking returns or voters."""
    t = Tables(spark, base_dir)
    return audits.unmatched_area_counties(
        geography.area_dimension(t.area_counties, t.state_codes),
        geography.county_returns_frame(t.county_returns),
        t.voters,
        t.state_codes,
    )


def returns_state_rows_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported state totals against sums of county rows."""
    t = Tables(spark, base_dir)
    county = geography.county_returns_frame(t.county_returns)
    return audits.returns_state_rows_check(
        geography.reported_state_rows(t.county_returns), geography.state_returns(county)
    )


def returns_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """County result rows with unreadable, missing or inconsistent counts."""
    return audits.returns_validation(Tables(spark, base_dir).county_returns)


def _write_checked(checked: DataFrame, out_dir: str, input_columns: list[str]) -> None:
    """Write rows passing every check to ``out_dir/clean`` and the others,
    with their reasons, to ``out_dir/quarantine``."""
    ok = F.size("reasons") == 0
    checked.where(ok).select(*input_columns).write.parquet(f"{out_dir}/clean")
    checked.where(~ok).write.parquet(f"{out_dir}/quarantine")


def voter_file_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every voter-file row; write clean and quarantined rows as two
    tables and return the quarantined rows with their reasons."""
    t = Tables(spark, base_dir)
    voters = t.voters
    out_dir = out_dir or run_dir(spark, "voter_file_validation")
    _write_checked(audits.voter_checks(voters, t.state_codes), out_dir, voters.columns)
    return spark.read.parquet(f"{out_dir}/quarantine").select("lalvoterid", "reasons")


def survey_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every survey row; write clean and quarantined rows as two tables
    and return the quarantined rows with their reasons."""
    survey = Tables(spark, base_dir).survey
    out_dir = out_dir or run_dir(spark, "survey_validation")
    _write_checked(survey.withColumn("reasons", audits.survey_checks(survey)), out_dir, survey.columns)
    return spark.read.parquet(f"{out_dir}/quarantine").select("caseid", "reasons")


def duplicate_person_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person ids repeated in either voter-file table, with distinct variants."""
    t = Tables(spark, base_dir)
    return audits.duplicate_person_audit(t.voters, t.households)


def household_size_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplied household sizes against listed members, per state."""
    return audits.household_size_audit(Tables(spark, base_dir).households)


def household_income_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households whose members disagree on the income band."""
    return audits.household_income_conflicts(Tables(spark, base_dir).households)


def null_household_merge_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, the merged no-id household beside the largest real one."""
    return audits.null_household_merge_effect(Tables(spark, base_dir).households)


def join_audit_voter_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match counts of the three covariate joins of the voter frame."""
    t = Tables(spark, base_dir)
    base = frames.voter_base(t.voters, t.state_codes)
    county = geography.county_returns_frame(t.county_returns)
    return (
        join_audit(base, geography.state_covariates_frame(t.state_covariates), ["state_fips"], "state_covariates")
        .unionByName(join_audit(base, county, ["county_fips"], "county_returns"))
        .unionByName(join_audit(base, geography.state_returns(county), ["state_fips"], "state_returns"))
    )
