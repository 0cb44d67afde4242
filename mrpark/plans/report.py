"""The report stage: person scores to households to the county report.

``household_stimulus_report`` is the whole job: it reads the household file and
a person-score CSV with explicit schemas, records the person-score join
audit, writes households with their eligibility flag once, and derives the
totals and the county export from that written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.operators import geography, households, reports
from mrpark.operators.suppression import safe_county_totals
from mrpark.plans import inputs
from mrpark.sources.csv_io import read_csv_typed, write_csv
from mrpark.sources.tables import Tables

PERSON_SCORE_SCHEMA = "lalvoterid string, p_voted_b double, p_voted_b_corrected double"
EXPORT_SCHEMA = (
    "state string, fips string, county string, percent_b_vote_eligible_corrected double, "
    "total_vote bigint, b_frac double"
)
SAFE_COUNTY_SCHEMA = (
    "level string, state string, county_fips string, hidden boolean, households bigint, "
    "expected_b double, eligible_b double, share double"
)


def one_score_per_person(scores: DataFrame) -> DataFrame:
    """Keep one score per person: the row with the smallest raw probability."""
    best = scores.groupBy("lalvoterid").agg(
        F.min(F.struct("p_voted_b", "p_voted_b_corrected")).alias("_s")
    )
    return best.select("lalvoterid", "_s.p_voted_b", "_s.p_voted_b_corrected")


def scored_members(t: Tables, scores: DataFrame) -> DataFrame:
    """Household-file members (first row per person) with their scores."""
    return households.attach_person_scores(t.households, scores)


def eligible_households(t: Tables, scores: DataFrame) -> DataFrame:
    """Households with expected candidate-B voters and eligibility."""
    return households.household_eligibility(households.household_rollup(scored_members(t, scores)))


def county_report(t: Tables, eligible: DataFrame) -> DataFrame:
    county = geography.county_returns_frame(t.county_returns)
    area = geography.area_dimension(t.area_counties, t.state_codes)
    return reports.county_report(eligible, t.state_codes, area, county)


def official_total(t: Tables) -> DataFrame:
    county = geography.county_returns_frame(t.county_returns)
    area = geography.area_dimension(t.area_counties, t.state_codes)
    return reports.official_area_total(county, area)


def reconcile_totals(t: Tables, eligible: DataFrame) -> DataFrame:
    """Eligible, official and modelled candidate-B totals in one row."""
    return reports.reconcile_totals(eligible, official_total(t)).drop("households")


def reconcile_totals_same_area(t: Tables, eligible: DataFrame) -> DataFrame:
    """The three totals over the same study-area counties on both sides."""
    area = geography.area_dimension(t.area_counties, t.state_codes)
    inside = reports.households_in_area(eligible, t.state_codes, area)
    return reports.reconcile_totals(inside, official_total(t))


def person_score_audit(matched: DataFrame) -> DataFrame:
    """Members with and without a score, and scores without a member (one
    row), from ``households.match_person_scores``."""
    has_m, has_s = F.col("is_member"), F.col("is_scored")
    return matched.agg(
        F.count(F.when(has_m, 1)).alias("members"),
        F.count(F.when(has_m & has_s, 1)).alias("matched"),
        F.count(F.when(has_m & ~has_s, 1)).alias("unmatched"),
        F.count(F.when(has_m & ~has_s & (F.col("general_2020") == "Y"), 1)).alias("unmatched_voted"),
        F.count(F.when(~has_m & has_s, 1)).alias("scores_without_member"),
    )


def write_scored_households(
    t: Tables, scores: DataFrame, out_dir: str, person_fallback: bool = False
) -> DataFrame:
    """Write ``out_dir/{members, person_score_audit, households}`` and return
    the households.  People are matched with their scores once; the audit and
    the households read the written match."""
    spark = t.spark
    households.match_person_scores(t.households, scores).write.parquet(f"{out_dir}/members")
    matched = spark.read.parquet(f"{out_dir}/members")
    person_score_audit(matched).write.parquet(f"{out_dir}/person_score_audit")
    members = households.scored_member_columns(matched.where("is_member"))
    if person_fallback:
        rolled, key = households.household_rollup_person_fallback(members), "household_key"
    else:
        rolled, key = households.household_rollup(members), households.HOUSEHOLD_ID
    households.household_eligibility(rolled, key).write.parquet(f"{out_dir}/households")
    return spark.read.parquet(f"{out_dir}/households")


def household_stimulus_report(
    spark: SparkSession,
    base_dir: str,
    scores_path: str,
    out_dir: str,
    area_only: bool = False,
    person_fallback: bool = False,
) -> DataFrame:
    """Whole report job; writes ``out_dir/{members, person_score_audit,
    households, totals, county_export}`` and returns the county export rows.

    ``area_only`` keeps household members of study-area counties alone;
    ``person_fallback`` makes each person without a household id a household."""
    t = inputs.tables(spark, base_dir, area_only)
    scores = one_score_per_person(read_csv_typed(spark, scores_path, PERSON_SCORE_SCHEMA, multi_line=False))
    eligible = write_scored_households(t, scores, out_dir, person_fallback)
    reconcile_totals(t, eligible).write.parquet(f"{out_dir}/totals")
    export_path = f"{out_dir}/county_export"
    write_csv(reports.county_export(county_report(t, eligible)).coalesce(1), export_path)
    return read_csv_typed(spark, export_path, EXPORT_SCHEMA).orderBy(
        F.asc_nulls_last("state"), F.asc_nulls_last("fips")
    )


def publish_safe_counties(eligible: DataFrame, path: str) -> DataFrame:
    """Write county, state and overall figures without small counties as a headed CSV at ``path``.

    No table with the hidden figures is written.  Returns the published rows."""
    write_csv(safe_county_totals(eligible).coalesce(1), path)
    return read_csv_typed(eligible.sparkSession, path, SAFE_COUNTY_SCHEMA)
