"""Cleaned inputs of the workflow, built from the raw tables of one folder.

Each function takes a Spark session and the folder holding the input tables
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.operators import frames, geography
from mrpark.operators.audits import area_voters
from mrpark.sources.tables import Tables


class StudyAreaTables(Tables):
    """The input tables with both voter files restricted to study-area counties."""

    @property
    def voters(self) -> DataFrame:
        return area_voters(super().voters, area_dimension(self.spark, self.base_dir))

    @property
    def households(self) -> DataFrame:
        return area_voters(super().households, area_dimension(self.spark, self.base_dir))


def tables(spark: SparkSession, base_dir: str, area_only: bool = False) -> Tables:
    return (StudyAreaTables if area_only else Tables)(spark, base_dir)


def area_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study-area counties with trimmed codes, state abbreviation and postal key."""
    t = Tables(spark, base_dir)
    return geography.area_dimension(t.area_counties, t.state_codes)


def county_returns_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed official county results with candidate shares."""
    return geography.county_returns_frame(Tables(spark, base_dir).county_returns)


def state_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """County results summed to states, with shares from the sums."""
    return geography.state_returns(county_returns_frame(spark, base_dir))


def state_covariates_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """State covariates used by the model."""
    return geography.state_covariates_frame(Tables(spark, base_dir).state_covariates)


def survey_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled, weighted survey table of major-candidate voters with covariates."""
    t = Tables(spark, base_dir)
    county = geography.county_returns_frame(t.county_returns)
    return frames.survey_frame(
        t.survey, t.state_covariates, county, geography.state_returns(county)
    )


def turnout_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled, weighted survey table of everyone who said whether they voted."""
    t = Tables(spark, base_dir)
    county = geography.county_returns_frame(t.county_returns)
    return frames.turnout_frame(t.survey, t.state_covariates, county, geography.state_returns(county))


def people_to_score(t: Tables, keep: tuple[str, ...] = (), **options) -> DataFrame:
    """Registered people with an age bucket and the keys of their model cell.

    The other model variables follow from the county and are joined to cells,
    not to people.  ``options`` are those of ``frames.voter_base``.
    """
    people = frames.voter_base(t.voters, t.state_codes, keep=keep, **options)
    return people.where(F.col("age_bucket").isNotNull()).drop("state_fips")


def voter_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voters who voted, recoded to the survey's categories, with covariates."""
    t = Tables(spark, base_dir)
    county = geography.county_returns_frame(t.county_returns)
    return frames.voter_frame(
        t.voters, t.state_codes, t.state_covariates, county, geography.state_returns(county)
    )
