"""Poststratification cells of the voter file and model cells of the survey.

People are reduced to cells before any scoring: a county has at most
6 race x 4 age x 3 gender = 72 voter cells, however many people live there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrpark.operators.frames import MODEL_VARIABLES

POSTSTRAT_KEYS = [
    "race", "age_bucket", "gender", "pvi", "z_average_income", "a_vote_frac_state",
    "a_vote_frac_county", "state_fips", "region", "county_fips",
]
REDUCED_KEYS = ["county_fips", "race", "age_bucket", "gender"]
CELL_KEYS = ["state_fips", "county_fips", "region", "gender", "race", "age_bucket"]
CELL_COVARIATES = ["pvi", "z_average_income", "a_vote_frac_state", "a_vote_frac_county"]


def poststrat_cells(voter_frame: DataFrame) -> DataFrame:
    """People per observed cell of all ten model keys; null keys group together."""
    return voter_frame.groupBy(*POSTSTRAT_KEYS).agg(F.count(F.lit(1)).alias("n"))


def poststrat_cells_reduced(voter_frame: DataFrame) -> DataFrame:
    """People per county, race, age bucket and gender.

    The other model keys are functions of the county, so they are dropped
    here and joined back from the dimensions where needed.
    """
    return voter_frame.groupBy(*REDUCED_KEYS).agg(F.count(F.lit(1)).alias("n"))


def usable_rows(survey_frame: DataFrame) -> DataFrame:
    """Survey rows with a weight and every model variable."""
    return survey_frame.dropna(subset=["commonpostweight", *MODEL_VARIABLES])


def survey_cell_sums(survey_frame: DataFrame, outcome: str = "voted_b") -> DataFrame:
    """Usable survey rows collapsed to model cells with weight sums.

    This is exact for the weighted likelihood: a cell's contribution depends
    only on sum(w) and sum(w * y).
    """
    usable = usable_rows(survey_frame)
    w = F.col("commonpostweight")
    return usable.groupBy(*CELL_KEYS, *CELL_COVARIATES).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(w).alias("sum_w"),
        F.sum(w * F.col(outcome)).alias("sum_wy"),
    )
