"""Survey and voter-file frames in the shared codebook, with covariates.

The survey frame is the labelled training table; the voter frame is the
population the model is applied to.  Both carry the same model variables:
demographic codes, geography, state covariates and candidate-A shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrpark.functions.codes import join_codes, pad_code
from mrpark.functions.recodes import (
    CHOICE_A,
    CHOICE_B,
    SURVEY_VOTED,
    SURVEY_YEAR,
    VOTED_MARKER,
    age_bucket,
    survey_race,
    voter_gender,
    voter_race,
)
from mrpark.operators.geography import state_covariates_frame, state_lookup
from mrpark.operators.joins import broadcast_if_small

SURVEY_FRAME_COLUMNS = [
    "row_id", "caseid", "commonpostweight", "voted_b", "age_bucket", "gender", "race",
    "state_fips", "county_fips", "pvi", "z_average_income", "region",
    "a_vote_frac_county", "a_vote_frac_state",
]

VOTER_FRAME_COLUMNS = [
    "lalvoterid", "state_fips", "county_fips", "gender", "age_bucket", "race", "pvi",
    "z_average_income", "region", "a_vote_frac_county", "b_vote_frac_county",
    "a_vote_frac_state", "b_vote_frac_state",
]

# Model variables every usable survey row must carry.
MODEL_VARIABLES = [
    "pvi", "z_average_income", "region", "state_fips", "county_fips", "gender", "race",
    "age_bucket", "a_vote_frac_state", "a_vote_frac_county",
]


def covariate_tables(
    state_covariates: DataFrame, county_frame: DataFrame, state_frame: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three covariate dimensions, each size-checked for broadcasting."""
    covs = broadcast_if_small(state_covariates_frame(state_covariates))
    county = broadcast_if_small(
        county_frame.select(
            "county_fips",
            F.col("a_vote_frac").alias("a_vote_frac_county"),
            F.col("b_vote_frac").alias("b_vote_frac_county"),
        )
    )
    state = broadcast_if_small(
        state_frame.select(
            "state_fips",
            F.col("a_vote_frac").alias("a_vote_frac_state"),
            F.col("b_vote_frac").alias("b_vote_frac_state"),
        )
    )
    return covs, county, state


def attach_covariates(
    df: DataFrame, state_covariates: DataFrame, county_frame: DataFrame, state_frame: DataFrame
) -> DataFrame:
    """Left-join state covariates, county shares and state shares."""
    covs, county, state = covariate_tables(state_covariates, county_frame, state_frame)
    return (
        df.join(covs, "state_fips", "left")
        .join(county, "county_fips", "left")
        .join(state, "state_fips", "left")
    )


def recode_survey(respondents: DataFrame, outcome: Column) -> DataFrame:
    """Respondents in the shared codebook with the 0/1 ``outcome`` a model is to learn."""
    return respondents.select(
        "row_id",
        "caseid",
        "commonpostweight",
        outcome,
        age_bucket(F.lit(SURVEY_YEAR) - F.col("birthyr")).alias("age_bucket"),
        "gender",
        survey_race(F.col("race")).alias("race"),
        pad_code(F.col("inputstate").cast("string"), 2).alias("state_fips"),
        F.col("countyfips").alias("county_fips"),
    )


def survey_frame(
    survey: DataFrame, state_covariates: DataFrame, county_frame: DataFrame, state_frame: DataFrame
) -> DataFrame:
    """The labelled, weighted training table of major-candidate voters."""
    kept = survey.where(
        (F.col("CC20_401") == SURVEY_VOTED) & F.col("CC20_410").isin(CHOICE_A, CHOICE_B)
    )
    base = recode_survey(kept, (F.col("CC20_410") == CHOICE_B).cast("int").alias("voted_b"))
    return attach_covariates(base, state_covariates, county_frame, state_frame).select(
        *SURVEY_FRAME_COLUMNS
    )


def turnout_frame(
    survey: DataFrame, state_covariates: DataFrame, county_frame: DataFrame, state_frame: DataFrame
) -> DataFrame:
    """The training table of turning out: everyone who answered the turnout question."""
    answered = survey.where(F.col("CC20_401").isNotNull())
    base = recode_survey(answered, (F.col("CC20_401") == SURVEY_VOTED).cast("int").alias("turned_out"))
    return attach_covariates(base, state_covariates, county_frame, state_frame).select(
        *["turned_out" if c == "voted_b" else c for c in SURVEY_FRAME_COLUMNS]
    )


def voter_base(
    voters: DataFrame,
    state_codes: DataFrame,
    voted_only: bool = True,
    include_lowest_age: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct voter rows of people who voted, recoded, before covariates.

    Rows without an age bucket are kept here; ``voter_frame`` drops them.
    ``voted_only=False`` takes everyone registered, ``include_lowest_age`` puts
    people aged exactly 18 into the first bucket, and ``keep`` names voter-file
    columns to carry along.
    """
    voted = (voters.where(F.col("general_2020") == VOTED_MARKER) if voted_only else voters).distinct()
    states = broadcast_if_small(state_lookup(state_codes))
    return voted.join(states, "state", "left").select(
        "lalvoterid",
        "state_fips",
        join_codes(F.col("state_fips"), F.col("voters_fips")).alias("county_fips"),
        voter_gender(F.col("voters_gender")).alias("gender"),
        age_bucket(F.col("voters_age"), include_lowest=include_lowest_age).alias("age_bucket"),
        voter_race(F.col("EthnicGroups_EthnicGroup1Desc")).alias("race"),
        *keep,
    )


def voter_frame(
    voters: DataFrame,
    state_codes: DataFrame,
    state_covariates: DataFrame,
    county_frame: DataFrame,
    state_frame: DataFrame,
) -> DataFrame:
    """Voters who voted, in the survey's categories, with covariates attached."""
    base = voter_base(voters, state_codes).where(F.col("age_bucket").isNotNull())
    return attach_covariates(base, state_covariates, county_frame, state_frame).select(
        *VOTER_FRAME_COLUMNS
    )
