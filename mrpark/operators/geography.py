"""Geographic dimensions: study-area counties, official returns and state tables.

All outputs here are bounded by geography (states and counties), so later
jobs broadcast them after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrpark.functions.codes import code_part, join_codes, pad_code, state_of_county, strip_space
from mrpark.functions.numbers import ratio, read_count, strict_sum
from mrpark.operators.joins import broadcast_if_small

COUNTY_SUBTYPE = "County"
STATE_SUBTYPE = "State"


def state_lookup(state_codes: DataFrame) -> DataFrame:
    """One row per postal abbreviation: (state, state_fips)."""
    return (
        state_codes.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.min("state_fips").alias("state_fips"))
    )


def state_abbrev_lookup(state_codes: DataFrame) -> DataFrame:
    """One abbreviation per 2-character state code: (state_fips, state)."""
    return (
        state_codes.where(F.col("state_fips").isNotNull())
        .groupBy("state_fips")
        .agg(F.min("state").alias("state"))
    )


def area_dimension(area_counties: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Normalise the study-area county list.

    Codes are trimmed of all edge white space and split into state and county
    parts; the postal key is the state abbreviation plus the county part.
    Rows that become identical after trimming count once.
    """
    trimmed = area_counties.select(
        strip_space(F.col("fips")).alias("fips"), F.col("county")
    ).distinct()
    parts = trimmed.select(
        "fips",
        "county",
        code_part(F.col("fips"), 1, 2).alias("state_fips"),
        code_part(F.col("fips"), 3, 5).alias("county_fips"),
    )
    states = broadcast_if_small(state_abbrev_lookup(state_codes))
    return parts.join(states, "state_fips", "left").select(
        "fips",
        "county",
        "state_fips",
        "county_fips",
        "state",
        join_codes(F.col("state"), F.col("county_fips")).alias("postal_fips"),
    )


def county_returns_frame(county_returns: DataFrame) -> DataFrame:
    """Typed county results with candidate shares of all votes cast.

    Keeps county rows only (this drops the repeated header, state and other
    rows), pads codes to five characters and reads counts leniently.
    """
    counties = county_returns.where(F.col("geographic_subtype") == COUNTY_SUBTYPE)
    typed = counties.select(
        pad_code(F.col("fips"), 5).alias("county_fips"),
        read_count(F.col("total_vote")).alias("total_vote"),
        read_count(F.col("dem_candidate")).alias("a_vote"),
        read_count(F.col("rep_candidate")).alias("b_vote"),
    )
    return typed.select(
        "*",
        ratio(F.col("a_vote"), F.col("total_vote")).alias("a_vote_frac"),
        ratio(F.col("b_vote"), F.col("total_vote")).alias("b_vote_frac"),
    )


def state_returns(county_frame: DataFrame) -> DataFrame:
    """County results summed to states, shares recomputed from the sums.

    Sums are strict: one county with a missing count makes the state's sum null.
    """
    summed = (
        county_frame.groupBy(state_of_county(F.col("county_fips")).alias("state_fips"))
        .agg(
            strict_sum(F.col("total_vote")).alias("total_vote"),
            strict_sum(F.col("a_vote")).alias("a_vote"),
            strict_sum(F.col("b_vote")).alias("b_vote"),
        )
    )
    return summed.select(
        "*",
        ratio(F.col("a_vote"), F.col("total_vote")).alias("a_vote_frac"),
        ratio(F.col("b_vote"), F.col("total_vote")).alias("b_vote_frac"),
    )


def state_covariates_frame(state_covariates: DataFrame) -> DataFrame:
    """The state covariates the model uses."""
    return state_covariates.select("state_fips", "z_average_income", "pvi", "region")


def reported_state_rows(county_returns: DataFrame) -> DataFrame:
    """State total rows of the raw returns file, typed."""
    return county_returns.where(F.col("geographic_subtype") == STATE_SUBTYPE).select(
        pad_code(F.col("fips"), 2).alias("state_fips"),
        read_count(F.col("total_vote")).alias("total_vote"),
        read_count(F.col("dem_candidate")).alias("a_vote"),
        read_count(F.col("rep_candidate")).alias("b_vote"),
    )
