"""Direct (design-weighted) survey estimates beside official shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrpark.functions.numbers import ratio
from mrpark.operators.joins import broadcast_if_small


def two_party_share(df: DataFrame, key: str) -> DataFrame:
    """Candidate-B share of the two major candidates: b / (a + b)."""
    return df.select(
        F.col(key), ratio(F.col("b_vote"), F.col("a_vote") + F.col("b_vote")).alias("official_share")
    )


def survey_weighted_state_share(survey_frame: DataFrame, state_frame: DataFrame) -> DataFrame:
    """Weighted survey estimate of the candidate-B share per state beside the
    official two-party share."""
    w = F.col("commonpostweight")
    est = survey_frame.where(w.isNotNull()).groupBy("state_fips").agg(
        F.count(F.lit(1)).alias("n"),
        ratio(F.sum(w * F.col("voted_b")), F.sum(w)).alias("weighted_share"),
    )
    official = broadcast_if_small(two_party_share(state_frame, "state_fips"))
    return est.join(official, "state_fips", "left").select(
        "state_fips", "n", "weighted_share", "official_share"
    )


def direct_vs_official_county_share(
    survey_frame: DataFrame, county_frame: DataFrame, min_respondents: int = 30
) -> DataFrame:
    """Weighted survey estimates for counties with enough respondents beside
    the official two-party share, and the absolute gap."""
    w = F.col("commonpostweight")
    est = (
        survey_frame.where(w.isNotNull() & F.col("county_fips").isNotNull())
        .groupBy("county_fips")
        .agg(
            F.count(F.lit(1)).alias("n"),
            ratio(F.sum(w * F.col("voted_b")), F.sum(w)).alias("direct_share"),
        )
        .where(F.col("n") >= min_respondents)
    )
    official = broadcast_if_small(two_party_share(county_frame, "county_fips"))
    joined = est.join(official, "county_fips", "left")
    return joined.select(
        "county_fips", "n", "direct_share", "official_share",
        F.abs(F.col("direct_share") - F.col("official_share")).alias("abs_error"),
    )
