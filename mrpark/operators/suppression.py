"""Totals with small groups hidden so that no hidden value follows from the published ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrpark.functions.numbers import ratio

LEAST_HOUSEHOLDS = 10
FIGURES = ("households", "expected_b", "eligible_b", "share")


def _settle(rows: DataFrame, total: str, below: str, group: Column) -> DataFrame:
    """Hide a second row in every group that has just one hidden row.

    A group is a row of level ``total`` and the rows of level ``below`` under
    it.  The second row is the smallest visible one below, else the total.
    """
    inside, code = F.col("level").isin(total, below), F.col("county_fips" if below == "county" else "state")
    place = F.struct(F.col("level") == total, "households", code.isNull(), F.coalesce(code, F.lit("")))
    whole = Window.partitionBy(inside, F.when(inside, group).otherwise(F.col("state")))
    lone = F.count_if("hidden").over(whole) == 1
    smallest = F.min(F.when(~F.col("hidden"), place)).over(whole)
    return rows.withColumn("hidden", F.col("hidden") | (inside & lone & F.coalesce(place == smallest, F.lit(False))))


def safe_county_totals(eligible_households: DataFrame, least_households: int = LEAST_HOUSEHOLDS) -> DataFrame:
    """County, state and overall eligibility figures; hidden rows have null figures.

    Rows of fewer than ``least_households`` households are hidden.  Since one
    hidden row is its total less the others, a group never keeps a single one.
    Households without an eligibility flag do not count; a missing county is a
    county of its own.  Only the sums per county reach the windows, so their
    size is bounded by geography.
    """
    flag, expected = F.col("stimulus_eligible"), F.col("expected_b_corrected")
    counties = eligible_households.where(flag.isNotNull()).groupBy("state", "county_fips").agg(
        F.count("*").alias("households"),
        F.sum(expected).alias("expected_b"),
        F.sum(F.when(flag == 1, expected).otherwise(0.0)).alias("eligible_b"),
    )
    rows = counties.rollup("state", "county_fips").agg(
        F.element_at(F.array(F.lit("county"), F.lit("state"), F.lit("all"), F.lit("all")), (F.grouping_id() + 1).cast("int")).alias("level"),
        *[F.sum(c).alias(c) for c in FIGURES[:3]],
    )
    rows = rows.withColumn("hidden", F.col("households") < least_households)
    rows = _settle(rows, "state", "county", F.col("state"))
    rows = _settle(rows, "all", "state", F.lit(None))
    # A state hidden for the sake of another must not be the sum of its counties.
    rows = _settle(rows, "state", "county", F.col("state"))
    rows = rows.withColumn("share", ratio(F.col("eligible_b"), F.col("expected_b")))
    return rows.select("level", "state", "county_fips", "hidden", *[F.when(~F.col("hidden"), F.col(c)).alias(c) for c in FIGURES])
