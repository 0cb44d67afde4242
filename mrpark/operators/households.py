"""Households: attach person scores, roll members up and flag eligibility.

A household is (state, household id).  Household ids are unique only within a
state, and all members of a state without an id form one household unless
``person_fallback`` gives each of them a household of their own.

All household aggregates are sums, counts and ``min_by`` on the file order, so
Spark combines them map-side before the shuffle; a very large household (such
as the merged no-id group) reaches its reducer as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrpark.functions.eligibility import band_missing, band_upper, stimulus_eligible
from mrpark.functions.numbers import sum_or_zero
from mrpark.functions.recodes import voted_flag

HOUSEHOLD_ID = "residence_families_householdid"
INCOME = "commercialdata_estimatedhhincome"
SIZE = "residence_families_hhcount"

MEMBER_COLUMNS = [
    "row_id", "lalvoterid", "state", "voters_fips", "general_2020", HOUSEHOLD_ID, INCOME, SIZE,
]

SCORED_MEMBER_COLUMNS = [
    "row_id", "lalvoterid", "state", "voters_fips", HOUSEHOLD_ID, INCOME, SIZE, "voted",
]
PROBABILITIES = ("p_voted_b", "p_voted_b_corrected")


def first_member_rows(members: DataFrame) -> DataFrame:
    """Keep each person's first row in file order (lowest ``row_id``).

    One aggregation by person with a map-side partial minimum, so even a
    person id repeated on many rows never gathers its rows in one task.  All
    columns of ``members`` go through its shuffle, so pass only those needed.
    """
    others = ["row_id", *[c for c in members.columns if c not in ("row_id", "lalvoterid")]]
    # Rows compare by their first field, the row number.
    row = F.when(F.col("row_id").isNotNull(), F.struct(*others))
    first = members.groupBy("lalvoterid").agg(F.min(row).alias("_m"))
    return first.select("lalvoterid", *[F.col(f"_m.{c}").alias(c) for c in others])


def match_person_scores(members: DataFrame, scores: DataFrame) -> DataFrame:
    """Every person of either side once: their first household-file row and
    their score, with ``is_member`` and ``is_scored`` saying which exist.

    ``scores`` must hold at most one row per ``lalvoterid``.  The join reuses
    the partitioning by person that finding the first rows needs.
    """
    kept = first_member_rows(members.select(*MEMBER_COLUMNS)).withColumn("is_member", F.lit(True))
    return kept.join(scores.withColumn("is_scored", F.lit(True)), "lalvoterid", "full_outer").fillna(
        False, ["is_member", "is_scored"]
    )


def attach_person_scores(members: DataFrame, scores: DataFrame) -> DataFrame:
    """Left-join person scores (``lalvoterid, p_voted_b, p_voted_b_corrected``)
    to each person's first household-file row; unscored people score 0.

    ``scores`` must hold at most one row per ``lalvoterid``.
    """
    kept = first_member_rows(_with_turnout(members.select(*MEMBER_COLUMNS)))
    return _scored_columns(kept.join(scores, "lalvoterid", "left"), PROBABILITIES)


def scored_member_columns(joined: DataFrame, probabilities: tuple[str, ...] = PROBABILITIES) -> DataFrame:
    """Members with a turnout flag and 0 for every missing probability."""
    return _scored_columns(_with_turnout(joined), probabilities)


def _with_turnout(members: DataFrame) -> DataFrame:
    return members.withColumn("voted", voted_flag(F.col("general_2020"))).drop("general_2020")


def _scored_columns(joined: DataFrame, probabilities: tuple[str, ...]) -> DataFrame:
    return joined.select(*SCORED_MEMBER_COLUMNS, *[F.coalesce(F.col(p), F.lit(0.0)).alias(p) for p in probabilities])


# Expected candidate-B voters of a household, and the probability each sums up.
EXPECTED = {"expected_b": "p_voted_b", "expected_b_corrected": "p_voted_b_corrected"}


def _rollup(scored: DataFrame, keys: list, expected: dict[str, str]) -> DataFrame:
    return scored.groupBy(*keys).agg(
        sum_or_zero(F.col("voted")).alias("n_voted"),
        F.min_by(
            F.struct(
                F.col(INCOME).alias("hh_income"),
                F.col(SIZE).alias("hh_size"),
                F.col("voters_fips").alias("county_fips"),
            ),
            F.col("row_id"),
        ).alias("_first"),
        *[F.sum(p).alias(name) for name, p in expected.items()],
    )


def _rollup_columns(first_keys: list[str], expected: dict[str, str]) -> list:
    return [
        *first_keys,
        "n_voted",
        F.col("_first.hh_income").alias("hh_income"),
        F.col("_first.hh_size").alias("hh_size"),
        F.col("_first.county_fips").alias("county_fips"),
        *expected,
    ]


def household_rollup(scored: DataFrame, expected: dict[str, str] = EXPECTED) -> DataFrame:
    """Households with voter count, expected candidate-B voters and the
    income, size and county of their first row (even when null there)."""
    keys = ["state", HOUSEHOLD_ID]
    return _rollup(scored, keys, expected).select(*_rollup_columns(keys, expected))


def household_key(id_col: str = HOUSEHOLD_ID):
    """'H:' + household id, or 'P:' + person id for members without one."""
    return F.when(
        F.col(id_col).isNull(), F.concat(F.lit("P:"), F.col("lalvoterid"))
    ).otherwise(F.concat(F.lit("H:"), F.col(id_col)))


def household_rollup_person_fallback(scored: DataFrame, expected: dict[str, str] = EXPECTED) -> DataFrame:
    """Household rollup where a member without a household id is a household alone."""
    keyed = scored.withColumn("household_key", household_key())
    keys = ["state", "household_key"]
    return _rollup(keyed, keys, expected).select(*_rollup_columns(keys, expected))


def household_eligibility(
    households: DataFrame, key: str = HOUSEHOLD_ID, expected: dict[str, str] = EXPECTED
) -> DataFrame:
    """Drop households without an income band and flag the eligible ones."""
    known = households.where(F.col("hh_income").isNotNull() & ~band_missing(F.col("hh_income")))
    with_max = known.withColumn("max_income", band_upper(F.col("hh_income")))
    return with_max.select(
        "state",
        key,
        "n_voted",
        "max_income",
        "hh_size",
        "county_fips",
        *expected,
        stimulus_eligible(F.col("hh_size"), F.col("max_income")).alias("stimulus_eligible"),
    )
