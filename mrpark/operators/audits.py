"""Data audits: code crosswalks, recode tables, coverage and consistency checks.

Each audit first reduces its large input with an aggregation that Spark
combines map-side (counts per key, per code or per household), and only then
joins bounded dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrpark.functions.codes import is_digits, join_codes, pad_code, state_of_county, strip_space
from mrpark.functions.eligibility import band_missing, band_upper
from mrpark.functions.numbers import ratio, read_count
from mrpark.functions.recodes import (
    GENDER_FEMALE,
    GENDER_MALE,
    GENDER_NOT_ASKED,
    VOTED_MARKER,
    age_bucket,
    survey_race,
    voter_gender,
    voter_race,
)
from mrpark.operators.geography import COUNTY_SUBTYPE, state_abbrev_lookup, state_lookup
from mrpark.operators.joins import broadcast_if_small
from mrpark.operators.parts import in_bounded_parts

HOUSEHOLD_ID = "residence_families_householdid"
INCOME = "commercialdata_estimatedhhincome"
SIZE = "residence_families_hhcount"


def _voted(col: str = "general_2020") -> Column:
    return F.col(col) == VOTED_MARKER


def reasons(*checks: tuple[str, Column]) -> Column:
    """Array of the names of the broken checks, in the given order."""
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))


def county_code_crosswalk(
    county_returns: DataFrame, area_counties: DataFrame, survey: DataFrame
) -> DataFrame:
    """Every raw full county code text of each source mapped to a 5-character code."""
    sources = [
        county_returns.where(F.col("geographic_subtype") == COUNTY_SUBTYPE).select(
            F.lit("returns").alias("source"), F.col("fips").alias("raw")
        ),
        area_counties.select(F.lit("area").alias("source"), F.col("fips").alias("raw")),
        survey.select(F.lit("survey").alias("source"), F.col("countyfips").alias("raw")),
    ]
    raw = reduce(DataFrame.unionByName, sources).where(F.col("raw").isNotNull())
    counted = raw.groupBy("source", "raw").agg(F.count(F.lit(1)).alias("rows"))
    code = pad_code(strip_space(F.col("raw")), 5)
    return counted.select(
        "source", "raw", code.alias("code"), is_digits(code, 5).alias("valid"), "rows"
    )


def state_crosswalk_audit(
    voters: DataFrame, households: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Each state text of the two voter-file tables with its code and the
    abbreviation that code maps back to."""
    texts = voters.select(F.lit("individuals").alias("source"), "state").unionByName(
        households.select(F.lit("households").alias("source"), "state")
    )
    counted = texts.groupBy("source", "state").agg(F.count(F.lit(1)).alias("rows"))
    codes = broadcast_if_small(state_lookup(state_codes))
    back = broadcast_if_small(
        state_abbrev_lookup(state_codes).withColumnRenamed("state", "abbrev")
    )
    return (
        counted.join(codes, "state", "left")
        .join(back, "state_fips", "left")
        .select("source", "state", "state_fips", "abbrev", "rows")
    )


def age_bucket_counts(voters: DataFrame) -> DataFrame:
    """Voter-file rows per state and right-closed age bucket (null bucket included)."""
    return voters.groupBy("state", age_bucket(F.col("voters_age")).alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(_voted(), 1)).alias("voted"),
    )


def race_recode_counts(survey: DataFrame, voters: DataFrame) -> DataFrame:
    """How survey race codes and vendor ethnic labels map to shared race codes."""
    s = survey.groupBy("race").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("survey").alias("source"),
        F.col("race").cast("string").alias("raw"),
        survey_race(F.col("race")).alias("code"),
        "rows",
    )
    label = F.col("EthnicGroups_EthnicGroup1Desc")
    v = voters.groupBy(label.alias("raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("voter").alias("source"), "raw", voter_race(F.col("raw")).alias("code"), "rows"
    )
    return s.unionByName(v)


def gender_recode_counts(survey: DataFrame, voters: DataFrame) -> DataFrame:
    """How survey gender codes and voter-file letters map to shared gender codes."""
    s = survey.groupBy("gender").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("survey").alias("source"),
        F.col("gender").cast("string").alias("raw"),
        F.col("gender").cast("int").alias("code"),
        "rows",
    )
    v = voters.groupBy(F.col("voters_gender").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit("voter").alias("source"), "raw", voter_gender(F.col("raw")).alias("code"), "rows")
    return s.unionByName(v)


def income_band_parse(households: DataFrame) -> DataFrame:
    """Each distinct income band text with the upper bound the rule reads."""
    counted = (
        households.where(F.col(INCOME).isNotNull())
        .groupBy(F.col(INCOME).alias("band"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    missing = band_missing(F.col("band"))
    return counted.select(
        "band",
        missing.alias("missing"),
        F.when(~missing, band_upper(F.col("band"))).alias("max_income"),
        "rows",
    )


def county_turnout_counts(voters: DataFrame) -> DataFrame:
    """Registered and voted people per voter-file county (repeated rows once)."""
    return voters.distinct().groupBy("state", "voters_fips").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count(F.when(_voted(), 1)).alias("voted"),
    )


def voted_rows_by_county(voters: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Distinct voter rows of people who voted, with their full county code."""
    states = broadcast_if_small(state_lookup(state_codes))
    voted = voters.where(_voted()).distinct()
    return voted.join(states, "state", "left").withColumn(
        "county_fips", join_codes(F.col("state_fips"), F.col("voters_fips"))
    )


def county_coverage(
    voters: DataFrame, state_codes: DataFrame, county_frame: DataFrame
) -> DataFrame:
    """Voters marked as having voted against the official total vote per county,
    for the states with any row in the voter file."""
    voted = voted_rows_by_county(voters, state_codes).where(F.col("county_fips").isNotNull())
    counts = voted.groupBy("county_fips").agg(F.count(F.lit(1)).alias("file_voted"))
    # At most one row per state code of the lookup, but derived from the voter
    # file: a counted broadcast hint would scan it twice, so AQE broadcasts
    # it once its size is known after the aggregation.
    covered_states = (
        voters.select("state").distinct().join(state_lookup(state_codes), "state").select(F.col("state_fips").alias("_st"))
    )
    returns = county_frame.join(
        covered_states, state_of_county(county_frame["county_fips"]) == covered_states["_st"], "left_semi"
    ).select("county_fips", "total_vote")
    both = counts.join(returns, "county_fips", "full_outer")
    file_voted = F.coalesce(F.col("file_voted"), F.lit(0)).cast("bigint")
    return both.select(
        "county_fips",
        file_voted.alias("file_voted"),
        "total_vote",
        ratio(F.col("file_voted"), F.col("total_vote")).alias("coverage"),
    )


def age18_voters_effect(voters: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Per county, voters of age 18 and voters without an age bucket, who the
    scoring drops although the report still counts them as voters."""
    voted = voted_rows_by_county(voters, state_codes).where(F.col("county_fips").isNotNull())
    age = F.col("voters_age")
    out = voted.groupBy("county_fips").agg(
        F.count(F.lit(1)).alias("voted"),
        F.count(F.when(age == 18, 1)).alias("age18"),
        F.count(F.when(age.isNull() | (age <= 18), 1)).alias("no_bucket"),
    )
    return out.select("*", ratio(F.col("no_bucket"), F.col("voted")).alias("share_unscored"))


def area_voters(voters: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Voter-file rows living in a study-area county (postal key match)."""
    keys = broadcast_if_small(
        area_dim.where(F.col("postal_fips").isNotNull()).select("postal_fips").distinct()
    )
    postal = F.concat(voters["state"], voters["voters_fips"])
    return voters.join(keys, postal == keys["postal_fips"], "left_semi")


def unmatched_area_counties(
    area_dim: DataFrame, county_frame: DataFrame, voters: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Study-area counties without official returns or without any voter."""
    area = area_dim.groupBy("fips").agg(F.min("county").alias("county"))
    returns = county_frame.select(F.col("county_fips").alias("fips"), F.lit(True).alias("_r")).distinct()
    states = broadcast_if_small(state_lookup(state_codes))
    voter_counts = (
        voters.join(states, "state", "inner")
        .groupBy(join_codes(F.col("state_fips"), F.col("voters_fips")).alias("fips"))
        .agg(F.count(F.lit(1)).alias("voters"))
    )
    joined = area.join(broadcast_if_small(returns), "fips", "left").join(voter_counts, "fips", "left")
    out = joined.select(
        "fips",
        "county",
        F.col("_r").isNotNull().alias("has_returns"),
        F.coalesce(F.col("voters"), F.lit(0)).cast("bigint").alias("voters"),
    )
    return out.where(~F.col("has_returns") | (F.col("voters") == 0))


def returns_state_rows_check(reported: DataFrame, state_frame: DataFrame) -> DataFrame:
    """Reported state totals beside sums of the county rows."""
    r = reported.select(
        "state_fips", F.col("total_vote").alias("reported_total"), F.col("b_vote").alias("reported_b")
    )
    c = state_frame.select(
        "state_fips", F.col("total_vote").alias("county_total"), F.col("b_vote").alias("county_b")
    )
    both = r.join(c, "state_fips", "full_outer")
    pairs_present = (
        F.col("reported_total").isNotNull()
        & F.col("county_total").isNotNull()
        & F.col("reported_b").isNotNull()
        & F.col("county_b").isNotNull()
    )
    equal = (F.col("reported_total") == F.col("county_total")) & (
        F.col("reported_b") == F.col("county_b")
    )
    return both.select(
        "state_fips", "reported_total", "county_total", "reported_b", "county_b",
        F.when(pairs_present, equal).alias("ok"),
    )


def returns_validation(county_returns: DataFrame) -> DataFrame:
    """County result rows whose counts are unreadable, missing, inconsistent or negative."""
    rows = county_returns.where(F.col("geographic_subtype") == COUNTY_SUBTYPE)
    texts = [F.col("total_vote"), F.col("dem_candidate"), F.col("rep_candidate")]
    nums = [read_count(t) for t in texts]
    is_missing = [t.isNull() | t.isin("", "NA") for t in texts]
    unreadable = reduce(lambda a, b: a | b, [~m & n.isNull() for m, n in zip(is_missing, nums)])
    missing = reduce(lambda a, b: a | b, is_missing)
    total, a, b = nums
    over = F.coalesce(a + b > total, F.lit(False))
    negative = reduce(lambda x, y: x | y, [F.coalesce(n < 0, F.lit(False)) for n in nums])
    flagged = rows.select(
        pad_code(F.col("fips"), 5).alias("county_fips"),
        reasons(("unreadable", unreadable), ("missing", missing), ("sum", over), ("negative", negative)).alias(
            "reasons"
        ),
    )
    return flagged.where(F.size("reasons") > 0)


def survey_checks(survey: DataFrame) -> Column:
    """Codebook and geography checks of a survey row, as a reasons array."""
    county = F.col("countyfips")
    five = is_digits(county, 5)
    state2 = pad_code(F.col("inputstate").cast("string"), 2)
    w = F.col("commonpostweight")
    return reasons(
        ("county", county.isNull() | ~five),
        ("county_state", F.coalesce(five & (F.substring(county, 1, 2) != state2), F.lit(False))),
        ("weight", F.col("CC20_401").isNotNull() & (w.isNull() | (w <= 0))),
        ("birthyr", ~F.coalesce(F.col("birthyr").between(1900, 2002), F.lit(False))),
        ("gender", ~F.coalesce(F.col("gender").isin(1, 2, 8, 9), F.lit(False))),
        ("race", ~F.coalesce(F.col("race").between(1, 8) | F.col("race").isin(98, 99), F.lit(False))),
        ("choice", F.col("CC20_410").isNotNull() & ~F.col("CC20_401").eqNullSafe(F.lit(5))),
    )


def voter_checks(voters: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Voter-file rows with a reasons array of the domain rules they break."""
    known = broadcast_if_small(state_lookup(state_codes).select("state", F.lit(True).alias("_known")))
    tagged = voters.join(known, "state", "left")
    age = F.col("voters_age")
    gender = F.col("voters_gender")
    turnout = F.col("general_2020")
    checks = reasons(
        ("state", F.col("_known").isNull()),
        ("county", F.col("voters_fips").isNull() | ~is_digits(F.col("voters_fips"), 3)),
        ("turnout", turnout.isNotNull() & (turnout != VOTED_MARKER)),
        ("gender", gender.isNotNull() & ~gender.isin("F", "M", "U")),
        ("age", age.isNull() | ~age.between(18, 110)),
        ("ethnic", F.col("EthnicGroups_EthnicGroup1Desc").isNull()),
    )
    return tagged.select(*[voters[c] for c in voters.columns], checks.alias("reasons"))


def duplicate_person_audit(voters: DataFrame, households: DataFrame) -> DataFrame:
    """Person ids on more than one row of either voter-file table, with the
    number of distinct row contents among the copies.

    Most ids occur once, so rows are brought together by id before they are counted."""

    def audit(df: DataFrame, source: str, cols: list[str]) -> DataFrame:
        by_id = in_bounded_parts(df.select(*cols), "lalvoterid")
        variants = by_id.groupBy("lalvoterid", *[c for c in cols if c != "lalvoterid"]).agg(
            F.count(F.lit(1)).alias("_n")
        )
        per_id = variants.groupBy("lalvoterid").agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("variants")
        )
        return per_id.where(F.col("rows") >= 2).select(
            F.lit(source).alias("source"), "lalvoterid", "rows", "variants"
        )

    return audit(voters, "individuals", voters.columns).unionByName(
        audit(households, "households", [c for c in households.columns if c != "row_id"])
    )


def _households_with_id(households: DataFrame) -> DataFrame:
    return households.where(F.col(HOUSEHOLD_ID).isNotNull())


def household_size_audit(households: DataFrame) -> DataFrame:
    """Per state, supplied household sizes against distinct people listed."""
    per_hh = _households_with_id(households).groupBy("state", HOUSEHOLD_ID).agg(
        F.min_by(F.col(SIZE), F.col("row_id")).alias("supplied"),
        F.count_distinct("lalvoterid").alias("listed"),
    )
    s, n = F.col("supplied"), F.col("listed")
    return per_hh.groupBy("state").agg(
        F.count(F.lit(1)).alias("households"),
        F.count(F.when(s.isNull(), 1)).alias("null_size"),
        F.count(F.when(s == n, 1)).alias("equal"),
        F.count(F.when(s > n, 1)).alias("larger"),
        F.count(F.when(s < n, 1)).alias("smaller"),
    )


def household_income_conflicts(households: DataFrame) -> DataFrame:
    """Households whose members disagree on the income band text."""
    inc = F.col(INCOME)
    per_hh = _households_with_id(households).groupBy("state", HOUSEHOLD_ID).agg(
        F.min_by(inc, F.col("row_id")).alias("first_income"),
        F.count_distinct(inc).alias("bands"),
        F.count(F.when(inc.isNull(), 1)).alias("null_members"),
    )
    b, nm = F.col("bands"), F.col("null_members")
    return per_hh.where((b >= 2) | ((b == 1) & (nm >= 1)))


def null_household_merge_effect(households: DataFrame) -> DataFrame:
    """Per state, the merged group of members without a household id beside
    the largest real household."""
    per_hh = households.groupBy("state", HOUSEHOLD_ID).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.col(INCOME), F.col("row_id")).alias("_first_income"),
    )
    no_id = F.col(HOUSEHOLD_ID).isNull()
    return per_hh.groupBy("state").agg(
        F.sum("_n").cast("bigint").alias("members"),
        F.coalesce(F.sum(F.when(no_id, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_id_members"),
        F.max(F.when(~no_id, F.col("_n"))).cast("bigint").alias("largest_household"),
        F.max(F.when(no_id, F.col("_first_income"))).alias("merged_income"),
    )
