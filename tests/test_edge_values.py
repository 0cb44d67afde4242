"""Values at the edge of what the readers and checks accept; all rows are made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mrpark.functions.codes import is_digits
from mrpark.operators.audits import county_coverage
from mrpark.operators.design import VOTE_MODEL, term_names
from mrpark.operators.multilevel import STAR, score_cells


def test_digits_end_at_the_last_character(spark):
    values = spark.createDataFrame([("123",), ("123\n",), ("12a",)], "code string")
    assert [r[0] for r in values.select(is_digits(F.col("code"), 3)).collect()] == [True, False, False]


def test_coverage_lists_states_without_any_vote_in_the_file(spark):
    columns = (
        "lalvoterid string, state string, voters_fips string, general_2020 string, "
        "voters_gender string, voters_age int, EthnicGroups_EthnicGroup1Desc string"
    )
    voters = spark.createDataFrame([("GA1", "GA", "001", None, "F", 40, None)], columns)
    codes = spark.createDataFrame([("GA", "13"), ("OH", "39")], "state string, state_fips string")
    returns = spark.createDataFrame([("13001", 10), ("39001", 20)], "county_fips string, total_vote int")
    found = county_coverage(voters, codes, returns).collect()
    assert [(r["county_fips"], r["file_voted"], r["total_vote"]) for r in found] == [("13001", 0, 10)]


def test_new_levels_vary_independently_and_repeat(spark):
    rng = np.random.default_rng(3)
    draws = [(t, STAR, (rng.standard_normal(400) * (t == "county")).tolist()) for t in term_names()]
    cells = spark.range(2).select(
        F.col("id").alias("cell"),
        *[F.lit("0").alias(v) for v in VOTE_MODEL.variables[:6] if v != "county_fips"],
        F.concat(F.lit("9999"), F.col("id").cast("string")).alias("county_fips"),
        *[F.lit(0.5).alias(v) for v in VOTE_MODEL.variables[6:]],
    )
    draws = spark.createDataFrame(draws, "term string, level string, draws array<double>")
    first, second = (sorted(score_cells(cells, draws, ["cell"], keep_draws=True).collect()) for _ in range(2))
    assert first == second
    a, b = (np.log(np.array(r["_probs"]) / (1 - np.array(r["_probs"]))) for r in first)
    assert a.std() > 0.5 and abs(np.corrcoef(a, b)[0, 1]) < 0.2
