"""Raked weights: margins, uniqueness and conflicts, on respondents made up for the test."""

from __future__ import annotations

import random

from mrpark.operators.raking import rake_weights
from pyspark.sql import functions as F

MARGINS = [("state",), ("gender", "age"), ("race",)]
SCHEMA = "id long, state string, gender int, age string, race int, w double"


def people(rng: random.Random, n: int, states: str) -> list:
    return [(i, rng.choice(states), rng.choice([1, 2]), rng.choice("xyz"), rng.choice([1, 1, 1, 2, 7]), rng.uniform(0.1, 3)) for i in range(n)]


def shares(df, weight, margin) -> dict:
    total = df.agg(F.sum(weight)).first()[0]
    return {tuple(r)[:-1]: r["s"] / total for r in df.groupBy(*margin).agg(F.sum(weight).alias("s")).collect()}


def test_margins_match_and_the_result_does_not_depend_on_the_start(spark):
    rng = random.Random(3)
    survey = spark.createDataFrame(people(rng, 600, "aabc"), SCHEMA)
    voters = spark.createDataFrame(people(rng, 3000, "abbbd"), SCHEMA)
    raked, found = rake_weights(survey, voters, MARGINS, "w")
    assert {tuple(r) for r in found.left_out.itertuples(index=False)} == {("state", "c", "population"), ("state", "d", "survey")}
    kept = voters.where("state != 'd'")
    for margin in MARGINS:
        wanted, got = shares(kept, F.lit(1), margin), shares(raked, F.col("raked"), margin)
        assert wanted.keys() == got.keys() and all(abs(wanted[k] - got[k]) < 1e-9 for k in wanted)
    rows = {r["id"]: r["raked"] for r in raked.collect()}
    assert abs(sum(rows.values()) / len(rows) - 1) < 1e-9
    scaled = rake_weights(survey.withColumn("w", F.col("w") * 1000), voters, MARGINS, "w")[0]
    again = rake_weights(raked.withColumn("w", F.col("raked")), voters, MARGINS, "w")[0]
    for other in (scaled, again):
        assert all(abs(r["raked"] - rows[r["id"]]) < 1e-8 for r in other.collect())


def test_margins_that_cannot_be_met_give_null(spark):
    # All respondents of state a are of race 1, all others of race 2, unlike the voters.
    survey = [(1, "a", 1, "x", 1, 1.0), (2, "b", 1, "x", 2, 1.0)]
    voters = [(i, "a" if i < 7 else "b", 1, "x", 1 if i < 4 else 2, 1.0) for i in range(10)]
    # Here only weights of zero for respondent 3 would do.
    edge = [*survey, (3, "a", 1, "x", 2, 1.0)]
    even = [(i, "ab"[i % 2], 1, "x", i % 2 + 1, 1.0) for i in range(10)]
    for respondents, population in ((survey, voters), (edge, even)):
        raked, found = rake_weights(spark.createDataFrame(respondents, SCHEMA), spark.createDataFrame(population, SCHEMA), MARGINS, "w")
        assert [r["raked"] for r in raked.collect()] == [None] * len(respondents) and len(found.margins) == 5
    empty = rake_weights(spark.createDataFrame([], SCHEMA), spark.createDataFrame(voters, SCHEMA), MARGINS, "w")[0]
    assert empty.collect() == []
