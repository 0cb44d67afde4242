"""The study-area analysis: its totals, and how its six choices relate."""

from __future__ import annotations

import os
from itertools import permutations

import duckdb
import numpy as np
import pytest

from mrpark.operators import multilevel
from mrpark.plans import inputs, model, study_area, turnout
from mrpark.sources.workspace import run_dir


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def model_dir(spark, base):
    path = run_dir(spark, "study-area-test")
    multilevel.save_model(spark, model.fit_survey(spark, inputs.survey_frame(spark, base), n_draws=50), path)
    return path


def test_estimate_and_choices_agree(spark, base, model_dir):
    rows = {r["state"]: r for r in study_area.study_area_estimate(spark, base, model_dir).collect()}
    choices = {r["choice"]: r for r in study_area.study_area_choices(spark, base, model_dir).collect()}
    whole = rows.pop("*")
    for column in ("scored", "scored_b", "households", "null_flag_households", "expected_b", "eligible_b"):
        assert whole[column] == pytest.approx(sum(r[column] for r in rows.values()), rel=1e-9)
    as_is = choices["as_is"]
    assert (as_is["scored"], as_is["households"]) == (whole["scored"], whole["households"])
    assert as_is["share"] == pytest.approx(whole["share"], rel=1e-9) and as_is["difference"] == 0
    assert set(choices) == {"as_is", "uncalibrated", "state", "two_party", "age_18", "own_household"}
    assert all(0 <= r["eligible_b"] <= r["expected_b"] for r in choices.values())
    assert {r["scored"] for c, r in choices.items() if c != "age_18"} == {whole["scored"]}


def test_every_draw_is_carried_to_the_share(spark, base, model_dir):
    out_dir = run_dir(spark, "share-interval-test")
    found = {r["state"]: r for r in study_area.study_area_share_interval(spark, base, model_dir, out_dir).collect()}
    cells = spark.read.parquet(f"{out_dir}/calibrated_draws").toPandas()
    official = {r["county_fips"]: r["t"] for r in model.official_shares(spark, base).collect()}
    for county, part in cells.groupby("county_fips"):
        means = part["n"].to_numpy() @ np.stack(part["_probs"]) / part["n"].sum()
        assert means == pytest.approx(np.full(50, official[county]), abs=1e-9)

    # One draw by the long way: its scores given to people, households rolled up, shares taken.
    cells["p"] = [p[7] for p in cells["_probs"]]
    keys = ["county_fips", "race", "age_bucket", "gender"]
    voters = spark.read.parquet(f"{out_dir}/voters").toPandas().merge(cells[[*keys, "p"]], on=keys, how="left")
    assert voters["lalvoterid"].is_unique
    members = spark.read.parquet(f"{out_dir}/members").where("is_member").toPandas()
    members = members.merge(voters[["lalvoterid", "p"]], on="lalvoterid", how="left").fillna({"p": 0.0})
    homes = spark.read.parquet(f"{out_dir}/households").toPandas().dropna(subset=["stimulus_eligible"])
    home = ["state", "residence_families_householdid"]
    expected = members.groupby(home, dropna=False)["p"].sum().reset_index()
    homes = homes.merge(expected, on=home)
    share = (homes["p"] * homes["stimulus_eligible"]).sum() / homes["p"].sum()
    stored = multilevel.load_model(spark, model_dir)
    again = run_dir(spark, "share-interval-test")
    study_area.study_area_estimate(spark, base, model_dir, again).collect()
    draws = study_area.share_draws(spark, base, stored, again).where("state = '*'").toPandas()
    assert len(draws) == 50 and draws.set_index("draw")["share"][7] == pytest.approx(share, rel=1e-9)

    whole = found["*"]
    assert whole["draws"] == 50 and whole["sd"] == pytest.approx(draws["share"].std(), rel=1e-9)
    assert [whole["low"], whole["high"]] == pytest.approx(list(draws["share"].quantile([0.05, 0.95])), rel=1e-9)
    assert all(r["low"] - 0.005 <= r["share"] <= r["high"] + 0.005 for r in found.values() if r["share"] is not None)
    assert all(r["low"] is None and r["sd"] is None for r in found.values() if r["share"] is None)


def test_effects_are_averages_over_all_orders():
    names = ("a", "b", "c")
    # Values made up for the test, with interactions.
    shares = {frozenset(s): 0.3 + 0.1 * ("a" in s) - 0.05 * len(s) ** 2 + 0.07 * ({"b", "c"} <= set(s)) for s in study_area.subsets(names)}
    rows = {c: (alone, effect) for c, alone, effect in study_area.fair_effects(shares, names)}
    for name in names:
        joins = [frozenset(order[: order.index(name)]) for order in permutations(names)]
        assert rows[name][1] == pytest.approx(sum(shares[s | {name}] - shares[s] for s in joins) / 6)
        assert rows[name][0] == shares[frozenset([name])] - shares[frozenset()]
    assert rows["*"][1] == pytest.approx(sum(rows[n][1] for n in names)) == shares[frozenset(names)] - shares[frozenset()]
    shares[frozenset("a")] = None
    assert study_area.fair_effects(shares, names)[0] == ("a", None, None)


def test_effects_start_from_the_single_choices(spark, base, model_dir):
    effects = {r["choice"]: r for r in study_area.study_area_choice_effects(spark, base, model_dir).collect()}
    choices = {r["choice"]: r for r in study_area.study_area_choices(spark, base, model_dir).collect()}
    whole = effects.pop("*")
    assert set(effects) == {"state", "two_party", "age_18", "own_household"}
    for choice, row in effects.items():
        assert row["alone"] == pytest.approx(choices[choice]["difference"], abs=1e-12)
    assert whole["effect"] == pytest.approx(sum(r["effect"] for r in effects.values()), abs=1e-12)


def test_calibrated_voters_add_up_to_official_shares(spark, base, model_dir):
    scored_b = study_area.study_area_estimate(spark, base, model_dir).where("state = '*'").first()["scored_b"]
    voters = inputs.people_to_score(inputs.tables(spark, base, area_only=True)).groupBy("county_fips").count()
    official = inputs.county_returns_frame(spark, base).where("b_vote_frac is not null")
    expected = voters.join(official, "county_fips").selectExpr("sum(count * b_vote_frac)").first()[0]
    assert scored_b == pytest.approx(expected, rel=1e-6)


def test_turnout_counts_everyone_registered(spark, base, model_dir):
    found = turnout.county_turnout_model(spark, base, model_dir).toPandas()
    registered = duckdb.sql(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{base}/voter_individuals.parquet' WHERE voters_age > 18)"
    ).fetchall()[0][0]
    assert found["people"].sum() == registered
    assert ((found["expected_b_voters"] > 0) & (found["expected_b_voters"] < found["expected_voters"])).all()
    assert (found["expected_voters"] < found["people"]).all()
