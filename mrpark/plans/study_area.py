"""The analysis for the study area alone, and how far it depends on its own choices.

``study_area_estimate`` gives the share of candidate B's expected voters who
live in eligible households, per state and for the whole area;
``study_area_share_interval`` adds how far the vote model's uncertainty moves it.
``study_area_choices`` repeats the overall figure with one choice changed at a
time, and ``study_area_choice_effects`` with every combination of them, each
from one match of people with households.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.functions.codes import state_of_county
from mrpark.functions.numbers import ratio
from mrpark.operators import households, reports, strata
from mrpark.operators.calibration import logit_shift, logit_shift_draws
from mrpark.operators.joins import broadcast_if_small, null_safe_on
from mrpark.operators.multilevel import StoredModel, load_model, save_model
from mrpark.plans import inputs, model, report
from mrpark.sources.workspace import run_dir

WHOLE_AREA = "*"
# Choices that change the probabilities in use; ``own_household`` changes the rollup instead.
SCORE_CHOICES = ("state", "two_party", "age_18")
OWN_HOUSEHOLD = "own_household"


def probability(taken: Iterable[str] = ()) -> str:
    """The column with the probabilities under the choices ``taken``."""
    return "p_" + ("_".join(c for c in SCORE_CHOICES if c in taken) or "as_is")


def subsets(choices: Iterable[str]) -> list[tuple[str, ...]]:
    every = tuple(choices)
    return [s for size in range(len(every) + 1) for s in combinations(every, size)]


# Probabilities under at most one choice.
PROBABILITIES = ("p_as_is", "p_uncalibrated", "p_state", "p_two_party", "p_age_18")


def total(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0.0))


def study_area_estimate(
    spark: SparkSession, base_dir: str, model_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Eligible share of expected candidate-B voters in the study area, per state and overall ('*').

    Writes the person scores, the audit of their match with household members
    and the households to ``out_dir``.  Without ``model_dir`` the vote model is
    fitted first.  A state without voters or households has sums of 0 and a
    null share.
    """
    out_dir = out_dir or run_dir(spark, "study_area_estimate")
    stored = model.vote_model(spark, base_dir, model_dir)
    people = model.write_scored_people(spark, base_dir, stored, out_dir, area_only=True, keep=("state",))
    people.write.parquet(f"{out_dir}/person_scores")
    people = spark.read.parquet(f"{out_dir}/person_scores")
    area = inputs.tables(spark, base_dir, area_only=True)
    homes = report.write_scored_households(area, report.one_score_per_person(people), out_dir)

    states = inputs.area_dimension(spark, base_dir).where("state IS NOT NULL").select("state").distinct()
    voters = people.rollup("state").agg(
        F.count("*").alias("scored"), total(F.col("p_voted_b_corrected")).alias("scored_b"), F.grouping("state").alias("_all")
    )
    flag, expected = F.col("stimulus_eligible"), F.col("expected_b_corrected")
    living = homes.rollup("state").agg(
        F.count("*").alias("households"),
        F.count(F.when(flag.isNull(), 1)).alias("null_flag_households"),
        total(F.when(flag.isNotNull(), expected)).alias("expected_b"),
        total(F.when(flag == 1, expected)).alias("eligible_b"),
        F.grouping("state").alias("_all"),
    )

    def named(df: DataFrame) -> DataFrame:
        return df.withColumn("state", F.when(F.col("_all") == 1, WHOLE_AREA).otherwise(F.col("state"))).drop("_all")

    rows = states.unionByName(spark.createDataFrame([(WHOLE_AREA,)], "state string"))
    joined = rows.join(named(voters), "state", "left").join(named(living), "state", "left").fillna(0)
    return joined.withColumn("share", ratio(F.col("eligible_b"), F.col("expected_b")))


def _members_by_cell(spark: SparkSession, out_dir: str) -> DataFrame:
    """Scored members of households with a flag, counted per state, flag and voter cell, from a written estimate.

    A person with voter rows in several cells is counted in the one whose score
    the estimate uses.
    """
    people, cells = spark.read.parquet(f"{out_dir}/voters"), broadcast_if_small(spark.read.parquet(f"{out_dir}/cells"))
    scored = people.join(cells, null_safe_on(people, cells, strata.REDUCED_KEYS), "left")
    cell = F.struct(*[people[k].alias(k) for k in strata.REDUCED_KEYS])
    one_cell = scored.groupBy("lalvoterid").agg(F.min(F.struct("p_voted_b", "p_voted_b_corrected", cell.alias("cell"))).alias("_least"))
    members = spark.read.parquet(f"{out_dir}/members").where("is_member AND is_scored").select("lalvoterid", "state", households.HOUSEHOLD_ID)
    flagged = reports.member_household_flags(members, spark.read.parquet(f"{out_dir}/households"))
    joined = flagged.join(one_cell.select("lalvoterid", "_least.cell.*"), "lalvoterid")
    return joined.groupBy("state", *strata.REDUCED_KEYS).agg(
        F.count("*").alias("people"), F.count_if(F.col("stimulus_eligible") == 1).alias("eligible")
    )


def share_draws(spark: SparkSession, base_dir: str, stored: StoredModel, out_dir: str) -> DataFrame:
    """The eligible share under every posterior draw, per state and overall: state, draw, expected_b, eligible_b and share.

    ``out_dir`` has the tables of ``study_area_estimate`` for the same model.
    People are counted per cell first, so the work per draw is bounded by
    geography and not by the number of voters.  Writes ``calibrated_draws``.
    """
    cells = spark.read.parquet(f"{out_dir}/cells").select(*strata.REDUCED_KEYS, "n")
    drawn = model.score_voter_cells(spark, base_dir, cells, stored, keep_draws=True).select(*cells.columns, "_probs")
    logit_shift_draws(drawn, "county_fips", "n", "_probs", model.official_shares(spark, base_dir), "t").write.parquet(
        f"{out_dir}/calibrated_draws"
    )
    drawn = spark.read.parquet(f"{out_dir}/calibrated_draws").drop("n")
    counts = _members_by_cell(spark, out_dir)
    keyed = counts.join(drawn, null_safe_on(counts, drawn, strata.REDUCED_KEYS)).select(
        "state", "people", "eligible", F.posexplode("_probs").alias("draw", "p")
    )
    per_state = keyed.groupBy("draw", "state").agg(
        F.sum(F.col("people") * F.col("p")).alias("expected_b"), F.sum(F.col("eligible") * F.col("p")).alias("eligible_b")
    )
    whole = per_state.groupBy("draw").agg(F.sum("expected_b").alias("expected_b"), F.sum("eligible_b").alias("eligible_b"))
    rows = per_state.unionByName(whole.withColumn("state", F.lit(WHOLE_AREA)))
    return rows.withColumn("share", ratio(F.col("eligible_b"), F.col("expected_b")))


def study_area_share_interval(
    spark: SparkSession, base_dir: str, model_dir: str | None = None, out_dir: str | None = None, level: float = 0.9
) -> DataFrame:
    """``study_area_estimate``'s shares with the central ``level`` interval that the vote model's uncertainty gives them.

    Each posterior draw's own cell probabilities are calibrated and carried to
    people and households.  ``low``, ``high`` and ``sd`` describe the draws'
    shares and are null where the share is.
    """
    out_dir = out_dir or run_dir(spark, "study_area_share_interval")
    if model_dir is None:
        model_dir = f"{out_dir}/model"
        save_model(spark, model.fit_survey(spark, inputs.survey_frame(spark, base_dir)), model_dir)
    stored = load_model(spark, model_dir)
    estimate = study_area_estimate(spark, base_dir, model_dir, out_dir).select("state", "share")
    spread = share_draws(spark, base_dir, stored, out_dir).groupBy("state").agg(
        F.percentile("share", F.lit((1 - level) / 2)).alias("low"),
        F.percentile("share", F.lit((1 + level) / 2)).alias("high"),
        F.stddev("share").alias("sd"),
    )
    draws = stored.draws.agg(F.max(F.size("draws"))).first()[0] or 0
    known = F.col("share").isNotNull()
    return estimate.join(spread, "state", "left").select(
        "state", F.lit(draws).cast("long").alias("draws"), "share", *[F.when(known, F.col(c)).alias(c) for c in ("low", "high", "sd")]
    )


def _calibrated_each_way(spark: SparkSession, base_dir: str, scored: DataFrame, ways: list[tuple[str, ...]]) -> DataFrame:
    """Add to voter cells one calibrated probability per set of choices in ``ways``.

    Each cell is repeated once per way, so that one calibration solves all.
    """
    long, goals = [], []
    for taken in ways:
        area = "state_fips" if "state" in taken else "county_fips"
        name = F.lit(probability(taken))
        code = state_of_county(F.col("county_fips")) if area == "state_fips" else F.col(area)
        people = ("n_all" if area == "state_fips" else "n") + ("_18" if "age_18" in taken else "")
        long.append(F.struct(name.alias("way"), F.concat(name, F.lit(":"), code).alias("area"), F.col(people).alias("people")))
        official = model.official_shares(spark, base_dir, area, "two_party" in taken)
        goals.append(official.select(F.concat(name, F.lit(":"), area).alias("area"), "t"))
    repeated = scored.select("*", F.inline(F.array(*long)))
    shifted = logit_shift(repeated, "area", "people", "p_voted_b", reduce(DataFrame.unionByName, goals), "t", "p")
    names = [probability(taken) for taken in ways]
    return shifted.groupBy(*scored.columns).agg(*[F.max(F.when(F.col("way") == c, F.col("p"))).alias(c) for c in names])


def _takes(name: str) -> Column:
    """Whether the probabilities ``name`` apply to a person: those aged 18 only count where a choice takes them in."""
    return F.lit(True) if name.endswith("age_18") else ~F.col("aged_18")


def _scores_by_choice(
    spark: SparkSession, base_dir: str, model_dir: str | None, out_dir: str, ways: list[tuple[str, ...]]
) -> DataFrame:
    """Study-area voters with ``p_uncalibrated`` and a probability per set of choices; written to ``out_dir``.

    ``aged_18`` marks those only some choices take in."""
    everyone = inputs.tables(spark, base_dir)
    area = inputs.area_dimension(spark, base_dir).select(F.col("postal_fips").alias("_postal")).dropna().distinct()
    people = inputs.people_to_score(everyone, ("state", "voters_fips", "voters_age"), include_lowest_age=True)
    people.join(
        broadcast_if_small(area), F.concat("state", "voters_fips") == F.col("_postal"), "left"
    ).select(
        "lalvoterid",
        *strata.REDUCED_KEYS,
        F.col("_postal").isNotNull().alias("in_area"),
        (F.col("voters_age") == 18).alias("aged_18"),
    ).write.parquet(f"{out_dir}/voters")
    people = spark.read.parquet(f"{out_dir}/voters")

    older, inside = ~F.col("aged_18"), F.col("in_area")
    cells = people.groupBy(*strata.REDUCED_KEYS).agg(
        F.count_if(older).alias("n_all"),
        F.count_if(older & inside).alias("n"),
        F.count("*").alias("n_all_18"),
        F.count_if(inside).alias("n_18"),
    )
    stored = model.vote_model(spark, base_dir, model_dir)
    model.score_voter_cells(spark, base_dir, cells, stored).select(*cells.columns, "p_voted_b").write.parquet(f"{out_dir}/scored_cells")
    scored = spark.read.parquet(f"{out_dir}/scored_cells")
    _calibrated_each_way(spark, base_dir, scored, ways).write.parquet(f"{out_dir}/cells")
    cells = broadcast_if_small(spark.read.parquet(f"{out_dir}/cells"))
    voters = people.where("in_area")
    matched = voters.join(cells, null_safe_on(voters, cells, strata.REDUCED_KEYS), "left")
    matched.select(
        "lalvoterid", "aged_18", "p_voted_b", F.col("p_voted_b").alias("p_uncalibrated"), *map(probability, ways)
    ).write.parquet(f"{out_dir}/person_scores")
    return spark.read.parquet(f"{out_dir}/person_scores")


def _members_by_choice(spark: SparkSession, base_dir: str, people: DataFrame, names: Iterable[str], out_dir: str) -> DataFrame:
    """Study-area household members with each of the probabilities ``names``; written to ``out_dir``."""
    scores = people.groupBy("lalvoterid").agg(
        *[F.min(F.when(_takes(c), F.struct("p_voted_b", c)))[c].alias(c) for c in names]
    )
    area = inputs.tables(spark, base_dir, area_only=True)
    households.match_person_scores(area.households, scores).where("is_member").write.parquet(f"{out_dir}/members")
    return households.scored_member_columns(spark.read.parquet(f"{out_dir}/members"), tuple(names))


def _household_sums(members: DataFrame, names: Iterable[str], own_household: bool = False) -> dict[str, tuple]:
    """Per probability: households, expected candidate-B voters in those with a flag, and in eligible ones."""
    expected = {c: c for c in names}
    if own_household:
        rolled, key = households.household_rollup_person_fallback(members, expected), "household_key"
    else:
        rolled, key = households.household_rollup(members, expected), households.HOUSEHOLD_ID
    flag = F.col("stimulus_eligible")
    row = households.household_eligibility(rolled, key, expected).agg(
        F.count("*").alias("households"),
        *[total(F.when(flag.isNotNull(), F.col(c))).alias(f"expected_{c}") for c in expected],
        *[total(F.when(flag == 1, F.col(c))).alias(f"eligible_{c}") for c in expected],
    ).first()
    return {c: (row["households"], row[f"expected_{c}"], row[f"eligible_{c}"]) for c in expected}


def study_area_choices(
    spark: SparkSession, base_dir: str, model_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """The study area's eligible share under six choices, and its difference from the share as it is.

    ``uncalibrated`` uses the model's own probabilities, ``state`` calibrates
    per state, ``two_party`` to shares of the two major candidates' votes,
    ``age_18`` takes in voters aged exactly 18 and ``own_household`` makes each
    person without a household id a household.
    """
    out_dir = out_dir or run_dir(spark, "study_area_choices")
    people = _scores_by_choice(spark, base_dir, model_dir, out_dir, [(), *[(c,) for c in SCORE_CHOICES]])
    counts = people.agg(
        *[F.count_if(_takes(c)).alias(f"scored_{c}") for c in PROBABILITIES],
        *[F.count_if(_takes(c) & F.col(c).isNotNull()).alias(f"with_{c}") for c in PROBABILITIES],
    ).first()
    members = _members_by_choice(spark, base_dir, people, PROBABILITIES, out_dir)
    found = _household_sums(members, PROBABILITIES)
    own = _household_sums(members, ["p_as_is"], own_household=True)
    rows = [(c.removeprefix("p_"), counts[f"scored_{c}"], counts[f"with_{c}"], *found[c]) for c in PROBABILITIES]
    rows.append((OWN_HOUSEHOLD, counts["scored_p_as_is"], counts["with_p_as_is"], *own["p_as_is"]))
    shares = spark.createDataFrame(
        rows,
        "choice string, scored bigint, with_score bigint, households bigint, expected_b double, eligible_b double",
    ).withColumn("share", ratio(F.col("eligible_b"), F.col("expected_b")))
    _, expected, eligible = found["p_as_is"]
    as_is = ratio(F.lit(eligible), F.lit(expected))
    return shares.withColumn("difference", F.col("share") - as_is)


def fair_effects(shares: dict[frozenset[str], float | None], choices: tuple[str, ...]) -> list[tuple]:
    """(choice, alone, effect) per choice, and their totals as choice '*'.

    ``shares`` has the result under every set of choices.  ``alone`` is the
    change by one choice from none; ``effect`` is its change when it joins those
    already taken, averaged over all orders of taking them (Shapley values), so
    that the effects add up to the whole change.  All are null if a share is.
    """
    if any(s is None for s in shares.values()):
        return [(c, None, None) for c in (*choices, WHOLE_AREA)]
    none, rows = shares[frozenset()], []
    for choice in choices:
        others = [frozenset(s) for s in subsets(c for c in choices if c != choice)]
        joins = [(shares[s | {choice}] - shares[s]) / comb(len(choices) - 1, len(s)) for s in others]
        rows.append((choice, shares[frozenset([choice])] - none, sum(joins) / len(choices)))
    return [*rows, (WHOLE_AREA, sum(alone for _, alone, _ in rows), shares[frozenset(choices)] - none)]


def study_area_choice_effects(
    spark: SparkSession, base_dir: str, model_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """How much each choice adds to the change of the study area's eligible share when all are taken.

    The choices are those of ``study_area_choices`` but for ``uncalibrated``,
    taken in all 16 combinations under one vote model.
    """
    out_dir = out_dir or run_dir(spark, "study_area_choice_effects")
    ways = subsets(SCORE_CHOICES)
    people = _scores_by_choice(spark, base_dir, model_dir, out_dir, ways)
    members = _members_by_choice(spark, base_dir, people, [probability(w) for w in ways], out_dir)
    shares = {}
    for own in (False, True):
        found = _household_sums(members, [probability(w) for w in ways], own_household=own)
        for way in ways:
            _, expected, eligible = found[probability(way)]
            shares[frozenset(way) | ({OWN_HOUSEHOLD} if own else set())] = eligible / expected if expected else None
    rows = fair_effects(shares, (*SCORE_CHOICES, OWN_HOUSEHOLD))
    return spark.createDataFrame(rows, "choice string, alone double, effect double")
