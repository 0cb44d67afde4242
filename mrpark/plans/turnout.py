"""Expected voters: a model of turning out beside the model of vote choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.functions.recodes import VOTED_MARKER
from mrpark.operators import multilevel, strata
from mrpark.operators.calibration import cells_to_people
from mrpark.operators.joins import broadcast_if_small
from mrpark.plans import inputs, model
from mrpark.sources.tables import Tables
from mrpark.sources.workspace import run_dir


def county_turnout_model(
    spark: SparkSession, base_dir: str, vote_model_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Expected voters and expected candidate-B voters per county, beside the official counts.

    Everyone registered counts with their probability of turning out, and with
    that times their probability of choosing B.  Writes the turnout model with
    its evaluation to ``out_dir/turnout_model`` and both probabilities of each
    person to ``out_dir/person_probabilities``.
    """
    out_dir = out_dir or run_dir(spark, "county_turnout_model")
    turnout_dir = f"{out_dir}/turnout_model"
    model.train_model(spark, inputs.turnout_frame(spark, base_dir), "turned_out", turnout_dir)
    turnout, choice = multilevel.load_model(spark, turnout_dir), model.vote_model(spark, base_dir, vote_model_dir)

    registered = inputs.people_to_score(Tables(spark, base_dir), ("general_2020",), voted_only=False)
    registered.write.parquet(f"{out_dir}/people")
    people = spark.read.parquet(f"{out_dir}/people")
    cells = people.groupBy(*strata.REDUCED_KEYS).agg(
        F.count("*").alias("n"), F.count_if(F.col("general_2020") == VOTED_MARKER).alias("file_voted")
    )
    columns = [*cells.columns, "p_turnout"]
    scored = model.score_voter_cells(spark, base_dir, cells, turnout, out="p_turnout").select(*columns)
    scored = model.score_voter_cells(spark, base_dir, scored, choice).select(*columns, "p_voted_b")
    scored.write.parquet(f"{out_dir}/cells")
    cells = spark.read.parquet(f"{out_dir}/cells")
    cells_to_people(people, cells, "p_voted_b", "p_turnout").withColumnRenamed(
        "p_voted_b_corrected", "p_turnout"
    ).write.parquet(f"{out_dir}/person_probabilities")

    voters = F.col("n") * F.col("p_turnout")
    counties = cells.groupBy("county_fips").agg(
        F.sum("n").alias("people"),
        F.sum("file_voted").alias("file_voted"),
        F.sum(voters).alias("expected_voters"),
        F.sum(voters * F.col("p_voted_b")).alias("expected_b_voters"),
    )
    official = inputs.county_returns_frame(spark, base_dir).select("county_fips", "total_vote", "b_vote")
    return counties.join(broadcast_if_small(official), "county_fips", "left")
