"""How far the vote model can be trusted, respondent by respondent and score by score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.operators import design, multilevel, strata
from mrpark.operators.frames import SURVEY_VOTED
from mrpark.operators.joins import broadcast_if_small
from mrpark.operators.leave_out import leave_one_out
from mrpark.operators.resampling import auc_gain
from mrpark.operators.steps import best_breaks, rising_steps
from mrpark.plans import inputs, model
from mrpark.sources.tables import Tables
from mrpark.sources.workspace import run_dir

LEAVE_OUT_DRAWS = 2_000
SURVEY_YEAR = 2020


def leave_one_out_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable respondent's probability of choosing B with and without their own row, and whether that is reliable."""
    rows = strata.usable_rows(inputs.survey_frame(spark, base_dir))
    fitted = model.fit_survey(spark, rows, n_draws=LEAVE_OUT_DRAWS)
    scored = multilevel.score_cells(
        rows, multilevel.model_tables(spark, fitted).draws, ["caseid", "voted_b", "commonpostweight"], design.VOTE_MODEL, keep_draws=True
    )
    found = leave_one_out(scored, "commonpostweight", "voted_b")
    return found.select("caseid", "voted_b", "p_fitted", "p_left_out", "reliable")


def score_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rising steps of actual candidate-B choice over the model's holdout scores."""
    return rising_steps(model.score_holdout(spark, base_dir), "y_hat", "voted_b")


def auc_gain_interval(spark: SparkSession, base_dir: str, seed: int = model.DEFAULT_SEED) -> DataFrame:
    """AUC of the vote model and of the county's official share on the same holdout rows, and the gain, with intervals."""
    path = f"{run_dir(spark, 'auc_gain_interval')}/scores"
    shares = broadcast_if_small(model.official_shares(spark, base_dir).withColumnRenamed("t", "county_share"))
    model.scored_holdout(spark, base_dir).join(shares, "county_fips").select(
        "caseid", "voted_b", F.col("y_hat").alias("model"), "county_share"
    ).write.parquet(path)
    return auc_gain(spark.read.parquet(path), "model", "county_share", "voted_b", "caseid", seed)


def best_age_breaks(spark: SparkSession, base_dir: str, most_groups: int = 8, least_share: float = 0.05) -> DataFrame:
    """The age groups that separate vote choice best, for each number of groups.

    Respondents are summed per year of age first, so only as many rows as there
    are ages reach the driver.
    """
    voters = Tables(spark, base_dir).survey.where(
        (F.col("CC20_401") == SURVEY_VOTED) & F.col("CC20_410").isin(1, 2) & (F.col("commonpostweight") > 0)
    )
    w = F.col("commonpostweight")
    ages = voters.groupBy((F.lit(SURVEY_YEAR) - F.col("birthyr")).alias("value")).agg(
        F.count("*").alias("n"), F.sum(w).alias("w"), F.sum(F.when(F.col("CC20_410") == 2, w).otherwise(0.0)).alias("wy")
    )
    rows = best_breaks(ages.where("value is not null").orderBy("value").toPandas(), most_groups, least_share)
    return spark.createDataFrame(
        rows, "groups int, position int, age_from int, age_to int, respondents bigint, b_share double, loss double"
    )
