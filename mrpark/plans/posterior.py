"""Training with a sampled posterior, and how far the approximate fit is from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.operators import design, multilevel, posterior, strata
from mrpark.plans import inputs, model
from mrpark.sources.workspace import run_dir


def sample_vote_posterior(spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = 2020) -> DataFrame:
    """Sample the vote model's posterior, store it as a model and compare both fits per county.

    ``model_dir`` (a fresh run folder by default) gets the model tables, the
    convergence of every parameter and the draws by chain.  Returns, for each
    county with usable respondents, the mean probability of choosing B over
    them: its sampled mean, sd and R-hat, its mean under the approximate fit and
    the difference.
    """
    model_dir = model_dir or run_dir(spark, "sample_vote_posterior")
    strata.survey_cell_sums(inputs.survey_frame(spark, base_dir)).write.parquet(f"{model_dir}/survey_cells")
    cells = spark.read.parquet(f"{model_dir}/survey_cells")
    fitted = multilevel.fit_multilevel(spark, cells)
    posterior.sample_posterior(spark, cells, fitted.layout, seed=seed).write.parquet(f"{model_dir}/chains")
    draws = spark.read.parquet(f"{model_dir}/chains")
    posterior.convergence(draws).write.parquet(f"{model_dir}/summary")
    summary = spark.read.parquet(f"{model_dir}/summary")
    posterior.save_sampled_model(draws, summary, fitted.n_cells, model_dir)

    keys = list(design.VOTE_MODEL.variables)
    scored = model.score_people_cells(cells, multilevel.model_tables(spark, fitted), [*keys, "n"])
    fits = scored.groupBy("county_fips").agg(
        F.sum("n").alias("respondents"), (F.sum(F.col("n") * F.col("p")) / F.sum("n")).alias("fitted_mean")
    )
    sampled = summary.where("kind = 'area'").select(
        F.col("term").alias("county_fips"), F.col("mean").alias("sampled_mean"), F.col("sd").alias("sampled_sd"), "rhat"
    )
    return sampled.join(fits, "county_fips").select(
        "county_fips", "respondents", "sampled_mean", "sampled_sd", "rhat", "fitted_mean",
        (F.col("sampled_mean") - F.col("fitted_mean")).alias("difference"),
    )
