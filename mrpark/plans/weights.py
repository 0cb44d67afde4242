"""Survey weights that give respondents the make-up of the voter file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.functions.recodes import RACE_OTHER, SURVEY_RACE_KEPT
from mrpark.operators.raking import rake_weights
from mrpark.plans import inputs
from mrpark.sources.workspace import run_dir

MARGINS = [("state_fips",), ("gender", "age_bucket"), ("race",)]


def rake_survey_weights(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weights under which respondents match the voter file by state, gender with age, and race.

    Writes ``levels_left_out``, those that only one side has, and ``margins``,
    the wanted and reached share of every level, to ``out_dir``.  Where the two
    differ, the margins cannot be met together, and all raked weights are null.
    """
    out_dir = out_dir or run_dir(spark, "rake_survey_weights")
    known = (
        F.col("state_fips").isNotNull() & F.col("age_bucket").isNotNull()
        & F.col("gender").isin(1, 2) & F.col("race").isin(*SURVEY_RACE_KEPT, RACE_OTHER)
    )
    survey = inputs.survey_frame(spark, base_dir).where(known & (F.col("commonpostweight") > 0))
    raked, found = rake_weights(survey, inputs.voter_frame(spark, base_dir).where(known), MARGINS, "commonpostweight")
    left_out = spark.createDataFrame(found.left_out, "margin string, level string, missing_in string")
    left_out.write.parquet(f"{out_dir}/levels_left_out")
    spark.createDataFrame(found.margins, "margin string, level string, wanted double, reached double").write.parquet(f"{out_dir}/margins")
    return raked.select("caseid", "commonpostweight", "raked")
