"""Checks of the vote model on counties it has not seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrpark.functions.numbers import ratio
from mrpark.operators import evaluation, strata
from mrpark.plans import inputs, model
from mrpark.sources.workspace import run_dir

FOLDS = 5


def unseen_county_validation(spark: SparkSession, base_dir: str, folds: int = FOLDS) -> DataFrame:
    """Predict the respondents of counties that were wholly withheld from training.

    Counties are dealt to folds in code order.  Each fold is predicted by a
    model fitted on the others.  Returns a row per fold with its observed and
    predicted weighted share of candidate B and the area under the ROC curve,
    which is null if the fold lacks either choice.
    """
    usable = strata.usable_rows(inputs.survey_frame(spark, base_dir))
    # One row per county, so the order needs no partitions.
    turn = (F.row_number().over(Window.orderBy("county_fips")) - 1) % folds
    dealt = usable.select("county_fips").distinct().withColumn("fold", turn.cast("int"))
    path = f"{run_dir(spark, 'unseen_county_validation')}/respondents"
    usable.join(dealt, "county_fips").write.parquet(path)
    rows = spark.read.parquet(path)

    weight = F.col("commonpostweight")
    results = []
    for fold in [r["fold"] for r in rows.select("fold").distinct().orderBy("fold").collect()]:
        fitted = model.fit_survey(spark, rows.where(F.col("fold") != fold))
        scored = model.predict_respondents(spark, fitted, rows.where(F.col("fold") == fold), "predicted")
        shares = scored.groupBy("fold").agg(
            F.countDistinct("county_fips").alias("counties"),
            F.count("*").alias("respondents"),
            ratio(F.sum(weight * F.col("voted_b")), F.sum(weight)).alias("observed"),
            ratio(F.sum(weight * F.col("predicted")), F.sum(weight)).alias("predicted"),
        )
        results.append(shares.crossJoin(evaluation.auc(scored, "predicted", "voted_b").select("auc")))
    empty = "fold int, counties bigint, respondents bigint, observed double, predicted double, auc double"
    return reduce(DataFrame.unionByName, results, spark.createDataFrame([], empty))
