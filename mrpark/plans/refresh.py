"""Person scores kept up to date from one voter-file delivery to the next.

A store holds the voters of a delivery, their cells with counts and
probabilities, and one score per person.  A new delivery is compared with it row
by row.  The differences change the counts of their cells; only new cells are
scored, only areas whose counts changed are calibrated again, and only people in
changed cells or with changed rows get new scores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.operators import strata
from mrpark.operators.calibration import logit_shift
from mrpark.operators.joins import broadcast_if_small, null_safe_on
from mrpark.plans.model import _attempt, _mark_complete

KEYS = strata.REDUCED_KEYS
PERSON = "lalvoterid"
P, CORRECTED = "p_voted_b", "p_voted_b_corrected"
# Scores that differ by no more than this are the same.
SAME = 1e-9

# Adds the model's probability, ``p_voted_b``, to cells.
ScoreCells = Callable[[DataFrame], DataFrame]


def differs(a: Column, b: Column) -> Column:
    return (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > SAME, F.lit(False))


def best_scores(people: DataFrame, cells: DataFrame) -> DataFrame:
    """One score per person: the smallest raw, then the smallest calibrated probability, nulls last."""
    small = broadcast_if_small(cells.select(*KEYS, P, CORRECTED))
    scored = people.join(small, null_safe_on(people, small, KEYS), "left")
    order = F.struct(F.isnull(P), P, F.isnull(CORRECTED), CORRECTED)
    best = scored.groupBy(PERSON).agg(F.min(order).alias("best"))
    return best.select(PERSON, F.col(f"best.{P}").alias(P), F.col(f"best.{CORRECTED}").alias(CORRECTED))


def calibrated(cells: DataFrame, shares: DataFrame) -> DataFrame:
    """Cells shifted per county to the ``share`` of candidate B in ``shares``."""
    return logit_shift(cells.select(*KEYS, "n", P), "county_fips", "n", P, shares, "share", CORRECTED).drop("shift")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_scores(spark: SparkSession, voters: DataFrame, score: ScoreCells, shares: DataFrame, root: str) -> str:
    """Score a whole delivery; returns the folder of the store, the earlier one if it was finished before.

    ``voters`` has a row with a person id and cell keys for each voter-file row.
    """
    path, done = _attempt(spark, root)
    if not done:
        people = _stored(voters.select(PERSON, *KEYS), f"{path}/people")
        cells = _stored(calibrated(score(strata.poststrat_cells_reduced(people)), shares), f"{path}/cells")
        best_scores(people, cells).write.parquet(f"{path}/scores")
        _mark_complete(spark, path, "scores")
    return path


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one delivery has more often than the other; ``change`` counts them, below 0 if they are gone."""
    signed = before.withColumn("_sign", F.lit(-1)).unionByName(after.withColumn("_sign", F.lit(1)))
    return signed.groupBy(PERSON, *KEYS).agg(F.sum("_sign").alias("change")).where("change != 0")


def updated_cells(cells: DataFrame, changes: DataFrame, score: ScoreCells, shares: DataFrame, path: str) -> DataFrame:
    """Cells after the row changes, with ``touched`` for those whose scores may have changed."""
    deltas = changes.groupBy(*KEYS).agg(F.sum("change").alias("n")).where("n != 0").withColumn("_changed", F.lit(True))
    both = cells.select(*KEYS, "n", P, CORRECTED).unionByName(deltas, allowMissingColumns=True)
    counted = _stored(
        both.groupBy(*KEYS).agg(
            F.sum("n").alias("n"), F.max(P).alias(P), F.max(CORRECTED).alias(CORRECTED),
            F.max("_changed").alias("_changed"), (F.count("*") > F.count("_changed")).alias("_known"),
        ),
        f"{path}/cell_counts",
    )
    areas = counted.where("_changed").select(F.col("county_fips").alias("_area"), F.lit(True).alias("_in_area")).distinct()
    left = counted.where("n > 0").join(broadcast_if_small(areas), F.col("county_fips").eqNullSafe(F.col("_area")), "left")
    touched, rest = left.where("_in_area"), left.where("_in_area is null")
    known, new = touched.where("_known").select(*KEYS, "n", P), touched.where("not _known").select(*KEYS, "n")
    again = calibrated(known.unionByName(score(new).select(*KEYS, "n", P)), shares)
    columns = [*KEYS, "n", P, CORRECTED]
    return rest.select(*columns, F.lit(False).alias("touched")).unionByName(again.select(*columns, F.lit(True).alias("touched")))


def _same_cell() -> Column:
    condition = F.lit(True)
    for k in KEYS:
        condition = condition & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return condition


def refresh_scores(
    spark: SparkSession, store: str, voters: DataFrame, score: ScoreCells, shares: DataFrame, root: str
) -> str:
    """Bring a store up to date with a new delivery; returns the folder of the new store.

    The new store has the same tables, and also ``row_changes`` and
    ``score_changes``.  The old one stays as it is, and a stopped run is started
    afresh beside its remains, so the job can be run again at any time.
    """
    path, done = _attempt(spark, root)
    if done:
        return path
    old = {name: spark.read.parquet(f"{store}/{name}") for name in ("people", "cells", "scores")}
    people = _stored(voters.select(PERSON, *KEYS), f"{path}/people")
    changes = _stored(row_changes(old["people"], people), f"{path}/row_changes")
    updated = _stored(updated_cells(old["cells"], changes, score, shares, path), f"{path}/updated_cells")
    updated.drop("touched").write.parquet(f"{path}/cells")

    before = old["cells"].select(*[F.col(k).alias(f"_{k}") for k in KEYS], F.col(P).alias("_p"), F.col(CORRECTED).alias("_corrected"))
    compared = updated.where("touched").join(before, _same_cell(), "left")
    moved = broadcast_if_small(compared.where(differs(F.col(P), F.col("_p")) | differs(F.col(CORRECTED), F.col("_corrected"))).select(*KEYS))
    living = people.join(moved, null_safe_on(people, moved, KEYS), "left_semi")
    affected = _stored(living.select(PERSON).unionByName(changes.select(PERSON)).distinct(), f"{path}/affected")
    rescored = _stored(best_scores(people.join(affected, PERSON, "left_semi"), updated), f"{path}/rescored")
    old["scores"].join(affected, PERSON, "left_anti").unionByName(rescored).write.parquet(f"{path}/scores")

    was = old["scores"].join(affected, PERSON, "left_semi").select(PERSON, F.col(P).alias("old_p"), F.col(CORRECTED).alias("old_p_corrected"), F.lit(True).alias("_was"))
    now = rescored.select(PERSON, F.col(P).alias("new_p"), F.col(CORRECTED).alias("new_p_corrected"), F.lit(True).alias("_is"))
    change = F.when(F.col("_was").isNull(), "added").when(F.col("_is").isNull(), "removed").when(
        differs(F.col("old_p"), F.col("new_p")) | differs(F.col("old_p_corrected"), F.col("new_p_corrected")), "rescored"
    )
    found = was.join(now, PERSON, "full_outer").withColumn("change", change).where("change is not null")
    found.select(PERSON, "change", "old_p", "new_p", "old_p_corrected", "new_p_corrected").write.parquet(f"{path}/score_changes")
    _mark_complete(spark, path, "scores")
    return path
