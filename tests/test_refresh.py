"""Updated person scores against full runs; all voters are made up for the test."""

from __future__ import annotations

import random

from mrpark.plans.refresh import KEYS, refresh_scores, store_scores
from pyspark.sql import functions as F

SCHEMA = "lalvoterid string, county_fips string, race int, age_bucket string, gender int"


def made_up_voters(rng: random.Random, ids) -> list:
    return [(f"OH{i}", rng.choice(["39001", "39003", "39005", "39007", None]), rng.choice([1, 2, None]), rng.choice("ab"), rng.choice([1, 2])) for i in ids]


def test_changes_lead_from_the_old_scores_to_those_of_a_full_run(spark, tmp_path):
    rng = random.Random(5)
    scored_cells = []

    def score(cells):
        scored_cells.append(cells.count())
        return cells.withColumn("p_voted_b", (F.coalesce("race", F.lit(3)) + F.col("gender")) / 10.0)

    shares = spark.createDataFrame([("39001", 0.6), ("39003", 0.4), ("39005", None), ("39007", 0.5)], "county_fips string, share double")
    old = made_up_voters(rng, [*range(300), *range(20)])
    untouched = [r for r in old if r[1] == "39007"]
    rest = [r for r in old if r[1] != "39007"]
    new = untouched + rest[30:] + made_up_voters(rng, range(5)) + [("OH900", "39001", 7, "a", 1), ("OH901", "39009", 1, "a", 1)]
    new = [r for r in new if r[1] != "39007" or r in untouched]
    before, after = (spark.createDataFrame(rows, SCHEMA) for rows in (old, new))

    first = store_scores(spark, before, score, shares, str(tmp_path / "old"))
    assert store_scores(spark, before, score, shares, str(tmp_path / "old")).endswith(first)
    whole = store_scores(spark, after, score, shares, str(tmp_path / "whole"))
    updated = refresh_scores(spark, first, after, score, shares, str(tmp_path / "new"))
    assert scored_cells[-1] <= 6

    def read(path: str, table: str, *keys: str) -> dict:
        rows = spark.read.parquet(f"{path}/{table}").collect()
        return {tuple(r[k] for k in keys): tuple(None if r[c] is None else round(r[c], 8) for c in ("p_voted_b", "p_voted_b_corrected")) for r in rows}

    for table, keys in (("scores", ["lalvoterid"]), ("cells", KEYS)):
        assert read(updated, table, *keys) == read(whole, table, *keys)
    was, now = read(first, "scores", "lalvoterid"), read(whole, "scores", "lalvoterid")
    expected = {
        k[0]: "added" if k not in was else "removed" if k not in now else "rescored" for k in {*was, *now} if was.get(k) != now.get(k)
    }
    changes = spark.read.parquet(f"{updated}/score_changes").collect()
    assert {r["lalvoterid"]: r["change"] for r in changes} == expected and len(changes) == len(expected)
    assert set(expected.values()) == {"added", "removed", "rescored"}

    again = refresh_scores(spark, updated, after, score, shares, str(tmp_path / "again"))
    assert spark.read.parquet(f"{again}/score_changes").count() == spark.read.parquet(f"{again}/row_changes").count() == 0
    assert read(again, "scores", "lalvoterid") == now
