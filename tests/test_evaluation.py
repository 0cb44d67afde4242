"""ROC points, AUC, ranks and splits against brute-force versions on built rows."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from mrpark.operators import evaluation, ranking


def _rows(n=60, seed=3):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # Scores repeat so that ties appear across both classes.
        s = rng.choice([0.1, 0.2, 0.35, 0.5, 0.5, 0.8, 0.9, None])
        out.append((i, s, rng.random() < 0.4 + (0.4 * (s or 0)), rng.choice([0.5, 1.0, 2.5])))
    return [(i, s, int(y), w) for i, s, y, w in out]


def _brute_auc(rows, weighted):
    pos = [(s, w if weighted else 1.0) for _, s, y, w in rows if s is not None and y == 1]
    neg = [(s, w if weighted else 1.0) for _, s, y, w in rows if s is not None and y == 0]
    num = 0.0
    for (sp, wp), (sn, wn) in itertools.product(pos, neg):
        num += wp * wn * (1.0 if sp > sn else 0.5 if sp == sn else 0.0)
    den = sum(w for _, w in pos) * sum(w for _, w in neg)
    return num / den if den else None


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(_rows(), "id long, score double, label int, w double")


@pytest.mark.parametrize("weighted", [False, True])
def test_auc_equals_pairwise_count(scored, weighted):
    got = evaluation.auc(scored, "score", "label", "w" if weighted else None).first()["auc"]
    assert got == pytest.approx(_brute_auc(_rows(), weighted), rel=1e-12)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.7, 1), (None, 0)], "score double, label int")
    assert evaluation.auc(df).first()["auc"] is None


def test_roc_points_are_rates_at_each_threshold(scored):
    rows = [r for r in _rows() if r[1] is not None]
    P = sum(1 for r in rows if r[2] == 1)
    N = len(rows) - P
    want = {math.inf: (0.0, 0.0)}
    for s in {r[1] for r in rows}:
        tp = sum(1 for r in rows if r[1] >= s and r[2] == 1)
        fp = sum(1 for r in rows if r[1] >= s and r[2] == 0)
        want[s] = (fp / N, tp / P)
    got = {r["threshold"]: (r["fpr"], r["tpr"]) for r in evaluation.roc_curve(scored).collect()}
    assert set(got) == set(want)
    for t, (fpr, tpr) in want.items():
        assert got[t] == pytest.approx((fpr, tpr))


@pytest.mark.parametrize("per_bucket", [1_000_000, 7])
def test_rank_equals_sorted_position(spark, per_bucket):
    rng = random.Random(11)
    data = [(rng.randint(-50, 50), i) for i in range(300)]
    df = spark.createDataFrame(data, "k long, t long")
    ranked, n = ranking.with_rank(df, "k", "t", rows_per_bucket=per_bucket)
    want = {t: pos + 1 for pos, (_, t) in enumerate(sorted(data))}
    assert n == 300
    assert {r["t"]: r["rank"] for r in ranked.collect()} == want


@pytest.mark.parametrize("per_bucket", [1_000_000, 5])
def test_cumulative_from_top(spark, per_bucket):
    data = [(float(k), float(k % 3 + 1)) for k in range(40)]
    df = spark.createDataFrame(data, "s double, v double")
    got = {r["s"]: r["cum_v"] for r in ranking.cumulative_from_top(df, "s", ["v"], per_bucket).collect()}
    for s, _ in data:
        assert got[s] == sum(v for k, v in data if k >= s)


def test_ordered_split_takes_first_rows(spark):
    df = spark.createDataFrame([(i, f"c{i}") for i in [5, 1, 9, 3, 7, 2, 8, 4, 6, 10]], "row_id long, caseid string")
    out = {r["row_id"]: r["split"] for r in evaluation.ordered_split(df).collect()}
    assert [k for k, v in sorted(out.items()) if v == "train"] == list(range(1, 9))
    overlap = evaluation.ordered_split(df, overlap=True).collect()
    assert len(overlap) == 11
    assert sorted(r["split"] for r in overlap if r["row_id"] == 8) == ["test", "train"]


def test_seeded_split_repeats_and_ignores_partitioning(spark):
    df = spark.createDataFrame([(f"case{i}",) for i in range(200)], "caseid string")
    a = {r["caseid"]: r["split"] for r in evaluation.seeded_split(df, 7).collect()}
    b = {r["caseid"]: r["split"] for r in evaluation.seeded_split(df.repartition(5), 7).collect()}
    c = {r["caseid"]: r["split"] for r in evaluation.seeded_split(df, 8).collect()}
    assert a == b
    assert sum(v == "train" for v in a.values()) == 160
    assert a != c


def test_clustered_keys_rank_exactly_in_balanced_buckets(spark):
    # Made-up keys: most rows packed into a tiny range, a few far outliers.
    rng = random.Random(5)
    data = [(rng.uniform(0.5, 0.5001), i) for i in range(900)] + [(1e9 + i, 900 + i) for i in range(10)]
    data += [(-1e9, 910)]
    df = spark.createDataFrame(data, "k double, t long")
    ranked, n = ranking.with_rank(df, "k", "t", rows_per_bucket=50)
    want = {t: pos + 1 for pos, (_, t) in enumerate(sorted(data))}
    assert n == len(data)
    assert {r["t"]: r["rank"] for r in ranked.collect()} == want
    tagged, _ = ranking._with_bucket(df, "k", 50, descending=False)
    sizes = [r["count"] for r in tagged.groupBy("_bucket").count().collect()]
    assert max(sizes) <= 3 * 50
