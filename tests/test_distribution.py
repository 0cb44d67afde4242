"""Counts of candidate-B voters against full enumeration; all people are made up for the test."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
from mrpark.operators.distribution import count_distribution, eligible_b_voters, merged

MEMBER = "state string, residence_families_householdid string, p_voted_b_corrected double"
HOUSEHOLD = "state string, residence_families_householdid string, county_fips string, stimulus_eligible int"


def enumerated(p: list[float]) -> np.ndarray:
    found = np.zeros(len(p) + 1)
    for votes in product((0, 1), repeat=len(p)):
        found[sum(votes)] += math.prod(q if v else 1 - q for q, v in zip(p, votes))
    return found


def test_every_county_equals_full_enumeration(spark):
    members = [
        ("OH", "1", 0.5), ("OH", "1", 0.5), ("OH", "2", 0.9), ("OH", "2", 0.1), ("OH", "3", 1.0), ("OH", "9", 0.7),
        ("OH", None, 0.25), ("OH", None, 0.0), ("PA", "1", 0.5), ("PA", None, 0.3),
    ]
    homes = [
        ("OH", "1", "001", 1), ("OH", "2", "035", 1), ("OH", "3", "035", 1), ("OH", "9", "035", 0),
        ("OH", None, None, 1), ("PA", "1", "001", None), ("PA", None, "001", 1),
    ]
    found = eligible_b_voters(spark.createDataFrame(members, MEMBER).repartition(3), spark.createDataFrame(homes, HOUSEHOLD))
    rows = {(r["state"], r["county_fips"]): r for r in found.collect()}
    groups = {
        ("OH", "001"): [[0.5, 0.5]], ("OH", "035"): [[0.9, 0.1], [1.0]], ("OH", None): [[0.25, 0.0]], ("PA", "001"): [[0.3]],
    }
    assert set(rows) == set(groups)
    for key, households in groups.items():
        row, p = rows[key], [q for h in households for q in h]
        total = np.cumsum(enumerated(p))
        assert (row["households"], row["members"]) == (len(households), len(p))
        assert abs(row["expected_b"] - sum(p)) < 1e-12 and abs(row["sd_b"] - math.sqrt(sum(q * (1 - q) for q in p))) < 1e-12
        assert [row["b_05"], row["b_50"], row["b_95"]] == [int(np.argmax(total >= q - 1e-9)) for q in (0.05, 0.5, 0.95)]
        assert abs(row["households_with_b"] - sum(1 - math.prod(1 - q for q in h) for h in households)) < 1e-12
    assert [rows["OH", "001"][c] for c in ("b_05", "b_50", "b_95", "households_with_b")] == [0, 1, 2, 0.75]


def test_large_groups_keep_exact_tails_when_merged():
    p = np.random.default_rng(1).uniform(0, 1, 5000)
    plain = np.ones(1)
    for q in p:
        plain = np.convolve(plain, [1 - q, q])
    for first, found in (count_distribution(p), merged(map(count_distribution, np.array_split(p, 37)))):
        assert np.abs(np.cumsum(found) - np.cumsum(plain)[first : first + len(found)]).max() < 1e-12
        assert len(found) < 1000
