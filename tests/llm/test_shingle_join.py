"""Groups of similar shingle sets against a comparison of all pairs; all texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from mrpark.llm import shingle_join
from mrpark.llm.shingle_join import near_equal_sets, parity_sketch


def plain_groups(rows: list, shingle_words: int = 5, percent: int = 80) -> dict:
    """doc_id to (set size, smallest reachable doc_id), every pair compared."""
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        size = min(shingle_words, len(words))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for place, i in enumerate(ids):
        for j in ids[place + 1 :]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_texts(rng: random.Random) -> list:
    words = [f"Wörd{i}" for i in range(3000)]
    passage = rng.choices(words, k=60)
    bases = [rng.choices(words, k=rng.choice([6, 12, 40, 150, 400])) for _ in range(25)]
    texts: list = [None, "", " \t", "one", "One", "one two", "a b c d e", "a b c d e f", "A B C D E"]
    for base in bases:
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            # Around the threshold: each changed word changes up to five shingles.
            for _ in range(rng.choice([0, 0, 1, max(1, len(base) // 60), len(base) // 30])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=20) + passage + rng.choices(words, k=rng.randrange(12))) for _ in range(40)]
    texts += [" ".join(passage + rng.choices(words, k=rng.randrange(14))) for _ in range(40)]
    texts += ["same words again " * 50] * 3
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_a_comparison_of_all_pairs(spark, seed):
    rows = made_up_texts(random.Random(seed))
    documents = spark.createDataFrame([(i, t, i, "kept") for i, t in rows], "doc_id long, text string, n long, node string")
    found = near_equal_sets(documents.repartition(5)).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_groups(rows)


def near_copies(rng: random.Random, copies: int) -> list:
    """Made-up copies of one text, many of them edited just too much to be similar to it.

    Some edits are common to several copies, which are then similar to each other only.
    """
    words = [f"w{i}" for i in range(5000)]
    base = rng.choices(words, k=150)
    common = [(rng.randrange(150), rng.choice(words)) for _ in range(12)]
    texts = []
    for _ in range(copies):
        copy = list(base)
        for place, word in rng.sample(common, rng.choice([0, 0, 0, 4, 5])):
            copy[place] = word
        for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 6])):
            copy[rng.randrange(150)] = rng.choice(words)
        texts.append(" ".join(copy[rng.choice([0, 0, 0, 10, 20, 30]) :]))
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_many_near_copies_are_grouped_without_comparing_all_pairs(spark, monkeypatch, seed):
    compared = []

    def counted(pairs, sets, percent, similar_pairs=shingle_join.similar_pairs):
        compared.append(pairs.count())
        return similar_pairs(pairs, sets, percent)

    monkeypatch.setattr(shingle_join, "similar_pairs", counted)
    rows = near_copies(random.Random(seed), 400)
    found = near_equal_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = plain_groups(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert len({group for _, group in expected.values()}) > 50
    assert sum(compared) < 5 * len(rows)


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(1)
    for apart in (0, 1, 30, 400):
        one = rng.integers(0, 1 << 64, 500, np.uint64, endpoint=False)
        other = np.concatenate([one[apart // 2 :], rng.integers(0, 1 << 64, apart - apart // 2, np.uint64)])
        flipped = int(np.bitwise_count((parity_sketch(one) ^ parity_sketch(other)).view(np.uint64)).sum())
        assert apart * 0.6 <= flipped <= apart


def test_rows_without_id_repeated_rows_and_repeated_ids(spark):
    one, other = " ".join(map(str, range(50))), " ".join(map(str, range(51)))
    rows = [(None, one), (7, one), (7, one), (7, "another text with the same id"), (9, other), (3, None)]
    found = near_equal_sets(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(7, 46, 7), (7, 46, 7), (7, 2, 7), (9, 47, 7), (None, 46, None), (3, 0, 3)], key=str
    )
    assert near_equal_sets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
