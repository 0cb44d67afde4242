"""Near-duplicate, repeated-passage and benchmark searches against brute force; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, combinations_with_replacement

from mrpark.llm import benchmarks, simhash
from mrpark.llm.benchmarks import drop_benchmark_documents, find_benchmark_items
from mrpark.llm.simhash import fingerprint, keep_one_per_group, near_duplicate_groups, node_pair_links
from mrpark.llm.substrings import remove_repeats
import numpy as np
import pytest
import xxhash


def made_up_texts(n: int, seed: int = 5) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcde") for _ in range(rng.randint(1, 4)))
    shared = [" ".join(word() for _ in range(45)) for _ in range(3)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        text = " ".join(word() for _ in range(rng.randint(0, 90)))
        if i % 4 == 0:
            text = f"{text} {rng.choice(shared)} {word()}"
        if i % 9 == 0 and rows:
            text = rows[rng.randrange(len(rows))][1] or ""
        rows.append((i, text))
    return [*rows, (n, None), (n + 1, ""), (n + 2, " \t\n"), (n + 3, "so " * 400), (n + 4, "One  two\nthree")]


def plain_fingerprint(text: str | None, size: int) -> int:
    words = [w.lower() for w in (text or "").split()]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs_search(spark):
    rows = made_up_texts(120)
    prints = {i: plain_fingerprint(t, 4) for i, t in rows}
    assert prints == {i: fingerprint(t, 4) for i, t in rows}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_groups(table, 4, 4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == component
    again = table.unionByName(table.limit(3))
    assert sorted(r["doc_id"] for r in keep_one_per_group(again, 4, 4).collect()) == sorted(set(component.values()))


def test_trie_join_connects_the_same_fingerprints_as_all_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**64, 400, dtype=np.uint64)
    near = base[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64)) ^ np.uint64(5)
    prints = np.unique(np.concatenate([base, near]))
    a, b = node_pair_links(prints, prints, 0, 4)
    assert set(a.tolist()) | set(b.tolist()) == {
        x for p in combinations(prints.tolist(), 2) if (p[0] ^ p[1]).bit_count() <= 4 for x in p
    }


def components(prints: np.ndarray, links: list[tuple[int, int]]) -> dict[int, int]:
    """Smallest fingerprint that each one reaches over links."""
    parent = {p: p for p in prints.tolist()}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {p: root(p) for p in parent}


@pytest.mark.parametrize("depth", [0, 3])
def test_pairs_at_the_full_distance_are_linked_wherever_their_bits_are(depth):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**64, 2_000, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, 4, replace=False)) for _ in base]
    prints = np.unique(np.concatenate([base, base ^ np.array(flips, np.uint64)]))
    expected = []
    for at, one in enumerate(prints):
        near = prints[at + 1 :][np.bitwise_count(prints[at + 1 :] ^ one) <= 4]
        expected += [(int(one), other) for other in near.tolist()]
    nodes = [prints[prints >> np.uint64(61) == n] for n in range(8)] if depth else [prints]
    found = []
    for a, b in combinations_with_replacement(nodes, 2):
        left, right = node_pair_links(a, b, depth, 4)
        found += zip(left.tolist(), right.tolist(), strict=True)
    assert len(expected) >= 2_000
    assert components(prints, found) == components(prints, expected)


def test_repeats_equal_a_set_of_all_windows(spark):
    rows = made_up_texts(150)
    seen, expected = set(), {}
    for doc_id, text in rows:
        words = (text or "").split()
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(window)
        expected[doc_id] = (" ".join(w for w, k in zip(words, keep) if k), len(words), keep.count(False))
    table = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeats(table, 20).collect()}
    assert found.pop(None)[2] == 0
    assert found == expected and sum(e[2] for e in expected.values()) > 500


def test_benchmark_items_are_found_and_clean_documents_kept(spark):
    items = [(i, t) for i, t in made_up_texts(60, seed=8) if t and 14 <= len(t.split()) <= 60][:12]
    rows = made_up_texts(40, seed=9)
    leaks = [(1000 + i, f"x y z {t.upper()}, and more") for i, t in items] + [(None, None), (2000, items[0][1][:30])]
    documents = spark.createDataFrame([*rows, *leaks], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(documents, benchmark).collect()}
    assert {(1000 + i, i) for i, _ in items} <= found
    assert {d for d, _ in found} == {1000 + i for i, _ in items}
    assert drop_benchmark_documents(documents, benchmark).count() == len(rows) + 2


def plain_matches(documents: list, items: list) -> set[tuple[int, int]]:
    """(doc_id, item_id) wherever any window of the item's length is similar enough; every window is compared."""
    found = set()
    for item_id, item in items:
        item_words = item.split()
        size = min(5, len(item_words))
        shingles = lambda words: Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
        wanted = shingles(item_words)
        for doc_id, text in documents:
            words = text.split()
            for first in range(max(1, len(words) - len(item_words) + 1)):
                window = shingles(words[first : first + len(item_words)])
                if 10 * (window & wanted).total() >= 8 * (window | wanted).total():
                    found.add((doc_id, item_id))
    return found


def test_edited_benchmark_items_are_found_like_in_a_search_of_all_windows(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([4, 7, 25, 60, 110])))) for i in range(40)]
    items += [(40 + i, f"{text} {rng.choice(words)}") for i, (_, text) in enumerate(items[:10])]
    documents = []
    for i in range(150):
        leak = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            leak[rng.randrange(len(leak))] = rng.choice(words)
        cut = rng.randrange(1 + len(leak) // 9)
        documents.append((i, " ".join(rng.choices(words, k=rng.randrange(30)) + leak[cut:] + rng.choices(words, k=rng.randrange(30)))))
    expected = plain_matches(documents, items)
    assert 50 < len({d for d, _ in expected}) < 130
    tables = [spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")]
    for size_limit in (benchmarks.BYTES_AT_ONCE, 8_000):
        monkeypatch.setattr(benchmarks, "BYTES_AT_ONCE", size_limit)
        found = find_benchmark_items(*tables).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)


def test_crowded_trie_nodes_are_split_without_losing_links(spark, monkeypatch):
    rng = np.random.default_rng(6)
    spread = rng.integers(0, 2**64, 300, dtype=np.uint64)
    # All of these share their upper 40 bits, so no depth of the trie parts them evenly.
    crowded = (np.uint64(0xABCDEF0123) << np.uint64(24)) | rng.integers(0, 2**24, 900, dtype=np.uint64)
    prints = np.unique(np.concatenate([spread, spread ^ np.uint64(1 << 63 | 5), crowded]))
    monkeypatch.setattr(simhash, "NODE_FINGERPRINTS", 100)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    found = [(r["a"] % 2**64, r["b"] % 2**64) for r in simhash.fingerprint_links(table, 4).collect()]
    expected = [(a, b) for a, b in combinations(prints.tolist(), 2) if (a ^ b).bit_count() <= 4]
    assert components(prints, found) == components(prints, expected)


def test_words_that_agree_in_half_of_their_hash_are_different_words(spark):
    # Hashes of these two made-up words have the same upper 32 bits.
    texts = [" ".join([f"w{i}" for i in range(19)] + [last]) for last in ("id56907", "id180000", "id56907")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeats(documents).collect()} == {0: 0, 1: 0, 2: 20}
