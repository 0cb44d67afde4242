"""Quality scores, mixing, sharding, vector search and page text; all rows are made up for the test."""

from __future__ import annotations

import random
import time

import corpus_pipeline
import numpy as np
import pytest
from corpus_pipeline import cut_into_shards
from mrpark.llm.common import written
from mrpark.llm.html_text import container_votes, extract_main_text, main_text
from mrpark.llm.kd_shards import assign_shards
from mrpark.llm.mixing import mix_documents, training_order
from mrpark.llm.neighbours import fit_forest, fit_search, nearest_vectors
from mrpark.llm.quality import fit_quality_model, score_quality
from pyspark.sql import functions as F


def test_quality_separates_held_out_texts_and_scores_empty_ones(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice(["river", "garden", "window", "letter"]) for _ in range(30))
    bad = lambda: " ".join(rng.choice(["zzx", "qqk##", "buy!!!", "xx$$"]) for _ in range(30))
    rows = [(i, good() if i % 2 else bad(), "kept") for i in range(300)] + [(900, None, "a"), (901, "", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, label int")
    scored = {r["doc_id"]: r["score"] for r in score_quality(documents, fit_quality_model(documents, labels)).collect()}
    assert all((scored[i] >= 0.7) == bool(i % 2) for i in range(200, 300))
    assert scored[900] == scored[901] and 0 <= scored[900] <= 1
    unlabelled = fit_quality_model(documents, labels.limit(0))
    assert {r["score"] for r in score_quality(documents, unlabelled).collect()} == {0.5}


def expected_targets(sizes: dict) -> dict:
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(sizes)))
    capped: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        open_weight = sum(w for s, w in weights.items() if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if target[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return target
        capped |= over


def test_mix_reaches_the_targets_of_all_sources(spark):
    rng = random.Random(2)
    rows = [(i, "big" if i % 3 else rng.choice(["a", "B", "é", None, "tiny"]), rng.randint(0, 40)) for i in range(3000)]
    rows = [r for r in rows if r[1] != "tiny" or r[0] % 60 == 0] + [(None, "a", 3), (7, "a", 5), (7, "a", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_documents(documents)
    found = mixed.groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.size("positions") * F.col("size")).alias("taken"), F.count("*").alias("n")
    )
    sizes: dict = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    expected = expected_targets(sizes)
    for row in found.collect():
        assert abs(row["target"] - expected[row["source"]]) < 1e-6 * max(1, row["target"])
        assert abs(row["taken"] - row["target"]) <= 40
    positions = [r["position"] for r in training_order(documents).collect()]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    assert training_order(documents.limit(0)).collect() == []


def test_shards_have_near_equal_sizes_and_gapless_slots(spark):
    rng = random.Random(3)
    rows = [(i, "x" * rng.randint(0, 400), rng.choice(["en", None]), "hot" if i % 3 else f"s{i % 11}") for i in range(4000)]
    documents = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, lang string, source string")
    shards = assign_shards(documents, n_shards=7).groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")
    )
    found = shards.collect()
    assert len(found) == 7 and all(r["last"] + 1 == r["n"] == r["slots"] for r in found)
    assert max(r["bytes"] for r in found) < 1.02 * min(r["bytes"] for r in found)
    assert assign_shards(documents.limit(0), target_bytes=100).collect() == []


def test_repeated_rows_that_no_cut_can_part_stay_together(spark):
    rows = [(1, "same text", "en", "web")] * 50 + [(2, "", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = assign_shards(documents, n_shards=5).collect()
    assert len(found) == 51 and all(0 <= r["shard"] < 5 for r in found)
    same = [r for r in found if r["doc_id"] == 1]
    assert len({r["shard"] for r in same}) == 1 and len({r["slot"] for r in same}) == 50


def test_slots_follow_the_stored_order_of_the_mixed_corpus(spark, tmp_path):
    ids = [(i * 37) % 100 for i in range(100)] + [5, 5]
    rows = [(at, i, f"text {i}", "en", "web") for at, i in enumerate(ids)]
    table = spark.createDataFrame(rows, "at long, doc_id long, text string, lang string, source string")
    table.repartitionByRange(3, "at").sortWithinPartitions("at").drop("at").write.parquet(str(tmp_path / "mixed"))
    found = cut_into_shards(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    assert [r["doc_id"] for r in found.orderBy("shard", "slot").collect()] == ids


def test_nearest_vectors_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 16)).astype(np.float32)
    vectors[::7] = vectors[0]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<float>")
    asked = table.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    found: dict = {}
    for r in nearest_vectors(table, asked, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = vectors.astype(np.float64)
    hits = 0
    for query in range(0, 6000, 50):
        scores = np.round(exact @ exact[query], 9)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(6000), -scores))[:10].tolist()) & set(found[query]))
    assert len(found) == 120 and hits >= 0.9 * 1200


def test_recall_holds_when_the_table_outgrows_the_sample(spark):
    vectors = np.random.default_rng(6).normal(size=(12_000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    asked = table.where("vec_id % 200 = 0").withColumnRenamed("vec_id", "query_id")
    found = {(r["query_id"], r["vec_id"]) for r in nearest_vectors(table, asked, 10, sample_vectors=1_000).collect()}
    scores = vectors[::200] @ vectors.T
    scores[np.arange(60), np.arange(0, 12_000, 200)] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :10]
    assert sum((200 * i, v) in found for i, row in enumerate(nearest.tolist()) for v in row) >= 0.9 * 600


def test_searches_read_little_of_clustered_vectors_and_never_more_than_all():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(100, 16))
    clustered = centres[rng.integers(100, size=8_000)] + 0.05 * rng.normal(size=(8_000, 16))
    for vectors, most in ((clustered, 1 / 3), (rng.normal(size=(8_000, 16)), 1.0), (rng.normal(size=(100, 16)), 1.0), (np.ones((3_000, 16)), 1.0)):
        points = vectors[:50]
        nearest = list(np.argsort(-np.round(points @ vectors.T, 9), axis=1, kind="stable")[:, :10])
        forest, n_leaves = fit_search(fit_forest(vectors, len(vectors)), len(vectors), vectors, nearest, points, 0.95)
        leaves, read, hits = forest.leaves(vectors), 0, 0
        for point, near in zip(points, nearest):
            seen = [leaves[:, tree] == leaf for tree, leaf in forest.search(point, n_leaves)]
            read += sum(s.sum() for s in seen)
            hits += np.any(seen, axis=0)[near].sum()
        assert hits >= 0.95 * 500 and read <= most * 50 * len(vectors)


def test_leaves_are_searched_in_parts_and_blocks(spark, monkeypatch):
    vectors = np.random.default_rng(9).normal(size=(900, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    asked = table.withColumnRenamed("vec_id", "query_id")
    whole = nearest_vectors(table, asked, 3).orderBy("query_id", "rank").collect()
    monkeypatch.setattr("mrpark.llm.neighbours.PART_VECTORS", 100)
    monkeypatch.setattr("mrpark.llm.neighbours.BLOCK_QUERIES", 70)
    assert nearest_vectors(table, asked, 3).orderBy("query_id", "rank").collect() == whole and len(whole) == 2_700
    assert nearest_vectors(table.limit(0), asked, 3).collect() == nearest_vectors(table, asked.limit(0), 3).collect() == []


def test_page_text_comes_from_the_path_that_a_host_agrees_on(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=x>Menu</a></nav>"
        "<div class='cookie-notice'>Accept</div><div class='story s12'><h1>Head &amp; line</h1><p>One <b>two</b>\n three<br>four"
        "<p>{}</p><div class=comments><p>Reader says</p></div></div><div class='teaser'><p>{}</p></div><footer>Foot</footer>"
    )
    rows = [(i, "https://a.example/x", page.format("Long text. " * 20, "More")) for i in range(5)]
    rows += [(5, "https://A.example/y", page.format("Short.", "Teaser much longer than the story " * 20))]
    rows += [(6, None, "<p>alone</p>"), (7, "https://a.example/z", None), (8, "bad url", ""), (9, "https://b.example", "1 < 2 & 3")]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Head & line\nOne two three four\n" + ("Long text. " * 20).strip()
    assert found[5] == "Head & line\nOne two three four\nShort."
    assert (found[6], found[7], found[8], found[9]) == ("alone", "", "", "1 < 2 & 3")


def test_page_text_follows_each_template_of_a_host(spark):
    # All pages are made up for the test.
    body = "Body text. " * 30
    end = "<div class=more>Next</div>"
    usual = f"<body><article><div class=text><p>{body}</p></div></article>{end}"
    direct = f"<body><article><p>{body}</p><p>End</p><div class=text>One line</div></article>{end}"
    report = f"<body><div class=report><p>{body}</p></div><article><div class=text>One line</div></article>{end}"
    rows = [(i, "https://a.example/x", usual) for i in range(6)]
    rows += [(6, "https://a.example/y", direct), (7, "https://a.example/z", report)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}
    body = body.strip()
    assert (found[0], found[6], found[7]) == (body, f"{body}\nEnd\nOne line", f"{body}\nOne line")


def test_page_text_keeps_headline_and_lead_outside_the_body_text(spark):
    # All pages are made up for the test.
    body = "Body text. " * 30
    page = (
        "<body><article><h1>Title</h1><div class=lead>Lead</div>"
        f"<div class=text><p>{body}</p></div></article><div class=more>Next</div>"
    )
    rows = [(i, "https://a.example/x", page) for i in range(4)]
    rows += [(4, "https://b.example", f"<body><div class=intro>Lead</div><div class=text>{body}</div>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}
    assert found[0] == f"Title\nLead\n{body.strip()}"
    assert found[4] == f"Lead\n{body.strip()}"


def test_page_text_keeps_article_parts_whose_names_contain_a_skipped_word():
    # All pages are made up for the test.
    page = (
        "<article><h2 id='side-effects'>Side effects</h2><section id='related-work'><p>Others</p></section>"
        "<p class='search'>How to search</p><div class='share-buttons'>Tweet</div><section id=comments><p>Nice</p></section>"
        "<p>End</p></article><p class='cookie-notice'>Accept</p>"
    )
    assert main_text(page) == "Side effects\nOthers\nHow to search\nEnd"


def test_page_text_leaves_out_a_teaser_that_only_the_host_shows(spark):
    # Neither tag nor name marks the second container; it stands beside the text on all pages of the host.
    page = "<body><div class=x1><p>{}</p></div><div class=x><p>Read this too</p></div>".replace("x1", "story")
    rows = [(i, "https://a.example", page.format(f"Text {i}. " * 30)) for i in range(5)] + [(5, "https://b.example", page.format("Own. " * 30))]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}
    assert all(found[i] == ("Text %d. " % i * 30).strip() for i in range(5))
    assert found[5].endswith("\nRead this too")


@pytest.mark.parametrize("start, rest", [
    ("<p>One</p><a ", "x" * 1_000_000), ("<p>One</p>", "<a " * 300_000), ("<p>One</p>", "<a \"" * 200_000), ("<p>One</p>", "<!" * 300_000),
    ("<p>One</p>", "<div>" * 100_000), ("<p>One</p>", "<div>t" * 50_000 + "</b>" * 50_000), ("<p>One</p>", "<a '" * 100_000 + ">"),
])
def test_broken_pages_take_time_in_line_with_their_length(start, rest):
    begun = time.monotonic()
    assert main_text(start + rest).startswith("One") and container_votes(start + rest)
    assert time.monotonic() - begun < 20


def test_every_stage_keeps_columns_that_share_names_with_its_own(spark, tmp_path):
    # Documents, labels and benchmark items are made up for the test.
    rng = random.Random(8)
    words = [f"word{i}" for i in range(900)]
    own = ["size", "position", "target", "weights", "n_rows", "spans", "group_id", "positions", "document"]
    rows = [(i, " ".join(rng.choices(words, k=60)), "en", f"s{i % 3}", 0, *[f"{c} {i}" for c in own]) for i in range(40)]
    rows += [(100 + i, *row[1:]) for i, row in enumerate(rows[:5])] + [(200, None, None, None, None, *[None] * len(own))]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in own)
    documents = spark.createDataFrame(rows, schema)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(words[:30]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        result = written(stage(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path)), f"test-{name}")
        assert set(documents.columns) <= set(result.columns) and len(set(result.columns)) == len(result.columns)
        found = [tuple(r) for r in result.select(*documents.columns).collect()]
        assert found and set(found) <= set(rows)
        if name == "near_duplicates":
            assert sorted(r[0] for r in found) == [*range(40), 200]
