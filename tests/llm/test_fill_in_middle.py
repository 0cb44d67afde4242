"""Fill-in-the-middle texts against cuts by plain slicing; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from mrpark.llm.fill_in_middle import UnitCounter, chunk_ends, fill_in_middle, original_text, rearranged_documents
from pyspark.sql import functions as F

SHARED = " ".join(f"shared{i} wörd" for i in range(300))
TEXTS = [
    None, "", " ", "a", "é", "😀", "<P>", "x <S> y", "\t\n", "  two  words ", "a<", "<P", "S>M>", "a" * 5000, "ab" * 3000,
    SHARED, "other lead " + SHARED + " other end", "日本語 " * 2000, "word\n" * 4000,
]


def expected(doc_id, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_as_by_slicing_and_can_be_rebuilt(spark):
    rows = [(i, t, "kept", i) for i, t in enumerate(TEXTS * 12)] + [(None, SHARED, "kept", 0), (3, "a", "kept", 3), (3, "a", "kept", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string, n long")
    cut = fill_in_middle(documents).withColumn("again", original_text(F.col("rearranged.output"), F.col("rearranged.form")))
    found = cut.collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row["rearranged"]) == expected(row["doc_id"], row["text"])
        assert row["again"] == (row["text"] or "") and row["form"] == "kept"
    assert {r["rearranged"]["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(documents.limit(0)).collect() == []


@pytest.mark.parametrize("unit, pattern", [("characters", r"(?s)."), ("words", r"[^\x20\x09-\x0D]+")])
def test_units_end_where_the_next_one_starts(unit, pattern):
    counter = UnitCounter(unit)
    rng = random.Random(4)
    for text in filter(None, TEXTS):
        data = text.encode()
        ends, totals = counter.measure(data)
        starts = [len(text[: m.start()].encode()) for m in re.finditer(pattern, text)]
        assert totals[-1] == len(starts)
        for units in {0, len(starts), *(rng.randint(0, len(starts)) for _ in range(50))}:
            wanted = 0 if units == 0 else len(data) if units == len(starts) else starts[units]
            assert counter.offset(data, ends, totals, units) == wanted


def test_shared_passages_fall_into_equal_chunks():
    def chunks(text: str) -> set[bytes]:
        data, ends = text.encode(), [0, *chunk_ends(text.encode()).tolist()]
        return {data[a:b] for a, b in zip(ends, ends[1:])}

    own, other = chunks(SHARED), chunks("a different beginning " + SHARED)
    assert len(own) > 4 and len(own & other) >= len(own) - 2


def test_digests_of_a_stored_table(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for row in rearranged_documents(spark, str(tmp_path)).collect():
        *numbers, output = expected(row["doc_id"], TEXTS[row["doc_id"]])
        assert list(row)[1:] == [*numbers, sha(output), sha(TEXTS[row["doc_id"]] or "")]
