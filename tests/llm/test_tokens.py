"""Token ids, counts and files against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from mrpark.llm.token_counts import PrefixCounter
from mrpark.llm.token_files import TokenFileReader, read_token_files, write_token_files
from mrpark.llm.tokens import TextEncoder, read_tokenizer
from pyspark.sql import functions as F

TEXTS = [
    None, "", " ", "a   b", "\n\n a\n", "don't  'stop're \t\n z", "x <|endoftext|> y  <|endoftext|>", "日本 語 ",
    "a\x1cb \x1c c", "😀😀 é, und naïve Wörter.", "word, word; word! " * 300, "9" * 500,
]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return read_tokenizer("byte_bpe_50k.json")


def library_ids(encoder: TextEncoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_and_counts_of_all_prefixes_equal_the_library(tokenizer):
    counter = PrefixCounter(tokenizer)
    for text in TEXTS:
        ids = library_ids(counter.encoder, text)
        assert np.frombuffer(counter.encoder.encode(text), "<u4").tolist() == ids
        counts = counter.text_counts(text)
        assert counts[-1] == len(ids)
        for n in range(0, len(text or ""), 7):
            assert counter.prefix_count(text, n, counts) == len(library_ids(counter.encoder, text[:n]))
        fit = counter.longest_fit(text, 20, counts)
        assert len(library_ids(counter.encoder, (text or "")[:fit])) <= 20


def test_files_give_back_all_documents_in_order(spark, tmp_path, tokenizer):
    rows = [(i * 3 % 37, text) for i, text in enumerate(TEXTS)] + [(None, "no id"), (5, "same id"), (5, "same id")]
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, 2, str(tmp_path / "out"))
    found = read_token_files(files).orderBy("start").collect()
    encoder = TextEncoder(tokenizer)
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(found, expected, strict=True):
        ids = [*library_ids(encoder, text), 2]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    path = files.where("first_doc is not null").orderBy(F.desc("first_doc")).first()["path"]
    reader = TokenFileReader(path)
    last = len(reader.index) - 1
    assert reader.position(int(reader.index["doc_id"][last])) <= last
    assert reader.document(last).tolist() == np.frombuffer(found[-1]["ids"], "<u4").tolist()


def test_an_empty_table_gives_no_files(spark, tmp_path, tokenizer):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    files = write_token_files(nothing, tokenizer, 2, str(tmp_path / "out"))
    assert read_token_files(files).collect() == []
