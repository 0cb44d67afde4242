"""Exact token counts of texts and of all their prefixes.

Dynamic programming runs over the prefixes of a text.  At word level, the count
after a word is the count before it plus the word's own, and every such total
is stored.  Inside a word it runs over bytes: the encoding of a prefix ends in
the one token that may follow the last token of the shorter prefix before it,
where two tokens may stand side by side if their joined bytes encode to just
these two.  Questions such as "how many tokens has the first half" or "how much
fits into 512 tokens" are then answered without encoding the text again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.llm.common import read_table
from mrpark.llm.tokens import PIECES, TextEncoder, WordTable, letters, read_tokenizer, split_words

KEPT_PAIRS = 1_000_000


class PrefixCounter:
    """Counts tokens of texts by prefix dynamic programming over one tokenizer's vocabulary."""

    def __init__(self, tokenizer_json: str):
        self.encoder = TextEncoder(tokenizer_json)
        self.vocabulary = set(self.encoder.tokenizer.get_vocab()) - set(self.encoder.added)
        self.longest = max(map(len, self.vocabulary))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = WordTable(lambda word: len(self.encoder.encode_word(word)) // 4)

    def side_by_side(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay apart when their joined bytes are encoded."""
        known = self.pairs.get((left, right))
        if known is None:
            found = self.encoder.tokenizer.model.tokenize(left + right)
            known = len(found) == 2 and found[0].value == left
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def piece_counts(self, piece: str) -> list[int]:
        """Token count of every byte prefix of one piece, from the empty one to the whole."""
        text = letters(piece)
        counts, last = [0], [""]
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                token = text[start:end]
                if token in self.vocabulary and (not start or self.side_by_side(last[start], token)):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def text_counts(self, text: str | None) -> list[int]:
        """Running token count after each word of a text, as ``split_words`` cuts it.

        Texts that hold an added token, and tokenizers that are not byte-level,
        give one entry, for the whole text.
        """
        if not text:
            return [0]
        if not self.encoder.reuses_words(text):
            return [len(self.encoder.encode(text)) // 4]
        first, *rest = split_words(text)
        return list(accumulate(chain((len(self.encoder.encode_word(first)) // 4,), map(self.words.__getitem__, rest))))

    def prefix_count(self, text: str, n_chars: int, counts: list[int]) -> int:
        """Tokens of the first ``n_chars`` characters, given ``text_counts(text)``.

        Only the last word of the prefix is looked at; white space before it is
        part of the word before, as in the whole text.
        """
        prefix = text[:n_chars]
        if not self.encoder.reuses_words(text):
            return len(self.encoder.encode(prefix)) // 4
        words = split_words(prefix)
        before = counts[len(words) - 2] if len(words) > 1 else 0
        tail = (" " if len(words) > 1 else "") + words[-1]
        return before + sum(self.piece_counts(p)[-1] for p in PIECES.findall(tail))

    def longest_fit(self, text: str, budget: int, counts: list[int]) -> int:
        """Characters of the longest prefix within ``budget`` tokens that ends in the first word to exceed it.

        Texts that are encoded whole are cut by halving instead.
        """
        if counts[-1] <= budget:
            return len(text or "")
        if not self.encoder.reuses_words(text):
            return bisect_right(range(len(text)), budget, key=lambda n: self.prefix_count(text, n, counts)) - 1
        fitting = bisect_right(counts, budget)
        words = split_words(text)
        start = len(" ".join(words[:fitting]))
        used = counts[fitting - 1] if fitting else 0
        end = start
        for piece in PIECES.findall((" " if fitting else "") + words[fitting]):
            inner, n_bytes = self.piece_counts(piece), 0
            for size, letter in enumerate(piece, 1):
                n_bytes += len(letter.encode("utf-8", "replace"))
                if used + inner[n_bytes] <= budget:
                    end = start + size
            start += len(piece)
            used += inner[-1]
        while end and self.prefix_count(text, end, counts) > budget:
            end -= 1
        return end


def count_tokens(
    documents: DataFrame, tokenizer_json: str, budget: int, text: str = "text", prefix: str = "tokens"
) -> DataFrame:
    """Add struct column ``prefix``: n_tokens of each whole text, and fit_chars.

    fit_chars is the length of the longest prefix found within ``budget``
    tokens, the place to truncate a text.  Null texts count as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = task_counter(shared.value)
        for texts in batches:
            rows = []
            for t in texts:
                counts = counter.text_counts(t)
                rows.append((counts[-1], counter.longest_fit(t, budget, counts)))
            yield pd.DataFrame(rows, columns=["n_tokens", "fit_chars"])

    counted.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    column = F.pandas_udf(counted, "n_tokens long, fit_chars long")
    return documents.withColumn(prefix, column(F.col(text)))


@lru_cache(maxsize=1)
def task_counter(tokenizer_json: str) -> PrefixCounter:
    """One counter per Python worker, so that later tasks find the words of earlier ones."""
    return PrefixCounter(tokenizer_json)


def document_token_counts(
    spark: SparkSession, base_dir: str, tokenizer: str = "byte_bpe_50k.json", limit: int = 512
) -> DataFrame:
    """UTF-8 size and token count of every document, and whether it is longer than ``limit`` tokens."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    counted = count_tokens(documents, read_tokenizer(tokenizer), limit)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "tokens.n_tokens",
        (F.col("tokens.n_tokens") > limit).alias("over_limit"),
        F.col("tokens.fit_chars").alias("chars_within_limit"),
    )
