"""Removal of passages that already stand earlier in the corpus.

A window is a run of words of one document; a word goes if some window that
covers it occurred before.  Of each window, the run of a few words with the
smallest hash is the anchor.  Equal windows have equal anchors, so only the
surroundings of anchors that occur more than once can hold repeated windows.
These surroundings, in corpus order, are cut into shards by anchor.  Each shard
streams them through a suffix automaton of what came before, which gives the
length of the longest earlier match at every word; matches as long as a window
mark the spans to remove.

The reference is the corpus itself and grows with it.  Its shards are therefore
shuffled to the tasks that need them; none is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.llm.common import read_table, shingle_hashes, word_hashes, words_of, written

WINDOW_WORDS = 20
ANCHOR_WORDS = 4


class SuffixAutomaton:
    """All substrings of the sequences added so far, with longest matches for new ones."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, words: list[int]) -> None:
        """Add a sequence; matches never run from one sequence into the next."""
        last = 0
        for word in words:
            last = self.extend(last, word)

    def extend(self, last: int, word: int) -> int:
        moves, link, length = self.moves, self.link, self.length
        known = moves[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is not None:
            return self.split(last, word, known)
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = link[state]
        if state >= 0:
            following = moves[state][word]
            exact = length[following] == length[state] + 1
            link[new] = following if exact else self.split(state, word, following)
        return new

    def split(self, state: int, word: int, following: int) -> int:
        """Give the shorter substrings of a state their own state."""
        copy = len(self.moves)
        self.moves.append(dict(self.moves[following]))
        self.link.append(self.link[following])
        self.length.append(self.length[state] + 1)
        self.link[following] = copy
        while state >= 0 and self.moves[state].get(word) == following:
            self.moves[state][word] = copy
            state = self.link[state]
        return copy

    def matches(self, words: list[int]) -> list[int]:
        """For every word, the length of the longest run ending there that was added before."""
        state = size = 0
        found = []
        for word in words:
            while state and word not in self.moves[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.moves[state]:
                state, size = self.moves[state][word], size + 1
            found.append(size)
        return found


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes of a document, and the first and last window start each one stands for."""
    if len(words) < window:
        nothing = np.zeros(0, np.int64)
        return nothing.view(np.uint64), nothing, nothing
    size = min(ANCHOR_WORDS, window)
    shingles = shingle_hashes(words, size)
    width = window - size + 1
    at = np.lib.stride_tricks.sliding_window_view(shingles, width).argmin(axis=1) + np.arange(len(shingles) - width + 1)
    places, first = np.unique(at, return_index=True)
    return shingles[places], first, np.append(first[1:], len(at)) - 1


def _text_words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "replace"))


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Spans of words covered by windows that occurred earlier: doc_id and an array of (first, stop).

    ``documents`` has doc_id and text.  Earlier means a smaller doc_id, or the
    same document and an earlier start.  Documents without repeats have no row.
    """

    def list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(_text_words(t), window)[0] for t in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(a) for a in found])
            yield pd.DataFrame({"anchor": np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64), "doc_id": ids})

    slim = documents.select("doc_id", "text")
    known = slim.where("doc_id is not null")
    places = written(known.mapInPandas(list_anchors, "anchor long, doc_id long"), "anchors")
    repeated = places.groupBy("anchor").count().where("count > 1").select("anchor")
    chosen = places.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("chosen"))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["chosen"], strict=True):
                if wanted is None:
                    continue
                words = _text_words(text)
                hashes, first, last = anchors(words, window)
                codes = words.astype("<u8")
                for i in np.flatnonzero(np.isin(hashes.view(np.int64), wanted)):
                    part = codes[first[i] : last[i] + window].tobytes()
                    rows.append((int(hashes[i].view(np.int64)), int(doc_id), int(first[i]), part))
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "first", "words"])

    # The same left join as in remove_repeats, so that Spark shuffles the texts once for both.
    parts = (
        slim.join(chosen, "doc_id", "left")
        .mapInPandas(surroundings, "anchor long, doc_id long, first int, words binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "first")
    )
    spans = parts.mapInPandas(lambda batches: earlier_matches(batches, window), "doc_id long, first int, stop int")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "stop")).alias("spans"))


def earlier_matches(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Spans of each surrounding that stood earlier under the same anchor; rows come in corpus order.

    A surrounding met before goes as a whole.  The automaton is built when a
    second, different one arrives.
    """
    anchor, seen, automaton, place = None, {}, None, None
    for batch in batches:
        spans = []
        for own, doc_id, first, words in zip(*(batch[c] for c in ("anchor", "doc_id", "first", "words")), strict=True):
            if own != anchor:
                anchor, seen, automaton, place = own, {}, None, None
            if place == (doc_id, first):  # a repeated row of the table, not a repeat in the text
                continue
            place = (doc_id, first)
            if words in seen:
                spans.append((doc_id, first, first + len(words) // 8))
                continue
            codes = np.frombuffer(words, "<u8").tolist()
            if seen:
                if automaton is None:
                    automaton = SuffixAutomaton()
                    automaton.add(np.frombuffer(next(iter(seen)), "<u8").tolist())
                for end, size in enumerate(automaton.matches(codes), 1):
                    if size >= window:
                        if spans and spans[-1][0] == doc_id and first + end - window <= spans[-1][2] <= first + end:
                            spans[-1] = (doc_id, spans[-1][1], first + end)
                        else:
                            spans.append((doc_id, first + end - window, first + end))
                automaton.add(codes)
            seen[words] = None
        yield pd.DataFrame(spans, columns=["doc_id", "first", "stop"])


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """Replace each text by its words outside ``repeated_spans``, joined by single blanks.

    Adds n_words and n_removed.  Null texts count as empty.  Rows without a
    doc_id are neither compared nor cut.  Rows with the same doc_id are taken
    as copies of one document and cut alike.  Columns named n_words or n_removed
    are replaced, others stay.
    """

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, all_spans in batches:
            rows = []
            for value, spans in zip(texts, all_spans, strict=True):
                words = words_of(value)
                n_words = len(words)
                if spans is not None:
                    keep = np.ones(n_words, np.bool_)
                    for span in spans:
                        keep[span["first"] : span["stop"]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                rows.append((b" ".join(words).decode("utf-8", "replace"), n_words, n_words - len(words)))
            yield pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    cut.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    spans = repeated_spans(documents.select("doc_id", F.col(text).alias("text")), window).withColumnRenamed("spans", "_spans")
    result = F.pandas_udf(cut, "kept string, n_words long, n_removed long")(F.col(text), F.col("_spans"))
    joined = documents.join(spans, "doc_id", "left").withColumn("_cut", result)
    return joined.withColumns(
        {text: F.col("_cut.kept"), "n_words": F.col("_cut.n_words"), "n_removed": F.col("_cut.n_removed")}
    ).drop("_cut", "_spans")


def documents_without_repeats(spark: SparkSession, base_dir: str, window: int = WINDOW_WORDS) -> DataFrame:
    """Words of every document, words removed as repeats, and a digest of the text that is left."""
    cut = remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"), window)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
