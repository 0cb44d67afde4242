"""Documents that contain benchmark items.

For an item of n words, windows of n words are taken from a document.  Item and
window each have a SimHash of their word shingles.  All items within a Hamming
radius of a window are found through a multi-index: the 64 bits are cut into
one block more than the radius, so at least one block of any such pair is
equal.  An exact comparison of the weighted shingle sets then decides.

Only items that share a shingle with the document are looked up in the blocks,
and windows are only built around those shingles.  Others share nothing and
cannot be similar.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.llm.common import read_table, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 19
# Items go to the tasks in blocks of at most about this many, with this much text.
ITEMS_AT_ONCE = 20_000
BYTES_AT_ONCE = 32 << 20
FILTER_BITS = 22
PUNCTUATION = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, in lower case and without ASCII punctuation."""
    return word_hashes((text or "").lower().encode("utf-8", "replace").translate(None, PUNCTUATION))


def simhashes(shingles: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every run of ``width`` shingles."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    ones = 2 * (sums[width:] - sums[:-width]) > width
    return np.packbits(ones, axis=1, bitorder="little").view("<u8").ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles of two texts, each counted as often as it occurs."""
    values, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(places[: len(a)], minlength=len(values))
    in_b = np.bincount(places[len(a) :], minlength=len(values))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


@dataclass
class ItemIndex:
    """Benchmark items by shingle, and by blocks of their fingerprints."""

    radius: int = RADIUS
    items: list[tuple[int, int, np.ndarray]] = field(default_factory=list)
    by_shingle: dict[int, set[int]] = field(default_factory=lambda: defaultdict(set))
    blocks: dict[tuple[int, int, int], set[int]] = field(default_factory=lambda: defaultdict(set))
    fingerprints: list[int] = field(default_factory=list)
    maybe: dict[int, np.ndarray] = field(default_factory=dict)

    def add(self, item_id: int, text: str | None) -> None:
        """Index one item; one without words matches nothing."""
        words = plain_words(text)
        if not len(words):
            return
        place, shingles = len(self.items), shingle_hashes(words, SHINGLE_WORDS)
        fingerprint = int(simhashes(shingles, len(shingles))[0])
        self.items.append((item_id, len(words), shingles))
        self.fingerprints.append(fingerprint)
        size = min(len(words), SHINGLE_WORDS)
        seen = self.maybe.setdefault(size, np.zeros(1 << FILTER_BITS, np.bool_))
        seen[shingles >> np.uint64(64 - FILTER_BITS)] = True
        for shingle in shingles.tolist():
            self.by_shingle[shingle].add(place)
        for block, value in enumerate(self.cut(fingerprint)):
            self.blocks[len(words), block, value].add(place)

    def cut(self, fingerprint: int) -> list[int]:
        """The fingerprint in radius + 1 blocks of near-equal width."""
        n = self.radius + 1
        edges = [64 * i // n for i in range(n + 1)]
        return [fingerprint >> a & (1 << b - a) - 1 for a, b in zip(edges, edges[1:], strict=False)]

    def within_radius(self, n_words: int, fingerprint: int, among: set[int]) -> set[int]:
        """The items of ``n_words`` words in ``among`` whose fingerprint is within the radius."""
        near: set[int] = set()
        for block, value in enumerate(self.cut(fingerprint)):
            near |= among & self.blocks.get((n_words, block, value), set())
        return {i for i in near if (self.fingerprints[i] ^ fingerprint).bit_count() <= self.radius}

    def search(self, text: str | None) -> Iterator[tuple[int, int, int, float]]:
        """(item id, first word, words, similarity) of the best window for each item found in a text."""
        words = plain_words(text)
        if not len(words):
            return
        best: dict[int, tuple[float, int, int]] = {}
        for size, seen in self.maybe.items():
            if len(words) < size:
                continue
            shingles = shingle_hashes(words, size)
            hits = np.flatnonzero(seen[shingles >> np.uint64(64 - FILTER_BITS)])
            starts: dict[int, set[int]] = defaultdict(set)
            sharing: dict[int, set[int]] = defaultdict(set)
            for at, shingle in zip(hits.tolist(), shingles[hits].tolist(), strict=True):
                for item in self.by_shingle.get(shingle, ()):
                    n_words = self.items[item][1]
                    if min(n_words, SHINGLE_WORDS) == size:
                        sharing[n_words].add(item)
                        last = max(0, len(words) - n_words)
                        starts[n_words].update(range(min(last, max(0, at - n_words + size)), min(last, at) + 1))
            for n_words, windows in starts.items():
                width = min(n_words, len(words)) - size + 1
                for first, count in runs(sorted(windows)):
                    part = shingles[first : first + count + width - 1]
                    for offset, fingerprint in enumerate(simhashes(part, width).tolist()):
                        for item in self.within_radius(n_words, fingerprint, sharing[n_words]):
                            found = weighted_similarity(part[offset : offset + width], self.items[item][2])
                            if found >= SIMILARITY and found > best.get(item, (0.0,))[0]:
                                best[item] = (found, first + offset, width + size - 1)
        for item, (similarity, first, n_words) in best.items():
            yield self.items[item][0], first, n_words, similarity


def runs(numbers: list[int]) -> Iterator[tuple[int, int]]:
    """(first, length) of each run of consecutive numbers in a sorted list."""
    start = 0
    for i in range(1, len(numbers) + 1):
        if i == len(numbers) or numbers[i] != numbers[i - 1] + 1:
            yield numbers[start], i - start
            start = i


def item_blocks(items: DataFrame) -> Iterator[Broadcast]:
    """The items (item_id, text), sent to the tasks in blocks of bounded number and size."""
    n_items, n_bytes = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = 1 + max(n_items // ITEMS_AT_ONCE, n_bytes // BYTES_AT_ONCE)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        yield items.sparkSession.sparkContext.broadcast([tuple(row) for row in part.toLocalIterator()])


@lru_cache(maxsize=1)
def build_index(shared: Broadcast) -> ItemIndex:
    """The index of a block of items, built once per Python worker and kept for its later tasks."""
    index = ItemIndex()
    for item_id, text in shared.value:
        index.add(item_id, text)
    return index


def find_benchmark_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``documents`` has doc_id and text, ``items`` item_id and text.  Returns
    doc_id, item_id, first_word, n_words and similarity of the best window.
    Null and empty texts match nothing.  Every document is compared with each
    block of items.
    """
    names = ["doc_id", "item_id", "first_word", "n_words", "similarity"]

    def searcher(shared: Broadcast):
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = build_index(shared)
            for batch in batches:
                pairs = zip(batch["doc_id"].array, batch["text"], strict=True)
                rows = [(doc_id, *match) for doc_id, text in pairs for match in index.search(text)]
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64", "item_id": "Int64"})

        return search

    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    texts = documents.select("doc_id", "text")
    return reduce(DataFrame.unionByName, [texts.mapInPandas(searcher(b), schema) for b in item_blocks(items)])


def drop_benchmark_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in whose text no benchmark item is found."""

    def tester(shared: Broadcast):
        def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = build_index(shared)
            for texts in batches:
                yield pd.Series([next(index.search(text), None) is None for text in texts], dtype="bool")

        clean.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(clean, "boolean")

    return reduce(lambda kept, block: kept.where(tester(block)("text")), item_blocks(items), documents)


def documents_with_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark table, with the items and where they stand."""
    return find_benchmark_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
