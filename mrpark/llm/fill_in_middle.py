"""Fill-in-the-middle texts: a document cut at two random places, with its middle moved to the end.

The places are drawn in units, characters or words, so the units of a text must
be counted and then found again as bytes.  A rolling hash cuts the bytes of a
text where their content says so; passages that recur across documents
therefore fall into equal chunks.  A cache, keyed by the whole content of a
chunk, keeps how many units start in it and whether a unit may run over its
edges.  Adding up the counts gives the size of the text and the chunk that holds
a place; only that chunk is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.llm.common import BLANKS, read_table

# Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# Bytes that the rolling hash sees, and how many bytes a chunk has on average.
HASH_WINDOW = 16
CHUNK_BYTES = 512
# The cache holds this many chunks twice over; longer chunks are not kept.
KEPT_CHUNKS = 1 << 15
KEPT_BYTES = 1 << 12
_STEP = 0x01000193
_SPREAD = np.uint32(0x9E3779B1)


def chunk_ends(data: bytes) -> np.ndarray:
    """Ends of the content-defined chunks of ``data``, the last one included."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    width, step = 1, _STEP
    while width < HASH_WINDOW and len(hashes) > width:
        # The hash of twice as many bytes, at every place at once.
        hashes = hashes[:-width] * np.uint32(step) + hashes[width:]
        width, step = 2 * width, step * step % (1 << 32)
    if width < HASH_WINDOW:
        return np.array([len(data)])
    low = hashes * _SPREAD < np.uint32((1 << 32) // CHUNK_BYTES)
    # In a run of equal hashes, as in one letter repeated, only the first counts.
    ends = np.flatnonzero(low[1:] & ~low[:-1]) + 1 + HASH_WINDOW
    return np.append(ends[ends < len(data)], len(data))


def character_starts(chunk: bytes) -> np.ndarray:
    """Whether a UTF-8 character starts at each byte."""
    return (np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80


def word_starts(chunk: bytes) -> np.ndarray:
    """Whether a word starts at each byte, taken as if a blank stood before the chunk."""
    inside = np.frombuffer(chunk.translate(BLANKS), np.uint8) != 32
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    return starts


STARTS = {"characters": character_starts, "words": word_starts}


class UnitCounter:
    """Counts the units of texts by chunk, and finds the byte where a given number of units ends.

    A unit lasts until the next one starts, so words take the white space after
    them along, and the first word also that before it.
    """

    def __init__(self, unit: str):
        self.starts = STARTS[unit]
        self.may_continue = unit == "words"
        self.known: dict[bytes, tuple[int, bool, bool]] = {}
        self.older: dict[bytes, tuple[int, bool, bool]] = {}

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """Units that start in a chunk, whether its first byte may continue one, and whether its last is inside one."""
        found = self.known.get(chunk)
        if found is not None:
            return found
        found = self.older.get(chunk)
        if found is None:
            edges = (not chunk[:1].isspace(), not chunk[-1:].isspace()) if self.may_continue else (False, False)
            found = (int(np.count_nonzero(self.starts(chunk))), *edges)
        if len(chunk) <= KEPT_BYTES:
            if len(self.known) >= KEPT_CHUNKS:
                self.known, self.older = {}, self.known
            self.known[chunk] = found
        return found

    def measure(self, data: bytes) -> tuple[list[int], list[int]]:
        """Ends of the chunks of ``data``, and the units that have started by each end."""
        ends = chunk_ends(data).tolist() if data else []
        totals, total, start, open_unit = [], 0, 0, False
        for end in ends:
            count, continues, inside = self.summary(data[start:end])
            total += count - (open_unit and continues)
            totals.append(total)
            start, open_unit = end, inside
        return ends, totals

    def offset(self, data: bytes, ends: list[int], totals: list[int], units: int) -> int:
        """The byte after the first ``units`` units."""
        if units == 0:
            return 0
        if units == totals[-1]:
            return len(data)
        # The next unit starts in the first chunk by whose end more than ``units`` have started.
        at = int(np.searchsorted(totals, units, "right"))
        start, before = (ends[at - 1], totals[at - 1]) if at else (0, 0)
        starts = np.flatnonzero(self.starts(data[start : ends[at]]))
        if self.may_continue and start and starts[:1].tolist() == [0] and not data[start - 1 : start].isspace():
            starts = starts[1:]
        return start + int(starts[units - before])


@lru_cache(maxsize=4)
def task_counter(unit: str) -> UnitCounter:
    """One counter per Python worker, so that later tasks find the chunks of earlier ones."""
    return UnitCounter(unit)


def rearrange(
    counter: UnitCounter, text: str | None, first: int, second: int, form: str, markers: tuple[str, str, str] = MARKERS
) -> tuple[int, str, int | None, int | None, str]:
    """Units of a text, its form, units of its prefix and middle, and the rearranged text.

    The cuts come after ``first`` and ``second`` units, each taken modulo the
    units of the text plus one, in either order.  Empty texts and texts that
    contain a marker stay plain, so that every output can be undone.
    """
    text = text or ""
    data = text.encode("utf-8", "replace")
    ends, totals = counter.measure(data)
    n = totals[-1] if totals else 0
    if form == PLAIN or not data or any(m in text for m in markers):
        return n, PLAIN, None, None, text
    low, high = sorted((first % (n + 1), second % (n + 1)))
    a, b = (counter.offset(data, ends, totals, units) for units in (low, high))
    prefix, middle, suffix = (part.decode("utf-8") for part in (data[:a], data[a:b], data[b:]))
    before_prefix, before_suffix, before_middle = markers
    parts = [before_prefix + prefix, before_suffix + suffix]
    if form == SUFFIX_FIRST:
        parts.reverse()
    return n, form, low, high - low, "".join((*parts, before_middle, middle))


def fill_in_middle(
    documents: DataFrame,
    unit: str = "characters",
    markers: tuple[str, str, str] = MARKERS,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    seed: int = 1,
    key: str = "doc_id",
    text: str = "text",
    out: str = "rearranged",
) -> DataFrame:
    """Add struct ``out`` with n, form, prefix, middle and output for each document.

    ``unit`` is characters or words.  n, prefix and middle count units; prefix
    and middle are null in plain texts, which are kept as they are.  All draws
    come from a digest of the seed and ``key``, so reruns agree and equal keys
    are cut alike; a null key counts as empty text.  Null texts count as empty.
    A column named ``out`` is replaced; all others stay.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    form = (
        F.when(third % 100 >= 100 - plain_percent, PLAIN)
        .when(fourth % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )

    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        counter = task_counter(unit)
        for columns in batches:
            rows = [rearrange(counter, *row, markers) for row in zip(*columns, strict=True)]
            frame = pd.DataFrame(rows, columns=["n", "form", "prefix", "middle", "output"])
            yield frame.astype({"prefix": "Int64", "middle": "Int64"})

    cut.__annotations__ = {"batches": Iterator[tuple[pd.Series, ...]], "return": Iterator[pd.DataFrame]}
    cut_texts = F.pandas_udf(cut, "n long, form string, prefix long, middle long, output string")
    return documents.withColumn(out, cut_texts(F.col(text), first, second, form))


def original_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    before_prefix, before_suffix, before_middle = markers

    def between(start: str, stop: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), stop, 1)

    middle = F.substring_index(output, before_middle, -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(between(before_prefix, before_suffix), middle, between(before_suffix, before_middle)))
        .when(form == SUFFIX_FIRST, F.concat(between(before_prefix, before_middle), middle, between(before_suffix, before_prefix)))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its rearranged text and of the text rebuilt from that."""
    documents = fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    cut, output = F.col("rearranged"), F.col("rearranged.output")
    return documents.select(
        "doc_id",
        cut["n"].alias("n"),
        cut["form"].alias("form"),
        cut["prefix"].alias("prefix_chars"),
        cut["middle"].alias("middle_chars"),
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(original_text(output, cut["form"]), 256).alias("restored_sha256"),
    )
