"""What the corpus operators share: table readers, word splitting and written intermediates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.sources.workspace import run_dir

# A word is a run of characters other than ASCII white space; the same runs
# that ``bytes.split()`` gives on UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column | str) -> Column:
    """Number of words in ``text``; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; null gives none."""
    return text.encode("utf-8", "replace").split() if text else []


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the stored table.

    Later stages read the files instead of repeating the work, also after an
    executor is lost, and the file sizes let Spark pick broadcast joins.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Texts are hashed in slices of about this many bytes, cut between words.
SLICE_BYTES = 1 << 20
BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")

MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x100000001B3)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def blanked_slices(data: bytes) -> Iterator[bytes]:
    """UTF-8 text with every white space character made a blank, in slices of bounded size."""
    data = data.translate(BLANKS)
    start = 0
    while len(data) - start > SLICE_BYTES:
        end = data.find(b" ", start + SLICE_BYTES)
        if end < 0:
            break
        yield data[start:end]
        start = end
    yield data[start:]


def slice_word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word in a blank-led and blank-ended array of bytes.

    The hash is a running polynomial, so each word's is a difference of two sums.
    """
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    running = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(np.full(len(data), _STEP)))
    hashes = (running[ends - 1] - running[starts - 1]) * np.cumprod(np.full(len(data), _STEP_BACK))[starts]
    return (hashes ^ (hashes >> np.uint64(31))) * MIX


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text."""
    slices = (np.frombuffer(b" " + part + b" ", np.uint8) for part in blanked_slices(data) if part.strip())
    return np.concatenate([np.zeros(0, np.uint64), *map(slice_word_hashes, slices)])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; fewer words give one hash of them all."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i : i + len(total)]
    return (total ^ (total >> np.uint64(29))) * MIX
