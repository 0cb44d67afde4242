"""Document quality scores from supervised subword embeddings.

Every word and every character n-gram of a word owns a row of a hashed
embedding table.  A document is the average of its rows, and a softmax layer
turns the average into class probabilities.  Table and layer are trained
together by stochastic gradient descent in NumPy on a bounded sample of
labelled documents.

Averaging and the output layer are both linear, so a trained model folds into
one number per hashed row.  Scoring adds those numbers up word by word; only
this fixed-size table is sent to the executors, and whole texts are scored
however long they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.llm.common import MIX, blanked_slices, read_table, slice_word_hashes

BUCKETS = 1 << 18
NGRAM_SIZES = (3, 4)
# Row of the word pair "same word again": hashing the pair itself would give
# every repeated word a row of its own and teach nothing about repetition.
REPEAT_ROW = 0

def _bucket(codes: np.ndarray) -> np.ndarray:
    return ((codes * MIX) >> np.uint64(46)).astype(np.int32)


def hashed_rows(blanked: bytes) -> np.ndarray:
    """Table rows of all words and character n-grams of a text, repeats included.

    A blank before and after a word counts as a character, so n-grams at word
    edges differ from those inside; none spans two words.
    """
    if not blanked.strip():
        return np.zeros(0, np.int32)
    data = np.frombuffer(b" " + blanked + b" ", np.uint8)
    inside = data != 32
    codes = data.astype(np.uint64)
    words = slice_word_hashes(data)
    repeats = np.count_nonzero(words[1:] == words[:-1])
    found = [_bucket(words), np.full(repeats, REPEAT_ROW, np.int32)]
    for n in NGRAM_SIZES:
        whole = inside[1 : len(data) - n + 2].copy()
        for i in range(2, n - 1):
            whole &= inside[i : i + len(whole)]
        grams = np.full(len(whole), n, np.uint64)
        for i in range(n):
            grams = (grams << np.uint64(8)) + codes[i : i + len(whole)]
        found.append(_bucket(grams[whole]))
    return np.concatenate(found)


def document_rows(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct table rows of a document and the share of each in its average."""
    rows = np.concatenate([hashed_rows(part) for part in blanked_slices((text or "").encode("utf-8", "replace"))])
    distinct, counts = np.unique(rows, return_counts=True)
    return distinct, (counts / max(len(rows), 1)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A trained model, folded: the class-1 log-odds of each table row and the bias."""

    row_logit: np.ndarray
    bias: float


def train(
    documents: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    dim: int = 16,
    epochs: int = 5,
    rate: float = 50.0,
    seed: int = 7,
) -> QualityModel:
    """Fit embeddings and softmax layer by stochastic gradient descent.

    ``documents`` holds (rows, weights) pairs from ``document_rows``.  With no
    example, or examples of one class only, the model scores every text with
    the smoothed share of class 1.
    """
    labels = np.asarray(labels, np.int64)
    base = (labels.sum() + 1.0) / (len(labels) + 2.0)
    bias = np.array([0.0, np.log(base / (1 - base))], np.float32)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), float(bias[1]))
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer = np.zeros((dim, 2), np.float32)
    steps, done = epochs * len(documents), 0
    for _ in range(epochs):
        for i in rng.permutation(len(documents)):
            rows, weights = documents[i]
            now = rate * (1 - done / steps)
            done += 1
            vectors = table[rows]
            average = weights @ vectors
            logits = average @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= 0.01 * now * np.outer(average, error)
            bias -= 0.001 * now * error
            table[rows] = vectors - now * weights[:, None] * back
    return QualityModel(table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score_text(text: str | None, model: QualityModel) -> float:
    """Probability of class 1 for a whole text; an empty text gets the bias alone."""
    total, n = 0.0, 0
    for part in blanked_slices((text or "").encode("utf-8", "replace")):
        rows = hashed_rows(part)
        total += float(model.row_logit[rows].sum(dtype=np.float64))
        n += len(rows)
    return float(1 / (1 + np.exp(-np.clip(model.bias + total / max(n, 1), -500, 500))))


def _featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [document_rows(t) for t in batch["text"]]
        yield pd.DataFrame({"label": batch["label"], "rows": [r for r, _ in found], "weights": [w for _, w in found]})


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_examples: int = 4000) -> QualityModel:
    """Train on at most ``max_examples`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id and label (0 or 1); rows where either is null are
    not used.  Only hashed features of the sample reach the driver.
    """
    picked = (
        labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text")
    sample = (
        texts.mapInPandas(_featurise, "label int, rows array<int>, weights array<float>").toArrow().to_pandas()
    )
    return train(list(zip(sample["rows"], sample["weights"], strict=True)), sample["label"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add column ``score``: the probability that a document's whole text is of class 1.

    Null and empty texts get the score of an empty document.  Other columns,
    also one already named ``score``, are kept or replaced as by ``withColumn``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score_text(text, shared.value) for text in texts], dtype="float64")

    return documents.withColumn(score, F.pandas_udf(_typed(scored), "double")(F.col(text)))


def _typed(function):
    function.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return function


def is_held_out(doc_id: Column | str) -> Column:
    """A fixed quarter of all ids, kept out of training to measure the scores."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_on_known_labels(spark: SparkSession, base_dir: str, documents: DataFrame) -> QualityModel:
    """Model trained on the quality labels of ``base_dir`` outside the held-out quarter."""
    known = read_table(spark, base_dir, "labels").where(~is_held_out("doc_id"))
    return fit_quality_model(documents, known.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document and whether it reaches ``threshold``."""
    documents = read_table(spark, base_dir, "documents")
    scored = score_quality(documents.select("doc_id", "text"), fit_on_known_labels(spark, base_dir, documents))
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
