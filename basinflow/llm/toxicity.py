"""Toxicity: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Each word, pair of neighbours and pair with one word between them is hashed to
one of ``BUCKETS`` coordinates.  Learning rates are per coordinate and an L1
penalty keeps most weights at zero, so the model is a short list of weights
that fits every executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.llm.batches import ROWS, small

BUCKETS = 2**20
SAMPLE_DOCS = 16_000  # labelled documents that a model learns from at most, chosen by hash
EPOCHS = 3
CACHED_WORDS = 500_000  # word hashes that a task keeps

THRESHOLD = 0.7


def in_test_part(doc_id: Column) -> Column:
    """True for the third of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


class WordHashes(dict):
    """Hash of a word without the punctuation around it; known words cost one lookup."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = crc32(word.strip(b".,;:!?()[]{}<>|*#$%&\"'"))
        return value


def coordinates(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Coordinates of the words, pairs and skip-pairs of the whole text, repeats included."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    left, right = h * np.uint64(0x9E3779B97F4A7C15), h * np.uint64(0xC2B2AE3D27D4EB4F)
    grams = [h * np.uint64(0xD6E8FEB86659FD93), left[:-1] ^ right[1:], left[:-2] + right[2:]]
    return (np.concatenate(grams) >> np.uint64(44)).astype(np.int64)


@dataclass
class Model:
    """Non-zero weights by coordinate, and the intercept."""

    at: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        out = np.zeros(BUCKETS, np.float32)
        out[self.at] = self.weights
        return out


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, alpha=4.0, beta=1.0, l1=8.0, l2=0.1, epochs=EPOCHS) -> Model:
    """Follow the regularised leader over the examples in a fixed shuffled order, ``epochs`` times."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last coordinate is the intercept
    order = np.random.default_rng(7)
    l1s = np.full(BUCKETS + 1, l1)
    l1s[-1] = 0

    def weights(at):
        active = np.abs(z[at]) > l1s[at]
        return np.where(active, -(z[at] - np.sign(z[at]) * l1s[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], BUCKETS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - sigma * w
            n[at] += gradient**2
    w = weights(np.arange(BUCKETS + 1))
    at = np.flatnonzero(w[:-1])
    return Model(at, w[at].astype(np.float32), float(w[-1]))


def train(documents: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Learn ``toxic`` from at most ``sample_docs`` labelled documents outside the test part.

    The sample is the labelled ids with the smallest hashes.  One task learns
    from it, whose memory is bounded by the sample; weights come back as a table
    of non-zero coordinates.  Without labels the model scores every text 0.5.
    """
    rows = labels.where(F.col("toxic").isNotNull() & ~in_test_part(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_docs)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in small(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "at": [np.unique(coordinates(t, hashes)) for t in batch["text"]]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "toxic": [], "at": []}), *batches]).sort_values("doc_id", kind="stable")
        model = fit_ftrl(list(rows["at"]), rows["toxic"].to_numpy(float))
        yield pd.DataFrame({"at": np.append(model.at, -1), "weight": np.append(model.weights, model.intercept)})

    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(features, "doc_id long, toxic int, at array<int>")
    found = examples.repartition(1).mapInPandas(learn, "at int, weight double").toPandas().sort_values("at")
    at, weights = found["at"].to_numpy(np.int64), found["weight"].to_numpy(float)
    return Model(at[1:], weights[1:].astype(np.float32), float(weights[0]))


def _text_scores(spark: SparkSession, model: Model) -> Callable[[Iterable[str | None], WordHashes], np.ndarray]:
    """A function that scores texts in tasks, which all share the broadcast weights."""
    shared = spark.sparkContext.broadcast((model.dense(), model.intercept))

    def scores(texts: Iterable[str | None], hashes: WordHashes) -> np.ndarray:
        weights, intercept = shared.value

        def margin(text: str | None) -> float:
            at = coordinates(text, hashes)
            return intercept + float(weights[np.unique(at[weights[at] != 0])].sum())  # a repeated feature counts once

        return 1 / (1 + np.exp(-np.clip([margin(t) for t in texts], -30, 30)))

    return scores


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and the probability that the whole text is toxic.

    Null and empty texts get the score of the intercept alone.  Other columns
    are ignored, and each repeated row is scored.
    """
    scores = _text_scores(documents.sparkSession, model)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in small(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores(batch["text"], hashes)})

    return documents.select("doc_id", "text").mapInPandas(apply, "doc_id long, score double")


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    Each row is judged by its own text and kept as it is, without a shuffle.
    """
    scores = _text_scores(documents.sparkSession, train(documents, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                yield part.filter(pa.array(scores(part["text"].to_pylist(), hashes) < threshold))

    return documents.mapInArrow(keep, documents.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out (no model learned from it), score and predicted for every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    scored = score(documents, train(documents, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select(
        "doc_id", in_test_part(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
