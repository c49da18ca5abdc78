"""Text quality by logistic regression on hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates, which keep most of them
at exactly zero.  A text's score is the sparse dot product of its n-gram shares with the
weights.  Beside the words themselves, n-grams of word shapes (runs of capitals, small
letters, digits and signs) carry over to words never seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.textbatch import LOWER, TextSlice, hash_spans, mixed, run_sums, split_words, text_slices

FEATURE_BITS = 18
#: Labelled documents to learn from, the first by a hash of their ids.
TRAINING_DOCS = 5_000
EPOCHS = 4
KEEP_SCORE = 0.5
#: Shares of a text's n-grams are multiplied by this, so that weights stay small.
SCALE = 20.0

#: Capitals, small letters (all beyond ASCII too), digits, white space; other signs stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[48:58], _SHAPE[128:] = 65, 97, 48, 97


def ngram_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of each text, text after text, and the bounds of each text's own.

    Each word gives four: itself, itself after the word before, its shape, and its shape
    after that of the word before with a mark if the two words are the same.
    """
    words = split_words(data, offsets)
    own = hash_spans(LOWER[data], words.start, words.end)
    kind = _SHAPE[data]
    changes = np.ones(len(data), bool)
    changes[1:] = kind[1:] != kind[:-1]
    changes[words.start] = True
    at = np.concatenate(([0], np.cumsum(changes)))
    shape = hash_spans(kind[changes], at[words.start], at[words.end])
    before, shape_before = np.roll(own, 1), np.roll(shape, 1)
    first = words.bounds[:-1][np.diff(words.bounds) > 0]
    before[first] = shape_before[first] = 0
    keys = np.stack((own, own + before * np.uint64(3), shape + np.uint64(1),
                     shape + shape_before * np.uint64(5) + (own == before)), axis=1).ravel()
    return (mixed(keys) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), 4 * words.bounds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents, the first by a hash of their ids."""
    chosen = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")


def fit_weights(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS,
                rate: float = 0.3, shrink: float = 0.02, ridge: float = 1e-4) -> np.ndarray:
    """Weights by feature, the last one being the constant.

    ``features`` holds each text's feature numbers and their values.
    """
    lean, square = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(at):
        size = np.maximum(np.abs(lean[at]) - shrink, 0)
        return -np.sign(lean[at]) * size / (ridge + (1 + np.sqrt(square[at])) / rate)

    for _ in range(epochs):
        for (at, value), label in zip(features, labels):
            own = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(own @ value, -30, 30))) - label) * value
            step = (np.sqrt(square[at] + slope ** 2) - np.sqrt(square[at])) / rate
            lean[at] += slope - step * own
            square[at] += slope ** 2
    return weights(slice(None)).astype(np.float32)


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality",
                        rows: int = TRAINING_DOCS) -> np.ndarray:
    """Learn to tell ``label`` (0 or 1) from texts; with no labelled documents every score is a half."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                features, bounds = ngram_features(part.data, part.offsets)
                found = [np.unique(features[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch([batch["label"][part.first:part.last], pa.array([x for x, _ in found], pa.list_(pa.int32())),
                                       pa.array([x for _, x in found], pa.list_(pa.int32()))], names=["label", "features", "counts"])

    sample = (training_sample(docs, labels, label, rows)
              .mapInArrow(counted, "label int, features array<int>, counts array<int>").toArrow())
    constant, features = np.int32(1 << FEATURE_BITS), []
    for f, n in zip(sample["features"], sample["counts"]):
        count = n.values.to_numpy()
        features.append((np.append(f.values.to_numpy(), constant),
                         np.append(count * np.float32(SCALE / max(1, count.sum())), np.float32(1))))
    return fit_weights(features, sample["label"].to_numpy())


def _scores(part: TextSlice, weights: np.ndarray) -> np.ndarray:
    features, bounds = ngram_features(part.data, part.offsets)
    total = run_sums(weights[features], bounds) * SCALE / np.maximum(np.diff(bounds), 1) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """A score from 0 to 1 for each text of ``docs`` (doc_id, text).

    Texts without words, null ones too, get the score of the constant alone.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                yield pa.record_batch([batch["doc_id"][part.first:part.last], pa.array(_scores(part, weights), pa.float64())],
                                      names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def held_out() -> Column:
    """A third of the documents, chosen by checksum of their ids, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score under KEEP_SCORE, each judged by its own text."""
    weights = train_quality_model(docs, labels.where(~held_out()))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                yield batch.slice(part.first, part.last - part.first).filter(pa.array(_scores(part, weights) >= KEEP_SCORE))

    return docs.mapInArrow(kept, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents from a model that never saw the held-out third."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    weights = train_quality_model(docs, labels.where(~held_out()))
    return score_quality(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
