"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader (FTRL).

Training uses the per-coordinate FTRL-Proximal updates of McMahan et al. (2013). The updates are sequential, so shards
of the examples are trained in parallel and their states averaged after each epoch (McDonald, Hall and Mann, 2010).
Shard assignment and example order come from id hashes, so the model does not depend on the input partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from claimloom.llm.documents import text_bytes, text_chunks, with_text_results
from claimloom.llm.jobs import ship_library
from claimloom.llm.words import (
    MULTIPLIER,
    PUNCTUATION_APART,
    SparseCounts,
    add_counts,
    count_buckets,
    ngram_features,
    text_indices_between,
    word_hashes,
)
from claimloom.sources.scratch import checkpoint

_SLAB_WORDS = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality classifier.

    ``max_examples`` caps the number of labelled documents used for training; larger inputs are sampled by id hash.
    ``bucket_bits`` sets the model size, and therefore the size of every broadcast. ``alpha`` and ``beta`` control the
    learning rate, and ``l1`` and ``l2`` the regularisation.
    """

    max_examples: int = 50_000
    bucket_bits: int = 18
    longest_ngram: int = 2
    shards: int = 6
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL-Proximal weights from the accumulated gradients ``z`` and squared gradients ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


class QualityModel(NamedTuple):
    weights: np.ndarray
    training: TrainingConfig


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the documents that have a row (``doc_id``, ``quality`` 0 or 1) in ``labels``.

    Rows with a null id or label are dropped. Rows that share an id are deduplicated into one example with their mean
    label and lexicographically smallest text. With no examples, the model scores every text 0.5.
    """
    spark = docs.sparkSession
    ship_library(spark)
    id_hash = xxhash64(col("doc_id").cast("long"))
    targets = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    sample = targets.orderBy(id_hash, "doc_id").limit(training.max_examples)
    examples = checkpoint(
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.min(text_bytes()).alias("text"))
        .repartitionById(
            training.shards, pmod(id_hash, lit(training.shards)).cast("int")
        )
        .sortWithinPartitions(id_hash, "doc_id")
    )
    state = np.zeros((2, 1 << training.bucket_bits))
    for _ in range(training.epochs):
        broadcast_state = spark.sparkContext.broadcast(state)
        deltas = examples.mapInArrow(
            partial(_train_shard, training, broadcast_state),
            "bucket long, z double, n double",
        )
        totals = (
            deltas.groupBy("bucket")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        broadcast_state.destroy()
        state[:, totals["bucket"].to_numpy()] += (
            np.stack([totals["z"], totals["n"]]) / training.shards
        )
    return QualityModel(training.weights(*state), training)


def with_quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1. A null or empty text is scored by the intercept alone."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_results(
        docs, "score double", lambda: partial(_score_texts, broadcast_model.value)
    )


def _score_texts(model: QualityModel, texts: list[bytes]) -> list[np.ndarray]:
    offsets, buckets, values = _vectorize_texts(texts, model.training)
    return [_sigmoid(np.add.reduceat(model.weights[buckets] * values, offsets[:-1]))]


def _train_shard(
    training: TrainingConfig, start: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one FTRL epoch over a shard and yield the state deltas relative to ``start``."""
    z, n = state = start.value.copy()
    for batch in batches:
        targets = iter(batch["target"].to_pylist())
        for texts in text_chunks(batch["text"]):
            offsets, buckets, values = _vectorize_texts(texts, training)
            for indices, x in zip(
                np.split(buckets, offsets[1:-1]), np.split(values, offsets[1:-1])
            ):
                n_old = n[indices]
                weights = training.weights(z[indices], n_old)
                gradient = (_sigmoid(weights @ x) - next(targets)) * x
                n[indices] = n_new = n_old + gradient * gradient
                z[indices] += (
                    gradient
                    - (np.sqrt(n_new) - np.sqrt(n_old)) / training.alpha * weights
                )
    state -= start.value
    changed = np.flatnonzero(state.any(axis=0))
    yield pa.record_batch({"bucket": changed, "z": z[changed], "n": n[changed]})


def _vectorize_texts(
    texts: list[bytes], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows: where each begins, then their buckets and values. Bucket 0 is the intercept and is always 1.

    A value is the root of an n-gram's share of its text, so that short and long texts weigh alike. Case is kept, and
    a run of punctuation is a word. Pairs of one word said twice also share a feature, since the word may be any.
    """
    text_indices, buckets, counts = reduce(
        partial(add_counts, bits=training.bucket_bits),
        _chunk_feature_counts(texts, training),
    )
    values = np.where(
        buckets == 0,
        1.0,
        np.sqrt(counts / np.bincount(text_indices, counts)[text_indices]),
    )
    return np.searchsorted(text_indices, np.arange(len(texts) + 1)), buckets, values


def _chunk_feature_counts(
    texts: list[bytes], training: TrainingConfig
) -> Iterator[SparseCounts]:
    """Yield counts of the features that end in each chunk of words. The first chunk includes the intercepts."""
    words = word_hashes(texts, PUNCTUATION_APART, lower=False)
    offsets = np.cumsum([0, *map(len, words)])
    words = np.concatenate(words)
    for start in range(0, max(len(words), 1), _SLAB_WORDS):
        context_start = max(start - training.longest_ngram, 0)
        end = start + _SLAB_WORDS
        hashes = words[context_start:end]
        text_indices = text_indices_between(offsets, context_start, end)
        repeat_positions = (
            np.flatnonzero(
                (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
            )
            + 1
        )
        repeat_rows = text_indices[
            repeat_positions[repeat_positions >= start - context_start]
        ]
        intercept_rows = np.arange(0 if start else len(texts))
        features = ngram_features(
            hashes, text_indices, training.longest_ngram, start - context_start
        )
        features += [
            (repeat_rows, np.full(len(repeat_rows), MULTIPLIER)),
            (intercept_rows, np.zeros(len(intercept_rows), np.uint64)),
        ]
        yield count_buckets(features, training.bucket_bits)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
