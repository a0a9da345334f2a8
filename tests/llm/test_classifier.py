"""Tests for the quality classifier: update rule, edge cases and held-out accuracy."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from claimloom.llm import classifier, queries
from claimloom.llm.classifier import (
    TrainingConfig,
    train_quality_model,
    with_quality_scores,
)
from tests.llm.corpus import (
    assert_rows_pass_through,
    documents,
    random_text,
    sample_rows,
    with_edge_case_rows,
)

# The low-quality text is synthetic test data.
ROWS = [
    (doc_id, random_text(doc_id, 40).replace(" ", " the " if doc_id % 2 else "$$$ "))
    for doc_id in range(60)
]
LABELS = [(doc_id, doc_id % 2) for doc_id in range(40)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_weights_match_ftrl_proximal_updates(spark):
    config = TrainingConfig(shards=1, epochs=2, alpha=0.5, beta=1, l1=0.01, l2=0.1)
    model = train_quality_model(
        documents(spark, [(1, "a b a")]), labels(spark, [(1, 1)]), config
    )
    _, buckets, values = classifier._vectorize_texts([b"a b a"], config)
    z, n = [0.0] * len(values), [0.0] * len(values)

    def weight(i):
        return (
            0
            if abs(z[i]) <= 0.01
            else -(z[i] - math.copysign(0.01, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for _ in range(2):
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x for i, x in enumerate(values)))) - 1
        )
        for i, x in enumerate(values):
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.5 * weight(i)
            n[i] += (error * x) ** 2
    assert np.count_nonzero(model.weights) == len(buckets) == 5
    assert model.weights[buckets] == pytest.approx([weight(i) for i in range(5)])


def test_scores_match_reference_with_shard_averaging(spark):
    def extract_features(text):
        words = re.findall(r"[a-z]+|[^a-z ]+", text)
        counts = Counter(
            [
                *words,
                *pairwise(words),
                *("said twice" for left, right in pairwise(words) if left == right),
            ]
        )
        return {
            name: math.sqrt(count / (counts.total() + 1))
            for name, count in counts.items()
        } | {"the intercept": 1}

    def weight(z, n):
        return (
            0
            if abs(z) <= 0.005
            else -(z - math.copysign(0.005, z)) / ((0.1 + math.sqrt(n)) / 2 + 0.01)
        )

    def score(state, text):
        return 1 / (
            1
            + math.exp(
                -sum(
                    weight(*state[name]) * x
                    for name, x in extract_features(text).items()
                )
            )
        )

    def train_shard(state, doc_ids):
        state = state.copy()
        for doc_id in doc_ids:
            error = score(state, texts[doc_id]) - doc_id % 2
            for name, x in extract_features(texts[doc_id]).items():
                (z, n), gradient = state[name], error * x
                sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / 2
                state[name] = z + gradient - sigma * weight(z, n), n + gradient**2
        return state

    texts = [
        " ".join(word[:2] for word in random_text(n, 9, ["ab", "bc"][n % 2]).split())
        + "?!" * (n % 3)
        for n in range(50)
    ]
    hashed_ids = (
        labels(spark, LABELS).selectExpr("xxhash64(doc_id)", "doc_id").collect()
    )
    state = defaultdict(lambda: (0.0, 0.0))
    for _ in range(3):
        shards = [
            train_shard(
                state,
                [
                    doc_id
                    for id_hash, doc_id in sorted(hashed_ids)
                    if id_hash % 3 == shard
                ],
            )
            for shard in range(3)
        ]
        state.update(
            {
                name: np.mean([shard[name] for shard in shards], axis=0)
                for name in set().union(*shards)
            }
        )
    docs = documents(spark, list(enumerate(texts)))
    model = train_quality_model(docs, labels(spark, LABELS), TrainingConfig(shards=3))
    assert all(
        row.score == pytest.approx(score(state, row.text))
        for row in with_quality_scores(docs, model).collect()
    )


def test_trains_on_and_scores_edge_case_rows(spark):
    rows = with_edge_case_rows(
        [*ROWS, (61, random_text(61, 200_000).replace(" ", " the "))]
    )
    docs = documents(spark, rows)
    edge_case_labels = labels(
        spark, [*LABELS, (0, 0), (3, 0), (50, None), (None, 1), (777, 1), (9000, 0)]
    )
    model = train_quality_model(docs, edge_case_labels)
    actual = with_quality_scores(docs.withColumn("score", docs.lang), model).collect()
    assert_rows_pass_through(actual, rows)
    assert all(0 <= row.score <= 1 for row in actual)
    assert all(
        (row.score >= 0.7) == row.doc_id % 2
        for row in actual
        if row.doc_id in range(40, 62)
    )
    assert len({row.score for row in actual if not row.text}) == 1
    assert np.allclose(
        train_quality_model(docs.repartition(5), edge_case_labels).weights,
        model.weights,
    )


def test_training_respects_max_examples(spark):
    docs = documents(spark, [(doc_id, f"word{doc_id}") for doc_id in range(40)])
    model = train_quality_model(
        docs, labels(spark, LABELS), TrainingConfig(max_examples=7, epochs=1, l1=0)
    )
    assert np.count_nonzero(model.weights[1:]) == 7


def test_empty_tables(spark):
    model = train_quality_model(documents(spark, []), labels(spark, []))
    assert with_quality_scores(documents(spark, []), model).collect() == []
    assert with_quality_scores(documents(spark, ROWS[:1]), model).first().score == 0.5


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    quality_by_id = {
        doc_id: label for doc_id, label, _ in sample_rows(sample_dir, "labels")
    }
    predictions = [
        row
        for row in queries.quality_scores(spark, sample_dir).collect()
        if row.held_out
    ]
    assert (
        np.mean(
            [row.predicted for row in predictions if quality_by_id.get(row.doc_id) == 1]
        )
        > 0.95
    )
    assert (
        np.mean(
            [row.predicted for row in predictions if quality_by_id.get(row.doc_id) == 0]
        )
        < 0.15
    )
