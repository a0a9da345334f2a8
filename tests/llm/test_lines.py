"""Tests for the line similarity join against an all-pairs comparison."""

import random
from fractions import Fraction
from functools import partial
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from claimloom.llm import lines, queries, set_join
from claimloom.llm.lines import LineJoinConfig, remove_similar_lines, similar_line_pairs
from tests.llm.corpus import (
    assert_rows_pass_through,
    documents,
    in_document_order,
    random_text,
    with_edge_case_rows,
    write_documents,
)


def word_set(line):
    return frozenset(line.encode().lower().split())


def is_similar(a, b, threshold):
    return bool(a and b) and Fraction(
        len(a & b), len(a) + len(b) - len(a & b)
    ) >= Fraction(str(threshold))


def reference_line_removal(ordered_rows, threshold):
    seen, results = set(), {}
    for doc_id, text in ordered_rows:
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            words = word_set(line)
            if any(is_similar(words, other, threshold) for other in seen):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen.add(words)
        results[doc_id, text] = text and "\n".join(retained_lines), removed_indices
    return results


def generate_edited_documents(seed):
    """Generate documents of variable-length lines from a small vocabulary, with many variants above and below the threshold."""
    rng = random.Random(seed)
    vocabulary = random_text(seed, 900).split()
    originals = [
        rng.sample(vocabulary[: 6 * size], size)
        for size in (1, 2, 4, 5, 9, 10, 20, 47, 50, 80, 97, 140)
    ]

    def make_variant():
        words = [word for word in rng.choice(originals) if rng.random() > 0.07]
        return " ".join(
            words + rng.sample(vocabulary, rng.randint(0, 1 + len(words) // 7))
        )

    return [
        (doc_id, "\n".join(make_variant() for _ in range(6))) for doc_id in range(90)
    ]


def assert_equals_brute_force(spark, rows, config):
    docs = documents(spark, rows)
    actual = remove_similar_lines(
        docs.withColumn("before", col("text")), config
    ).collect()
    assert_rows_pass_through(actual, rows)
    expected = reference_line_removal(in_document_order(docs), config.threshold)
    assert {
        (row.doc_id, row.before): (row.text, row.removed_lines) for row in actual
    } == expected


def test_edge_case_rows(spark):
    long_text = random_text(1, 40_000)
    rows = [
        (1, "a b c d\n\n \nA  b\tc d d\r\n"),
        (2, "É\né\na b c"),
        (3, "a b c d e\na b c d e f"),
    ]
    rows += [(4, long_text), (5, f"{long_text} x")]
    assert_equals_brute_force(
        spark, with_edge_case_rows([*rows, (6, "same\n" * 70_000)]), LineJoinConfig()
    )


@pytest.mark.parametrize(
    "join",
    [
        LineJoinConfig(),
        LineJoinConfig(0.7, count_bits=4, quota=1, slice_rows=5),
        LineJoinConfig(slice_rows=5, paired_above=1),
    ],
)
def test_removal_matches_brute_force_regardless_of_partitioning(
    spark, many_tasks, join
):
    assert_equals_brute_force(spark, generate_edited_documents(1), join)


@pytest.mark.parametrize("paired_above", [40, LineJoinConfig.paired_above])
def test_similar_line_pairs_match_brute_force(spark, paired_above):
    rows = generate_edited_documents(2)
    first_seen = {}
    duplicates = []
    for doc_id, text in rows:
        for line_index, line in enumerate(text.split("\n")):
            if line and word_set(line) in first_seen:
                duplicates.append((doc_id, line_index, *first_seen[word_set(line)], 1))
            first_seen.setdefault(word_set(line), (doc_id, line_index))
    matches = [(a, b) for a, b in combinations(first_seen, 2) if is_similar(a, b, 0.8)]
    expected = [
        (*first_seen[b], *first_seen[a], len(a & b) / len(a | b)) for a, b in matches
    ]
    actual = similar_line_pairs(
        documents(spark, rows), LineJoinConfig(slice_rows=20, paired_above=paired_above)
    ).collect()
    assert len(expected) > 500 and sorted(actual) == sorted(expected + duplicates)


def test_near_duplicate_group_is_not_expanded_into_all_pairs():
    signature = {"prefix": bytes(4), "size": 20, "skipped": 0, "sketch": bytes(8)}
    batch = pa.RecordBatch.from_pylist(
        [signature | {"line": line} for line in range(3000)]
    )
    short_list_stats = set_join.PostingListStats(
        np.zeros(3000, bool), np.ones(3000, np.int64)
    )
    postings = pa.Table.from_batches(
        set_join.bundle_postings(
            1, Fraction(4, 5), lambda tokens: short_list_stats, [batch]
        )
    )
    candidates = set_join.find_initial_candidates(postings, Fraction(4, 5), 2, 1000)
    assert sum(map(len, candidates["partners"].to_pylist())) <= 2 * 3000
    assert candidates["open"].to_pylist()[-1] and all(candidates["carried"].to_pylist())


def build_postings(texts, config, frequency_grades):
    """Build all postings for the lines in a single bucket, assigning each hash slot a random value from `frequency_grades`."""
    frequencies = SimpleNamespace(
        value=np.random.default_rng(0).choice(
            np.uint8(frequency_grades), 1 << config.count_bits
        )
    )
    columns = lines._compute_signatures(
        config, frequencies.value, [text.encode() for text in texts]
    )
    batch = pa.record_batch(
        [*columns, np.arange(len(texts))], [*lines._SIGNATURE_FIELDS, "line"]
    )
    bundles = set_join.bundle_postings(
        1,
        config.fraction,
        partial(lines._estimate_posting_stats, config, frequencies),
        [batch],
    )
    return pa.Table.from_batches(bundles)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1])
@pytest.mark.parametrize("grades", [[60], [10, *range(53, 68)]])
def test_token_pairs_have_no_false_negatives_across_set_sizes(threshold, grades):
    rng = random.Random(3)
    config = LineJoinConfig(threshold)
    texts = []
    for size in range(1, 100):
        words = [f"w{size}x{i}" for i in range(size)]
        min_overlap = set_join.ceil_multiply(size, config.fraction)
        texts += [
            " ".join(rng.sample(words, count))
            for count in (
                size,
                min_overlap,
                min_overlap,
                rng.randint(min_overlap, size),
            )
        ]
    candidates = set_join.find_initial_candidates(
        build_postings(texts, config, grades), config.fraction, 10, 1000
    )
    candidate_pairs = {
        (partner, row["line"])
        for row in candidates.to_pylist()
        for partner in row["partners"]
    }
    all_pairs = combinations(enumerate(map(word_set, texts)), 2)
    assert candidate_pairs >= {
        (i, j) for (i, a), (j, b) in all_pairs if is_similar(a, b, threshold)
    }


def test_token_pairs_keep_posting_lists_short_for_fixed_vocabulary():
    rng = random.Random(4)
    texts = [" ".join(map(str, rng.sample(range(5000), 12))) for _ in range(20_000)]

    def count_candidate_pairs(frequency_grade):
        tokens = set_join.unpack_postings(
            build_postings(texts, LineJoinConfig(), [frequency_grade])
        )["token"]
        lengths = np.unique(tokens, return_counts=True)[1]
        return (lengths * (lengths - 1) // 2).sum()

    assert count_candidate_pairs(60) * 100 < count_candidate_pairs(10)


def test_deduplicated_lines_query_and_empty_table(spark, tmp_path):
    assert remove_similar_lines(documents(spark, [])).collect() == []
    actual = queries.deduplicated_lines(
        spark, write_documents(tmp_path, [(1, "a\nb\na\nb"), (2, "b"), (3, None)])
    )
    assert sorted(actual.collect()) == [
        (1, 4, 2, "2,3", "a\nb"),
        (2, 1, 1, "0", ""),
        (3, 1, 0, "", None),
    ]
