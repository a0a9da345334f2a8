"""Test repeated passage removal against a brute-force sliding window, and multikey quicksort against Python's sort."""

import hashlib
import random
import re
import tracemalloc
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import queries, repeats
from claimloom.llm.repeats import remove_repeats
from claimloom.llm.suffix_sort import multikey_ranks
from tests.llm.corpus import (
    assert_rows_pass_through,
    documents,
    in_document_order,
    random_text,
    sample_rows,
    with_edge_case_rows,
)


def reference_span_removal(ordered_rows, min_length):
    """Return the removed spans and retained bytes for each (id, text)."""
    seen, results = set(), {}
    for doc_id, text, *_ in ordered_rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        )
        results[doc_id, text] = [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], kept_bytes
    return results


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"\0", b"\xff", b"a" * 7]), max_size=6).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(strings):
    assert multikey_ranks(pa.array(strings)).tolist() == [
        bisect_left(sorted(strings), string) for string in strings
    ]


def assert_equals_brute_force(spark, rows, min_length, bucket_rows):
    docs = documents(spark, rows)
    actual = remove_repeats(docs, min_length, bucket_rows).collect()
    assert_rows_pass_through(actual, rows)
    expected = reference_span_removal(in_document_order(docs), min_length)
    assert {
        (row.doc_id, row.text): (row.removed_spans, bytes(row.kept_bytes))
        for row in actual
    } == expected


def test_handles_edge_cases_and_repeats_near_min_length(spark):
    passage = random_text(1, 200)
    rows = [
        (5, passage),
        (6, f"<{passage[7:106]}>"),
        (7, f"<{passage[207:307]}>{passage[400:501]}"),
    ]
    rows += [(2, passage[900:]), (8, "a" * 100), (9, "b" * 101)]
    rows += [
        (10, "é" * 100_000),
        (11, f"è{'é' * 60}"),
        (12, random_text(2, 30_000) * 2),
    ]
    assert_equals_brute_force(spark, with_edge_case_rows(rows), 100, 100_000)


@pytest.mark.parametrize("length", [1, 25])
def test_frequent_strings_that_span_many_buckets(spark, length):
    rng = random.Random(length)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randrange(12)))

    rows = [
        (
            doc_id,
            make_noise() + "the very same old passage" * (doc_id % 2) + make_noise(),
        )
        for doc_id in range(150)
    ]
    assert_equals_brute_force(spark, rows, length, 100)


def test_intra_document_repeats_are_detected_by_sort_ranks(monkeypatch):
    texts = [random_text(3, 100).encode() * 3]
    assert repeats._segment_texts(100, texts)[1].to_pylist() != [[]]
    monkeypatch.setattr(
        repeats, "span_ranks", lambda blocks, starts, ends: np.arange(len(starts))
    )
    assert repeats._segment_texts(100, texts)[1].to_pylist() == [[]]


def test_long_periodic_text_yields_one_segment_with_bounded_memory():
    tracemalloc.start()
    try:
        segments, _ = repeats._segment_texts(100, [b"a" * 4_000_000])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(segments[0]) == 1 and peak_bytes < 200e6


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in reference_span_removal(
            sorted(sample_rows(sample_dir)), 100
        ).items()
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == expected
