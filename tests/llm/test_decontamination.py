"""Tests for benchmark overlap detection against a brute-force search."""

import hashlib
import re

import duckdb
import numpy as np
import pytest

from claimloom.llm import decontamination, queries
from claimloom.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    with_contamination,
)
from claimloom.llm.queries_sql import BENCHMARK_CONTAMINATION
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    ITEMS,
    as_table,
    assert_rows_pass_through,
    documents,
    random_text,
    sample_rows,
    with_edge_case_rows,
)

LONG = random_text(1, 20)
EXACT = random_text(2, 13)
BENCHMARK = [(10, LONG), (9, f"{LONG}!"), (9, LONG), (2, EXACT)]
BENCHMARK += [(3, "Été, TWO-words"), (4, "..."), (5, None), (None, "x")]
ROWS = with_edge_case_rows(
    [
        (1, f"Intro: {LONG.upper().replace(' ', ', ')}. End"),
        (2, " ".join(LONG.split()[:12])),
        (3, f"{random_text(3, 247)} {EXACT}"),
        (4, f"{random_text(4, 248)} {EXACT}"),
        (5, "Été two words Été two_words été two words"),
        (6, f"{random_text(6, 300_000)} {EXACT}"),
    ]
)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_overlaps(items):
    ids_by_window = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ids_by_window.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )

    def compute_overlap(text):
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ids_by_window)):
            for start in range(len(words) - length + 1):
                if matched_ids := ids_by_window.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        return (
            len(words),
            len(hit_positions),
            sorted(item_ids - {None}),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )

    return compute_overlap


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(as_table(BENCHMARK, ITEMS))


@pytest.mark.parametrize("max_broadcast", [1000, 8])
def test_overlaps_match_brute_force_regardless_of_broadcast_limit(
    spark, benchmark, max_broadcast
):
    actual = with_contamination(
        documents(spark, ROWS), benchmark, max_broadcast=max_broadcast
    ).collect()
    assert_rows_pass_through(actual, ROWS)
    compute_overlap = reference_overlaps(BENCHMARK)
    assert all(
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        == compute_overlap(row.text)
        for row in actual
    )
    assert {row.doc_id: row.contaminated for row in actual if row.doc_id in (3, 4)} == {
        3: True,
        4: False,
    }


def test_hash_collision_is_not_counted_as_match(spark, benchmark, monkeypatch):
    unrelated_hash = decontamination._extract_benchmark_windows(
        13, [b"some other words"]
    )[1][0][0]["hash"].as_py()
    build_hash_set = decontamination._HashSet.of
    colliding_hashes = np.array([unrelated_hash]).view(np.uint64)
    monkeypatch.setattr(
        decontamination._HashSet,
        "of",
        lambda hashes: build_hash_set(np.concatenate([hashes, colliding_hashes])),
    )
    assert (
        with_contamination(documents(spark, [(1, "some other words")]), benchmark)
        .first()
        .n_hit
        == 0
    )


def test_frequent_window_shared_by_many_items(spark):
    items = spark.createDataFrame(
        as_table([(item_id, EXACT) for item_id in range(20_000)], ITEMS)
    )
    row = with_contamination(
        documents(spark, [(1, f"{EXACT} 0 " * 20_000)]), items
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (
        14 * 20_000,
        13 * 20_000,
        list(range(20_000)),
    )


def test_removes_contaminated_documents_or_passages(spark, benchmark):
    rows = [
        (1, f"Café: {LONG}. End"),
        (2, f"{random_text(4, 248)} {EXACT}"),
        (3, None),
        (3, None),
    ]
    assert_rows_pass_through(
        drop_contaminated(documents(spark, rows), benchmark).collect(), rows[1:]
    )
    cleaned = remove_benchmark_passages(documents(spark, rows), benchmark).collect()
    assert_rows_pass_through(cleaned, rows)
    assert {row.doc_id: row.text for row in cleaned} == {
        1: "Café: . End",
        2: f"{random_text(4, 248)} ",
        3: None,
    }


def test_empty_tables(spark, benchmark):
    assert with_contamination(documents(spark, []), benchmark).collect() == []
    row = with_contamination(documents(spark, [(1, LONG)]), benchmark.limit(0)).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
        20,
        0,
        [],
        False,
    )


def test_query_matches_brute_force_and_sql_on_sample_data(spark, sample_dir):
    compute_overlap = reference_overlaps(sample_rows(sample_dir, "benchmark"))
    expected = []
    for doc_id, text, *_ in sample_rows(sample_dir):
        n_words, n_hit, item_ids, contaminated = compute_overlap(text)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, contaminated))
    actual = queries.benchmark_contamination(spark, sample_dir)
    assert sorted(actual.collect()) == sorted(expected) and any(
        row[-1] for row in expected
    )

    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            actual.toArrow(), connection.sql(BENCHMARK_CONTAMINATION).to_arrow_table()
        )
