"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute force."""

import random
import re
from functools import cache
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from claimloom.llm import queries
from claimloom.llm.simhash import (
    drop_near_duplicates,
    find_near_fingerprint_pairs,
    with_near_duplicate_groups,
)
from tests.executions import recorded
from tests.llm.corpus import (
    assert_rows_pass_through,
    documents,
    random_text,
    sample_rows,
    with_edge_case_rows,
)


@cache
def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows):
    """Map each fingerprint to the minimum document ID in its connected component."""
    reachable_ids = {}
    for doc_id, text, *_ in rows:
        reachable_ids.setdefault(plain_fingerprint(text), set()).add(doc_id)
    edges = [
        (a, b) for a, b in combinations(reachable_ids, 2) if (a ^ b).bit_count() <= 2
    ]
    while any(reachable_ids[a] != reachable_ids[b] for a, b in edges):
        for a, b in edges:
            reachable_ids[a] = reachable_ids[b] = reachable_ids[a] | reachable_ids[b]
    return {
        fingerprint: min(ids - {None}, default=None)
        for fingerprint, ids in reachable_ids.items()
    }


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_pairs_match_brute_force_including_oversized_buckets(spark, max_distance):
    rng = random.Random(max_distance)
    center = rng.getrandbits(64) | 1 << 63
    values = {center ^ low for low in range(600)} | {
        center ^ high << 54 for high in range(600)
    }
    for value in rng.sample(sorted(values), 150) + [
        rng.getrandbits(64) for _ in range(50)
    ]:
        for _ in range(4):
            value ^= 1 << rng.randrange(64)
            values.add(value)
    fingerprints = spark.createDataFrame(
        [(to_signed_int64(value),) for value in values], "fingerprint long"
    )
    pairs = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    assert sorted(
        find_near_fingerprint_pairs(fingerprints, max_distance).collect()
    ) == sorted((max(p), min(p)) for p in pairs)


def test_groups_match_reference_on_edge_cases(spark):
    text = random_text(1, 3000)
    rows = with_edge_case_rows(
        [
            (5, text),
            (4, random_text(2, 40)),
            (3, f"{text.upper()} more"),
            (6, random_text(3, 60_000)),
        ]
    )
    actual = with_near_duplicate_groups(documents(spark, rows)).collect()
    assert_rows_pass_through(actual, rows)
    groups = reference_groups(rows)
    assert all(
        row.fingerprint == to_signed_int64(plain_fingerprint(row.text))
        for row in actual
    )
    assert all(
        row.component_id == groups[plain_fingerprint(row.text)] for row in actual
    )
    assert groups[plain_fingerprint(text)] == 3 and groups[0] == 9000


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a = random_text(1, 30)
    b = random_text(2, 30)
    c = random_text(3, 30)
    rows = [(2, a, "fr"), (2, a, "de"), (2, a.upper()), (7, a), (None, a)]
    rows += [(3, b, "fr"), (3, b, "de"), (None, c), (None, c)]
    deduplicated = drop_near_duplicates(
        documents(spark, [*rows, (8, None), (9, "")])
    ).collect()
    assert_rows_pass_through(deduplicated, [(2,), (3,), (None,), (8,)])
    assert [row.lang for row in deduplicated if row.doc_id == 3] == ["de"]


def test_empty_input_returns_no_rows(spark):
    assert with_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = sample_rows(sample_dir)
    groups = reference_groups(rows)
    expected = [
        (row[0], f"{plain_fingerprint(row[1]):016x}", groups[plain_fingerprint(row[1])])
        for row in rows
    ]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_groups_are_joined_to_documents_without_broadcast(spark):
    grouped = with_near_duplicate_groups(
        documents(
            spark, [(doc_id, random_text(doc_id % 40, 30)) for doc_id in range(50)]
        )
    )
    with recorded(spark) as executions:
        assert sorted(grouped.select("doc_id", "component_id").collect()) == [
            (n, n % 40) for n in range(50)
        ]
    assert executions.plans and not any(
        "Broadcast" in plan for plan in executions.plans
    )
