"""Tests for the Jaccard similarity join against an all-pairs document comparison."""

import re
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.groups import connected_components
from claimloom.llm.jaccard import similar_documents, with_jaccard_groups
from claimloom.llm.queries_sql import JACCARD_GROUPS
from claimloom.llm.tiles import bitmap
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_rows_pass_through,
    run_corpus_sql,
    documents,
    random_text,
    with_edge_case_rows,
    write_documents,
)


def reference_shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def reference_similar_pairs(shingle_sets, threshold_pct):
    pairs = combinations({shingles for shingles in shingle_sets if shingles}, 2)
    overlaps = ((left, right, len(left & right)) for left, right in pairs)
    return {
        (frozenset([a, b]), n)
        for a, b, n in overlaps
        if 100 * n >= threshold_pct * (len(a) + len(b) - n)
    }


def assert_groups_match_reference(actual, shingle_size, threshold_pct):
    shingle_sets = [reference_shingles(row.text, shingle_size) for row in actual]
    groups = {shingles: {shingles} for shingles in shingle_sets}
    for (left, right), _ in reference_similar_pairs(shingle_sets, threshold_pct):
        merged = groups[left] | groups[right]
        groups |= dict.fromkeys(merged, merged)
    for row, row_shingles in zip(actual, shingle_sets):
        ids = (
            [
                other.doc_id
                for other, shingles in zip(actual, shingle_sets)
                if shingles in groups[row_shingles]
            ]
            if row_shingles
            else [row.doc_id]
        )
        assert (row.n_shingles, row.component_id) == (
            len(row_shingles),
            min(set(ids) - {None}, default=None),
        )


def generate_variants(seed, count, n_words, max_edits):
    """Yield copies of one text with random substitutions, insertions and truncation, so similarities straddle any threshold."""
    rng = Random(seed)
    for _ in range(count):
        variant = random_text(seed, n_words).split()[
            : n_words - rng.choice([0, 0, 0, n_words // 10, n_words // 6])
        ]
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 1)] = [
                rng.choice(["new", "NEW", random_text(rng.random(), 1)])
            ]
        yield " ".join(variant)


def make_near_duplicate_rows():
    texts = [
        text
        for seed in range(25)
        for text in generate_variants(seed, 1 + seed % 6, 3 + 5 * seed, 2)
    ]
    texts += [
        *generate_variants(100, 90, 130, 4),
        *(
            f"{random_text(200, 60)} {random_text(seed, seed % 15)}"
            for seed in range(300, 340)
        ),
    ]
    chain_words = random_text(400, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 150, 5)]
    Random(1).shuffle(texts)
    return with_edge_case_rows(list(enumerate(texts)))


@pytest.mark.parametrize(
    ("length", "percent", "block_shingles"),
    [(4, 85, 1 << 20), (4, 85, 1500), (1, 50, 4000)],
)
def test_groups_match_brute_force(spark, length, percent, block_shingles):
    rows = make_near_duplicate_rows()
    actual = with_jaccard_groups(
        documents(spark, rows), length, percent, block_shingles
    ).collect()
    assert_rows_pass_through(actual, rows)
    assert_groups_match_reference(actual, length, percent)


def test_join_returns_each_similar_pair_once(spark, many_tasks):
    rows = make_near_duplicate_rows()
    members, edges = (
        df.collect()
        for df in similar_documents(documents(spark, rows), block_shingles=3000)
    )
    assert_rows_pass_through(members, rows)
    classes = {row.class_id: reference_shingles(row.text, 5) for row in members}
    assert len(set(classes.values())) == len(classes) and classes[None] == frozenset()
    actual = [
        (frozenset([classes[edge.class_id], classes[edge.other_class_id]]), edge.shared)
        for edge in edges
    ]
    assert len(actual) == len(set(actual)) > 500 and set(
        actual
    ) == reference_similar_pairs(classes.values(), 80)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = random_text(1, 23).split()
    long_text = random_text(2, 300_000)
    rows = [
        (1, " ".join(words)),
        (2, "\t".join(words[:20]).upper()),
        (3, " ".join(words[4:])),
    ]
    rows += [
        (4, long_text),
        (5, f"{random_text(3, 9)} {long_text}"),
        (6, f"{long_text[:1_200_000]} {random_text(4, 100_000)}"),
        (7, ""),
        (8, ""),
    ]
    actual = with_jaccard_groups(documents(spark, rows), 4, 85).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 4,
        6: 6,
        7: 7,
        8: 8,
    }
    assert all(row.n_shingles == len(reference_shingles(row.text, 4)) for row in actual)


def test_long_chains_and_large_components_resolve_to_min_id(spark, configure):
    configure({"spark.sql.shuffle.partitions": "23"})
    rng = Random(2)
    random_nodes = rng.sample(range(1000, 9000), 400)
    edges = [
        *pairwise(range(40)),
        *pairwise(random_nodes),
        *((-1, node) for node in range(10_000, 13_000)),
    ]
    edges += [tuple(rng.sample(range(20_000, 20_600), 2)) for _ in range(330)]
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "low long, high long"
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        roots.items()
    )


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    elements = np.random.default_rng(1).integers(-(2**63), 2**63, 600)
    for shift in (0, 1, 20, 300):
        distance = np.bitwise_count(
            bitmap(elements[:300], 300) ^ bitmap(elements[shift : shift + 300], 300)
        ).sum()
        assert shift <= distance <= 2 * shift


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.jaccard_groups(spark, sample_dir).toArrow(),
        run_corpus_sql(JACCARD_GROUPS, sample_dir),
    )


def test_empty_table(spark, tmp_path):
    assert queries.jaccard_groups(spark, write_documents(tmp_path, [])).collect() == []
