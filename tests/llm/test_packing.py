"""Test that sequence packing selects the right bins and places every token exactly once."""

import random
from collections import Counter, defaultdict

from claimloom.llm import queries
from claimloom.llm.packing import (
    CAPACITIES,
    best_fit,
    pack_documents,
    pack_sequences,
    training_cost,
)


def assert_valid_sequences(plan, capacities):
    """Validate a packing plan and return the fraction of total sequence capacity used."""
    sequences = defaultdict(list)
    for piece in plan:
        assert (piece.sequence_id is None) == (piece.n_tokens == 0)
        if piece.n_tokens:
            sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        load = 0
        for piece in sorted(pieces, key=lambda piece: piece.position):
            assert piece.position == load
            load += piece.n_tokens
        assert {piece.capacity for piece in pieces} == {
            min(size for size in capacities if size >= load)
        }
    return sum(piece.n_tokens for piece in plan) / sum(
        pieces[0].capacity for pieces in sequences.values()
    )


def reference_best_fit(pieces):
    """Pack each (length, id, start) piece by scanning all open bins; return (capacity, contents) per sequence."""
    bins, remaining = [], sum(piece[0] for piece in pieces)
    for piece in pieces:
        if not (candidates := [bin_ for bin_ in bins if bin_["room"] >= piece[0]]):
            sizes = [size for size in CAPACITIES if size >= piece[0]]
            candidates = [
                {
                    "room": min(
                        sizes,
                        key=lambda size: training_cost(size) / min(size, remaining),
                    ),
                    "pieces": [],
                }
            ]
            bins += candidates
        best_bin = min(candidates, key=lambda bin_: bin_["room"])
        best_bin["room"] -= piece[0]
        best_bin["pieces"].append(piece)
        remaining -= piece[0]
    loads = (sum(piece[0] for piece in bin_["pieces"]) for bin_ in bins)
    return [
        (min(size for size in CAPACITIES if size >= load), bin_["pieces"])
        for bin_, load in zip(bins, loads)
    ]


def test_each_shard_matches_reference_best_fit(spark):
    rng = random.Random(7)
    rows = [(doc_id, 1 + int(rng.lognormvariate(6.5, 1.4))) for doc_id in range(900)]
    pieces = [
        (min(total - start, 8192), doc_id, start)
        for doc_id, total in rows
        for start in range(0, total, 8192)
    ]
    pieces.sort(key=lambda piece: (-piece[0], piece))
    sequences = defaultdict(list)
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long")
    for piece in pack_documents(docs, shard_pieces=400).sort("position").collect():
        sequences[piece.sequence_id, piece.capacity].append(
            (piece.n_tokens, piece.doc_id, piece.first_token)
        )
    expected = [
        sequence
        for shard in range(3)
        for sequence in reference_best_fit(pieces[shard::3])
    ]
    assert sorted(
        (capacity, contents) for (_, capacity), contents in sequences.items()
    ) == sorted(expected)


def test_query_preserves_token_count_per_document(spark, sample_dir):
    packed = (
        queries.packed_sequences(spark, sample_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
        .collect()
    )
    assert dict(packed) == dict(
        queries.token_counts(spark, sample_dir).select("doc_id", "n_tokens").collect()
    )


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit([7, 5, 4, 1], {10: 10}) == [
        (0, 10, 0),
        (1, 10, 0),
        (1, 10, 5),
        (1, 10, 9),
    ]


def test_best_fit_opens_bin_with_lowest_cost_per_token():
    assert best_fit([4] * 4, {4: 5, 8: 8, 16: 20}) == [
        (0, 8, 0),
        (0, 8, 4),
        (1, 8, 0),
        (1, 8, 4),
    ]
    assert best_fit([9, 4, 3], {4: 5, 8: 8, 16: 20}) == [
        (0, 16, 0),
        (0, 16, 9),
        (0, 16, 13),
    ]


def test_bins_are_downsized_to_their_contents():
    assert best_fit([6, 6, 6], {6: 7, 10: 10}) == [(0, 6, 0), (1, 6, 0), (2, 6, 0)]


def test_edge_case_tokens_are_packed_once_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(doc_id, rng.randrange(90), "x") for doc_id in range(400)]
    rows += [(7, 5, "x")] * 300 + [
        (None, 9, "x"),
        (500, None, None),
        (501, 64, "x"),
        (502, 6401, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens int, rank string")
    plan = pack_documents(docs, (16, 32, 64), shard_pieces=200).collect()
    assert assert_valid_sequences(plan, (16, 32, 64)) > 0.97
    pieces = [
        (doc_id, start, min(64, (n or 0) - start))
        for doc_id, n, _ in rows
        for start in range(0, n or 1, 64)
    ]
    assert Counter(piece[:3] for piece in plan) == Counter(pieces)
    assert Counter(
        pack_documents(docs.repartition(5), (16, 32, 64), shard_pieces=200).collect()
    ) == Counter(plan)


def test_packed_sequences_round_trip_edge_case_tokens(spark, many_tasks):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.choices(range(1000), k=rng.randrange(90)), "x")
        for doc_id in range(200)
    ]
    rows += [(7, [1, 2, 3], "x")] * 100 + [
        (7, [3, 2, 1], "x"),
        (None, [4, 5], "x"),
        (None, [5, 4], "x"),
    ]
    rows += [
        (500, None, None),
        (501, [], "x"),
        (502, list(range(64)), "x"),
        (503, list(range(6401)), "x"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, token_ids array<int>, total string"
    )
    actual = Counter()
    for sequence in pack_sequences(docs, -1, (16, 32, 64), shard_pieces=200).collect():
        load = 0
        for position, doc_id, first_token, n_tokens in sequence.pieces:
            assert position == load
            load += n_tokens
            actual[doc_id, first_token, *sequence.token_ids[position:load]] += 1
        assert len(sequence.token_ids) == sequence.capacity and set(
            sequence.token_ids[load:]
        ) <= {-1}
    pieces = (
        (doc_id, i, *ids[i : i + 64])
        for doc_id, ids, _ in rows
        for i in range(0, len(ids or []), 64)
    )
    assert actual == Counter(pieces)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            spark.createDataFrame([], "doc_id long, n_tokens long")
        ).collect()
        == []
    )
    assert (
        pack_sequences(
            spark.createDataFrame([], "doc_id long, token_ids array<int>"), 0
        ).collect()
        == []
    )


def test_query_packs_sample_data_with_high_utilization(spark, sample_dir):
    plan = queries.packed_sequences(spark, sample_dir).collect()
    assert assert_valid_sequences(plan, CAPACITIES) > 0.99
    assert len({piece.capacity for piece in plan}) > 2
