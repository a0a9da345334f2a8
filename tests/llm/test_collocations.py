"""Tests for phrase mining against brute-force n-gram counts."""

import re
from collections import Counter
from random import Random

import pytest

from claimloom.llm import queries
from claimloom.llm.collocations import mine_collocations, rank_collocations
from claimloom.llm.phrases import frequent_phrases
from claimloom.llm.queries_sql import COLLOCATIONS
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    with_edge_case_rows,
    write_documents,
)

WORDS = [
    "a",
    "B",
    "cc",
    "É",
    "é",
    "\U0001f600",
    "～",
    "x-y",
    "z\0",
    "w" * 45,
    *map(str, range(12)),
]


def random_word_sequence(
    seed, length, separators=(" ", " ", " ", " ", "\t ", "   ", ", ", ".", "\r\n")
):
    rng = Random(seed)
    words = rng.choices(
        WORDS, [1 / rank for rank in range(1, len(WORDS) + 1)], k=length
    )
    return "".join(word + rng.choice(separators) for word in words)


def reference_counts(rows, max_length):
    counts = Counter()
    for _, text, *rest in rows:
        lang = rest[0] if rest and rest[0] is not None else "und"
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ""] += len(words)
            for size in range(1, max_length + 1):
                counts.update(
                    (lang, " ".join(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    return counts


def reference_phrases(rows, max_length, min_count):
    counts = reference_counts(rows, max_length)
    return sorted(
        (*key, count, counts[key[0], ""])
        for key, count in counts.items()
        if key[1] and count >= min_count
    )


def reference_collocations(rows, top_k, max_length, min_count):
    counts = reference_counts(rows, max_length)
    results = []
    for lang in {lang for lang, _ in counts}:
        lang_counts = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        candidates, scored = {
            phrase: freq
            for phrase, freq in lang_counts.items()
            if " " in phrase and freq >= min_count
        }, []
        for phrase, freq in candidates.items():
            split_counts = [
                (lang_counts[phrase[: sep.start()]], lang_counts[phrase[sep.end() :]])
                for sep in re.finditer(" ", phrase)
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1]),
            )
            enclosing_counts = (
                count
                for other, count in candidates.items()
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if 2 * max(enclosing_counts, default=0) < freq:
                scored.append(
                    (
                        phrase,
                        freq,
                        left,
                        right,
                        lang_counts[""],
                        10**6 * freq * freq // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        ]
    return sorted(results)


ROWS = with_edge_case_rows(
    [
        (
            seed,
            random_word_sequence(seed, 150),
            ["en", "en", "de", None, "und", ""][seed % 6],
        )
        for seed in range(120)
    ]
    + [
        (seed, f"{seed}: just\tenough  here; Ha ha HA ha", "fr")
        for seed in range(200, 210)
    ]
    + [(seed, f"{seed}: one too few", "fr") for seed in range(300, 309)]
)


@pytest.mark.parametrize(
    ("shards", "bucket_bytes"), [(3, 1 << 20), (1, 2000), (4, 2000), (25, 50_000)]
)
def test_finds_all_frequent_phrases_regardless_of_sharding(spark, shards, bucket_bytes):
    actual = frequent_phrases(
        documents(spark, ROWS), shards=shards, bucket_bytes=bucket_bytes
    )
    assert sorted(map(tuple, actual.collect())) == reference_phrases(ROWS, 3, 10)


def test_bucket_can_span_multiple_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    assert sorted(
        map(tuple, frequent_phrases(documents(spark, ROWS)).collect())
    ) == reference_phrases(ROWS, 3, 10)


def test_phrases_spanning_slab_boundaries_are_counted_once(spark):
    rows = [
        (1, random_word_sequence(1, 1_300_000, [" "]), "en"),
        (2, random_word_sequence(2, 700_000, [","]), "en"),
    ]
    assert sorted(
        map(tuple, frequent_phrases(documents(spark, rows), 3, 1).collect())
    ) == reference_phrases(rows, 3, 1)


@pytest.mark.parametrize(("top", "longest", "min_count"), [(2000, 3, 10), (2, 4, 3)])
def test_collocations_match_brute_force(spark, many_tasks, top, longest, min_count):
    actual = mine_collocations(documents(spark, ROWS), top, longest, min_count)
    assert sorted(map(tuple, actual.collect())) == reference_collocations(
        ROWS, top, longest, min_count
    )


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**15
    counts = [
        ("x", freq + 1),
        ("y", freq),
        ("x y", freq),
        ("p", 3 * freq),
        ("q", 7 * freq - 1),
        ("p q", freq),
    ]
    phrases = spark.createDataFrame(
        [("en", *count, 20 * freq) for count in counts],
        ["lang", "phrase", "count", "n"],
    )
    assert {row.phrase: row.score for row in rank_collocations(phrases).collect()} == {
        "x y": 999_999,
        "p q": 47_619,
    }


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.collocations(spark, sample_dir).toArrow(),
        run_corpus_sql(COLLOCATIONS, sample_dir),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "?! .")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_collocations(spark, tmp_path, rows):
    assert queries.collocations(spark, write_documents(tmp_path, rows)).collect() == []
