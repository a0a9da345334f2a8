"""Tests for language identification: agreement with reference naive Bayes, edge cases and held-out accuracy."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.language import (
    filter_by_language_score,
    train_language_model,
    with_languages,
)
from tests.llm.corpus import (
    assert_rows_pass_through,
    documents,
    random_text,
    sample_rows,
    with_edge_case_rows,
    write_documents,
)

LETTERS = {"aa": "aeinrst", "bb": "aouklmz", "cc": "жщыюяк"}
ROWS = [
    (doc_id, random_text(doc_id, 30, LETTERS[lang]), lang)
    for doc_id, lang in enumerate(list(LETTERS) * 10)
]


def test_scores_match_reference_naive_bayes(spark):
    def extract_ngrams(text):
        return [
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        ]

    examples = [(1, "ab ba", "x"), (2, "abc", "x"), (3, "bc cb", "y")]
    counts = {
        lang: Counter(
            ngram
            for row in examples
            if row[2] == lang
            for ngram in extract_ngrams(row[1])
        )
        for lang in "xy"
    }
    vocabulary = set(counts["x"] + counts["y"])
    normalized_texts = {
        "BC, 7 qa!": "bc qa",
        **{text: text for text in (random_text(seed, 2, "abcq") for seed in range(30))},
    }
    model = train_language_model(documents(spark, examples))
    for row in with_languages(
        documents(spark, list(enumerate(normalized_texts))), model
    ).collect():
        odds = 2.0
        for ngram in filter(
            vocabulary.__contains__, extract_ngrams(normalized_texts[row.text])
        ):
            p_x, p_y = (
                (counts[lang][ngram] + 0.1)
                / (counts[lang].total() + 0.1 * len(vocabulary))
                for lang in "xy"
            )
            odds *= p_x / p_y
        assert row.lang_pred == "yx"[odds > 1] and math.isclose(
            row.score, max(odds, 1) / (1 + odds), rel_tol=1e-5
        )


def test_noise_and_unseen_scripts_get_low_confidence_predictions(spark, sample_dir):
    alphabets = [
        "กขคงจฉชซญดตถ",
        "აბგდევზთიკლმ",
        "bcdfghjklmnpqrstvwxz",
        "abcdefghijklmnopqrstuvwxyz",
    ]
    docs = queries.read_corpus_table(spark, sample_dir)
    model = train_language_model(docs.filter("doc_id % 2 = 0"))
    noise_docs = documents(
        spark,
        [
            (doc_id, random_text(doc_id, 100, letters))
            for doc_id, letters in enumerate(alphabets)
        ],
    )
    assert all(
        row.lang_pred in model.languages and row.score < 0.5
        for row in with_languages(noise_docs, model).collect()
    )
    high_quality_docs = docs.join(
        queries.read_corpus_table(spark, sample_dir, "labels").filter("quality = 1"),
        "doc_id",
    )
    assert (
        filter_by_language_score(high_quality_docs, model).count()
        == high_quality_docs.count()
        > 100
    )


def test_edge_case_rows(spark):
    rows = with_edge_case_rows(
        [
            *ROWS,
            (50, random_text(50, 300_000, LETTERS["bb"])),
            (51, "ЖЩЫ ЮЯК"),
            (52, "123", "digits"),
        ]
    )
    docs = documents(spark, rows)
    model = train_language_model(docs)
    actual = with_languages(docs, model).collect()
    assert_rows_pass_through(actual, rows)
    assert model.languages == list(LETTERS)
    assert {row.doc_id: row.lang_pred for row in actual if row.doc_id in (50, 51)} == {
        50: "bb",
        51: "cc",
    }
    assert all(
        (row.lang_pred == "und")
        == (row.score == 0)
        != any(map(str.isalpha, row.text or ""))
        for row in actual
    )
    assert_rows_pass_through(
        filter_by_language_score(docs, model).collect(),
        [row for row in actual if row.score >= 0.5],
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))
    docs = documents(spark, [(1, "word"), (2, "42")])
    assert with_languages(documents(spark, []), model).collect() == []
    assert {
        (row.lang_pred, row.score) for row in with_languages(docs, model).collect()
    } == {("und", 0)}
    assert_rows_pass_through(filter_by_language_score(docs, model).collect(), [(1,)])


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(documents(spark, ROWS), max_languages=2)


def test_training_excludes_held_out_labels_and_ties_break_alphabetically(
    spark, tmp_path
):
    held_out_ids = {
        doc_id for doc_id in range(12) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    first_id, second_id = sorted(set(range(12)) - held_out_ids)[:2]
    rows = [
        (first_id, "same", "zz"),
        (second_id, "same", "yy"),
        *((doc_id, "same", "aa") for doc_id in held_out_ids),
    ]
    actual = queries.languages(spark, write_documents(tmp_path, rows)).collect()
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert {(row.lang_pred, row.score) for row in actual} == {("yy", 0.5)}


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    lang_by_id = {row[0]: row[2] for row in sample_rows(sample_dir)}
    predictions = queries.languages(spark, sample_dir).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == lang_by_id[row.doc_id] for row in predictions]) > 0.95
    )
