"""Test prefix token counts against the tokenizers library."""

import os

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import bpe, queries
from claimloom.llm.tokens import (
    DEFAULT_TOKENIZER,
    PrefixCounter,
    truncate_to_budget,
    with_prefix_counts,
    with_token_counts,
    with_token_ids,
)
from tests.llm.corpus import (
    assert_rows_pass_through,
    documents,
    random_text,
    sample_rows,
    with_edge_case_rows,
)

FRAGMENTS = [
    *"aaeinrst'.!<|> \n\t7é漢İΣß \u0085\u001c­\U0001f600",
    "'re",
    "'LL",
    "tion",
    "The",
    "</w>",
    "aaaa",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="module")
def count(tokenizer):
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def prefixes(tokenizer):
    counter = PrefixCounter(tokenizer.to_str())
    return lambda text: counter.prefix_counts([text.encode()])[0][0].as_py()


@pytest.fixture(scope="module")
def total(tokenizer):
    counter = PrefixCounter(tokenizer.to_str())
    return lambda text: counter.totals([text.encode()])[0][0]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@example(text="Antidisestablishmentarianism isn't what they're after; " + "ab" * 90)
def test_prefix_counts_match_tokenizer(prefixes, count, text):
    assert prefixes(text) == [count(text[:end]) for end in range(len(text) + 1)]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    parts=st.lists(
        st.text(max_size=4) | st.sampled_from([*FRAGMENTS, *"̸̣́가", "<|endoftext|>"])
    )
)
def test_counts_are_exact_at_truncation_points_for_arbitrary_text(
    prefixes, total, count, parts
):
    text = "".join(parts)
    counts = prefixes(text)
    assert len(counts) == len(text) + 1 and counts[-1] == total(text) == count(text)
    assert all(
        counts[end] == count(text[:end])
        for end in range(len(text))
        if counts[end + 1] != counts[end]
    )


def test_counts_stay_exact_after_transition_table_reset(prefixes, count, monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_STATES", 40)
    text = random_text(7, 150)
    assert prefixes(text) == [count(text[:end]) for end in range(len(text) + 1)]


def test_counts_and_truncation_handle_edge_cases(spark, count):
    rows = [(1, "An unbelievable story"), (2, "a<|endoftext|>b <|ENDOFTEXT|>")]
    rows = with_edge_case_rows([*rows, (3, random_text(1, 30_000)), (4, "ab" * 50_000)])
    counts_df = with_token_counts(with_prefix_counts(documents(spark, rows)))
    actual = counts_df.collect()
    assert_rows_pass_through(actual, rows)
    assert all(
        row.prefix_tokens[-1] == row.n_tokens == count(row.text) for row in actual
    )

    truncated = truncate_to_budget(
        with_prefix_counts(documents(spark, rows)), 2
    ).collect()
    assert all(row.prefix_tokens[-1] == count(row.text) <= 2 for row in truncated)
    assert {(1, "An unbelievable "), (2, "a<|endoftext|>"), (9000, None)} <= {
        (row.doc_id, row.text) for row in truncated
    }


def test_token_ids_match_tokenizer_on_edge_cases(spark, tokenizer):
    rows = with_edge_case_rows(
        [
            (1, "An unbelievable story"),
            (2, "a<|endoftext|>b"),
            (3, random_text(1, 30_000)),
        ]
    )
    actual = with_token_ids(documents(spark, rows)).collect()
    assert_rows_pass_through(actual, rows)
    assert all(
        row.token_ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        for row in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert with_prefix_counts(documents(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        with_prefix_counts(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        )


def test_query_matches_tokenizer_on_sample_data(spark, sample_dir, count):
    texts = {row[0]: row[1] for row in sample_rows(sample_dir)}
    actual = queries.token_counts(spark, sample_dir).collect()
    assert len(actual) == len(texts) and any(row.over_limit for row in actual)
    for row in actual:
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            count(text),
            row.n_tokens > 2048,
        )
        if row.over_limit:
            assert (
                row.fit_tokens
                == count(text[: row.fit_chars])
                <= 2048
                < count(text[: row.fit_chars + 1])
            )
