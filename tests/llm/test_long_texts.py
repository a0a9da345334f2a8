"""Tests that very long texts use bounded memory and that results do not depend on slab boundaries."""

import os
import tracemalloc
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from claimloom.llm import (
    classifier,
    jaccard,
    language,
    outliers,
    simhash,
    tokens,
    words,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text


@pytest.fixture(scope="module")
def per_chunk():
    """Map each operator name to the function it applies to a chunk of texts in a Python worker."""
    rng = np.random.default_rng(1)
    log_likelihoods = -rng.integers(1, 9, (2, 1 << 12)).astype(np.float32) / 4096
    language_model = language.LanguageModel(
        ["aa", "bb"],
        np.zeros(2),
        log_likelihoods,
        log_likelihoods > -0.001,
        np.ones(2),
        3,
        12,
    )
    counter = tokens.PrefixCounter(
        Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER).read_text()
    )
    quality_model = classifier.QualityModel(
        rng.normal(size=1 << 18), classifier.TrainingConfig()
    )
    return {
        "statistics": outliers._chunk_statistics,
        "fingerprints": partial(simhash._compute_fingerprints, 3),
        "languages": partial(language._predict, language_model),
        "quality": partial(classifier._score_texts, quality_model),
        "tokens": counter.prefix_counts,
        "shingles": partial(
            jaccard._compute_signatures, jaccard._JaccardConfig(4, 85, 1)
        ),
    }


OPERATORS = ["statistics", "fingerprints", "languages", "quality", "tokens", "shingles"]


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_independent_of_slab_boundaries(per_chunk, monkeypatch, name):
    lines = [
        f"{random_text(seed % 20, 12, 'abÉ漢')}  it's so so, \t é 7"
        for seed in range(30)
    ]
    texts = [
        text.encode()
        for text in (
            "\n".join(lines),
            *filter(None, EDGE_CASE_TEXTS),
            "",
            "a" + " " * 50 + "b",
            lines[0],
        )
    ]

    def run_operator():
        return [
            part.to_pylist() if hasattr(part, "to_pylist") else list(part)
            for part in per_chunk[name](texts)
        ]

    expected = run_operator()
    monkeypatch.setattr(words.slabs, "__defaults__", (8, words.WHITE_SPACE))
    slab_size_attrs = {
        words: "SLAB_BYTES",
        tokens: "_SLAB_BYTES",
        language: "_SLAB_CHARACTERS",
        classifier: "_SLAB_WORDS",
    }
    for module, attr in slab_size_attrs.items():
        monkeypatch.setattr(module, attr, 8)
    assert run_operator() == expected


@pytest.mark.parametrize("name", OPERATORS)
def test_20mb_text_uses_under_200mb_extra_memory(per_chunk, name):
    text = (random_text(1, 80_000) + "\n").encode() * 42
    tracemalloc.start()
    try:
        list(per_chunk[name]([b"short", text]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(text) > 20e6 and peak_bytes < 200e6
