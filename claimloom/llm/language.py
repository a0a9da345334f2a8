"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled documents, pre-aggregating within each task before the shuffle. The model
is a matrix of log-probabilities, languages by hash buckets, whose size does not depend on the corpus.

Naive Bayes only ranks the known languages and is overconfident on long texts, even those in an unknown language. The
score therefore also accounts for coverage: how many of a text's longest n-grams are common in the predicted language.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from claimloom.llm.documents import text_bytes, text_chunks, with_text_results
from claimloom.llm.jobs import ship_library
from claimloom.llm.words import count_buckets, ngram_features, text_indices_between

UNDETERMINED = "und"
_SPACE = ord(" ")
_SLAB_CHARACTERS = 1 << 18
# A language's rarest n-grams, making up this fraction of its occurrences, are not considered common.
_RARE_SHARE = 0.03
# Names, quotations and boilerplate lower coverage in any language, so this fraction of the expected coverage is
# enough for a full score.
_ENOUGH_OF_USUAL = 0.5


class LanguageModel(NamedTuple):
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    # Per language: a mask of the common buckets, and their expected coverage of an unseen text's longest n-grams.
    common: np.ndarray
    usual_shares: np.ndarray
    longest_ngram: int
    bucket_bits: int


def train_language_model(
    docs: DataFrame,
    longest_ngram: int = 3,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
    max_languages: int = 250,
) -> LanguageModel:
    """Train on every row with a non-null ``lang`` and at least one letter in ``text``. Rows are not deduplicated.

    The model takes ``5 * 2 ** bucket_bits`` bytes per language. To keep it small enough to broadcast, more than
    ``max_languages`` distinct labels raise ``ValueError``.
    """
    ship_library(docs.sparkSession)
    examples = docs.select(
        col("lang").cast("string").alias("lang"), text_bytes().alias("text")
    ).dropna()
    if examples.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"The documents have more than {max_languages} different values of lang"
        )
    counts = examples.mapInArrow(
        partial(_count_ngrams, longest_ngram, bucket_bits),
        "lang string, bucket long, count long",
    )
    totals = (
        counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    table = np.zeros((len(languages), (1 << bucket_bits) + 1), np.float32)
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    table[lang_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    doc_counts, matrix = table[:, -1], table[:, :-1]
    # N-grams unseen in training carry no information about any language, so their weight stays 0.
    seen_mask = matrix.any(axis=0)
    common_mask = np.zeros(matrix.shape, bool)
    expected_coverage = np.zeros(len(languages))
    for lang_index, row in enumerate(matrix):
        sorted_counts = np.sort(row).astype(float)
        total = sorted_counts.sum()
        min_count = sorted_counts[
            np.searchsorted(sorted_counts.cumsum(), _RARE_SHARE * total)
        ]
        common_mask[lang_index] = row >= min_count
        # Good-Turing: singletons estimate the unseen mass (Good, 1953). At worst, all of it is in the longest n-grams.
        expected_coverage[lang_index] = (
            1
            - longest_ngram
            * sorted_counts[sorted_counts < max(min_count, 2)].sum()
            / total
        )
        smoothed = row[seen_mask].astype(float) + smoothing
        row[seen_mask] = np.log(smoothed / smoothed.sum())
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        languages,
        log_priors,
        matrix,
        common_mask,
        expected_coverage,
        longest_ngram,
        bucket_bits,
    )


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the most likely language, with ties broken by name), its ``probability`` and a ``score``.

    The score is the probability, scaled down proportionally when n-gram coverage is far below what is expected for
    that language. It is therefore near 0 for noise and for scripts not seen in training.

    Null texts and texts without letters get ``UNDETERMINED`` and 0, as do all texts if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, probability double, score double"
    return with_text_results(
        docs, schema, lambda: partial(_predict, broadcast_model.value)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows, unchanged, whose language is identified with a score of at least ``min_score``.

    A model with no languages cannot filter by language, so every row whose text contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = with_languages(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _count_ngrams(
    longest_ngram: int, bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra trailing bucket holds the document count."""
    totals = defaultdict(partial(np.zeros, (1 << bucket_bits) + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                normalized, has_letter = _normalize_texts(texts)
                totals[language][-1] += has_letter.sum()
                for features in _chunk_features(normalized, longest_ngram):
                    buckets = (
                        np.concatenate([hashes for _, hashes in features])
                        >> 64 - bucket_bits
                    ).view(np.int64)
                    totals[language][:-1] += np.bincount(
                        buckets, minlength=1 << bucket_bits
                    )
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": counts[nonzero],
            }
        )


def _predict(
    model: LanguageModel, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    labels, (probabilities, scores) = np.full(
        len(texts), UNDETERMINED, object
    ), np.zeros((2, len(texts)))
    normalized, has_letter = _normalize_texts(texts)
    if not model.languages or not normalized:
        return labels, probabilities, scores
    log_joint, common_counts = np.zeros((2, len(model.languages), len(normalized)))
    ngram_counts = np.zeros(len(normalized))
    sum_per_text = partial(np.bincount, minlength=len(normalized))
    for features in _chunk_features(normalized, model.longest_ngram):
        for feature in features:
            text_indices, buckets, counts = count_buckets([feature], model.bucket_bits)
            log_joint += [
                sum_per_text(text_indices, row[buckets] * counts)
                for row in model.log_probabilities
            ]
            if feature is features[-1]:
                common_counts += [
                    sum_per_text(text_indices, row[buckets] * counts)
                    for row in model.common
                ]
                ngram_counts += sum_per_text(text_indices, counts)
    log_joint += model.log_priors[:, None]
    best = log_joint.argmax(axis=0)
    n_common = common_counts[best, np.arange(len(best))]
    n_required = _ENOUGH_OF_USUAL * model.usual_shares[best] * ngram_counts
    labels[has_letter] = np.array(model.languages, object)[best]
    probabilities[has_letter] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
        axis=0
    )
    # Add-one smoothing keeps very short texts from being penalized by chance.
    scores[has_letter] = (n_common + 1) / (np.maximum(n_common, n_required) + 1)
    return labels, probabilities, scores * probabilities


def _normalize_texts(texts: list[bytes]) -> tuple[list[str], np.ndarray]:
    """Return the decoded, space-padded texts that contain a letter, and a mask of their positions in the input."""
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    has_letter = np.array([any(map(str.isalpha, text)) for text in padded])
    return list(compress(padded, has_letter)), has_letter


def _chunk_features(
    normalized: list[str], longest_ngram: int
) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Yield n-gram features per chunk of characters, treating texts as lowercase words separated by single spaces."""
    joined = "".join(normalized)
    offsets = np.cumsum([0, *map(len, normalized)])
    symbols = np.empty(0, np.uint64)
    text_indices = np.empty(0, np.int64)
    for start in range(0, len(joined), _SLAB_CHARACTERS):
        end = start + _SLAB_CHARACTERS
        overlap = min(len(symbols), longest_ngram)
        code_points = np.frombuffer(joined[start:end].encode("utf-32-le"), "<u4")
        symbols = np.concatenate(
            [symbols[-longest_ngram:], _case_fold_table().take(code_points)]
        )
        text_indices = np.concatenate(
            [text_indices[-longest_ngram:], text_indices_between(offsets, start, end)]
        )
        keep_mask = np.append(
            True,
            (symbols[1:] != _SPACE)
            | (symbols[:-1] != _SPACE)
            | (text_indices[1:] != text_indices[:-1]),
        )
        symbols = symbols[keep_mask]
        text_indices = text_indices[keep_mask]
        yield ngram_features(symbols, text_indices, longest_ngram, overlap)


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint64)
    # Unicode has letters only in its first four planes.
    for code_point in range(4 << 16):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table
