"""Exact token counts for texts and all their prefixes, using byte-pair encoding (BPE) with an end-of-word suffix.

A single pass of the recurrence in ``bpe`` yields the count for every prefix. Once the counts are stored, token budget
checks and truncation are array lookups in Spark and need no re-encoding.
"""

import json
import os
import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    left,
    reverse,
    size,
    transform,
    when,
)
from tokenizers import Tokenizer

from claimloom.llm.bpe import PrefixRecurrence
from claimloom.llm.documents import with_text_results
from claimloom.llm.words import slabs
from claimloom.sources.files import FileSystem

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# The recurrence uses about 70 bytes of memory per byte of text in a slab.
_SLAB_BYTES = 600_000
# Required tokenizer preprocessing. Pre-tokens are contractions, runs of letters, single digits and other runs.
_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Character classes. Irregular characters may be normalised or split differently depending on context.
_UNSEEN, _SPACE, _LETTER, _DIGIT, _OTHER, _IRREGULAR = range(6)


def with_prefix_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``prefix_tokens``, whose element ``i`` is the number of tokens in the first ``i`` characters of the text.

    Null or empty text yields ``[0]``. No BOS or EOS tokens are added. A special token such as ``<|endoftext|>`` counts
    as one token. It is indivisible, as is a letter with the accents that normalisation composes with it: positions
    inside such a unit get the count at the end of the unit.

    ``tokenizer_path`` points to a ``tokenizers`` file and defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    Raises ``ValueError`` unless it is a lower-casing byte-level BPE with an end-of-word suffix.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_path)
    return with_text_results(
        docs,
        "prefix_tokens array<int>",
        lambda: tokenizer_bc.value.counter.prefix_counts,
    )


def with_token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add only ``n_tokens``, the token count of the full text."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_path)
    return with_text_results(
        docs, "n_tokens long", lambda: tokenizer_bc.value.counter.totals
    )


def with_token_ids(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``token_ids``, the tokens counted by ``with_token_counts``. Null or empty text yields an empty array."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_path)
    return with_text_results(
        docs, "token_ids array<int>", lambda: tokenizer_bc.value.token_ids
    )


def total_tokens(prefix_tokens: Column) -> Column:
    return element_at(prefix_tokens, -1).cast("long")


def longest_prefix_within(prefix_tokens: Column, budget: int) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens."""
    if budget < 0:
        raise ValueError("A token budget cannot be negative")
    pos_from_end = array_position(
        reverse(transform(prefix_tokens, lambda count: count <= budget)), True
    )
    return (
        size(prefix_tokens)
        - when(total_tokens(prefix_tokens) <= budget, 1).otherwise(pos_from_end)
    ).cast("int")


def truncate_to_budget(docs: DataFrame, budget: int) -> DataFrame:
    """Truncate ``text`` and ``prefix_tokens`` to the longest prefix within the token budget. Null text stays null."""
    length = longest_prefix_within(col("prefix_tokens"), budget)
    return docs.withColumns(
        {
            "text": left("text", length),
            "prefix_tokens": F.slice("prefix_tokens", 1, length + 1),
        }
    )


@dataclass
class _TokenizerFile:
    definition: str

    @cached_property
    def counter(self) -> "PrefixCounter":
        """The cached prefix counter. Python workers reuse broadcasts, so its lookup tables persist across tasks."""
        return PrefixCounter(self.definition)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def token_ids(self, texts: list[bytes]) -> list[list[list[int]]]:
        return [
            [
                self.tokenizer.encode(
                    text.decode(errors="replace"), add_special_tokens=False
                ).ids
                for text in texts
            ]
        ]


def _broadcast_tokenizer(docs: DataFrame, path: str | None) -> Broadcast:
    path = (
        path
        or f"file://{os.path.abspath(os.path.join(os.environ['TOKENIZER_DIR'], DEFAULT_TOKENIZER))}"
    )
    definition = FileSystem(docs.sparkSession).read_text(path)
    config = json.loads(definition)
    steps = [
        *_pipeline_steps(config["normalizer"]),
        *_pipeline_steps(config["pre_tokenizer"]),
    ]
    has_expected_pipeline = [step["type"] for step in steps] == _STEPS and steps[3][
        "pattern"
    ] == {"Regex": _PIECES}
    if not has_expected_pipeline or not config["model"].get("end_of_word_suffix"):
        raise ValueError(f"{path} is not a lower-casing byte-level BPE with word ends")
    return docs.sparkSession.sparkContext.broadcast(_TokenizerFile(definition))


def _pipeline_steps(stage: dict | None) -> list[dict]:
    return (
        stage.get("normalizers") or stage.get("pretokenizers") or [stage]
        if stage
        else []
    )


class PrefixCounter:
    """Splits texts into independently encoded pre-tokens and sums the recurrence's token count deltas within them.

    Most characters are context-independent, so they are normalised and classified in one vectorised pass per chunk.
    Words with an irregular character fall back to the tokenizer library for normalisation and splitting. No rule
    crosses whitespace, so the two paths can be mixed freely.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._recurrence = PrefixRecurrence(config["model"])
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._normal = np.zeros(sys.maxunicode + 1, "<u4")
        self._kinds[[ord(token[0]) for token in ("'", *special_tokens)]] = _IRREGULAR

    def prefix_counts(self, texts: list[bytes]) -> list[pa.Array]:
        deltas, offsets = self._text_steps(texts)
        deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1], dtype=np.int32)[
            :-1
        ]
        return [
            pa.ListArray.from_arrays(offsets, deltas.cumsum(dtype=np.int32, out=deltas))
        ]

    def totals(self, texts: list[bytes]) -> list[np.ndarray]:
        deltas, offsets = self._text_steps(texts)
        return [np.add.reduceat(deltas, offsets[:-1], dtype=np.int32)]

    def _text_steps(self, texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """Return per-character count deltas and text offsets. A leading space represents each text's empty prefix."""
        offsets = list(
            accumulate(
                (1 + len(text.decode(errors="replace")) for text in texts), initial=0
            )
        )
        deltas = np.empty(offsets[-1], np.int32)
        position = 0
        for slab in slabs(b" ".join([b"", *texts]), _SLAB_BYTES):
            slab_deltas = self._slab_steps(slab.decode(errors="replace") + " ")
            deltas[position : position + len(slab_deltas)] = slab_deltas
            position += len(slab_deltas)
        return deltas, offsets

    def _slab_steps(self, text: str) -> np.ndarray:
        """Return count deltas for all but the last character. ``text`` must start and end with whitespace."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == _UNSEEN]
        ).tolist():
            self._classify(code_point)
        classes = self._kinds.take(code_points)

        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _DIGIT)) + 1
        )
        pretoken_indices = np.flatnonzero(
            (classes[boundaries] != _SPACE) & (classes[boundaries] != _IRREGULAR)
        )
        normalized = self._normal.take(code_points).tobytes().decode("utf-32-le")
        deltas = self._piece_steps(
            normalized, boundaries[pretoken_indices], boundaries[pretoken_indices + 1]
        )
        if len(irregular := np.flatnonzero(classes == _IRREGULAR)):
            spaces = np.flatnonzero(classes == _SPACE)
            word_indices = np.unique(np.searchsorted(spaces, irregular))
            get_word_deltas = cache(self._word_steps)
            for start, end in zip(
                (spaces[word_indices - 1] + 1).tolist(), spaces[word_indices].tolist()
            ):
                deltas[start:end] = get_word_deltas(text[start:end])
        return deltas[:-1]

    def _classify(self, code_point: int) -> None:
        """Classify a character using the tokenizer library, whose Unicode version may differ from Python's."""
        normalized = self._normalize(chr(code_point))
        category = unicodedata.category(chr(code_point))
        may_combine = (
            category[0] == "M" or category == "Cn" or 0x1100 <= code_point <= 0x11FF
        )
        if may_combine or len(normalized) != 1:
            self._kinds[code_point] = _IRREGULAR
            return
        count_after_letter = len(self._split("a" + normalized))
        count_doubled = len(self._split(normalized * 2))
        self._kinds[code_point] = {
            0: _SPACE,
            1: _LETTER if count_after_letter == 1 else _OTHER,
            2: _DIGIT,
        }[count_doubled]
        self._normal[code_point] = ord(normalized)

    def _piece_steps(
        self, normalized: str, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run the byte-level recurrence on the pre-tokens of normalised text and sum the deltas per character."""
        data = np.frombuffer(normalized.encode() + b" ", np.uint8)
        offsets = np.flatnonzero(data >> 6 != 2)
        counts = np.zeros(len(data) + 1, np.int32)
        self._recurrence.steps(data, offsets[starts], offsets[ends]).cumsum(
            dtype=np.int32, out=counts[1:]
        )
        return np.diff(counts.take(offsets))

    def _word_steps(self, word: str) -> np.ndarray:
        units, unit_deltas = [], []
        for index, part in enumerate(self._special.split(word)):
            if index % 2:
                units.append(part)
                unit_deltas.append(1)
            elif part:
                normalized, part_units = self._normalize(
                    part
                ), _split_normalization_units(part, self._normalize)
                deltas = self._piece_steps(
                    normalized,
                    *np.array([span for _, span in self._split(normalized)]).T,
                )
                starts = accumulate(
                    (len(self._normalize(unit)) for unit in part_units[:-1]), initial=0
                )
                units += part_units
                unit_deltas += np.add.reduceat(deltas, list(starts)).tolist()
        deltas = np.zeros(len(word), np.int32)
        deltas[list(accumulate(map(len, units[:-1]), initial=0))] = unit_deltas
        return deltas


def _split_normalization_units(word: str, normalize: Callable[[str], str]) -> list[str]:
    """Split a word into the smallest units that normalise independently: characters, or else whole graphemes."""

    def try_split(text: str, parts: list[str]) -> list[str]:
        return parts if "".join(map(normalize, parts)) == normalize(text) else [text]

    return [
        unit
        for grapheme in try_split(word, regex.findall(r"\X", word))
        for unit in try_split(grapheme, list(grapheme))
    ]
