"""Vectorised word splitting and hashing for batches of texts."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"
# Longer texts are processed in slabs of about this size to keep intermediate arrays small.
SLAB_BYTES = 1 << 20
# 2**64 divided by the golden ratio: the standard odd multiplier for Fibonacci hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hashing is vectorised for spans up to this many bytes. Longer spans are rare and are hashed individually.
_SHORT_SPAN = 40
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_classes(punctuation: int) -> bytes:
    """Build a lookup table for ``split_words``: 0 for whitespace, 1 for alphanumeric and non-ASCII bytes."""
    return bytes(
        (
            0
            if byte in WHITE_SPACE
            else 1 if byte > 127 or chr(byte).isalnum() else punctuation
        )
        for byte in range(256)
    )


BETWEEN_SPACES = build_byte_classes(punctuation=1)
WITHOUT_PUNCTUATION = build_byte_classes(punctuation=0)
PUNCTUATION_APART = build_byte_classes(punctuation=2)


class Words(NamedTuple):
    """Word spans: word ``i`` is ``data[starts[i]:ends[i]]``, in the text that starts at ``origins[owners[i]]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    origins: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=len(self.origins))


def split_words(texts: list[bytes], byte_classes: bytes, lower: bool = True) -> Words:
    """Split texts into words, i.e. runs of bytes of the same non-zero class. ``lower`` lower-cases ASCII only."""
    data = b" ".join([b"", *texts, b""])
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    word_runs = np.flatnonzero(classes[boundaries])
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    return Words(
        data.lower() if lower else data, starts, ends, text_indices, text_offsets[:-1]
    )


def slabs(
    text: bytes, size: int = SLAB_BYTES, before: bytes = WHITE_SPACE
) -> Iterator[bytes]:
    """Yield slices of about ``size`` bytes, splitting only immediately before one of the bytes in ``before``."""
    delimiter = re.compile(b"[%s]" % re.escape(before))
    start = 0
    while match := delimiter.search(text, start + size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def word_hashes(
    texts: list[bytes], byte_classes: bytes, lower: bool = True
) -> list[np.ndarray]:
    """Return an array of word hashes for each text."""
    words = split_words(
        [text if len(text) <= SLAB_BYTES else b"" for text in texts],
        byte_classes,
        lower,
    )
    hashes = np.split(words.hashes(), np.cumsum(words.counts())[:-1])
    for index, text in enumerate(texts):
        if len(text) > SLAB_BYTES:
            hashes[index] = np.concatenate(
                [
                    split_words([slab], byte_classes, lower).hashes()
                    for slab in slabs(text)
                ]
            )
    return hashes


def uint64_windows(data: bytes, order: str = "<") -> np.ndarray:
    """Return the 8-byte window at each offset as a uint64, zero-padded past the end of the data."""
    return np.ndarray(len(data) + 1, f"{order}u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that maps similar inputs to dissimilar outputs."""
    mixed = values * MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span ``data[start:end]``."""
    blocks = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * MULTIPLIER
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (blocks[starts[pending] + offset] & _LOW_BYTES[np.minimum(remaining, 8)])
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxh64_intdigest(data[starts[span] : ends[span]])
    return hashes


def ngram_hashes(
    symbols: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield n and the hashes of all n-grams for each n up to ``max_length``. The high bits are the best mixed."""
    hashes = np.zeros(len(symbols) + 1, np.uint64)
    for length in range(1, max_length + 1):
        hashes = hashes[:-1] + symbols[length - 1 :]
        hashes *= MULTIPLIER
        yield length, hashes


def shingle_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return the hashes of all n-grams of exactly ``length`` symbols."""
    hashes = np.zeros(max(len(symbols) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= MULTIPLIER
    return hashes


def same_text_mask(text_indices: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the n-grams of this length that do not cross a text boundary."""
    end_text_indices = text_indices[length - 1 :]
    return text_indices[: len(end_text_indices)] == end_text_indices


class SparseCounts(NamedTuple):
    """A sparse text-by-hash-bucket count matrix in coordinate (COO) format, sorted by text and then bucket."""

    owners: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def count_buckets(
    features: list[tuple[np.ndarray, np.ndarray]], bits: int
) -> SparseCounts:
    """Count features, given as ``(text_indices, hashes)`` pairs, in ``2 ** bits`` buckets per text."""
    keys = np.concatenate(
        [
            text_indices << bits | (hashes >> 64 - bits).view(np.int64)
            for text_indices, hashes in features
        ]
    )
    # Downcast first, as smaller integer types sort much faster.
    keys, counts = np.unique(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), return_counts=True
    )
    keys = keys.astype(np.int64)
    return SparseCounts(keys >> bits, keys & (1 << bits) - 1, counts)


def add_counts(one: SparseCounts, other: SparseCounts, bits: int) -> SparseCounts:
    text_indices, buckets, counts = map(np.concatenate, zip(one, other))
    keys, inverse = np.unique(text_indices << bits | buckets, return_inverse=True)
    return SparseCounts(
        keys >> bits,
        keys & (1 << bits) - 1,
        np.bincount(inverse, counts).astype(np.int64),
    )


def text_indices_between(offsets: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return the text index of each position in ``[start, end)``, for concatenated texts delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, start, end)))


def ngram_features(
    symbols: np.ndarray, text_indices: np.ndarray, max_length: int, overlap: int = 0
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the text indices and hashes of all n-grams up to ``max_length`` that lie within a single text.

    The first ``overlap`` symbols repeat the previous slab's tail. N-grams ending there belong to it and are skipped.
    """
    features = []
    for length, hashes in ngram_hashes(symbols, max_length):
        is_valid = same_text_mask(text_indices, length)
        is_valid[: max(overlap - length + 1, 0)] = False
        features.append((text_indices[: len(hashes)][is_valid], hashes[is_valid]))
    return features


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, for consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def first_occurrences_mask(
    sorted_values: np.ndarray, max_occurrences: int = 1
) -> np.ndarray:
    """Return a mask selecting the first ``max_occurrences`` entries for each value in a sorted array."""
    mask = np.ones(len(sorted_values), bool)
    mask[max_occurrences:] = (
        sorted_values[max_occurrences:] != sorted_values[:-max_occurrences]
    )
    return mask
