"""Per-task candidate filters for an exact Jaccard similarity join (PPJoin; Xiao, Wang, Lin and Yu, 2008).

When each set's tokens are sorted by ascending frequency, two similar sets must share a token in their prefixes. A
posting records that a line has a token in its prefix. Two postings of the same token form a candidate pair if they pass
the length filter (similar set sizes), the positional filter (enough tokens remaining in both) and the sketch filter
(small Hamming distance). None of these filters produces false negatives.

Once the vocabulary stops growing, a token's posting list grows linearly with the corpus and its candidate pairs grow
quadratically. Long lists are therefore partitioned by a second token (Wang, Li and Feng, 2012): two similar sets share
two tokens when their prefixes are extended by one, so it is enough to index each token pair of the extended prefix.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimloom.llm.documents import to_list_array
from claimloom.llm.words import first_occurrences_mask, positions_within_groups, mix64

_FIELDS = {
    "token": "int",
    "line": "long",
    "size": "int",
    "position": "int",
    "sketch": "binary",
    "scattered": "boolean",
}
_POSTING_DTYPE = np.dtype(
    [
        ("token", "<i4"),
        ("line", "<i8"),
        ("size", "<i4"),
        ("position", "<i4"),
        ("scattered", "?"),
    ]
)
# Postings are shuffled as one packed row per batch of sets and bucket, which is far cheaper than one row per posting.
PACKED_POSTINGS_SCHEMA = "bucket long, postings binary, sketches binary"
CANDIDATES_SCHEMA = ", ".join(
    [
        *map(" ".join, _FIELDS.items()),
        "partners array<long>",
        "open boolean",
        "carried boolean",
    ]
)
_BLOCK_ROWS = 20_000
_PAIRS_PER_BATCH = 50_000
_MAX_SKETCH_WORDS = 64
# The number of token pairs is quadratic in the prefix length, so larger sets index only single tokens.
_MAX_PAIRED_SIZE = 64


def ceil_multiply(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Return ``sizes * ratio``, rounded up."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def pack_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack ``counts[i]`` values into binary row ``i``. Spark copies binary in bulk, but arrays element by element."""
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(counts) * values.itemsize]), pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(values.view(np.uint8))]
    )


def _unpack_binary(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and counts encoded by ``pack_binary``."""
    column = column.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(
            data or b"", dtype, (offsets[-1] - offsets[0]) // itemsize, offsets[0]
        ),
        np.diff(offsets) // itemsize,
    )


def sketches(set_ids: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap sketch for each set, in which each token toggles one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference. Larger
    sets get wider sketches. Widths are powers of two, so a wider sketch can be XOR-folded to match a narrower one.
    """
    widths = _sketch_words(sizes)
    bit_indices = 64 * (np.cumsum(widths) - widths)[set_ids] + (
        hashes.view(np.int64) & (64 * widths - 1)[set_ids]
    )
    return pack_binary(
        np.packbits(
            np.bincount(bit_indices, minlength=64 * widths.sum()).astype(np.uint8) & 1
        ),
        8 * widths,
    )


def _sketch_words(sizes: np.ndarray) -> np.ndarray:
    return np.minimum(
        1 << np.searchsorted(48 << np.arange(7), sizes), _MAX_SKETCH_WORDS
    )


class PostingListStats(NamedTuple):
    """Precomputed posting list statistics for an array of tokens."""

    long: np.ndarray
    # Number of buckets each list is salted across. Postings are flagged ``scattered`` if there is more than one.
    parts: np.ndarray


def bundle_postings(
    buckets: int,
    threshold: Fraction,
    lists_of: Callable[[np.ndarray], PostingListStats],
    sets: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition the sets' postings into buckets by token and pack them for the shuffle.

    A set's ``prefix`` must include one extra token if that token has a long posting list.
    """
    for batch in _coalesce_batches(sets):
        set_ids, tokens, positions, salt_counts = _build_postings(
            batch, threshold, lists_of
        )
        lines = batch["line"].to_numpy()
        sizes = batch["size"].to_numpy()
        bucket_ids = (
            tokens + mix64(lines.view(np.uint64)).view(np.int64)[set_ids] % salt_counts
        ) % buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        bucket_ids = bucket_ids[order]
        set_ids = set_ids[order]
        bucket_starts = np.flatnonzero(first_occurrences_mask(bucket_ids))
        fields = [
            tokens[order],
            lines[set_ids],
            sizes[set_ids],
            positions[order],
            salt_counts[order] > 1,
        ]
        postings = pack_binary(
            np.rec.fromarrays(fields, _POSTING_DTYPE),
            np.diff(bucket_starts, append=len(bucket_ids)),
        )
        words, widths = _unpack_binary(batch["sketch"].take(set_ids), np.uint64)
        packed_sketches = pack_binary(words, np.add.reduceat(widths, bucket_starts))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_starts],
                "postings": postings,
                "sketches": packed_sketches,
            }
        )


def _build_postings(
    sets: pa.RecordBatch,
    threshold: Fraction,
    lists_of: Callable[[np.ndarray], PostingListStats],
) -> tuple[np.ndarray, ...]:
    """Return the set index, token, position and bucket count of each posting.

    A token pair is treated as one token positioned just before its second token, which gives the positional filter the
    correct bound.
    """
    tokens, prefix_lengths = _unpack_binary(sets["prefix"], np.int32)
    set_ids = np.repeat(np.arange(len(sets)), prefix_lengths)
    prefix_offsets = positions_within_groups(prefix_lengths)
    list_stats = lists_of(tokens)
    sizes = sets["size"].to_numpy().astype(np.int64)[set_ids]
    positions = sets["skipped"].to_numpy()[set_ids] + prefix_offsets
    min_overlap = ceil_multiply(sizes, threshold)
    # A set also needs single-token postings if it can match on one token, or match a set too large for pair indexing.
    needs_singles = (min_overlap < 2) | (
        sizes >= ceil_multiply(_MAX_PAIRED_SIZE + 1, threshold)
    )
    single_indices = np.flatnonzero(
        (positions <= sizes - min_overlap) & (needs_singles | ~list_stats.long)
    )

    pair_starts = np.flatnonzero(list_stats.long & (sizes <= _MAX_PAIRED_SIZE))
    pair_counts = prefix_lengths[set_ids[pair_starts]] - prefix_offsets[pair_starts] - 1
    first_indices = np.repeat(pair_starts, pair_counts)
    second_indices = first_indices + 1 + positions_within_groups(pair_counts)
    unsigned_tokens = tokens.view(np.uint32).astype(np.uint64)
    pair_tokens = (
        mix64(unsigned_tokens[first_indices] << 32 | unsigned_tokens[second_indices])
        >> 32
    ).astype(np.int32)

    token_indices = np.concatenate([single_indices, first_indices])
    positions = np.concatenate(
        [positions[single_indices], positions[second_indices] - 1]
    ).astype(np.int32)
    return (
        set_ids[token_indices],
        np.concatenate([tokens[single_indices], pair_tokens]),
        positions,
        list_stats.parts[token_indices],
    )


def unpack_postings(packed_postings: pa.Table) -> pa.RecordBatch:
    """Expand packed postings into one row per posting."""
    postings, _ = _unpack_binary(
        packed_postings["postings"].combine_chunks(), _POSTING_DTYPE
    )
    words, _ = _unpack_binary(packed_postings["sketches"].combine_chunks(), np.uint64)
    fields = {name: postings[name].copy() for name in _POSTING_DTYPE.names}
    return pa.record_batch(
        fields | {"sketch": pack_binary(words, _sketch_words(fields["size"]))}
    ).select(list(_FIELDS))


def find_initial_candidates(
    packed_postings: pa.Table, threshold: Fraction, max_candidates: int, slice_rows: int
) -> pa.Table:
    """Add ``partners``, the first ``max_candidates`` earlier candidate lines, to each posting in a bucket.

    Long posting lists are searched in slices of ``slice_rows``. A posting is flagged ``open`` if it may have more
    candidates, and ``carried`` if an open posting may need it. Postings with no candidates and neither flag are dropped.
    """
    batch = unpack_postings(packed_postings)
    line_order = np.argsort(batch["line"].to_numpy())
    sorted_keys = np.sort(
        batch["token"].to_numpy()[line_order].astype(np.int64) << 32
        | np.arange(len(batch))
    )
    batch = batch.take(line_order[sorted_keys & 0xFFFFFFFF])
    tokens = sorted_keys >> 32
    list_ids = np.cumsum(np.concatenate([[0], tokens[1:] != tokens[:-1]]))
    list_positions = positions_within_groups(np.bincount(list_ids))
    pair_batches = _candidates(
        batch, np.cumsum(list_positions % slice_rows == 0), threshold
    )
    limited_batches = [
        np.zeros((2, 0), np.int64),
        *(_take_earliest_pairs(pairs, max_candidates + 1) for pairs in pair_batches),
    ]
    pairs = _take_earliest_pairs(
        np.concatenate(limited_batches, axis=1), max_candidates + 1
    )

    is_partial_search = (list_positions >= slice_rows) | batch["scattered"].to_numpy(
        zero_copy_only=False
    )
    is_open = is_partial_search | (
        np.bincount(pairs[0], minlength=len(batch)) > max_candidates
    )
    is_carried = (np.bincount(list_ids, is_open) > 0)[list_ids]
    later, earlier = _take_earliest_pairs(pairs, max_candidates)
    batch = batch.append_column(
        "partners", to_list_array(later, batch["line"].take(earlier), len(batch))
    )
    batch = batch.append_column("open", pa.array(is_open)).append_column(
        "carried", pa.array(is_carried)
    )
    return pa.table(
        batch.filter(is_carried | (np.bincount(later, minlength=len(batch)) > 0))
    )


def all_candidates(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all (``line``, earlier ``partner``) candidates for ``open`` postings. Input must be sorted by ``tile``."""
    for batch in _align_batches_to_tiles(_coalesce_batches(batches)):
        tiles = np.unique(batch["tile"].to_numpy(), return_inverse=True)[1]
        lines = batch["line"].to_numpy()
        is_open = batch["open"].to_numpy(zero_copy_only=False)
        for pairs in _candidates(batch, tiles, threshold):
            later, earlier = lines[pairs[:, is_open[pairs[0]]]]
            yield pa.record_batch({"line": later, "partner": earlier})


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete tiles, buffering each batch's last tile because it may continue in the next batch."""
    buffer = []
    for batch in batches:
        batch = pa.concat_batches([*buffer, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        buffer = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from buffer


def _take_earliest_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Sort the (later, earlier) pairs and keep the first ``limit`` for each later posting."""
    sorted_keys = np.sort(pairs[0] << 32 | pairs[1])
    later = sorted_keys >> 32
    within_limit = np.ones(len(later), bool)
    within_limit[limit:] = later[limit:] != later[: len(later[limit:])]
    return np.stack([later[within_limit], sorted_keys[within_limit] & 0xFFFFFFFF])


def _candidates(
    batch: pa.RecordBatch, group_ids: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield bounded batches of row pairs within each group that pass all filters, with the later line first."""
    lines = batch["line"].to_numpy()
    sizes = batch["size"].to_numpy().astype(np.int64)
    remaining_tokens = sizes - batch["position"].to_numpy()
    overlap_ratio = threshold / (1 + threshold)
    sketch = _Sketches(batch["sketch"])

    # The larger set of a pair probes for the smaller one, so only a shorter prefix needs to be indexed.
    keys = group_ids << 32 | sizes
    probes = np.argsort(keys, kind="stable")
    is_indexed = (remaining_tokens >= ceil_multiply(2 * sizes, overlap_ratio))[probes]
    index = probes[is_indexed]
    # The length filter gives a lower bound on a candidate's size, and the probe's position gives an upper bound.
    max_sizes = np.maximum(
        remaining_tokens * overlap_ratio.denominator // overlap_ratio.numerator - sizes,
        0,
    )
    range_starts = np.searchsorted(
        keys[index], (group_ids << 32 | ceil_multiply(sizes, threshold))[probes]
    )
    range_ends = np.searchsorted(
        keys[index], (group_ids << 32 | max_sizes)[probes], side="right"
    )
    counts = np.maximum(
        np.minimum(range_ends, np.cumsum(is_indexed) - is_indexed) - range_starts, 0
    )

    slice_bounds = np.flatnonzero(
        np.diff(np.cumsum(counts) // _PAIRS_PER_BATCH, prepend=-1, append=-1)
    )
    for probe_slice in (slice(*bounds) for bounds in pairwise(slice_bounds)):
        larger = np.repeat(probes[probe_slice], counts[probe_slice])
        smaller = index[
            np.repeat(range_starts[probe_slice], counts[probe_slice])
            + positions_within_groups(counts[probe_slice])
        ]
        total_size = sizes[larger] + sizes[smaller]
        min_overlap = ceil_multiply(total_size, overlap_ratio)
        max_distance = total_size - 2 * min_overlap
        is_candidate = (remaining_tokens[smaller] >= min_overlap) & (
            sketch.rough_distances(larger, smaller) <= max_distance
        )
        larger = larger[is_candidate]
        smaller = smaller[is_candidate]
        max_distance = max_distance[is_candidate]
        is_candidate = (sketch.distances(larger, smaller) <= max_distance) & (
            lines[larger] != lines[smaller]
        )
        pairs = np.stack([larger[is_candidate], smaller[is_candidate]])
        yield np.where(lines[pairs[0]] > lines[pairs[1]], pairs, pairs[::-1])


class _Sketches:
    """Bitmap sketches that give lower bounds on the size of the symmetric difference between two rows' token sets."""

    def __init__(self, column: pa.Array):
        self._words, self._widths = _unpack_binary(column, np.uint64)
        self._starts = np.cumsum(self._widths) - self._widths
        self._folded = np.bitwise_xor.reduceat(self._words, self._starts)

    def rough_distances(self, larger: np.ndarray, smaller: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self._folded[larger] ^ self._folded[smaller])

    def distances(self, larger: np.ndarray, smaller: np.ndarray) -> np.ndarray:
        distances = np.zeros(len(larger), np.int64)
        width_keys = (
            self._widths[larger] * (_MAX_SKETCH_WORDS + 1) + self._widths[smaller]
        )
        for width_key in np.flatnonzero(np.bincount(width_keys)):
            pairs, (larger_width, smaller_width) = np.flatnonzero(
                width_keys == width_key
            ), divmod(width_key, _MAX_SKETCH_WORDS + 1)
            larger_words = self._words[
                np.arange(larger_width)[:, None] + self._starts[larger[pairs]]
            ].reshape(-1, smaller_width, len(pairs))
            smaller_words = self._words[
                np.arange(smaller_width)[:, None] + self._starts[smaller[pairs]]
            ]
            distances[pairs] = np.bitwise_count(
                np.bitwise_xor.reduce(larger_words) ^ smaller_words
            ).sum(axis=0)
        return distances
