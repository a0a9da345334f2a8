"""Distributed suffix sort for finding suffixes whose leading bytes also occur earlier.

Suffixes are range-partitioned into evenly sized buckets using sampled bounds. Each bucket is sorted with multikey
quicksort (Bentley and Sedgewick, 1997), which makes equal strings adjacent. The partition key includes the position, so
a very frequent string is spread over many buckets; comparing boundary rows then detects duplicates across buckets.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from claimloom.llm.documents import DOCUMENT_KEY
from claimloom.llm.jobs import ship_library
from claimloom.llm.words import uint64_windows

POSITION_COLUMNS = [*DOCUMENT_KEY, "start"]
# Strings are compared in seven-byte digits. The eighth byte holds the remaining length or a continuation marker.
_DIGIT_BYTES = 7
_CONTINUATION_MARKER = 8
_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * min(count, _DIGIT_BYTES)) for count in range(9)],
    np.uint64,
)


def sort_suffixes(suffixes: DataFrame, bucket_rows: int) -> DataFrame:
    """Sort suffixes by their ``leading`` bytes. The input must be materialized and unique on ``POSITION_COLUMNS``.

    Adds ``repeated``, true if an earlier row in the bucket has the same bytes, and ``at_boundary``, true for the
    earliest rows with the bucket's lowest and highest bytes. Materialize the result and pass it to
    ``find_repeated_suffixes``.
    """
    ship_library(suffixes.sparkSession)
    # Strings sort in byte order, and Spark compares them with the range bounds without copying them.
    leading = col("leading").cast("string")
    buckets = suffixes.repartitionByRange(
        max(1, math.ceil(suffixes.count() / bucket_rows)), leading, *POSITION_COLUMNS
    )
    input_schema = ", ".join(f"`{name}` {dtype}" for name, dtype in suffixes.dtypes)
    return buckets.mapInArrow(
        _sort_bucket, f"{input_schema}, repeated boolean, at_boundary boolean"
    )


def find_repeated_suffixes(suffixes: DataFrame) -> DataFrame:
    """Return the sorted suffixes whose bytes occur earlier in any bucket. The window reads at most two rows per bucket."""
    occurrence = row_number().over(
        Window.partitionBy("leading").orderBy(*POSITION_COLUMNS)
    )
    boundary_rows = suffixes.filter("at_boundary").withColumn(
        "repeated", occurrence > 1
    )
    return suffixes.unionByName(boundary_rows).filter("repeated")


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    bucket = pa.concat_batches(batches)
    batches.clear()
    ranks = multikey_ranks(bucket["leading"])
    order = np.lexsort(
        [*(bucket[name].to_numpy() for name in reversed(POSITION_COLUMNS)), ranks]
    )
    ranks = ranks[order]
    repeated = ranks != np.arange(len(ranks))
    at_boundary = ~repeated & ((ranks == 0) | (ranks == ranks[-1]))
    bucket = bucket.take(order).append_column("repeated", pa.array(repeated))
    yield from pa.table(
        bucket.append_column("at_boundary", pa.array(at_boundary))
    ).to_batches(10_000)


def multikey_ranks(strings: pa.Array) -> np.ndarray:
    """Return each byte string's rank: the number of strings that sort strictly before it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return span_ranks(uint64_windows(data.to_pybytes(), ">"), offsets[:-1], offsets[1:])


def span_ranks(
    byte_windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Rank possibly overlapping spans of one text by their bytes, given the text's big-endian ``uint64_windows``.

    Each partition is split three ways on one digit of a random pivot, and only the subpartition equal to the pivot
    advances to the next digit. All partitions at the same recursion depth are split together using vectorized operations.
    """
    cursors = starts.copy()

    def read_next_digits(rows: np.ndarray) -> np.ndarray:
        offsets = cursors[rows]
        remaining_bytes = np.minimum(ends[rows] - offsets, _CONTINUATION_MARKER)
        cursors[rows] = offsets + _DIGIT_BYTES
        return byte_windows[offsets] & _HIGH_BYTE_MASKS[
            remaining_bytes
        ] | remaining_bytes.view(np.uint64)

    ranks = np.zeros(len(starts), np.int64)
    rows = np.random.default_rng(0).permutation(len(starts))
    digits = read_next_digits(rows)
    partition_ids = np.zeros(len(rows), np.int64)
    partition_ranks = np.zeros(1, np.int64)
    while len(rows):
        pivots = np.zeros(len(partition_ranks), np.uint64)
        pivots[partition_ids] = digits
        row_pivots = pivots[partition_ids]
        equals_pivot = digits == row_pivots
        subpartition_ids = 3 * partition_ids + equals_pivot + 2 * (digits > row_pivots)
        sizes = np.bincount(subpartition_ids, minlength=3 * len(pivots)).reshape(-1, 3)
        subpartition_ranks = (
            partition_ranks[:, None] + sizes.cumsum(axis=1) - sizes
        ).ravel()
        needs_sort = sizes > 1
        needs_sort[:, 1] &= pivots & 0xFF == _CONTINUATION_MARKER
        needs_sort = needs_sort.ravel()

        is_active = needs_sort[subpartition_ids]
        if not is_active.all():
            ranks[rows[~is_active]] = subpartition_ranks[subpartition_ids[~is_active]]
            rows, digits, equals_pivot, subpartition_ids = (
                rows[is_active],
                digits[is_active],
                equals_pivot[is_active],
                subpartition_ids[is_active],
            )
        partition_ids = (needs_sort.cumsum() - 1)[subpartition_ids]
        partition_ranks = subpartition_ranks[needs_sort]
        digits[equals_pivot] = read_next_digits(rows[equals_pivot])
    return ranks
