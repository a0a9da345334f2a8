"""Exact substring deduplication using a distributed suffix sort.

Shuffling one suffix per byte would inflate the corpus a hundredfold, so suffixes are grouped into segments. Each window
of ``min_bytes`` bytes selects a content-defined anchor: the substring of a third of its length with the lowest hash
(winnowing; Schleimer, Wilkerson and Aiken, 2003). A segment is a run of windows that select the same anchor position.
Equal windows have equal anchors, so a segment with a unique anchor contains no repeat and need not be sorted. The
remaining segments go through three sort passes:

1. The first suffix of each segment is sorted on the full segment length. If those bytes occur earlier, so do all of
   the segment's windows, and it cannot hold the first occurrence of any of them.
2. Near repeat boundaries, distinct segments still share an anchor. They are split into shorter segments with longer
   anchors, which are processed the same way.
3. For segments that are still unresolved, every suffix is sorted.

Before the first shuffle, each text's segments are sorted and deduplicated locally, keeping the first occurrence.
Hashes only select candidates for sorting. Every removal is decided by the multikey quicksort, which compares bytes.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from claimloom.llm.documents import (
    CHUNK_BYTES,
    DOCUMENT_KEY,
    to_list_array,
    join_results,
    document_key,
    let,
    alias_columns,
    text_bytes,
    with_text_results,
)
from claimloom.llm.jobs import stored
from claimloom.llm.spans import slice_bytes, merge_spans, coalesce_spans, remove_spans
from claimloom.llm.suffix_sort import find_repeated_suffixes, sort_suffixes, span_ranks
from claimloom.llm.words import MULTIPLIER, uint64_windows, hash_spans
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize

# Segment schema: ``anchor`` is the anchor's hash and ``lead`` is its byte offset from ``start``.
_STRETCH = "start int, end int, lead int, anchor long"
# Periodic text yields one segment per byte, so local repeats are removed in batches of at most this many chunks.
_LOT_SLABS = 10


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, bucket_rows: int = 100_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    The earlier occurrence may be in an earlier document or at a lower offset in the same one, even if the two overlap.
    Substrings are matched against the original input and never cross document boundaries, so a text shorter than
    ``min_bytes`` is unchanged.

    Adds ``removed_spans``, the maximal runs of removed bytes, and ``kept_bytes``, which is binary because a removal may
    split a multi-byte character. Each task sorts about ``bucket_rows`` suffixes, using about 1 KB of memory per suffix.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = coalesce_spans(result["spans"])
        return {"removed_spans": spans, "kept_bytes": remove_spans(spans)}

    texts = docs.select(*alias_columns(document_key()), "text").filter(
        octet_length("text") >= min_bytes
    )
    return join_results(
        docs,
        document_key(),
        _repeated_spans(texts, min_bytes, bucket_rows),
        build_output_columns,
    )


@stored
def _repeated_spans(texts: DataFrame, min_bytes: int, bucket_rows: int) -> DataFrame:
    candidates = _candidate_stretches(texts, min_bytes)
    segments = _sorted(_extract_segment_bytes(texts, candidates), bucket_rows)
    subsegments = _sorted(
        _filter_shared_anchors(_subdivide_segments(_undecided(segments), min_bytes)),
        bucket_rows,
    )
    suffixes = _sorted(
        _explode_suffixes(_undecided(subsegments), min_bytes), bucket_rows
    )

    spans = candidates.select(*DOCUMENT_KEY, inline("echoes"))
    for sorted_df in (segments, subsegments, suffixes):
        spans = spans.union(
            find_repeated_suffixes(sorted_df).select(*DOCUMENT_KEY, "start", "end")
        )
    return spans.groupBy(*DOCUMENT_KEY).agg(
        merge_spans(collect_list("start"), collect_list("end")).alias("spans")
    )


@stored
def _candidate_stretches(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's segments to sort (``stretches``) and spans that repeat its own segments (``echoes``)."""
    schema = (
        f"stretches array<struct<{_STRETCH}>>, echoes array<struct<start int, end int>>"
    )
    segmented = materialize(
        with_text_results(
            texts, schema, lambda: partial(_segment_texts, min_bytes)
        ).drop("text")
    )
    candidate_segments = _filter_shared_anchors(
        segmented.select(*DOCUMENT_KEY, inline("stretches"))
    )
    return (
        candidate_segments.select(
            *DOCUMENT_KEY, struct("start", "end", "lead", "anchor").alias("stretch")
        )
        .unionByName(
            segmented.select(*DOCUMENT_KEY, explode("echoes").alias("echo")),
            allowMissingColumns=True,
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_set("stretch")).alias("stretches"),
            collect_set("echo").alias("echoes"),
        )
    )


def _filter_shared_anchors(stretches: DataFrame) -> DataFrame:
    shared_anchors = (
        stretches.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return lookup_join(stretches, shared_anchors, "anchor", "left_semi")


@stored
def _undecided(stretches: DataFrame) -> DataFrame:
    return _filter_shared_anchors(stretches.filter("NOT repeated"))


@stored
def _sorted(suffixes: DataFrame, bucket_rows: int) -> DataFrame:
    sorted_df = sort_suffixes(materialize(suffixes), bucket_rows)
    return sorted_df.withColumn("leading", when(~col("repeated"), col("leading")))


def _subdivide_segments(stretches: DataFrame, min_bytes: int) -> DataFrame:
    """Split segments at fixed offsets from the anchor. Each new anchor hashes the bytes common to its range of windows."""
    windows_per_subsegment = max(1, min_bytes // 12)
    subsegment_indices = expr(
        f"sequence((start + lead - end + {min_bytes}) div {windows_per_subsegment}, lead div {windows_per_subsegment})"
    )
    last_offset = expr(f"int(lead - {windows_per_subsegment} * number)")
    first_offset = last_offset - windows_per_subsegment + 1
    anchor_hash = xxhash64(
        "number", slice_bytes(col("leading"), last_offset, first_offset + min_bytes)
    ).alias("anchor")
    columns = _subsegment_columns(
        greatest(first_offset, lit(0)),
        least(last_offset + min_bytes, length("leading")),
    )
    return stretches.withColumn("number", explode(subsegment_indices)).select(
        *columns, anchor_hash
    )


def _explode_suffixes(stretches: DataFrame, min_bytes: int) -> DataFrame:
    offsets = explode(sequence(lit(0), length("leading") - min_bytes))
    return stretches.withColumn("skip", offsets).select(
        *_subsegment_columns(col("skip"), col("skip") + min_bytes)
    )


def _subsegment_columns(start: Column, end: Column) -> list[Column]:
    """Return the columns of the subsegment between two offsets relative to the segment start."""
    segment_start = col("start")
    leading = slice_bytes(col("leading"), start, end)
    return [
        *map(col, DOCUMENT_KEY),
        *alias_columns(
            {
                "start": segment_start + start,
                "end": segment_start + end,
                "leading": leading,
            }
        ),
    ]


def _extract_segment_bytes(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    def attach_bytes(data: Column) -> Column:
        return transform(
            "stretches",
            lambda segment: segment.withField(
                "leading", slice_bytes(data, segment["start"], segment["end"])
            ),
        )

    return (
        texts.dropDuplicates(DOCUMENT_KEY)
        .join(candidates, DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, inline(let(text_bytes(), attach_bytes)))
    )


def _segment_texts(min_bytes: int, texts: list[bytes]) -> list[pa.Array]:
    """Return each text's distinct segments and the spans of its local repeats, which are common in periodic text."""
    data = b"".join(texts)
    byte_windows = uint64_windows(data, ">")
    text_offsets = np.cumsum([0, *map(len, texts)])
    chunk_offsets = range(0, len(data) - min_bytes + 1, CHUNK_BYTES // 16)

    def segment_batch(offsets: range) -> tuple[np.ndarray, np.ndarray]:
        return _split_local_repeats(
            byte_windows,
            [
                _segment_chunk(
                    data, text_offsets, offset, chunk_offsets.step, min_bytes
                )
                for offset in offsets
            ],
        )

    batch_segments, batch_repeats = zip(
        *(
            segment_batch(chunk_offsets[i : i + _LOT_SLABS])
            for i in range(0, len(chunk_offsets), _LOT_SLABS)
        )
    )
    segments, cross_batch_repeats = _split_local_repeats(byte_windows, batch_segments)
    repeats = np.concatenate([*batch_repeats, cross_batch_repeats], axis=1)

    def group_by_text(spans: np.ndarray, extra_names: list[str]) -> pa.Array:
        text_ids, starts, ends, *extra_fields = spans
        fields = [
            starts - text_offsets[text_ids],
            ends - text_offsets[text_ids],
            *extra_fields,
        ]
        return to_list_array(
            text_ids,
            pa.StructArray.from_arrays(fields, ["start", "end", *extra_names]),
            len(texts),
        )

    return [
        group_by_text(segments, ["lead", "anchor"]),
        group_by_text(repeats[:, np.argsort(repeats[0])], []),
    ]


def _split_local_repeats(
    byte_windows: np.ndarray, segment_arrays: Sequence
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate segments that share an anchor within a text. Return first occurrences and merged duplicate spans."""
    segments = np.concatenate(segment_arrays, axis=1)
    text_ids, starts, ends, _, anchors = segments
    _, group_ids, counts = np.unique(
        anchors + text_ids, return_inverse=True, return_counts=True
    )
    is_repeat = counts[group_ids] > 1
    candidates = np.flatnonzero(is_repeat)
    ranks = span_ranks(byte_windows, starts[candidates], ends[candidates])
    is_repeat[
        candidates[np.unique(text_ids[candidates] << 32 | ranks, return_index=True)[1]]
    ] = False
    # A text's first segment is never a local repeat, so runs of repeats cannot cross text boundaries.
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeat, prepend=False, append=False)).reshape(-1, 2).T
    )
    return segments[:, ~is_repeat], np.stack(
        [text_ids[run_starts], starts[run_starts], ends[run_ends - 1]]
    )


def _segment_chunk(
    data: bytes, text_offsets: np.ndarray, offset: int, num_windows: int, min_bytes: int
) -> list[np.ndarray]:
    """Return the text index and fields of each segment in a chunk of ``data`` small enough to fit in the CPU cache."""
    chunk = data[offset : offset + num_windows + min_bytes - 1]
    anchor_bytes = max(1, min_bytes // 3)
    anchor_offsets = _anchor_offsets(chunk, min_bytes, anchor_bytes)

    # Also split segments at the start of each text and at the first window that extends past its end.
    is_boundary = np.diff(anchor_offsets, prepend=-1, append=-1) != 0
    text_bounds = np.concatenate([text_offsets, text_offsets - min_bytes + 1]) - offset
    is_boundary[
        text_bounds[(text_bounds >= 0) & (text_bounds < len(anchor_offsets))]
    ] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1] + offset
    ends = bounds[1:] + offset + min_bytes - 1
    anchor_starts = anchor_offsets[bounds[:-1]]
    text_ids = np.searchsorted(text_offsets, starts, side="right") - 1
    anchors = hash_spans(chunk, anchor_starts, anchor_starts + anchor_bytes).view(
        np.int64
    )
    within_text = ends <= text_offsets[text_ids + 1]
    return [
        field[within_text]
        for field in (text_ids, starts, ends, anchor_starts - bounds[:-1], anchors)
    ]


def _anchor_offsets(data: bytes, min_bytes: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's anchor offset: the leftmost position whose leading bytes have the minimum hash."""
    num_positions = len(data) - anchor_bytes + 1
    min_keys = (
        uint64_windows(data)[:num_positions] << 64 - 8 * min(anchor_bytes, 8)
    ) * MULTIPLIER
    min_keys &= 0xFFFFFFFF << 32
    min_keys |= np.arange(num_positions, dtype=np.uint64)
    covered = 1
    positions_per_window = min_bytes - anchor_bytes + 1
    while covered < positions_per_window:
        step = min(covered, positions_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    return (min_keys & 0xFFFFFFFF).view(np.int64)
