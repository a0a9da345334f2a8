"""Frequent phrase mining with the two-pass SON algorithm of Savasere, Omiecinski and Navathe (1995).

Documents are hash-partitioned into shards. A globally frequent phrase must reach a proportional share of the minimum
support in at least one shard. The first pass therefore mines every shard at that lower threshold to generate
candidates, and the second pass counts all candidates exactly over the whole corpus.

The number of shards must be below the minimum support, or every phrase would be a candidate. A shard is therefore far
too large for one task, so both passes hash phrases into buckets of bounded size. The first pass shuffles only hashes,
since a collision merely adds a candidate. The second compares phrase text and keeps counts only for candidates. Each
task pre-aggregates its occurrences and packs them into one row per bucket, so common phrases do not become hot keys.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, length, lit, pmod, xxhash64

from claimloom.llm.documents import text_bytes
from claimloom.llm.jobs import ship_library, stored
from claimloom.llm.language import UNDETERMINED
from claimloom.llm.words import (
    first_occurrences_mask,
    hash_spans,
    slabs,
    split_words,
    same_text_mask,
)
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_SPACES = b" \t"
_BYTE_CLASSES = bytes(
    0 if byte in _SPACES else 2 if byte in PHRASE_DELIMITERS else 1
    for byte in range(256)
)
# A task aggregates phrases from about this many bytes of text at a time, and buffers at most eight times as much.
_BATCH_BYTES = 3 << 19
_COUNTS_SCHEMA = pa.schema({"phrase": pa.binary(), "count": pa.int64()})


@dataclass(frozen=True)
class _MiningConfig:
    longest: int
    min_count: int
    shards: int
    buckets: int

    @property
    def local_count(self) -> int:
        """Per-shard minimum support. A phrase below this in every shard cannot reach ``min_count`` overall."""
        return math.ceil(self.min_count / self.shards)


@stored
def frequent_phrases(
    docs: DataFrame,
    longest: int = 3,
    min_count: int = 10,
    shards: int = 3,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Find phrases of 1 to ``longest`` words that occur at least ``min_count`` times within a ``lang``.

    Texts are split into segments on ``PHRASE_DELIMITERS``, then into words on spaces and tabs, with A-Z lowercased.
    Every occurrence within a segment counts, including overlapping occurrences and those in duplicate rows. Null text
    has no words, and a null language becomes ``UNDETERMINED``. Other columns are ignored.

    Returns ``lang``, ``phrase`` (single-spaced), its ``count``, and ``n``, the total word count of the language.
    There is one bucket per ``bucket_bytes`` of text. Neither ``bucket_bytes`` nor ``shards`` affects the result.
    """
    if min(longest, min_count, shards, bucket_bytes) < 1:
        raise ValueError("All settings must be at least 1")
    spark = docs.sparkSession
    ship_library(spark)
    language = coalesce(col("lang").cast("string"), lit(UNDETERMINED))
    texts = docs.select(language.alias("lang"), text_bytes().alias("text"))
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    plan = _MiningConfig(
        longest,
        min_count,
        shards,
        max(
            math.ceil(total_bytes / bucket_bytes), spark.sparkContext.defaultParallelism
        ),
    )

    sharded = texts.select(
        "lang", pmod(xxhash64("text"), lit(shards)).alias("shard"), "text"
    )
    hash_schema = "lang string, shard long, bucket long, keys binary, words long"
    packed_hashes = sharded.mapInArrow(partial(_pack_phrase_hashes, plan), hash_schema)
    ordered = packed_hashes.repartition("lang", "shard", "bucket").sortWithinPartitions(
        "bucket", "shard", "lang"
    )
    candidates = materialize(
        ordered.mapInArrow(partial(_mine_candidates, plan), hash_schema)
    )

    phrase_schema = "lang string, bucket long, phrases binary, counts binary"
    packed_phrases = texts.mapInArrow(partial(_pack_phrase_texts, plan), phrase_schema)
    combined = packed_phrases.unionByName(
        candidates.select("lang", "bucket", "keys"), allowMissingColumns=True
    )
    ordered = combined.repartition("lang", "bucket").sortWithinPartitions(
        "bucket", "lang", isnull("keys")
    )
    phrase_counts = ordered.mapInArrow(
        partial(_count_candidates, plan), "lang string, phrase binary, count long"
    )
    word_totals = materialize(candidates.groupBy("lang").agg(F.sum("words").alias("n")))
    return lookup_join(
        phrase_counts.withColumn("phrase", col("phrase").cast("string")),
        word_totals,
        "lang",
        "inner",
    )


class _Occurrences(NamedTuple):
    """Phrase occurrences in a text chunk. ``firsts[k]`` holds the first-word index of each ``k + 1``-word phrase."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    firsts: list[np.ndarray]

    def hashes(self) -> np.ndarray:
        spans = (
            (self.starts[indices], self.ends[indices + last_offset])
            for last_offset, indices in enumerate(self.firsts)
        )
        return np.concatenate([hash_spans(self.data, *span) for span in spans])

    def spellings(self) -> pa.Array:
        words_and_gaps = _to_binary_array(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        return pa.concat_arrays(
            pc.binary_join_element_wise(
                *(
                    words_and_gaps.take(2 * (indices + offset))
                    for offset in range(last_offset + 1)
                ),
                b" "
            )
            for last_offset, indices in enumerate(self.firsts)
        )


def _extract_occurrences(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[tuple, _Occurrences]]:
    """Yield the phrase occurrences of each text chunk, keyed by the non-text columns.

    Each occurrence is emitted exactly once, with the chunk in which it ends.
    """
    for key, text in _concat_texts_by_key(batches):
        overlap = []
        for chunk in slabs(text, _BATCH_BYTES * 5 // 4, _SPACES + PHRASE_DELIMITERS):
            chunk = b" ".join([*overlap, chunk]).replace(b"\t", b" ")
            while b"  " in chunk:
                chunk = chunk.replace(b"  ", b" ")
            data, starts, ends, *_ = split_words([chunk], _BYTE_CLASSES)
            is_word = (
                np.frombuffer(_BYTE_CLASSES, np.uint8)[
                    np.frombuffer(data, np.uint8)[starts]
                ]
                == 1
            )
            segment_ids = np.cumsum(~is_word)
            phrase_starts = []
            for last_offset in range(longest):
                same_segment = same_text_mask(segment_ids, last_offset + 1)
                indices = np.flatnonzero(same_segment & is_word[: len(same_segment)])
                phrase_starts.append(indices[indices + last_offset >= len(overlap)])
            if len(phrase_starts[0]):
                yield key, _Occurrences(data, starts, ends, phrase_starts)
            overlap = [
                data[start:end]
                for start, end in zip(starts[-longest:], ends[-longest:])
            ]


def _concat_texts_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    """Buffer texts by their non-text columns and yield each buffer joined with a phrase delimiter."""
    buffers = defaultdict(list)
    sizes = defaultdict(int)
    buffered_bytes = 0
    for batch in batches:
        keys = zip(
            *(column.to_pylist() for column in batch.drop_columns("text").columns)
        )
        for key, text in zip(keys, map(pa.BinaryScalar.as_py, batch["text"])):
            buffers[key].append(text)
            sizes[key] += len(text) + 1
            buffered_bytes += len(text) + 1
            if sizes[key] >= _BATCH_BYTES or buffered_bytes >= 8 * _BATCH_BYTES:
                for flush_key in [key] if sizes[key] >= _BATCH_BYTES else list(buffers):
                    buffered_bytes -= sizes.pop(flush_key)
                    yield flush_key, b"\n".join(buffers.pop(flush_key))
    for key, texts in buffers.items():
        yield key, b"\n".join(texts)


def _to_binary_array(data, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _numbers(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.drop_null().to_pylist()), np.uint32)


def _bucket_boundaries(
    plan: _MiningConfig, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and offsets of the non-empty buckets.

    The high 32 bits of a hash select the bucket, and the low 32 bits are the key.
    """
    buckets = ((sorted_hashes >> 32) * plan.buckets >> 32).view(np.int64)
    starts = np.flatnonzero(first_occurrences_mask(buckets))
    return buckets[starts], np.append(starts, len(buckets))


def _pack_phrase_hashes(
    plan: _MiningConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack phrase hash keys by bucket, emitting each key once per occurrence, capped at the per-shard support."""
    for (lang, shard), occurrences in _extract_occurrences(plan.longest, batches):
        hashes = np.sort(occurrences.hashes())
        hashes = hashes[first_occurrences_mask(hashes, plan.local_count)]
        buckets, offsets = _bucket_boundaries(plan, hashes)
        word_counts = np.zeros_like(buckets)
        word_counts[0] = len(occurrences.firsts[0])
        key_columns = {
            "lang": pa.repeat(lang, len(buckets)),
            "shard": np.full_like(buckets, shard),
            "bucket": buckets,
        }
        yield pa.record_batch(
            key_columns
            | {
                "keys": _to_binary_array(hashes.astype(np.uint32), 4 * offsets),
                "words": word_counts,
            }
        )


def _pack_phrase_texts(
    plan: _MiningConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (lang,), occurrences in _extract_occurrences(plan.longest, batches):
        hashes = occurrences.hashes()
        order = np.argsort(hashes)
        phrases = occurrences.spellings().take(order)
        run_starts = np.flatnonzero(
            np.append(True, pc.not_equal(phrases[1:], phrases[:-1]))
        )
        counts = np.diff(run_starts, append=len(phrases)).astype(np.uint32)
        buckets, offsets = _bucket_boundaries(plan, hashes[order[run_starts]])
        packed_phrases = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), phrases.take(run_starts)
            ),
            b"\n",
        )
        key_columns = {"lang": pa.repeat(lang, len(buckets)), "bucket": buckets}
        yield pa.record_batch(
            key_columns
            | {
                "phrases": packed_phrases,
                "counts": _to_binary_array(counts, 4 * offsets),
            }
        )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], *group_cols: str
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Yield the key and an iterator of batches for each group in a sorted partition."""

    def split_batches() -> Iterator[tuple[dict, pa.RecordBatch]]:
        for batch in batches:
            key_changed = np.any(
                [
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in group_cols
                ],
                axis=0,
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(key_changed) + 1, len(batch)]
            ):
                yield {name: batch[name][start].as_py() for name in group_cols}, batch[
                    start:end
                ]

    return (
        (group_key, map(itemgetter(1), group))
        for group_key, group in groupby(split_batches(), itemgetter(0))
    )


def _mine_candidates(
    plan: _MiningConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """First pass: find the hash keys that are frequent within a shard."""
    for group_key, group_batches in _iter_groups(batches, "lang", "shard", "bucket"):
        keys, word_count = np.empty(0, np.uint32), 0
        for batch in group_batches:
            keys = np.sort(np.concatenate([keys, _numbers(batch["keys"])]))
            keys = keys[first_occurrences_mask(keys, plan.local_count)]
            word_count += pc.sum(batch["words"]).as_py()
        distinct, counts = np.unique(keys, return_counts=True)
        frequent = distinct[counts == plan.local_count]
        yield pa.RecordBatch.from_pylist(
            [group_key | {"keys": frequent.tobytes(), "words": word_count}]
        )


def _count_candidates(
    plan: _MiningConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Second pass: count the candidates exactly. In each bucket, the candidate rows of all shards must come first."""
    for group_key, group_batches in _iter_groups(batches, "lang", "bucket"):
        candidates = np.empty(0, np.uint32)
        totals = _COUNTS_SCHEMA.empty_table()
        for batch in group_batches:
            candidates = np.concatenate([candidates, _numbers(batch["keys"])])
            phrases = pc.split_pattern(batch["phrases"].drop_null(), b"\n").flatten()
            offsets = np.append(0, np.cumsum(pc.binary_length(phrases), dtype=np.int64))
            data = b"".join(batch["phrases"].drop_null().to_pylist()).translate(
                None, b"\n"
            )
            keys = hash_spans(data, offsets[:-1], offsets[1:]).astype(np.uint32)
            batch_counts = pa.table(
                [phrases, _numbers(batch["counts"]).astype(np.int64)],
                schema=_COUNTS_SCHEMA,
            )
            totals = pa.concat_tables(
                [totals, batch_counts.filter(pc.is_in(keys, pa.array(candidates)))]
            )
            aggregated = totals.group_by("phrase", use_threads=False).aggregate(
                [("count", "sum")]
            )
            totals = pa.table(
                [aggregated["phrase"], aggregated["count_sum"]], schema=_COUNTS_SCHEMA
            )
        frequent = totals.filter(pc.greater_equal(totals["count"], plan.min_count))
        yield from frequent.add_column(
            0, "lang", pa.repeat(group_key["lang"], len(frequent))
        ).to_batches()
