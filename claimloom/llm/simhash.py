"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within Hamming distance ``k`` differ by at most ``k // 2`` bits in one of their halves. Each half is
therefore indexed separately, each fingerprint probes the small Hamming ball around its own half, and candidates are
verified on all 64 bits. Only distinct fingerprints are searched, so exact duplicates add no search cost.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from claimloom.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    document_key,
    alias_columns,
    temp_column_name,
    with_text_results,
)
from claimloom.llm.jobs import stored
from claimloom.llm.words import slabs
from claimloom.operators.components import connected_components
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize

SEED = 42
MAX_DISTANCE = 4
_SEGMENT_BITS = 32


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a long in which a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words
    joined by spaces, and is counted once per occurrence. A text with fewer words forms a single shingle, and a text
    with no words has fingerprint 0.
    """
    return with_text_results(
        docs, "fingerprint long", lambda: partial(_compute_fingerprints, shingle_words)
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> list[np.ndarray]:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for bits, text in zip(fingerprint_bits, texts):
        bit_counts = np.zeros(64, np.int64)
        shingle_count = 0
        for shingles in _shingles(text, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            shingle_count += len(hashes)
        bits[:] = bit_counts > shingle_count // 2
    return [np.packbits(fingerprint_bits).view(np.int64)]


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles that end in each chunk of the text."""
    words, is_short = [], True
    for chunk in slabs(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        is_short &= len(words) < shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if is_short and words:
        yield [b" ".join(words)]


def find_near_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return all (``high``, ``low``) pairs of distinct ``fingerprint`` values at Hamming distance 1 to ``max_distance``.

    Index buckets can be skewed, for example by a large group of near duplicates. If a bucket has more entries than the
    Hamming ball around the other half has values, those values are looked up directly instead of scanning the bucket.
    This caps the cost of each lookup at the size of the ball without missing any pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}; beyond that, Hamming balls are not small"
        )
    bucket_keys = ["shift", "segment"]
    flip_masks = _hamming_ball(max_distance)
    halves = fingerprints.select(
        "fingerprint", explode(lit([0, _SEGMENT_BITS])).alias("shift")
    )
    segment = expr(f"fingerprint & shiftleft({(1 << _SEGMENT_BITS) - 1}L, shift)")

    entries = halves.select(
        "shift", segment.alias("segment"), col("fingerprint").alias("other")
    )
    skewed_buckets = materialize(
        entries.groupBy(*bucket_keys)
        .count()
        .filter(col("count") > len(flip_masks))
        .drop("count")
    )
    index = lookup_join(entries, skewed_buckets, bucket_keys, "left_anti").unionByName(
        skewed_buckets, allowMissingColumns=True
    )

    # Matching is symmetric, so only the fingerprint with the higher segment needs to probe.
    probe_segment = segment.bitwiseXOR(expr("shiftleft(flips, shift)"))
    probes = (
        halves.withColumn(
            "flips", explode(_array_literal(_hamming_ball(max_distance // 2)))
        )
        .filter(probe_segment <= segment)
        .select("fingerprint", "shift", probe_segment.alias("segment"))
    )
    is_near = bit_count(expr("fingerprint ^ other")).between(1, max_distance)
    probe_results = materialize(
        lookup_join(probes, _hint_shuffle_join(index), bucket_keys, "inner").filter(
            is_near | isnull("other")
        )
    )

    other_segment = expr(
        f"fingerprint ^ shiftleft(flips, {_SEGMENT_BITS} - shift)"
    ).bitwiseXOR(segment)
    skewed_pairs = (
        probe_results.filter("other IS NULL")
        .withColumn("flips", explode(_array_literal(flip_masks)))
        .select("fingerprint", other_segment.bitwiseOR(col("segment")).alias("other"))
        .filter(is_near)
        .join(
            _hint_shuffle_join(fingerprints.select(col("fingerprint").alias("other"))),
            "other",
            "left_semi",
        )
    )
    pairs = (
        probe_results.filter(is_near)
        .select("fingerprint", "other")
        .unionByName(skewed_pairs)
    )
    return pairs.selectExpr(
        "greatest(fingerprint, other) AS high", "least(fingerprint, other) AS low"
    ).distinct()


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus, so neither side is broadcast and both can spill.

    Spark estimates a side's size from its source files and misses that each fingerprint explodes into dozens of rows.
    """
    return df.hint("merge")


def _hamming_ball(radius: int) -> list[int]:
    """Return all XOR masks that flip up to ``radius`` bits of a segment."""
    bits = [1 << position for position in range(_SEGMENT_BITS)]
    return [
        sum(flipped_bits)
        for count in range(radius + 1)
        for flipped_bits in combinations(bits, count)
    ]


def _array_literal(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<long>")


def with_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the lowest document ID in the connected component of near duplicates.

    Texts with no words have fingerprint 0 and therefore form one group. ``component_id`` is null only if no document
    in the group has an ID.
    """
    components = _hint_shuffle_join(_groups(docs, shingle_words, max_distance))
    output_columns = ("fingerprint", "component_id")
    return join_results(
        docs,
        document_key(),
        components,
        lambda result: {name: result[name] for name in output_columns},
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first document of each near-duplicate group as a single unchanged row, even if that row is duplicated."""
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    canonical_keys = (
        _groups(docs, shingle_words, max_distance)
        .filter("leads")
        .select(struct(*DOCUMENT_KEY).alias(key_col))
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        to_json(struct("*").dropFields("text"))
    )
    keyed_docs = docs.withColumn(
        key_col, struct(*alias_columns(document_key()))
    ).withColumn(row_number_col, row_number().over(dedup_window))
    return (
        keyed_docs.filter(col(row_number_col) == 1)
        .join(_hint_shuffle_join(canonical_keys), key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


@stored
def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    keyed_docs = docs.select(*alias_columns(document_key()), "doc_id", "text")
    doc_fingerprints = materialize(
        with_fingerprints(keyed_docs, shingle_words).drop("text").distinct()
    )
    first_docs = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(isnull("doc_id").alias("last"), *DOCUMENT_KEY)).alias("first")
        )
    )
    roots = connected_components(
        find_near_fingerprint_pairs(first_docs.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    components = first_docs.join(
        _hint_shuffle_join(roots), "fingerprint", "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    canonical_lookup = lookup_join(
        components,
        _hint_shuffle_join(
            components.groupBy("root").agg(F.min("first").alias("leader"))
        ),
        "root",
        "inner",
    )
    return lookup_join(
        doc_fingerprints,
        _hint_shuffle_join(canonical_lookup.select("fingerprint", "leader")),
        "fingerprint",
        "inner",
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        expr("if(leader.last, NULL, leader.doc)").alias("component_id"),
        expr("doc = leader.doc AND variant = leader.variant").alias("leads"),
    )
