"""Corpus-wide removal of lines that are near-duplicates of an earlier line, using an exact set-similarity join.

Lines with identical word sets are deduplicated first. The words in each set are ordered rarest first, the filters in
``set_join`` generate candidate pairs, and Jaccard similarity is verified on the actual words.

One earlier match is enough to remove a line, so large near-duplicate clusters are not expanded into all pairs. A
first pass checks only a few candidates per line, within slices of the longer posting lists. Unresolved lines are then
compared with all their candidates, in tiles of bounded size. The result is exact, barring 64-bit hash collisions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    inline_outer,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from claimloom.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    document_id,
    document_key,
    let,
    alias_columns,
    text_bytes,
    text_chunks,
    text_or_empty,
    temp_column_name,
    with_text_results,
)
from claimloom.llm.jobs import ship_library, stored
from claimloom.llm.set_join import (
    PACKED_POSTINGS_SCHEMA,
    CANDIDATES_SCHEMA,
    PostingListStats,
    all_candidates,
    bundle_postings,
    find_initial_candidates,
    pack_binary,
    sketches,
    ceil_multiply,
)
from claimloom.llm.words import (
    BETWEEN_SPACES,
    WHITE_SPACE,
    positions_within_groups,
    mix64,
    slabs,
    split_words,
)
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize

_LINE_KEY = [*DOCUMENT_KEY, "number"]
# The word count table is shuffled and aggregated in pages of this many slots.
_PAGE_SLOTS = 1 << 14
_PAGE_SCHEMA = "page long, lot long, slots binary, counts binary"
# Pre-aggregate pages in groups of this many scan tasks, so that no reducer has to read a page from every task.
_TASKS_PER_GROUP = 1000
# Splitting copies the texts, so limit how many are split at a time.
_DOCUMENTS_PER_BATCH = 1000
# Sized so that the arrays built from one batch of text fit in the CPU cache.
_LINE_BATCH_BYTES = 1 << 18
_BUCKET_POSTINGS = 30_000
# A word whose postings span more slices than this is spread across several buckets.
_BUCKET_SLICES = 64
_SIGNATURE_FIELDS = {
    "digest": "long",
    "size": "int",
    "skipped": "int",
    "prefix": "binary",
    "sketch": "binary",
}


@dataclass(frozen=True)
class LineJoinConfig:
    """``threshold`` is the minimum Jaccard similarity for a match. The other settings only affect performance.

    Words are counted in ``2 ** count_bits`` hash slots, which are broadcast at one byte each; more slots give better
    frequency estimates. The first pass checks ``quota`` candidates per posting. Postings are compared in slices of at
    most about ``slice_rows`` rows. A word that occurs more than ``paired_above`` times is indexed together with a
    second word.
    """

    threshold: float = 0.8
    count_bits: int = 22
    quota: int = 2
    slice_rows: int = 2048
    paired_above: int = 8192

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def remove_similar_lines(
    docs: DataFrame, join: LineJoinConfig = LineJoinConfig()
) -> DataFrame:
    """Remove lines that match an earlier line from ``text``, and add their zero-based indices as ``removed_lines``.

    Lines are split on ``\\n`` and tokenized on ASCII whitespace, with A-Z lowercased. The earlier line may be in the
    same document, and may itself be removed. Blank lines are always kept, a null text stays null, and a document that
    loses all its lines is kept with an empty text. ``n_lines`` is the line count before removal.
    """
    lines_col_name = temp_column_name()
    retained_col_name = temp_column_name()
    lines = col(lines_col_name)
    nonblank_indices = transform(
        lines,
        lambda line, index: when(ltrim(line, lit(WHITE_SPACE.decode())) != "", index),
    )
    removed_indices = array_except(
        array_compact(nonblank_indices),
        coalesce(retained_col_name, array().cast("array<int>")),
    )
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
    deduplicated_text = array_join(
        transform(remaining_indices, lambda index: lines[index]), "\n"
    )
    text = when(size("removed_lines") > 0, deduplicated_text).otherwise(col("text"))
    return (
        join_results(
            docs,
            document_key(),
            _original_lines(docs, join),
            lambda row: {retained_col_name: row["numbers"]},
        )
        .withColumn(lines_col_name, _split_lines())
        .withColumn("removed_lines", removed_indices)
        .withColumns({"text": text, "n_lines": size(lines).cast("long")})
        .drop(lines_col_name, retained_col_name)
    )


@stored
def similar_line_pairs(
    docs: DataFrame, join: LineJoinConfig = LineJoinConfig()
) -> DataFrame:
    """Return pairs of similar lines, without expanding exact duplicates into all pairs.

    Each word set is represented by its first line. Later lines with the same set are paired with that representative
    at similarity 1, and the representatives of any two matching sets are paired with each other. The output columns
    are ``doc_id``, ``line_number``, ``earlier_doc_id``, ``earlier_line_number`` and ``similarity``.
    """
    frequencies = _broadcast_frequency_classes(docs, join.count_bits)
    signatures = _build_line_signatures(docs, frequencies, join)
    sets = _distinct_sets(signatures)
    representatives = sets.select("digest", "line", struct(*_LINE_KEY).alias("place"))
    earlier = representatives.toDF("digest", "partner", "earlier")
    near_duplicates = _find_matches(docs, sets, frequencies, join, every_pair=True)
    near_duplicates = lookup_join(
        lookup_join(near_duplicates, representatives.drop("digest"), "line"),
        earlier,
        "partner",
    )
    exact_duplicates = lookup_join(
        signatures.select("digest", struct(*_LINE_KEY).alias("place")).distinct(),
        earlier,
        "digest",
    )
    exact_duplicates = exact_duplicates.filter("place != earlier").withColumn(
        "similarity", lit(1.0)
    )
    return near_duplicates.unionByName(
        exact_duplicates, allowMissingColumns=True
    ).select(
        document_id(col("place.doc")).alias("doc_id"),
        col("place.number").alias("line_number"),
        document_id(col("earlier.doc")).alias("earlier_doc_id"),
        col("earlier.number").alias("earlier_line_number"),
        "similarity",
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


@stored
def _original_lines(docs: DataFrame, join: LineJoinConfig) -> DataFrame:
    frequencies = _broadcast_frequency_classes(docs, join.count_bits)
    sets = _distinct_sets(_build_line_signatures(docs, frequencies, join))
    matched = (
        _find_matches(docs, sets, frequencies, join, every_pair=False)
        .select("line")
        .distinct()
    )
    return (
        sets.join(matched, "line", "left_anti")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("number").alias("numbers"))
    )


def _build_line_signatures(
    docs: DataFrame, frequencies: Broadcast, join: LineJoinConfig
) -> DataFrame:
    schema = ", ".join(
        [
            "doc long, variant long, number int",
            *map(" ".join, _SIGNATURE_FIELDS.items()),
        ]
    )
    texts = docs.select(*alias_columns(document_key()), text_bytes().alias("text"))
    return texts.mapInArrow(
        partial(_compute_signature_batches, join, frequencies), schema
    ).filter("size > 0")


@stored
def _distinct_sets(described: DataFrame) -> DataFrame:
    """Deduplicate word sets, keeping the first occurrence, and assign a ``line`` id that increases in corpus order."""
    representatives = described.groupBy(*_SIGNATURE_FIELDS).agg(
        F.min(struct(*_LINE_KEY)).alias("first")
    )
    return (
        representatives.select("first.*", *_SIGNATURE_FIELDS)
        .orderBy(*_LINE_KEY)
        .withColumn("line", monotonically_increasing_id())
    )


def _broadcast_frequency_classes(docs: DataFrame, count_bits: int) -> Broadcast:
    """Broadcast the log-scale corpus frequency class of each hash slot. Class 0 means at most one occurrence."""
    ship_library(docs.sparkSession)
    pages = docs.select(text_bytes()).mapInArrow(
        partial(_count_words, count_bits), _PAGE_SCHEMA
    )
    subtotals = (
        pages.repartition("page", "lot")
        .sortWithinPartitions("page")
        .mapInArrow(_sum_pages, _PAGE_SCHEMA)
    )
    quantized = subtotals.repartition("page").sortWithinPartitions("page")
    quantized = quantized.mapInArrow(_quantize_pages, "page long, grades binary")
    frequency_classes = np.zeros(1 << count_bits, np.uint8)
    for page, page_classes in quantized.collect():
        frequency_classes[page : page + _PAGE_SLOTS] = np.frombuffer(
            page_classes, np.uint8
        )[: len(frequency_classes)]
    return docs.sparkSession.sparkContext.broadcast(frequency_classes)


def _hash_slots(hashes: np.ndarray, count_bits: int) -> np.ndarray:
    return (hashes >> 64 - count_bits).view(np.int64)


def _count_words(
    count_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << count_bits, np.float32)
    chunks = (b" ".join(texts) for batch in batches for texts in text_chunks(batch[0]))
    for segment in (
        segment for chunk in chunks for segment in slabs(chunk, _LINE_BATCH_BYTES)
    ):
        np.add.at(
            counts,
            _hash_slots(split_words([segment], BETWEEN_SPACES).hashes(), count_bits),
            np.float32(1),
        )
    pages = (
        (page, counts[page : page + _PAGE_SLOTS])
        for page in range(0, len(counts), _PAGE_SLOTS)
    )
    yield from _encode_sparse_pages(
        pages, TaskContext.get().partitionId() // _TASKS_PER_GROUP
    )


def _encode_sparse_pages(
    pages: Iterator[tuple[int, np.ndarray]], task_group: int = 0
) -> Iterator[pa.RecordBatch]:
    rows = [
        {
            "page": page,
            "lot": task_group,
            "slots": nonzero.astype(np.uint16).tobytes(),
            "counts": counts[nonzero].tobytes(),
        }
        for page, counts in pages
        if len(nonzero := np.flatnonzero(counts > 0))
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _page_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the summed counts for each page. Input rows must be sorted by page."""
    for page, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("page")
    ):
        totals = np.zeros(_PAGE_SLOTS)
        for row in rows:
            totals[np.frombuffer(row["slots"], np.uint16)] += np.frombuffer(
                row["counts"], np.float32
            )
        yield page, totals.astype(np.float32)


def _sum_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _encode_sparse_pages(_page_totals(batches))


def _quantize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for page, counts in _page_totals(batches):
        yield pa.record_batch(
            {"page": [page], "grades": [_quantize_counts(counts).tobytes()]}
        )


def _quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    return np.ceil(4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


def _compute_signature_batches(
    join: LineJoinConfig, frequencies: Broadcast, docs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        sub_batch
        for input_batch in docs
        for sub_batch in pa.table(input_batch).to_batches(_DOCUMENTS_PER_BATCH)
    ):
        lines = pc.split_pattern(batch["text"], "\n")
        line_numbers = pa.array(
            positions_within_groups(lines.value_lengths().to_numpy()), pa.int32()
        )
        line_keys = (
            batch.select(DOCUMENT_KEY)
            .take(lines.value_parent_indices())
            .append_column("number", line_numbers)
        )
        lines = lines.flatten()
        for batch_slice in _batch_slices(pc.binary_length(lines).to_numpy()):
            signatures = _compute_signatures(
                join,
                frequencies.value,
                lines[batch_slice].to_numpy(zero_copy_only=False).tolist(),
            )
            yield pa.record_batch(
                [*line_keys[batch_slice].columns, *signatures],
                [*_LINE_KEY, *_SIGNATURE_FIELDS],
            )


def _batch_slices(lengths: np.ndarray) -> Iterator[slice]:
    """Slice lines into batches of about ``_LINE_BATCH_BYTES``. A per-line overhead caps a batch at 2 ** 16 lines."""
    end_offsets = np.cumsum(lengths + (_LINE_BATCH_BYTES >> 16), dtype=np.int64)
    return (
        slice(*bounds)
        for bounds in pairwise(
            np.flatnonzero(
                np.diff(end_offsets // _LINE_BATCH_BYTES, prepend=-1, append=-1)
            )
        )
    )


def _compute_signatures(
    join: LineJoinConfig, frequencies: np.ndarray, lines: list[bytes]
) -> tuple:
    """Compute each line's join signature. Words that occur once in the corpus sort first and count as ``skipped``."""
    words = split_words(lines, BETWEEN_SPACES)
    hashes = words.hashes()
    line_indices = words.owners
    frequency_classes = frequencies[_hash_slots(hashes, join.count_bits)]
    # A batch has at most 2 ** 16 lines, so line index, frequency class and hash can be packed into one sort key.
    order = np.argsort(
        line_indices.view(np.uint64) << 48
        | frequency_classes.astype(np.uint64) << 40
        | hashes >> 24
    )
    hashes = hashes[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (line_indices[1:] != line_indices[:-1])
    hashes = hashes[is_first]
    line_indices = line_indices[is_first]
    frequency_classes = frequency_classes[order[is_first]]

    sizes = np.bincount(line_indices, minlength=len(lines))
    digests = np.zeros(len(lines), np.uint64)
    np.add.at(digests, line_indices, mix64(hashes))
    max_prefix_position = (sizes - ceil_multiply(sizes, join.fraction))[
        line_indices
    ] + (frequency_classes > _quantize_counts(join.paired_above))
    is_indexed = (positions_within_groups(sizes) <= max_prefix_position) & (
        frequency_classes > 0
    )
    prefixes = pack_binary(
        (hashes[is_indexed] >> 32).astype(np.int32),
        np.bincount(line_indices[is_indexed], minlength=len(lines)),
    )
    skipped = np.bincount(
        line_indices[frequency_classes == 0], minlength=len(lines)
    ).astype(np.int32)
    return (
        digests.view(np.int64),
        sizes.astype(np.int32),
        skipped,
        prefixes,
        sketches(line_indices, hashes, sizes),
    )


def _estimate_posting_stats(
    join: LineJoinConfig, frequencies: Broadcast, tokens: np.ndarray
) -> PostingListStats:
    """Estimate posting list statistics from word frequencies.

    A token is the upper 32 bits of a word's hash, and that word's frequency bounds the length of its posting list.
    """
    splits_by_class = np.ceil(
        2 ** (np.arange(256) / 4) / (_BUCKET_SLICES * join.slice_rows)
    ).astype(np.int64)
    frequency_classes = frequencies.value[
        _hash_slots(tokens.astype(np.uint64) << 32, join.count_bits)
    ]
    return PostingListStats(
        frequency_classes > _quantize_counts(join.paired_above),
        splits_by_class[frequency_classes],
    )


def _find_matches(
    docs: DataFrame,
    sets: DataFrame,
    frequencies: Broadcast,
    join: LineJoinConfig,
    every_pair: bool,
) -> DataFrame:
    """Return verified matches (``line``, earlier ``partner``, ``similarity``), at least one per line that has any."""
    n_buckets = (
        sets.agg(F.sum(length("prefix"))).first()[0] or 0
    ) // np.int32().nbytes // _BUCKET_POSTINGS + 1
    partition_postings = partial(
        bundle_postings,
        n_buckets,
        join.fraction,
        partial(_estimate_posting_stats, join, frequencies),
    )
    first_pass = materialize(
        sets.drop("digest", *_LINE_KEY)
        .mapInArrow(partition_postings, PACKED_POSTINGS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda packed_postings: find_initial_candidates(
                packed_postings, join.fraction, join.quota, join.slice_rows
            ),
            CANDIDATES_SCHEMA,
        )
    )
    texts = materialize(
        _line_texts(
            docs,
            sets,
            first_pass.select(explode(array_append("partners", col("line")))),
        )
    )
    matches = materialize(
        _verify_candidates(
            first_pass.select("line", explode("partners").alias("partner")), texts, join
        )
    )

    unresolved = first_pass.filter("open")
    if not every_pair:
        unresolved = unresolved.join(matches.select("line"), "line", "left_anti")
    tiles = (
        _assign_tiles(unresolved, first_pass.filter("carried"), join.slice_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    candidates = tiles.mapInArrow(
        partial(all_candidates, join.fraction), "line long, partner long"
    )
    return matches.union(_verify_candidates(candidates, texts, join)).distinct()


def _assign_tiles(probes: DataFrame, index: DataFrame, slice_rows: int) -> DataFrame:
    """Slice each token's probe and index postings, and replicate them so each probe/index slice pair gets one tile."""
    postings = probes.unionByName(index.withColumn("open", lit(False))).drop(
        "scattered", "partners", "carried"
    )
    slice_counts = postings.groupBy("token").agg(
        ceil(count_if("open") / slice_rows).alias("probe_slices"),
        ceil(count_if(~col("open")) / slice_rows).alias("index_slices"),
    )
    return (
        lookup_join(postings, slice_counts.filter("probe_slices > 0"), "token", "inner")
        .withColumn(
            "own", expr("pmod(xxhash64(line), if(open, probe_slices, index_slices))")
        )
        .withColumn(
            "other",
            explode(expr("sequence(0L, if(open, index_slices, probe_slices) - 1)")),
        )
        .select(
            *postings.columns,
            expr("xxhash64(token, if(open, own, other), if(open, other, own))").alias(
                "tile"
            ),
        )
    )


def _line_texts(docs: DataFrame, sets: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Look up the text of each line in ``line_ids``, splitting only the documents that contain one."""
    locations = sets.join(line_ids.toDF("line").distinct(), "line", "left_semi").select(
        *_LINE_KEY, "line"
    )
    locations = materialize(
        locations.groupBy(*DOCUMENT_KEY).agg(
            collect_list(struct("line", "number")).alias("places")
        )
    )

    def extract_lines(lines: Column) -> Column:
        return transform(
            "places",
            lambda location: location.withField("text", lines[location["number"]]),
        )

    texts = lookup_join(
        docs.select(*alias_columns(document_key()), "text"),
        locations,
        DOCUMENT_KEY,
        "inner",
    )
    return (
        texts.select(inline_outer(let(_split_lines(), extract_lines)))
        .selectExpr("line AS id", "text")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, join: LineJoinConfig
) -> DataFrame:
    # Both joins rename every column of ``texts``, so their plans are identical and Spark reuses the shuffle exchange.
    pairs = lookup_join(candidates.distinct(), texts.toDF("line", "line_text"), "line")
    pairs = lookup_join(pairs, texts.toDF("partner", "partner_text"), "partner")
    pair_texts = pairs.select(
        "line", "partner", concat_ws("\n", "line_text", "partner_text").alias("text")
    )
    return (
        with_text_results(
            pair_texts, "shared long, either long", lambda: _count_overlaps
        )
        .filter(
            col("shared") * join.fraction.denominator
            >= col("either") * join.fraction.numerator
        )
        .selectExpr("line", "partner", "shared / either AS similarity")
    )


def _count_overlaps(pairs: list[bytes]) -> Iterator[tuple[int, ...]]:
    sets = ([set(line.split()) for line in pair.lower().split(b"\n")] for pair in pairs)
    return zip(*((len(left & right), len(left | right)) for left, right in sets))
