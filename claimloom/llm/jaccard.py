"""Near-duplicate document detection using the exact Jaccard similarity of word shingles.

Documents with identical shingle sets form an equivalence class, and only one set per class is joined, so exact
duplicates add no join cost. The similarity join is implemented in ``tiles``. Tiling an entire size band would be
quadratic in corpus size, so prefix filtering first partitions the sets into neighbourhoods with no matches between
them: with shingles in a global order, rarest first, two similar sets must share a prefix shingle. Most sets have no
candidates at all.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from claimloom.llm import tiles
from claimloom.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    document_key,
    alias_columns,
    with_text_results,
)
from claimloom.llm.groups import connected_components
from claimloom.llm.jobs import stored
from claimloom.llm.words import (
    BETWEEN_SPACES,
    first_occurrences_mask,
    mix64,
    shingle_hashes,
    word_hashes,
)
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize

# Up to this many sets may share a rare shingle by chance. Their pairs must also pass the bitmap filter, otherwise
# false positives would eventually merge a large corpus into a single neighbourhood.
_SMALL_POSTING_LIST_SIZE = 8


@dataclass(frozen=True)
class _JaccardConfig:
    shingle_words: int
    min_percent: int
    block_shingles: int

    def __post_init__(self):
        if (
            min(self.shingle_words, self.block_shingles) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Shingles and blocks cannot be empty, and min_percent must be from 1 to 100"
            )

    @property
    def last_counted(self) -> int:
        """The largest shingle hash that is ordered by frequency. Larger hashes sort afterwards, by value.

        Any consistent order finds all matches. This fraction of the hash range fills the prefixes of nearly all sets.
        """
        return min((100 - self.min_percent + 5) * 2**64 // 100, 2**64 - 1) - 2**63


class SimilarDocuments(NamedTuple):
    # The input rows plus ``n_shingles`` and ``class_id``, which is shared by identical sets and null for an empty set.
    members: DataFrame
    # One row per pair of similar classes: ``class_id``, a higher ``other_class_id`` and the ``shared`` shingle count.
    links: DataFrame


def with_jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Add ``n_shingles`` (the shingle set size) and ``component_id`` (the lowest id in the connected component).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct n-grams of
    ``shingle_words`` words, identified by 64-bit hashes; a shorter text is a single shingle. Two documents match if
    their Jaccard similarity is at least ``min_percent`` percent. Null texts and texts without words never match.
    ``component_id`` is null only if no document in the component has an id. Each task holds two blocks of about
    ``block_shingles`` shingles at a time; this setting does not affect the result.
    """
    components = _groups(
        docs, _JaccardConfig(shingle_words, min_percent, block_shingles)
    )
    output_columns = ("n_shingles", "component_id")
    return join_results(
        docs,
        document_key(),
        components,
        lambda row: {name: row[name] for name in output_columns},
    )


def similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = 1 << 20,
) -> SimilarDocuments:
    """Return each document's equivalence class and all pairs of similar classes. See ``with_jaccard_groups``.

    The number of pairs is quadratic in the size of a near-duplicate cluster.
    """
    terms = _JaccardConfig(shingle_words, min_percent, block_shingles)
    signatures, classes, sets = _prepare_join_inputs(docs, terms)
    pairs = materialize(tiles.find_similar_pairs(sets, min_percent, block_shingles))
    doc_classes = lookup_join(
        signatures.select(*DOCUMENT_KEY, "size", "digest").distinct(),
        classes.select("digest", "set"),
        "digest",
    )
    members = join_results(
        docs,
        document_key(),
        doc_classes,
        lambda row: {"n_shingles": row["size"], "class_id": row["set"]},
    )
    return SimilarDocuments(
        members, pairs.selectExpr("low AS class_id", "high AS other_class_id", "shared")
    )


@stored
def _groups(docs: DataFrame, terms: _JaccardConfig) -> DataFrame:
    signatures, classes, sets = _prepare_join_inputs(docs, terms)
    roots = tiles.find_similarity_components(
        sets, terms.min_percent, terms.block_shingles
    ).toDF("set", "root")
    with_roots = classes.join(roots, "set", "left").withColumn(
        "root", coalesce("root", "set")
    )
    with_min_ids = lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("lowest_id").alias("leader")),
        "root",
        "inner",
    )
    component_ids = with_min_ids.select("digest", "leader")
    members = lookup_join(
        signatures.select(*DOCUMENT_KEY, "doc_id", "size", "digest").distinct(),
        component_ids,
        "digest",
    )
    return members.selectExpr(
        *DOCUMENT_KEY, "size AS n_shingles", "coalesce(leader, doc_id) AS component_id"
    )


def _prepare_join_inputs(
    docs: DataFrame, terms: _JaccardConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document signatures, their equivalence classes, and the shingle sets of classes with candidates.

    Full sets take twice the space of the texts, so they are recomputed for the few classes that need them.
    """
    texts = docs.select(*alias_columns(document_key()), "doc_id", "text")
    schema = (
        "size long, digest binary, bitmap array<long>, leading array<long>, counted int"
    )
    signatures = with_text_results(
        texts, schema, lambda: partial(_compute_signatures, terms)
    ).drop("text")
    signatures = materialize(
        signatures.withColumn("set", monotonically_increasing_id())
    )
    representative = min_by(
        struct(*signatures.drop("digest", "doc_id").columns), "set"
    ).alias("first")
    classes = (
        signatures.filter("size > 0")
        .groupBy("digest")
        .agg(representative, F.min("doc_id").alias("lowest_id"))
    )
    classes = materialize(classes.select("digest", "lowest_id", "first.*"))
    neighbourhoods = connected_components(
        _find_candidate_edges(
            _build_prefixes(classes, terms), classes, terms.min_percent
        )
    )
    candidate_keys = neighbourhoods.toDF("set", "neighbourhood").join(
        classes.select("set", *DOCUMENT_KEY), "set"
    )

    def serialize_shingle_sets(chunk: list[bytes]) -> tuple[list[int], list[bytes]]:
        sets = _shingle_sets(terms, chunk)
        return [len(shingles) for shingles in sets], [
            shingles.tobytes() for shingles in sets
        ]

    candidate_texts = lookup_join(
        texts, _hint_shuffle_hash(candidate_keys), DOCUMENT_KEY, "inner"
    ).select("set", "neighbourhood", "text")
    sets = with_text_results(
        candidate_texts.dropDuplicates(["set"]),
        "size long, elements binary",
        lambda: serialize_shingle_sets,
    )
    return signatures, classes, materialize(sets.drop("text"))


def _hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table that grows with the corpus, to keep the plan stable and avoid sorting."""
    return df.hint("shuffle_hash")


def _shingle_sets(terms: _JaccardConfig, texts: list[bytes]) -> list[np.ndarray]:
    sets = []
    for words in word_hashes(texts, BETWEEN_SPACES):
        shingles = mix64(
            shingle_hashes(words, max(min(terms.shingle_words, len(words)), 1))
        ).view(np.int64)
        shingles.sort()
        sets.append(shingles[first_occurrences_mask(shingles)])
    return sets


def _compute_signatures(terms: _JaccardConfig, texts: list[bytes]) -> tuple:
    """Compute the signature columns for each text's shingle set.

    ``leading`` holds the prefix candidates: all ``counted`` shingles, plus more if those cannot fill the prefix.
    """

    def to_int64_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
        offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))

    sets = _shingle_sets(terms, texts)
    max_counted_hash = terms.last_counted
    sizes = np.array([len(shingles) for shingles in sets])
    n_counted = np.array(
        [shingles.searchsorted(max_counted_hash, "right") for shingles in sets]
    )
    n_leading = np.maximum(n_counted, sizes * (100 - terms.min_percent) // 100 + 1)
    return (
        sizes,
        [xxh3_128_digest(shingles) for shingles in sets],
        to_int64_list_array(
            [tiles.bitmap(shingles, len(shingles)) for shingles in sets]
        ),
        to_int64_list_array(
            [shingles[:count] for shingles, count in zip(sets, n_leading)]
        ),
        n_counted,
    )


def _build_prefixes(sets: DataFrame, terms: _JaccardConfig) -> DataFrame:
    """Return each set's prefix shingles, with ``left``, the number of shingles from that position onward.

    A shingle unique to one set sorts first. It occupies a prefix position but cannot match, so it is omitted.
    """
    leading = sets.select(
        "set", "size", "counted", posexplode("leading").alias("place", "shingle")
    )
    leading = leading.selectExpr(
        "set", "size", "shingle", "size - greatest(place, counted) AS uncounted_left"
    )
    counts = materialize(leading.groupBy("shingle").count().filter("count > 1"))
    shared = leading.join(_hint_shuffle_hash(counts), "shingle")
    is_counted = col("shingle") <= terms.last_counted
    reverse_window = Window.partitionBy("set").orderBy(
        is_counted.desc(), desc("count"), desc("shingle")
    )
    suffix_length = col("uncounted_left") + when(
        is_counted, row_number().over(reverse_window)
    ).otherwise(0)
    ranked = shared.select("set", "size", "shingle", suffix_length.alias("left"))
    return materialize(
        ranked.filter(100 * col("left") >= terms.min_percent * col("size"))
    )


def _find_candidate_edges(
    prefixes: DataFrame, classes: DataFrame, min_percent: int
) -> DataFrame:
    """Return candidate edges (``high``, ``low``) that put any two similar sets in the same connected component.

    Both sets appear in the posting list of their first shared shingle, in the size band of the smaller set. That set
    must have enough shingles remaining to match one of its own size. Lists with such a set are flagged ``hosted``.
    """
    band = tiles.size_band(min_percent)
    posting_key = ["shingle", "band"]
    in_index_prefix = (col("band") == band) & tiles.is_similar(
        col("left"), 2 * col("size"), min_percent
    )
    postings = prefixes.withColumn("band", explode(array(band, band - 1)))
    list_stats = postings.groupBy(*posting_key).agg(
        bool_or(in_index_prefix).alias("hosted"),
        F.min("set").alias("lowest"),
        F.count("*").alias("length"),
    )
    candidate_postings = materialize(
        lookup_join(
            postings.select(*posting_key, "set"),
            list_stats.filter("hosted AND length > 1"),
            posting_key,
            "inner",
        )
    )
    star_edges = candidate_postings.filter(
        f"length > {_SMALL_POSTING_LIST_SIZE} AND set > lowest"
    ).select("set", "lowest")

    small_lists = (
        candidate_postings.filter(f"length <= {_SMALL_POSTING_LIST_SIZE}")
        .groupBy(*posting_key)
        .agg(sort_array(collect_list("set")).alias("sets"))
    )
    pairs = small_lists.withColumn("high", explode("sets")).withColumn(
        "low", explode("sets")
    )
    pairs = materialize(pairs.filter("high > low").select("high", "low").distinct())
    for side in ("high", "low"):
        signatures = classes.selectExpr(
            f"set AS {side}", f"size AS {side}_size", f"bitmap AS {side}_bitmap"
        )
        pairs = lookup_join(pairs, signatures, side, "inner")
    return _filter_by_bitmap(pairs, min_percent).select("high", "low").union(star_edges)


def _filter_by_bitmap(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Drop pairs whose bitmap Hamming distance rules out a match.

    Widths may differ: XOR-folding the wider bitmap gives the bitmap its set would have at the narrower width.
    """
    words = "concat(high_bitmap, low_bitmap)"
    width = "least(size(high_bitmap), size(low_bitmap))"
    xor_folded = "aggregate(sequence(start, size(words) - 1, width), 0L, (word, place) -> word ^ words[place])"
    hamming_distance = expr(
        f"aggregate(sequence(0, width - 1), 0L, (bits, start) -> bits + bit_count({xor_folded}))"
    )
    total_size = col("high_size") + col("low_size")
    with_bitmap_words = pairs.select(
        "*", expr(f"inline(array(struct({words} AS words, {width} AS width)))")
    )
    return with_bitmap_words.filter(
        tiles.is_similar(
            shiftright(total_size - hamming_distance, 1), total_size, min_percent
        )
    )
