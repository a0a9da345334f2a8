"""Finding and removing benchmark passages in training documents.

The hashes of the benchmark's word windows are broadcast as a set, and the documents are scanned against it where they
lie. Only the windows that hit are shuffled, to be verified by a join on their words.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from claimloom.llm.documents import (
    DOCUMENT_KEY,
    to_list_array,
    join_results,
    document_id,
    document_key,
    alias_columns,
    temp_column_name,
    with_text_results,
)
from claimloom.llm.jobs import stored
from claimloom.llm.spans import merge_spans, remove_spans, total_length
from claimloom.llm.words import (
    WITHOUT_PUNCTUATION,
    ngram_hashes,
    split_words,
    same_text_mask,
)
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize

WINDOW = 13
MIN_PERCENT = 5
MAX_BROADCAST = 4_000_000

_WINDOW_POSITION_COLUMNS = ["first", "length", "start", "end"]
_WINDOWS_SCHEMA = "n_words long, windows array<struct<first int, length int, start int, end int, hash long, words binary>>"
_SEPARATORS_AS_SPACES = bytes(
    byte if WITHOUT_PUNCTUATION[byte] else ord(" ") for byte in range(256)
)


class _HashSet(NamedTuple):
    """Sorted hashes, behind a table of their leading bits that turns most strangers away without a search."""

    hashes: np.ndarray
    occupied: np.ndarray
    shift: int

    @classmethod
    def of(cls, hashes: np.ndarray) -> "_HashSet":
        bits = len(hashes).bit_length() + 3
        occupied = np.zeros(1 << bits, bool)
        occupied[hashes >> 64 - bits] = True
        return cls(np.sort(hashes), occupied, 64 - bits)

    def contains(self, values: np.ndarray) -> np.ndarray:
        found = self.occupied[(values >> self.shift).view(np.int64)]
        likely = values[found]
        found[found] = (
            self.hashes.take(np.searchsorted(self.hashes, likely), mode="clip")
            == likely
        )
        return found


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    max_broadcast: int = MAX_BROADCAST,
) -> DataFrame:
    """Add what each document shares with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. Any ``window``
    consecutive words of an item are a window; a shorter item is one window, and an item without words has none.

    Adds ``n_words``; ``n_hit``, the words within an occurrence of a window; ``hit_spans``, the bytes that those
    occurrences cover; ``item_ids``, in ascending order and each once; and ``contaminated``, if there are hits and they
    are at least ``min_percent`` of the words. An item without an id makes hits but is not listed.

    No broadcast holds more than ``max_broadcast`` hashes, at up to 24 bytes each. A benchmark with more windows is
    divided, and the documents are scanned once for each part.
    """

    def columns(found: Column) -> dict[str, Column]:
        facts = {
            name: found[name] for name in ("n_words", "n_hit", "hit_spans", "item_ids")
        }
        return facts | {"contaminated": _is_contaminated(found, min_percent)}

    return join_results(
        docs,
        document_key(),
        _verified_hits(docs, benchmark, window, max_broadcast),
        columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    originals: DataFrame | None = None,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    max_broadcast: int = MAX_BROADCAST,
) -> DataFrame:
    """The rows of the documents that are not contaminated, unchanged. For the options see ``with_contamination``.

    Cleaning a text can break every window of a benchmark item and still leave most of the item in it. Where the
    documents have been cleaned, pass their ``originals``: an id is then dropped if any text under it is contaminated.
    A document without an id cannot be traced, and is judged as it is.
    """
    texts = docs.select("doc_id", "text")
    keys = document_key()
    hits = _verified_hits(
        texts if originals is None else texts.union(originals.select(*texts.columns)),
        benchmark,
        window,
        max_broadcast,
    )

    def identity(doc: Column, variant: Column) -> Column:
        traced = lit(originals is not None) & document_id(doc).isNotNull()
        return struct(
            doc.alias("doc"), when(traced, 0).otherwise(variant).alias("variant")
        )

    # Stored apart, the few keys have a known size, and the texts need not be shuffled to meet them.
    name = temp_column_name()
    contaminated = hits.filter(
        _is_contaminated(struct("n_hit", "n_words"), min_percent)
    )
    dropped = materialize(
        contaminated.select(identity(*map(col, DOCUMENT_KEY)).alias(name))
    )
    return (
        docs.withColumn(name, identity(**keys))
        .join(dropped, name, "left_anti")
        .drop(name)
    )


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """All rows, with the passages that occur in the benchmark cut out of their texts. A null text stays null."""
    marked = with_contamination(
        docs.select("doc_id", "text", struct("*").alias("row")), benchmark, **options
    )
    text = when(isnotnull("text"), remove_spans(col("hit_spans")).cast("string"))
    rows = marked.select("row", "row.text", "hit_spans")
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def _is_contaminated(found: Column, min_percent: int) -> Column:
    return (found["n_hit"] > 0) & (
        100 * found["n_hit"] >= min_percent * found["n_words"]
    )


@stored
def _verified_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, max_broadcast: int
) -> DataFrame:
    items = with_text_results(
        benchmark.select("item_id", "text"),
        _WINDOWS_SCHEMA,
        lambda: partial(_extract_benchmark_windows, window),
    )
    wanted = materialize(
        items.select("item_id", inline("windows"))
        .drop("first", "start", "end")
        .distinct()
    )
    lengths = frozenset(
        row.length for row in wanted.select("length").distinct().collect()
    )
    texts = docs.select(*alias_columns(document_key()), "text")
    scans = [
        _scan(texts, part, lengths)
        for part in _split_hashes(wanted.select("hash").distinct(), max_broadcast)
    ]

    hits = reduce(DataFrame.union, scans).select(*DOCUMENT_KEY, inline("windows"))
    # Places and items are looked up apart: many items may share a window that a document has many times.
    verified = lookup_join(
        hits, wanted.select("words").distinct(), "words", "left_semi"
    )
    sources = lookup_join(
        hits.select(*DOCUMENT_KEY, "words").distinct(),
        wanted.select("words", "item_id"),
        "words",
        "inner",
    )
    places = verified.select(
        *DOCUMENT_KEY, struct(*_WINDOW_POSITION_COLUMNS).alias("place")
    )
    found = places.unionByName(sources.drop("words"), allowMissingColumns=True)
    first, length, start, end = (
        col("places")[name] for name in _WINDOW_POSITION_COLUMNS
    )
    return (
        found.unionByName(
            scans[0].select(*DOCUMENT_KEY, "n_words"), allowMissingColumns=True
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            collect_set("place").alias("places"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn(
            "n_hit",
            total_length(
                merge_spans(first, zip_with(first, length, lambda at, size: at + size))
            ),
        )
        .withColumn("hit_spans", merge_spans(start, end))
        .drop("places")
    )


def _split_hashes(hashes: DataFrame, limit: int) -> list[DataFrame]:
    """``hashes`` in as few parts as it takes to have at most ``limit`` in each."""
    count = 1
    while True:
        part = pmod(xxhash64("hash"), lit(count))
        largest = hashes.groupBy(part).count().agg(F.max("count")).first()[0] or 0
        if largest <= limit:
            return [hashes.filter(part == number) for number in range(count)]
        count = math.ceil(count * largest / limit)


def _scan(texts: DataFrame, hashes: DataFrame, lengths: frozenset[int]) -> DataFrame:
    known = texts.sparkSession.sparkContext.broadcast(
        _HashSet.of(hashes.toArrow()["hash"].to_numpy().view(np.uint64))
    )
    scanned = with_text_results(
        texts,
        _WINDOWS_SCHEMA,
        lambda: partial(_extract_candidate_windows, known.value, lengths),
    )
    scanned = materialize(scanned.drop("text"))
    known.unpersist()
    return scanned


def _extract_benchmark_windows(window: int, texts: list[bytes]) -> tuple:
    words = split_words(texts, WITHOUT_PUNCTUATION)
    own_length = np.minimum(words.counts(), window)[words.owners]
    return _extract_windows(
        words, window, lambda length, hashes: own_length[: len(hashes)] == length
    )


def _extract_candidate_windows(
    known: _HashSet, lengths: frozenset[int], texts: list[bytes]
) -> tuple:
    words = split_words(texts, WITHOUT_PUNCTUATION)
    return _extract_windows(
        words,
        max(lengths, default=1),
        lambda length, hashes: length in lengths and known.contains(hashes),
    )


def _extract_windows(words, longest: int, choose) -> tuple:
    """The columns of ``_WINDOWS``, with the windows for which ``choose(length, hashes)`` holds."""
    found = []
    for length, hashes in ngram_hashes(words.hashes(), longest):
        at = np.flatnonzero(
            same_text_mask(words.owners, length) & choose(length, hashes)
        )
        found.append([at, np.full(len(at), length), hashes[at].view(np.int64)])
    found = np.concatenate(found, axis=1)
    at, lengths, hashes = found[:, np.argsort(found[0])]
    owners = words.owners[at]
    starts = words.starts[at]
    ends = words.ends[at + lengths - 1]
    phrases = [
        b" ".join(words.data[a:b].translate(_SEPARATORS_AS_SPACES).split())
        for a, b in zip(starts, ends)
    ]
    first = at - np.searchsorted(words.owners, owners)
    origins = words.origins[owners]
    fields = [
        first,
        lengths,
        starts - origins,
        ends - origins,
        hashes,
        pa.array(phrases, pa.binary()),
    ]
    windows = pa.StructArray.from_arrays(
        fields, [*_WINDOW_POSITION_COLUMNS, "hash", "words"]
    )
    return words.counts(), to_list_array(owners, windows, len(words.origins))
