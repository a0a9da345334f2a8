"""Column expressions for arrays of byte spans, ``array<struct<start, end>>`` with exclusive end offsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    zip_with,
)

from claimloom.llm.documents import let, text_bytes


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def coalesce_spans(spans: Column) -> Column:
    return coalesce(spans, array().cast("array<struct<start: int, end: int>>"))


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    With both arrays sorted, a gap occurs exactly where a start is greater than the end at the previous index.
    """

    def merge(bounds: Column) -> Column:
        sorted_starts = bounds["starts"]
        sorted_ends = bounds["ends"]
        merged_starts = F.filter(
            sorted_starts,
            lambda start, i: coalesce(start > get(sorted_ends, i - 1), lit(True)),
        )
        merged_ends = F.filter(
            sorted_ends,
            lambda end, i: coalesce(end < get(sorted_starts, i + 1), lit(True)),
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(
        struct(sort_array(starts).alias("starts"), sort_array(ends).alias("ends")),
        merge,
    )


def total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def remove_spans(spans: Column) -> Column:
    """Return the bytes of ``text`` outside the given spans, which must already be merged."""

    def concat_remaining_bytes(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        slices = zip_with(
            starts,
            ends,
            lambda start, end: slice_bytes(data, start, end).cast("string"),
        )
        return array_join(slices, "").cast("binary")

    return let(text_bytes(), concat_remaining_bytes)
