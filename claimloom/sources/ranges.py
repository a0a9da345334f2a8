"""ID range partitioning, which lets a batch read and rewrite only the partitions it can affect.

Claim numbers and call IDs increase monotonically, and a receivable shares its claim's number. One day's rows therefore
fall into a few ranges, regardless of how much history the table holds.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, lit, pmod

from claimloom.functions.identifiers import claim_number
from claimloom.sources.tables import TEXT

RANGE_COLUMN = "id_range"
IDS_PER_RANGE = 1_000_000
# Maximum number of IDs pushed down to Parquet as an IN list, to be checked against its Bloom filters.
MAX_IN_LIST_IDS = 200
# Range numbers wrap around to 0 at this value, which caps the number of ranges a batch can touch for any set of IDs.
_RANGE_MODULUS = 1 << 20


def compute_id_range(rows: DataFrame, column: str, numbers_per_range: int) -> Column:
    """Return the range number of a call ID, claim ID or receivable reference. IDs without a number map to range 0."""
    numeric_id = (
        claim_number(column) if rows.schema[column].dataType == TEXT else col(column)
    )
    range_index = call_function(
        "div", coalesce(numeric_id, lit(0)), lit(numbers_per_range)
    )
    return pmod(range_index, lit(_RANGE_MODULUS)).cast("int")


def choose_range_size(claim_count: int) -> int:
    """Return a power-of-ten range size targeting at least ten ranges, clamped between 1,000 and ``IDS_PER_RANGE``."""
    return min(10 ** max(len(str(claim_count)) - 2, 3), IDS_PER_RANGE)


class IdFilter(NamedTuple):
    ranges: frozenset[int]
    # Every ID if ``few`` is true, otherwise the minimum and maximum.
    ids: list
    few: bool

    def admits(self, column: str) -> Column:
        return (
            col(column).isin(self.ids) if self.few else col(column).between(*self.ids)
        )


class Reach:
    """The IDs in ``column`` of ``rows``. Their filter is computed only when a table has ranges to prune, then cached."""

    def __init__(self, rows: DataFrame, column: str):
        self.rows, self.column = rows, column
        self._extents: dict[int, IdFilter] = {}

    def extent(self, numbers_per_range: int) -> IdFilter:
        if numbers_per_range not in self._extents:
            self._extents[numbers_per_range] = self._measure(numbers_per_range)
        return self._extents[numbers_per_range]

    def _measure(self, numbers_per_range: int) -> IdFilter:
        ids = self.rows.select(col(self.column).alias("id")).dropna()
        range_stats = ids.groupBy(compute_id_range(ids, "id", numbers_per_range)).agg(
            count("*"), F.min("id"), F.max("id")
        )
        ranges, counts, min_ids, max_ids = list(zip(*range_stats.collect())) or [()] * 4
        if sum(counts) > MAX_IN_LIST_IDS:
            return IdFilter(frozenset(ranges), [min(min_ids), max(max_ids)], few=False)
        distinct_ids = (
            {*min_ids, *max_ids}
            if max(counts, default=0) <= 2
            else {row.id for row in ids.collect()}
        )
        return IdFilter(frozenset(ranges), sorted(distinct_ids), few=True)
