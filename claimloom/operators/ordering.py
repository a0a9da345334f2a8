"""Distributed row numbers and running totals for data too large for a single task.

A window function sorts each group in a single task. These helpers instead use range partitioning to split the
ordered rows evenly, regardless of group boundaries. Each partition is processed independently, then offset by the
totals of the preceding partitions, taken from a summary with one row per partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from claimloom.functions.columns import ColumnOrName
from claimloom.sources.scratch import checkpoint

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, after: int = 0
) -> NumberedRows:
    """Add consecutive row numbers as ``output_col``, starting at ``after + 1`` in the given order.

    Tied rows go to the same partition, so ``order`` should be unique; for duplicate rows see ``add_tiebreaker``.
    A checkpoint keeps the numbers stable across reads and task retries.
    """
    indexed = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=after + 1
    )
    partition_start = expr(f"array({', '.join(f'{start}L' for start in starts)})")[
        partition_id
    ]
    position = col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    return NumberedRows(
        indexed.withColumn(output_col, partition_start + position).drop("_place"),
        sum(sizes.values()),
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    Group columns and values must not be null, and ``order`` should be unique within each group.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    subgroup_cols = ["_slice", *group_cols]
    offset_cols = {name: f"_carried_{name}" for name in totals}

    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*subgroup_cols)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *subgroup_cols,
            *(
                F.sum(name).over(preceding_window).alias(offset_cols[name])
                for name in totals
            ),
        )
        .dropna()
    )
    running_window = (
        Window.partitionBy(*subgroup_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
        )
        .join(broadcast(offsets), subgroup_cols, "left")
        .select(
            *df.columns,
            *(
                (col(name) + coalesce(offset_cols[name], lit(0))).alias(name)
                for name in totals
            ),
        )
    )


def add_tiebreaker(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique id column. Used as the last sort key, it spreads duplicate rows across partitions.

    The input is checkpointed because the ids could otherwise change when a task is retried.
    """
    return checkpoint(df).withColumn(output_col, monotonically_increasing_id())
