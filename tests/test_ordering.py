"""Tests for distributed row numbering and running totals against Spark's single-task window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id

from claimloom.operators.ordering import number_rows, running_totals, add_tiebreaker
from tests.builders import values

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which one key has two thirds of the rows and spans several range partitions."""
    return spark.range(600).selectExpr(
        "id",
        "if(id % 3 = 0, id % 11, 5) AS account",
        "nullif(pmod(hash(id), 40), 0) AS time",
        "id % 7 - 3 AS amount",
    )


def test_rows_are_numbered_in_order_without_gaps(rows):
    order_by = [desc("time"), "id"]
    numbered_df, count = number_rows(rows, order_by, "number", after=100)
    expected_df = rows.withColumn(
        "number", row_number().over(Window.orderBy(*order_by)) + 100
    )
    assert count == 600
    assert values(numbered_df, "id", "number") == values(expected_df, "id", "number")


def test_running_totals_accumulate_across_partitions(rows):
    totals = {"nth": lit(1), "balance": col("amount")}
    window = Window.partitionBy("account").orderBy("time", "id")
    expected_df = rows.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )
    actual_df = running_totals(rows, ["account"], ["time", "id"], totals)
    assert values(actual_df, "id", *totals) == values(expected_df, "id", *totals)


def test_tiebreaker_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = add_tiebreaker(
        spark.range(1000).select(lit("same").alias("text")), "copy"
    )
    numbered_df = number_rows(duplicates_df, ["text", "copy"], "number").rows
    assert values(numbered_df, "number") == list(range(1, 1001))
    assert max(values(numbered_df.groupBy(spark_partition_id()).count(), "count")) < 400


def test_number_rows_handles_empty_input(rows):
    numbered_df, count = number_rows(rows.filter("id < 0"), ["id"], "number")
    assert count == 0 and numbered_df.isEmpty()
