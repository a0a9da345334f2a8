"""Tests for the skew-aware join helpers."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from claimloom.operators import joins
from claimloom.operators.joins import (
    lookup_join,
    prefilter_by_batch,
    upsert_rows,
    anti_join_batch,
)
from tests.builders import values


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = spark.sql(
        "VALUES (1, 'a', 1), (2, 'a', NULL), (3, NULL, 1), (4, 'b', 2), (5, 'a', 1) AS rows(id, x, y)"
    )
    lookup_df = spark.sql(
        "VALUES ('a', 1, 'p'), ('a', 1, 'q'), ('a', NULL, 'r'), (NULL, 1, 's') AS details(x, y, note)"
    )
    actual_df = lookup_join(df, lookup_df, ["x", "y"], how)
    expected_df = df.join(lookup_df, ["x", "y"], how)
    assert actual_df.columns[:3] == df.columns
    assert values(actual_df, *sorted(actual_df.columns)) == values(
        expected_df, *sorted(expected_df.columns)
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(spark.range(3), spark.range(3).select(col("id").cast("int")), "id")


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    ids_df = spark.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "md5(string(id)) AS text"
    )
    max_text_df = skewed_df.groupBy("key").agg(F.max("text").alias("latest"))

    def uses_skew_join(joined_df) -> bool:
        counts_df = joined_df.groupBy("key").agg(count_if(col("text") < col("latest")))
        counts_df.collect()
        return "skew=true" in counts_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(lookup_join(skewed_df, max_text_df, "key"))
    assert not uses_skew_join(skewed_df.join(max_text_df, "key", "left"))


def test_upsert_updates_existing_rows_and_inserts_new_rows(spark):
    target_df = spark.sql("VALUES (1, 'a'), (2, 'b') AS stored(id, text)")
    updates_df = spark.sql("VALUES (2, 'c'), (3, 'd') AS changed(id, text)")
    assert values(upsert_rows(target_df, updates_df, ["id"]), "id", "text") == [
        (1, "a"),
        (2, "c"),
        (3, "d"),
    ]


@pytest.mark.parametrize(
    "words, most",
    [(joins.MAX_FILTER_WORDS, 45_000), (64, 200_000)],
    ids=["roomy", "overfull"],
)
def test_large_batch_prefilter_preserves_join_results(spark, monkeypatch, words, most):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    df = spark.range(200_000).selectExpr(
        "id", "string(nullif(id div 2, 5)) AS x", "nullif(id div 2 % 7, 0) AS y"
    )
    batch_df = df.filter("id % 10 < 2")
    join_keys = ["x", "y"]
    assert values(anti_join_batch(df, batch_df, join_keys), "id") == values(
        df.join(batch_df, join_keys, "left_anti"), "id"
    )
    candidate_ids = values(prefilter_by_batch(df, batch_df, join_keys), "id")
    assert set(candidate_ids) >= set(
        values(df.join(batch_df, join_keys, "left_semi"), "id")
    )
    assert len(candidate_ids) == len(set(candidate_ids)) <= most
