"""Approximate aggregates from mergeable sketches: a single scan, with a shuffle size independent of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    left,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    substr,
)

from claimloom.functions.dates import format_year_month
from claimloom.functions.text import ALL_LABEL
from claimloom.reports.integrity import filter_priced_lines

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many code pairs bounds the error of each count to about 0.01% of all lines.
_TRACKED_PAIRS = 20_000
# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 64


def monthly_member_sketches(claims: DataFrame) -> DataFrame:
    """Return the claim count and an HLL sketch of member IDs per provider and input month."""
    valid_claims = claims.dropna(subset=["prpr_id", "meme_id", "clcl_input_dt"])
    return valid_claims.groupBy(
        "prpr_id", format_year_month("clcl_input_dt").alias("month")
    ).agg(
        count("*").alias("claim_count"),
        hll_sketch_agg("meme_id", _HLL_PRECISION).alias("members"),
    )


def provider_member_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per provider and month, with a rollup across months labeled ``all``."""
    rollup = sketches.groupBy("prpr_id", lit(ALL_LABEL).alias("month")).agg(
        F.sum("claim_count").alias("claim_count"),
        hll_union_agg("members").alias("members"),
    )
    estimate = least(hll_sketch_estimate("members"), "claim_count")
    return sketches.unionByName(rollup).select(
        "prpr_id", "month", "claim_count", estimate.alias("approx_members")
    )


def charge_percentiles(claim_lines: DataFrame) -> DataFrame:
    """Return each procedure's exact minimum and maximum charge and its approximate p50, p90 and p99 charges."""
    procedure_stats = (
        filter_priced_lines(claim_lines)
        .groupBy("proc_cd")
        .agg(
            count("*").alias("line_count"),
            F.min("cdml_chg_amt").alias("min_charge"),
            F.max("cdml_chg_amt").alias("max_charge"),
            percentile_approx(
                "cdml_chg_amt", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(_QUANTILES)
    }
    return procedure_stats.withColumns(quantile_cols).drop("quantiles")


def frequent_code_pairs(claim_lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the diagnosis-procedure pairs found on at least ``min_share`` of the lines, with estimated counts.

    The threshold is set 25% below ``min_share``. This margin exceeds the sketch's error bound, so there are no
    false negatives, but a few slightly rarer pairs may be included.
    """
    threshold = 0.75 * min_share
    max_tracked = round(_TRACKED_PAIRS * 0.001 / min_share)
    coded_lines = claim_lines.filter((col("diag_cd") != "") & (col("proc_cd") != ""))
    # The sketch counts strings. A length prefix lets the pair be decoded whatever characters the codes contain.
    encoded_pair = concat(
        length("diag_cd").cast("string"), lit(":"), "diag_cd", "proc_cd"
    )
    sketch = call_function("approx_top_k_accumulate", encoded_pair, lit(max_tracked))
    combined_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    merged_df = (
        coded_lines.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("lines"))
        # Spark cannot combine zero sketches. A constant grouping key skips the aggregate on empty input.
        .groupBy(lit(ALL_LABEL))
        .agg(combined_sketch.alias("sketch"), F.sum("lines").alias("total_lines"))
    )
    top_pairs = call_function(
        "approx_top_k_estimate", col("sketch"), lit(round(2 / min_share))
    )
    diag_length, codes = (get(split("item", ":", 2), index) for index in (0, 1))
    return (
        merged_df.select("total_lines", inline(top_pairs))
        .filter(col("count") >= threshold * col("total_lines"))
        .select(
            left(codes, diag_length.cast("int")).alias("diag_cd"),
            substr(codes, diag_length.cast("int") + 1).alias("proc_cd"),
            col("count").alias("approx_lines"),
            "total_lines",
        )
    )
