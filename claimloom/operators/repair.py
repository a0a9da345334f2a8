"""Repair: apply manual corrections to claims left in staging by the core load, and release them for reprocessing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    struct,
    transform,
    try_element_at,
    when,
)

from claimloom.codes import ClaimStatus
from claimloom.functions.columns import array_size_or_zero
from claimloom.operators.intake import (
    header_totals,
    line_count,
    lines_with_header_status,
)
from claimloom.operators.joins import lookup_join
from claimloom.operators.promotion import leaves_staging
from claimloom.sources.tables import (
    CORRECTABLE_HEADER,
    CORRECTION_OUTCOMES,
    CORRECTIONS,
    SERVICE,
)

APPLIED = "applied"
NOT_QUEUED = "no queued claim"
NO_SUCH_LINE = "no such line"


def is_queued() -> Column:
    """True for claims awaiting repair: neither pending validation nor rejected, so no other job will process them."""
    return ~leaves_staging()


def is_applied() -> Column:
    return col("outcome") == APPLIED


def clean_corrections(corrections: DataFrame) -> DataFrame:
    """Deduplicate corrections and drop those with a null id, which cannot be acknowledged or ordered."""
    return (
        corrections.select(*CORRECTIONS.columns)
        .dropna(subset="correction_id")
        .distinct()
    )


def get_claims_to_repair(corrections: DataFrame, releases: DataFrame) -> DataFrame:
    """Return one row per corrected or released claim, with a ``released`` flag."""
    claim_ids = releases.select("clcl_id", lit(True).alias("released"))
    claim_ids = claim_ids.union(corrections.select("clcl_id", lit(False)))
    return claim_ids.groupBy("clcl_id").agg(bool_or("released").alias("released"))


def screen_corrections(corrections: DataFrame, queued: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each correction. One that sets a line number or line field must match an existing line."""
    joined = lookup_join(
        corrections,
        queued.select("clcl_id", line_count().alias("line_count")),
        "clcl_id",
    )
    header_only = least(*map(isnull, ["cdml_seq", *SERVICE]))
    has_target = header_only | col("cdml_seq").between(1, col("line_count"))
    outcome = (
        when(isnull("line_count"), NOT_QUEUED)
        .when(has_target, APPLIED)
        .otherwise(NO_SUCH_LINE)
    )
    return joined.withColumn("outcome", outcome).select(*CORRECTION_OUTCOMES.columns)


def apply_corrections(queued: DataFrame, screened: DataFrame) -> DataFrame:
    """Apply the latest non-null correction to each field and add each claim's ``corrected_lines`` count."""

    def get_latest_values(column_names) -> Column:
        order_keys = {
            name: when(isnotnull(name), col("correction_id")) for name in column_names
        }
        return struct(
            *(
                max_by(name, order_key).alias(name)
                for name, order_key in order_keys.items()
            )
        )

    def correct_line(line: Column, index: Column) -> Column:
        correction = try_element_at("new_lines", index + 1)
        fields = (
            coalesce(correction[name], line[name]).alias(name) for name in SERVICE
        )
        return when(correction.isNull(), line).otherwise(
            struct(*fields, line["cdml_cur_sts"].alias("cdml_cur_sts"))
        )

    applied = screened.filter(is_applied())
    header_corrections = applied.groupBy("clcl_id").agg(
        get_latest_values(CORRECTABLE_HEADER).alias("new_header")
    )
    # A claim's map holds at most one entry per line, regardless of the number of corrections.
    line_corrections = (
        applied.dropna(subset="cdml_seq")
        .groupBy("clcl_id", "cdml_seq")
        .agg(get_latest_values(SERVICE).alias("new"))
        .groupBy("clcl_id")
        .agg(
            map_from_entries(collect_list(struct("cdml_seq", "new"))).alias("new_lines")
        )
    )
    updates = {
        name: coalesce(col("new_header")[name], col(name))
        for name in CORRECTABLE_HEADER
    }
    updates |= {
        "lines": transform("lines", correct_line),
        "corrected_lines": array_size_or_zero(map_keys("new_lines")),
    }
    joined = queued.join(header_corrections, "clcl_id", "left").join(
        line_corrections, "clcl_id", "left"
    )
    return joined.withColumns(updates).drop("new_header", "new_lines")


def release_claims(corrected: DataFrame) -> DataFrame:
    """Reset claims to submitted status and recompute their totals, preserving matched ids and reject reasons."""
    submitted = corrected.withColumns(
        header_totals() | {"clcl_cur_sts": lit(ClaimStatus.SUBMITTED)}
    )
    return submitted.withColumn("lines", lines_with_header_status())
