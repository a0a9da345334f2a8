"""Route staged claims after final validation: promote them to core, reject them, or keep them for repair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from claimloom.codes import ClaimStatus
from claimloom.functions.columns import coalesce_count
from claimloom.operators.intake import staged_lines
from claimloom.operators.joins import FEW_KEYS, semi_join_batch, anti_join_batch
from claimloom.operators.rejects import is_rejected, reject_reason
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    LINE_KEY,
    STAGED_CLAIMS,
    SUBMISSION_OUTCOMES,
    Table,
)


def is_accepted() -> Column:
    """True for claims that are still in submitted status after final validation."""
    return col("clcl_cur_sts").eqNullSafe(ClaimStatus.SUBMITTED)


def leaves_staging() -> Column:
    return is_accepted() | is_rejected()


def adjudicated_status() -> Column:
    """Return the final status of a validated claim that is not yet in core."""
    return when(is_accepted(), ClaimStatus.UNPAID).otherwise(col("clcl_cur_sts"))


def promote_claims(validated: DataFrame, claims: DataFrame) -> DataFrame:
    """Build core header rows for accepted claims that are not already in ``claims``."""
    accepted = validated.filter(is_accepted())
    new_claims = anti_join_batch(
        accepted, _existing_keys(claims.select("clcl_id"), accepted), CLAIMS.key
    )
    return _to_unpaid_core_rows(new_claims, CLAIMS, "clcl_cur_sts")


def promote_lines(validated: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Build core rows for accepted claim lines missing from ``claim_lines``, whether or not their header is in core."""
    accepted = validated.filter(is_accepted())
    new_lines = anti_join_batch(
        staged_lines(accepted),
        _existing_keys(claim_lines.select(*LINE_KEY), accepted),
        LINE_KEY,
    )
    return _to_unpaid_core_rows(new_lines, CLAIM_LINES, "cdml_cur_sts")


def purge_staging(validated: DataFrame) -> DataFrame:
    """Return the claims that remain in staging: those with an errored or unrecognized status."""
    return validated.filter(~leaves_staging()).select(*STAGED_CLAIMS.columns)


def promotion_outcomes(
    validated: DataFrame, claims: DataFrame, added_lines: DataFrame
) -> DataFrame:
    """Add ``outcome``, the final status and ``lines_added`` to each claim. ``claims`` is core before the load."""
    core_statuses = semi_join_batch(claims, validated, CLAIMS.key).select(
        "clcl_id", struct("clcl_cur_sts").alias("_core")
    )
    line_counts = added_lines.groupBy("clcl_id").agg(
        count("*").cast("int").alias("lines_added")
    )
    already_in_core = is_accepted() & isnotnull("_core")
    outcome = (
        when(already_in_core, "already in core")
        .when(is_accepted(), "promoted")
        .when(is_rejected(), "rejected")
    )
    outcome_columns = {
        "outcome": outcome.otherwise("kept"),
        "clcl_cur_sts": when(already_in_core, col("_core.clcl_cur_sts")).otherwise(
            adjudicated_status()
        ),
        "lines_added": coalesce_count("lines_added"),
    }
    joined = validated.join(core_statuses, "clcl_id", "left").join(
        line_counts, "clcl_id", "left"
    )
    return joined.withColumns(outcome_columns).drop("_core")


def submission_outcomes(claims: DataFrame) -> DataFrame:
    """Return each submission's claim id, status and reject reason, if any."""
    return claims.withColumn("rjct_reas", reject_reason()).select(
        *SUBMISSION_OUTCOMES.columns
    )


def _existing_keys(stored_keys: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the keys that already exist in core for the accepted claims.

    For a large batch, the result is materialized so that Spark sees how small it is and avoids shuffling the batch.
    """
    existing = semi_join_batch(stored_keys, accepted, CLAIMS.key)
    return (
        materialize(existing)
        if accepted.limit(FEW_KEYS + 1).count() > FEW_KEYS
        else existing
    )


def _to_unpaid_core_rows(df: DataFrame, table: Table, status_column: str) -> DataFrame:
    """Conform rows to a core table's schema with unpaid status. Columns populated only by payment are null."""
    null_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in table.columns.items()
        if name not in df.columns
    }
    return df.withColumns(
        {status_column: lit(ClaimStatus.UNPAID), **null_columns}
    ).select(*table.columns)
