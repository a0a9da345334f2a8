"""Reject staged claims and build the corresponding reject table rows.

A claim's ``reject_reasons`` mirror its rows in the reject table, so checks never need to query that table.
``reject_added`` flags the claims that need a new reject row.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    lit,
    when,
)

from claimloom.codes import REJECT_REASONS, ClaimStatus
from claimloom.functions.columns import array_size_or_zero, is_true, translate_code
from claimloom.functions.dates import moment
from claimloom.operators.intake import line_count, lines_with_header_status
from claimloom.sources.tables import REJECTS, TIME


def is_rejected() -> Column:
    return is_true(col("clcl_cur_sts").isin(*ClaimStatus.REJECTED))


def is_missing_reject_reason() -> Column:
    return is_rejected() & (array_size_or_zero("reject_reasons") == 0)


def reject_reason() -> Column:
    """Return the reject reason for the claim's status, or null if the status is not a rejection."""
    return translate_code("clcl_cur_sts", REJECT_REASONS)


def reject_failed(validated: DataFrame) -> DataFrame:
    """Propagate the reject status of ``failed`` claims to their lines and record the reject reason.

    Match failures are always recorded. Date and tax id failures are recorded only if the reason is not already present.
    """
    failed, reason = col("failed"), reject_reason()
    unmatched = col("clcl_cur_sts").isin(ClaimStatus.NO_MEMBER, ClaimStatus.NO_PROVIDER)
    needs_reject_row = failed & (
        unmatched | ~is_true(array_contains("reject_reasons", reason))
    )
    line_updates = {
        "lines": when(failed, lines_with_header_status()).otherwise(col("lines")),
        "lines_marked": when(failed, line_count()).otherwise(0),
    }
    return validated.withColumns(
        line_updates | _append_reject_reason(validated, needs_reject_row, reason)
    )


def backfill_rejects(staged: DataFrame) -> DataFrame:
    """Add a reason to rejected claims that have none, and flag them as ``backfilled``."""
    needs_backfill = is_missing_reject_reason()
    return staged.withColumns(
        {"backfilled": needs_backfill}
        | _append_reject_reason(staged, needs_backfill, reject_reason())
    )


def new_rejects(staged: DataFrame, run_time: datetime) -> DataFrame:
    """Build reject rows for the claims flagged with ``reject_added``."""
    reject_columns = {
        "rjct_reas": reject_reason(),
        "backfilled": _optional_flag(staged, "backfilled"),
        "updt_dtm": moment(run_time),
    }
    return (
        staged.filter("reject_added")
        .withColumns(reject_columns)
        .select(*REJECTS.columns)
    )


def existing_rejects(staged: DataFrame) -> DataFrame:
    """Reconstruct reject rows from an imported staging table. Their timestamps are unknown and left null."""
    exploded = staged.withColumn("rjct_reas", explode("reject_reasons"))
    return exploded.withColumns(
        {"backfilled": lit(False), "updt_dtm": lit(None).cast(TIME)}
    ).select(*REJECTS.columns)


def _append_reject_reason(
    staged: DataFrame, condition: Column, reason: Column
) -> dict[str, Column]:
    reasons = col("reject_reasons")
    return {
        "reject_reasons": when(
            condition, concat(coalesce(reasons, array()), array(reason))
        ).otherwise(reasons),
        "reject_added": condition | _optional_flag(staged, "reject_added"),
    }


def _optional_flag(staged: DataFrame, name: str) -> Column:
    """Return the flag column if an earlier step added it, otherwise a false literal."""
    return col(name) if name in staged.columns else lit(False)
