"""Predicates and column helpers for receivables, ledger entries and case histories."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
)

from claimloom.codes import LedgerReason, LedgerType, ReceivableStatus, ReceivableType
from claimloom.functions.columns import (
    ColumnOrName,
    as_column,
    array_size_or_zero,
    is_true,
)
from claimloom.rules import Rules


def is_active() -> Column:
    return col("acpr_sts") == ReceivableStatus.ACTIVE


def is_outstanding() -> Column:
    """Match active receivables with a positive balance."""
    return is_active() & (col("acpr_net_amt") > 0)


def is_not_void() -> Column:
    """Match receivables that have not been voided."""
    return ~col("acpr_sts").eqNullSafe(ReceivableStatus.VOID)


def is_collectable_type(rules: Rules) -> Column:
    """Match fully disallowed charges, and reductions with a collectable explanation code."""
    acpr_type = col("acpr_type")
    is_collectable = col("excd_id").isin(*rules.collectable_codes)
    return (acpr_type == ReceivableType.WHOLE_CHARGE) | (
        (acpr_type == ReceivableType.REDUCTION) & is_collectable
    )


def is_recovery() -> Column:
    return col("acrh_event_type") == LedgerType.RECOVERY


def is_write_off() -> Column:
    return (col("acrh_event_type") == LedgerType.WRITE_OFF) & (
        col("acrh_mctr_rsn") == LedgerReason.SMALL_WRITE_OFF
    )


def is_hold() -> Column:
    """Match hold entries. Holds are entered manually, so the reason may be padded with spaces."""
    return (col("acrh_event_type") == LedgerType.WRITE_OFF) & (
        trim("acrh_mctr_rsn") == LedgerReason.HOLD
    )


def is_hold_release() -> Column:
    return (col("acrh_event_type") == LedgerType.REVERSAL) & (
        col("acrh_mctr_rsn") == LedgerReason.HOLD_ENDED
    )


def count_events(history: ColumnOrName, *events: str) -> Column:
    return array_size_or_zero(
        F.filter(as_column(history)["status"], lambda status: status.isin(*events))
    )


def has_event(history: ColumnOrName, event: str) -> Column:
    return is_true(array_contains(as_column(history)["status"], event))


def history_entry(event: Column, timestamp: Column) -> Column:
    return struct(event.alias("status"), timestamp.alias("updt_dtm"))


def append_events(history: ColumnOrName, entries: Column) -> Column:
    return concat(coalesce(history, array()), entries)


def append_event(history: ColumnOrName, event: Column, timestamp: Column) -> Column:
    return append_events(history, array(history_entry(event, timestamp)))


def sort_history(history: ColumnOrName) -> Column:
    """Sort history entries by timestamp, nulls first. Entries from the same run keep their insertion order."""

    def sort_key(entry: Column, position: Column) -> Column:
        return struct(
            entry["updt_dtm"].alias("updt_dtm"),
            position.alias("position"),
            entry["status"].alias("status"),
        )

    return sort_array(transform(history, sort_key))


def latest_event(history: ColumnOrName) -> Column:
    return try_element_at(sort_history(history), lit(-1))
