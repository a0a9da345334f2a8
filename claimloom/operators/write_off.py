"""Write-off: clear a provider's outstanding receivables after collection ends, if their total is below the limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, col, count, lit, struct

from claimloom.codes import (
    CaseEvent,
    CaseStatus,
    LedgerReason,
    LedgerType,
    ReceivableStatus,
)
from claimloom.functions.columns import array_size_or_zero
from claimloom.functions.money import money, zero_money, coalesce_amount, total
from claimloom.functions.receivables import append_event, is_outstanding
from claimloom.operators.joins import lookup_join
from claimloom.rules import STANDARD_RULES, Rules
from claimloom.sources.tables import RECEIVABLE_KEY, RECEIVABLES

COMPLETED = "WRITE-OFF COMPLETED"


def write_off_candidates(
    receivables: DataFrame, cases: DataFrame, *case_columns: str
) -> DataFrame:
    """Return outstanding receivables that have a non-null payee and a closed case."""
    closed_cases = cases.filter(col("status") == CaseStatus.CLOSE).select(
        *RECEIVABLE_KEY, *case_columns
    )
    outstanding = (
        receivables.filter(is_outstanding())
        .withColumn("prpr_id", col("acpr_payee_id"))
        .dropna(subset="prpr_id")
    )
    return outstanding.join(closed_cases, list(RECEIVABLE_KEY))


def provider_balances(
    candidates: DataFrame, rules: Rules = STANDARD_RULES, per: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate candidate count and net balance by payee and the ``per`` columns, and add an ``under_limit`` flag."""
    balances = candidates.groupBy("prpr_id", *per).agg(
        count("*").alias("receivable_count"),
        total("acpr_net_amt").alias("provider_net_amt"),
    )
    return balances.withColumn(
        "under_limit", col("provider_net_amt") < rules.write_off_limit
    )


def select_write_offs(
    receivables: DataFrame, cases: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return a summary row for each write-off, with the original row in the ``receivable`` struct.

    Each case's ``run_time`` is the first write-off run at which it is closed, so consecutive runs are evaluated
    together. A run writes off all of a payee's candidates or none. While the payee stays under the limit, each run
    sees only newly closed cases. Once a run reaches the limit, those debts remain, so all later runs reach it too.
    """
    candidates = write_off_candidates(receivables, cases, "run_time")
    # The window has one row per payee and run, regardless of the number of receivables.
    cumulative_window = Window.partitionBy("prpr_id").orderBy("run_time")
    eligible_balances = (
        provider_balances(candidates, rules, per=("run_time",))
        .withColumn("forgiven", bool_and("under_limit").over(cumulative_window))
        .filter("forgiven")
    )
    below_limit = candidates.filter(col("acpr_net_amt") < rules.write_off_limit)
    return lookup_join(
        below_limit, eligible_balances, ["prpr_id", "run_time"], "inner"
    ).select(
        "run_time",
        "prpr_id",
        *RECEIVABLE_KEY,
        "acpr_orig_amt",
        coalesce_amount("acpr_recov_amt").alias("acpr_recov_amt"),
        coalesce_amount("acpr_woff_amt").alias("current_woff_amt"),
        col("acpr_net_amt").alias("write_off_amt"),
        "provider_net_amt",
        lit(COMPLETED).alias("write_off_status"),
        struct(*RECEIVABLES.columns).alias("receivable"),
    )


def apply_write_offs(write_offs: DataFrame) -> DataFrame:
    """Move each receivable's net balance to its written-off amount and mark it inactive."""
    updates = {
        "acpr_woff_amt": money(coalesce_amount("acpr_woff_amt") + col("acpr_net_amt")),
        "acpr_net_amt": zero_money(),
        "acpr_sts": lit(ReceivableStatus.INACTIVE),
    }
    return write_offs.select("receivable.*").withColumns(updates)


def write_off_ledger_rows(write_offs: DataFrame) -> DataFrame:
    return write_offs.select(
        *RECEIVABLE_KEY,
        col("run_time").alias("acrh_create_dt"),
        lit(LedgerType.WRITE_OFF).alias("acrh_event_type"),
        col("write_off_amt").alias("acrh_amt"),
        lit(LedgerReason.SMALL_WRITE_OFF).alias("acrh_mctr_rsn"),
    )


def close_written_off_cases(cases: DataFrame, write_offs: DataFrame) -> DataFrame:
    """Return the written-off cases with a zero balance and a write-off event appended after their ``stored_events``."""
    run_time = col("run_time")
    updates = {
        "acpr_net_amt": zero_money(),
        "updt_dtm": run_time,
        "old_status": col("status"),
        "stored_events": array_size_or_zero("history"),
        "history": append_event("history", lit(CaseEvent.WRITE_OFF), run_time),
    }
    write_off_times = write_offs.select(*RECEIVABLE_KEY, "run_time")
    return (
        cases.drop("run_time")
        .join(write_off_times, list(RECEIVABLE_KEY))
        .withColumns(updates)
        .drop("run_time")
    )
