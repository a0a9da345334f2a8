"""Process clerks' orders on a claim's receivables: place a collection hold, release it, or void the receivables.

Orders apply in ``order_id`` order. The result depends only on the first void per claim and the last release per
receivable, so any number of orders on a claim can be resolved with aggregations instead of a sequential replay.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, lit, when

from claimloom.codes import LedgerReason, LedgerType, OrderAction, ReceivableStatus
from claimloom.functions.columns import is_true
from claimloom.functions.dates import moment
from claimloom.functions.money import zero_money
from claimloom.functions.receivables import is_active
from claimloom.functions.text import normalize_code, null_if_empty
from claimloom.operators.collection import HOLD_SCOPE, count_active_holds
from claimloom.operators.joins import lookup_join
from claimloom.sources.tables import ORDER_OUTCOMES, RECEIVABLE_KEY

ACCEPTED = "accepted"
REFUSED = "refused"
NO_RECEIVABLE = "no receivable"


def decide_orders(orders: DataFrame, receivables: DataFrame) -> DataFrame:
    """Return each order's outcome per receivable of its claim. A receivable accepts any valid action while active."""
    orders = (
        orders.dropna(subset="order_id")
        .withColumn("clcl_id", null_if_empty(normalize_code("clcl_id")))
        .distinct()
    )
    voids = (
        orders.filter(_has_action(OrderAction.VOID))
        .groupBy("clcl_id")
        .agg(F.min("order_id").alias("first_void"))
    )
    receivable_statuses = receivables.select("clcl_id", *RECEIVABLE_KEY, "acpr_sts")
    joined = lookup_join(
        lookup_join(orders, voids, "clcl_id"), receivable_statuses, "clcl_id"
    )
    is_accepted = (
        is_active()
        & _has_action(*OrderAction.ALL)
        & ~is_true(expr("order_id > first_void"))
    )
    outcome = (
        when(isnull("acpr_ref_id"), NO_RECEIVABLE)
        .when(is_accepted, ACCEPTED)
        .otherwise(REFUSED)
    )
    return joined.withColumn("outcome", outcome).select(*ORDER_OUTCOMES.columns)


def void_receivables(receivables: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the receivables with an accepted void order, marked as void. Amounts and holds are unchanged."""
    voided = receivables.join(
        _accepted_orders(outcomes, OrderAction.VOID), list(RECEIVABLE_KEY), "left_semi"
    )
    return voided.withColumn("acpr_sts", lit(ReceivableStatus.VOID))


def hold_ledger_rows(outcomes: DataFrame, run_time: datetime) -> DataFrame:
    return _build_ledger_rows(
        _accepted_orders(outcomes, OrderAction.HOLD),
        LedgerType.WRITE_OFF,
        LedgerReason.HOLD,
        run_time,
    )


def release_ledger_rows(
    outcomes: DataFrame, ledger: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one reversal per released hold. A release covers active holds in ``ledger`` and new holds preceding it."""
    releases = _accepted_orders(outcomes, OrderAction.RELEASE).groupBy(*HOLD_SCOPE)
    releases = releases.agg(
        F.max("order_id").alias("last_release"), F.min("acpr_type").alias("acpr_type")
    )
    new_holds = lookup_join(
        _accepted_orders(outcomes, OrderAction.HOLD),
        releases.drop("acpr_type"),
        HOLD_SCOPE,
        "inner",
    )
    existing_holds = releases.join(count_active_holds(ledger), HOLD_SCOPE).select(
        "*", explode(expr("sequence(1, holds)"))
    )
    released = (
        new_holds.filter("order_id < last_release")
        .select(*RECEIVABLE_KEY)
        .union(existing_holds.select(*RECEIVABLE_KEY))
    )
    return _build_ledger_rows(
        released, LedgerType.REVERSAL, LedgerReason.HOLD_ENDED, run_time
    )


def _has_action(*actions: str) -> Column:
    return col("action").isin(*actions)


def _accepted_orders(outcomes: DataFrame, action: str) -> DataFrame:
    return outcomes.filter((col("outcome") == ACCEPTED) & _has_action(action))


def _build_ledger_rows(
    receivables: DataFrame, event_type: str, reason: str, run_time: datetime
) -> DataFrame:
    return receivables.select(
        *RECEIVABLE_KEY,
        moment(run_time).alias("acrh_create_dt"),
        lit(event_type).alias("acrh_event_type"),
        zero_money().alias("acrh_amt"),
        lit(reason).alias("acrh_mctr_rsn"),
    )
