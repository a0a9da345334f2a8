"""Standalone streaming jobs for adjudication, payment and recovery. ``calls`` runs all three in one stream.

Each micro-batch runs through the regular batch job. That job skips calls it has already processed, which handles both
duplicate calls from senders and batches replayed after a crash.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from claimloom.operators import payment, recovery
from claimloom.plans.adjudication import adjudicate
from claimloom.plans.payment import pay_claims
from claimloom.plans.recovery import post_recoveries
from claimloom.sources.tables import (
    CLAIMS,
    LEDGER,
    PAYMENT_OUTCOMES,
    PAYMENT_REQUESTS,
    RECEIVABLE_KEY,
    RECEIVABLES,
    RECOVERY_OUTCOMES,
    RECOVERY_PAYMENTS,
    SUBMISSIONS,
)
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.inbox import CATCH_UP, Pace, start_table_stream


def stream_claims(
    warehouse: Warehouse, folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Adjudicate the submissions that arrive in ``folder``. Claim numbering continues across batches and restarts."""

    def process_batch(submissions: DataFrame, _: str) -> None:
        adjudicate(warehouse, submissions, pace.clock())

    return start_table_stream(
        warehouse, "claims", {SUBMISSIONS: folder}, pace, process_batch
    )


def stream_payments(
    warehouse: Warehouse, folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Pay claims as the requests arrive in ``folder``."""

    def process_batch(requests: DataFrame, _: str) -> None:
        pay_claims(warehouse, requests, pace.clock(), first_request_wins=True)

    return start_table_stream(
        warehouse, "payments", {PAYMENT_REQUESTS: folder}, pace, process_batch
    )


def stream_recoveries(
    warehouse: Warehouse, folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Post repayments from ``folder`` in arrival order, regardless of their ``received_at`` timestamps."""

    def process_batch(payments: DataFrame, _: str) -> None:
        post_recoveries(warehouse, payments, pace.clock(), recovery.BY_ARRIVAL)

    return start_table_stream(
        warehouse, "recoveries", {RECOVERY_PAYMENTS: folder}, pace, process_batch
    )


def payment_positions(warehouse: Warehouse) -> DataFrame:
    """Return every claim with the ID of the request that paid it and its count of refused requests."""
    outcome = col("outcome")
    request_stats = (
        warehouse.read(PAYMENT_OUTCOMES)
        .groupBy("clcl_id")
        .agg(
            F.min(when(outcome == payment.PAID, col("request_id"))).alias("paid_by"),
            count_if(outcome == payment.REFUSED).alias("refused_requests"),
        )
    )
    claims = (
        warehouse.read(CLAIMS)
        .join(request_stats, "clcl_id", "left")
        .fillna(0, "refused_requests")
    )
    return claims.select(
        "clcl_id", "paid_by", "clcl_cur_sts", "clcl_tot_payable", "refused_requests"
    )


def recovery_positions(warehouse: Warehouse) -> DataFrame:
    """Return every receivable with its balances and its counts of accepted repayments and ledger rows."""
    join_keys = list(RECEIVABLE_KEY)
    accepted_payments = warehouse.read(RECOVERY_OUTCOMES).filter(recovery.is_accepted())
    return (
        warehouse.read(RECEIVABLES)
        .select(*join_keys, "acpr_sts", "acpr_net_amt", "acpr_recov_amt")
        .join(
            accepted_payments.groupBy(*join_keys).agg(
                count("*").alias("accepted_payments")
            ),
            join_keys,
            "left",
        )
        .join(
            warehouse.read(LEDGER)
            .groupBy(*join_keys)
            .agg(count("*").alias("ledger_rows")),
            join_keys,
            "left",
        )
        .fillna(0, ["accepted_payments", "ledger_rows"])
    )
