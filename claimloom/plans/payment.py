"""The job that pays claims."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimloom.operators import payment, recovery
from claimloom.operators.joins import prefilter_by_batch, semi_join_batch
from claimloom.operators.offsets import match_offsets
from claimloom.plans.audit import JobRun
from claimloom.sources.links import derive_direct_links
from claimloom.sources.ranges import Reach
from claimloom.sources.scratch import checkpoint, materialize
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    CLOSED,
    HOLDS,
    LEDGER,
    LINKS,
    OFFSETS,
    PAYMENT_OUTCOMES,
    RECEIVABLE_CONFLICTS,
    RECEIVABLES,
    ROW_STATE,
)
from claimloom.sources.warehouse import Warehouse, append


class Payments(NamedTuple):
    # The outcome of each request.
    outcomes: DataFrame
    # All lines of the paid claims; ``listed`` flags those that were priced.
    lines: DataFrame
    # The new receivables. Those flagged ``key_conflict`` were quarantined instead of posted.
    receivables: DataFrame


def pay_claims(
    warehouse: Warehouse,
    requests: DataFrame,
    run_time: datetime,
    first_request_wins: bool = False,
) -> Payments:
    """Pay each unpaid claim using its earliest request. Requests processed by an earlier run are skipped.

    Only the range partitions of the requested claims are read, and only their unpaid claims and lines are rewritten.
    New receivables with a duplicate key are all quarantined, unless ``first_request_wins`` keeps the earliest.
    """
    with JobRun(warehouse, "pay_claims", run_time) as run:
        settled = settle_requests(run, requests)
        receivables = open_receivables(run, settled, first_request_wins)
        run.step(
            "Open receivables with their claim links",
            append(RECEIVABLES, receivables.filter("NOT key_conflict")),
        )
    return Payments(
        run.written(PAYMENT_OUTCOMES),
        run.written(CLAIM_LINES).drop(ROW_STATE),
        receivables,
    )


def pay_and_offset(
    warehouse: Warehouse, requests: DataFrame, run_time: datetime
) -> DataFrame:
    """Pay claims, offsetting payments against each provider's open receivables, oldest first. Returns the offsets."""
    with JobRun(warehouse, "pay_and_offset", run_time) as run:
        settled = settle_requests(run, requests)
        receivables = warehouse.read_open(RECEIVABLES)
        new_receivables = (
            open_receivables(run, settled)
            .filter("NOT key_conflict")
            .select(*RECEIVABLES.columns)
        )
        offsets = match_offsets(
            settled, receivables, warehouse.read_partitions(LEDGER, [HOLDS])
        )
        offsets = run.step_and_read(
            "Set payments off against debts", append(OFFSETS, offsets)
        )

        repayments = offsets.withColumns(
            {"recov_amt": col("offset_amt"), "error_code": lit(None)}
        )
        posted = recovery.post_to_receivables(receivables, repayments).unionByName(
            new_receivables
        )
        run.step(
            "Pay down and open receivables",
            warehouse.update(RECEIVABLES, posted, keys=offsets),
        )
        run.step(
            "Add the offsets to the ledger",
            append(LEDGER, recovery.recovery_ledger_rows(repayments, run_time)),
        )
    return offsets


def settle_requests(run: JobRun, requests: DataFrame) -> DataFrame:
    """Price and settle the requested claims, record the request outcomes, and return the paid claim headers."""
    warehouse = run.warehouse
    requests = payment.clean_requests(
        run.unanswered(requests, PAYMENT_OUTCOMES, "request_id")
    )
    claim_lookup = Reach(requests, "clcl_id")
    headers = prefilter_by_batch(
        warehouse.read_open(CLAIMS, claim_lookup), requests, CLAIMS.key
    )
    payable_claims = materialize(payment.screen_payments(requests, headers))
    # Start rewriting the remaining unpaid lines early: it is the largest write and does not depend on pricing.
    run.prepare(warehouse.remove(CLAIM_LINES, payable_claims, by=CLAIMS.key))
    lines = prefilter_by_batch(
        warehouse.read_open(CLAIM_LINES, claim_lookup), payable_claims, CLAIMS.key
    )
    priced_lines = checkpoint(payment.price_lines(lines, payable_claims))
    settled = materialize(payment.settle_claims(payable_claims, priced_lines))

    run.step("Settle claim headers", warehouse.update(CLAIMS, settled))
    paid_lines = payment.settle_lines(priced_lines, settled).withColumn(
        ROW_STATE, lit(CLOSED)
    )
    run.step("Price and settle their lines", append(CLAIM_LINES, paid_lines))
    outcomes = payment.payment_outcomes(
        requests, warehouse.read(CLAIMS, claim_lookup), settled
    )
    run.step("Answer the requests", append(PAYMENT_OUTCOMES, outcomes))
    return settled


def open_receivables(
    run: JobRun, settled: DataFrame, first_request_wins: bool = False
) -> DataFrame:
    """Return the new receivables. Those with a ``key_conflict`` are quarantined; the caller posts the rest."""
    warehouse = run.warehouse
    receivables = payment.create_receivables(settled, run.run_time)
    existing = warehouse.read(RECEIVABLES, Reach(receivables, "acpr_ref_id"))
    receivables = checkpoint(
        payment.flag_key_conflicts(receivables, existing, first_request_wins)
    )
    run.step(
        "Set aside receivables whose key clashes",
        append(RECEIVABLE_CONFLICTS, receivables.filter("key_conflict")),
    )
    if warehouse.holds(LINKS):
        existing_links = semi_join_batch(
            warehouse.read(LINKS, Reach(receivables, "clcl_id")), settled, ["clcl_id"]
        )
        links = derive_direct_links(receivables.filter("NOT key_conflict")).join(
            existing_links, list(LINKS.key), "left_anti"
        )
        run.step("Add the new links to the link table", append(LINKS, links))
    return receivables
