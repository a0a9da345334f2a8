"""The job that posts providers' repayments."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit

from claimloom.codes import StepStatus
from claimloom.functions.dates import moment
from claimloom.operators import recovery
from claimloom.operators.joins import prefilter_by_batch
from claimloom.operators.ordering import number_rows
from claimloom.plans.audit import JobRun
from claimloom.sources.links import get_receivable_lookup, read_shared_links
from claimloom.sources.ranges import Reach
from claimloom.sources.scratch import checkpoint
from claimloom.sources.tables import (
    ERROR_LOG,
    LEDGER,
    RECEIVABLE_KEY,
    RECEIVABLES,
    RECOVERY_OUTCOMES,
    STEP_LOG,
)
from claimloom.sources.warehouse import Warehouse, append


def post_recoveries(
    warehouse: Warehouse,
    payments: DataFrame,
    run_time: datetime,
    order: Sequence[str] = recovery.BY_TIME_RECEIVED,
    run_per_payment: bool = False,
) -> DataFrame:
    """Post the repayments in ``order``, and return a receipt or an error code for each.

    Payments processed by an earlier run are skipped. Rejections are logged under this run's id. For a per-payment
    audit trail, ``run_per_payment`` assigns each well-formed payment its own run id instead, at the cost of a global
    sort.
    """
    with JobRun(warehouse, "post_recoveries", run_time) as run:
        outcomes = book_repayments(run, payments, order, run_per_payment)
    return recovery.recovery_receipts(outcomes)


def book_repayments(
    run: JobRun,
    payments: DataFrame,
    order: Sequence[str] = recovery.BY_TIME_RECEIVED,
    run_per_payment: bool = False,
) -> DataFrame:
    """Execute the steps of ``post_recoveries`` within an existing run. Returns the outcomes."""
    warehouse = run.warehouse
    validated = checkpoint(
        recovery.validate_recoveries(
            run.unanswered(payments, RECOVERY_OUTCOMES, "payment_id")
        )
    )
    claim_ids = Reach(validated, "clcl_id")
    receivables = warehouse.read_open(
        RECEIVABLES, get_receivable_lookup(warehouse, claim_ids)
    )
    decisions = recovery.apply_recoveries(
        validated, receivables, order, links=read_shared_links(warehouse, claim_ids)
    )
    outcomes = run.step_and_read(
        "Validate and answer the payments", append(RECOVERY_OUTCOMES, decisions)
    )

    accepted = outcomes.filter(recovery.is_accepted())
    posted = recovery.post_to_receivables(
        prefilter_by_batch(receivables, accepted, RECEIVABLE_KEY), outcomes
    )
    run.step(
        "Update receivable balances",
        warehouse.update(RECEIVABLES, posted, keys=accepted),
    )
    run.step(
        "Add recoveries to the ledger",
        append(LEDGER, recovery.recovery_ledger_rows(outcomes, run.run_time)),
    )

    well_formed = outcomes.filter(recovery.is_well_formed()).select(
        *order, "error_code"
    )
    if run_per_payment:
        well_formed, count = number_rows(
            well_formed, order, "run_id", after=run.run_id - 1
        )
        run.run_id += count
    else:
        well_formed = well_formed.withColumn("run_id", lit(run.run_id).cast("long"))
    _log_refusals(run, recovery.logged_refusals(well_formed))
    return outcomes


def _log_refusals(run: JobRun, rejected_payments: DataFrame) -> None:
    description = format_string("Post repayment %d", "payment_id")
    timestamp = moment(run.run_time)
    entries = rejected_payments.withColumns(
        {
            "job_id": lit(run.job_id),
            "job_name": lit(run.job_name),
            "step_desc": description,
            "status": lit(StepStatus.ERROR),
            "step_dtm": timestamp,
            "rows_processed": lit(0).cast("long"),
            "user_def_msg": description,
            "err_dtm": timestamp,
            "call_id": col("payment_id"),
        }
    )
    run.step(
        "Log refusals as errors", append(ERROR_LOG, entries.select(*ERROR_LOG.columns))
    )
    run.step(
        "Log the steps that refused them",
        append(STEP_LOG, entries.select(*STEP_LOG.columns)),
    )
