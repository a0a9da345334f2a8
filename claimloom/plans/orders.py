"""The job that applies manual hold, release and void orders to receivables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from claimloom.codes import JobId
from claimloom.functions.text import normalize_code
from claimloom.operators import orders as rules
from claimloom.plans.audit import JobRun
from claimloom.sources.links import get_receivable_lookup
from claimloom.sources.ranges import Reach
from claimloom.sources.tables import HOLDS, LEDGER, ORDER_OUTCOMES, RECEIVABLES
from claimloom.sources.warehouse import Warehouse, append


def post_orders(
    warehouse: Warehouse, orders: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply hold, release and void orders to claim receivables. The next collection run updates their cases.

    Returns the outcome of each order for each receivable that it matches. Orders without an id, and those processed
    by an earlier run, are skipped.
    """
    with JobRun(warehouse, "post_orders", run_time, JobId.COLLECTION) as run:
        orders = run.unanswered(orders, ORDER_OUTCOMES, "order_id")
        lookup = get_receivable_lookup(
            warehouse,
            Reach(orders.withColumn("clcl_id", normalize_code("clcl_id")), "clcl_id"),
        )
        decisions = rules.decide_orders(orders, warehouse.read(RECEIVABLES, lookup))
        outcomes = run.step_and_read(
            "Answer the orders", append(ORDER_OUTCOMES, decisions)
        )
        rejections = {
            "Refuse orders": rules.REFUSED,
            "Report orders that address nothing": rules.NO_RECEIVABLE,
        }
        run.tally(
            outcomes,
            {
                step: count_if(col("outcome") == outcome)
                for step, outcome in rejections.items()
            },
        )

        voided = rules.void_receivables(
            warehouse.read_open(RECEIVABLES, lookup), outcomes
        )
        run.step("Void receivables", warehouse.update(RECEIVABLES, voided))
        run.step(
            "Add holds to the ledger",
            append(LEDGER, rules.hold_ledger_rows(outcomes, run_time)),
        )
        reversals = rules.release_ledger_rows(
            outcomes, warehouse.read_partitions(LEDGER, [HOLDS]), run_time
        )
        run.step("Reverse the released holds", append(LEDGER, reversals))
    return outcomes
