"""Jobs for debts shared by multiple claims.

A stored link applies to all later recovery and collection runs: the debt can be repaid under each linked claim,
counts towards the collection minimum once per claim, and generates its letters once per claim.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimloom.codes import JobId
from claimloom.operators.joins import upsert_rows
from claimloom.plans.audit import JobRun
from claimloom.plans.collection import process_live_cases
from claimloom.plans.recovery import book_repayments
from claimloom.reports.collection import shared_debt_positions
from claimloom.rules import STANDARD_RULES, Rules
from claimloom.sources.links import derive_direct_links
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import CASES, CLAIMS, LINKS, OWN, RECEIVABLES, SHARED
from claimloom.sources.warehouse import Warehouse, append


def record_links(warehouse: Warehouse, links: DataFrame, run_time: datetime) -> None:
    """Link claims to all receivables under a reference, deduplicating pairs and dropping those with null keys."""
    with JobRun(warehouse, "record_links", run_time) as run:
        _store_links(run, links)


def recover_and_collect(
    warehouse: Warehouse,
    links: DataFrame,
    payments: DataFrame,
    run_time: datetime,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Record links, post repayments and run collection in one atomic commit. Returns each receivable's position."""
    with JobRun(warehouse, "recover_and_collect", run_time, JobId.COLLECTION) as run:
        _store_links(run, links)
        run.advance()
        outcomes = book_repayments(run, payments)
        run.advance()
        processed = process_live_cases(run, rules)
    shared_links = warehouse.read_partitions(LINKS, [SHARED]).select(*LINKS.key)
    return shared_debt_positions(
        *map(warehouse.read, (RECEIVABLES, CLAIMS, CASES)),
        shared_links,
        outcomes,
        processed
    )


def _store_links(run: JobRun, links: DataFrame) -> None:
    warehouse = run.warehouse
    shared_links = materialize(
        links.select(*LINKS.key).dropna().distinct().withColumn("shared", lit(True))
    )
    if warehouse.holds(LINKS):
        change = warehouse.update(LINKS, shared_links, partitions=[OWN, SHARED])
    else:
        change = append(
            LINKS,
            upsert_rows(
                derive_direct_links(warehouse.read(RECEIVABLES)),
                shared_links,
                LINKS.key,
            ),
        )
    run.step("Store the links", change)
