"""Maintain totals incrementally. Each batch is pre-aggregated, and only the affected month partitions are rewritten."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from claimloom.codes import Network
from claimloom.functions.dates import hour_start, format_year_month
from claimloom.functions.money import total
from claimloom.functions.receivables import is_hold, is_recovery, is_write_off
from claimloom.functions.text import cut, known_or_other, label
from claimloom.operators.intake import line_count, total_charge
from claimloom.operators.joins import lookup_join, semi_join_batch
from claimloom.plans.audit import JobRun
from claimloom.sources.ranges import Reach
from claimloom.sources.tables import (
    BY_OWN_MONTH,
    LEDGER,
    LONG,
    MONEY,
    RECEIVABLE_KEY,
    RECEIVABLES,
    SUBMISSIONS,
    TEXT,
    TIME,
    Table,
    partition_by_month,
)
from claimloom.sources.warehouse import (
    Change,
    Warehouse,
    append,
    list_partitions,
    overwrite_partitions,
)
from claimloom.streaming.inbox import CATCH_UP, Pace, start_table_stream

COUNTED_SUBMISSIONS = Table(
    "counted_submissions",
    dict(submission_id=LONG, hour_start=TIME),
    partition=partition_by_month("hour_start"),
)

INTAKE_VOLUME = Table(
    "intake_volume",
    dict(
        hour_start=TIME,
        network=TEXT,
        claim_count=LONG,
        line_count=LONG,
        total_charge=MONEY,
    ),
    key=("hour_start", "network"),
    partition=partition_by_month("hour_start"),
)

LEDGER_TOTALS = Table(
    "ledger_totals",
    dict(
        prpr_id=TEXT,
        month=TEXT,
        postings=LONG,
        recovered=MONEY,
        written_off=MONEY,
        holds=LONG,
    ),
    key=("prpr_id", "month"),
    partition=BY_OWN_MONTH,
)

LAST_LEDGER_BATCH = "last_ledger_totals_batch"


def update_intake_volume(
    warehouse: Warehouse, submissions: DataFrame, run_time: datetime
) -> None:
    """Add the submissions that have not been counted yet to ``INTAKE_VOLUME``."""
    claims = submissions.select(
        "submission_id",
        hour_start("received_at").alias("hour_start"),
        known_or_other(cut("clcl_ntwk_ind", 1), Network.ALL).alias("network"),
        line_count().alias("lines"),
        total_charge().alias("charge"),
    )
    with JobRun(warehouse, "intake_volume", run_time) as run:
        months = list_partitions(INTAKE_VOLUME, claims)
        new_claims = run.unanswered(
            claims.distinct(), COUNTED_SUBMISSIONS, "submission_id", months
        )
        recorded_claims = run.step_and_read(
            "Note the new submissions", append(COUNTED_SUBMISSIONS, new_claims)
        )
        increments = recorded_claims.groupBy(*INTAKE_VOLUME.key).agg(
            count("*").alias("claim_count"),
            F.sum("lines").alias("line_count"),
            total("charge").alias("total_charge"),
        )
        run.step(
            "Update their hours",
            _increment_totals(warehouse, INTAKE_VOLUME, months, increments),
        )


def stream_intake_volume(
    warehouse: Warehouse, folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain claim, line and charge totals by hour and network in ``INTAKE_VOLUME``, counting each submission once."""

    def process_batch(submissions: DataFrame, _: str) -> None:
        update_intake_volume(warehouse, submissions, pace.clock())

    return start_table_stream(
        warehouse, "intake_volume", {SUBMISSIONS: folder}, pace, process_batch
    )


def stream_ledger_totals(
    warehouse: Warehouse, folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain posting totals by provider and month in ``LEDGER_TOTALS``.

    Ledger rows have no ID and identical rows all count, so a replayed batch is detected by its stream ID and batch ID.
    """

    def process_batch(postings: DataFrame, batch_name: str) -> None:
        if batch_name == warehouse.mark(LAST_LEDGER_BATCH):
            return
        with JobRun(warehouse, "ledger_totals", pace.clock()) as run:
            postings = postings.withColumn(
                "month", label(format_year_month("acrh_create_dt"))
            )
            months = list_partitions(LEDGER_TOTALS, postings)
            receivables = semi_join_batch(
                warehouse.read(RECEIVABLES, Reach(postings, "acpr_ref_id")),
                postings,
                RECEIVABLE_KEY,
            )
            increments = (
                lookup_join(
                    postings,
                    receivables.select(*RECEIVABLE_KEY, "acpr_payee_id"),
                    RECEIVABLE_KEY,
                )
                .groupBy(label("acpr_payee_id").alias("prpr_id"), "month")
                .agg(
                    count("*").alias("postings"),
                    total("acrh_amt", is_recovery()).alias("recovered"),
                    total("acrh_amt", is_write_off()).alias("written_off"),
                    count_if(is_hold()).alias("holds"),
                )
            )
            run.step(
                "Update the monthly totals",
                _increment_totals(warehouse, LEDGER_TOTALS, months, increments),
            )
            run.marks[LAST_LEDGER_BATCH] = batch_name

    return start_table_stream(
        warehouse, "ledger_totals", {LEDGER: folder}, pace, process_batch
    )


def _increment_totals(
    warehouse: Warehouse, table: Table, months: list[str], increments: DataFrame
) -> Change:
    """Return a change that adds ``increments`` to the stored totals by key. They must all fall within ``months``."""
    sum_exprs = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in table.columns.items()
        if name not in table.key
    )
    stored_totals = warehouse.read_partitions(table, months).select(*table.columns)
    return overwrite_partitions(
        table,
        months,
        increments.unionByName(stored_totals).groupBy(*table.key).agg(*sum_exprs),
    )
