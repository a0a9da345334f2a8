"""Tests that streaming output matches a single batch run despite redeliveries, restarts and micro-batch replay."""

import os
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimloom.plans.payment import pay_claims
from claimloom.plans.recovery import post_recoveries
from claimloom.queries.adjudication_sql import CLAIM_ADJUDICATION
from claimloom.queries.trial import create_trial_warehouse
from claimloom.sources import tables
from claimloom.sources.files import read_table
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import alerts, processing, totals
from claimloom.streaming.inbox import Pace
from tests.builders import (
    NOW,
    claim,
    claim_lines,
    days_ago,
    make_df,
    line,
    posting,
    receivable,
    repayment,
    request,
    store,
    submission,
    values,
    write_file,
)
from tests.comparison import (
    assert_same_frames,
    assert_same_rows,
    assert_same_tables,
    run_sql,
)
from tests.outages import with_crash_after_publish

ONE_FILE_AT_A_TIME = Pace(max_files_per_batch=1, clock=lambda: NOW)


@pytest.fixture
def deliveries(messy_dir):
    def split_into_batches(
        table: tables.Table, order_by: str | None = None, num_duplicates: int = 20
    ) -> dict:
        """Split the table into three batches, redelivering some rows from the first in the last."""
        rows = pq.read_table(f"{messy_dir}/{table.name}.parquet").to_pylist()
        Random(table.name).shuffle(rows)
        if order_by:
            rows.sort(key=lambda row: row[order_by])
        size = len(rows) // 3
        return {
            table: [
                rows[:size],
                rows[size : 2 * size],
                rows[2 * size :] + rows[:num_duplicates],
            ]
        }

    return split_into_batches


@pytest.fixture
def follow(warehouse, messy_dir, tmp_path):
    def run_with_restart(start_stream, sources: dict, *seed_tables: tables.Table):
        """Run the stream, crashing after the first batch is published but before it is committed to the checkpoint.

        Spark replays that batch on restart.
        """
        warehouse.adopt(messy_dir, seed_tables)
        inboxes = [str(tmp_path / table.name) for table in sources]

        def write_batch(batch_index: int) -> None:
            for inbox, (table, batches) in zip(inboxes, sources.items()):
                path = Path(inbox, f"{batch_index}.parquet")
                write_file(path, table, batches[batch_index])
                os.utime(path, (batch_index + 1, batch_index + 1))

        write_batch(0)
        with pytest.raises(StreamingQueryException, match="crashed after publishing"):
            start_stream(
                with_crash_after_publish(warehouse), *inboxes, ONE_FILE_AT_A_TIME
            ).awaitTermination()
        write_batch(1)
        write_batch(2)
        restarted_query = start_stream(warehouse, *inboxes, ONE_FILE_AT_A_TIME)
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            0,
            1,
            2,
        ]
        return warehouse

    return run_with_restart


def test_claims_are_adjudicated_exactly_once(follow, deliveries, messy_dir):
    warehouse = follow(
        processing.stream_claims,
        deliveries(tables.SUBMISSIONS),
        tables.MEMBERS,
        tables.PROVIDERS,
    )
    outcomes = warehouse.read(tables.SUBMISSION_OUTCOMES).toArrow()
    expected = run_sql(CLAIM_ADJUDICATION, messy_dir)
    assert_same_rows(outcomes.drop("clcl_id"), expected.drop("clcl_id"))
    assert_same_rows(outcomes.select(["clcl_id"]), expected.select(["clcl_id"]))
    output_tables = (tables.CLAIMS, tables.REJECTS, tables.STAGED_CLAIMS)
    assert (
        sum(warehouse.read(table).count() for table in output_tables)
        == outcomes.num_rows
    )


def test_no_claim_is_paid_twice(spark, follow, deliveries, messy_dir):
    seed_tables = (tables.CLAIMS, tables.CLAIM_LINES)
    stream_warehouse = follow(
        processing.stream_payments,
        deliveries(tables.PAYMENT_REQUESTS, "request_id"),
        *seed_tables,
    )
    batch_warehouse = create_trial_warehouse(spark, messy_dir, *seed_tables)
    batch_result = pay_claims(
        batch_warehouse,
        read_table(spark, messy_dir, tables.PAYMENT_REQUESTS),
        NOW,
        first_request_wins=True,
    )
    assert_same_tables(
        stream_warehouse,
        batch_warehouse,
        [*seed_tables, tables.PAYMENT_OUTCOMES, tables.RECEIVABLES],
    )
    receivables_df = stream_warehouse.read(tables.RECEIVABLES).union(
        stream_warehouse.read(tables.RECEIVABLE_CONFLICTS)
    )
    assert_same_frames(
        receivables_df, batch_result.receivables.select(*receivables_df.columns)
    )


def test_repayments_are_posted_in_arrival_order(spark, follow, deliveries, messy_dir):
    seed_tables = (tables.RECEIVABLES, tables.LEDGER)
    stream_warehouse = follow(
        processing.stream_recoveries,
        deliveries(tables.RECOVERY_PAYMENTS, "payment_id"),
        *seed_tables,
    )
    batch_warehouse = create_trial_warehouse(spark, messy_dir, *seed_tables)
    post_recoveries(
        batch_warehouse,
        read_table(spark, messy_dir, tables.RECOVERY_PAYMENTS),
        NOW,
        order=["payment_id"],
    )
    assert_same_tables(
        stream_warehouse, batch_warehouse, [*seed_tables, tables.RECOVERY_OUTCOMES]
    )


def test_intake_volume_deduplicates_submissions_and_counts_late_data(follow):
    def make_submission(submission_id: int, offset_minutes: int, **overrides) -> dict:
        return submission(
            submission_id,
            received_at=NOW + timedelta(minutes=offset_minutes),
            **overrides,
        )

    original = make_submission(7, 59, lines=[line("10"), None, line("5")])
    batches = [
        [original, original, make_submission(8, 60, clcl_ntwk_ind=None, lines=None)],
        [make_submission(1, 0, clcl_ntwk_ind="IN"), make_submission(9, -600_000)],
        [original],
    ]
    volume_df = follow(totals.stream_intake_volume, {tables.SUBMISSIONS: batches}).read(
        totals.INTAKE_VOLUME
    )
    assert values(volume_df, *volume_df.columns) == [
        (NOW - timedelta(hours=10_000), "I", 1, 1, 100),
        (NOW, "I", 2, 4, 115),
        (NOW + timedelta(hours=1), "other", 1, 0, 0),
    ]


def test_ledger_totals_count_identical_rows_but_skip_replayed_batch(follow, warehouse):
    store(warehouse, tables.RECEIVABLES, receivable("R1", "100"))
    recovery_posting = posting("R1", "R", "RECOVERY", 10)
    batches = [
        [recovery_posting, recovery_posting, posting("R1", "W", "HOLD ")],
        [
            posting("R1", "W", "SWOF", 7),
            posting("R9", "R", "RECOVERY", None, acrh_create_dt=None),
        ],
        [recovery_posting],
    ]
    totals_df = follow(totals.stream_ledger_totals, {tables.LEDGER: batches}).read(
        totals.LEDGER_TOTALS
    )
    assert values(totals_df, *totals_df.columns) == [
        ("P1", "2026-09", 5, 30, 7, 1),
        ("none", "none", 1, 0, 0, 0),
    ]


def test_resubmissions_are_detected_across_batches(follow):
    original = submission(1, received_at=days_ago(400))
    blank_name = dict(meme_last_name=" ")
    batches = [
        [original, submission(2, lines=[line("99")]), submission(3, **blank_name)],
        [
            submission(4, meme_first_name=" ADA"),
            submission(5, lines=[line("60"), line("40")]),
            original,
        ],
        [submission(6, **blank_name), submission(7, received_at=days_ago(401))],
    ]
    alerts_df = follow(
        alerts.stream_resubmission_alerts, {tables.SUBMISSIONS: batches}
    ).read(alerts.RESUBMISSION_ALERTS)
    assert values(alerts_df, *alerts_df.columns) == [
        (4, 1, 1, 100, 399),
        (5, 1, 2, 100, 399),
        (7, 1, 3, 100, -1),
    ]


def test_repayments_join_requests_regardless_of_arrival_order(follow):
    just_after_window = NOW + timedelta(hours=72, microseconds=1)
    early_repayment = repayment(1, 5, "c1 ", received_at=days_ago(3))
    payment_request = request(2, "C2", received_at=NOW)
    sources = {
        tables.RECOVERY_PAYMENTS: [
            [early_repayment, repayment(4, 5, "", received_at=NOW)],
            [
                repayment(2, None, "C2", received_at=NOW),
                repayment(3, 5, "C2", received_at=just_after_window),
            ],
            [early_repayment, repayment(5, 5, "C3", received_at=NOW)],
        ],
        tables.PAYMENT_REQUESTS: [
            [payment_request, request(4, " ", received_at=NOW)],
            [payment_request],
            [request(1, "C1", received_at=NOW), request(5, "C3")],
        ],
    }
    pairs_df = follow(alerts.stream_early_repayments, sources).read(
        alerts.REPAYMENT_PAIRS
    )
    assert values(pairs_df, *pairs_df.columns) == [
        (1, 1, "C1", 5, True),
        (2, 2, "C2", None, False),
        (5, 5, "C3", 5, False),
    ]


def test_batch_is_recomputed_on_restart_after_write_conflict(
    spark, warehouse, tmp_path
):
    store(warehouse, tables.RECEIVABLES, receivable("R1", "100"))
    write_file(
        tmp_path / "inbox" / "1.parquet",
        tables.RECOVERY_PAYMENTS,
        [repayment(1, 70), repayment(2, 10)],
    )
    concurrent_payments = [make_df(spark, tables.RECOVERY_PAYMENTS, repayment(9, 60))]

    def clock_with_concurrent_write():
        while concurrent_payments:
            post_recoveries(
                Warehouse(spark, warehouse.root), concurrent_payments.pop(), NOW
            )
        return NOW

    trigger = Pace(clock=clock_with_concurrent_write)
    with pytest.raises(StreamingQueryException, match="published by another job"):
        processing.stream_recoveries(
            warehouse, str(tmp_path / "inbox"), trigger
        ).awaitTermination()
    processing.stream_recoveries(
        warehouse, str(tmp_path / "inbox"), trigger
    ).awaitTermination()
    outcomes = values(
        warehouse.read(tables.RECOVERY_OUTCOMES),
        "payment_id",
        "error_code",
        "remaining_net_amt",
    )
    assert outcomes == [(1, 50006, None), (2, None, 30), (9, None, 40)]


@pytest.mark.parametrize(
    "files", [[[1, 2]], [[1], [2]]], ids=["one batch", "two batches"]
)
def test_first_request_wins_receivable_key_conflict(warehouse, tmp_path, files):
    claim_ids = {1: "26S0000001", 2: "26A0000001"}
    store(warehouse, tables.CLAIMS, *map(claim, claim_ids.values()))
    store(
        warehouse,
        tables.CLAIM_LINES,
        *(row for clcl_id in claim_ids.values() for row in claim_lines(clcl_id, "100")),
    )
    for batch_index, request_ids in enumerate(files):
        rows = [
            request(request_id, claim_ids[request_id], (1, "10"))
            for request_id in request_ids
        ]
        write_file(
            tmp_path / "inbox" / f"{batch_index}.parquet", tables.PAYMENT_REQUESTS, rows
        )
        processing.stream_payments(
            warehouse, str(tmp_path / "inbox"), ONE_FILE_AT_A_TIME
        ).awaitTermination()
    assert values(warehouse.read(tables.RECEIVABLES), "clcl_id") == [claim_ids[1]]
    assert values(warehouse.read(tables.RECEIVABLE_CONFLICTS), "clcl_id") == [
        claim_ids[2]
    ]


def test_cloned_warehouse_does_not_skip_its_first_ledger_batch(
    spark, warehouse, tmp_path
):
    def stream_posting(target: Warehouse, inbox: str, amount: int) -> None:
        write_file(
            tmp_path / inbox / "1.parquet",
            tables.LEDGER,
            [posting("R1", "R", "RECOVERY", amount)],
        )
        totals.stream_ledger_totals(
            target, str(tmp_path / inbox), ONE_FILE_AT_A_TIME
        ).awaitTermination()

    stream_posting(warehouse, "first", 5)
    trial_warehouse = create_trial_warehouse(
        spark, warehouse.root, totals.LEDGER_TOTALS
    )
    stream_posting(trial_warehouse, "second", 7)
    assert values(trial_warehouse.read(totals.LEDGER_TOTALS), "recovered") == [12]
