"""Tests for streaming all call types from a date-partitioned inbox: crash recovery, late and unreadable files."""

import shutil
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from claimloom.plans.audit import JobRun
from claimloom.sources import tables
from claimloom.sources.tables import (
    ERROR_LOG,
    PAYMENT_REQUESTS,
    RECOVERY_PAYMENTS,
    SUBMISSIONS,
    UNREADABLE_FILES,
)
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import alerts, totals
from claimloom.streaming.calls import call_answers, retry_unreadable_files, stream_calls
from claimloom.streaming.inbox import Pace
from tests.builders import (
    NOW,
    member,
    provider,
    repayment,
    request,
    store,
    submission,
    values,
    write_file,
)
from tests.outages import with_write_failure

FIXED_CLOCK_TRIGGER = Pace(clock=lambda: NOW)
NEW_CLAIM = "26O0000001"


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "the inbox"


@pytest.fixture
def send(inbox):
    def write_inbox_file(
        day: int, table: tables.Table, *rows: dict, name: str = "calls"
    ):
        path = inbox / f"2026-10-{day:02}" / table.name / f"{name}.parquet"
        write_file(path, table, rows)
        return path

    return write_inbox_file


def file_names(df, column: str) -> list[str]:
    return sorted(path.split("/")[-1] for path in values(df, column))


def test_processes_submission_payment_and_repayment_exactly_once_after_crash(
    warehouse, inbox, send, tmp_path
):
    store(warehouse, tables.MEMBERS, member(1))
    store(warehouse, tables.PROVIDERS, provider())
    repayment_file = send(
        2, RECOVERY_PAYMENTS, repayment(1, 10, NEW_CLAIM.lower()), repayment(2, 1, " ")
    )
    send(2, PAYMENT_REQUESTS, request(1, NEW_CLAIM, (1, "30")))
    send(2, SUBMISSIONS, submission(1), submission(1))
    with pytest.raises(StreamingQueryException, match="cannot be written"):
        stream_calls(
            with_write_failure(warehouse, tables.LEDGER),
            str(inbox),
            FIXED_CLOCK_TRIGGER,
        )
    stream_calls(warehouse, str(inbox), FIXED_CLOCK_TRIGGER)

    shutil.copy(
        repayment_file,
        send(3, RECOVERY_PAYMENTS, repayment(3, 25, NEW_CLAIM)).with_name(
            "again.parquet"
        ),
    )
    stream_calls(warehouse, str(inbox), FIXED_CLOCK_TRIGGER)
    send(2, RECOVERY_PAYMENTS, repayment(4, 20, NEW_CLAIM), name="late [1]")
    stream_calls(warehouse, str(inbox), FIXED_CLOCK_TRIGGER)
    version = warehouse.version
    stream_calls(warehouse, str(inbox), FIXED_CLOCK_TRIGGER)

    assert warehouse.version == version
    assert values(
        call_answers(warehouse),
        "call_type",
        "call_id",
        "period",
        "clcl_id",
        "outcome",
        "amount",
    ) == [
        ("repayment", 1, "2026-10-02", NEW_CLAIM, "accepted", 20),
        ("repayment", 2, "2026-10-02", "", "50001", None),
        ("repayment", 3, "2026-10-03", NEW_CLAIM, "50006", None),
        ("repayment", 4, "2026-10-02", NEW_CLAIM, "accepted", 0),
        ("request", 1, "2026-10-02", NEW_CLAIM, "paid", 70),
        ("submission", 1, "2026-10-02", NEW_CLAIM, "01", 100),
    ]
    assert values(warehouse.read(tables.LEDGER), "acrh_amt") == [10, 20]
    source_logs = [
        log.read_text()
        for log in tmp_path.glob(
            "warehouse/_streams/calls/2026-10-03*/sources/0/[0-9]*"
        )
    ]
    assert source_logs and "2026-10-02" not in "".join(source_logs)


def test_unreadable_files_are_logged_once_by_name_and_can_be_retried(
    warehouse, inbox, send
):
    # These files are intentionally corrupt or invalid.
    truncated_file = send(1, PAYMENT_REQUESTS, request(1, "C1"), name="cut off")
    original_bytes = truncated_file.read_bytes()
    truncated_file.write_bytes(original_bytes[:-20])
    truncated_file.with_name("empty.parquet").touch()
    write_file(
        truncated_file.with_name("misfiled.parquet"),
        RECOVERY_PAYMENTS,
        [repayment(1, 5)],
    )
    string_id_table = tables.Table("texts", dict(request_id=tables.TEXT))
    write_file(
        truncated_file.with_name("mistyped.parquet"),
        string_id_table,
        [dict(request_id="one")],
    )
    shutil.copy(send(1, string_id_table, name="stray"), inbox / "undated.parquet")
    send(1, PAYMENT_REQUESTS, request(2, "C2"))
    stream_calls(warehouse, str(inbox), FIXED_CLOCK_TRIGGER)
    send(1, PAYMENT_REQUESTS, request(3, "C3"), name="later")
    stream_calls(warehouse, str(inbox), FIXED_CLOCK_TRIGGER)

    bad_files = [
        f"{name}.parquet"
        for name in ("cut off", "empty", "misfiled", "mistyped", "stray", "undated")
    ]
    assert file_names(warehouse.read(UNREADABLE_FILES), "path") == bad_files
    assert file_names(warehouse.read(ERROR_LOG), "user_def_msg") == bad_files
    assert values(call_answers(warehouse), "call_id") == [2, 3]

    truncated_file.write_bytes(original_bytes)
    assert file_names(retry_unreadable_files(warehouse, NOW), "path") == bad_files[1:]
    assert values(call_answers(warehouse), "call_id") == [1, 2, 3]


def test_running_stream_discovers_new_periods_and_tolerates_concurrent_job(
    spark, warehouse, inbox, send
):
    stop_event, batch_times = Event(), []

    def clock():
        batch_times.append(NOW)
        if len(batch_times) == 1:
            with JobRun(Warehouse(spark, warehouse.root), "rival", NOW):
                send(2, PAYMENT_REQUESTS, request(2, "C2"))
        if len(batch_times) == 3:
            stop_event.set()
        return NOW

    send(1, PAYMENT_REQUESTS, request(1, "C1"))
    stream_calls(
        warehouse, str(inbox), Pace(every="10 milliseconds", clock=clock), stop_event
    )
    assert values(call_answers(warehouse), "call_id", "period") == [
        (1, "2026-10-01"),
        (2, "2026-10-02"),
    ]


def test_monitors_process_calls_exactly_once_across_periods_and_restarts(
    warehouse, inbox, send
):
    send(1, SUBMISSIONS, submission(1))
    send(1, RECOVERY_PAYMENTS, repayment(1, 10, "C1"))
    with pytest.raises(StreamingQueryException, match="cannot be written"):
        stream_calls(
            with_write_failure(warehouse, alerts.SEEN_BILLS),
            str(inbox),
            FIXED_CLOCK_TRIGGER,
            monitors=True,
        )

    send(2, SUBMISSIONS, submission(1), submission(2))
    send(2, PAYMENT_REQUESTS, request(7, "C1"))
    stream_calls(warehouse, str(inbox), FIXED_CLOCK_TRIGGER, monitors=True)
    assert values(
        warehouse.read(totals.INTAKE_VOLUME), "claim_count", "total_charge"
    ) == [(2, 200)]
    assert values(
        warehouse.read(alerts.RESUBMISSION_ALERTS),
        "submission_id",
        "first_submission_id",
    ) == [(2, 1)]
    assert values(
        warehouse.read(alerts.REPAYMENT_PAIRS), "payment_id", "request_id"
    ) == [(1, 7)]


def test_single_call_type_stream_skips_and_records_unreadable_files(warehouse, inbox):
    write_file(inbox / "sound.parquet", SUBMISSIONS, [submission(1)])
    # This file is intentionally corrupt.
    (inbox / "garbage.parquet").write_text("not Parquet at all")
    totals.stream_intake_volume(
        warehouse, str(inbox), FIXED_CLOCK_TRIGGER
    ).awaitTermination()
    assert values(warehouse.read(totals.INTAKE_VOLUME), "claim_count") == [1]
    assert file_names(warehouse.read(UNREADABLE_FILES), "path") == ["garbage.parquet"]
