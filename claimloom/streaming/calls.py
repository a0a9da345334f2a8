"""Process submissions, payment requests and repayments in one stream from a date-partitioned inbox.

    <inbox>/2026-10-01/submissions/*.parquet
    <inbox>/2026-10-01/payment_requests/*.parquet
    <inbox>/2026-10-01/recovery_payments/*.parquet

A delivery is a batch of new files from one period. It runs through adjudication, payment and recovery in that order,
so a claim can be submitted, paid and repaid in one delivery, and the three jobs never have write conflicts. The same
holds for the intake volume, resubmission and early repayment monitors when they consume the same deliveries.

Spark tracks the path of every file a stream has seen, so each period has its own stream and checkpoint to limit that
log to one period's files. Every job is idempotent and skips calls it has already processed. Files that are late,
duplicated or resent in another period are therefore applied only once, as are deliveries interrupted by a crash.
"""

import hashlib
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce
from itertools import count
from threading import Event
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from claimloom.functions.dates import moment
from claimloom.functions.text import normalize_code
from claimloom.operators.recovery import BY_ARRIVAL
from claimloom.plans.adjudication import adjudicate
from claimloom.plans.audit import JobRun
from claimloom.plans.payment import pay_claims
from claimloom.plans.recovery import post_recoveries
from claimloom.sources.files import FileSystem, empty_table, literal_path
from claimloom.sources.tables import (
    LONG,
    PAYMENT_OUTCOMES,
    PAYMENT_REQUESTS,
    RECOVERY_OUTCOMES,
    RECOVERY_PAYMENTS,
    SUBMISSION_OUTCOMES,
    SUBMISSIONS,
    TEXT,
    TIME,
    UNREADABLE_FILES,
    Partition,
    Table,
)
from claimloom.sources.warehouse import Overtaken, Warehouse, append, replace
from claimloom.streaming.alerts import flag_resubmissions, pair_repayments
from claimloom.streaming.arrivals import (
    UnreadableFile,
    read_incoming_files,
    quarantine_files,
)
from claimloom.streaming.inbox import (
    CATCH_UP,
    Pace,
    start_file_stream,
    get_checkpoint_folder,
)
from claimloom.streaming.totals import update_intake_volume

ACCEPTED = "accepted"
# Period assigned to calls that are reprocessed from quarantined files.
RETRIED = "retried"
# Number of polls between full scans of all periods. The two latest periods are checked on every poll.
LOOKS_PER_SWEEP = 60
# Maximum attempts per delivery when other jobs, such as the daily collection, keep committing concurrently.
_ATTEMPTS = 5

RECEIVED_CALLS = Table(
    "received_calls",
    dict(call_type=TEXT, call_id=LONG, period=TEXT, run_time=TIME, clcl_id=TEXT),
    partition=Partition("call_type", "call_type"),
    ranged_by="call_id",
)


class _CallHandler(NamedTuple):
    call_type: str
    call_id: str
    job: Callable[[Warehouse, DataFrame, datetime], object]


# Handler for each call type, in processing order.
_KINDS = {
    SUBMISSIONS: _CallHandler("submission", "submission_id", adjudicate),
    PAYMENT_REQUESTS: _CallHandler("request", "request_id", pay_claims),
    RECOVERY_PAYMENTS: _CallHandler(
        "repayment", "payment_id", partial(post_recoveries, order=BY_ARRIVAL)
    ),
}
_TABLES = {table.name: table for table in _KINDS}


def stream_calls(
    warehouse: Warehouse,
    folder: str,
    pace: Pace = CATCH_UP,
    stop: Event | None = None,
    monitors: bool = False,
) -> None:
    """Process all three call types from a date-partitioned inbox, oldest period first.

    Returns once caught up or, if ``pace`` has a polling interval, once ``stop`` is set. Results are available from
    ``call_answers``. Unreadable files are recorded in ``unreadable_files`` and do not block the others. With
    ``monitors``, each delivery also runs ``update_delivery_monitors``; files processed earlier are not backfilled.
    """
    fs = FileSystem(warehouse.spark)
    stop = stop or Event()
    cutoff_period = ""
    inbox = fs.absolute(folder)
    poll_seconds = pace.every and pace.seconds_between_looks(warehouse.spark)
    if not fs.exists(inbox):
        raise FileNotFoundError(f"{inbox} does not exist")
    for poll_count in count():
        periods = fs.matches_below(inbox, "[^_.]*")
        for period in periods:
            if period >= cutoff_period or poll_count % LOOKS_PER_SWEEP == 0:
                _catch_up_period(warehouse, f"{inbox}/{period}", period, pace, monitors)
        cutoff_period = min(periods[-2:], default="")
        if not pace.every or stop.wait(poll_seconds):
            return


def process_delivery(
    warehouse: Warehouse,
    calls: Mapping[Table, DataFrame],
    period: str,
    run_time: datetime,
    monitors: bool = False,
) -> None:
    """Register the calls and run the job for each call type. Rerunning after an interruption completes the rest."""
    if calls:
        _register_calls(warehouse, calls, period, run_time)
    for table, handler in _KINDS.items():
        if table in calls:
            handler.job(warehouse, calls[table], run_time)
    if monitors:
        update_delivery_monitors(warehouse, calls, run_time)


def update_delivery_monitors(
    warehouse: Warehouse, calls: Mapping[Table, DataFrame], run_time: datetime
) -> None:
    """Update intake volume, resubmission alerts and repayment pairs. Each monitor processes a call only once."""
    if SUBMISSIONS in calls:
        update_intake_volume(warehouse, calls[SUBMISSIONS], run_time)
        flag_resubmissions(warehouse, calls[SUBMISSIONS], run_time)
    payment_tables = (RECOVERY_PAYMENTS, PAYMENT_REQUESTS)
    if any(table in calls for table in payment_tables):
        payments, requests = (
            calls.get(table, empty_table(warehouse.spark, table))
            for table in payment_tables
        )
        pair_repayments(warehouse, payments, requests, run_time)


def retry_unreadable_files(
    warehouse: Warehouse,
    run_time: datetime,
    most_files: int = 10_000,
    monitors: bool = False,
) -> DataFrame:
    """Reprocess quarantined call files that are now readable, and return the files that remain quarantined.

    Use this after repairing files in place, or if they were read while partially written. The newest are retried first.
    """
    quarantine_df = warehouse.read(UNREADABLE_FILES)
    candidates = (
        quarantine_df.filter(col("table_name").isin(*_TABLES))
        .sort(desc("run_time"), "path")
        .take(most_files)
    )
    batch = read_incoming_files(
        warehouse.spark, {file.path: _TABLES[file.table_name] for file in candidates}
    )
    process_delivery(warehouse, batch.rows, RETRIED, run_time, monitors)
    files_per_table = (
        df.select("_metadata.file_path").distinct().collect()
        for df in batch.rows.values()
    )
    recovered_paths = [
        _normalize_uri(file.file_path) for files in files_per_table for file in files
    ]
    with JobRun(warehouse, "retry_unreadable_files", run_time) as run:
        run.step(
            "Keep the other files listed",
            replace(
                UNREADABLE_FILES,
                quarantine_df.filter(~col("path").isin(recovered_paths)),
            ),
        )
    return warehouse.read(UNREADABLE_FILES)


def call_answers(warehouse: Warehouse) -> DataFrame:
    """Return every processed call with its ``period``, claim ID, ``outcome`` and ``amount``.

    The outcome and amount are the claim status and charge for a submission, and the decision and payable amount for a
    payment request. A repayment has either ``ACCEPTED`` and the remaining balance, or its error code.
    """
    outcome_sources = {
        SUBMISSIONS: (SUBMISSION_OUTCOMES, "clcl_id", "clcl_cur_sts", "clcl_tot_chg"),
        PAYMENT_REQUESTS: (PAYMENT_OUTCOMES, "NULL", "outcome", "clcl_tot_payable"),
        RECOVERY_PAYMENTS: (
            RECOVERY_OUTCOMES,
            "NULL",
            f"nvl(string(error_code), '{ACCEPTED}')",
            "remaining_net_amt",
        ),
    }
    outcomes_per_type = (
        warehouse.read(outcome_table).selectExpr(
            f"'{_KINDS[table].call_type}'", _KINDS[table].call_id, *exprs
        )
        for table, (outcome_table, *exprs) in outcome_sources.items()
    )
    outcomes = reduce(DataFrame.union, outcomes_per_type).toDF(
        "call_type", "call_id", "issued_id", "outcome", "amount"
    )
    calls = warehouse.read(RECEIVED_CALLS).join(outcomes, ["call_type", "call_id"])
    return calls.withColumn("clcl_id", coalesce("issued_id", "clcl_id")).drop(
        "issued_id"
    )


def _catch_up_period(
    warehouse: Warehouse, folder: str, period: str, pace: Pace, monitors: bool
) -> None:
    """Run one period's stream to completion, unless its file listing is unchanged since the last completed run."""
    spark = warehouse.spark
    fs = FileSystem(warehouse.spark)
    stream_name = f"calls/{period}-{_hash_names([folder])}"
    listing = spark.read.load(
        literal_path(folder), "binaryFile", recursiveFileLookup=True
    )
    input_paths = sorted(map(_normalize_uri, listing.inputFiles()))
    marker_path = f"{get_checkpoint_folder(warehouse, stream_name)}/caught-up/{_hash_names(input_paths)}"
    if not input_paths or fs.exists(marker_path):
        return
    warehouse.refresh()

    def resolve_table(path: str) -> Table | None:
        return _TABLES.get(
            path.removeprefix(f"{folder}/").split("/")[0].removesuffix(".parquet")
        )

    def process_files(paths: list[str], batch_name: str) -> None:
        batch = read_incoming_files(
            spark, {path: resolve_table(path) for path in paths}
        )
        for attempts_left in reversed(range(_ATTEMPTS)):
            try:
                if batch.unreadable:
                    quarantine_files(
                        warehouse, batch.unreadable, batch_name, pace.clock()
                    )
                return process_delivery(
                    warehouse, batch.rows, period, pace.clock(), monitors
                )
            except Overtaken:
                if not attempts_left:
                    raise

    if folder in input_paths:
        quarantine_files(
            warehouse,
            [UnreadableFile(folder, None, "It is in no period's folder.")],
            marker_path,
            pace.clock(),
        )
    else:
        if empty_paths := _find_new_empty_files(warehouse, listing, input_paths):
            unreadable = [
                UnreadableFile(
                    path,
                    resolve_table(path) and resolve_table(path).name,
                    "It is empty.",
                )
                for path in empty_paths
            ]
            quarantine_files(warehouse, unreadable, marker_path, pace.clock())
        start_file_stream(
            warehouse,
            stream_name,
            [literal_path(folder)],
            pace.catching_up(),
            process_files,
        ).awaitTermination()
    fs.claim(marker_path)


def _find_new_empty_files(
    warehouse: Warehouse, listing: DataFrame, input_paths: list[str]
) -> list[str]:
    """Return the zero-byte files that are not yet quarantined. Spark would skip them silently."""
    empty_paths = set(input_paths).difference(
        file.path for file in listing.select("path").collect()
    )
    quarantined = (
        warehouse.read(UNREADABLE_FILES).filter(col("path").isin(empty_paths)).collect()
        if empty_paths
        else []
    )
    return sorted(empty_paths.difference(file.path for file in quarantined))


def _register_calls(
    warehouse: Warehouse,
    calls: Mapping[Table, DataFrame],
    period: str,
    run_time: datetime,
) -> None:
    with JobRun(warehouse, "receive_delivery", run_time) as run:
        for table, df in calls.items():
            call_type, id_col, _ = _KINDS[table]
            claim_id = (
                normalize_code("clcl_id")
                if "clcl_id" in table.columns
                else lit(None).cast(TEXT)
            )
            received = df.select(
                lit(call_type), id_col, lit(period), moment(run_time), claim_id
            )
            new_calls = run.unanswered(
                received.toDF(*RECEIVED_CALLS.columns),
                RECEIVED_CALLS,
                "call_id",
                [call_type],
            )
            run.step(
                f"Receive new {table.name} of {period}",
                append(RECEIVED_CALLS, new_calls.distinct()),
            )


def _normalize_uri(uri: str) -> str:
    """Normalize a file URI to the format that a file stream reports."""
    return unquote(uri).replace(":///", ":/", 1)


def _hash_names(names: list[str]) -> str:
    return hashlib.sha256("\n".join(names).encode()).hexdigest()[:16]
