"""Streaming alerts that compare incoming records with previously seen records."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.dates import as_date
from claimloom.functions.text import normalize_code, null_if_empty, text_key
from claimloom.operators.intake import total_charge
from claimloom.operators.joins import lookup_join, semi_join_batch
from claimloom.operators.ordering import running_totals
from claimloom.plans.audit import JobRun
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import (
    DATE,
    FLAG,
    INT,
    LONG,
    MONEY,
    PAYMENT_REQUESTS,
    RECOVERY_PAYMENTS,
    SUBMISSIONS,
    TEXT,
    Table,
    partition_by_month,
)
from claimloom.sources.warehouse import Warehouse, append, list_partitions
from claimloom.streaming.inbox import CATCH_UP, Pace, start_table_stream

# Maximum gap between the receipt times of a repayment and a payment request for them to be paired.
PAIRING_WINDOW = timedelta(days=3)

_BILL = dict(
    first_name=TEXT,
    last_name=TEXT,
    birth_dt=DATE,
    total_charge=MONEY,
    first_service_dt=DATE,
)

# Seen records are partitioned by month, so a batch scans only the months that can contain a match.
SEEN_BILLS = Table(
    "seen_bills",
    dict(submission_id=LONG, received_on=DATE, **_BILL, fingerprint=LONG),
    partition=partition_by_month("first_service_dt"),
)
SEEN_REPAYMENTS = Table(
    "seen_repayments",
    RECOVERY_PAYMENTS.pick("payment_id", "received_at", "clcl_id", "recov_amt"),
    partition=partition_by_month("received_at"),
)
SEEN_REQUESTS = Table(
    "seen_requests",
    PAYMENT_REQUESTS.pick("request_id", "received_at", "clcl_id"),
    partition=partition_by_month("received_at"),
)

RESUBMISSION_ALERTS = Table(
    "resubmission_alerts",
    dict(
        submission_id=LONG,
        first_submission_id=LONG,
        repeat_no=LONG,
        total_charge=MONEY,
        days_after=INT,
    ),
)

REPAYMENT_PAIRS = Table(
    "repayment_pairs",
    dict(
        payment_id=LONG,
        request_id=LONG,
        clcl_id=TEXT,
        recov_amt=MONEY,
        payment_first=FLAG,
    ),
)


def flag_resubmissions(
    warehouse: Warehouse, submissions: DataFrame, run_time: datetime
) -> None:
    """Append to ``RESUBMISSION_ALERTS`` each new submission that duplicates a bill received under another ID."""
    bills = _extract_bill_keys(submissions)
    with JobRun(warehouse, "resubmission_alerts", run_time) as run:
        months = list_partitions(SEEN_BILLS, bills)
        unseen_bills = run.unanswered(
            bills.distinct(), SEEN_BILLS, "submission_id", months
        )
        new_bills = run.step_and_read(
            "Remember the new bills", append(SEEN_BILLS, unseen_bills)
        )
        prior_bills = semi_join_batch(
            warehouse.read_partitions(SEEN_BILLS, months), new_bills, ["fingerprint"]
        )
        run.step(
            "Raise alerts",
            append(RESUBMISSION_ALERTS, _find_duplicate_bills(new_bills, prior_bills)),
        )


def stream_resubmission_alerts(
    warehouse: Warehouse, folder: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Start a stream that appends bills resubmitted under a new ID to ``RESUBMISSION_ALERTS``, with no lookback limit."""

    def process_batch(submissions: DataFrame, _: str) -> None:
        flag_resubmissions(warehouse, submissions, pace.clock())

    return start_table_stream(
        warehouse, "resubmissions", {SUBMISSIONS: folder}, pace, process_batch
    )


def pair_repayments(
    warehouse: Warehouse, payments: DataFrame, orders: DataFrame, run_time: datetime
) -> None:
    """Append to ``REPAYMENT_PAIRS`` each matching repayment and payment request where at least one side is new."""
    batch = payments.unionByName(
        orders.select(*SEEN_REQUESTS.columns), allowMissingColumns=True
    )
    events = batch.withColumn(
        "clcl_id", null_if_empty(normalize_code("clcl_id"))
    ).dropna(subset="clcl_id")
    with JobRun(warehouse, "early_repayments", run_time) as run:
        window_bounds = array(
            col("received_at") - PAIRING_WINDOW, col("received_at") + PAIRING_WINDOW
        )
        months = list_partitions(
            SEEN_REQUESTS, events.select(explode(window_bounds).alias("received_at"))
        )
        for table, id_column in (
            (SEEN_REPAYMENTS, "payment_id"),
            (SEEN_REQUESTS, "request_id"),
        ):
            incoming = events.dropna(subset=id_column).select(*table.columns).distinct()
            run.step(
                f"Add to {table.name}",
                append(table, run.unanswered(incoming, table, id_column, months)),
            )
        repayments = run.written(SEEN_REPAYMENTS)
        requests = run.written(SEEN_REQUESTS)
        # Each pair is emitted by the batch in which its second record arrives.
        prior_requests = warehouse.read_partitions(SEEN_REQUESTS, months).select(
            *requests.columns
        )
        pairs = _pairs(repayments, requests.union(prior_requests))
        late_request_pairs = _pairs(
            warehouse.read_partitions(SEEN_REPAYMENTS, months), requests
        )
        run.step(
            "Pair repayments with requests",
            append(REPAYMENT_PAIRS, pairs.unionByName(late_request_pairs)),
        )


def stream_early_repayments(
    warehouse: Warehouse,
    repayment_folder: str,
    request_folder: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Pair repayments with payment requests for the same claim in ``REPAYMENT_PAIRS``, regardless of arrival order.

    A repayment that arrives before its request has no receivable yet and is rejected. These pairs distinguish such
    early repayments from erroneous ones.
    """

    def process_batch(payments: DataFrame, orders: DataFrame, _: str) -> None:
        pair_repayments(warehouse, payments, orders, pace.clock())

    source_folders = {
        RECOVERY_PAYMENTS: repayment_folder,
        PAYMENT_REQUESTS: request_folder,
    }
    return start_table_stream(
        warehouse, "early_repayments", source_folders, pace, process_batch
    )


def _extract_bill_keys(submissions: DataFrame) -> DataFrame:
    """Extract and hash the key used to detect duplicate bills. Incomplete rows cannot be matched and are dropped."""
    bills = submissions.select(
        "submission_id",
        as_date("received_at").alias("received_on"),
        text_key("meme_first_name").alias("first_name"),
        text_key("meme_last_name").alias("last_name"),
        "birth_dt",
        total_charge().alias("total_charge"),
        array_min("lines.cdml_from_dt").alias("first_service_dt"),
    )
    return bills.dropna().withColumn("fingerprint", xxhash64(*_BILL))


def _find_duplicate_bills(new_bills: DataFrame, prior_bills: DataFrame) -> DataFrame:
    """Return new bills that duplicate an earlier submission. A sender in a retry loop can cause unbounded key skew."""
    key_columns = ["fingerprint", *_BILL]
    duplicate_groups = materialize(
        new_bills.unionByName(
            prior_bills.withColumn("is_earlier", lit(True)), allowMissingColumns=True
        )
        .groupBy(*key_columns)
        .agg(
            F.min("submission_id").alias("first_submission_id"),
            min_by("received_on", "submission_id").alias("first_received_on"),
            count("is_earlier").alias("earlier"),
            count("*").alias("submissions"),
        )
        .filter("submissions > greatest(earlier, 1)")
    )
    ranked = running_totals(
        lookup_join(new_bills, duplicate_groups, key_columns, "inner"),
        key_columns,
        ["submission_id"],
        {"nth_new": lit(1)},
    )
    return ranked.filter("submission_id != first_submission_id").select(
        "submission_id",
        "first_submission_id",
        (col("earlier") + col("nth_new") - 1).alias("repeat_no"),
        "total_charge",
        datediff("received_on", "first_received_on").alias("days_after"),
    )


def _pairs(repayments: DataFrame, requests: DataFrame) -> DataFrame:
    """Range-join on claim ID and window-sized time buckets, so that records far apart in time are never compared."""

    def to_time_bucket(time_column: str) -> Column:
        return floor(unix_date(as_date(time_column)) / PAIRING_WINDOW.days)

    requests = requests.withColumnRenamed("received_at", "requested_at")
    request_bucket = to_time_bucket("requested_at")
    exploded_requests = requests.withColumn(
        "period", explode(sequence(request_bucket - 1, request_bucket + 1))
    )
    paid_at = col("received_at")
    requested_at = col("requested_at")
    return (
        lookup_join(
            repayments.withColumn("period", to_time_bucket("received_at")),
            exploded_requests,
            ["clcl_id", "period"],
            "inner",
        )
        .filter(
            paid_at.between(
                requested_at - PAIRING_WINDOW, requested_at + PAIRING_WINDOW
            )
        )
        .withColumn("payment_first", paid_at < requested_at)
        .select(*REPAYMENT_PAIRS.columns)
    )
