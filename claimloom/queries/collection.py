"""Debt collection queries: cases, letters and write-offs."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, isnull

from claimloom.functions.dates import days_between, moment
from claimloom.operators.collection import RunPeriod, Stage
from claimloom.operators.write_off import provider_balances, write_off_candidates
from claimloom.plans.collection import catch_up, collect_debts, write_off_debts
from claimloom.plans.exports import export_letters
from claimloom.queries.trial import RUN_TIME, create_trial_warehouse
from claimloom.reports import collection as reports
from claimloom.sources.links import open_shared_links
from claimloom.sources.tables import (
    CASE_EVENTS,
    CASES,
    CLAIMS,
    LEDGER,
    LETTER,
    LETTERS,
    PROVIDERS,
    RECEIVABLE_KEY,
    RECEIVABLES,
    WRITE_OFF,
    WRITE_OFF_SUMMARY,
)
from claimloom.sources.warehouse import open_table, open_tables
from claimloom.sources.warnings import open_warnings

_KEY = list(RECEIVABLE_KEY)
_CLASSING = (CASES, RECEIVABLES, CLAIMS, PROVIDERS)


def collection_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily collection batch and return every case with the changes made by the run."""
    warehouse = create_trial_warehouse(spark, data_dir, *_CLASSING, LEDGER)
    cases_before = warehouse.read(CASES)
    return reports.run_activity(cases_before, collect_debts(warehouse, run_time))


def collection_case_opening(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Open a case for each receivable newly eligible for collection and return the new cases."""
    processed_cases = collect_debts(
        create_trial_warehouse(spark, data_dir, *_CLASSING), run_time, stages=Stage.OPEN
    )
    new_cases = processed_cases.filter(isnull("old_status"))
    return new_cases.select(
        *_KEY, "provider_type", "acpr_create_dt", "acpr_net_amt", "status", "updt_dtm"
    )


def collection_case_transitions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh active cases, apply void/close/hold/reopen transitions, and return each with its event, if any."""
    warehouse = create_trial_warehouse(spark, data_dir, CASES, RECEIVABLES, LEDGER)
    processed_cases = collect_debts(warehouse, run_time, stages=Stage.TRANSITION)
    event = get("history.status", "stored_events").alias("event")
    return processed_cases.select(*_KEY, "old_status", "status", event, "acpr_net_amt")


def collection_provider_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each case by provider type (VA, PAR or NON-PAR), which determines its letter schedule."""
    return reports.classify_cases(
        *open_tables(spark, data_dir, *_CLASSING),
        warnings=open_warnings(spark, data_dir)
    )


def collection_letters_due(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Issue the letters due for cases in their current state and return them with provider name and address."""
    warehouse = create_trial_warehouse(spark, data_dir, *_CLASSING)
    collect_debts(warehouse, run_time, stages=Stage.LETTER)
    return warehouse.read(LETTERS).select(*LETTER).sort("provider_type", *_KEY)


def collection_stop_letters(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Close and return the cases whose letter schedule has ended."""
    processed_cases = collect_debts(
        create_trial_warehouse(spark, data_dir, *_CLASSING), run_time, stages=Stage.STOP
    )
    age = days_between("acpr_create_dt", moment(run_time)).alias("age_days")
    return processed_cases.filter("status != old_status").select(
        *_KEY, "provider_type", age, "acpr_net_amt", "status"
    )


def collection_history_append(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily collection batch and return the sequence of events appended to each case."""
    warehouse = create_trial_warehouse(spark, data_dir, *_CLASSING, LEDGER)
    collect_debts(warehouse, run_time)
    return warehouse.read(CASE_EVENTS).drop("opens_case")


def collection_letter_export(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily collection batch, export its letters as XML, and return the file manifest."""
    warehouse = create_trial_warehouse(spark, data_dir, *_CLASSING, LEDGER)
    collect_debts(warehouse, run_time)
    return reports.letter_manifest(export_letters(warehouse, run_time))


def collection_daily_cycle(
    spark: SparkSession,
    data_dir: str,
    first_day: date = RUN_TIME.date(),
    last_day: date = RUN_TIME.date() + timedelta(days=9),
    days_per_commit: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the collection and write-off batches for a date range and return every case with its activity.

    If ``output_dir`` is set, tables are persisted there and a later call resumes from the first incomplete day.
    """
    warehouse = create_trial_warehouse(
        spark, data_dir, *_CLASSING, LEDGER, output_dir=output_dir
    )
    catch_up(warehouse, first_day, last_day, days_per_commit=days_per_commit)
    return reports.period_activity(
        *map(warehouse.read, (CASES, CASE_EVENTS, WRITE_OFF_SUMMARY)),
        first_day,
        last_day
    )


def collection_letter_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, days: int = 10
) -> DataFrame:
    """Forecast letters by run date, provider type and letter type, assuming no payments are received."""
    tables = open_tables(spark, data_dir, *_CLASSING, LEDGER)
    warnings = open_warnings(spark, data_dir)
    links = open_shared_links(spark, data_dir)
    return reports.letter_forecast(
        *tables, RunPeriod(run_time, days), warnings=warnings, links=links
    )


def write_off_limit_what_if(
    spark: SparkSession,
    data_dir: str,
    limits: Sequence[int] = (50, 100, 250, 500, 1000),
) -> DataFrame:
    """Return the eligible provider count and total write-off amount for each candidate limit."""
    return reports.write_off_limit_what_if(
        *open_tables(spark, data_dir, RECEIVABLES, CASES), limits
    )


def write_off_provider_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's outstanding balance on closed cases and whether it is under the write-off limit."""
    return provider_balances(
        write_off_candidates(*open_tables(spark, data_dir, RECEIVABLES, CASES))
    )


def write_off_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the write-off batch and return its summary."""
    summary = write_off_debts(
        create_trial_warehouse(spark, data_dir, RECEIVABLES, CASES), run_time
    )
    return summary.select(*WRITE_OFF).sort("prpr_id", *_KEY)


def write_off_postings(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the write-off batch and return every receivable with its resulting balance, case and ledger state."""
    warehouse = create_trial_warehouse(spark, data_dir, RECEIVABLES, CASES, LEDGER)
    summary = write_off_debts(warehouse, run_time)
    return reports.write_off_positions(
        *map(warehouse.read, (RECEIVABLES, CASES, LEDGER)), summary
    )


def case_activity_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all cases with their latest event and letter count, most recently updated first."""
    return reports.case_activity_listing(open_table(spark, data_dir, CASES))


def case_event_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all case histories into one row per event, newest first."""
    return reports.case_event_listing(open_table(spark, data_dir, CASES))


def letter_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response rates and recovered amounts by letter sequence number within a case."""
    return reports.letter_yield(*open_tables(spark, data_dir, CASES, LEDGER))


def case_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and durations of transitions between consecutive case events."""
    return reports.case_transition_times(open_table(spark, data_dir, CASES))
