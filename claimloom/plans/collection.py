"""Daily jobs for open debts: collection, followed by write-off."""

from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from claimloom.codes import CaseEvent, JobId
from claimloom.functions.columns import is_true
from claimloom.functions.dates import moment
from claimloom.operators import collection, write_off
from claimloom.operators.collection import RunPeriod, Stage
from claimloom.operators.joins import upsert_rows
from claimloom.plans.audit import JobRun, last_finished
from claimloom.rules import STANDARD_RULES, Rules
from claimloom.sources.links import read_shared_links
from claimloom.sources.ranges import Reach
from claimloom.sources.scratch import checkpoint, materialize
from claimloom.sources.tables import (
    CASE_EVENTS,
    CASES,
    CLAIMS,
    CLOSED,
    HOLDS,
    LEDGER,
    LETTERS,
    OPEN,
    PROVIDERS,
    RECEIVABLE_KEY,
    RECEIVABLES,
    ROW_STATE,
    WRITE_OFF_SUMMARY,
)
from claimloom.sources.warehouse import Warehouse, append, overwrite_partitions
from claimloom.sources.warnings import read_warnings

# Watermarks: the last day on which both collection and write-off completed, and the latest run time of either.
LAST_COLLECTION_DAY = "last_collection_day"
LAST_CASE_RUN = "last_case_run"
DAILY_RUN_AT = time(6)

_LOGGED_EVENTS = {
    Stage.OPEN: {"Record the opening of cases": (CaseEvent.OPEN,)},
    Stage.TRANSITION: {
        "Void cases": (CaseEvent.VOID,),
        "Close recovered cases": (CaseEvent.CLOSE,),
        "Put cases on hold": (CaseEvent.HOLD,),
        "Reopen cases": (CaseEvent.HOLD_REMOVED,),
    },
    Stage.LETTER: {"Record letters": CaseEvent.LETTERS},
    Stage.STOP: {"Stop overdue cases": (CaseEvent.STOP_LETTERS,)},
}


class _CaseResults(NamedTuple):
    # Live and new cases, as returned by ``process_cases``.
    cases: DataFrame
    # The remaining cases in the open partition. They move out of it once their debt is no longer owed.
    ended: DataFrame
    # The claims linked to each case, or None if no debts are shared.
    linked: DataFrame | None


def collect_debts(
    warehouse: Warehouse,
    run_time: datetime,
    rules: Rules = STANDARD_RULES,
    stages: Stage = Stage.ALL,
) -> DataFrame:
    """Run the selected collection ``stages`` once. Returns the processed cases in the ``process_cases`` format.

    Letters are appended to the letter table. Rerunning with the same run time changes no cases and sends no letters.
    An earlier run time is rejected.
    """
    with JobRun(warehouse, "collect_debts", run_time, JobId.COLLECTION) as run:
        return process_live_cases(run, rules, stages)


def process_live_cases(
    run: JobRun, rules: Rules, stages: Stage = Stage.ALL
) -> DataFrame:
    """Run the steps of ``collect_debts`` within an existing job run."""
    _advance_watermark(run, run.run_time)
    result = _run_stages(run.warehouse, RunPeriod(run.run_time), rules, stages)
    cases = run.step_and_read(
        "Work the live cases",
        overwrite_partitions(CASES, [OPEN], result.cases, result.ended),
    )
    _deliver_letters(run, cases, result.linked, stages)
    return cases


def read_run_letters(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return the letters sent by the run at ``run_time``, reading only that month's partition."""
    monthly_letters = warehouse.read_partitions(LETTERS, [f"{run_time:%Y-%m}"])
    return monthly_letters.filter(col("run_time") == moment(run_time)).select(
        *LETTERS.columns
    )


def write_off_debts(
    warehouse: Warehouse, run_time: datetime, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Write off small remaining balances on closed cases. Returns the write-off summary."""
    with JobRun(warehouse, "write_off_debts", run_time) as run:
        _advance_watermark(run, run_time)
        closed, write_offs = _write_off(
            run,
            warehouse.read_open(CASES).withColumn("run_time", moment(run_time)),
            rules,
        )
        run.step(
            "Empty the written-off cases",
            warehouse.update(CASES, closed, keys=write_offs),
        )
        run.step(
            "Add write-off events", append(CASE_EVENTS, collection.new_events(closed))
        )
        if (
            collected_at := last_finished(warehouse, "collect_debts")
        ) and collected_at.date() == run_time.date():
            run.marks[LAST_COLLECTION_DAY] = run_time.date().isoformat()
    return (
        run.written(WRITE_OFF_SUMMARY)
        .select(*WRITE_OFF_SUMMARY.columns)
        .sort("prpr_id", *RECEIVABLE_KEY)
    )


def catch_up(
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    rules: Rules = STANDARD_RULES,
    days_per_commit: int = 10,
) -> None:
    """Backfill collection and then write-off for each day in a date range, starting from the first incomplete day.

    Nothing else modifies the accounts between these runs, so each batch of ``days_per_commit`` days is computed in a
    single pass over the tables. The resulting tables, letters and summaries match those of daily runs. Days already
    completed by the daily jobs are skipped.
    """
    if days_per_commit < 1:
        raise ValueError("days_per_commit must be at least 1")
    last_completed_day = date.fromisoformat(
        warehouse.mark(LAST_COLLECTION_DAY, date.min.isoformat())
    )
    day = max(first_day, last_completed_day + timedelta(days=1))
    while day <= last_day:
        period = RunPeriod(
            datetime.combine(day, DAILY_RUN_AT),
            min(days_per_commit, (last_day - day).days + 1),
        )
        _process_period(warehouse, period, rules)
        day += timedelta(days=period.runs)


def _process_period(warehouse: Warehouse, period: RunPeriod, rules: Rules) -> None:
    with JobRun(warehouse, "catch_up", period.last_run, JobId.COLLECTION) as run:
        _advance_watermark(run, period.first_run)
        result = _run_stages(warehouse, period, rules, Stage.ALL)
        processed = checkpoint(result.cases)
        _deliver_letters(run, processed, result.linked, Stage.ALL)

        # Runs never update the timestamp of a closed case, so for cases closed here, updt_dtm is the closing time.
        changed = processed.select(*CASES.columns, ROW_STATE)
        ended = result.ended
        cases = changed.withColumn("run_time", col("updt_dtm"))
        cases = cases.unionByName(
            ended.withColumn("run_time", moment(period.first_run))
        )
        closed = checkpoint(_write_off(run, cases, rules)[0])
        run.step(
            "Add write-off events", append(CASE_EVENTS, collection.new_events(closed))
        )
        merged = upsert_rows(changed, closed.select(*changed.columns), RECEIVABLE_KEY)
        unchanged = ended.join(closed, list(RECEIVABLE_KEY), "left_anti")
        run.step(
            "Store the worked and written-off cases",
            overwrite_partitions(CASES, [OPEN], merged, unchanged),
        )
        run.marks[LAST_COLLECTION_DAY] = period.last_run.date().isoformat()


def _advance_watermark(run: JobRun, first_run: datetime) -> None:
    """Advance the case watermark to the run time, raising ValueError if ``first_run`` precedes the current one."""
    watermark = run.warehouse.mark(LAST_CASE_RUN)
    if watermark and first_run < datetime.fromisoformat(watermark):
        raise ValueError(
            f"The cases have been worked as of {watermark}, so they cannot be worked as of {first_run}"
        )
    run.marks[LAST_CASE_RUN] = run.run_time.isoformat()


def _run_stages(
    warehouse: Warehouse, period: RunPeriod, rules: Rules, stages: Stage
) -> _CaseResults:
    """Run the selected stages, joining the cases to only the data those stages need."""
    stored = warehouse.read_open(CASES)
    links = read_shared_links(warehouse)
    linked_claims = None
    flagged = stored.withColumn("ended", ~is_true(collection.is_live()))
    candidates = collection.with_receivables(
        flagged, warehouse.read_for(RECEIVABLES, stored)
    )
    if Stage.OPEN in stages:
        eligible = collection.eligible_receivables(
            warehouse.read_open(RECEIVABLES), rules, shared=links is not None
        )
        candidates = collection.add_new_debts(
            candidates, eligible, warehouse.read_for(CASES, eligible)
        )
    # Materialize so Spark knows the candidate set is small and can join the claims without shuffling them.
    candidates = materialize(candidates)
    worklist = candidates.filter("ended IS NOT TRUE").drop("ended")
    if stages != Stage.TRANSITION:
        debts = candidates.filter("ended IS NOT TRUE AND receivable IS NOT NULL")
        debt_claims = (
            debts
            if links is None
            else materialize(collection.get_debt_claims(debts, links))
        )
        claims = warehouse.read(CLAIMS, Reach(debt_claims, "clcl_id"))
        providers = warehouse.read(PROVIDERS)
        linked_claims = (
            None
            if links is None
            else materialize(collection.join_core_claims(debt_claims, claims))
        )
        warnings = read_warnings(warehouse)
        worklist = collection.classify_providers(
            worklist, claims, providers, rules, warnings, linked_claims
        )
    if Stage.TRANSITION in stages:
        worklist = collection.flag_holds(
            worklist, warehouse.read_partitions(LEDGER, [HOLDS])
        )
    processed = collection.process_cases(worklist, period, stages, rules).withColumn(
        ROW_STATE, collection.case_state()
    )
    ended = candidates.filter("ended").select(
        *CASES.columns, collection.case_state().alias(ROW_STATE)
    )
    return _CaseResults(processed, ended, linked_claims)


def _deliver_letters(
    run: JobRun, cases: DataFrame, linked_claims: DataFrame | None, stages: Stage
) -> None:
    events = collection.new_events(cases)
    events_by_step = {
        step: event_types
        for stage in stages
        for step, event_types in _LOGGED_EVENTS[stage].items()
    }
    counts = {
        step: count_if(col("status").isin(*event_types))
        for step, event_types in events_by_step.items()
    }
    run.tally(events, counts)
    run.step("Add the events to the event feed", append(CASE_EVENTS, events))
    if Stage.LETTER in stages:
        letters = collection.due_letters(
            cases, run.warehouse.read(PROVIDERS), linked_claims
        )
        run.step("Deliver the letters", append(LETTERS, letters))


def _write_off(
    run: JobRun, cases: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Post write-offs to the summary, receivables and ledger. Returns the cases, still unsaved, and the write-offs."""
    warehouse = run.warehouse
    selected = write_off.select_write_offs(
        warehouse.read_open(RECEIVABLES), cases, rules
    )
    write_offs = run.step_and_read(
        "Select the balances to write off", append(WRITE_OFF_SUMMARY, selected)
    )
    run.step(
        "Write off the receivables",
        warehouse.update(RECEIVABLES, write_off.apply_write_offs(write_offs)),
    )
    run.step(
        "Add write-offs to the ledger",
        append(LEDGER, write_off.write_off_ledger_rows(write_offs)),
    )
    return (
        write_off.close_written_off_cases(cases, write_offs).withColumn(
            ROW_STATE, lit(CLOSED)
        ),
        write_offs,
    )
