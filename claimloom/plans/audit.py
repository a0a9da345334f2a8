"""Job run tracking: step execution, row count logging and atomic commits."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame

from claimloom.codes import JobId, StepStatus
from claimloom.operators.joins import lookup_join, semi_join_batch
from claimloom.sources.ranges import Reach
from claimloom.sources.tables import ERROR_LOG, STEP_LOG, Table
from claimloom.sources.warehouse import Change, Mark, Warehouse, StagedBatch

LAST_RUN_ID = "last_run_id"

logger = logging.getLogger(__name__)


class _PendingStep(NamedTuple):
    steps: list[str]
    write: Future[StagedBatch] | None


class JobRun:
    """Context manager that runs the steps of a job and commits their changes atomically.

    Steps run concurrently against a snapshot from the start of the run or its last ``advance``. On exit, their
    changes, ``marks`` and one log row per step are committed together. On failure, the remaining steps are cancelled,
    only a failed step entry and an error log row are committed, and the exception propagates to the caller.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job_name: str,
        run_time: datetime,
        job_id: str = JobId.CLAIMS,
    ):
        self.warehouse = self._published = warehouse
        self.job_name = job_name
        self.job_id = job_id
        self.run_time = run_time
        self.run_id = _last_run_id(warehouse) + 1
        self.marks: dict[str, Mark] = {
            _last_finished_key(job_name): run_time.isoformat()
        }
        self._work: list[_PendingStep] = []
        self._tallies: dict[DataFrame, dict[str, Column]] = {}
        self._pool = ThreadPoolExecutor(warehouse.parallel_steps)
        self._tag = f"{job_name}-{uuid4().hex}"

    def step(self, description: str, change: Change) -> None:
        """Submit a step that writes rows and logs the row count."""
        self._add([description], change)

    def step_and_read(self, description: str, change: Change) -> DataFrame:
        """Like ``step``, but wait for the write and read the rows back from storage for use in later steps."""
        self.step(description, change)
        return self._read_latest()

    def tally(
        self,
        rows: DataFrame,
        counts: Mapping[str, Column],
        change: Change | None = None,
    ) -> None:
        """Register steps whose row counts are aggregates over ``rows``, with an optional write that applies them.

        All counts for the same DataFrame are computed in a single pass at the end of the run.
        """
        self._tallies.setdefault(rows, {}).update(counts)
        self._add(list(counts), change)

    def prepare(self, change: Change) -> None:
        """Start a write that is part of a later step and has no log row of its own."""
        self._add([], change)

    def store(self, change: Change) -> DataFrame:
        """Write rows and read them back from storage, leaving logging to subsequent ``tally`` calls."""
        self.prepare(change)
        return self._read_latest()

    def record(self, description: str, table: Table, records: Sequence[dict]) -> None:
        """Submit a step that appends a few records to a JSON table. Run metadata is filled in for log tables."""
        self._work.append(
            _PendingStep(
                [description],
                self._submit(description, partial(self._write_log, table, records)),
            )
        )

    def advance(self) -> None:
        """Wait for pending writes and expose their uncommitted changes through ``warehouse``, to this run only."""
        self.warehouse = self._published.preview(self._all_files())

    def unanswered(
        self,
        requests: DataFrame,
        outcome_table: Table,
        id_col: str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the requests not yet recorded in ``outcome_table``, optionally checking only ``partitions``."""
        if not self.warehouse.holds(outcome_table):
            return requests
        processed = self.warehouse.read_partitions(
            outcome_table, partitions, Reach(requests, id_col)
        ).select(id_col)
        return lookup_join(
            requests,
            semi_join_batch(processed, requests, [id_col]),
            id_col,
            "left_anti",
        )

    def written(self, table: Table) -> DataFrame:
        """Return the rows from this run's latest write to ``table``."""
        return next(
            self.warehouse.read_back(batch)
            for batch in reversed(self._all_files())
            if batch.table is table
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, kind, error, traceback) -> None:
        if error is not None:
            self._fail(error)
            return
        try:
            futures = [
                self._submit("Count", partial(_count, *count_args))
                for count_args in self._tallies.items()
            ]
            self._publish(
                self._all_files(),
                {step: n for future in futures for step, n in future.result().items()},
            )
        except BaseException as commit_error:
            self._fail(commit_error)
            raise
        self._pool.shutdown()

    def _add(self, steps: list[str], change: Change | None) -> None:
        write_future = change and self._submit(
            f"Write {change.table.name}", partial(self.warehouse.write, change)
        )
        self._work.append(_PendingStep(steps, write_future))

    def _submit(self, description: str, func: Callable) -> Future:
        spark = self.warehouse.spark

        @inheritable_thread_target(spark)
        def run_with_job_tag():
            spark.sparkContext.addJobTag(self._tag)
            spark.sparkContext.setJobDescription(f"{self.job_name}: {description}")
            return func()

        return self._pool.submit(run_with_job_tag)

    def _read_latest(self) -> DataFrame:
        return self.warehouse.read_back(self._work[-1].write.result())

    def _all_files(self) -> list[StagedBatch]:
        """Wait for all writes and return their staged batches, failing fast on the first error."""
        futures = [pending.write for pending in self._work if pending.write]
        for completed in as_completed(futures):
            completed.result()
        return [future.result() for future in futures]

    def _publish(
        self, batches: list[StagedBatch], step_counts: Mapping[str, int]
    ) -> None:
        steps = [
            (
                step,
                (
                    step_counts[step]
                    if step in step_counts
                    else pending.write.result().row_count
                ),
            )
            for pending in self._work
            for step in pending.steps
        ]
        entries = [
            dict(
                step_id=step_id,
                step_desc=description,
                status=StepStatus.COMPLETED,
                rows_processed=count,
            )
            for step_id, (description, count) in enumerate(steps, start=1)
        ]
        self._published.publish(
            [*batches, self._write_log(STEP_LOG, entries)],
            self.marks | {LAST_RUN_ID: self.run_id},
        )
        for description, count in steps:
            logger.info(
                "Run %d, %s: %s: %d rows",
                self.run_id,
                self.job_name,
                description,
                count,
            )

    def _fail(self, error: BaseException) -> None:
        self._pool.shutdown(wait=False, cancel_futures=True)
        try:
            self.warehouse.spark.sparkContext.cancelJobsWithTag(self._tag)
            self._pool.shutdown()
            # A concurrent job may have committed in the meantime and used this run's ID.
            self.warehouse = self._published
            self.warehouse.refresh()
            self.run_id = _last_run_id(self.warehouse) + 1
            step_id, description = self._step_that_raised(error)
            step_row = dict(
                step_id=step_id,
                step_desc=description,
                status=StepStatus.ERROR,
                rows_processed=0,
            )
            error_row = dict(
                step_id=step_id,
                user_def_msg=description,
                sys_def_msg=f"{type(error).__name__}: {error}",
            )
            log_batches = [
                self._write_log(STEP_LOG, [step_row]),
                self._write_log(ERROR_LOG, [error_row]),
            ]
            self.warehouse.publish(log_batches, {LAST_RUN_ID: self.run_id})
        except Exception as log_error:
            error.add_note(f"The failure could not be logged: {log_error}")

    def _step_that_raised(self, error: BaseException) -> tuple[int, str]:
        """Return the ID and description of the failed step. A failure between steps gets the next step ID."""
        step_id = 1
        default_description = f"Work out and publish the changes of {self.job_name}"
        for pending in self._work:
            if (
                pending.write
                and not pending.write.cancelled()
                and pending.write.exception() is error
            ):
                return step_id, next(iter(pending.steps), default_description)
            step_id += len(pending.steps)
        return step_id, default_description

    def _write_log(self, log_table: Table, entries: Sequence[dict]) -> StagedBatch:
        ts = self.run_time
        run_metadata = dict(
            run_id=self.run_id,
            job_id=self.job_id,
            job_name=self.job_name,
            step_dtm=ts,
            err_dtm=ts,
        )
        return self.warehouse.write_records(
            log_table, [run_metadata | entry for entry in entries]
        )


@contextmanager
def logged_if_failing(
    warehouse: Warehouse, job_name: str, run_time: datetime
) -> Iterator[None]:
    """Log a failed run if job setup, such as opening the input, raises. No run is recorded on success."""
    try:
        yield
    except Exception:
        with JobRun(warehouse, job_name, run_time):
            raise


def _count(rows: DataFrame, counts: Mapping[str, Column]) -> dict[str, int]:
    return {
        step: count or 0
        for step, count in zip(counts, rows.agg(*counts.values()).first())
    }


def has_finished(warehouse: Warehouse, job_name: str, run_time: datetime) -> bool:
    """Return whether the job's last completed run had the given run time."""
    return last_finished(warehouse, job_name) == run_time


def last_finished(warehouse: Warehouse, job_name: str) -> datetime | None:
    run_time = warehouse.mark(_last_finished_key(job_name))
    return run_time and datetime.fromisoformat(run_time)


def _last_finished_key(job_name: str) -> str:
    return f"finished:{job_name}"


def _last_run_id(warehouse: Warehouse) -> int:
    """Return the highest logged run ID. The step log is scanned only if it was imported and has no watermark."""
    last_id = warehouse.mark(LAST_RUN_ID)
    if last_id is None and warehouse.holds(STEP_LOG):
        last_id = warehouse.read(STEP_LOG).agg({"run_id": "max"}).first()[0]
    return last_id or 0
