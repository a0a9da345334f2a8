"""Tests for job run audit logging and rollback on failure."""

import time
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimloom.plans.audit import JobRun, has_finished
from claimloom.plans.maintenance import show_runs
from claimloom.sources.tables import ERROR_LOG, LONG, STEP_LOG, Table
from claimloom.sources.warehouse import Overtaken, Warehouse, append
from tests.builders import NOW, values

LEFT = Table("left", dict(id=LONG))
RIGHT = Table("right", dict(id=LONG))


def test_logs_steps_in_order_with_new_run_id(spark, warehouse):
    later = NOW + timedelta(microseconds=7)
    with JobRun(warehouse, "fill", NOW) as run:
        run.step("Add three", append(LEFT, spark.range(3)))
        run.tally(spark.range(0), {"Sum nothing": F.sum("id")})
    with JobRun(warehouse, "refill", later) as run:
        run.step("Add none", append(LEFT, spark.range(0)))

    assert values(warehouse.read(STEP_LOG), *STEP_LOG.columns) == [
        (1, "CLCL_PROCESSING", "fill", 1, "Add three", "C", NOW, 3),
        (1, "CLCL_PROCESSING", "fill", 2, "Sum nothing", "C", NOW, 0),
        (2, "CLCL_PROCESSING", "refill", 1, "Add none", "C", later, 0),
    ]
    assert show_runs(warehouse).collect() == [
        (2, "refill", later, 1, 0),
        (1, "fill", NOW, 2, 0),
    ]
    assert has_finished(warehouse, "fill", NOW) and not has_finished(
        warehouse, "fill", later
    )


def test_task_failure_rolls_back_and_logs_error(spark, warehouse):
    with pytest.raises(PySparkException, match="broken on purpose"):
        with JobRun(warehouse, "fill", NOW) as run:
            run.marks["last_id"] = 3
            run.step_and_read("Fill left", append(LEFT, spark.range(3)))
            run.step(
                "Fill right",
                append(
                    RIGHT,
                    spark.range(3).filter("raise_error('broken on purpose') IS NULL"),
                ),
            )

    reopened = Warehouse(spark, warehouse.root)
    assert not reopened.holds(LEFT) and not reopened.holds(RIGHT)
    assert reopened.mark("last_id") is None and not has_finished(reopened, "fill", NOW)
    assert values(
        reopened.read(STEP_LOG), "run_id", "step_id", "step_desc", "status"
    ) == [(1, 2, "Fill right", "E")]
    (error,) = reopened.read(ERROR_LOG).collect()
    assert (error.run_id, error.step_id, error.err_dtm) == (
        1,
        2,
        NOW,
    ) and "broken on purpose" in error.sys_def_msg


def test_failure_between_steps_is_logged_and_consumes_run_id(spark, warehouse):
    with pytest.raises(KeyError):
        with JobRun(warehouse, "fill", NOW) as run:
            run.step("Fill left", append(LEFT, spark.range(3)))
            raise KeyError("lost")
    with JobRun(warehouse, "fill", NOW) as run:
        run.step("Fill left", append(LEFT, spark.range(3)))
    assert values(warehouse.read(STEP_LOG), "run_id", "status") == [(1, "E"), (2, "C")]
    assert warehouse.read(LEFT).count() == 3


def test_failure_does_not_wait_for_running_steps(spark, warehouse):
    slow_df = spark.range(12_000, numPartitions=1).filter(
        "reflect('java.lang.Thread', 'sleep', 10L) IS NOT NULL"
    )
    start_time = time.monotonic()
    with pytest.raises(KeyError):
        with JobRun(warehouse, "fill", NOW) as run:
            run.step("Fill left slowly", append(LEFT, slow_df))
            while (
                not any(Path(urlparse(warehouse.root).path).rglob("part-*"))
                and time.monotonic() < start_time + 60
            ):
                time.sleep(0.05)
            raise KeyError("lost")
    assert time.monotonic() < start_time + 60


def test_commit_conflict_is_logged_with_new_run_id(spark, warehouse):
    with pytest.raises(Overtaken):
        with JobRun(warehouse, "slow", NOW) as run:
            run.step("Fill left", append(LEFT, spark.range(3)))
            with JobRun(
                Warehouse(spark, warehouse.root), "quick", NOW
            ) as concurrent_run:
                concurrent_run.step("Fill right", append(RIGHT, spark.range(1)))
    assert values(warehouse.read(STEP_LOG), "run_id", "job_name", "status") == [
        (1, "quick", "C"),
        (2, "slow", "E"),
    ]
    assert values(warehouse.read(ERROR_LOG), "run_id") == [2] and not warehouse.holds(
        LEFT
    )
