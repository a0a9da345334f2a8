"""Capture Spark physical plans and shuffle metrics for a block of test code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    plans: list[str] = field(default_factory=list)
    shuffled_bytes: int = 0


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield an ``ExecutionMetrics`` that is populated when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    sql_store = spark._jsparkSession.sharedState().statusStore()

    def take_snapshot() -> tuple[int, int]:
        sc.listenerBus().waitUntilEmpty()
        last_id = (
            sql_store.executionsList().last().executionId()
            if sql_store.executionsCount()
            else -1
        )
        return last_id, sc.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics, (last_id_before, bytes_before) = ExecutionMetrics(), take_snapshot()
    yield metrics
    last_id, bytes_after = take_snapshot()
    executions = map(sql_store.execution, range(last_id_before + 1, last_id + 1))
    metrics.plans = [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    metrics.shuffled_bytes = bytes_after - bytes_before
