"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimloom.sources.files import FileSystem

_temp_folder: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or _get_process_folder())
    return sc.getCheckpointDir()


def _get_process_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="claimloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{_temp_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this context to a temporary folder that is deleted on exit."""
    with FileSystem(spark).temporary_folder(get_shared_folder(spark)) as folder:
        token = _temp_folder.set(folder)
        try:
            yield
        finally:
            _temp_folder.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, preserving its partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and compute an aggregate metric in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, metric.alias("value")))
    return checkpointed, observation.get["value"]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Prefer this to a checkpoint when readers benefit from column pruning or join the result to a much larger table:
    Spark then has accurate size statistics when deciding whether to shuffle that table.
    """
    path = new_scratch_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute an aggregate metric over the written table."""
    materialized = materialize(df)
    return materialized, materialized.agg(metric).first()[0]
