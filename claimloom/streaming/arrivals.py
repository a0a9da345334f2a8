"""Read incoming files and quarantine the unreadable ones by recording their paths.

Spark can skip corrupt files itself, but it does so silently and keeps any rows it has already read. Here each file is
either ingested in full or rejected, and every rejected file is logged.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from claimloom.plans.audit import JobRun
from claimloom.sources.files import literal_path
from claimloom.sources.tables import ERROR_LOG, UNREADABLE_FILES, Table
from claimloom.sources.warehouse import Warehouse

# Spark error conditions that indicate a bad file. Any other error is treated as a cluster failure and stops the stream.
_FILE_ERROR_PREFIXES = ("[FAILED_READ_FILE", "[PATH_NOT_FOUND")
_LAST_QUARANTINE_BATCH_KEY = "last_batch_with_unreadable_files"


class UnreadableFile(NamedTuple):
    path: str
    table_name: str | None
    problem: str


class IncomingBatch(NamedTuple):
    # Rows from the readable files, keyed by table. Tables with no readable files are omitted.
    rows: dict[Table, DataFrame]
    unreadable: list[UnreadableFile]


def read_incoming_files(
    spark: SparkSession, table_by_path: Mapping[str, Table | None]
) -> IncomingBatch:
    """Validate each file with a full scan using its table's schema. Return the valid rows and the unreadable files."""
    dfs_by_table = {}
    unreadable = [
        UnreadableFile(path, None, "It is in no table's folder.")
        for path, table in table_by_path.items()
        if not table
    ]
    for table in dict.fromkeys(filter(None, table_by_path.values())):
        paths = [path for path in table_by_path if table_by_path[path] is table]
        errors = _find_file_errors(spark, table, paths)
        unreadable += [
            UnreadableFile(path, table.name, error) for path, error in errors.items()
        ]
        if readable_paths := [path for path in paths if path not in errors]:
            dfs_by_table[table] = _read_files(spark, table, readable_paths)
    return IncomingBatch(dfs_by_table, unreadable)


def quarantine_files(
    warehouse: Warehouse,
    files: Sequence[UnreadableFile],
    batch_name: str,
    run_time: datetime,
) -> None:
    """Record the files in ``UNREADABLE_FILES`` and ``ERROR_LOG``, unless this batch has already been recorded."""
    if batch_name == warehouse.mark(_LAST_QUARANTINE_BATCH_KEY):
        return
    with JobRun(warehouse, "set_files_aside", run_time) as run:
        file_records = [dict(file._asdict(), run_time=run_time) for file in files]
        run.record("List unreadable files", UNREADABLE_FILES, file_records)
        errors = [
            dict(step_id=1, user_def_msg=f"Read {file.path}", sys_def_msg=file.problem)
            for file in files
        ]
        run.record("Log them as errors", ERROR_LOG, errors)
        run.marks[_LAST_QUARANTINE_BATCH_KEY] = batch_name


def _read_files(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    reader = spark.read.schema(table.schema).options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return reader.parquet(*map(literal_path, paths))


def _find_file_errors(
    spark: SparkSession, table: Table, paths: Sequence[str]
) -> dict[str, str]:
    """Map each unreadable path to its error. Validate all files in one scan and bisect on failure."""
    error = _find_first_error(spark, table, paths)
    if error is None or len(paths) == 1:
        return dict.fromkeys(paths, error) if error else {}
    mid = len(paths) // 2
    return _find_file_errors(spark, table, paths[:mid]) | _find_file_errors(
        spark, table, paths[mid:]
    )


def _find_first_error(
    spark: SparkSession, table: Table, paths: Sequence[str]
) -> str | None:
    # A file with a mismatched schema reads as all nulls. Detect this using the table's first column, which is required.
    required_col = next(iter(table.columns))
    try:
        by_file = _read_files(spark, table, paths).groupBy("_metadata.file_path")
        file_stats = by_file.agg(
            count(required_col).alias("identified"), F.max(xxhash64(*table.columns))
        ).collect()
    except (Py4JJavaError, PySparkException) as error:
        message = str(error)
        if not (
            offsets := [
                message.index(prefix)
                for prefix in _FILE_ERROR_PREFIXES
                if prefix in message
            ]
        ):
            raise
        return message[min(offsets) :].splitlines()[0]
    return (
        None
        if all(row.identified for row in file_stats)
        else f"None of its rows has a {required_col}."
    )
