"""Table readers, and file system operations that the DataFrame API does not provide."""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom.sources.tables import Table

# Hadoop's check-then-create is not atomic, so without this lock two threads could both claim the same path.
_claim_lock = Lock()


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's columns or types do not match the table's declared schema."""


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of files, with the table's declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]


def read_checked_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Like ``read_table``, but fail if the files lack a declared column instead of reading it as null."""
    df = spark.read.parquet(table_path(folder, table))
    check_schema(df, table)
    return df.select(*table.columns)


def check_schema(df: DataFrame, table: Table) -> None:
    """Validate that ``df`` has every declared column with its declared type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type.simpleString()}"
        for name, data_type in table.columns.items()
        if actual_types.get(name) != data_type.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{table.name}: " + "; ".join(errors))


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema, built so Spark can optimize away joins and unions on it."""
    return (
        spark.range(1)
        .select(lit(None).cast(table.schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def to_json_lines(table: Table, records: Sequence[Mapping[str, Any]]) -> str:
    """Serialize records as JSON Lines for Spark's JSON reader. Missing values are written as null."""
    rows = ({name: record.get(name) for name in table.columns} for record in records)
    return "".join(
        json.dumps(row, default=lambda ts: ts.isoformat(timespec="microseconds")) + "\n"
        for row in rows
    )


class FileSystem:
    """Small-file operations on any Hadoop-compatible file system available to the Spark session."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._java = spark._jvm
        self._read_all = spark._jvm.org.apache.commons.io.IOUtils.toByteArray

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def claim(self, path: str) -> bool:
        """Create an empty file if the path does not exist. Return whether the file was created."""
        fs, hadoop_path = self._locate(path)
        with _claim_lock:
            return fs.createNewFile(hadoop_path)

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, or None if there is no match."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def matches_below(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern under ``folder``, relative to that folder."""
        fs, hadoop_path = self._locate(f"{literal_path(folder)}/{pattern}")
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.globStatus(hadoop_path)
        )
        # Fetching the paths as one "{first,second}" string takes a single Py4J call instead of several per path.
        joined_paths = getattr(
            self._java, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.absolute(folder)}/")[1:])

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return self._read_all(stream).decode()
        finally:
            stream.close()

    def create_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary folder path under ``parent`` and delete it recursively on exit."""
        folder = f"{parent}/temporary-{uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)

    def create_text(self, path: str, text: str) -> None:
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if the path already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder. Raises ``FileExistsError`` if ``new_path`` already exists."""
        fs, target = self._locate(new_path)
        if fs.exists(target) or not fs.rename(self._path(path), target):
            raise FileExistsError(f"{new_path} already exists")
