"""Versioned table storage: partitioned Parquet, with one manifest that commits all tables atomically.

Each write goes to a new numbered batch folder under its table. A job then publishes a small manifest file listing the
active folders. Changes are invisible until that file exists, so a failed job needs no rollback. Files are never
overwritten or deleted, and reading a table is a plain scan.

    <root>/_versions/0000000007.json
    <root>/claims/batch=3/state=open/id_range=41/part-*.parquet

Updates are copy-on-write at the folder level, so large tables are partitioned by state and by ID range. The open
partition holds the few rows that a job may still change, and the closed partition is append-only. A batch reads only
the ranges it references, and rewrites only the open ranges in which it changes a row. Within a range, files are sorted
by ID and have Bloom filters, so a lookup of a few IDs skips nearly all row groups.
"""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import reduce
from itertools import count, groupby
from operator import attrgetter
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from claimloom.operators.joins import anti_join_batch
from claimloom.sources.files import (
    FileSystem,
    check_schema,
    empty_table,
    to_json_lines,
    read_table,
    table_path,
)
from claimloom.sources.folders import (
    EXPORTED,
    UNDIVIDED,
    Folder,
    encode_folders,
    decode_folders,
)
from claimloom.sources.ranges import (
    IDS_PER_RANGE,
    RANGE_COLUMN,
    IdFilter,
    Reach,
    compute_id_range,
)
from claimloom.sources.tables import CLOSED, INPUTS, OPEN, ROW_STATE, TEXT, Table

Mark = int | str


class Overtaken(RuntimeError):
    """Another job published a version after this job read the tables, so this job's results may be stale."""


@dataclass(frozen=True)
class Change:
    """A pending write to a table. Columns outside the declared schema are also written, for the job's later steps."""

    table: Table
    rows: DataFrame
    # Existing rows that are rewritten only because their table or partition is overwritten.
    unchanged: DataFrame | None = None
    replaces_table: bool = False
    replaces_partitions: Collection[str] = ()
    # ID ranges to overwrite within those partitions; None means all.
    replaces_ranges: Collection[int] | None = None


def append(table: Table, rows: DataFrame) -> Change:
    """Return a change that appends ``rows``. If the table has a primary key, their keys must not already exist."""
    return Change(table, rows)


def replace(
    table: Table, rows: DataFrame, unchanged: DataFrame | None = None
) -> Change:
    """Return a change that overwrites the whole table."""
    return Change(table, rows, unchanged, replaces_table=True)


def overwrite_partitions(
    table: Table,
    partitions: Collection[str],
    rows: DataFrame,
    unchanged: DataFrame | None = None,
) -> Change:
    """Return a change that overwrites ``partitions``. Rows belonging to any other partition are appended to it."""
    return Change(table, rows, unchanged, replaces_partitions=partitions)


@dataclass(frozen=True)
class StagedBatch:
    """A batch whose files are fully written but not yet published."""

    table: Table
    batch: int
    row_count: int
    folders: Sequence[Folder]
    change: Change | None = None


class Warehouse:
    """A snapshot of the tables under ``root`` at the latest version when opened, plus this instance's own changes.

    A table that has never been written reads as empty. Run one job at a time: if two start from the same version,
    only the first can publish, and the other fails with ``Overtaken``.

    ``numbers_per_range`` applies only to a new warehouse. None disables range partitioning and sorting, which suits a
    temporary warehouse used by a single bulk run.
    """

    # Maximum number of a job's independent steps submitted to Spark concurrently.
    parallel_steps = 8
    # Parquet row group size, which is the minimum read needed to look up one ID in a range.
    rows_per_row_group = 50_000

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        numbers_per_range: int | None = IDS_PER_RANGE,
    ):
        self.spark = spark
        self._files = FileSystem(spark)
        self.root = self._files.absolute(root)
        self._state = {
            "version": 0,
            "numbers_per_range": numbers_per_range,
            "tables": {},
            "batches": {},
            "marks": {},
        }
        self.refresh()

    @property
    def version(self) -> int:
        """The version that this instance reads, or 0 if nothing has been published yet."""
        return self._state["version"]

    @property
    def numbers_per_range(self) -> int | None:
        return self._state["numbers_per_range"]

    def resize_ranges(self, numbers_per_range: int | None) -> None:
        """Set the ID range size. It is published with the next change and cannot be altered once a range has rows."""
        folders = (
            folder
            for entries in self._state["tables"].values()
            for folder in decode_folders(entries)
        )
        if numbers_per_range != self.numbers_per_range and any(
            folder.id_range != UNDIVIDED for folder in folders
        ):
            raise ValueError(
                f"{self.root} is already divided into ranges of {self.numbers_per_range}"
            )
        self._state = self._state | {"numbers_per_range": numbers_per_range}

    def refresh(self) -> None:
        """Load the latest published version."""
        if self.version and not self._files.exists(
            self._version_file(self.version + 1)
        ):
            return
        latest_manifest_path = self._files.last_match(f"{self.root}/_versions/*.json")
        if latest_manifest_path:
            self._state = json.loads(self._files.read_text(latest_manifest_path))

    def adopt(self, folder: str, tables: Iterable[Table]) -> None:
        """Initialize empty tables as shallow clones of what ``open_table`` finds in ``folder``, leaving it unmodified."""
        source = Warehouse(self.spark, folder)
        cloned_tables = {}
        for table in tables:
            if self.holds(table):
                raise ValueError(f"{table.name} already has rows")
            if source.version:
                self.resize_ranges(source.numbers_per_range)
                folders = [
                    entry._replace(source=source._address(entry.source))
                    for entry in source._folders(table)
                ]
            elif self._files.exists(path := table_path(source.root, table)):
                folders = [
                    Folder(
                        path,
                        (
                            f"{ROW_STATE}={OPEN}"
                            if ROW_STATE in table.partition_columns
                            else ""
                        ),
                    )
                ]
            else:
                raise FileNotFoundError(f"{path} does not exist")
            if folders or source.holds(table):
                cloned_tables[table.name] = encode_folders(folders)
        if cloned_tables:
            marks = source._state["marks"] | self._state["marks"]
            self._save(
                self._state
                | {"tables": self._state["tables"] | cloned_tables, "marks": marks}
            )

    def mark(self, name: str, default: Mark | None = None) -> Mark | None:
        """Return a counter or bookmark that was published atomically with the rows it tracks."""
        return self._state["marks"].get(name, default)

    def holds(self, table: Table) -> bool:
        """Return whether the table has ever been written or cloned with ``adopt``."""
        return table.name in self._state["tables"]

    def has_rows(self, table: Table, partition: str) -> bool:
        return bool(self._folders(table, [partition]))

    def read(self, table: Table, id_lookup: Reach | None = None) -> DataFrame:
        """Read the table, optionally pruned by ``id_lookup``. The result may still include rows with other IDs."""
        return self.read_partitions(table, None, id_lookup).select(*table.columns)

    def read_open(self, table: Table, id_lookup: Reach | None = None) -> DataFrame:
        """Like ``read``, but scan only the open partition, so closed rows may be omitted."""
        return self.read_partitions(table, [OPEN], id_lookup).select(*table.columns)

    def read_for(self, table: Table, lookup_keys: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``lookup_keys``. Closed rows are searched only for keys that are not open."""
        open_rows = self.read_open(table)
        join_keys = list(table.key)
        if not self.has_rows(table, CLOSED):
            return open_rows
        missing_ids = Reach(
            lookup_keys.select(*join_keys).join(
                open_rows.select(*join_keys), join_keys, "left_anti"
            ),
            table.ranged_by,
        )
        return open_rows.union(
            self.read_partitions(table, [CLOSED], missing_ids).select(*table.columns)
        )

    def read_partitions(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        id_lookup: Reach | None = None,
    ) -> DataFrame:
        """Read the given partitions (all by default), including the partition columns."""
        id_filter = self._extent(table, partitions, id_lookup)
        rows = self._scan(table, partitions, id_filter and id_filter.ranges)
        return rows.filter(id_filter.admits(table.ranged_by)) if id_filter else rows

    def update(
        self,
        table: Table,
        rows: DataFrame,
        keys: DataFrame | None = None,
        by: Sequence[str] | None = None,
        partitions: Collection[str] = (OPEN,),
    ) -> Change:
        """Return a change that upserts ``rows``, matching existing rows in ``partitions`` on ``by`` or the primary key.

        Pass ``keys`` if it provides the key values more cheaply than ``rows``.
        """
        keys = rows if keys is None else keys
        by = list(by or table.key)
        id_filter = self._extent(
            table,
            partitions,
            Reach(keys if table.ranged_by in by else rows, table.ranged_by),
        )
        ranges = id_filter and id_filter.ranges
        unchanged = anti_join_batch(self._scan(table, partitions, ranges), keys, by)
        return Change(
            table,
            rows,
            unchanged,
            replaces_partitions=partitions,
            replaces_ranges=ranges,
        )

    def remove(
        self, table: Table, keys: DataFrame, by: Sequence[str] | None = None
    ) -> Change:
        """Return a change that deletes the open rows matching ``keys`` on ``by`` or the primary key."""
        return self.update(table, empty_table(self.spark, table), keys, by)

    def write(self, change: Change) -> StagedBatch:
        """Stage the rows in a new batch folder. They are invisible to readers until ``publish``."""
        table, observation = change.table, Observation()
        check_schema(change.rows, table)
        rows = with_partition_columns(table, change.rows).withColumn(
            "_changed", lit(True)
        )
        if change.unchanged is not None:
            rows = rows.unionByName(
                with_partition_columns(table, change.unchanged),
                allowMissingColumns=True,
            )
        # The manifest records that a batch is complete, so no _SUCCESS marker is needed.
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
            **table.options,
        }
        if table.format == "parquet":
            options.setdefault("compression", "zstd")
        partition_columns, changed_count = table.partition_columns, F.count(
            "_changed"
        ).alias("rows")
        if table.ranged_by and self.numbers_per_range:
            partition_columns, options = [
                *partition_columns,
                RANGE_COLUMN,
            ], options | self._searchable_by(table.ranged_by)
            # Rebalance to keep the file count per range low and to split ranges that are too large for one task.
            rows_with_range = rows.withColumn(
                RANGE_COLUMN,
                compute_id_range(rows, table.ranged_by, self.numbers_per_range),
            )
            rows = rows_with_range.hint("rebalance", *partition_columns).observe(
                observation, changed_count
            )
            rows = rows.sortWithinPartitions(*partition_columns, table.ranged_by)
        else:
            rows = rows.observe(observation, changed_count)
        batch_id = self._reserve_batch(table)
        path = self._batch_folder(table, batch_id)
        rows.write.options(**options).save(
            path, table.format, "append", partition_columns
        )
        partition_paths = (
            self._files.matches_below(
                path, "/".join(f"{column}=*" for column in partition_columns)
            )
            if partition_columns
            else [""]
        )
        folders = [
            Folder.written_as(table.name, batch_id, folder)
            for folder in partition_paths
        ]
        return StagedBatch(table, batch_id, observation.get["rows"], folders, change)

    def write_records(
        self, table: Table, records: Sequence[Mapping[str, Any]]
    ) -> StagedBatch:
        """Append a few records to a JSON table from the driver. This works even when no executors are available."""
        batch_id = self._reserve_batch(table)
        self._files.create_text(
            f"{self._batch_folder(table, batch_id)}/records.json",
            to_json_lines(table, records),
        )
        return StagedBatch(
            table, batch_id, len(records), [Folder(table.name, batch=batch_id)]
        )

    def read_back(self, staged: StagedBatch) -> DataFrame:
        """Read the changed rows of a staged batch from its files, with all their original columns."""
        schema = staged.change.rows.schema
        file_schema = StructType([*schema]).add("_changed", "boolean")
        rows = self._load(
            staged.table, file_schema, self._batch_folder(staged.table, staged.batch)
        )
        return rows.filter("_changed").select(*schema.names)

    def preview(self, staged_batches: Iterable[StagedBatch]) -> Self:
        """Return a snapshot of the warehouse with the staged batches applied, without publishing them."""
        snapshot = copy(self)
        for staged in sorted(staged_batches, key=attrgetter("batch")):
            table_name, change = staged.table.name, staged.change
            retained = [
                folder
                for folder in snapshot._folders(staged.table)
                if not (change and _replaces_folder(change, folder))
            ]
            snapshot._state = snapshot._state | {
                "tables": snapshot._state["tables"]
                | {table_name: encode_folders([*retained, *staged.folders])},
                "batches": snapshot._state["batches"] | {table_name: staged.batch},
            }
        return snapshot

    def publish(
        self,
        staged_batches: Iterable[StagedBatch],
        marks: Mapping[str, Mark] | None = None,
    ) -> None:
        """Atomically commit the staged batches and marks as a new version."""
        self._save(
            self.preview(staged_batches)._state
            | {"marks": {**self._state["marks"], **(marks or {})}}
        )

    def _folders(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        ranges: Collection[int] | None = None,
    ) -> list[Folder]:
        active_folders = decode_folders(self._state["tables"].get(table.name, []))
        return [
            folder for folder in active_folders if folder.lies_in(partitions, ranges)
        ]

    def _extent(
        self, table: Table, partitions: Collection[str] | None, id_lookup: Reach | None
    ) -> IdFilter | None:
        """Return the ID filter for ``id_lookup``, or None if there is no lookup or there are no ranges to prune."""
        if id_lookup and any(
            folder.id_range != UNDIVIDED for folder in self._folders(table, partitions)
        ):
            return id_lookup.extent(self.numbers_per_range)
        return None

    def _searchable_by(self, column: str) -> dict[str, Any]:
        return {
            "parquet.block.row.count.limit": self.rows_per_row_group,
            f"parquet.bloom.filter.enabled#{column}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": 1 << 16,
        }

    def _address(self, source: str) -> str:
        return source if ":" in source else f"{self.root}/{source}"

    def _save(self, manifest: dict) -> None:
        manifest = manifest | {"version": self.version + 1}
        try:
            self._files.create_text(
                self._version_file(manifest["version"]), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise Overtaken(
                f"Version {manifest['version']} of {self.root} was published by another job"
            ) from error
        self._state = manifest

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _batch_folder(self, table: Table, batch_id: int) -> str:
        return f"{self.root}/{table.name}/batch={batch_id}"

    def _reserve_batch(self, table: Table) -> int:
        last_batch_id = self._state["batches"].get(table.name, 0)
        return next(
            n
            for n in count(last_batch_id + 1)
            if self._files.claim(f"{self._batch_folder(table, n)}/_RESERVED")
        )

    def _scan(
        self,
        table: Table,
        partitions: Collection[str] | None,
        ranges: Collection[int] | None,
    ) -> DataFrame:
        """Scan the matching active folders. Passing explicit paths keeps Spark from listing any other folders."""
        scans = []
        for source, group in groupby(
            self._folders(table, partitions, ranges), attrgetter("source")
        ):
            base_path, folders = self._address(source), list(group)
            if folders[0].batch != EXPORTED:
                rows = self._load(
                    table,
                    table.schema,
                    [f"{base_path}/{folder.path}" for folder in folders],
                    basePath=base_path,
                )
            else:
                rows = self.spark.read.load(
                    base_path, table.format, table.schema, **table.options
                )
                rows = with_partition_columns(
                    table, rows.withColumn(ROW_STATE, lit(OPEN))
                )
            scans.append(
                rows.select(*dict.fromkeys([*table.columns, *table.partition_columns]))
            )
        rows = (
            reduce(DataFrame.union, scans)
            if scans
            else with_partition_columns(table, empty_table(self.spark, table))
        )
        return (
            rows
            if partitions is None
            else rows.filter(col(table.partition.column).isin(*partitions))
        )

    def _load(
        self, table: Table, schema: StructType, paths: str | list[str], **options: str
    ) -> DataFrame:
        for column in table.partition_columns:
            if column not in schema.names:
                schema = schema.add(column, TEXT)
        return self.spark.read.load(
            paths, table.format, schema, **table.options, **options
        )


def with_partition_columns(table: Table, rows: DataFrame) -> DataFrame:
    """Add any of the table's partition columns that are missing from ``rows``."""
    missing_columns = {
        level.column: expr(level.rule)
        for level in table.partitions
        if level.column not in rows.columns
    }
    return rows.withColumns(missing_columns) if missing_columns else rows


def _replaces_folder(change: Change, folder: Folder) -> bool:
    in_replaced_partition = folder.partition != "" and folder.lies_in(
        change.replaces_partitions, change.replaces_ranges
    )
    return change.replaces_table or in_replaced_partition


def list_partitions(table: Table, rows: DataFrame) -> list[str]:
    """Return the distinct partition values of ``rows``. These are states or months, so few enough to collect."""
    return [
        row[0]
        for row in with_partition_columns(table, rows)
        .select(table.partition.column)
        .distinct()
        .collect()
    ]


def open_tables(
    spark: SparkSession, folder: str, *tables: Table, only_open: bool = False
) -> list[DataFrame]:
    """Read the tables from one snapshot if ``folder`` is a warehouse, otherwise from ``<folder>/<name>.parquet``.

    A warehouse does not store pending input, so input tables are always read from files. With ``only_open``, closed
    rows may be omitted.
    """
    warehouse = Warehouse(spark, folder)
    read = warehouse.read_open if only_open else warehouse.read
    return [
        (
            read(table)
            if warehouse.version and table not in INPUTS
            else read_table(spark, folder, table)
        )
        for table in tables
    ]


def open_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return open_tables(spark, folder, table)[0]
