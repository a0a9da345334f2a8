"""Stream incoming files from a folder and apply each micro-batch to the warehouse exactly once.

These streams must never drop late data, so a watermark cannot bound their state. State is therefore kept in warehouse
tables instead of Spark's state store. It is committed together with the results, uses no executor memory, and is
joined using adaptive query execution, which stateful streaming operators do not support.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimloom.sources.files import FileSystem, empty_table
from claimloom.sources.scratch import passing_scratch
from claimloom.sources.tables import Table
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.arrivals import read_incoming_files, quarantine_files

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size settings for a stream."""

    # Polling interval for new files, e.g. "1 minute". If unset, the stream processes the available files and stops.
    every: str | None = None
    max_files_per_batch: int = 10_000
    # Returns the run timestamp written to each batch's rows.
    clock: Callable[[], datetime] = datetime.now

    def catching_up(self) -> Self:
        return replace(self, every=None)

    def seconds_between_looks(self, spark: SparkSession) -> float:
        return (
            spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
                self.every
            ).intervalMs()
            / 1000
        )


CATCH_UP = Pace()


def get_checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_streams/{name}"


def start_file_stream(
    warehouse: Warehouse,
    name: str,
    folders: Sequence[str],
    config: Pace,
    handler: Callable[[list[str], str], object],
) -> StreamingQuery:
    """Start a file stream from its checkpoint. Spark replays a batch after a crash, so ``handler`` must be idempotent.

    ``handler`` receives the paths of new files found recursively in the folders, and a batch name that is unique across
    all streams. The stream only lists files, so a corrupt file cannot fail it. If another job commits during a batch,
    the stream fails with ``Overtaken`` and replays that batch on restart.
    """
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    checkpoint_dir = get_checkpoint_folder(warehouse, name)
    # By default Spark skips a file that is a week older than the newest it has seen.
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": config.max_files_per_batch,
    }
    listings = (
        warehouse.spark.readStream.load(
            folder, "binaryFile", _FILE_LISTING_SCHEMA, **options
        )
        for folder in folders
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            FileSystem(warehouse.spark).read_text(f"{checkpoint_dir}/metadata")
        )["id"]
        warehouse.refresh()
        with passing_scratch(warehouse.spark):
            handler(
                sorted(file.path for file in batch_df.collect()),
                f"{stream_id}/{batch_id}",
            )

    writer = (
        reduce(DataFrame.union, listings)
        .select("path")
        .writeStream.foreachBatch(process_batch)
    )
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_dir).start()
    )


def start_table_stream(
    warehouse: Warehouse,
    name: str,
    inboxes: Mapping[Table, str],
    config: Pace,
    handler: Callable[..., object],
) -> StreamingQuery:
    """Stream one folder of Parquet files per table using ``start_file_stream``, quarantining unreadable files.

    ``handler`` receives one DataFrame of new rows per table, followed by the batch name. The rows are read directly
    from their files, so Spark can tell when they are small enough for a broadcast join with a stored table.
    """
    spark = warehouse.spark
    folders = {
        f"{FileSystem(spark).absolute(folder)}/": table
        for table, folder in inboxes.items()
    }

    def resolve_table(path: str) -> Table | None:
        return next(
            (
                table
                for folder, table in folders.items()
                if len(folders) == 1 or path.startswith(folder)
            ),
            None,
        )

    def process_files(paths: list[str], batch_name: str) -> None:
        dfs_by_table, unreadable = read_incoming_files(
            spark, {path: resolve_table(path) for path in paths}
        )
        if unreadable:
            quarantine_files(warehouse, unreadable, batch_name, config.clock())
        if dfs_by_table:
            handler(
                *(
                    (
                        dfs_by_table[table]
                        if table in dfs_by_table
                        else empty_table(spark, table)
                    )
                    for table in inboxes
                ),
                batch_name,
            )

    return start_file_stream(
        warehouse, name, list(inboxes.values()), config, process_files
    )
