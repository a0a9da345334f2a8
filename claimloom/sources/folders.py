"""The Parquet folders that make up a table, and their compact encoding in the warehouse's pointer file."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple, Self
from urllib.parse import unquote

from claimloom.sources.ranges import RANGE_COLUMN

# Sentinels for the batch of an exported (single-folder) table, and the ID range of a folder that may hold any ID.
EXPORTED, UNDIVIDED = 0, -1


class Folder(NamedTuple):
    # The table name, or the absolute path of an adopted table, so that a warehouse can be moved or restored.
    source: str
    # The partition path above the ID range level, e.g. ``state=open``.
    partition: str = ""
    batch: int = EXPORTED
    id_range: int = UNDIVIDED

    @classmethod
    def written_as(cls, source: str, batch: int, partition_path: str) -> Self:
        partition, _, id_range = partition_path.partition(f"{RANGE_COLUMN}=")
        return cls(source, partition.strip("/"), batch, int(id_range or UNDIVIDED))

    @property
    def path(self) -> str:
        """The folder's path relative to its source."""
        id_range = (
            f"{RANGE_COLUMN}={self.id_range}" if self.id_range != UNDIVIDED else ""
        )
        return "/".join(filter(None, [f"batch={self.batch}", self.partition, id_range]))

    def lies_in(
        self, partitions: Collection[str] | None, ranges: Collection[int] | None
    ) -> bool:
        """Return whether the folder may contain rows in the given partitions and ID ranges. None matches all."""
        partition_value = unquote(self.partition.split("/")[0].partition("=")[2])
        in_partitions = (
            partitions is None or not self.partition or partition_value in partitions
        )
        return in_partitions and (
            ranges is None or self.id_range == UNDIVIDED or self.id_range in ranges
        )


def encode_folders(folders: Iterable[Folder]) -> list[list]:
    """Encode folders as one entry per run of consecutive batches that share a run of ID ranges in a partition."""
    ranges = defaultdict(list)
    batches = defaultdict(list)
    for folder in folders:
        ranges[folder.source, folder.partition, folder.batch].append(folder.id_range)
    for (source, partition, batch), id_ranges in ranges.items():
        for run in _find_consecutive_runs(id_ranges):
            batches[source, partition, *run].append(batch)
    return sorted(
        [*key, *run]
        for key, batch_ids in batches.items()
        for run in _find_consecutive_runs(batch_ids)
    )


def decode_folders(entries: Iterable[list]) -> list[Folder]:
    return [
        Folder(source, partition, batch, id_range)
        for source, partition, first_range, last_range, first_batch, last_batch in entries
        for batch in range(first_batch, last_batch + 1)
        for id_range in range(first_range, last_range + 1)
    ]


def _find_consecutive_runs(numbers: Iterable[int]) -> Iterator[tuple[int, int]]:
    for _, run in groupby(enumerate(sorted(numbers)), lambda pair: pair[1] - pair[0]):
        consecutive = [number for _, number in run]
        yield consecutive[0], consecutive[-1]
