"""Fault injection helpers for tests."""

from claimloom.sources.tables import Table
from claimloom.sources.warehouse import Change, Warehouse, StagedBatch


class Outage(OSError):
    pass


def with_write_failure(warehouse: Warehouse, table: Table) -> Warehouse:
    """Reopen the warehouse so that every write to ``table`` fails."""

    class FailingWarehouse(Warehouse):
        def write(self, change: Change) -> StagedBatch:
            if change.table is table:
                raise Outage(f"{table.name} cannot be written")
            return super().write(change)

    return FailingWarehouse(warehouse.spark, warehouse.root)


def with_crash_after_publish(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse so that a job crashes immediately after publishing its changes."""

    class CrashingWarehouse(Warehouse):
        def publish(self, changes, marks=None) -> None:
            super().publish(changes, marks)
            raise Outage("crashed after publishing")

    return CrashingWarehouse(warehouse.spark, warehouse.root)
