"""Shared query helpers: default timestamps and the warehouse used for trial runs."""

from datetime import datetime

from pyspark.sql import SparkSession

from claimloom.sources.scratch import new_scratch_folder
from claimloom.sources.tables import LINKS, PROVIDERS, RECEIVABLES, WARNINGS, Table
from claimloom.sources.warehouse import Warehouse

# Default run time for queries.
RUN_TIME = datetime(2026, 10, 1, 6)
# Start of the last complete quarter before RUN_TIME.
LAST_QUARTER_START = datetime(2026, 7, 1)
# Maps each parent table to the child table that is loaded with it.
_COMPANION_TABLES = {PROVIDERS: WARNINGS, RECEIVABLES: LINKS}


def create_trial_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table, output_dir: str | None = None
) -> Warehouse:
    """Create a warehouse seeded only with the given tables from ``data_dir`` and any companion tables.

    It is created in the shared scratch directory by default. If ``output_dir`` is set, it is persisted there and reused
    by later calls. Range partitioning is disabled for scratch warehouses, which are discarded after a single run over
    full table exports.
    """
    if output_dir:
        warehouse = Warehouse(spark, output_dir)
    else:
        warehouse = Warehouse(
            spark, new_scratch_folder(spark, "warehouse"), numbers_per_range=None
        )
    source = Warehouse(spark, data_dir)
    tables += tuple(
        child
        for parent, child in _COMPANION_TABLES.items()
        if parent in tables and source.holds(child)
    )
    warehouse.adopt(data_dir, [table for table in tables if not warehouse.holds(table)])
    return warehouse
