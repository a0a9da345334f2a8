"""Warehouse maintenance: initial load, table compaction and status reporting."""

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit

from claimloom.codes import StepStatus
from claimloom.functions.identifiers import claim_number
from claimloom.operators.collection import case_state, with_receivables
from claimloom.operators.joins import lookup_join
from claimloom.operators.rejects import existing_rejects
from claimloom.plans.audit import JobRun
from claimloom.plans.intake import LAST_CLAIM_NUMBER
from claimloom.sources.files import read_checked_table
from claimloom.sources.links import derive_direct_links
from claimloom.sources.ranges import choose_range_size
from claimloom.sources.tables import (
    CASES,
    CLAIM_LINES,
    CLAIMS,
    LINKS,
    OPEN,
    RECEIVABLES,
    REJECTS,
    ROW_STATE,
    STAGED_CLAIMS,
    STATE,
    STEP_LOG,
    Table,
)
from claimloom.sources.warehouse import Warehouse, with_partition_columns, replace


def take_over(
    warehouse: Warehouse,
    export_folder: str,
    tables: Iterable[Table] = STATE,
    start_after: int | None = None,
    numbers_per_range: int | None = None,
) -> None:
    """Initialize a warehouse from another system's exported tables, partitioning their rows into open and closed.

    The reject table is seeded from the staged claims' reject reasons, and the link table from the claims that the
    receivables reference. Claim numbering resumes after ``start_after``, by default the highest number in use. The
    range size cannot be changed later; by default it is derived from the claim count. ``tables`` must include claims.
    """
    exported = {
        table: read_checked_table(warehouse.spark, export_folder, table)
        for table in tables
    }
    if existing_tables := [table.name for table in exported if warehouse.holds(table)]:
        raise FileExistsError(
            f"{warehouse.root} already has {', '.join(existing_tables)}"
        )

    outputs = {table: _with_state(table, exported) for table in exported}
    ids = exported[CLAIMS].select("clcl_id")
    if STAGED_CLAIMS in exported:
        ids = ids.union(exported[STAGED_CLAIMS].select("clcl_id"))
        outputs[REJECTS] = existing_rejects(exported[STAGED_CLAIMS])
    if RECEIVABLES in exported:
        outputs[LINKS] = derive_direct_links(exported[RECEIVABLES])
    claim_count, max_claim_number = ids.agg(
        count("*"), F.max(claim_number("clcl_id"))
    ).first()
    warehouse.resize_ranges(numbers_per_range or choose_range_size(claim_count))
    changes = [
        replace(table, _repartition_for_write(table, df))
        for table, df in outputs.items()
    ]
    with ThreadPoolExecutor(warehouse.parallel_steps) as pool:
        futures = [
            pool.submit(inheritable_thread_target(warehouse.spark)(warehouse.write), c)
            for c in changes
        ]
    last_number = (max_claim_number or 0) if start_after is None else start_after
    warehouse.publish(
        [future.result() for future in futures], {LAST_CLAIM_NUMBER: last_number}
    )


def _with_state(table: Table, exported: Mapping[Table, DataFrame]) -> DataFrame:
    """Derive line and case row state from the parent, as their own status may be stale. Orphan rows stay open."""
    df = exported[table]
    if table is CLAIM_LINES:
        headers = exported[CLAIMS].select(
            "clcl_id", expr(CLAIMS.partition.rule).alias(ROW_STATE)
        )
        return lookup_join(df, headers, "clcl_id").fillna(OPEN, ROW_STATE)
    if table is CASES and RECEIVABLES in exported:
        return with_receivables(df, exported[RECEIVABLES]).select(
            *CASES.columns, case_state().alias(ROW_STATE)
        )
    return df


def compact_tables(
    warehouse: Warehouse, tables: Iterable[Table], run_time: datetime
) -> None:
    """Rewrite each table as a single batch to compact the small files left by streaming writes."""
    with JobRun(warehouse, "compact_tables", run_time) as run:
        for table in tables:
            run.step(
                f"Compact {table.name}",
                replace(
                    table,
                    _repartition_for_write(table, warehouse.read_partitions(table)),
                ),
            )


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance into a few evenly sized files per partition. The warehouse handles range-partitioned tables itself."""
    if table.ranged_by:
        return df
    return with_partition_columns(table, df).hint("rebalance", *table.partition_columns)


def row_counts(warehouse: Warehouse, tables: Mapping[str, Table]) -> DataFrame:
    """Return a single row with each table's row count, in a column named after its key in ``tables``."""
    dfs = (
        warehouse.read(table).select(lit(name).alias("table"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, dfs).agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )


def show_runs(warehouse: Warehouse) -> DataFrame:
    """Show the logged runs, newest first, with their completed and failed step counts."""
    status = col("status")
    runs = warehouse.read(STEP_LOG).groupBy(
        "run_id", "job_name", col("step_dtm").alias("run_time")
    )
    return runs.agg(
        count_if(status == StepStatus.COMPLETED).alias("completed_steps"),
        count_if(status == StepStatus.ERROR).alias("failed_steps"),
    ).sort(desc("run_id"))
