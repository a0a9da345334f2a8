"""Operational queries: the end-to-end pipeline, audit logs, archiving and data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimloom.functions.columns import is_true
from claimloom.functions.dates import moment
from claimloom.plans.adjudication import load_core
from claimloom.plans.collection import read_run_letters, write_off_debts
from claimloom.plans.exports import (
    ARCHIVED_TABLES,
    archive_control_totals,
    get_archive_table,
    archive_tables,
)
from claimloom.plans.lifecycle import process_day
from claimloom.queries.trial import LAST_QUARTER_START, RUN_TIME, create_trial_warehouse
from claimloom.reports import quality
from claimloom.reports.claims import claim_positions
from claimloom.sources.files import read_checked_table
from claimloom.sources.links import read_shared_links
from claimloom.sources.tables import (
    CASES,
    CLAIM_LINES,
    CLAIMS,
    LEDGER,
    MEMBERS,
    PROVIDERS,
    RECEIVABLES,
    STAGED_CLAIMS,
    STATE,
    STEP_LOG,
)
from claimloom.sources.warehouse import open_tables
from claimloom.sources.warnings import open_warnings


def claim_lifecycle(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all daily jobs and return each core claim with its receivables, cases and letters.

    If ``output_dir`` is set, the tables are persisted there and a rerun resumes from the first unfinished job.
    """
    warehouse = create_trial_warehouse(spark, data_dir, *STATE, output_dir=output_dir)
    process_day(warehouse, data_dir, run_time)
    input_dfs = map(warehouse.read, (CLAIMS, RECEIVABLES, CASES))
    return claim_positions(
        *input_dfs, read_run_letters(warehouse, run_time), read_shared_links(warehouse)
    )


def step_audit_log(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the core load and the write-off batch, and return the resulting step log."""
    warehouse = create_trial_warehouse(
        spark, data_dir, STAGED_CLAIMS, CLAIMS, CLAIM_LINES, RECEIVABLES, CASES
    )
    load_core(warehouse, run_time)
    write_off_debts(warehouse, run_time)
    step_log = warehouse.read(STEP_LOG)
    return step_log.select(
        col("run_id").cast("int"),
        "step_id",
        "job_id",
        "status",
        "rows_processed",
        "step_desc",
    )


def core_table_store(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    cut_off: datetime = LAST_QUARTER_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive the core tables by month, then read the archive back and return its control totals.

    The ledger is written in two batches: entries before ``cut_off`` first, then the remainder as an append.
    """
    warehouse = create_trial_warehouse(spark, data_dir, output_dir=output_dir)
    if warehouse.holds(get_archive_table(LEDGER)):
        raise FileExistsError(f"{warehouse.root} already has an archive")
    dfs_by_table = {
        table: read_checked_table(spark, data_dir, table) for table in ARCHIVED_TABLES
    }
    ledger = dfs_by_table[LEDGER]
    is_before_cut_off = is_true(col("acrh_create_dt") < moment(cut_off))
    archive_tables(
        warehouse, dfs_by_table | {LEDGER: ledger.filter(is_before_cut_off)}, run_time
    )
    archive_tables(warehouse, {LEDGER: ledger.filter(~is_before_cut_off)}, run_time)
    return archive_control_totals(warehouse)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the key, not-null and length constraints, which file storage does not enforce."""
    tables = (*quality.CONSTRAINTS, STAGED_CLAIMS)
    return quality.constraint_violations(
        dict(zip(tables, open_tables(spark, data_dir, *tables)))
    )


def core_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the key and length constraints declared on the stored tables."""
    dfs_by_table = dict(
        zip(
            quality.CORE_CONSTRAINTS,
            open_tables(spark, data_dir, *quality.CORE_CONSTRAINTS),
        )
    )
    return quality.core_constraint_violations(
        dfs_by_table, open_warnings(spark, data_dir)
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys that reference a missing claim, member, provider or receivable."""
    tables = (CLAIM_LINES, CLAIMS, MEMBERS, PROVIDERS, RECEIVABLES, LEDGER, CASES)
    return quality.orphan_records(
        dict(zip(tables, open_tables(spark, data_dir, *tables)))
    )


def claim_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return core claims whose header does not reconcile with their lines."""
    return quality.claim_total_reconciliation(
        *open_tables(spark, data_dir, CLAIMS, CLAIM_LINES)
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receivables whose balances do not reconcile with the ledger or with their original amount."""
    return quality.ledger_reconciliation(
        *open_tables(spark, data_dir, RECEIVABLES, LEDGER)
    )
