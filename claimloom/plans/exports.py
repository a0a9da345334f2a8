"""Export jobs: XML letters for the mail room, summaries for analysts and table archives."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, regexp_replace

from claimloom.codes import JobId
from claimloom.functions.dates import format_year_month
from claimloom.functions.money import total
from claimloom.functions.text import label
from claimloom.plans.audit import JobRun
from claimloom.plans.collection import read_run_letters
from claimloom.reports.sketches import monthly_member_sketches
from claimloom.sources.files import FileSystem, check_schema
from claimloom.sources.tables import (
    BY_OWN_MONTH,
    CLAIM_LINES,
    CLAIMS,
    EXACT_TIMES,
    LEDGER,
    LETTER,
    MEMBER_SKETCHES,
    RECEIVABLES,
    TEXT,
    Table,
    struct_type,
)
from claimloom.sources.warehouse import (
    Warehouse,
    append,
    list_partitions,
    replace,
    overwrite_partitions,
)

logger = logging.getLogger(__name__)

_XML_OPTIONS = {
    "rootTag": "letters",
    "rowTag": "letter",
    "ignoreSurroundingSpaces": "false",
    "mode": "FAILFAST",
    **EXACT_TIMES,
}
# Matches any character outside the ranges allowed by XML 1.0.
_INVALID_XML_CHARS = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"

# Per table: the time column that determines the month partition, and the amount column summed in control totals.
ARCHIVED_TABLES = {
    CLAIMS: ("clcl_input_dt", "clcl_tot_chg"),
    CLAIM_LINES: ("cdml_input_dt", "cdml_chg_amt"),
    RECEIVABLES: ("acpr_create_dt", "acpr_net_amt"),
    LEDGER: ("acrh_create_dt", "acrh_amt"),
}


def letter_folder(warehouse: Warehouse, run_time: datetime) -> str | None:
    """Return the folder with a collection run's latest XML export, or None if it has not been exported."""
    latest_version = warehouse.mark(_export_name(run_time))
    return (
        latest_version and f"{warehouse.root}/{_export_name(run_time)}/{latest_version}"
    )


def export_letters(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Export the letters of the run at ``run_time`` as XML, superseding any earlier export of that run.

    Each export gets a new folder, and ``letter_folder`` points to it only once it is complete, so readers never see a
    partial export or lose a file mid-read. Returns the records read back from the exported files.
    """
    with JobRun(warehouse, "export_letters", run_time, JobId.COLLECTION) as run:
        version = run.marks[_export_name(run_time)] = (
            f"run-{run.run_id}-{uuid4().hex[:8]}"
        )
        folder = f"{warehouse.root}/{_export_name(run_time)}/{version}"
        sanitized = {
            name: regexp_replace(name, _INVALID_XML_CHARS, "")
            for name, dtype in LETTER.items()
            if dtype == TEXT
        }
        letters = read_run_letters(warehouse, run_time).withColumns(sanitized)
        FileSystem(warehouse.spark).create_folder(folder)
        # Writing an empty DataFrame would produce an empty file, which is not well-formed XML.
        if not letters.isEmpty():
            sorted_letters = letters.select(*LETTER).sort(
                "provider_type", *RECEIVABLES.key
            )
            sorted_letters.write.options(**_XML_OPTIONS).save(folder, "xml", "append")
        run.tally(letters, {"Write the letters as XML": count("*")})
    logger.info("The letters of %s are in %s", run_time, folder)
    return warehouse.spark.read.load(folder, "xml", struct_type(LETTER), **_XML_OPTIONS)


def _export_name(run_time: datetime) -> str:
    return f"letter_export_{run_time:%Y%m%d_%H%M%S}"


def store_member_sketches(
    warehouse: Warehouse, claims: DataFrame, run_time: datetime
) -> None:
    """Overwrite per-provider member sketches for only the months in ``claims``, which must cover them in full."""
    with JobRun(warehouse, "store_member_sketches", run_time) as run:
        sketches = monthly_member_sketches(claims)
        months = list_partitions(MEMBER_SKETCHES, sketches)
        run.step(
            "Store the monthly member sketches",
            overwrite_partitions(MEMBER_SKETCHES, months, sketches),
        )


def get_archive_table(table: Table) -> Table:
    """Return the archive definition for a core table, partitioned by ``month`` to allow partition pruning."""
    return Table(
        f"archive_{table.name}",
        {**table.columns, "month": TEXT},
        partition=BY_OWN_MONTH,
    )


def archive_tables(
    warehouse: Warehouse, tables: Mapping[Table, DataFrame], run_time: datetime
) -> None:
    """Archive rows of core tables. Ledger rows are appended; other tables overwrite their archive."""
    with JobRun(warehouse, "archive_tables", run_time) as run:
        for table, df in tables.items():
            check_schema(df, table)
            time_col, _ = ARCHIVED_TABLES[table]
            # Rebalance to write a few evenly sized files per month and to split months too large for one task.
            monthly = df.select(
                *table.columns, label(format_year_month(time_col)).alias("month")
            ).hint("rebalance", "month")
            run.step(
                f"Archive {table.name}",
                (append if table is LEDGER else replace)(
                    get_archive_table(table), monthly
                ),
            )


def archive_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals per archived table and month, for reconciling the archive with its source."""
    archive_dfs = (
        warehouse.read(get_archive_table(table)).select(
            lit(table.name).alias("table_name"),
            "month",
            col(time_col).alias("time"),
            col(amount_col).alias("amount"),
        )
        for table, (time_col, amount_col) in ARCHIVED_TABLES.items()
    )
    return (
        reduce(DataFrame.unionByName, archive_dfs)
        .groupBy("table_name", "month")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("amount")).alias("null_amounts"),
            total("amount").alias("amount"),
            F.max("time").alias("last_time"),
        )
    )
