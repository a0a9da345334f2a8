"""Jobs that load the master-data feeds."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from claimloom.functions.dates import moment
from claimloom.operators import masters
from claimloom.operators.payment import claim_links
from claimloom.plans.audit import JobRun
from claimloom.reports.masters import (
    PROVIDER_ID_USES,
    provider_id_crosswalk,
    provider_id_totals,
)
from claimloom.reports.quality import CLAIM_LINKS, key_breaches
from claimloom.sources.feeds import (
    FEEDS,
    PERSON,
    PROVIDER_FEEDS,
    Feed,
    find_invalid_lines,
    parse_valid_rows,
)
from claimloom.sources.files import empty_table
from claimloom.sources.tables import (
    KEY_BREACHES,
    MEMBERS,
    PROVIDER_ID_MOVES,
    PROVIDERS,
    QUARANTINE,
    RECEIVABLES,
    WARNINGS,
    Table,
)
from claimloom.sources.warehouse import Warehouse, append, replace, overwrite_partitions
from claimloom.sources.warnings import read_warnings


def stage_feeds(
    warehouse: Warehouse, feed_lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Write each feed's valid lines to a typed table and quarantine the rest. Returns the quarantined lines."""
    with JobRun(warehouse, "stage_feeds", run_time) as run:
        _quarantine(run, feed_lines)
        for feed in FEEDS:
            run.step(
                f"Stage the {feed.name} feed",
                replace(feed.table, parse_valid_rows(feed_lines, feed)),
            )
    return run.written(QUARANTINE).drop("run_time")


def load_members(
    warehouse: Warehouse, feed_lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the member master from the enrolment roster, reassigning all ids. Returns the master."""
    with JobRun(warehouse, "load_members", run_time) as run:
        members = masters.build_member_master(_stage_persons(run, feed_lines))
        run.step("Write the member master", replace(MEMBERS, members))
    return warehouse.read(MEMBERS)


def upsert_members(
    warehouse: Warehouse, feed_lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert a roster batch into the member master. Returns the master with the ``action`` taken on each row."""
    with JobRun(warehouse, "upsert_members", run_time) as run:
        persons = _stage_persons(run, feed_lines)
        merged = run.store(
            replace(MEMBERS, masters.merge_members(warehouse.read(MEMBERS), persons))
        )
        counts = {
            "Update members whose details changed": count_if(
                col("action") == "updated"
            ),
            "Enrol new members": count_if(col("action") == "inserted"),
        }
        run.tally(merged, counts)
    return merged


def load_providers(
    warehouse: Warehouse, feed_lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Run the initial load of the provider master from the five extracts. Returns the master."""
    with JobRun(warehouse, "load_providers", run_time) as run:
        _quarantine(run, feed_lines, PROVIDER_FEEDS)
        run.step(
            "Write the provider master",
            replace(PROVIDERS, masters.build_provider_master(feed_lines, run_time)),
        )
    return warehouse.read(PROVIDERS)


def refresh_providers(
    warehouse: Warehouse, feed_lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Replace the provider master with a full reload. Returns the master.

    The reload assigns new ids, while warnings, claims and receivables still reference the old ones. Use the id
    crosswalk to preview the impact, and ``migrate_provider_ids`` to update those references as well.
    """
    with JobRun(warehouse, "refresh_providers", run_time) as run:
        if not warehouse.holds(WARNINGS):
            run.step(
                "Move the warnings into their own table",
                replace(WARNINGS, _deduplicate_warnings(warehouse)),
            )
        _reload_providers(run, feed_lines)
    return warehouse.read(PROVIDERS)


def migrate_provider_ids(
    warehouse: Warehouse, feed_lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Reload the provider master and remap its ids in claims, lines, receivables and warnings. Returns control totals.

    An id is remapped if its NPIs match exactly one new provider. Rerunning with the same feeds remaps nothing.
    """
    with JobRun(warehouse, "migrate_provider_ids", run_time) as run:
        reloaded = _reload_providers(run, feed_lines)
        crosswalk = provider_id_crosswalk(
            warehouse.read(PROVIDERS), reloaded, warehouse.read_open(RECEIVABLES)
        )
        id_mapping = masters.provider_id_moves(crosswalk).withColumn(
            "run_time", moment(run_time)
        )
        id_mapping = run.step_and_read(
            "Store the map from old to new ids", append(PROVIDER_ID_MOVES, id_mapping)
        )
        for table, (column, _) in PROVIDER_ID_USES.items():
            df = (
                _deduplicate_warnings(warehouse)
                if table is WARNINGS
                else warehouse.read_partitions(table)
            )
            run.step(
                f"Rewrite {table.name}",
                replace(table, masters.remap_provider_ids(df, column, id_mapping)),
            )
        migrated = {table: run.written(table) for table in PROVIDER_ID_USES}
        _report_key_violations(
            run,
            {
                CLAIM_LINKS: claim_links(migrated[RECEIVABLES]),
                WARNINGS: migrated[WARNINGS],
            },
        )
    return provider_id_totals(migrated, reloaded)


def record_warnings(
    warehouse: Warehouse, notices: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge notices into the provider warnings, keeping one row per provider and code. Returns all warnings.

    Rows with a null provider or code are excluded. They and all duplicate keys are reported in ``key_breaches``.
    """
    with JobRun(warehouse, "record_warnings", run_time) as run:
        existing, notices = read_warnings(warehouse), notices.select(*WARNINGS.columns)
        null_key_notices = notices.filter("prpr_id IS NULL OR wmds_seq_no IS NULL")
        _report_key_violations(run, {WARNINGS: existing.unionByName(null_key_notices)})
        return run.step_and_read(
            "Store the warnings",
            replace(WARNINGS, masters.merge_warnings(existing, notices)),
        )


def _reload_providers(run: JobRun, feed_lines: DataFrame) -> DataFrame:
    _quarantine(run, feed_lines, PROVIDER_FEEDS)
    reloaded = masters.refresh_provider_master(feed_lines, run.run_time)
    return run.step_and_read(
        "Replace the provider master", replace(PROVIDERS, reloaded)
    )


def _deduplicate_warnings(warehouse: Warehouse) -> DataFrame:
    existing = read_warnings(warehouse)
    if warehouse.holds(WARNINGS):
        return existing
    return masters.merge_warnings(
        existing, empty_table(warehouse.spark, WARNINGS)
    ).select(*WARNINGS.columns)


def _report_key_violations(run: JobRun, tables: dict[Table, DataFrame]) -> None:
    violations = key_breaches(tables).withColumn("run_time", moment(run.run_time))
    run.step("Report incomplete and repeated keys", append(KEY_BREACHES, violations))


def _quarantine(
    run: JobRun, feed_lines: DataFrame, feeds: tuple[Feed, ...] | None = None
) -> None:
    invalid_lines = find_invalid_lines(feed_lines, feeds).withColumn(
        "run_time", moment(run.run_time)
    )
    month = [f"{run.run_time:%Y-%m}"]
    key = list(QUARANTINE.key)
    unchanged = run.warehouse.read_partitions(QUARANTINE, month).join(
        invalid_lines.select(*key), key, "left_anti"
    )
    run.step(
        "Quarantine unreadable lines",
        overwrite_partitions(QUARANTINE, month, invalid_lines, unchanged),
    )


def _stage_persons(run: JobRun, feed_lines: DataFrame) -> DataFrame:
    _quarantine(run, feed_lines, (PERSON,))
    return run.step_and_read(
        "Stage the person feed",
        replace(PERSON.table, parse_valid_rows(feed_lines, PERSON)),
    )
