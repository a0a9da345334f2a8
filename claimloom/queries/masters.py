"""Master data queries: feed ingestion and maintenance of the member and provider masters."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.masters import refresh_provider_master
from claimloom.plans import masters as jobs
from claimloom.queries.trial import RUN_TIME, create_trial_warehouse
from claimloom.reports import masters as reports
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    FEED_LINES,
    MEMBERS,
    PROVIDER_DETAILS,
    PROVIDERS,
    RECEIVABLES,
    STAGED_CLAIMS,
    SUBMISSIONS,
)
from claimloom.sources.warehouse import open_table, open_tables


def feed_line_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage all feeds as typed tables and return the quarantined lines with their rejection reasons."""
    return jobs.stage_feeds(
        create_trial_warehouse(spark, data_dir),
        open_table(spark, data_dir, FEED_LINES),
        run_time,
    )


def member_master_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build and return a new member master from the enrolment roster."""
    members = jobs.load_members(
        create_trial_warehouse(spark, data_dir),
        open_table(spark, data_dir, FEED_LINES),
        run_time,
    )
    return members.select("meme_id", *members.drop("meme_id").columns)


def member_master_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the roster into the member master and return every member with the action taken."""
    warehouse = create_trial_warehouse(spark, data_dir, MEMBERS)
    return jobs.upsert_members(
        warehouse, open_table(spark, data_dir, FEED_LINES), run_time
    )


def provider_master_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build and return a new provider master from the five source extracts."""
    warehouse = create_trial_warehouse(spark, data_dir)
    return jobs.load_providers(
        warehouse, open_table(spark, data_dir, FEED_LINES), run_time
    ).select(*PROVIDER_DETAILS)


def provider_master_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Overwrite the provider master with a full refresh and return the result."""
    warehouse = create_trial_warehouse(spark, data_dir, PROVIDERS)
    providers = jobs.refresh_providers(
        warehouse, open_table(spark, data_dir, FEED_LINES), run_time
    )
    return providers.select(*PROVIDER_DETAILS)


def provider_id_crosswalk(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Map current provider IDs to those a full refresh would assign, with each current ID's outstanding balance."""
    feed_lines, providers, receivables = open_tables(
        spark, data_dir, FEED_LINES, PROVIDERS, RECEIVABLES
    )
    return reports.provider_id_crosswalk(
        providers, refresh_provider_master(feed_lines, run_time), receivables
    )


def provider_id_migration(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the provider master and migrate all tables to the new IDs.

    Return row counts and total amounts by table and provider.
    """
    warehouse = create_trial_warehouse(
        spark, data_dir, PROVIDERS, CLAIMS, CLAIM_LINES, STAGED_CLAIMS, RECEIVABLES
    )
    return jobs.migrate_provider_ids(
        warehouse, open_table(spark, data_dir, FEED_LINES), run_time
    )


def ambiguous_npis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NPIs that cannot be matched because they are on multiple master rows, with submitted claim counts."""
    return reports.ambiguous_npis(*open_tables(spark, data_dir, PROVIDERS, SUBMISSIONS))


def member_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest member for each submitted patient whose best name match has an edit distance of 1 or 2."""
    return reports.member_match_suggestions(
        *open_tables(spark, data_dir, SUBMISSIONS, MEMBERS)
    )


def member_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member ID to a cluster of potential duplicate records."""
    return reports.member_duplicate_clusters(open_table(spark, data_dir, MEMBERS))


def provider_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers linked by shared NPIs or tax IDs, with outstanding balances per provider and per group."""
    return reports.provider_affiliation_groups(
        *open_tables(spark, data_dir, PROVIDERS, RECEIVABLES)
    )
