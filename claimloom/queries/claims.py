"""Report queries for core claims and claim lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.exports import store_member_sketches
from claimloom.queries.trial import RUN_TIME, create_trial_warehouse
from claimloom.reports import claims as reports
from claimloom.reports import integrity, sketches
from claimloom.sources.links import open_shared_links
from claimloom.sources.tables import (
    CASES,
    CLAIM_LINES,
    CLAIMS,
    LEDGER,
    MEMBER_SKETCHES,
    PROVIDERS,
    RECEIVABLES,
    STAGED_CLAIMS,
)
from claimloom.sources.warehouse import open_table, open_tables
from claimloom.sources.warnings import open_warnings


def claim_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per claim with its zone, status, and line, receivable, posting and letter counts."""
    tables = open_tables(
        spark, data_dir, CLAIMS, STAGED_CLAIMS, CLAIM_LINES, RECEIVABLES, LEDGER, CASES
    )
    return reports.claim_trace(*tables, open_shared_links(spark, data_dir))


def disallowance_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate disallowed amounts by explanation code and procedure, ranking procedures within each code."""
    return reports.disallowance_by_code(open_table(spark, data_dir, CLAIM_LINES))


def paid_claims_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charged and payable amounts by input month, network and sub-type, including all subtotals."""
    return reports.paid_claims_rollup(open_table(spark, data_dir, CLAIMS))


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts and cumulative payable amounts by service month and filing lag."""
    return reports.claim_lag_triangle(open_table(spark, data_dir, CLAIMS))


def provider_disallowance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's disallowed share of charges over a rolling 30-day window."""
    return reports.provider_disallowance_trend(open_table(spark, data_dir, CLAIM_LINES))


def duplicate_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service lines that duplicate a line on an earlier claim, with their allowed amounts."""
    return integrity.duplicate_service_lines(
        *open_tables(spark, data_dir, CLAIMS, CLAIM_LINES)
    )


def overlapping_hospital_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospital claims for the same member with overlapping service dates at different providers."""
    return integrity.overlapping_hospital_claims(open_table(spark, data_dir, CLAIMS))


def provider_eligibility_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims for services after the provider's termination date or while a warning was in effect."""
    claims, providers = open_tables(spark, data_dir, CLAIMS, PROVIDERS)
    return integrity.provider_eligibility_exceptions(
        claims, providers, open_warnings(spark, data_dir)
    )


def excessive_charge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim lines charged at more than four times the median for their procedure."""
    return integrity.excessive_charge_lines(open_table(spark, data_dir, CLAIM_LINES))


def approx_provider_member_reach(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Estimate each provider's distinct member count, per month and overall, from stored monthly sketches."""
    warehouse = create_trial_warehouse(spark, data_dir, CLAIMS)
    store_member_sketches(warehouse, warehouse.read(CLAIMS), run_time)
    return sketches.provider_member_reach(warehouse.read(MEMBER_SKETCHES))


def approx_charge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate charge percentiles for each procedure."""
    return sketches.charge_percentiles(open_table(spark, data_dir, CLAIM_LINES))


def approx_frequent_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnosis-procedure pairs that occur on at least 0.1% of claim lines, with estimated counts."""
    return sketches.frequent_code_pairs(open_table(spark, data_dir, CLAIM_LINES))
