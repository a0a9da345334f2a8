"""Accounts receivable reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.receivables import is_outstanding
from claimloom.operators.collection import get_debt_claims, join_core_claims
from claimloom.queries.trial import LAST_QUARTER_START, RUN_TIME
from claimloom.reports import receivables as reports
from claimloom.sources.links import open_shared_links
from claimloom.sources.tables import CASES, CLAIMS, LEDGER, PROVIDERS, RECEIVABLES
from claimloom.sources.warehouse import open_table, open_tables


def receivable_balance_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all receivables with their balances, newest first, with row numbers for pagination."""
    return reports.receivable_balance_listing(open_table(spark, data_dir, RECEIVABLES))


def write_off_history_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical small-balance write-offs with their provider, newest first."""
    return reports.write_off_history_listing(
        *open_tables(spark, data_dir, LEDGER, RECEIVABLES)
    )


def receivable_aging(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each provider's open balances by aging bucket."""
    return reports.receivable_aging(open_table(spark, data_dir, RECEIVABLES), run_time)


def receivable_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly roll-forward: opening balance, new receivables, recoveries, write-offs and closing balance."""
    return reports.receivable_roll_forward(
        *open_tables(spark, data_dir, RECEIVABLES, LEDGER)
    )


def provider_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's receivables, recoveries and write-offs in chronological order with a running balance."""
    return reports.provider_statement(
        *open_tables(spark, data_dir, RECEIVABLES, LEDGER)
    )


def receivable_balances_as_of(
    spark: SparkSession, data_dir: str, cut_off: datetime = LAST_QUARTER_START
) -> DataFrame:
    """Reconstruct each receivable's balance and collection state as of ``cut_off`` from its history."""
    return reports.receivable_balances_as_of(
        *open_tables(spark, data_dir, RECEIVABLES, LEDGER, CASES), cut_off
    )


def recovery_cohort_curve(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the amount recovered within 3, 10, 30 and 90 days for each monthly cohort of receivables."""
    return reports.recovery_cohort_curve(
        *open_tables(spark, data_dir, RECEIVABLES, LEDGER), run_time
    )


def top_debtors_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten providers by outstanding balance in each state."""
    return reports.top_debtors_by_state(
        *open_tables(spark, data_dir, RECEIVABLES, PROVIDERS)
    )


def stranded_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open receivables that are eligible for neither collection letters nor write-off, with the reason."""
    receivables, cases = open_tables(spark, data_dir, RECEIVABLES, CASES)
    shared_links = open_shared_links(spark, data_dir)
    linked_claims = None
    if shared_links is not None:
        linked_claims = join_core_claims(
            get_debt_claims(receivables.filter(is_outstanding()), shared_links),
            open_table(spark, data_dir, CLAIMS),
        )
    return reports.stranded_receivables(receivables, cases, linked=linked_claims)
