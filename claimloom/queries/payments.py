"""Claim payment and provider recovery queries."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimloom.operators.payment import claim_links, clean_requests
from claimloom.plans.payment import Payments, pay_and_offset, pay_claims
from claimloom.plans.recovery import post_recoveries
from claimloom.queries.trial import RUN_TIME, create_trial_warehouse
from claimloom.reports import claims as reports
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    ERROR_LOG,
    LEDGER,
    LINE_KEY,
    PAYMENT_REQUESTS,
    RECEIVABLES,
    RECOVERY_PAYMENTS,
    Table,
)
from claimloom.sources.warehouse import open_table, open_tables


def claim_payment(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Pay the requested claims and return the outcome of each request."""
    return _paid(spark, data_dir, run_time).outcomes


def line_pricing(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Pay the requested claims and return their lines with allowed and disallowed amounts."""
    return _paid(spark, data_dir, run_time).lines.select(
        *LINE_KEY,
        "cdml_chg_amt",
        "listed",
        "cdml_allow",
        "cdml_disallow",
        "cdml_disallow_excd",
        "cdml_cur_sts"
    )


def receivable_creation(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Pay the requested claims and return the new receivables, including those skipped due to key conflicts."""
    return _paid(spark, data_dir, run_time, RECEIVABLES).receivables


def receivable_claim_links(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Pay the requested claims and return all existing and new claim-to-receivable links."""
    warehouse = create_trial_warehouse(
        spark, data_dir, CLAIMS, CLAIM_LINES, RECEIVABLES
    )
    pay_claims(warehouse, open_table(spark, data_dir, PAYMENT_REQUESTS), run_time)
    return claim_links(warehouse.read(RECEIVABLES))


def requested_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current lines of claims with pending payment requests."""
    claim_lines, requests = open_tables(spark, data_dir, CLAIM_LINES, PAYMENT_REQUESTS)
    return reports.claim_line_listing(claim_lines, clean_requests(requests))


def deduction_what_if(
    spark: SparkSession,
    data_dir: str,
    percent: Decimal = Decimal(5),
    claim_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Simulate a flat percentage deduction on unpaid claims, optionally filtered to ``claim_ids``."""
    claims, claim_lines = open_tables(
        spark, data_dir, CLAIMS, CLAIM_LINES, only_open=True
    )
    return reports.deduction_what_if(claims, claim_lines, percent, claim_ids)


def receivable_offset_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Pay the requested claims net of their providers' open balances and return the claim-to-receivable offsets."""
    warehouse = create_trial_warehouse(
        spark, data_dir, CLAIMS, CLAIM_LINES, RECEIVABLES, LEDGER
    )
    return pay_and_offset(
        warehouse, open_table(spark, data_dir, PAYMENT_REQUESTS), run_time
    )


def recovery_posting(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Post recovery payments in the order received and return a receipt or an error code for each."""
    warehouse = create_trial_warehouse(spark, data_dir, RECEIVABLES)
    return post_recoveries(
        warehouse, open_table(spark, data_dir, RECOVERY_PAYMENTS), run_time
    )


def recovery_balances(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Post recovery payments and return all receivables with their updated balances and status."""
    warehouse = create_trial_warehouse(spark, data_dir, RECEIVABLES)
    post_recoveries(warehouse, open_table(spark, data_dir, RECOVERY_PAYMENTS), run_time)
    return warehouse.read(RECEIVABLES)


def recovery_ledger(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Post recovery payments and return the ledger with one new row per accepted payment."""
    warehouse = create_trial_warehouse(spark, data_dir, RECEIVABLES, LEDGER)
    post_recoveries(warehouse, open_table(spark, data_dir, RECOVERY_PAYMENTS), run_time)
    return warehouse.read(LEDGER)


def recovery_error_log(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Post each recovery payment as a separate run and return the error log of rejected payments."""
    warehouse = create_trial_warehouse(spark, data_dir, RECEIVABLES)
    post_recoveries(
        warehouse,
        open_table(spark, data_dir, RECOVERY_PAYMENTS),
        run_time,
        run_per_payment=True,
    )
    return warehouse.read(ERROR_LOG).select(
        col("call_id").alias("payment_id"),
        "run_id",
        "job_id",
        "step_id",
        "error_code",
        "sys_def_msg",
        "err_dtm",
    )


def _paid(
    spark: SparkSession, data_dir: str, run_time: datetime, *more_tables: Table
) -> Payments:
    warehouse = create_trial_warehouse(
        spark, data_dir, CLAIMS, CLAIM_LINES, *more_tables
    )
    return pay_claims(
        warehouse, open_table(spark, data_dir, PAYMENT_REQUESTS), run_time
    )
