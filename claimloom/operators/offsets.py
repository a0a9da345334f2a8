"""Offsets: recover a provider's outstanding receivables by withholding from its claim payments.

Running totals map a provider's credits and debts to two sequences of cumulative amount ranges, each starting at zero.
A credit is applied to a debt where their ranges overlap. This avoids processing all of a provider's rows in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, when

from claimloom.codes import ReceivableStatus
from claimloom.functions.money import money
from claimloom.functions.receivables import is_outstanding
from claimloom.operators.collection import HOLD_SCOPE, count_active_holds
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordering import running_totals
from claimloom.sources.scratch import checkpoint
from claimloom.sources.tables import RECEIVABLE_KEY


def match_offsets(
    settled: DataFrame, receivables: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Allocate claim payments to receivables, returning one row per offset with both remaining balances.

    Payments are applied in request order to the oldest receivable first. Receivables on hold are skipped.
    """
    payable = settled.filter("clcl_tot_payable > 0").withColumn(
        "amount", col("clcl_tot_payable")
    )
    credits = _add_cumulative_ranges(
        payable.select("prpr_id", "amount", "request_id", "clcl_id"),
        [col("request_id")],
        "credit",
    )
    eligible = lookup_join(
        receivables.filter(is_outstanding()),
        count_active_holds(ledger),
        HOLD_SCOPE,
        "left_anti",
    )
    eligible = eligible.selectExpr(
        "acpr_payee_id AS prpr_id",
        "acpr_net_amt AS amount",
        "acpr_create_dt",
        *RECEIVABLE_KEY,
    )
    eligible = lookup_join(
        eligible, credits.select("prpr_id").distinct(), "prpr_id", "left_semi"
    )
    debts = _add_cumulative_ranges(
        eligible, [asc_nulls_last("acpr_create_dt"), *map(col, RECEIVABLE_KEY)], "debt"
    )

    # Each range endpoint closes one overlap. Counting the preceding endpoints identifies its credit and debt.
    endpoints = (
        credits.selectExpr(
            "prpr_id", "credit_end AS end", "1 AS ends_credit", "0 AS ends_debt"
        )
        .union(debts.selectExpr("prpr_id", "debt_end", "0", "1"))
        .groupBy("prpr_id", "end")
        .agg(
            F.max("ends_credit").alias("ends_credit"),
            F.max("ends_debt").alias("ends_debt"),
        )
    )
    counts = running_totals(
        endpoints,
        ["prpr_id"],
        ["end"],
        {"credits": col("ends_credit"), "debts": col("ends_debt")},
    )
    overlaps = counts.selectExpr(
        "prpr_id",
        "end",
        "credits - ends_credit + 1 AS credit_no",
        "debts - ends_debt + 1 AS debt_no",
    )
    allocations = lookup_join(overlaps, credits, ["prpr_id", "credit_no"], "inner")
    allocations = lookup_join(allocations, debts, ["prpr_id", "debt_no"], "inner")
    status = when(expr("end = debt_end"), ReceivableStatus.INACTIVE).otherwise(
        ReceivableStatus.ACTIVE
    )
    return allocations.select(
        "clcl_id",
        *RECEIVABLE_KEY,
        "prpr_id",
        money(expr("end - greatest(credit_start, debt_start)")).alias("offset_amt"),
        money(expr("credit_end - end")).alias("remaining_payable_amt"),
        money(expr("debt_end - end")).alias("remaining_net_amt"),
        status.alias("acpr_sts"),
    )


def _add_cumulative_ranges(
    df: DataFrame, order: Sequence[Column], prefix: str
) -> DataFrame:
    """Number the rows per provider and replace ``amount`` with the start and end of its cumulative range."""
    totals = {f"{prefix}_no": lit(1), f"{prefix}_end": col("amount")}
    cumulative = running_totals(df.dropna(subset="prpr_id"), ["prpr_id"], order, totals)
    return checkpoint(
        cumulative.withColumn(f"{prefix}_start", expr(f"{prefix}_end - amount")).drop(
            "amount"
        )
    )
