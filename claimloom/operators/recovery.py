"""Recovery: post provider repayments to their receivables.

A repayment identifies an account (a claim and a provider) and is applied to that account's first active receivable.
It is accepted or rejected in full. The target receivable and its running balance are computed in ``accounts``, or in
``shared_debts`` when several claims are linked to one receivable.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from claimloom.codes import (
    LOGGED_RECOVERY_ERRORS,
    LedgerReason,
    LedgerType,
    ReceivableStatus,
    RecoveryError,
)
from claimloom.functions.columns import is_true, translate_code
from claimloom.functions.dates import moment
from claimloom.functions.money import money, coalesce_amount, total
from claimloom.functions.receivables import is_active
from claimloom.functions.text import normalize_code, null_if_empty
from claimloom.operators.accounts import (
    ACCOUNT,
    DEBT,
    FOLD_LENGTH,
    balances_after_payment,
    is_within_balance,
    apply_account_payments,
)
from claimloom.operators.joins import lookup_join
from claimloom.operators.shared_debts import apply_shared_account_payments
from claimloom.sources.tables import (
    RECEIVABLE_KEY,
    RECOVERY_OUTCOMES,
    RECOVERY_PAYMENTS,
)

BY_TIME_RECEIVED = ("received_at", "payment_id")
BY_ARRIVAL = ("payment_id",)


def is_accepted() -> Column:
    return isnull("error_code")


def validate_recoveries(payments: DataFrame) -> DataFrame:
    """Deduplicate payments, normalize their ids and set ``error_code`` on malformed rows."""
    cleaned = payments.distinct().withColumns(
        {name: null_if_empty(normalize_code(name)) for name in ACCOUNT}
    )
    return cleaned.withColumn("error_code", _input_error())


def apply_recoveries(
    validated: DataFrame,
    receivables: DataFrame,
    order: Sequence[str] = BY_TIME_RECEIVED,
    fold_length: int = FOLD_LENGTH,
    links: DataFrame | None = None,
) -> DataFrame:
    """Apply validated payments in ``order`` and return each one's error code or resulting balances.

    A receivable can be repaid under its own claim or under any claim that ``links`` maps to its reference id.
    """
    pending = validated.filter(is_accepted()).select(*RECOVERY_PAYMENTS.columns)
    debts = receivables.filter(is_active()).select(
        "clcl_id", col("acpr_payee_id").alias("prpr_id"), *DEBT
    )
    if links is None:
        outcomes = _build_outcomes(
            apply_account_payments(pending, debts, order, fold_length)
        )
    else:
        linked_debts = (
            lookup_join(links, debts.drop("clcl_id"), "acpr_ref_id", "inner")
            .unionByName(debts)
            .distinct()
        )
        outcomes = _build_outcomes(
            apply_shared_account_payments(pending, linked_debts, order, fold_length)
        )
    malformed = validated.filter(~is_accepted())
    return outcomes.unionByName(malformed, allowMissingColumns=True).select(
        *RECOVERY_OUTCOMES.columns
    )


def post_to_receivables(receivables: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the receivables affected by accepted payments, with updated balances and status."""
    paid_totals = (
        outcomes.filter(is_accepted())
        .groupBy(*RECEIVABLE_KEY)
        .agg(total("recov_amt").alias("_paid"))
    )
    posted = receivables.join(paid_totals, list(RECEIVABLE_KEY)).withColumns(
        balances_after_payment(col("_paid"))
    )
    return posted.withColumn("acpr_sts", _status_for_balance(col("acpr_net_amt"))).drop(
        "_paid"
    )


def recovery_ledger_rows(outcomes: DataFrame, run_time: datetime) -> DataFrame:
    return outcomes.filter(is_accepted()).select(
        *RECEIVABLE_KEY,
        moment(run_time).alias("acrh_create_dt"),
        lit(LedgerType.RECOVERY).alias("acrh_event_type"),
        col("recov_amt").alias("acrh_amt"),
        lit(LedgerReason.RECOVERY).alias("acrh_mctr_rsn"),
    )


def recovery_receipts(outcomes: DataFrame) -> DataFrame:
    """Build a receipt for each payment: the new balances if accepted, otherwise only the error code."""
    return outcomes.select(
        "payment_id",
        "error_code",
        *(
            when(is_accepted(), col(name)).alias(name)
            for name in (*ACCOUNT, "acpr_ref_id", "acpr_orig_amt")
        ),
        when(is_accepted(), col("recov_amt")).alias("current_recovery_amt"),
        "total_recovered_amt",
        "remaining_net_amt",
        "acpr_status",
    )


def is_well_formed() -> Column:
    return is_accepted() | col("error_code").isin(*LOGGED_RECOVERY_ERRORS)


def logged_refusals(outcomes: DataFrame) -> DataFrame:
    """Return well-formed payments that were rejected, with the rejecting ``step_id`` and its ``sys_def_msg``."""
    steps = {code: step for code, (step, _) in LOGGED_RECOVERY_ERRORS.items()}
    messages = {code: message for code, (_, message) in LOGGED_RECOVERY_ERRORS.items()}
    return outcomes.filter(col("error_code").isin(*LOGGED_RECOVERY_ERRORS)).withColumns(
        {
            "step_id": translate_code("error_code", steps),
            "sys_def_msg": translate_code("error_code", messages),
        }
    )


def _input_error() -> Column:
    return (
        when(isnull("clcl_id"), RecoveryError.NO_CLAIM_ID)
        .when(isnull("prpr_id"), RecoveryError.NO_PROVIDER_ID)
        .when(~is_true(col("recov_amt") > 0), RecoveryError.BAD_AMOUNT)
    )


def _status_for_balance(net_amount: Column) -> Column:
    return when(net_amount == 0, ReceivableStatus.INACTIVE).when(
        net_amount > 0, ReceivableStatus.ACTIVE
    )


def _build_outcomes(processed_payments: DataFrame) -> DataFrame:
    error_code = (
        when(isnull("debt"), RecoveryError.NO_RECEIVABLE)
        .when(~is_true(col("owed") > 0), RecoveryError.NOTHING_OWED)
        .when(~is_within_balance(), RecoveryError.OVERPAYMENT)
    )
    remaining_balance = when(is_within_balance(), money(col("owed") - col("recov_amt")))
    total_recovered = (
        coalesce_amount("debt.acpr_recov_amt")
        + col("debt.acpr_net_amt")
        - remaining_balance
    )
    return processed_payments.select(
        *RECOVERY_PAYMENTS.columns,
        "debt.*",
        error_code.alias("error_code"),
        money(total_recovered).alias("total_recovered_amt"),
        remaining_balance.alias("remaining_net_amt"),
        _status_for_balance(remaining_balance).alias("acpr_status"),
    )
