"""Tests for recovery posting, checked against a sequential reference implementation."""

from random import Random
from unittest.mock import patch

import pytest

from claimloom.operators import accounts
from claimloom.operators.accounts import FOLD_LENGTH
from claimloom.operators.recovery import apply_recoveries, validate_recoveries
from claimloom.plans.recovery import post_recoveries
from claimloom.sources.tables import (
    ERROR_LOG,
    LEDGER,
    RECEIVABLES,
    RECOVERY_PAYMENTS,
    STEP_LOG,
)
from claimloom.sources.warehouse import Warehouse
from tests.builders import NOW, days_ago, make_df, receivable, repayment, store, values
from tests.comparison import assert_same_tables


def post_sequentially(payments: list[dict], receivables: list[dict]) -> list[tuple]:
    balances = [
        dict(debt) for debt in sorted(receivables, key=lambda debt: debt["acpr_ref_id"])
    ]
    outcomes = []
    for payment in sorted(
        payments, key=lambda row: (row["received_at"], row["payment_id"])
    ):
        debt = next(
            (
                debt
                for debt in balances
                if debt["clcl_id"] == payment["clcl_id"] and debt["acpr_sts"] == "A"
            ),
            None,
        )
        if debt is None:
            outcome = (50004, None, None)
        elif (debt["acpr_net_amt"] or 0) <= 0:
            outcome = (50005, None, None)
        elif payment["recov_amt"] > debt["acpr_net_amt"]:
            outcome = (50006, None, None)
        else:
            debt["acpr_net_amt"] -= payment["recov_amt"]
            debt["acpr_recov_amt"] += payment["recov_amt"]
            debt["acpr_sts"] = "A" if debt["acpr_net_amt"] else "I"
            outcome = (None, debt["acpr_net_amt"], debt["acpr_recov_amt"])
        outcomes.append((payment["payment_id"], *outcome))
    return sorted(outcomes)


def assert_matches_sequential_posting(
    spark, payments: list[dict], receivables: list[dict], fold_length: int
) -> None:
    validated_df = validate_recoveries(
        make_df(spark, RECOVERY_PAYMENTS, *payments, *payments[:9])
    )
    outcomes_df = apply_recoveries(
        validated_df, make_df(spark, RECEIVABLES, *receivables), fold_length=fold_length
    )
    actual = values(
        outcomes_df,
        "payment_id",
        "error_code",
        "remaining_net_amt",
        "total_recovered_amt",
    )
    assert actual == post_sequentially(payments, receivables)


@pytest.mark.parametrize(
    "fold_length", [FOLD_LENGTH, 4], ids=["folded", "too long to fold"]
)
def test_multiple_receivables_and_tied_timestamps_match_sequential_posting(
    spark, fold_length
):
    choice = Random(11).choice
    net_amounts = ["12", "12", "20", "20", "7", "30", "0", "-4", None]
    receivables = [
        receivable(
            f"R{i:03}",
            choice(net_amounts),
            clcl_id=f"C{choice(range(40))}",
            acpr_sts=choice("AAAAI"),
        )
        for i in range(120)
    ]
    payments = [
        repayment(
            i,
            choice([1, 2, 3, 5, 7, 12]),
            f"C{i % 42}",
            received_at=days_ago(choice(range(4))),
        )
        for i in range(600)
    ]
    assert_matches_sequential_posting(spark, payments, receivables, fold_length)


def test_skewed_account_with_thousands_of_payments_matches_sequential_posting(
    spark, many_tasks
):
    rng = Random(12)
    payments = [repayment(i, rng.choice([1, 2, 3, 20_000, 9_000])) for i in range(6000)]
    assert_matches_sequential_posting(
        spark,
        payments,
        [receivable("R1", "14000"), receivable("R2", "2500")],
        FOLD_LENGTH,
    )


def test_thousands_of_exactly_settled_receivables_need_one_iteration(spark, many_tasks):
    rng, receivables, amounts = Random(13), [], []
    for i in range(5000):
        installments = [rng.randint(1, 9) for _ in range(rng.randint(1, 2))]
        receivables.append(receivable(f"R{i:04}", sum(installments)))
        amounts += installments + [500] * (i % 50 == 0)
    receivables += [receivable("S1", "0"), receivable("S2", "7")]
    payments = [repayment(i, amount) for i, amount in enumerate([*amounts, 7, 7])]
    with patch.object(
        accounts, "_fold_first_payments", wraps=accounts._fold_first_payments
    ) as fold_spy:
        assert_matches_sequential_posting(spark, payments, receivables, FOLD_LENGTH)
    assert fold_spy.call_count == 1


def test_rejected_payment_does_not_change_balances_or_block_later_payments(
    spark, warehouse
):
    store(
        warehouse,
        RECEIVABLES,
        receivable("R1", "1000"),
        receivable("R2", "800", clcl_id="C2", acpr_recov_amt=200),
    )
    payments = [
        repayment(i, amount) for i, amount in enumerate([300, 800, 400, 300, 1, 0])
    ]
    payments += [
        repayment(6, 5, " "),
        repayment(7, 5, prpr_id=None),
        repayment(8, 300, "c2 ", "p1"),
    ]
    payments_df = make_df(spark, RECOVERY_PAYMENTS, *payments)

    receipts_df = post_recoveries(warehouse, payments_df, NOW)
    assert values(
        receipts_df,
        "payment_id",
        "error_code",
        "total_recovered_amt",
        "remaining_net_amt",
        "acpr_status",
    ) == [
        (0, None, 300, 700, "A"),
        (1, 50006, None, None, None),
        (2, None, 700, 300, "A"),
        (3, None, 1000, 0, "I"),
        (4, 50004, None, None, None),
        (5, 50003, None, None, None),
        (6, 50001, None, None, None),
        (7, 50002, None, None, None),
        (8, None, 500, 500, "A"),
    ]
    balances = values(
        warehouse.read(RECEIVABLES),
        "acpr_ref_id",
        "acpr_recov_amt",
        "acpr_net_amt",
        "acpr_sts",
    )
    assert balances == [("R1", 1000, 0, "I"), ("R2", 500, 500, "A")]
    assert values(warehouse.read(LEDGER), "acrh_amt") == [300, 300, 300, 400]
    assert values(warehouse.read(ERROR_LOG), "call_id", "error_code", "step_id") == [
        (1, 50006, 2),
        (4, 50004, 1),
    ]
    assert warehouse.read(STEP_LOG).filter("status = 'E'").count() == 2

    first_run_snapshot = Warehouse(spark, warehouse.root)
    assert post_recoveries(warehouse, payments_df, NOW).isEmpty()
    assert_same_tables(warehouse, first_run_snapshot, [RECEIVABLES, LEDGER, ERROR_LOG])
