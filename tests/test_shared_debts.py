"""Tests for receivables shared by several claims.

Recoveries are checked against a sequential reference implementation, and collection against hand-computed results.
"""

from datetime import timedelta
from random import Random

import pytest

from claimloom.operators.recovery import apply_recoveries, validate_recoveries
from claimloom.plans.collection import catch_up
from claimloom.plans.links import record_links, recover_and_collect
from claimloom.queries.claims import claim_trace
from claimloom.queries.collection import collection_letter_forecast
from claimloom.queries.receivables import stranded_receivables
from claimloom.reports.claims import claim_positions
from claimloom.sources.links import read_shared_links
from claimloom.sources.tables import (
    CASE_EVENTS,
    CASES,
    CLAIMS,
    ERROR_LOG,
    LEDGER,
    LETTERS,
    LINKS,
    NEW_LINKS,
    PROVIDERS,
    RECEIVABLES,
    RECOVERY_PAYMENTS,
)
from tests.builders import (
    NOW,
    claim,
    days_ago,
    make_df,
    provider,
    receivable,
    repayment,
    values,
    write_tables,
)
from tests.outages import Outage, with_write_failure


def links(spark, *pairs: tuple):
    return make_df(
        spark, NEW_LINKS, *(dict(zip(NEW_LINKS.columns, pair)) for pair in pairs)
    )


@pytest.fixture
def books(warehouse, tmp_path):
    rows_by_table = {
        CLAIMS: [
            claim("C1"),
            claim("C2"),
            claim("C3", clcl_ntwk_ind="O"),
            claim("C4", clcl_ntwk_ind="P"),
        ],
        RECEIVABLES: [
            receivable("R1", "20", 1),
            receivable("R2", "20", 1),
            receivable("R3", "500", 1, clcl_id="C4"),
            receivable("R4", "500", 1),
        ],
        PROVIDERS: [provider()],
        CASES: [],
        LEDGER: [],
    }
    warehouse.adopt(write_tables(tmp_path / "export", rows_by_table), rows_by_table)
    return warehouse


def test_competing_payments_match_sequential_posting(spark):
    choice = Random(5).choice

    def random_claim_id(index: int) -> str:
        return f"C{index // 5}-{choice(range(3))}"

    amounts = ["3", "5", "5", "8", "8", "12", "20", "0", None]
    debts = [
        receivable(
            f"R{n:03}",
            choice(amounts),
            clcl_id=random_claim_id(n),
            acpr_sts=choice("AAAAAI"),
        )
        for n in range(150)
    ]
    debts += [
        debt | dict(acpr_type="MR", acpr_payee_id=choice(["P1", "P2"]))
        for debt in debts[::7]
    ]
    pairs = {
        (random_claim_id(n), f"R{n:03}")
        for n in range(150)
        for _ in range(choice([0, 1, 2]))
    }
    payments = [
        repayment(
            n,
            choice([1, 2, 3, 5]),
            random_claim_id(n % 155),
            choice(["P1"] * 9 + ["P2"]),
            received_at=days_ago(choice(range(4))),
        )
        for n in range(900)
    ]
    validated_df = validate_recoveries(make_df(spark, RECOVERY_PAYMENTS, *payments))
    outcomes_df = apply_recoveries(
        validated_df, make_df(spark, RECEIVABLES, *debts), links=links(spark, *pairs)
    )
    actual = values(
        outcomes_df,
        "payment_id",
        "clcl_id",
        "error_code",
        "acpr_ref_id",
        "remaining_net_amt",
    )

    expected = []
    debts.sort(key=lambda debt: (debt["acpr_ref_id"], debt["acpr_type"]))
    for payment in sorted(
        payments, key=lambda row: (row["received_at"], row["payment_id"])
    ):
        linked = (
            d
            for d in debts
            if d["clcl_id"] == payment["clcl_id"]
            or (payment["clcl_id"], d["acpr_ref_id"]) in pairs
        )
        debt = next(
            (
                d
                for d in linked
                if d["acpr_sts"] == "A" and d["acpr_payee_id"] == payment["prpr_id"]
            ),
            {},
        )
        balance = debt.get("acpr_net_amt") or 0
        error_code = (
            50004
            if not debt
            else (
                50005
                if balance <= 0
                else 50006 if payment["recov_amt"] > balance else None
            )
        )
        remaining = None if error_code else balance - payment["recov_amt"]
        if not error_code:
            debt.update(acpr_net_amt=remaining, acpr_sts="A" if remaining else "I")
        expected.append(
            (
                payment["payment_id"],
                payment["clcl_id"],
                error_code,
                debt.get("acpr_ref_id"),
                remaining,
            )
        )
    assert actual == sorted(expected)


def test_two_links_double_net_amount_in_threshold_check_and_letters(spark, books):
    new_links_df = links(
        spark,
        ("C2", "R1"),
        ("C2", "R1"),
        ("C9", "R2"),
        ("C3", "R3"),
        ("C2", "R4"),
        (None, "R2"),
    )
    payments_df = make_df(
        spark,
        RECOVERY_PAYMENTS,
        repayment(1, 5, "C2"),
        repayment(2, 16, "C1"),
        repayment(3, 100, "C3"),
    )
    with pytest.raises(Outage):
        recover_and_collect(
            with_write_failure(books, LETTERS), new_links_df, payments_df, NOW
        )
    books.refresh()
    assert (
        not books.holds(LINKS)
        and books.read(LEDGER).isEmpty()
        and books.read(ERROR_LOG).count() == 1
    )

    result_df = recover_and_collect(books, new_links_df, payments_df, NOW)
    assert values(
        result_df,
        "acpr_ref_id",
        "linked_claims",
        "acpr_net_amt",
        "accepted_payments",
        "letters",
        "opened",
    ) == [
        ("R1", 2, 15, 1, 0, True),
        ("R2", 1, 20, 0, 0, False),
        ("R3", 2, 400, 1, 1, True),
        ("R4", 2, 500, 0, 2, True),
    ]
    assert values(books.read(LETTERS), "acpr_ref_id", "clcl_id") == [
        ("R3", "C4"),
        ("R4", "C1"),
        ("R4", "C2"),
    ]
    assert values(books.read(LEDGER), "acpr_ref_id", "acrh_amt") == [
        ("R1", 5),
        ("R3", 100),
    ]


def test_links_follow_provider_type_schedules_until_first_schedule_ends(spark, books):
    record_links(books, links(spark, ("C3", "R3")), NOW)
    record_links(books, links(spark, ("C3", "R3"), ("C4", "R3"), ("C3", "R4")), NOW)
    own_links = [("C1", ref_id, False) for ref_id in ("R1", "R2", "R4")]
    shared_links = [("C3", "R3", True), ("C3", "R4", True), ("C4", "R3", True)]
    assert values(books.read(LINKS), *LINKS.columns) == own_links + shared_links
    forecast = (
        collection_letter_forecast(spark, books.root)
        .groupBy("provider_type")
        .sum("letters")
        .collect()
    )

    catch_up(books, NOW.date(), NOW.date() + timedelta(days=9))
    letters = values(
        books.read(LETTERS), "acpr_ref_id", "provider_type", "run_time", "clcl_id"
    )
    # Both receivables are one day old on 1 October. The maximum network indicator is P for R3 and O for R4.
    assert [
        (ref_id, provider_type, sent_at.day, clcl_id)
        for ref_id, provider_type, sent_at, clcl_id in letters
    ] == [
        *(("R3", "NON-PAR", age, "C3") for age in (3, 5)),
        *(("R3", "PAR", age, "C4") for age in (1, 3, 5)),
        *(("R4", "NON-PAR", age, "C3") for age in (2, 4)),
        *(("R4", "PAR", age, "C1") for age in (2, 4, 6)),
    ]
    assert dict(forecast) == {"NON-PAR": 4, "PAR": 6}
    stop_events = values(
        books.read(CASE_EVENTS).filter("status = 'STOP LETTERS'"),
        "acpr_ref_id",
        "updt_dtm",
    )
    assert [(ref_id, stopped_at.day) for ref_id, stopped_at in stop_events] == [
        ("R3", 6),
        ("R4", 6),
    ]


def test_shared_receivable_is_reported_once_per_claim(spark, books):
    new_links_df = links(
        spark, ("C2", "R4"), ("C2", "R3"), ("C1", "R4"), ("C9", "R2"), ("C3", "R9")
    )
    recover_and_collect(
        books,
        new_links_df,
        make_df(spark, RECOVERY_PAYMENTS, repayment(1, 100, "C2")),
        NOW,
    )

    trace_df = claim_trace(spark, books.root)
    assert values(
        trace_df, "clcl_id", "receivable_count", "active_net", "postings", "letters"
    ) == [
        ("C1", 3, 540, 0, 2),
        ("C2", 2, 900, 1, 4),
        ("C3", 0, 0, 0, 0),
        ("C4", 1, 400, 1, 2),
    ]
    positions_df = claim_positions(
        *map(books.read, (CLAIMS, RECEIVABLES, CASES, LETTERS)),
        read_shared_links(books),
    )
    assert values(
        positions_df, "clcl_id", "net_amt", "recov_amt", "live_cases", "letters"
    ) == [
        ("C1", 540, 0, 1, 2),
        ("C2", 900, 100, 2, 4),
        ("C3", 0, 0, 0, 0),
        ("C4", 400, 100, 1, 2),
    ]


def test_small_receivable_is_not_stranded_when_links_qualify_it_for_a_case(
    spark, books
):
    assert values(stranded_receivables(spark, books.root), "acpr_ref_id") == [
        "R1",
        "R2",
    ]
    # Links to the receivable's own claim or to a nonexistent claim do not count towards the minimum.
    record_links(books, links(spark, ("C2", "R1"), ("C1", "R2"), ("C9", "R2")), NOW)
    assert values(stranded_receivables(spark, books.root), "acpr_ref_id", "reason") == [
        ("R2", "below minimum")
    ]

    catch_up(books, NOW.date(), NOW.date())
    assert values(books.read(CASES), "acpr_ref_id") == ["R1", "R3", "R4"]
