"""Job-level tests for holds, releases, voids, warnings, offsets and provider ID migrations."""

from datetime import timedelta

import pytest

from claimloom.plans.collection import collect_debts
from claimloom.plans.masters import (
    migrate_provider_ids,
    record_warnings,
    refresh_providers,
)
from claimloom.plans.orders import post_orders
from claimloom.plans.payment import pay_and_offset
from claimloom.queries.collection import collection_provider_classes
from claimloom.sources import tables
from claimloom.sources.tables import (
    CASES,
    CLAIM_LINES,
    CLAIMS,
    LEDGER,
    PROVIDERS,
    RECEIVABLES,
    WARNINGS,
)
from tests.builders import (
    NOW,
    case,
    claim,
    claim_lines,
    days_ago,
    make_df,
    posting,
    provider,
    receivable,
    request,
    store,
    values,
)

# Feed extracts for one synthetic provider with NPI N1.
EXTRACTS = {
    "employee": "1,N1,1960-01-01,ab12",
    "contact": "1,Eve,Marsh",
    "entity_address": "1,10",
    "address": "10,1 Main St,,Bend,5",
    "state": "5,OR,US,cd34",
}


@pytest.fixture
def feed_lines(spark):
    lines = enumerate(EXTRACTS.items())
    return make_df(
        spark,
        tables.FEED_LINES,
        *(dict(file_id=n, line_no=2, feed=f, raw_line=raw) for n, (f, raw) in lines),
    )


def test_orders_transition_case_through_hold_reopen_and_void(spark, warehouse):
    store(warehouse, RECEIVABLES, receivable("R1", "90"))
    store(warehouse, CASES, case("R1", "OPEN", "90"))
    orders = []

    def apply_orders(*actions: str) -> list[str]:
        orders.extend(
            dict(order_id=len(orders), clcl_id="c1 ", action=action)
            for action in actions
        )
        run_time = NOW + timedelta(minutes=len(orders))
        post_orders(
            warehouse,
            make_df(spark, tables.ORDERS, *orders, dict(order_id=99, action="HOLD")),
            run_time,
        )
        collect_debts(warehouse, run_time)
        return values(warehouse.read(CASES), "status")

    assert apply_orders("HOLD", "RELEASE", "HOLD", "HOLD") == ["HOLD"]
    assert apply_orders("RELEASE", "PAUSE") == ["REOPEN"]
    assert apply_orders("VOID", "HOLD") == ["VOID"]
    outcomes = [
        outcome
        for _, outcome in values(
            warehouse.read(tables.ORDER_OUTCOMES), "order_id", "outcome"
        )
    ]
    assert outcomes == [
        *["accepted"] * 5,
        "refused",
        "accepted",
        "refused",
        "no receivable",
    ]
    assert (
        values(warehouse.read(LEDGER), "acrh_mctr_rsn")
        == ["HOLD"] * 3 + ["HOLD ENDED"] * 3
    )
    assert values(warehouse.read(RECEIVABLES), "acpr_sts", "acpr_net_amt") == [
        ("V", 90)
    ]


def test_warnings_persist_after_refresh_and_determine_provider_class(
    spark, warehouse, feed_lines
):
    store(
        warehouse,
        PROVIDERS,
        *[provider(warnings=[dict(wmds_seq_no="8017", prwm_eff_dt=days_ago(9))])] * 2,
    )
    store(warehouse, CLAIMS, claim("C1"))
    store(
        warehouse,
        RECEIVABLES,
        *(receivable(f"R{n}", "90", acpr_payee_id=f"P{n}") for n in (1, 2, 3)),
    )
    store(warehouse, CASES, *(case(f"R{n}", "OPEN", "90") for n in (1, 2, 3)))
    refresh_providers(warehouse, feed_lines, NOW)
    notices = [
        dict(prpr_id=prpr_id, wmds_seq_no="8017", prwm_eff_dt=days_ago(20))
        for prpr_id in ("P1", "P2", None)
    ]
    record_warnings(warehouse, make_df(spark, tables.WARNING_NOTICES, *notices), NOW)

    assert values(warehouse.read(WARNINGS), "prpr_id", "prwm_eff_dt") == [
        ("P1", days_ago(9)),
        ("P2", days_ago(20)),
    ]
    assert values(warehouse.read(tables.KEY_BREACHES), "column_name", "rule") == [
        ("prpr_id", "null")
    ]
    provider_classes = values(
        collection_provider_classes(spark, warehouse.root), "prpr_id", "provider_type"
    )
    assert provider_classes == [("P1", "VA"), ("P2", "VA"), ("P3", "PAR")]


def test_provider_id_migration_is_idempotent(warehouse, feed_lines):
    store(
        warehouse,
        PROVIDERS,
        provider(warnings=[dict(wmds_seq_no="8017")] * 2),
        provider("P2", "N2"),
    )
    store(
        warehouse,
        CLAIMS,
        claim("C1"),
        claim("C2", "7", prpr_id="P2", clcl_cur_sts="02"),
    )
    totals_df = migrate_provider_ids(warehouse, feed_lines, NOW)
    assert values(totals_df, *totals_df.columns) == [
        ("claims", "P102600101", 1, 1, 100, True),
        ("claims", "P2", 1, 0, 7, False),
        ("warnings", "P102600101", 1, 1, 0, True),
    ]
    assert values(migrate_provider_ids(warehouse, feed_lines, NOW), "moved_rows") == [
        0,
        0,
        0,
    ]
    assert values(warehouse.read_open(CLAIMS), "clcl_id", "prpr_id") == [
        ("C1", "P102600101")
    ]


def test_offsets_apply_oldest_first_skip_held_receivables_and_are_idempotent(
    spark, warehouse
):
    store(warehouse, CLAIMS, claim("26A1", "50"), claim("26A2", "100"))
    store(
        warehouse, CLAIM_LINES, *claim_lines("26A1", "50"), *claim_lines("26A2", "100")
    )
    debts = [
        ("held", "5", 9),
        ("old", "30", 8),
        ("next", "20", 7),
        ("large", "500", 6),
        ("new", "9", 5),
    ]
    store(warehouse, RECEIVABLES, *(receivable(*debt) for debt in debts))
    store(warehouse, LEDGER, posting("held", "W", "HOLD"))
    requests_df = make_df(
        spark,
        tables.PAYMENT_REQUESTS,
        request(1, "26A1", (1, "0")),
        request(2, "26A2", (1, "40")),
    )

    offsets_df = pay_and_offset(warehouse, requests_df, NOW)
    assert values(offsets_df, "clcl_id", "acpr_ref_id", *offsets_df.columns[-4:]) == [
        ("26A1", "next", 20, 0, 0, "I"),
        ("26A1", "old", 30, 20, 0, "I"),
        ("26A2", "large", 60, 0, 440, "A"),
    ]
    assert pay_and_offset(warehouse, requests_df, NOW).isEmpty()
    open_balances = values(
        warehouse.read_open(RECEIVABLES), "acpr_ref_id", "acpr_net_amt"
    )
    assert open_balances == [("ARI2", 40), ("held", 5), ("large", 440), ("new", 9)]
    assert values(warehouse.read(LEDGER), "acrh_amt") == [0, 20, 30, 60]
