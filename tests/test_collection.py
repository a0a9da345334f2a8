"""Tests for debt collection and write-offs: letter schedules, case status transitions and backfills."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from claimloom.plans.collection import catch_up, collect_debts, write_off_debts
from claimloom.queries.trial import create_trial_warehouse
from claimloom.rules import STANDARD_RULES, LetterSchedule, Rules
from claimloom.sources.tables import (
    CASE_EVENTS,
    CASES,
    CLAIMS,
    LEDGER,
    LETTERS,
    PROVIDERS,
    RECEIVABLES,
    WRITE_OFF_SUMMARY,
)
from claimloom.sources.warehouse import Warehouse
from tests.builders import (
    NOW,
    case,
    claim,
    days_ago,
    posting,
    provider,
    receivable,
    values,
    write_tables,
)
from tests.comparison import assert_same_tables
from tests.outages import Outage, with_write_failure

TODAY = NOW.date()
INPUT_TABLES = (CASES, RECEIVABLES, LEDGER, CLAIMS, PROVIDERS)
OUTPUT_TABLES = (CASES, CASE_EVENTS, RECEIVABLES, LEDGER, LETTERS, WRITE_OFF_SUMMARY)


@pytest.fixture
def books(spark, tmp_path):
    def create_warehouse(receivables, cases=(), ledger=()) -> Warehouse:
        tables = {
            CLAIMS: [
                claim("C1"),
                claim("OUT", clcl_ntwk_ind="O"),
                claim("ODD", clcl_ntwk_ind="?"),
            ],
            PROVIDERS: [
                provider(),
                provider("VET", warnings=[dict(wmds_seq_no="8017")]),
                *[provider("TWO")] * 2,
            ],
            RECEIVABLES: receivables,
            CASES: cases,
            LEDGER: ledger,
        }
        return create_trial_warehouse(spark, write_tables(tmp_path, tables), *tables)

    return create_warehouse


def new_events(warehouse: Warehouse) -> dict[str, list[str]]:
    events = {}
    for ref, _, event in values(
        warehouse.read(CASE_EVENTS), "acpr_ref_id", "event_seq", "status"
    ):
        events.setdefault(ref, []).append(event)
    return events


def test_each_provider_type_follows_its_letter_schedule(books):
    warehouse = books(
        [
            receivable("in network", "50"),
            receivable("in network, small", "49.99"),
            receivable("out of network", "500", clcl_id="OUT"),
            receivable("veterans", "500", acpr_payee_id="VET"),
            receivable("no address", "500", acpr_payee_id="UNKNOWN"),
            receivable("reduction", "25", acpr_type="MR", excd_id="THS"),
            receivable("too small", "24.99"),
            receivable("not pursued", "500", acpr_type="MR", excd_id="C45"),
            receivable("no class", "500", clcl_id="ODD"),
        ]
    )
    catch_up(warehouse, TODAY, TODAY + timedelta(days=12), days_per_commit=20)

    def get_schedule(history: list) -> tuple:
        stages = (["OPEN"], ["INITIAL LETTER", "FOLLOW UP LETTER"], ["STOP LETTERS"])
        return tuple(
            [(event.updt_dtm - NOW).days for event in history if event.status in stage]
            for stage in stages
        )

    assert {
        ref: get_schedule(history)
        for ref, history in values(warehouse.read(CASES), "acpr_ref_id", "history")
    } == {
        "in network": ([1], [1, 3, 5, 7, 9], [10]),
        "in network, small": ([1], [1, 3, 5], [7]),
        "out of network": ([2], [2, 4], [6]),
        "veterans": ([2], [2, 4], [5]),
        "no address": ([1], [], [10]),
        "reduction": ([1], [1, 3, 5], [7]),
    }


def test_collection_applies_case_transitions_and_is_idempotent(spark, books):
    warehouse = books(
        receivables=[
            receivable("voided at zero", "0", acpr_sts="V"),
            receivable("repaid on hold", "0"),
            receivable("held as another type", "90"),
            receivable("released", "90"),
            receivable("found late", "30", age=8),
            receivable("two addresses", "90", age=1, acpr_payee_id="TWO"),
            receivable("lost its opening", "90"),
        ],
        cases=[
            case("voided at zero", "OPEN", "90", age=3),
            case("repaid on hold", "OPEN", "90", age=3),
            case("held as another type", "REOPEN", "90", age=30),
            case("released", "HOLD", "90", age=4, last_ltr_dt=days_ago(3)),
            case(
                "lost its opening",
                "OPEN",
                "90",
                age=2,
                last_ltr_dt=days_ago(1),
                history=None,
            ),
            case("no receivable", "OPEN", "90", age=30),
        ],
        ledger=[
            posting("repaid on hold", "W", "HOLD"),
            posting("held as another type", "W", " HOLD ", acpr_type="MR"),
        ],
    )
    collect_debts(warehouse, NOW)
    assert new_events(warehouse) == {
        "voided at zero": ["VOID"],
        "repaid on hold": ["CLOSE"],
        "held as another type": ["HOLD"],
        "released": ["HOLD REMOVED", "FOLLOW UP LETTER"],
        "found late": ["OPEN", "INITIAL LETTER", "STOP LETTERS"],
        "two addresses": ["OPEN", "INITIAL LETTER", "INITIAL LETTER"],
        "lost its opening": ["OPEN"],
    }
    assert values(warehouse.read(LETTERS), "acpr_ref_id", "last_ltr_dt") == [
        ("found late", None),
        ("released", days_ago(3)),
        ("two addresses", None),
        ("two addresses", None),
    ]

    after_first_run = Warehouse(spark, warehouse.root)
    collect_debts(warehouse, NOW)
    assert_same_tables(warehouse, after_first_run, [CASES, CASE_EVENTS, LETTERS])


def test_write_off_of_eligible_debts_is_all_or_nothing_per_provider(spark, books):
    balances = {
        "A1": "60",
        "A2": "39.99",
        "B1": "60",
        "B2": "40",
        "C1": "60",
        "C2": "500",
    }
    warehouse = books(
        [
            receivable(ref, net, acpr_payee_id=ref[0], acpr_woff_amt=1)
            for ref, net in balances.items()
        ],
        [case(ref, "OPEN" if ref == "C2" else "CLOSE", "7") for ref in balances],
    )
    with pytest.raises(Outage):
        write_off_debts(with_write_failure(warehouse, LEDGER), NOW)
    assert_same_tables(Warehouse(spark, warehouse.root), warehouse, OUTPUT_TABLES)

    warehouse.refresh()
    write_offs = [("A1", 60), ("A2", Decimal("39.99")), ("C1", 60)]
    assert (
        values(write_off_debts(warehouse, NOW), "acpr_ref_id", "write_off_amt")
        == write_offs
    )
    assert values(warehouse.read(LEDGER), "acpr_ref_id", "acrh_amt") == write_offs
    written_off_df = warehouse.read(RECEIVABLES).filter(
        "acpr_sts = 'I' AND acpr_net_amt = 0"
    )
    assert values(written_off_df, "acpr_ref_id", "acpr_woff_amt") == [
        (ref, net + 1) for ref, net in write_offs
    ]
    assert (
        values(warehouse.read(CASES).filter("acpr_net_amt = 0"), "history.status")
        == [["OPEN", "WRITE-OFF"]] * 3
    )
    assert write_off_debts(warehouse, NOW).isEmpty()


def test_backfill_matches_daily_runs_with_custom_rules(spark, messy_dir):
    schedule_days = {"PAR": (1, 3, 9, 4), "NON-PAR": (4, 2, 7, 3), "VA": (0, 0, 12, 12)}
    schedules = tuple(
        LetterSchedule(provider_type, *days)
        for provider_type, days in schedule_days.items()
    )
    rules = Rules(
        days_between_letters=1, write_off_limit=Decimal(200), calendars=schedules
    )
    daily, backfilled = (
        create_trial_warehouse(spark, messy_dir, *INPUT_TABLES) for _ in range(2)
    )
    for day in range(4):
        collect_debts(daily, NOW + timedelta(days=day), rules)
        write_off_debts(daily, NOW + timedelta(days=day), rules)

    catch_up(backfilled, TODAY, TODAY, rules)
    for _ in ("resumed", "repeated"):
        catch_up(backfilled, TODAY, TODAY + timedelta(days=3), rules)
    assert_same_tables(backfilled, daily, OUTPUT_TABLES)


def test_rules_are_parsed_from_json_and_validated():
    rules = Rules.from_json('{"write_off_limit": 99.95, "collectable_codes": ["C45"]}')
    assert rules == replace(
        STANDARD_RULES, write_off_limit=Decimal("99.95"), collectable_codes=("C45",)
    )
    with pytest.raises(ValueError, match="one day apart"):
        Rules(days_between_letters=0)
    with pytest.raises(ValueError, match="in this order"):
        LetterSchedule(
            "PAR", opens_at=1, first_letter_at=8, stops_at=10, small_balance_stops_at=7
        )


def test_rejects_out_of_order_runs(books):
    warehouse = books([receivable("R1", "90", age=2)])
    later = NOW + timedelta(days=2)
    collect_debts(warehouse, later)
    for run_backdated in (
        lambda: collect_debts(warehouse, NOW),
        lambda: catch_up(warehouse, TODAY, TODAY),
    ):
        with pytest.raises(ValueError, match="have been worked as of"):
            run_backdated()
    write_off_debts(warehouse, later)
    version_before = warehouse.version
    catch_up(warehouse, TODAY, later.date())
    assert warehouse.version == version_before and values(
        warehouse.read(CASES), "updt_dtm"
    ) == [later]
