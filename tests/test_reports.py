"""Tests for each report on small inputs with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta

import pytest

from claimloom.queries.catalog import QUERIES
from claimloom.reports.masters import provider_id_crosswalk
from claimloom.sources.tables import INPUTS, PROVIDERS, RECEIVABLES, STATE
from tests.builders import (
    NOW,
    amount,
    case,
    claim,
    claim_lines,
    days_ago,
    entry,
    make_df,
    line,
    member,
    posting,
    provider,
    receivable,
    request,
    submission,
    values,
    write_tables,
)

JAN, FEB, MAR = (date(2026, month, 1) for month in (1, 2, 3))


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        name: str,
        columns: str,
        options: dict | None = None,
        **rows_by_table: list[dict],
    ) -> list:
        """Run the report on the given rows and return the sorted values of ``columns``. Omitted tables are empty."""
        input_dir = write_tables(
            tmp_path,
            {table: rows_by_table.get(table.name, []) for table in (*INPUTS, *STATE)},
        )
        return values(
            QUERIES[name](spark, input_dir, **(options or {})), *columns.split()
        )

    return run_report


def make_datetime(month: int, day: int = 1, hour: int = 0) -> datetime:
    return datetime(2026, month, day, hour)


def service(clcl_id: str, charge="100", number=1, **more) -> dict:
    return claim_lines(clcl_id, charge)[0] | dict(cdml_seq=number) | more


def claim_with_service_dates(clcl_id: str, first: int, last: int, **more) -> dict:
    return (
        claim(
            clcl_id,
            clcl_low_svc_dt=date(2026, 1, first),
            clcl_high_svc_dt=date(2026, 1, last),
        )
        | more
    )


def repaid(ref: str, recovered_amount, posted_at: datetime | None) -> dict:
    return posting(ref, "R", "RECOVERY", recovered_amount, acrh_create_dt=posted_at)


def case_with_history(ref: str, *events: tuple, **more) -> dict:
    return case(
        ref,
        "OPEN",
        "50",
        history=[dict(status=status, updt_dtm=ts) for status, ts in events],
        **more,
    )


def test_duplicate_service_lines_reference_earliest_claim(report):
    input_times = {
        "A": None,
        "B": make_datetime(1, 9, 23),
        "C": make_datetime(1, 9, 23),
        "D": make_datetime(1, 10),
        "other charge": make_datetime(2),
    }
    claims = [claim(id_, clcl_input_dt=ts) for id_, ts in input_times.items()] + [
        claim("other member", meme_id=2)
    ]
    lines = [
        *map(service, [*"ABCD", "other member"]),
        service("B", number=2),
        service("other charge", "101"),
    ]
    lines += [service(id_, number=3, proc_cd="") for id_ in "BC"]
    actual = report(
        "duplicate_service_lines",
        "clcl_id original_clcl_id days_after",
        claims=claims,
        claim_lines=lines,
    )
    assert actual == [("A", "B", None), ("C", "B", 0), ("D", "B", 1)]


def test_hospital_stays_overlap_on_a_single_shared_day(report):
    stays = [
        ("A", 1, 5, "P1"),
        ("B", 5, 9, "P2"),
        ("C", 5, 5, "P3"),
        ("D", 10, 12, "P1"),
        ("E", 1, 4, "P1"),
    ]
    claims = [
        claim_with_service_dates(*stay[:3], prpr_id=stay[3], clcl_sub_type="H")
        for stay in [*stays, ("reversed", 9, 2, "P4")]
    ]
    columns = "clcl_id overlapping_claims most_shared_days other_clcl_id"
    actual = report(
        "overlapping_hospital_claims",
        columns,
        claims=[*claims, claim_with_service_dates("medical", 1, 30, prpr_id="P5")],
    )
    assert actual == [("A", 2, 1, "B"), ("B", 2, 1, "A"), ("C", 2, 1, "A")]


def test_eligibility_uses_the_latest_term_date_and_open_ended_warnings(report):
    warnings = [
        dict(wmds_seq_no="9", prwm_term_dt=make_datetime(1, 3)),
        dict(wmds_seq_no="10", prwm_eff_dt=make_datetime(1, 25, 23)),
    ]
    providers = [
        provider(prpr_term_dt=JAN, warnings=warnings),
        provider(prpr_term_dt=date(2026, 1, 20)),
    ]
    claims = [
        claim_with_service_dates("A", 3, 4),
        claim_with_service_dates("fine", 4, 20),
        claim_with_service_dates("B", 4, 21),
        claim_with_service_dates("C", 3, 25),
        claim_with_service_dates("D", 3, 25, prpr_id="P2"),
    ]
    columns = "clcl_id after_term warning_codes"
    actual = report(
        "provider_eligibility_exceptions", columns, claims=claims, providers=providers
    )
    assert actual == [("A", False, "9"), ("B", True, None), ("C", True, "10,9")]


def test_charge_is_excessive_above_four_times_lower_median_with_at_least_ten_peers(
    report,
):
    lines = claim_lines("A", 1, 2, 3, 4, 5, 6, 7, 8, 20, "20.0001", 0, None)
    lines += [
        row | dict(proc_cd="only nine") for row in claim_lines("B", *[1] * 8, 999, -1)
    ]
    actual = report(
        "excessive_charge_lines",
        "clcl_id cdml_seq peer_lines median_charge excess",
        claim_lines=lines,
    )
    assert actual == [("A", 10, 10, 5, amount("15.0001"))]


def test_constraint_violations(report):
    actual = report(
        "constraint_violations",
        "table_name column_name rule row_key row_count",
        members=[member(1, meme_ck=None)] * 2,
        providers=[provider()],
        claims=[claim("C1", prpr_id=None)],
        staged_claims=[claim("C1"), claim("C2")],
        submissions=[
            submission(1, clcl_pa_acct_no="𠮷" * 7),
            submission(2, clcl_pa_acct_no="1234567 "),
        ],
    )
    assert actual == [
        ("claims", "prpr_id", "null", "C1", 1),
        ("members", "meme_ck", "null", "1", 2),
        ("members", "meme_id", "repeated key", "1", 2),
        ("staged_claims", "clcl_id", "key in core", "C1", 1),
        ("submissions", "clcl_pa_acct_no", "too long", "2", 1),
    ]


def test_core_constraints_validate_claim_link_and_warning_keys(report):
    actual = report(
        "core_constraint_violations",
        "table_name rule row_key row_count",
        receivables=[
            receivable("R1", "5"),
            receivable("R1", "5", acpr_type="MR", excd_id="LONG"),
        ],
        providers=[
            provider(
                warnings=[dict(wmds_seq_no="8017"), dict(wmds_seq_no="8017"), None]
            )
        ],
    )
    assert actual == [
        ("claim_links", "repeated key", "C1/R1", 2),
        ("receivables", "too long", "R1/MR/M", 1),
        ("warnings", "null", "P1", 1),
        ("warnings", "repeated key", "P1/8017", 2),
    ]


def test_orphan_records_exclude_null_foreign_keys(report):
    actual = report(
        "orphan_records",
        "child_table parent_table missing_key row_count",
        providers=[provider()] * 2,
        claims=[claim("C1", meme_id=7), claim("C2", meme_id=None, prpr_id="p1")],
        claim_lines=[service("C1"), *claim_lines("C9", 1, 2)],
        receivables=[receivable("R1", "5")],
        receivable_ledger=[
            repaid("R1", 1, NOW),
            repaid("R2", 1, NOW),
            repaid("R3", 1, NOW) | dict(acpr_type=None),
        ],
    )
    assert actual == [
        ("claim_lines", "claims", "C9", 2),
        ("claims", "members", "7", 1),
        ("claims", "providers", "p1", 1),
        ("receivable_ledger", "receivables", "R2/MO/M", 1),
    ]


def test_claim_reconciliation_flags_each_header_line_mismatch(report):
    paid_fields = dict(clcl_cur_sts="02", clcl_tot_payable=90)
    claims = [
        claim_with_service_dates(id_, 5, 9, **paid_fields)
        for id_ in ("sound", "charge", "dates", "payable", "split", "status")
    ]
    pricing_fields = dict(cdml_cur_sts="02", cdml_allow=90, cdml_disallow=10)
    mismatches = {
        "sound": {},
        "charge": dict(cdml_chg_amt=None),
        "dates": dict(cdml_to_dt=FEB),
        "payable": dict(cdml_disallow=None),
        "split": dict(cdml_allow=89),
        "status": dict(cdml_cur_sts=None),
    }
    lines = [
        service(id_) | pricing_fields | overrides
        for id_, overrides in mismatches.items()
    ]
    columns = "clcl_id charge_differs dates_differ payable_differs split_differs status_differs"
    actual = report(
        "claim_total_reconciliation",
        columns,
        claims=[*claims, claim("empty", None)],
        claim_lines=lines,
    )
    assert actual == [
        (id_, *(flag == id_ for flag in [*mismatches][1:])) for id_ in [*mismatches][1:]
    ]


def test_ledger_reconciliation_detects_duplicate_posting(report):
    receivables = [
        receivable(ref, "100", acpr_net_amt=70, acpr_recov_amt=30)
        for ref in ("sound", "twice")
    ]
    receivables.append(
        receivable("unbalanced", "100", acpr_net_amt=None, acpr_woff_amt=4)
    )
    ledger = [repaid(ref, 30, NOW) for ref in ("sound", "twice", "twice", "stray")] + [
        posting("sound", "W", "HOLD", 9)
    ]
    columns = "acpr_ref_id recovered_gap written_off_gap balance_gap"
    actual = report(
        "ledger_reconciliation",
        columns,
        receivables=receivables,
        receivable_ledger=ledger,
    )
    assert actual == [("twice", -30, 0, 0), ("unbalanced", 0, 4, 96)]


def test_claim_trace_prefers_core_over_staging(report):
    actual = report(
        "claim_trace",
        "clcl_id zone clcl_cur_sts line_count receivable_count active_net postings last_posting_dt letters",
        claims=[claim("C1", clcl_cur_sts=None)],
        staged_claims=[
            claim(id_, clcl_cur_sts="16", lines=[line(), None]) for id_ in ("C1", "C2")
        ],
        claim_lines=[service("C1")],
        receivables=[receivable("R1", "5"), receivable("R2", "9", acpr_sts="V")],
        receivable_ledger=[repaid("R1", 1, make_datetime(3)), repaid("R2", 1, None)],
        collection_cases=[
            case_with_history("R1", ("OPEN", NOW), *[("INITIAL LETTER", NOW)] * 2)
        ],
    )
    assert actual == [
        ("C1", "both", None, 1, 2, 5, 2, make_datetime(3), 2),
        ("C2", "staging", "16", 2, 0, 0, 0, None, 0),
    ]


def test_deduction_what_if_rounds_per_line_and_filters_by_claim_id(report):
    actual = report(
        "deduction_what_if",
        "clcl_id line_count would_disallow would_pay reaches_collection_minimum",
        dict(claim_ids=["A", "B", "C", "paid"]),
        claims=[
            claim("A", "500"),
            claim("B", None),
            claim("C"),
            claim("paid", clcl_cur_sts="02"),
            claim("unasked"),
        ],
        claim_lines=[
            *claim_lines("A", 500, None),
            *claim_lines("B", "0.001", "0.001"),
            service("paid"),
        ],
    )
    assert actual == [
        ("A", 2, 25, 475, True),
        ("B", 2, amount("0.0002"), None, False),
        ("C", 0, 0, 100, False),
    ]


def test_requested_claim_lines_are_deduplicated(report):
    lines = [*claim_lines("C1", 1, 2), service("C2")]
    requests = [request(1, "c1 "), request(2, "C1")]
    actual = report(
        "requested_claim_lines",
        "clcl_id cdml_seq",
        claim_lines=lines,
        payment_requests=requests,
    )
    assert actual == [("C1", 1), ("C1", 2)]


def test_disallowances_are_ranked_within_their_code(report):
    disallowances = [
        (" c45", "b", 1),
        ("C45", "B ", 1),
        ("C45", "A", 2),
        ("C45", "C", 4),
        ("C45", "D", 0),
        (" ", None, 3),
    ]
    lines = [
        service(
            "C1",
            number=number,
            cdml_disallow_excd=code,
            proc_cd=procedure,
            cdml_disallow=disallowed,
        )
        for number, (code, procedure, disallowed) in enumerate(disallowances)
    ]
    columns = "excd_id rank_in_code proc_cd line_count claim_count share_of_code"
    assert report("disallowance_by_code", columns, claim_lines=lines) == [
        ("C45", 1, "C", 1, 1, 0.5),
        ("C45", 2, "A", 1, 1, 0.25),
        ("C45", 3, "B", 2, 1, 0.25),
        ("none", 1, "none", 1, 1, 1),
    ]


def test_rollup_subtotals_count_distinct_members(report):
    claims = [
        claim("A", clcl_cur_sts="02"),
        claim("B", None, clcl_cur_sts="91", clcl_ntwk_ind="i"),
        claim("unpaid"),
    ]
    actual = report(
        "paid_claims_rollup",
        "network month sub_type zero_paid member_count charged",
        claims=claims,
    )
    metrics_by_network = {"I": (0, 1, 100), "all": (1, 1, 100), "other": (1, 1, 0)}
    group_keys = [
        (month, sub_type) for month in ("all", "other") for sub_type in ("M", "all")
    ]
    assert actual == [
        (network, *key, *metrics_by_network[network])
        for network in metrics_by_network
        for key in group_keys
    ]


def test_claim_lag_is_measured_in_calendar_months(report):
    input_times = [
        make_datetime(1, 31),
        make_datetime(2, 28),
        make_datetime(3, 1),
        make_datetime(5),
        None,
    ]
    claims = [
        claim(
            f"C{i}",
            clcl_low_svc_dt=date(2026, 2, 28),
            clcl_input_dt=ts,
            clcl_tot_payable=i or None,
        )
        for i, ts in enumerate(input_times)
    ]
    actual = report(
        "claim_lag_triangle",
        "service_month lag_months cumulative_payable filed_share",
        claims=claims,
    )
    assert actual == [(FEB, 0, 1, 0.5), (FEB, 1, 3, 0.75), (FEB, 3, 6, 1)]


def test_disallowance_trend_uses_30_day_rolling_window(report):
    daily_amounts = [
        (make_datetime(1, 1), 0, 1),
        (make_datetime(1, 30), 40, 9),
        (make_datetime(1, 31), 50, None),
    ]
    lines = [
        service(
            str(ts),
            charge,
            cdml_input_dt=ts,
            cdml_disallow=disallowed,
            cdml_cur_sts="02",
            prpr_id="P1",
        )
        for ts, charge, disallowed in daily_amounts
    ]
    columns = "charged_30d disallowed_30d disallowed_share_30d"
    actual = report(
        "provider_disallowance_trend",
        columns,
        claim_lines=[*lines, service("X", cdml_input_dt=make_datetime(1))],
    )
    assert actual == [(0, 1, None), (40, 10, 0.25), (90, 9, 0.1)]


def test_balances_are_listed_newest_first(report):
    receivables = [
        receivable("A", 1, acpr_create_dt=None),
        receivable("B", 1, 5),
        receivable("D", None),
        receivable("C", 1),
    ]
    assert report(
        "receivable_balance_listing", "row_no acpr_ref_id", receivables=receivables
    ) == [*enumerate("CDBA", 1)]


def test_tied_write_offs_get_consecutive_row_numbers(report):
    ledger = [posting("R1", "W", "SWOF", write_off) for write_off in (None, 5, 5)] + [
        posting("R1", "W", "SWOF ")
    ]
    ledger.append(posting("R0", "R", "SWOF", 2, acrh_create_dt=None))
    tables = dict(receivable_ledger=ledger, receivables=[receivable("R1", 0)])
    actual = report("write_off_history_listing", "row_no acrh_amt prpr_id", **tables)
    assert actual == [(1, 5, "P1"), (2, 5, "P1"), (3, None, "P1"), (4, 2, None)]


def test_receivable_aging_bucket_boundaries(report):
    receivables = [
        receivable(f"R{age}", 2**power, age)
        for power, age in enumerate([-1, 9, 10, 30, 31, 90, 91])
    ]
    receivables += [
        receivable("undated", 7, acpr_create_dt=None, acpr_payee_id=None),
        receivable("settled", 0, 200),
    ]
    columns = "prpr_id net_0_9 net_10_30 net_31_90 net_over_90 net_undated oldest_age"
    actual = report("receivable_aging", columns, receivables=receivables)
    assert actual == [("P1", 3, 12, 48, 64, 0, 91), ("none", 0, 0, 0, 0, 7, None)]


def test_roll_forward_skips_months_without_activity(report):
    receivables = [
        receivable(ref, 100, acpr_create_dt=make_datetime(1, 31), acpr_sts=status)
        for ref, status in (("R1", None), ("R2", "V"))
    ]
    ledger = [
        *[repaid("R1", 10, make_datetime(3))] * 2,
        repaid("R1", 5, None),
        repaid("R2", 5, make_datetime(2)),
    ]
    ledger += [
        posting("R1", "W", reason, 4, acrh_create_dt=ts)
        for reason, ts in (("SWOF", make_datetime(3)), ("HOLD", make_datetime(2)))
    ]
    columns = "month opening_balance opened recovered written_off closing_balance"
    actual = report(
        "receivable_roll_forward",
        columns,
        receivables=receivables,
        receivable_ledger=ledger,
    )
    assert actual == [(JAN, 0, 100, 0, 0, 100), (MAR, 100, 0, 20, 4, 76)]


def test_provider_statement_sorts_null_dates_first(report):
    ledger = [
        repaid("R1", 5, None),
        *[repaid("R1", 10, NOW)] * 2,
        posting("R1", "W", "HOLD", 9),
    ]
    tables = dict(
        receivables=[receivable("R1", 100), receivable("R2", 7, acpr_sts="V")],
        receivable_ledger=ledger,
    )
    actual = report("provider_statement", "entry_no entry_type balance", **tables)
    assert actual == [
        (1, "RECOVERY", -5),
        (2, "DEBT", 95),
        (3, "RECOVERY", 85),
        (4, "RECOVERY", 75),
    ]


def test_as_of_balances_include_only_records_strictly_before_cutoff(report):
    before_cutoff = make_datetime(6, 30, 23)
    cutoff = make_datetime(7)
    actual = report(
        "receivable_balances_as_of",
        "acpr_ref_id recovered balance last_event letters",
        receivables=[
            receivable(ref, 100, acpr_create_dt=ts)
            for ref, ts in (("R1", before_cutoff), ("R2", cutoff))
        ],
        receivable_ledger=[
            repaid("R1", 10, ts) for ts in (before_cutoff, cutoff, None)
        ],
        collection_cases=[
            case_with_history(
                "R1",
                ("OPEN", before_cutoff),
                ("INITIAL LETTER", before_cutoff),
                ("CLOSE", cutoff),
            )
        ],
    )
    assert actual == [("R1", 10, 90, "INITIAL LETTER", 1)]


def test_recovery_cohort_curve_includes_only_elapsed_horizons(report):
    receivables = [
        receivable("R1", 100, age=11),
        receivable("R2", 100, age=10),
        receivable("R3", 100, age=3),
    ]
    ledger = [
        repaid("R1", 10, days_ago(8)),
        repaid("R1", 40, days_ago(7)),
        repaid("R1", 1, NOW),
        repaid("R1", 2, None),
    ]
    columns = "horizon_days receivable_count recovered recovery_rate"
    actual = report(
        "recovery_cohort_curve",
        columns,
        receivables=receivables,
        receivable_ledger=ledger,
    )
    assert actual == [(3, 2, 10, 0.05), (10, 1, 50, 0.5)]


def test_top_debtors_lists_ten_per_state_with_shares_of_full_total(report):
    receivables = [
        receivable(payee, 10 if payee == "K" else 1, acpr_payee_id=payee)
        for payee in "ABCDEFGHIJKL"
    ]
    providers = [provider("L", prpr_state=state) for state in ("WA", "OR", None)]
    columns = "prpr_state state_rank prpr_id share_of_state"
    actual = report(
        "top_debtors_by_state", columns, receivables=receivables, providers=providers
    )
    tied_rows = [
        ("none", rank, payee, 0.05) for rank, payee in enumerate("ABCDEFGHI", 2)
    ]
    assert actual == [("OR", 1, "L", 1), ("none", 1, "K", 0.5), *tied_rows]


def test_stranded_receivables_are_classified_by_reason(report):
    receivables = [
        receivable("A", 5, acpr_type="MR"),
        receivable("B", "24.9999"),
        receivable("collectable", 25),
    ]
    closed_balances = [
        ("C", 5, None),
        ("D", 100, "P1"),
        ("forgivable", "99.9999", "P2"),
    ]
    receivables += [
        receivable(ref, net, acpr_payee_id=payee) for ref, net, payee in closed_balances
    ] + [receivable("E", 5)]
    cases = [case(ref, "CLOSE", 0) for ref, *_ in closed_balances] + [
        case("E", None, 5)
    ]
    reasons = [
        "not collectable",
        "below minimum",
        "no payee",
        "over write-off limit",
        "dead case",
    ]
    actual = report(
        "stranded_receivables",
        "acpr_ref_id reason",
        receivables=receivables,
        collection_cases=cases,
    )
    assert actual == [*zip("ABCDE", reasons)]


def test_write_off_limits_are_exclusive(report):
    closed_balances = [("A", 60, "P1"), ("B", 40, "P1"), ("C", 99, "P2")]
    tables = dict(
        receivables=[
            receivable(ref, net, acpr_payee_id=payee)
            for ref, net, payee in [*closed_balances, ("live", 9, "P2")]
        ],
        collection_cases=[
            *(case(ref, "CLOSE", 0) for ref, *_ in closed_balances),
            case("live", "OPEN", 9),
        ],
    )
    provider_balances = report(
        "write_off_provider_balances", "prpr_id provider_net_amt under_limit", **tables
    )
    assert provider_balances == [("P1", 100, False), ("P2", 99, True)]
    totals_by_limit = report(
        "write_off_limit_what_if",
        "write_off_limit write_off_amt",
        dict(limits=[99, 100, 101]),
        **tables,
    )
    assert totals_by_limit == [(100, 99), (101, 199)]


def test_cases_and_their_events_are_listed_newest_first(report):
    multi_event_case = case_with_history(
        "B", ("OPEN", NOW), ("INITIAL LETTER", NOW), ("HOLD", None), updt_dtm=NOW
    )
    cases = [case_with_history("A"), multi_event_case]
    activity = report(
        "case_activity_listing",
        "row_no last_event event_count letters",
        collection_cases=cases,
    )
    assert activity == [(1, "INITIAL LETTER", 3, 1), (2, None, 0, 0)]
    events = report("case_event_listing", "row_no status", collection_cases=cases)
    assert events == [(1, "INITIAL LETTER"), (2, "OPEN"), (3, "HOLD")]


def test_payment_is_attributed_to_latest_letter_in_preceding_week(report):
    letters = [
        ("FOLLOW UP LETTER", make_datetime(1, 3)),
        *[("INITIAL LETTER", make_datetime(1, 1))] * 2,
    ]
    payment_times = [
        make_datetime(1, 1) - timedelta(seconds=1),
        make_datetime(1, 2),
        make_datetime(1, 3),
        make_datetime(1, 10),
        make_datetime(1, 10, 1),
    ]
    actual = report(
        "letter_yield",
        "letter_no letters answered payments recovered",
        collection_cases=[
            case_with_history("R1", *letters),
            case_with_history("R2", letters[1]),
        ],
        receivable_ledger=[
            repaid("R1", 2**power, ts) for power, ts in enumerate(payment_times)
        ],
    )
    assert actual == [(1, 2, 1, 1, 2), (2, 1, 1, 2, 12)]


def test_case_transition_times_are_measured_in_calendar_days(report):
    open_event = ("OPEN", make_datetime(1, 1, 23))
    cases = [
        case_with_history("A", ("CLOSE", make_datetime(1, 2)), open_event, open_event),
        case_with_history("B", open_event, ("CLOSE", make_datetime(1, 5))),
    ]
    cases.append(case_with_history("C", open_event, ("HOLD", None), (None, NOW)))
    columns = "from_event to_event moves case_count mean_days median_days max_days"
    assert report("case_transition_times", columns, collection_cases=cases) == [
        ("OPEN", "CLOSE", 2, 2, 2.5, 1, 4)
    ]


def test_collection_forecast_follows_letter_schedule(report):
    tables = dict(
        receivables=[receivable("R1", 30)],
        claims=[claim("C1")],
        providers=[provider()] * 2,
    )
    actual = report(
        "collection_letter_forecast", "run_date letters amount_due", **tables
    )
    assert actual == [(date(2026, 10, day), 2, 30) for day in (2, 4, 6)]


def test_submissions_are_aggregated_by_status_and_by_billing_npi(report):
    unmatched_submission = submission(
        3,
        providers=[entry("77"), entry("85 ", " n9")],
        meme_last_name="Ng",
        lines=[line("7")] * 2,
    )
    submissions = [
        submission(1),
        submission(1),
        submission(2, lines=None),
        unmatched_submission,
        submission(4, providers=[]),
    ]
    tables = dict(submissions=submissions, members=[member(1)], providers=[provider()])
    by_status = report(
        "adjudication_status_summary",
        "clcl_cur_sts line_count total_charge claim_share",
        **tables,
    )
    assert by_status == [
        ("01", 1, 100, 0.25),
        ("11", 2, 14, 0.25),
        ("12", 1, 100, 0.25),
        ("15", 0, 0, 0.25),
    ]
    by_npi = report(
        "provider_reject_scorecard",
        "billing_npi accepted errored rejected_charge reject_rate",
        **tables,
    )
    assert by_npi == [("N1", 1, 1, 0, 0), ("N9", 0, 0, 14, 1), ("none", 0, 0, 100, 1)]


def test_staging_backlog_age_bucket_boundaries(report):
    staged_claims = [
        claim(f"C{age}", clcl_cur_sts="16", clcl_input_dt=days_ago(age))
        for age in (-1, 1, 2, 7, 8, 30, 31)
    ]
    staged_claims += [
        claim("A", clcl_cur_sts=None),
        claim("B", clcl_cur_sts="16", meme_id=None, prpr_id=None),
    ]
    bucket_counts = [
        ("validation", bucket, count)
        for bucket, count in (("0-1", 2), ("2-7", 2), ("31+", 1), ("8-30", 2))
    ]
    actual = report(
        "staging_backlog_report",
        "queue age_band claim_count",
        staged_claims=staged_claims,
    )
    assert actual == [
        ("member match", "none", 1),
        ("unknown", "none", 1),
        *bucket_counts,
    ]


def test_unpromoted_staged_claims_report_failure_reason(report):
    staged_claims = [
        claim_with_service_dates(id_, 5, end_day, clcl_cur_sts="16")
        for id_, end_day in (("promoted", 5), ("A", 4))
    ]
    staged_claims += [
        claim("B", clcl_cur_sts="16", meme_id=None),
        claim("C", clcl_cur_sts=None),
    ]
    actual = report("staging_leftovers", "clcl_id problem", staged_claims=staged_claims)
    assert actual == [
        ("A", "service ends before it starts"),
        ("B", "no member"),
        ("C", "unknown status"),
    ]


def test_provider_crosswalk_maps_only_one_to_one_matches(spark):
    old_providers = [
        provider("A", "n1 "),
        provider("A", "N1"),
        provider("B", "N2"),
        provider("C", "N2"),
        provider("D", "N3"),
    ]
    new_providers = [
        provider("X", "N1"),
        provider("Y", "N2"),
        provider("Z", "N4"),
        provider("no NPI", " "),
    ]
    receivables_df = make_df(
        spark,
        RECEIVABLES,
        *(receivable(payee, 5, acpr_payee_id=payee) for payee in "ABC"),
    )
    crosswalk_df = provider_id_crosswalk(
        make_df(spark, PROVIDERS, *old_providers),
        make_df(spark, PROVIDERS, *new_providers),
        receivables_df,
    )
    assert values(
        crosswalk_df, "prpr_npi", "change", "old_prpr_id", "new_prpr_id", "active_net"
    ) == [
        ("N1", "mapped", "A", "X", 5),
        ("N2", "ambiguous", None, "Y", 10),
        ("N3", "dropped", "D", None, 0),
        ("N4", "added", None, "Z", 0),
    ]


def test_duplicate_master_row_makes_npi_ambiguous(report):
    providers = [
        provider(),
        provider(tax_id=" t1"),
        provider("P0", "n1 ", " "),
        provider("P2", "N2"),
    ]
    submissions = [
        submission(1, providers=[entry(), entry(), entry("77")]),
        submission(2),
        submission(2),
    ]
    columns = "prpr_npi master_rows prpr_ids tax_ids billing_claims servicing_claims"
    actual = report(
        "ambiguous_npis", columns, providers=providers, submissions=submissions
    )
    assert actual == [("N1", 3, "P0,P1", 1, 2, 1)]


def test_duplicate_members_are_clustered_transitively(report):
    members = [
        member(3),
        member(2, " ADA", meme_phone="555"),
        member(1, last_name="Reed", meme_phone="555"),
    ]
    members += [member(4, "Adá"), member(5, last_name=" "), member(6, last_name=" ")]
    actual = report(
        "member_duplicate_clusters", "meme_id cluster_id cluster_size", members=members
    )
    assert actual == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]


def test_affiliation_groups_do_not_match_npi_to_tax_id(report):
    providers = [
        provider("A", "N1", " "),
        provider("B", " n1", "T1"),
        provider("C", None),
        provider("D", "T1", " "),
    ]
    receivables = [receivable(payee, 5, acpr_payee_id=payee) for payee in "ACZ"]
    columns = "prpr_id group_id active_net group_active_net"
    actual = report(
        "provider_affiliation_groups",
        columns,
        providers=providers * 2,
        receivables=receivables,
    )
    assert actual == [
        ("A", "A", 5, 10),
        ("B", "A", 0, 10),
        ("C", "A", 5, 10),
        ("D", "D", 0, 0),
    ]
