"""Tests for claim validation and routing to the core, reject and staging tables."""

from datetime import date

import pytest

from claimloom.codes import REJECT_REASONS
from claimloom.plans import adjudication as jobs
from claimloom.queries.trial import create_trial_warehouse
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    ERROR_LOG,
    MEMBERS,
    PROVIDERS,
    REJECTS,
    STAGED_CLAIMS,
    SUBMISSION_OUTCOMES,
    SUBMISSIONS,
)
from claimloom.sources.warehouse import Warehouse
from tests.builders import (
    NOW,
    entry,
    make_df,
    line,
    member,
    provider,
    submission,
    values,
    write_tables,
)
from tests.comparison import assert_same_tables
from tests.outages import Outage, with_write_failure

# Synthetic master data.
MASTERS = {
    MEMBERS: [
        member(1),
        member(2, "Bo", mid_init="A"),
        member(3, "Bo", mid_init="B"),
        member(4, "Cy", meme_ck=None),
    ],
    PROVIDERS: [
        provider(),
        provider("P2", "N2", "T2"),
        provider("P3", "SHARED"),
        provider("P4", "SHARED"),
    ],
}
JANUARY = [date(2026, 1, day) for day in (1, 10, 20, 31)]

# Each scenario holds the overrides to a valid submission and the expected status, member ID and provider ID.
SCENARIOS = {
    "flawless": ({}, ("01", 1, "P1")),
    "padded and re-cased name": (
        dict(meme_first_name=" ADA ", mid_init="Z"),
        ("01", 1, "P1"),
    ),
    "unknown patient": (dict(meme_first_name="Adá"), ("11", None, None)),
    "namesakes told apart by the initial": (
        dict(meme_first_name="Bo", mid_init=" bea"),
        ("01", 3, "P1"),
    ),
    "namesakes and no initial": (dict(meme_first_name="Bo"), ("11", None, None)),
    "member without a roster id": (dict(meme_first_name="Cy"), ("15", 4, None)),
    "billing goes before servicing": (
        dict(providers=[entry("77", "N2", "T2"), entry()]),
        ("01", 1, "P1"),
    ),
    "ambiguous billing NPI": (
        dict(providers=[entry("85", "SHARED"), entry("77", "N2", "T2")]),
        ("01", 1, "P2"),
    ),
    "billing entry sent twice": (dict(providers=[entry(), entry()]), ("12", 1, None)),
    "trailing spaces in the NPI": (
        dict(providers=[entry("85 ", "n1 ")]),
        ("01", 1, "P1"),
    ),
    "leading space in the NPI": (dict(providers=[entry(npi=" N1")]), ("12", 1, None)),
    "no providers": (dict(providers=None), ("12", 1, None)),
    "line without a date": (dict(lines=[line(), line(last_day=None)]), ("13", 1, "P1")),
    "line into the next month": (
        dict(lines=[line("1", JANUARY[3], date(2026, 2, 1))]),
        ("13", 1, "P1"),
    ),
    "same month of two years": (
        dict(lines=[line("1", date(2025, 1, 5), JANUARY[1])]),
        ("13", 1, "P1"),
    ),
    "reversed line": (dict(lines=[line("1", JANUARY[2], JANUARY[1])]), ("15", 1, "P1")),
    "reversed line within another": (
        dict(
            lines=[line("1", JANUARY[2], JANUARY[1]), line("1", JANUARY[0], JANUARY[3])]
        ),
        ("01", 1, "P1"),
    ),
    "no lines": (dict(lines=[]), ("15", 1, "P1")),
    "padded tax id": (dict(providers=[entry(tax_id=" t1 ")]), ("01", 1, "P1")),
    "blank tax id": (dict(providers=[entry(tax_id=" ")]), ("14", 1, "P1")),
    "wrong tax id in the other role": (
        dict(providers=[entry(), entry("77", tax_id="T9")]),
        ("14", 1, "P1"),
    ),
    "wrong tax id of another provider": (
        dict(providers=[entry(), entry("77", "N2", "T9")]),
        ("01", 1, "P1"),
    ),
    "bad dates go before a bad tax id": (
        dict(lines=[None], providers=[entry(tax_id=None)]),
        ("13", 1, "P1"),
    ),
}
OUTPUT_TABLES = (STAGED_CLAIMS, CLAIMS, CLAIM_LINES, REJECTS)
CHECKS = (
    jobs.match_members,
    jobs.match_providers,
    jobs.check_service_dates,
    jobs.check_tax_ids,
)


@pytest.fixture(scope="module")
def submissions(spark):
    rows = [
        submission(submission_id, **overrides)
        for submission_id, (overrides, _) in enumerate(SCENARIOS.values())
    ]
    return make_df(spark, SUBMISSIONS, *rows, *rows[:5])


@pytest.fixture(scope="module")
def adjudicated(spark, submissions, tmp_path_factory):
    warehouse = create_trial_warehouse(
        spark, write_tables(tmp_path_factory.mktemp("masters"), MASTERS), *MASTERS
    )
    jobs.adjudicate(warehouse, submissions, NOW)
    return warehouse


@pytest.fixture(scope="module")
def outcomes(adjudicated):
    return dict(
        zip(
            SCENARIOS,
            adjudicated.read(SUBMISSION_OUTCOMES).sort("submission_id").collect(),
            strict=True,
        )
    )


@pytest.fixture
def half_processed(spark, messy_dir):
    return lambda: create_trial_warehouse(
        spark, messy_dir, STAGED_CLAIMS, MEMBERS, PROVIDERS, CLAIMS, CLAIM_LINES
    )


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_adjudication_outcome(outcomes, scenario):
    outcome, (_, expected) = outcomes[scenario], SCENARIOS[scenario]
    assert (outcome.clcl_cur_sts, outcome.meme_id, outcome.prpr_id) == expected
    assert outcome.rjct_reas == REJECT_REASONS.get(outcome.clcl_cur_sts)


def test_routes_each_claim_to_exactly_one_destination(adjudicated, outcomes):
    def get_ids(*statuses: str) -> list[str]:
        return [
            outcome.clcl_id
            for outcome in outcomes.values()
            if outcome.clcl_cur_sts in statuses
        ]

    assert values(adjudicated.read(CLAIMS), "clcl_id") == get_ids("01")
    assert values(
        adjudicated.read(CLAIM_LINES).filter("cdml_seq = 1 AND cdml_cur_sts = '01'"),
        "clcl_id",
    ) == get_ids("01")
    assert values(adjudicated.read(REJECTS), "clcl_id") == get_ids(
        "11", "12", "13", "14"
    )
    assert values(adjudicated.read(STAGED_CLAIMS), "clcl_id") == get_ids("15")
    assert values(adjudicated.read(STAGED_CLAIMS), "lines.cdml_cur_sts") == [
        [],
        ["15"],
        ["15"],
    ]


def test_skips_already_adjudicated_submissions(spark, adjudicated, submissions):
    rerun = Warehouse(spark, adjudicated.root)
    assert jobs.adjudicate(rerun, submissions, NOW).isEmpty()
    assert_same_tables(rerun, adjudicated, OUTPUT_TABLES)


@pytest.mark.parametrize("check", CHECKS, ids=lambda check: check.__name__)
def test_check_updates_line_status_writes_rejects_and_is_idempotent(
    spark, half_processed, check
):
    warehouse = half_processed()
    staged_ids = values(warehouse.read(STAGED_CLAIMS), "clcl_id")
    failed_df = check(warehouse, NOW).filter("failed")
    stored_claims = (
        warehouse.read(STAGED_CLAIMS).join(failed_df, "clcl_id", "left_semi").collect()
    )

    assert (
        stored_claims and values(warehouse.read(STAGED_CLAIMS), "clcl_id") == staged_ids
    )
    for claim in stored_claims:
        assert all(
            claim_line.cdml_cur_sts == claim.clcl_cur_sts
            for claim_line in claim.lines or []
        )
        assert REJECT_REASONS[claim.clcl_cur_sts] in claim.reject_reasons
    assert values(warehouse.read(REJECTS), "clcl_id") == values(
        failed_df.filter("reject_added"), "clcl_id"
    )

    after_first_run = Warehouse(spark, warehouse.root)
    check(warehouse, NOW)
    assert_same_tables(warehouse, after_first_run, [STAGED_CLAIMS, REJECTS])


def test_all_staging_workflows_produce_same_tables(half_processed):
    single_pass = half_processed()
    interrupted = half_processed()
    separate_jobs = half_processed()
    jobs.clear_staging(single_pass, NOW)

    jobs.match_members(interrupted, NOW)
    jobs.resume_staging(interrupted, NOW)
    assert_same_tables(interrupted, single_pass, OUTPUT_TABLES)

    assert not jobs.check_staging(separate_jobs, NOW).isEmpty()
    assert jobs.check_staging(separate_jobs, NOW).isEmpty()
    jobs.load_core(separate_jobs, NOW)
    assert_same_tables(separate_jobs, single_pass, OUTPUT_TABLES)


def test_core_load_is_atomic_and_retry_is_idempotent(spark, half_processed):
    expected = half_processed()
    before_failure = half_processed()
    jobs.load_core(expected, NOW)

    with pytest.raises(Outage):
        jobs.load_core(with_write_failure(before_failure, CLAIM_LINES), NOW)
    restarted = Warehouse(spark, before_failure.root)
    assert_same_tables(restarted, before_failure, OUTPUT_TABLES)
    assert values(restarted.read(ERROR_LOG), "run_id", "step_id", "user_def_msg") == [
        (1, 5, "Add lines to core")
    ]

    for _ in range(2):
        jobs.load_core(restarted, NOW)
    assert_same_tables(restarted, expected, OUTPUT_TABLES)
