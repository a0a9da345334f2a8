"""Tests for claim ingestion: ID assignment, totals and splitting into the intake tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from claimloom.operators.intake import assign_cycling_claim_ids
from claimloom.plans.intake import LAST_CYCLING_NUMBER, issue_short_claim_ids, take_in
from claimloom.plans.maintenance import take_over
from claimloom.sources.tables import (
    CLAIMS,
    INTAKE_HEADERS,
    INTAKE_LINES,
    INTAKE_PATIENTS,
    INTAKE_PROVIDERS,
    REJECTS,
    STAGED_CLAIMS,
    STEP_LOG,
    SUBMISSIONS,
)
from tests.builders import (
    NOW,
    claim,
    entry,
    make_df,
    line,
    store,
    submission,
    values,
    write_tables,
)


def submissions(spark, *ids: int):
    return make_df(spark, SUBMISSIONS, *map(submission, ids))


def test_computes_claim_totals_and_splits_into_four_tables(spark, warehouse):
    lines = [
        line("664.33", date(2024, 12, 22), date(2024, 12, 24)),
        None,
        line("855", None, date(2024, 12, 31)),
    ]
    full_row = submission(
        20, clcl_pa_acct_no="12345678", lines=lines, providers=[entry(), entry()]
    )
    take_in(
        warehouse,
        make_df(
            spark,
            SUBMISSIONS,
            full_row,
            full_row,
            submission(5, lines=None, providers=[]),
        ),
        NOW,
    )

    header_columns = (
        "clcl_id",
        "clcl_pa_acct_no",
        "clcl_tot_chg",
        "clcl_low_svc_dt",
        "clcl_high_svc_dt",
    )
    for table in (INTAKE_HEADERS, STAGED_CLAIMS):
        assert values(warehouse.read(table), *header_columns) == [
            ("26O0000001", None, None, None, None),
            (
                "26O0000002",
                "1234567",
                Decimal("1519.33"),
                date(2024, 12, 22),
                date(2024, 12, 31),
            ),
        ]
    assert values(
        warehouse.read(INTAKE_LINES), "cdml_seq", "cdml_chg_amt", "cdml_cur_sts"
    ) == [
        (1, Decimal("664.33"), "16"),
        (2, None, "16"),
        (3, 855, "16"),
    ]
    assert values(warehouse.read(INTAKE_PROVIDERS), "entry_no", "clpr_npi") == [
        (1, "N1"),
        (2, "N1"),
    ]
    assert values(warehouse.read(INTAKE_PATIENTS), "meme_last_name") == [
        "Quill",
        "Quill",
    ]
    assert [
        count
        for _, count in values(warehouse.read(STEP_LOG), "step_id", "rows_processed")
    ] == [2, 2, 3, 2, 2, 2]


def test_continues_sequence_and_deduplicates_submissions_across_runs(spark, warehouse):
    take_in(warehouse, submissions(spark, 1, 2), NOW, into=[STAGED_CLAIMS])
    second_run_df = take_in(
        warehouse, submissions(spark, 2, 3), datetime(2027, 1, 5), into=[STAGED_CLAIMS]
    )
    assert values(second_run_df, "submission_id", "clcl_id") == [(3, "27J0000003")]
    assert warehouse.read(STAGED_CLAIMS).count() == 3


def test_id_collision_does_not_overwrite_staged_claim(spark, warehouse):
    store(warehouse, STAGED_CLAIMS, claim("26O0000001", "7"))
    take_in(warehouse, submissions(spark, 1, 2), NOW, into=[STAGED_CLAIMS])
    assert values(warehouse.read(STAGED_CLAIMS), "clcl_id", "clcl_tot_chg") == [
        ("26O0000001", 7),
        ("26O0000002", 100),
    ]

    retried_df = take_in(warehouse, submissions(spark, 1, 2), NOW, into=[STAGED_CLAIMS])
    assert values(retried_df, "submission_id", "clcl_id") == [(1, "26O0000003")]


def test_sequence_resumes_from_max_claim_number_after_migration(
    spark, warehouse, tmp_path
):
    exported_tables = {
        CLAIMS: [claim("26S0000041"), claim("legacy")],
        STAGED_CLAIMS: [claim("26O0000007", reject_reasons=["x"])],
    }
    take_over(warehouse, write_tables(tmp_path, exported_tables), exported_tables)
    assert values(
        take_in(warehouse, submissions(spark, 1), NOW, into=[STAGED_CLAIMS]), "clcl_id"
    ) == ["26O0000042"]
    assert values(warehouse.read(REJECTS), "clcl_id", "rjct_reas") == [
        ("26O0000007", "x")
    ]
    with pytest.raises(FileExistsError, match="already has claims, staged_claims"):
        take_over(warehouse, str(tmp_path), exported_tables)


def test_cycling_sequence_flags_id_reused_in_same_month(spark):
    rows = [
        submission(n, received_at=datetime(2026, month, 1))
        for n, month in enumerate([1, 1, 1, 6, 2])
    ]
    ids_df = assign_cycling_claim_ids(
        make_df(spark, SUBMISSIONS, *rows), last_number=2, cycle=3
    ).rows
    assert values(ids_df, "submission_id", "clcl_id", "reused") == [
        (0, "26J0000003", False),
        (1, "26J0000001", False),
        (2, "26J0000002", False),
        (3, "26J0000003", True),
        (4, "26F0000001", False),
    ]


def test_cycling_sequence_wraps_and_persists_across_runs(spark, warehouse):
    def issue_ids(*submission_ids: int) -> list:
        issued_df = issue_short_claim_ids(
            warehouse, submissions(spark, *submission_ids), NOW, start_after=9_999_998
        )
        return values(issued_df, "submission_id", "seq_no", "reused")

    assert issue_ids(1, 2) == [(1, 9_999_999, False), (2, 1, False)]
    assert issue_ids(2, 3) == [(3, 2, False)]
    warehouse.publish([], {LAST_CYCLING_NUMBER: 1})
    assert issue_ids(4, 5) == [(4, 2, True), (5, 3, False)]
