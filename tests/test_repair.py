"""Tests for correcting and reprocessing staged claims in the repair queue."""

from datetime import date

import pytest

from claimloom.plans.adjudication import adjudicate, repair_staging
from claimloom.sources import tables
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    CORRECTION_OUTCOMES,
    CORRECTIONS,
    RELEASES,
    STAGED_CLAIMS,
)
from tests.builders import (
    NOW,
    amount,
    make_df,
    line,
    member,
    provider,
    store,
    submission,
    values,
)
from tests.outages import Outage, with_write_failure

MENDED, WORSENED, UNTOUCHED, UNRELEASED, SOUND = (
    f"26O000000{number}" for number in range(1, 6)
)


def test_repair_applies_corrections_and_reprocesses_released_claims(spark, warehouse):
    store(warehouse, tables.MEMBERS, member(1))
    store(warehouse, tables.PROVIDERS, provider())
    reversed_date_lines = [line("100", date(2026, 1, 9), date(2026, 1, 5))]
    submissions = [
        *(submission(i, lines=reversed_date_lines) for i in range(1, 5)),
        submission(5),
    ]
    adjudicate(warehouse, make_df(spark, tables.SUBMISSIONS, *submissions), NOW)

    corrections = [
        dict(
            clcl_id=MENDED,
            cdml_seq=1,
            cdml_to_dt=date(2026, 3, 1),
            cdml_chg_amt=amount(70),
        ),
        dict(clcl_id=MENDED, cdml_seq=1, cdml_to_dt=date(2026, 1, 12)),
        dict(clcl_id=WORSENED, cdml_seq=1, cdml_to_dt=date(2026, 2, 1)),
        dict(clcl_id=UNRELEASED, meme_last_name="Quillon"),
        dict(clcl_id=UNTOUCHED, cdml_seq=2, diag_cd="D2"),
        dict(clcl_id=UNTOUCHED, diag_cd="D2"),
        dict(clcl_id=SOUND, cdml_seq=1, diag_cd="D2"),
        dict(cdml_seq=1),
    ]
    corrections_with_ids = [
        correction | dict(correction_id=i) for i, correction in enumerate(corrections)
    ]
    corrections_df = make_df(
        spark,
        CORRECTIONS,
        *corrections_with_ids,
        corrections_with_ids[0],
        corrections[0],
    )
    released_ids = (MENDED, MENDED, WORSENED, UNTOUCHED, SOUND, None)
    releases_df = make_df(
        spark, RELEASES, *(dict(clcl_id=clcl_id) for clcl_id in released_ids)
    )
    with pytest.raises(Outage):
        repair_staging(
            with_write_failure(warehouse, CLAIM_LINES), corrections_df, releases_df, NOW
        )
    warehouse.refresh()
    assert (
        not warehouse.holds(CORRECTION_OUTCOMES)
        and warehouse.read(STAGED_CLAIMS).count() == 4
    )

    outcomes_df = repair_staging(warehouse, corrections_df, releases_df, NOW)
    assert values(
        outcomes_df,
        "clcl_id",
        "corrected_lines",
        "outcome",
        "clcl_cur_sts",
        "lines_added",
    ) == [
        (MENDED, 1, "promoted", "01", 1),
        (WORSENED, 1, "rejected", "13", 0),
        (UNTOUCHED, 0, "kept", "15", 0),
    ]
    correction_outcomes = [
        outcome
        for _, outcome in values(
            warehouse.read(CORRECTION_OUTCOMES), "correction_id", "outcome"
        )
    ]
    assert (
        correction_outcomes
        == ["applied"] * 4 + ["no such line"] * 2 + ["no queued claim"] * 2
    )
    core_claims = values(
        warehouse.read(CLAIMS), "clcl_id", "clcl_tot_chg", "clcl_high_svc_dt"
    )
    assert core_claims == [
        (MENDED, 70, date(2026, 1, 12)),
        (SOUND, 100, date(2026, 1, 9)),
    ]
    assert values(warehouse.read(tables.REJECTS), "clcl_id") == [WORSENED]
    staged_claims = values(
        warehouse.read(STAGED_CLAIMS),
        "clcl_id",
        "meme_last_name",
        "clcl_cur_sts",
        "lines.cdml_cur_sts",
    )
    assert staged_claims == [
        (UNTOUCHED, "Quill", "15", ["15"]),
        (UNRELEASED, "Quillon", "15", ["15"]),
    ]
    submission_statuses = values(
        warehouse.read(tables.SUBMISSION_OUTCOMES), "submission_id", "clcl_cur_sts"
    )
    assert submission_statuses == [
        (1, "01"),
        (2, "13"),
        (3, "15"),
        (4, "15"),
        (5, "01"),
    ]
