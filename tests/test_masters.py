"""Tests for loading feeds into the member and provider master tables and for fuzzy name matching."""

from datetime import date
from functools import cache
from random import Random

import pytest

from claimloom.plans.masters import (
    load_members,
    load_providers,
    refresh_providers,
    stage_feeds,
    upsert_members,
)
from claimloom.reports.masters import member_match_suggestions
from claimloom.sources.feeds import PERSON, read_feed_files
from claimloom.sources.tables import MEMBERS, PROVIDERS, QUARANTINE, SUBMISSIONS
from tests.builders import NOW, make_df, member, provider, store, submission, values

# Synthetic feed files with some intentionally malformed lines.
FILES = {
    "person/a.csv": [
        "9,Ada,Quill,a@example.org,Bea,5/17/80",
        "3,Bo,Reed,,,1961-02-29",
        "x7,Cy,Moss,,,",
        "4,too,few",
    ],
    "person/b.csv": ["9,Ada,Stone,,,1980-05-17", ",No,Id,,,"],
    "employee/a.csv": [
        "1,N1,1960-02-29,ab12cd34",
        "2,N2,someday,",
        "3,N3,1970-01-01,ffff0000",
    ],
    "contact/a.csv": ["1,Old,Name", "1,Eve,Marsh", "2,,Solo", "3,No,Address"],
    "entity_address/a.csv": ["1,20", "1,10", "2,10", "2,10"],
    "address/a.csv": ["10,1 Main St,,Bend,5", "20,2 Bay Rd,Rear,Sydney,6"],
    "state/a.csv": ["5,OR,US,0a0b0c0d", "6,NSW,AU,1a1b1c1d"],
    "memo/a.csv": ["hello"],
}


@pytest.fixture(scope="module")
def feed_lines(spark, tmp_path_factory):
    feed_dir = tmp_path_factory.mktemp("feeds")
    for name, lines in FILES.items():
        (feed_dir / name).parent.mkdir(exist_ok=True)
        (feed_dir / name).write_text("\n".join(["header", *lines, ""]), newline="\r\n")
    return read_feed_files(spark, str(feed_dir)).checkpoint()


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "person").mkdir()
    for name, count in (("a", 500), ("b", 3), ("c", 200)):
        (tmp_path / "person" / f"{name}.csv").write_text(
            "".join(f"{name}{i + 1}\n" for i in range(count))
        )
    lines = read_feed_files(spark, str(tmp_path)).collect()
    assert len(lines) == 703
    assert all(
        (line.feed, line.raw_line)
        == ("person", f"{'abc'[line.file_id - 1]}{line.line_no}")
        for line in lines
    )


def test_each_line_is_staged_or_quarantined_exactly_once(warehouse, feed_lines):
    for _ in range(2):
        stage_feeds(warehouse, feed_lines, NOW)
    assert values(warehouse.read(QUARANTINE), "problem", "line_no", "raw_line") == [
        ("bad id", 4, "x7,Cy,Moss,,,\r"),
        ("field count", 5, "4,too,few\r"),
        ("unknown feed", 2, "hello\r"),
    ]
    assert values(warehouse.read(PERSON.table), "id") == [None, 3, 9, 9]


def test_member_ids_are_assigned_in_roster_id_order(warehouse, feed_lines):
    members_df = load_members(warehouse, feed_lines, NOW)
    assert values(
        members_df, "meme_id", "meme_ck", "last_name", "mid_init", "birth_dt"
    ) == [
        (50001, None, "Id", None, None),
        (50002, 3, "Reed", None, None),
        (50003, 9, "Quill", "B", date(1980, 5, 17)),
        (50004, 9, "Stone", None, date(1980, 5, 17)),
    ]


def test_member_upsert_preserves_ids_and_is_idempotent(warehouse, feed_lines):
    store(
        warehouse,
        MEMBERS,
        member(70_000, meme_ck=9, meme_phone="(555) 555-0100"),
        member(60_000),
    )
    first_run_df = upsert_members(warehouse, feed_lines, NOW)
    assert values(first_run_df, "meme_id", "last_name", "action") == [
        (60_000, "Quill", "unchanged"),
        (70_000, "Stone", "updated"),
        (70_001, "Reed", "inserted"),
    ]
    assert values(first_run_df.filter("meme_id = 70000"), "meme_phone") == [
        "(555) 555-0100"
    ]

    second_run_df = upsert_members(warehouse, feed_lines, NOW)
    assert values(second_run_df, "action") == ["unchanged"] * 3
    assert values(warehouse.read(MEMBERS), *MEMBERS.columns) == values(
        first_run_df, *MEMBERS.columns
    )


def test_provider_load_and_refresh_derive_different_names_and_tax_ids(
    warehouse, feed_lines
):
    assert values(
        load_providers(warehouse, feed_lines, NOW),
        "prpr_id",
        "prpr_name",
        "mctn_id",
        "prpr_term_dt",
    ) == [
        ("P102600101", "Eve Marsh", "OR10260A0B", date(2025, 2, 28)),
        ("P102600102", "Eve Marsh", "NS10261A1B", date(2025, 2, 28)),
        ("P102600103", " Solo", "OR10260A0B", None),
    ]
    store(warehouse, PROVIDERS, provider("P-old"))
    assert values(
        refresh_providers(warehouse, feed_lines, NOW), "prpr_id", "prpr_name", "mctn_id"
    ) == [
        ("P102600101", "Eve Marsh", "OR1026AB12"),
        ("P102600102", "Eve Marsh", "NSW1026AB12"),
        ("P102600103", None, "OR1026"),
    ]


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize(
    ("letters", "longest"), [("AÉN𠮷", 4), ("AB", 9)], ids=["short names", "long names"]
)
def test_member_suggestions_match_brute_force(spark, letters, longest):
    rng = Random(8)

    def random_name() -> str:
        return "".join(rng.choices(letters, k=rng.randint(1, longest)))

    members = [
        member(rng.randrange(120), random_name(), random_name()) for _ in range(150)
    ]
    patients = [
        submission(i, meme_first_name=random_name(), meme_last_name=random_name())
        for i in range(150)
    ]
    expected = []
    for patient in patients:
        distances = [
            (
                sum(
                    edits(patient[f"meme_{field}"], row[field])
                    for field in ("first_name", "last_name")
                ),
                row["meme_id"],
            )
            for row in members
        ]
        min_distance, meme_id = min(distances)
        if min_distance in (1, 2):
            tied_ids = {
                candidate_id
                for distance, candidate_id in distances
                if distance == min_distance
            }
            expected.append(
                (patient["submission_id"], meme_id, min_distance, len(tied_ids))
            )

    submissions_df = make_df(spark, SUBMISSIONS, *patients)
    actual_df = member_match_suggestions(
        submissions_df, make_df(spark, MEMBERS, *members)
    )
    assert len(expected) > 50
    assert values(actual_df, *actual_df.columns) == expected
