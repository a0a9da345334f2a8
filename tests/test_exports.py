"""Tests for XML letter exports and the monthly archive."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse
from xml.etree import ElementTree

from claimloom.plans.exports import (
    get_archive_table,
    archive_tables,
    export_letters,
    letter_folder,
)
from claimloom.sources.tables import CLAIMS, LEDGER, LETTER, LETTERS
from tests.builders import (
    NOW,
    claim,
    days_ago,
    debt_key,
    make_df,
    posting,
    store,
    values,
)
from tests.comparison import assert_same_frames

# Synthetic names covering XML serialization edge cases.
EDGE_CASE_NAMES = [
    "Ash & Oak <Clinic>",
    ' "Café"  𠮷 ',
    "]]>",
    "two\nlines\r\n",
    "null",
    "0012",
    " ",
    "",
    None,
]


def test_xml_round_trip_preserves_letters(warehouse):
    letters = [
        debt_key(f"R{index}")
        | dict(
            run_time=NOW, prpr_name=name, acpr_net_amt=25, acpr_create_dt=datetime.max
        )
        for index, name in enumerate(EDGE_CASE_NAMES)
    ]
    store(warehouse, LETTERS, *letters)
    assert_same_frames(
        export_letters(warehouse, NOW), warehouse.read(LETTERS).select(*LETTER)
    )


def test_export_writes_well_formed_xml_for_one_run_without_duplicates(warehouse):
    names = {NOW: "Bell\x07 & Co\x00", days_ago(1): "Yesterday's"}
    store(
        warehouse,
        LETTERS,
        *(dict(run_time=run_time, prpr_name=name) for run_time, name in names.items()),
    )
    for _ in range(2):
        export_letters(warehouse, NOW)
    files = Path(urlparse(letter_folder(warehouse, NOW)).path).rglob("*.xml")
    assert [
        name.text
        for file in files
        for name in ElementTree.parse(file).iter("prpr_name")
    ] == ["Bell & Co"]


def test_second_export_replaces_first(warehouse):
    assert letter_folder(warehouse, NOW) is None
    for name in ("Misspelt", "Corrected"):
        store(warehouse, LETTERS, dict(run_time=NOW, prpr_name=name))
        exported_df = export_letters(warehouse, NOW)
    files = Path(urlparse(letter_folder(warehouse, NOW)).path).rglob("*.xml")
    assert [
        name.text
        for file in files
        for name in ElementTree.parse(file).iter("prpr_name")
    ] == ["Corrected"]
    assert values(exported_df, "prpr_name") == ["Corrected"]


def test_archive_overwrites_current_state_and_appends_to_ledger(spark, warehouse):
    for index, timestamp in enumerate([datetime(2026, 1, 31), None]):
        claims_df = make_df(spark, CLAIMS, claim(f"C{index}", clcl_input_dt=timestamp))
        ledger_df = make_df(
            spark,
            LEDGER,
            posting(f"R{index}", "R", "RECOVERY", acrh_create_dt=timestamp),
        )
        archive_tables(warehouse, {CLAIMS: claims_df, LEDGER: ledger_df}, NOW)
    assert values(warehouse.read(get_archive_table(CLAIMS)), "clcl_id", "month") == [
        ("C1", "none")
    ]
    assert values(
        warehouse.read(get_archive_table(LEDGER)), "acpr_ref_id", "month"
    ) == [("R0", "2026-01"), ("R1", "none")]
    assert any(
        "month=2026-01" in file
        for file in warehouse.read(get_archive_table(LEDGER)).inputFiles()
    )
