"""Tests for running the operators from the command line."""

import pytest

from claimloom.llm.__main__ import OPERATORS, main
from claimloom.llm.secrets import read_ledger
from tests.llm.corpus import write_documents


def test_help_lists_all_operators(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__.replace("_", "-") in help_text for query in OPERATORS)


def test_rescan_reuses_findings_from_ledger(spark, tmp_path):
    # The password is a dummy test value.
    data_dir = write_documents(tmp_path, [(1, "password=madeup1"), (2, None)])
    ledger_path = str(tmp_path / "ledger")
    for output_path in (str(tmp_path / "first"), str(tmp_path / "second")):
        main(
            [
                "secret-findings",
                "--data",
                data_dir,
                "--output",
                output_path,
                "--ledger",
                ledger_path,
            ]
        )
        assert {
            row.doc_id: row.spans for row in spark.read.parquet(output_path).collect()
        } == {1: "assign:0:16", 2: ""}
        assert read_ledger(spark, ledger_path).count() == 2
