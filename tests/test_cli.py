"""End-to-end CLI tests, from argument parsing to table updates."""

import shlex

import pytest

from claimloom.cli import build_parser, run
from claimloom.sources.tables import (
    CASES,
    MEMBERS,
    PROVIDERS,
    RECEIVABLES,
    STATE,
    SUBMISSIONS,
)
from claimloom.streaming.totals import INTAKE_VOLUME
from tests.builders import (
    case,
    member,
    provider,
    receivable,
    submission,
    values,
    write_file,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def command(spark):
    return lambda command_line: run(
        spark, build_parser().parse_args(shlex.split(command_line))
    )


def test_jobs_update_warehouse_and_queries_read_results(
    spark, command, tmp_path, capsys
):
    rows_by_table = {
        MEMBERS: [member(1)],
        PROVIDERS: [provider()],
        SUBMISSIONS: [submission(1)],
        RECEIVABLES: [receivable("R1", "150")],
        CASES: [case("R1", "CLOSE", "150")],
    }
    export_dir = write_tables(
        tmp_path / "export", dict.fromkeys(STATE, []) | rows_by_table
    )
    (tmp_path / "rules.json").write_text('{"write_off_limit": 200}')
    warehouse_dir = tmp_path / "books"
    time_arg = "--run-time 2026-10-01T06:00"

    command(f"take-over --warehouse {warehouse_dir} --from {export_dir}")
    command(f"adjudicate --warehouse {warehouse_dir} --input {export_dir} {time_arg}")
    assert "26O0000001" in capsys.readouterr().out
    command(
        f"write-off-debts --warehouse {warehouse_dir} {time_arg} --rules {tmp_path}/rules.json --output {tmp_path}/summary"
    )
    assert values(spark.read.parquet(f"{tmp_path}/summary"), "write_off_amt") == [150]
    command(
        f"query deduction-what-if --data {warehouse_dir} --percent 12.5 --output {tmp_path}/report"
    )
    assert values(spark.read.parquet(f"{tmp_path}/report"), "clcl_id", "would_pay") == [
        ("26O0000001", 87.5)
    ]
    command(f"show-runs --warehouse {warehouse_dir}")
    assert "write_off_debts" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        ("load-core --warehouse books", "--run-time"),
        ("load-core --warehouse books --run-time 2026-10-01T06:00Z", "without a zone"),
        ("compact-tables --warehouse books --tables claims,claim", "no table 'claim'"),
        (
            "collect-debts --warehouse books --run-time 2026-10-01 --rules absent.json",
            "absent.json",
        ),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(capsys, words, complaint):
    with pytest.raises(SystemExit):
        build_parser().parse_args(words.split())
    assert complaint in capsys.readouterr().err


def test_nested_records_can_be_queried_as_flat_views(
    spark, command, messy_dir, tmp_path
):
    command(f"take-over --warehouse {tmp_path}/books --from {messy_dir}")
    warnings_sql = "SELECT prpr_id, unnest(warnings, recursive := true) FROM providers"
    reference_queries = {
        "staged_lines": "SELECT unnest(lines) FROM staged_claims",
        "staged_providers": "SELECT unnest(s.providers) FROM staged_claims s",
        "staged_patients": "SELECT * FROM staged_claims",
        "provider_warnings": f"SELECT DISTINCT * FROM ({warnings_sql})",
        "claim_links": "SELECT * FROM receivables WHERE clcl_id IS NOT NULL",
        "case_history": "SELECT unnest(history) FROM collection_cases",
    }
    flat_counts = ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}" for view in reference_queries
    )
    nested_counts = ", ".join(
        f"(SELECT count(*) FROM ({sql})) AS {view}"
        for view, sql in reference_queries.items()
    )
    command(
        f"sql --warehouse {tmp_path}/books --statement 'SELECT {flat_counts}' --output {tmp_path}/counts"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/counts").toArrow(),
        run_sql(f"SELECT {nested_counts}", messy_dir),
    )


def test_stream_calls_flag_enables_monitors(command, warehouse, tmp_path):
    warehouse.publish([])
    write_file(
        tmp_path / "inbox/2026-10-01/submissions/calls.parquet",
        SUBMISSIONS,
        [submission(1)],
    )
    command(
        f"stream-calls --warehouse {warehouse.root} --inbox {tmp_path}/inbox --monitors"
    )
    warehouse.refresh()
    assert values(warehouse.read(INTAKE_VOLUME), "claim_count") == [1]


def test_missing_directory_exits_before_job_starts(command, tmp_path):
    with pytest.raises(SystemExit, match="there is no warehouse"):
        command(f"load-core --warehouse {tmp_path}/bokos --run-time 2026-10-01")
    with pytest.raises(SystemExit, match="fedes"):
        command(
            f"load-members --warehouse {tmp_path}/books --input {tmp_path}/fedes --run-time 2026-10-01"
        )
    assert not list(tmp_path.iterdir())
