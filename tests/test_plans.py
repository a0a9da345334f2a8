"""Tests for the physical plans of the highest-volume queries."""

import io
import re
from contextlib import redirect_stdout

import pytest

from claimloom.operators import collection, payment, validation
from claimloom.operators.intake import stage_claims
from claimloom.plans.maintenance import take_over
from claimloom.queries.adjudication import adjudication_status_summary
from claimloom.queries.receivables import top_debtors_by_state
from claimloom.sources import tables
from claimloom.sources.files import read_table
from claimloom.sources.warehouse import overwrite_partitions
from tests.builders import NOW

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def read(spark, sample_dir):
    return lambda table: read_table(spark, sample_dir, table)


@pytest.fixture
def plan_of(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df) -> str:
        with redirect_stdout(io.StringIO()) as stdout:
            df.explain()
        plan = stdout.getvalue()
        assert not re.search("Python|Cartesian|NestedLoop", plan)
        return plan

    return explain


def find_file_scans(plan: str, table: tables.Table) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table.name}.parquet" in line
    ]


def test_validation_scans_claim_lines_once(read, plan_of):
    staged_df = stage_claims(read(tables.SUBMISSIONS), NOW)
    plan = plan_of(
        validation.validate(
            staged_df, read(tables.MEMBERS), read(tables.PROVIDERS), "submission_id"
        )
    )
    assert sorted(
        "lines:array" in scan for scan in find_file_scans(plan, tables.SUBMISSIONS)
    ) == [False, True]
    assert "SinglePartition" not in plan and "Broadcast" not in plan


def test_service_date_check_pushes_down_status_filter_and_avoids_shuffle(read, plan_of):
    plan = plan_of(validation.check_service_dates(read(tables.STAGED_CLAIMS)))
    assert "EqualTo(clcl_cur_sts,16)" in plan and "Exchange" not in plan


def test_status_summary_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(adjudication_status_summary(spark, sample_dir))
    assert not re.search("clcl_pa_acct_no|meme_phone|prpr_add1", plan)


def test_payment_scans_only_open_partition_of_claim_lines(
    warehouse, sample_dir, read, plan_of
):
    take_over(
        warehouse, sample_dir, [tables.STAGED_CLAIMS, tables.CLAIMS, tables.CLAIM_LINES]
    )
    orders_df = payment.screen_payments(
        payment.clean_requests(read(tables.PAYMENT_REQUESTS)), read(tables.CLAIMS)
    )
    open_lines_df = warehouse.read_open(tables.CLAIM_LINES)
    all_lines_df = read(tables.CLAIM_LINES)
    assert re.search(
        r"claim_lines.*PartitionFilters: \[[^]]*state#\d+ = open",
        plan_of(open_lines_df),
    )
    assert open_lines_df.count() < all_lines_df.count() / 3
    assert (
        payment.price_lines(open_lines_df, orders_df).count()
        == payment.price_lines(all_lines_df, orders_df).count()
    )


def test_scan_count_and_version_file_size_stay_constant_after_fifty_batches(
    spark, warehouse, tmp_path, plan_of
):
    table = tables.Table(
        "numbers",
        dict(id=tables.LONG),
        partition=tables.partition_by_state("id % 2 = 1"),
    )
    for batch in range(50):
        warehouse.publish(
            [
                warehouse.write(
                    overwrite_partitions(
                        table,
                        [tables.OPEN],
                        spark.range(2 * batch, 2 * batch + 2, 1, 1),
                    )
                )
            ]
        )
    plan = plan_of(warehouse.read(table))
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Window|Join", plan)
    assert sorted(row.id for row in warehouse.read(table).collect()) == [
        *range(0, 100, 2),
        99,
    ]
    version_files = sorted((tmp_path / "warehouse" / "_versions").glob("*.json"))
    assert version_files[49].stat().st_size == version_files[9].stat().st_size


def test_month_of_collection_runs_adds_no_shuffles_to_worklist_plan(read, plan_of):
    cases_df = read(tables.CASES)
    receivables_df = read(tables.RECEIVABLES)
    worklist_df = collection.with_receivables(
        cases_df.filter(collection.is_live()), receivables_df
    )
    worklist_df = collection.add_new_debts(
        worklist_df, collection.eligible_receivables(receivables_df), cases_df
    )
    worklist_df = collection.flag_holds(worklist_df, read(tables.LEDGER))
    worklist_df = collection.classify_providers(
        worklist_df, read(tables.CLAIMS), read(tables.PROVIDERS)
    )
    processed_df = collection.process_cases(
        worklist_df, collection.RunPeriod(NOW, runs=30)
    )
    assert plan_of(processed_df).count("Exchange") == plan_of(worklist_df).count(
        "Exchange"
    )


def test_top_debtors_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(top_debtors_by_state(spark, sample_dir))
    )
