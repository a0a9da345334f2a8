"""End-to-end tests for the daily pipeline."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimloom.plans.intake import LAST_CLAIM_NUMBER
from claimloom.plans.lifecycle import process_day
from claimloom.plans.maintenance import take_over
from claimloom.queries.adjudication_sql import CLAIM_ADJUDICATION
from claimloom.queries.operations import claim_lifecycle
from claimloom.queries.operations_sql import CLAIM_LIFECYCLE
from claimloom.reports.quality import ledger_reconciliation
from claimloom.sources.tables import (
    ERROR_LOG,
    LEDGER,
    LETTERS,
    RECEIVABLE_KEY,
    RECEIVABLES,
    STEP_LOG,
    SUBMISSION_OUTCOMES,
)
from claimloom.sources.warehouse import Warehouse
from tests.builders import NOW, values
from tests.comparison import assert_same_frames, assert_same_rows, run_sql
from tests.outages import Outage, with_write_failure


def find_ledger_discrepancies(warehouse: Warehouse, orphans_df: DataFrame) -> DataFrame:
    discrepancies_df = ledger_reconciliation(
        warehouse.read(RECEIVABLES), warehouse.read(LEDGER).exceptAll(orphans_df)
    )
    return discrepancies_df.select(
        *RECEIVABLE_KEY, "recovered_gap", "written_off_gap", "balance_gap"
    )


def test_interrupted_pipeline_resumes_from_first_unfinished_job(
    spark, messy_dir, tmp_path, many_tasks
):
    before_run = Warehouse(spark, str(tmp_path))
    take_over(before_run, messy_dir)
    before_run.publish([], {LAST_CLAIM_NUMBER: 0})
    with pytest.raises(Outage):
        process_day(with_write_failure(before_run, LETTERS), messy_dir, NOW)

    lifecycle_df = claim_lifecycle(spark, messy_dir, NOW, output_dir=str(tmp_path))
    assert_same_rows(lifecycle_df.toArrow(), run_sql(CLAIM_LIFECYCLE, messy_dir))

    after_run = Warehouse(spark, str(tmp_path))
    completed_df = (
        after_run.read(STEP_LOG)
        .filter(col("status") == "C")
        .select("run_id", "job_name")
        .distinct()
    )
    assert values(completed_df, "run_id", "job_name") == [
        (1, "take_in"),
        (2, "clear_staging"),
        (3, "pay_claims"),
        (4, "post_recoveries"),
        (6, "collect_debts"),
        (7, "write_off_debts"),
    ]

    # The run must change the ledger and the balances by the same amounts. Exclude pre-existing orphan postings:
    # the run did not cause them, even if it created a receivable with the same key.
    orphans_df = before_run.read(LEDGER).join(
        before_run.read(RECEIVABLES), list(RECEIVABLE_KEY), "left_anti"
    )
    assert_same_frames(
        find_ledger_discrepancies(after_run, orphans_df),
        find_ledger_discrepancies(before_run, orphans_df),
    )

    new_claims_sql = (
        f"SELECT * FROM ({CLAIM_ADJUDICATION}) ANTI JOIN staged_claims USING (clcl_id)"
    )
    assert_same_rows(
        after_run.read(SUBMISSION_OUTCOMES).toArrow(),
        run_sql(new_claims_sql, messy_dir),
    )


def test_missing_input_is_logged(warehouse, tmp_path):
    with pytest.raises(AnalysisException, match="submissions"):
        process_day(warehouse, str(tmp_path), NOW)
    assert values(warehouse.read(STEP_LOG), "run_id", "job_name", "status") == [
        (1, "process_day", "E")
    ]
    assert values(warehouse.read(ERROR_LOG), "run_id") == [1]
