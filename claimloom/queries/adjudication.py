"""Adjudication queries: intake, validation and the core load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.intake import line_count, provider_count
from claimloom.operators.rejects import reject_reason
from claimloom.plans import adjudication as jobs
from claimloom.plans.intake import issue_short_claim_ids, take_in
from claimloom.queries.trial import RUN_TIME, create_trial_warehouse
from claimloom.reports import adjudication as reports
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    INTAKE_LINES,
    INTAKE_PATIENTS,
    INTAKE_PROVIDERS,
    MEMBERS,
    PATIENT,
    PROVIDERS,
    STAGED_CLAIMS,
    SUBMISSIONS,
    Table,
)
from claimloom.sources.warehouse import open_table, open_tables

# Default position of the cyclic sequence: a hundred numbers before it wraps around.
LAST_ISSUED_NUMBER = 9_999_900


def claim_intake(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the submissions into an empty staging zone, and return each claim's header, patient and totals."""
    staged = take_in(
        create_trial_warehouse(spark, data_dir),
        open_table(spark, data_dir, SUBMISSIONS),
        run_time,
    )
    return staged.select(
        *("submission_id", "clcl_id", "clcl_cur_sts", "clcl_input_dt"),
        *("clcl_sub_type", "clcl_ntwk_ind", "clcl_pa_acct_no", *PATIENT),
        *("clcl_tot_chg", "clcl_low_svc_dt", "clcl_high_svc_dt"),
        line_count().alias("line_count"),
        provider_count().alias("provider_count"),
    )


def intake_lines(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the submissions, and return their numbered service lines."""
    return _read_after_intake(spark, data_dir, run_time, INTAKE_LINES)


def intake_providers(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the submissions, and return their provider records."""
    return _read_after_intake(spark, data_dir, run_time, INTAKE_PROVIDERS)


def intake_patients(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the submissions, and return their patient records."""
    return _read_after_intake(spark, data_dir, run_time, INTAKE_PATIENTS)


def claim_number_sequence(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    last_number: int = LAST_ISSUED_NUMBER,
) -> DataFrame:
    """Generate ten-character claim ids from the cyclic sequence, and flag reused ids."""
    submissions = open_table(spark, data_dir, SUBMISSIONS)
    return issue_short_claim_ids(
        create_trial_warehouse(spark, data_dir), submissions, run_time, last_number
    )


def member_match(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Match staged claims to members, and return the result for each claim that was pending a match."""
    checked = jobs.match_members(
        create_trial_warehouse(spark, data_dir, STAGED_CLAIMS, MEMBERS), run_time
    )
    return _select_match_results(checked, "candidates", "meme_ck", "meme_id")


def provider_match(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Match staged claims to providers, and return the result for each claim that was pending a match."""
    checked = jobs.match_providers(
        create_trial_warehouse(spark, data_dir, STAGED_CLAIMS, PROVIDERS), run_time
    )
    return _select_match_results(
        checked, "billing_hits", "servicing_hits", "prpr_id", "matched_role"
    )


def service_date_validation(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Validate the service dates of staged claims, and return the result for each matched claim."""
    return _select_validation_results(
        jobs.check_service_dates(
            create_trial_warehouse(spark, data_dir, STAGED_CLAIMS), run_time
        )
    )


def tax_id_validation(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Validate the tax ids of staged claims, and return the result for each matched claim."""
    return _select_validation_results(
        jobs.check_tax_ids(
            create_trial_warehouse(spark, data_dir, STAGED_CLAIMS, PROVIDERS), run_time
        )
    )


def reject_register(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all four checks on staged claims, and return the rows added to the reject table."""
    return jobs.check_staging(
        create_trial_warehouse(spark, data_dir, STAGED_CLAIMS, MEMBERS, PROVIDERS),
        run_time,
    )


def stage_to_core(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load staging into core as is, and return the outcome of each staged claim."""
    outcomes = jobs.load_core(
        create_trial_warehouse(spark, data_dir, STAGED_CLAIMS, CLAIMS, CLAIM_LINES),
        run_time,
    )
    return outcomes.select(
        "clcl_id", "outcome", "clcl_cur_sts", "lines_added", "reject_added"
    )


def staging_leftovers(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load staging into core, and return the claims that remain in staging, each with the problem to fix."""
    return reports.staging_leftovers(
        _read_after_core_load(spark, data_dir, run_time, STAGED_CLAIMS)
    )


def core_claim_promotion(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load staging into core, and return the full core claims table."""
    return _read_after_core_load(spark, data_dir, run_time, CLAIMS)


def core_line_promotion(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the lines of accepted staged claims into core, and return the full claim lines table."""
    return jobs.load_core_lines(
        create_trial_warehouse(spark, data_dir, STAGED_CLAIMS, CLAIM_LINES), run_time
    )


def staging_resume(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the remaining checks on a partially processed staging zone, load core, and return each claim's outcome."""
    warehouse = create_trial_warehouse(
        spark, data_dir, STAGED_CLAIMS, MEMBERS, PROVIDERS, CLAIMS, CLAIM_LINES
    )
    return jobs.resume_staging(warehouse, run_time).select(
        "clcl_id",
        "outcome",
        "clcl_cur_sts",
        "lines_added",
        "meme_ck",
        "meme_id",
        "prpr_id",
        "newly_rejected",
    )


def claim_adjudication(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest, validate and load the submissions into core, and return the outcome of each.

    Core, rejects and staging start empty. With an ``output_dir`` they are persisted there, and later calls add to them.
    """
    warehouse = create_trial_warehouse(
        spark, data_dir, MEMBERS, PROVIDERS, output_dir=output_dir
    )
    return jobs.adjudicate(
        warehouse, open_table(spark, data_dir, SUBMISSIONS), run_time
    )


def adjudication_status_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return claim counts and total charges by final status for an adjudication dry run."""
    return reports.adjudication_status_summary(
        _run_trial_adjudication(spark, data_dir, run_time)
    )


def provider_reject_scorecard(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count accepted claims and failures of each check per billing NPI for an adjudication dry run."""
    return reports.provider_reject_scorecard(
        _run_trial_adjudication(spark, data_dir, run_time)
    )


def staging_backlog_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return staged claim counts and total charges by pending step and age."""
    return reports.staging_backlog(open_table(spark, data_dir, STAGED_CLAIMS), run_time)


def _read_after_intake(
    spark: SparkSession, data_dir: str, run_time: datetime, table: Table
) -> DataFrame:
    warehouse = create_trial_warehouse(spark, data_dir)
    take_in(warehouse, open_table(spark, data_dir, SUBMISSIONS), run_time, into=[table])
    return warehouse.read(table)


def _read_after_core_load(
    spark: SparkSession, data_dir: str, run_time: datetime, table: Table
) -> DataFrame:
    warehouse = create_trial_warehouse(
        spark, data_dir, STAGED_CLAIMS, CLAIMS, CLAIM_LINES
    )
    jobs.load_core(warehouse, run_time)
    return warehouse.read(table)


def _run_trial_adjudication(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    return reports.dry_run_adjudication(
        *open_tables(spark, data_dir, SUBMISSIONS, MEMBERS, PROVIDERS), run_time
    )


def _select_match_results(checked: DataFrame, *match_columns: str) -> DataFrame:
    return checked.select(
        "clcl_id", *match_columns, "clcl_cur_sts", reject_reason().alias("rjct_reas")
    )


def _select_validation_results(checked: DataFrame) -> DataFrame:
    return checked.select(
        "clcl_id",
        "clcl_cur_sts",
        reject_reason().alias("rjct_reas"),
        "lines_marked",
        "reject_added",
    )
