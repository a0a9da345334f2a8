"""Jobs that validate claims and load them into the core tables.

``adjudicate`` runs the full pipeline for new submissions and ``clear_staging`` runs it for staged claims, each in a
single pass. The other jobs each run one stage and persist staging, so operators can inspect the result of a check
before the next one runs. ``repair_staging`` corrects and reprocesses claims that remain in staging.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from claimloom.codes import ClaimStatus
from claimloom.operators import promotion, repair, validation
from claimloom.operators.intake import line_count, provider_count, stage_claims
from claimloom.operators.rejects import (
    backfill_rejects,
    is_missing_reject_reason,
    new_rejects,
)
from claimloom.plans.audit import JobRun
from claimloom.plans.intake import LAST_CLAIM_NUMBER, issue_claim_ids
from claimloom.sources.ranges import Reach
from claimloom.sources.scratch import checkpoint, materialize
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    CORRECTION_OUTCOMES,
    MEMBERS,
    PROVIDERS,
    REJECTS,
    STAGED_CLAIMS,
    SUBMISSION_OUTCOMES,
    Table,
)
from claimloom.sources.warehouse import Change, Warehouse, append, replace

# For batches of up to this many claims, it is cheaper to prefilter the master tables before indexing them.
_SMALL_BATCH_THRESHOLD = 1000

_REJECTION_STEPS = {
    ClaimStatus.NO_MEMBER: "Reject claims without a member",
    ClaimStatus.NO_PROVIDER: "Reject claims without a provider",
    ClaimStatus.BAD_DATES: "Reject claims with bad service dates",
    ClaimStatus.BAD_TAX_ID: "Reject claims with a wrong tax id",
}


def adjudicate(
    warehouse: Warehouse, submissions: DataFrame, run_time: datetime
) -> DataFrame:
    """Validate new submissions and route them to core (accepted), the reject table (rejected) or staging (errored).

    Returns the outcome of each submission. Submissions processed by an earlier run are skipped.
    """
    with JobRun(warehouse, "adjudicate", run_time) as run:
        unprocessed = run.unanswered(submissions, SUBMISSION_OUTCOMES, "submission_id")
        staged = stage_claims(unprocessed, run_time).join(
            issue_claim_ids(run, unprocessed), "submission_id"
        )
        master_data = warehouse.read(MEMBERS), warehouse.read(PROVIDERS)
        if (
            run.marks[LAST_CLAIM_NUMBER] - warehouse.mark(LAST_CLAIM_NUMBER, 0)
            <= _SMALL_BATCH_THRESHOLD
        ):
            master_data = validation.prefilter_masters(submissions, *master_data)
        validated = checkpoint(
            _run_final_validation(
                validation.validate(staged, *master_data, "submission_id")
            )
        )

        outcomes = promotion.submission_outcomes(
            validated.withColumn("clcl_cur_sts", promotion.adjudicated_status())
        )
        run.step(
            "Take in and answer the submissions", append(SUBMISSION_OUTCOMES, outcomes)
        )
        run.tally(validated, _rejection_counts())
        _load_core(run, validated, keep=append)
    return run.written(SUBMISSION_OUTCOMES)


def clear_staging(warehouse: Warehouse, run_time: datetime) -> None:
    """Run all remaining checks on the staged claims and load core, without writing staging between checks."""
    with JobRun(warehouse, "clear_staging", run_time) as run:
        prevalidated = backfill_rejects(
            _validate_staged(warehouse, warehouse.read(STAGED_CLAIMS))
        )
        validated = checkpoint(_run_final_validation(prevalidated))
        run.tally(validated, _rejection_counts())
        _load_core(run, validated, keep=replace)
        _update_responses(run, validated)


def match_members(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Match the patients of staged claims to members. Returns the claims that were checked."""
    return _run_check_job(
        warehouse, run_time, validation.MEMBER, validation.match_members, MEMBERS
    )


def match_providers(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Match staged claims to providers. Returns the claims that were checked."""
    return _run_check_job(
        warehouse, run_time, validation.PROVIDER, validation.match_providers, PROVIDERS
    )


def check_service_dates(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Validate the service dates of staged claims. Returns the claims that were checked."""
    return _run_check_job(
        warehouse, run_time, validation.SERVICE_DATES, validation.check_service_dates
    )


def check_tax_ids(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Validate the tax IDs of staged claims. Returns the claims that were checked."""
    return _run_check_job(
        warehouse, run_time, validation.TAX_ID, validation.check_tax_ids, PROVIDERS
    )


def check_staging(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Run all four checks in one pass over staging. Returns the new reject records, including backfilled ones."""
    with JobRun(warehouse, "check_staging", run_time) as run:
        validated = _validate_staged(
            warehouse,
            warehouse.read(STAGED_CLAIMS).withColumn(
                "unfiled", is_missing_reject_reason()
            ),
        )
        stored = run.store(replace(STAGED_CLAIMS, backfill_rejects(validated)))
        run.tally(
            stored,
            {
                "Store the matched and the rejected claims": count_if(
                    expr("changed OR unfiled")
                )
            },
        )
        run.tally(stored, _rejection_counts())
        _file_rejects(run, stored)
    return run.written(REJECTS)


def load_core(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Run final validation, load accepted claims into core and purge staging. Returns each claim's outcome."""
    with JobRun(warehouse, "load_core", run_time) as run:
        validated = backfill_rejects(
            _run_final_validation(warehouse.read(STAGED_CLAIMS))
        )
        existing_claims = _load_core(run, validated, keep=replace)
        _update_responses(run, validated)
    return promotion.promotion_outcomes(
        validated, existing_claims, run.written(CLAIM_LINES)
    )


def load_core_lines(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Load only the missing lines of accepted claims into core. Returns the full line table with an ``added`` flag."""
    with JobRun(warehouse, "load_core_lines", run_time) as run:
        existing_lines = warehouse.read(CLAIM_LINES)
        _add_lines(
            run, _run_final_validation(warehouse.read(STAGED_CLAIMS)), existing_lines
        )
    added_lines = run.written(CLAIM_LINES).withColumn("added", lit(True))
    return existing_lines.withColumn("added", lit(False)).unionByName(added_lines)


def resume_staging(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Finish processing staged claims, persisting staging after each check. Safe to interrupt and restart.

    Returns the outcomes of ``load_core``; ``newly_rejected`` flags the claims rejected during this call.
    """
    was_submitted = col("clcl_cur_sts").eqNullSafe(ClaimStatus.SUBMITTED)
    initial_status = warehouse.read(STAGED_CLAIMS).select(
        "clcl_id", was_submitted.alias("was_submitted")
    )
    for check_job in (
        match_members,
        match_providers,
        check_service_dates,
        check_tax_ids,
    ):
        check_job(warehouse, run_time)
    outcomes = load_core(warehouse, run_time).join(initial_status, "clcl_id")
    return outcomes.withColumn(
        "newly_rejected", col("was_submitted") & (col("outcome") == "rejected")
    )


def repair_staging(
    warehouse: Warehouse,
    corrections: DataFrame,
    releases: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Apply manual corrections to claims left in staging by the core load, and reprocess the released ones.

    A released claim has its totals recalculated, is fully revalidated, and is then loaded, rejected or requeued.
    A corrected claim that is not released stays in staging with its corrections. Each correction gets one outcome in
    ``correction_outcomes``. Returns the released claims in the ``load_core`` format, plus ``corrected_lines``.
    """
    with JobRun(warehouse, "repair_staging", run_time) as run:
        corrections = repair.clean_corrections(
            run.unanswered(corrections, CORRECTION_OUTCOMES, "correction_id")
        )
        requested = materialize(repair.get_claims_to_repair(corrections, releases))
        staged = warehouse.read(STAGED_CLAIMS, Reach(requested, "clcl_id"))
        queued = materialize(
            staged.filter(repair.is_queued()).join(requested, "clcl_id")
        )
        outcomes_change = append(
            CORRECTION_OUTCOMES, repair.screen_corrections(corrections, queued)
        )
        outcomes = run.step_and_read("Answer the corrections", outcomes_change)
        run.tally(
            outcomes,
            {"Report corrections that address nothing": count_if(~repair.is_applied())},
        )
        unmatched = requested.join(queued, "clcl_id", "left_anti")
        run.tally(
            unmatched,
            {"Pass over releases of claims that are not queued": count_if("released")},
        )

        corrected = checkpoint(repair.apply_corrections(queued, outcomes))
        run.tally(
            corrected,
            {
                "Correct lines": F.sum("corrected_lines"),
                "Release claims": count_if("released"),
            },
        )
        released = repair.release_claims(corrected.filter("released"))
        validated = checkpoint(
            _run_final_validation(
                backfill_rejects(_validate_staged(warehouse, released))
            )
        )
        run.tally(validated, _rejection_counts())
        unreleased = corrected.filter("NOT released").select(*STAGED_CLAIMS.columns)
        existing = _load_core(
            run,
            validated,
            lambda table, df: warehouse.update(table, df.union(unreleased), queued),
        )
        _update_responses(run, validated)
    return promotion.promotion_outcomes(validated, existing, run.written(CLAIM_LINES))


def _validate_staged(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    return validation.validate_stored(
        staged, warehouse.read(MEMBERS), warehouse.read(PROVIDERS)
    )


def _run_final_validation(staged: DataFrame) -> DataFrame:
    """Count child records before final validation rewrites them, so logging the counts does not need to read them."""
    with_counts = staged.withColumns(
        {"line_count": line_count(), "provider_count": provider_count()}
    )
    return validation.final_validation(with_counts)


def _run_check_job(
    warehouse: Warehouse,
    run_time: datetime,
    check: validation.Check,
    func: Callable[..., DataFrame],
    *masters: Table,
) -> DataFrame:
    """Run a single check as a job and return the claims that were queued for it."""
    with JobRun(warehouse, func.__name__, run_time) as run:
        staged = warehouse.read(STAGED_CLAIMS)
        validated = func(staged, *map(warehouse.read, masters))
        stored = run.store(
            replace(
                STAGED_CLAIMS, validated, staged.filter(f"({check.queue}) IS NOT TRUE")
            )
        )
        counts = {
            "Check the claims that are ready for it": count("*"),
            _REJECTION_STEPS[check.status]: count_if("failed"),
            "Reject their lines": F.sum("lines_marked"),
        }
        run.tally(stored, counts)
        _file_rejects(run, stored)
    return stored


def _load_core(
    run: JobRun, validated: DataFrame, keep: Callable[[Table, DataFrame], Change]
) -> DataFrame:
    """Load accepted claims, write rejects and purge staging. ``keep`` builds the staging write for remaining claims.

    Returns the core headers from before the load, including at least those whose ID matches an accepted claim.
    """
    accepted_ids = Reach(validated.filter(promotion.is_accepted()), "clcl_id")
    existing_claims, existing_lines = (
        run.warehouse.read(table, accepted_ids) for table in (CLAIMS, CLAIM_LINES)
    )
    error_counts = {
        "Error out incomplete claims": count_if("incomplete"),
        "Error out the lines of errored claims": _sum_if(
            col("clcl_cur_sts") == ClaimStatus.ERRORED, "line_count"
        ),
    }
    run.tally(validated, error_counts)
    _file_rejects(run, validated)
    run.step(
        "Add headers to core",
        append(CLAIMS, promotion.promote_claims(validated, existing_claims)),
    )
    _add_lines(run, validated, existing_lines)
    should_purge = promotion.leaves_staging()
    purge_counts = {
        "Purge provider entries from staging": _sum_if(should_purge, "provider_count"),
        "Purge patients from staging": count_if(should_purge),
        "Purge lines from staging": _sum_if(should_purge, "line_count"),
        "Purge headers from staging": count_if(should_purge),
    }
    run.tally(
        validated, purge_counts, keep(STAGED_CLAIMS, promotion.purge_staging(validated))
    )
    return existing_claims


def _update_responses(run: JobRun, validated: DataFrame) -> None:
    """Update the open submission outcomes of staged claims with their adjudicated status."""
    if run.warehouse.holds(SUBMISSION_OUTCOMES):
        pending = run.warehouse.read_open(SUBMISSION_OUTCOMES).select(
            "submission_id", "clcl_id"
        )
        adjudicated = validated.join(pending, "clcl_id").withColumn(
            "clcl_cur_sts", promotion.adjudicated_status()
        )
        change = run.warehouse.update(
            SUBMISSION_OUTCOMES,
            promotion.submission_outcomes(adjudicated),
            keys=validated,
        )
        run.step("Update the answers to the submissions", change)


def _add_lines(run: JobRun, validated: DataFrame, existing_lines: DataFrame) -> None:
    run.step(
        "Add lines to core",
        append(CLAIM_LINES, promotion.promote_lines(validated, existing_lines)),
    )


def _file_rejects(run: JobRun, validated: DataFrame) -> None:
    run.step("File rejects", append(REJECTS, new_rejects(validated, run.run_time)))


def _rejection_counts() -> dict[str, Column]:
    failed_status = when(col("failed"), col("clcl_cur_sts"))
    return {
        step: count_if(failed_status == status)
        for status, step in _REJECTION_STEPS.items()
    }


def _sum_if(condition: Column, column_name: str) -> Column:
    return F.sum(when(condition, col(column_name)))
