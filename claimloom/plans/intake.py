"""Jobs that ingest submitted claims and assign claim IDs."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from claimloom.operators import intake
from claimloom.operators.promotion import submission_outcomes
from claimloom.plans.audit import JobRun
from claimloom.sources.ranges import Reach
from claimloom.sources.scratch import checkpoint
from claimloom.sources.tables import (
    INTAKE_HEADERS,
    INTAKE_LINES,
    INTAKE_PATIENTS,
    INTAKE_PROVIDERS,
    SHORT_CLAIM_IDS,
    STAGED_CLAIMS,
    SUBMISSION_OUTCOMES,
    Table,
)
from claimloom.sources.warehouse import Warehouse, append

LAST_CLAIM_NUMBER = "last_claim_number"
LAST_CYCLING_NUMBER = "last_cycling_claim_number"

# Per flat table: the step description, and the transform that derives its rows from claims with assigned IDs.
_FLAT_TABLES = {
    INTAKE_HEADERS: ("Write the headers with their totals", lambda claims: claims),
    INTAKE_LINES: (
        "Write the numbered lines",
        lambda claims: intake.staged_lines(claims, "submission_id"),
    ),
    INTAKE_PROVIDERS: (
        "Write the providers",
        lambda claims: intake.staged_provider_entries(claims, "submission_id"),
    ),
    INTAKE_PATIENTS: ("Write the patients", lambda claims: claims),
}
INTAKE_TABLES = (STAGED_CLAIMS, *_FLAT_TABLES)


def take_in(
    warehouse: Warehouse,
    submissions: DataFrame,
    run_time: datetime,
    into: Collection[Table] = INTAKE_TABLES,
) -> DataFrame:
    """Assign claim IDs to new submissions and stage them. Returns the claims.

    Validation reads ``STAGED_CLAIMS``; four flat tables expose the same claims for plain SQL queries. ``into`` selects
    which of the five to write. Submissions processed by an earlier run are skipped. A submission whose new ID already
    exists in staging is skipped without an outcome, so it gets another ID when it is redelivered.
    """
    with JobRun(warehouse, "take_in", run_time) as run:
        unprocessed = run.unanswered(submissions, SUBMISSION_OUTCOMES, "submission_id")
        claims = intake.stage_claims(unprocessed, run_time).join(
            issue_claim_ids(run, unprocessed), "submission_id"
        )
        # The staged rows contain everything the flat tables need, so derive those tables from the staged files.
        if STAGED_CLAIMS in into:
            claims = run.step_and_read(
                "Add the claims to staging", append(STAGED_CLAIMS, claims)
            )
        else:
            claims = checkpoint(claims)
        for table in (table for table in into if table is not STAGED_CLAIMS):
            description, transform = _FLAT_TABLES[table]
            run.step(
                description, append(table, transform(claims).select(*table.columns))
            )
        run.step(
            "Answer the submissions",
            append(SUBMISSION_OUTCOMES, submission_outcomes(claims)),
        )
    return claims


def issue_claim_ids(run: JobRun, submissions: DataFrame) -> DataFrame:
    """Allocate the next claim IDs, keyed by ``submission_id``. The sequence only advances if the run commits."""
    warehouse = run.warehouse
    last_seq = warehouse.mark(LAST_CLAIM_NUMBER, 0)
    ids, count = intake.assign_claim_ids(submissions, run.run_time, last_seq)
    run.marks[LAST_CLAIM_NUMBER] = last_seq + count
    return ids.join(
        warehouse.read(STAGED_CLAIMS, Reach(ids, "clcl_id")).select("clcl_id"),
        "clcl_id",
        "left_anti",
    )


def issue_short_claim_ids(
    warehouse: Warehouse,
    submissions: DataFrame,
    run_time: datetime,
    start_after: int = 0,
) -> DataFrame:
    """Assign new submissions ten-character IDs from the cycling sequence. ``start_after`` seeds only the first run."""
    with JobRun(warehouse, "issue_short_claim_ids", run_time) as run:
        last_seq = warehouse.mark(LAST_CYCLING_NUMBER, start_after)
        unprocessed = run.unanswered(submissions, SHORT_CLAIM_IDS, "submission_id")
        ids, count = intake.assign_cycling_claim_ids(unprocessed, last_seq)
        if warehouse.holds(SHORT_CLAIM_IDS):
            ids = intake.flag_reused_ids(ids, warehouse.read(SHORT_CLAIM_IDS))
        run.marks[LAST_CYCLING_NUMBER] = (
            (last_seq + count - 1) % intake.CLAIM_NUMBER_CYCLE + 1
            if count
            else last_seq
        )
        run.step("Issue claim ids", append(SHORT_CLAIM_IDS, ids))
    return run.written(SHORT_CLAIM_IDS)
