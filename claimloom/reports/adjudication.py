"""Adjudication reports: claim validation outcomes and the staging backlog."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    rtrim,
    sort_array,
    struct,
    when,
)

from claimloom.codes import ClaimStatus, Role
from claimloom.functions.dates import days_between, moment
from claimloom.functions.money import safe_ratio, total
from claimloom.functions.text import label, text_key
from claimloom.operators.intake import line_count, stage_claims
from claimloom.operators.promotion import adjudicated_status
from claimloom.operators.rejects import is_rejected
from claimloom.operators.validation import final_validation, incomplete_reason, validate

_SCORECARD_COLUMNS = {
    "accepted": ClaimStatus.UNPAID,
    "no_member": ClaimStatus.NO_MEMBER,
    "no_provider": ClaimStatus.NO_PROVIDER,
    "bad_dates": ClaimStatus.BAD_DATES,
    "bad_tax_id": ClaimStatus.BAD_TAX_ID,
    "errored": ClaimStatus.ERRORED,
}


def dry_run_adjudication(
    submissions: DataFrame, members: DataFrame, providers: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each submission's total charge, line count, first billing NPI and final status, without side effects."""
    billing_providers = F.filter(
        "providers", lambda provider: rtrim(provider["clpr_type"]) == Role.BILLING
    )
    derived_columns = {
        "line_count": line_count(),
        "billing_npi": label(text_key(get(billing_providers, 0)["clpr_npi"])),
    }
    staged = stage_claims(submissions, as_of).withColumns(derived_columns)
    validated = final_validation(validate(staged, members, providers, "submission_id"))
    return validated.select(
        "submission_id",
        "clcl_tot_chg",
        *derived_columns,
        adjudicated_status().alias("clcl_cur_sts"),
    )


def adjudication_status_summary(adjudicated: DataFrame) -> DataFrame:
    """Return the claim count, line count, total charge and share of all claims for each final status."""
    status_totals = adjudicated.groupBy("clcl_cur_sts").agg(
        count("*").alias("claim_count"),
        F.sum("line_count").alias("line_count"),
        total("clcl_tot_chg").alias("total_charge"),
    )
    # There are only six statuses, so it is safe to collect their rows into one array alongside the grand total.
    summary = status_totals.agg(
        collect_list(struct("*")).alias("statuses"),
        F.sum("claim_count").alias("all_claims"),
    )
    exploded = summary.select(inline(sort_array("statuses")), "all_claims")
    return exploded.select(
        *status_totals.columns,
        safe_ratio("claim_count", "all_claims").alias("claim_share"),
    )


def provider_reject_scorecard(adjudicated: DataFrame) -> DataFrame:
    """Count accepted claims and failures by check for each billing NPI, including NPIs not in the provider master."""
    return adjudicated.groupBy("billing_npi").agg(
        count("*").alias("submitted"),
        *(
            count_if(col("clcl_cur_sts") == status).alias(name)
            for name, status in _SCORECARD_COLUMNS.items()
        ),
        total("clcl_tot_chg", is_rejected()).alias("rejected_charge"),
        safe_ratio(count_if(is_rejected()), count("*")).alias("reject_rate"),
    )


def staging_backlog(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate staged claim counts and charges by work queue and aging bucket."""
    status = col("clcl_cur_sts")
    age_days = days_between("clcl_input_dt", moment(as_of))
    queue = (
        when(is_rejected(), "rejected")
        .when(status == ClaimStatus.ERRORED, "errored")
        .when(~status.eqNullSafe(ClaimStatus.SUBMITTED), "unknown")
        .when(isnull("meme_id"), "member match")
        .when(isnull("prpr_id"), "provider match")
        .otherwise("validation")
    )
    age_band = (
        when(age_days <= 1, "0-1")
        .when(age_days <= 7, "2-7")
        .when(age_days <= 30, "8-30")
        .when(age_days > 30, "31+")
    )
    return staged.groupBy(queue.alias("queue"), label(age_band).alias("age_band")).agg(
        count("*").alias("claim_count"),
        total("clcl_tot_chg").alias("total_charge"),
        F.min("clcl_input_dt").alias("oldest_input_dt"),
    )


def staging_leftovers(staged: DataFrame) -> DataFrame:
    """Return the claims remaining in staging after a core load, each with the ``problem`` needing manual resolution."""
    error_reason = coalesce(incomplete_reason(), lit("ready to be resubmitted"))
    problem = when(col("clcl_cur_sts") == ClaimStatus.ERRORED, error_reason).otherwise(
        "unknown status"
    )
    annotated = staged.withColumns({"problem": problem, "line_count": line_count()})
    return annotated.select(
        "clcl_id",
        "clcl_cur_sts",
        "problem",
        "line_count",
        "clcl_tot_chg",
        "clcl_input_dt",
    )
