"""Intake: assign ids to submitted claims and convert them to the staging schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    lit,
    pmod,
    posexplode,
    row_number,
)

from claimloom.codes import ClaimStatus
from claimloom.functions.columns import array_size_or_zero
from claimloom.functions.dates import moment
from claimloom.functions.identifiers import CLAIM_NUMBER_DIGITS, claim_id
from claimloom.functions.money import money
from claimloom.functions.text import cut
from claimloom.operators.ordering import NumberedRows, number_rows
from claimloom.sources.tables import SERVICE, STAGED_CLAIMS

# Maximum length of each text field in staging. Longer values are truncated.
FIELD_WIDTHS = {
    "clcl_sub_type": 1,
    "clcl_ntwk_ind": 1,
    "clcl_pa_acct_no": 7,
    "meme_first_name": 50,
    "meme_last_name": 50,
    "mid_init": 30,
}
CLAIM_NUMBER_CYCLE = 10**CLAIM_NUMBER_DIGITS - 1


def stage_claims(submissions: DataFrame, run_time: datetime) -> DataFrame:
    """Deduplicate submissions and convert them to staged claims without ids. No claims are rejected at this step."""
    placeholder_schema = STAGED_CLAIMS.pick(
        "meme_ck", "meme_id", "prpr_id", "reject_reasons"
    )
    claims = submissions.dropDuplicates(["submission_id"]).select(
        "submission_id",
        *(cut(name, width).alias(name) for name, width in FIELD_WIDTHS.items()),
        *(
            lit(None).cast(dtype).alias(name)
            for name, dtype in placeholder_schema.items()
        ),
        "birth_dt",
        lit(ClaimStatus.SUBMITTED).alias("clcl_cur_sts"),
        moment(run_time).alias("clcl_input_dt"),
        *(total.alias(name) for name, total in header_totals().items()),
        "lines",
        "providers",
    )
    return claims.withColumn("lines", lines_with_header_status())


def assign_claim_ids(
    submissions: DataFrame, run_time: datetime, last_number: int = 0
) -> NumberedRows:
    """Assign a sequential ``clcl_id`` to each ``submission_id``, starting after ``last_number``. Numbers never repeat.

    Only the ids go through the global sort; the wide submission rows are joined to them afterwards.
    """
    numbered = number_rows(
        submissions.select("submission_id").distinct(),
        ["submission_id"],
        "number",
        last_number,
    )
    ids = numbered.rows.select(
        "submission_id", claim_id(moment(run_time), "number").alias("clcl_id")
    )
    return NumberedRows(ids, numbered.count)


def assign_cycling_claim_ids(
    submissions: DataFrame, last_number: int, cycle: int = CLAIM_NUMBER_CYCLE
) -> NumberedRows:
    """Assign ten-character ids for systems that cannot accept longer ones. The sequence wraps to 1 after ``cycle``.

    The id includes the month the claim was received. ``reused`` flags ids already assigned to an earlier claim.
    """
    numbered, count = number_rows(
        submissions.select("submission_id", "received_at").distinct(),
        ["submission_id"],
        "nth",
    )
    seq_no = (pmod(col("nth") + (last_number - 1), lit(cycle)) + 1).cast("int")
    ids = numbered.select(
        "submission_id",
        seq_no.alias("seq_no"),
        claim_id("received_at", seq_no).alias("clcl_id"),
    )
    # An id occurs at most once per cycle, so window partitions are tiny and a single cycle needs no window at all.
    occurrence = row_number().over(
        Window.partitionBy("clcl_id").orderBy("submission_id")
    )
    return NumberedRows(
        ids.withColumn("reused", occurrence > 1 if count > cycle else lit(False)), count
    )


def flag_reused_ids(ids: DataFrame, issued_ids: DataFrame) -> DataFrame:
    """Set ``reused`` on cycling ids issued by earlier runs, preserving existing flags."""
    existing = issued_ids.select("clcl_id", lit(True).alias("_taken")).distinct()
    return (
        ids.join(existing, "clcl_id", "left")
        .withColumn("reused", coalesce("_taken", "reused"))
        .select(*ids.columns)
    )


def header_totals() -> dict[str, Column]:
    """Return the header columns aggregated from ``lines``: total charge and service date range."""
    return {
        "clcl_tot_chg": total_charge(),
        "clcl_low_svc_dt": array_min("lines.cdml_from_dt"),
        "clcl_high_svc_dt": array_max("lines.cdml_to_dt"),
    }


def total_charge() -> Column:
    """Sum the charges in ``lines``, ignoring nulls. The result is null if there are no non-null charges."""
    return aggregate(
        "lines.cdml_chg_amt",
        money(lit(None)),
        lambda acc, charge: coalesce(money(acc + charge), acc, charge),
    )


def line_count() -> Column:
    """Count a row's ``lines``. Using one narrow field lets Spark prune the other nested fields."""
    return array_size_or_zero("lines.cdml_from_dt")


def provider_count() -> Column:
    return array_size_or_zero("providers.clpr_type")


def lines_with_header_status() -> Column:
    """Return ``lines`` with the header status applied to each line. A null element becomes a struct of nulls."""
    statuses = array_repeat("clcl_cur_sts", line_count())
    return arrays_zip(*(f"lines.{name}" for name in SERVICE), statuses).cast(
        STAGED_CLAIMS.columns["lines"]
    )


def staged_lines(staged: DataFrame, *header_columns: str) -> DataFrame:
    """Explode staged claims into one row per line, numbered from 1, with the columns inherited from the header."""
    return staged.select("*", posexplode("lines").alias("position", "line")).select(
        *header_columns,
        "clcl_id",
        (col("position") + 1).alias("cdml_seq"),
        col("clcl_sub_type").alias("cdml_sub_type"),
        col("clcl_ntwk_ind").alias("cdml_ntwk_ind"),
        "line.*",
        "prpr_id",
        col("clcl_input_dt").alias("cdml_input_dt"),
    )


def staged_provider_entries(staged: DataFrame, *header_columns: str) -> DataFrame:
    """Explode staged claims into one row per provider entry, numbered from 1, including duplicates."""
    return staged.select(
        "*", posexplode("providers").alias("position", "entry")
    ).select(
        *header_columns,
        "clcl_id",
        (col("position") + 1).alias("entry_no"),
        "entry.*",
        col("clcl_input_dt").alias("clpr_dt"),
    )
