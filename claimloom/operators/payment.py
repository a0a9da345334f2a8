"""Payment: apply examiner deductions to claim lines, settle headers, and create receivables for disallowed amounts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    reverse,
    struct,
    when,
)

from claimloom.codes import ClaimStatus, ReceivableStatus, ReceivableType
from claimloom.functions.columns import is_true
from claimloom.functions.dates import moment
from claimloom.functions.identifiers import receivable_id
from claimloom.functions.money import (
    money,
    zero_money,
    coalesce_amount,
    percent_of,
    total,
)
from claimloom.functions.text import normalize_code, cut
from claimloom.operators.joins import lookup_join, semi_join_batch
from claimloom.sources.tables import PAYMENT_OUTCOMES, RECEIVABLE_KEY

EXPLANATION_CODE_WIDTH = 3
PAID = "paid"
REFUSED = "refused"
UNKNOWN_CLAIM = "unknown claim"


def clean_requests(requests: DataFrame) -> DataFrame:
    """Normalize each request's claim id and explanation code to the format used in the core tables."""
    return requests.withColumns(
        {
            "clcl_id": normalize_code("clcl_id"),
            "excd_id": cut("excd_id", EXPLANATION_CODE_WIDTH),
        }
    )


def screen_payments(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Inner join unpaid claims to their earliest payment request. A null status counts as unpaid."""
    earliest = min_by(struct("request_id", "excd_id", "deductions"), "request_id")
    first_requests = requests.groupBy("clcl_id").agg(earliest.alias("order"))
    status = col("clcl_cur_sts")
    unpaid = claims.filter((status == ClaimStatus.UNPAID) | status.isNull())
    return unpaid.join(first_requests.select("clcl_id", "order.*"), "clcl_id")


def price_lines(claim_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all lines of the claims being paid, splitting charges into allowed and disallowed on ``listed`` lines."""
    # Reverse the arrays so that the last deduction for a line takes precedence.
    deductions = orders.select(
        "clcl_id",
        "excd_id",
        reverse("deductions.cdml_seq").alias("_numbers"),
        reverse("deductions.deduction_pcntg").alias("_percents"),
    )
    position = array_position("_numbers", col("cdml_seq")).cast("int")
    lines = lookup_join(claim_lines, deductions, "clcl_id", "inner").withColumns(
        {
            "listed": is_true(position > 0),
            "_cut": percent_of("cdml_chg_amt", get("_percents", position - 1)),
        }
    )
    updates = {
        "cdml_allow": money(col("cdml_chg_amt") - col("_cut")),
        "cdml_disallow": col("_cut"),
        "cdml_disallow_excd": col("excd_id"),
    }
    return lines.withColumns(
        {
            name: when(col("listed"), value).otherwise(col(name))
            for name, value in updates.items()
        }
    ).select(*claim_lines.columns, "listed")


def settle_claims(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Return paid claim headers with line totals. ``acpr_type`` is set when allowed and charged amounts differ."""
    totals = priced_lines.groupBy("clcl_id").agg(
        total("cdml_allow").alias("total_allowed"),
        total("cdml_disallow").alias("total_disallowed"),
    )
    charged = coalesce_amount("clcl_tot_chg")
    allowed = coalesce_amount("total_allowed")
    disallowed = coalesce_amount("total_disallowed")
    is_fully_allowed = allowed == charged
    is_denied = disallowed == charged
    receivable_type = when(is_denied, ReceivableType.WHOLE_CHARGE).otherwise(
        ReceivableType.REDUCTION
    )
    updates = {
        "total_allowed": allowed,
        "total_disallowed": disallowed,
        "clcl_tot_payable": when(is_fully_allowed, allowed).otherwise(
            money(col("clcl_tot_chg") - disallowed)
        ),
        "clcl_cur_sts": when(is_denied, ClaimStatus.ZERO_PAID).otherwise(
            ClaimStatus.PAID
        ),
        "acpr_type": when(~is_fully_allowed, receivable_type),
    }
    return (
        orders.drop("deductions").join(totals, "clcl_id", "left").withColumns(updates)
    )


def settle_lines(priced_lines: DataFrame, settled: DataFrame) -> DataFrame:
    """Apply each claim's new status to its priced lines. Only the few zero-paid claims need a lookup."""
    denied = settled.filter(col("clcl_cur_sts") == ClaimStatus.ZERO_PAID).select(
        "clcl_id", "clcl_cur_sts"
    )
    status = coalesce("clcl_cur_sts", lit(ClaimStatus.PAID))
    return (
        lookup_join(priced_lines, denied, "clcl_id")
        .withColumn("cdml_cur_sts", status)
        .drop("clcl_cur_sts")
    )


def create_receivables(settled: DataFrame, run_time: datetime) -> DataFrame:
    """Create a receivable and claim link for each claim not paid as charged. The link stores the payable amount."""
    return settled.dropna(subset="acpr_type").select(
        "clcl_id",
        receivable_id("clcl_id").alias("acpr_ref_id"),
        "acpr_type",
        col("clcl_sub_type").alias("acpr_sub_type"),
        col("prpr_id").alias("acpr_payee_id"),
        lit(ReceivableStatus.ACTIVE).alias("acpr_sts"),
        moment(run_time).alias("acpr_create_dt"),
        col("total_disallowed").alias("acpr_orig_amt"),
        col("total_disallowed").alias("acpr_net_amt"),
        zero_money().alias("acpr_recov_amt"),
        zero_money().alias("acpr_woff_amt"),
        "excd_id",
        col("clcl_tot_payable").alias("clov_amt"),
        "request_id",
    )


def flag_key_conflicts(
    incoming: DataFrame, receivables: DataFrame, first_request_wins: bool = False
) -> DataFrame:
    """Set ``key_conflict`` on new receivables whose key is incomplete, already exists, or is duplicated in the batch.

    A receivable id omits the year and month of its claim, so two claims can produce the same key. With
    ``first_request_wins``, the earliest request keeps the key, as if requests were processed sequentially.
    """
    existing = semi_join_batch(receivables, incoming, RECEIVABLE_KEY).select(
        *RECEIVABLE_KEY, lit(True).alias("_stored")
    )
    # Claim ids are unique, so a key has at most one new row per year and month.
    key_window = Window.partitionBy(*RECEIVABLE_KEY)
    key_count = count("*").over(
        key_window.orderBy("request_id") if first_request_wins else key_window
    )
    has_conflict = isnull("acpr_sub_type") | is_true("_stored") | (key_count > 1)
    flagged = incoming.join(existing, list(RECEIVABLE_KEY), "left").select(
        *incoming.columns, has_conflict.alias("key_conflict")
    )
    return flagged.drop("request_id")


def claim_links(receivables: DataFrame) -> DataFrame:
    """Return the links between claims and receivables as a flat table."""
    return receivables.dropna(subset="clcl_id").select(
        "clcl_id",
        *RECEIVABLE_KEY,
        col("acpr_payee_id").alias("prpr_id"),
        "clov_amt",
        col("acpr_create_dt").alias("clov_create_dt"),
    )


def payment_outcomes(
    requests: DataFrame, claims: DataFrame, settled: DataFrame
) -> DataFrame:
    """The answer to each request: paid, with the amounts; refused, as its claim is paid already; or unknown claim."""
    results = requests.select("request_id", "clcl_id").distinct()
    results = results.join(settled.drop("clcl_id"), "request_id", "left")
    known_claims = semi_join_batch(claims, requests, ["clcl_id"]).select(
        "clcl_id", lit(True).alias("_known")
    )
    results = lookup_join(results, known_claims, "clcl_id")
    outcome = (
        when(isnotnull("clcl_cur_sts"), PAID)
        .when(col("_known"), REFUSED)
        .otherwise(UNKNOWN_CLAIM)
    )
    return results.withColumn("outcome", outcome).select(*PAYMENT_OUTCOMES.columns)
