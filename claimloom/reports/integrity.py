"""Payment integrity reports that flag claims and lines for examiner review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    isnotnull,
    isnull,
    log,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from claimloom.codes import SubType
from claimloom.functions.columns import is_true
from claimloom.functions.dates import as_date, days_between
from claimloom.functions.money import money
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordering import running_totals
from claimloom.operators.overlaps import find_overlapping_stays
from claimloom.sources.scratch import checkpoint, materialize
from claimloom.sources.tables import LINE_KEY


def filter_priced_lines(claim_lines: DataFrame) -> DataFrame:
    """Return the lines with a positive charge and a non-empty procedure code."""
    return claim_lines.filter((col("cdml_chg_amt") > 0) & (col("proc_cd") != ""))


def duplicate_service_lines(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Find services billed again on a later claim. Each line is compared only with the service's earliest claim."""
    service_key = [
        "meme_id",
        "prpr_id",
        "proc_cd",
        "cdml_from_dt",
        "cdml_to_dt",
        "cdml_chg_amt",
    ]
    headers = claims.select("clcl_id", "meme_id", "prpr_id", "clcl_input_dt")
    lines = claim_lines.filter(col("proc_cd") != "").select(
        *LINE_KEY, *service_key[2:], "cdml_allow"
    )
    hashed_lines = (
        lookup_join(lines, headers, "clcl_id", "inner")
        .dropna(subset=service_key)
        .withColumn("print", xxhash64(*service_key))
    )

    # Duplicates are rare, so count by key hash to find candidates without shuffling string columns.
    duplicate_hashes = materialize(
        hashed_lines.groupBy("print").count().filter("count > 1")
    )
    candidates = checkpoint(
        lookup_join(hashed_lines, duplicate_hashes, "print", "left_semi")
    )
    filing_order = struct(
        isnull("clcl_input_dt").alias("undated"), "clcl_input_dt", "clcl_id"
    )
    return (
        lookup_join(
            candidates,
            candidates.groupBy(*service_key).agg(F.min(filing_order).alias("original")),
            service_key,
            "inner",
        )
        .filter("clcl_id != original.clcl_id")
        .select(
            *LINE_KEY,
            col("original.clcl_id").alias("original_clcl_id"),
            "prpr_id",
            "cdml_chg_amt",
            "cdml_allow",
            days_between("original.clcl_input_dt", "clcl_input_dt").alias("days_after"),
        )
    )


def overlapping_hospital_claims(claims: DataFrame) -> DataFrame:
    """Find hospital claims for the same member with overlapping service dates at different providers."""
    date_bounds = (
        unix_date("clcl_low_svc_dt").alias("low"),
        unix_date("clcl_high_svc_dt").alias("high"),
    )
    stays = claims.filter(col("clcl_sub_type") == SubType.HOSPITAL).select(
        "clcl_id", "meme_id", "prpr_id", *date_bounds
    )
    return find_overlapping_stays(stays.dropna().filter("low <= high"))


def provider_eligibility_exceptions(
    claims: DataFrame, providers: DataFrame, warnings: DataFrame
) -> DataFrame:
    """Find claims for services rendered after the provider's termination date or during an active provider warning."""
    service_start = col("clcl_low_svc_dt")
    service_end = col("clcl_high_svc_dt")
    active_warnings = F.filter(
        "warnings",
        lambda warning: (warning["first_day"] <= service_end)
        & (warning["last_day"] >= service_start),
    )
    has_warning = array_size("codes") > 0
    return (
        lookup_join(
            claims.filter(service_start.isNotNull() & service_end.isNotNull()),
            _summarize_provider_status(providers, warnings),
            "prpr_id",
            "inner",
        )
        .withColumns(
            {
                "after_term": is_true(service_end > col("term_dt")),
                "codes": sort_array(array_distinct(active_warnings["code"])),
            }
        )
        .filter(col("after_term") | has_warning)
        .withColumn("warning_codes", when(has_warning, array_join("codes", ",")))
        .select(
            "clcl_id",
            "prpr_id",
            "clcl_tot_payable",
            "term_dt",
            "after_term",
            "warning_codes",
        )
    )


def _summarize_provider_status(providers: DataFrame, warnings: DataFrame) -> DataFrame:
    """Return one row per provider with its latest termination date and ``warnings``. Null warning dates are unbounded.

    A warning whose date range is contained in another with the same code is redundant. Dropping these keeps the array
    small even for a provider with many master rows.
    """
    start_date = coalesce(as_date("prwm_eff_dt"), expr("DATE '0001-01-01'"))
    end_date = coalesce(as_date("prwm_term_dt"), expr("DATE '9999-12-31'"))
    preceding_window = (
        Window.partitionBy("prpr_id", "code")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    should_keep = isnotnull("code") & ~is_true(
        col("last_day") <= F.max("last_day").over(preceding_window)
    )
    warnings_by_provider = (
        warnings.groupBy(
            "prpr_id", col("wmds_seq_no").alias("code"), start_date.alias("first_day")
        )
        .agg(F.max(end_date).alias("last_day"))
        .withColumn(
            "warning", when(should_keep, struct("code", "first_day", "last_day"))
        )
        .groupBy("prpr_id")
        .agg(collect_list("warning").alias("warnings"))
    )
    return (
        providers.groupBy("prpr_id")
        .agg(F.max("prpr_term_dt").alias("term_dt"))
        .join(warnings_by_provider, "prpr_id", "left")
    )


def median_charges(claim_lines: DataFrame) -> DataFrame:
    """Compute the line count and exact lower median charge for each procedure.

    A histogram of log-scale buckets, each about one percent wide, identifies the bucket containing the median. Only
    the charges in that bucket need to be sorted.
    """
    bucket_key = ["proc_cd", "band"]
    lines = filter_priced_lines(claim_lines).withColumn(
        "band", floor(log("cdml_chg_amt") * 100)
    )
    # Window partitions stay small: the full range of monetary amounts spans fewer than 5,000 buckets.
    procedure_window = Window.partitionBy("proc_cd")
    preceding_count = F.sum("count").over(procedure_window.orderBy("band")) - col(
        "count"
    )
    median_buckets = materialize(
        lines.groupBy(*bucket_key)
        .count()
        .withColumns(
            {
                "peer_lines": F.sum("count").over(procedure_window),
                "below": preceding_count,
            }
        )
        .filter("2 * below < peer_lines AND 2 * (below + count) >= peer_lines")
        .drop("count")
    )
    charge_counts = (
        lookup_join(lines, median_buckets, bucket_key, "inner")
        .groupBy("proc_cd", "peer_lines", "below", "cdml_chg_amt")
        .count()
    )
    cumulative_counts = running_totals(
        charge_counts, ["proc_cd"], ["cdml_chg_amt"], {"in_band": col("count")}
    )
    upper_half = cumulative_counts.filter("2 * (below + in_band) >= peer_lines")
    return upper_half.groupBy("proc_cd", "peer_lines").agg(
        F.min("cdml_chg_amt").alias("median_charge")
    )


def excessive_charge_lines(
    claim_lines: DataFrame, factor: int = 4, min_peers: int = 10
) -> DataFrame:
    """Find lines charged over ``factor`` times the procedure median, for procedures with at least ``min_peers`` lines."""
    medians = materialize(
        median_charges(claim_lines).filter(col("peer_lines") >= min_peers)
    )
    charge = col("cdml_chg_amt")
    median = col("median_charge")
    return (
        lookup_join(filter_priced_lines(claim_lines), medians, "proc_cd", "inner")
        .filter(charge > median * factor)
        .withColumn("excess", money(charge - median))
        .select(
            *LINE_KEY,
            "prpr_id",
            "proc_cd",
            "cdml_chg_amt",
            "peer_lines",
            "median_charge",
            "excess",
        )
    )
