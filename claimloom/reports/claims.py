"""Status and payment reports for core claims."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from claimloom.codes import (
    EXPLANATIONS,
    CaseEvent,
    CaseStatus,
    ClaimStatus,
    Network,
    SubType,
)
from claimloom.functions.columns import coalesce_count, translate_code
from claimloom.functions.dates import (
    as_date,
    month_index,
    month_start,
    format_year_month,
)
from claimloom.functions.money import (
    money,
    coalesce_amount,
    percent_of,
    safe_ratio,
    total,
)
from claimloom.functions.receivables import count_events, is_active
from claimloom.functions.text import (
    ALL_LABEL,
    OTHER_LABEL,
    known_or_other,
    label,
    text_key,
)
from claimloom.operators.collection import get_debt_claims
from claimloom.operators.intake import line_count
from claimloom.operators.joins import lookup_join
from claimloom.rules import STANDARD_RULES, Rules
from claimloom.sources.tables import RECEIVABLE_KEY

TREND_DAYS = 30

_KEY = list(RECEIVABLE_KEY)


def claim_line_listing(claim_lines: DataFrame, selected_claims: DataFrame) -> DataFrame:
    """Return the lines whose ``clcl_id`` is in ``selected_claims``, with their explanation code description."""
    lines = lookup_join(
        claim_lines,
        selected_claims.select("clcl_id").distinct(),
        "clcl_id",
        "left_semi",
    )
    return lines.withColumn(
        "explanation", translate_code(text_key("cdml_disallow_excd"), EXPLANATIONS)
    )


def deduction_what_if(
    claims: DataFrame,
    claim_lines: DataFrame,
    percent: Decimal,
    claim_ids: Sequence[str] | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Simulate a flat percentage deduction on every line of each unpaid claim, optionally limited to ``claim_ids``."""
    unpaid_claims = claims.filter(col("clcl_cur_sts") == ClaimStatus.UNPAID)
    if claim_ids is not None:
        unpaid_claims = unpaid_claims.filter(col("clcl_id").isin(*claim_ids))
    deductions = (
        lookup_join(
            claim_lines, unpaid_claims.select("clcl_id"), "clcl_id", "left_semi"
        )
        .groupBy("clcl_id")
        .agg(
            count("*").alias("lines"),
            total(percent_of("cdml_chg_amt", lit(percent))).alias("loss"),
        )
    )
    deduction = coalesce_amount("loss")
    return unpaid_claims.join(deductions, "clcl_id", "left").select(
        "clcl_id",
        "prpr_id",
        coalesce_count("lines").alias("line_count"),
        deduction.alias("would_disallow"),
        money(col("clcl_tot_chg") - deduction).alias("would_pay"),
        (deduction >= rules.collection_minimum).alias("reaches_collection_minimum"),
    )


def claim_trace(
    claims: DataFrame,
    staged_claims: DataFrame,
    claim_lines: DataFrame,
    receivables: DataFrame,
    ledger: DataFrame,
    cases: DataFrame,
    links: DataFrame | None = None,
) -> DataFrame:
    """Return one status row per claim. Each child table is aggregated by its parent's key before the join.

    A receivable that ``links`` maps to several claims is reported in full under each, so summing rows double-counts it.
    """
    header_columns = ("clcl_cur_sts", "prpr_id", "clcl_tot_chg")
    core_headers = claims.select("clcl_id", struct(*header_columns).alias("core"))
    staged_headers = staged_claims.select(
        "clcl_id",
        struct(*header_columns).alias("staging"),
        line_count().alias("staged_lines"),
    )
    core_line_counts = claim_lines.groupBy("clcl_id").agg(
        count("*").alias("core_lines")
    )
    posting_stats = ledger.groupBy(*_KEY).agg(
        count("*").alias("postings"), F.max("acrh_create_dt").alias("posted_at")
    )
    letter_counts = cases.select(
        *_KEY, count_events("history", *CaseEvent.LETTERS).alias("letters")
    )
    enriched_receivables = receivables.join(posting_stats, _KEY, "left").join(
        letter_counts, _KEY, "left"
    )
    receivable_totals = _group_by_claim(enriched_receivables, links).agg(
        count("*").alias("receivable_count"),
        total("acpr_net_amt", is_active()).alias("active_net"),
        F.sum("postings").alias("postings"),
        F.max("posted_at").alias("last_posting_dt"),
        F.sum("letters").alias("letters"),
    )
    zone = (
        when(isnull("core"), "staging")
        .when(isnull("staging"), "core")
        .otherwise("both")
    )
    header = coalesce("core", "staging")
    return (
        core_headers.join(core_line_counts, "clcl_id", "left")
        .join(staged_headers, "clcl_id", "full")
        .join(receivable_totals, "clcl_id", "left")
        .select(
            "clcl_id",
            zone.alias("zone"),
            *(header[name].alias(name) for name in header_columns),
            when(isnull("core"), col("staged_lines"))
            .otherwise(col("core_lines"))
            .alias("line_count"),
            *receivable_totals.drop("clcl_id").columns,
        )
        .fillna(
            0, ["line_count", "receivable_count", "active_net", "postings", "letters"]
        )
    )


def claim_positions(
    claims: DataFrame,
    receivables: DataFrame,
    cases: DataFrame,
    letters: DataFrame,
    links: DataFrame | None = None,
) -> DataFrame:
    """Return each core claim with its receivable balances, live case count and letter count.

    Receivables shared through ``links`` are reported in full under each claim, as in ``claim_trace``.
    """
    live_cases = cases.filter(col("status").isin(*CaseStatus.LIVE)).select(
        *_KEY, "status"
    )
    letter_counts = letters.groupBy(*_KEY).agg(count("*").alias("letters"))
    receivable_totals = _group_by_claim(
        receivables.join(live_cases, _KEY, "left").join(letter_counts, _KEY, "left"),
        links,
    ).agg(
        count("*").alias("receivable_count"),
        total("acpr_net_amt").alias("net_amt"),
        total("acpr_recov_amt").alias("recov_amt"),
        total("acpr_woff_amt").alias("woff_amt"),
        count("status").alias("live_cases"),
        F.sum("letters").alias("letters"),
    )
    headers = claims.select("clcl_id", "clcl_cur_sts", "clcl_tot_payable")
    return headers.join(receivable_totals, "clcl_id", "left").fillna(
        0, receivable_totals.drop("clcl_id").columns
    )


def _group_by_claim(receivables: DataFrame, links: DataFrame | None) -> GroupedData:
    """Group receivables by claim, including each under its own claim and every linked claim."""
    if links is not None:
        receivables = lookup_join(
            get_debt_claims(receivables, links),
            receivables.drop("clcl_id"),
            _KEY,
            "inner",
        )
    return receivables.groupBy("clcl_id")


def disallowance_by_code(claim_lines: DataFrame) -> DataFrame:
    """Sum disallowed amounts by explanation code and procedure. The ranking window has one row per procedure code."""
    procedure_totals = (
        claim_lines.filter(col("cdml_disallow") > 0)
        .groupBy(
            label(text_key("cdml_disallow_excd")).alias("excd_id"),
            label(text_key("proc_cd")).alias("proc_cd"),
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("clcl_id").alias("claim_count"),
            total("cdml_chg_amt").alias("charged"),
            total("cdml_disallow").alias("disallowed"),
        )
    )
    code_window = Window.partitionBy("excd_id")
    return procedure_totals.withColumns(
        {
            "share_of_code": safe_ratio(
                "disallowed", F.sum("disallowed").over(code_window)
            ),
            "rank_in_code": row_number().over(
                code_window.orderBy(desc("disallowed"), "proc_cd")
            ),
        }
    )


def paid_claims_rollup(claims: DataFrame) -> DataFrame:
    """Sum charged and payable amounts by input month, network and sub-type, including all subtotals."""
    dimensions = {
        "month": coalesce(format_year_month("clcl_input_dt"), lit(OTHER_LABEL)),
        "network": known_or_other("clcl_ntwk_ind", Network.ALL),
        "sub_type": known_or_other("clcl_sub_type", SubType.ALL),
    }
    status = col("clcl_cur_sts")
    paid_claims = claims.filter(status.isin(*ClaimStatus.SETTLED)).withColumns(
        dimensions
    )
    base_totals = paid_claims.groupBy(*dimensions).agg(
        count("*").alias("claims"),
        count_if(status == ClaimStatus.ZERO_PAID).alias("zero_paid"),
        F.sum("clcl_tot_chg").alias("charged"),
        F.sum("clcl_tot_payable").alias("payable"),
    )
    cube_totals = base_totals.cube(*dimensions).agg(
        F.sum("claims").alias("claim_count"),
        F.sum("zero_paid").alias("zero_paid"),
        total("charged").alias("charged"),
        total("payable").alias("payable"),
    )
    group_keys = list(dimensions)
    rollup = (
        cube_totals.fillna(ALL_LABEL, group_keys)
        .join(_count_distinct_members(paid_claims), group_keys, "left")
        .fillna(0, "member_count")
    )
    return rollup.select(
        *group_keys, "claim_count", "zero_paid", "member_count", "charged", "payable"
    )


def _count_distinct_members(paid_claims: DataFrame) -> DataFrame:
    """Compute the exact distinct member count for every group and subtotal of the rollup.

    A cube would shuffle each claim once per subtotal. Instead, each member gets a bitmask of the (network, sub-type)
    pairs they have claims in, and a subtotal counts the members whose bitmask intersects its own.
    """
    networks = (*Network.ALL, OTHER_LABEL)
    sub_types = (*SubType.ALL, OTHER_LABEL)
    pair_bits = {
        pair: 1 << index for index, pair in enumerate(product(networks, sub_types))
    }

    def build_subtotal_struct(network: str, sub_type: str) -> Column:
        covered_pairs = (
            pair
            for pair in pair_bits
            if network in (pair[0], ALL_LABEL) and sub_type in (pair[1], ALL_LABEL)
        )
        fields = {
            "network": network,
            "sub_type": sub_type,
            "covered": sum(pair_bits[pair] for pair in covered_pairs),
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    claim_bit = translate_code(
        concat_ws("/", "network", "sub_type"),
        {"/".join(pair): bit for pair, bit in pair_bits.items()},
    )
    monthly_masks = (
        paid_claims.dropna(subset="meme_id")
        .groupBy("meme_id", "month")
        .agg(bit_or(claim_bit).alias("bits"))
    )
    overall_masks = monthly_masks.groupBy("meme_id", lit(ALL_LABEL).alias("month")).agg(
        bit_or("bits").alias("bits")
    )
    subtotals = [
        build_subtotal_struct(*pair)
        for pair in product((*networks, ALL_LABEL), (*sub_types, ALL_LABEL))
    ]
    return (
        monthly_masks.unionByName(overall_masks)
        .groupBy("month", "bits")
        .count()
        .select("*", inline(array(*subtotals)))
        .filter("bits & covered != 0")
        .groupBy("month", "network", "sub_type")
        .agg(F.sum("count").alias("member_count"))
    )


def claim_lag_triangle(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and payable amounts by service month and filing lag, with cumulative metrics."""
    lag = greatest(
        month_index("clcl_input_dt") - month_index("clcl_low_svc_dt"), lit(0)
    )
    lag_totals = (
        claims.dropna(subset=["clcl_low_svc_dt", "clcl_input_dt"])
        .groupBy(
            month_start("clcl_low_svc_dt").alias("service_month"),
            lag.alias("lag_months"),
        )
        .agg(
            count("*").alias("claim_count"), total("clcl_tot_payable").alias("payable")
        )
    )
    month_window = Window.partitionBy("service_month")
    cumulative_window = month_window.orderBy("lag_months")
    return lag_totals.withColumns(
        {
            "cumulative_payable": money(F.sum("payable").over(cumulative_window)),
            "filed_share": safe_ratio(
                F.sum("claim_count").over(cumulative_window),
                F.sum("claim_count").over(month_window),
            ),
        }
    )


def provider_disallowance_trend(claim_lines: DataFrame) -> DataFrame:
    """Compute each provider's rolling 30-day disallowed share of charges. The window runs over daily aggregates."""
    daily_totals = (
        claim_lines.filter(col("cdml_cur_sts").isin(*ClaimStatus.SETTLED))
        .dropna(subset=["prpr_id", "cdml_input_dt"])
        .groupBy("prpr_id", as_date("cdml_input_dt").alias("input_date"))
        .agg(
            count("*").alias("line_count"),
            total("cdml_chg_amt").alias("charged"),
            total("cdml_disallow").alias("disallowed"),
        )
    )
    rolling_window = (
        Window.partitionBy("prpr_id")
        .orderBy(unix_date("input_date"))
        .rangeBetween(1 - TREND_DAYS, 0)
    )
    rolling_totals = daily_totals.withColumns(
        {
            f"{name}_30d": money(F.sum(name).over(rolling_window))
            for name in ("charged", "disallowed")
        }
    )
    return rolling_totals.withColumn(
        "disallowed_share_30d", safe_ratio("disallowed_30d", "charged_30d")
    )
