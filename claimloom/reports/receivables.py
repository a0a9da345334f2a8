"""Reports on provider receivable balances and ledger activity."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    when,
)

from claimloom.codes import CaseEvent, CaseStatus, LedgerReason
from claimloom.functions.columns import is_true
from claimloom.functions.dates import as_date, days_between, moment, month_start
from claimloom.functions.money import money, coalesce_amount, safe_ratio, total
from claimloom.functions.receivables import (
    count_events,
    is_active,
    is_collectable_type,
    is_not_void,
    is_outstanding,
    is_recovery,
    is_write_off,
    latest_event,
)
from claimloom.functions.text import label
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordering import number_rows, running_totals, add_tiebreaker
from claimloom.operators.write_off import provider_balances, write_off_candidates
from claimloom.rules import STANDARD_RULES, Rules
from claimloom.sources.tables import RECEIVABLE_KEY

RECOVERY_HORIZONS = (3, 10, 30, 90)

_KEY = list(RECEIVABLE_KEY)
_PAYEE = "acpr_payee_id"


def ledger_totals(ledger: DataFrame, *group_cols) -> DataFrame:
    """Sum the ``recovered`` and ``written_off`` amounts by receivable and any additional ``group_cols``."""
    postings = ledger.filter(is_recovery() | is_write_off())
    return postings.groupBy(*_KEY, *group_cols).agg(
        total("acrh_amt", is_recovery()).alias("recovered"),
        total("acrh_amt", is_write_off()).alias("written_off"),
    )


def active_net_by_payee(receivables: DataFrame) -> DataFrame:
    active = receivables.filter(is_active())
    return active.groupBy(col(_PAYEE).alias("prpr_id")).agg(
        total("acpr_net_amt").alias("active_net")
    )


def receivable_balance_listing(receivables: DataFrame) -> DataFrame:
    """List all receivables and their balances, newest first, with row numbers for pagination."""
    amount_cols = ("acpr_orig_amt", "acpr_recov_amt", "acpr_woff_amt", "acpr_net_amt")
    listing = receivables.select(
        *_KEY, "acpr_create_dt", _PAYEE, *amount_cols, "acpr_sts"
    )
    return number_rows(listing, [desc("acpr_create_dt"), *_KEY], "row_no").rows.select(
        "row_no", *listing.columns
    )


def write_off_history_listing(ledger: DataFrame, receivables: DataFrame) -> DataFrame:
    """List past small-balance write-offs and their providers, newest first, with row numbers for pagination."""
    columns = [*_KEY, "acrh_create_dt", "acrh_amt"]
    postings = ledger.filter(
        col("acrh_mctr_rsn") == LedgerReason.SMALL_WRITE_OFF
    ).select(*columns)
    payees = receivables.select(*_KEY, col(_PAYEE).alias("prpr_id"))
    listing = add_tiebreaker(lookup_join(postings, payees, _KEY), "copy")
    sort_cols = [
        desc("acrh_create_dt"),
        *(asc_nulls_last(name) for name in (*_KEY, "acrh_amt", "copy")),
    ]
    return number_rows(listing, sort_cols, "row_no").rows.select(
        "row_no", *columns, "prpr_id"
    )


def receivable_aging(receivables: DataFrame, as_of: datetime) -> DataFrame:
    """Sum each payee's outstanding balances by aging bucket."""
    age = days_between("acpr_create_dt", moment(as_of))
    buckets = {
        "net_0_9": age <= 9,
        "net_10_30": age.between(10, 30),
        "net_31_90": age.between(31, 90),
        "net_over_90": age > 90,
        "net_undated": age.isNull(),
    }
    return (
        receivables.filter(is_outstanding())
        .groupBy(label(_PAYEE).alias("prpr_id"))
        .agg(
            count("*").alias("receivable_count"),
            total("acpr_net_amt").alias("total_net"),
            *(
                total("acpr_net_amt", in_bucket).alias(name)
                for name, in_bucket in buckets.items()
            ),
            F.max(age).alias("oldest_age"),
        )
    )


def receivable_roll_forward(receivables: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the opening balance, new debt, recoveries, write-offs and closing balance by type and month."""
    booked = receivables.filter(is_not_void()).dropna(subset="acpr_create_dt")
    new_debts = booked.select(
        "acpr_type",
        month_start("acpr_create_dt").alias("month"),
        col("acpr_orig_amt").alias("opened"),
    )
    posted_totals = ledger_totals(
        ledger.dropna(subset="acrh_create_dt"),
        month_start("acrh_create_dt").alias("month"),
    )
    movement_cols = ("opened", "recovered", "written_off")
    monthly_totals = (
        new_debts.unionByName(
            posted_totals.join(booked, _KEY, "left_semi"), allowMissingColumns=True
        )
        .groupBy("acpr_type", "month")
        .agg(*(total(name).alias(name) for name in movement_cols))
    )
    net_change = col("opened") - col("recovered") - col("written_off")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("acpr_type").orderBy("month")
    )
    return monthly_totals.select(
        "acpr_type",
        "month",
        money(closing_balance - net_change).alias("opening_balance"),
        *movement_cols,
        money(closing_balance).alias("closing_balance"),
    )


def provider_statement(receivables: DataFrame, ledger: DataFrame) -> DataFrame:
    """List each provider's debts, recoveries and write-offs chronologically, with a running balance.

    Avoids a per-provider window because of skew: the largest provider accounts for a sizeable part of the ledger.
    """
    booked = (
        receivables.filter(is_not_void())
        .withColumnRenamed(_PAYEE, "prpr_id")
        .dropna(subset="prpr_id")
    )
    debts = booked.select(
        "prpr_id",
        "acpr_create_dt",
        lit("DEBT"),
        *_KEY,
        coalesce_amount("acpr_orig_amt"),
    )
    entry_type = when(is_recovery(), "RECOVERY").when(is_write_off(), "WRITE-OFF")
    postings = lookup_join(
        ledger.filter(entry_type.isNotNull()),
        booked.select(*_KEY, "prpr_id"),
        _KEY,
        "inner",
    )
    credits = postings.select(
        "prpr_id", "acrh_create_dt", entry_type, *_KEY, -coalesce_amount("acrh_amt")
    )

    sort_cols = ["entry_dt", "entry_type", *_KEY, "amount"]
    entries = add_tiebreaker(debts.union(credits).toDF("prpr_id", *sort_cols), "copy")
    totals = running_totals(
        entries,
        ["prpr_id"],
        [*sort_cols, "copy"],
        {"entry_no": lit(1), "balance": col("amount")},
    )
    return totals.select(
        "prpr_id", "entry_no", *sort_cols, money("balance").alias("balance")
    )


def receivable_balances_as_of(
    receivables: DataFrame, ledger: DataFrame, cases: DataFrame, cut_off: datetime
) -> DataFrame:
    """Rebuild each receivable's balance and collection state just before ``cut_off`` from the ledger and history."""
    cut_off_ts = moment(cut_off)
    posted_totals = ledger_totals(ledger.filter(col("acrh_create_dt") < cut_off_ts))
    cases_as_of = cases.withColumn(
        "history", F.filter("history", lambda entry: entry["updt_dtm"] < cut_off_ts)
    )
    case_states = cases_as_of.select(
        *_KEY,
        latest_event("history")["status"].alias("last_event"),
        count_events("history", *CaseEvent.LETTERS).alias("letters"),
    )
    recovered = coalesce_amount("recovered")
    written_off = coalesce_amount("written_off")
    return (
        receivables.filter(col("acpr_create_dt") < cut_off_ts)
        .join(posted_totals, _KEY, "left")
        .join(case_states, _KEY, "left")
        .select(
            *_KEY,
            col(_PAYEE).alias("prpr_id"),
            recovered.alias("recovered"),
            written_off.alias("written_off"),
            money(coalesce_amount("acpr_orig_amt") - recovered - written_off).alias(
                "balance"
            ),
            "last_event",
            coalesce("letters", lit(0)).alias("letters"),
        )
    )


def recovery_cohort_curve(
    receivables: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
    horizons: Sequence[int] = RECOVERY_HORIZONS,
) -> DataFrame:
    """Compute each monthly cohort's recovery rate per horizon, counting only debts older than that horizon."""
    debts = receivables.filter(is_not_void() & (col("acpr_orig_amt") > 0)).dropna(
        subset="acpr_create_dt"
    )
    debts = debts.select(
        *_KEY, "acpr_orig_amt", as_date("acpr_create_dt").alias("created")
    )
    repayments = lookup_join(ledger.filter(is_recovery()), debts, _KEY, "inner")

    # Pre-aggregate both sides to a few rows per day before exploding by horizon.
    daily_debts = debts.groupBy("acpr_type", "created").agg(
        count("*").alias("debts"), F.sum("acpr_orig_amt").alias("owed")
    )
    by_lag = repayments.groupBy(
        "acpr_type",
        "created",
        days_between("created", "acrh_create_dt").alias("after_days"),
    )
    daily_totals = daily_debts.unionByName(
        by_lag.agg(F.sum("acrh_amt").alias("repaid")), allowMissingColumns=True
    )
    horizon = col("horizon_days")
    return (
        daily_totals.withColumn("horizon_days", explode(lit(list(horizons))))
        .filter(days_between("created", moment(as_of)) > horizon)
        .groupBy(
            month_start("created").alias("cohort_month"), "acpr_type", "horizon_days"
        )
        .agg(
            F.sum("debts").alias("receivable_count"),
            total("owed").alias("original"),
            total("repaid", col("after_days") <= horizon).alias("recovered"),
        )
        .withColumn("recovery_rate", safe_ratio("recovered", "original"))
    )


def top_debtors_by_state(
    receivables: DataFrame, providers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's ``top_n`` providers by balance owed. Spark applies the limit per task before the shuffle."""
    by_payee = (
        receivables.filter(is_outstanding())
        .dropna(subset=_PAYEE)
        .groupBy(col(_PAYEE).alias("prpr_id"))
    )
    provider_states = providers.groupBy("prpr_id").agg(
        F.min("prpr_state").alias("prpr_state")
    )
    debtors = (
        by_payee.agg(
            count("*").alias("receivable_count"),
            total("acpr_net_amt").alias("total_net"),
        )
        .join(provider_states, "prpr_id", "left")
        .withColumn("prpr_state", label("prpr_state"))
    )
    rank = row_number().over(
        Window.partitionBy("prpr_state").orderBy(desc("total_net"), "prpr_id")
    )
    top_debtors = debtors.withColumn("state_rank", rank).filter(
        col("state_rank") <= top_n
    )
    state_totals = debtors.groupBy("prpr_state").agg(
        F.sum("total_net").alias("state_net")
    )
    return top_debtors.join(state_totals, "prpr_state").select(
        "prpr_state",
        "state_rank",
        "prpr_id",
        "receivable_count",
        "total_net",
        safe_ratio("total_net", "state_net").alias("share_of_state"),
    )


def stranded_receivables(
    receivables: DataFrame,
    cases: DataFrame,
    rules: Rules = STANDARD_RULES,
    linked: DataFrame | None = None,
) -> DataFrame:
    """Return open balances that will never qualify for letters or write-off under ``rules``, with the reason.

    For shared debts, ``linked`` has one row per debt and core claim. As in a collection run, a debt then counts
    towards the collection minimum once per linked claim.
    """
    debts = receivables.filter(is_outstanding()).withColumnRenamed(_PAYEE, "prpr_id")
    amount = col("acpr_net_amt")
    if linked is not None:
        debts = debts.join(
            linked.groupBy(*_KEY).agg(count("*").alias("linked_claims")), _KEY, "left"
        )
        amount *= coalesce("linked_claims", lit(1))
    with_case = debts.join(
        cases.select(*_KEY, "status", lit(True).alias("has_case")), _KEY, "left"
    )
    payees = provider_balances(write_off_candidates(receivables, cases), rules)
    no_case = isnull("has_case")
    is_closed = col("status") == CaseStatus.CLOSE
    reason = (
        when(no_case & ~is_true(is_collectable_type(rules)), "not collectable")
        .when(no_case, when(amount < rules.collection_minimum, "below minimum"))
        .when(is_closed & isnull("prpr_id"), "no payee")
        .when(is_closed, when(~col("under_limit"), "over write-off limit"))
        .when(~is_true(col("status").isin(*CaseStatus.LIVE)), "dead case")
    )
    flagged = lookup_join(with_case, payees, "prpr_id").select(
        *_KEY, "prpr_id", "acpr_net_amt", reason.alias("reason")
    )
    return flagged.dropna(subset="reason")
