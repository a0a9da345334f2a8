"""Reports on collection cases and their letters."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    trim,
    when,
    zip_with,
)

from claimloom.codes import CaseEvent, ProviderClass
from claimloom.functions.columns import coalesce_count, array_size_or_zero, is_true
from claimloom.functions.dates import as_date, days_between
from claimloom.functions.money import coalesce_amount, safe_ratio, total
from claimloom.functions.receivables import (
    count_events,
    sort_history,
    is_recovery,
    is_write_off,
    latest_event,
)
from claimloom.functions.text import null_if_empty
from claimloom.operators.collection import (
    RunPeriod,
    add_new_debts,
    get_debt_claims,
    classify_providers,
    count_new_events,
    eligible_receivables,
    flag_holds,
    join_core_claims,
    is_live,
    with_receivables,
    process_cases,
)
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordering import number_rows
from claimloom.operators.orders import ACCEPTED, REFUSED
from claimloom.operators.recovery import is_accepted
from claimloom.operators.write_off import provider_balances, write_off_candidates
from claimloom.rules import STANDARD_RULES, Rules
from claimloom.sources.tables import RECEIVABLE_KEY, WARNINGS

# Attribution window: the maximum time between a letter and a repayment attributed to it.
RESPONSE_TIME = timedelta(hours=168)

_KEY = list(RECEIVABLE_KEY)


def classify_cases(
    cases: DataFrame,
    receivables: DataFrame,
    claims: DataFrame,
    providers: DataFrame,
    rules: Rules = STANDARD_RULES,
    warnings: DataFrame | None = None,
) -> DataFrame:
    """Return the provider class of every case, live or not, that has a matching receivable and claim."""
    classified_cases = classify_providers(
        with_receivables(cases, receivables), claims, providers, rules, warnings
    )
    in_master = (col("master_rows") > 0).alias("in_master")
    return classified_cases.filter("has_claim").select(
        *_KEY, "clcl_id", "prpr_id", "provider_type", in_master
    )


def with_va_case_counts(
    warnings: DataFrame, classified_cases: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Add to each warning the number of cases classified as VA because of it."""
    va_cases = classified_cases.filter(col("provider_type") == ProviderClass.VA)
    counts = va_cases.groupBy(
        "prpr_id", lit(rules.va_warning).alias("wmds_seq_no")
    ).agg(F.count("*").alias("va_cases"))
    return warnings.join(counts, list(WARNINGS.key), "left").fillna(0, "va_cases")


def order_positions(
    receivables: DataFrame, ledger: DataFrame, cases: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return each receivable with its status, hold flag, accepted and refused order counts, and case status."""
    counts = {
        f"{outcome}_orders": count_if(col("outcome") == outcome)
        for outcome in (ACCEPTED, REFUSED)
    }
    return (
        flag_holds(receivables.select(*_KEY, "acpr_sts"), ledger)
        .join(
            outcomes.groupBy(*_KEY).agg(
                *(count.alias(name) for name, count in counts.items())
            ),
            _KEY,
            "left",
        )
        .join(cases.select(*_KEY, col("status").alias("case_status")), _KEY, "left")
        .fillna(0, list(counts))
    )


def case_activity_listing(cases: DataFrame) -> DataFrame:
    """List all cases with their latest event and letter count, most recently updated first, numbered for pagination."""
    listing = cases.withColumn("latest", latest_event("history")).select(
        *_KEY,
        "status",
        "updt_dtm",
        "acpr_net_amt",
        col("latest.status").alias("last_event"),
        col("latest.updt_dtm").alias("last_event_dtm"),
        array_size_or_zero("history").alias("event_count"),
        count_events("history", *CaseEvent.LETTERS).alias("letters"),
    )
    return number_rows(listing, [desc("updt_dtm"), *_KEY], "row_no").rows.select(
        "row_no", *listing.columns
    )


def case_history(cases: DataFrame) -> DataFrame:
    """Explode each case's history into one row per event, numbered from 1 in insertion order."""
    events = cases.select(*_KEY, posexplode("history").alias("position", "event"))
    return events.select(*_KEY, (col("position") + 1).alias("event_seq"), "event.*")


def case_event_listing(cases: DataFrame) -> DataFrame:
    """List the events of all cases, newest first, numbered for pagination."""
    events = case_history(cases)
    sort_keys = [desc("updt_dtm"), *_KEY, desc("event_seq")]
    return number_rows(events, sort_keys, "row_no").rows.select(
        "row_no", *events.columns
    )


def run_activity(cases_before: DataFrame, processed_cases: DataFrame) -> DataFrame:
    """Return every case after a collection run, with that run's activity taken from ``processed_cases``."""
    activity_columns = {
        "opened": isnull("old_status"),
        "stopped": count_new_events(CaseEvent.STOP_LETTERS) > 0,
        "letters": count_new_events(*CaseEvent.LETTERS),
        "letter_type": get("letters.letter_type", 0),
    }
    cases = processed_cases.withColumns(activity_columns).unionByName(
        cases_before.filter(~is_true(is_live())), allowMissingColumns=True
    )
    listing = cases.select(
        *_KEY, "status", "acpr_net_amt", *activity_columns, "last_ltr_dt", "updt_dtm"
    )
    return listing.fillna({"opened": False, "stopped": False, "letters": 0})


def shared_debt_positions(
    receivables: DataFrame,
    claims: DataFrame,
    cases: DataFrame,
    links: DataFrame,
    posted_payments: DataFrame,
    processed_cases: DataFrame,
) -> DataFrame:
    """Return each receivable after a recovery run and a collection run, with its core claim count and run activity."""
    claim_counts = (
        join_core_claims(get_debt_claims(receivables, links), claims)
        .groupBy(*_KEY)
        .agg(F.count("*").alias("linked_claims"))
    )
    payment_counts = (
        posted_payments.filter(is_accepted())
        .groupBy(*_KEY)
        .agg(F.count("*").alias("accepted_payments"))
    )
    letter_count = count_new_events(*CaseEvent.LETTERS).cast("long").alias("letters")
    return (
        receivables.join(claim_counts, _KEY, "left")
        .select(*_KEY, "linked_claims", "acpr_sts", "acpr_net_amt")
        .join(payment_counts, _KEY, "left")
        .join(
            processed_cases.select(
                *_KEY, letter_count, isnull("old_status").alias("is_new")
            ),
            _KEY,
            "left",
        )
        .join(cases.select(*_KEY, col("status").alias("case_status")), _KEY, "left")
        .fillna(0, ["linked_claims", "accepted_payments", "letters"])
        .withColumn("opened", is_true("is_new"))
        .drop("is_new")
    )


def write_off_positions(
    receivables: DataFrame, cases: DataFrame, ledger: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return each receivable with its write-off counts from the case history and ledger, flagged if in ``summary``."""
    posting_counts = (
        ledger.filter(is_write_off())
        .groupBy(*_KEY)
        .agg(F.count("*").alias("swof_rows"))
    )
    case_columns = {
        "case_net_amt": col("acpr_net_amt"),
        "case_updt_dtm": col("updt_dtm"),
        "write_off_events": count_events("history", CaseEvent.WRITE_OFF).cast("long"),
    }
    balance_columns = ("acpr_sts", "acpr_net_amt", "acpr_woff_amt")
    return (
        receivables.join(
            summary.select(*_KEY, lit(True).alias("written_off")), _KEY, "left"
        )
        .join(
            cases.withColumns(case_columns).select(*_KEY, *case_columns), _KEY, "left"
        )
        .join(posting_counts, _KEY, "left")
        .select(
            *_KEY,
            "written_off",
            *balance_columns,
            "case_net_amt",
            "case_updt_dtm",
            "swof_rows",
            "write_off_events",
        )
        .fillna({"written_off": False, "swof_rows": 0, "write_off_events": 0})
    )


def period_activity(
    cases: DataFrame,
    case_events: DataFrame,
    write_offs: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return each case's current state with its activity from ``start_date`` to ``end_date``, inclusive."""
    event_date = as_date("updt_dtm")
    event_type = col("status")
    activity = (
        case_events.filter(event_date.between(start_date, end_date))
        .groupBy(*_KEY)
        .agg(
            count_if(event_type.isin(*CaseEvent.LETTERS)).cast("int").alias("letters"),
            F.min(when(col("opens_case"), event_date)).alias("opened_on"),
            F.min(when(event_type == CaseEvent.STOP_LETTERS, event_date)).alias(
                "stopped_on"
            ),
        )
    )
    dated_write_offs = write_offs.select(
        *_KEY, as_date("run_time").alias("written_off_on"), "write_off_amt"
    )
    return (
        cases.join(activity, _KEY, "left")
        .join(
            dated_write_offs.filter(
                col("written_off_on").between(start_date, end_date)
            ),
            _KEY,
            "left",
        )
        .select(
            *_KEY,
            "status",
            "acpr_net_amt",
            "last_ltr_dt",
            coalesce_count("letters").alias("letters"),
            "opened_on",
            "stopped_on",
            "written_off_on",
            coalesce_amount("write_off_amt").alias("write_off_amt"),
        )
    )


def letter_forecast(
    cases: DataFrame,
    receivables: DataFrame,
    claims: DataFrame,
    providers: DataFrame,
    ledger: DataFrame,
    period: RunPeriod,
    rules: Rules = STANDARD_RULES,
    warnings: DataFrame | None = None,
    links: DataFrame | None = None,
) -> DataFrame:
    """Forecast the letters sent by each run in the period, assuming no payments, for mail room planning."""
    worklist = with_receivables(cases.filter(is_live()), receivables)
    worklist = add_new_debts(
        worklist,
        eligible_receivables(receivables, rules, shared=links is not None),
        cases,
    )
    linked_claims = (
        None
        if links is None
        else join_core_claims(
            get_debt_claims(worklist.dropna(subset="receivable"), links), claims
        )
    )
    classified_cases = classify_providers(
        worklist, claims, providers, rules, warnings, linked_claims
    )
    processed_cases = process_cases(
        flag_holds(classified_cases, ledger), period, rules=rules
    )
    letters = processed_cases.select(
        "master_rows", "acpr_net_amt", inline_outer("letters")
    )
    return (
        letters.select("*", explode("due_links").alias("provider_type", "links"))
        .groupBy(as_date("run_time").alias("run_date"), "provider_type", "letter_type")
        .agg(
            F.sum(col("master_rows") * col("links")).alias("letters"),
            F.count("*").alias("cases"),
            total("acpr_net_amt").alias("amount_due"),
        )
    )


def write_off_limit_what_if(
    receivables: DataFrame, cases: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Simulate the next write-off run for each of ``limits``. Limits that produce no write-offs are omitted."""
    balances = provider_balances(write_off_candidates(receivables, cases))
    return (
        balances.withColumn("write_off_limit", explode(lit(sorted(set(limits)))))
        .filter("provider_net_amt < write_off_limit")
        .groupBy("write_off_limit")
        .agg(
            F.count("*").alias("provider_count"),
            F.sum("receivable_count").alias("receivable_count"),
            total("provider_net_amt").alias("write_off_amt"),
        )
    )


def letter_manifest(letters: DataFrame) -> DataFrame:
    """Return counts and amounts per provider and letter type, which the mail room uses to reconcile a batch."""
    group_keys = ["prpr_id", "provider_type", "letter_type"]
    case_totals = letters.groupBy(*group_keys, *_KEY).agg(
        F.min(null_if_empty(trim("prpr_name"))).alias("prpr_name"),
        F.count("*").alias("letters"),
        F.max("acpr_net_amt").alias("acpr_net_amt"),
        F.min("acpr_create_dt").alias("acpr_create_dt"),
    )
    return case_totals.groupBy(*group_keys).agg(
        F.min("prpr_name").alias("prpr_name"),
        F.sum("letters").alias("letters"),
        F.count("*").alias("cases"),
        total("acpr_net_amt").alias("amount_due"),
        F.min("acpr_create_dt").alias("oldest_create_dt"),
    )


def letter_yield(
    cases: DataFrame, ledger: DataFrame, response_time: timedelta = RESPONSE_TIME
) -> DataFrame:
    """Summarize recoveries by letter sequence number, attributing each repayment to the preceding letter.

    Each case's letter timestamps are stored in one small array, so matching a repayment needs no range join.
    """
    letter_events = F.filter(
        "history", lambda event: event["status"].isin(*CaseEvent.LETTERS)
    )
    letter_times = cases.select(
        *_KEY,
        sort_array(array_distinct(array_compact(letter_events["updt_dtm"]))).alias(
            "sent"
        ),
    )
    sent_letters = letter_times.select(
        "acpr_type", posexplode("sent").alias("position", "time")
    )
    sent_letters = sent_letters.groupBy(
        "acpr_type", (col("position") + 1).alias("letter_no")
    ).agg(F.count("*").alias("letters"))

    paid_at = col("acrh_create_dt")
    responses = (
        lookup_join(ledger.filter(is_recovery()), letter_times, _KEY, "inner")
        .withColumn(
            "letter_no",
            array_size(F.filter("sent", lambda sent_at: sent_at <= paid_at)),
        )
        .filter(paid_at <= get("sent", col("letter_no") - 1) + response_time)
        .groupBy("acpr_type", "letter_no")
        .agg(
            count_distinct("acpr_ref_id", "acpr_sub_type").alias("answered"),
            F.count("*").alias("payments"),
            total("acrh_amt").alias("recovered"),
        )
    )
    yields = sent_letters.join(responses, ["acpr_type", "letter_no"], "left").fillna(0)
    return yields.withColumn("answer_rate", safe_ratio("answered", "letters"))


def case_transition_times(cases: DataFrame) -> DataFrame:
    """Compute the frequency and duration in days of transitions between consecutive case events.

    Transitions are derived within each case's row. The exact median comes from a histogram with one row per duration.
    """
    valid_events = F.filter(
        "history",
        lambda event: event["status"].isNotNull() & event["updt_dtm"].isNotNull(),
    )

    def build_transition(from_event: Column, to_event: Column) -> Column:
        transition_type = struct(
            from_event["status"].alias("from_event"),
            to_event["status"].alias("to_event"),
        )
        return struct(
            transition_type.alias("kind"),
            days_between(from_event["updt_dtm"], to_event["updt_dtm"]).alias("days"),
        )

    is_first_in_case = (
        array_position("moves.kind", col("move.kind")) == col("position") + 1
    )
    histogram = (
        cases.select(sort_history(array_distinct(valid_events)).alias("events"))
        .select(
            zip_with(
                "events", F.slice("events", 2, array_size("events")), build_transition
            ).alias("moves")
        )
        .select("moves", posexplode_outer("moves").alias("position", "move"))
        .filter(isnotnull("move.days"))
        .groupBy("move.kind.from_event", "move.kind.to_event", "move.days")
        .agg(F.count("*").alias("moves"), count_if(is_first_in_case).alias("cases"))
    )
    transition_window = Window.partitionBy("from_event", "to_event")
    at_or_above_median = F.sum("moves").over(
        transition_window.orderBy("days")
    ) * 2 >= F.sum("moves").over(transition_window)
    return (
        histogram.withColumn("past_middle", at_or_above_median)
        .groupBy("from_event", "to_event")
        .agg(
            F.sum("moves").alias("moves"),
            F.sum("cases").alias("case_count"),
            safe_ratio(F.sum(col("days") * col("moves")), F.sum("moves")).alias(
                "mean_days"
            ),
            F.min(when(col("past_middle"), col("days"))).alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )
