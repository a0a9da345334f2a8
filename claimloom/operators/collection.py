"""Debt collection: open cases for collectable debts, sync them with receivables, send letters and close expired cases.

All inputs for a case are joined once into a worklist; the stages then only update columns within each row. As long
as the accounting data is unchanged, a case simply follows its letter schedule, so each stage computes which daily run
of the period it applies to. Backfilling ten days therefore costs no more than a single run.

A debt shared by several claims may belong to several provider classes. Its row stores only the link count per class,
so the schedule is evaluated once per case, and the links are joined again only to address the letters.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import Flag, auto
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    flatten,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_filter,
    map_keys,
    map_values,
    posexplode,
    sequence,
    size,
    struct,
    timestamp_add,
    transform,
    when,
)

from claimloom.codes import (
    CaseEvent,
    CaseStatus,
    Network,
    ProviderClass,
    ReceivableStatus,
)
from claimloom.functions.columns import (
    ColumnOrName,
    coalesce_count,
    array_size_or_zero,
    translate_code,
)
from claimloom.functions.dates import days_between, moment
from claimloom.functions.money import coalesce_amount
from claimloom.functions.receivables import (
    append_event,
    append_events,
    count_events,
    is_hold_release,
    has_event,
    history_entry,
    is_active,
    is_collectable_type,
    is_hold,
)
from claimloom.operators.joins import lookup_join, semi_join_batch
from claimloom.rules import STANDARD_RULES, Rules
from claimloom.sources.tables import (
    CASE_EVENTS,
    CLOSED,
    LETTERS,
    MAILING_COLUMNS,
    OPEN,
    RECEIVABLE_KEY,
)
from claimloom.sources.warnings import explode_warnings

# Join key for holds. A hold applies to both receivable types with the same reference ID and sub-type.
HOLD_SCOPE = ["acpr_ref_id", "acpr_sub_type"]

_NETWORKS = {ProviderClass.PAR: Network.IN, ProviderClass.NON_PAR: (Network.OUT,)}

_STATUS_AFTER = {
    CaseEvent.VOID: CaseStatus.VOID,
    CaseEvent.CLOSE: CaseStatus.CLOSE,
    CaseEvent.HOLD: CaseStatus.HOLD,
    CaseEvent.HOLD_REMOVED: CaseStatus.REOPEN,
    CaseEvent.STOP_LETTERS: CaseStatus.CLOSE,
}


class Stage(Flag):
    """The stages of a collection run, in execution order."""

    OPEN = auto()
    TRANSITION = auto()
    LETTER = auto()
    STOP = auto()
    ALL = OPEN | TRANSITION | LETTER | STOP


@dataclass(frozen=True)
class RunPeriod:
    """Consecutive daily runs at the same time of day, indexed from 0."""

    first_run: datetime
    runs: int = 1

    @property
    def last_run(self) -> datetime:
        return self.first_run + timedelta(days=self.runs - 1)

    def time_of(self, run: Column) -> Column:
        return timestamp_add("DAY", run, moment(self.first_run))

    def run_when(self, timestamp_col: str, age_days: Column | int) -> Column:
        """Return the index of the run when ``timestamp_col`` is ``age_days`` old. It may fall outside the period."""
        return age_days - days_between(timestamp_col, moment(self.first_run))


def with_receivables(cases: DataFrame, receivables: DataFrame) -> DataFrame:
    """Build the initial worklist: each case with its payee, claim and ``receivable`` (current status and balance)."""
    lookup_df = semi_join_batch(receivables, cases, RECEIVABLE_KEY).select(
        *RECEIVABLE_KEY, *_receivable_columns()
    )
    return cases.join(lookup_df, list(RECEIVABLE_KEY), "left")


def eligible_receivables(
    receivables: DataFrame, rules: Rules = STANDARD_RULES, shared: bool = False
) -> DataFrame:
    """Return receivables eligible for a case once old enough. If ``shared``, include those below the minimum."""
    has_eligible_balance = (col("acpr_net_amt") >= rules.collection_minimum) | (
        (col("acpr_net_amt") > 0) & shared
    )
    return receivables.filter(
        is_active() & is_collectable_type(rules) & has_eligible_balance
    )


def add_new_debts(
    worklist: DataFrame, eligible: DataFrame, cases: DataFrame
) -> DataFrame:
    """Append a row with a null status for each eligible receivable that has never had a case."""
    new_debts = eligible.join(
        semi_join_batch(cases, eligible, RECEIVABLE_KEY),
        list(RECEIVABLE_KEY),
        "left_anti",
    )
    new_rows = new_debts.select(
        *RECEIVABLE_KEY, "acpr_create_dt", "acpr_net_amt", *_receivable_columns()
    )
    return worklist.unionByName(new_rows, allowMissingColumns=True)


def get_debt_claims(debts: DataFrame, links: DataFrame) -> DataFrame:
    """Return distinct debt-claim pairs: each debt's own claim plus all claims linked to its reference ID."""
    direct_claims = debts.select(*RECEIVABLE_KEY, "clcl_id")
    return (
        lookup_join(links, direct_claims.drop("clcl_id"), "acpr_ref_id", "inner")
        .unionByName(direct_claims)
        .distinct()
    )


def join_core_claims(debt_claims: DataFrame, claims: DataFrame) -> DataFrame:
    """Inner join the output of ``get_debt_claims`` to ``claims``, adding the claim sub-type and network."""
    return lookup_join(debt_claims, _origins(claims, debt_claims), "clcl_id", "inner")


def classify_providers(
    worklist: DataFrame,
    claims: DataFrame,
    providers: DataFrame,
    rules: Rules = STANDARD_RULES,
    warnings: DataFrame | None = None,
    debt_claims: DataFrame | None = None,
) -> DataFrame:
    """Add ``provider_type`` and the payee's ``master_rows`` count. A debt with no matching claim has a null class.

    ``warnings`` defaults to those nested in ``providers``. For shared debts, ``debt_claims`` is the output of
    ``join_core_claims``, and the maximum network code among a debt's claims determines its ``provider_type``. In either
    case, ``linked_claims`` counts the debt's claims and ``class_links`` maps each provider class to its claim count.
    """
    warnings = explode_warnings(providers) if warnings is None else warnings
    va_payees = warnings.filter(col("wmds_seq_no") == rules.va_warning).select(
        "prpr_id", lit(True).alias("_va")
    )
    payees = (
        va_payees.union(providers.select("prpr_id", lit(False)))
        .groupBy("prpr_id")
        .agg(bool_or("_va").alias("_va"), count_if(~col("_va")).alias("master_rows"))
    )
    provider_type = col("provider_type")
    class_links = when(
        provider_type.isNotNull(), create_map(provider_type, "linked_claims")
    )
    if debt_claims is None:
        enriched = lookup_join(
            worklist,
            _origins(claims, worklist).withColumn("linked_claims", lit(1)),
            "clcl_id",
        )
    else:
        class_counts = (
            expr
            for name in _NETWORKS
            for expr in (lit(name), count_if(_class_by_network() == name))
        )
        claim_stats = debt_claims.groupBy(*RECEIVABLE_KEY).agg(
            count("*").alias("linked_claims"),
            F.max("clcl_ntwk_ind").alias("clcl_ntwk_ind"),
            map_filter(
                create_map(*class_counts), lambda _, link_count: link_count > 0
            ).alias("class_links"),
        )
        enriched = worklist.join(claim_stats, list(RECEIVABLE_KEY), "left")
        class_links = when(col("_va"), class_links).otherwise(col("class_links"))
    has_claim = isnotnull("linked_claims")
    class_cols = {
        "has_claim": has_claim,
        "provider_type": when(has_claim & col("_va"), ProviderClass.VA).otherwise(
            _class_by_network()
        ),
        "master_rows": coalesce_count("master_rows"),
    }
    return (
        lookup_join(enriched, payees, "prpr_id")
        .withColumns(class_cols)
        .withColumn("class_links", class_links)
        .drop("_va")
    )


def count_active_holds(ledger: DataFrame) -> DataFrame:
    """Count unreleased ``holds`` per ``HOLD_SCOPE``, keeping only positive counts. Posting times are ignored."""
    postings = ledger.filter(is_hold() | is_hold_release()).groupBy(*HOLD_SCOPE)
    return postings.agg(
        F.sum(when(is_hold_release(), -1).otherwise(1)).alias("holds")
    ).filter("holds > 0")


def flag_holds(worklist: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``held`` flag that marks cases with an active hold."""
    return (
        lookup_join(worklist, count_active_holds(ledger), HOLD_SCOPE)
        .withColumn("held", isnotnull("holds"))
        .drop("holds")
    )


def process_cases(
    worklist: DataFrame,
    period: RunPeriod,
    stages: Stage = Stage.ALL,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the state of each case after all runs in the period.

    Each row also retains its ``old_status`` and its previous history length in ``stored_events``. Only the transition
    stage requires ``flag_holds``; all other stages require ``classify_providers``.
    """
    cases = worklist.withColumns(
        {
            "old_status": col("status"),
            "stored_events": array_size_or_zero("history"),
            "first_run": lit(0),
        }
    )
    if Stage.OPEN in stages:
        cases = open_cases(cases, period, rules)
    if Stage.TRANSITION in stages:
        cases = transition_cases(refresh_case_balances(cases), period)
    if Stage.LETTER in stages:
        cases = record_letters(cases, period, rules)
    if Stage.STOP in stages:
        cases = stop_letters(cases, period, rules)
    if Stage.TRANSITION in stages:
        # Each balance refresh updates the timestamp. Cases in a terminal status keep the time of their last event.
        cases = _update_where(
            cases, is_live() & isnotnull("receivable"), updt_dtm=moment(period.last_run)
        )
    return cases.drop("first_run")


def open_cases(cases: DataFrame, period: RunPeriod, rules: Rules) -> DataFrame:
    """Open a case for each new debt in the ``first_run`` where it qualifies; drop those that do not within the period.

    A debt's balance counts towards the collection minimum once per linked claim. An opening event is added to every
    open case that lacks one, including existing cases.
    """
    is_new = isnull("status")
    first_run = col("first_run")
    opening_run = _clamp_to_first_run(
        period.run_when(
            "acpr_create_dt", _letter_calendar_day("opens_at", rules, "provider_type")
        )
    )
    meets_minimum = (
        col("acpr_net_amt") * col("linked_claims") >= rules.collection_minimum
    )
    cases = _update_where(
        cases, is_new, first_run=when(meets_minimum, opening_run)
    ).filter(first_run < period.runs)
    cases = _update_where(
        cases, is_new, status=lit(CaseStatus.OPEN), updt_dtm=period.time_of(first_run)
    )
    lacks_event = (col("status") == CaseStatus.OPEN) & ~has_event(
        "history", CaseEvent.OPEN
    )
    return _update_where(
        cases,
        lacks_event,
        history=append_event("history", lit(CaseEvent.OPEN), period.time_of(first_run)),
    )


def refresh_case_balances(cases: DataFrame) -> DataFrame:
    return _update_where(
        cases,
        is_live() & isnotnull("receivable"),
        acpr_net_amt=col("receivable.acpr_net_amt"),
    )


def transition_cases(cases: DataFrame, period: RunPeriod) -> DataFrame:
    """Void, close, hold or reopen live cases, in that order of precedence."""
    is_on_hold = col("status") == CaseStatus.HOLD
    has_active_hold = col("held")
    event = (
        when(col("receivable.acpr_sts") == ReceivableStatus.VOID, CaseEvent.VOID)
        .when(coalesce_amount("acpr_net_amt") == 0, CaseEvent.CLOSE)
        .when(has_active_hold & ~is_on_hold, CaseEvent.HOLD)
        .when(~has_active_hold & is_on_hold, CaseEvent.HOLD_REMOVED)
    )
    return _change_status(
        cases, when(is_live(), event), period.time_of(col("first_run"))
    )


def record_letters(cases: DataFrame, period: RunPeriod, rules: Rules) -> DataFrame:
    """Add the ``letters`` due in the period, and append one history event per letter, claim link and payee address.

    An initial letter can be sent until its provider class's final stop day. Follow-ups are sent at fixed intervals
    while the class is not overdue, up to the run that stops the case. ``due_links`` is the subset of ``class_links``
    that a letter is sent for.
    """
    is_mailable = (
        _is_workable()
        & (col("acpr_net_amt") >= rules.collection_minimum)
        & (col("master_rows") > 0)
    )
    no_prior_letter = isnull("last_ltr_dt")
    interval = rules.days_between_letters
    first_letter_at, stops_at = (
        partial(_letter_calendar_day, day, rules)
        for day in ("first_letter_at", "stops_at")
    )
    initial_due_run = period.run_when(
        "acpr_create_dt", _earliest_calendar_day(first_letter_at)
    )
    due_run = when(no_prior_letter, initial_due_run).otherwise(
        period.run_when("last_ltr_dt", interval)
    )
    end_run = least(_stopping_run(period, rules), lit(period.runs - 1))
    cases = cases.withColumns({"_next": _clamp_to_first_run(due_run), "_last": end_run})
    next_run = col("_next")
    last_run = col("_last")

    def build_letter(run: Column) -> Column:
        is_initial = no_prior_letter & (run == next_run)
        age_days = run - period.run_when("acpr_create_dt", 0)

        def is_due(provider_type: Column, _: Column) -> Column:
            in_initial_window = (age_days >= first_letter_at(provider_type)) & (
                age_days < stops_at(provider_type)
            )
            return when(is_initial, in_initial_window).otherwise(
                age_days < _overdue_at(rules, provider_type)
            )

        prev_letter_time = when(run == next_run, col("last_ltr_dt")).otherwise(
            period.time_of(run - interval)
        )
        return struct(
            period.time_of(run).alias("run_time"),
            when(is_initial, CaseEvent.INITIAL_LETTER)
            .otherwise(CaseEvent.FOLLOW_UP_LETTER)
            .alias("letter_type"),
            prev_letter_time.alias("last_ltr_dt"),
            map_filter("class_links", is_due).alias("due_links"),
        )

    def build_events(letter: Column) -> Column:
        link_count = aggregate(
            map_values(letter["due_links"]), lit(0).cast("long"), lambda acc, x: acc + x
        )
        num_copies = (link_count * col("master_rows")).cast("int")
        return array_repeat(
            history_entry(letter["letter_type"], letter["run_time"]), num_copies
        )

    scheduled = transform(sequence(next_run, last_run, lit(interval)), build_letter)
    letters = when(
        is_mailable & (next_run <= last_run),
        F.filter(scheduled, lambda letter: size(letter["due_links"]) > 0),
    )
    last_letter_time = array_max("letters.run_time")
    return _update_where(
        cases.withColumn("letters", letters).drop("_next", "_last"),
        size("letters") > 0,
        history=append_events("history", flatten(transform("letters", build_events))),
        last_ltr_dt=last_letter_time,
        updt_dtm=last_letter_time,
    )


def stop_letters(cases: DataFrame, period: RunPeriod, rules: Rules) -> DataFrame:
    """Close cases that reach the stop day of any of their provider classes, whether or not a letter was sent."""
    cases = cases.withColumn("_stop", _stopping_run(period, rules))
    stop_run = col("_stop")
    event = when(_is_workable() & (stop_run < period.runs), CaseEvent.STOP_LETTERS)
    return _change_status(cases, event, period.time_of(stop_run)).drop("_stop")


def due_letters(
    processed_cases: DataFrame,
    providers: DataFrame,
    debt_claims: DataFrame | None = None,
) -> DataFrame:
    """Return one row per due letter, claim and payee master row, with the payee's name and address."""
    letters = processed_cases.drop("last_ltr_dt").select("*", inline("letters"))
    if debt_claims is not None:
        claim_letters = lookup_join(
            debt_claims,
            letters.drop("clcl_id", "clcl_ntwk_ind"),
            RECEIVABLE_KEY,
            "inner",
        )
        claim_class = when(
            col("provider_type") == ProviderClass.VA, ProviderClass.VA
        ).otherwise(_class_by_network())
        letters = claim_letters.withColumn("provider_type", claim_class).filter(
            "map_contains_key(due_links, provider_type)"
        )
    addressed = lookup_join(
        letters, providers.select("prpr_id", *MAILING_COLUMNS), "prpr_id", "inner"
    )
    return addressed.select(*LETTERS.columns)


def count_new_events(*event_types: str) -> Column:
    """Count the events of the given types that processing added to a case."""
    return count_events(_new_history_entries(), *event_types)


def new_events(processed_cases: DataFrame) -> DataFrame:
    """Return the new history events of processed cases, with sequence numbers continuing from the stored events."""
    exploded = processed_cases.select(
        *RECEIVABLE_KEY,
        "old_status",
        "stored_events",
        posexplode(_new_history_entries())
    )
    # Backfilling a missing opening event on an existing case does not count as opening it.
    opens_case = isnull("old_status") & (col("pos") == 0)
    numbered = exploded.withColumns(
        {"event_seq": F.expr("stored_events + pos + 1"), "opens_case": opens_case}
    )
    return numbered.select("*", "col.*").select(*CASE_EVENTS.columns)


def is_live() -> Column:
    """Check whether the case has a non-terminal status. Collection never updates terminal cases."""
    return col("status").isin(*CaseStatus.LIVE)


def case_state() -> Column:
    """Return a worklist case's partition value. A terminal case stays ``OPEN`` while its debt can be written off."""
    may_be_owed = isnull("receivable") | (
        col("receivable.acpr_sts") == ReceivableStatus.ACTIVE
    )
    return when(is_live() | may_be_owed, OPEN).otherwise(CLOSED)


def _is_workable() -> Column:
    return col("status").isin(*CaseStatus.WORKABLE)


def _new_history_entries() -> Column:
    return F.slice("history", col("stored_events") + 1, array_size_or_zero("history"))


def _receivable_columns() -> list[Column]:
    current_state = struct(
        "acpr_sts", coalesce_amount("acpr_net_amt").alias("acpr_net_amt")
    )
    return [
        col("acpr_payee_id").alias("prpr_id"),
        col("clcl_id"),
        current_state.alias("receivable"),
    ]


def _origins(claims: DataFrame, debts: DataFrame) -> DataFrame:
    return semi_join_batch(claims, debts, ["clcl_id"]).select(
        "clcl_id", "clcl_sub_type", "clcl_ntwk_ind"
    )


def _class_by_network() -> Column:
    return translate_code(
        "clcl_ntwk_ind",
        {code: name for name, codes in _NETWORKS.items() for code in codes},
    )


def _letter_calendar_day(day: str, rules: Rules, provider_type: ColumnOrName) -> Column:
    """Look up the field named by ``day`` in the provider class's ``LetterSchedule``; null if there is no class."""
    return translate_code(
        provider_type,
        {entry.provider_type: getattr(entry, day) for entry in rules.calendars},
    )


def _earliest_calendar_day(get_day: Callable[[Column], Column]) -> Column:
    """Return the minimum of ``get_day`` across the case's provider classes."""
    return array_min(
        transform(map_keys("class_links"), lambda provider_type: get_day(provider_type))
    )


def _overdue_at(rules: Rules, provider_type: Column) -> Column:
    small_balance_day, default_day = (
        _letter_calendar_day(day, rules, provider_type)
        for day in ("small_balance_stops_at", "stops_at")
    )
    return when(col("acpr_net_amt") < rules.small_balance, small_balance_day).otherwise(
        default_day
    )


def _stopping_run(period: RunPeriod, rules: Rules) -> Column:
    return _clamp_to_first_run(
        period.run_when(
            "acpr_create_dt", _earliest_calendar_day(partial(_overdue_at, rules))
        )
    )


def _clamp_to_first_run(run: Column) -> Column:
    """Clamp the run index to at least the case's ``first_run``. Null means never due and is preserved."""
    return when(run < col("first_run"), col("first_run")).otherwise(run)


def _update_where(cases: DataFrame, condition: Column, **updates: Column) -> DataFrame:
    return cases.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def _change_status(cases: DataFrame, event: Column, event_time: Column) -> DataFrame:
    """Where ``event`` is not null, append it to the history and apply the corresponding status transition."""
    return _update_where(
        cases.withColumn("_event", event),
        isnotnull("_event"),
        status=translate_code("_event", _STATUS_AFTER),
        history=append_event("history", col("_event"), event_time),
        updt_dtm=event_time,
    ).drop("_event")
