"""Probabilistic record linkage for patients with no exact member match.

Implements the Fellegi-Sunter (1969) model. Patient and member records are compared field by field. Each comparison
outcome has a u-probability (its frequency among non-matches), estimated from random pairs, and an m-probability (its
frequency among true matches). The m-probabilities are estimated without labels by expectation-maximisation (EM) over
all submissions. A patient matches at most one member, so confidence is split between members with the same name.
"""

import logging
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_max,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    date_add,
    day,
    explode,
    expr,
    inline,
    levenshtein,
    lit,
    make_date,
    month,
    pmod,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    year,
    zip_with,
)

from claimloom.functions.columns import coalesce_count
from claimloom.models.store import ModelFolder
from claimloom.operators.joins import lookup_join
from claimloom.operators.names import (
    MAX_EDIT_DISTANCE,
    PERSON_KEY,
    normalize_member_names,
    fuzzy_match_names,
    normalize_patient_names,
)
from claimloom.operators.ordering import number_rows
from claimloom.sources.scratch import checkpoint, checkpoint_with_metric

logger = logging.getLogger(__name__)

# Comparison outcomes per field. A null on either side yields MISSING, which does not affect the match odds.
_NAME_OUTCOMES = ("same", "one edit", "two edits", "extra words", "different")
OUTCOMES = {
    "first": _NAME_OUTCOMES,
    "last": _NAME_OUTCOMES,
    "birth_dt": (
        "same",
        "one day off",
        "one year off",
        "day and month swapped",
        "different",
    ),
    "initial": ("same", "different"),
}
MISSING = "missing"

_COMPARISON_FIELDS = list(OUTCOMES)
_MAX_ITERATIONS = 100
_TOLERANCE = 0.001
# Number of members sampled per patient to estimate the u-probabilities (chance agreement between non-matches).
_NON_MATCHES_PER_PATIENT = 8
_DECIMALS = 8

OutcomeRates = dict[str, dict[str, float]]


def link_patients(
    submissions: DataFrame, members: DataFrame, folder: ModelFolder
) -> DataFrame:
    """Train and save the model, then return one row per submission that exact member matching would reject.

    ``meme_id`` is the most likely member and ``confidence`` is its match probability; they are null and 0 respectively
    if there are no candidates. ``evidence`` lists the comparison outcome for each field.
    """
    submitted = normalize_patient_names(submissions).select(
        "submission_id", struct(*_COMPARISON_FIELDS).alias("patient")
    )
    patients = checkpoint(
        submitted.groupBy("patient").agg(F.count("*").alias("submissions"))
    )
    grouped_members = normalize_member_names(members).groupBy(
        struct(*_COMPARISON_FIELDS).alias("member")
    )
    enrolled, member_count = checkpoint_with_metric(
        grouped_members.agg(
            F.min("meme_id").alias("meme_id"),
            count_distinct("meme_id").alias("members"),
            F.count("*").alias("rows"),
        ),
        coalesce_count(F.sum("members")),
    )
    candidates = checkpoint(_collect_candidates(patients, enrolled))

    def train() -> None:
        u_probs = _estimate_u_probabilities(patients, enrolled)
        folder.save("linkage", _learn(candidates, u_probs, member_count))

    folder.train_once(train)
    scored = _add_match_odds(candidates, folder.load("linkage"))
    ranked = zip_with(
        "odds",
        "choices",
        lambda odds, candidate: struct(
            odds, -candidate["meme_id"], candidate.alias("choice")
        ),
    )
    best_candidate = array_max(ranked)["choice"]
    best_matches = scored.withColumn("best", best_candidate).select(
        "patient",
        _is_exact_match().alias("exact"),
        "best.meme_id",
        (array_max("odds") / col("all_odds")).alias("confidence"),
        _array_sum(col("choices.members")).cast("long").alias("candidates"),
        concat_ws(
            ", ", *(concat(lit(f"{field}: "), f"best.{field}") for field in OUTCOMES)
        ).alias("evidence"),
    )
    unmatched = lookup_join(submitted, best_matches, "patient").filter(
        "exact IS NOT TRUE"
    )
    return unmatched.drop("patient", "exact").fillna(0, ["confidence", "candidates"])


def _collect_candidates(patients: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Collect each patient's candidate members into an array with one entry per comparison pattern."""
    key_pairs = _find_candidate_pairs(
        patients.select("patient.*"), enrolled.select("member.*", "rows")
    )
    pairs = lookup_join(
        key_pairs,
        patients.withColumn("asked", _person_struct(col("patient"))),
        "asked",
        "inner",
    )
    pairs = lookup_join(
        pairs,
        enrolled.withColumn("found", _person_struct(col("member"))),
        "found",
        "inner",
    )
    patterns = pairs.groupBy("patient", "submissions", *_field_comparisons()).agg(
        F.min("meme_id").alias("meme_id"),
        F.sum("members").alias("members"),
        F.sum("rows").alias("rows"),
    )
    candidate = struct(*OUTCOMES, "members", "rows", "meme_id")
    return patterns.groupBy("patient", "submissions").agg(
        sort_array(collect_list(candidate)).alias("choices")
    )


def _find_candidate_pairs(patients: DataFrame, members: DataFrame) -> DataFrame:
    """Pair patient (``asked``) and member (``found``) name and birth date keys that differ by at most one error.

    Most patients match exactly one member and need no further search. For the rest, fuzzy name matching finds
    misspellings. All other errors are reversed on one side and resolved with an equi-join, so the number of pairs is
    linear in the number of people, however common a name or date is.
    """
    patient_keys = patients.select(*PERSON_KEY).distinct()
    unique_members = (
        members.groupBy(*PERSON_KEY).agg(F.sum("rows").alias("rows")).filter("rows = 1")
    )
    joined = checkpoint(
        lookup_join(patient_keys, unique_members, PERSON_KEY).select(
            struct(*PERSON_KEY).alias("asked"), "rows"
        )
    )
    exact_pairs = joined.filter("rows IS NOT NULL").select(
        "asked", col("asked").alias("found")
    )

    unmatched_keys = joined.filter("rows IS NULL").select("asked")
    member_keys = members.select(struct(*PERSON_KEY).alias("found")).distinct()
    patient, member = col("asked"), col("found")

    def build_null_variants(person: Column) -> list[Column]:
        return [_person_struct(person, **{field: lit(None)}) for field in PERSON_KEY]

    corrections = [
        patient,
        *build_null_variants(patient),
        *(
            _person_struct(patient, birth_dt=date)
            for dates in _date_error_variants(patient["birth_dt"]).values()
            for date in dates
        ),
        *(
            _person_struct(patient, **{field: _first_word(patient[field])})
            for field in ("first", "last")
        ),
    ]
    corrected_pairs = lookup_join(
        unmatched_keys.withColumn("found", explode(array(*corrections))),
        member_keys,
        "found",
        "left_semi",
    )
    incomplete_pairs = lookup_join(
        member_keys.withColumn("asked", explode(array(*build_null_variants(member)))),
        unmatched_keys,
        "asked",
        "left_semi",
    )
    fuzzy_pairs = fuzzy_match_names(unmatched_keys.select("asked.*"), members).select(
        struct(*PERSON_KEY).alias("asked"),
        struct(
            "birth_dt",
            col("member_first").alias("first"),
            col("member_last").alias("last"),
        ).alias("found"),
    )
    return (
        corrected_pairs.unionByName(incomplete_pairs)
        .unionByName(fuzzy_pairs)
        .distinct()
        .unionByName(exact_pairs)
    )


def _person_struct(record: Column, **changed: Column) -> Column:
    return struct(
        *(changed.get(field, record[field]).alias(field) for field in PERSON_KEY)
    )


def _first_word(name: Column) -> Column:
    return regexp_extract(name, r"\A[^ -]*", 0)


def _date_error_variants(date: Column) -> dict[str, list[Column]]:
    """Return the possible corrections of a date, keyed by error type."""
    return {
        "one day off": [date_add(date, -1), date_add(date, 1)],
        "one year off": [add_months(date, -12), add_months(date, 12)],
        "day and month swapped": [
            when(day(date) <= 12, make_date(year(date), day(date), month(date)))
        ],
    }


def _field_comparisons() -> list[Column]:
    """Return a comparison outcome column for each field of the ``patient`` and ``member`` structs."""
    comparisons = []
    for field in OUTCOMES:
        patient_value = col(f"patient.{field}")
        member_value = col(f"member.{field}")
        outcome = when(patient_value.isNull() | member_value.isNull(), MISSING).when(
            patient_value == member_value, "same"
        )
        if field == "birth_dt":
            for error_type, dates in _date_error_variants(patient_value).items():
                outcome = outcome.when(member_value.isin(*dates), error_type)
        elif field != "initial":
            edit_distance = levenshtein(patient_value, member_value, MAX_EDIT_DISTANCE)
            outcome = outcome.when(edit_distance == 1, "one edit").when(
                edit_distance == 2, "two edits"
            )
            outcome = outcome.when(
                _first_word(patient_value) == member_value, "extra words"
            )
        comparisons.append(outcome.otherwise("different").alias(field))
    return comparisons


def _estimate_u_probabilities(patients: DataFrame, enrolled: DataFrame) -> OutcomeRates:
    """Estimate the u-probabilities by comparing each patient with a hash-based sample of members."""
    indexed_members, count = number_rows(
        enrolled.select("member"), ["member"], "lot", after=-1
    )
    draws = patients.select(
        "patient",
        explode(sequence(lit(1), lit(_NON_MATCHES_PER_PATIENT))).alias("draw"),
    )
    pairs = draws.withColumn(
        "lot", pmod(xxhash64("patient", "draw"), lit(max(count, 1)))
    ).join(indexed_members, "lot")
    return _outcome_rates(pairs.groupBy(*_field_comparisons()).count().collect())


def _outcome_rates(pattern_counts: list) -> OutcomeRates:
    """Compute each field's outcome probabilities from a ``count`` per comparison pattern, smoothed to avoid zeros."""
    rates = {}
    for field, outcomes in OUTCOMES.items():
        counts = Counter(dict.fromkeys(outcomes, 0.5))
        for pattern in pattern_counts:
            if pattern[field] != MISSING:
                counts[pattern[field]] += pattern["count"]
        probs = {
            outcome: round(count / counts.total(), _DECIMALS)
            for outcome, count in counts.items()
        }
        rates[field] = {
            outcome: max(prob, 10**-_DECIMALS) for outcome, prob in probs.items()
        }
    return rates


def _learn(candidates: DataFrame, u_probs: OutcomeRates, member_count: int) -> dict:
    """Fit the m-probabilities by EM, alternately scoring candidates and re-estimating from expected outcome counts."""
    m_probs = {
        field: {
            outcome: 0.9 if outcome == "same" else 0.1 / (len(outcomes) - 1)
            for outcome in outcomes
        }
        for field, outcomes in OUTCOMES.items()
    }
    model = {"member_count": member_count, "strangers": u_probs, "garbling": m_probs}
    # Patients with identical candidate patterns score the same, so pre-aggregate them to keep each iteration small.
    patterns = transform(
        "choices", lambda candidate: candidate.dropFields("meme_id", "rows")
    ).alias("choices")
    pattern_groups = checkpoint(
        candidates.groupBy(patterns).agg(F.sum("submissions").alias("submissions"))
    )
    expected_count = (
        col("submissions") * col("choices.members") * col("odds") / col("all_odds")
    )
    for iteration in range(1, _MAX_ITERATIONS + 1):
        scored = _add_match_odds(pattern_groups, model).select(
            "submissions", "all_odds", inline(arrays_zip("choices", "odds"))
        )
        pattern_counts = scored.groupBy(
            *(f"choices.{field}" for field in OUTCOMES)
        ).agg(F.sum(expected_count).alias("count"))
        prev_m_probs, model["garbling"] = model["garbling"], _outcome_rates(
            pattern_counts.collect()
        )
        deltas = (
            abs(rate - prev_m_probs[field][outcome])
            for field in OUTCOMES
            for outcome, rate in model["garbling"][field].items()
        )
        if max(deltas) < _TOLERANCE:
            return model | {"passes": iteration, "converged": True}
    logger.warning("The rates of garbling still move after %d passes", _MAX_ITERATIONS)
    return model | {"passes": _MAX_ITERATIONS, "converged": False}


def _add_match_odds(candidates: DataFrame, model: dict) -> DataFrame:
    """Add per-member ``odds`` for each candidate entry, and ``all_odds``, the total including the no-match case.

    The prior assumes that a patient with no exact match has a 50% chance of being a member.
    """

    def build_bayes_factor_sql(field: str) -> str:
        m_probs = model["garbling"][field]
        u_probs = model["strangers"][field]
        cases = " ".join(
            f"WHEN '{outcome}' THEN {m_probs[outcome] / u_probs[outcome]!r}D"
            for outcome in OUTCOMES[field]
        )
        return f"CASE choice.{field} {cases} ELSE 1D END"

    odds = expr(
        f"transform(choices, choice -> {' * '.join(map(build_bayes_factor_sql, OUTCOMES))} / {max(model['member_count'], 1)})"
    )
    all_odds = 1 + _array_sum(
        zip_with(
            "odds", "choices.members", lambda member_odds, count: member_odds * count
        )
    )
    return candidates.withColumn("odds", odds).withColumn("all_odds", all_odds)


def _is_exact_match() -> Column:
    """Check whether exactly one member row matches on name and birth date, using the initial as a tiebreaker."""
    key_matches = expr(
        "filter(choices, one -> one.first = 'same' AND one.last = 'same' AND one.birth_dt = 'same')"
    )
    with_same_initial = F.filter(
        key_matches, lambda candidate: candidate["initial"] == "same"
    )
    return (_array_sum(key_matches["rows"]) == 1) | (
        _array_sum(with_same_initial["rows"]) == 1
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
