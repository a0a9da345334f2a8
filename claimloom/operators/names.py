"""Fuzzy matching of patient names to member names by edit distance, without a cross join."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    inline,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from claimloom.functions.text import cut, text_key
from claimloom.operators.intake import FIELD_WIDTHS
from claimloom.operators.joins import lookup_join

PERSON_KEY = ["birth_dt", "first", "last"]
MAX_EDIT_DISTANCE = 2


def normalize_patient_names(submissions: DataFrame) -> DataFrame:
    """Return deduplicated submissions with patient names truncated to the staging widths and normalized."""
    first, last, middle = (
        text_key(cut(name, FIELD_WIDTHS[name]))
        for name in ("meme_first_name", "meme_last_name", "mid_init")
    )
    name_cols = (
        first.alias("first"),
        last.alias("last"),
        cut(middle, 1).alias("initial"),
    )
    return submissions.select("submission_id", "birth_dt", *name_cols).distinct()


def normalize_member_names(members: DataFrame) -> DataFrame:
    first, last, middle = (
        text_key(name) for name in ("first_name", "last_name", "mid_init")
    )
    name_cols = (
        first.alias("first"),
        last.alias("last"),
        cut(middle, 1).alias("initial"),
    )
    return members.select("meme_id", "birth_dt", *name_cols)


def fuzzy_match_names(patients: DataFrame, members: DataFrame) -> DataFrame:
    """Find all patient and member name pairs with the same birth date and an edit distance of at most two.

    Returns the patient's ``PERSON_KEY`` columns, ``member_first``, ``member_last`` and ``distance``, the sum of the
    first and last name edit distances. Each member's full name is split into three segments. Two edits leave at least
    one intact, so no match is missed (the Pass-Join algorithm of Li, Deng, Wang and Feng, 2011).
    """
    member_names = (
        members.select(*PERSON_KEY)
        .dropna()
        .distinct()
        .toDF("birth_dt", "member_first", "member_last")
    )
    index = _hash_name_segments(
        member_names,
        "member_first",
        "member_last",
        [(0, i, 0) for i in range(MAX_EDIT_DISTANCE + 1)],
    )
    # Prune the probes: for at least one intact segment, the edits on each side do not outnumber the segments there.
    deltas = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    probe_specs = [
        (length_delta, segment_no, shift)
        for length_delta, segment_no, shift in product(
            deltas, range(MAX_EDIT_DISTANCE + 1), deltas
        )
        if abs(shift) <= segment_no
        and abs(length_delta - shift) <= MAX_EDIT_DISTANCE - segment_no
    ]
    probes = _hash_name_segments(
        patients.select(*PERSON_KEY).dropna().distinct(), "first", "last", probe_specs
    )
    # Force a sort-merge join: Spark underestimates the size of both exploded sides, so neither is safe to broadcast.
    return _filter_by_edit_distance(
        lookup_join(probes, index.hint("merge"), ["birth_dt", "segment"], "inner")
    ).distinct()


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    # An edit changes the length by at most one, which rules out most pairs before any distance is computed.
    length_diff = F.abs(F.length("first") - F.length("member_first")) + F.abs(
        F.length("last") - F.length("member_last")
    )
    first_dist, last_dist = (
        levenshtein(name, f"member_{name}", MAX_EDIT_DISTANCE)
        for name in ("first", "last")
    )
    matches = pairs.filter(
        (length_diff <= MAX_EDIT_DISTANCE)
        & (last_dist >= 0)
        & (first_dist >= 0)
        & (first_dist + last_dist <= MAX_EDIT_DISTANCE)
    )
    return matches.select(
        *PERSON_KEY,
        "member_first",
        "member_last",
        (first_dist + last_dist).alias("distance"),
    )


def _hash_name_segments(
    df: DataFrame, first_col: str, last_col: str, specs: list[tuple[int, int, int]]
) -> DataFrame:
    """Hash one segment of the full name for each (length delta, segment number, position shift) in ``specs``."""
    name = concat(first_col, lit(" "), last_col)
    segment_no = col("number")
    length = F.length(name) - col("growth")

    def boundary(num_segments: Column) -> Column:
        return floor(num_segments * length / (MAX_EDIT_DISTANCE + 1)).cast("int")

    segment = substring(
        name,
        boundary(segment_no) + col("shift") + 1,
        boundary(segment_no + 1) - boundary(segment_no),
    )
    spec_array = expr(f"array({', '.join(map(str, specs))})")
    exploded = df.select("*", inline(spec_array).alias("growth", "number", "shift"))
    return exploded.select(
        *df.columns, xxhash64(length, segment_no, segment).alias("segment")
    )
