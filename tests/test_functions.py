"""Tests for the money, date, text and identifier column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from claimloom.functions.dates import days_between, moment, parse_birth_date
from claimloom.functions.identifiers import (
    claim_id,
    claim_number,
    placeholder_phone,
    provider_id,
    receivable_id,
)
from claimloom.functions.money import MONEY, percent_of
from claimloom.functions.text import normalize_code, text_key


@pytest.fixture(scope="module")
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


charges = st.decimals(-(10**10), 10**10, places=4)
percents = st.decimals("-999.99", "999.99", places=2)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(charges, percents), min_size=1, max_size=20))
@example(
    [
        (Decimal("0.01"), Decimal("0.5")),
        (Decimal("-0.01"), Decimal("0.5")),
        (Decimal("0.01"), Decimal("0.49")),
    ]
)
def test_percent_of_rounds_once_half_away_from_zero(evaluate, pairs):
    actual = evaluate(
        *(percent_of(lit(a).cast(MONEY), lit(p).cast("decimal(5,2)")) for a, p in pairs)
    )
    assert actual == [
        (a * p / 100).quantize(Decimal("0.0001"), ROUND_HALF_UP) for a, p in pairs
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("1980-03-04", date(1980, 3, 4)),
        (" 3/4/1980 12:00:00 AM", date(1980, 3, 4)),
        ("03/04/30", date(1930, 3, 4)),
        ("3/4/29", date(2029, 3, 4)),
        ("2/29/00", date(2000, 2, 29)),
        ("2/29/1900", None),
        ("1980-3-4", None),
        ("1980-03-04T10:00", None),
        ("3/4/198", None),
        ("", None),
    ],
)
def test_parse_birth_date_accepts_only_iso_and_us_formats(evaluate, text, expected):
    assert evaluate(parse_birth_date(lit(text))) == [expected]


def test_days_between_counts_calendar_days(evaluate):
    start = moment(datetime(2026, 9, 30, 23, 59))
    end = moment(datetime(2026, 10, 1, 0, 1))
    assert evaluate(
        days_between(start, end),
        days_between(end, moment(datetime(2026, 10, 1, 23, 59))),
    ) == [1, 0]


def test_leading_spaces_are_preserved_in_codes_and_trimmed_in_names(evaluate):
    assert evaluate(
        normalize_code(lit(" ab ")), text_key(lit(" zoë ")), text_key(lit("  "))
    ) == [" AB", "ZOË", None]


def test_ids_are_not_truncated_beyond_padding_width(evaluate):
    september = moment(datetime(2026, 9, 3))
    claim_ids = [claim_id(september, lit(number)) for number in (63, 123_456_789)]
    assert evaluate(*claim_ids) == ["26S0000063", "26S123456789"]
    assert evaluate(*map(receivable_id, claim_ids)) == ["ARI0000063", "ARI123456789"]
    assert evaluate(*map(claim_number, claim_ids), claim_number(lit("legacy-7"))) == [
        63,
        123_456_789,
        None,
    ]
    provider_ids = [provider_id("1026", lit(number)) for number in (101, 100_000)]
    assert evaluate(*provider_ids) == ["P102600101", "P1026100000"]


def test_placeholder_phones_are_well_formed_and_mostly_unique(spark):
    phones_df = spark.range(5000).select(placeholder_phone("id").alias("phone"))
    assert (
        phones_df.filter(col("phone").rlike(r"^\([1-9]\d\d\) [1-9]\d\d-\d{4}$"))
        .distinct()
        .count()
        > 4990
    )
