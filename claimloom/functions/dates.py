"""Date and ``timestamp_ntz`` helpers, independent of the system clock and the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    datediff,
    hour,
    length,
    lit,
    pmod,
    split_part,
    substring_index,
    timestamp_add,
    trim,
    trunc,
    when,
)

from claimloom.functions.columns import ColumnOrName, as_column

_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_US_DATE = r"\A\d{1,2}/\d{1,2}/(\d{2}|(?!0000)\d{4})\z"
# Pivot year: two-digit years map to the 100-year window starting here.
_TWO_DIGIT_YEAR_START = 1930


def moment(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def as_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar days, so 23:59 to 00:01 counts as one day."""
    return datediff(as_date(end), as_date(start))


def hour_start(timestamp: ColumnOrName) -> Column:
    return timestamp_add(
        "HOUR", hour(timestamp), as_date(timestamp).cast("timestamp_ntz")
    )


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(as_date(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    date_col = as_date(timestamp)
    return F.year(date_col) * 12 + F.month(date_col)


def format_year_month(timestamp: ColumnOrName) -> Column:
    return date_format(as_date(timestamp), "yyyy-MM")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_birth_date(text: ColumnOrName) -> Column:
    """Parse an ISO or month/day/year date, ignoring any trailing time. Return null for other formats."""
    date_text = substring_index(trim(text), " ", 1)
    month, day, year = (
        split_part(date_text, lit("/"), lit(part)) for part in (1, 2, 3)
    )
    expanded_year = (
        pmod(year.try_cast("int") - _TWO_DIGIT_YEAR_START, lit(100))
        + _TWO_DIGIT_YEAR_START
    )
    full_year = when(length(year) == 2, expanded_year.cast("string")).otherwise(year)
    us_date = concat_ws("-", full_year, month, day).try_cast("date")
    return when(date_text.rlike(_US_DATE), us_date).otherwise(parse_iso_date(date_text))
