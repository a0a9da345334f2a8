"""String normalization helpers for comparing submitted values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    rtrim,
    substring,
    trim,
    upper,
    when,
)

from claimloom.functions.columns import ColumnOrName, as_column

# Placeholder for missing values in non-nullable report columns.
MISSING_LABEL = "none"
# Catch-all bucket for values that a report does not list separately.
OTHER_LABEL = "other"
# Label for the rolled-up dimension in a subtotal row.
ALL_LABEL = "all"


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def normalize_code(code: ColumnOrName) -> Column:
    """Uppercase an ID or code and strip trailing spaces. Leading spaces are significant."""
    return upper(rtrim(code))


def text_key(text: ColumnOrName) -> Column:
    """Trim and uppercase a name or tax ID for matching. Blank values become null so they never match."""
    return upper(null_if_empty(trim(text)))


def cut(text: ColumnOrName, width: int) -> Column:
    """Truncate ``text`` to at most ``width`` characters."""
    return substring(text, 1, width)


def zero_pad(number: ColumnOrName, min_digits: int) -> Column:
    """Left-pad a number with zeros to ``min_digits`` digits. Longer numbers are not truncated."""
    text = as_column(number).cast("string")
    return lpad(text, greatest(length(text), lit(min_digits)), "0")


def label(text: ColumnOrName) -> Column:
    return coalesce(text, lit(MISSING_LABEL))


def known_or_other(code: ColumnOrName, known_codes: tuple[str, ...]) -> Column:
    code = as_column(code)
    return when(code.isin(*known_codes), code).otherwise(OTHER_LABEL)
