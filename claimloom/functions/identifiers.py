"""Column expressions for building and parsing the IDs that the jobs generate."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    format_string,
    lit,
    pmod,
    substr,
    xxhash64,
)

from claimloom.functions.columns import ColumnOrName, as_column
from claimloom.functions.dates import as_date
from claimloom.functions.text import cut, zero_pad

CLAIM_NUMBER_DIGITS = 7
PROVIDER_NUMBER_DIGITS = 5


def claim_id(timestamp: ColumnOrName, number: ColumnOrName) -> Column:
    """Build a claim ID from the two-digit year, month initial and claim number, e.g. ``26S0000063``."""
    return concat(
        cut(date_format(as_date(timestamp), "yyMMM"), 3),
        zero_pad(number, CLAIM_NUMBER_DIGITS),
    )


def claim_number(clcl_id: ColumnOrName) -> Column:
    """Extract the claim number from a claim ID, returning null if it cannot be parsed."""
    return substr(as_column(clcl_id), lit(4)).try_cast("long")


def receivable_id(clcl_id: ColumnOrName) -> Column:
    """Build a receivable ID from the ``ARI`` prefix and the claim number."""
    return concat(lit("ARI"), substr(as_column(clcl_id), lit(4)))


def provider_id(load_month: str, number: ColumnOrName) -> Column:
    """Build a provider ID from ``P``, the load month (MMyy) and the provider number, e.g. ``P102600101``."""
    return concat(lit(f"P{load_month}"), zero_pad(number, PROVIDER_NUMBER_DIGITS))


def placeholder_phone(meme_id: ColumnOrName) -> Column:
    """Hash the member ID into a synthetic phone number that is deterministic across reruns and task retries."""

    def hash_part(salt: str, low: int, high: int) -> Column:
        return pmod(xxhash64(meme_id, lit(salt)), lit(high - low + 1)) + low

    return format_string(
        "(%d) %d-%04d",
        hash_part("area", 100, 999),
        hash_part("exchange", 100, 999),
        hash_part("line", 0, 9999),
    )
