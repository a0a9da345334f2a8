"""Exact money arithmetic: four decimal places, rounding half away from zero, never floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from claimloom.functions.columns import ColumnOrName, as_column

MONEY = "decimal(19,4)"


def money(amount: ColumnOrName) -> Column:
    return as_column(amount).cast(MONEY)


def zero_money() -> Column:
    return money(lit(0))


def coalesce_amount(amount: ColumnOrName) -> Column:
    return coalesce(amount, zero_money())


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` across rows, optionally filtered by ``where``. Return 0 if there is nothing to sum."""
    amount = as_column(amount)
    return coalesce_amount(
        money(F.sum(amount if where is None else when(where, amount)))
    )


def percent_of(amount: ColumnOrName, percent: ColumnOrName) -> Column:
    """Return a percentage of ``amount``, rounded only once: multiplying by 0.01 is exact, unlike dividing by 100."""
    return money(as_column(amount) * as_column(percent) * lit(Decimal("0.01")))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio, or null unless ``denominator`` is positive."""
    denominator = as_column(denominator)
    return when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )
