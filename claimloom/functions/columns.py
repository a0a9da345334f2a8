"""General-purpose helpers for column expressions."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    create_map,
    lit,
    try_element_at,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false so it can be stored or negated safely."""
    return coalesce(condition, lit(False))


def coalesce_count(count: ColumnOrName) -> Column:
    return coalesce(count, lit(0))


def array_size_or_zero(array_col: ColumnOrName) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce_count(array_size(array_col))


def translate_code(code: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``code`` in a small mapping, returning null for unmapped codes."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), code
    )
