"""Order-insensitive row comparisons against another run or against DuckDB results for the same tables."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.sources.tables import INPUTS, STATE, Table
from claimloom.sources.warehouse import Warehouse


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in (*INPUTS, *STATE):
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def as_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset, with floating-point values rounded to ten significant digits."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(
            f"{value:.9e}" if isinstance(value, float) else repr(value) for value in row
        )
        for row in rows
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    _assert_same_values(actual, expected)


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    _assert_same_values(actual.toArrow(), expected.toArrow())


def assert_same_tables(
    actual: Warehouse, expected: Warehouse, tables: Iterable[Table]
) -> None:
    for table in tables:
        assert_same_frames(actual.read(table), expected.read(table))


def _assert_same_values(actual: pa.Table, expected: pa.Table) -> None:
    actual_rows = as_multiset(actual)
    expected_rows = as_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
