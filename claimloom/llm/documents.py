"""Helpers for adding computed columns to a document DataFrame, regardless of its other columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    nullif,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimloom.llm.jobs import ship_library

# The columns that identify and order documents. See ``document_key``.
DOCUMENT_KEY = ["doc", "variant"]
_NULL_ID_SENTINEL = 2**63 - 1
# Python code processes texts in chunks of about this size to keep intermediate arrays small.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 16

ChunkFunction = Callable[[list[bytes]], Iterable]


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def document_key() -> dict[str, Column]:
    """Return a non-null composite key that distinguishes documents even when ids are duplicated or null."""
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)),
        "variant": xxhash64(text_or_empty(), isnull("doc_id")),
    }


def document_id(doc: Column) -> Column:
    return nullif(doc, lit(_NULL_ID_SENTINEL))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def temp_column_name() -> str:
    return f"_{uuid4().hex}"


def is_held_out(folds: int = 4, fold: int = 2) -> Column:
    """Return whether a document is held out from training for evaluation. False for documents with a null id."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py())
        size += len(chunk[-1])
        if size >= CHUNK_BYTES or len(chunk) == CHUNK_ROWS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def to_list_array(
    list_indices: np.ndarray, values: pa.Array | np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``list_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(num_lists + 1)).astype(np.int32), values
    )


def with_text_results(
    df: DataFrame, schema: str, make_chunk_fn: Callable[[], ChunkFunction]
) -> DataFrame:
    """Add the columns of ``schema``, computed from ``text`` without a shuffle.

    Each task calls ``make_chunk_fn`` once. The resulting function takes a chunk of UTF-8 texts and returns one sequence
    of values per column.
    """
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def to_typed_array(values, field: pa.Field) -> pa.Array:
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    @arrow_udf(result_type)
    def text_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = make_chunk_fn()
        for batch in batches:
            for chunk in text_chunks(batch):
                yield pa.StructArray.from_arrays(
                    list(map(to_typed_array, chunk_fn(chunk), fields)), fields=fields
                )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on one of its results.
    results = text_results.asNondeterministic()(text_bytes())
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, results)
        .withColumns({name: col(temp_col)[name] for name in result_type.names})
        .drop(temp_col)
    )


def join_results(
    df: DataFrame,
    keys: Mapping[str, Column],
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``results`` on ``keys`` and add ``build_columns(result)``, where ``result`` is the matching row or null.

    Prefixing the join key with its hash gives the join dedicated shuffles, which Spark can split if a key is skewed.
    """
    hash_col = temp_column_name()
    key_col = temp_column_name()
    result_col = temp_column_name()
    left = df.withColumn(key_col, struct(*alias_columns(keys))).withColumn(
        hash_col, xxhash64(key_col)
    )
    right = results.select(
        struct(*keys).alias(key_col),
        struct(*results.drop(*keys).columns).alias(result_col),
    )
    joined = left.join(
        right.withColumn(hash_col, xxhash64(key_col)), [hash_col, key_col], how
    )
    return joined.withColumns(build_columns(col(result_col))).drop(
        hash_col, key_col, result_col
    )
