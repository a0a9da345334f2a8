"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom.llm.documents import document_key

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
ITEMS = pa.schema({"item_id": pa.int64(), "text": pa.string()})
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n",
    "x",
    "?!",
    "12 34",
    "two words",
    "Ünï çode \U0001f600 漢字 a b\r\n",
    "a\0b \0",
]
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "row",
    "start",
    "line",
    "hash",
    "_hash",
    "count",
    "copy",
    "peers",
    "point",
    "a.b",
]


def random_text(seed: int, num_words: int, alphabet: str = "aeiourstnlk") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Return the rows plus edge-case texts, a duplicate row, a duplicate ID with different text, and null IDs."""
    edge_cases = [(9000 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_cases,
        rows[0],
        (rows[1][0], *rows[2][1:]),
        (None, *rows[0][1:]),
        (None, random_text(-1, 60)),
        (None, None),
    ]


def as_table(rows: list[tuple], schema: pa.Schema = DOCUMENTS) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from the rows and add ``CONFLICTING_COLUMNS``, each set to its own name."""
    docs = spark.createDataFrame(as_table(rows)).repartition(3, "doc_id")
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_documents(folder, rows: list[tuple]) -> str:
    pq.write_table(as_table(rows), folder / "documents.parquet")
    return str(folder)


def sample_rows(sample_dir: str, table: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
    ]


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def in_document_order(docs: DataFrame) -> list[tuple]:
    """Return the distinct (doc_id, text) pairs, ordered by document key."""
    return list(
        dict.fromkeys(
            map(
                tuple,
                docs.orderBy(*document_key().values())
                .select("doc_id", "text")
                .collect(),
            )
        )
    )


def assert_rows_pass_through(output_rows: list, input_rows: list[tuple]) -> None:
    assert Counter(row.doc_id for row in output_rows) == Counter(
        row[0] for row in input_rows
    )
    assert all(row[name] == name for row in output_rows for name in CONFLICTING_COLUMNS)
