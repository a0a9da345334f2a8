"""Test the corpus pipeline end to end: each stage's filters are applied and clean documents are retained."""

import re
import textwrap

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from tests.executions import recorded
from tests.llm.corpus import ITEMS, as_table, random_text


def write_tables(data_dir, rows, benchmark_items):
    docs = as_table(rows)
    docs = docs.append_column("n_chars", pc.utf8_length(docs["text"]).cast(pa.int64()))
    for name in (
        "score",
        "removed_lines",
        "fingerprint",
        "contaminated",
        "n_tokens",
        "row",
    ):
        docs = docs.append_column(name, pa.repeat(name, len(docs)))
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(as_table(benchmark_items, ITEMS), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    footer = random_text(100, 12)
    leaked_item = random_text(101, 30)
    duplicate_text = random_text(102, 400)
    rows = [
        (doc_id, f"{random_text(doc_id, 80)}\n{footer}", "aa", "web")
        for doc_id in range(8)
    ]
    rows += [
        (10, "12345 !!!"),
        (11, None),
        (12, duplicate_text),
        (13, textwrap.fill(duplicate_text)),
        rows[3],
    ]
    rows += [(14, f"{random_text(14, 50)} {leaked_item}"), (None, random_text(15, 60))]
    # Line deduplication removes this benchmark item's middle line, leaving none of its n-grams intact.
    item = f"{random_text(103, 10)}\n{footer}\n{random_text(104, 10)}"
    rows += [
        (16, f"{random_text(16, 40)}\n{item}"),
        (17, random_text(17, 60, "กขคงจฉชซ")),
        (18, random_text(18, 500_000)),
    ]
    data_dir = write_tables(tmp_path, rows, [(1, leaked_item), (2, item)])
    plan = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    stages = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.dtypes == input_dtypes for stage in stages)
    identified, cleaned, deduplicated, final = (
        stage.orderBy("doc_id").collect() for stage in stages
    )
    assert [row.doc_id for row in identified] == [
        None,
        0,
        1,
        2,
        3,
        3,
        4,
        5,
        6,
        7,
        12,
        13,
        14,
        16,
        18,
    ]
    assert [row.doc_id for row in cleaned if footer in row.text] == [0] and len(
        cleaned
    ) == len(identified)
    assert [row.doc_id for row in deduplicated] == [None, *range(8), 12, 14, 16, 18]
    assert [row.doc_id for row in final] == [None, *range(8), 12, 18]
    assert all(
        row.n_chars == len(row.text) and row.score == "score" and row.row == "row"
        for row in final
    )
    packed_ids = [row.doc_id for row in plan.orderBy("doc_id").collect()]
    assert packed_ids[: len(final)] == [row.doc_id for row in final] and set(
        packed_ids[len(final) :]
    ) == {18}


def test_failed_run_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    def append_suffix(spark, docs, data_dir):
        return docs.withColumn("text", concat("text", lit("!")))

    def fail(spark, docs, data_dir):
        return docs.withColumn("text", raise_error(lit("outage")).cast("string"))

    data_dir = write_tables(tmp_path, [(1, "a")], [])
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", append_suffix), ("second", fail)]
    )
    with pytest.raises(Exception, match="outage"):
        corpus_pipeline.run(spark, data_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fail), ("second", append_suffix)]
    )
    with pytest.raises(FileExistsError, match="first"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    assert [
        row.text
        for row in corpus_pipeline.run(
            spark, data_dir, output_dir, resume=True
        ).collect()
    ] == ["a!!"]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", fail), ("between", append_suffix), ("second", append_suffix)],
    )
    with pytest.raises(FileExistsError, match="second"):
        corpus_pipeline.run(spark, data_dir, output_dir, resume=True)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []


def test_near_duplicate_removal_broadcasts_only_oversized_buckets(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, [(doc_id, random_text(doc_id % 40, 30)) for doc_id in range(50)], []
    )
    with recorded(spark) as executions:
        deduplicated = corpus_pipeline.deduplicate_documents(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        )
        assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(40))
    assert set(
        re.findall(r"BroadcastHashJoin .*?(Inner|Left\w+)", "\n".join(executions.plans))
    ) == {"LeftAnti"}
