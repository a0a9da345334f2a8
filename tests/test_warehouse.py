"""Tests for warehouse writes (append, replace and upsert) and when they become visible to readers."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from random import Random
from threading import Barrier
from types import SimpleNamespace

import pytest

from claimloom.plans.maintenance import compact_tables
from claimloom.sources.files import FileSystem, SchemaMismatch, read_checked_table
from claimloom.sources.scratch import materialize, passing_scratch, get_shared_folder
from claimloom.sources.tables import LONG, TEXT, Table, partition_by_state
from claimloom.sources.warehouse import (
    Overtaken,
    Warehouse,
    append,
    open_table,
    replace,
)
from tests.builders import NOW, make_df, store, values, write_tables

NOTES = Table(
    "notes",
    dict(id=LONG, text=TEXT),
    key=("id",),
    partition=partition_by_state("text IS DISTINCT FROM 'done'"),
)


def notes(spark, text_by_id: dict):
    return make_df(
        spark, NOTES, *(dict(id=id_, text=text) for id_, text in text_by_id.items())
    ).coalesce(1)


def read_notes(warehouse: Warehouse) -> list:
    return values(Warehouse(warehouse.spark, warehouse.root).read(NOTES), "id", "text")


def test_write_sequence_matches_dict_model(spark, warehouse):
    rng, expected = Random(3), {}
    for step, operation in enumerate("AUURUAFUAUFFU"):
        ids = [id_ for id_ in rng.sample(range(30), 12) if expected.get(id_) != "done"]
        text_by_id = {id_: rng.choice(["red", "blue", "done", None]) for id_ in ids}
        if operation == "A":
            text_by_id = {100 * step + id_: text for id_, text in text_by_id.items()}
            change = append(NOTES, notes(spark, text_by_id))
        elif operation == "R":
            change, expected = replace(NOTES, notes(spark, text_by_id)), {}
        else:
            change = warehouse.update(NOTES, notes(spark, text_by_id))
        if operation == "F":
            warehouse.write(change)
            continue
        warehouse.publish([warehouse.write(change)])
        expected |= text_by_id
        assert read_notes(warehouse) == sorted(expected.items())

    compact_tables(warehouse, [NOTES], NOW)
    assert all("/batch=14/" in path for path in warehouse.read(NOTES).inputFiles())
    assert read_notes(warehouse) == sorted(expected.items())


def test_rows_and_marks_are_visible_only_after_publish(spark, warehouse):
    write_result = warehouse.write(append(NOTES, notes(spark, {1: "a"})))
    assert write_result.row_count == 1 and read_notes(warehouse) == []
    warehouse.publish([write_result], {"last_id": 1})
    assert read_notes(warehouse) == [(1, "a")]
    assert Warehouse(spark, warehouse.root).mark("last_id") == 1


def test_reader_keeps_snapshot_until_refresh(spark, warehouse):
    store(warehouse, NOTES, dict(id=1, text="old"))
    reader = Warehouse(spark, warehouse.root)
    store(warehouse, NOTES, dict(id=1, text="new"))
    assert values(reader.read(NOTES), "text") == ["old"]
    reader.refresh()
    assert values(reader.read(NOTES), "text") == ["new"]


def test_stale_writer_raises_concurrent_write_error(spark, warehouse):
    stale_writer = Warehouse(spark, warehouse.root)
    store(warehouse, NOTES, dict(id=1, text="first"))
    with pytest.raises(Overtaken):
        store(stale_writer, NOTES, dict(id=1, text="second"))
    assert read_notes(warehouse) == [(1, "first")]


def test_update_moves_closed_rows_out_of_open_partition(spark, warehouse):
    store(
        warehouse,
        NOTES,
        *(
            dict(id=id_, text=text)
            for id_, text in enumerate(["done", "old", "old", "old"])
        ),
    )
    write_result = warehouse.write(
        warehouse.update(NOTES, notes(spark, {1: "new", 2: "done"}))
    )
    warehouse.publish([write_result])
    assert write_result.row_count == 2 and values(
        warehouse.read_back(write_result), "id"
    ) == [1, 2]
    assert values(warehouse.read_open(NOTES), "id", "text") == [(1, "new"), (3, "old")]
    warehouse.publish(
        [warehouse.write(warehouse.update(NOTES, notes(spark, {1: "done", 3: "done"})))]
    )
    warehouse.publish([warehouse.write(warehouse.update(NOTES, notes(spark, {})))])
    assert warehouse.read_open(NOTES).isEmpty() and read_notes(warehouse) == [
        (id_, "done") for id_ in range(4)
    ]


def test_adopted_files_are_not_modified(spark, warehouse, tmp_path):
    export_dir = write_tables(
        tmp_path / "export", {NOTES: [dict(id=1, text="a"), dict(id=2, text="b")]}
    )
    warehouse.adopt(export_dir, [NOTES])
    warehouse.publish(
        [warehouse.write(warehouse.update(NOTES, notes(spark, {2: "c"})))]
    )
    assert read_notes(warehouse) == [(1, "a"), (2, "c")]
    assert os.listdir(export_dir) == ["notes.parquet"]
    assert values(open_table(spark, export_dir, NOTES), "text") == ["a", "b"]
    with pytest.raises(ValueError, match="already has rows"):
        warehouse.adopt(export_dir, [NOTES])


def test_warehouse_can_be_cloned_from_another(spark, warehouse, tmp_path):
    for text in "abc":
        warehouse.publish(
            [warehouse.write(warehouse.update(NOTES, notes(spark, {1: text})))],
            {"last_id": 1},
        )
    trial_warehouse = Warehouse(spark, str(tmp_path / "trial"))
    trial_warehouse.adopt(warehouse.root, [NOTES])
    trial_warehouse.publish(
        [
            trial_warehouse.write(
                trial_warehouse.update(NOTES, notes(spark, {1: "tried"}))
            )
        ]
    )
    assert (read_notes(trial_warehouse), trial_warehouse.mark("last_id")) == (
        [(1, "tried")],
        1,
    )
    assert values(open_table(spark, warehouse.root, NOTES), "text") == ["c"]


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    store(warehouse, NOTES, dict(id=1, text="a"))
    restored = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "restored"))
    )
    assert read_notes(restored) == [(1, "a")]
    assert all("/restored/" in path for path in restored.read(NOTES).inputFiles())


def test_rejects_missing_tables_and_schema_mismatches(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.adopt(str(tmp_path), [NOTES])
    with pytest.raises(SchemaMismatch, match="text is missing"):
        warehouse.write(append(NOTES, spark.range(1)))
    wrong_schema_dir = write_tables(
        tmp_path, {Table("notes", dict(id=TEXT, text=TEXT)): []}
    )
    with pytest.raises(SchemaMismatch, match="id is string, expected bigint"):
        read_checked_table(spark, wrong_schema_dir, NOTES)


def test_passing_scratch_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with passing_scratch(spark):
        scoped_df = materialize(spark.range(1))
    fs = FileSystem(spark)
    assert fs.exists(outer_df.inputFiles()[0]) and not fs.exists(
        scoped_df.inputFiles()[0]
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_concurrent_writers_reserve_distinct_batch_ids(warehouse):
    num_writers, num_iterations = 4, 60
    barrier = Barrier(num_writers)

    def reserve_batch(table: Table) -> int:
        barrier.wait(60)
        return warehouse.preview([])._reserve_batch(table)

    with ThreadPoolExecutor(num_writers) as pool:
        for i in range(num_iterations):
            assert sorted(
                pool.map(
                    reserve_batch, [Table(f"notes_{i}", NOTES.columns)] * num_writers
                )
            ) == [1, 2, 3, 4]
