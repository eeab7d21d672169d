from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark import TaskContext

from lanewise.schema import BIGINT, INT, TEXT, Table, columns
from lanewise.sources.folders import Folder, scratch_tables, get_shared_folder
from lanewise.sources.store import CommitConflictError, Store
from lanewise.warehouse.setup import compact
from tests.support import corrupt_files, values

THINGS_TABLE = Table(
    "things",
    columns(thing_id=BIGINT, code=TEXT, size=INT),
    key=["code"],
    surrogate="thing_id",
)
READINGS_TABLE = Table("readings", columns(code=TEXT, size=INT), partition="size")


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, "code string, size int")


def test_upsert_replaces_rows_by_key(spark, store, rows):
    for batch_df in (rows(("a", 1), ("b", 1)), rows(("b", None), ("c", 2))):
        with store.transaction() as txn:
            txn.upsert(THINGS_TABLE, batch_df)
    stored_df = Store(spark, store.root).read(THINGS_TABLE)
    assert values(stored_df, "code", "size") == [("a", 1), ("b", None), ("c", 2)]
    assert values(stored_df, "count(DISTINCT thing_id)") == [(3,)]


def test_failed_transaction_rolls_back_all_tables(spark, store, rows):
    store.publish(THINGS_TABLE, rows(("a", 1)))
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.upsert(THINGS_TABLE, rows(("a", 2)))
        txn.append(READINGS_TABLE, rows(("a", 2)))
        raise ZeroDivisionError
    reopened_store = Store(spark, store.root)
    assert values(reopened_store.read(THINGS_TABLE), "size") == [(1,)]
    assert reopened_store.is_blank(READINGS_TABLE)


def test_write_task_retry_does_not_duplicate_rows_or_ids(spark, store):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if (task_context.partitionId(), task_context.attemptNumber()) == (1, 0):
            raise OSError("executor lost")

    source_df = spark.range(60_000, numPartitions=3).selectExpr("string(id) AS code")
    with store.transaction() as txn:
        written_df = txn.append(
            THINGS_TABLE,
            source_df.mapInArrow(fail_at_end_of_first_attempt, source_df.schema),
        )
    counts = values(
        store.read(THINGS_TABLE),
        "count(*)",
        "count(DISTINCT code)",
        "count(DISTINCT thing_id)",
    )
    assert counts == [(60_000, 60_000, 60_000)]
    assert values(written_df, "min(thing_id)", "max(thing_id)") == [(1, 60_000)]


def test_reader_keeps_snapshot_after_table_overwrite(store, rows):
    snapshot_df = store.publish("report", rows(("a", 1)))
    store.publish("report", rows(("b", 2)))
    assert (values(snapshot_df), values(store.read("report"))) == (
        [("a", 1)],
        [("b", 2)],
    )
    assert len(store.unused_folders()) == 1


@pytest.mark.parametrize("table", [THINGS_TABLE, READINGS_TABLE], ids=str)
def test_added_since_prunes_partitions_by_write_id(store, rows, table, capsys):
    with store.transaction() as txn:
        empty_snapshot = txn.snapshot()
        txn.append(table, rows(("a", 1)))
        previous_snapshot = txn.snapshot()
        txn.append(table, rows(("b", 1), ("c", 2)))
    assert values(store.added_since(empty_snapshot, table)) == values(store.read(table))
    assert values(store.added_since(store, table)) == []
    corrupt_files(previous_snapshot.paths(table))
    added_df = store.added_since(previous_snapshot, table)
    assert values(added_df, "code", "size") == [("b", 1), ("c", 2)]
    added_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*write_id#\d+L > ", capsys.readouterr().out)


def test_concurrent_write_raises_commit_conflict(spark, store, rows):
    with pytest.raises(CommitConflictError), store.transaction() as txn:
        txn.upsert(THINGS_TABLE, rows(("slow", 1)))
        Store(spark, store.root).publish(THINGS_TABLE, rows(("fast", 1)))
    assert values(Store(spark, store.root).read(THINGS_TABLE), "code") == [("fast",)]


def test_reopened_store_loads_latest_commit(spark, store):
    for commit_number in range(1, 14):
        with store.transaction() as txn:
            txn.notes["number"] = commit_number
        assert Store(spark, store.root).notes == {"number": commit_number}


def test_surrogate_keys_are_contiguous_across_skewed_partitions(spark, store):
    for start_id in (0, 1000):
        skewed_df = spark.range(start_id, start_id + 1000, numPartitions=10).where(
            "id % 1000 NOT BETWEEN 50 AND 749"
        )
        with store.transaction() as txn:
            txn.upsert(THINGS_TABLE, skewed_df.selectExpr("string(id) AS code"))
    assert values(store.read(THINGS_TABLE), "thing_id") == [
        (thing_id,) for thing_id in range(1, 601)
    ]


def test_compaction_rewrites_only_fragmented_partitions(store, rows):
    with store.transaction() as txn:
        txn.append(READINGS_TABLE, rows(("a", 1), ("b", 2)))
        txn.append(READINGS_TABLE, rows(("c", 2)))
    unfragmented_path = store.paths(READINGS_TABLE)[0]
    compact(store)
    assert len(store.unused_folders()) == 2
    assert len(store.paths(READINGS_TABLE)) == 2
    assert unfragmented_path in store.paths(READINGS_TABLE)
    assert values(store.read(READINGS_TABLE)) == [("a", 1), ("b", 2), ("c", 2)]


def test_scratch_tables_use_shared_folder_and_are_cleaned_up(spark, rows):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(shared_dir.iterdir())
    with scratch_tables(spark) as materialize:
        scratch_df = materialize(rows(("a", 1)))
        assert values(scratch_df) == [("a", 1)]
        assert all(get_shared_folder(spark) in file for file in scratch_df.inputFiles())
    assert set(shared_dir.iterdir()) == initial_paths


def test_temporary_child_rejects_and_preserves_existing_folder(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(FileExistsError), Folder(spark, str(tmp_path)).temporary_child(
        "precious"
    ):
        pass
    assert (tmp_path / "precious").exists()
