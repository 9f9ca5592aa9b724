"""Tests for atomic multi-table commits and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from ebbwatch import TableStore
from ebbwatch.runtime.scratch import (
    CHECKPOINT_DIR_CONF,
    Workspace,
    materialize,
    scratch_path,
)
from ebbwatch.sources.store import MAX_UPSERTS
from tests.support import assert_same_rows, table, collect_sorted_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: table(spark, "value string, key int", *rows)


def test_interrupted_update_commits_nothing(store, pairs):
    with store.update() as txn:
        txn.replace("left", pairs(("old", 1)))
        txn.replace("right", pairs(("old", 1)))
    with pytest.raises(InterruptedError), store.update() as txn:
        txn.replace("left", pairs(("new", 1)))
        txn.append("right", pairs(("new", 2)))
        txn.notes["state"] = "new"
        raise InterruptedError
    latest = store.latest()
    assert (latest.version, latest.notes) == (1, {})
    assert (
        collect_sorted_tuples(latest.table("left"))
        == collect_sorted_tuples(latest.table("right"))
        == [("old", 1)]
    )


def test_snapshot_is_isolated_from_later_commits(store, pairs):
    with store.update() as txn:
        txn.replace("t", pairs(("old", 1)))
    snapshot = store.latest()
    with store.update() as txn:
        txn.replace("t", pairs(("new", 1)))
    assert collect_sorted_tuples(snapshot.table("t")) == [("old", 1)]
    assert collect_sorted_tuples(store.table("t")) == [("new", 1)]


def test_concurrent_write_conflict_fails_the_later_commit(store):
    with pytest.raises(FileExistsError), store.update() as slow_txn:
        slow_txn.notes["by"] = "slower"
        with store.update() as fast_txn:
            fast_txn.notes["by"] = "faster"
    assert store.latest().notes == {"by": "faster"}


def test_upsert_replaces_all_rows_with_matching_keys(store, pairs):
    with store.update() as txn:
        txn.replace("t", pairs(("a", 1), ("b", 1), ("c", 2), ("d", 3)))
        txn.upsert("t", pairs(("e", 1), ("f", 3)), ["key"])
        txn.upsert("t", pairs(("g", 3), ("h", 3), ("i", 4)), ["key"])
        txn.upsert("t", pairs(), ["key"])
    assert collect_sorted_tuples(store.table("t")) == [
        ("c", 2),
        ("e", 1),
        ("g", 3),
        ("h", 3),
        ("i", 4),
    ]


def test_exceeding_max_upserts_triggers_compaction(store, pairs):
    for i in range(MAX_UPSERTS + 2):
        with store.update() as txn:
            txn.upsert("t", pairs((f"v{i}", 0), ("own", i + 1)), ["key"])
    assert len(store.latest().paths("t")) == 2
    expected = [("own", key) for key in range(1, MAX_UPSERTS + 3)] + [
        (f"v{MAX_UPSERTS + 1}", 0)
    ]
    assert collect_sorted_tuples(store.table("t")) == expected


def test_append_compaction_does_not_rewrite_largest_directory(
    store, pairs, monkeypatch
):
    monkeypatch.setattr("ebbwatch.sources.store.MAX_APPENDS", 3)
    history = [(f"old {key}", key) for key in range(200)]
    with store.update() as txn:
        txn.append("t", pairs(*history))
        (largest_path,) = txn.paths("t")
        for _ in range(4):
            assert txn.append("t", pairs(("new", 0))).count() == 1
    assert largest_path in txn.paths("t") and len(txn.paths("t")) == 3
    assert collect_sorted_tuples(store.table("t")) == sorted(history + [("new", 0)] * 4)


def test_writer_removes_only_its_own_expired_versions(spark, store, pairs):
    with store.update() as txn:
        txn.replace("t", pairs(("earlier run", 1)))
    writer = TableStore(spark, store.folder.path, keep_versions=2)
    for version in range(2, 6):
        with writer.update() as txn:
            txn.replace("t", pairs(("this run", version)))
            txn.append("log", pairs(("this run", version)))

    for folder in ("t", "versions"):
        entries = Path(store.folder.path, folder).glob("0*")
        assert sorted(int(entry.name[:8]) for entry in entries) == [1, 4, 5]
    assert collect_sorted_tuples(store.table("log"), "key") == [(2,), (3,), (4,), (5,)]
    with pytest.raises(PermissionError):
        writer.folder.discard("versions/00000001.json")


def test_expired_paths_lists_data_unreferenced_by_retained_versions(
    spark, store, pairs
):
    written_paths = []
    for version in range(4):
        with TableStore(spark, store.folder.path).update() as txn:
            txn.replace("t", pairs(("a", version)))
            txn.append("log", pairs(("a", version)))
        written_paths += txn.paths("t")
    assert store.expired_paths(keep_versions=2) == written_paths[:2]


def test_workspace_deletes_intermediate_tables_and_keeps_result(spark, pairs):
    with Workspace(spark) as workspace:
        intermediate_df = workspace.table(pairs(("a", 1)))
        files = [
            Path(file.removeprefix("file://")) for file in intermediate_df.inputFiles()
        ]
        assert all(file.exists() for file in files)
        result = workspace.result(intermediate_df)
    assert collect_sorted_tuples(result) == [("a", 1)] and not any(
        file.exists() for file in files
    )


def test_rejects_append_after_upsert(store, pairs):
    with store.update() as txn:
        txn.replace("t", pairs(("a", 1)))
        txn.upsert("t", pairs(("b", 1)), ["key"])
        with pytest.raises(ValueError, match="either"):
            txn.append("t", pairs(("c", 1)))


@pytest.mark.parametrize("lost", ["_SUCCESS", "part-*"])
def test_table_with_missing_file_is_incomplete(store, pairs, lost):
    with store.update() as txn:
        txn.replace("t", pairs(("a", 1)))
    assert txn.is_complete("t") and not txn.is_complete("t", "other")
    next(Path(txn.paths("t")[0]).glob(lost)).unlink()
    assert not store.latest().is_complete("t")


def test_partitioned_tables_preserve_schema_even_when_empty(store, pairs):
    with store.update() as txn:
        populated_df = txn.replace(
            "full", pairs(("a", 1), (None, 2)), partition_by=["value"]
        )
        empty_df = txn.replace("empty", pairs(), partition_by=["value"])
    assert_same_rows(populated_df, pairs(("a", 1), (None, 2)))
    assert_same_rows(empty_df, pairs())


def test_csv_tables_round_trip_special_characters(store, pairs):
    df = pairs((' padded, "quoted" ', 1), ("two\nlines", 2), ("back\\slash", None))
    with store.update() as txn:
        assert_same_rows(txn.replace("t", df, "csv"), df)


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="'scores'"):
        store.table("scores")


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_CONF, str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        scratch_path(cluster_session, "table")


def test_upsert_ignores_key_column_order(spark, store):
    schema = "a int, b int, value string"
    with store.update() as txn:
        txn.replace("rows", table(spark, schema, (1, 2, "first"), (2, 1, "kept")))
        txn.upsert("rows", table(spark, schema, (1, 2, "second")), ["a", "b"])
        txn.upsert("rows", table(spark, schema, (1, 2, "third")), ["b", "a"])
        with pytest.raises(ValueError, match="one key"):
            txn.upsert("rows", table(spark, schema), ["a"])
    assert collect_sorted_tuples(store.table("rows")) == [
        (1, 2, "third"),
        (2, 1, "kept"),
    ]
