from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from lakemirror.storage import store as storage
from lakemirror.storage.files import new_scratch_folder, temporary_folder
from lakemirror.storage.store import TableNotFoundError, TableStore
from tests.comparing import rows_of


def test_tables_become_visible_atomically_on_commit(spark, home):
    writer = TableStore(home).open()
    writer.append("orders", spark.range(2))
    writer.append("items", spark.range(3))
    writer.record("load", rows=5)
    with pytest.raises(TableNotFoundError):
        TableStore(home).open().read("orders")
    assert TableStore(home).log("load", "rows bigint").isEmpty()
    writer.commit()
    reader = TableStore(home).open()
    assert (reader.read("orders").count(), reader.read("items").count()) == (2, 3)
    assert rows_of(TableStore(home).log("load", "rows bigint")) == [(1, 5)]


def test_reader_has_snapshot_isolation_when_table_is_replaced(spark, home):
    store = TableStore(home)
    store.publish("numbers", spark.range(2))
    reader = store.open()
    store.publish("numbers", spark.range(5))
    assert (reader.read("numbers").count(), store.open().read("numbers").count()) == (
        2,
        5,
    )


def test_failed_write_leaves_table_unchanged(spark, home):
    store = TableStore(home)
    store.publish("numbers", spark.range(2))
    writer = store.open()
    with pytest.raises(PySparkException):
        writer.replace(
            "numbers", spark.range(100).filter("assert_true(id < 90) IS NULL")
        )
    writer.commit()
    assert rows_of(store.open().read("numbers")) == [(0,), (1,)]


def test_second_concurrent_writer_fails_to_commit(home):
    first_writer = TableStore(home).open()
    second_writer = TableStore(home).open()
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_open_finds_latest_commit(home):
    writer = TableStore(home).open()
    for commit_no in range(1, 14):
        writer.commit()
        assert TableStore(home).open().number == commit_no


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, home):
    writer = TableStore(home).open()
    partition_expr = expr("id div 10")
    writer.replace_parts("numbers", spark.range(0, 30, 5), partition_expr, ["id"])
    original_paths = writer.paths("numbers", ["0"])
    writer.replace_parts(
        "numbers", spark.range(11, 12), partition_expr, ["id"], emptied=["2"]
    )
    assert rows_of(writer.read("numbers")) == [(0,), (5,), (11,)]
    assert writer.paths("numbers", ["0"]) == original_paths


def test_replaced_files_are_removed_only_by_the_run_that_wrote_them(
    spark, home, monkeypatch
):
    TableStore(home).publish("numbers", spark.range(1))
    monkeypatch.setattr(storage, "_own_folders", {})
    store, written_paths = TableStore(home, reader_grace_seconds=0), []
    (previous_run_path,) = store.open().paths("numbers")
    for _ in range(3):
        store.publish("numbers", spark.range(1))
        written_paths += store.open().paths("numbers")
    assert [Path(path).exists() for path in [previous_run_path, *written_paths]] == [
        True,
        False,
        True,
        True,
    ]

    uncommitted_df = store.open().append("numbers", spark.range(7))
    assert TableStore(home).vacuum(grace_seconds=3600) == []
    removed_by_path = {
        folder.path: folder.removed for folder in TableStore(home).vacuum(0)
    }
    assert removed_by_path == {previous_run_path: False, written_paths[1]: True}
    assert [Path(path).exists() for path in [previous_run_path, *written_paths]] == [
        True,
        False,
        False,
        True,
    ]
    assert uncommitted_df.count() == 7


def test_long_commit_log_is_read_from_compacted_files(home, monkeypatch):
    monkeypatch.setattr(storage, "COMMITS_PER_LOG_FILE", 5)
    writer = TableStore(home).open()
    for commit_no in range(1, 12):
        writer.record("tick", value=-commit_no)
        writer.commit()
    log_df = TableStore(home).log("tick", "value int")
    assert rows_of(log_df) == [(commit_no, -commit_no) for commit_no in range(1, 12)]
    assert len(log_df.inputFiles()) == 3


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    folder = new_scratch_folder(spark)
    assert folder.path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with temporary_folder(spark) as temp_folder:
        assert temp_folder.make_folder().exists()
    assert not temp_folder.exists()
