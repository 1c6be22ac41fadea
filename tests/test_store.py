"""Test the versioned store and materialized scratch tables."""

from types import SimpleNamespace

import pytest

from halfstar.sources.scratch import materialize_with_metrics, get_shared_folder
from halfstar.sources.store import OutputValidationError, Store


def test_current_returns_latest_committed_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.latest() is None
    with pytest.raises(FileNotFoundError):
        store.current()
    for size in (3, 5):
        with store.new_version() as version:
            version.write("numbers", spark.range(size))
            version.notes["size"] = size
    current = Store(spark, str(tmp_path)).current()
    assert (current.number, current.notes, current.read("numbers").count()) == (
        1,
        {"size": 5},
        5,
    )


def test_failed_run_is_not_published_and_does_not_block_later_runs(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    previous_df = store.publish("numbers", spark.range(3))
    with pytest.raises(OutputValidationError), store.new_version() as version:
        version.write("numbers", spark.range(9))
        raise OutputValidationError("stopped")
    assert store.current().read("numbers").count() == 3
    store.publish("numbers", spark.range(4))
    assert (store.current().read("numbers").count(), previous_df.count()) == (4, 3)


def test_empty_partitioned_table_preserves_columns(spark, tmp_path):
    with Store(spark, str(tmp_path)).new_version() as version:
        stored = version.write(
            "none", spark.range(0).selectExpr("'a' AS part", "id"), "part"
        )
    assert (stored.columns, stored.count()) == (["part", "id"], 0)


def test_scratch_tables_are_written_to_shared_folder(spark):
    df, metrics = materialize_with_metrics(spark.range(5), total="sum(id)")
    assert metrics == {"total": 10}
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared"}
    )
    assert get_shared_folder(session) == "hdfs:/shared"
