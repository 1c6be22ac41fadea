"""Test that live table results are independent of micro-batch boundaries and job restarts."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from halfstar.plans import live, live_sql
from halfstar.plans.common_sql import ON_SCALE
from halfstar.sources.store import Store, SingleWriterStore
from halfstar.streaming import jobs
from halfstar.streaming.feed import STATE_STORE_SETTINGS, read_feed
from halfstar.streaming.live_table import LiveTable
from tests.support import assert_same_rows, run_sql

N_FILES = 3


class FeedSimulator:
    """Copy the edge-case tables and deliver feed files one at a time with decreasing mtimes."""

    def __init__(self, odd_dir, target_dir):
        self.events = pq.read_table(f"{odd_dir}/rating_feed.parquet")
        self.data_dir = shutil.copytree(
            odd_dir, str(target_dir), ignore=shutil.ignore_patterns("*feed*")
        )
        (target_dir / "rating_feed.parquet").mkdir()

    def deliver(self, file_index):
        part = self.events.take(list(range(file_index, len(self.events), N_FILES)))
        path = f"{self.data_dir}/rating_feed.parquet/{file_index}.parquet"
        pq.write_table(part, path)
        mtime = 1_700_000_000 - file_index * 30 * 86_400
        os.utime(path, (mtime, mtime))


@pytest.fixture
def feed(odd_dir, tmp_path):
    return FeedSimulator(odd_dir, tmp_path / "data")


@pytest.mark.parametrize(
    "job",
    [
        live.stream_ingest_ratings,
        live.stream_movie_stats,
        live.stream_top_movie_per_genre,
        live.stream_daily_genre_stats,
        live.stream_latest_ratings,
        live.stream_prediction_error,
    ],
)
def test_each_restart_processes_new_files(spark, feed, tmp_path, job):
    sql = getattr(live_sql, job.__name__.upper())
    assert job(spark, feed.data_dir, f"{tmp_path}/out").collect() == []
    for file_index in range(N_FILES):
        feed.deliver(file_index)
        assert_same_rows(
            job(spark, feed.data_dir, f"{tmp_path}/out"), run_sql(sql, feed.data_dir)
        )
    assert_same_rows(
        job(spark, feed.data_dir, f"{tmp_path}/out"), run_sql(sql, feed.data_dir)
    )


@pytest.mark.parametrize("after_storing", [False, True])
def test_retried_batch_is_applied_exactly_once(
    spark, feed, tmp_path, monkeypatch, after_storing
):
    original_add = LiveTable.add

    def add_with_failure(table, rows, batch_id):
        if batch_id != 1 or after_storing:
            original_add(table, rows, batch_id)
        if batch_id == 1:
            raise OSError("stopped by the test")

    def run_job():
        one_file_per_batch = read_feed(spark, feed.data_dir, max_batch_bytes=1)
        return jobs.build_movie_stats_job(
            one_file_per_batch, f"{tmp_path}/out"
        ).catch_up()

    for file_index in range(N_FILES):
        feed.deliver(file_index)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(LiveTable, "add", add_with_failure)
        run_job()
    assert_same_rows(run_job(), run_sql(live_sql.STREAM_MOVIE_STATS, feed.data_dir))


def test_invalid_events_are_quarantined_once(spark, odd_dir, tmp_path):
    live.stream_ingest_ratings(spark, odd_dir, str(tmp_path))
    quarantine = LiveTable(Store(spark, f"{tmp_path}/live_ratings/quarantine")).read()
    expected_sql = f"""
        SELECT DISTINCT event_id, if(user_id IS NULL, 'user', 'rating') AS reason FROM rating_feed
        WHERE user_id IS NULL OR ({ON_SCALE}) IS NOT TRUE"""
    assert_same_rows(
        quarantine.select("event_id", "reason"), run_sql(expected_sql, odd_dir)
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_duplicates_are_pre_aggregated_before_state_store(spark, odd_dir, tmp_path):
    query = jobs.build_movie_stats_job(read_feed(spark, odd_dir), str(tmp_path)).start(
        availableNow=True
    )
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert "StateStoreSave" in plan and "HashAggregate" in pre_shuffle_plan
    assert "Arrow" not in plan and "Python" not in plan


def test_parts_are_compacted_periodically(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = LiveTable(
        store, lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), parts_per_tier=3
    )
    n_parts = []
    for batch_id in range(5):
        table.add(spark.range(batch_id + 1).selectExpr("id", "1L AS n"), batch_id)
        n_parts.append(len(store.current().notes["parts"]))
    assert n_parts == [1, 2, 1, 2, 3]
    assert dict(table.read().collect()) == {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}


def test_append_only_table_compacts_without_listing_directories(
    spark, tmp_path, monkeypatch
):
    table = LiveTable(SingleWriterStore(spark, str(tmp_path)), parts_per_tier=2)
    table.add(spark.range(1), 0)
    with monkeypatch.context() as patch:
        patch.delattr("halfstar.sources.store.matches_descending")
        for batch_id in range(1, 11):
            table.add(spark.range(batch_id, batch_id + 1), batch_id)
            assert (
                len(table.store.current().notes["parts"]) == (batch_id + 1).bit_count()
            )
    assert_same_rows(LiveTable(Store(spark, str(tmp_path))).read(), spark.range(11))


def test_table_rejects_stale_batch_id_after_checkpoint_loss(spark, tmp_path):
    table = LiveTable(Store(spark, str(tmp_path)))
    for batch_id in (0, 1, 1):
        table.add(spark.range(1), batch_id)
    with pytest.raises(ValueError, match="progress"):
        table.add(spark.range(1), 0)
    assert table.read().count() == 2
