"""Test that large tables shuffled as compressed columns give the same rows without materializing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.operators import asof, running, skew
from halfstar.plans import profiles, regressions, timelines, training_tables
from halfstar.session import TASK_BYTES_SETTING
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_local_table
from tests.support import assert_same_rows
from tests.test_running import SCHEMA, events


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Yield a function that forces the large-table path; materialized sorts and salted joins fail."""

    def force_large_table_path(task_bytes):
        spark.conf.set(TASK_BYTES_SETTING, str(task_bytes))
        monkeypatch.setattr(running, "SortedRanges", None)
        monkeypatch.setattr(skew, "salted_join", None)

    yield force_large_table_path
    spark.conf.unset(TASK_BYTES_SETTING)


@pytest.fixture(scope="module")
def stored_events(spark):
    df = create_local_table(spark, events(), SCHEMA).withColumn(
        "side", F.expr("nullif(id % 3, 0)")
    )
    return materialize(df.repartition(6, "id"))


@pytest.mark.parametrize("by", [(), ("key",), ("key", "side")])
def test_past_totals(stored_events, as_if_large, by):
    values = {"n": F.lit(1), "half": F.col("value") / 2}
    expected = running.with_past_totals(stored_events, "time", by, **values).toArrow()
    as_if_large(1_000)
    assert_same_rows(
        running.with_past_totals(stored_events, "time", by, **values), expected, 0
    )


def test_hot_timestamp_is_split_across_tasks(spark, as_if_large):
    skewed_df = spark.range(0, 8000, 1, 8).selectExpr(
        "'hot' AS key", "if(id = 0, 8L, 7L) AS time"
    )
    skewed_df = materialize(skewed_df).repartition(8)
    as_if_large(1_000)
    totals = running.with_past_totals(skewed_df, "time", ["key"], n=F.lit(1))
    rows = totals.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.n for row in rows) == {0: 7999, 7999: 1}
    assert max(Counter(row.task for row in rows).values()) <= 2000


@pytest.mark.parametrize(
    "offers", [[], [("hot", 1), ("hot", 2), (None, 3), ("a", None), ("?", 4)]]
)
def test_joins_with_hot_null_and_duplicate_keys(
    spark, stored_events, no_broadcast, as_if_large, offers
):
    lookup = create_local_table(spark, offers, "key string, offer long")
    as_if_large(2_000)
    actual = skew.attach_packed(stored_events, {"key": {"hot": 0.5}}, key=lookup)
    assert_same_rows(actual, stored_events.join(lookup, "key", "left"))


def test_leakage(spark, odd_dir, no_broadcast, as_if_large):
    expected = training_tables.leakage_by_year(spark, odd_dir).toArrow()
    as_if_large(4_000)
    assert_same_rows(training_tables.leakage_by_year(spark, odd_dir), expected)


@pytest.mark.parametrize("by", [(), ("key",)])
def test_trailing_totals(stored_events, as_if_large, by):
    windows = {"short": 1, "long": 9, "same": 9, "all": 1000}
    values = {"n": F.lit(1), "half": F.col("value") / 2}
    expected = asof.with_trailing_totals(
        stored_events, "time", windows, by, **values
    ).toArrow()
    as_if_large(1_000)
    actual = asof.with_trailing_totals(stored_events, "time", windows, by, **values)
    assert sorted(actual.inputFiles()) == sorted(stored_events.inputFiles())
    assert_same_rows(actual, expected, 0)


def test_recent_activity(spark, odd_dir, as_if_large):
    expected = timelines.recent_activity_features(spark, odd_dir).toArrow()
    as_if_large(4_000)
    assert_same_rows(timelines.recent_activity_features(spark, odd_dir), expected, 0)


def test_backdated_scores(spark, odd_dir, as_if_large):
    expected = training_tables.backdated_scores(spark, odd_dir).toArrow()
    as_if_large(4_000)
    assert_same_rows(training_tables.backdated_scores(spark, odd_dir), expected)


def test_backdated_scores_shuffle_only_residuals_by_user(
    spark, odd_dir, as_if_large, monkeypatch
):
    captured_dfs = []
    add_totals = running.with_totals_by_parcels

    def capture_input(df, *args):
        captured_dfs.append(df)
        return add_totals(df, *args)

    monkeypatch.setattr(running, "with_totals_by_parcels", capture_input)
    as_if_large(4_000)
    training_tables.backdated_scores(spark, odd_dir)
    history = (
        captured_dfs[-1].where("question IS NULL").toPandas().dropna(axis=1, how="all")
    )
    assert set(history) == {"user_id", "rated_at", "n_user_past", "user_sum"}


def test_movie_trends_with_packed_joins(spark, odd_dir, no_broadcast, as_if_large):
    expected = profiles.movie_rating_trends(spark, odd_dir).toArrow()
    as_if_large(2_000)
    assert_same_rows(profiles.movie_rating_trends(spark, odd_dir), expected)


def test_blend_with_packed_joins(spark, odd_dir, no_broadcast, as_if_large):
    expected = regressions.blend_predictors(spark, odd_dir).toArrow()
    as_if_large(2_000)
    assert_same_rows(regressions.blend_predictors(spark, odd_dir), expected)
