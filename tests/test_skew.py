"""Test that hot keys are detected and spread across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from halfstar.operators import skew
from halfstar.operators.ranking import top, top_per_group, with_place
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_ratings
from tests.support import assert_same_rows, session_settings

N_ROWS = 60_000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third are exact duplicates with key 7 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(N_ROWS, numPartitions=32).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return materialize(
        spark.range(0, N_ROWS // 2).selectExpr("id AS key", "id * 2 AS found")
    )


@pytest.fixture
def many_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_keys_returns_only_high_frequency_keys(rows):
    actual = skew.hot_keys(
        rows.withColumn("even", F.monotonically_increasing_id()), "key", "even"
    )
    assert actual == {
        "key": pytest.approx({7: 1 / 3, None: 1 / 6}, abs=0.07),
        "even": {},
    }


def test_salt_bucket_count_scales_with_key_frequency(spark, many_partitions):
    df = spark.range(N_ROWS).selectExpr("id AS row_id", "id % 3 AS key")
    salted_df = skew.with_salt(df, "key", {0: 0.4, 1: 0.02})
    assert dict(salted_df.groupBy("key").agg(F.max("salt") + 1).collect()) == {
        0: 64,
        1: 4,
        2: 1,
    }


def test_hot_key_detection_runs_once_and_only_for_shuffle_joins(
    spark, rows, lookup, monkeypatch
):
    calls, original = [], skew.hot_keys
    monkeypatch.setattr(
        skew, "hot_keys", lambda *args: calls.append(1) or original(*args)
    )
    hot_keys = skew.HotKeys(rows, ["key"])
    skew.attach(rows, hot=hot_keys, key=lookup)
    assert not calls
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for how in ("left", "inner"):
            skew.attach(rows, how, hot_keys, key=lookup)
    assert len(calls) == 1


def test_edge_case_data_has_hot_user_and_movie_keys(spark, odd_dir):
    assert all(
        skew.hot_keys(read_ratings(spark, odd_dir), "user_id", "movie_id").values()
    )


def test_fits_broadcast_respects_session_threshold(spark, lookup):
    assert skew.fits_broadcast(lookup)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        assert not skew.fits_broadcast(lookup)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(rows, lookup, no_broadcast, how):
    assert_same_rows(skew.attach(rows, how, key=lookup), rows.join(lookup, "key", how))


def test_salted_join_spreads_duplicate_and_null_keys(
    rows, lookup, no_broadcast, many_partitions
):
    assert max_partition_size(rows.join(lookup, "key", "left")) > N_ROWS / 3
    assert max_partition_size(skew.attach(rows, key=lookup)) < N_ROWS / 12


@pytest.mark.parametrize("step", [3, 1_000])
def test_fan_out_emits_each_replica_index_once(spark, step):
    counts = [1, 2, 3, 4, 6, 7, 12, 13, 200]
    df = spark.range(1).select(
        F.explode(F.lit(counts).cast("array<bigint>")).alias("n")
    )
    actual = sorted(map(tuple, skew.fan_out(df, "n", "i", step).collect()))
    assert actual == [(n, i) for n in counts for i in range(1, n + 1)]


def test_ranks_are_consecutive_across_partitions(spark, many_partitions):
    scores = spark.range(5_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id * 7919 % 101) AS score"
    )
    ranked_rows = with_place(scores, [F.desc("score"), "id"]).collect()
    sorted_rows = sorted(ranked_rows, key=lambda row: (-row.score, row.id))
    assert [row.place for row in sorted_rows] == list(range(1, 5_001))


def test_top_n_breaks_ties_by_key(spark):
    scores = spark.range(10).selectExpr("id", "id % 2 AS parity", "id div 4 AS score")
    order = [F.desc("score"), "id"]
    assert {row.place: row.id for row in top(scores, order, 3).collect()} == {
        1: 8,
        2: 9,
        3: 4,
    }
    assert {row.id for row in top_per_group(scores, "parity", order, 2).collect()} == {
        8,
        4,
        9,
        5,
    }
