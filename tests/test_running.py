"""Test running and as-of totals against loops, with keys and timestamps spanning partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.operators.running import (
    SortedRanges,
    with_past_totals,
    with_running_totals,
)
from halfstar.sources.tables import create_local_table

SCHEMA = "id long, key string, time long, value long"

pytestmark = pytest.mark.usefixtures("many_partitions")


def events(n_rows=900):
    """Generate skewed events where about half share a key and about half share a timestamp."""
    rng = random.Random(1)
    return [
        (
            event_id,
            rng.choice(["hot", rng.choice([None, "", *"abcxyz"])]),
            rng.choice([7, rng.randrange(-20, 40)]),
            rng.choice([None, *range(-3, 9)]),
        )
        for event_id in range(n_rows)
    ]


@pytest.mark.parametrize("by", [(), ("key",)])
def test_running_totals_match_reference_loop(spark, by):
    totals, expected = Counter(), {}
    for event_id, key, _, value in sorted(events(), key=lambda row: (-row[2], row[0])):
        totals[by and key] += value or 0
        expected[event_id] = totals[by and key]
    df = create_local_table(spark, events(), SCHEMA).repartition(12, "id")
    actual = with_running_totals(df, [F.desc("time"), "id"], by, total=F.col("value"))
    assert actual.columns == [*df.columns, "total"]
    assert {row.id: row.total for row in actual.collect()} == expected


@pytest.mark.parametrize("by", [(), ("key",)])
def test_past_totals_exclude_rows_with_same_timestamp(spark, by):
    history, expected = events(), {}
    for event_id, key, time, _ in history:
        past = [
            row[3] or 0
            for row in history
            if row[2] < time and (not by or row[1] == key)
        ]
        expected[event_id] = (len(past), sum(past) / 2)
    df = create_local_table(spark, history, SCHEMA).repartition(12, "id")
    actual = with_past_totals(df, "time", by, n=F.lit(1), half=F.col("value") / 2)
    assert {row.id: (row.n, row.half) for row in actual.collect()} == expected


def test_large_duplicate_group_is_split_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 16).selectExpr("'hot' AS key", "7L AS time")
    numbered_df = with_running_totals(duplicates_df, ["time"], ["key"], place=F.lit(1))
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.place for row in rows) == list(range(1, 8001))
    assert max(Counter(row.task for row in rows).values()) <= 4000


def test_chained_running_totals_avoid_extra_shuffle(spark, capsys):
    ranges = SortedRanges.of(spark.range(100), ["id"]).with_running_totals(
        ["id"], n=F.lit(1)
    )
    df = ranges.with_running_totals(["n"], triangle=F.col("n")).rows
    df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert all(row.triangle == row.n * (row.id + 2) // 2 for row in df.collect())


def test_totals_handle_empty_input(spark):
    empty_df = create_local_table(spark, [], SCHEMA)
    assert with_running_totals(empty_df, ["id"], n=F.lit(1)).count() == 0
    assert with_past_totals(empty_df, "time", ["key"], n=F.lit(1)).count() == 0
