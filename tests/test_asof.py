"""Check as-of joins, trailing totals and sessions against loops, with keys spanning partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.operators.asof import asof_join, with_sessions, with_trailing_totals
from halfstar.plans import timelines
from halfstar.sources.tables import create_local_table
from tests.support import write_tables
from tests.test_running import SCHEMA, events

pytestmark = pytest.mark.usefixtures("many_partitions", "no_broadcast")


def table(spark, rows):
    return create_local_table(spark, rows, SCHEMA).repartition(12, "id")


def reference_asof_match(
    row, right, by=(), direction="backward", strict=False, tolerance=2**64
):
    _, key, time, _ = row
    if time is None or (by and key is None):
        return None
    sign = {"backward": -1, "forward": 1, "nearest": 0}[direction]
    candidates = [
        (
            -abs(r_time - time),
            -r_time,
            (r_id, r_time, value) if by else (r_id, r_key, r_time, value),
        )
        for r_id, r_key, r_time, value in right
        if r_time is not None
        and (not by or r_key == key)
        and sign * (r_time - time) >= 0
        if strict <= abs(r_time - time) <= tolerance
    ]
    return max(candidates)[2] if candidates else None


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"by": ["key"]},
        {"by": ["key"], "strict": True, "tolerance": 3},
        {"by": ["key"], "direction": "forward"},
        {"direction": "forward", "strict": True},
        {"by": ["key"], "direction": "nearest", "strict": True},
    ],
)
def test_asof_join_matches_brute_force_search(spark, options):
    edge_cases = [
        (1000 + n, "hot", time, 1) for n, time in enumerate([None, -(2**63), 2**63 - 1])
    ]
    left = events()[:500] + edge_cases + events()[:20]
    right = events()[500:] + edge_cases
    actual = asof_join(
        table(spark, left), table(spark, right), "time", **options
    ).collect()
    assert Counter(
        (*row[:4], row.match and tuple(row.match)) for row in actual
    ) == Counter((*row, reference_asof_match(row, right, **options)) for row in left)


def test_asof_join_propagates_match_across_hot_key_partitions(spark):
    left = spark.range(0, 8000, 1, 16).selectExpr("'hot' AS key", "7L AS time")
    joined = asof_join(
        left, table(spark, [(1, "hot", 0, 5), (2, "hot", 8, 6)]), "time", ["key"]
    )
    rows = joined.select("match.value", F.spark_partition_id().alias("task")).collect()
    assert [row.value for row in rows] == [5] * 8000
    assert max(Counter(row.task for row in rows).values()) <= 4000


def test_asof_join_handles_empty_input_on_either_side(spark):
    df = table(spark, events(5))
    empty_df = table(spark, [])
    assert [
        row.match for row in asof_join(df, empty_df, "time", ["key"]).collect()
    ] == [None] * 5
    assert asof_join(empty_df, df, "time", ["key"]).count() == 0


@pytest.mark.parametrize("by", [(), ("key",)])
def test_trailing_totals_match_reference(spark, by):
    history = events()
    spans = {"short": 1, "long": 9, "same": 9}
    expected = {}
    for event_id, key, time, _ in history:
        group = [row for row in history if not by or row[1] == key]
        windows = [
            [r[3] or 0 for r in group if 1 <= time - r[2] <= span]
            for span in spans.values()
        ]
        expected[event_id] = tuple(
            total for w in windows for total in (len(w), sum(w) / 2)
        )
    values = {"n": F.lit(1), "half": F.col("value") / 2}
    actual = with_trailing_totals(
        table(spark, history), "time", spans, by, **values
    ).collect()
    assert (
        len(actual) == len(history) and {row.id: row[4:] for row in actual} == expected
    )


@pytest.mark.parametrize("gap", [0, 2, 1000])
def test_sessionization_matches_reference(spark, gap):
    expected, open_sessions = {}, {}
    for event_id, key, time, _ in sorted(events(), key=lambda row: row[2]):
        session_start, last_time = open_sessions.get(key, (time, time))
        expected[event_id] = time if time - last_time > gap else session_start
        open_sessions[key] = expected[event_id], time
    actual = with_sessions(table(spark, events()), "time", gap, ["key"])
    assert {row.id: row.session_start for row in actual.collect()} == expected


def test_late_event_is_compared_with_rating_as_of_event_time(spark, tmp_path):
    ratings = [(1, 1, 2.0, 100), (1, 1, 3.0, 100), (1, 1, 99.0, 150), (1, 1, 1.0, 300)]
    feed = [
        (1, 1, 1, 5.0, 400),
        (2, 1, 1, 4.0, 200),
        (2, 1, 1, 4.0, 200),
        (3, 1, 1, 0.5, 300),
    ]
    feed += [(4, 1, 2, 3.0, 500), (5, None, 1, 3.0, 500)]
    data_dir = write_tables(
        tmp_path, ratings=ratings, rating_feed=[(*row, None) for row in feed]
    )
    actual = timelines.feed_rating_changes(spark, data_dir).select("event_id", "change")
    assert sorted(actual.collect()) == [(1, 4.0), (2, 1.0), (3, -3.5), (4, None)]


def test_invalid_options_raise_value_error(spark):
    empty_df = table(spark, [])
    with pytest.raises(ValueError, match="direction"):
        asof_join(empty_df, empty_df, "time", direction="sideways")
    with pytest.raises(ValueError, match="span"):
        with_trailing_totals(empty_df, "time", {"none": 0}, n=F.lit(1))
    with pytest.raises(ValueError, match="gap"):
        with_sessions(empty_df, "time", -1)
