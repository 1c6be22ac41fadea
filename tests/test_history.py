"""Test point-in-time features against a row-by-row reference implementation."""

import random
from itertools import product

import pytest

from halfstar.models.history import FEATURES, effects_as_of, with_past_effects
from halfstar.operators.running import SortedRanges
from halfstar.plans.training_tables import leakage_by_year, point_in_time_features
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS, create_local_table
from tests.support import make_dataframe, write_tables


def reference_features_as_of(feature_rows, user_id, movie_id, as_of, penalty):
    """Compute features at `as_of` from earlier `feature_rows`, whose features are already set."""
    past = [row for row in feature_rows if row["rated_at"] < as_of]
    mean = sum(row["rating"] for row in past) / len(past) if past else 2.75
    movie_residuals = [
        row["rating"] - mean for row in past if row["movie_id"] == movie_id
    ]
    user_residuals = [
        row["rating"] - row["past_mean"] - row["movie_effect"]
        for row in past
        if row["user_id"] == user_id and user_id is not None
    ]
    effects = [
        sum(group) / (len(group) + penalty) if group else 0.0
        for group in (movie_residuals, user_residuals)
    ]
    return dict(
        zip(
            FEATURES,
            (
                mean,
                len(movie_residuals),
                len(user_residuals),
                *effects,
                mean + sum(effects),
            ),
        )
    )


def replay_history(ratings, penalty):
    feature_rows = []
    for user_id, movie_id, rating, rated_at in sorted(ratings, key=lambda row: row[3]):
        record = dict(zip(RATING_COLUMNS, (user_id, movie_id, rating, rated_at)))
        feature_rows.append(
            record
            | reference_features_as_of(
                feature_rows, user_id, movie_id, rated_at, penalty
            )
        )
    return feature_rows


def make_skewed_history():
    """Generate ratings where one user, movie and timestamp each have about a third of the rows."""
    rng = random.Random(3)
    timestamps = range(-40, 160)

    def sample_key(hot_key, candidates):
        return hot_key if rng.random() < 0.35 else rng.choice(candidates)

    return [
        (
            sample_key(1, [None, *range(20)]),
            sample_key(2, range(15)),
            rng.randint(1, 10) / 2,
            sample_key(0, timestamps),
        )
        for _ in range(600)
    ]


def assert_same_features(actual, expected, sort_columns):
    actual, expected = (
        sorted(rows, key=lambda row: str([row[name] for name in sort_columns]))
        for rows in (actual.toArrow().to_pylist(), expected)
    )
    assert actual == [pytest.approx(row, abs=1e-11) for row in expected]


@pytest.mark.parametrize("penalty", [0.0, 5.0])
def test_past_effects_match_sequential_replay(
    spark, many_partitions, no_broadcast, penalty
):
    history = make_skewed_history()
    actual = with_past_effects(
        make_dataframe(spark, "ratings", history).repartition(6), penalty
    )
    assert_same_features(actual, replay_history(history, penalty), RATING_COLUMNS)


def test_as_of_queries_match_reference_without_affecting_history(
    spark, many_partitions
):
    history = make_skewed_history()
    columns = ("shown_at", "user_id", "movie_id", "rating")
    queries = list(
        product([-99, 0, 1, 80, 999], [None, 1, 5, 77], [2, 88], ["unrelated"])
    )
    schema = "shown_at long, user_id long, movie_id long, rating string"
    queries_df = create_local_table(spark, queries, schema)
    actual = effects_as_of(
        make_dataframe(spark, "ratings", history), queries_df, "shown_at"
    )
    feature_rows = replay_history(history, 5)
    expected = [
        dict(zip(columns, row))
        | reference_features_as_of(feature_rows, *row[1:3], row[0], 5)
        for row in queries
    ]
    assert_same_features(actual, expected, columns)


def test_hot_keys_are_split_across_range_partitions(
    spark, many_partitions, monkeypatch
):
    max_range_sizes, original_of = [], SortedRanges.of

    def record_max_range_size(*args):
        ranges = original_of(*args)
        max_range_sizes.append(
            max(size for _, size in ranges.stored.groupBy("_range").count().collect())
        )
        return ranges

    monkeypatch.setattr(SortedRanges, "of", record_max_range_size)
    ratings = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS user_id",
        "if(id % 4 < 2, 0, id) AS movie_id",
        "3D AS rating",
        "if(id % 3 = 0, 0, id) AS rated_at",
    )
    late_row = with_past_effects(ratings).where("rated_at = 39997").first()
    assert late_row.n_movie_past == 19_999
    assert len(max_range_sizes) == 3 and max(max_range_sizes) < 8_000


def test_stored_features_match_hand_computed_values(spark, tmp_path):
    rows = [
        (1, 7, 5.0, 10),
        (2, 7, 1.0, 10),
        (1, 8, 4.5, 11),
        (1, 7, 2.0, 12),
        (1, 7, 9.0, 11),
    ]
    data_dir = write_tables(tmp_path / "in", ratings=rows)
    actual = point_in_time_features(spark, data_dir, str(tmp_path)).orderBy(
        "rated_at", "user_id"
    )
    # At timestamp 12 the mean is 3.5, and user 1 has prior residuals of 2.25 and 1.5.
    assert [row[4:] for row in actual.collect()] == [
        (2.75, 0, 0, 0, 0, 2.75),
        (2.75, 0, 0, 0, 0, 2.75),
        (3.0, 0, 1, 0, 0.375, 3.375),
        pytest.approx((3.5, 2, 2, -1 / 7, 3.75 / 7, 3.5 + 2.75 / 7)),
    ]
    version = Store(spark, f"{tmp_path}/point_in_time_features").current()
    assert version.notes["n_ratings"] == version.read("features").count() == 4


def test_leakage_lowers_rmse_in_every_high_volume_year(spark, small_dir):
    years = leakage_by_year(spark, small_dir).where("n_ratings > 200").toPandas()
    assert len(years) > 5 and (years.hindsight_rmse < years.point_in_time_rmse).all()
