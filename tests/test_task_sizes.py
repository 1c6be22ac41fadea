"""Test that larger inputs increase task count rather than task size, without changing results."""

from halfstar.models import history
from halfstar.operators import report, sampling, skew
from halfstar.operators.running import SortedRanges
from halfstar.plans import diagnostics, exploration, exploration_sql
from halfstar.plans.timelines import rating_sessions
from halfstar.plans.timelines_sql import RATING_SESSIONS
from halfstar.sources.tables import read_movies, read_ratings
from tests.support import (
    assert_same_rows,
    spy_on_first_argument,
    run_sql,
    find_large_shuffle_keys,
)


def test_joins_with_and_without_hot_keys(spark, medium_dir, no_broadcast, small_tasks):
    ratings = read_ratings(spark, medium_dir)
    movies = read_movies(spark, medium_dir)
    for hot_keys, shuffle_keys in (({}, "movie_id"), ({7: 0.1}, "movie_id, salt")):
        joined = skew.salted_join(ratings, movies, "movie_id", hot_keys)
        assert find_large_shuffle_keys(joined) == {shuffle_keys}
        assert_same_rows(joined, ratings.join(movies, "movie_id", "left"))


def test_sorted_ranges_and_sessions_scale_partitions(spark, medium_dir, small_tasks):
    ranges = SortedRanges.of(read_ratings(spark, medium_dir), ["rated_at"], ["user_id"])
    partitions = ranges.stored.groupBy("_range").count().rdd.glom().collect()
    assert max(sum(size for _, size in partition) for partition in partitions) < 8_000
    sessions = rating_sessions(spark, medium_dir)
    assert find_large_shuffle_keys(sessions) == {"user_id, session_start"}
    assert_same_rows(sessions, run_sql(RATING_SESSIONS, medium_dir))


def test_user_rank_agreement_tie_counting_scales_partitions(
    spark, medium_dir, small_tasks
):
    assert "key0, x" in find_large_shuffle_keys(
        diagnostics.user_rank_agreement(spark, medium_dir)
    )


def test_past_effects_avoid_shuffle_join_on_timestamp(
    spark, small_dir, no_broadcast, monkeypatch
):
    input_dfs = spy_on_first_argument(monkeypatch, history, "with_past_totals")
    history.with_past_effects(read_ratings(spark, small_dir))
    plans = (df._jdf.queryExecution().executedPlan().toString() for df in input_dfs)
    assert not any("hashpartitioning" in plan for plan in plans)


def test_tag_report_rater_counts_scale_partitions(
    spark, medium_dir, small_tasks, monkeypatch
):
    stored_dfs = spy_on_first_argument(monkeypatch, report, "materialize")
    ranked_dfs = spy_on_first_argument(monkeypatch, report, "with_place")
    actual = exploration.catalogue_tag_report(spark, medium_dir)
    assert {"movie_id, user_id", "label, user_id"} <= find_large_shuffle_keys(
        *stored_dfs, *ranked_dfs
    )
    assert_same_rows(actual, run_sql(exploration_sql.CATALOGUE_TAG_REPORT, medium_dir))


def test_bootstrap_scales_partitions(spark, medium_dir, no_broadcast, small_tasks):
    assert "user_id" in find_large_shuffle_keys(
        diagnostics.regularization_gain_bootstrap(spark, medium_dir)
    )


def test_duplicate_numbering_scales_partitions(
    spark, medium_dir, small_tasks, monkeypatch
):
    count_dfs = spy_on_first_argument(monkeypatch, sampling, "fan_out")
    ratings = read_ratings(spark, medium_dir)
    assert_same_rows(sampling.number_copies(ratings).drop("copy"), ratings)
    assert find_large_shuffle_keys(*count_dfs) == {
        "user_id, movie_id, rating, rated_at"
    }


def test_rank_agreement_aggregation_scales_partitions(
    spark, medium_dir, small_tasks, monkeypatch
):
    monkeypatch.setattr(diagnostics, "kendall_tau", lambda points, *_, by: points)
    points = diagnostics.rank_agreement(spark, medium_dir)
    assert find_large_shuffle_keys(points) == {"model, prediction, rating"}


def test_bootstrap_scales_partitions_after_broadcast_joins(spark, medium_dir, request):
    expected = diagnostics.regularization_gain_bootstrap(spark, medium_dir).toArrow()
    request.getfixturevalue("small_tasks")
    actual = diagnostics.regularization_gain_bootstrap(spark, medium_dir)
    assert find_large_shuffle_keys(actual) == {"user_id"}
    assert_same_rows(actual, expected)
