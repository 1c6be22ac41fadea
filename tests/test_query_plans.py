"""Test physical plans for column pruning, predicate pushdown, broadcasts and shuffles."""

import re

import pytest

from halfstar.plans import catalogue, effects, exploration, splits, toplists


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_prunes_columns_and_pushes_down_rating_filter(plan_of):
    plan = plan_of(exploration.movie_mean_histogram)
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<movie_id:bigint,rating:double>"
    ]
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(rating,5.0\)", plan)


def test_columns_for_unused_statistics_are_pruned(plan_of):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", plan_of(exploration.genre_reach))
    )
    assert "rated_at" not in read_schemas and "title" not in read_schemas


@pytest.mark.parametrize(
    "query", [toplists.top_movie_per_decade, toplists.top_movie_per_genre]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), 1, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [catalogue.ratings_enriched, splits.holdout_guard, effects.effects_predictions],
)
def test_small_tables_are_broadcast_without_shuffling_ratings(plan_of, query):
    plan = plan_of(query)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("query", [catalogue.ratings_enriched, exploration.genre_stats])
def test_large_catalogue_uses_salted_join(plan_of, no_broadcast, query):
    plan = plan_of(query)
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(movie_id#\d+L, salt#", plan)


def test_holdout_guard_plan_has_no_joins_when_broadcast_is_disabled(
    plan_of, no_broadcast
):
    assert "Join" not in plan_of(splits.holdout_guard)
