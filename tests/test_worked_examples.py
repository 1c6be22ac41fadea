"""Tests for statistics, rankings and models against hand-computed results on small tables."""

from datetime import date

import pytest
from halfstar.models.diagnostics import errors_by_support
from halfstar.operators import describe, toplists
from halfstar.operators.audit import audit_ratings
from halfstar.operators.report import tag_report
from halfstar.plans.diagnostics import genre_combination_effects
from halfstar.plans.exploration import monthly_rating_stats
from halfstar.plans.toplists import top_movies_regularized
from halfstar.sources.tables import create_local_table
from tests.support import make_dataframe, write_tables

SECONDS_PER_DAY = 86_400


def make_ratings(user_ids, movie_id, rating, timestamp=0):
    return [(user_id, movie_id, rating, timestamp) for user_id in user_ids]


def test_statistics_round_half_to_even_and_floor_dates(spark):
    movies = [(1, "A (1990)", "War"), (2, "B (1991)", "War")]
    movies += [(3, "C (2001)", "Drama"), (4, "D (2002)", "Drama")]
    ratings = make_ratings([1, 2, 3], 1, 3.0, -1) + make_ratings([3, 4, 5], 2, 4.0)
    ratings += make_ratings([1, 2, 3, 4], 3, 3.0) + make_ratings(
        [4, 5, 6], 4, 3.0, 5 * SECONDS_PER_DAY
    )
    ratings += make_ratings([7], 4, 3.5)
    tables = make_dataframe(spark, "ratings", ratings), make_dataframe(
        spark, "movies", movies
    )
    genre_stats = describe.statistics_by_genre(*tables)
    # 2.5 and 3.5 raters per movie, mean years 1990.5 and 2001.5, mean days -0.5 and 1.875.
    columns = "label", "raters_per_movie", "mean_release_year", "mean_date"
    assert sorted(genre_stats.select(*columns).collect()) == [
        ("Drama", 4, 2002, date(1970, 1, 2)),
        ("War", 2, 1990, date(1969, 12, 31)),
    ]
    decade_stats = describe.format_summary(
        describe.statistics_by_decade(*tables), "decade"
    )
    # The unrounded 2000s mean is 3.0625; the variances are 0.3 and 1 / 32.
    assert sorted(
        decade_stats.select("decade", "mean_rating", "sd_rating").collect()
    ) == [
        ("1990s", 3.5, 0.548),
        ("2000s", 3.062, 0.177),
    ]


def test_rankings_break_ties_by_lowest_id_and_count_distinct_raters(spark):
    movies = [(9, "A (1990)", "War"), (5, "B (1999)", "Anti-War|(no genres listed)")]
    movies = make_dataframe(spark, "movies", [*movies, (1, "C (1995)", "War|Odd")])
    rows = make_ratings(range(10), 9, 4.0) + make_ratings(range(12), 5, 4.0)
    ratings = make_dataframe(
        spark, "ratings", rows + make_ratings([*range(9), 0, 0], 1, 5.0)
    )
    stats = toplists.join_catalogue(toplists.movie_means(ratings), movies)
    assert [row[:2] for row in toplists.top_movies_overall(stats).collect()] == [
        (1, 5),
        (2, 9),
    ]
    assert [row[:2] for row in toplists.top_movies_per_decade(stats).collect()] == [
        ("1990s", 5)
    ]
    assert [row.label for row in toplists.top_movies_per_genre(stats).collect()] == [
        "War: B (1999)"
    ]
    columns = "place", "tag", "n_movies", "n_raters", "mean_rating", "top_movie_id"
    assert sorted(tag_report(ratings, movies).select(*columns).collect()) == [
        (1, "Odd", 1, 9, 5.0, None),
        (2, "War", 3, 12, 143 / 33, 5),
        (3, "Anti-War", 1, 12, 4.0, 5),
    ]


def test_year_trend_smooths_peaks_and_preserves_linear_data_and_isolated_years(spark):
    rows = [
        (1900, 1, 1.0),
        (1901, 7, 2.0),
        (1902, 3, 3.0),
        (1950, 2, 4.5),
        (None, 1, 1.0),
    ]
    rows += [(2000, 1, 2.0), (2001, 1, 5.0), (2002, 1, 2.0)]
    means = create_local_table(
        spark, rows, "release_year int, n_ratings bigint, mean_rating double"
    )
    trend = dict(
        describe.year_trend(means, reach=2).select("release_year", "trend").collect()
    )
    # An adjacent year has tricube weight (1 - 1 / 8) ** 3 = 343 / 512.
    peak = (5 * 512 + 2 * 2 * 343) / (512 + 2 * 343)
    expected = {1900: 1, 1901: 2, 1902: 3, 1950: 4.5, 2000: 2, 2001: peak, 2002: 2}
    assert trend == pytest.approx(expected)


def test_audit_counts_data_quality_issues(spark):
    movies = make_dataframe(spark, "movies", [(1, "A (1971)", None), (2, "B", None)])
    rows = [(1, 1, 4.0, 365 * SECONDS_PER_DAY)] * 2 + [
        (1, 1, 3.7, 365 * SECONDS_PER_DAY - 1)
    ]
    rows += [(2, 2, None, 0), (2, 3, 1.0, 0)]
    assert dict(
        audit_ratings(make_dataframe(spark, "ratings", rows), movies).collect()
    ) == {
        "total": 5,
        "null_rating": 1,
        "off_scale": 1,
        "repeated_row": 1,
        "repeated_pair": 2,
        "unknown_movie": 1,
        "no_year": 1,
        "before_release": 1,
    }


def test_errors_are_grouped_by_support_bucket(spark):
    rows = [(0, 9, 4.0, 3.0, 4.0), (0, 1, 1.0, 8.0, 1.0), (10, 0, 2.0, 2.0, 2.5)]
    schema = "user_support int, movie_support int, rating double, plain double, regularized double"
    assert sorted(
        errors_by_support(create_local_table(spark, rows, schema)).collect()
    ) == [
        ("0", "1-9", 2, 5.0, 0.0),
        ("10+", "0", 1, 0.0, 0.5),
    ]


def test_monthly_stats_use_utc_and_count_new_raters_once(spark, tmp_path):
    ratings = [
        (1, 1, 1.0, -1),
        (1, 1, 2.0, 0),
        (1, 2, 3.0, 31 * SECONDS_PER_DAY - 1),
        (2, 2, 5.0, SECONDS_PER_DAY),
    ]
    ratings += [
        (3, 1, 9.0, SECONDS_PER_DAY),
        (3, 1, 4.0, 31 * SECONDS_PER_DAY),
        (3, 1, 4.0, 31 * SECONDS_PER_DAY),
    ]
    actual = monthly_rating_stats(spark, write_tables(tmp_path, ratings=ratings))
    assert sorted(actual.collect()) == [
        (date(1969, 12, 1), 1, 1, 1, 1, 1.0),
        (date(1970, 1, 1), 3, 2, 2, 1, 10 / 3),
        (date(1970, 2, 1), 2, 1, 1, 1, 4.0),
    ]


def test_genre_combinations_are_grouped_by_exact_string(spark, tmp_path):
    movies = [
        (1, "", "War|Drama"),
        (2, "", "Drama|War"),
        (3, "", "War|Drama"),
        (4, "", None),
    ]
    ratings = [(1, 1, 5.0, 10), (2, 2, 1.0, 20), (3, 4, 3.0, 30), (9, 3, 4.0, 1)]
    actual = genre_combination_effects(
        spark, write_tables(tmp_path, ratings=ratings, movies=movies)
    )
    # The residual starts at 2; the movie, user and genre effects each absorb 1/6 of what remains.
    effect = 2 * (5 / 6) ** 2 / 6
    assert sorted(map(tuple, actual.collect())) == [
        pytest.approx(("Drama|War", 1, -effect, 1, 1 - effect)),
        pytest.approx(("War|Drama", 1, effect, 1, 1 - effect)),
    ]


def test_regularization_ranks_many_good_ratings_above_one_perfect_rating(
    spark, tmp_path
):
    # Movie 9 lowers the global mean to 3 but is unranked because it is not in the movies table.
    ratings = (
        make_ratings([1], 1, 5.0)
        + make_ratings(range(5), 3, 4.0)
        + make_ratings(range(5), 2, 4.0)
    )
    movies = [(movie_id, f"M{movie_id}", "") for movie_id in range(1, 5)]
    data_dir = write_tables(
        tmp_path, ratings=ratings + make_ratings(range(6), 9, 1.0), movies=movies
    )
    assert sorted(map(tuple, top_movies_regularized(spark, data_dir).collect())) == [
        (1, 2, "M2", 5, 4.0, 3.5),
        (2, 3, "M3", 5, 4.0, 3.5),
        (3, 1, "M1", 1, 5.0, pytest.approx(3 + 2 / 6)),
    ]
