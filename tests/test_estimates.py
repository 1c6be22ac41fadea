"""Check that approximate aggregates stay within their error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest

from halfstar.functions.genres import GENRES
from halfstar.functions.titles import DECADES
from halfstar.operators import sketches
from halfstar.plans import estimates
from tests.support import load_valid_ratings, load_movie_indicators


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(ids):
    return pytest.approx(ids.nunique(), rel=0.05, abs=2)


def test_approx_raters_by_genre_and_decade(spark, data_dir):
    rows = (
        load_valid_ratings(data_dir)
        .join(load_movie_indicators(data_dir), on="movie_id")
        .assign(all=1)
    )
    ids = rows[["user_id", "movie_id"]]
    groups = {
        (genre, decade): ids[(rows[genre] == 1) & (rows[decade] == 1)]
        for genre in (*GENRES, "all")
        for decade in (*DECADES, "all")
    }
    actual = estimates.approx_raters_by_genre_decade(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        key: (len(group), about(group.user_id), about(group.movie_id))
        for key, group in groups.items()
        if len(group)
    }


def test_approx_cumulative_raters(spark, data_dir):
    ratings = load_valid_ratings(data_dir)
    times = pd.to_datetime(ratings.rated_at, unit="s").dt
    users = ratings.user_id
    months = times.year * 12 + times.month
    actual = estimates.approx_cumulative_raters(spark, data_dir).collect()
    assert {
        row.month_start.year * 12 + row.month_start.month: row[1:] for row in actual
    } == {
        month: (
            (months == month).sum(),
            about(users[months == month]),
            about(users[months.between(month - 11, month)]),
            about(users[months <= month]),
        )
        for month in set(months)
    }


def test_approx_mean_quantiles(spark, data_dir):
    ratings = load_valid_ratings(data_dir)
    actual = estimates.approx_mean_quantiles(spark, data_dir).collect()
    assert len(actual) == 2 * len(estimates.PERCENTILES)
    for row in actual:
        means = ratings.groupby(f"{row.kind}_id").rating.mean()
        assert row.n_means == len(means) and np.isin(row.estimate, means)
        assert (means < row.estimate).mean() * 100 <= row.pct + 0.5
        assert (means <= row.estimate).mean() * 100 >= row.pct - 0.5


def test_most_rated_when_cardinality_exceeds_sketch_capacity(spark):
    movie_id_expr = (
        "if(id % 3 = 0, bigint(pow(id * 7919 % 1000 / 100, 3)), id + 1000) AS movie_id"
    )
    ratings = spark.range(600_000, numPartitions=6).selectExpr(movie_id_expr)
    exact = dict(ratings.groupBy("movie_id").count().where("count >= 300").collect())
    actual = sketches.most_rated(ratings, share=0.001).collect()
    assert {row.n_total for row in actual} == {600_000}
    assert (
        {m for m, n in exact.items() if n > 600}
        <= {row.movie_id for row in actual}
        <= set(exact)
    )
    assert all(abs(row.approx_ratings - exact[row.movie_id]) <= 150 for row in actual)


def test_most_rated_is_exact_for_small_catalogue(spark, odd_dir):
    counts = load_valid_ratings(odd_dir).movie_id.value_counts()
    actual = estimates.approx_most_rated_movies(spark, odd_dir, share=0.1).collect()
    assert {row.movie_id: row.approx_ratings for row in actual} == counts.head(
        2
    ).to_dict()
