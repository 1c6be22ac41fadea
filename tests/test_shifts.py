"""Test change point detection against brute-force search and injected mean shifts."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.operators.shifts import find_change_points, detect_mean_shifts
from halfstar.plans.exploration import movie_mean_shifts
from tests.support import load_valid_ratings, make_dataframe

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
EPOCH = date(1970, 1, 1)


def segmentation_cost(periods, starts, penalty, min_size):
    """Return the within-segment sum of squared deviations plus a penalty per segment."""
    ends = [*starts[1:], len(periods)]
    segments = [np.concatenate(periods[start:end]) for start, end in zip(starts, ends)]
    if len(starts) > 1 and min(map(len, segments)) < min_size:
        return np.inf
    return sum(len(values) * values.var() + penalty for values in segments)


def min_segmentation_cost(periods, penalty, min_size):
    """Return the minimum segmentation cost using dynamic programming without pruning."""
    n, total, squares = (
        np.cumsum([0, *((period**p).sum() for period in periods)]) for p in range(3)
    )
    min_cost = np.zeros(len(n))
    for end in range(1, len(n)):
        size = n[end] - n[:end]
        last_cost = (
            squares[end]
            - squares[:end]
            - (total[end] - total[:end]) ** 2 / size
            + penalty
        )
        min_cost[end] = np.where(
            size >= min(min_size, n[-1]), min_cost[:end] + last_cost, np.inf
        ).min()
    return min_cost[-1]


SERIES_STRATEGY = st.lists(
    st.lists(st.integers(1, 10), min_size=1, max_size=4), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(SERIES_STRATEGY, st.floats(0.01, 12)), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_change_points_match_brute_force_optimum(batch, min_size):
    all_periods = [period for periods, _ in batch for period in periods]
    lengths = np.array([len(periods) for periods, _ in batch])
    sizes, totals = np.array([(len(period), sum(period)) for period in all_periods]).T
    actual = find_change_points(
        lengths, sizes, totals, np.array([p for _, p in batch]), min_size
    )
    for offset, (periods, penalty) in zip(lengths.cumsum() - lengths, batch):
        starts = [
            start - offset for start in actual if 0 <= start - offset < len(periods)
        ]
        candidates = (
            c
            for n in range(len(periods))
            for c in combinations(range(1, len(periods)), n)
        )
        min_cost = min(
            segmentation_cost(periods, [0, *cuts], penalty, min_size)
            for cuts in candidates
        )
        assert starts[0] == 0 and segmentation_cost(
            periods, starts, penalty, min_size
        ) == pytest.approx(min_cost)


def test_detects_injected_shifts_without_false_positives(spark):
    rng = np.random.default_rng(10)
    # Movie 0 has half the ratings and shifts up from week 100 onward; movie 1 dips for ten weeks.
    movies = np.maximum(rng.integers(-59, 60, 120_000), 0)
    weeks = rng.integers(0, 200, 120_000)
    means = (
        3
        + 0.2 * ((movies == 0) & (weeks >= 100))
        - 2 * ((movies == 1) & (weeks // 10 == 4))
    )
    ratings = np.clip((2 * rng.normal(means, 0.7)).round() / 2, 0.5, 5)
    pdf = pd.DataFrame(
        {"movie_id": movies, "rating": ratings, "rated_at": weeks * SECONDS_PER_WEEK}
    )
    actual = detect_mean_shifts(spark.createDataFrame(pdf), "movie_id").where(
        "stretch > 1"
    )
    assert sorted(actual.select("movie_id", "first_date", "shift").collect()) == [
        (0, EPOCH + timedelta(weeks=100), pytest.approx(0.2, abs=0.03)),
        (1, EPOCH + timedelta(weeks=40), pytest.approx(-2, abs=0.3)),
        (1, EPOCH + timedelta(weeks=50), pytest.approx(2, abs=0.3)),
    ]


def test_segments_match_hand_computed_values(spark):
    rows = (
        [(None, 1, 1.0, -1)] * 6
        + [(None, 1, 5.0, 0)] * 4
        + [(None, 2, 5.0, 9 * SECONDS_PER_DAY)] * 2
    )
    rows += [(7, 1, 3.5, day * SECONDS_PER_DAY) for day in range(12)] + [(8, 1, 2.0, 0)]
    actual = detect_mean_shifts(
        make_dataframe(spark, "ratings", rows), "user_id", period_days=1, min_ratings=2
    )
    assert actual.orderBy("user_id", "stretch").collect() == [
        (None, 1, date(1969, 12, 31), date(1969, 12, 31), 6, 1.0, None),
        (None, 2, date(1970, 1, 1), date(1970, 1, 10), 6, 5.0, 4.0),
        (7, 1, date(1970, 1, 1), date(1970, 1, 12), 12, 3.5, None),
        (8, 1, date(1970, 1, 1), date(1970, 1, 1), 1, 2.0, None),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_segmentation_minimizes_cost_for_each_movie(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = movie_mean_shifts(
        spark, data_dir, min_ratings=5, strictness=0.5
    ).toPandas()
    ratings = load_valid_ratings(data_dir)
    assert set(actual.movie_id) == set(ratings.movie_id) and actual.stretch.max() > 3
    for movie_id, group in ratings.groupby("movie_id"):
        weeks = {
            week: values.to_numpy()
            for week, values in group.rating.groupby(group.rated_at // SECONDS_PER_WEEK)
        }
        segments = actual[actual.movie_id == movie_id].sort_values("stretch")
        starts = [
            list(weeks).index((day - EPOCH).days // 7) for day in segments.first_date
        ]
        periods = list(weeks.values())
        penalty = 0.5 * np.nan_to_num(group.rating.var()) * np.log(len(group))
        assert segmentation_cost(periods, starts, penalty, 5) == pytest.approx(
            min_segmentation_cost(periods, penalty, 5)
        )
        assert segments.n_ratings @ segments.mean_rating == pytest.approx(
            group.rating.sum()
        )
