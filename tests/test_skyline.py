"""Test the skyline operator against brute-force pairwise dominance checks."""

import math

import numpy as np
import pandas as pd
import pytest

from halfstar.operators.skyline import MAX_CELLS, Grid, skyline
from halfstar.operators.toplists import pareto_movies
from halfstar.sources.tables import create_local_table
from tests.support import make_dataframe


def generate_points(shape):
    rng = np.random.default_rng(6)
    noise = rng.random((1_500, 3))
    return {
        "independent": noise,
        "correlated": noise + 5 * rng.random((1_500, 1)),
        "trade_off": noise / noise.sum(axis=1, keepdims=True)
        + 0.02 * rng.random((1_500, 3)),
        "ties_and_copies": np.vstack(
            [(9 * noise**3).round(), np.tile([9, 1, 1], (700, 1))]
        ),
        "one_axis": (noise[:, :1] * 400).round(),
    }[shape]


@pytest.mark.parametrize(
    "shape, max_beaten_by, tile_points",
    [
        ("independent", 0, 2_000),
        ("independent", 3, 12),
        ("correlated", 0, 5),
        ("trade_off", 0, 20),
        ("ties_and_copies", 40, 7),
        ("one_axis", 9, 3),
    ],
)
def test_skyline_matches_brute_force(
    spark, no_broadcast, shape, max_beaten_by, tile_points
):
    points = generate_points(shape)
    no_worse, better = (
        (op(points, points[:, None])) for op in (np.greater_equal, np.greater)
    )
    dominator_counts = (no_worse.all(axis=2) & better.any(axis=2)).sum(axis=1)
    pdf = pd.DataFrame(points, columns=["weight", "x0", "place"][: points.shape[1]])
    df = spark.createDataFrame(pdf.assign(weight=-pdf.weight).reset_index())
    actual = skyline(df, pdf.columns[1:], ["weight"], max_beaten_by, tile_points)
    assert sorted(actual.select("index", "n_beaten_by").collect()) == [
        (i, n) for i, n in enumerate(dominator_counts) if n <= max_beaten_by
    ]


def test_grid_prunes_most_points_and_tile_pairs(spark):
    axes = (f"double(hash(id, {i})) AS x{i}" for i in range(3))
    points = spark.range(100_000).selectExpr(*axes, "1L AS weight")
    grid = Grid.of(points, MAX_CELLS, max_beaten_by=0, tile_points=20)
    sizes = [len(tile.points) // 4 for tile in grid.tiles.collect()]
    assert sum(sizes) < 20_000 and max(sizes) <= 40
    assert grid.meetings().count() < grid.n_tiles.sum() ** 2 / 8


def test_skyline_ignores_rows_with_null_or_non_finite_values(spark):
    rows = [
        (1, 0.0, 1.0),
        (2, -0.0, 1.0),
        (3, None, 9.0),
        (4, math.nan, 9.0),
        (5, math.inf, 9.0),
    ]
    df = create_local_table(spark, rows, "id int, a double, b double")
    assert sorted(row.id for row in skyline(df, ["a", "b"]).collect()) == [1, 2]
    assert skyline(df.where("id > 2"), ["a", "b"]).count() == 0


def test_pareto_movies_match_hand_computed_values(spark):
    ratings = {
        1: [5, 5],
        2: [4, 4, 4],
        3: [3, 5, 3, 5],
        4: [4, 4],
        5: [3, 4, 5],
        6: [5],
        7: [5] * 9,
    }
    rows = [
        (user, movie, float(r), 0)
        for movie in ratings
        for user, r in enumerate(ratings[movie])
    ]
    tables = make_dataframe(spark, "ratings", rows), make_dataframe(
        spark, "movies", [(i, "", "") for i in range(7)]
    )
    # Movie 6 has undefined variance (a single rating) and movie 7 is not in the catalogue.
    # Both 1 and 2 dominate 4, and only 2 dominates 5.
    actual = pareto_movies(*tables, min_raters=1, max_beaten_by=1).select(
        "movie_id", "n_beaten_by"
    )
    assert actual.collect() == [(1, 0), (2, 0), (3, 0), (5, 1)]
