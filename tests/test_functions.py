"""Tests for column expressions on hand-picked values. The titles are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from halfstar.functions import clock, genres, measures, scale, titles
from halfstar.sources.tables import create_local_table


def evaluate_expression(spark, schema, values, expression):
    rows = (
        create_local_table(spark, [(value,) for value in values], schema)
        .select(expression)
        .collect()
    )
    return [row[0] for row in rows]


@pytest.mark.parametrize(
    "title, year, decade",
    [
        ("Kite (1995)", 1995, "1990s"),
        ("Edge (1920)", 1920, "1920s"),
        ("Early (1902)", 1902, "1910s"),
        ("Late (2011)", 2011, "2000s"),
        ("Far Ahead (2961)", 2961, "2000s"),
        ("2001 Lanterns (1968)", 1968, "1960s"),
        ("Two (2000) (1999)", 2000, "2000s"),
        ("Bar (|907) (1999)", None, None),
        ("Too Early (1897)", None, None),
        ("Range (1990-1994)", None, None),
        ("Full Width (１９９４)", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_extracts_release_year_and_decade(spark, title, year, decade):
    assert evaluate_expression(
        spark, "title string", [title], titles.release_year()
    ) == [year]
    assert evaluate_expression(spark, "release_year int", [year], titles.decade()) == [
        decade
    ]


def test_tag_flags_support_substring_and_exact_matching(spark):
    texts = ["Live-Action", "Drama|Action", "action", "", None]
    substring, exact = (
        genres.tag_flags(whole_tags=whole)["action"] for whole in (False, True)
    )
    assert evaluate_expression(spark, "genres string", texts, substring) == [
        True,
        True,
        False,
        False,
        None,
    ]
    assert evaluate_expression(spark, "genres string", texts, exact) == [
        False,
        True,
        False,
        False,
        None,
    ]


def test_tag_flags_match_special_characters_literally(spark):
    flags = genres.tag_flags(["a.c", "it's"])
    assert evaluate_expression(spark, "genres string", ["abc", "a.c"], flags["ac"]) == [
        False,
        True,
    ]
    assert evaluate_expression(spark, "genres string", ["x|it's"], flags["its"]) == [
        True
    ]


def test_tag_flags_reject_column_name_collisions():
    with pytest.raises(ValueError, match="distinct column names"):
        genres.tag_flags(["Sci-Fi", "SCIFI"])


def test_genre_mask_has_one_bit_per_genre(spark):
    masks = evaluate_expression(
        spark,
        "genres string",
        [*genres.GENRES, "Action|Western", None],
        genres.genre_mask(),
    )
    assert masks == [*(1 << bit for bit in range(19)), 1 + (1 << 18), 0]


def test_dates_are_utc_and_floor_negative_timestamps(spark):
    dates = evaluate_expression(
        spark, "rated_at bigint", [-1, 0, 86_399, 86_400], clock.utc_date()
    )
    assert dates == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]


def test_splits_ignore_sign_of_negative_timestamps(spark):
    timestamps = [-1, -10, -95, 190]
    assert evaluate_expression(
        spark, "rated_at bigint", timestamps, clock.timestamp_last_digit()
    ) == [1, 0, 5, 0]
    is_holdout = evaluate_expression(
        spark, "rated_at bigint", timestamps, clock.in_holdout_split()
    )
    assert is_holdout == [False, False, True, True]


def test_rating_validation_and_clipping(spark):
    values = [0.5, 5.0, 0.0, 5.5, 3.7, float("nan"), float("inf"), None]
    is_valid = evaluate_expression(
        spark, "rating double", values, scale.is_valid_rating()
    )
    assert is_valid == [True, True, False, False, False, False, False, None]
    clipped = evaluate_expression(
        spark, "x double", [-3.0, 2.2, 7.0, None], scale.clip_to_scale("x")
    )
    assert clipped == [0.5, 2.2, 5.0, None]


def test_bins_are_closed_on_the_right(spark):
    centres = evaluate_expression(
        spark, "x double", [3.125, 3.126, 2.875, 0.5], scale.bin_centre("x", 0.25)
    )
    assert centres == [3.0, 3.25, 2.75, 0.5]


def test_rmse_is_null_if_a_prediction_is_missing(spark):
    df = create_local_table(
        spark, [(1.0, 4.0), (3.0, 4.0), (None, 4.0)], "prediction double, rating double"
    )
    assert df.agg(measures.rmse()).first()[0] is None
    assert df.dropna().agg(measures.rmse()).first()[0] == pytest.approx(5**0.5)


def test_stddev_is_null_for_single_rating_and_zero_for_identical_ratings(spark):
    df = create_local_table(
        spark, [(1, 3.5), *[(2, 3.5)] * 7, (3, 1.0), (3, 2.0)], "id int, rating double"
    )
    totals = df.groupBy("id").agg(*measures.rating_aggregates())
    stats = totals.withColumns(measures.mean_and_stddev())
    actual = dict(stats.select("id", F.round("sd_rating", 12)).collect())
    assert actual == {1: None, 2: 0.0, 3: round(0.5**0.5, 12)}
