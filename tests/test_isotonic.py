"""Test isotonic regression against the pool adjacent violators algorithm (PAVA) in exact fractions."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from halfstar.models.isotonic import fit_isotonic
from halfstar.plans.uncertainty import like_probabilities, like_reliability
from halfstar.sources.tables import create_local_table
from tests.support import load_valid_ratings, reference_effects


def pooled(scores, outcomes):
    """Run PAVA and return `(up_to, n_rows, level)` for each step."""
    pools = []
    for score, group in pd.Series(np.asarray(outcomes, float)).groupby(
        np.asarray(scores)
    ):
        n, total = len(group), Fraction(group.sum())
        while pools and pools[-1][2] / pools[-1][1] >= total / n:
            _, prev_n, prev_total = pools.pop()
            n, total = n + prev_n, total + prev_total
        pools.append((score, n, total))
    return [(score, n, float(total / n)) for score, n, total in pools]


def generate_points(shape):
    rng = np.random.default_rng(4)
    scores = np.arange(2_000.0)
    return {
        "noisy": (scores, 1.0 * (rng.random(2_000) < scores / 2_000)),
        "hot_score": (
            np.maximum(scores // 3, 250),
            rng.integers(0, 10, 2_000) + scores // 500,
        ),
        "falling": (scores, -scores),
        "late_collapse": (scores, np.append(scores[:-1], -500_000)),
    }[shape]


@pytest.mark.parametrize(
    "shape, block_points",
    [
        ("noisy", 10_000),
        ("noisy", 30),
        ("hot_score", 7),
        ("falling", 400),
        ("late_collapse", 100),
    ],
)
def test_fit_matches_reference_pava(spark, many_partitions, shape, block_points):
    scores, outcomes = generate_points(shape)
    df = spark.createDataFrame(pd.DataFrame({"y": scores, "score": outcomes}))
    fit = fit_isotonic(df, "y", "score", block_points)
    steps = sorted(fit.steps.collect())
    expected = pooled(scores, outcomes)
    assert [step[1:] for step in steps] == expected
    assert [step.above for step in steps] == [
        -math.inf,
        *(step[0] for step in expected[:-1]),
    ]
    assert fit.n_rounds <= 4


@pytest.mark.parametrize("inline_steps", [1, 10])
def test_predictions_at_between_and_outside_training_scores(
    spark, many_partitions, inline_steps
):
    train_rows = [
        (1.0, 0.0),
        (2.0, 3.0),
        (3.0, 1.0),
        (4.0, 5.0),
        (None, 9.0),
        (0.0, math.nan),
    ]
    fit = fit_isotonic(
        create_local_table(spark, train_rows, "at double, y double"), "at", "y"
    )
    scores = [-7.0, 1.0, 1.5, 3.0, 3.0, 3.5, 99.0, None, math.nan, math.inf]
    queries_df = create_local_table(spark, enumerate(scores), "row int, at double")
    actual = fit.apply(queries_df, "at", "level", inline_steps)
    assert actual.columns == ["row", "at", "level"]
    assert [row.level for row in sorted(actual.collect())] == [
        0,
        0,
        2,
        2,
        2,
        5,
        5,
        None,
        None,
        None,
    ]


def test_like_probabilities_match_reference_and_are_calibrated_on_holdout(
    spark, medium_dir
):
    ratings = load_valid_ratings(medium_dir)
    split_buckets = ratings.rated_at.abs() % 100
    calibration = ratings[split_buckets.between(80, 89)]
    scores = sum(
        reference_effects(ratings[split_buckets < 80], calibration, 5, 5)
    ).round(9)
    upper_bounds, sizes, levels = map(
        np.array, zip(*pooled(scores, calibration.rating >= 4))
    )

    actual = like_probabilities(spark, medium_dir).toPandas()
    assert len(actual) == len(pd.read_parquet(f"{medium_dir}/score_requests.parquet"))
    expected = levels[upper_bounds[:-1].searchsorted(actual.prediction.round(9))]
    assert actual.like_probability.tolist() == pytest.approx(expected)

    steps = like_reliability(spark, medium_dir).toPandas().sort_values("up_to")
    assert steps.n_calibration.tolist() == sizes.tolist()
    assert steps.n_ratings.sum() == (split_buckets >= 90).sum()
    weighted_errors = (
        steps.like_probability - steps.liked_share
    ).abs() * steps.n_ratings
    assert weighted_errors.sum() / steps.n_ratings.sum() < 0.04
