"""Test per-group quantiles against NumPy and prediction intervals against nominal coverage."""

import math
from collections import defaultdict

import numpy as np
import pytest

from halfstar.models.intervals import (
    calibrate_intervals,
    observed_coverage,
    with_intervals,
)
from halfstar.operators.group_quantiles import group_quantiles, order_statistics
from halfstar.plans import uncertainty
from halfstar.sources.tables import create_local_table

SCHEMA = "key string, value double"
PREDICTIONS_SCHEMA = (
    "user_support long, movie_support long, prediction double, rating double"
)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_quantiles_match_numpy(spark, many_partitions, no_broadcast, by):
    rng = np.random.default_rng(1)
    rows = [("hot", value) for value in [*rng.lognormal(0, 30, 3000), *[1.0] * 2000]]
    rows += [(str(rng.integers(300)), float(rng.integers(-3, 4))) for _ in range(1000)]
    rows += [(None, value) for value in (-0.0, 0.0, 5.0, None, math.nan, -math.inf)]
    rows += [("alone", 2.5), ("void", None)]
    groups = defaultdict(list)
    probabilities = {"low": 0, "tenth": 0.1, "third": 1 / 3, "high": 1}
    for key, value in rows:
        if value is not None and math.isfinite(value):
            groups[(key,) * len(by)].append(value)
    df = create_local_table(spark, rows, SCHEMA).repartition(5)
    actual = group_quantiles(df, "value", by, **probabilities).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row[: len(by)]]
        expected = (len(values), *np.quantile(values, list(probabilities.values())))
        assert row[len(by) :] == pytest.approx(expected, rel=1e-9)


def test_out_of_range_rank_returns_null(spark):
    df = create_local_table(
        spark, [("a", 3.0), ("a", 1.0), ("a", 3.0), ("b", 7.0)], SCHEMA
    )
    actual = order_statistics(df, "value", ["key"], none="0", second="2", last="n_rows")
    assert sorted(actual.collect()) == [
        ("a", 3, None, 3.0, 3.0),
        ("b", 1, None, None, 7.0),
    ]


def test_interval_margins_match_hand_computed_values(spark):
    # With 19 residuals, each tail holds 10% of n + 1 = 20. Three are too few to bound the interval.
    rows = [(10, 10, 3.0, 3.0 + step / 8) for step in range(-12, 7)] + [
        (0, 10, 3.0, 3.0)
    ] * 3
    margins = calibrate_intervals(
        create_local_table(spark, rows, PREDICTIONS_SCHEMA), [0.8]
    )
    holdout = [
        (99, 99, 3.0, 1.625),
        (99, 99, 4.5, 3.0),
        (0, 99, 3.0, 0.5),
        (1, 1, 3.0, 5.0),
    ]
    intervals = with_intervals(
        create_local_table(spark, holdout, PREDICTIONS_SCHEMA), margins, [0.8]
    )
    bounds = {row.rating: (row.lowest, row.highest) for row in intervals.collect()}
    assert bounds == {
        1.625: (1.625, 3.625),
        3.0: (3.125, 5.0),
        0.5: (0.5, 5.0),
        5.0: (0.5, 5.0),
    }
    report = observed_coverage(intervals).select(
        "user_band", "n_calibration", "covered_share"
    )
    assert sorted(report.collect()) == [
        ("0", 3, 1.0),
        ("1-9", 0, 1.0),
        ("10+", 19, 0.5),
    ]


def test_holdout_coverage_matches_nominal_level(spark, medium_dir):
    bands = (
        uncertainty.interval_coverage(spark, medium_dir)
        .where("n_calibration > 200")
        .toPandas()
    )
    variance = (
        bands.coverage
        * (1 - bands.coverage)
        * (1 / bands.n_ratings + 1 / bands.n_calibration)
    )
    z_scores = (bands.covered_share - bands.coverage) / np.sqrt(variance)
    assert len(bands) >= 12 and z_scores.min() > -4
    # Cold-start users share one prediction per movie, so many of their residuals tie at a bound.
    assert z_scores[bands.user_band != "0"].max() < 4
    assert bands.groupby("coverage").mean_width.mean().is_monotonic_increasing
