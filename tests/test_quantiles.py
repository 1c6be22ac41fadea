"""Test exact quantiles and stratified sampling of a continuous outcome against NumPy."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.operators import quantiles, sampling
from halfstar.operators.quantiles import exact_quantiles, bucket_index
from halfstar.plans.diagnostics import prediction_strata
from halfstar.plans.splits import user_panel
from halfstar.sources.store import Store
from halfstar.sources.tables import read_ratings, create_local_table
from tests.support import load_valid_ratings, reference_effects

PROBABILITIES = [0, 0.001, 0.1, 0.25, 0.5, 0.62, 0.9, 0.999, 1]


def make_single_column_df(spark, values):
    return spark.createDataFrame(pd.DataFrame({"x": values})).repartition(5)


def skewed(name):
    rng = np.random.default_rng(4)
    return {
        "one_value": [2.5],
        "two_values": [-1.0, 3.0],
        "all_magnitudes": rng.choice([-1, 1], 30_000)
        * 10 ** rng.uniform(-300, 300, 30_000),
        "hot_value": np.where(
            rng.random(30_000) < 0.5, 0.3, rng.lognormal(0, 3, 30_000)
        ),
        "neighbouring_doubles": 1 + rng.integers(0, 40, 5_000) * 2.0**-52,
        "signed_zeros": [-0.0, 0.0] * 50 + [-5e-324, 5e-324] * 20,
        "whole_numbers": rng.zipf(1.5, 20_001),
    }[name]


@pytest.fixture
def tallies(monkeypatch):
    """Record the number of values scanned and rows collected by each histogram pass."""
    pass_stats, original = [], quantiles._Histogram.of

    def histogram_spy(values, splitters):
        histogram = original(values, splitters)
        pass_stats.append((histogram.ends[-1], len(histogram.cells)))
        return histogram

    monkeypatch.setattr(quantiles._Histogram, "of", histogram_spy)
    return pass_stats


@pytest.mark.parametrize(
    "name, error",
    [
        ("one_value", 1e-4),
        ("two_values", 1e-4),
        ("all_magnitudes", 1e-4),
        ("hot_value", 0.002),
        ("neighbouring_doubles", 0.01),
        ("signed_zeros", 1e-4),
        ("whole_numbers", 1e-4),
    ],
)
def test_exact_quantiles_match_numpy(spark, name, error):
    values = np.asarray(skewed(name))
    actual = exact_quantiles(
        make_single_column_df(spark, values), "x", PROBABILITIES, error=error
    )
    np.testing.assert_allclose(
        [q.value for q in actual], np.quantile(values, PROBABILITIES), rtol=1e-11
    )
    assert [q.n_up_to for q in actual] == [(values <= q.value).sum() for q in actual]


def test_each_pass_shrinks_input_and_collects_few_rows(spark, tallies):
    df = spark.range(400_001).selectExpr("pow(id * 7919 % 400001, 5) AS x")
    [median] = exact_quantiles(df, "x", [0.5], error=0.005)
    assert (median.value, median.n_up_to) == (pytest.approx(200_000**5), 200_001)
    sizes, n_collected = zip(*tallies)
    assert len(sizes) > 2 and all(
        curr < prev / 20 for prev, curr in zip(sizes, sizes[1:])
    )
    assert max(n_collected) <= 7


def test_find_strata_takes_one_pass_for_ratings_and_handles_other_values(
    spark, odd_dir, tallies
):
    assert sampling.find_strata(read_ratings(spark, odd_dir)) and len(tallies) == 1
    values = skewed("hot_value")
    strata = sampling.find_strata(make_single_column_df(spark, values).toDF("rating"))
    breaks = np.unique(np.quantile(values, np.linspace(0, 1, 6)))
    assert [s.upper for s in strata] == pytest.approx(breaks[1:]) and len(strata) < 5
    assert [s.size for s in strata] == np.bincount(
        np.searchsorted(breaks[1:], values)
    ).tolist()


def test_exact_quantiles_ignore_null_and_non_finite_values(spark):
    invalid_df = create_local_table(
        spark, [(None,), (math.nan,), (math.inf,), (-math.inf,)], "x double"
    )
    assert exact_quantiles(invalid_df, "x", [0.5]) == []
    mixed_df = invalid_df.union(create_local_table(spark, [(1.0,), (2.0,)], "x double"))
    assert exact_quantiles(mixed_df, "x", [0.5]) == [quantiles.Quantile(1.5, 1)]
    with pytest.raises(ValueError):
        exact_quantiles(mixed_df, "x", [1.5])


def test_bucket_index_matches_searchsorted(spark):
    bounds = [n * n / 7 for n in range(100)]
    rows = spark.range(-5, 1_500).select("id", bucket_index("id", bounds)).collect()
    assert [bucket for _, bucket in rows] == np.searchsorted(
        bounds, range(-5, 1_500)
    ).tolist()


def test_prediction_strata_match_numpy_deciles(spark, medium_dir):
    ratings = load_valid_ratings(medium_dir)
    train = ratings[ratings.rated_at % 10 == 0]
    test = ratings[ratings.rated_at % 10 != 0]
    predictions = sum(reference_effects(train, test, 5, 5)).round(9)
    breaks = np.unique(np.quantile(predictions, np.linspace(0, 1, 11)))
    expected = test.rating.groupby(np.searchsorted(breaks[1:], predictions)).agg(
        ["size", "mean"]
    )
    actual = prediction_strata(spark, medium_dir).toPandas()
    np.testing.assert_allclose(actual.upper_bound, breaks[1:], atol=1e-12)
    np.testing.assert_allclose(actual[["n_test", "mean_rating"]], expected, atol=1e-12)


def test_balanced_panel_rejects_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_LOTTERIES", 2)
    df = spark.range(40).select(F.lit(1).alias("key"), F.col("id").alias("x"))
    with pytest.raises(ValueError, match="do not tell the rows apart"):
        sampling.balanced_panel(df, "key", "x", 1, Fraction(1, 2), groups=2)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_user_panel_is_stratified_and_keeps_full_histories(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    ratings = load_valid_ratings(data_dir)
    means = ratings.groupby("user_id").rating.mean()
    breaks = np.unique(np.quantile(means, np.linspace(0, 1, 11)).round(12))
    strata = pd.Series(np.searchsorted(breaks[1:], means.round(12)) + 1, means.index)

    panel = user_panel(spark, data_dir, str(tmp_path)).toPandas().set_index("user_id")
    assert panel.index.is_unique and (panel.stratum == strata[panel.index]).all()
    assert Counter(panel.stratum) == {
        s: math.ceil(n / 10) for s, n in Counter(strata).items()
    }
    stored = Store(spark, f"{tmp_path}/user_panel").current().read("ratings").toPandas()
    assert Counter(stored.user_id) == Counter(
        ratings.user_id[ratings.user_id.isin(panel.index)]
    )
    assert set(user_panel(spark, data_dir, seed=2).toPandas().user_id) != set(
        panel.index
    )
