"""Check two-sample statistics against a brute-force reference over all pairs of values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.operators.distributions import compare_samples
from halfstar.sources.tables import create_local_table


def reference_distances(first, second):
    pooled = np.append(first, second)
    n_pairs = len(first) * len(second)
    values = np.unique(pooled)
    cum_first, cum_second = (
        (sample <= values[:, None]).sum(axis=1) for sample in (first, second)
    )
    cdf_gaps = abs(cum_first * len(second) - cum_second * len(first))
    u_statistic = (np.sign(second - first[:, None]) + 1).sum() / 2
    u_stddev = math.sqrt(n_pairs * pd.Series(pooled).rank().var() / len(pooled))
    return {
        "n_first": len(first),
        "n_second": len(second),
        "ks_distance": cdf_gaps.max() / n_pairs,
        "ks_at": values[cdf_gaps.argmax()],
        "mover_distance": cdf_gaps[:-1] @ np.diff(values) / n_pairs,
        "superiority": u_statistic / n_pairs,
        "rank_z": (u_statistic - n_pairs / 2) / u_stddev,
    }


def test_matches_reference_with_skewed_groups_and_ties(
    spark, no_broadcast, many_partitions
):
    rng = np.random.default_rng(2)
    groups = np.maximum(rng.integers(-8, 6, 3_000), 0)
    is_second = rng.random(3_000) < 0.3
    values = rng.normal(0.1 * groups * is_second)
    values = np.where(groups % 2, values.round(), values)
    pdf = pd.DataFrame({"value": groups, "first": values, "n": is_second})
    actual = compare_samples(
        spark.createDataFrame(pdf), "first", F.col("n"), ["value"]
    ).collect()
    assert sorted(row.value for row in actual) == list(range(6))
    for row in actual:
        in_group = groups == row.value
        expected = reference_distances(
            values[in_group & ~is_second], values[in_group & is_second]
        )
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_ks_p_value_is_five_percent_at_critical_distance(spark):
    # Samples of 20,000 reach the KS critical value of 1.36 at a distance of 0.0136.
    df = spark.range(40_000).selectExpr(
        "id % 2 = 1 AS late", "id div 2 + 272 * (id % 2) AS x"
    )
    (row,) = compare_samples(df, "x", F.col("late")).collect()
    assert (row.ks_distance, row.ks_at, row.mover_distance) == pytest.approx(
        (0.0136, 271, 272)
    )
    assert row.ks_p_value == pytest.approx(0.05, abs=1e-3)


def test_handles_nulls_non_finite_values_and_empty_samples(spark):
    rows = [
        (None, 0.0, False),
        (None, -0.0, True),
        (None, 9.0, None),
        (None, math.nan, True),
    ]
    rows += [("lonely", 1.0, True), ("void", None, True), ("void", math.inf, False)]
    df = create_local_table(spark, rows, "name string, x double, late boolean")
    actual = compare_samples(df, "x", F.col("late"), ["name"]).collect()
    assert {row[0]: row[1:] for row in actual} == {
        None: (1, 1, 0, 0, 1, 0, 0.5, None),
        "lonely": (0, 1, *[None] * 6),
    }
    assert compare_samples(df.limit(0), "x", F.col("late")).count() == 0
