"""Test the proportional odds model against a dense fit that uses numerical derivatives."""

import numpy as np
import pandas as pd
import pytest

from halfstar.models.ordinal import OrdinalModel, fit_ordinal
from halfstar.sources.tables import create_local_table


def class_probabilities(params, x):
    """Return one probability column per class by differencing the cumulative probabilities."""
    thresholds = params[: -x.shape[1]]
    slopes = params[-x.shape[1] :]
    cumulative = 1 / (1 + np.exp((x @ slopes)[:, None] - thresholds))
    return np.diff(cumulative, axis=1, prepend=0, append=1)


def fit_reference_ordinal(x, y):
    """Return the maximum likelihood thresholds and slopes, and their standard errors."""
    _, class_indices, counts = np.unique(y, return_inverse=True, return_counts=True)
    cumulative = counts.cumsum()[:-1] / len(y)
    params = np.append(np.log(cumulative / (1 - cumulative)), np.zeros(x.shape[1]))
    basis = np.eye(len(params))

    def gradient(theta):
        perturbed = (
            class_probabilities(theta + 1e-20j * e, x)[np.arange(len(y)), class_indices]
            for e in basis
        )
        return np.array(
            [np.log(likelihoods).sum().imag * 1e20 for likelihoods in perturbed]
        )

    for damping in [0.3] * 6 + [1] * 6:
        neg_hessian = [
            (gradient(params - 1e-6 * e) - gradient(params + 1e-6 * e)) / 2e-6
            for e in basis
        ]
        params = params + damping * np.linalg.solve(neg_hessian, gradient(params))
    assert abs(gradient(params)).max() < 1e-6
    return params, np.sqrt(np.linalg.inv(neg_hessian).diagonal())


def test_fit_matches_reference_and_recovers_true_slopes(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3_000, 3)).round(1)
    x[:1_000] = 0
    # The class between the two close thresholds is rare.
    y = (
        np.searchsorted(
            [-3, -0.02, 0, 1, 6], x @ [4, -1, 0] + rng.logistic(size=len(x))
        )
        ** 2
    )
    pdf = pd.DataFrame(x * [1, 1e6, 1e-4], columns=["a", "weight", "c"]).assign(
        rating=y
    )
    model = fit_ordinal(spark.createDataFrame(pdf).repartition(5), ["a", "weight", "c"])
    expected_params, expected_std_errors = fit_reference_ordinal(x, y)
    slopes, std_errors = (
        np.array(list(estimates.values())) * [1, 1e6, 1e-4]
        for estimates in (model.slopes, model.std_errors)
    )
    assert (
        model.classes == [0, 1, 4, 9, 16, 25]
        and model.is_unique
        and model.n_passes < 12
    )
    assert [*model.thresholds, *slopes] == pytest.approx(expected_params, abs=1e-8)
    assert std_errors == pytest.approx(expected_std_errors[-3:], rel=1e-5)
    assert (abs(slopes - [4, -1, 0]) < 3 * std_errors).all()


def test_tail_probabilities_retain_precision(spark):
    model = OrdinalModel(
        [1.0, 2.0, 3.0], [0.2, 0.3, 0.5], [0.0, 1.0], {"x": 1.0}, {}, True, 1
    )
    df = create_local_table(spark, [(-60.0,), (5_000.0,)], "x double")
    actual = model.probabilities(df).orderBy("x", "value").toPandas().probability
    tail = np.exp(-60)
    np.testing.assert_allclose(
        actual, [1, tail - tail / np.e, tail / np.e, 0, 0, 1], rtol=1e-12
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1.0, 4.0), (2.0, 4.0), (None, 1.0), (1.0, None)], [1]),
        ([(1.0, 2.0), (1.0, 4.0), (1.0, 4.0), (1.0, 4.0)], [0.25, 0.75]),
        ([(-1.0, 2.0), (-2.0, 2.0), (1.0, 4.0)], [0, 1]),
    ],
    ids=["no_rows", "one_class", "constant_feature", "parted_classes"],
)
def test_fits_degenerate_data_without_unique_maximum(spark, rows, expected):
    model = fit_ordinal(
        create_local_table(spark, rows, "x double, rating double"), ["x"]
    )
    actual = model.probabilities(
        create_local_table(spark, [(1.0,)], "x double")
    ).orderBy("value")
    assert not model.is_unique and not model.std_errors
    assert [row.probability for row in actual.collect()] == pytest.approx(
        expected, abs=1e-6
    )


def test_rejects_outcome_with_too_many_classes(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_ordinal(spark.range(500).selectExpr("id AS x", "id AS rating"), ["x"])
