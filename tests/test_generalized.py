"""Test logistic, Poisson and robust regression against dense Newton fits and closed forms."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.functions.genres import GENRES
from halfstar.models.generalized import Family, Logistic, Poisson, fit_glm, fit_huber
from halfstar.plans.outcomes import (
    liked_rating_model,
    movie_audience_model,
    robust_date_model,
)
from halfstar.sources.tables import create_local_table
from tests.support import load_valid_ratings, load_movie_indicators

TERMS = ["one", "x", "flag"]


def sample(n=2_000):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"one": 1.0, "x": rng.normal(size=n), "flag": rng.integers(0, 2, n) * 1.0}
    )
    return rng, pdf.assign(key=np.maximum(rng.integers(-20, 40, n), 0))


def sigmoid(scores):
    return 1 / (1 + np.exp(-scores))


def fit_newton(x, y, inverse_link, variance_fn, offset=0):
    weights = np.zeros(x.shape[1])
    for _ in range(200):
        means = inverse_link(x @ weights + offset)
        step = np.linalg.solve(x.T * variance_fn(means) @ x, x.T @ (y - means))
        weights += step / max(1, abs(step).max())
    return weights, inverse_link(x @ weights + offset)


def sandwich_standard_errors(x, score_residuals, hessian_weights, cluster_keys):
    totals = (
        pd.DataFrame(x * score_residuals[:, None])
        .groupby(np.asarray(cluster_keys))
        .sum()
        .to_numpy()
    )
    bread = np.linalg.inv(x.T * hessian_weights @ x)
    return np.sqrt(
        np.diag(bread @ totals.T @ totals @ bread) * len(totals) / (len(totals) - 1)
    )


def test_logistic_weights_std_errors_and_deviance_match_reference(spark):
    rng, pdf = sample()
    pdf["y"] = (rng.random(len(pdf)) < sigmoid(0.3 + 1.5 * pdf.x - pdf.flag)) * 1.0
    df = spark.createDataFrame(pdf)
    x = pdf[TERMS].to_numpy()
    y = pdf.y.to_numpy()
    weights, means = fit_newton(x, y, sigmoid, lambda p: p * (1 - p))
    fit = fit_glm(df, "y", TERMS, Logistic())
    assert fit.converged and fit.n_passes < 10
    assert list(fit.weights.values()) == pytest.approx(weights, abs=1e-9)
    for cluster_col, cluster_keys in ((None, pdf.index), ("key", pdf.key)):
        expected = sandwich_standard_errors(
            x, y - means, means * (1 - means), cluster_keys
        )
        assert list(fit.std_errors(df, cluster_col).values()) == pytest.approx(expected)
    log_loss = -np.log(np.where(y, means, 1 - means)).mean()
    assert fit.mean_deviance(df) == pytest.approx(2 * log_loss)


def test_logistic_handles_ill_conditioned_and_collinear_terms(spark):
    rng, pdf = sample()
    pdf = pdf.assign(year=2005 + pdf.x, square=(2005 + pdf.x) ** 2, other=1 - pdf.flag)
    pdf["y"] = (rng.random(len(pdf)) < sigmoid(pdf.x - 0.4 * pdf.x**2)) * 1.0
    centred = np.column_stack([pdf[TERMS], pdf.x**2])
    _, means = fit_newton(centred, pdf.y.to_numpy(), sigmoid, lambda p: p * (1 - p))
    df = spark.createDataFrame(pdf)
    fit = fit_glm(df, "y", ["one", "flag", "other", "year", "square"], Logistic())
    assert fit.converged and fit.coefficients["other"] is None
    predictions = [value for (value,) in df.select(fit.prediction()).collect()]
    assert predictions == pytest.approx(means, 1e-6)


def test_poisson_with_exposure_offset_and_extreme_count(spark):
    rng, pdf = sample()
    pdf["days"] = rng.integers(1, 100, len(pdf))
    pdf["y"] = rng.poisson(pdf.days * np.exp(pdf.x - 2))
    pdf.loc[0, "y"] = pdf.y.sum() // 2
    offset = np.log(pdf.days.to_numpy())
    weights, _ = fit_newton(
        pdf[TERMS].to_numpy(), pdf.y.to_numpy(), np.exp, np.asarray, offset
    )
    fit = fit_glm(spark.createDataFrame(pdf), "y", TERMS, Poisson(), F.log("days"))
    assert list(fit.weights.values()) == pytest.approx(weights, abs=1e-7)


def test_step_halving_recovers_from_overshoot(spark):
    class PoorlyInitializedLogistic(Logistic):
        def start(self, outcomes):
            return np.full_like(outcomes, 4)

    # Undamped Newton steps oscillate and diverge from an initial score of 4.
    df = create_local_table(
        spark, [(1.0, y) for y in (0.0, 1.0, 1.0)], "one double, y double"
    )
    fit = fit_glm(df, "y", ["one"], PoorlyInitializedLogistic())
    assert fit.converged and fit.weights == pytest.approx({"one": math.log(2)})
    unconverged_fit = fit_glm(
        df, "y", ["one"], PoorlyInitializedLogistic(), max_passes=3
    )
    assert not unconverged_fit.converged and unconverged_fit.weights == pytest.approx(
        {"one": 4}
    )


def test_huber_fit_is_robust_to_outliers(spark):
    rng, pdf = sample()
    pdf["y"] = 2 + pdf.x + 0.1 * rng.normal(size=len(pdf)) + 100 * (pdf.index % 25 == 0)
    df = spark.createDataFrame(pdf)
    x = pdf[TERMS].to_numpy()
    fit = fit_huber(df, "y", TERMS)
    assert fit.converged and list(fit.weights.values()) == pytest.approx(
        [2, 1, 0], abs=0.05
    )
    residuals = pdf.y.to_numpy() - x @ list(fit.weights.values())
    clipped_residuals = residuals.clip(-fit.family.limit, fit.family.limit)
    assert abs(x.T @ clipped_residuals).max() < 1e-6 * len(pdf)
    expected = sandwich_standard_errors(
        x, clipped_residuals, clipped_residuals == residuals, pdf.key
    )
    assert list(fit.std_errors(df, "key").values()) == pytest.approx(expected)


def test_invalid_rows_are_ignored_and_perfect_fit_converges(spark):
    rows = [
        (1.0, 0.25),
        (1.0, 0.25),
        (1.0, 2.0),
        (None, 1.0),
        (1.0, math.nan),
        (math.inf, 0.0),
    ]
    df = create_local_table(spark, rows, "one double, y double")
    fit = fit_glm(df, "y", ["one"], Logistic())
    assert fit.n_rows == 2 and fit.weights == pytest.approx({"one": -math.log(3)})
    perfect_fit = fit_glm(df.where("y < 1"), "y", ["one"], Family())
    assert perfect_fit.converged and perfect_fit.n_passes == 2


def test_perfect_separation_converges_to_zero_deviance(spark):
    df = create_local_table(
        spark, [(-2.0, 0.0), (-1.0, 0.0), (1.0, 1.0)], "x double, y double"
    )
    fit = fit_glm(df.coalesce(1), "y", ["x"], Logistic())
    assert fit.converged and fit.mean_deviance(df) < 1e-9


def movie_terms(data_dir, movie_ids):
    movies = load_movie_indicators(data_dir).reindex(movie_ids)
    terms = (
        movies[list(GENRES)].assign(intercept=1.0, release_year=movies.year).fillna(0)
    )
    return terms.assign(year_unknown=movies.year.isna() * 1.0), movies.year.to_numpy()


def assert_at_optimum(report, terms, residual_fn):
    """Assert that the gradient is approximately zero for every coefficient."""
    weights = report.set_index("term").coefficient.fillna(0)
    score_residuals = residual_fn((terms @ weights).to_numpy())
    assert (report.n_train == len(terms)).all()
    assert (
        abs(score_residuals @ terms) <= 1e-5 * (abs(score_residuals) @ abs(terms) + 1)
    ).all()


def test_rating_level_models_reach_optimum(spark, medium_dir):
    train = load_valid_ratings(medium_dir).query("rated_at % 10 == 0")
    terms, release_year = movie_terms(medium_dir, train.movie_id)
    year = 1970 + train.rated_at.to_numpy() / (365.2425 * 86_400)
    ratings = train.rating.to_numpy()
    log_age = np.log1p(np.fmax(year - release_year, 0))
    terms = terms.assign(
        rating_year=year, rating_year_squared=year**2, log_movie_age=log_age
    )

    liked_report = liked_rating_model(spark, medium_dir).toPandas()
    assert_at_optimum(
        liked_report, terms, lambda scores: (ratings >= 4) - sigmoid(scores)
    )
    assert liked_report.test_deviance[0] < 2 * math.log(2)
    robust_report = robust_date_model(spark, medium_dir).toPandas()
    limit = robust_report.limit[0]
    assert 0.8 < limit < 1.8
    assert_at_optimum(
        robust_report, terms, lambda scores: (ratings - scores).clip(-limit, limit)
    )


def test_audience_model_reaches_optimum(spark, medium_dir, no_broadcast):
    terms, _ = movie_terms(medium_dir, load_movie_indicators(medium_dir).index)
    users_per_movie = (
        load_valid_ratings(medium_dir).groupby("movie_id").user_id.nunique()
    )
    counts = users_per_movie.reindex(terms.index, fill_value=0).to_numpy()
    report = movie_audience_model(spark, medium_dir).toPandas()
    assert_at_optimum(report, terms, lambda scores: counts - np.exp(scores))
