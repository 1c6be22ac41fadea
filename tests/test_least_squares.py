"""Test row-level least squares and predictor blending against NumPy and exact values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.functions.genres import GENRES
from halfstar.models import dated
from halfstar.models.least_squares import QRFactor
from halfstar.plans import regressions
from halfstar.sources.tables import create_local_table
from tests.support import (
    load_valid_ratings,
    load_movie_indicators,
    reference_effects,
    rmse,
    write_tables,
)


def fit_reference_ols(pdf, terms, outcome, cluster=None):
    """Return per-term coefficients, classical and clustered SEs, and sequential sums of squares."""
    selected = []
    y = pdf[outcome].to_numpy()
    rss = [float(pdf[outcome] @ pdf[outcome])]
    scales = pdf[list(terms)].pow(2.0).sum().pow(0.5).replace(0, 1)
    for term in terms:
        x = (pdf[[*selected, term]] / scales[[*selected, term]]).to_numpy()
        if np.linalg.matrix_rank(x, tol=1e-11) > len(selected):
            selected.append(term)
            rss.append(np.sum((y - x @ np.linalg.lstsq(x, y)[0]) ** 2))
    x_pinv = (
        np.linalg.pinv(pdf[selected] / scales[selected])
        / scales[selected].to_numpy()[:, None]
    )
    residuals = y - pdf[selected].to_numpy() @ (x_pinv @ y)
    dof = len(pdf) - len(selected)
    stats = {
        "coefficient": x_pinv @ y,
        "std_error": np.sqrt((x_pinv**2).sum(axis=1) * rss[-1] / dof),
        "explained": -np.diff(rss),
    }
    if cluster:
        sums = (
            pd.DataFrame((x_pinv * residuals).T).groupby(pdf[cluster].to_numpy()).sum()
        )
        correction = len(sums) / (len(sums) - 1) * (len(pdf) - 1) / dof
        stats["clustered"] = np.sqrt(correction * (sums**2).sum()).to_numpy()
    return pd.DataFrame(stats, selected).reindex(terms)


def assert_close(actual, expected, rel=1e-7):
    actual = list(actual.values()) if isinstance(actual, dict) else actual
    np.testing.assert_allclose(np.array(actual, float), expected, rtol=rel, atol=1e-9)


@pytest.fixture(scope="module")
def aliased():
    """Return data with several kinds of collinear terms and a hot key on a third of the rows."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"one": 1.0, "a": rng.normal(size=3_000), "zero": 0.0, "seven": 7.0}
    )
    pdf["b"] = rng.integers(10**9, 2 * 10**9, len(pdf))
    pdf["mix"] = 0.1 * pdf.a - pdf.b / 3e8 + 2
    pdf["key"] = np.maximum(rng.integers(-20, 40, len(pdf)), 0)
    pdf["of-key"] = 1e-12 * np.sin(pdf.key)
    pdf["y"] = pdf.a + pdf.b / 1e9 + np.cos(pdf.key) + rng.normal(size=len(pdf))
    return pdf


TERMS = ["one", "a", "zero", "seven", "b", "mix", "of-key"]


@pytest.mark.parametrize("n_partitions, fan_in", [(1, 64), (11, 2)])
def test_collinear_terms_are_dropped_for_any_reduction_tree(
    spark, aliased, n_partitions, fan_in
):
    df = spark.createDataFrame(aliased).repartition(n_partitions)
    fit = QRFactor.of(df, [*TERMS, "y"], fan_in).fit("y")
    expected = fit_reference_ols(aliased, TERMS, "y", cluster="key")
    assert (list(fit.weights), fit.n_rows) == (
        ["one", "a", "b", "of-key"],
        len(aliased),
    )
    assert_close(fit.coefficients, expected.coefficient)
    assert_close(fit.std_errors, expected.std_error)
    assert_close(fit.explained, expected.explained)
    clustered_errors = fit.clustered(df, "key").std_errors
    assert_close(clustered_errors, expected.clustered)
    assert clustered_errors["of-key"] > 2 * fit.std_errors["of-key"]


def test_single_pass_factors_fit_term_subsets_and_score_other_splits(spark, aliased):
    splits = F.expr("key < 10"), F.expr("key < 30"), F.expr("key > 99")
    train, test, empty = QRFactor.of_parts(
        spark.createDataFrame(aliased), [*TERMS, "y"], splits
    )
    fit = train.fit("y", ["mix", "b", "seven", "a"])
    expected = fit_reference_ols(
        aliased[aliased.key < 10], ["mix", "b", "seven", "a"], "y"
    ).coefficient
    assert_close(fit.coefficients, expected)
    test_pdf = aliased[aliased.key.between(10, 29)]
    expected_rmse = rmse(test_pdf[expected.index] @ expected.fillna(0), test_pdf.y)
    assert test.rmse("y", fit.weights) == pytest.approx(expected_rmse)
    assert empty.rmse("y", fit.weights) is None and not empty.fit("y").weights


def test_invalid_rows_are_ignored_and_saturated_fit_has_no_std_errors(spark):
    rows = [
        (1, 1.0, 3.0),
        (1, 2.0, 5.0),
        (1, None, 1.0),
        (1, np.nan, 1.0),
        (1, 1.0, np.inf),
    ]
    df = create_local_table(spark, rows, "part int, x0 double, branch double")
    fit = QRFactor.of(df, df.columns).fit("branch")
    assert fit.n_rows == 2 and fit.weights == pytest.approx({"part": 1, "x0": 2})
    assert set(fit.std_errors.values()) == {None}
    assert set(fit.clustered(df, "x0").std_errors.values()) == {None}


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


def load_ratings_with_movies(data_dir):
    pdf = load_valid_ratings(data_dir).join(
        load_movie_indicators(data_dir), on="movie_id"
    )
    return pdf.fillna(dict.fromkeys(GENRES, 0.0)).assign(intercept=1.0)


def load_dated_train_test(data_dir):
    pdf = load_ratings_with_movies(data_dir)
    rating_year = 1970 + pdf.rated_at / (365.2425 * 86_400)
    pdf = pdf.assign(
        year_unknown=pdf.year.isna().astype(float),
        release_year=pdf.year.fillna(0),
        rating_year=rating_year,
        rating_year_squared=rating_year**2,
        log_movie_age=np.log1p((rating_year - pdf.year).clip(lower=0).fillna(0)),
    )
    return pdf[pdf.rated_at % 10 == 0], pdf[pdf.rated_at % 10 != 0]


def test_forward_selection_adds_best_term_at_each_step(spark, data_dir):
    train, test = load_dated_train_test(data_dir)

    def compute_rmses(terms):
        x_train, x_test = (
            pdf[terms] / train[terms].abs().max().replace(0, 1) for pdf in (train, test)
        )
        weights = np.linalg.lstsq(x_train, train.rating, rcond=1e-12)[0]
        return rmse(x_train @ weights, train.rating), rmse(
            x_test @ weights, test.rating
        )

    steps = regressions.linear_term_selection(spark, data_dir).toPandas()
    order, n = list(steps.term), len(train)
    assert (
        len(order)
        == fit_reference_ols(train, list(dated.TERMS), "rating").coefficient.count()
    )
    expected = np.array([compute_rmses(order[:size]) for size in steps.step])
    assert_close(steps[["train_rmse", "test_rmse"]], expected)
    best_rmses = [
        min(compute_rmses([*order[:k], t])[0] for t in order[k:])
        for k in range(1, len(order))
    ]
    assert_close(steps.train_rmse[1:], best_rmses)
    bic = n * np.log(expected[:, 0] ** 2) + steps.step * np.log(n)
    assert list(steps.step[steps.is_best]) == [bic.argmin() + 1]


def test_linear_date_model(spark, data_dir):
    train, test = load_dated_train_test(data_dir)
    expected = fit_reference_ols(train, list(dated.TERMS), "rating", cluster="movie_id")
    actual = regressions.linear_date_model(spark, data_dir).toPandas().set_index("term")
    actual = actual.rename(columns={"movie_std_error": "clustered"}).loc[expected.index]
    assert_close(actual[expected.columns], expected, rel=1e-5)
    assert_close(actual.n_train, len(train))
    predictions = test[expected.index] @ expected.coefficient.fillna(0)
    assert_close(actual.test_rmse, rmse(predictions, test.rating))


def reference_blend(data_dir):
    pdf = load_ratings_with_movies(data_dir)
    is_holdout = pdf.rated_at.abs() % 100 >= 90
    is_train = ~is_holdout & (pdf.rated_at % 10 == 0)
    mean, movie_effect, user_effect = reference_effects(pdf[is_train], pdf, 0, 0)
    genre_weights = fit_reference_ols(
        pdf[is_train], ["intercept", *GENRES], "rating"
    ).coefficient.fillna(0)
    predictions = pd.DataFrame(
        {"baseline": mean, "movie": mean + movie_effect, "user": mean + user_effect}
    )
    predictions["regularized"] = sum(reference_effects(pdf[is_train], pdf, 5, 5))
    predictions["genre"] = pdf[genre_weights.index] @ genre_weights
    test = predictions.assign(rating=pdf.rating)[~is_holdout & ~is_train]
    fit = fit_reference_ols(test, list(predictions), "rating")
    holdout_ratings = pdf.rating[is_holdout]
    return pd.DataFrame(
        {
            "weight": fit.coefficient,
            "std_error": fit.std_error,
            "holdout_rmse": predictions[is_holdout].apply(
                rmse, ratings=holdout_ratings
            ),
            "blend_rmse": rmse(
                predictions[is_holdout] @ fit.coefficient.fillna(0), holdout_ratings
            ),
        }
    )


def test_blend_drops_redundant_predictors(spark, tmp_path):
    # All test users are unseen, both movies have equal support, and genre is collinear with movie.
    ratings = [(1, 1, 2.0, 10), (2, 1, 3.0, 20), (1, 2, 4.0, 30), (2, 2, 4.5, 40)]
    ratings += [
        (7, 1, 2.0, 1),
        (7, 1, 3.5, 2),
        (8, 2, 5.0, 3),
        (8, 2, 3.0, 4),
        (1, 2, 4.0, 90),
    ]
    movies = [(1, "A (1990)", "War"), (2, "B (1991)", "Drama")]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=movies)
    actual = (
        regressions.blend_predictors(spark, data_dir).toPandas().set_index("predictor")
    )
    assert list(actual.weight.dropna().index) == ["baseline", "movie"]
    assert actual.weight["movie"] == pytest.approx((4.0 - 2.75) / (4.25 - 2.5))
    assert_close(actual, reference_blend(data_dir))
