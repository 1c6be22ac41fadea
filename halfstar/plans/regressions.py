"""Linear regressions on movie attributes, plus the comparison and ensemble of the simple models.

All models train on ratings whose timestamp ends in 0 and are evaluated on the rest.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.clock import in_holdout_split, in_training_split
from halfstar.models import linear
from halfstar.models.blend import fit_ensemble, write_blend
from halfstar.models.comparison import (
    compare_simple_models,
    leaderboard,
    write_predictions,
)
from halfstar.models.dated import TemporalRegression
from halfstar.models.effects import DEFAULT_PENALTY, fit_effects
from halfstar.models.totals import split_totals
from halfstar.operators.skew import HotKeys
from halfstar.operators.splits import train_and_test
from halfstar.session import run_concurrently
from halfstar.sources.store import get_job_store
from halfstar.sources.tables import (
    RATING_COLUMNS,
    read_movies,
    read_ratings,
    create_local_table,
)


def _load_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = split_totals(
        read_ratings(spark, data_dir), in_training_split(), "movie_id"
    )
    return linear.with_regressors(totals, read_movies(spark, data_dir))


def _fit_coefficients(
    spark: SparkSession, data_dir: str, terms: Sequence[str]
) -> DataFrame:
    fit = linear.IndicatorTotals.of(_load_movie_totals(spark, data_dir)).fit(terms)
    rows = [
        (term, coefficient, fit.test_rmse)
        for term, coefficient in fit.coefficients.items()
    ]
    return create_local_table(
        spark, rows, "term string, coefficient double, test_rmse double"
    )


def linear_decade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and test RMSE of the regression on release decade."""
    return _fit_coefficients(spark, data_dir, linear.DECADE_TERMS)


def linear_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and test RMSE of the regression on genres."""
    return _fit_coefficients(spark, data_dir, linear.GENRE_TERMS)


def linear_genre_decade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and test RMSE of the regression on genres and release decade."""
    return _fit_coefficients(spark, data_dir, linear.GENRE_DECADE_TERMS)


def linear_year_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept, slope and test RMSE of the linear regression on release year."""
    fit = linear.YearTotals.of(_load_movie_totals(spark, data_dir)).fit_line()
    row = (fit.intercept, fit.slope, fit.n_fitted, fit.n_fallback, fit.test_rmse)
    schema = "intercept double, slope double, n_fitted bigint, n_fallback bigint, test_rmse double"
    return create_local_table(spark, [row], schema)


def linear_year_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted rating per release year, or null for years absent from the training set."""
    year_totals = linear.YearTotals.of(_load_movie_totals(spark, data_dir))
    fit = year_totals.fit_levels()
    rows = [
        (
            row.release_year,
            row.n_train,
            row.n_test,
            fit.levels.get(row.release_year),
            fit.test_rmse,
        )
        for row in sorted(year_totals.dated)
    ]
    schema = "release_year int, n_train bigint, n_test bigint, fitted_rating double, test_rmse double"
    return create_local_table(spark, rows, schema)


def linear_date_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression on genres, release year, rating time and movie age, with standard errors.

    Returns each term's coefficient, classical standard error, cluster-robust standard error
    (ratings of the same movie are correlated) and explained sum of squares.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return TemporalRegression.of(ratings, in_training_split(), movies).coefficients()


def linear_term_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the terms of `linear_date_model` by forward selection and report the stopping point.

    All 300 candidate models are compared in a single pass over the ratings.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return TemporalRegression.of(ratings, in_training_split(), movies).selection()


def linear_ridge_sweep(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.0, *(4.0**power for power in range(11))),
    n_folds: int = 5,
) -> DataFrame:
    """Select a ridge penalty for `linear_date_model` by cross-validation on the training set.

    A single pass over the ratings covers all folds and penalties, including their test scores.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return TemporalRegression.of(
        ratings, in_training_split(), movies, n_folds
    ).ridge_sweep(penalties)


def rating_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute influence and leave-one-out diagnostics per training rating for `linear_date_model`.

    A few rows with an unset timestamp or a misparsed year can dominate a coefficient. Leverage and
    Cook's distance identify these outliers.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return TemporalRegression.of(ratings, in_training_split(), movies).influence()


def linear_plus_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write genre and decade model test predictions, with and without movie and user effects."""
    train, test = train_and_test(read_ratings(spark, data_dir))
    totals, effects_model = run_concurrently(
        spark,
        partial(linear.IndicatorTotals.of, _load_movie_totals(spark, data_dir)),
        partial(fit_effects, train, penalty=0.0),
    )
    movie_features = linear.regressors(read_movies(spark, data_dir)).drop(
        "release_year"
    )
    predictions = (
        effects_model.predict(test, movie_columns=movie_features)
        .withColumn(
            "linear_prediction", totals.fit(linear.GENRE_DECADE_TERMS).prediction()
        )
        .selectExpr(
            *RATING_COLUMNS,
            "linear_prediction",
            "linear_prediction + movie_effect + user_effect AS prediction",
        )
    )
    with get_job_store(
        spark, output_dir, "linear_plus_effects"
    ).new_version() as version:
        return write_predictions(version, predictions)


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the eleven simple models and write their test RMSEs."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    model_results, _ = compare_simple_models(ratings, in_training_split(), movies)
    store = get_job_store(spark, output_dir, "leaderboard")
    return store.publish("leaderboard", leaderboard(spark, model_results))


def blend_predictors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit and save the optimal blend weights for five base models, and compare them with the blend.

    Ratings whose timestamp ends in 90 to 99 are held out for the comparison. Of the rest, training
    rows fit the base models and test rows fit the weights. `score_with_saved_model` can serve the
    blend from `<output_dir>/blend`.
    """
    ratings = read_ratings(spark, data_dir)
    in_train = in_training_split() & ~in_holdout_split()
    hot_keys = HotKeys(ratings)
    ensemble = fit_ensemble(
        ratings.filter(in_train), read_movies(spark, data_dir), penalty, hot_keys
    )
    with get_job_store(spark, output_dir, "blend").new_version() as version:
        return write_blend(
            version, ensemble, ratings.filter(~in_train), in_holdout_split(), hot_keys
        )
