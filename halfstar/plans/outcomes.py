"""Regressions for binary, count and heavy-tailed outcomes, where least squares is a poor fit."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.genres import GENRES
from halfstar.models.dated import TERMS, term_columns
from halfstar.models.generalized import (
    HUBER_DEVIATIONS,
    GLMFit,
    Logistic,
    Poisson,
    fit_glm,
    fit_huber,
)
from halfstar.models.recommenders import LIKED
from halfstar.operators.catalogue import movie_features
from halfstar.operators.skew import attach
from halfstar.operators.splits import train_and_test
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize
from halfstar.sources.store import OutputValidationError
from halfstar.sources.tables import read_movies, read_ratings, create_local_table

MOVIE_TERMS = ["intercept", *GENRES, "year_unknown", "release_year"]


def liked_rating_model(
    spark: SparkSession, data_dir: str, threshold: float = LIKED
) -> DataFrame:
    """Model the odds of a like (rating >= `threshold`) from genres, release year and rating time.

    Fits a logistic regression on the terms of `linear_date_model`. Coefficients are log odds
    ratios, and `movie_std_error` is clustered by movie to account for within-movie correlation.
    """
    train, test = (
        df.withColumn("liked", (F.col("rating") >= threshold).cast("double"))
        for df in _load_train_and_test(spark, data_dir)
    )
    return _build_scored_report(
        fit_glm(train, "liked", list(TERMS), Logistic()), train, test
    )


def robust_date_model(
    spark: SparkSession, data_dir: str, deviations: float = HUBER_DEVIATIONS
) -> DataFrame:
    """Fit `linear_date_model` with Huber loss to downweight outliers such as protest ratings.

    A residual larger than `limit` stars has no more influence than one equal to `limit`.
    """
    train, test = _load_train_and_test(spark, data_dir)
    fit = fit_huber(train, "rating", list(TERMS), deviations)
    return _build_scored_report(fit, train, test).withColumn(
        "limit", F.lit(fit.family.limit)
    )


def movie_audience_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each movie's rater count from its genres and release year, including unrated movies.

    Fits a Poisson regression, so coefficients are log rate ratios. Rater counts are heavily
    overdispersed, which the standard errors account for.
    """
    ratings_by_movie = read_ratings(spark, data_dir).groupBy("movie_id")
    movies = materialize(
        movie_features(read_movies(spark, data_dir))
        .join(
            ratings_by_movie.agg(F.count_distinct("user_id").alias("n_raters")),
            "movie_id",
            "left",
        )
        .fillna({"n_raters": 0})
    ).selectExpr(
        "n_raters", *(f"double({TERMS[term]}) AS `{term}`" for term in MOVIE_TERMS)
    )
    fit = fit_glm(movies, "n_raters", MOVIE_TERMS, Poisson())
    return _build_report(spark, fit, std_error=fit.std_errors(movies))


def _load_train_and_test(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the train and test sets with their regression terms.

    The training set is materialized as five narrow columns before the terms are expanded.
    """
    features = materialize(movie_features(read_movies(spark, data_dir)))
    splits = train_and_test(read_ratings(spark, data_dir).drop("user_id"))
    train, test = (attach(df, movie_id=features) for df in splits)
    columns = "movie_id", "rating", *term_columns()
    return [df.selectExpr(*columns) for df in (materialize(train), test)]


def _build_scored_report(fit: GLMFit, train: DataFrame, test: DataFrame) -> DataFrame:
    row_se, clustered_se, deviance = run_concurrently(
        train.sparkSession,
        partial(fit.std_errors, train),
        partial(fit.std_errors, train, "movie_id"),
        partial(fit.mean_deviance, test),
    )
    report = _build_report(
        train.sparkSession, fit, std_error=row_se, movie_std_error=clustered_se
    )
    return report.withColumn("test_deviance", F.lit(deviance).cast("double"))


def _build_report(
    spark: SparkSession, fit: GLMFit, **std_errors: Mapping[str, float | None]
) -> DataFrame:
    if not fit.converged:
        raise OutputValidationError(
            f"The fit of {fit.outcome} did not converge in {fit.n_passes} passes"
        )
    stats = {"coefficient": fit.coefficients, **std_errors}
    rows = [
        (t, *(stat[t] for stat in stats.values()), fit.n_rows) for t in fit.coefficients
    ]
    stats_ddl = ", ".join(f"{name} double" for name in stats)
    return create_local_table(spark, rows, f"term string, {stats_ddl}, n_train bigint")
