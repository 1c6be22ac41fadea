"""Error analysis of the regularized model, trained on ratings whose timestamp ends in 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.clock import in_training_split
from halfstar.functions.measures import TIE_DECIMALS, sql_columns, rmse
from halfstar.models import diagnostics
from halfstar.models.bootstrap import bootstrap_gain
from halfstar.models.effects import DEFAULT_PENALTY, fit_effects, predict_at_penalties
from halfstar.operators.concordance import kendall_tau
from halfstar.operators.sampling import describe_strata
from halfstar.operators.skew import HotKeys
from halfstar.operators.splits import train_and_test
from halfstar.session import spread
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_movies, read_ratings


def _predict_plain_and_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_and_test(read_ratings(spark, data_dir))
    return predict_at_penalties(
        train, test, {"plain": 0.0, "regularized": DEFAULT_PENALTY}
    )


def _rounded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set, rounding `prediction` so that ties do not depend on summation order."""
    train, test = train_and_test(read_ratings(spark, data_dir))
    rounded = F.round("prediction", TIE_DECIMALS).alias("prediction")
    return fit_effects(train).predict(test).select("user_id", "rating", rounded)


def rating_date_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether a rating year, month or weekday effect lowers the test RMSE."""
    ratings = read_ratings(spark, data_dir)
    model = fit_effects(ratings.filter(in_training_split()))
    return diagnostics.score_period_effects(model, ratings, in_training_split())


def genre_combination_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one effect per genre combination and evaluate whether they lower the test RMSE."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    model = fit_effects(ratings.filter(in_training_split()))
    return diagnostics.fit_genre_combination_effects(
        model, ratings, in_training_split(), movies
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plain and regularized test RMSE by the user's and movie's training rating counts."""
    return diagnostics.errors_by_support(
        _predict_plain_and_regularized(spark, data_dir)
    )


def error_by_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's bias and RMSE per genre and per release decade."""
    train, test = train_and_test(read_ratings(spark, data_dir))
    scored = fit_effects(train).predict(test)
    return diagnostics.errors_by_genre_and_decade(scored, read_movies(spark, data_dir))


def regularization_gain_bootstrap(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Compute plain and regularized test RMSE and bootstrap the standard error of the difference."""
    hot_keys = HotKeys(read_ratings(spark, data_dir), ["user_id"])
    return bootstrap_gain(
        _predict_plain_and_regularized(spark, data_dir), seed, hot=hot_keys
    )


def prediction_strata(
    spark: SparkSession, data_dir: str, groups: int = 10
) -> DataFrame:
    """Bucket the test set by exact prediction quantiles and compare predicted with actual ratings.

    This checks calibration: whether high and low predictions are too extreme or too conservative.
    """
    scored = materialize(_rounded_predictions(spark, data_dir).drop("user_id"))
    means = sql_columns(
        "avg(prediction) AS mean_prediction", "avg(rating) AS mean_rating"
    )
    measures = F.count("*").alias("n_test"), *means, rmse().alias("rmse")
    return describe_strata(scored, "prediction", groups, *measures)


def rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-b of prediction and rating over all test pairs, plain and regularized.

    Rankings depend on the order of predictions, which RMSE does not measure.
    """
    predictions = _predict_plain_and_regularized(spark, data_dir)
    by_model = predictions.unpivot(
        "rating", ["plain", "regularized"], "model", "prediction"
    )
    rounded = by_model.withColumn("prediction", F.round("prediction", TIE_DECIMALS))
    repartitioned = spread(rounded, "model", "prediction", "rating")
    return kendall_tau(repartitioned, "prediction", "rating", by=["model"])


def user_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-b of prediction and rating over each user's test ratings."""
    return kendall_tau(
        _rounded_predictions(spark, data_dir), "prediction", "rating", ["user_id"]
    )
