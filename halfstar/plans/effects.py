"""Queries that fit, persist and apply movie and user effects models.

Unless stated otherwise, queries train on ratings whose timestamp ends in 0 and test on the rest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.measures import number, rmse
from halfstar.models.comparison import EFFECTS_PREDICTIONS, write_predictions
from halfstar.models.effects import (
    DEFAULT_PENALTY,
    EffectsModel,
    MovieTotals,
    fit_effects,
)
from halfstar.models.joint import fit_jointly
from halfstar.operators.splits import train_and_test
from halfstar.sources.store import Store, get_job_store
from halfstar.sources.tables import (
    RATING_COLUMNS,
    read_movies,
    read_ratings,
    read_table,
)


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating minus the global mean on the training set."""
    train, _ = train_and_test(read_ratings(spark, data_dir))
    effects = MovieTotals.of(train).with_effect(penalty=0.0)
    return effects.selectExpr(
        "movie_id", "movie_support AS n_train", "mean_rating", "movie_effect"
    )


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean training residual, net of the global mean and movie effects."""
    train, _ = train_and_test(read_ratings(spark, data_dir))
    users = fit_effects(train, penalty=0.0).users
    return users.selectExpr("user_id", "user_support AS n_train", "user_effect")


def effects_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating using the movie effect, the user effect and both combined."""
    train, test = train_and_test(read_ratings(spark, data_dir))
    scored = fit_effects(train, penalty=0.0).predict(test)
    return scored.selectExpr(
        *RATING_COLUMNS,
        f"{EFFECTS_PREDICTIONS['movie']} AS movie_prediction",
        f"{EFFECTS_PREDICTIONS['user']} AS user_prediction",
        f"{EFFECTS_PREDICTIONS['movie_user']} AS combined_prediction",
    )


def effects_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE for the mean baseline and the three unregularized models in one scan."""
    train, test = train_and_test(read_ratings(spark, data_dir))
    rmse_cols = (
        rmse(prediction).alias(model)
        for model, prediction in EFFECTS_PREDICTIONS.items()
    )
    scored = fit_effects(train, penalty=0.0).predict(test)
    metrics = scored.agg(F.expr("count(1) AS n_test"), *rmse_cols)
    per_model = metrics.unpivot("n_test", list(EFFECTS_PREDICTIONS), "model", "rmse")
    return per_model.select("model", "n_test", "rmse")


def regularized_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit and save regularized effects, shrinking those with few ratings towards zero."""
    train, _ = train_and_test(read_ratings(spark, data_dir))
    with get_job_store(
        spark, output_dir, "regularized_effects"
    ).new_version() as version:
        fit_effects(train, penalty).save(version)
    return EffectsModel.load(version).effects().withColumnRenamed("support", "n_train")


def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit and save a model on all ratings, then score the requests with the saved model."""
    model_store = get_job_store(spark, output_dir, "scoring_model")
    with model_store.new_version() as version:
        fit_effects(read_ratings(spark, data_dir), penalty).save(version)
    return score_with_saved_model(spark, data_dir, model_store.folder, output_dir)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each request with a previously saved effects model and publish the predictions."""
    model = EffectsModel.load(Store(spark, model_dir).current())
    requests = read_table(spark, data_dir, "score_requests")
    predictions = model.predict(requests).selectExpr(
        *requests.columns,
        "prediction",
        "user_support > 0 AS user_known",
        "movie_support > 0 AS movie_known",
    )
    return get_job_store(spark, output_dir, "scored_requests").publish(
        "predictions", predictions
    )


def converged_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit effects jointly on all ratings and return the adjusted mean for each movie and user.

    The model is saved with the number of iterations it took to converge.
    """
    fit = fit_jointly(read_ratings(spark, data_dir), penalty=penalty)
    with get_job_store(spark, output_dir, "converged_effects").new_version() as version:
        fit.save(version)
    effects = fit.model.effects().withColumn("mean", number(fit.model.mean))
    return effects.selectExpr(
        "kind", "entity_id", "support AS n_ratings", "mean + effect AS adjusted_mean"
    )


def joint_genre_effects_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit genre, decade, movie and user effects jointly and return the test predictions.

    This avoids double-counting genre and decade, which happens when movie effects are added to a
    separately fitted regression.
    """
    train, test = train_and_test(read_ratings(spark, data_dir))
    fit = fit_jointly(train, read_movies(spark, data_dir), penalty)
    with get_job_store(
        spark, output_dir, "joint_genre_effects"
    ).new_version() as version:
        fit.save(version)
        predictions = fit.model.predict(test).select(*RATING_COLUMNS, "prediction")
        return write_predictions(version, predictions)
