"""Prediction intervals for ratings and calibrated probabilities that a user likes a movie.

The regularized model trains on ratings whose timestamp ends in 00 to 79. Those ending in 80 to 89
calibrate the interval margins and probabilities, and the rest are held out for evaluation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.clock import in_calibration_split, in_holdout_split
from halfstar.functions.measures import TIE_DECIMALS
from halfstar.models.effects import EffectsModel, fit_effects
from halfstar.models.intervals import (
    calibrate_intervals,
    observed_coverage,
    with_intervals,
)
from halfstar.models.isotonic import StepFunction, fit_isotonic
from halfstar.models.recommenders import LIKED
from halfstar.operators.skew import HotKeyShares, HotKeys
from halfstar.sources.store import get_job_store
from halfstar.sources.tables import read_ratings, read_table


def _fit_and_predict_calibration_set(
    ratings: DataFrame, hot: HotKeyShares
) -> tuple[EffectsModel, DataFrame]:
    model = fit_effects(
        ratings.filter(~in_calibration_split() & ~in_holdout_split()), hot=hot
    )
    return model, model.predict(ratings.filter(in_calibration_split()), hot=hot)


def _fit_interval_calibration(
    ratings: DataFrame, coverages: Sequence[float], hot: HotKeyShares
) -> tuple[EffectsModel, DataFrame]:
    model, calibration_df = _fit_and_predict_calibration_set(ratings, hot)
    return model, calibrate_intervals(calibration_df, coverages)


def rating_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coverage: float = 0.9,
) -> DataFrame:
    """Write the predicted rating and prediction interval for each requested user-movie pair.

    The model and its interval margins are saved in the same version.
    """
    ratings = read_ratings(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    model, margins = _fit_interval_calibration(ratings, [coverage], HotKeys(ratings))
    intervals = with_intervals(model.predict(requests), margins, [coverage])
    with get_job_store(spark, output_dir, "rating_intervals").new_version() as version:
        model.save(version)
        version.write("margins", margins)
        output_df = intervals.select(
            *requests.columns, "prediction", "lowest", "highest"
        )
        return version.write("intervals", output_df)


def interval_coverage(
    spark: SparkSession,
    data_dir: str,
    coverages: Sequence[float] = (0.5, 0.8, 0.9, 0.95),
) -> DataFrame:
    """Measure empirical interval coverage on the holdout set, by nominal coverage and support."""
    ratings = read_ratings(spark, data_dir)
    hot_keys = HotKeys(ratings)
    model, margins = _fit_interval_calibration(ratings, coverages, hot_keys)
    holdout = model.predict(ratings.filter(in_holdout_split()), hot=hot_keys)
    return observed_coverage(with_intervals(holdout, margins, coverages))


def like_probabilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    liked: float = LIKED,
) -> DataFrame:
    """Write each requested pair's prediction and the probability of a rating of at least `liked`.

    Probabilities are fitted by isotonic regression on the calibration set, so they never decrease
    as the prediction increases. The model and the fitted step function are also saved.
    """
    ratings = read_ratings(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    model, calibrator = _fit_like_probability_calibration(
        ratings, liked, HotKeys(ratings)
    )
    calibrated_df = calibrator.apply(
        _with_rounded_score(model.predict(requests)), "score", "like_probability"
    )
    with get_job_store(
        spark, output_dir, "like_probabilities"
    ).new_version() as version:
        model.save(version)
        version.write("steps", calibrator.steps)
        columns = *requests.columns, "prediction", "like_probability"
        return version.write("probabilities", calibrated_df.select(*columns))


def like_reliability(
    spark: SparkSession, data_dir: str, liked: float = LIKED
) -> DataFrame:
    """Compare the predicted probability with the holdout like rate per `like_probabilities` step.

    Each step covers predictions in the range (`above`, `up_to`]; the last has no upper bound.
    """
    ratings = read_ratings(spark, data_dir)
    hot_keys = HotKeys(ratings)
    model, calibrator = _fit_like_probability_calibration(ratings, liked, hot_keys)
    holdout = _with_rounded_score(
        model.predict(ratings.filter(in_holdout_split()), hot=hot_keys)
    )
    like_rate = F.avg((F.col("rating") >= liked).cast("int")).alias("liked_share")
    calibrated_df = calibrator.apply(holdout, "score", "level")
    observed_rates = calibrated_df.groupBy("level").agg(
        F.count("*").alias("n"), like_rate
    )
    return calibrator.steps.join(observed_rates, "level", "left").selectExpr(
        *("above", "up_to", "n_rows AS n_calibration", "level AS like_probability"),
        *("nvl(n, 0) AS n_ratings", "liked_share"),
    )


def _fit_like_probability_calibration(
    ratings: DataFrame, like_threshold: float, hot: HotKeyShares
) -> tuple[EffectsModel, StepFunction]:
    model, calibration_df = _fit_and_predict_calibration_set(ratings, hot)
    labelled_df = _with_rounded_score(calibration_df).withColumn(
        "liked", F.col("rating") >= like_threshold
    )
    return model, fit_isotonic(labelled_df, "score", "liked")


def _with_rounded_score(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("score", F.round("prediction", TIE_DECIMALS))
