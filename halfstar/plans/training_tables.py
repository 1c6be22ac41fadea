"""Training tables: leakage-free point-in-time features and the k-core of the user-movie graph."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.clock import SECONDS_PER_DAY
from halfstar.functions.measures import rmse
from halfstar.models.effects import DEFAULT_PENALTY, fit_effects
from halfstar.models.history import effects_as_of, measure_leakage, with_past_effects
from halfstar.operators.cores import (
    MIN_PARTNERS,
    core_numbers,
    core_profile,
    core_sizes,
    dense_core,
)
from halfstar.operators.skew import HotKeys
from halfstar.operators.splits import check_count
from halfstar.session import run_concurrently
from halfstar.sources.scratch import observe_metrics
from halfstar.sources.store import get_job_store
from halfstar.sources.tables import read_ratings, read_table


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Write each rating with the global mean and movie and user effects from earlier ratings.

    The manifest records the prediction RMSE, a leakage-free estimate of the error in production.
    """
    ratings = read_ratings(spark, data_dir)
    features = with_past_effects(ratings, penalty)
    observed_df, observation = observe_metrics(
        features, n_ratings="count(1)", rmse=rmse()
    )
    with get_job_store(
        spark, output_dir, "point_in_time_features"
    ).new_version() as version:
        stored_df = version.write("features", observed_df)
        version.notes.update(observation.get, penalty=penalty)
        check_count(version.notes["n_ratings"], ratings.count())
    return stored_df


def backdated_scores(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[str] = ("2002-01-01", "2007-01-01", "2012-01-01"),
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Score every request as of 00:00 UTC on each of the given dates.

    No model is refitted, so each extra date only adds the cost of its own rows.
    """
    as_of_dates = F.lit([date.fromisoformat(date_str) for date_str in dates])
    requests = (
        read_table(spark, data_dir, "score_requests")
        .withColumn("as_of", F.explode(as_of_dates))
        .selectExpr("*", f"unix_date(as_of) * {SECONDS_PER_DAY}L AS second")
    )
    return effects_as_of(
        read_ratings(spark, data_dir), requests, "second", penalty
    ).drop("second")


def leakage_by_year(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Measure data leakage per rating year by comparing full-history and point-in-time effects."""
    ratings = read_ratings(spark, data_dir)
    hot_keys = HotKeys(ratings)
    features, full_history_model = run_concurrently(
        spark,
        partial(with_past_effects, ratings, penalty),
        partial(fit_effects, ratings, penalty, hot=hot_keys, packed=True),
    )
    return measure_leakage(ratings, features, full_history_model, hot_keys)


def dense_core_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_movies: int = MIN_PARTNERS,
    min_raters: int = MIN_PARTNERS,
) -> DataFrame:
    """Write the k-core: the largest subset of ratings whose users and movies meet a minimum degree.

    Each user has at least `min_movies` distinct movies and each movie at least `min_raters`
    distinct raters. Duplicates and re-ratings count once towards the thresholds, but are all kept.
    """
    ratings = read_ratings(spark, data_dir)
    core = dense_core(ratings, min_movies, min_raters)
    with get_job_store(spark, output_dir, "dense_core").new_version() as version:
        version.notes.update(
            min_movies=min_movies, min_raters=min_raters, rounds=core.rounds
        )
        return version.write("ratings", core.restrict(ratings))


def dense_core_sizes(
    spark: SparkSession, data_dir: str, minimums: Sequence[int] = (5, 10, 20)
) -> DataFrame:
    """Count the k-core's users, movies and ratings for each k in `minimums`, to help choose k."""
    return core_sizes(read_ratings(spark, data_dir), minimums)


def member_core_numbers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the core number of each user and movie: the largest k whose k-core contains it.

    Any k-core can then be obtained by filtering this table. Unlike a rating count, the core number
    cannot be inflated by rating movies that nobody else has rated, or by one-time raters.
    """
    core_numbers_df = core_numbers(read_ratings(spark, data_dir)).withColumnRenamed(
        "id", "entity_id"
    )
    return get_job_store(spark, output_dir, "core_numbers").publish(
        "members", core_numbers_df
    )


def dense_core_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `dense_core_sizes` metrics for every distinct k-core, up to the maximum k."""
    ratings = read_ratings(spark, data_dir)
    return core_profile(ratings, core_numbers(ratings))
