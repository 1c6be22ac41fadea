"""Entry points that run each streaming job until all available feed data is processed.

Rerunning with the same `output_dir` reads only the feed files added since the previous run. To
run a job continuously, build it from `halfstar.streaming.jobs` and call `start`.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import EffectsModel, fit_effects
from halfstar.sources.store import Store, get_job_folder
from halfstar.sources.tables import read_movies, read_ratings
from halfstar.streaming import jobs
from halfstar.streaming.feed import read_feed


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, deduplicate and enrich incoming ratings, appending each to a table exactly once."""
    job_dir = get_job_folder(spark, output_dir, "live_ratings")
    job = jobs.build_ingest_job(
        read_feed(spark, data_dir), read_movies(spark, data_dir), job_dir
    )
    return job.catch_up().drop("rated_at", "received_at")


def stream_movie_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each movie's running rating count, distinct raters, mean and standard deviation."""
    job_dir = get_job_folder(spark, output_dir, "live_movie_stats")
    return jobs.build_movie_stats_job(read_feed(spark, data_dir), job_dir).catch_up()


def stream_top_movie_per_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the top-rated movie per genre, based on incoming ratings."""
    job_dir = get_job_folder(spark, output_dir, "live_genre_board")
    job = jobs.build_genre_leaderboard_job(
        read_feed(spark, data_dir), read_movies(spark, data_dir), job_dir
    )
    return job.catch_up()


def stream_daily_genre_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and average incoming ratings by genre and event date, including all late events."""
    job_dir = get_job_folder(spark, output_dir, "live_daily_genres")
    job = jobs.build_daily_genre_job(
        read_feed(spark, data_dir), read_movies(spark, data_dir), job_dir
    )
    return job.catch_up()


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and movie, handling late and duplicate events."""
    job_dir = get_job_folder(spark, output_dir, "live_latest_ratings")
    return jobs.build_latest_ratings_job(read_feed(spark, data_dir), job_dir).catch_up()


def stream_prediction_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor daily prediction error on incoming ratings for a model trained on historical data.

    The model is fitted and saved on the first run so that every day is scored by the same model.
    """
    job_dir = get_job_folder(spark, output_dir, "live_prediction_error")
    model_store = Store(spark, f"{job_dir}/model")
    if model_store.latest() is None:
        with model_store.new_version() as version:
            fit_effects(read_ratings(spark, data_dir)).save(version)
    model = EffectsModel.load(model_store.current())
    return jobs.build_prediction_error_job(
        read_feed(spark, data_dir), model, job_dir
    ).catch_up()
