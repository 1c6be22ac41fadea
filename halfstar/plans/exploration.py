"""Exploratory statistics by movie, user, release year, decade, genre and month."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.genres import GENRES
from halfstar.operators import describe, shifts
from halfstar.operators.audit import audit_ratings
from halfstar.operators.quantiles import exact_quantiles
from halfstar.operators.ranking import top
from halfstar.operators.report import build_report_tables, tag_report
from halfstar.operators.splits import timestamp_holdout
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize
from halfstar.sources.store import get_job_store
from halfstar.sources.tables import (
    read_movies,
    read_ratings,
    read_table,
    create_local_table,
)


def ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the rating history that would distort statistics or models."""
    return audit_ratings(
        read_table(spark, data_dir, "ratings"), read_movies(spark, data_dir)
    )


def movie_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of per-movie mean ratings with quarter-star bins."""
    means = describe.means_by(read_ratings(spark, data_dir), "movie_id")
    return describe.mean_histogram(means, "n_movies")


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of per-user mean ratings with quarter-star bins."""
    means = describe.means_by(read_ratings(spark, data_dir), "user_id")
    return describe.mean_histogram(means, "n_users")


def exact_mean_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (0, 1, 5, 25, 50, 75, 95, 99, 100),
) -> DataFrame:
    """Compute exact percentiles of per-movie and per-user mean ratings, with cumulative counts."""
    ratings = read_ratings(spark, data_dir)
    probabilities = [Fraction(p, 100) for p in percents]

    def compute_quantiles(kind: str) -> list[tuple]:
        means = materialize(
            describe.means_by(ratings, f"{kind}_id").select("mean_rating")
        )
        quantiles = exact_quantiles(means, "mean_rating", probabilities)
        return [
            (kind, percent, q.value, q.n_up_to)
            for percent, q in zip(percents, quantiles)
        ]

    movie_rows, user_rows = run_concurrently(
        spark, partial(compute_quantiles, "movie"), partial(compute_quantiles, "user")
    )
    schema = "kind string, percent int, mean_rating double, n_up_to bigint"
    return create_local_table(spark, movie_rows + user_rows, schema)


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, mean rating and flags for the genres they have rated."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return describe.genre_profiles(ratings, movies, "user_id")


def movie_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's rating count, mean rating and 0/1 genre flags.

    Movies missing from the catalogue are included.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return describe.genre_profiles(ratings, movies, "movie_id")


def genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated movies and distinct raters per genre."""
    return describe.reach_by_genre(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def release_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by movie release year."""
    return describe.year_means(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def release_year_trend(
    spark: SparkSession, data_dir: str, bandwidth: int = describe.TREND_BANDWIDTH
) -> DataFrame:
    """Compute the mean rating by release year, with a trend that smooths sparsely rated years."""
    return describe.year_trend(release_year_means(spark, data_dir), bandwidth)


def decade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie and rater counts, rating mean and stddev, and mean date per release decade."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return describe.format_summary(
        describe.statistics_by_decade(ratings, movies), "decade"
    )


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by mean rating.

    Includes movie and rater counts, standard deviation, mean release year and mean rating date.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    stats = describe.statistics_by_genre(ratings, movies).withColumnRenamed(
        "label", "genre"
    )
    return top(stats, [F.desc("mean_rating"), "genre"], len(GENRES)).select(
        "genre",
        "place",
        "n_movies",
        "mean_release_year",
        "n_raters",
        "raters_per_movie",
        "mean_rating",
        "sd_rating",
        "mean_date",
    )


def catalogue_tag_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the statistics, rank and top-rated movie for each tag in the catalogue.

    Unlike `genre_stats`, this is not limited to the standard genres.
    """
    report = tag_report(read_ratings(spark, data_dir), read_movies(spark, data_dir))
    return get_job_store(spark, output_dir, "tag_report").publish("tags", report)


def monthly_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating volume, active and new raters, and mean rating by rating month."""
    return describe.monthly_activity(read_ratings(spark, data_dir))


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the working set report: statistics, split balance, histograms and top-N lists.

    Returns the overall statistics and the breakdowns by year, decade and genre.
    """
    split = timestamp_holdout(read_ratings(spark, data_dir))
    with get_job_store(spark, output_dir, "report").new_version() as version:
        version.write_all(build_report_tables(split, read_movies(spark, data_dir)))
    return version.read("statistics").select(
        "section",
        "label",
        "n_ratings",
        "n_movies",
        "n_raters",
        "mean_rating",
        "sd_rating",
    )


def movie_mean_shifts(
    spark: SparkSession,
    data_dir: str,
    period_days: int = shifts.PERIOD_DAYS,
    min_ratings: int = shifts.MIN_SEGMENT_RATINGS,
    strictness: float = shifts.PENALTY_FACTOR,
) -> DataFrame:
    """Detect change points in each movie's mean rating and return the segments and their shifts.

    A shift indicates a change in audience or reputation, or a coordinated rating campaign.
    """
    ratings = read_ratings(spark, data_dir)
    return shifts.detect_mean_shifts(
        ratings, "movie_id", period_days, min_ratings, strictness
    )
