"""Bounded-memory approximate aggregations for dashboards that do not need exact counts."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import sketches
from halfstar.operators.describe import means_by
from halfstar.sources.store import get_job_store
from halfstar.sources.tables import read_movies, read_ratings

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def approx_raters_by_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rater and movie counts by genre, by decade and by both."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return sketches.audience_by_genre_and_decade(ratings, movies)


def approx_cumulative_raters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly sketches and use them to estimate monthly, yearly and cumulative raters."""
    monthly = sketches.monthly_sketches(read_ratings(spark, data_dir))
    published = get_job_store(spark, output_dir, "rater_sketches").publish(
        "months", monthly
    )
    return sketches.raters_over_time(published)


def approx_mean_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the per-movie and per-user mean ratings."""
    ratings = read_ratings(spark, data_dir)

    def compute_quantiles(kind: str) -> DataFrame:
        quantiles = sketches.approx_mean_percentiles(
            means_by(ratings, f"{kind}_id"), PERCENTILES
        )
        return quantiles.selectExpr(f"'{kind}' AS kind", "*")

    return compute_quantiles("movie").union(compute_quantiles("user"))


def approx_most_rated_movies(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the heavy hitters: movies that account for more than `share` of all ratings."""
    return sketches.most_rated(read_ratings(spark, data_dir), share)
