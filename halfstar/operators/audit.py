"""Data quality checks for the rating history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.clock import utc_date
from halfstar.functions.measures import sql_columns
from halfstar.functions.scale import is_valid_rating
from halfstar.operators.catalogue import movie_years
from halfstar.operators.reshape import union_tables
from halfstar.sources.tables import RATING_COLUMNS

AUDIT_CHECKS = {
    "total": "sum(n_rows)",
    "null_rating": "sum(n_null)",
    "off_scale": "sum(n_off_scale)",
    "repeated_row": "sum(n_rows) - sum(n_distinct)",
    "repeated_pair": "sum(n_rows) - count(n_distinct)",
    "unknown_movie": "sum(n_rows) FILTER (WHERE listed IS NULL)",
    "no_year": "sum(n_rows) FILTER (WHERE listed AND release_year IS NULL)",
    "before_release": "sum(n_rows) FILTER (WHERE rating_year < release_year)",
}


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `n_rows` per `finding`; a rating can count towards several findings.

    Ratings are pre-aggregated by movie and rating year before joining the catalogue, so popular
    movies do not become hot keys.
    """
    yearly_counts = (
        ratings.groupBy("movie_id", F.year(utc_date()).alias("rating_year"))
        .agg(
            *sql_columns("count(1) AS n_rows", "count_if(rating IS NULL) AS n_null"),
            F.count_if(~is_valid_rating()).alias("n_off_scale"),
        )
        .join(movie_years(movies).withColumn("listed", F.lit(True)), "movie_id", "left")
    )
    pair_counts = (
        ratings.select(*RATING_COLUMNS)
        .distinct()
        .groupBy("user_id", "movie_id")
        .agg(F.count("*").alias("n_distinct"))
    )
    checks = (
        f"coalesce({expr}, 0) AS {finding}" for finding, expr in AUDIT_CHECKS.items()
    )
    return (
        union_tables(yearly_counts, pair_counts)
        .selectExpr(*checks)
        .unpivot([], list(AUDIT_CHECKS), "finding", "n_rows")
    )
