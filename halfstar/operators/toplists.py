"""Top-rated movies overall, per decade and per genre. Every result is sorted best first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import GENRES, display_name, genre_mask
from halfstar.functions.measures import (
    TIE_DECIMALS,
    sql_columns,
    mean_and_stddev,
    rating_aggregates,
)
from halfstar.functions.titles import DECADES
from halfstar.operators.catalogue import explode_genres, with_release_year_and_decade
from halfstar.operators.ranking import top, top_per_group, with_place
from halfstar.operators.skyline import skyline
from halfstar.sources.scratch import materialize

# Mean ratings based on fewer raters than this are too unreliable to rank.
MIN_RATERS = 10
ALL_TIME_TOP_N = 30


def movie_means(ratings: DataFrame) -> DataFrame:
    """Compute `n_ratings`, `n_raters` (distinct) and `mean_rating` for each rated movie."""
    return ratings.groupBy("movie_id").agg(
        *sql_columns(
            "count(1) AS n_ratings",
            "count(DISTINCT user_id) AS n_raters",
            "avg(rating) AS mean_rating",
        )
    )


def join_catalogue(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join `stats` to the catalogue, adding title, genres, release year and decade."""
    return with_release_year_and_decade(movies).join(stats, "movie_id")


def filter_by_min_raters(stats: DataFrame, min_raters: int = MIN_RATERS) -> DataFrame:
    """Keep movies with at least `min_raters` distinct raters."""
    return stats.filter(F.col("n_raters") >= min_raters)


def ranking_order() -> list[Column | str]:
    """Return the ranking sort keys: mean rating descending, then movie id ascending."""
    return [F.desc("mean_rating"), "movie_id"]


def rank_movies(stats: DataFrame, min_raters: int = MIN_RATERS) -> DataFrame:
    """Rank all movies that meet `min_raters`, adding the rank as `place`."""
    eligible = filter_by_min_raters(stats, min_raters).select(
        "movie_id", "n_raters", "mean_rating"
    )
    return with_place(eligible, ranking_order()).select(
        "movie_id", "place", "n_raters", "mean_rating"
    )


def top_movies_overall(
    stats: DataFrame, n: int = ALL_TIME_TOP_N, min_raters: int = MIN_RATERS
) -> DataFrame:
    """Return the top `n` movies that meet `min_raters`, given the output of `join_catalogue`."""
    return top(filter_by_min_raters(stats, min_raters), ranking_order(), n).select(
        "place", "movie_id", "title", "genres", "decade", "n_raters", "mean_rating"
    )


def top_movies_per_decade(
    stats: DataFrame, n: int = 1, min_raters: int = MIN_RATERS
) -> DataFrame:
    """Return the top `n` movies per decade that meet `min_raters` and have a release year."""
    eligible = filter_by_min_raters(stats, min_raters).filter("decade IS NOT NULL")
    top_movies = top_per_group(eligible, "decade", ranking_order(), n)
    return top(top_movies, ranking_order(), n * len(DECADES)).select(
        "decade", "movie_id", "title", "n_raters", "mean_rating"
    )


def top_movies_per_genre(
    stats: DataFrame, n: int = 1, min_raters: int = MIN_RATERS
) -> DataFrame:
    """Return the top `n` movies per genre that meet `min_raters`, labelled like 'Drama: <title>'."""
    exploded = explode_genres(
        filter_by_min_raters(stats, min_raters).withColumn("genre_mask", genre_mask())
    )
    top_movies = top_per_group(exploded, "genre", ranking_order(), n)
    label = F.concat(display_name(), F.lit(": "), "title").alias("label")
    return top(top_movies, [*ranking_order(), "genre"], n * len(GENRES)).select(
        "genre", "movie_id", "title", label, "n_raters", "mean_rating"
    )


def pareto_movies(
    ratings: DataFrame,
    movies: DataFrame,
    min_raters: int = MIN_RATERS,
    max_beaten_by: int = 0,
) -> DataFrame:
    """Return the Pareto front (`skyline`) by high mean, high rater count and low standard deviation.

    Only catalogue movies that meet `min_raters` are considered. The result holds the best movie for
    any weighting of the three, or the top n if `max_beaten_by` = n - 1. One rating has no stddev.
    """
    n_raters = F.expr("count(DISTINCT user_id) AS n_raters")
    totals = filter_by_min_raters(
        ratings.groupBy("movie_id").agg(*rating_aggregates(), n_raters), min_raters
    )
    stats = materialize(
        totals.join(movies, "movie_id", "left_semi")
        .withColumns(mean_and_stddev())
        .withColumn("spread", F.round("sd_rating", TIE_DECIMALS))
    )
    pareto_front = skyline(
        stats, ["mean_rating", "n_raters"], ["spread"], max_beaten_by
    )
    columns = "movie_id", "title", "n_raters", "mean_rating", "sd_rating", "n_beaten_by"
    return (
        pareto_front.join(movies, "movie_id").select(*columns).orderBy(*ranking_order())
    )
