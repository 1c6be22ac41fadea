"""Per-movie statistics and top-rated movie rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.measures import TIE_DECIMALS, number
from halfstar.models.effects import DEFAULT_PENALTY, MovieTotals
from halfstar.operators import toplists
from halfstar.operators.ranking import top
from halfstar.operators.toplists import ALL_TIME_TOP_N, MIN_RATERS
from halfstar.sources.tables import read_movies, read_ratings


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating, rater count and catalogue attributes of each rated movie."""
    means = toplists.movie_means(read_ratings(spark, data_dir))
    return toplists.join_catalogue(means, read_movies(spark, data_dir))


def movie_ranking(
    spark: SparkSession, data_dir: str, min_raters: int = MIN_RATERS
) -> DataFrame:
    """Rank movies with at least `min_raters` raters by mean rating."""
    return toplists.rank_movies(movie_stats(spark, data_dir), min_raters)


def top_movies(
    spark: SparkSession,
    data_dir: str,
    n: int = ALL_TIME_TOP_N,
    min_raters: int = MIN_RATERS,
) -> DataFrame:
    """Return the `n` top-rated movies of all time with at least `min_raters` raters."""
    return toplists.top_movies_overall(movie_stats(spark, data_dir), n, min_raters)


def top_movie_per_decade(
    spark: SparkSession, data_dir: str, min_raters: int = MIN_RATERS
) -> DataFrame:
    """Return each release decade's top-rated movie with at least `min_raters` raters."""
    return toplists.top_movies_per_decade(
        movie_stats(spark, data_dir), min_raters=min_raters
    )


def top_movie_per_genre(
    spark: SparkSession, data_dir: str, min_raters: int = MIN_RATERS
) -> DataFrame:
    """Return each genre's top-rated movie with at least `min_raters` raters, with a display label."""
    return toplists.top_movies_per_genre(
        movie_stats(spark, data_dir), min_raters=min_raters
    )


def top_movies_regularized(
    spark: SparkSession,
    data_dir: str,
    n: int = ALL_TIME_TOP_N,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return the top `n` movies, using shrinkage to the global mean instead of a rater minimum."""
    totals = MovieTotals.of(read_ratings(spark, data_dir))
    scored_movies = (
        totals.with_effect(penalty)
        .withColumn("score", number(totals.mean) + F.col("movie_effect"))
        .join(read_movies(spark, data_dir), "movie_id")
    )
    return top(
        scored_movies, [F.round("score", TIE_DECIMALS).desc(), "movie_id"], n
    ).selectExpr(
        "place",
        "movie_id",
        "title",
        "movie_support AS n_ratings",
        "mean_rating",
        "score",
    )


def unbeaten_movies(
    spark: SparkSession,
    data_dir: str,
    min_raters: int = MIN_RATERS,
    max_beaten_by: int = 0,
) -> DataFrame:
    """Return the movies on the Pareto frontier of mean rating, rater count and low variance."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return toplists.pareto_movies(ratings, movies, min_raters, max_beaten_by)
