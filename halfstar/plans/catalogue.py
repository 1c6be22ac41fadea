"""Queries on the movie catalogue and on ratings enriched with its attributes."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.genres import tag_flags
from halfstar.functions.titles import decade_flags
from halfstar.operators import catalogue
from halfstar.operators.skew import attach
from halfstar.sources.tables import (
    RATING_COLUMNS,
    read_movies,
    read_ratings,
    read_table,
)


def movie_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release year, decade and twenty genre flags for each movie."""
    movies = catalogue.with_release_year_and_decade(read_movies(spark, data_dir))
    return movies.withColumns(tag_flags()).drop("title", "genres")


def whole_tag_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each movie's genres by exact tag match, so 'Live-Action' does not match 'Action'."""
    flags = tag_flags(whole_tags=True)
    return read_movies(spark, data_dir).withColumns(flags).drop("title", "genres")


def movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the delimited genres into one row per movie and tag, preserving tag order."""
    return catalogue.explode_tags(read_movies(spark, data_dir))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's distinct tags in sorted order, which helps spot misspelled genres."""
    return catalogue.tag_vocabulary(read_movies(spark, data_dir))


def genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a movie-tag bridge table from catalogue tags, flagging exact vs. substring matches."""
    return catalogue.tag_bridge(read_movies(spark, data_dir))


def ratings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all stored ratings, including invalid ones, with rating date and movie attributes."""
    movies = catalogue.with_release_year_and_decade(read_movies(spark, data_dir))
    return catalogue.enrich_ratings(read_table(spark, data_dir, "ratings"), movies)


def decade_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie's release year and ten decade indicators to each rating, for regressions."""
    years = catalogue.movie_years(read_movies(spark, data_dir))
    ratings_with_year = attach(read_ratings(spark, data_dir), movie_id=years)
    return ratings_with_year.select(*RATING_COLUMNS, "release_year").withColumns(
        decade_flags()
    )
