"""Ingestion jobs for raw text files.

`rating_files` and `movie_files` each accept a file, a directory or a glob pattern. Results are
published under `output_dir`, which defaults to a scratch directory. A rerun publishes the same
tables as a new version.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import ingest
from halfstar.operators.merge import merge_movies
from halfstar.operators.reshape import union_tables
from halfstar.operators.splits import check_same_size
from halfstar.session import run_concurrently
from halfstar.sources.delimited import read_lines
from halfstar.sources.store import Version, get_job_folder, get_job_store
from halfstar.sources.tables import read_movies
from halfstar.streaming.file_load import load_new_rating_files


def write_ratings(version: Version, rating_files: str) -> DataFrame:
    """Write `rating_lines`, partitioned into ratings and quarantine, and return the ratings."""
    lines = ingest.classify_rating_lines(read_lines(version.spark, rating_files))
    return ingest.loaded_ratings(
        version.write("rating_lines", lines, partition_by="status")
    )


def write_movies(version: Version, movie_files: str) -> DataFrame:
    """Write `movies` and `rejected_movie_lines`, and return `movies`."""
    accepted, rejected = ingest.classify_movie_lines(
        read_lines(version.spark, movie_files)
    )
    version.write_all({"movies": accepted, "rejected_movie_lines": rejected})
    return version.read("movies")


def ingest_ratings(
    spark: SparkSession, rating_files: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines as typed ratings with a rating date, and quarantine invalid lines."""
    with get_job_store(spark, output_dir, "ingested_ratings").new_version() as version:
        return write_ratings(version, rating_files)


def ingest_movies(
    spark: SparkSession, movie_files: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalogue files as one row per movie, with release year and decade."""
    with get_job_store(spark, output_dir, "ingested_movies").new_version() as version:
        return write_movies(version, movie_files)


def rejected_lines(
    spark: SparkSession,
    rating_files: str,
    movie_files: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine invalid lines with their rejection reason, and write counts per file and reason."""
    rejected_ratings = ingest.rejected_ratings(
        ingest.classify_rating_lines(read_lines(spark, rating_files))
    )
    _, rejected_movies = ingest.classify_movie_lines(read_lines(spark, movie_files))
    rejected = union_tables(
        rejected_ratings.selectExpr("'rating' AS kind", "*"),
        rejected_movies.selectExpr("'movie' AS kind", "*"),
    )
    with get_job_store(spark, output_dir, "quarantine").new_version() as version:
        quarantined = version.write("lines", rejected)
        counts = quarantined.groupBy("kind", "file_name", "reason").agg(
            F.count("*").alias("n_lines")
        )
        version.write("counts", counts)
    return quarantined


def build_analysis_table(
    spark: SparkSession,
    rating_files: str,
    movie_files: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Store every delivered rating with its date, title, year, decade and genre flags."""
    with get_job_store(spark, output_dir, "analysis_table").new_version() as version:
        ratings, movies = run_concurrently(
            spark,
            partial(write_ratings, version, rating_files),
            partial(write_movies, version, movie_files),
        )
        analysis = version.write("analysis", ingest.analysis_table(ratings, movies))
        check_same_size(analysis, ratings)
    return analysis


def resume_rating_load(
    spark: SparkSession, rating_files: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load rating files added since the last run and return a cumulative summary."""
    job_dir = get_job_folder(spark, output_dir, "rating_load")
    return ingest.load_summary(load_new_rating_files(spark, rating_files, job_dir))


def merge_catalogue(
    spark: SparkSession, data_dir: str, movie_files: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert updated catalogue files into the stored catalogue and report the changes.

    The first run initializes the stored catalogue from the `movies` table.
    """
    store = get_job_store(spark, output_dir, "catalogue")
    if store.latest() is None:
        store.publish("catalogue", read_movies(spark, data_dir))
    existing = store.current().read("catalogue")
    with store.new_version() as version:
        return version.write(
            "catalogue", merge_movies(existing, write_movies(version, movie_files))
        )
