"""Split raw input lines into valid records and a quarantine. Malformed lines never fail a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import tag_flags
from halfstar.functions.measures import sql_columns
from halfstar.operators.catalogue import enrich_ratings, with_release_year_and_decade
from halfstar.operators.skew import attach
from halfstar.sources.delimited import parse_movie_lines, parse_rating_lines
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_COLUMNS

QUARANTINE_COLUMNS = ("file_name", "line", "reason")


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and set `status` to 'loaded' (with its fields) or 'rejected' (with its text).

    Writing the result partitioned by `status` produces the ratings table and its quarantine in one
    pass over the files. Streaming DataFrames are supported.
    """
    return parse_rating_lines(lines).withColumns(
        {
            "line": F.expr("if(reason IS NULL, NULL, line)"),
            "status": F.expr("if(reason IS NULL, 'loaded', 'rejected')"),
        }
    )


def loaded_ratings(classified_lines: DataFrame) -> DataFrame:
    """Return the typed ratings, with `rating_date`, from the output of `classify_rating_lines`."""
    return classified_lines.filter("status = 'loaded'").select(
        *RATING_COLUMNS, "rating_date"
    )


def rejected_ratings(classified_lines: DataFrame) -> DataFrame:
    """Return the quarantined lines from the output of `classify_rating_lines`."""
    return classified_lines.filter("status = 'rejected'").select(*QUARANTINE_COLUMNS)


def load_summary(classified_lines: DataFrame) -> DataFrame:
    """Return `n_loaded`, `n_rejected` and `rating_sum` per file, to reconcile with the source."""
    return classified_lines.groupBy("file_name").agg(
        *sql_columns(
            "count_if(status = 'loaded') AS n_loaded",
            "count_if(status = 'rejected') AS n_rejected",
            "coalesce(sum(rating), 0) AS rating_sum",
        )
    )


def classify_movie_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted movies, with release year and decade, and the quarantined lines.

    Identical records are deduplicated. If records with the same id differ, the correct one cannot
    be determined, so all lines for that id are rejected as a 'conflict'. Comparing the min and max
    record per id detects conflicts without collecting its lines.
    """
    parsed = parse_movie_lines(lines)
    deduplicated = materialize(
        parsed.filter("reason IS NULL")
        .groupBy("movie_id")
        .agg(
            *sql_columns("min((title, genres)) AS low", "max((title, genres)) AS high")
        )
        .selectExpr("movie_id", "low.title", "low.genres", "low != high AS disputed")
    )
    conflicts = deduplicated.filter("disputed").select("movie_id", "disputed")
    rejected = (
        attach(parsed, movie_id=conflicts)
        .withColumn("reason", F.expr("if(disputed, 'conflict', reason)"))
        .filter("reason IS NOT NULL")
    )
    accepted = deduplicated.filter("NOT disputed").drop("disputed")
    return with_release_year_and_decade(accepted), rejected.select(*QUARANTINE_COLUMNS)


def analysis_table(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build the wide table of ratings with their date, movie columns and twenty genre flags."""
    return enrich_ratings(ratings, movies.withColumns(tag_flags()))
