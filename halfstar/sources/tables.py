"""Readers for the rating service's Parquet tables, with explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.scale import is_valid_rating

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
USER_MOVIE_KEY = ["user_id", "movie_id"]

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint,"
        " received_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ratings (those on the half-star scale) without deduplicating them."""
    return read_table(spark, data_dir, "ratings").where(is_valid_rating())


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue, which has one row per movie."""
    return read_table(spark, data_dir, "movies")


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of coefficients or scores, embedded in the query plan.

    Using Arrow gives Spark the table's size and avoids starting Python workers.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
