"""Read and parse delimited text files: `user::movie::rating::seconds` and `movie::title::genres`.

Fields are not quoted or escaped. Files are read as whole lines and split here, because a CSV
reader would silently drop blank lines and extra fields, and every line has to be accounted for.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.clock import utc_date

SEPARATOR = "::"

# The partition folder prefix of a multipart file, and Spark's placeholder for an empty value.
FILE_PARTITION_PREFIX = "file_name="
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Accepted formats for the numeric fields. Spaces around a field are ignored.
ID_PATTERN = r"[0-9]{1,18}"
RATING_PATTERN = r"0*([1-5](\.0+)?|[0-4]\.50*)"
SECONDS_PATTERN = r"-?[0-9]{1,10}"


def read_lines(
    spark: SparkSession,
    path: str,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Read the text files at a path, folder or glob pattern into `file_name` and `line` columns.

    Folders are read recursively and may mix plain and compressed files. A file too large for one
    writer may be delivered in parts, in a partition folder `file_name=<name>`. As usual in Spark,
    files whose names start with a dot or an underscore are ignored.

    Pass `spark.readStream` as the reader to stream files as they arrive.
    """
    folder = F.expr(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    # Decode twice: Spark reports the path as a URI, and its writers also escape partition values.
    partition_value = _percent_decode(
        _percent_decode(F.substr(folder, F.lit(len(FILE_PARTITION_PREFIX) + 1)))
    )
    file_name = (
        F.when(
            ~folder.startswith(FILE_PARTITION_PREFIX),
            _percent_decode(F.col("_metadata.file_name")),
        )
        .when(folder == FILE_PARTITION_PREFIX + HIVE_DEFAULT_PARTITION, "")
        .otherwise(partition_value)
    )
    lines = (
        (reader or spark.read)
        .schema("line string")
        .text(path, recursiveFileLookup=True)
    )
    return lines.select(file_name.alias("file_name"), "line")


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving literal plus signs."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash file metadata to detect added, removed or rewritten files without reading them."""
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    n_files, digest = listing.selectExpr(
        "count(1)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{n_files} files {digest}"


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed columns; for invalid ones, `reason` is the first failed rule."""
    reason = (
        F.when(F.size("fields") != 4, "fields")
        .when(
            _is_malformed_field(0, ID_PATTERN) | _is_malformed_field(1, ID_PATTERN),
            "id",
        )
        .when(_is_malformed_field(2, RATING_PATTERN), "rating")
        .when(_is_malformed_field(3, SECONDS_PATTERN), "time")
    )
    types = {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "bigint",
    }
    return _parse_lines(lines, reason, types).withColumn("rating_date", utc_date())


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into `movie_id` and raw `title` and `genres`; set `reason` on the rest."""
    reason = F.when(F.size("fields") != 3, "fields").when(
        _is_malformed_field(0, ID_PATTERN), "id"
    )
    return _parse_lines(
        lines, reason, {"movie_id": "bigint", "title": "string", "genres": "string"}
    )


def _is_malformed_field(position: int, pattern: str) -> Column:
    return ~F.get("fields", position).rlike(rf"\A *{pattern} *\z")


def _parse_lines(lines: DataFrame, reason: Column, types: dict[str, str]) -> DataFrame:
    validated = lines.withColumn("fields", F.split("line", SEPARATOR)).withColumn(
        "reason", reason
    )
    cast_exprs = (
        f"if(reason IS NULL, CAST(fields[{position}] AS {data_type}), NULL) AS {name}"
        for position, (name, data_type) in enumerate(types.items())
    )
    return validated.selectExpr("file_name", "line", "reason", *cast_exprs)
