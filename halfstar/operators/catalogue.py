"""Movie attributes and tags, derived once per movie before any join to ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.clock import utc_date
from halfstar.functions.genres import GENRES, genre_mask, tags
from halfstar.functions.titles import decade, release_year
from halfstar.operators.ranking import with_place
from halfstar.operators.skew import attach
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize

PREFIX_LENGTHS = (1, 2, 4, 8, 16)


def with_release_year_and_decade(movies: DataFrame) -> DataFrame:
    """Add `release_year` and `decade`; both are null if the title has no year."""
    return movies.withColumn("release_year", release_year()).withColumn(
        "decade", decade()
    )


def movie_years(movies: DataFrame) -> DataFrame:
    """Return `movie_id` and `release_year` for each movie."""
    return movies.select("movie_id", release_year().alias("release_year"))


def movie_features(movies: DataFrame) -> DataFrame:
    """Return the columns statistics and models use: `movie_id`, `release_year` and `genre_mask`."""
    return movies.select(
        "movie_id",
        release_year().alias("release_year"),
        genre_mask().alias("genre_mask"),
    )


def explode_genres(df: DataFrame, output_col: str = "genre") -> DataFrame:
    """Explode each row into one row per genre in its `genre_mask`, dropping rows with no genre."""
    return (
        df.selectExpr("*", f"posexplode(array{GENRES}) AS (genre_bit, {output_col})")
        .filter("bit_get(genre_mask, genre_bit) = 1")
        .drop("genre_bit")
    )


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `rating_date` and the movie columns (null for unknown movies) to each rating."""
    dated_ratings = ratings.withColumn("rating_date", utc_date())
    movie_columns = [name for name in movies.columns if name != "movie_id"]
    return attach(dated_ratings, movie_id=movies).select(
        *dated_ratings.columns, *movie_columns
    )


def explode_tags(movies: DataFrame) -> DataFrame:
    """Return one row per raw tag, with `movie_id`, 1-based `position` and `tag`."""
    exploded = movies.select("movie_id", F.posexplode(tags()).alias("position", "tag"))
    return exploded.selectExpr("movie_id", "position + 1 AS position", "tag")


def tag_vocabulary(movies: DataFrame) -> DataFrame:
    """Return each distinct `tag` with `n_uses` and its rank (`place`) in code point order."""
    tag_counts = explode_tags(movies).groupBy("tag").agg(F.count("*").alias("n_uses"))
    return with_place(tag_counts, ["tag"]).withColumn(
        "place", F.col("place").cast("int")
    )


def tag_bridge(movies: DataFrame) -> DataFrame:
    """Build a bridge table with one row per movie and vocabulary `tag` found in its tag string.

    `whole_tag` flags exact matches. Tags never contain the pipe delimiter, so a match cannot span
    tokens. Substring matches are computed once on the vocabulary, then joined to each movie's
    tokens.
    """
    tokens = explode_tags(movies).selectExpr("movie_id", "tag AS piece")
    substring_matches = materialize(
        _find_substring_tags(tokens.select("piece").distinct())
    )
    return (
        attach(tokens, "inner", piece=substring_matches)
        .groupBy("movie_id", "tag")
        .agg(F.expr("bool_or(tag = piece) AS whole_tag"))
    )


def _find_substring_tags(tokens: DataFrame) -> DataFrame:
    """Pair each token (`piece`) with every vocabulary `tag` that it contains as a substring.

    Comparing all pairs of tags is quadratic in the size of a free-text vocabulary. Instead, each
    tag is indexed by its longest prefix of 1, 2, 4, 8 or 16 bytes. At each offset in a token, the
    index gives the lengths of the tags whose prefix starts there, and only substrings of those
    lengths are extracted and compared in full. Offsets are shuffled without the token text.
    """
    vocabulary = materialize(
        tokens.selectExpr(
            "piece", "binary(piece) AS bytes", "monotonically_increasing_id() AS id"
        )
    )
    prefix_sizes = f"array{PREFIX_LENGTHS}"
    prefix_expr = (
        f"substr(bytes, 1, array_max(filter({prefix_sizes}, n -> n <= length(bytes))))"
    )
    lengths_by_prefix = vocabulary.groupBy(
        F.expr(f"xxhash64({prefix_expr}) AS lead")
    ).agg(F.expr("collect_set(length(bytes)) AS lengths"))
    offsets = (
        vocabulary.repartition(get_shuffle_partitions(tokens.sparkSession), "id")
        .selectExpr("id", "bytes", "explode(sequence(1, length(bytes))) AS start")
        .selectExpr(
            "id", "start", f"substr(bytes, start, {PREFIX_LENGTHS[-1]}) AS ahead"
        )
        .selectExpr("*", f"explode({prefix_sizes}) AS size")
        .filter("size <= length(ahead)")
        .selectExpr(
            "id AS piece_id", "start", "xxhash64(substr(ahead, 1, size)) AS lead"
        )
    )
    prefix_matches = (
        attach(offsets, "inner", lead=materialize(lengths_by_prefix))
        .groupBy(F.col("piece_id").alias("id"))
        .agg(F.expr("collect_list((start, lengths)) AS sightings"))
    )
    return (
        vocabulary.join(prefix_matches, "id")
        .selectExpr("id AS piece_id", "bytes", "inline(sightings)")
        .selectExpr("*", "explode(lengths) AS size")
        .filter("start + size - 1 <= length(bytes)")
        .selectExpr("piece_id", "string(substr(bytes, start, size)) AS tag")
        .distinct()
        .join(vocabulary.selectExpr("piece AS tag"), "tag", "left_semi")
        .join(vocabulary.selectExpr("id AS piece_id", "piece"), "piece_id")
        .select("piece", "tag")
    )
