"""Approximate aggregations using sketches whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.clock import utc_date
from halfstar.functions.genres import GENRES
from halfstar.functions.measures import sql_columns, sum_columns
from halfstar.functions.titles import DECADES, decade_index
from halfstar.operators.catalogue import movie_features
from halfstar.operators.frequent import approx_frequent_counts, with_merge_bucket
from halfstar.operators.reshape import union_tables
from halfstar.operators.skew import attach
from halfstar.sources.tables import create_local_table

# HyperLogLog sketches of 2^14 registers: 8 KiB each, with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def audience_by_genre_and_decade(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings, raters and movies per `genre` and `decade`, with an 'all' rollup for each.

    Distinct raters are estimated by grouping on decade with one sketch per genre, which avoids
    exploding the ratings. The 'all' decade is the union of those sketches. Rating and movie counts
    are exact, because deriving them from per-movie totals is cheaper than sketching.
    """
    genres = (*GENRES, "all")
    features = movie_features(movies).select(
        "movie_id", "genre_mask", decade_index().alias("era")
    )
    mask_with_all = F.expr(f"coalesce(genre_mask, 0) | {1 << len(GENRES)}")
    sketches_sql = ", ".join(
        f"hll_sketch_agg(user_id, {SKETCH_BITS}) FILTER (WHERE genre_mask & {1 << bit} != 0)"
        for bit in range(len(genres))
    )
    rater_sketches = (
        with_merge_bucket(attach(ratings, movie_id=features))
        .withColumn("genre_mask", mask_with_all)
        .groupBy("era", "lane")
        .agg(F.expr(f"array({sketches_sql}) AS sketches"))
        .selectExpr("era", "posexplode(sketches) AS (genre_bit, raters)")
    )
    rated_movies = (
        ratings.groupBy("movie_id")
        .agg(F.count("*").alias("n_ratings"))
        .join(features, "movie_id", "left")
        .withColumn("genre_bit", F.expr(f"explode(sequence(0, {len(GENRES)}))"))
        .filter(F.bit_get(mask_with_all, "genre_bit") == 1)
    )
    decades_sql = f"array_compact(array('all', get(array{DECADES}, era)))"
    return (
        union_tables(rater_sketches, rated_movies)
        .selectExpr(
            "*",
            f"array{genres}[genre_bit] AS genre",
            f"explode({decades_sql}) AS decade",
        )
        .groupBy("genre", "decade")
        .agg(
            *sum_columns("n_ratings"),
            *sql_columns(
                "hll_sketch_estimate(hll_union_agg(raters)) AS approx_raters",
                "count(movie_id) AS approx_movies",
            ),
        )
        .filter("n_ratings > 0")
    )


def monthly_sketches(ratings: DataFrame) -> DataFrame:
    """Return `n_ratings` and a mergeable HLL sketch of users, `raters`, per `month_start`."""
    sketch_sql = f"hll_sketch_agg(user_id, {SKETCH_BITS}) AS raters"
    return (
        with_merge_bucket(ratings)
        .groupBy(F.trunc(utc_date(), "month").alias("month_start"), "lane")
        .agg(*sql_columns("count(1) AS n_ratings", sketch_sql))
        .groupBy("month_start")
        .agg(*sum_columns("n_ratings"), F.expr("hll_union_agg(raters) AS raters"))
    )


def raters_over_time(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct raters.

    The window processes only one sketch per calendar month, regardless of the number of ratings.
    """

    def build_rolling_raters_sql(lookback: str) -> str:
        frame = f"ORDER BY year(month_start) * 12 + month(month_start) RANGE {lookback} PRECEDING"
        return f"hll_sketch_estimate(hll_union_agg(raters) OVER ({frame}))"

    return sketches.selectExpr(
        "month_start",
        "n_ratings",
        "hll_sketch_estimate(raters) AS month_raters",
        f"{build_rolling_raters_sql('11')} AS year_raters",
        f"{build_rolling_raters_sql('UNBOUNDED')} AS total_raters",
    )


def approx_mean_percentiles(means: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return an `estimate` of each percentile `pct` of `mean_rating`, along with `n_means`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("mean_rating", probabilities, QUANTILE_ACCURACY)
    return (
        means.agg(estimates.alias("estimates"), F.count("*").alias("n_means"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("i", "pct"))
        .selectExpr("pct", "n_means", "estimates[i] AS estimate")
    )


def most_rated(ratings: DataFrame, share: float) -> DataFrame:
    """Find movies with more than `share` of all ratings, in one pass without shuffling rows.

    Estimated frequencies are accurate to within `share / 4`. A threshold of `0.75 * share`
    therefore includes every qualifying movie and none with a true frequency below `share / 2`.
    """
    n_total, [counts] = approx_frequent_counts(ratings, ["movie_id"], error=share / 4)
    rows = [
        (movie_id, n, n_total)
        for movie_id, n in counts.most_common()
        if n > 0.75 * share * n_total
    ]
    schema = "movie_id bigint, approx_ratings bigint, n_total bigint"
    return create_local_table(ratings.sparkSession, rows, schema)
