"""Descriptive statistics of ratings by subset, release year, decade, genre and month.

Ratings are pre-aggregated per movie before being joined to the catalogue. Only the distinct rater
count needs individual ratings. For that, genres or decades are encoded as a bitmask and ORed per
user, which avoids exploding ratings by genre and shuffles one row per user.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.clock import epoch_day, utc_date
from halfstar.functions.genres import GENRES, flag_column_name
from halfstar.functions.measures import (
    sql_columns,
    mean_and_stddev,
    rating_aggregates,
    sum_columns,
)
from halfstar.functions.scale import bin_centre
from halfstar.functions.titles import DECADES, decade, decade_index
from halfstar.operators.catalogue import movie_features, movie_years, explode_genres
from halfstar.operators.reshape import union_tables
from halfstar.operators.skew import attach
from halfstar.sources.tables import create_local_table

TOTALS = ("n_ratings", "rating_sum", "square_sum", "day_sum")
SUMMARY_COLUMNS = (
    "n_movies",
    "n_raters",
    "raters_per_movie",
    "mean_rating",
    "sd_rating",
)

# Decimal places for means and standard deviations in display summaries.
SUMMARY_DECIMALS = 3

# The trend at a release year is fitted to the years less than this many years away.
TREND_BANDWIDTH = 15


def movie_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the `TOTALS` by movie and any additional grouping keys."""
    return ratings.groupBy("movie_id", *keys).agg(
        *rating_aggregates(), F.sum(epoch_day()).alias("day_sum")
    )


def statistics_by_label(rated_movies: DataFrame, raters: DataFrame) -> DataFrame:
    """Compute counts, mean, standard deviation, mean day and mean release year per `label`.

    `rated_movies` has a row per label and movie, with its `TOTALS` and `release_year`. `raters` has
    a row per label and `user_id`. The null label is included. The mean release year is taken over
    the ratings with a non-null year.
    """
    n_with_year = "sum(n_ratings) FILTER (WHERE release_year IS NOT NULL)"
    mean_year = f"int(bround(sum(release_year * n_ratings) / {n_with_year})) AS mean_release_year"
    return _with_derived_statistics(
        _aggregate_by_label(rated_movies, raters, F.expr(mean_year))
    )


def statistics_by_decade(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `statistics_by_label` by release decade; ratings without one get a null label."""
    years = movie_years(movies)
    rated_movies = movie_totals(ratings).join(years, "movie_id", "left")
    unknown_index = len(DECADES)
    raters = (
        attach(ratings, movie_id=years.select("movie_id", decade_index().alias("era")))
        .groupBy("user_id")
        .agg(F.expr(f"bit_or(shiftleft(1, coalesce(era, {unknown_index}))) AS mask"))
        .selectExpr("*", f"explode(sequence(0, {unknown_index})) AS era")
        .filter("bit_get(mask, era) = 1")
        .selectExpr("user_id", f"get(array{DECADES}, era) AS label")
    )
    return statistics_by_label(rated_movies.withColumn("label", decade()), raters)


def statistics_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `statistics_by_label` by genre; a rating counts under each genre of its movie."""
    features = movie_features(movies)
    rated_movies = movie_totals(ratings).join(features, "movie_id")
    raters = (
        attach(ratings, movie_id=features)
        .groupBy("user_id")
        .agg(F.expr("bit_or(genre_mask) AS genre_mask"))
    )
    return statistics_by_label(
        explode_genres(rated_movies, "label"), explode_genres(raters, "label")
    )


def subset_movies_and_raters(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `TOTALS` per `subset` and movie, and the distinct users of each `subset`."""
    return movie_totals(split, "subset"), split.select("subset", "user_id").distinct()


def statistics_by_subset(rated_movies: DataFrame, raters: DataFrame) -> DataFrame:
    """Compute 'full', 'working' and 'holdout' statistics from `subset_movies_and_raters`.

    Requires a guarded split, where every hold-out user and movie is also in the working set. The
    full set then has the same distinct counts as the working set and needs no separate pass.
    """
    subset_totals = _aggregate_by_label(
        *(df.withColumnRenamed("subset", "label") for df in (rated_movies, raters))
    )
    return _with_derived_statistics(
        subset_totals.withColumn("label", F.expr("explode(array('full', label))"))
        .groupBy("label")
        .agg(
            *sum_columns(*TOTALS),
            *sql_columns("max(n_movies) AS n_movies", "max(n_raters) AS n_raters"),
        )
    )


def _aggregate_by_label(
    rated_movies: DataFrame, distinct_raters: DataFrame, *extra_aggs: Column
) -> DataFrame:
    counts = sql_columns("count(movie_id) AS n_movies", "count(user_id) AS n_raters")
    return (
        union_tables(rated_movies, distinct_raters)
        .groupBy("label")
        .agg(*counts, *sum_columns(*TOTALS), *extra_aggs)
    )


def _with_derived_statistics(totals: DataFrame) -> DataFrame:
    floored_mean_day = "(day_sum - pmod(day_sum, n_ratings)) div n_ratings"
    return totals.withColumns(
        {
            **mean_and_stddev(),
            "raters_per_movie": F.expr("bigint(bround(n_raters / n_movies))"),
            "mean_day": F.expr("day_sum / n_ratings"),
            "mean_date": F.expr(f"date_from_unix_date(int({floored_mean_day}))"),
        }
    )


def format_summary(
    statistics: DataFrame, label_alias: str, time: str = "mean_date"
) -> DataFrame:
    """Format for display: alias the label and round mean and standard deviation half to even."""
    rounded = {c: F.bround(c, SUMMARY_DECIMALS) for c in ("mean_rating", "sd_rating")}
    return statistics.withColumns(rounded).selectExpr(
        f"label AS {label_alias}", *SUMMARY_COLUMNS, time
    )


def balance_table(rated_movies: DataFrame, raters: DataFrame) -> DataFrame:
    """Transpose `statistics_by_subset` to one row per statistic and one column per subset."""
    names = (*SUMMARY_COLUMNS, "mean_day")
    values = f"array({', '.join(f'double({name})' for name in names)})"
    subsets = ("full", "working", "holdout")
    return (
        format_summary(
            statistics_by_subset(rated_movies, raters), "subset", time="mean_day"
        )
        .selectExpr(
            *(
                f"max({values}) FILTER (WHERE subset = '{s}') AS {s}_set"
                for s in subsets
            )
        )
        .selectExpr(f"posexplode(array{names}) AS (i, statistic)", "*")
        .selectExpr("statistic", *(f"{s}_set[i] AS {s}_set" for s in subsets))
    )


def rating_shares(split: DataFrame) -> DataFrame:
    """Return `n_ratings` and their `share` of the subset, per subset and rating value."""
    counts = split.groupBy("subset", "rating").agg(F.count("*").alias("n_ratings"))
    subset_size = F.sum("n_ratings").over(Window.partitionBy("subset"))
    return counts.withColumn("share", F.col("n_ratings") / subset_size)


def means_by(ratings: DataFrame, key: str) -> DataFrame:
    """Return `n_ratings` and `mean_rating` grouped by `key`."""
    return ratings.groupBy(key).agg(
        *sql_columns("count(1) AS n_ratings", "avg(rating) AS mean_rating")
    )


def mean_histogram(
    means: DataFrame, count_alias: str, bin_width: float = 0.25
) -> DataFrame:
    """Count the rows in each `mean_rating` bin, in a column named `count_alias`."""
    centre = bin_centre("mean_rating", bin_width).alias("bin_centre")
    return means.groupBy(centre).agg(F.count("*").alias(count_alias))


def year_means(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `n_ratings` and `mean_rating` per `release_year`; unknown years group under null."""
    return year_means_from_totals(
        movie_totals(ratings).join(movie_years(movies), "movie_id", "left")
    )


def year_means_from_totals(rated_movies: DataFrame) -> DataFrame:
    """Compute `year_means` from the `TOTALS` and `release_year` of each movie."""
    mean = F.expr("sum(rating_sum) / sum(n_ratings) AS mean_rating")
    return rated_movies.groupBy("release_year").agg(*sum_columns("n_ratings"), mean)


def year_trend(means: DataFrame, reach: int = TREND_BANDWIDTH) -> DataFrame:
    """Return the `year_means` rows with a known year, adding a local linear regression `trend`.

    The line for a year is fitted to the ratings of the years less than `reach` away, with tricube
    weights. A year without such neighbours keeps its own mean.
    """
    weight = f"n_ratings * pow(1 - pow(abs(gap) / {reach}, 3), 3) AS w"
    fitted_value = "(wxx * wy - wx * wxy) / (w * wxx - wx * wx)"
    return (
        means.filter("release_year IS NOT NULL")
        .selectExpr("*", f"explode(sequence({1 - reach}, {reach - 1})) AS gap")
        .selectExpr("*", weight)
        .groupBy(F.expr("release_year - gap AS release_year"))
        .agg(
            *sql_columns(
                "max(n_ratings) FILTER (WHERE gap = 0) AS n_ratings",
                "max(mean_rating) FILTER (WHERE gap = 0) AS mean_rating",
                "sum(w) AS w",
                "sum(w * gap) AS wx",
                "sum(w * gap * gap) AS wxx",
                "sum(w * mean_rating) AS wy",
                "sum(w * gap * mean_rating) AS wxy",
            )
        )
        .filter("n_ratings IS NOT NULL")
        .selectExpr(
            *means.columns, f"if(wxx > 0, {fitted_value}, mean_rating) AS trend"
        )
    )


def genre_profiles(ratings: DataFrame, movies: DataFrame, key: str) -> DataFrame:
    """Return `means_by` with a flag per genre: 1 if any of the key's ratings has it, else 0."""
    genre_flags = (
        f"int(bit_get(genre_mask, {bit})) AS {flag_column_name(genre)}"
        for bit, genre in enumerate(GENRES)
    )
    return (
        attach(ratings, movie_id=movie_features(movies).drop("release_year"))
        .groupBy(key)
        .agg(
            *rating_aggregates(),
            F.expr("coalesce(bit_or(genre_mask), 0) AS genre_mask"),
        )
        .selectExpr(
            key, "n_ratings", "rating_sum / n_ratings AS mean_rating", *genre_flags
        )
    )


def reach_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `n_movies` and `n_users` for every standard genre, with 0 for unrated genres."""
    genre_counts = statistics_by_genre(ratings, movies).selectExpr(
        "label AS genre", "n_movies", "n_raters AS n_users"
    )
    zeros = create_local_table(
        ratings.sparkSession, [(genre, 0, 0) for genre in GENRES], genre_counts.schema
    )
    return (
        genre_counts.union(zeros)
        .groupBy("genre")
        .agg(*sum_columns("n_movies", "n_users"))
    )


def monthly_activity(ratings: DataFrame) -> DataFrame:
    """Return monthly counts of ratings, raters, movies and new raters, and the mean rating."""
    month = F.trunc(utc_date(), "month").alias("month_start")
    rated_movies = ratings.groupBy(month, "movie_id").agg(*rating_aggregates())
    raters = ratings.select(month, "user_id").distinct()
    new_raters = (
        ratings.groupBy("user_id")
        .agg(F.expr("min(rated_at) AS rated_at"))
        .select(month, F.expr("user_id AS newcomer"))
    )
    return (
        union_tables(rated_movies, raters, new_raters)
        .groupBy("month_start")
        .agg(
            *sql_columns(
                "sum(n_ratings) AS n_ratings",
                "count(user_id) AS n_raters",
                "count(movie_id) AS n_movies",
                "count(newcomer) AS n_new_raters",
                "sum(rating_sum) / sum(n_ratings) AS mean_rating",
            )
        )
    )
