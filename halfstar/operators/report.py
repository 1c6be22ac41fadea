"""Build the tables of the exploratory report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import NO_GENRES
from halfstar.functions.measures import sql_columns, mean_and_stddev, sum_columns
from halfstar.functions.titles import decade
from halfstar.operators import describe, toplists
from halfstar.operators.catalogue import (
    movie_features,
    explode_genres,
    tag_bridge,
    with_release_year_and_decade,
)
from halfstar.operators.ranking import top_per_group, with_place
from halfstar.operators.reshape import union_tables
from halfstar.operators.skew import attach
from halfstar.session import run_concurrently, spread
from halfstar.sources.scratch import materialize


def build_report_tables(
    split_ratings: DataFrame, movies: DataFrame
) -> dict[str, DataFrame]:
    """Build the report tables, keyed by name, from a guarded 'working'/'holdout' split.

    Two tables compare the subsets, and the others describe only the working set. All except the
    rating histogram derive from a per-movie and a per-user summary, each computed once.
    """
    features = movie_features(movies)
    summaries = run_concurrently(
        split_ratings.sparkSession,
        lambda: materialize(_movie_summary(split_ratings, features)),
        lambda: materialize(_user_summary(split_ratings, features)),
    )
    rated_movies, users = (
        summary.filter("subset = 'working'") for summary in summaries
    )
    movie_means = rated_movies.select("movie_id", "n_raters", "mean_rating")
    movie_stats = toplists.join_catalogue(movie_means, movies)
    return {
        "statistics": _section_statistics(rated_movies, users),
        "split_balance": describe.balance_table(*summaries),
        "rating_histogram": describe.rating_shares(split_ratings),
        "movie_mean_histogram": describe.mean_histogram(rated_movies, "n_movies"),
        "user_mean_histogram": describe.mean_histogram(users, "n_users"),
        "release_year_trend": describe.year_trend(
            describe.year_means_from_totals(rated_movies)
        ),
        "top_movies": toplists.top_movies_overall(movie_stats),
        "top_movie_per_decade": toplists.top_movies_per_decade(movie_stats),
        "top_movie_per_genre": toplists.top_movies_per_genre(movie_stats),
    }


def tag_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the statistics, rank and top movie for each catalogue tag that has ratings.

    Tags may have any cardinality. Only the distinct rater count needs individual ratings, and
    those rows carry a numeric surrogate key instead of the tag text.
    """
    spark = ratings.sparkSession
    per_rater = describe.movie_totals(spread(ratings, "movie_id", "user_id"), "user_id")
    per_movie = per_rater.groupBy("movie_id").agg(
        *sum_columns(*describe.TOTALS), F.count("*").alias("n_raters")
    )
    movie_stats = (
        with_release_year_and_decade(movies)
        .join(per_movie, "movie_id")
        .withColumns(mean_and_stddev())
    )
    bridge, rated_movies = run_concurrently(
        spark,
        lambda: materialize(tag_bridge(movies).filter(F.col("tag") != NO_GENRES)),
        lambda: materialize(movie_stats.drop("genres")),
    )
    tag_ids = materialize(
        bridge.select("tag")
        .distinct()
        .withColumn("label", F.monotonically_increasing_id())
    )
    bridge = materialize(
        attach(bridge, "inner", tag=tag_ids).select("movie_id", "label")
    )
    tagged_movies = bridge.join(rated_movies, "movie_id")
    tagged_ratings = attach(ratings, "inner", movie_id=bridge).select(
        "label", "user_id"
    )
    raters = spread(tagged_ratings, "label", "user_id").distinct()
    top_movies = top_per_group(
        toplists.filter_by_min_raters(tagged_movies),
        "label",
        toplists.ranking_order(),
        1,
    ).selectExpr(
        "label",
        *(f"{name} AS top_{name}" for name in ("movie_id", "title", "mean_rating")),
    )
    tag_stats = describe.statistics_by_label(tagged_movies, raters).join(
        tag_ids, "label"
    )
    ranked = with_place(
        tag_stats.join(top_movies, "label", "left"), [F.desc("mean_rating"), "tag"]
    )
    return ranked.select(
        "tag",
        F.col("place").cast("int"),
        "n_movies",
        "mean_release_year",
        *describe.SUMMARY_COLUMNS[1:],
        "mean_date",
        *top_movies.columns[1:],
    )


def _movie_summary(split_ratings: DataFrame, features: DataFrame) -> DataFrame:
    return (
        describe.movie_totals(
            spread(split_ratings, "movie_id", "user_id"), "subset", "user_id"
        )
        .groupBy("movie_id", "subset")
        .agg(*sum_columns(*describe.TOTALS), F.count("*").alias("n_raters"))
        .withColumns(mean_and_stddev())
        .join(features, "movie_id", "left")
    )


def _user_summary(split_ratings: DataFrame, features: DataFrame) -> DataFrame:
    """Aggregate each user's mean rating, genres and release years (at most 400; 0 is unknown)."""
    return (
        attach(split_ratings, movie_id=features)
        .groupBy("user_id", "subset")
        .agg(
            *sql_columns(
                "avg(rating) AS mean_rating",
                "bit_or(genre_mask) AS genre_mask",
                "collect_set(coalesce(release_year, 0)) AS years",
            )
        )
    )


def _section_statistics(rated_movies: DataFrame, users: DataFrame) -> DataFrame:
    years = users.selectExpr("user_id", "explode(years) AS year")
    user_years = years.selectExpr("user_id", "nullif(year, 0) AS release_year")
    user_decades = user_years.select("user_id", decade().alias("decade")).distinct()
    statistics = describe.statistics_by_label(
        _union_labelled_sections(
            rated_movies, rated_movies, rated_movies.withColumn("decade", decade())
        ),
        _union_labelled_sections(users, user_years, user_decades),
    )
    return statistics.select(
        "label.*",
        "n_ratings",
        *describe.SUMMARY_COLUMNS,
        "mean_date",
        "mean_release_year",
    )


def _union_labelled_sections(
    overall: DataFrame, by_year: DataFrame, by_decade: DataFrame
) -> DataFrame:
    """Union the rows of all four sections, adding a `label` struct of (section, label)."""

    def with_section_label(df: DataFrame, section: str, label_sql: str) -> DataFrame:
        struct_sql = (
            f"struct('{section}' AS section, coalesce({label_sql}, 'unknown') AS label)"
        )
        return df.withColumn("label", F.expr(struct_sql))

    return union_tables(
        with_section_label(overall, "all", "'all'"),
        with_section_label(by_year, "year", "string(release_year)"),
        with_section_label(by_decade, "decade", "decade"),
        with_section_label(explode_genres(overall), "genre", "genre"),
    )
