"""Time-based rating analysis: rating changes, recent activity, sessions and movie lifetimes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.clock import SECONDS_PER_DAY, utc_date
from halfstar.functions.measures import mean_and_stddev, rating_aggregates
from halfstar.functions.scale import is_valid_rating
from halfstar.operators.asof import asof_join, with_sessions, with_trailing_totals
from halfstar.operators.group_quantiles import group_quantiles
from halfstar.operators.splits import check_count
from halfstar.session import spread
from halfstar.sources.store import get_job_store
from halfstar.sources.tables import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    read_ratings,
    read_table,
)


def feed_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed rating from a signed-in user to that user's previous rating of the movie.

    The previous rating may come from the history or the feed. The as-of join uses `rated_at`, so a
    late-arriving event is compared with the rating in effect at its event time. If several ratings
    share a second, the highest is used.
    """
    feed = read_table(spark, data_dir, "rating_feed").filter(
        is_valid_rating() & F.isnotnull("user_id")
    )
    events = feed.select("event_id", *RATING_COLUMNS).distinct()
    all_ratings = read_ratings(spark, data_dir).unionByName(
        feed.select(*RATING_COLUMNS)
    )
    return asof_join(
        events, all_ratings, "rated_at", USER_MOVIE_KEY, "previous", strict=True
    ).selectExpr(
        *events.columns,
        "previous.rating AS previous_rating",
        "previous.rated_at AS previous_rated_at",
        "rating - previous.rating AS change",
    )


def recent_activity_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    movie_days: Sequence[int] = (30, 365),
    user_days: Sequence[int] = (1,),
) -> DataFrame:
    """Write each rating with trailing-window rating counts and means for its movie and user.

    These features capture movie trends and recent user behaviour. Windows include only strictly
    earlier timestamps to prevent data leakage. The mean of an empty window is null.
    """
    features = ratings = read_ratings(spark, data_dir)
    for entity, window_days in (("movie", movie_days), ("user", user_days)):
        windows = {f"{entity}_{days}d": days * SECONDS_PER_DAY for days in window_days}
        totals = with_trailing_totals(
            features,
            "rated_at",
            windows,
            [f"{entity}_id"],
            ratings,
            n=F.lit(1),
            stars=F.col("rating"),
        )
        means = {
            f"mean_{name}": F.try_divide(f"stars_{name}", f"n_{name}")
            for name in windows
        }
        features = totals.withColumns(means).drop(
            *(f"stars_{name}" for name in windows)
        )
    with get_job_store(
        spark, output_dir, "recent_activity_features"
    ).new_version() as version:
        stored_df = version.write("features", features)
        check_count(stored_df.count(), ratings.count())
    return stored_df


def rating_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Return the rating count, mean and standard deviation for each user session.

    A session ends after more than `gap_minutes` of inactivity. Movies rated in bulk are rated from
    memory, and a long session with no variance suggests a bot.
    """
    ratings = read_ratings(spark, data_dir).drop("movie_id")
    sessionized_df = with_sessions(ratings, "rated_at", 60 * gap_minutes, ["user_id"])
    return (
        spread(sessionized_df, "user_id", "session_start")
        .groupBy("user_id", "session_start")
        .agg(F.max("rated_at").alias("session_end"), *rating_aggregates())
        .withColumns(mean_and_stddev())
        .drop("rating_sum", "square_sum")
    )


def movie_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10th, 50th and 90th percentile rating dates for each movie.

    `active_days` spans the 10th to 90th percentile and separates short-lived hits from lasting
    ones. Unlike the full date range, it is robust to a single bad timestamp.
    """
    quantiles = {"early": 0.1, "median": 0.5, "late": 0.9}
    quantiles_df = group_quantiles(
        read_ratings(spark, data_dir), "rated_at", ["movie_id"], **quantiles
    )
    date_columns = (
        utc_date(f"round({name}, 3)").alias(f"{name}_date") for name in quantiles
    )
    movies = quantiles_df.select(
        "movie_id", F.col("n_rows").alias("n_ratings"), *date_columns
    )
    return movies.withColumn("active_days", F.datediff("late_date", "early_date"))
