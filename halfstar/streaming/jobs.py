"""Streaming jobs whose live tables are independent of delivery order, batch sizes and restarts.

Spark's state store deduplicates redelivered events. Each batch is then reduced to partial sums or
latest records, which a `LiveTable` merges with earlier batches, so a late event updates the row
for its key. Joins to the catalogue or to a model run per batch, where `attach` can check table
sizes and split hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.clock import received_date, utc_date
from halfstar.functions.measures import sql_columns, mean_and_stddev, sum_columns
from halfstar.functions.scale import is_valid_rating
from halfstar.models.diagnostics import bias_and_rmse, error_totals
from halfstar.models.effects import EffectsModel
from halfstar.operators.catalogue import (
    enrich_ratings,
    movie_features,
    explode_genres,
    with_release_year_and_decade,
)
from halfstar.operators.merge import event_counts, latest_events
from halfstar.operators.reshape import union_tables
from halfstar.operators.skew import attach
from halfstar.operators.toplists import top_movies_per_genre, join_catalogue
from halfstar.sources.store import SingleWriterStore
from halfstar.streaming.feed import StreamJob, deduplicate_stream
from halfstar.streaming.live_table import LiveTable


def build_ingest_job(feed: DataFrame, movies: DataFrame, folder: str) -> StreamJob:
    """Append valid events, enriched with movie data, to `ratings` and the rest to `quarantine`."""
    ratings = LiveTable(SingleWriterStore(feed.sparkSession, f"{folder}/ratings"))
    quarantine = LiveTable(SingleWriterStore(feed.sparkSession, f"{folder}/quarantine"))
    reason = (
        F.when(F.isnull("user_id"), "user")
        .when(is_valid_rating(), None)
        .otherwise("rating")
    )

    def store_batch(events: DataFrame, batch_id: int) -> None:
        valid_events = events.filter("reason IS NULL").drop("reason")
        ratings.add(
            enrich_ratings(valid_events, with_release_year_and_decade(movies)), batch_id
        )
        quarantine.add(events.filter("reason IS NOT NULL"), batch_id)

    validated = deduplicate_stream(feed).withColumn("reason", reason)
    return StreamJob(validated, store_batch, ratings.read, folder)


def build_movie_stats_job(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain each movie's rating count, exact rater count, mean, stddev and latest rating time.

    Each event is expanded into two rows, a rating keyed by event id and a rater keyed by user id,
    which the state store deduplicates. This distributes a popular movie's raters across all state
    partitions instead of holding them in a single set.
    """
    stacked = feed.filter(event_counts()).selectExpr(
        "movie_id",
        "stack(2, true, event_id, rating, rated_at, false, user_id, NULL, NULL)"
        " AS (is_rating, id, rating, rated_at)",
    )
    deduplicated = deduplicate_stream(stacked, key=["movie_id", "is_rating", "id"])
    totals = LiveTable(
        SingleWriterStore(feed.sparkSession, f"{folder}/movie_totals"),
        lambda df: df.groupBy("movie_id").agg(
            *sum_columns("n_ratings", "n_raters", "rating_sum", "square_sum"),
            F.expr("max(last_rated_at) AS last_rated_at"),
        ),
    )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        aggregates = sql_columns(
            "count_if(is_rating) AS n_ratings",
            "count_if(NOT is_rating) AS n_raters",
            "sum(rating) AS rating_sum",
            "sum(rating * rating) AS square_sum",
            "max(rated_at) AS last_rated_at",
        )
        totals.add(batch.groupBy("movie_id").agg(*aggregates), batch_id)

    def read_stats() -> DataFrame:
        columns = (
            "movie_id",
            "n_ratings",
            "n_raters",
            "mean_rating",
            "sd_rating",
            "last_rated_at",
        )
        return totals.read().withColumns(mean_and_stddev()).select(*columns)

    return StreamJob(deduplicated, store_batch, read_stats, folder)


def build_genre_leaderboard_job(
    feed: DataFrame, movies: DataFrame, folder: str
) -> StreamJob:
    """Publish each genre's top-rated movie after every batch.

    The leaderboard is recomputed from all movies' statistics, because a leader whose mean drops
    may be overtaken by a movie that is not in the batch.
    """
    stats_job = build_movie_stats_job(feed, folder)
    store = SingleWriterStore(feed.sparkSession, f"{folder}/board")

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        stats_job.store_batch(batch, batch_id)
        store.publish(
            "board",
            top_movies_per_genre(join_catalogue(stats_job.result(), movies)).drop(
                "label"
            ),
        )

    return StreamJob(
        stats_job.rows, store_batch, lambda: store.current().read("board"), folder
    )


def build_daily_genre_job(feed: DataFrame, movies: DataFrame, folder: str) -> StreamJob:
    """Maintain count, late count and mean per rating date and genre, plus an 'all' rollup."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("rating_date", "genre").agg(
            *sum_columns("n_ratings", "n_late", "rating_sum")
        )

    totals = LiveTable(
        SingleWriterStore(feed.sparkSession, f"{folder}/daily_totals"), aggregate_totals
    )

    def store_batch(events: DataFrame, batch_id: int) -> None:
        measures = events.select(
            "movie_id",
            utc_date().alias("rating_date"),
            (received_date() > utc_date()).cast("bigint").alias("n_late"),
            *sql_columns("1L AS n_ratings", "rating AS rating_sum"),
        )
        by_genre = explode_genres(
            attach(measures, "inner", movie_id=movie_features(movies))
        )
        totals.add(
            aggregate_totals(
                union_tables(by_genre, measures.withColumn("genre", F.lit("all")))
            ),
            batch_id,
        )

    def read_stats() -> DataFrame:
        return totals.read().selectExpr(
            "rating_date",
            "genre",
            "n_ratings",
            "n_late",
            "rating_sum / n_ratings AS mean_rating",
        )

    return StreamJob(
        deduplicate_stream(feed.filter(event_counts())), store_batch, read_stats, folder
    )


def build_latest_ratings_job(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest rating for each user and movie.

    Selecting the latest event is unaffected by duplicates, so this job needs no state store.
    """
    current_ratings = LiveTable(
        SingleWriterStore(feed.sparkSession, f"{folder}/current_ratings"), latest_events
    )

    def store_batch(events: DataFrame, batch_id: int) -> None:
        current_ratings.add(latest_events(events), batch_id)

    return StreamJob(
        feed.filter(event_counts()), store_batch, current_ratings.read, folder
    )


def build_prediction_error_job(
    feed: DataFrame, model: EffectsModel, folder: str
) -> StreamJob:
    """Score each event with a fixed model and maintain its bias and RMSE per received date."""
    totals = LiveTable(
        SingleWriterStore(feed.sparkSession, f"{folder}/error_totals"),
        lambda df: df.groupBy("received_date").agg(
            *sum_columns("n_scored", "error_sum", "error_squares", "n_cold")
        ),
    )

    def store_batch(events: DataFrame, batch_id: int) -> None:
        by_date = model.predict(events).groupBy(received_date().alias("received_date"))
        n_cold = F.expr("count_if(movie_support = 0 OR user_support = 0) AS n_cold")
        totals.add(by_date.agg(*error_totals(), n_cold), batch_id)

    def read_metrics() -> DataFrame:
        n_events = F.expr("n_scored AS n_events")
        return totals.read().select(
            "received_date", n_events, "n_cold", *bias_and_rmse()
        )

    return StreamJob(
        deduplicate_stream(feed.filter(event_counts())),
        store_batch,
        read_metrics,
        folder,
    )
