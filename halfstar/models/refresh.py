"""Incrementally update movie effects from daily batches, without rescanning the history.

The store holds each movie's rating count and sum, and each batch is added to them. Effects are
computed on read, because a change in the global mean affects all of them. Each run commits its
event ids together with its totals, so updates are idempotent: an event counts exactly once, even
if a run is interrupted or a day is replayed or split across batches.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.clock import received_date
from halfstar.functions.measures import sum_columns
from halfstar.models.effects import (
    DEFAULT_PENALTY,
    GLOBAL_AGGREGATES,
    MovieTotals,
    aggregate_movie_ratings,
)
from halfstar.operators.merge import event_counts
from halfstar.sources.scratch import materialize_with_metrics, observe_metrics
from halfstar.sources.store import Store, Version


def initialize_from_history(store: Store, ratings: DataFrame) -> None:
    """Write the historical rating totals, unless the store is already initialized."""
    if store.latest() is None:
        with store.new_version() as version:
            _write_totals(
                version,
                aggregate_movie_ratings(ratings).selectExpr("*", "0L AS n_new"),
                days={},
            )


def add_events(store: Store, feed: DataFrame, before: date | None = None) -> list[str]:
    """Add unprocessed feed events to the totals, and return the dates they were received.

    Events received on or after `before` are left for a later run. A multi-day backlog is processed
    in one batch, and is deduplicated only against the stored event ids for those days.
    """
    current = store.current()
    runs_by_day = current.notes["days"]
    day = received_date().cast("string").alias("day")
    events = feed.filter(event_counts()).select("event_id", "movie_id", "rating", day)
    if before is not None:
        events = events.filter(F.col("day") < before.isoformat())
    seen_days = [
        row.day
        for row in events.select("day").distinct().collect()
        if row.day in runs_by_day
    ]
    events = events.dropDuplicates(["event_id"])
    if seen_days:
        paths = {
            f"{store.folder}/{run}/events"
            for day in seen_days
            for run in runs_by_day[day]
        }
        processed = store.spark.read.parquet(*paths).filter(
            F.col("day").isin(seen_days)
        )
        events = events.join(processed, "event_id", "left_anti")

    pending, metrics = materialize_with_metrics(
        events, days="concat_ws(' ', collect_set(day))"
    )
    days = sorted(metrics["days"].split())
    if days:
        increments = aggregate_movie_ratings(pending).selectExpr(
            "*", "movie_support AS n_new"
        )
        totals = (
            current.read("totals")
            .unionByName(increments)
            .groupBy("movie_id")
            .agg(*sum_columns("movie_support", "rating_sum", "n_new"))
        )
        with store.new_version() as version:
            version.write("events", pending.select("event_id", "day"))
            updated_runs = {
                day: [*runs_by_day.get(day, []), version.name] for day in days
            }
            _write_totals(version, totals, runs_by_day | updated_runs)
    return days


def current_effects(store: Store, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Return `n_ratings`, `n_new` (ratings from the feed), `mean_rating` and `effect` per movie."""
    current = store.current()
    effects = MovieTotals(
        current.read("totals"), **current.notes["overall"]
    ).with_effect(penalty)
    return effects.selectExpr(
        "movie_id",
        "movie_support AS n_ratings",
        "n_new",
        "mean_rating",
        "movie_effect AS effect",
    )


def _write_totals(
    version: Version, totals: DataFrame, days: dict[str, list[str]]
) -> None:
    """Write the totals. `days` maps each received date to the versions holding its event ids."""
    observed_totals, observation = observe_metrics(totals, **GLOBAL_AGGREGATES)
    version.write("totals", observed_totals)
    version.notes.update(overall=observation.get, days=days)
