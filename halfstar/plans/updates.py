"""Batch jobs that incrementally update stored tables from the rating feed.

Runs that share an `output_dir` resume from the stored state without reprocessing the history.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import promotion, refresh
from halfstar.operators.merge import latest_ratings, merge_events
from halfstar.sources.store import get_job_store
from halfstar.sources.tables import read_ratings, read_table


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current ratings and return them with each pair's merge outcome."""
    store = get_job_store(spark, output_dir, "current_ratings")
    if store.latest() is None:
        history = latest_ratings(read_ratings(spark, data_dir))
        store.publish("ratings", history.selectExpr("*", "bigint(NULL) AS event_id"))
    feed = read_table(spark, data_dir, "rating_feed")
    merged = merge_events(store.current().read("ratings"), feed)
    return store.publish("ratings", merged).drop("event_id")


def refresh_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    open_day: str | None = None,
) -> DataFrame:
    """Add new feed events to the stored movie totals and return the current effects.

    Events received on or after `open_day` (an ISO date, e.g. 2012-01-28) are deferred to a later
    run.
    """
    store = get_job_store(spark, output_dir, "movie_totals")
    refresh.initialize_from_history(store, read_ratings(spark, data_dir))
    cutoff_date = date.fromisoformat(open_day) if open_day else None
    refresh.add_events(store, read_table(spark, data_dir, "rating_feed"), cutoff_date)
    return refresh.current_effects(store)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_days: int = 7,
) -> DataFrame:
    """Retrain with the feed and promote the new model if it scores better on the holdout period.

    'current' is fitted on the history; 'candidate' also uses the feed, excluding its last
    `test_days` days. Both models and their comparison are saved under `retraining`. The
    `model_in_service` folder, read by `score_with_saved_model`, is initialized with the current
    model and updated only when a candidate scores better.
    """
    history = read_ratings(spark, data_dir)
    feed = read_table(spark, data_dir, "rating_feed")
    with get_job_store(spark, output_dir, "retraining").new_version() as version:
        best_name, best_model = promotion.write_model_comparison(
            version, history, feed, test_days
        )
    serving_store = get_job_store(spark, output_dir, "model_in_service")
    if best_name == "candidate" or serving_store.latest() is None:
        with serving_store.new_version() as serving_version:
            best_model.save(serving_version)
            serving_version.notes.update(model=best_name, contest=version.name)
    return version.read("comparison")
