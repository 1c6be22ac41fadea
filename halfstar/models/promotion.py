"""Compare the current model with a candidate retrained with the feed, on the latest ratings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.clock import received_date
from halfstar.functions.measures import rmse
from halfstar.models.effects import EffectsModel, MovieTotals, fit_effects
from halfstar.models.tuning import best_position
from halfstar.operators.merge import event_counts
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize_with_metrics
from halfstar.sources.store import Store, Version
from halfstar.sources.tables import RATING_COLUMNS, create_local_table

COMPARISON_SCHEMA = (
    "model string, n_train bigint, n_test bigint, rmse double, in_service boolean"
)


def write_model_comparison(
    version: Version, history: DataFrame, feed: DataFrame, test_days: int
) -> tuple[str, EffectsModel]:
    """Write the `comparison` of 'current' and 'candidate', and return the winner's name and model.

    Each model is saved in a store named after it inside the version. The candidate is promoted
    only if both models can be scored and its RMSE is lower.
    """
    events, metrics = materialize_with_metrics(
        feed.filter(event_counts())
        .dropDuplicates(["event_id"])
        .select(*RATING_COLUMNS, F.unix_date(received_date()).alias("day")),
        last_day="coalesce(max(day), 0)",
    )
    is_test = F.col("day") > metrics["last_day"] - test_days
    training_sets = {
        "current": history,
        "candidate": history.unionByName(events.filter(~is_test).drop("day")),
    }

    def fit_and_score(name: str) -> tuple[EffectsModel, tuple]:
        totals = MovieTotals.of(training_sets[name])
        with Store(version.spark, f"{version.folder}/{name}").new_version() as saved:
            fit_effects(training_sets[name], totals=totals).save(saved)
        model = EffectsModel.load(saved)
        n_test, test_rmse = (
            model.predict(events.filter(is_test)).agg(F.count("*"), rmse()).first()
        )
        return model, (name, totals.n_ratings, n_test, test_rmse)

    models, scores = zip(
        *run_concurrently(
            version.spark, *(partial(fit_and_score, n) for n in training_sets)
        )
    )
    errors = [score[-1] for score in scores]
    best_index = 0 if None in errors else best_position(errors)
    rows = [(*score, index == best_index) for index, score in enumerate(scores)]
    version.write(
        "comparison", create_local_table(version.spark, rows, COMPARISON_SCHEMA)
    )
    return scores[best_index][0], models[best_index]
