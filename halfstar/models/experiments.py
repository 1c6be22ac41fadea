"""Run the pipeline from random split to holdout score for multiple seeds and split ratios."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from halfstar.models.comparison import final_score, tune_and_fit
from halfstar.models.tuning import TunedPenalty
from halfstar.operators.sampling import number_copies
from halfstar.operators.skew import HotKeys
from halfstar.operators.splits import random_modelling_sets
from halfstar.session import run_concurrently, narrow_rows
from halfstar.sources.store import Version
from halfstar.sources.tables import create_local_table

_SCORES_SCHEMA = (
    "penalty double, n_train bigint, n_test bigint, n_holdout bigint, test_rmse double,"
    " holdout_rmse double"
)


class Experiment(NamedTuple):
    """Split settings: seed, holdout fraction of all ratings, and training fraction of the rest."""

    seed: int
    holdout_share: float
    train_share: float


def write_experiments(
    version: Version,
    ratings: DataFrame,
    experiments: Sequence[Experiment],
    penalties: Sequence[float],
) -> None:
    """Write the tuning `curves` over all penalties, and the `experiments` with their best penalty.

    The experiments run concurrently, and share the numbered ratings and the hot keys.
    """
    spark = version.spark
    numbered_ratings = number_copies(ratings)
    hot = HotKeys(ratings)

    def run_experiment(experiment: Experiment) -> tuple[TunedPenalty, Row]:
        splits = random_modelling_sets(numbered_ratings, *experiment, hot)
        tuned, model = tune_and_fit(splits, hot, penalties)
        return tuned, final_score(splits, tuned, model, hot).first()

    with narrow_rows(spark):
        results = run_concurrently(
            spark, *(partial(run_experiment, experiment) for experiment in experiments)
        )
    summaries, curves = [], []
    for experiment_id, ((seed, *fractions), (tuned, score)) in enumerate(
        zip(experiments, results), start=1
    ):
        summaries.append((experiment_id, seed, *map(float, fractions), *score))
        split_sizes = (score.n_train, score.n_test, score.n_holdout)
        for penalty, test_rmse in tuned.curve:
            holdout_rmse = score.holdout_rmse if penalty == tuned.penalty else None
            curves.append(
                (experiment_id, penalty, *split_sizes, test_rmse, holdout_rmse)
            )
    settings_schema = "seed bigint, holdout_share double, train_share double"
    version.write_all(
        {
            "curves": create_local_table(
                spark, curves, f"experiment int, {_SCORES_SCHEMA}"
            ).coalesce(1),
            "experiments": create_local_table(
                spark, summaries, f"experiment int, {settings_schema}, {_SCORES_SCHEMA}"
            ),
        }
    )
