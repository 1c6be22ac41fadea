"""Restartable end-to-end pipeline that builds splits, reports and a model from text files."""

import logging
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.measures import number
from halfstar.models.comparison import (
    compare_simple_models,
    leaderboard,
    write_final_model,
)
from halfstar.models.effects import EffectsModel, fit_effects
from halfstar.models.tuning import PENALTIES, TunedPenalty
from halfstar.operators import ingest, splits
from halfstar.operators.report import build_report_tables
from halfstar.operators.sampling import TENTH
from halfstar.operators.skew import HotKeyShares, HotKeys
from halfstar.plans.deliveries import write_movies, write_ratings
from halfstar.session import run_concurrently
from halfstar.sources.delimited import fingerprint
from halfstar.sources.files import path_exists
from halfstar.sources.store import Store, Version, get_job_folder
from halfstar.sources.tables import RATING_COLUMNS

log = logging.getLogger(__name__)


def full_analysis_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    holdout_share: Fraction = TENTH,
    train_share: Fraction = TENTH,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Run the full analysis and return each rating with its subset and final prediction.

    `input_dir` must contain the files `ratings.dat` and `movies.dat`, or the directories `ratings`
    and `movies`. Each stage (`ratings`, `movies`, `split`, `report`, `comparison`, `final_model`)
    publishes its tables to its own directory under `<output_dir>/analysis`. Output already
    published for the same files and settings is reused, so an interrupted run resumes with the
    incomplete stages.
    """
    run_stage = partial(
        _run_stage, spark, get_job_folder(spark, output_dir, "analysis")
    )

    def run_ingest_stage(
        name: str, write: Callable[[Version, str], DataFrame]
    ) -> Version:
        path = _resolve_input_path(spark, input_dir, name)
        return run_stage(
            name, fingerprint(spark, path), lambda version: write(version, path)
        )

    ratings_version, movies_version = run_concurrently(
        spark,
        partial(run_ingest_stage, "ratings", write_ratings),
        partial(run_ingest_stage, "movies", write_movies),
    )
    ratings = ingest.loaded_ratings(ratings_version.read("rating_lines"))
    movies = movies_version.read("movies")
    inputs = (
        f"ratings {ratings_version.notes['inputs']}, movies {movies_version.notes['inputs']}, seed {seed},"
        f" shares {holdout_share} and {train_share}"
    )
    hot = HotKeys(ratings)
    split_fn = partial(
        splits.random_modelling_sets, ratings, seed, holdout_share, train_share, hot
    )
    split_version = run_stage(
        "split", inputs, partial(_write_split, ratings, movies, split_fn)
    )
    sets = split_version.read("analysis").select(*RATING_COLUMNS, "subset")

    def tune_and_fit() -> EffectsModel:
        tuning_inputs = f"{inputs}, penalties {sorted(penalties)}"
        compare_fn = partial(_write_comparison, sets, movies, penalties)
        tuned = TunedPenalty(
            **run_stage("comparison", tuning_inputs, compare_fn).notes["tuned"]
        )
        model_version = run_stage(
            "final_model", tuning_inputs, partial(_write_model, sets, tuned, hot)
        )
        return EffectsModel.load(model_version)

    model, _ = run_concurrently(
        spark,
        tune_and_fit,
        partial(run_stage, "report", inputs, partial(_write_report, sets, movies)),
    )
    predictions = model.predict(sets, hot=hot).withColumn(
        "penalty", number(model.penalty)
    )
    return predictions.select(*sets.columns, "penalty", "prediction")


def _resolve_input_path(spark: SparkSession, input_dir: str, name: str) -> str:
    file_path = f"{input_dir}/{name}.dat"
    return file_path if path_exists(spark, file_path) else f"{input_dir}/{name}"


def _run_stage(
    spark: SparkSession,
    folder: str,
    name: str,
    inputs: str,
    write: Callable[[Version], object],
) -> Version:
    """Return the stage's latest version if its inputs match, otherwise publish a new one."""
    store = Store(spark, f"{folder}/{name}")
    latest_version = store.latest()
    if latest_version and latest_version.notes["inputs"] == inputs:
        log.info("Reusing the finished stage %s", name)
        return latest_version
    with store.new_version() as version:
        write(version)
        version.notes["inputs"] = inputs
    return version


def _write_split(
    ratings: DataFrame,
    movies: DataFrame,
    draw: Callable[[], DataFrame],
    version: Version,
) -> None:
    sets = draw().select(*RATING_COLUMNS, "subset")
    written = version.write(
        "analysis", ingest.analysis_table(sets, movies), partition_by="subset"
    )
    splits.check_same_size(written, ratings)


def _write_report(sets: DataFrame, movies: DataFrame, version: Version) -> None:
    holdout_split = sets.withColumn(
        "subset", F.expr("if(subset = 'holdout', subset, 'working')")
    )
    version.write_all(build_report_tables(holdout_split, movies))


def _write_comparison(
    sets: DataFrame, movies: DataFrame, penalties: Sequence[float], version: Version
) -> None:
    working_set = sets.filter("subset != 'holdout'")
    is_train = F.expr("subset = 'train'")
    candidates, tuned = compare_simple_models(working_set, is_train, movies, penalties)
    version.write("leaderboard", leaderboard(version.spark, candidates))
    version.write("penalty_curve", tuned.curve_table(version.spark))
    version.notes["tuned"] = tuned._asdict()


def _write_model(
    sets: DataFrame, tuned: TunedPenalty, hot: HotKeyShares, version: Version
) -> None:
    model = fit_effects(sets.filter("subset = 'train'"), tuned.penalty, hot=hot)
    write_final_model(version, sets, tuned, model, hot)
