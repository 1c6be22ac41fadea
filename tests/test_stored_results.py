"""Test that persisted job outputs can be read back and match reference results."""

import pytest
from halfstar.models.effects import EffectsModel
from halfstar.operators.splits import timestamp_modelling_sets, random_modelling_sets
from halfstar.plans import effects, effects_sql, exploration, toplists_sql
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS, read_movies, read_ratings
from tests.support import assert_same_rows, rmse, run_sql, write_tables


def test_stored_regularized_effects_match_sql(spark, small_dir, tmp_path):
    effects.regularized_effects(spark, small_dir, str(tmp_path))
    model = EffectsModel.load(Store(spark, f"{tmp_path}/regularized_effects").current())
    stored = model.effects().withColumnRenamed("support", "n_train")
    assert_same_rows(stored, run_sql(effects_sql.REGULARIZED_EFFECTS, small_dir))


def test_report_rankings_exclude_holdout_ratings(spark, small_dir, tmp_path):
    exploration.exploration_report(spark, small_dir, f"{tmp_path}/out")
    report = Store(spark, f"{tmp_path}/out/report").current()
    working = timestamp_modelling_sets(read_ratings(spark, small_dir)).filter(
        "subset != 'holdout'"
    )
    working_dir = write_tables(
        tmp_path / "working",
        ratings=working.select(*RATING_COLUMNS).collect(),
        movies=read_movies(spark, small_dir).collect(),
    )
    for name in ("top_movies", "top_movie_per_decade", "top_movie_per_genre"):
        expected = run_sql(getattr(toplists_sql, name.upper()), working_dir)
        assert_same_rows(report.read(name), expected)
