"""Tests for incrementally updated tables."""

import shutil
from datetime import UTC, datetime, timedelta

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from halfstar.models.effects import EffectsModel
from halfstar.plans import updates, updates_sql
from halfstar.sources.store import Store
from tests.support import assert_same_rows, load_valid_ratings, run_sql, write_tables

NOON = datetime(2012, 1, 1, 12, tzinfo=UTC)


@pytest.fixture
def feed_without_history(odd_dir, tmp_path):
    """Copy the edge-case dataset with an empty ratings history to detect any re-read of it."""
    data_dir = shutil.copytree(odd_dir, tmp_path / "later")
    return write_tables(data_dir, ratings=[])


def test_merge_is_idempotent(spark, odd_dir, feed_without_history, tmp_path):
    first_df = updates.merge_rating_feed(spark, odd_dir, f"{tmp_path}/out")
    second_df = updates.merge_rating_feed(
        spark, feed_without_history, f"{tmp_path}/out"
    )
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))
    assert {row.outcome for row in second_df.collect()} == {"kept"}


def test_highest_event_id_breaks_ties_across_merges(spark, tmp_path):
    ratings = [(1, 1, 5.0, 100)]
    for event_id, rating, expected in [(8, 2.0, 2.0), (7, 3.0, 2.0), (9, 1.0, 1.0)]:
        feed = [(event_id, 1, 1, rating, 100, NOON)]
        data_dir = write_tables(
            tmp_path / str(event_id), ratings=ratings, rating_feed=feed
        )
        merged_df = updates.merge_rating_feed(spark, data_dir, f"{tmp_path}/out")
        assert merged_df.first().rating == expected


def test_failed_merge_preserves_previous_version(spark, odd_dir, tmp_path):
    before_df = updates.merge_rating_feed(spark, odd_dir, f"{tmp_path}/out")
    # Write a corrupt Parquet file to make the merge fail.
    (tmp_path / "rating_feed.parquet").write_text("no Parquet")
    with pytest.raises(Exception, match="rating_feed"):
        updates.merge_rating_feed(spark, str(tmp_path), f"{tmp_path}/out")
    after_df = Store(spark, f"{tmp_path}/out/current_ratings").current().read("ratings")
    assert_same_rows(after_df.drop("event_id"), before_df)


def test_incremental_refresh_matches_full_recompute(
    spark, odd_dir, feed_without_history, tmp_path
):
    output_dir = f"{tmp_path}/out"
    store = Store(spark, f"{tmp_path}/out/movie_totals")
    updates.refresh_movie_effects(spark, odd_dir, output_dir, open_day="2012-01-02")
    assert list(store.current().notes["days"]) == ["2012-01-01"]
    for open_day in ("2012-01-03", "2012-01-03", None, None):
        effects = updates.refresh_movie_effects(
            spark, feed_without_history, output_dir, open_day
        )
    assert store.current().number == 3
    assert_same_rows(effects, run_sql(updates_sql.REFRESH_MOVIE_EFFECTS, odd_dir))


def test_later_refresh_completes_partially_loaded_day(spark, odd_dir, tmp_path):
    feed = pq.read_table(f"{odd_dir}/rating_feed.parquet")
    morning_dir = shutil.copytree(odd_dir, f"{tmp_path}/morning")
    pq.write_table(
        feed.filter(pc.field("received_at") < NOON),
        f"{morning_dir}/rating_feed.parquet",
    )
    for data_dir in (morning_dir, odd_dir, odd_dir, morning_dir):
        effects = updates.refresh_movie_effects(spark, data_dir, f"{tmp_path}/out")

    history = load_valid_ratings(odd_dir)
    events = feed.to_pandas().drop_duplicates("event_id")
    rows = pd.concat(
        [history, events[events.user_id.notna() & events.rating.isin(history.rating)]]
    )
    by_movie = (rows.rating - rows.rating.mean()).groupby(rows.movie_id)
    actual = effects.toPandas().set_index("movie_id")
    assert actual.n_ratings.to_dict() == by_movie.size().to_dict()
    assert actual.effect.to_dict() == pytest.approx(
        dict(by_movie.sum() / (by_movie.size() + 5))
    )


def write_promotion_tables(data_dir, holdout_rating):
    """Write a history with mean 3, a training event raising it to 4, and a cold-start holdout."""
    week_later = NOON + timedelta(days=6, hours=12)
    feed = [(1, 2, 2, 5.0, 0, NOON)] * 2 + [(2, 3, 3, holdout_rating, 0, week_later)]
    feed += [(3, None, 3, 1.0, 0, week_later + timedelta(days=30))]
    return write_tables(data_dir, ratings=[(1, 1, 3.0, 0)], rating_feed=feed)


def test_promotion_requires_better_candidate_and_successful_save(
    spark, tmp_path, monkeypatch
):
    def run_retraining(holdout_rating):
        data_dir = write_promotion_tables(
            tmp_path / str(holdout_rating), holdout_rating
        )
        return sorted(
            updates.retrain_and_promote(spark, data_dir, f"{tmp_path}/out").collect()
        )

    def get_serving_model_mean():
        return EffectsModel.load(
            Store(spark, f"{tmp_path}/out/model_in_service").current()
        ).mean

    def save_and_fail_promotion(model, version, original_save=EffectsModel.save):
        original_save(model, version)
        if "model_in_service" in version.folder:
            raise OSError("stopped by the test")

    assert run_retraining(3.5) == [
        ("candidate", 2, 1, 0.5, False),
        ("current", 1, 1, 0.5, True),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped by"):
        patch.setattr(EffectsModel, "save", save_and_fail_promotion)
        run_retraining(4.0)
    assert get_serving_model_mean() == 3
    for _ in range(2):
        assert run_retraining(4.0) == [
            ("candidate", 2, 1, 0.0, True),
            ("current", 1, 1, 1.0, False),
        ]
        assert get_serving_model_mean() == 4
    retraining_dir = Store(spark, f"{tmp_path}/out/retraining").current().folder
    versions = (
        Store(spark, f"{retraining_dir}/{name}").current()
        for name in ("current", "candidate")
    )
    assert [EffectsModel.load(version).mean for version in versions] == [3, 4]
