"""Check that jobs succeed with no ratings and that fixed-size outputs keep their row counts."""

import pytest

from halfstar.cli import get_all_jobs


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("train_test_holdout_split", 0),
        ("split_balance_table", 6),
        ("ratings_audit", 8),
        ("genre_reach", 19),
        ("movie_ranking", 0),
        ("effects_rmse", 4),
        ("converged_effects", 0),
        ("model_leaderboard", 11),
        ("rating_date_effects", 5),
        ("regularization_gain_bootstrap", 1),
        ("catalogue_tag_report", 0),
        ("retrain_and_promote", 2),
        ("stream_top_movie_per_genre", 0),
        ("linear_date_model", 25),
        ("linear_term_selection", 0),
        ("blend_predictors", 5),
        ("exact_mean_quantiles", 0),
        ("prediction_strata", 0),
        ("user_panel", 0),
        ("point_in_time_features", 0),
        ("dense_core_ratings", 0),
        ("unbeaten_movies", 0),
        ("rank_agreement", 0),
        ("movie_mean_shifts", 0),
        ("linear_ridge_sweep", 12),
        ("rating_influence", 0),
        ("user_taste_regressions", 0),
        ("movie_rating_trends", 0),
        ("feed_rating_changes", 0),
        ("recent_activity_features", 0),
        ("rating_sessions", 0),
        ("movie_lifetimes", 0),
        ("rating_intervals", 0),
        ("interval_coverage", 0),
        ("liked_rating_model", 25),
        ("robust_date_model", 25),
        ("movie_audience_model", 22),
        ("split_distribution_gaps", 0),
        ("feed_drift", 0),
        ("like_separation", 0),
        ("like_probabilities", 0),
        ("like_reliability", 0),
        ("member_core_numbers", 0),
        ("dense_core_profile", 0),
    ],
)
def test_job_handles_empty_ratings(spark, empty_dir, name, n_rows):
    result = get_all_jobs()[name](spark, empty_dir).toPandas()
    assert len(result) == n_rows
    assert result.filter(like="rmse").isna().all(axis=None)
