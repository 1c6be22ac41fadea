"""Reference SQL for the `effects` queries. Joint fits are tested against a dense solver."""

from halfstar.plans.common_sql import VALID_RATINGS_CTE, TRAIN_TEST_CTES, effects, rmse

_UNREGULARIZED_CTES = f"{TRAIN_TEST_CTES}, {effects('train', 'test', 'SELECT 0, 0')}"

MOVIE_EFFECTS = f"""
WITH {TRAIN_TEST_CTES}
SELECT movie_id, count(*) AS n_train, avg(rating) AS mean_rating,
    avg(rating) - (SELECT avg(rating) FROM train) AS movie_effect
FROM train GROUP BY movie_id"""

USER_EFFECTS = f"WITH {_UNREGULARIZED_CTES} SELECT user_id, n_user AS n_train, u AS user_effect FROM by_user"

EFFECTS_PREDICTIONS = f"""
WITH {_UNREGULARIZED_CTES}
SELECT user_id, movie_id, rating, rated_at, mu + coalesce(m, 0) AS movie_prediction,
    mu + coalesce(u, 0) AS user_prediction, prediction AS combined_prediction
FROM scored"""

EFFECTS_RMSE = f"""
WITH {_UNREGULARIZED_CTES}
SELECT 'baseline' AS model, count(*) AS n_test, {rmse("mu")} AS rmse FROM scored
UNION ALL SELECT 'movie', count(*), {rmse("mu + coalesce(m, 0)")} FROM scored
UNION ALL SELECT 'user', count(*), {rmse("mu + coalesce(u, 0)")} FROM scored
UNION ALL SELECT 'movie_user', count(*), {rmse()} FROM scored"""

REGULARIZED_EFFECTS = f"""
WITH {TRAIN_TEST_CTES}, {effects("train", "test")}
SELECT 'movie' AS kind, movie_id AS entity_id, n_movie AS n_train, m AS effect FROM by_movie
UNION ALL SELECT 'user', user_id, n_user, u FROM by_user"""

BATCH_SCORING = f"""
WITH {VALID_RATINGS_CTE}, {effects("counted", "score_requests")}
SELECT request_id, user_id, movie_id, prediction, u IS NOT NULL AS user_known,
    m IS NOT NULL AS movie_known
FROM scored"""
