"""Reference SQL for the first-run results of the jobs in `updates`."""

from halfstar.plans.common_sql import (
    VALID_RATINGS_CTE,
    EVENTS_CTE,
    effects_by_trial,
    rmse,
)

_COMBINED_RATINGS_CTES = f"""{VALID_RATINGS_CTE}, {EVENTS_CTE},
everything AS (SELECT * FROM counted UNION ALL BY NAME SELECT * FROM counted_events)"""

MERGE_RATING_FEED = f"""
WITH {_COMBINED_RATINGS_CTES}
SELECT user_id, movie_id, rating, rated_at,
    CASE WHEN bool_and(event_id IS NOT NULL) OVER pair THEN 'inserted'
        WHEN event_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM everything WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC, event_id DESC NULLS LAST, rating DESC) = 1
"""

REFRESH_MOVIE_EFFECTS = f"""
WITH {_COMBINED_RATINGS_CTES}
SELECT movie_id, count(*) AS n_ratings, count(event_id) AS n_new, avg(rating) AS mean_rating,
    sum(rating - (SELECT avg(rating) FROM everything)) / (count(*) + 5) AS effect
FROM everything GROUP BY movie_id"""

RETRAIN_AND_PROMOTE = f"""
WITH {_COMBINED_RATINGS_CTES},
marked AS (SELECT *, received_date > max(received_date) OVER () - 7 AS is_test FROM everything),
models AS (SELECT unnest(['current', 'candidate']) AS trial),
train AS (
    SELECT * FROM marked, models WHERE event_id IS NULL OR trial = 'candidate' AND NOT is_test),
test AS (SELECT * FROM marked, models WHERE is_test),
{effects_by_trial("train", "test")},
scores AS (
    SELECT trial AS model,
        (SELECT count(*) FROM train WHERE trial = models.trial) AS n_train,
        (SELECT count(*) FROM test WHERE trial = models.trial) AS n_test,
        (SELECT {rmse()} FROM scored WHERE trial = models.trial) AS rmse
    FROM models)
SELECT *, (model = 'candidate') = coalesce(
    (SELECT round(rmse, 9) FROM scores WHERE model = 'candidate')
    < (SELECT round(rmse, 9) FROM scores WHERE model = 'current'), false) AS in_service
FROM scores"""
