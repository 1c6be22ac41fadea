"""Reference SQL for the queries in `training_tables`."""

from halfstar.plans.common_sql import VALID_RATINGS_CTE, RATING_DATE, effects, rmse

_PRIOR_ROWS_WINDOW = (
    "ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

_FEATURE_CTES = f"""{VALID_RATINGS_CTE},
with_mean AS (SELECT *, coalesce(avg(rating) OVER ({_PRIOR_ROWS_WINDOW}), 2.75) AS past_mean FROM counted),
with_movie AS (
    SELECT *, count(*) OVER past AS n_movie_past,
        (coalesce(sum(rating) OVER past, 0) - n_movie_past * past_mean) / (n_movie_past + 5)
            AS movie_effect
    FROM with_mean WINDOW past AS (PARTITION BY movie_id {_PRIOR_ROWS_WINDOW})),
features AS (
    SELECT user_id, movie_id, rating, rated_at, past_mean, n_movie_past,
        count(*) OVER past AS n_user_past, movie_effect,
        coalesce(sum(rating - past_mean - movie_effect) OVER past, 0) / (n_user_past + 5)
            AS user_effect
    FROM with_movie WINDOW past AS (PARTITION BY user_id {_PRIOR_ROWS_WINDOW}))"""

POINT_IN_TIME_FEATURES = f"""
WITH {_FEATURE_CTES} SELECT *, past_mean + movie_effect + user_effect AS prediction FROM features"""

BACKDATED_SCORES = f"""
WITH {_FEATURE_CTES},
days AS (SELECT unnest(['2002-01-01', '2007-01-01', '2012-01-01'])::DATE AS as_of),
past AS (SELECT * FROM features JOIN days ON rated_at < epoch(as_of)),
overall AS (SELECT as_of, avg(rating) AS mu FROM past GROUP BY ALL),
by_movie AS (SELECT as_of, movie_id, count(*) AS n, sum(rating) AS total FROM past GROUP BY ALL),
by_user AS (
    SELECT as_of, user_id, count(*) AS n, sum(rating - past_mean - movie_effect) AS total
    FROM past GROUP BY ALL)
SELECT request_id, user_id, movie_id, as_of, coalesce(mu, 2.75) AS past_mean,
    coalesce(by_movie.n, 0) AS n_movie_past, coalesce(by_user.n, 0) AS n_user_past,
    coalesce((by_movie.total - by_movie.n * mu) / (by_movie.n + 5), 0) AS movie_effect,
    coalesce(by_user.total / (by_user.n + 5), 0) AS user_effect,
    past_mean + movie_effect + user_effect AS prediction
FROM (SELECT * FROM score_requests, days)
LEFT JOIN overall USING (as_of)
LEFT JOIN by_movie USING (as_of, movie_id)
LEFT JOIN by_user USING (as_of, user_id)"""

LEAKAGE_BY_YEAR = f"""
WITH {_FEATURE_CTES}, {effects("counted", "features")}
SELECT year({RATING_DATE})::INT AS rating_year, count(*) AS n_ratings,
    count(*) FILTER (n_user_past = 0) AS n_new_user,
    count(*) FILTER (n_movie_past = 0) AS n_new_movie,
    {rmse("past_mean + movie_effect + user_effect")} AS point_in_time_rmse,
    {rmse()} AS hindsight_rmse
FROM scored GROUP BY ALL"""


def _dense_core_ctes(min_degrees: list[int]) -> str:
    """Build CTEs ending in `core`: the pairs left once k-core pruning converges, per `minimum`."""
    degree_columns = """count(*) OVER (PARTITION BY minimum, user_id) AS n_user_movies,
        count(*) OVER (PARTITION BY minimum, movie_id) AS n_movie_raters"""
    meets_min_degree = "least(n_user_movies, n_movie_raters) >= minimum"
    return f"""RECURSIVE {VALID_RATINGS_CTE},
minimums AS (SELECT unnest({min_degrees}) AS minimum),
peeled AS (
    SELECT minimum, 0 AS step, user_id, movie_id, {degree_columns}
    FROM (SELECT DISTINCT user_id, movie_id FROM counted), minimums
    UNION ALL
    SELECT minimum, step + 1, user_id, movie_id, {degree_columns}
    FROM (
        SELECT minimum, step, user_id, movie_id FROM peeled
        QUALIFY {meets_min_degree} AND NOT bool_and({meets_min_degree}) OVER (PARTITION BY minimum))),
core AS (SELECT * FROM peeled QUALIFY bool_and({meets_min_degree}) OVER (PARTITION BY minimum, step))"""


DENSE_CORE_RATINGS = f"""
WITH {_dense_core_ctes([10])}
SELECT counted.*, n_user_movies, n_movie_raters FROM counted JOIN core USING (user_id, movie_id)"""

DENSE_CORE_SIZES = f"""
WITH {_dense_core_ctes([5, 10, 20])}
SELECT minimum, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT user_id || ' ' || movie_id) AS n_pairs, count(rating) AS n_ratings,
    n_pairs / nullif(n_users * n_movies, 0) AS density
FROM minimums LEFT JOIN (core JOIN counted USING (user_id, movie_id)) USING (minimum)
GROUP BY minimum"""
