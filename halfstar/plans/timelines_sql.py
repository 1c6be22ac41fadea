"""Reference SQL for the queries in `timelines`."""

from halfstar.plans.common_sql import VALID_RATINGS_CTE, EVENTS_CTE

FEED_RATING_CHANGES = f"""
WITH {VALID_RATINGS_CTE}, {EVENTS_CTE},
known AS (
    SELECT user_id, movie_id, rated_at, max(rating) AS rating
    FROM (SELECT * FROM counted UNION ALL BY NAME SELECT * FROM counted_events) GROUP BY ALL)
SELECT event_id, e.user_id, e.movie_id, e.rating, e.rated_at, k.rating AS previous_rating,
    k.rated_at AS previous_rated_at, e.rating - k.rating AS change
FROM counted_events AS e ASOF LEFT JOIN known AS k
    ON e.user_id = k.user_id AND e.movie_id = k.movie_id AND e.rated_at > k.rated_at"""


def _trailing_window_sql(key: str, days: int) -> str:
    frame = f"RANGE BETWEEN {days * 86400} PRECEDING AND 1 PRECEDING"
    return f"(PARTITION BY {key} ORDER BY rated_at {frame})"


RECENT_ACTIVITY_FEATURES = f"""
WITH {VALID_RATINGS_CTE}
SELECT *, count(*) OVER last_month AS n_movie_30d, count(*) OVER last_year AS n_movie_365d,
    avg(rating) OVER last_month AS mean_movie_30d, avg(rating) OVER last_year AS mean_movie_365d,
    count(*) OVER last_day AS n_user_1d, avg(rating) OVER last_day AS mean_user_1d
FROM counted
WINDOW last_month AS {_trailing_window_sql("movie_id", 30)}, last_year AS {_trailing_window_sql("movie_id", 365)},
    last_day AS {_trailing_window_sql("user_id", 1)}"""

RATING_SESSIONS = f"""
WITH {VALID_RATINGS_CTE},
paused AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
    FROM counted),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY rated_at) AS number
    FROM paused)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
    count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM numbered GROUP BY user_id, number"""


def _quantile_date_sql(quantile: float) -> str:
    return f"DATE '1970-01-01' + floor(round(quantile_cont(rated_at, {quantile}), 3) / 86400)::INT"


MOVIE_LIFETIMES = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, {_quantile_date_sql(0.1)} AS early_date, {_quantile_date_sql(0.5)} AS median_date,
    {_quantile_date_sql(0.9)} AS late_date, (late_date - early_date)::INT AS active_days
FROM counted GROUP BY movie_id"""
