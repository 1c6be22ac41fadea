"""Reference SQL for the `live` output tables after the entire feed has been processed."""

from halfstar.plans.common_sql import (
    VALID_RATINGS_CTE,
    EVENTS_CTE,
    RATING_DATE,
    catalogue,
    effects,
    rmse,
)

STREAM_INGEST_RATINGS = f"""
WITH {EVENTS_CTE}, {catalogue()}
SELECT event_id, user_id, movie_id, rating, {RATING_DATE} AS rating_date, title, genres,
    release_year, decade
FROM counted_events LEFT JOIN catalogue USING (movie_id)"""

STREAM_MOVIE_STATS = f"""
WITH {EVENTS_CTE}
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters,
    avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating, max(rated_at) AS last_rated_at
FROM counted_events GROUP BY movie_id"""

STREAM_TOP_MOVIE_PER_GENRE = f"""
WITH {catalogue()}, stats AS ({STREAM_MOVIE_STATS})
SELECT genre, movie_id, title, n_raters, mean_rating
FROM stats JOIN movies USING (movie_id) JOIN movie_genres USING (movie_id) WHERE n_raters >= 10
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, movie_id) = 1"""

STREAM_DAILY_GENRE_STATS = f"""
WITH {EVENTS_CTE}, {catalogue()},
labelled AS (
    SELECT *, 'all' AS genre FROM counted_events
    UNION ALL SELECT * FROM counted_events JOIN movie_genres USING (movie_id))
SELECT {RATING_DATE} AS rating_date, genre, count(*) AS n_ratings,
    count(*) FILTER (received_date > {RATING_DATE}) AS n_late, avg(rating) AS mean_rating
FROM labelled GROUP BY 1, 2"""

STREAM_LATEST_RATINGS = f"""
WITH {EVENTS_CTE}
SELECT user_id, movie_id, event_id, rating, rated_at FROM counted_events
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1
"""

STREAM_PREDICTION_ERROR = f"""
WITH {VALID_RATINGS_CTE}, {EVENTS_CTE}, {effects("counted", "counted_events")}
SELECT received_date, count(*) AS n_events, count(*) FILTER (m IS NULL OR u IS NULL) AS n_cold,
    avg(prediction - rating) AS mean_error, {rmse()} AS rmse
FROM scored GROUP BY received_date"""
