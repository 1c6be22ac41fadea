"""Reference SQL for the `exploration` queries."""

from halfstar.functions.genres import GENRES, NO_GENRES, flag_column_name
from halfstar.plans.common_sql import (
    VALID_RATINGS_CTE,
    DISTINCT_COUNTS,
    MEAN_DATE,
    ON_SCALE,
    RATERS_PER_MOVIE,
    RATING_DATE,
    SPLIT_CTES,
    SUMMARY_AGGREGATES,
    catalogue,
)


def _mean_histogram_sql(group_key: str, count_alias: str) -> str:
    return f"""
WITH {VALID_RATINGS_CTE},
means AS (SELECT avg(rating) AS mean FROM counted GROUP BY {group_key}),
bins AS (SELECT step / 4 AS bin_centre FROM range(21) AS t(step))
SELECT bin_centre, count(*) AS {count_alias}
FROM means JOIN bins ON bin_centre - 0.125 < mean AND mean <= bin_centre + 0.125
GROUP BY bin_centre"""


def _genre_profile_sql(group_key: str) -> str:
    genre_flags = ", ".join(
        f"max(if(contains(genres, '{genre}'), 1, 0)) AS \"{flag_column_name(genre)}\""
        for genre in GENRES
    )
    return f"""
WITH {VALID_RATINGS_CTE}
SELECT {group_key}, count(*) AS n_ratings, avg(rating) AS mean_rating, {genre_flags}
FROM counted LEFT JOIN movies USING (movie_id) GROUP BY {group_key}"""


RATINGS_AUDIT = f"""
WITH {catalogue()},
counts AS (
    SELECT count(*) AS total,
        count(*) FILTER (rating IS NULL) AS null_rating,
        count(*) FILTER (NOT {ON_SCALE}) AS off_scale,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
        count(*) - count(DISTINCT (user_id, ratings.movie_id)) AS repeated_pair,
        count(*) FILTER (catalogue.movie_id IS NULL) AS unknown_movie,
        count(catalogue.movie_id) FILTER (release_year IS NULL) AS no_year,
        count(*) FILTER (year({RATING_DATE}) < release_year) AS before_release
    FROM ratings LEFT JOIN catalogue ON ratings.movie_id = catalogue.movie_id)
UNPIVOT counts ON COLUMNS(*) INTO NAME finding VALUE n_rows"""

MOVIE_MEAN_HISTOGRAM = _mean_histogram_sql("movie_id", "n_movies")
USER_MEAN_HISTOGRAM = _mean_histogram_sql("user_id", "n_users")

USER_GENRE_PROFILE = _genre_profile_sql("user_id")
MOVIE_GENRE_PROFILE = _genre_profile_sql("movie_id")

GENRE_REACH = f"""
WITH {VALID_RATINGS_CTE}, {catalogue()}
SELECT genre, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users
FROM counted JOIN movie_genres USING (movie_id) RIGHT JOIN standard USING (genre)
GROUP BY genre"""

RELEASE_YEAR_MEANS = f"""
WITH {VALID_RATINGS_CTE}, {catalogue()}
SELECT release_year, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM counted LEFT JOIN catalogue USING (movie_id) GROUP BY release_year"""

RELEASE_YEAR_TREND = f"""
WITH means AS ({RELEASE_YEAR_MEANS}),
near AS (
    SELECT a.*, b.release_year - a.release_year AS x, b.mean_rating AS y,
        b.n_ratings * pow(1 - pow(abs(x) / 15, 3), 3) AS w
    FROM means AS a JOIN means AS b ON abs(b.release_year - a.release_year) < 15),
centred AS (
    SELECT *, sum(w * x) OVER own / sum(w) OVER own AS mx,
        sum(w * y) OVER own / sum(w) OVER own AS my
    FROM near WINDOW own AS (PARTITION BY release_year))
SELECT release_year, n_ratings, mean_rating,
    my - mx * coalesce(sum(w * (x - mx) * (y - my)) / nullif(sum(w * pow(x - mx, 2)), 0), 0)
        AS trend
FROM centred GROUP BY release_year, n_ratings, mean_rating, mx, my"""

DECADE_STATS = f"""
WITH {VALID_RATINGS_CTE}, {catalogue()}
SELECT decade, {SUMMARY_AGGREGATES}, {MEAN_DATE}
FROM counted LEFT JOIN catalogue USING (movie_id) GROUP BY decade"""

GENRE_STATS = f"""
WITH {VALID_RATINGS_CTE}, {catalogue()}
SELECT genre, row_number() OVER (ORDER BY avg(rating) DESC, genre)::INT AS place,
    count(DISTINCT movie_id) AS n_movies,
    round_even(avg(release_year), 0)::INT AS mean_release_year,
    count(DISTINCT user_id) AS n_raters, {RATERS_PER_MOVIE},
    avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating, {MEAN_DATE}
FROM counted JOIN catalogue USING (movie_id) JOIN movie_genres USING (movie_id)
GROUP BY genre"""

CATALOGUE_TAG_REPORT = f"""
WITH {VALID_RATINGS_CTE}, {catalogue()},
tags AS (SELECT DISTINCT unnest(string_split(genres, '|')) AS tag FROM movies),
tagged AS (
    SELECT * FROM catalogue JOIN tags ON contains(genres, tag) JOIN counted USING (movie_id)
    WHERE tag NOT IN ('', '{NO_GENRES}')),
statistics AS (
    SELECT tag, row_number() OVER (ORDER BY avg(rating) DESC, tag)::INT AS place,
        count(DISTINCT movie_id) AS n_movies,
        round_even(avg(release_year), 0)::INT AS mean_release_year,
        count(DISTINCT user_id) AS n_raters, {RATERS_PER_MOVIE},
        avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating, {MEAN_DATE}
    FROM tagged GROUP BY tag),
best AS (
    SELECT tag, movie_id AS top_movie_id, title AS top_title, avg(rating) AS top_mean_rating
    FROM tagged GROUP BY tag, movie_id, title HAVING count(DISTINCT user_id) >= 10
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY avg(rating) DESC, movie_id) = 1)
SELECT * FROM statistics LEFT JOIN best USING (tag)"""

MONTHLY_RATING_STATS = f"""
WITH {VALID_RATINGS_CTE},
monthly AS (SELECT *, date_trunc('month', {RATING_DATE})::DATE AS month_start FROM counted),
marked AS (SELECT *, min(month_start) OVER (PARTITION BY user_id) AS first_month FROM monthly)
SELECT month_start, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters,
    count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT user_id) FILTER (month_start = first_month) AS n_new_raters,
    avg(rating) AS mean_rating
FROM marked GROUP BY month_start"""

EXPLORATION_REPORT = f"""
WITH {SPLIT_CTES}, {catalogue()},
working AS (SELECT * FROM split LEFT JOIN catalogue USING (movie_id) WHERE subset = 'working'),
labelled AS (
    SELECT 'all' AS section, 'all' AS label, * FROM working
    UNION ALL SELECT 'year', coalesce(release_year::VARCHAR, 'unknown'), * FROM working
    UNION ALL SELECT 'decade', coalesce(decade, 'unknown'), * FROM working
    UNION ALL SELECT 'genre', genre, working.* FROM working JOIN movie_genres USING (movie_id))
SELECT section, label, count(*) AS n_ratings, {DISTINCT_COUNTS},
    avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM labelled GROUP BY section, label"""

EXACT_MEAN_QUANTILES = f"""
WITH {VALID_RATINGS_CTE},
means AS (
    SELECT 'movie' AS kind, avg(rating) AS x FROM counted GROUP BY movie_id
    UNION ALL SELECT 'user', avg(rating) FROM counted GROUP BY user_id),
found AS (
    SELECT kind, unnest([0, 1, 5, 25, 50, 75, 95, 99, 100]) AS percent,
        unnest(quantile_cont(x, [0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1])) AS mean_rating
    FROM means GROUP BY kind)
SELECT found.*, count(*) FILTER (x <= mean_rating + 1e-12) AS n_up_to
FROM found JOIN means USING (kind) GROUP BY ALL"""
