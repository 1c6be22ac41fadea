"""Common table expressions shared by the reference SQL queries (DuckDB dialect).

The queries implement each definition as directly as possible and share no logic with the Spark code.
"""

from halfstar.functions.genres import GENRES, NO_GENRES, flag_column_name

ON_SCALE = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
DAY_NUMBER = "floor(rated_at / 86400)::INT"
RATING_DATE = f"(DATE '1970-01-01' + {DAY_NUMBER})"
LAST_DIGIT = "(abs(rated_at) % 10)"
IS_HOLDOUT_CANDIDATE = "(abs(rated_at) % 100 >= 90)"

DISTINCT_COUNTS = (
    "count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_raters"
)
RATERS_PER_MOVIE = "round_even(count(DISTINCT user_id) / count(DISTINCT movie_id), 0)::BIGINT AS raters_per_movie"
MEAN_DATE = f"DATE '1970-01-01' + floor(avg({DAY_NUMBER}))::INT AS mean_date"
SUMMARY_AGGREGATES = f"""{DISTINCT_COUNTS}, {RATERS_PER_MOVIE},
    round_even(sum(rating) * 1000 / count(*), 0) / 1000 AS mean_rating,
    round_even(stddev_samp(rating), 3) AS sd_rating"""

GENRE_FLAGS = ", ".join(
    f"contains(genres, '{tag}') AS \"{flag_column_name(tag)}\""
    for tag in (NO_GENRES, *GENRES)
)

VALID_RATINGS_CTE = f"counted AS (SELECT * FROM ratings WHERE {ON_SCALE})"

TRAIN_TEST_CTES = f"""{VALID_RATINGS_CTE},
train AS (SELECT * FROM counted WHERE {LAST_DIGIT} = 0),
test AS (SELECT * FROM counted WHERE {LAST_DIGIT} <> 0)"""

SPLIT_CTES = f"""{VALID_RATINGS_CTE},
vouched AS (
    SELECT *, {IS_HOLDOUT_CANDIDATE} AS candidate,
        user_id IN (SELECT user_id FROM counted WHERE NOT {IS_HOLDOUT_CANDIDATE}) AS user_seen,
        movie_id IN (SELECT movie_id FROM counted WHERE NOT {IS_HOLDOUT_CANDIDATE}) AS movie_seen
    FROM counted),
split AS (
    SELECT *, if(candidate AND user_seen AND movie_seen, 'holdout', 'working') AS subset
    FROM vouched)"""

EVENTS_CTE = f"""counted_events AS (
    SELECT DISTINCT event_id, user_id, movie_id, rating, rated_at,
        DATE '1970-01-01' + floor(epoch(received_at) / 86400)::INT AS received_date
    FROM rating_feed WHERE user_id IS NOT NULL AND {ON_SCALE})"""


def catalogue(source: str = "movies") -> str:
    """Build the `catalogue` (with year and decade), `standard` (genres) and `movie_genres` CTEs."""
    return rf"""dated AS (
    SELECT *, try_cast(regexp_extract(title, '\(([1|2][0|9][0-9][0-9])\)', 1) AS INT)
        AS release_year
    FROM {source}),
catalogue AS (
    SELECT *, CASE WHEN release_year < 1910 THEN 1910 WHEN release_year > 2000 THEN 2000
        ELSE release_year // 10 * 10 END || 's' AS decade
    FROM dated),
standard AS (SELECT unnest({list(GENRES)}) AS genre),
movie_genres AS (SELECT movie_id, genre FROM catalogue JOIN standard ON contains(genres, genre))"""


def effects(train: str, to_score: str, penalties: str = "SELECT 5, 5") -> str:
    """Build the `scored` CTE: `to_score` with effects fit on `train`, per movie/user penalty pair."""
    return effects_by_trial(
        f"(SELECT 0 AS trial, * FROM {train})",
        f"(SELECT 0 AS trial, * FROM {to_score})",
        penalties,
    )


def effects_by_trial(train: str, to_score: str, penalties: str = "SELECT 5, 5") -> str:
    """Build the same CTEs as `effects`, fitting a separate model for each value of `trial`."""
    return f"""grid(movie_penalty, user_penalty) AS ({penalties}),
means AS (SELECT trial, avg(rating) AS mu, count(*) AS n_train FROM {train} GROUP BY ALL),
fitting AS (SELECT * FROM {train} JOIN means USING (trial), grid),
by_movie AS (
    SELECT trial, movie_penalty, user_penalty, movie_id, count(*) AS n_movie,
        sum(rating - mu) / (count(*) + movie_penalty) AS m
    FROM fitting GROUP BY 1, 2, 3, 4),
by_user AS (
    SELECT trial, movie_penalty, user_penalty, user_id, count(*) AS n_user,
        sum(rating - mu - m) / (count(*) + user_penalty) AS u
    FROM fitting JOIN by_movie USING (trial, movie_penalty, user_penalty, movie_id)
    GROUP BY 1, 2, 3, 4),
scored AS (
    SELECT *, mu + coalesce(m, 0) + coalesce(u, 0) AS prediction
    FROM (SELECT * FROM {to_score}, grid)
    LEFT JOIN means USING (trial)
    LEFT JOIN by_movie USING (trial, movie_penalty, user_penalty, movie_id)
    LEFT JOIN by_user USING (trial, movie_penalty, user_penalty, user_id))"""


def rmse(prediction: str = "prediction") -> str:
    """Build the aggregate expression for the RMSE of `prediction`."""
    return f"sqrt(avg(pow({prediction} - rating, 2)))"


def support_band(support: str) -> str:
    """Build a CASE expression that buckets a training rating count, where null means zero."""
    return f"CASE WHEN {support} IS NULL THEN '0' WHEN {support} < 10 THEN '1-9' ELSE '10+' END"


def strata(source: str, value_col: str, n_groups: int) -> str:
    """Build the `strata` CTE of intervals between distinct quantiles, using exact positions."""
    return f"""sorted AS (
    SELECT {value_col} AS x, row_number() OVER (ORDER BY {value_col}) - 1 AS place FROM {source}),
positions AS (
    SELECT step * (SELECT max(place) FROM sorted) AS scaled FROM range({n_groups + 1}) AS t(step)),
breaks AS (
    SELECT DISTINCT below.x + (above.x - below.x) * (scaled % {n_groups}) / {n_groups} AS bound
    FROM positions
    JOIN sorted AS below ON below.place = scaled // {n_groups}
    JOIN sorted AS above ON above.place = (scaled + {n_groups - 1}) // {n_groups}),
strata AS (
    SELECT (row_number() OVER w)::INT AS stratum, bound AS lower_bound,
        coalesce(lead(bound) OVER w, bound) AS upper_bound
    FROM breaks WINDOW w AS (ORDER BY bound)
    QUALIFY lower_bound < upper_bound OR stratum = 1)"""
