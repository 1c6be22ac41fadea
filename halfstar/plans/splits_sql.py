"""Reference SQL for the queries in `splits`. Random samples are tested by checking invariants."""

from halfstar.plans.common_sql import (
    VALID_RATINGS_CTE,
    DAY_NUMBER,
    MEAN_DATE,
    SPLIT_CTES,
    SUMMARY_AGGREGATES,
    strata,
)

_SUBSET_CTES = f"""{SPLIT_CTES},
sets AS (SELECT * FROM split UNION ALL SELECT * REPLACE ('full' AS subset) FROM split)"""

RATING_STRATA = f"""
WITH {VALID_RATINGS_CTE}, {strata("counted", "rating", 5)}
SELECT stratum, lower_bound, upper_bound, count(rating) AS n_ratings,
    (count(rating) + 9) // 10 AS n_to_draw
FROM strata LEFT JOIN counted ON rating <= upper_bound AND (rating > lower_bound OR stratum = 1)
GROUP BY ALL"""

HOLDOUT_GUARD = f"""
WITH {SPLIT_CTES}
SELECT user_id, movie_id, rating, rated_at, subset,
    CASE WHEN NOT user_seen AND NOT movie_seen THEN 'both' WHEN NOT user_seen THEN 'user'
        WHEN NOT movie_seen THEN 'movie' END AS returned_for
FROM split"""

SPLIT_DESCRIPTIVES = f"""
WITH {_SUBSET_CTES}
SELECT subset, {SUMMARY_AGGREGATES}, {MEAN_DATE} FROM sets GROUP BY subset"""

SPLIT_BALANCE_TABLE = f"""
WITH {_SUBSET_CTES},
described AS (SELECT subset, {SUMMARY_AGGREGATES}, avg({DAY_NUMBER}) AS mean_day FROM sets GROUP BY subset),
names AS (
    SELECT unnest(['n_movies', 'n_raters', 'raters_per_movie', 'mean_rating', 'sd_rating',
        'mean_day']) AS statistic),
long AS (UNPIVOT described ON COLUMNS(* EXCLUDE subset) INTO NAME statistic VALUE amount)
SELECT statistic,
    max(amount) FILTER (subset = 'full') AS full_set,
    max(amount) FILTER (subset = 'working') AS working_set,
    max(amount) FILTER (subset = 'holdout') AS holdout_set
FROM names LEFT JOIN long USING (statistic) GROUP BY statistic"""

RATING_HISTOGRAM = f"""
WITH {SPLIT_CTES}
SELECT subset, rating, count(*) AS n_ratings,
    count(*) / sum(count(*)) OVER (PARTITION BY subset) AS share
FROM split GROUP BY subset, rating"""
