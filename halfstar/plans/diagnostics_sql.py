"""Reference SQL for the `diagnostics` queries. The bootstrap is tested against analytical results."""

from halfstar.plans.common_sql import (
    LAST_DIGIT,
    RATING_DATE,
    TRAIN_TEST_CTES,
    catalogue,
    effects,
    rmse,
    strata,
    support_band,
)

_ALL_SCORED_CTES = f"{TRAIN_TEST_CTES}, {effects('train', 'counted')}"

RATING_DATE_EFFECTS = f"""
WITH {_ALL_SCORED_CTES},
periods AS (
    SELECT *, unnest(['year', 'month', 'year_month', 'weekday', 'none']) AS grain,
        unnest([strftime(day, '%Y'), monthname(day), strftime(day, '%Y-%m'), dayname(day), NULL])
            AS period
    FROM (SELECT *, {RATING_DATE} AS day FROM scored)),
period_effects AS (
    SELECT grain, period, sum(rating - prediction) / (count(*) + 5) AS effect
    FROM periods WHERE {LAST_DIGIT} = 0 AND period IS NOT NULL GROUP BY ALL)
SELECT p.grain, (SELECT count(*) FROM period_effects WHERE grain = p.grain) AS n_periods,
    {rmse("prediction + coalesce(effect, 0)")} AS rmse
FROM periods AS p LEFT JOIN period_effects USING (grain, period)
WHERE {LAST_DIGIT} <> 0 GROUP BY p.grain"""

GENRE_COMBINATION_EFFECTS = f"""
WITH {_ALL_SCORED_CTES},
tagged AS (SELECT * FROM scored LEFT JOIN movies USING (movie_id)),
combinations AS (
    SELECT genres, count(*) AS n_train, sum(rating - prediction) / (count(*) + 5) AS effect
    FROM tagged WHERE {LAST_DIGIT} = 0 AND genres IS NOT NULL GROUP BY genres),
score AS (
    SELECT {rmse()} AS rmse_without, {rmse("prediction + coalesce(effect, 0)")} AS rmse_with
    FROM tagged LEFT JOIN combinations USING (genres) WHERE {LAST_DIGIT} <> 0)
SELECT * FROM combinations, score"""

ERROR_BY_SUPPORT = f"""
WITH {TRAIN_TEST_CTES}, {effects("train", "test", "VALUES (0, 0), (5, 5)")}
SELECT {support_band("n_user")} AS user_band, {support_band("n_movie")} AS movie_band,
    count(*) // 2 AS n_test,
    {rmse("if(movie_penalty = 0, prediction, NULL)")} AS plain_rmse,
    {rmse("if(movie_penalty = 5, prediction, NULL)")} AS regularized_rmse
FROM scored GROUP BY ALL"""

ERROR_BY_GENRE_DECADE = f"""
WITH {TRAIN_TEST_CTES}, {effects("train", "test")}, {catalogue()},
labels AS (
    SELECT movie_id, 'genre' AS section, genre AS label FROM movie_genres
    UNION ALL SELECT movie_id, 'decade', decade FROM catalogue WHERE decade IS NOT NULL)
SELECT section, label, count(*) AS n_test, avg(prediction - rating) AS mean_error, {rmse()} AS rmse
FROM scored JOIN labels USING (movie_id) GROUP BY ALL"""

_ROUNDED_CTE = (
    "rounded AS (SELECT * REPLACE (round(prediction, 9) AS prediction) FROM scored)"
)

PREDICTION_STRATA = f"""
WITH {TRAIN_TEST_CTES}, {effects("train", "test")}, {_ROUNDED_CTE}, {strata("rounded", "prediction", 10)}
SELECT stratum, lower_bound, upper_bound, count(*) AS n_test, avg(prediction) AS mean_prediction,
    avg(rating) AS mean_rating, {rmse()} AS rmse
FROM strata JOIN rounded ON prediction <= upper_bound AND (prediction > lower_bound OR stratum = 1)
GROUP BY ALL"""


def _rank_agreement_sql(source: str, key: str) -> str:
    """Build SQL for Kendall's statistics, counting lower and tied predictions per rating value."""
    return f"""points AS (
    SELECT {key}, prediction, rating, count(*) AS n FROM {source} GROUP BY ALL),
running AS (
    SELECT *, sum(n) OVER (PARTITION BY {key}, rating ORDER BY prediction) AS n_up_to
    FROM points),
met AS (
    SELECT own.*, if(other.prediction = own.prediction, own.n * other.n, 0) AS n_same,
        coalesce(own.n * n_up_to, 0) - n_same AS n_lower
    FROM (SELECT * FROM points, (SELECT DISTINCT rating AS level FROM points)) AS own
    ASOF LEFT JOIN running AS other
        ON own.{key} = other.{key} AND level = other.rating
        AND own.prediction >= other.prediction),
pairs AS (
    SELECT {key}, sum(if(level = rating, n, 0))::BIGINT AS n_rows,
        sum(if(level < rating, n_lower, 0)) AS agree, sum(if(level > rating, n_lower, 0)) AS differ,
        sum(if(level < rating, n_same, 0)) AS same_prediction,
        sum(if(level = rating, n_lower, 0)) AS same_rating
    FROM met GROUP BY ALL)
SELECT {key}, n_rows, agree::DECIMAL(38) AS n_concordant, differ::DECIMAL(38) AS n_discordant,
    (agree - differ) / nullif(
        sqrt((agree + differ + same_prediction) * (agree + differ + same_rating)), 0) AS tau_b,
    (agree + same_prediction / 2) / nullif(agree + differ + same_prediction, 0) AS concordance
FROM pairs"""


RANK_AGREEMENT = f"""
WITH {TRAIN_TEST_CTES}, {effects("train", "test", "VALUES (0, 0), (5, 5)")}, {_ROUNDED_CTE},
models AS (SELECT if(movie_penalty = 0, 'plain', 'regularized') AS model, * FROM rounded),
{_rank_agreement_sql("models", "model")}"""

USER_RANK_AGREEMENT = f"""
WITH {TRAIN_TEST_CTES}, {effects("train", "test")}, {_ROUNDED_CTE}, {_rank_agreement_sql("rounded", "user_id")}"""
