"""Reference SQL for the queries in `tuning`. Refits the model for each hyperparameter setting."""

from halfstar.plans.common_sql import (
    VALID_RATINGS_CTE,
    LAST_DIGIT,
    RATING_DATE,
    SPLIT_CTES,
    TRAIN_TEST_CTES,
    effects,
    effects_by_trial,
    rmse,
)

_PENALTY_GRID_SQL = "SELECT step / 4, step / 4 FROM range(41) AS t(step)"


def _is_best_sql(error_column: str, tiebreakers: str) -> str:
    return f"row_number() OVER (ORDER BY round({error_column}, 9), {tiebreakers}) = 1 AS is_best"


def _holdout_score_sql(train_table: str) -> str:
    return f"""
WITH {SPLIT_CTES},
working AS (SELECT * FROM split WHERE subset = 'working'),
train AS (SELECT * FROM working WHERE {LAST_DIGIT} = 0),
test AS (SELECT * FROM working WHERE {LAST_DIGIT} <> 0),
holdout AS (SELECT * FROM split WHERE subset = 'holdout'),
best AS (
    WITH {effects("train", "test", _PENALTY_GRID_SQL)}
    SELECT movie_penalty AS penalty, n_train, count(*) AS n_test, {rmse()} AS test_rmse
    FROM scored GROUP BY 1, 2 ORDER BY round(test_rmse, 9), penalty LIMIT 1),
final AS (
    WITH {effects(train_table, "holdout", "SELECT penalty, penalty FROM best")}
    SELECT count(*) AS n_holdout, {rmse()} AS holdout_rmse FROM scored)
SELECT penalty, n_train, n_test, n_holdout, test_rmse, holdout_rmse FROM best, final"""


LAMBDA_SWEEP = f"""
WITH {TRAIN_TEST_CTES}, {effects("train", "test", _PENALTY_GRID_SQL)}
SELECT *, {_is_best_sql("rmse", "penalty")}
FROM (SELECT movie_penalty AS penalty, {rmse()} AS rmse FROM scored GROUP BY ALL)"""

TWO_PENALTY_SWEEP = f"""
WITH {TRAIN_TEST_CTES},
{effects("train", "test", "SELECT a::INT, b::INT FROM range(11) AS s(a), range(11) AS t(b)")}
SELECT *, {_is_best_sql("rmse", "movie_penalty, user_penalty")}
FROM (SELECT movie_penalty, user_penalty, {rmse()} AS rmse FROM scored GROUP BY ALL)"""

CROSS_VALIDATED_LAMBDA = f"""
WITH {VALID_RATINGS_CTE},
folds AS (SELECT {LAST_DIGIT} % 5 AS trial, * FROM counted),
rest AS (SELECT * FROM range(5) AS t(trial) JOIN counted ON {LAST_DIGIT} % 5 <> trial),
{effects_by_trial("rest", "folds", _PENALTY_GRID_SQL)},
errors AS (SELECT movie_penalty AS penalty, trial, {rmse()} AS rmse FROM scored GROUP BY ALL)
SELECT *, {_is_best_sql("mean_rmse", "penalty")}
FROM (SELECT penalty, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse
    FROM errors GROUP BY penalty)"""

MIN_RATERS_SWEEP = f"""
WITH {TRAIN_TEST_CTES},
known AS (
    SELECT movie_id, count(DISTINCT user_id) AS n_raters, avg(rating) AS mean
    FROM train GROUP BY movie_id),
errors AS (
    SELECT min_raters::INT AS min_raters,
        (SELECT count(*) FROM known WHERE n_raters >= t.min_raters) AS n_trusted,
        {rmse("if(n_raters >= min_raters, mean, (SELECT avg(rating) FROM train))")} AS rmse
    FROM test LEFT JOIN known USING (movie_id), range(1, 51) AS t(min_raters)
    GROUP BY t.min_raters)
SELECT *, {_is_best_sql("rmse", "min_raters")} FROM errors"""

LEARNING_CURVE = f"""
WITH {SPLIT_CTES},
sizes AS (SELECT * FROM range(1, 11) AS t(trial), split),
train AS (SELECT * FROM sizes WHERE subset = 'working' AND {LAST_DIGIT} < trial),
holdout AS (SELECT * FROM sizes WHERE subset = 'holdout'),
{effects_by_trial("train", "holdout")}
SELECT trial::INT AS tenths, (SELECT count(*) FROM train WHERE trial = t.trial) AS n_train,
    (SELECT {rmse()} FROM scored WHERE trial = t.trial) AS holdout_rmse
FROM range(1, 11) AS t(trial)"""

YEARLY_BACKTEST = f"""
WITH {VALID_RATINGS_CTE},
yearly AS (SELECT year({RATING_DATE}) AS trial, * FROM counted),
earlier AS (
    SELECT * FROM (SELECT DISTINCT trial FROM yearly) JOIN counted ON year({RATING_DATE}) < trial),
{effects_by_trial("earlier", "yearly")}
SELECT trial::INT AS test_year, n_train, count(*) AS n_test,
    count(*) FILTER (m IS NULL OR u IS NULL) AS n_cold,
    {rmse("mu")} AS baseline_rmse, {rmse()} AS model_rmse
FROM scored WHERE n_train > 0 GROUP BY ALL"""

FINAL_HOLDOUT_SCORE = _holdout_score_sql("train")
REFIT_HOLDOUT_SCORE = _holdout_score_sql("working")
