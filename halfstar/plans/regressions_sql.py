"""Reference SQL for the year models in `regressions`. The other models are tested against NumPy."""

from halfstar.plans.common_sql import TRAIN_TEST_CTES, catalogue, rmse

_RELEASE_YEAR_CTES = f"""{TRAIN_TEST_CTES}, {catalogue()},
train_years AS (SELECT rating, release_year FROM train LEFT JOIN catalogue USING (movie_id)),
test_years AS (
    SELECT rating, release_year, (SELECT avg(rating) FROM train) AS mu
    FROM test LEFT JOIN catalogue USING (movie_id))"""

LINEAR_YEAR_MODEL = f"""
WITH {_RELEASE_YEAR_CTES},
line AS (
    SELECT if(count(DISTINCT release_year) > 1, regr_slope(rating, release_year), NULL) AS slope,
        avg(rating) - coalesce(slope, 0) * avg(release_year) AS intercept, count(*) AS n_fitted
    FROM train_years WHERE release_year IS NOT NULL)
SELECT intercept, slope, n_fitted, count(*) FILTER (release_year IS NULL) AS n_fallback,
    {rmse("coalesce(intercept + coalesce(slope, 0) * release_year, mu)")} AS test_rmse
FROM test_years, line GROUP BY ALL"""

LINEAR_YEAR_LEVEL_MODEL = f"""
WITH {_RELEASE_YEAR_CTES},
levels AS (
    SELECT release_year, count(*) AS n, avg(rating) AS fitted_rating FROM train_years GROUP BY 1),
tested AS (SELECT release_year, count(*) AS n FROM test_years GROUP BY 1),
score AS (
    SELECT {rmse("coalesce(fitted_rating, mu)")} AS test_rmse
    FROM test_years LEFT JOIN levels USING (release_year))
SELECT release_year, coalesce(levels.n, 0) AS n_train, coalesce(tested.n, 0) AS n_test,
    fitted_rating, test_rmse
FROM levels FULL JOIN tested USING (release_year), score
WHERE release_year IS NOT NULL"""
