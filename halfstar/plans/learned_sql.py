"""Reference SQL for naive Bayes. The other learned models are tested on holdout accuracy."""

from halfstar.plans.common_sql import VALID_RATINGS_CTE, catalogue

NAIVE_BAYES_RATINGS = f"""
WITH {VALID_RATINGS_CTE}, {catalogue()},
features AS (
    SELECT movie_id, 'decade' AS feature, coalesce(decade, 'none') AS level, 11 AS n_levels
    FROM catalogue
    UNION ALL
    SELECT movie_id, genre, if(contains(genres, genre), 'yes', 'no'), 2 FROM catalogue, standard),
classes AS (SELECT rating, count(*) AS n FROM counted JOIN movies USING (movie_id) GROUP BY rating),
agreeing AS (
    SELECT rating, feature, level, count(*) AS n_agreeing
    FROM counted JOIN features USING (movie_id) GROUP BY ALL),
weights AS (
    SELECT movie_id, rating, n * product((coalesce(n_agreeing, 0) + 1) / (n + n_levels)) AS weight
    FROM (SELECT * FROM features, classes) LEFT JOIN agreeing USING (rating, feature, level)
    GROUP BY movie_id, rating, n)
SELECT movie_id, rating, weight / sum(weight) OVER (PARTITION BY movie_id) AS probability
FROM weights"""
