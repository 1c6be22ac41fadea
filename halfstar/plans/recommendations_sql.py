"""Reference SQL for the `recommendations` queries. Evaluates all pairs, so use on small data."""

from halfstar.plans.common_sql import IS_HOLDOUT_CANDIDATE, VALID_RATINGS_CTE, effects

RECOMMEND_UNSEEN_MOVIES = f"""
WITH {VALID_RATINGS_CTE},
qualifying AS (
    SELECT movie_id FROM counted SEMI JOIN movies USING (movie_id)
    GROUP BY movie_id HAVING count(DISTINCT user_id) >= 10),
unseen AS (
    SELECT * FROM (SELECT * FROM (SELECT DISTINCT user_id FROM counted), qualifying)
    ANTI JOIN counted USING (user_id, movie_id)),
{effects("counted", "unseen")}
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(m, 9) DESC, movie_id)::INT AS place,
    movie_id, prediction
FROM scored QUALIFY place <= 10"""

RECOMMENDATION_HIT_RATE = f"""
WITH {VALID_RATINGS_CTE},
train AS (SELECT * FROM counted WHERE NOT {IS_HOLDOUT_CANDIDATE}),
liked AS (
    SELECT DISTINCT user_id, movie_id FROM counted ANTI JOIN train USING (user_id, movie_id)
    WHERE rating >= 4),
users AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id),
strategies(strategy) AS (VALUES ('best_rated'), ('most_rated')),
merits AS (
    SELECT strategy, movie_id,
        if(strategy = 'best_rated', avg(rating), count(DISTINCT user_id)) AS merit
    FROM train, strategies GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 10),
lists AS (
    SELECT * FROM (SELECT * FROM users, merits) ANTI JOIN train USING (user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY strategy, user_id ORDER BY merit DESC, movie_id) <= 10),
hits AS (
    SELECT strategy, user_id, count(*) AS n
    FROM lists JOIN liked USING (user_id, movie_id) GROUP BY ALL),
per_user AS (
    SELECT strategy, n_liked, coalesce(n, 0) AS n
    FROM (SELECT * FROM users, strategies) LEFT JOIN hits USING (strategy, user_id))
SELECT strategy, count(n) AS n_users, coalesce(sum(n), 0)::BIGINT AS n_hits,
    avg((n > 0)::INT) AS hit_rate, avg(n / n_liked) AS mean_recall
FROM strategies LEFT JOIN per_user USING (strategy) GROUP BY strategy"""

SIMILAR_MOVIES = f"""
WITH {VALID_RATINGS_CTE},
latest AS (
    SELECT * FROM counted QUALIFY
        row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1),
pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
        corr(a.rating, b.rating) AS similarity
    FROM latest AS a JOIN latest AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT
        AS place,
    neighbour_id, n_common, similarity
FROM pairs WHERE n_common >= 10 AND isfinite(similarity) AND round(similarity, 9) > 0
QUALIFY place <= 10"""
