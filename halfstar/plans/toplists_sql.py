"""Reference SQL for the queries in `toplists`."""

from halfstar.plans.common_sql import VALID_RATINGS_CTE, catalogue

_STATS = f"""{VALID_RATINGS_CTE}, {catalogue()},
stats AS (
    SELECT movie_id, title, genres, release_year, decade, count(*) AS n_ratings,
        count(DISTINCT user_id) AS n_raters, avg(rating) AS mean_rating
    FROM counted JOIN catalogue USING (movie_id) GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY mean_rating DESC, movie_id) AS place
    FROM stats WHERE n_raters >= 10)"""

MOVIE_STATS = f"WITH {_STATS} SELECT * FROM stats"

MOVIE_RANKING = (
    f"WITH {_STATS} SELECT movie_id, place, n_raters, mean_rating FROM ranked"
)

TOP_MOVIES = f"""
WITH {_STATS}
SELECT place::INT AS place, movie_id, title, genres, decade, n_raters, mean_rating
FROM ranked WHERE place <= 30"""

TOP_MOVIE_PER_DECADE = f"""
WITH {_STATS}
SELECT decade, movie_id, title, n_raters, mean_rating FROM ranked WHERE decade IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY decade)"""

TOP_MOVIE_PER_GENRE = f"""
WITH {_STATS}
SELECT genre, movie_id, title, replace(genre, 'Film-Noir', 'Film Noir') || ': ' || title AS label,
    n_raters, mean_rating
FROM ranked JOIN movie_genres USING (movie_id)
QUALIFY place = min(place) OVER (PARTITION BY genre)"""

TOP_MOVIES_REGULARIZED = f"""
WITH {VALID_RATINGS_CTE},
scores AS (
    SELECT movie_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating,
        mu + sum(rating - mu) / (count(*) + 5) AS score
    FROM counted JOIN movies USING (movie_id), (SELECT avg(rating) AS mu FROM counted)
    GROUP BY movie_id, title, mu)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, movie_id)::INT AS place, *
FROM scores QUALIFY place <= 30"""

UNBEATEN_MOVIES = f"""
WITH {VALID_RATINGS_CTE},
stats AS (
    SELECT movie_id, title, count(DISTINCT user_id) AS n_raters, avg(rating) AS mean_rating,
        stddev_samp(rating) AS sd_rating, round(sd_rating, 9) AS spread
    FROM counted JOIN movies USING (movie_id) GROUP BY movie_id, title HAVING n_raters >= 10)
SELECT * EXCLUDE spread, 0::BIGINT AS n_beaten_by FROM stats AS a
WHERE NOT EXISTS (
    SELECT 1 FROM stats AS b
    WHERE b.n_raters >= a.n_raters AND b.mean_rating >= a.mean_rating AND b.spread <= a.spread
        AND (b.n_raters > a.n_raters OR b.mean_rating > a.mean_rating OR b.spread < a.spread))"""
