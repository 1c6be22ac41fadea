"""Reference SQL for the `comparisons` queries."""

from halfstar.plans.common_sql import (
    IS_HOLDOUT_CANDIDATE,
    VALID_RATINGS_CTE,
    DAY_NUMBER,
    EVENTS_CTE,
    SPLIT_CTES,
    catalogue,
    effects,
)

_TRAIN_HOLDOUT_CTES = f"""{VALID_RATINGS_CTE},
train AS (SELECT * FROM counted WHERE NOT {IS_HOLDOUT_CANDIDATE}),
holdout AS (SELECT * FROM counted WHERE {IS_HOLDOUT_CANDIDATE})"""


def _compare_samples_sql(key: str) -> str:
    """Build SQL for rank-based statistics per `key` of `samples`, given `value` and `is_second`."""
    return f"""ranked AS (
    SELECT *, (sum(1 - is_second::INT) OVER whole)::BIGINT AS n_first,
        (sum(is_second::INT) OVER whole)::BIGINT AS n_second,
        abs(n_second * sum(1 - is_second::INT) OVER so_far
            - n_first * sum(is_second::INT) OVER so_far) AS gap,
        lead(value) OVER so_far - value AS width,
        (rank() OVER so_far + count(*) OVER so_far) / 2 AS mid_rank
    FROM samples WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY {key}), so_far AS (PARTITION BY {key} ORDER BY value)),
totals AS (
    SELECT {key}, n_first, n_second, nullif(n_first * n_second, 0)::DOUBLE AS n_pairs,
        max(gap) AS widest, first(value ORDER BY gap DESC, value) AS widest_at,
        coalesce(sum(gap * width), 0) AS area, widest / sqrt(n_pairs * count(*)) AS scaled,
        sum(mid_rank) FILTER (is_second) - n_second * (n_second + 1) / 2 AS wins,
        sqrt(n_pairs * var_samp(mid_rank) / count(*)) AS wins_error
    FROM ranked GROUP BY 1, 2, 3)
SELECT {key}, n_first, n_second, widest / n_pairs AS ks_distance,
    if(n_pairs > 0, widest_at, NULL) AS ks_at,
    if(scaled < 0.1, 1, list_sum(list_transform(
        range(1, 101), lambda k: 2 * pow(-1, k - 1) * exp(-2 * pow(k * scaled, 2))))) AS ks_p_value,
    area / n_pairs AS mover_distance, wins / n_pairs AS superiority,
    (wins - n_pairs / 2) / nullif(wins_error, 0) AS rank_z
FROM totals"""


SPLIT_DISTRIBUTION_GAPS = f"""
WITH {SPLIT_CTES}, {catalogue()},
wide AS (
    SELECT subset = 'holdout' AS is_second, rating, {DAY_NUMBER} AS rating_day, release_year,
        count(*) OVER (PARTITION BY movie_id) AS n_movie_ratings,
        count(*) OVER (PARTITION BY user_id) AS n_user_ratings
    FROM split LEFT JOIN catalogue USING (movie_id)),
samples AS (UNPIVOT wide ON COLUMNS(* EXCLUDE is_second) INTO NAME measure VALUE value),
{_compare_samples_sql("measure")}"""

FEED_DRIFT = f"""
WITH {_TRAIN_HOLDOUT_CTES}, {EVENTS_CTE},
unseen AS (FROM holdout UNION ALL BY NAME FROM counted_events),
{effects("train", "unseen")},
wide AS (
    SELECT event_id IS NOT NULL AS is_second, rating, round(rating - prediction, 9) AS residual,
        round(prediction, 9) AS prediction, coalesce(n_movie, 0) AS movie_support,
        coalesce(n_user, 0) AS user_support
    FROM scored),
samples AS (UNPIVOT wide ON COLUMNS(* EXCLUDE is_second) INTO NAME measure VALUE value),
{_compare_samples_sql("measure")}"""

LIKE_SEPARATION = f"""
WITH {_TRAIN_HOLDOUT_CTES}, {catalogue()}, {effects("train", "holdout")},
samples AS (
    SELECT genre, round(prediction, 9) AS value, rating >= 4 AS is_second
    FROM scored JOIN movie_genres USING (movie_id)),
{_compare_samples_sql("genre")}"""
