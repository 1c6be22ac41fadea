"""Reference SQL for the queries in `uncertainty`."""

from halfstar.plans.common_sql import (
    IS_HOLDOUT_CANDIDATE,
    VALID_RATINGS_CTE,
    effects,
    support_band,
)


def _interval_ctes(scoring_source: str, coverage_percents: list[int]) -> str:
    """Build CTEs ending in `intervals`: each scored row per coverage, with margins and bounds."""
    return f"""{VALID_RATINGS_CTE},
train AS (SELECT * FROM counted WHERE abs(rated_at) % 100 < 80),
unseen AS (
    SELECT *, false AS is_asked FROM counted WHERE abs(rated_at) % 100 BETWEEN 80 AND 89
    UNION ALL BY NAME SELECT *, true AS is_asked FROM {scoring_source}),
{effects("train", "unseen")},
banded AS (
    SELECT *, {support_band("n_user")} AS user_band, {support_band("n_movie")} AS movie_band,
        round(rating - prediction, 9) AS residual, unnest({coverage_percents}) AS promised
    FROM scored),
margins AS (
    SELECT promised, user_band, movie_band, len(sorted) AS n_calibration,
        (len(sorted) + 1) * (100 - promised) // 200 AS outside,
        sorted[outside] AS lower_margin, sorted[len(sorted) + 1 - outside] AS upper_margin
    FROM (
        SELECT promised, user_band, movie_band, list(residual ORDER BY residual) AS sorted
        FROM banded WHERE NOT is_asked GROUP BY ALL)),
intervals AS (
    SELECT *, least(greatest(coalesce(prediction + lower_margin, 0.5), 0.5), 5) AS lowest,
        least(greatest(coalesce(prediction + upper_margin, 5), 0.5), 5) AS highest
    FROM banded LEFT JOIN margins USING (promised, user_band, movie_band) WHERE is_asked)"""


RATING_INTERVALS = f"""
WITH {_interval_ctes("score_requests", [90])}
SELECT request_id, user_id, movie_id, prediction, lowest, highest FROM intervals"""

INTERVAL_COVERAGE = f"""
WITH {_interval_ctes(f"counted WHERE {IS_HOLDOUT_CANDIDATE}", [50, 80, 90, 95])}
SELECT promised / 100 AS coverage, user_band, movie_band,
    coalesce(n_calibration, 0) AS n_calibration, lower_margin, upper_margin, count(*) AS n_ratings,
    avg(coalesce(residual BETWEEN lower_margin AND upper_margin, true)::INT) AS covered_share,
    avg(highest - lowest) AS mean_width
FROM intervals GROUP BY ALL"""
