"""Prediction intervals for ratings, using split conformal prediction (Vovk et al., 2005).

The margins are exact order statistics of the residuals on held-out rows. If new ratings are
exchangeable with those rows, the intervals achieve at least the nominal coverage for any model and
error distribution. Margins are calibrated per user and movie support band, so the guarantee also
holds for cold starts, and separately for each tail, because residuals are negatively skewed.
Residuals tied with a margin count as covered, so coverage may exceed the nominal level.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import TIE_DECIMALS, sql_columns
from halfstar.functions.scale import MAX_RATING, MIN_RATING, clip_to_scale
from halfstar.models.diagnostics import support_buckets
from halfstar.operators.group_quantiles import exact_product_sql, order_statistics
from halfstar.sources.scratch import materialize

BANDS = ["user_band", "movie_band"]

_RESIDUAL = f"round(rating - prediction, {TIE_DECIMALS})"


def calibrate_intervals(scored_df: DataFrame, coverages: Sequence[float]) -> DataFrame:
    """Materialize `n_calibration`, `lower_margin` and `upper_margin` per `coverage` and `BANDS`.

    `scored_df` must have `rating`, `prediction`, and the user and movie support columns. Margins
    are null for a band with too few rows to guarantee the coverage.
    """
    if not coverages or not all(0 < coverage < 1 for coverage in coverages):
        raise ValueError("Give at least one coverage, each between 0 and 1")
    ranks, stack_rows = {}, []
    for i, coverage in enumerate(set(coverages)):
        tail_rank, _ = exact_product_sql(
            "n_rows + 1", (1 - Fraction(str(coverage))) / 2
        )
        ranks |= {f"lower_{i}": tail_rank, f"upper_{i}": f"n_rows + 1 - {tail_rank}"}
        stack_rows.append(f"{coverage}D, lower_{i}, upper_{i}")
    residuals_df = scored_df.select(
        *support_buckets(), F.expr(f"{_RESIDUAL} AS residual")
    )
    margins_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (coverage, lower_margin, upper_margin)"
    quantiles_df = order_statistics(residuals_df, "residual", BANDS, **ranks)
    return materialize(
        quantiles_df.selectExpr(*BANDS, "n_rows AS n_calibration", margins_expr)
    )


def with_intervals(
    scored_df: DataFrame, margins_df: DataFrame, coverages: Sequence[float]
) -> DataFrame:
    """Return each row once per `coverage`, with its margins and `lowest` and `highest` bounds.

    Intervals are clipped to the rating scale and span the full scale when margins are missing.
    """
    coverage_col = F.explode(F.lit(sorted(set(coverages)))).alias("coverage")
    bound_specs = {"lowest": ("lower", MIN_RATING), "highest": ("upper", MAX_RATING)}
    bounds = {
        name: F.coalesce(clip_to_scale(f"(prediction + {side}_margin)"), F.lit(default))
        for name, (side, default) in bound_specs.items()
    }
    # The margins are safe to broadcast: at most nine rows per coverage level.
    return (
        scored_df.select("*", *support_buckets(), coverage_col)
        .join(F.broadcast(margins_df), ["coverage", *BANDS], "left")
        .withColumns({"n_calibration": F.zeroifnull("n_calibration"), **bounds})
    )


def observed_coverage(intervals_df: DataFrame) -> DataFrame:
    """Compute the empirical coverage and `mean_width` of rated rows per `coverage` and `BANDS`."""
    is_covered = f"nvl({_RESIDUAL} BETWEEN lower_margin AND upper_margin, true)"
    keys = "coverage", *BANDS, "n_calibration", "lower_margin", "upper_margin"
    return intervals_df.groupBy(*keys).agg(
        *sql_columns(
            "count(*) AS n_ratings",
            f"avg(int({is_covered})) AS covered_share",
            "avg(highest - lowest) AS mean_width",
        )
    )
