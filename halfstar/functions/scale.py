"""The half-star rating scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
VALID_RATINGS = tuple(half_stars / 2 for half_stars in range(1, 11))


def is_valid_rating(rating: str = "rating") -> Column:
    """Check whether the rating is one of 0.5, 1, ..., 5; false for NaN and null for null."""
    return F.expr(
        f"{rating} BETWEEN {MIN_RATING}D AND {MAX_RATING}D"
        f" AND rint({rating} * 2) = {rating} * 2"
    )


def clip_to_scale(prediction: str) -> Column:
    """Clip the prediction to [`MIN_RATING`, `MAX_RATING`], preserving nulls."""
    return F.expr(
        f"CASE WHEN {prediction} < {MIN_RATING}D THEN {MIN_RATING}D"
        f" WHEN {prediction} > {MAX_RATING}D THEN {MAX_RATING}D ELSE {prediction} END"
    )


def bin_centre(value: str, width: float) -> Column:
    """Round to the nearest multiple of `width`; values on a bin edge go to the lower bin."""
    return F.expr(f"ceil({value} / {width}D - 0.5D) * {width}D")
