"""Date expressions on epoch seconds, always in UTC regardless of the session time zone.

The last two digits of a rating's timestamp are effectively random. They provide reproducible
dataset splits without a seed, a shuffle or stored split assignments.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def epoch_day(seconds_expr: str = "rated_at") -> Column:
    """Return the days since 1970-01-01, rounded down, so second -1 maps to day -1."""
    return F.expr(f"int(floor({seconds_expr} / {SECONDS_PER_DAY}))")


def utc_date(seconds_expr: str = "rated_at") -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(epoch_day(seconds_expr))


def received_date() -> Column:
    """Return the UTC date on which the service first received a feed event."""
    return utc_date("unix_seconds(received_at)")


def timestamp_last_digit() -> Column:
    """Return the last decimal digit of `rated_at`, which gives ten roughly equal buckets."""
    return F.expr("int(abs(rated_at % 10))")


def in_training_split() -> Column:
    """Check whether `rated_at` ends in 0."""
    return F.expr("rated_at % 10 = 0")


def in_holdout_split() -> Column:
    """Check whether `rated_at` ends in 90 to 99, which is independent of its last digit."""
    return F.expr("abs(rated_at % 100) >= 90")


def in_calibration_split() -> Column:
    """Check whether `rated_at` ends in 80 to 89, the split used to fit second-stage models."""
    return F.expr("abs(rated_at % 100) BETWEEN 80 AND 89")
