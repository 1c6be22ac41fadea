"""Statistics computed from additive aggregates.

Sums of half-star ratings and of their squares are exact in binary floating point. Partial
aggregates can therefore be merged in any order, across tasks, batches or days, and still produce
bit-identical statistics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores equal to this many decimals are tied; smaller differences come from summation order.
TIE_DECIMALS = 9


def sql_columns(*exprs: str) -> list[Column]:
    """Convert SQL expressions to columns for `agg` and `select`."""
    return [F.expr(expr) for expr in exprs]


def sum_columns(*names: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return sql_columns(*(f"sum({name}) AS {name}" for name in names))


def number(value: float | None) -> Column:
    """Return a nullable double literal."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def rating_aggregates() -> list[Column]:
    """Return the `n_ratings`, `rating_sum` and `square_sum` aggregates for a group of ratings."""
    return sql_columns(
        "count(1) AS n_ratings",
        "sum(rating) AS rating_sum",
        "sum(rating * rating) AS square_sum",
    )


def mean_and_stddev() -> dict[str, Column]:
    """Derive the mean and sample standard deviation (null for one row) from `rating_aggregates`."""
    sum_sq_dev = "greatest(square_sum - rating_sum * (rating_sum / n_ratings), 0)"
    return {
        "mean_rating": F.expr("rating_sum / n_ratings"),
        "sd_rating": F.expr(
            f"sqrt(if(n_ratings > 1, {sum_sq_dev} / (n_ratings - 1), NULL))"
        ),
    }


def rmse(prediction: str = "prediction", actual: str = "rating") -> Column:
    """Return the root mean squared error as an aggregate expression.

    The result is null if any prediction is null, as skipping those rows would overstate accuracy.
    """
    error = f"(({prediction}) - {actual})"
    return F.expr(f"if(count({error}) = count(1), sqrt(avg({error} * {error})), NULL)")


def weighted_bit_sum(mask_col: str, weights: Sequence[float]) -> Column:
    """Sum `weights[i]` for each bit i that is set in an integer column."""
    terms = (
        f"bit_get({mask_col}, {i}) * {float(w)!r}D" for i, w in enumerate(weights) if w
    )
    return F.expr(" + ".join(terms) or "0D")


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns, or null if `weights` is empty."""
    products = [F.col(name) * float(weight) for name, weight in weights.items()]
    return sum(products[1:], products[0]) if products else number(None)


def is_finite(*columns: str) -> Column:
    """Check that all the given numeric columns are neither NaN nor infinite."""
    # Spark sorts NaN above infinity.
    return F.expr(
        " AND ".join(f"abs(double(`{name}`)) < double('inf')" for name in columns)
    )
