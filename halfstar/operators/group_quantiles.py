"""Exact order statistics and quantiles for any number of groups of any size.

Spark's exact `percentile` keeps all distinct values of a group in one buffer. This module instead
counts rows per distinct value and range-partitions the counts, so a large group can span several
partitions. Each group starts with a header row holding its size, so running totals give every value
both its rank and the group size without a join on the group key.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns, is_finite
from halfstar.operators.running import with_running_totals
from halfstar.sources.scratch import materialize


def order_statistics(
    rows: DataFrame, column: str, by: Sequence[str], **ranks: str
) -> DataFrame:
    """Return `n_rows` and the value at each named rank (1-based, ascending) for each group.

    Each rank is a SQL expression over `n_rows`; an out-of-range rank gives null. Nulls, NaN and
    infinities are ignored, groups with no finite values are omitted, and null keys form a
    group.
    """
    value = F.col(column).cast("double").alias("_value")
    value_counts = materialize(
        rows.filter(is_finite(column))
        .groupBy(*by, value)
        .agg(F.count("*").alias("_n_equal"))
    )
    group_sizes = value_counts.groupBy(*by).agg(F.sum("_n_equal").alias("_size"))
    ranked = with_running_totals(
        value_counts.unionByName(group_sizes, allowMissingColumns=True),
        ["_value"],
        by,
        n_rows=F.col("_size"),
        _n_up_to=F.col("_n_equal"),
    )
    agg_exprs = (
        f"max(if(({rank}) BETWEEN _n_up_to - _n_equal + 1 AND _n_up_to, _value, NULL)) AS {name}"
        for name, rank in ranks.items()
    )
    return (
        ranked.filter("_value IS NOT NULL")
        .groupBy(*by, "n_rows")
        .agg(*sql_columns(*agg_exprs))
    )


def group_quantiles(
    rows: DataFrame, column: str, by: Sequence[str], **probabilities: Fraction | float
) -> DataFrame:
    """Return `n_rows` and each named quantile per group, interpolated at probability * (n - 1).

    Rows are filtered as in `order_statistics`.
    """
    if not probabilities or not all(0 <= prob <= 1 for prob in probabilities.values()):
        raise ValueError("Give at least one share, each between 0 and 1")
    ranks, quantile_exprs = {}, []
    for name, prob in probabilities.items():
        index, weight = exact_product_sql("n_rows - 1", prob)
        lower, upper = f"_below_{name}", f"_above_{name}"
        ranks |= {lower: f"{index} + 1", upper: f"least({index} + 2, n_rows)"}
        interpolated = f"{lower} * (1 - {weight}) + {upper} * {weight}"
        quantile_exprs.append(
            f"if({lower} = {upper}, {lower}, {interpolated}) AS {name}"
        )
    order_stats = order_statistics(rows, column, by, **ranks)
    return order_stats.select(*by, "n_rows", *sql_columns(*quantile_exprs))


def exact_product_sql(count: str, fraction: Fraction | float) -> tuple[str, str]:
    """Return SQL for the integer and fractional parts of count * fraction, reading 0.1 as 1/10."""
    numerator, denominator = Fraction(str(fraction)).as_integer_ratio()
    scaled = f"cast({count} AS decimal(19)) * {numerator}"
    return (
        f"({scaled} div {denominator})",
        f"(double({scaled} % {denominator}) / {denominator})",
    )
