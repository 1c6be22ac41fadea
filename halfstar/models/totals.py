"""Training and test totals per group.

A prediction that is constant within a group can be fitted and scored from five sums per group.
Models based on movie attributes or calendar periods therefore need one pass over the ratings and
no join back to them.
"""

import math

from pyspark.sql import Column, DataFrame

from halfstar.functions.measures import sql_columns, sum_columns

SPLIT_TOTALS = ("n_train", "train_sum", "n_test", "test_sum", "test_squares")


def split_totals(
    df: DataFrame, in_train: Column, *keys: str | Column, value: str = "rating"
) -> DataFrame:
    """Compute the `SPLIT_TOTALS` of `value` per key; test rows have `in_train` false."""
    return (
        df.withColumn("in_train", in_train)
        .groupBy(*keys)
        .agg(
            *sql_columns(
                "count_if(in_train) AS n_train",
                f"sum(if(in_train, {value}, 0)) AS train_sum",
                "count_if(NOT in_train) AS n_test",
                f"sum(if(in_train, 0, {value})) AS test_sum",
                f"sum(if(in_train, 0, {value} * {value})) AS test_squares",
            )
        )
    )


def roll_up_totals(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll the totals up to a coarser grouping."""
    return totals.groupBy(*keys).agg(*sum_columns(*SPLIT_TOTALS))


def squared_error_sql(prediction: str) -> str:
    """Build SQL for a group's sum of squared test errors, given a constant `prediction`."""
    return f"(test_squares - ({prediction}) * (2 * test_sum - n_test * ({prediction})))"


def pooled_rmse_sql(prediction: str) -> str:
    """Build SQL for the test RMSE across all groups, given a per-group `prediction`."""
    return f"sqrt(abs(try_divide(sum({squared_error_sql(prediction)}), sum(n_test))))"


def rmse_from_sse(sse: float | None, n_rows: int | None) -> float | None:
    """Convert a sum of squared errors to RMSE; return None if it is missing or covers no rows."""
    return math.sqrt(abs(sse) / n_rows) if sse is not None and n_rows else None
