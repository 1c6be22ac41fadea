"""Approximate counts of frequent column values, using fixed-size sketches."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.measures import sql_columns

# Sketches are merged per bucket first, so no single task merges those of all input partitions.
MERGE_BUCKETS = 256


def with_merge_bucket(df: DataFrame) -> DataFrame:
    """Add the merge bucket as `lane`. It is constant per task, so map-side grouping is free."""
    return df.selectExpr("*", f"spark_partition_id() % {MERGE_BUCKETS} AS lane")


def approx_frequent_counts(
    df: DataFrame, keys: Sequence[str], error: float
) -> tuple[int, list[Counter]]:
    """Return the row count and approximate value counts for each key column.

    Counts are off by at most `error` times the row count. This takes one pass and shuffles only
    sketches. Each bucket reports the values that exceed that fraction of its rows, so little more
    than `MERGE_BUCKETS / error` counts are ever collected.
    """
    sketch_args = f"{math.ceil(2 / error)}, {math.ceil(8 / error)}"
    sketch_exprs = (f"approx_top_k({key}, {sketch_args}) AS {key}" for key in keys)
    frequent_exprs = (
        f"filter({key}, entry -> entry.count > n_rows * {error!r}D) AS {key}"
        for key in keys
    )
    buckets = (
        with_merge_bucket(df)
        .groupBy("lane")
        .agg(*sql_columns("count(1) AS n_rows", *sketch_exprs))
        .selectExpr("n_rows", *frequent_exprs)
        .collect()
    )
    counts = [
        sum((Counter(dict(bucket[key])) for bucket in buckets), Counter())
        for key in keys
    ]
    return sum(bucket.n_rows for bucket in buckets), counts
