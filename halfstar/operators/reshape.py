"""Helpers for combining DataFrames."""

from functools import reduce

from pyspark.sql import DataFrame


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null.

    Unioning partial results and aggregating once takes fewer shuffles than joining them, and
    unlike a join it keeps null keys together.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
