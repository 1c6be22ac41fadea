"""Ranking by a sort order: global row numbers, top N, and top N per group.

The sort order must have no ties, so its last column is normally the key.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_local_table

Order = Sequence[Column | str]

# `monotonically_increasing_id` uses this many low bits for the row number, below the partition id.
_ROW_NUMBER_BITS = 33


def with_place(df: DataFrame, order: Order, output_col: str = "place") -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition.

    Each partition of a distributed sort numbers its own rows. Only the partition sizes are
    collected, to compute each partition's starting offset.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("serial", F.monotonically_increasing_id())
    ).withColumn("range_no", F.shiftright("serial", _ROW_NUMBER_BITS))
    partition_sizes = sorted(sorted_df.groupBy("range_no").count().collect())
    start_ranks = accumulate((size for _, size in partition_sizes), initial=1)
    offsets_df = create_local_table(
        df.sparkSession,
        zip((partition_id for partition_id, _ in partition_sizes), start_ranks),
        "range_no bigint, first_place bigint",
    )
    rank = F.expr(f"first_place + serial % {1 << _ROW_NUMBER_BITS} AS {output_col}")
    return sorted_df.join(F.broadcast(offsets_df), "range_no").select(*df.columns, rank)


def top(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top `n` rows with their rank as `place`. Each task emits only its own top `n`."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_per_group(df: DataFrame, group_col: str, order: Order, n: int) -> DataFrame:
    """Return the top `n` rows of each group with their rank as `place`.

    Spark applies the limit in every task before the shuffle (for `n` up to 1,000 by default), so
    a large group is never shuffled to one task in full.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", rank).filter(f"place <= {n}")
