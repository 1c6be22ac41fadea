"""Kendall's tau-b rank correlation, computed without enumerating row pairs.

Duplicate rows are aggregated into one weighted point. Sorted by x and then y, a pair of points is
discordant if the earlier has the greater y, so the problem reduces to counting inversions. The
points are range-partitioned, and inversions are counted within each partition. Across partitions
only the partition id matters, which leaves the same problem on fewer points: x is replaced by the
partition id and the axes are swapped. This repeats until the remaining points fit in one partition.
The concordant count is then derived from the discordant and tie counts.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns, is_finite, sum_columns
from halfstar.operators.reshape import union_tables
from halfstar.session import get_shuffle_partitions, spread
from halfstar.sources.scratch import materialize_with_metrics

# The target range size is the number of points per task, clamped to these bounds.
MIN_RANGE, MAX_RANGE = 1 << 12, 1 << 20

# Use decimals because pair counts overflow 64 bits at around four billion rows.
_WIDE_WEIGHT = "cast(weight AS decimal(17))"


def kendall_tau(
    df: DataFrame,
    x_col: str,
    y_col: str,
    by: Sequence[str] = (),
    max_range: int = MAX_RANGE,
) -> DataFrame:
    """Compute `n_rows`, `n_concordant`, `n_discordant`, `tau_b` and `concordance` per group.

    `concordance` is the fraction of pairs differing in `y_col` that `x_col` orders the same way,
    with ties counting as half. Each measure is null if ties leave it no comparable pairs.

    Supports any number of groups of any size; null keys form a group. Rows in which either numeric
    column is null, NaN or infinite are ignored. `max_range` controls the task size and does not
    affect the result.
    """
    keys = [f"key{i}" for i in range(len(by))]
    valid_df = (
        df.filter(is_finite(x_col, y_col))
        .select(*by, x_col, y_col)
        .toDF(*keys, "x", "y")
    )
    points, metrics = materialize_with_metrics(
        valid_df.groupBy(valid_df.columns).agg(F.count("*").alias("weight")),
        size="count(1)",
    )
    # Count the ordered row pairs, including self-pairs, that are tied in x, in y or in both.
    n_pairs = f"{_WIDE_WEIGHT} * weight"
    x_groups = spread(points, *keys, "x").groupBy(*keys, "x")
    by_x = x_groups.agg(F.expr(f"sum({n_pairs}) AS same_both"), *sum_columns("weight"))
    by_y = points.groupBy(*keys, "y").agg(*sum_columns("weight"))
    partials = union_tables(
        by_x.selectExpr(*keys, "weight AS n_rows", f"{n_pairs} AS same_x", "same_both"),
        by_y.selectExpr(*keys, f"{n_pairs} AS same_y"),
        *_count_discordant_pairs(points, keys, metrics["size"], max_range),
    )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in partials.columns[len(keys) :]
    )
    n_untied = "cast((n_all - same_x - same_y + same_both) / 2 AS decimal(38))"
    net_concordant = "double(n_concordant - n_discordant)"
    return (
        partials.groupBy(keys)
        .agg(*totals)
        .selectExpr("*", "cast(n_rows AS decimal(17)) * n_rows AS n_all")
        .selectExpr("*", f"{n_untied} - n_discordant AS n_concordant")
        .selectExpr(
            "*",
            "double(n_all - same_x) AS apart_x",
            "double(n_all - same_y) AS apart_y",
        )
        .select(
            *(F.col(key).alias(name) for key, name in zip(keys, by)),
            *("n_rows", "n_concordant", "n_discordant"),
            F.expr(
                f"try_divide(2 * {net_concordant}, sqrt(apart_x * apart_y)) AS tau_b"
            ),
            F.expr(f"0.5D + try_divide({net_concordant}, apart_y) AS concordance"),
        )
    )


def count_weighted_inversions(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return, for each element, the total weight of the earlier elements with a greater rank.

    Two ranks are ordered by their most significant differing bit. Stable partitioning on each bit
    in turn keeps elements with the same higher bits contiguous and in their original order.
    """
    order = np.arange(len(ranks))
    counts = np.zeros(len(ranks), np.int64)
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        prefixes = ranks[order] >> bit
        is_set = prefixes % 2 == 1
        masked_weights = weights[order] * is_set
        prior_weight = masked_weights.cumsum() - masked_weights
        is_run_start = np.diff(prefixes >> 1, prepend=-1) != 0
        counts[order] += (
            prior_weight - np.maximum.accumulate(prior_weight * is_run_start)
        ) * ~is_set
        order = np.append(order[~is_set], order[is_set])
    return counts


def _count_discordant_pairs(
    points: DataFrame, keys: Sequence[str], n_points: int, max_range: int
) -> Iterator[DataFrame]:
    """Yield materialized partial `n_discordant` counts per group, one DataFrame per level."""
    points_per_task = math.ceil(n_points / get_shuffle_partitions(points.sparkSession))
    range_size = min(max(points_per_task, MIN_RANGE), max_range)
    n_ranges = None
    while n_ranges != 1:
        # Cap the number of ranges: after two levels a group still has one point per pair of ranges.
        n_ranges = max(
            min(math.ceil(n_points / range_size), math.isqrt(n_points) // 2), 1
        )
        ranges = points.repartitionByRange(n_ranges, *keys, "x", "y")
        ranges = ranges.sortWithinPartitions(*keys, "x", "y").select(
            *keys, "y", "weight"
        )
        schema = f"{ranges.schema.toDDL()}, n_passed bigint, is_open boolean"
        reduced, metrics = materialize_with_metrics(
            ranges.mapInArrow(partial(_count_range_inversions, keys), schema)
            .select(*keys, "weight", "n_passed", "is_open", F.col("y").alias("x"))
            .withColumn("y", F.spark_partition_id())
            .groupBy(*keys, "is_open", F.expr("if(is_open, x, NULL) AS x"), "y")
            .agg(
                *sql_columns(f"sum({_WIDE_WEIGHT} * n_passed) AS n_discordant"),
                *sum_columns("weight"),
            ),
            size="count_if(is_open)",
        )
        yield reduced.select(*keys, "n_discordant")
        points = reduced.filter("is_open")
        n_points = metrics["size"]


def _count_range_inversions(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each point's inversions within the partition, and flag groups that may span others."""
    if not (buffered := list(batches)):
        return
    points = pa.Table.from_batches(buffered)
    is_group_start = np.zeros(len(points), bool)
    for key in keys:
        codes = pc.dictionary_encode(
            points[key].combine_chunks(), null_encoding="encode"
        )
        is_group_start[1:] |= np.diff(codes.indices) != 0
    group_ids = is_group_start.cumsum()
    unique_y = np.unique_inverse(points["y"].to_numpy())
    # Rank later groups above earlier ones so that no inversions are counted across groups.
    ranks = np.unique_inverse(
        group_ids * len(points) + unique_y.inverse_indices
    ).inverse_indices
    inversions = count_weighted_inversions(ranks, points["weight"].to_numpy())
    is_boundary_group = (group_ids == 0) | (group_ids == group_ids[-1])
    with_counts = points.append_column("n_passed", pa.array(inversions))
    yield from with_counts.append_column(
        "is_open", pa.array(is_boundary_group)
    ).to_batches()
