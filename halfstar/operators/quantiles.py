"""Exact quantiles of a column of any size and skew, by selection instead of sorting.

A mergeable sketch brackets each target rank between two values of the column. One pass counts the
values equal to and between these pivots. A rank in a bucket of identical values is resolved
immediately, regardless of the bucket's size. For the other ranks, the few values between their
pivots are materialized and searched recursively. The sketch bounds the rank error, so each round
narrows the search roughly a thousandfold for any distribution. Only sketches and counts are
shuffled or collected.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence, Set
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns, is_finite
from halfstar.sources.scratch import materialize

# Maximum rank error of the sketch, as a fraction of the row count.
SKETCH_ERROR = 1e-4


@dataclass(frozen=True)
class Quantile:
    """A quantile's `value` and the number of column values less than or equal to it."""

    value: float
    n_up_to: int


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[Fraction | float],
    likely: Sequence[float] = (),
    error: float = SKETCH_ERROR,
) -> list[Quantile]:
    """Return the quantile for each probability, interpolated at position probability * (n - 1).

    Nulls, NaN and infinities are ignored, and the list is empty if no values remain. If the column
    holds only the `likely` values, one pass is enough. `likely` and `error` never affect results.
    """
    # Convert via str so that 0.1 is exactly 1/10 rather than the nearest binary fraction.
    probabilities = [Fraction(str(prob)) for prob in probabilities]
    if not probabilities or not all(0 <= prob <= 1 for prob in probabilities):
        raise ValueError("Give at least one share, each between 0 and 1")
    values = df.filter(is_finite(column)).select(
        F.col(column).cast("double").alias("value")
    )
    histogram = _Histogram.of(
        values, likely or _approx_quantile_bounds(values, probabilities, error)
    )
    if not histogram.cells:
        return []
    positions = [prob * (histogram.ends[-1] - 1) for prob in probabilities]
    by_rank = histogram.select(
        {round_fn(p) for p in positions for round_fn in (math.floor, math.ceil)}, error
    )
    return [
        _interpolate(by_rank[math.floor(p)], by_rank[math.ceil(p)], p % 1)
        for p in positions
    ]


def bucket_index(column: str, bounds: Sequence[float]) -> Column:
    """Count the ascending bounds below the value, using a binary search of nested CASE clauses."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        branches = (
            f"THEN {build_search_sql(mid + 1, high)} ELSE {build_search_sql(low, mid)}"
        )
        return f"CASE WHEN `{column}` > double('{bounds[mid]}') {branches} END"

    return F.expr(build_search_sql(0, len(bounds)))


def _interpolate(lower: Quantile, upper: Quantile, weight: Fraction) -> Quantile:
    value = float(Fraction(lower.value) * (1 - weight) + Fraction(upper.value) * weight)
    return Quantile(value, (upper if value == upper.value else lower).n_up_to)


def _approx_quantile_bounds(
    values: DataFrame, probabilities: Iterable[Fraction | float], error: float
) -> list[float]:
    """Return approximate quantiles just below, at and just above each probability."""
    pivot_probs = {
        min(max(prob + offset * error, 0.0), 1.0)
        for prob in probabilities
        for offset in (-2, 0, 2)
    }
    return values.approxQuantile("value", sorted(pivot_probs), error)


@dataclass(frozen=True)
class _Histogram:
    """A histogram with one bucket for each pivot and one on either side of it.

    `placed` holds the values with their bucket index. `cells` describes the non-empty buckets in
    order, and `ends` holds their cumulative counts.
    """

    placed: DataFrame
    cells: Sequence[Row]
    ends: Sequence[int]

    @classmethod
    def of(cls, values: DataFrame, pivots: Iterable[float]) -> Self:
        bounds = {
            bound
            for pivot in pivots
            for bound in (math.nextafter(pivot, -math.inf), pivot)
        }
        bucketed = values.withColumn("cell", bucket_index("value", sorted(bounds)))
        bucket_stats = bucketed.groupBy("cell").agg(
            *sql_columns(
                "count(1) AS size", "min(value) AS lowest", "max(value) AS highest"
            )
        )
        buckets = sorted(bucket_stats.collect())
        return cls(
            bucketed, buckets, list(accumulate(bucket.size for bucket in buckets))
        )

    def select(self, ranks: Set[int], error: float) -> dict[int, Quantile]:
        """Return the value at each 0-based rank."""
        resolved, pending = {}, {}
        for rank in ranks:
            i = bisect_right(self.ends, rank)
            if self.cells[i].lowest == self.cells[i].highest:
                resolved[rank] = Quantile(self.cells[i].lowest, self.ends[i])
            else:
                pending[rank] = i
        if not pending:
            return resolved
        pending_buckets = sorted(set(pending.values()))
        candidates = self.placed.filter(
            F.col("cell").isin([self.cells[i].cell for i in pending_buckets])
        )
        candidates = materialize(candidates.select("value"))
        pending_ends = dict(
            zip(
                pending_buckets, accumulate(self.cells[i].size for i in pending_buckets)
            )
        )
        new_ranks = {
            rank: rank - self.ends[i] + pending_ends[i] for rank, i in pending.items()
        }
        probabilities = [
            (rank + 0.5) / pending_ends[pending_buckets[-1]]
            for rank in new_ranks.values()
        ]
        refined = _Histogram.of(
            candidates, _approx_quantile_bounds(candidates, probabilities, error)
        )
        selected = refined.select(set(new_ranks.values()), error)
        for rank, new_rank in new_ranks.items():
            resolved[rank] = Quantile(
                selected[new_rank].value, selected[new_rank].n_up_to + rank - new_rank
            )
        return resolved
