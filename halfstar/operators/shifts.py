"""Change point detection for mean ratings using PELT (Killick et al., 2012).

Each key's ratings are split into time segments, each with its own mean. The optimal segmentation
minimises the squared deviations from those means, plus a penalty per segment.

Spark first aggregates the ratings by key and period, so the length of a series is bounded by the
date range rather than the number of ratings. All series in a batch are then solved together,
vectorized across series, one period at a time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.clock import epoch_day
from halfstar.functions.measures import (
    sql_columns,
    mean_and_stddev,
    rating_aggregates,
    sum_columns,
)

PERIOD_DAYS = 7
MIN_SEGMENT_RATINGS = 20

# A change point must reduce the squared error by this factor * variance * ln(number of ratings),
# as in the modified BIC.
PENALTY_FACTOR = 3.0


def detect_mean_shifts(
    ratings: DataFrame,
    key: str,
    period_days: int = PERIOD_DAYS,
    min_ratings: int = MIN_SEGMENT_RATINGS,
    penalty_factor: float = PENALTY_FACTOR,
) -> DataFrame:
    """Return one row per key and segment, numbered chronologically from 1 in `stretch`.

    Each row has the segment's first and last rating dates, `n_ratings`, `mean_rating`, and the
    `shift` from the previous mean (null for the first segment). Change points fall on period
    boundaries, counted from 1970-01-01, and leave at least `min_ratings` on either side. A key with
    too few ratings or no shift has a single segment, and ties go to the earliest change point.
    Null keys form their own series.
    """
    if min(period_days, min_ratings) < 1 or penalty_factor <= 0:
        raise ValueError(
            "The period, the least number of ratings and strictness must be positive"
        )
    periods = (
        ratings.withColumn("day", epoch_day())
        .groupBy(key, F.expr(f"floor(day / {period_days})"))
        .agg(
            *rating_aggregates(),
            *sql_columns("min(day) AS first_day", "max(day) AS last_day"),
        )
    )
    periods_sql = "sort_array(collect_list((first_day, last_day, n_ratings, rating_sum))) AS periods"
    penalty_sql = f"{penalty_factor}D * greatest(sd_rating * sd_rating, 1e-12) * ln(n_ratings) AS penalty"
    series = (
        periods.groupBy(key)
        .agg(F.expr(periods_sql), *sum_columns("n_ratings", "rating_sum", "square_sum"))
        .withColumns(mean_and_stddev())
        .selectExpr(key, "periods", penalty_sql)
    )
    schema = (
        f"{series.select(key).schema.toDDL()}, stretch int, first_date date, last_date date,"
        " n_ratings bigint, mean_rating double, shift double"
    )
    return series.mapInArrow(partial(_segment_batches, key, min_ratings), schema)


def find_change_points(
    lengths: np.ndarray,
    sizes: np.ndarray,
    totals: np.ndarray,
    penalties: np.ndarray,
    min_size: int,
) -> np.ndarray:
    """Return the period indices where segments start, for concatenated series of given `lengths`.

    `sizes` and `totals` hold each period's value count, which must be positive, and sum.
    `penalties` holds one penalty per series. Minimising the squared error is equivalent to
    maximising the sum of total^2 / size over the segments.

    A candidate is a possible start of a series' last segment. Once its score is more than one
    penalty below the best, a change point at the current period will always outscore it. The
    candidate is pruned as soon as `min_size` values follow that change point.
    """
    offsets = lengths.cumsum() - lengths
    means = np.add.reduceat(totals, offsets) / np.add.reduceat(sizes, offsets)
    cum_sizes = np.append(0, sizes.cumsum())
    cum_totals = np.append(0, (totals - sizes * means.repeat(lengths)).cumsum())
    # Best score and last segment start for each series prefix, indexed by its exclusive end.
    best_scores = np.full(len(sizes) + 1, -np.inf)
    last_start = np.append(0, offsets.repeat(lengths))

    series_ids = active_series = np.arange(len(lengths))
    starts = offsets
    prefix_scores = np.zeros(len(series_ids))
    prune_at = np.full(len(series_ids), np.inf)
    for step in range(1, lengths.max() + 1):
        ends = offsets[series_ids] + step
        size = cum_sizes[ends] - cum_sizes[starts]
        raw_scores = prefix_scores + (cum_totals[ends] - cum_totals[starts]) ** 2 / size
        scores = np.where(size >= min_size, raw_scores - penalties[series_ids], -np.inf)
        np.maximum.at(best_scores, ends, scores)
        best_indices = np.flatnonzero(
            np.isfinite(scores) & (scores == best_scores[ends])
        )
        earliest = best_indices[np.unique(ends[best_indices], return_index=True)[1]]
        last_start[ends[earliest]] = starts[earliest]

        newly_dominated = np.isinf(prune_at) & (raw_scores < best_scores[ends])
        prune_at[newly_dominated] = cum_sizes[ends[newly_dominated]] + min_size
        keep_mask = (step < lengths[series_ids]) & (cum_sizes[ends] < prune_at)
        active_series = active_series[step < lengths[active_series]]
        new_starts = offsets[active_series] + step
        series_ids = np.append(series_ids[keep_mask], active_series)
        starts = np.append(starts[keep_mask], new_starts)
        prefix_scores = np.append(prefix_scores[keep_mask], best_scores[new_starts])
        prune_at = np.append(prune_at[keep_mask], np.full(len(new_starts), np.inf))

    segment_starts, ends = [], offsets + lengths
    while len(ends):
        segment_starts.append(starts := last_start[ends])
        ends = starts[starts > offsets]
        offsets = offsets[starts > offsets]
    return np.sort(np.concatenate(segment_starts))


def _segment_batches(
    key: str, min_ratings: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        lengths = batch["periods"].value_lengths().to_numpy()
        first_days, last_days, sizes, totals = map(
            np.asarray, batch["periods"].flatten().flatten()
        )
        starts = find_change_points(
            lengths, sizes, totals, batch["penalty"].to_numpy(), min_ratings
        )
        series_ids = np.searchsorted(lengths.cumsum(), starts, "right")
        segment_numbers = (
            np.arange(len(starts)) - np.searchsorted(series_ids, series_ids) + 1
        )
        n_ratings = np.add.reduceat(sizes, starts)
        means = np.add.reduceat(totals, starts) / n_ratings
        yield pa.record_batch(
            {
                key: batch[key].take(series_ids),
                "stretch": segment_numbers.astype(np.int32),
                "first_date": pa.array(first_days[starts], pa.date32()),
                "last_date": pa.array(
                    np.maximum.reduceat(last_days, starts), pa.date32()
                ),
                "n_ratings": n_ratings,
                "mean_rating": means,
                "shift": pa.array(np.diff(means, prepend=0), mask=segment_numbers == 1),
            }
        )
