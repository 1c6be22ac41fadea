"""Totals over a group's earlier rows for large tables, with one shuffle and no materialization.

Sampled bounds split the (group, time) order into evenly sized ranges, so a large group or a hot
timestamp can span many partitions. Rows are shuffled to their ranges as packed payloads
(`halfstar.operators.parcels`). Only the first group of a range can have earlier rows in other
ranges. Each map task pre-aggregates its share of those rows, merging them wherever no window
boundary in the range can separate them, and sends the partial sums along with the rows.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.parcels import (
    BATCH_ROWS,
    CHUNK_ROWS,
    iter_chunks,
    deserialize_batches,
    sealed,
)
from halfstar.session import estimate_input_partitions

# Sampling only affects partitioning, never which rows are included in a total.
SAMPLES_PER_RANGE = 100

_KEY_TYPES = {"tinyint", "smallint", "int", "bigint", "string", "date"}
_SUM_TYPES = {"bigint", "double"}
_PAYLOAD_SCHEMA = pa.schema(
    {"part": pa.int32(), "rows": pa.binary(), "earlier": pa.binary()}
)


def supports_packed_shuffle(
    rows: DataFrame, like: DataFrame, by: Sequence[str], values: Mapping[str, Column]
) -> bool:
    """Check for multiple input partitions, integer, string or date keys, and bigint/double sums."""
    return (
        estimate_input_partitions(like) > 1
        and {dtype for _, dtype in rows.select(*by).dtypes} <= _KEY_TYPES
        and set(_sum_types(rows, values)) <= _SUM_TYPES
    )


def with_totals_by_parcels(
    rows: DataFrame,
    like: DataFrame,
    time: str,
    by: Sequence[str],
    values: Mapping[str, Column],
    spans: Mapping[str, int | None],
) -> DataFrame:
    """Add `<value><span>` columns: sums over the group's rows that are 1 to `span` units older.

    A span of None includes all older rows. Range bounds are sampled from the keys and times of
    `like`. A column that is overwritten by its total is shuffled only once.
    """
    n_rows = max(like.count(), 1)
    n_ranges = max(estimate_input_partitions(like), math.ceil(n_rows / CHUNK_ROWS))
    fraction = min(SAMPLES_PER_RANGE * n_ranges / n_rows, 1.0)
    sample = like.select(*by, time).sample(fraction, seed=0).toArrow()
    bound_indices = np.arange(1, n_ranges) * len(sample) // n_ranges
    bounds = (
        sample.take(_TimeIndex(sample).order[bound_indices]) if len(sample) else sample
    )

    amount_cols = {
        f"_amount{i}": F.zeroifnull(value.cast(dtype))
        for i, (value, dtype) in enumerate(
            zip(values.values(), _sum_types(rows, values))
        )
    }
    total_cols = {
        name + suffix: value
        for suffix in spans
        for name, value in zip(values, amount_cols.values())
    }
    schema = rows.withColumns(total_cols).schema
    partitioner = _RangePartitioner(
        bounds, list(amount_cols), list(spans.values()), list(total_cols)
    )
    return (
        rows.withColumns(amount_cols)
        .drop(*(set(total_cols) - {*by, time}))
        .mapInArrow(partial(partitioner.send), "part int, rows binary, earlier binary")
        .repartitionById(n_ranges, "part")
        .mapInArrow(partial(partitioner.add_up, schema.names), schema)
    )


def _sum_types(rows: DataFrame, values: Mapping[str, Column]) -> list[str]:
    return [dtype for _, dtype in rows.select(*map(F.sum, values.values())).dtypes]


class _TimeIndex:
    """Sort index over the group keys and the time, which is the last column.

    Each (group, time) pair is encoded as an integer sort key. The first `n_bounds` rows are only
    encoded, into `marks`. `order` is the argsort of the rest, and `moments` is their sorted keys.
    """

    def __init__(self, rows: pa.Table, n_bounds: int = 0):
        group_ids = np.zeros(len(rows), np.int64)
        for i, column in enumerate(rows.columns[:-1]):
            encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
            ranks = pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1
            group_ids = group_ids * len(ranks) + ranks[encoded.indices.to_numpy()]
            group_ids = np.unique_inverse(group_ids).inverse_indices if i else group_ids
        self.times, time_ranks = np.unique(
            rows.columns[-1].cast(pa.int64()), return_inverse=True
        )
        self.marks, sort_keys = np.split(
            group_ids * len(self.times) + time_ranks, [n_bounds]
        )
        self.order = sort_keys.argsort()
        self.moments = sort_keys[self.order]

    def starts(self, sort_keys: np.ndarray, span: int | None) -> np.ndarray:
        """Return the start index of each key's `span` lookback window, or of its group if None."""
        time_ranks = sort_keys % len(self.times)
        if span is None:
            return self.moments.searchsorted(sort_keys - time_ranks)
        start_times = np.maximum(self.times, np.iinfo(np.int64).min + span) - span
        return self.moments.searchsorted(
            sort_keys - time_ranks + self.times.searchsorted(start_times)[time_ranks]
        )

    def running_sums(self, sorted_rows: pa.Table) -> list[np.ndarray]:
        """Return each column's cumulative sum per group, including the current row."""
        amounts = pd.DataFrame(
            {i: column.to_numpy() for i, column in enumerate(sorted_rows.columns)}
        )
        cumsums = amounts.groupby(self.moments // len(self.times), sort=False).cumsum(
            skipna=False
        )
        return [cumsums[i].to_numpy() for i in cumsums]


@dataclass(frozen=True)
class _RangePartitioner:
    """The map and reduce sides of the shuffle. Each row of `bounds` starts a new range."""

    bounds: pa.Table
    amounts: list[str]
    spans: list[int | None]
    totals: list[str]

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map side: emit each range's packed `rows` and the partial sums of its `earlier` rows."""
        for chunk in iter_chunks(batches):
            payloads = self._parcels(chunk, TaskContext.get().partitionId())
            yield pa.RecordBatch.from_pylist(list(payloads), _PAYLOAD_SCHEMA)

    def add_up(
        self, columns: Sequence[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Reduce side: compute the totals for one range's rows and yield the given columns."""
        payloads = pa.Table.from_batches(batches, _PAYLOAD_SCHEMA)
        if not (row_batches := list(deserialize_batches(payloads["rows"]))):
            return
        rows = pa.Table.from_batches(row_batches)
        key_cols = self.bounds.column_names
        local_rows = rows.select([*key_cols, *self.amounts])
        combined = pa.Table.from_batches(
            [*local_rows.to_batches(), *deserialize_batches(payloads["earlier"])]
        )
        index = _TimeIndex(combined.select(key_cols))
        cumsums = index.running_sums(combined.select(self.amounts).take(index.order))
        is_local = index.order < len(rows)
        sort_keys, totals = index.moments[is_local], []
        group_starts = index.starts(sort_keys, None)
        ends = index.starts(sort_keys, 0)
        for span in self.spans:
            starts = group_starts if span is None else index.starts(sort_keys, span)
            totals += [
                _sum_preceding_rows(cumsum, ends, group_starts)
                - _sum_preceding_rows(cumsum, starts, group_starts)
                for cumsum in cumsums
            ]
        sorted_rows = rows.drop_columns(self.amounts).take(index.order[is_local])
        output_cols = dict(
            zip(
                [*sorted_rows.column_names, *self.totals],
                [*sorted_rows.columns, *totals],
            )
        )
        yield from pa.table(output_cols).select(columns).to_batches(BATCH_ROWS)

    def _parcels(self, chunk: pa.Table, mapper_id: int) -> Iterator[dict]:
        key_cols = self.bounds.column_names
        combined = pa.concat_tables(
            [self.bounds, chunk.select(key_cols)], promote_options="permissive"
        )
        index = _TimeIndex(combined, len(self.bounds))
        rows = chunk.take(index.order)
        bound_keys = index.marks
        cumsums = index.running_sums(rows.select(self.amounts))

        # A hot key spanning several ranges starts each of them; mappers pick one round-robin.
        first = bound_keys.searchsorted(bound_keys)
        last = bound_keys.searchsorted(bound_keys, "right")
        is_after_target = np.arange(len(bound_keys)) > first + mapper_id % (
            last - first
        )
        offsets = np.r_[
            0, index.moments.searchsorted(bound_keys + is_after_target), len(rows)
        ]
        group_starts = np.r_[0, index.starts(bound_keys, None)]
        key_starts = np.flatnonzero(np.diff(index.moments, prepend=-1))
        # Per span, a range's windows start at the `key_starts` from its offset to the next range's.
        lookback_offsets = [
            np.r_[
                0,
                key_starts.searchsorted(index.starts(bound_keys, span)),
                len(key_starts),
            ]
            for span in {0, *self.spans} - {None}
        ]
        for range_id, (first, start, end) in enumerate(
            zip(group_starts, offsets, offsets[1:])
        ):
            payloads = {"rows": sealed(rows[start:end])} if start < end else {}
            if first < start:
                window_edges = (
                    key_starts[lookback[range_id] : lookback[range_id + 1] + 1]
                    for lookback in lookback_offsets
                )
                edges = np.unique(
                    np.concatenate([[first, start], *window_edges]).clip(first, start)
                )
                partial_sums = rows.select(key_cols).take(edges[:-1])
                for name, cumsum in zip(self.amounts, cumsums):
                    amounts = np.diff(_sum_preceding_rows(cumsum, edges, first))
                    partial_sums = partial_sums.append_column(
                        rows.field(name), [amounts]
                    )
                payloads["earlier"] = sealed(partial_sums)
            if payloads:
                yield {"part": range_id, **payloads}


def _sum_preceding_rows(
    cumsum: np.ndarray, indices: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """Return the sum of the rows from `group_starts` up to, but excluding, each index."""
    return np.where(indices > group_starts, cumsum[indices - 1], 0)
