"""Independent least-squares fits for any number of groups, such as users or movies.

A group's R factor from a QR decomposition can replace its rows (`halfstar.models.least_squares`).
Each task therefore pre-aggregates every group to at most one row per column before the single
shuffle, which makes the fit robust to key skew. All groups in a batch are factored and solved
together, and a group that continues in the next batch is carried over as its R factor.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import is_finite, number
from halfstar.models.least_squares import TOLERANCE


def fit_by_group(
    df: DataFrame, by: Sequence[str], terms: Sequence[str], outcome: str
) -> DataFrame:
    """Fit a least-squares regression for each group.

    Returns the keys, `n_rows`, a coefficient column named after each term, `<term>_se` and
    `residual_sd`.

    An intercept is fitted only if the terms include a constant column. A term that is collinear
    with earlier terms in a group is null for that group, as are all error estimates when there are
    no degrees of freedom. Rows with a null, NaN or infinite term or outcome are excluded. Keys are
    IDs, strings or dates, and null keys form their own group.
    """
    if not by or not terms:
        raise ValueError("Give at least one key and one term")
    n_keys, columns = len(by), [*terms, outcome]
    valid_df = df.filter(is_finite(*columns)).select(
        *by,
        F.lit(1).cast("long").alias("n_rows"),
        *(F.col(name).cast("double").alias(f"_x{i}") for i, name in enumerate(columns)),
    )
    stat_cols = [*terms, *(f"{term}_se" for term in terms), "residual_sd"]
    schema = valid_df.select(
        *by, "n_rows", *(number(None).alias(name) for name in stat_cols)
    ).schema

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _align_batches_to_groups(batches, n_keys):
            yield groups.condensed()

    def fit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _align_batches_to_groups(batches, n_keys):
            yield pa.record_batch(groups.fitted(), schema.names)

    aggregated_df = valid_df.sortWithinPartitions(*by).mapInArrow(
        pre_aggregate, valid_df.schema
    )
    return (
        aggregated_df.repartition(*by)
        .sortWithinPartitions(*by)
        .mapInArrow(fit_groups, schema)
    )


class _GroupedBatch:
    """A batch sorted by group key. Its columns are the keys, a row count, then numeric values."""

    def __init__(self, batch: pa.RecordBatch, n_keys: int):
        self.schema = batch.schema
        self.keys = batch.columns[:n_keys]
        self.counts = batch[n_keys].to_numpy()
        self.values = np.column_stack(
            [column.to_numpy() for column in batch.columns[n_keys + 1 :]]
        )
        self.starts = _starts(self.keys)
        self.sizes = np.diff(self.starts, append=len(batch))
        self.n_rows = np.add.reduceat(self.counts, self.starts)

    def condensed(self) -> pa.RecordBatch:
        """Return the batch with each group replaced by its R factor, if that has fewer rows."""
        width = self.values.shape[1]
        is_tall = self.sizes > width
        tall_mask = np.repeat(is_tall, self.sizes)
        factors = _grouped_qr_factors(
            self.values[tall_mask], self.sizes[is_tall], self.n_rows[is_tall], 0.0
        )
        key_indices = np.append(
            np.flatnonzero(~tall_mask), np.repeat(self.starts[is_tall], width)
        )
        counts = np.append(
            self.counts[~tall_mask],
            np.outer(self.n_rows[is_tall], np.arange(width) < 1),
        )
        values = np.vstack([self.values[~tall_mask], factors.reshape(-1, width)])
        keys = (key.take(key_indices) for key in self.keys)
        return pa.record_batch([*keys, counts, *values.T], schema=self.schema)

    def fitted(self) -> list[pa.Array]:
        """Fit each group and return the output columns of `fit_by_group`."""
        factors = _grouped_qr_factors(self.values, self.sizes, self.n_rows, TOLERANCE)
        r_terms = factors[:, :-1, :-1]
        is_independent = r_terms.diagonal(axis1=1, axis2=2) > 0
        r_terms = np.where(
            is_independent[:, None, :], r_terms, np.eye(r_terms.shape[1])
        )
        coefficients = np.linalg.solve(r_terms, factors[:, :-1, -1:])[:, :, 0]
        dof = self.n_rows - is_independent.sum(axis=1)
        residual_sd = factors[:, -1, -1] / np.sqrt(np.maximum(dof, 1))
        std_errors = residual_sd[:, None] * np.linalg.norm(
            np.linalg.inv(r_terms), axis=2
        )
        stats = np.column_stack([coefficients, std_errors, residual_sd])
        is_valid = np.column_stack(
            [is_independent, is_independent & (dof > 0)[:, None], dof > 0]
        )
        columns = (
            pa.array(values, mask=~valid) for values, valid in zip(stats.T, is_valid.T)
        )
        return [
            *(key.take(self.starts) for key in self.keys),
            pa.array(self.n_rows),
            *columns,
        ]


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], n_keys: int
) -> Iterator[_GroupedBatch]:
    """Re-slice sorted batches at group boundaries so that no group spans two batches."""
    carryover = []
    for batch in filter(len, batches):
        buffered = pa.concat_batches([*carryover, batch])
        if last_start := _starts(buffered.columns[:n_keys])[-1]:
            yield _GroupedBatch(buffered.slice(0, last_start), n_keys)
        carryover = [_GroupedBatch(buffered.slice(last_start), n_keys).condensed()]
    for buffered in carryover:
        yield _GroupedBatch(buffered, n_keys)


def _starts(keys: Sequence[pa.Array]) -> np.ndarray:
    """Return the start index of each group, where the keys differ from the previous row's."""
    codes = [
        pc.dictionary_encode(key, null_encoding="encode").indices.to_numpy()
        for key in keys
    ]
    return np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))


def _grouped_qr_factors(
    values: np.ndarray, sizes: np.ndarray, max_ranks: np.ndarray, tolerance: float
) -> np.ndarray:
    """Compute the R factor of each contiguous group using vectorized modified Gram-Schmidt.

    A column whose relative norm after orthogonalization is at most `tolerance` gets a row of zeros.
    """
    residuals = values.copy()
    starts = np.cumsum(sizes) - sizes
    width = values.shape[1]
    thresholds = tolerance * np.sqrt(np.add.reduceat(residuals**2, starts))
    factors = np.zeros((len(sizes), width, width))
    ranks = np.zeros_like(sizes)
    for j in range(width):
        norms = np.sqrt(np.add.reduceat(residuals[:, j] ** 2, starts))
        is_independent = (norms > thresholds[:, j]) & (ranks < max_ranks)
        ranks += is_independent
        direction = (
            residuals[:, j] / np.repeat(np.where(is_independent, norms, np.inf), sizes)
        )[:, None]
        factors[:, j, j:] = np.add.reduceat(direction * residuals[:, j:], starts)
        residuals[:, j:] -= direction * np.repeat(factors[:, j, j:], sizes, axis=0)
    return factors
