"""Least squares on arbitrary numeric columns, using tall-skinny QR (Demmel et al., 2012).

Each task reduces its rows to the R factor of a QR decomposition, and the factors are merged by tree
reduction, so no input rows are shuffled. R can replace the table, because any linear combination of
columns has the same norm in both. It therefore gives the fit on any subset of its columns, the
standard errors, and the error of any other weights, without another pass. Normal equations would
square the condition number and lose all precision on columns such as a year and its square.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import is_finite, weighted_sum
from halfstar.session import get_shuffle_partitions

# Branches merged per node of the reduction tree, which starts with one per shuffle partition.
FAN_IN = 64

# A term is collinear if earlier terms leave at most this fraction of its norm unexplained.
TOLERANCE = 1e-10

_QR_FACTOR_SCHEMA = "part int, branch int, n_rows bigint, factor array<double>"

# A shape-preserving transform applied to a block of rows within a task.
RowMap = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Regression:
    """Fit results by term. A collinear term's statistics are None, and its coefficient counts as 0.

    `explained` is each term's sequential sum of squares: the reduction in squared error when it is
    added after the earlier terms. `inverse` is the inverse R factor of the independent terms.
    Standard errors are None when there are no degrees of freedom.
    """

    outcome: str
    n_rows: int
    coefficients: Mapping[str, float | None]
    std_errors: Mapping[str, float | None]
    explained: Mapping[str, float | None]
    inverse: np.ndarray

    @property
    def weights(self) -> dict[str, float]:
        """The coefficients of the linearly independent terms. Their count is the rank."""
        return {
            term: value
            for term, value in self.coefficients.items()
            if value is not None
        }

    def prediction(self) -> Column:
        """Return the fitted value as an expression over the terms; null if nothing was fitted."""
        return weighted_sum(self.weights)

    def clustered(self, df: DataFrame, key: str) -> Self:
        """Return the fit with cluster-robust standard errors, clustered by `key`.

        Ratings of one movie are not independent evidence about its genres, so classical standard
        errors are far too small. `df` must hold the rows that were fitted. Each task aggregates by
        key before the shuffle, so this is robust to key skew. Requires at least two clusters.
        """
        terms = list(self.weights)
        std_errors = dict.fromkeys(self.coefficients)
        if not 0 < len(terms) < self.n_rows:
            return replace(self, std_errors=std_errors)
        residual = F.col(self.outcome) - self.prediction()
        scores_df = (
            df.filter(is_finite(*self.coefficients, self.outcome))
            .select(F.col(key).alias("_key"), residual.alias("_residual"), *terms)
            .groupBy("_key")
            .agg(
                *(F.sum(F.col(term) * F.col("_residual")).alias(term) for term in terms)
            )
        )
        scores_qr = QRFactor.of(scores_df, terms)
        if (n_clusters := scores_qr.n_rows) > 1:
            correction = (
                n_clusters
                / (n_clusters - 1)
                * (self.n_rows - 1)
                / (self.n_rows - len(terms))
            )
            norms = np.linalg.norm(
                scores_qr.factor @ self.inverse @ self.inverse.T, axis=0
            )
            std_errors |= zip(terms, (math.sqrt(correction) * norms).tolist())
        return replace(self, std_errors=std_errors)


@dataclass(frozen=True)
class QRFactor:
    """The square, upper triangular R `factor` of selected columns of a table with `n_rows` rows."""

    columns: Sequence[str]
    n_rows: int
    factor: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        fan_in: int = FAN_IN,
        through: RowMap = np.asarray,
    ) -> Self:
        """Compute the R factor in one pass, skipping rows with null, NaN or infinity in `columns`.

        The remaining rows are first transformed by `through`, for example to weight them.
        """
        return cls.of_parts(df, columns, [F.lit(True)], fan_in, through)[0]

    @classmethod
    def of_parts(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        conditions: Sequence[Column],
        fan_in: int = FAN_IN,
        through: RowMap = np.asarray,
    ) -> list[Self]:
        """Compute an R factor per condition in one pass, assigning each row to its first match."""
        if fan_in < 2:
            raise ValueError("A merge takes at least two triangles")
        n_branches = get_shuffle_partitions(df.sparkSession)
        merger = _QRFactorMerger(len(columns), through)
        part = F.coalesce(
            *(F.when(condition, i) for i, condition in enumerate(conditions))
        )
        valid_df = df.filter(is_finite(*columns) & part.isNotNull()).select(
            part.alias("part"),
            F.spark_partition_id().alias("branch"),
            *(
                F.col(name).cast("double").alias(f"x{i}")
                for i, name in enumerate(columns)
            ),
        )
        factors_df = merger.merged(
            valid_df.mapInArrow(partial(merger.fold), _QR_FACTOR_SCHEMA), n_branches
        )
        while n_branches > fan_in:
            n_branches = math.ceil(n_branches / fan_in)
            factors_df = merger.merged(factors_df, n_branches)
        factor_rows = factors_df.toArrow().to_pylist()
        return [
            cls(
                tuple(columns),
                *merger.combined([row for row in factor_rows if row["part"] == i]),
            )
            for i in range(len(conditions))
        ]

    @classmethod
    def pooled(cls, parts: Sequence[Self]) -> Self:
        """Merge R factors over the same columns into the R factor of all their input rows."""
        factor = _QRFactorMerger(len(parts[0].columns)).factor(
            *(part.factor for part in parts)
        )
        return cls(parts[0].columns, sum(part.n_rows for part in parts), factor)

    def fit(self, outcome: str, terms: Sequence[str] | None = None) -> Regression:
        """Regress `outcome` on `terms`, which default to all other columns.

        Terms that are collinear with earlier ones are dropped. An intercept is fitted only if the
        terms include a constant column.
        """
        terms = (
            [name for name in self.columns if name != outcome]
            if terms is None
            else terms
        )
        independent_terms = []
        for term in terms:
            if self._is_new(term, independent_terms):
                independent_terms.append(term)
        factor = self._factor_of([*independent_terms, outcome])
        r_terms = factor[:-1, :-1]
        projections = factor[:-1, -1]
        residual_norm = abs(factor[-1, -1])
        inverse = np.linalg.inv(r_terms)
        std_errors = np.empty(0)
        if dof := self.n_rows - len(independent_terms):
            std_errors = (
                residual_norm / math.sqrt(dof) * np.linalg.norm(inverse, axis=1)
            )
        stats = np.linalg.solve(r_terms, projections), std_errors, projections**2
        stats_by_term = (
            dict.fromkeys(terms) | dict(zip(independent_terms, values.tolist()))
            for values in stats
        )
        return Regression(outcome, self.n_rows, *stats_by_term, inverse)

    def forward_selection(
        self, outcome: str, terms: Sequence[str], initial_terms: Sequence[str]
    ) -> Iterator[Regression]:
        """Yield the fit on `initial_terms`, then a new fit after each added term.

        Each step adds the term that most reduces the error. Selection stops when all remaining
        terms are collinear with those already selected.
        """
        selected = list(initial_terms)
        while True:
            yield self.fit(outcome, selected)
            if not (terms := [term for term in terms if self._is_new(term, selected)]):
                return
            residual_norms = {
                term: abs(self._factor_of([*selected, term, outcome])[-1, -1])
                for term in terms
            }
            # Break ties within rounding error in favor of the earliest term.
            selected.append(
                next(
                    t
                    for t in terms
                    if residual_norms[t] <= min(residual_norms.values()) * (1 + 1e-13)
                )
            )

    def rmse(self, outcome: str, weights: Mapping[str, float]) -> float | None:
        """Return the RMSE of a weighted sum of columns, or None if there are no rows or weights."""
        if not self.n_rows or not weights:
            return None
        errors = self._take([*weights, outcome]) @ [*weights.values(), -1.0]
        return math.hypot(*errors) / math.sqrt(self.n_rows)

    def _is_new(self, term: str, earlier_terms: Sequence[str]) -> bool:
        column = self._factor_of([*earlier_terms, term])[:, -1]
        return len(earlier_terms) < self.n_rows and abs(
            column[-1]
        ) > TOLERANCE * math.hypot(*column)

    def _take(self, names: Sequence[str]) -> np.ndarray:
        return self.factor[:, [self.columns.index(name) for name in names]]

    def _factor_of(self, names: Sequence[str]) -> np.ndarray:
        return _QRFactorMerger(len(names)).factor(self._take(names))


@dataclass(frozen=True)
class _QRFactorMerger:
    """Builds and merges partial R factors, stored as rows of `_QR_FACTOR_SCHEMA`."""

    width: int
    through: RowMap = np.asarray

    def factor(self, *blocks: np.ndarray) -> np.ndarray:
        """Return the R factor of the stacked blocks, zero-padded so that it is always square."""
        return np.linalg.qr(
            np.vstack([*blocks, np.zeros((self.width, self.width))]), mode="r"
        )

    def fold(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reduce a task's rows to one R factor per part, holding one batch in memory at a time."""
        row_counts, factors, branch = {}, {}, 0
        for batch in batches:
            parts, branches, *columns = (column.to_numpy() for column in batch.columns)
            values = np.column_stack(columns)
            branch = int(branches.max(initial=branch))
            for part in np.unique(parts).tolist():
                part_values = self.through(values[parts == part])
                row_counts[part] = row_counts.get(part, 0) + len(part_values)
                factors[part] = self.factor(
                    factors.get(part, part_values[:0]), part_values
                )
        for part, n_rows in row_counts.items():
            yield self._row(part, branch, n_rows, factors[part])

    def merged(self, factors_df: DataFrame, n_branches: int) -> DataFrame:
        """Run one level of the tree reduction, leaving at most `n_branches` factors per part."""

        def merge(group: pa.Table) -> pa.Table:
            rows = group.to_pylist()
            return pa.table(
                self._row(rows[0]["part"], rows[0]["branch"], *self.combined(rows))
            )

        bucketed_df = factors_df.withColumn("branch", F.col("branch") % n_branches)
        return bucketed_df.groupBy("part", "branch").applyInArrow(
            merge, _QR_FACTOR_SCHEMA
        )

    def combined(self, rows: Sequence[dict]) -> tuple[int, np.ndarray]:
        """Merge partial R factors and return the total input row count and the merged factor."""
        # Sort so that floating-point rounding does not depend on task completion order.
        factors = np.reshape(sorted(row["factor"] for row in rows), (-1, self.width))
        return sum(row["n_rows"] for row in rows), self.factor(factors)

    @staticmethod
    def _row(part: int, branch: int, n_rows: int, factor: np.ndarray) -> pa.RecordBatch:
        keys = {"part": np.int32([part]), "branch": np.int32([branch])}
        return pa.record_batch({**keys, "n_rows": [n_rows], "factor": [factor.ravel()]})
