"""Exact maximum inner product search within one tile, based on LEMP (Teflioudi et al., 2015).

Vectors are bucketed by norm and processed in descending order. A query's current k-th best score,
divided by its norm and the bucket's maximum norm, is the minimum cosine a match needs. If that
exceeds 1, the bucket is pruned. Otherwise the cheaper of two filters selects candidates to verify:

- length: only a prefix of the bucket's vectors has a large enough norm;
- coordinates: a direction that close to the query's has every coordinate in a narrow interval.
"""

from collections.abc import Callable, Iterator

import numpy as np

from halfstar.llm.arrays import split_by_weight, is_run_start, ranges

# A bucket ends where norms drop below this fraction of its largest, subject to these size limits.
BUCKET_NORM_RATIO = 0.9
MIN_BUCKET, MAX_BUCKET = 64, 2048

# Only the query's largest-magnitude coordinates are tested, as they are the most selective.
N_FOCUS_COORDINATES = 4

# Approximate cost of one coordinate-filter candidate, relative to one vector in a matrix product.
GATHER_COST = 8

MAX_BATCH_CELLS = 1 << 20

# Bounds are relaxed by this tolerance so that rounding errors cannot prune a tied vector.
EPSILON = 1e-7

NO_SCORE_THRESHOLD = np.iinfo(np.int64).min

# Scores that overflow 64 bits saturate at plus or minus this value.
OVERFLOW = np.iinfo(np.int64).max


class TileSearch:
    """Track the running top `k` vectors for a set of queries. All components must be integers.

    A vector is eligible for a query if their ids differ and its score meets the query's minimum.
    """

    def __init__(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self.queries = queries
        self.query_ids = query_ids
        self.floors = min_scores.copy()
        self.k = k
        self.norms, self.directions = _norms_and_directions(queries)
        self.best = np.zeros((3, 0), np.int64)
        self.n_verified = {"length": 0, "coordinates": 0}

    def search(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return rows of query indices, vector ids and scores, by query then descending score."""
        norms, directions = _norms_and_directions(vectors)
        for bucket in _bucket_by_norm(norms):
            self._visit(vectors[bucket], ids[bucket], norms[bucket], directions[bucket])
        return self.best

    def _visit(
        self,
        vectors: np.ndarray,
        ids: np.ndarray,
        norms: np.ndarray,
        directions: np.ndarray,
    ) -> None:
        min_norms = self.floors / np.maximum(self.norms, 1)
        min_cosines = min_norms / max(norms[0], 1) - EPSILON
        scan_counts = np.searchsorted(-norms, -min_norms * (1 - EPSILON), "right")
        needs_scan = scan_counts > 0

        selective_idx = np.flatnonzero(needs_scan & (min_cosines > 0.5))
        if len(selective_idx):
            coord_lists = _CoordinateLists(
                directions, self.directions[selective_idx], min_cosines[selective_idx]
            )
            coord_queries = np.flatnonzero(
                coord_lists.counts * GATHER_COST < scan_counts[selective_idx]
            )
            needs_scan[selective_idx[coord_queries]] = False
            cell_counts = coord_lists.counts[coord_queries] * vectors.shape[1]
            for start, end in split_by_weight(cell_counts, MAX_BATCH_CELLS):
                query_idx, vector_idx = coord_lists.pairs(coord_queries[start:end])
                scores = self._exactly(
                    np.vecdot, selective_idx[query_idx], vectors[vector_idx], norms[0]
                )
                self.n_verified["coordinates"] += len(scores)
                self._offer(selective_idx[query_idx], ids[vector_idx], scores)

        scan_queries = np.flatnonzero(needs_scan)
        scan_queries = scan_queries[np.argsort(scan_counts[scan_queries])]
        batch_size = MAX_BATCH_CELLS // len(vectors)
        for start in range(0, len(scan_queries), batch_size):
            query_idx = scan_queries[start : start + batch_size]
            n_vectors = scan_counts[query_idx[-1]]
            self._scan(query_idx, vectors[:n_vectors], ids[:n_vectors], norms[0])

    def _exactly(
        self,
        multiply: Callable,
        query_idx: np.ndarray,
        vectors: np.ndarray,
        max_norm: float,
    ) -> np.ndarray:
        """Compute inner products in the fastest dtype that is exact for norms up to `max_norm`."""
        score_bound = self.norms[query_idx].max(initial=0) * max_norm
        dtype = (
            np.float64
            if score_bound < 2**52
            else np.int64 if score_bound < 2**62 else object
        )
        scores = multiply(self.queries[query_idx].astype(dtype), vectors.astype(dtype))
        return (scores.clip(-OVERFLOW, OVERFLOW) if dtype is object else scores).astype(
            np.int64
        )

    def _scan(
        self,
        query_idx: np.ndarray,
        vectors: np.ndarray,
        ids: np.ndarray,
        max_norm: float,
    ) -> None:
        scores = self._exactly(np.matmul, query_idx, vectors.T, max_norm)
        self.n_verified["length"] += scores.size
        scores[self.query_ids[query_idx, None] == ids] = NO_SCORE_THRESHOLD
        min_scores = self.floors[query_idx]
        rows_over_k = np.flatnonzero(
            (scores >= min_scores[:, None]).sum(axis=1) > self.k
        )
        if len(rows_over_k):
            min_scores[rows_over_k] = np.partition(
                scores[rows_over_k], -self.k, axis=1
            )[:, -self.k]
        rows, columns = np.nonzero(scores >= min_scores[:, None])
        self._offer(query_idx[rows], ids[columns], scores[rows, columns])

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_eligible = (scores >= self.floors[query_idx]) & (
            ids != self.query_ids[query_idx]
        )
        candidates = np.hstack(
            [self.best, np.stack([query_idx, ids, scores])[:, is_eligible]]
        )
        candidates = candidates[
            :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
        ]
        ranks = ranges(
            0,
            np.diff(
                np.flatnonzero(is_run_start(candidates[0])), append=candidates.shape[1]
            ),
        )
        kth_query_idx, _, kth_scores = candidates[:, ranks == self.k - 1]
        self.best, self.floors[kth_query_idx] = (
            candidates[:, ranks < self.k],
            kth_scores,
        )


class _CoordinateLists:
    """Sorted per-coordinate index of a bucket's directions, with each query's search intervals."""

    def __init__(
        self,
        directions: np.ndarray,
        query_directions: np.ndarray,
        min_cosines: np.ndarray,
    ):
        self.directions = directions
        self.focus = np.argsort(-np.abs(query_directions), axis=1)[
            :, :N_FOCUS_COORDINATES
        ]
        # A match's angle to an axis differs from the query's by at most the angle between the two.
        axis_angles = np.arccos(
            np.take_along_axis(query_directions, self.focus, axis=1)
        )
        max_angles = np.arccos(np.minimum(min_cosines, 1))[:, None]
        self.low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - EPSILON
        self.high = np.cos(np.maximum(axis_angles - max_angles, 0)) + EPSILON

        # Offset successive lists by 4 and flatten them, so that one binary search covers them all.
        self.order = np.argsort(directions.T, axis=1)
        sorted_coords = np.take_along_axis(directions.T, self.order, axis=1)
        sorted_coords = (
            sorted_coords + 4 * np.arange(len(sorted_coords))[:, None]
        ).ravel()
        starts = np.searchsorted(sorted_coords, self.low + 4 * self.focus)
        counts = (
            np.searchsorted(sorted_coords, self.high + 4 * self.focus, "right") - starts
        )
        most_selective = np.arange(len(query_directions)), counts.argmin(axis=1)
        self.starts = starts[most_selective]
        self.counts = counts[most_selective]

    def pairs(self, query_batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, vector) index pairs where the vector is in all the query's intervals."""
        query_idx = np.repeat(query_batch, self.counts[query_batch])
        vector_idx = self.order.ravel()[
            ranges(self.starts[query_batch], self.counts[query_batch])
        ]
        coords = self.directions[vector_idx[:, None], self.focus[query_idx]]
        in_bounds = (
            (coords >= self.low[query_idx]) & (coords <= self.high[query_idx])
        ).all(axis=1)
        return query_idx[in_bounds], vector_idx[in_bounds]


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, np.clip(vectors / np.maximum(norms, 1)[:, None], -1, 1)


def _bucket_by_norm(norms: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(-norms)
    negated_norms, start = -norms[order], 0
    while start < len(order):
        end = np.searchsorted(
            negated_norms, negated_norms[start] * BUCKET_NORM_RATIO, "right"
        )
        end = np.clip(end, start + MIN_BUCKET, start + MAX_BUCKET)
        yield order[start:end]
        start = end
