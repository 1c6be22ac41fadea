"""Voronoi partitioning of sets by Jaccard distance, and a per-task similarity self-join.

A region holds residents (sets assigned to it) and replicas (sets copied from other regions), and
must emit every matching pair that involves a resident. On a split, each resident is assigned to the
cell of its nearest pivot. If `x` is assigned to pivot `p` and matches `y` at distance `e` or less,
the triangle inequality puts `p` at most `2e` further from `y` than y's own pivot. Replicating `y`
to every cell in that window therefore guarantees that no pair is missed.

Most texts have no overlap and would fall in the window of every pivot. Cells therefore have a
maximum radius, and sets outside all of them are assigned to a single outer cell.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import find, counts_to_group_ids

N_PIVOTS = 8
CELL_RADIUS = 0.5

# Regions of up to LEAF_SETS sets are not split. Unsplit regions are compared in tiles of
# TILE_SETS sets per side.
LEAF_SETS = 4
TILE_SETS = 256
MATRIX_CELLS = 1 << 21

# A split is accepted if it leaves at most this fraction of the comparisons.
GAIN = 0.9

# Tolerance added to windows, so that rounding errors cannot exclude a set on the boundary.
SLACK = 1e-9


@dataclass(frozen=True)
class Sets:
    """A collection of sets, each stored as its size and the elements it may share with others."""

    sizes: np.ndarray
    shared: Sequence[np.ndarray]

    @staticmethod
    def of(rows: pa.Table) -> "Sets":
        """Build the sets from the `n_shingles` and `shared` columns."""
        shared = [
            np.frombuffer(packed, np.uint64) for packed in rows["shared"].to_pylist()
        ]
        return Sets(rows["n_shingles"].to_numpy(), shared)

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at the given indices."""
        return Sets(self.sizes[indices], [self.shared[index] for index in indices])

    def compare(self, others: "Sets") -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between these sets and `others`."""
        elements, other_columns = np.unique(
            np.concatenate(others.shared), return_inverse=True
        )
        present, self_columns = find(elements, np.concatenate(self.shared))
        sides = [
            (len(self.sizes), self._owners()[present], self_columns),
            (len(others.sizes), others._owners(), other_columns),
        ]
        intersection = np.zeros((len(self.sizes), len(others.sizes)), np.int64)
        width = min(MATRIX_CELLS // max(intersection.shape), len(elements)) + 1
        for low in range(0, len(elements), width):
            left, right = (_indicator_matrix(*side, low, width) for side in sides)
            intersection += (left @ right.T).astype(np.int64)
        return intersection, self.sizes[:, None] + others.sizes - intersection

    def _owners(self) -> np.ndarray:
        return counts_to_group_ids([len(elements) for elements in self.shared])


def _indicator_matrix(
    n_rows: int, rows: np.ndarray, columns: np.ndarray, low: int, width: int
) -> np.ndarray:
    in_range = (columns >= low) & (columns < low + width)
    matrix = np.zeros((n_rows, width), np.float32)
    matrix[rows[in_range], columns[in_range] - low] = 1
    return matrix


def meets_jaccard_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    return intersection * threshold.denominator >= union * threshold.numerator


def place(
    distances: np.ndarray, resident: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home cell and a mask of all cells it is sent to, given pivot distances.

    The outer cell has the last index. Residents are only replicated to lower-indexed cells, so a
    pair of residents is compared at most once.
    """
    max_distance = float(1 - threshold) + SLACK
    outer_cell = distances.shape[1]
    nearest = distances.min(axis=1, keepdims=True)
    home_cell = np.where(
        nearest[:, 0] <= CELL_RADIUS, distances.argmin(axis=1), outer_cell
    )
    in_window = (distances <= nearest + 2 * max_distance) & (
        distances <= CELL_RADIUS + max_distance
    )
    in_cell = np.hstack([in_window, nearest > CELL_RADIUS - max_distance])
    return home_cell, in_cell & (
        ~resident[:, None] | (np.arange(outer_cell + 1) <= home_cell[:, None])
    )


def self_join_region(
    sets: Sets, resident: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each matching pair that involves a resident exactly once.

    Pairs are yielded in batches of (left indices, right indices, similarities).
    """
    regions = [(np.arange(len(resident)), resident)]
    while regions:
        members, resident = regions.pop()
        cells = (
            _split_region(sets, members, resident, threshold)
            if len(members) > LEAF_SETS
            else None
        )
        if cells is None:
            yield from _compare_in_tiles(sets, members, resident, threshold)
        else:
            regions += cells


def _split_region(
    sets: Sets, members: np.ndarray, resident: np.ndarray, threshold: Fraction
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Split a region into cells, or return None if that would not save enough comparisons."""
    pivots = np.random.default_rng(len(members)).permutation(members)[:N_PIVOTS]
    intersection, union = sets.take(members).compare(sets.take(pivots))
    home_cell, in_cell = place(1 - intersection / union, resident, threshold)
    cells = [
        (members[in_cell[:, cell]], (resident & (home_cell == cell))[in_cell[:, cell]])
        for cell in np.unique(home_cell[resident])
    ]
    should_split = sum(
        _count_pairs(is_resident) for _, is_resident in cells
    ) <= GAIN * _count_pairs(resident)
    return cells if should_split else None


def _count_pairs(resident: np.ndarray) -> float:
    return resident.sum() * (len(resident) - (resident.sum() + 1) / 2)


def _compare_in_tiles(
    sets: Sets, members: np.ndarray, resident: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    residents = members[resident]
    members = np.concatenate([residents, members[~resident]])
    for row_start in range(0, len(residents), TILE_SETS):
        row_sets = sets.take(residents[row_start : row_start + TILE_SETS])
        for col_start in range(row_start + 1, len(members), TILE_SETS):
            intersection, union = row_sets.compare(
                sets.take(members[col_start : col_start + TILE_SETS])
            )
            left, right = np.nonzero(
                np.triu(
                    meets_jaccard_threshold(intersection, union, threshold),
                    row_start + 1 - col_start,
                )
            )
            similarity = intersection[left, right] / union[left, right]
            yield members[row_start + left], members[col_start + right], similarity


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add the given edges and return the smallest index in each node's connected component."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
