"""A logistic additive model with pairwise interactions (GA2M; Lou et al., 2013).

The log-odds are a sum of lookup tables: one per feature, and one per selected feature pair. The
tables are trained by cyclic gradient boosting, fitting a shallow tree to the current residuals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

N_BINS, N_PAIR_BINS = 64, 12
MAX_LEAVES = 3
LEARNING_RATE = 0.1

# Added to each leaf's Hessian to shrink the step for leaves with few or already well-fitted rows.
L2_PENALTY = 1.0

# Boosting stops early once a cycle reduces the mean log-loss by less than this.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over one or two binned features, with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: list[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1 with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_additive(
    values: np.ndarray, labels: np.ndarray, n_pairs: int = 4, n_cycles: int = 150
) -> AdditiveModel:
    """Fit a main effect per feature, then the `n_pairs` interactions with the highest gain."""
    intercept = prior_log_odds(labels)
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    edges, pair_edges = (
        [_compute_bin_edges(column, n) for column in values.T]
        for n in (N_BINS, N_PAIR_BINS)
    )
    main_effects = [_empty_term((i,), edges) for i in range(len(edges))]
    _boost(main_effects, _fit_tree_1d, values, labels, log_odds, n_cycles)

    def compute_interaction_gain(term: Term) -> float:
        sums = _gradient_histogram(term, term.cells(values), labels, sigmoid(log_odds))
        return _fit_tree_2d(sums)[0]

    interactions = [
        _empty_term(pair, pair_edges) for pair in combinations(range(len(edges)), 2)
    ]
    interactions = sorted(interactions, key=compute_interaction_gain, reverse=True)[
        :n_pairs
    ]
    _boost(interactions, _fit_tree_2d, values, labels, log_odds, n_cycles)
    return AdditiveModel(intercept, main_effects + interactions)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values, at the quantiles and in the widest gaps."""
    distinct = np.unique(column)
    gaps = (
        np.searchsorted(
            distinct, np.quantile(column, np.arange(n_bins) / n_bins), "right"
        )
        - 1
    )
    gaps = np.union1d(
        gaps[gaps < len(distinct) - 1], np.argsort(-np.diff(distinct))[: n_bins // 8]
    )
    return (distinct[gaps] + distinct[gaps + 1]) / 2


def _empty_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[i] for i in features)
    return Term(features, term_edges, np.zeros([len(axis) + 1 for axis in term_edges]))


def _boost(
    terms: list[Term],
    fit_tree: Callable[[np.ndarray], tuple[float, np.ndarray]],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_cycles: int,
) -> None:
    """Add a shallow tree to each term in round-robin order, updating `log_odds` in place."""
    cells = [term.cells(values) for term in terms]
    for _ in range(n_cycles):
        total_gain = 0.0
        for term, term_cells in zip(terms, cells):
            gain, steps = fit_tree(
                _gradient_histogram(term, term_cells, labels, sigmoid(log_odds))
            )
            term.table[...] += LEARNING_RATE * steps
            log_odds += LEARNING_RATE * steps.take(term_cells)
            total_gain += gain
        if LEARNING_RATE * total_gain < TOLERANCE * len(labels):
            return


def _gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the gradient and negative Hessian of the log-likelihood per table cell."""
    derivatives = (labels - probs, probs * (1 - probs))
    sums = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + L2_PENALTY)


def _fit_tree_1d(
    sums: np.ndarray, max_leaves: int = MAX_LEAVES
) -> tuple[float, np.ndarray]:
    """Fit a greedy tree on one feature's bins, returning its gain and the Newton step per bin."""
    prefix_sums = np.hstack([np.zeros((2, 1)), np.cumsum(sums, axis=1)])
    bounds = [0, sums.shape[1]]
    for _ in range(max_leaves - 1):
        gains = np.zeros(prefix_sums.shape[1])
        for low, high in pairwise(bounds):
            left = prefix_sums[:, low:high] - prefix_sums[:, low, None]
            parent = prefix_sums[:, high, None] - prefix_sums[:, low, None]
            gains[low:high] = (
                _leaf_gain(left) + _leaf_gain(parent - left) - _leaf_gain(parent)
            )
        bounds = sorted({*bounds, int(gains.argmax())})
    leaves = np.diff(prefix_sums[:, bounds], axis=1)
    return _leaf_gain(leaves).sum(), np.repeat(
        leaves[0] / (leaves[1] + L2_PENALTY), np.diff(bounds)
    )


def _fit_tree_2d(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on one feature, then splits each child on the other."""
    trees = []
    for transposed in (False, True):
        grid = sums.swapaxes(1, 2) if transposed else sums
        prefix_sums = grid.cumsum(axis=1).cumsum(axis=2)
        sides = (prefix_sums, prefix_sums[:, -1:] - prefix_sums)
        gains = sum(
            (_leaf_gain(side) + _leaf_gain(side[:, :, -1:] - side)).max(axis=1)
            for side in sides
        )
        split = gains.argmax() + 1
        steps = np.empty(grid.shape[1:])
        for rows in (slice(None, split), slice(split, None)):
            steps[rows] = _fit_tree_1d(grid[:, rows].sum(axis=1), max_leaves=2)[1]
        trees.append((gains.max(), steps.T if transposed else steps))
    return max(trees, key=lambda tree: tree[0])
