"""Ridge regression and cross-validation using one triangular QR factor per fold.

Merging the other folds' factors gives the training set's factor, and the held-out fold's factor
gives its error for any weights. A single pass over the data therefore covers all folds and
penalties.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from halfstar.models.least_squares import TOLERANCE, QRFactor


@dataclass(frozen=True)
class RidgeFit:
    """The fitted `weights` by term and their effective degrees of freedom."""

    weights: Mapping[str, float]
    effective_terms: float


def ridge_path(qr: QRFactor, penalties: Sequence[float]) -> list[RidgeFit]:
    """Fit one model per penalty. The first column of `qr` is the constant 1, the last the outcome.

    The L2 penalty applies to the coefficients of the terms scaled to unit variance, excluding the
    intercept. As in the effects model, it is measured in rows: a term uncorrelated with the others
    shrinks by n / (n + penalty). Collinear terms share their weight, constant terms get 0, and
    empty input yields no weights.
    """
    if min(penalties, default=0) < 0:
        raise ValueError("A penalty cannot be negative")
    if not qr.n_rows:
        return [RidgeFit({}, 0.0) for _ in penalties]
    # The block below the intercept row is the R factor of the centred columns.
    means = qr.factor[0, 1:] / qr.factor[0, 0]
    centred = qr.factor[1:, 1:]
    norms = np.linalg.norm(centred[:, :-1], axis=0)
    has_variance = norms > TOLERANCE * np.linalg.norm(qr.factor[:, 1:-1], axis=0)
    scales = np.where(has_variance, norms / math.sqrt(qr.n_rows), np.inf)
    u, singular, vt = np.linalg.svd(centred[:, :-1] / scales, full_matrices=False)
    nonzero = singular > TOLERANCE * singular.max(initial=0)
    singular, ols_coef = (
        singular[nonzero],
        centred[:, -1] @ u[:, nonzero] / singular[nonzero],
    )
    fits = []
    for penalty in penalties:
        shrinkage = singular**2 / (singular**2 + penalty)
        slopes = (shrinkage * ols_coef) @ vt[nonzero] / scales
        weights = [float(means[-1] - means[:-1] @ slopes), *slopes.tolist()]
        fits.append(
            RidgeFit(dict(zip(qr.columns, weights)), 1 + float(shrinkage.sum()))
        )
    return fits


def cross_validate(
    folds: Sequence[QRFactor], penalties: Sequence[float]
) -> list[float | None]:
    """Return each penalty's out-of-fold RMSE, which is None with fewer than two non-empty folds."""
    folds, sse = [fold for fold in folds if fold.n_rows], np.zeros(len(penalties))
    if len(folds) < 2:
        return [None] * len(penalties)
    for i, fold in enumerate(folds):
        fits = ridge_path(QRFactor.pooled(folds[:i] + folds[i + 1 :]), penalties)
        sse += [
            fold.n_rows * fold.rmse(fold.columns[-1], fit.weights) ** 2 for fit in fits
        ]
    return np.sqrt(sse / sum(fold.n_rows for fold in folds)).tolist()
