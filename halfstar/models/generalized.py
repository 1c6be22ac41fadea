"""Logistic, Poisson and robust regression by iteratively reweighted least squares (IRLS).

Each iteration solves a weighted least-squares problem in one pass that produces a `QRFactor`. No
rows are shuffled, and ill-conditioned or collinear terms are handled as safely as in the
unweighted fit. The factorization includes an extra column with the square root of each row's
deviance, so the same pass also detects whether the previous step overshot.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import is_finite, weighted_sum
from halfstar.models.least_squares import Regression, RowMap, QRFactor
from halfstar.operators.quantiles import exact_quantiles

MAX_ITERATIONS = 60

# Converged once a step's predicted deviance reduction is at most this fraction of the initial deviance.
TOLERANCE = 1e-11

# Huber threshold in standard deviations, which gives 95% efficiency under normal errors.
HUBER_DEVIATIONS = 1.345

# Weight floor for rows whose prediction saturates at double precision.
_MIN_WEIGHT = 1e-15

_OFFSET_COLUMN = "_offset"


@dataclass(frozen=True)
class Family:
    """A GLM family, relating the outcome to the linear predictor `eta`. Defaults to least squares.

    A finite `limit` gives Huber loss: residuals are clipped to that threshold in the gradient.
    """

    limit: float = math.inf

    # Valid range of the outcome.
    lowest, highest = -math.inf, math.inf

    def prediction(self, eta: Column) -> Column:
        """Apply the inverse link function to get the expected outcome as a column expression."""
        return eta

    def start(self, outcomes: np.ndarray) -> np.ndarray:
        """Return finite initial values of the linear predictor that approximate the outcomes."""
        return outcomes

    def moments(self, eta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected outcomes and their derivatives with respect to `eta`."""
        return eta, np.ones_like(eta)

    def deviances(self, outcomes: np.ndarray, eta: np.ndarray) -> np.ndarray:
        """Return each row's deviance, which is 0 for a perfect fit."""
        abs_residuals = np.abs(outcomes - eta)
        clipped = np.minimum(abs_residuals, self.limit)
        return clipped * (2 * abs_residuals - clipped)


class Logistic(Family):
    """Binomial family with a logit link, for outcomes between 0 and 1."""

    lowest, highest = 0, 1

    def prediction(self, eta: Column) -> Column:
        return 1 / (1 + F.exp(-eta))

    def start(self, outcomes: np.ndarray) -> np.ndarray:
        return np.log((0.5 + outcomes) / (1.5 - outcomes))

    def moments(self, eta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p_positive, p_negative = np.exp(-np.logaddexp(0, [-eta, eta]))
        return p_positive, p_positive * p_negative

    def deviances(self, outcomes: np.ndarray, eta: np.ndarray) -> np.ndarray:
        proportions = np.array([outcomes, 1 - outcomes])
        return 2 * (
            proportions * np.logaddexp(0, [-eta, eta]) + _xlogx(proportions)
        ).sum(axis=0)


class Poisson(Family):
    """Poisson family with a log link, for count outcomes."""

    lowest = 0

    def prediction(self, eta: Column) -> Column:
        return F.exp(eta)

    def start(self, outcomes: np.ndarray) -> np.ndarray:
        return np.log(outcomes + 0.5)

    def moments(self, eta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Cap the exponent to keep the deviance finite. Only steps that will be rejected hit the cap.
        means = np.exp(np.minimum(eta, 300))
        return means, means

    def deviances(self, outcomes: np.ndarray, eta: np.ndarray) -> np.ndarray:
        return 2 * (_xlogx(outcomes) - outcomes * (eta + 1) + self.moments(eta)[0])


@dataclass(frozen=True)
class GLMFit:
    """Fitted `coefficients` by term (None if collinear), after `n_passes` over `n_rows` rows.

    Under perfect separation, a term's optimal coefficient is infinite. Fitting then stops once the
    predictions saturate, and only the sign of that coefficient is meaningful.
    """

    family: Family
    outcome: str
    offset: Column
    coefficients: Mapping[str, float | None]
    n_rows: int = 0
    n_passes: int = 0
    converged: bool = False

    @property
    def weights(self) -> dict[str, float]:
        """The coefficients, excluding collinear terms."""
        return {
            term: value
            for term, value in self.coefficients.items()
            if value is not None
        }

    def prediction(self) -> Column:
        """Return the expected outcome as an expression over the terms; null if nothing was fitted."""
        return self.family.prediction(self.offset + weighted_sum(self.weights))

    def mean_deviance(self, df: DataFrame) -> float | None:
        """Compute the mean deviance on `df`, which is twice the log loss for binary outcomes."""
        qr = self._triangle(df, self._reweighting().for_step)
        return _deviance(qr) / qr.n_rows if qr.n_rows and self.weights else None

    def std_errors(
        self, df: DataFrame, cluster_key: str | None = None
    ) -> dict[str, float | None]:
        """Compute heteroskedasticity-robust (sandwich) standard errors from the training data `df`.

        With a `cluster_key`, they also allow for any dependence within a cluster. Gradients are
        partially aggregated before the shuffle. The errors are None if there are too few rows or
        clusters to estimate them.
        """
        terms = list(self.weights)
        errors = dict.fromkeys(self.coefficients)
        bread = self._triangle(df, self._reweighting().for_curvature).fit(
            self.outcome, terms
        )
        if not 0 < len(terms) == len(bread.weights) < bread.n_rows:
            return errors
        if cluster_key is None:
            gradient_qr = self._triangle(df, self._reweighting().for_spread)
        else:
            gradient_qr = QRFactor.of(self._pulls_by(df, cluster_key), terms)
        if gradient_qr.n_rows > 1:
            meat_factor = gradient_qr.factor[
                :, [gradient_qr.columns.index(term) for term in terms]
            ]
            norms = np.linalg.norm(
                meat_factor @ bread.inverse @ bread.inverse.T, axis=0
            )
            errors |= zip(
                terms,
                (
                    math.sqrt(gradient_qr.n_rows / (gradient_qr.n_rows - 1)) * norms
                ).tolist(),
            )
        return errors

    def _moved(self, step: Mapping[str, float], step_size: float = 1) -> Self:
        updated = {
            term: (self.coefficients[term] or 0) + step_size * delta
            for term, delta in step.items()
        }
        return replace(self, coefficients={**self.coefficients, **updated})

    def _reweighting(self) -> "_Reweighting":
        return _Reweighting(
            self.family, [value or 0.0 for value in self.coefficients.values()]
        )

    def _usable(self, df: DataFrame) -> DataFrame:
        outcome = F.col(self.outcome).cast("double")
        in_range = outcome.between(self.family.lowest, self.family.highest)
        all_finite = is_finite(*self.coefficients, self.outcome, _OFFSET_COLUMN)
        return df.withColumn(_OFFSET_COLUMN, self.offset).filter(in_range & all_finite)

    def _triangle(self, df: DataFrame, transform: RowMap) -> QRFactor:
        columns = [*self.coefficients, self.outcome, _OFFSET_COLUMN]
        return QRFactor.of(self._usable(df), columns, through=transform)

    def _pulls_by(self, df: DataFrame, cluster_key: str) -> DataFrame:
        residual = F.col(self.outcome).cast("double") - self.prediction()
        threshold = self.family.limit
        clipped = F.greatest(F.least(residual, F.lit(threshold)), F.lit(-threshold))
        return (
            self._usable(df)
            .select(
                F.col(cluster_key).alias("_key"), clipped.alias("_pull"), *self.weights
            )
            .groupBy("_key")
            .agg(
                *(
                    F.sum(F.col(term) * F.col("_pull")).alias(term)
                    for term in self.weights
                )
            )
        )


def fit_glm(
    df: DataFrame,
    outcome: str,
    terms: Sequence[str],
    family: Family,
    offset: Column | float = 0.0,
    max_passes: int = MAX_ITERATIONS,
) -> GLMFit:
    """Fit a GLM by minimizing the deviance. `offset` is a fixed part of the linear predictor.

    Rows with a null, NaN or infinity, or with an outcome outside the family's range, are excluded.
    Terms that are collinear with earlier ones are dropped, and there is an intercept only if
    `terms` includes a constant column. `df` is scanned once per pass, so it should be backed by a
    materialized table.
    """
    fit = GLMFit(family, outcome, F.lit(offset), dict.fromkeys(terms))
    step = fit._triangle(df, fit._reweighting().for_start).fit(outcome, terms)
    fit = replace(fit, n_rows=step.n_rows)
    active_terms = list(step.weights)
    deviances = []
    step_size = 1.0
    n_passes = 1
    converged = not active_terms
    # Allow for rounding error so that a perfect fit still converges.
    rounding_tolerance = 1e-26 * _step_gain(step)
    while not converged and n_passes < max_passes:
        candidate = fit._moved(step.weights, step_size)
        n_passes = n_passes + 1
        qr = candidate._triangle(df, candidate._reweighting().for_step)
        if deviances and not _deviance(qr) <= deviances[-1] * (1 + TOLERANCE):
            step_size /= 2
            continue
        fit = candidate
        step = qr.fit(outcome, active_terms)
        step_size = 1.0
        deviances.append(_deviance(qr))
        converged = _step_gain(step) <= TOLERANCE * deviances[0] + rounding_tolerance
    fit = fit._moved(step.weights) if converged or not deviances else fit
    return replace(fit, n_passes=n_passes, converged=converged)


def fit_huber(
    df: DataFrame,
    outcome: str,
    terms: Sequence[str],
    deviations: float = HUBER_DEVIATIONS,
) -> GLMFit:
    """Fit a Huber regression with a threshold of `deviations` residual standard deviations.

    The scale is estimated from the exact median absolute residual. Outliers inflate it under least
    squares, so it is re-estimated after the first robust fit. Fitting stops early if the median is
    0, meaning that at least half the rows are fitted exactly.
    """
    fit = fit_glm(df, outcome, terms, Family())
    for _ in range(2):
        abs_residuals = df.select(
            F.abs(F.col(outcome) - fit.prediction()).alias("size")
        )
        medians = exact_quantiles(abs_residuals, "size", [0.5])
        if not medians or not medians[0].value:
            break
        threshold = deviations * medians[0].value / NormalDist().inv_cdf(0.75)
        fit = fit_glm(df, outcome, terms, Family(threshold))
    return fit


@dataclass(frozen=True)
class _Reweighting:
    """Transforms that tasks apply to blocks of terms, outcome and offset before QR factorization.

    The terms are weighted, the outcome is replaced by the working response, and the offset is
    replaced by the square root of the deviance.
    """

    family: Family
    coefficients: Sequence[float]

    def for_start(self, block: np.ndarray) -> np.ndarray:
        """Return rows whose least-squares fit approximates the initial linear predictor."""
        eta = self.family.start(block[:, -2])
        sqrt_weights = np.sqrt(self.family.moments(eta)[1])
        return self._weighted(block, sqrt_weights, sqrt_weights * (eta - block[:, -1]))

    def for_step(self, block: np.ndarray) -> np.ndarray:
        """Return rows whose least-squares solution is the next IRLS step."""
        eta, residuals, clipped, derivatives = self._state(block)
        huber_weights = np.divide(
            clipped, residuals, out=np.ones_like(clipped), where=clipped != residuals
        )
        sqrt_weights = np.sqrt(np.maximum(derivatives * huber_weights, _MIN_WEIGHT))
        deviances = self.family.deviances(block[:, -2], eta).clip(0)
        return self._weighted(
            block, sqrt_weights, clipped / sqrt_weights, np.sqrt(deviances)
        )

    def for_curvature(self, block: np.ndarray) -> np.ndarray:
        """Return rows whose Gram matrix is the Hessian of half the deviance."""
        _, residuals, clipped, derivatives = self._state(block)
        return self._weighted(block, np.sqrt(derivatives * (clipped == residuals)))

    def for_spread(self, block: np.ndarray) -> np.ndarray:
        """Return each row's score (log-likelihood gradient) contribution for each coefficient."""
        return self._weighted(block, self._state(block)[2])

    def _state(self, block: np.ndarray) -> tuple[np.ndarray, ...]:
        eta = block[:, :-2] @ self.coefficients + block[:, -1]
        means, derivatives = self.family.moments(eta)
        residuals = block[:, -2] - means
        return (
            eta,
            residuals,
            residuals.clip(-self.family.limit, self.family.limit),
            derivatives,
        )

    @staticmethod
    def _weighted(
        block: np.ndarray, row_weights: np.ndarray, target=0.0, sqrt_deviance=0.0
    ) -> np.ndarray:
        weighted = block * row_weights[:, None]
        weighted[:, -2], weighted[:, -1] = target, sqrt_deviance
        return weighted


def _step_gain(step: Regression) -> float:
    return sum(step.explained[term] for term in step.weights)


def _deviance(qr: QRFactor) -> float:
    return float(qr.factor[:, -1] @ qr.factor[:, -1])


def _xlogx(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.where(values > 0, values, 1))
