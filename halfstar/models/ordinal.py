"""Ordinal regression on star ratings using the proportional odds model (McCullagh, 1980).

A row's score is a weighted sum of its features. The cumulative probability of a class is the
logistic function of that class's threshold minus the score. Unlike linear regression, this does not
assume equally spaced ratings, and it predicts a full distribution.

A class probability is the product of three factors: the probability of falling below its threshold,
that of falling above the previous one, and a term that depends only on the gap between the two. The
likelihood is therefore that of a logistic regression with two cases per row, plus terms that need
no data scan. It is maximised by Newton's method, with one Spark aggregation per iteration that
computes a few sums per threshold.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement, pairwise
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns, is_finite, weighted_sum
from halfstar.operators.quantiles import bucket_index
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Version

log = logging.getLogger(__name__)

MAX_CLASSES = 200
MAX_PASSES = 25

# Stop once a step changes typical scores by less than this; convergence is quadratic.
STEP_TOLERANCE = 1e-6

_CLASSES_SCHEMA = (
    "array<struct<value: double, share: double, lower: double, upper: double>>"
)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending `classes`, their training `shares` and the `thresholds` in between.

    `slopes` and `std_errors` are keyed by feature. If the likelihood has no unique maximum, due to
    collinearity or perfect separation, `is_unique` is false and the model is one of many
    near-optimal fits, with no standard errors.
    """

    classes: Sequence[float]
    shares: Sequence[float]
    thresholds: Sequence[float]
    slopes: Mapping[str, float]
    std_errors: Mapping[str, float]
    is_unique: bool
    n_passes: int

    def probabilities(self, df: DataFrame) -> DataFrame:
        """Explode each row by class, adding the class `value`, its `share` and `probability`."""
        edges = pairwise([-math.inf, *self.thresholds, math.inf])
        classes = (
            F.struct(*map(F.lit, (value, share, *bounds)))
            for value, share, bounds in zip(self.classes, self.shares, edges)
        )
        score = weighted_sum(self.slopes)
        # The product form avoids the catastrophic cancellation a difference has in the tails.
        denom = (1 + F.exp(score - F.col("upper"))) * (
            1 + F.exp(F.col("lower") - score)
        )
        probability = (F.expr("-expm1(lower - upper)") / denom).alias("probability")
        exploded = df.select("*", F.inline(F.array(*classes).cast(_CLASSES_SCHEMA)))
        return exploded.select(*df.columns, "value", "share", probability)

    def calibration(self, df: DataFrame, outcome: str = "rating") -> DataFrame:
        """Return the actual (`n_observed`) and predicted (`n_expected`) row counts per class.

        `log_loss` is the model's loss on the rows of that class, and `share_log_loss` is the
        baseline loss of always predicting `shares`. Rows with an unknown class are excluded, as
        both models assign them zero probability.
        """
        scored = self.probabilities(df.filter(F.col(outcome).isin(list(self.classes))))
        return (
            scored.withColumn("is_observed", F.col(outcome) == F.col("value"))
            .groupBy(F.col("value").alias(outcome))
            .agg(
                *sql_columns(
                    "count_if(is_observed) AS n_observed",
                    "sum(probability) AS n_expected",
                    "-avg(if(is_observed, ln(greatest(probability, 1e-300)), NULL)) AS log_loss",
                    "-ln(min(share)) AS share_log_loss",
                )
            )
        )

    def save(self, version: Version) -> None:
        """Save the entire model in the version's manifest."""
        version.notes["ordinal"] = asdict(self)

    @classmethod
    def load(cls, version: Version) -> Self:
        """Load a model written by `save`."""
        return cls(**version.notes["ordinal"])


def pooled_log_losses(calibration: DataFrame) -> dict[str, float | None]:
    """Average both log losses of a `calibration` table across classes, weighted by row count."""
    names = "log_loss", "share_log_loss"
    pooled = (
        f"try_divide(sum(n_observed * {name}), sum(n_observed)) AS {name}"
        for name in names
    )
    return calibration.selectExpr(*pooled).first().asDict()


def fit_ordinal(
    df: DataFrame, features: Sequence[str], outcome: str = "rating"
) -> OrdinalModel:
    """Fit the model by maximum likelihood, using the distinct outcome values as classes.

    Rows with a null, NaN or infinity are ignored, and empty input yields no classes. Duplicate
    rows are materialized once, weighted by their count.
    """
    if not features:
        raise ValueError("Give at least one feature")
    columns = [f"x{i}" for i in range(len(features))]
    input_columns = (F.col(name).cast("double") for name in (outcome, *features))
    cells = materialize(
        df.filter(is_finite(outcome, *features))
        .groupBy(*input_columns)
        .count()
        .toDF("value", *columns, "weight")
    )
    sums_of_squares = (f"sum(weight * {name} * {name})" for name in columns)
    by_class = cells.groupBy("value").agg(*sql_columns("sum(weight)", *sums_of_squares))
    class_stats = np.reshape(
        sorted(by_class.head(MAX_CLASSES + 1)), (-1, 2 + len(columns))
    )
    if len(class_stats) > MAX_CLASSES:
        raise ValueError(f"{outcome} has more than {MAX_CLASSES} values")
    classes = class_stats[:, 0].tolist()
    counts = class_stats[:, 1]
    shares = (counts / counts.sum()).tolist()
    n_cuts = len(classes) - 1
    if n_cuts < 1:
        return OrdinalModel(
            classes, shares, [], dict.fromkeys(features, 0.0), {}, False, 0
        )

    # With zero slopes, the optimal thresholds are the log-odds of the cumulative class shares.
    cum_counts = counts.cumsum()[:-1]
    start = np.append(
        np.log(cum_counts / (counts.sum() - cum_counts)), np.zeros(len(features))
    )
    feature_rms = np.sqrt(class_stats[:, 2:].sum(axis=0) / counts.sum())
    scale = np.append(np.ones(n_cuts), np.where(feature_rms > 0, feature_rms, 1))
    coef, errors, n_passes = _maximize_likelihood(
        _Likelihood(cells, classes, counts), start, scale
    )
    if errors is None:
        log.warning("The likelihood of %s has no single maximum", outcome)
    slopes = dict(zip(features, coef[n_cuts:].tolist()))
    std_errors = {} if errors is None else dict(zip(features, errors[n_cuts:].tolist()))
    thresholds = coef[:n_cuts].tolist()
    return OrdinalModel(
        classes, shares, thresholds, slopes, std_errors, bool(std_errors), n_passes
    )


@dataclass(frozen=True)
class _Likelihood:
    """Likelihood of materialized `cells` (`value`, features, `weight`), with per-class `counts`."""

    cells: DataFrame
    classes: Sequence[float]
    counts: np.ndarray

    def admits(self, params: np.ndarray) -> bool:
        """Check that the thresholds, the leading entries of `params`, are strictly increasing."""
        return bool((np.diff(params[: len(self.classes) - 1]) > 0).all())

    def at(self, params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log-likelihood, its gradient and the information matrix at `params`."""
        n_cuts = len(self.classes) - 1
        n_params = len(params)
        diff_matrix = np.diff(np.eye(n_cuts, n_params), axis=0)
        gaps = diff_matrix @ params
        inner_counts = self.counts[1:-1]
        gap_factors = -np.expm1(-gaps)
        gap_gradient = inner_counts * np.exp(-gaps) / gap_factors
        loglik = inner_counts @ np.log(gap_factors)
        gradient = gap_gradient @ diff_matrix
        information = diff_matrix.T * (gap_gradient / gap_factors) @ diff_matrix
        for cut, cut_loglik, *totals in self._sums(
            params[:n_cuts], params[n_cuts:]
        ).collect():
            param_indices = np.append(cut, np.arange(n_cuts, n_params))
            i, j = (
                param_indices[indices]
                for indices in np.triu_indices(len(param_indices))
            )
            loglik += cut_loglik
            gradient[param_indices] += totals[: len(param_indices)]
            information[i, j] += totals[len(param_indices) :]
            information[j, i] = information[i, j]
        return loglik, gradient, information

    def _sums(self, thresholds: np.ndarray, slopes: np.ndarray) -> DataFrame:
        """Aggregate the logistic regression terms per threshold, over its two adjacent classes."""
        features = self.cells.columns[1:-1]
        score = weighted_sum(dict(zip(features, slopes)))
        margin = F.get(F.lit(thresholds.tolist()), "cut") - score
        cases = (
            self.cells.withColumn("class", bucket_index("value", self.classes[:-1]))
            .selectExpr("*", "stack(2, class, 1D, class - 1, -1D) AS (cut, side)")
            .filter(F.col("cut").between(0, len(thresholds) - 1))
            .withColumn("z", F.col("side") * margin)
            .selectExpr("*", "exp(-abs(z)) AS tail")
            .selectExpr(
                *features,
                "cut",
                "weight * (least(z, 0) - log1p(tail)) AS log_chance",
                "weight * side * if(z > 0, tail, 1) / (1 + tail) AS pull",
                "weight * tail / ((1 + tail) * (1 + tail)) AS bend",
            )
        )
        design = ["1", *(f"(-{name})" for name in features)]
        products = combinations_with_replacement(design, 2)
        return cases.groupBy("cut").agg(
            F.sum("log_chance"),
            *sql_columns(*(f"sum(pull * {term})" for term in design)),
            *sql_columns(
                *(f"sum(bend * {first} * {second})" for first, second in products)
            ),
        )


def _maximize_likelihood(
    likelihood: _Likelihood, start: np.ndarray, scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray | None, int]:
    """Run Newton's method and return the best parameters, standard errors and number of passes.

    The standard errors are None unless a unique maximum is found. Each step is halved until the
    thresholds are increasing and the likelihood does not decrease. `scale` holds the typical
    magnitude of the term that each parameter multiplies.
    """
    params = start
    step = np.zeros_like(start)
    loglik = -math.inf
    for n_passes in range(1, MAX_PASSES + 1):
        while not likelihood.admits(params + step):
            step = step / 2
        new_loglik, gradient, information = likelihood.at(params + step)
        if new_loglik < loglik - 1e-12 * abs(loglik):
            step = step / 2
            continue
        params = params + step
        loglik = new_loglik
        scaled = information / np.outer(scale, scale)
        scaled_step, _, rank, _ = np.linalg.lstsq(scaled, gradient / scale, rcond=1e-13)
        step = scaled_step / scale
        if abs(scaled_step).max() < STEP_TOLERANCE and likelihood.admits(params + step):
            if rank < len(params):
                break
            return (
                params + step,
                np.sqrt(np.linalg.inv(scaled).diagonal()) / scale,
                n_passes,
            )
    return params, None, n_passes
