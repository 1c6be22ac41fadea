"""Jointly fitted movie and user effects, with optional genre and decade effects.

The effects minimize the squared training error plus a penalty L times the sum of their squares.
Alternating movie and user updates converges slowly, because shifting an offset from one side to
the other barely changes the error. Instead, two sets of unknowns are eliminated:

- Given the movie effects, each user effect is a regularized mean of that user's residuals.
- Given t, each movie's own effect plus those of its attributes, the attribute effects are A X't,
  where X is the attribute indicator matrix and A = (X'X + I)^-1 has a fixed size.

This leaves one linear system in t, with one row per movie:

    (H + L I - L X A X') t = b

where H t is the per-movie sum of the residuals of t after removing user effects. The conjugate
gradient method solves it in about ten passes over the ratings. The preconditioner is the same
matrix with per-movie rating counts in place of H, inverted using the Woodbury identity. Every
vector is a column of a table that is materialized after each pass, which truncates the lineage and
avoids recomputation. The ratings are partitioned by user once, and each pass moves only vector
entries.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns, number, weighted_bit_sum
from halfstar.models import linear
from halfstar.models.effects import (
    DEFAULT_PENALTY,
    EffectsModel,
    MovieTotals,
    fit_effects,
)
from halfstar.operators.user_blocks import UserBlocks, sums_by_movie, sums_by_user
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Version

log = logging.getLogger(__name__)

# The solver takes a final step once refitting any one movie would change its effect by less than this.
TOLERANCE = 1e-8
MAX_ITERATIONS = 500

# Each pass transfers 16 bytes per movie per block, so larger blocks transfer less data overall.
# Each rating takes 4 bytes.
BLOCK_RATINGS = 8_000_000


@dataclass(frozen=True)
class JointFit:
    """A fitted model and its fit metadata. The movie effects include the attribute effects."""

    model: EffectsModel
    attribute_effects: dict[str, float]
    iterations: int

    def save(self, version: Version) -> None:
        """Save the model for `EffectsModel.load` and add the fit metadata to the version notes."""
        self.model.save(version)
        version.notes.update(
            attribute_effects=self.attribute_effects, iterations=self.iterations
        )


def fit_jointly(
    train: DataFrame,
    movies: DataFrame | None = None,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = TOLERANCE,
    block_ratings: int = BLOCK_RATINGS,
) -> JointFit:
    """Fit effects around the fixed training mean, including genre and decade if given `movies`."""
    if penalty <= 0:
        raise ValueError(
            "Jointly fitted effects are unique only with a positive penalty"
        )
    totals, blocks = run_concurrently(
        train.sparkSession,
        partial(MovieTotals.of, train),
        partial(UserBlocks.of, train, block_ratings),
    )
    if totals.mean is None:
        return JointFit(fit_effects(train, penalty), {}, 0)

    rated_movies_df = totals.table.selectExpr(
        "movie_id", "movie_support", f"movie_support + {penalty}D AS diagonal"
    )
    if movies is not None:
        rated_movies_df = materialize(
            linear.with_regressors(rated_movies_df, movies).drop("release_year")
        )
    attributes = (
        _AttributeMatrices.none()
        if movies is None
        else _AttributeMatrices.of(rated_movies_df, penalty)
    )

    ratings = _RatingsByUser(blocks, penalty)
    solution_df, effects, iterations = _solve_conjugate_gradient(
        ratings, totals.mean, rated_movies_df, attributes, tolerance
    )
    log.info("The effects converged after %d iterations", iterations)

    user_effects_df = ratings.user_effects(solution_df, totals.mean)
    solution_df = solution_df.drop("home")
    if movies is not None:
        solution_df = materialize(_with_unrated_movies(solution_df, movies, effects))
    model = EffectsModel(totals.mean, penalty, solution_df, user_effects_df)
    return JointFit(model, dict(zip(linear.TERMS[1:], effects.tolist())), iterations)


def _with_unrated_movies(
    solution_df: DataFrame, movies: DataFrame, effects: np.ndarray
) -> DataFrame:
    """Add catalog movies with no training ratings, using the sum of their attribute effects."""
    priors_df = linear.regressors(movies).select(
        "movie_id", _sum_attribute_weights(effects).alias("prior")
    )
    return solution_df.join(priors_df, "movie_id", "full").selectExpr(
        "movie_id", "movie_support", "coalesce(movie_effect, prior) AS movie_effect"
    )


def _sum_attribute_weights(weights: np.ndarray) -> Column:
    """Return X times `weights`: the sum of each movie's attribute weights."""
    return weighted_bit_sum("terms", [0.0, *weights])


@dataclass(frozen=True)
class _RatingsByUser:
    """Ratings partitioned into user blocks that are reused across all passes."""

    blocks: UserBlocks
    penalty: float

    def with_leftovers(
        self, state_df: DataFrame, mean: float | None = None
    ) -> DataFrame:
        """Add `leftover`: the per-movie sum of each value minus its user's regularized mean value.

        A rating's value is its movie's `p`, or the rating minus `mean` if `mean` is given.
        """
        sliced_user_means = {}
        if self.blocks.sliced:
            for user_id, n, rating_sum, total in self.blocks.user_totals(
                state_df, "p", True
            ).collect():
                sliced_user_means[user_id] = (
                    total if mean is None else rating_sum - n * mean
                ) / (n + self.penalty)
        block_fn = partial(_block_residual_sums, self.penalty, mean, sliced_user_means)
        return self.blocks.with_answers(state_df, "p", block_fn, "leftover")

    def user_effects(self, movie_effects_df: DataFrame, mean: float) -> DataFrame:
        """Compute and materialize `user_support` and `user_effect`, given each `movie_effect`."""
        totals_df = self.blocks.user_totals(
            movie_effects_df, "movie_effect"
        ).withColumn("mean", number(mean))
        effect_expr = f"(rating_sum - user_support * mean - total) / (user_support + {self.penalty}D)"
        return materialize(
            totals_df.selectExpr(
                "user_id", "user_support", f"{effect_expr} AS user_effect"
            )
        )


def _block_residual_sums(
    penalty: float,
    mean: float | None,
    of_sliced: Mapping[int, float],
    block: SimpleNamespace,
    p: np.ndarray,
) -> np.ndarray:
    """Compute the per-movie residual sums for one block.

    `of_sliced` supplies the regularized means of users split across blocks, which no single block
    can compute.
    """
    counts = np.bincount(block.codes)
    if mean is None:
        movie_totals = counts * p
        user_totals = sums_by_user(block, p)
    else:
        movie_totals = block.movie_sums - counts * mean
        user_totals = block.user_sums - block.lengths * mean
    regularized_means = user_totals / (block.lengths + penalty)
    for index in np.flatnonzero(np.isin(block.users, list(of_sliced))):
        regularized_means[index] = of_sliced[block.users[index]]
    return movie_totals - sums_by_movie(block, regularized_means)


@dataclass(frozen=True)
class _AttributeMatrices:
    """The system's fixed-size matrices. D is the diagonal matrix of rating counts plus L."""

    recovery: np.ndarray  # A
    scaled_gram: np.ndarray  # X' D^-1 X
    correction: np.ndarray  # C in the preconditioner's inverse, D^-1 + D^-1 X C X' D^-1

    @classmethod
    def none(cls) -> Self:
        return cls(*np.zeros((3, 0, 0)))

    @classmethod
    def of(cls, rated_movies_df: DataFrame, penalty: float) -> Self:
        n_attributes = len(linear.TERMS) - 1
        grams = np.zeros((2, n_attributes, n_attributes))
        cells = (
            linear.per_matrix_cell(rated_movies_df).filter("i > 0").groupBy("i", "j")
        )
        for i, j, *totals in cells.agg(
            *sql_columns("count(1)", "sum(1 / diagonal)")
        ).collect():
            grams[:, i - 1, j - 1] = grams[:, j - 1, i - 1] = totals
        ridge = grams[0] + np.eye(n_attributes)
        return cls(
            np.linalg.inv(ridge), grams[1], np.linalg.inv(ridge / penalty - grams[1])
        )


def _solve_conjugate_gradient(
    ratings: _RatingsByUser,
    mean: float,
    rated_movies_df: DataFrame,
    attributes: _AttributeMatrices,
    tolerance: float,
) -> tuple[DataFrame, np.ndarray, int]:
    """Run the preconditioned conjugate gradient method, one pass over the blocks per iteration.

    The columns `t`, `r`, `p` and `q` are the solution, the residual, the search direction and the
    matrix times that direction. X't, X'p and X' D^-1 r follow from X' D^-1 q by linearity, and the
    next residual's norm from three inner products, so none of them needs an extra pass.
    """
    n_attributes = len(attributes.recovery)
    state_df = rated_movies_df.selectExpr("*", "0D AS t", "0D AS p").withColumn(
        "home", ratings.blocks.home
    )
    state_df, _, scaled_r = _run_matvec_pass(
        ratings, ratings.with_leftovers(state_df, mean), F.lit(0.0), n_attributes
    )
    state_df = state_df.withColumnRenamed("q", "r")
    projected_t = np.zeros(n_attributes)
    projected_p = np.zeros(n_attributes)
    beta = 0.0
    t, r, p, q = map(F.col, "trpq")

    for iteration in range(1, MAX_ITERATIONS + 1):
        correction = attributes.correction @ scaled_r
        state_df = state_df.withColumn(
            "p", (r + _sum_attribute_weights(correction)) / F.col("diagonal") + p * beta
        )
        projected_p = (
            scaled_r + attributes.scaled_gram @ correction + beta * projected_p
        )
        state_df, metrics, scaled_q = _run_matvec_pass(
            ratings,
            ratings.with_leftovers(state_df),
            (p - _sum_attribute_weights(attributes.recovery @ projected_p))
            * ratings.penalty,
            n_attributes,
            largest_move="max(abs(r) / diagonal)",
            pq="sum(p * q)",
            rr="sum(r * r / diagonal)",
            rq="sum(r * q / diagonal)",
            qq="sum(q * q / diagonal)",
        )
        norm = float(metrics["rr"] + scaled_r @ correction)
        alpha = norm / metrics["pq"] if metrics["pq"] else 0.0
        state_df = state_df.withColumns({"t": t + p * alpha, "r": r - q * alpha}).drop(
            "q"
        )
        projected_t = projected_t + alpha * projected_p
        scaled_r = scaled_r - alpha * scaled_q
        if metrics["largest_move"] < tolerance:
            solution_df = state_df.selectExpr(
                "movie_id", "movie_support", "t AS movie_effect", "home"
            )
            return solution_df, attributes.recovery @ projected_t, iteration
        next_rr = metrics["rr"] - 2 * alpha * metrics["rq"] + alpha**2 * metrics["qq"]
        beta = float(next_rr + scaled_r @ attributes.correction @ scaled_r) / norm
    raise RuntimeError(f"The effects did not converge in {MAX_ITERATIONS} iterations")


def _run_matvec_pass(
    ratings: _RatingsByUser,
    state_df: DataFrame,
    penalty_term: Column,
    n_attributes: int,
    **metric_exprs: str,
) -> tuple[DataFrame, dict, np.ndarray]:
    """Materialize the solver state with `q` set to each movie's `leftover` plus `penalty_term`.

    Also returns the named metrics and X' D^-1 q, both computed from the materialized table.
    """
    state_df = ratings.blocks.store(
        state_df.withColumn("q", F.col("leftover") + penalty_term).drop("leftover")
    )
    attribute_exprs = {
        f"q_{i}": f"sum(bit_get(terms, {i + 1}) * q / diagonal)"
        for i in range(n_attributes)
    }
    aggregates = [
        f"{expr} AS {name}" for name, expr in (metric_exprs | attribute_exprs).items()
    ]
    metrics = state_df.selectExpr(*aggregates).first().asDict() if aggregates else {}
    return state_df, metrics, np.array([metrics[name] for name in attribute_exprs])
