"""Linear blend of predictors, with weights fitted by least squares (stacking; Breiman, 1996).

The weights are fitted on out-of-sample ratings. On the predictors' own training data, the one
that overfits most would get all the weight.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import number, weighted_sum
from halfstar.models import linear
from halfstar.models.effects import (
    DEFAULT_PENALTY,
    GLOBAL_AGGREGATES,
    EffectsModel,
    MovieTotals,
    user_effect_columns,
)
from halfstar.models.least_squares import QRFactor
from halfstar.models.totals import split_totals
from halfstar.operators.skew import HotKeyShares, attach_packed
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize_with_metrics
from halfstar.sources.store import Version
from halfstar.sources.tables import USER_MOVIE_KEY, create_local_table

_REPORT_SCHEMA = "predictor string, weight double, std_error double, holdout_rmse double, blend_rmse double"


@dataclass(frozen=True)
class PredictorEnsemble:
    """A set of predictors, each of the form intercept + movie term + user term.

    `levels` maps predictor names to intercepts. `movies` has `movie_id`, `movie_support` and one
    `movie_<name>` column per predictor, and `users` has the equivalent user columns. Scoring any
    number of predictors therefore takes only two joins.
    """

    levels: Mapping[str, float | None]
    penalty: float
    movies: DataFrame
    users: DataFrame

    def predict(self, df: DataFrame, hot: HotKeyShares | None = None) -> DataFrame:
        """Add an unclipped prediction column named after each predictor. Missing terms count as 0.

        The joins use `attach_packed`, so pass only the columns that are needed.
        """
        predictions = (
            (
                number(intercept)
                + F.zeroifnull(f"movie_{name}")
                + F.zeroifnull(f"user_{name}"),
                name,
            )
            for name, intercept in self.levels.items()
        )
        users = self.users.drop("user_support")
        movies = self.movies.drop("movie_support")
        joined = attach_packed(df, hot, user_id=users, movie_id=movies)
        return joined.select(
            *df.columns, *(expr.alias(name) for expr, name in predictions)
        )

    def weighted(self, weights: Mapping[str, float]) -> EffectsModel:
        """Return the weighted sum as an `EffectsModel`, as cheap to serve as a single predictor."""

        def blend_effects(df: DataFrame, entity: str) -> DataFrame:
            effect = weighted_sum(
                {f"{entity}_{name}": weight for name, weight in weights.items()}
            )
            return df.select(
                f"{entity}_id", f"{entity}_support", effect.alias(f"{entity}_effect")
            )

        intercept = (
            sum(self.levels[name] * weights[name] for name in weights)
            if weights
            else None
        )
        tables = blend_effects(self.movies, "movie"), blend_effects(self.users, "user")
        return EffectsModel(intercept, self.penalty, *tables)

    def save(self, version: Version) -> None:
        """Write the intercepts, the penalty and both tables to `version`."""
        version.write_all({"movie_terms": self.movies, "user_terms": self.users})
        version.notes.update(levels=dict(self.levels), penalty=self.penalty)

    @classmethod
    def load(cls, version: Version) -> Self:
        """Load an ensemble written by `save`."""
        tables = version.read("movie_terms"), version.read("user_terms")
        return cls(version.notes["levels"], version.notes["penalty"], *tables)


def fit_ensemble(
    train: DataFrame,
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    hot: HotKeyShares | None = None,
) -> PredictorEnsemble:
    """Fit five predictors in two passes over the training data.

    `baseline` is the global mean. `movie` and `user` each add one unregularized effect to it, and
    `regularized` adds both effects with the penalty applied. `genre` is a regression on genres.
    """
    per_movie, global_metrics = materialize_with_metrics(
        split_totals(train, F.lit(True), "movie_id").selectExpr(
            "*", "n_train AS movie_support", "train_sum AS rating_sum"
        ),
        **GLOBAL_AGGREGATES,
    )
    totals = MovieTotals(per_movie, **global_metrics)
    penalties = {"plain": 0.0, "shrunk": penalty}
    effects = (
        totals.effect(value).alias(f"movie_{name}") for name, value in penalties.items()
    )
    movie_effects = per_movie.select("movie_id", "movie_support", *effects)
    indicator_totals, users = run_concurrently(
        train.sparkSession,
        partial(linear.IndicatorTotals.of, linear.with_regressors(per_movie, movies)),
        partial(
            user_effect_columns,
            train,
            totals.mean,
            movie_effects,
            penalties,
            hot,
            packed=True,
        ),
    )
    genre_model = indicator_totals.fit(linear.GENRE_TERMS)
    shift = (genre_model.prediction() - number(genre_model.fallback)).alias(
        "genre_shift"
    )
    all_movies = (
        linear.regressors(movies)
        .select("movie_id", shift)
        .join(movie_effects, "movie_id", "full")
    )
    specs = {
        "baseline": {"level": totals.mean},
        "movie": {"level": totals.mean, "movie": "movie_plain"},
        "user": {"level": totals.mean, "user": "user_plain"},
        "regularized": {
            "level": totals.mean,
            "movie": "movie_shrunk",
            "user": "user_shrunk",
        },
        "genre": {"level": genre_model.fallback, "movie": "genre_shift"},
    }

    def select_terms(df: DataFrame, entity: str) -> DataFrame:
        columns = (
            f"{spec.get(entity, '0D')} AS {entity}_{name}"
            for name, spec in specs.items()
        )
        return df.selectExpr(f"{entity}_id", f"{entity}_support", *columns)

    intercepts = {name: spec["level"] for name, spec in specs.items()}
    return PredictorEnsemble(
        intercepts,
        penalty,
        select_terms(all_movies.fillna(0), "movie"),
        select_terms(users, "user"),
    )


def write_blend(
    version: Version,
    ensemble: PredictorEnsemble,
    ratings: DataFrame,
    in_holdout: Column,
    hot: HotKeyShares | None = None,
) -> DataFrame:
    """Fit blend weights on the non-holdout rows, and save the ensemble, the blend and `weights`.

    Return the `weights` table: one row per `predictor` with its `weight`, `std_error` and
    `holdout_rmse`, plus the blend's holdout RMSE. A predictor that is collinear with earlier ones
    gets a null weight. The blend is saved as an `EffectsModel`, and is fitted and scored in a
    single pass over the ratings.
    """
    ensemble.save(version)
    ensemble = PredictorEnsemble.load(version)
    flagged = ratings.select(*USER_MOVIE_KEY, "rating", in_holdout.alias("held"))
    is_holdout = F.col("held")
    train_qr, holdout_qr = QRFactor.of_parts(
        ensemble.predict(flagged, hot),
        [*ensemble.levels, "rating"],
        [~is_holdout, is_holdout],
    )
    fit = train_qr.fit("rating")
    holdout_rmse = partial(holdout_qr.rmse, "rating")
    ensemble.weighted(fit.weights).save(version)
    report = [
        (
            name,
            weight,
            fit.std_errors[name],
            holdout_rmse({name: 1.0}),
            holdout_rmse(fit.weights),
        )
        for name, weight in fit.coefficients.items()
    ]
    return version.write(
        "weights", create_local_table(version.spark, report, _REPORT_SCHEMA).coalesce(1)
    )
