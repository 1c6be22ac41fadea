"""The movie and user effects model: rating = mean + movie effect + user effect.

A movie's effect is the sum of its deviations from the global mean, divided by its rating count plus
a penalty. User effects are computed the same way from the residuals after movie effects. The
penalty shrinks effects based on few ratings towards zero; with penalty 0 they are simple means.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns, number
from halfstar.operators.skew import HotKeyShares, attach, attach_packed
from halfstar.sources.scratch import materialize, materialize_with_metrics
from halfstar.sources.store import Version
from halfstar.sources.tables import USER_MOVIE_KEY

DEFAULT_PENALTY = 5.0

# Global rating count and mean, as aggregates over the per-movie totals.
GLOBAL_AGGREGATES = {
    "n_ratings": "coalesce(sum(movie_support), 0)",
    "mean": "sum(rating_sum) / sum(movie_support)",
}


@dataclass(frozen=True)
class EffectsModel:
    """A global mean and two effect tables. An entity's support is its number of training ratings.

    `movies` has `movie_id`, `movie_support` and `movie_effect`, and `users` has the equivalent user
    columns. If the training set is empty, the mean is None and all predictions are null.
    """

    mean: float | None
    penalty: float
    movies: DataFrame
    users: DataFrame

    def predict(
        self,
        df: DataFrame,
        movie_columns: DataFrame | None = None,
        user_columns: DataFrame | None = None,
        hot: HotKeyShares | None = None,
        packed: bool = False,
    ) -> DataFrame:
        """Add `mean`, both supports and effects (0 if unseen) and the unclipped `prediction`.

        `movie_columns` and `user_columns` are optional tables with one row per movie or user, whose
        columns are added in the same two joins. If `packed` is set, the joins use `attach_packed`
        and movies are joined last, so that each movie's rows end up co-located.
        """
        movies, users = self.movies, self.users
        if movie_columns is not None:
            movies = materialize(movies.join(movie_columns, "movie_id", "full"))
        if user_columns is not None:
            users = materialize(users.join(user_columns, "user_id", "full"))
        model_columns = ("movie_support", "movie_effect", "user_support", "user_effect")
        zero_filled = {name: F.expr(f"coalesce({name}, 0)") for name in model_columns}
        if packed:
            joined = attach_packed(df, hot, user_id=users, movie_id=movies)
        else:
            joined = attach(df, hot=hot, movie_id=movies, user_id=users)
        enriched = joined.withColumns({"mean": number(self.mean), **zero_filled})
        return enriched.selectExpr(
            "*", "mean + movie_effect + user_effect AS prediction"
        )

    def pair_residuals(self, ratings: DataFrame) -> DataFrame:
        """Materialize the mean residual of each rated user-movie pair as `value`."""
        pairs = self.predict(ratings).groupBy("user_id", "movie_id")
        return materialize(
            pairs.agg(F.expr("float(avg(rating - prediction)) AS value"))
        )

    def effects(self) -> DataFrame:
        """Union both tables as `kind` ('movie' or 'user'), `entity_id`, `support` and `effect`."""
        movies, users = (
            df.selectExpr(
                f"'{entity}' AS kind",
                f"{entity}_id AS entity_id",
                f"{entity}_support AS support",
                f"{entity}_effect AS effect",
            )
            for entity, df in (("movie", self.movies), ("user", self.users))
        )
        return movies.union(users)

    def save(self, version: Version) -> None:
        """Write the mean, the penalty and both tables to `version`."""
        version.write_all({"movie_effects": self.movies, "user_effects": self.users})
        version.notes.update(mean=self.mean, penalty=self.penalty)

    @classmethod
    def load(cls, version: Version) -> Self:
        """Load a model written by `save`."""
        tables = version.read("movie_effects"), version.read("user_effects")
        return cls(version.notes["mean"], version.notes["penalty"], *tables)


@dataclass(frozen=True)
class MovieTotals:
    """`movie_support` and `rating_sum` per movie, plus the global rating count and mean."""

    table: DataFrame
    n_ratings: int
    mean: float | None

    @classmethod
    def of(cls, ratings: DataFrame) -> Self:
        """Aggregate ratings by movie, collecting the global metrics in the same pass."""
        per_movie, global_metrics = materialize_with_metrics(
            aggregate_movie_ratings(ratings), **GLOBAL_AGGREGATES
        )
        return cls(per_movie, **global_metrics)

    def effect(self, penalty: float) -> Column:
        """Return the movie effect as a column expression over `table`."""
        deviation = F.col("rating_sum") - F.col("movie_support") * number(self.mean)
        return deviation / F.expr(f"movie_support + {penalty}D")

    def with_effect(self, penalty: float) -> DataFrame:
        """Return `table` with `mean_rating` and `movie_effect` added."""
        means = self.table.selectExpr("*", "rating_sum / movie_support AS mean_rating")
        return means.withColumn("movie_effect", self.effect(penalty))


def aggregate_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Compute `movie_support` and `rating_sum` per movie."""
    return ratings.groupBy("movie_id").agg(
        *sql_columns("count(1) AS movie_support", "sum(rating) AS rating_sum")
    )


def fit_effects(
    train: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    totals: MovieTotals | None = None,
    hot: HotKeyShares | None = None,
    packed: bool = False,
) -> EffectsModel:
    """Fit the movie effects and then the user effects, in one pass each.

    Supply precomputed `totals` for `train` to skip the first pass. If `packed` is set, the join in
    the second pass uses `attach_packed`.
    """
    totals = totals or MovieTotals.of(train)
    movies = totals.with_effect(penalty).select(
        "movie_id", "movie_support", "movie_effect"
    )
    return fit_user_effects(train, totals.mean, movies, penalty, hot, packed)


def fit_user_effects(
    train: DataFrame,
    mean: float | None,
    movies: DataFrame,
    penalty: float,
    hot: HotKeyShares | None = None,
    packed: bool = False,
) -> EffectsModel:
    """Fit user effects given the mean and movie effects, and return the full model."""
    users = user_effect_columns(train, mean, movies, {"effect": penalty}, hot, packed)
    return EffectsModel(mean, penalty, movies, users)


def predict_at_penalties(
    train: DataFrame, df: DataFrame, penalties: Mapping[str, float]
) -> DataFrame:
    """Add both support columns and one prediction column per named penalty to `df`.

    The models share their passes and joins, so each additional penalty costs only one more column.
    """
    totals = MovieTotals.of(train)
    movies = totals.table.withColumns(
        {f"movie_{name}": totals.effect(penalty) for name, penalty in penalties.items()}
    ).drop("rating_sum")
    users = user_effect_columns(train, totals.mean, movies, penalties)
    return (
        attach(df, movie_id=movies, user_id=users)
        .withColumn("mean", number(totals.mean))
        .selectExpr(
            *df.columns,
            "coalesce(movie_support, 0) AS movie_support",
            "coalesce(user_support, 0) AS user_support",
            *(
                f"mean + coalesce(movie_{n}, 0) + coalesce(user_{n}, 0) AS {n}"
                for n in penalties
            ),
        )
    )


def user_effect_columns(
    train: DataFrame,
    mean: float | None,
    movies: DataFrame,
    penalties: Mapping[str, float],
    hot: HotKeyShares | None = None,
    packed: bool = False,
) -> DataFrame:
    """Materialize `user_support` and each `user_<name>`, fitted on the `movie_<name>` residuals."""
    effect_exprs = (
        f"sum(rating - mean - movie_{name}) / (count(1) + {penalty}D) AS user_{name}"
        for name, penalty in penalties.items()
    )
    join_fn = attach_packed if packed else attach
    return materialize(
        join_fn(train.select(*USER_MOVIE_KEY, "rating"), hot=hot, movie_id=movies)
        .withColumn("mean", number(mean))
        .groupBy("user_id")
        .agg(*sql_columns("count(1) AS user_support", *effect_exprs))
    )
