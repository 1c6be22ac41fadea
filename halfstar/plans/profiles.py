"""Per-user and per-movie regressions, each fitted on all ratings for that user or movie.

Repeat ratings of a movie by the same user are not independent, so they are aggregated into one row
with their mean rating and mean timestamp. Each coefficient is reported with its standard error and
is null if it is not identifiable. A coefficient without a standard error is based on too few rows
to be reliable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.clock import SECONDS_PER_DAY
from halfstar.functions.measures import sql_columns, number
from halfstar.models.effects import DEFAULT_PENALTY, MovieTotals, fit_effects
from halfstar.models.group_fits import fit_by_group
from halfstar.operators.skew import HotKeys, attach
from halfstar.session import spread
from halfstar.sources.tables import USER_MOVIE_KEY, read_ratings


def _aggregate_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(USER_MOVIE_KEY).agg(
        *sql_columns(
            "count(*) AS n_own", "avg(rating) AS rating", "avg(rated_at) AS rated_at"
        )
    )


def _leave_one_out_effect(kind: str, residual_sum: str, penalty: float) -> Column:
    n_others = f"({kind}_support - n_own)"
    return F.expr(
        f"if({n_others} > 0, ({residual_sum}) / ({n_others} + {penalty}D), 0)"
    )


def user_taste_regressions(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Regress each user's ratings on the consensus of other users and on movie popularity.

    `consensus` is the slope on the movie effect computed from all other users: 1 means the user
    tracks the consensus, and a negative value means they tend to disagree with it. `popularity` is
    the change in stars per tenfold increase in the movie's rating count.
    """
    ratings = read_ratings(spark, data_dir)
    totals = MovieTotals.of(ratings)
    pairs = attach(
        _aggregate_pairs(ratings),
        hot=HotKeys(ratings, ["movie_id"]),
        movie_id=totals.table,
    )
    pairs = pairs.withColumn("mean", number(totals.mean))
    residual_sum = "rating_sum - n_own * rating - (movie_support - n_own) * mean"
    terms = {
        "intercept": F.lit(1),
        "consensus": _leave_one_out_effect("movie", residual_sum, penalty),
        "popularity": F.log10("movie_support"),
    }
    return fit_by_group(pairs.withColumns(terms), ["user_id"], list(terms), "rating")


def movie_rating_trends(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Estimate each movie's rating trend in stars per year, controlling for user bias.

    A movie's mean can also drift because harsher users start rating it. `generosity`, the slope on
    the user effect computed from all other movies, controls for this. `level` is a neutral user's
    rating at the movie's mean rating timestamp, and `per_year` is the trend.
    """
    ratings = read_ratings(spark, data_dir)
    hot_keys = HotKeys(ratings)
    mean_timestamps = ratings.groupBy("movie_id").agg(F.avg("rated_at").alias("middle"))
    model = fit_effects(ratings, penalty, hot=hot_keys, packed=True)
    pairs = model.predict(
        _aggregate_pairs(spread(ratings, *USER_MOVIE_KEY)),
        mean_timestamps,
        hot=hot_keys,
        packed=True,
    )
    pair_residual_sum = "n_own * (rating - mean - movie_effect)"
    residual_sum = f"user_effect * (user_support + {penalty}D) - {pair_residual_sum}"
    terms = {
        "level": F.lit(1),
        "generosity": _leave_one_out_effect("user", residual_sum, penalty),
        "per_year": F.expr(f"(rated_at - middle) / {365.2425 * SECONDS_PER_DAY}D"),
    }
    return fit_by_group(pairs.withColumns(terms), ["movie_id"], list(terms), "rating")
