"""Point-in-time features from the effects model, as of each rating's timestamp.

Features fitted on the full history leak both the target rating and later ones, so a model trained
on them scores better offline than in production. These features use only strictly earlier
timestamps. Each is an as-of join using prefix sums that are carried across sorted ranges
(`halfstar.operators.running`), so no task holds all ratings for a movie, user or timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.clock import utc_date
from halfstar.functions.measures import sql_columns, rmse
from halfstar.functions.scale import MAX_RATING, MIN_RATING
from halfstar.models.effects import DEFAULT_PENALTY, EffectsModel
from halfstar.operators.running import with_past_totals
from halfstar.operators.skew import HotKeyShares
from halfstar.session import narrow_rows
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_MOVIE_KEY, RATING_COLUMNS

FEATURES = (
    "past_mean",
    "n_movie_past",
    "n_user_past",
    "movie_effect",
    "user_effect",
    "prediction",
)

# Fallback for the global mean when there are no earlier ratings.
FIRST_GUESS = (MIN_RATING + MAX_RATING) / 2


def with_past_effects(
    ratings: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Add the `FEATURES`, computed from rows with a strictly earlier `rated_at`.

    The movie effect is the sum of deviations of the movie's past ratings from the current
    `past_mean`, divided by their count plus the penalty. The user effect applies the same formula
    to the residuals of the user's past ratings, using the mean and movie effect as of each rating.
    Later rows therefore never affect earlier ones. A row with a null rating receives features but
    does not contribute to any history, and a null user or movie has no history.
    """
    movie_history_df = _with_movie_history(ratings, penalty)
    return _with_user_history(movie_history_df, ratings, penalty).select(
        *ratings.columns, *FEATURES
    )


def effects_as_of(
    history: DataFrame, queries: DataFrame, time: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Add the `FEATURES` as of just before `time` to rows with `user_id` and `movie_id`.

    This reconstructs what the model would have predicted when a page was shown or a list was
    generated. The `time` column must hold non-null epoch seconds. The result is materialized as a
    scratch table.
    """
    query_df = queries.select(
        "user_id",
        "movie_id",
        F.col(time).alias("rated_at"),
        F.struct("*").alias("question"),
    )
    combined_df = history.select(*RATING_COLUMNS).unionByName(
        query_df, allowMissingColumns=True
    )
    # User totals need only each rating's residual, so keep these columns for query rows only.
    movie_cols = ("past_mean", "n_movie_past", "movie_sum")
    query_only_exprs = (
        f"if(question IS NULL, NULL, {name}) AS {name}" for name in movie_cols
    )
    movie_history_df = _with_movie_history(combined_df, penalty).selectExpr(
        "user_id", "rated_at", "n_user_past", "user_sum", "question", *query_only_exprs
    )
    features_df = _with_user_history(movie_history_df, combined_df, penalty).filter(
        "question IS NOT NULL"
    )
    with narrow_rows(history.sparkSession):
        return materialize(features_df.select("question.*", *FEATURES))


def measure_leakage(
    ratings: DataFrame,
    features: DataFrame,
    in_sample_model: EffectsModel,
    hot: HotKeyShares | None = None,
) -> DataFrame:
    """Compare the RMSE of `with_past_effects` with a model's in-sample RMSE, per `rating_year`.

    `features` must be computed from `ratings`. `n_new_user` and `n_new_movie` count the ratings
    whose user or movie had no history. Both sides are aggregated by year first, which avoids a
    row-level join on the features.
    """
    year = F.year(utc_date()).alias("rating_year")
    point_in_time_df = features.groupBy(year).agg(
        F.count("*").alias("n_ratings"),
        *sql_columns(
            *(f"count_if(n_{k}_past = 0) AS n_new_{k}" for k in ("user", "movie"))
        ),
        rmse().alias("point_in_time_rmse"),
    )
    scored_df = in_sample_model.predict(
        ratings.select(*USER_MOVIE_KEY, "rating", year), hot=hot, packed=True
    )
    in_sample_df = scored_df.groupBy(F.col("rating_year").alias("year")).agg(
        rmse().alias("hindsight_rmse")
    )
    return point_in_time_df.join(in_sample_df, F.expr("rating_year <=> year")).drop(
        "year"
    )


def _with_past_mean(ratings: DataFrame) -> DataFrame:
    """Add `past_mean`. Few ratings share a timestamp, so pre-aggregating by it would not help."""
    totals_df = with_past_totals(
        ratings,
        "rated_at",
        n_past=F.expr("int(rating IS NOT NULL)"),
        past_sum=F.col("rating"),
    )
    mean_expr = f"nvl(try_divide(past_sum, n_past), {FIRST_GUESS}D) AS past_mean"
    return totals_df.selectExpr("* EXCEPT (n_past, past_sum)", mean_expr)


def _with_movie_history(ratings: DataFrame, penalty: float) -> DataFrame:
    """Add `past_mean`, the movie's running totals, and the row's contribution to user totals."""
    movie_history_df = with_past_totals(
        _with_past_mean(ratings),
        "rated_at",
        ["movie_id"],
        like=ratings,
        n_movie_past=F.expr("int(rating IS NOT NULL AND movie_id IS NOT NULL)"),
        movie_sum=F.expr("nvl2(movie_id, rating, NULL)"),
    )
    residual = F.expr("rating - past_mean") - _movie_effect(penalty)
    return movie_history_df.withColumns(
        {
            "n_user_past": F.expr("int(rating IS NOT NULL AND user_id IS NOT NULL)"),
            "user_sum": F.when(F.isnotnull("user_id"), residual),
        }
    )


def _with_user_history(
    movie_history_df: DataFrame, like: DataFrame, penalty: float
) -> DataFrame:
    """Add the remaining `FEATURES` to the output of `_with_movie_history`."""
    contributions = {name: F.col(name) for name in ("n_user_past", "user_sum")}
    return (
        with_past_totals(
            movie_history_df, "rated_at", ["user_id"], like=like, **contributions
        )
        .withColumn("movie_effect", _movie_effect(penalty))
        .withColumn("user_effect", _effect("user", "user_sum", penalty))
        .selectExpr("*", "past_mean + movie_effect + user_effect AS prediction")
    )


def _movie_effect(penalty: float) -> Column:
    """Compute the movie effect from `movie_sum`.

    The sum is shuffled instead of the effect, which takes three times as many bytes.
    """
    return _effect("movie", "movie_sum - n_movie_past * past_mean", penalty)


def _effect(kind: str, total: str, penalty: float) -> Column:
    return F.expr(f"nvl(try_divide({total}, n_{kind}_past + {penalty}D), 0)")
