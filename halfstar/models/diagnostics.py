"""Error analysis for the effects model, and evaluation of additional effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.clock import utc_date
from halfstar.functions.measures import sql_columns, number, rmse, sum_columns
from halfstar.functions.titles import decade
from halfstar.models.effects import DEFAULT_PENALTY, EffectsModel
from halfstar.models.totals import pooled_rmse_sql, roll_up_totals, split_totals
from halfstar.operators.catalogue import movie_features, explode_genres
from halfstar.operators.reshape import union_tables
from halfstar.sources.scratch import materialize_with_metrics
from halfstar.sources.tables import create_local_table

# For each time grain, the SQL expression that maps the rating date to a period.
TIME_GRAINS = {
    "year": "year(day)",
    "month": "month(day)",
    "year_month": "year(day) * 12 + month(day)",
    "weekday": "weekday(day)",
    "none": "NULL",
}

# Minimum number of training ratings for a user or movie to count as high-support.
HIGH_SUPPORT_THRESHOLD = 10


def _add_residuals(model: EffectsModel, ratings: DataFrame) -> DataFrame:
    return model.predict(ratings).selectExpr("*", "rating - prediction AS residual")


def _group_effect_sql(penalty: float) -> str:
    return f"if(n_train > 0, train_sum / (n_train + {penalty}D), 0)"


def score_period_effects(
    model: EffectsModel,
    ratings: DataFrame,
    in_train: Column,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return the training `n_periods` and the test `rmse` with period effects for each `grain`.

    Residuals are aggregated by day once, then rolled up to each grain.
    """
    day = utc_date().alias("day")
    daily_totals = split_totals(
        _add_residuals(model, ratings), in_train, day, value="residual"
    )
    map_entries = ", ".join(
        f"'{grain}', {period}" for grain, period in TIME_GRAINS.items()
    )
    per_grain = daily_totals.selectExpr(
        "*", f"explode(map({map_entries})) AS (grain, period)"
    )
    totals = roll_up_totals(per_grain, "grain", "period")
    all_grains = create_local_table(
        ratings.sparkSession, [(grain,) for grain in TIME_GRAINS], "grain string"
    )
    effect_sql = f"if(period IS NULL, 0, {_group_effect_sql(penalty)})"
    return (
        union_tables(totals, all_grains)
        .groupBy("grain")
        .agg(
            *sql_columns(
                "count(period) FILTER (WHERE n_train > 0) AS n_periods",
                f"{pooled_rmse_sql(effect_sql)} AS rmse",
            )
        )
    )


def fit_genre_combination_effects(
    model: EffectsModel,
    ratings: DataFrame,
    in_train: Column,
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit an `effect` per distinct `genres` string, and report test RMSE with and without them."""
    per_movie = split_totals(
        _add_residuals(model, ratings), in_train, "movie_id", value="residual"
    )
    per_combination = roll_up_totals(
        per_movie.join(movies, "movie_id", "left"), "genres"
    )
    effects, metrics = materialize_with_metrics(
        per_combination.selectExpr(
            "*", f"if(genres IS NULL, 0, {_group_effect_sql(penalty)}) AS effect"
        ),
        rmse_without=pooled_rmse_sql("0"),
        rmse_with=pooled_rmse_sql("effect"),
    )
    return (
        effects.filter("genres IS NOT NULL AND n_train > 0")
        .select("genres", "n_train", "effect")
        .withColumns(
            {name: number(metrics[name]) for name in ("rmse_without", "rmse_with")}
        )
    )


def support_buckets() -> list[Column]:
    """Return `user_band` and `movie_band`, which bucket training support as zero, low or high."""
    bucket_exprs = (
        f"CASE WHEN {entity}_support = 0 THEN '0' WHEN {entity}_support < {HIGH_SUPPORT_THRESHOLD}"
        f" THEN '1-{HIGH_SUPPORT_THRESHOLD - 1}' ELSE '{HIGH_SUPPORT_THRESHOLD}+' END AS {entity}_band"
        for entity in ("user", "movie")
    )
    return sql_columns(*bucket_exprs)


def errors_by_support(scored: DataFrame) -> DataFrame:
    """Compute the RMSE of `plain` and `regularized` by user and movie support bucket."""
    return scored.groupBy(*support_buckets()).agg(
        F.count("*").alias("n_test"),
        rmse("plain").alias("plain_rmse"),
        rmse("regularized").alias("regularized_rmse"),
    )


def error_totals() -> list[Column]:
    """Return the aggregates `n_scored`, `error_sum` and `error_squares` of prediction - rating."""
    error = "(prediction - rating)"
    return sql_columns(
        "count(1) AS n_scored",
        f"sum({error}) AS error_sum",
        f"sum({error} * {error}) AS error_squares",
    )


def bias_and_rmse() -> list[Column]:
    """Return `mean_error` and `rmse` columns derived from the `error_totals` aggregates."""
    return sql_columns(
        "error_sum / n_scored AS mean_error", "sqrt(error_squares / n_scored) AS rmse"
    )


def errors_by_genre_and_decade(scored: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `n_test`, `mean_error` and `rmse` per `section` ('genre' or 'decade') and `label`."""
    totals = scored.groupBy("movie_id").agg(*error_totals())
    per_movie = totals.join(movie_features(movies), "movie_id")
    genres = explode_genres(per_movie).selectExpr(
        "*", "'genre' AS section", "genre AS label"
    )
    decades = per_movie.withColumns({"section": F.lit("decade"), "label": decade()})
    return (
        union_tables(genres, decades.filter("label IS NOT NULL"))
        .groupBy("section", "label")
        .agg(*sum_columns("n_scored", "error_sum", "error_squares"))
        .select("section", "label", F.expr("n_scored AS n_test"), *bias_and_rmse())
    )
