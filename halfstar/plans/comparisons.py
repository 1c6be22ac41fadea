"""Two-sample comparisons of ratings, using full distributions rather than just means.

Output columns are those of `halfstar.operators.distributions.compare_samples`. Predictions come
from the regularized model, trained on ratings whose timestamp ends in 00 to 89.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.clock import SECONDS_PER_DAY
from halfstar.functions.measures import TIE_DECIMALS
from halfstar.models.effects import fit_effects
from halfstar.models.recommenders import LIKED
from halfstar.operators.catalogue import movie_features, explode_genres
from halfstar.operators.distributions import compare_columns, compare_samples
from halfstar.operators.merge import event_counts
from halfstar.operators.skew import HotKeys, attach
from halfstar.operators.splits import timestamp_holdout, train_and_holdout
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import (
    RATING_COLUMNS,
    read_movies,
    read_ratings,
    read_table,
)


def split_distribution_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the working set (first sample) with the holdout (second) on five measures.

    The measures are rating, rating day, release year, and the movie's and user's rating counts.
    The cold-start guard excludes one-time raters from the holdout, and the last measure shows how
    much that biases it towards users who are easier to predict.
    """
    ratings = read_ratings(spark, data_dir)
    hot_keys = HotKeys(ratings)
    users, movies = (
        ratings.groupBy(f"{entity}_id").agg(F.count("*").alias(f"n_{entity}_ratings"))
        for entity in ("user", "movie")
    )
    movies = movies.join(
        movie_features(read_movies(spark, data_dir)), "movie_id", "left"
    )
    lookups = {
        "user_id": materialize(users),
        "movie_id": materialize(movies.drop("genre_mask")),
    }
    enriched = attach(timestamp_holdout(ratings, hot_keys), hot=hot_keys, **lookups)
    return compare_columns(
        enriched.withColumn("rating_day", F.floor(F.col("rated_at") / SECONDS_PER_DAY)),
        ["rating", "rating_day", "release_year", "n_movie_ratings", "n_user_ratings"],
        F.col("subset") == "holdout",
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between scored holdout ratings (first sample) and new feed ratings (second).

    Drift in `residual` indicates a stale model, and drift in `user_support` a change in the user
    population. Redelivered events are deduplicated.
    """
    train, holdout = train_and_holdout(read_ratings(spark, data_dir))
    events = read_table(spark, data_dir, "rating_feed").filter(event_counts())
    unique_events = events.select("event_id", *RATING_COLUMNS).distinct()
    combined = holdout.unionByName(materialize(unique_events), allowMissingColumns=True)
    measures = ["rating", "prediction", "residual", "movie_support", "user_support"]
    scored = _round_scores(fit_effects(train).predict(combined))
    return compare_columns(scored, measures, F.isnotnull("event_id"))


def like_separation(
    spark: SparkSession, data_dir: str, like_threshold: float = LIKED
) -> DataFrame:
    """Compare predictions for liked holdout ratings (second sample) and the rest (first), per genre.

    `superiority` is the exact area under the ROC curve, and `ks_at` is the prediction threshold
    that best separates the two classes.
    """
    train, holdout = train_and_holdout(read_ratings(spark, data_dir))
    genres = movie_features(read_movies(spark, data_dir)).drop("release_year")
    scored = explode_genres(
        _round_scores(fit_effects(train).predict(holdout, movie_columns=genres))
    )
    return compare_samples(
        scored, "prediction", F.col("rating") >= like_threshold, ["genre"]
    )


def _round_scores(scored: DataFrame) -> DataFrame:
    """Round `prediction` and add a rounded `residual`, so neither depends on summation order."""
    columns = {
        "prediction": F.col("prediction"),
        "residual": F.expr("rating - prediction"),
    }
    return scored.withColumns(
        {name: F.round(col, TIE_DECIMALS) for name, col in columns.items()}
    )
