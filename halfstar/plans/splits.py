"""Sampling and dataset splits for modelling, with balance checks across the splits."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.clock import in_holdout_split
from halfstar.operators import describe, sampling, splits
from halfstar.operators.sampling import TENTH
from halfstar.operators.skew import attach
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize, observe_metrics
from halfstar.sources.store import get_job_store
from halfstar.sources.tables import RATING_COLUMNS, read_ratings, create_local_table


def rating_strata(
    spark: SparkSession, data_dir: str, share: Fraction = TENTH
) -> DataFrame:
    """Return the rating quantile strata with their row counts and sample sizes for `share`."""
    rows = [
        (
            stratum.number,
            stratum.lower,
            stratum.upper,
            stratum.size,
            stratum.quota(share),
        )
        for stratum in sampling.find_strata(read_ratings(spark, data_dir))
    ]
    schema = "stratum int, lower_bound double, upper_bound double, n_ratings bigint, n_to_draw bigint"
    return create_local_table(spark, rows, schema)


def stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = 1, share: Fraction = TENTH
) -> DataFrame:
    """Return a reproducible, exact-size sample that preserves the rating distribution."""
    return sampling.stratified_sample(read_ratings(spark, data_dir), seed, share)


def user_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    share: Fraction = TENTH,
    groups: int = 10,
) -> DataFrame:
    """Write a sample of users, stratified by mean rating, with their full rating histories.

    Row-level sampling makes every history sparser, which changes model behaviour. This instead
    samples an exact fraction of the users in each quantile group. Returns the sampled users.
    """
    ratings = read_ratings(spark, data_dir)
    user_means = materialize(describe.means_by(ratings, "user_id"))
    sampled_users = sampling.balanced_panel(
        user_means, "user_id", "mean_rating", seed, share, groups
    )
    with get_job_store(spark, output_dir, "user_panel").new_version() as version:
        stored_users = version.write("users", sampled_users)
        version.write(
            "ratings", attach(ratings, "inner", user_id=stored_users.select("user_id"))
        )
    return stored_users


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    holdout_share: Fraction = TENTH,
) -> DataFrame:
    """Write a working set and a stratified holdout set with no cold-start users or movies.

    The sets are written as the `subset=working` and `subset=holdout` partitions of `ratings`.
    """
    ratings = read_ratings(spark, data_dir)
    numbered_ratings, strata = run_concurrently(
        spark,
        partial(sampling.number_copies, ratings),
        partial(sampling.find_strata, ratings),
    )
    split_df = splits.random_holdout(
        numbered_ratings, seed, holdout_share, strata=strata
    )
    with get_job_store(spark, output_dir, "holdout_split").new_version() as version:
        stored_df = version.write(
            "ratings", split_df.drop("copy"), partition_by="subset"
        )
        splits.check_no_cold_start(stored_df, sum(stratum.size for stratum in strata))
    return stored_df


def train_test_holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    holdout_share: Fraction = TENTH,
    train_share: Fraction = TENTH,
) -> DataFrame:
    """Write the train, test and holdout sets to `ratings`, partitioned by `subset`.

    The holdout set excludes cold-start users and movies. `train_share` of the remaining ratings
    form the training set, and the rest form the test set.
    """
    ratings = read_ratings(spark, data_dir)
    split_df = splits.random_modelling_sets(ratings, seed, holdout_share, train_share)
    split_df = split_df.selectExpr(*RATING_COLUMNS, "drawn AS first_draw", "subset")
    with get_job_store(spark, output_dir, "modelling_sets").new_version() as version:
        split_df, observation = observe_metrics(split_df, n_ratings="count(1)")
        stored_df = version.write("ratings", split_df, partition_by="subset")
        splits.check_count(observation.get["n_ratings"], ratings.count())
    return stored_df


def holdout_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move holdout candidates with an unseen user or movie to the working set, recording why."""
    return splits.guard_holdout(read_ratings(spark, data_dir), in_holdout_split())


def split_descriptives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the full, working and holdout sets.

    Includes movie and rater counts, the rating mean and standard deviation, and the mean date.
    """
    split_df = splits.timestamp_holdout(read_ratings(spark, data_dir))
    statistics = describe.statistics_by_subset(
        *describe.subset_movies_and_raters(split_df)
    )
    return describe.format_summary(statistics, "subset")


def split_balance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return side-by-side statistics of the full, working and holdout sets to check balance."""
    split_df = splits.timestamp_holdout(read_ratings(spark, data_dir))
    return describe.balance_table(*describe.subset_movies_and_raters(split_df))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of rating values in the working and holdout sets."""
    return describe.rating_shares(
        splits.timestamp_holdout(read_ratings(spark, data_dir))
    )
