"""Split ratings into a working set and a final holdout, and the working set into train and test."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.clock import in_holdout_split, in_training_split
from halfstar.operators.sampling import TENTH, Stratum, draw, number_copies
from halfstar.operators.skew import HotKeyShares, attach, fits_broadcast
from halfstar.sources.scratch import materialize
from halfstar.sources.store import OutputValidationError


def holdout_only_entities(ratings: DataFrame, is_holdout: Column) -> DataFrame:
    """Return the `kind` ('user' or 'movie') and `id` of entities found only in holdout rows."""
    unseen = _summarize_entities(ratings, is_holdout).filter("unseen")
    return unseen.selectExpr("if(is_user, 'user', 'movie') AS kind", "id")


def _summarize_entities(ratings: DataFrame, is_holdout: Column) -> DataFrame:
    unpivoted_ids = F.expr("stack(2, true, user_id, false, movie_id) AS (is_user, id)")
    return (
        ratings.withColumn("held_out", is_holdout)
        .select("held_out", unpivoted_ids)
        .groupBy("is_user", "id")
        .agg(F.expr("bool_and(held_out) AS unseen"), F.expr("count(1) AS n_ratings"))
    )


def guard_holdout(
    ratings: DataFrame, is_candidate: Column, hot: HotKeyShares | None = None
) -> DataFrame:
    """Add `subset` ('working' or 'holdout') and `returned_for`, guarding against cold start.

    A model cannot score a user or movie that it never saw. A candidate row is therefore held out
    only if its user and its movie each appear in a non-candidate row. Otherwise it returns to the
    working set, and `returned_for` records the reason: 'user', 'movie' or 'both'.

    Reading the result never triggers a shuffle. If there are too many unseen users and movies to
    broadcast, only the candidates are joined to them, once, and the result is materialized.
    """
    unseen = materialize(holdout_only_entities(ratings, is_candidate))
    unseen_users, unseen_movies = (
        unseen.filter(f"kind = '{kind}'").selectExpr(
            f"id AS {kind}_id", f"true AS new_{kind}"
        )
        for kind in ("user", "movie")
    )

    def assign_subset(rows: DataFrame) -> DataFrame:
        flagged = rows.withColumn("candidate", is_candidate)
        return attach(
            flagged, hot=hot, user_id=unseen_users, movie_id=unseen_movies
        ).selectExpr(
            *ratings.columns,
            "if(NOT candidate OR new_user OR new_movie, 'working', 'holdout') AS subset",
            "CASE WHEN new_user AND new_movie THEN 'both' WHEN new_user THEN 'user'"
            " WHEN new_movie THEN 'movie' END AS returned_for",
        )

    if fits_broadcast(unseen):
        return assign_subset(ratings)
    non_candidates = ratings.filter(~is_candidate).withColumn(
        "subset", F.lit("working")
    )
    candidates = ratings.filter(is_candidate)
    if hot is None:
        # Materialize so that hot key detection scans only the candidates.
        candidates = materialize(candidates)
    assigned = materialize(assign_subset(candidates))
    return assigned.unionByName(non_candidates, allowMissingColumns=True)


def train_and_test(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into train (10%, timestamps ending in 0) and test (90%)."""
    return ratings.filter(in_training_split()), ratings.filter(~in_training_split())


def train_and_holdout(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into train (90%) and holdout (10%, timestamps ending in 90 to 99).

    No cold-start guard is applied.
    """
    return ratings.filter(~in_holdout_split()), ratings.filter(in_holdout_split())


def timestamp_holdout(ratings: DataFrame, hot: HotKeyShares | None = None) -> DataFrame:
    """Add `subset`: 'holdout' for timestamps ending in 90 to 99, otherwise 'working'.

    Cold-start rows stay in the working set.
    """
    return guard_holdout(ratings, in_holdout_split(), hot).drop("returned_for")


def timestamp_modelling_sets(
    ratings: DataFrame, hot: HotKeyShares | None = None
) -> DataFrame:
    """Apply `timestamp_holdout`, then split the working set into 'train' and 'test'.

    Working rows whose timestamp ends in 0 form the training set.
    """
    return _split_working_set(timestamp_holdout(ratings, hot), in_training_split())


def random_holdout(
    ratings: DataFrame,
    seed: int,
    share: Fraction = TENTH,
    hot: HotKeyShares | None = None,
    strata: Sequence[Stratum] | None = None,
) -> DataFrame:
    """Sample a stratified holdout, adding `copy`, `stratum`, `drawn` and `subset`.

    Cold-start rows stay in the working set. To sample the same ratings repeatedly, apply
    `number_copies` once beforehand.
    """
    numbered = ratings if "copy" in ratings.columns else number_copies(ratings)
    sample = draw(numbered, seed, share, strata=strata)
    flagged = numbered.withColumns({"stratum": sample.stratum, "drawn": sample.drawn})
    return guard_holdout(flagged, F.col("drawn"), hot).drop("returned_for")


def random_modelling_sets(
    ratings: DataFrame,
    seed: int,
    holdout_share: Fraction = TENTH,
    train_share: Fraction = TENTH,
    hot: HotKeyShares | None = None,
) -> DataFrame:
    """Apply `random_holdout`, then sample 'train' from the working set and label the rest 'test'.

    By default the training set is the smaller split, which keeps fitting cheap and leaves 90% of
    the working rows for model comparison.
    """
    split = random_holdout(ratings, seed, holdout_share, hot)
    train_sample = draw(
        split.filter("subset = 'working'"), seed, train_share, lottery="train"
    )
    return _split_working_set(split, train_sample.drawn)


def _split_working_set(split: DataFrame, is_train: Column) -> DataFrame:
    subset = F.when(F.expr("subset = 'holdout'"), "holdout").when(is_train, "train")
    return split.withColumn("subset", subset.otherwise("test"))


def check_same_size(result: DataFrame, source: DataFrame) -> None:
    """Raise `OutputValidationError` if `result` and `source` have different row counts."""
    combined = result.selectExpr("true AS kept").union(
        source.selectExpr("false AS kept")
    )
    check_count(*combined.selectExpr("count_if(kept)", "count_if(NOT kept)").first())


def check_count(n_result: int, n_source: int) -> None:
    """Raise `OutputValidationError` if the precomputed row counts differ."""
    if n_result != n_source:
        raise OutputValidationError(
            f"{n_source} ratings went in, but {n_result} came out"
        )


def check_no_cold_start(split: DataFrame, n_expected: int | None = None) -> None:
    """Raise `OutputValidationError` if any user or movie appears only in the holdout.

    If `n_expected` is given, also validate the total row count in the same pass.
    """
    n_cold_start, n_actual = (
        _summarize_entities(split, F.expr("subset = 'holdout'"))
        .selectExpr("count_if(unseen)", "coalesce(sum(if(is_user, n_ratings, 0)), 0)")
        .first()
    )
    if n_expected is not None:
        check_count(n_actual, n_expected)
    if n_cold_start:
        raise OutputValidationError(
            f"{n_cold_start} users or movies occur in the hold-out only"
        )
