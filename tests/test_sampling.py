"""Test stratified sampling and the dataset splits built on it."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from halfstar.operators import sampling, splits
from halfstar.plans import splits as split_jobs
from halfstar.sources.store import OutputValidationError
from halfstar.sources.tables import RATING_COLUMNS, read_ratings, create_local_table
from tests.support import assert_same_rows, load_valid_ratings, make_dataframe


def to_multiset(ratings):
    return Counter(ratings[list(RATING_COLUMNS)].itertuples(index=False))


def assign_strata(ratings):
    breaks = np.unique(np.quantile(ratings.rating, np.linspace(0, 1, 6)))
    return np.searchsorted(breaks[1:], ratings.rating) + 1


def expected_sample_sizes(strata):
    return {
        stratum: math.ceil(Fraction(size, 10))
        for stratum, size in Counter(strata).items()
    }


@pytest.mark.parametrize(
    "values, expected",
    [
        ([], []),
        ([4.0] * 30, [(4.0, 4.0, 30)]),
        (
            [1.0, 3.5],
            [(1.0, 1.5, 1), (1.5, 2.0, 0), (2.0, 2.5, 0), (2.5, 3.0, 0), (3.0, 3.5, 1)],
        ),
        ([1.0, 1.0, 1.0, 2.0, 2.0, 5.0], [(1.0, 2.0, 5), (2.0, 5.0, 1)]),
    ],
)
def test_strata_and_sample_sizes_on_small_inputs(spark, values, expected):
    ratings = make_dataframe(spark, "ratings", [(1, 1, value, 1) for value in values])
    assert [
        (s.lower, s.upper, s.size) for s in sampling.find_strata(ratings)
    ] == expected
    expected_count = sum(math.ceil(Fraction(size, 10)) for _, _, size in expected)
    assert sampling.stratified_sample(ratings, seed=1).count() == expected_count


def test_sample_has_exact_size_and_selects_duplicates_individually(spark, odd_dir):
    ratings = load_valid_ratings(odd_dir)
    sample = split_jobs.stratified_sample(spark, odd_dir).toPandas()
    assert Counter(sample.stratum) == expected_sample_sizes(assign_strata(ratings))
    assert to_multiset(sample) <= to_multiset(ratings)
    [(duplicate_row, n_duplicates)] = to_multiset(ratings).most_common(1)
    assert to_multiset(sample)[duplicate_row] == pytest.approx(
        n_duplicates / 10, rel=0.25
    )


def test_sample_depends_on_seed_but_not_row_order(spark, small_dir):
    ratings = read_ratings(spark, small_dir)
    fraction = Fraction(1, 2)
    baseline = sampling.stratified_sample(ratings, 1, fraction)
    shuffled = ratings.repartition(5, "rated_at").sortWithinPartitions("movie_id")
    assert_same_rows(sampling.stratified_sample(shuffled, 1, fraction), baseline)
    overlap = baseline.intersectAll(sampling.stratified_sample(ratings, 2, fraction))
    assert overlap.count() == pytest.approx(baseline.count() / 2, rel=0.08)


def test_sampling_cutoffs_handle_skewed_and_tied_sort_keys(spark):
    strata = [sampling.Stratum(1, 0.5, 5.0, 20_000)]
    skewed_df = spark.range(20_000).selectExpr("1 AS stratum", "id * id * id AS ticket")
    assert sampling.find_sampling_cutoffs(skewed_df, strata, sampling.TENTH) == [
        1_999**3
    ]
    tied_df = spark.range(20_000).selectExpr("1 AS stratum", "id div 7 AS ticket")
    assert sampling.find_sampling_cutoffs(tied_df, strata, sampling.TENTH) is None


def assert_no_cold_start(split, is_sampled):
    unsampled = split[~is_sampled]
    has_known_ids = split.user_id.isin(unsampled.user_id) & split.movie_id.isin(
        unsampled.movie_id
    )
    assert ((split.subset == "holdout") == (is_sampled & has_known_ids)).all()
    assert (is_sampled & ~has_known_ids).any()


def test_holdout_split(spark, odd_dir, no_broadcast):
    split = split_jobs.holdout_split(spark, odd_dir).toPandas()
    assert to_multiset(split) == to_multiset(load_valid_ratings(odd_dir))
    assert (split.stratum == assign_strata(split)).all()
    assert Counter(split.stratum[split.drawn]) == expected_sample_sizes(split.stratum)
    assert_no_cold_start(split, split.drawn)


def test_three_way_split(spark, small_dir):
    split = split_jobs.train_test_holdout_split(spark, small_dir).toPandas()
    assert to_multiset(split) == to_multiset(load_valid_ratings(small_dir))
    assert Counter(assign_strata(split)[split.first_draw]) == expected_sample_sizes(
        assign_strata(split)
    )
    assert_no_cold_start(split, split.first_draw)
    working = split[split.subset != "holdout"]
    assert Counter(
        assign_strata(working)[working.subset == "train"]
    ) == expected_sample_sizes(assign_strata(working))
    assert (working.subset[working.first_draw] == "train").mean() < 0.35


def test_split_validation_rejects_cold_start_and_row_count_mismatch(spark):
    rows = [(1, 1, "working"), (2, 1, "holdout")]
    split = create_local_table(
        spark, rows, "user_id bigint, movie_id bigint, subset string"
    )
    with pytest.raises(OutputValidationError, match="hold-out only"):
        splits.check_no_cold_start(split)
    with pytest.raises(
        OutputValidationError, match="2 ratings went in, but 1 came out"
    ):
        splits.check_same_size(split.limit(1), split)
