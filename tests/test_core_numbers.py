"""Check core numbers against a reference that peels the graph at each minimum degree."""

import random
from itertools import count

import pytest

from halfstar.operators.cores import core_numbers
from halfstar.plans.training_tables import dense_core_profile, member_core_numbers
from halfstar.sources.tables import create_local_table
from tests.support import load_valid_ratings
from tests.test_cores import (
    make_block_with_chain,
    reference_dense_core,
    with_random_ids,
)


def reference_core_numbers(pairs):
    """Map each node's (kind, id) to its (degree, core number)."""
    stats = {}
    for min_degree in count(1):
        users, movies = reference_dense_core(pairs, min_degree, min_degree)
        if not users:
            return stats
        for kind, degrees in (("user", users), ("movie", movies)):
            for node_id, degree in degrees.items():
                stats[kind, node_id] = (
                    stats.get((kind, node_id), [degree])[0],
                    min_degree,
                )


def collect_as_dict(df):
    return {tuple(row[:2]): tuple(row[2:]) for row in df.collect()}


@pytest.mark.parametrize("shape, block_pairs", [("skewed", 10_000), ("chain", 100)])
def test_core_numbers_match_reference(spark, shape, block_pairs):
    rng = random.Random(5)
    pairs = with_random_ids(make_block_with_chain(40))
    if shape == "skewed":
        pairs = [
            (int(90 * rng.random() ** 3), int(60 * rng.random() ** 3))
            for _ in range(1_500)
        ]
    df = create_local_table(
        spark, [*pairs, (None, 1), (1, None)], "user_id long, movie_id long"
    )
    assert collect_as_dict(core_numbers(df, block_pairs)) == reference_core_numbers(
        pairs
    )


def test_member_core_numbers_on_edge_case_data(spark, odd_dir, no_broadcast):
    ratings = load_valid_ratings(odd_dir)
    expected = reference_core_numbers(list(zip(ratings.user_id, ratings.movie_id)))
    assert collect_as_dict(member_core_numbers(spark, odd_dir)) == expected


def test_profile_reports_size_of_every_core(spark, small_dir):
    ratings = load_valid_ratings(small_dir)
    pairs = list(zip(ratings.user_id, ratings.movie_id))
    actual = dense_core_profile(spark, small_dir).collect()
    assert {row.minimum for row in actual} == {
        k for _, k in reference_core_numbers(pairs).values()
    }
    for row in actual:
        users, movies = reference_dense_core(pairs, row.minimum, row.minimum)
        n_pairs = sum(users.values())
        n_ratings = sum(u in users and m in movies for u, m in pairs)
        density = n_pairs / len(users) / len(movies)
        assert row[1:] == pytest.approx(
            (len(users), len(movies), n_pairs, n_ratings, density)
        )
