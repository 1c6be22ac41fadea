"""Tests for k-cores of graphs larger than one block, computed without shuffling pairs each pass."""

import random

import pytest

from halfstar.operators import core_bounds, cores
from halfstar.sources.tables import create_local_table
from tests.test_core_numbers import collect_as_dict, reference_core_numbers
from tests.test_cores import make_block_with_chain, reference_dense_core

SCHEMA = "user_id long, movie_id long"


@pytest.fixture
def pairs():
    """Skewed pairs with duplicates. One user and one movie with low-degree raters exceed a block."""
    rng = random.Random(7)
    skewed = [
        (int(120 * rng.random() ** 2), int(80 * rng.random() ** 2))
        for _ in range(1_000)
    ]
    return [
        *skewed,
        *((user, -1) for user in range(90, 300)),
        *((2**60, m) for m in range(200)),
    ]


@pytest.fixture
def no_peeling(monkeypatch):
    monkeypatch.setattr(cores, "_peel", None)


def test_core_numbers_match_reference(spark, pairs, no_peeling, monkeypatch):
    monkeypatch.setattr(core_bounds, "ROUNDS_PER_QUERY", 1)
    actual = cores.core_numbers(
        create_local_table(spark, pairs, SCHEMA), block_pairs=100
    )
    assert collect_as_dict(actual) == reference_core_numbers(pairs)


def test_falls_back_to_peeling_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(cores, "NUMBER_ROUNDS", 3)
    chain = make_block_with_chain(25)
    actual = cores.core_numbers(
        create_local_table(spark, chain, SCHEMA), block_pairs=100
    )
    assert collect_as_dict(actual) == reference_core_numbers(chain)


def test_dense_core_matches_reference(spark, pairs, no_peeling):
    core = cores.dense_core(
        create_local_table(spark, pairs, SCHEMA), 7, 5, block_pairs=100
    )
    expected = reference_dense_core(pairs, 7, 5)
    assert [
        dict(core.users.collect()),
        dict(core.movies.collect()),
    ] == expected and all(expected)


def test_core_sizes_match_reference(spark, pairs, no_peeling):
    actual = cores.core_sizes(
        create_local_table(spark, pairs, SCHEMA), (5, 40), block_pairs=100
    ).collect()
    users, movies = reference_dense_core(pairs, 5, 5)
    n_ratings = sum(user in users and movie in movies for user, movie in pairs)
    expected = [
        (5, len(users), len(movies), sum(users.values()), n_ratings),
        (40, 0, 0, 0, 0),
    ]
    assert [row[:5] for row in actual] == expected


@pytest.mark.parametrize("last_blocks", [1, 10])
def test_slowly_converging_shell_avoids_full_passes(
    spark, no_peeling, monkeypatch, last_blocks
):
    """A band converges link by link from its ends, while most other pairs converge immediately."""
    band = [(user, user + step) for user in range(40) for step in range(3)]
    clique = [(100 + user, 100 + movie) for user in range(5) for movie in range(5)]
    pairs = [*band, *clique, *((user, -1 - user % 2) for user in range(100, 700))]
    monkeypatch.setattr(core_bounds, "ROUNDS_PER_QUERY", 2)
    monkeypatch.setattr(cores, "NUMBER_ROUNDS", 8)
    monkeypatch.setattr(cores, "LAST_BLOCKS", last_blocks)
    actual = cores.core_numbers(
        create_local_table(spark, pairs, SCHEMA), block_pairs=100
    )
    assert collect_as_dict(actual) == reference_core_numbers(pairs)
