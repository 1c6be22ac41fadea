"""Check the dense core (bipartite k-core) against a reference that peels one node at a time."""

import random
from collections import defaultdict

import pytest

from halfstar.operators.cores import dense_core
from halfstar.plans.training_tables import dense_core_ratings
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS, create_local_table
from tests.support import assert_same_rows


def reference_dense_core(pairs, min_movies, min_raters):
    """Return the degrees of the users and of the movies that remain after peeling."""
    graph = defaultdict(set)
    min_degree = {"user": min_movies, "movie": min_raters}
    for user, movie in pairs:
        graph["user", user].add(("movie", movie))
        graph["movie", movie].add(("user", user))
    pending = list(graph)
    while pending:
        node = pending.pop()
        if node in graph and len(graph[node]) < min_degree[node[0]]:
            for neighbour in graph.pop(node):
                graph[neighbour].remove(node)
                pending.append(neighbour)
    return [
        {i: len(adj) for (kind, i), adj in graph.items() if kind == side}
        for side in min_degree
    ]


def compute_dense_core(spark, pairs, *args, **kwargs):
    core = dense_core(
        create_local_table(spark, pairs, "user_id long, movie_id long"), *args, **kwargs
    )
    return [dict(core.users.collect()), dict(core.movies.collect())], core.rounds


def with_random_ids(pairs):
    rng = random.Random(1)
    id_map = defaultdict(lambda: rng.randrange(-(2**63), 2**63))
    return [(id_map[user], id_map[movie]) for user, movie in pairs]


def make_block_with_chain(length):
    """Build a biclique and a chain whose nodes need both neighbours and a biclique node to survive."""
    pairs = [(-user, -movie) for user in (1, 2, 3) for movie in (1, 2, 3)]
    for node in range(length):
        pairs += [(node, node), (node, node + 1), (node, -1), (-1, node)]
    return with_random_ids([*pairs, (-1, length), (-2, length), (-3, length)])


@pytest.mark.parametrize(
    "min_movies, min_raters, block_pairs",
    [(1, 1, 10**6), (4, 4, 10**6), (5, 2, 600), (9, 9, 10**6)],
)
def test_matches_reference_on_random_graphs(spark, min_movies, min_raters, block_pairs):
    rng = random.Random(min_movies)
    pairs = [(rng.randrange(400), int(300 * rng.random() ** 2)) for _ in range(2_200)]
    expected = reference_dense_core(pairs, min_movies, min_raters)
    dirty_pairs = [(None, 1), (1, None), *pairs[:500]]
    actual, _ = compute_dense_core(
        spark, pairs + dirty_pairs, min_movies, min_raters, block_pairs=block_pairs
    )
    assert actual == expected and bool(expected[0]) == (min_movies < 9)


def test_long_chain_within_block_is_peeled_in_one_round(spark):
    pairs = make_block_with_chain(5_000)
    actual, rounds = compute_dense_core(spark, pairs, 3, 3)
    assert actual == reference_dense_core(pairs, 3, 3) and [
        len(side) for side in actual
    ] == [3, 4]
    assert rounds == [1]


def test_chain_across_blocks_converges_in_few_rounds_with_random_ids(spark):
    pairs = make_block_with_chain(150)
    actual, rounds = compute_dense_core(spark, pairs, 3, 3, block_pairs=120)
    assert actual == reference_dense_core(pairs, 3, 3)
    assert 1 < sum(rounds) < 15


def test_cycle_is_retained_and_high_degree_nodes_can_be_peeled(spark, no_broadcast):
    cycle = [(node, (node + step) % 50) for node in range(50) for step in (0, 1)]
    # A movie with a third of all pairs loses its one-time raters, which cascades to its last rater.
    peeled_pairs = [*((100 + i, 99) for i in range(60)), (98, 99), (98, 0)]
    actual, rounds = compute_dense_core(spark, cycle + peeled_pairs, 2, 2)
    assert actual == [dict.fromkeys(range(50), 2)] * 2 and len(rounds) > 1


def test_dense_core_ratings_is_idempotent(spark, odd_dir, tmp_path):
    first_run = dense_core_ratings(
        spark, odd_dir, str(tmp_path), min_movies=20, min_raters=12
    )
    stored = Store(spark, f"{tmp_path}/dense_core").current().read("ratings")
    assert stored.selectExpr(
        "min(n_user_movies) >= 20 AND min(n_movie_raters) >= 12"
    ).first()[0]
    stored.select(*RATING_COLUMNS).write.parquet(f"{tmp_path}/again/ratings.parquet")
    assert_same_rows(
        dense_core_ratings(spark, f"{tmp_path}/again", None, 20, 12), first_run
    )
