"""Test top-k inner product search against brute-force scoring of all query-vector pairs."""

import math
from collections import Counter

import numpy as np
import pytest

from halfstar.llm.inner_product import top_inner_products
from halfstar.llm.norm_buckets import NO_SCORE_THRESHOLD, TileSearch
from halfstar.sources.tables import create_local_table

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf],
    [-math.inf],
    [1e30, None],
]


def embeddings(spark, rows):
    df = create_local_table(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return df.selectExpr("*", "'junk' AS score", "'junk' AS norm", "'junk' AS vector")


def brute_force_top_k(queries, vectors, k):
    def quantize(vector):
        return [math.floor(1024 * x) for x in vector]

    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(quantize(query), quantize(vector))), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scores[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_cells": 800, "block_cells": 300}, {"shard_cells": 99}]
)
def test_matches_brute_force(spark, no_broadcast, sizes):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(150, 6)) * rng.lognormal(size=(150, 1))).tolist()
    vectors += [vectors[0]] * 40 + [[], [0.0] * 6, [-0.0001], [2.0, 1.0], [-50.0] * 6]
    vectors += [[1e6 + 0.001, 3.0], [1e6 + 0.002, -0.5]]
    rows = [*enumerate(vectors), (3, vectors[3])]
    queries = rows[::5] + rows[-9:]
    invalid_rows = [*enumerate(INVALID_VECTORS, 500), (None, [9.0])]
    tables = embeddings(spark, queries + invalid_rows), embeddings(
        spark, rows + invalid_rows
    )
    actual = top_inner_products(*tables, **sizes)
    assert Counter(map(tuple, actual.collect())) == Counter(
        brute_force_top_k(queries, rows, 10)
    )


def test_handles_negative_scores_and_fewer_than_k_candidates(spark):
    rows = [(1, [1.0]), *((i, [-float(i)]) for i in range(2, 7))]
    for k in (2, 10):
        actual = top_inner_products(
            embeddings(spark, rows), embeddings(spark, rows), k, 1024, 48
        )
        assert sorted(actual.collect()) == sorted(brute_force_top_k(rows, rows, k))


def test_includes_large_norm_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [3e6, 0.0]),
        (3, [0.5, 0.0]),
        (4, [0.0, 4e15]),
        (5, [-4e6, 0.0]),
    ]
    actual = top_inner_products(
        embeddings(spark, rows), embeddings(spark, rows), k=3
    ).collect()
    assert sorted(actual) == sorted(brute_force_top_k(rows, rows, 3))
    assert min(actual) == (1, 1, 2, 3_000_000 * 1024**2)


@pytest.mark.parametrize(
    "other, what", [(4e6, "score"), (-4e6, "score"), (1e30, "component")]
)
def test_raises_on_int64_overflow(spark, other, what):
    df = embeddings(spark, [(1, [3e6]), (2, [other])])
    with pytest.raises(Exception, match=f"A {what} does not fit 64 bits"):
        top_inner_products(df, df).collect()


def test_both_filters_prune_without_false_negatives():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20_000, 3))
    vectors *= rng.choice([1000, 300], (20_000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors = vectors.astype(np.int64)
    ids = np.arange(20_000)
    search = TileSearch(vectors[:50], ids[:50], np.full(50, NO_SCORE_THRESHOLD), 5)
    _, top_ids, _ = search.search(vectors, ids)

    scores = vectors[:50] @ vectors.T
    np.fill_diagonal(scores, -(10**9))
    assert (
        top_ids.tolist() == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert (
        all(search.n_verified.values())
        and sum(search.n_verified.values()) < scores.size / 5
    )


@pytest.mark.parametrize(
    "queries, vectors", [([], [(1, [1.0])]), ([(1, [1.0])], []), ([], [])]
)
def test_empty_tables(spark, queries, vectors):
    assert (
        top_inner_products(
            embeddings(spark, queries), embeddings(spark, vectors)
        ).count()
        == 0
    )
