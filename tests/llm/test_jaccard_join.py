"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import time
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from halfstar.llm import components, jobs, regions, voronoi
from halfstar.llm.components import connected_components
from halfstar.llm.jaccard_join import jaccard_components, jaccard_pairs
from halfstar.llm.signatures import prefix_filter_shingles
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_local_table
from tests.llm.support import (
    make_corpus_with_duplicates,
    documents,
    replace_random_words,
    random_text,
    shingle_set,
    split_words,
)


def brute_force_jaccard_pairs(sets, threshold=Fraction(4, 5)):
    for (left_id, left_set), (right_id, right_set) in combinations(sets, 2):
        intersection_size = len(left_set & right_set)
        union_size = len(left_set) + len(right_set) - intersection_size
        if intersection_size and intersection_size >= threshold * union_size:
            yield min(left_id, right_id), max(
                left_id, right_id
            ), intersection_size / union_size


def reference_connected_components(edges):
    component_by_node = {}
    for left, right, *_ in edges:
        if right not in component_by_node.get(left, ()):
            merged = component_by_node.get(left, {left}) | component_by_node.get(
                right, {right}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


@pytest.fixture(scope="module")
def rows():
    """Return a corpus with duplicates, a dense cluster, a long chain of overlaps and a pair at the threshold."""
    rng = random.Random(5)
    base_text = random_text(rng, 100)
    chain_words = split_words(random_text(rng, 700))
    boundary_words = split_words(random_text(rng, 14))
    texts = [replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(70)]
    texts += [
        " ".join(chain_words[start : start + 60])
        for start in range(0, 600, 5)
        if start != 300
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:12]).upper().replace("É", "é"),
        " ".join(boundary_words[3:]),
    ]
    rng.shuffle(texts)
    return [*make_corpus_with_duplicates(1, 30), *enumerate(texts, 1000)]


@pytest.mark.parametrize("max_load", [1 << 19, 5000])
def test_components_match_brute_force(spark, no_broadcast, rows, max_load):
    rows = [*rows, rows[0], rows[-1], (rows[1][0], rows[-2][1]), (None, rows[-3][1])]
    sets = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    roots = reference_connected_components(
        brute_force_jaccard_pairs([pair for pair in sets if pair[0] is not None])
    )
    expected = [
        (doc_id, len(shingles), roots.get(doc_id, doc_id)) for doc_id, shingles in sets
    ]
    result = jaccard_components(documents(spark, rows), max_load=max_load)
    assert Counter(map(tuple, result.collect())) == Counter(expected)


@pytest.fixture
def sent(monkeypatch):
    """Capture the sets, including replicas, that each join sends to its final tasks."""
    captured, original_divide = [], regions._divide

    def divide_spy(*args, **kwargs):
        small_regions, core_edges = original_divide(*args, **kwargs)
        captured.append(small_regions.toArrow())
        return small_regions, core_edges

    monkeypatch.setattr(regions, "_divide", divide_spy)
    return captured


def test_large_cluster_outliers_are_not_paired_with_every_member(spark, sent):
    rng = random.Random(8)
    base_text = random_text(rng, 150)
    rows = [(i, replace_random_words(rng, base_text, i % 6)) for i in range(700)]
    roots = reference_connected_components(
        brute_force_jaccard_pairs([(i, shingle_set(text)) for i, text in rows])
    )
    result = jaccard_components(documents(spark, rows), max_load=12_000).drop(
        "n_shingles"
    )
    assert dict(result.collect()) == {i: roots.get(i, i) for i, _ in rows}
    assert len(sent[0]) < 8 * len(rows)


def test_long_chain_is_joined_with_bounded_replication(spark, sent, monkeypatch):
    monkeypatch.setattr(regions, "N_PIVOTS", 2)
    chain_words = [f"w{number}" for number in range(4_000)]
    rows = [
        (start, " ".join(chain_words[start : start + 44]))
        for start in range(0, 3_950, 4)
    ]
    pairs, _ = jaccard_pairs(documents(spark, rows), max_load=5_000)
    assert sorted(pairs.collect()) == [
        (start, start + 4, 36 / 44) for start, _ in rows[:-1]
    ]
    assert len(sent[0]) < 20 * len(rows)


def test_templated_texts_are_joined_with_bounded_replication(spark, sent):
    rng = random.Random(4)
    bitmasks = [rng.getrandbits(40) for _ in range(400)]
    bitmasks += [
        mask ^ sum(1 << n for n in rng.sample(range(40), 3 + mask % 3))
        for mask in bitmasks
    ]
    texts = [
        " ".join(f"a{n} b{n} c{n} d{n} e{mask >> n & 1}" for n in range(40))
        for mask in bitmasks
    ]
    pairs, _ = jaccard_pairs(documents(spark, list(enumerate(texts))), max_load=20_000)
    expected = sorted(
        brute_force_jaccard_pairs(list(enumerate(map(shingle_set, texts))))
    )
    assert sorted(pairs.collect()) == expected and len(expected) > 200
    assert len(sent[0]) <= 9 * len(texts)


def test_sample_documents_match_brute_force_with_voronoi_partitioning(
    spark, medium_dir, sent
):
    rows = spark.read.parquet(f"{medium_dir}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    sets = [(doc_id, set(map(hash, shingle_set(text)))) for doc_id, text in rows]
    roots = reference_connected_components(brute_force_jaccard_pairs(sets))
    expected = [
        (doc_id, len(shingles), roots.get(doc_id, doc_id)) for doc_id, shingles in sets
    ]
    assert sorted(jobs.near_duplicate_groups(spark, medium_dir).collect()) == sorted(
        expected
    )
    assert len(sent[0]) > voronoi.LEAF_SETS
    for region in regions._iter_regions(sent[0].to_batches()):
        members = np.arange(len(region))
        is_resident = region["resident"].to_numpy()
        assert (
            len(
                voronoi._split_region(
                    voronoi.Sets.of(region), members, is_resident, Fraction(4, 5)
                )
            )
            > 1
        )


def test_long_near_duplicates_are_grouped_and_prefix_filter_runs_in_linear_time(spark):
    text = random_text(random.Random(6), 400_000)
    actual = jaccard_components(
        documents(spark, [(1, text), (2, f"{text} and more")])
    ).collect()
    assert sorted(actual) == [(1, 399_996, 1), (2, 399_998, 1)]

    # Copying all shingles once per prefix (rarest) shingle would take minutes.
    shingles = [(2_000_000, random.Random(6).randbytes(16_000_000))]
    shingles_df = materialize(
        create_local_table(spark, shingles, "n_shingles long, shared binary")
    )
    start_time = time.monotonic()
    assert (
        len(shingles_df.select(prefix_filter_shingles(Fraction(4, 5))).first()[0])
        == 400_001
    )
    assert time.monotonic() - start_time < 20


def test_high_degree_node_does_not_skew_partitions(
    spark, no_broadcast, many_partitions
):
    edges = spark.range(1, 80_000, 1, 16).selectExpr(
        "id AS node", "id % 2 * (id - 1) AS parent"
    )
    edge_partitions = components._large_star(edges).selectExpr(
        "spark_partition_id() AS task", "parent"
    )
    assert max(Counter(row.task for row in edge_partitions.collect()).values()) < 25_000


def test_pairs_of_distinct_sets_match_brute_force(spark, rows):
    canonical_ids, duplicates = {}, []
    for doc_id, text in sorted(rows):
        if (shingles := frozenset(shingle_set(text))) and canonical_ids.setdefault(
            shingles, doc_id
        ) != doc_id:
            duplicates.append((doc_id, canonical_ids[shingles]))
    expected = brute_force_jaccard_pairs(
        [(doc_id, shingles) for shingles, doc_id in canonical_ids.items()]
    )
    pairs, membership = jaccard_pairs(documents(spark, rows), max_load=9000)
    assert sorted(pairs.collect()) == sorted(expected)
    assert sorted(membership.collect()) == duplicates


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_region_self_join_emits_each_pair_with_a_resident_set_once(
    monkeypatch, threshold
):
    monkeypatch.setattr(voronoi, "TILE_SETS", 7)
    rng = np.random.default_rng(0)
    spans = zip(rng.integers(0, 200, 300), rng.integers(10, 30, 300))
    shared_shingles = [
        np.arange(start, start + size, dtype=np.uint64) for start, size in spans
    ]
    is_resident = rng.random(len(shared_shingles)) < 0.7
    sets = voronoi.Sets(
        np.array([len(shingles) for shingles in shared_shingles]), shared_shingles
    )
    actual = [
        (min(left, right), max(left, right), similarity)
        for batch in voronoi.self_join_region(sets, is_resident, threshold)
        for left, right, similarity in zip(*batch)
    ]
    expected = brute_force_jaccard_pairs(
        list(enumerate(map(set, shared_shingles))), threshold
    )
    assert sorted(actual) == [
        pair for pair in expected if is_resident[list(pair[:2])].any()
    ]


def test_connected_components_of_shuffled_path_graphs(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [*zip(nodes[:120], nodes[1:120]), *zip(nodes[120:], nodes[121:])]
    edges_df = create_local_table(spark, [*edges, (5, 5), (None, 3)], "a long, b long")
    expected = {
        node: root
        for node, root in reference_connected_components(edges).items()
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
