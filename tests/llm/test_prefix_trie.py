"""Prefix trie and list ranking tests against pure-Python references. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from halfstar.llm import jobs
from halfstar.llm.digests import id_list_digests
from halfstar.llm.list_ranking import rank_list
from halfstar.llm.prefix_trie import build_prefix_trie, get_node_texts
from halfstar.sources.tables import create_local_table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256_of_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie_report(rows, empty_conv_ids=()):
    """Compute the expected `trie_report` rows from a dictionary of all prefixes."""

    def sort_key(row):
        content = f"{len((row[2] or '').encode())} {row[2] or ''} {row[3] or ''}"
        return (
            row[1] is not None,
            row[1] or 0,
            hashlib.sha256(content.encode()).digest(),
        )

    paths = defaultdict(tuple, {conv_id: () for conv_id in empty_conv_ids})
    for conv_id, _, role, text in sorted(rows, key=sort_key):
        if conv_id is not None:
            paths[conv_id] += ((role or "", text or ""),)
    ids_by_prefix, n_children, n_leaves, saved_bytes = defaultdict(list), *(
        defaultdict(int) for _ in range(3)
    )
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    report = set()
    for path in sorted(ids_by_prefix, key=len, reverse=True):
        ids = ids_by_prefix[path]
        n_leaves[path] += not n_children[path]
        saved_bytes[path] += (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
        terminal_digest = sha256_of_ids(
            conv_id for conv_id in ids if len(paths[conv_id]) == len(path)
        )
        parent_id = min(ids_by_prefix[path[:-1]]) if path else None
        stats = len(ids), n_children[path], n_leaves[path], saved_bytes[path]
        report.add((min(ids), len(path), parent_id, *stats, terminal_digest))
        n_children[path[:-1]] += 1
        n_leaves[path[:-1]] += n_leaves[path]
        saved_bytes[path[:-1]] += saved_bytes[path]
    return report


def assert_trie_report(trie, expected):
    actual = [tuple(row) for row in jobs.trie_report(trie).collect()]
    assert len(actual) == len(expected) and set(actual) == expected


def test_builds_expected_trie_for_small_example(spark):
    convs = {
        7: ["hi", "é!"],
        3: ["hi", "é!", "more"],
        5: ["hi", "no"],
        10: ["hi", "é!"],
        4: ["yo"],
    }
    rows = [
        (n, turn, "user", text) for n in convs for turn, text in enumerate(convs[n])
    ]
    trie = build_prefix_trie(create_local_table(spark, rows, TURNS_SCHEMA))
    assert [
        tuple(row) for row in trie.nodes.drop("node", "parent").sort("enter").collect()
    ] == [
        (3, 0, None, 5, 2, 3, 12, 0, 11),
        (3, 1, 3, 4, 2, 2, 12, 1, 8),
        (3, 2, 3, 3, 1, 1, 6, 2, 5),
        (3, 3, 3, 1, 0, 1, 0, 3, 4),
        (5, 2, 3, 1, 0, 1, 0, 6, 7),
        (4, 1, 3, 1, 0, 1, 0, 9, 10),
    ]
    ends_df = trie.ends.join(trie.nodes.select("node", "enter"), "node").select(
        "conv_id", "enter"
    )
    assert dict(ends_df.collect()) == {7: 2, 10: 2, 3: 3, 5: 6, 4: 9}


def test_wide_deep_and_skewed_trie_matches_reference(
    spark, no_broadcast, many_partitions
):
    rng = random.Random(3)
    convs = [
        [rng.choice("abc") for _ in range(rng.randrange(1, 7))] for _ in range(200)
    ]
    convs += [["same", "again"]] * 300 + [["same", str(i)] for i in range(300)]
    convs += [["a"] * 700, ["a"] * 350 + ["b"]]
    ids = rng.sample(range(-5000, 5000), len(convs))
    rows = [
        (conv_id, 3 * turn + conv_id, ("user", "assistant")[turn % 2], text)
        for conv_id, conv in zip(ids, convs)
        for turn, text in enumerate(conv)
    ]
    rng.shuffle(rows)
    assert_trie_report(
        build_prefix_trie(create_local_table(spark, rows, TURNS_SCHEMA)),
        reference_trie_report(rows),
    )


def test_edge_case_rows_match_reference(spark):
    rows = [
        *(
            (1, 0, "user", "second"),
            (1, None, "user", "first"),
            (2, 5, "user", "first"),
        ),
        *((3, 0, None, None), (4, 0, "", ""), (None, 0, "user", "first")),
        *(
            (5, 0, "a b", "c"),
            (6, 0, "a", "b c"),
            (7, 0, "user", "x"),
            (7, 0, "user", "x"),
        ),
        *(
            (8, 1, "user", "x"),
            (8, 1, "user", "y"),
            (9, 1, "user", "y"),
            (9, 1, "user", "x"),
        ),
        *(
            (10, 0, "user", "p"),
            (10, 1, "user", "q"),
            (11, 0, "user", "q"),
            (11, 1, "user", "p"),
        ),
        *(
            (n, 0, "user", "é" * 500_000 + suffix)
            for n, suffix in [(12, "a"), (13, "a"), (14, "b")]
        ),
        *((-(2**63), 0, "user", "first"), (2**63 - 1, 0, "user", "first")),
    ]
    conflicting_cols = (
        f"'junk' AS {name}" for name in ("depth", "node", "parent", "place", "digest")
    )
    turns_df = create_local_table(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", *conflicting_cols
    )
    conv_ids_df = create_local_table(
        spark, [(1,), (20,), (20,), (100,), (None,)], "conv_id long"
    )
    assert_trie_report(
        build_prefix_trie(turns_df, conv_ids_df), reference_trie_report(rows, [20, 100])
    )


def test_empty_turns_produce_at_most_a_root_node(spark):
    turns_df = create_local_table(spark, [], TURNS_SCHEMA)
    trie = build_prefix_trie(turns_df)
    assert_trie_report(trie, set())
    assert get_node_texts(trie, turns_df).count() == 0
    root_only = {(0, 0, None, 2, 0, 1, 0, sha256_of_ids([0, 1]))}
    assert_trie_report(
        build_prefix_trie(turns_df, spark.range(2).toDF("conv_id")), root_only
    )


def test_input_is_evaluated_only_once(spark):
    rows = [(1, 0, "user", "a"), (2, 0, "user", "a")]
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    turns_df = create_local_table(spark, rows, TURNS_SCHEMA).mapInArrow(
        count_rows, TURNS_SCHEMA
    )
    assert_trie_report(build_prefix_trie(turns_df), reference_trie_report(rows))
    assert n_read.value == len(rows)


def test_node_texts_reconstruct_every_conversation(spark, no_broadcast):
    rng = random.Random(6)
    messages = [
        ("user", "hi"),
        ("bot", "hi"),
        (None, None),
        ("", ""),
        ("user", "é" * 20_000),
    ]
    convs = {
        n: [messages[0], *rng.choices(messages, k=rng.randrange(5))] for n in range(150)
    }
    rows = [
        (n, turn, *message)
        for n, conv in convs.items()
        for turn, message in enumerate(conv)
    ]
    turns_df = create_local_table(
        spark, [*rows, (None, 0, "user", "stray")], TURNS_SCHEMA
    )
    turns_df = turns_df.selectExpr("*", "'junk' AS digest", "'junk' AS node")
    trie = build_prefix_trie(turns_df)
    node_rows = get_node_texts(trie, turns_df).collect()
    texts = {row.node: (row.role, row.text) for row in node_rows}
    parents = dict(trie.nodes.select("node", "parent").collect())
    assert len(node_rows) == len(parents) - 1

    def get_path(node):
        return [*get_path(parents[node]), texts[node]] if parents[node] else []

    expected = {
        n: [(role or "", text or "") for role, text in conv]
        for n, conv in convs.items()
    }
    assert {
        conv_id: get_path(node) for conv_id, node in trie.ends.collect()
    } == expected
    input_bytes, trie_bytes = (
        sum(len((row[-1] or "").encode()) for row in table)
        for table in (rows, node_rows)
    )
    assert (
        input_bytes - trie_bytes == trie.nodes.filter("depth = 0").first().saved_tokens
    )


def test_shared_prefixes_job_matches_reference(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/conversations.parquet").collect()
    assert set(
        map(tuple, jobs.shared_prefixes(spark, medium_dir).collect())
    ) == reference_trie_report(rows)


def test_ranks_random_linked_list_with_small_blocks(spark):
    ids = random.Random(1).sample(range(10**12), 600)
    links_df = create_local_table(
        spark, zip(ids, [*ids[1:], None]), "id long, next long"
    )
    assert [
        row.id for row in rank_list(links_df, max_block=16).sort("position").collect()
    ] == ids


@pytest.mark.parametrize(
    "links", [[(1, 2), (2, 1), (3, None)], [(1, None), (2, None)], [(1, 9), (2, None)]]
)
def test_rank_list_rejects_invalid_linked_lists(spark, links):
    with pytest.raises(ValueError, match="one list"):
        rank_list(create_local_table(spark, links, "id long, next long"))


def test_long_lists_are_hashed_in_chunks(spark, many_partitions):
    id_lists = {"long": range(-500, 2500, 3), "one": [5], "full": range(7)}
    ids_df = create_local_table(
        spark,
        [(key, n) for key in id_lists for n in id_lists[key]],
        "key string, n long",
    )
    actual = dict(id_list_digests(ids_df, "key", "n", chunk_ids=7).collect())
    assert actual == {key: sha256_of_ids(ids) for key, ids in id_lists.items()}
