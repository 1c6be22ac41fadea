"""Build a prefix trie over conversation turns and compute the savings from prefix sharing.

Subtree aggregates use the Euler tour technique (Tarjan and Vishkin, 1985). Each node has an entry
arc and an exit arc, and the arcs form a linked list. List ranking flattens the tour, so a subtree
is the range between its root's two arcs and its total is the difference of two prefix sums. No step
depends on the trie depth or collects a node's children. Only turn digests are shuffled, not text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns
from halfstar.llm.list_ranking import MAX_BLOCK, rank_list
from halfstar.operators.ranking import with_place
from halfstar.operators.running import SortedRanges, with_running_totals
from halfstar.operators.skew import attach
from halfstar.sources.scratch import materialize

# Number of sums that identify a prefix. Each uses an independent 32-bit hash of turn and depth.
N_SUMS = 4


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie over conversation turns.

    Each row of `nodes` represents the first `depth` turns of the conversations passing through it:

    - `node` and `parent`: keys derived only from those turns;
    - `conv_id` and `parent_conv_id`: the minimum conversation id of the node and of its parent;
    - `n_convs` and `n_children`: conversation and child counts;
    - `n_leaves`: the number of leaves in the subtree, which includes the node itself;
    - `saved_tokens`: the UTF-8 byte length of each node's last turn times `n_convs - 1`, summed
      over the subtree;
    - `enter` and `exit`: the Euler tour positions of the node's arcs, which enclose its subtree.
      Children are visited in `conv_id` order.

    `ends` maps each `conv_id` to its terminal `node`.

    `steps` maps each `conv_id` and `depth` (starting at 1) to the `node` reached and the `digest`
    of the turn leading to it.
    """

    nodes: DataFrame
    ends: DataFrame
    steps: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, max_block: int = MAX_BLOCK
) -> PrefixTrie:
    """Build a trie with an empty root from a table with `conv_id`, `turn`, `role` and `text`.

    `conversations` can supply additional `conv_id`s; those without turns end at the root.
    `max_block` is the number of arcs that a task ranks at a time. `turns` is evaluated only once.

    Turns are compared by role and text; turn numbers only determine order. Null turn numbers sort
    first, and null roles and texts are treated as empty. Duplicate rows count as separate turns,
    and ties on turn number are broken by the digest of role and text. Rows with a null id are
    dropped. Texts are never truncated, and other columns are ignored. With no conversations, the
    trie has no nodes, not even a root.
    """
    digests = materialize(_prepare_turns(turns).drop("role", "text"))
    conv_ids = digests.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id"))
    root_visits = (
        conv_ids.dropna()
        .distinct()
        .withColumns({"depth": F.lit(0), "n_bytes": F.lit(0)})
    )
    root_visits = root_visits.withColumn("node", _key(*[F.lit(0)] * (N_SUMS + 1)))
    steps = _build_node_visits(digests)
    visits = materialize(
        steps.drop("digest").unionByName(root_visits, allowMissingColumns=True)
    )

    nodes = _number_nodes(visits)
    subtrees = _subtree_totals(nodes, rank_list(_build_euler_tour(nodes), max_block))
    return PrefixTrie(
        nodes.join(subtrees, "place").select(
            *(
                "node",
                "parent",
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "n_children",
            ),
            *("n_leaves", "saved_tokens", "enter", "exit"),
        ),
        visits.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")),
        steps.select("conv_id", "depth", "node", "digest"),
    )


def get_node_texts(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Look up the `role` and `text` of each non-root `node`'s last turn in the source `turns`.

    Together with the parent links and `trie.ends`, the result can reconstruct every conversation
    while reducing storage by the root's `saved_tokens`. Turns are deduplicated before their texts
    are shuffled. Nulls and duplicates are handled as in `build_prefix_trie`.
    """
    join_key = F.hex("digest").alias("digest")
    texts = _prepare_turns(turns).select(join_key, "role", "text").distinct()
    last_turns = trie.steps.select("node", join_key).distinct()
    return attach(materialize(last_turns), digest=materialize(texts)).select(
        "node", "role", "text"
    )


def _key(*depth_and_sums: Column) -> Column:
    return F.md5(F.concat_ws(" ", *depth_and_sums))


def _prepare_turns(turns: DataFrame) -> DataFrame:
    """Drop rows with a null `conv_id`, fill null roles and texts, and add `digest`, `n_bytes`."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    return turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.unhex(F.sha2(F.concat_ws(" ", F.octet_length(role), role, text), 256)).alias(
            "digest"
        ),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )


def _build_node_visits(digests: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, `depth`, `n_bytes`, `digest`, target `node` and `parent`."""
    order_by = ["turn", "digest"]
    depth = F.col("depth")
    hashes = {
        f"sum_{n}": F.expr(f"xxhash64({n}, depth, digest) >> 32") for n in range(N_SUMS)
    }
    paths = (
        SortedRanges.of(digests, order_by, by=["conv_id"])
        .with_running_totals(order_by, depth=F.lit(1))
        .with_running_totals([depth], **hashes)
    )
    node = _key(depth, *map(F.col, hashes))
    parent = _key(
        depth - 1, *(F.col(name) - turn_hash for name, turn_hash in hashes.items())
    )
    keys = node.alias("node"), parent.alias("parent")
    return paths.rows.select("conv_id", depth, "n_bytes", "digest", *keys)


def _number_nodes(visits: DataFrame) -> DataFrame:
    """Materialize the nodes, indexed by `place`. Children are consecutive from `first_child`.

    Nodes along one conversation are also consecutive, so list ranking can contract them at once.
    """
    nodes = materialize(
        visits.groupBy("node", "parent", "depth", "n_bytes").agg(
            *sql_columns("min(conv_id) AS conv_id", "count(*) AS n_convs")
        )
    )
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    nodes = with_place(
        attach(nodes, parent=parents), ["parent_conv_id", "depth", "conv_id"]
    )
    child_stats = nodes.groupBy(F.col("parent").alias("node")).agg(
        *sql_columns("min(place) AS first_child", "count(*) AS n_children")
    )
    return materialize(
        nodes.join(child_stats, "node", "left").fillna({"n_children": 0})
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build a linked list of arcs (`id`, `next`). Arcs 2p and 2p + 1 enter and exit `place` p."""
    last_children = nodes.filter("n_children > 0").selectExpr(
        "first_child + n_children - 1 AS place", "2 * place + 1 AS parents_exit"
    )
    after_entry = "nvl(2 * first_child, 2 * place + 1)"
    after_exit = "if(depth = 0, NULL, nvl(parents_exit, 2 * (place + 1)))"
    return nodes.join(last_children, "place", "left").selectExpr(
        f"stack(2, 2 * place, {after_entry}, 2 * place + 1, {after_exit}) AS (id, next)"
    )


def _subtree_totals(nodes: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute tour positions and subtree totals per `place`, counting nodes on their exit arcs."""
    measures = {
        "n_leaves": "int(n_children = 0)",
        "saved_tokens": "(n_convs - 1) * n_bytes",
    }
    arcs = materialize(
        positions.selectExpr("id div 2 AS place", "id % 2 AS leaves", "position")
        .join(nodes, "place")
        .selectExpr(
            "place",
            "leaves",
            "position",
            *(f"leaves * {measures[n]} AS own_{n}" for n in measures),
        )
    )
    prefix_sums = with_running_totals(
        arcs, ["position"], **{name: F.col(f"own_{name}") for name in measures}
    )
    return prefix_sums.groupBy("place").agg(
        *sql_columns("min(position) AS enter", "max(position) AS exit"),
        *sql_columns(*(f"max({name}) - min({name}) AS {name}" for name in measures)),
    )
