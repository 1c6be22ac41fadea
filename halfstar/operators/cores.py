"""Compute the dense core (k-core) of the user-movie rating graph by peeling to a fixed point.

Each member is a node, either a user or a movie. Its slack is its degree minus the minimum degree.
A node with negative slack is removed, which may cascade to its neighbours. Peeling one layer per
pass would take as many passes as the longest cascade has steps. But cascades run through low-slack
nodes, which have few pairs among them. So each pass over all pairs is preceded by rounds on the
low-slack subgraph alone:

1. Its pairs are partitioned into blocks of bounded size, and each block propagates removals
   locally. A node that loses more neighbours than its slack within one block is safe to remove.
2. The lost neighbours are summed across blocks.
3. Adjacent clusters of nodes are merged, and a cluster's pairs are co-located in the next round.
   The length of cascade visible to one block thus doubles each round, regardless of the ids.

The low-slack threshold grows with every pass, so the number of passes is also logarithmic.

The same peeling computes every node's core number, one bit at a time.

However, each pass shuffles all pairs. A graph larger than one block is therefore first passed to
`halfstar.operators.core_bounds`, whose rounds shuffle no pairs but advance a cascade step by step.
Peeling is the fallback if those rounds do not converge. For core numbers, the rounds run on fewer
and fewer pairs as the lower shells become final, and a single task peels a bounded remainder.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns, sum_columns
from halfstar.operators.core_bounds import INSIDE, PackedGraph
from halfstar.operators.skew import HotKeyShares, HotKeys, attach
from halfstar.session import spread
from halfstar.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
)
from halfstar.sources.tables import USER_MOVIE_KEY

MIN_PARTNERS = 10
BLOCK_PAIRS = 1_000_000

# In pass n, the low-slack subgraph contains the nodes with slack below FRAGILE_BASE ** n.
FRAGILE_BASE = 4

# Maximum rounds on packed blocks before falling back to peeling, for one core and for core numbers.
CORE_ROUNDS = 18
NUMBER_ROUNDS = 900

# Repack the pairs with unresolved core numbers once they drop to this fraction of the graph.
OPEN_SHARE = 0.25

# Peel them in a single task once they fit in this many blocks, at about 50 bytes per pair.
LAST_BLOCKS = 10

_MEMBER = ["kind", "id"]
_KINDS = ("user", "movie")
_ENDS = "stack(2, 'user', user_id, 'movie', movie_id) AS (kind, id)"
_DENSITY = "try_divide(n_pairs, double(n_users) * n_movies) AS density"


@dataclass(frozen=True)
class Core:
    """A core's `users` and `movies`, with their in-core degrees `n_user_movies`, `n_movie_raters`.

    `rounds` holds the number of rounds run on the low-slack subgraph in each peeling pass.
    """

    users: DataFrame
    movies: DataFrame
    rounds: Sequence[int]

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Filter to rows whose user and movie are both in the core, and add their degrees."""
        core_rows = attach(rows, "inner", user_id=self.users, movie_id=self.movies)
        return core_rows.select(*rows.columns, "n_user_movies", "n_movie_raters")


def dense_core(
    rows: DataFrame,
    min_movies: int = MIN_PARTNERS,
    min_raters: int = MIN_PARTNERS,
    block_pairs: int = BLOCK_PAIRS,
) -> Core:
    """Return the largest subgraph with at least `min_movies` per user and `min_raters` per movie.

    Rows are deduplicated on `user_id` and `movie_id`, and dropped if either is null.
    `block_pairs` controls the task size and does not affect the result.
    """
    pairs = _distinct_pairs(rows)
    return _compute_core(
        pairs,
        _build_packed_graph(pairs, block_pairs),
        min_movies,
        min_raters,
        block_pairs,
    )


def _compute_core(
    pairs: DataFrame,
    graph: PackedGraph | None,
    min_movies: int,
    min_raters: int,
    block_pairs: int,
) -> Core:
    min_degree = f"if(kind = 'user', {min_movies}, {min_raters})"
    bounds = graph and graph.settle(CORE_ROUNDS, (min_movies, min_raters))
    if bounds is None:
        slack = F.expr(f"count(1) - {min_degree} AS slack")
        members = pairs.selectExpr(_ENDS).groupBy(_MEMBER).agg(slack)
        core_members, rounds = _peel(pairs, members, HotKeys(pairs), block_pairs)
    else:
        in_core = bounds.filter(F.col("bound") == INSIDE)
        core_members = materialize(
            in_core.selectExpr(*_MEMBER, f"support - {min_degree} AS slack")
        )
        rounds = []
    lookups = _member_lookups_by_kind(core_members, "slack")
    return Core(
        lookups["user_id"].selectExpr(
            "user_id", f"user_slack + {min_movies} AS n_user_movies"
        ),
        lookups["movie_id"].selectExpr(
            "movie_id", f"movie_slack + {min_raters} AS n_movie_raters"
        ),
        rounds,
    )


def core_sizes(
    ratings: DataFrame, min_degrees: Sequence[int], block_pairs: int = BLOCK_PAIRS
) -> DataFrame:
    """Return `n_users`, `n_movies`, `n_pairs`, `n_ratings` and `density` per `minimum` degree.

    Each minimum applies to both users and movies, and all cores reuse one packed graph. A core's
    pair count is the sum of its user degrees, so only duplicated pairs need to be joined to it.
    """
    pairs, sizes = _counted_pairs(ratings), []
    graph = _build_packed_graph(pairs, block_pairs)
    duplicates = materialize(pairs.filter("count > 1"))
    for min_degree in sorted(set(min_degrees)):
        core = _compute_core(
            pairs.select(*USER_MOVIE_KEY), graph, min_degree, min_degree, block_pairs
        )
        n_users, n_pairs = core.users.selectExpr(
            "count(1)", "nvl(sum(n_user_movies), 0)"
        ).first()
        sizes.append(
            core.restrict(duplicates).selectExpr(
                f"{min_degree} AS minimum",
                f"{n_users}L AS n_users",
                f"{core.movies.count()}L AS n_movies",
                f"{n_pairs}L AS n_pairs",
                f"{n_pairs}L + nvl(sum(count - 1), 0) AS n_ratings",
            )
        )
    return reduce(DataFrame.union, sizes).selectExpr("*", _DENSITY)


def core_numbers(rows: DataFrame, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Materialize one row per node: `kind` ('user' or 'movie'), `id`, `n_partners`, `core_number`.

    The core number is the highest minimum degree, equal on both sides, whose core has the node.
    Nodes whose core numbers share their leading bits form a class. Neighbours in higher classes
    always remain and those in lower classes are already removed, so peeling all classes at once
    determines the next bit. `rows` and `block_pairs` are handled as in `dense_core`.
    """
    pairs = _distinct_pairs(rows)
    graph = _build_packed_graph(pairs, block_pairs)
    if (
        graph
        and (bounds := _core_numbers_above(0, pairs, graph, block_pairs)) is not None
    ):
        return bounds.selectExpr(*_MEMBER, "n_partners", "bound AS core_number")
    initial_exprs = (
        "count(1) AS n_partners",
        "0L AS core_number",
        "0L AS n_higher",
        "count(1) AS n_peers",
    )
    members = materialize(
        pairs.selectExpr(_ENDS).groupBy(_MEMBER).agg(*sql_columns(*initial_exprs))
    )
    hot, n_pairs = HotKeys(pairs), pairs.count()
    for bit in reversed(range(_max_core_bits(members))):
        slack = f"n_higher + n_peers - core_number - {1 << bit} AS slack"
        remaining, _ = _peel(
            pairs, members.selectExpr(*_MEMBER, slack), hot, block_pairs, n_pairs
        )
        new_core_number = F.expr(f"core_number + if(slack IS NULL, 0, {1 << bit})")
        members = members.join(remaining, _MEMBER, "left").withColumn(
            "core_number", new_core_number
        )
        members = materialize(members.drop("slack", "cluster"))
        if bit:
            pairs, n_pairs, members = _refine_classes(pairs, members, hot)
    return members.select(*_MEMBER, "n_partners", "core_number")


def core_profile(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the `core_sizes` columns for every core number in `members`, in one extra pass.

    The core for any other minimum equals that of the next higher core number. A k-core needs at
    least k * k pairs, so the row count is bounded by the square root of the number of ratings.
    """
    pairs = _counted_pairs(ratings)
    pair_counts = attach(
        pairs, "inner", **_member_lookups_by_kind(members, "core_number")
    ).selectExpr("least(user_core_number, movie_core_number)", "0", "0", "1", "count")
    member_counts = members.selectExpr(
        "core_number", "int(kind = 'user')", "int(kind = 'movie')", "0", "0"
    )
    size_columns = "n_users", "n_movies", "n_pairs", "n_ratings"
    counts = pair_counts.union(member_counts).toDF("minimum", *size_columns)
    shells = counts.groupBy("minimum").agg(*sum_columns(*size_columns))
    running_totals = (
        f"sum({name}) OVER (ORDER BY minimum DESC) AS {name}" for name in size_columns
    )
    return shells.selectExpr("minimum", *running_totals).selectExpr("*", _DENSITY)


def _distinct_pairs(rows: DataFrame) -> DataFrame:
    return materialize(
        spread(rows.select(*USER_MOVIE_KEY).dropna(), *USER_MOVIE_KEY).distinct()
    )


def _counted_pairs(rows: DataFrame) -> DataFrame:
    return materialize(
        spread(rows.select(*USER_MOVIE_KEY).dropna(), *USER_MOVIE_KEY)
        .groupBy(USER_MOVIE_KEY)
        .count()
    )


def _build_packed_graph(pairs: DataFrame, block_pairs: int) -> PackedGraph | None:
    """Pack the pairs, or return None if they fit in one block.

    A packed block stores only one endpoint per pair, so it holds twice `block_pairs`.
    """
    n_pairs = pairs.count()
    return (
        PackedGraph.of(pairs, n_pairs, 2 * block_pairs)
        if n_pairs > block_pairs
        else None
    )


def _core_numbers_above(
    floor: int, pairs: DataFrame, graph: PackedGraph, block_pairs: int
) -> DataFrame | None:
    """Return each node with `n_partners` and `bound`, the greater of its core number and `floor`.

    Returns None if the bounds do not converge.
    """
    max_task_pairs = LAST_BLOCKS * block_pairs
    max_unresolved = max(
        int(graph.n_pairs * OPEN_SHARE), max_task_pairs if floor else 0
    )
    members, floor = graph.narrow(NUMBER_ROUNDS, floor, max_unresolved)
    if floor is None:
        return members
    # Higher cores contain only unresolved nodes, so pairs with a resolved node can be dropped.
    unresolved = materialize(members.filter(F.col("bound") > floor))
    remaining_pairs, metrics = materialize_with_metrics(
        attach(pairs, "inner", **_member_lookups_by_kind(unresolved)).select(
            *USER_MOVIE_KEY
        ),
        size="count(1)",
    )
    if metrics["size"] <= max_task_pairs:
        bounds = remaining_pairs.coalesce(1).mapInArrow(
            _peel_shells, "kind string, id bigint, bound bigint"
        )
    elif (
        bounds := _core_numbers_above(
            floor,
            remaining_pairs,
            _build_packed_graph(remaining_pairs, block_pairs),
            block_pairs,
        )
    ) is None:
        return None
    columns = *_MEMBER, "n_partners"
    with_bounds = unresolved.select(*columns).join(
        bounds.select(*_MEMBER, "bound"), _MEMBER, "left"
    )
    resolved = materialize(
        with_bounds.selectExpr(*columns, f"greatest(bound, {floor}) AS bound")
    )
    return (
        members.filter(F.col("bound") <= floor)
        .select(*columns, "bound")
        .union(resolved)
    )


def _max_core_bits(members: DataFrame) -> int:
    """Bound the bit length of core numbers: a k-core needs k users and k movies of degree >= k."""
    bit_length_counts = (
        members.groupBy("kind", F.expr("length(bin(n_partners))")).count().collect()
    )

    def is_feasible(n_bits: int) -> bool:
        eligible = [
            (kind, n)
            for kind, bit_length, n in bit_length_counts
            if bit_length >= n_bits
        ]
        return all(
            sum(n for node_kind, n in eligible if node_kind == kind)
            >= 2 ** (n_bits - 1)
            for kind in _KINDS
        )

    return sum(map(is_feasible, range(1, 64)))


def _refine_classes(
    pairs: DataFrame, members: DataFrame, hot: HotKeyShares
) -> tuple[DataFrame, int, DataFrame]:
    """Return the intra-class pairs, their count, and the nodes with updated neighbour counts."""
    pair_diffs, metrics = materialize_with_metrics(
        attach(
            pairs, "inner", hot, **_member_lookups_by_kind(members, "core_number")
        ).selectExpr(*USER_MOVIE_KEY, "user_core_number - movie_core_number AS lead"),
        n_within="count_if(lead = 0)",
    )
    endpoints = (
        "stack(2, 'user', user_id, lead, 'movie', movie_id, -lead) AS (kind, id, lead)"
    )
    counts = sql_columns(
        "count_if(lead < 0) AS n_risen", "count_if(lead = 0) AS n_level"
    )
    neighbour_counts = pair_diffs.selectExpr(endpoints).groupBy(_MEMBER).agg(*counts)
    updated_members = members.join(neighbour_counts, _MEMBER, "left").selectExpr(
        *(*_MEMBER, "n_partners", "core_number"),
        *("n_higher + nvl(n_risen, 0) AS n_higher", "nvl(n_level, 0) AS n_peers"),
    )
    return (
        pair_diffs.filter("lead = 0").select(*USER_MOVIE_KEY),
        metrics["n_within"],
        materialize(updated_members),
    )


def _peel(
    pairs: DataFrame,
    members: DataFrame,
    hot: HotKeyShares,
    block_pairs: int,
    n_pairs: int | None = None,
) -> tuple[DataFrame, list[int]]:
    """Return the materialized nodes left after peeling, with `slack`, and the rounds per pass.

    If `n_pairs` is known to fit in one block, all nodes count as low-slack and one pass is enough.
    """
    graph = _PeelingGraph.of(
        pairs, members.withColumn("cluster", F.xxhash64(*_MEMBER)), hot
    )
    rounds = []
    fits_block = n_pairs is not None and n_pairs <= block_pairs
    with releasing_shuffles(pairs.sparkSession):
        while graph.n_short:
            has_low_slack = (
                F.col("slack") < FRAGILE_BASE ** (len(rounds) + 1)
            ) | fits_block
            subgraph = replace(graph, members=graph.members.filter(has_low_slack))
            layers = list(subgraph.unravel(block_pairs))
            graph = graph.without(reduce(DataFrame.union, layers))
            rounds.append(len(layers))
    return graph.members, rounds


@dataclass(frozen=True)
class _PeelingGraph:
    """Materialized `members` with `slack` and `cluster`, and a superset of their `pairs`."""

    pairs: DataFrame
    members: DataFrame
    n_short: int
    hot: HotKeyShares

    @classmethod
    def of(cls, pairs: DataFrame, members: DataFrame, hot: HotKeyShares) -> Self:
        materialized, metrics = materialize_with_metrics(
            members, n_short="count_if(slack < 0)"
        )
        return cls(pairs, materialized, metrics["n_short"], hot)

    def without(self, removed: DataFrame) -> Self:
        """Remove the given nodes and decrement the slack of their neighbours."""
        removal_flags = _member_lookups_by_kind(
            removed.withColumn("goes", F.lit(True)), "goes"
        )
        decrements = (
            attach(self.pairs.select(*USER_MOVIE_KEY), hot=self.hot, **removal_flags)
            .filter("NOT user_goes <=> movie_goes")
            .groupBy(
                F.expr("if(movie_goes, 'user', 'movie') AS kind"),
                F.expr("if(movie_goes, user_id, movie_id) AS id"),
            )
            .count()
        )
        remaining = self.members.join(removed, _MEMBER, "left_anti").join(
            decrements, _MEMBER, "left"
        )
        updated = remaining.selectExpr(
            *_MEMBER, "slack - nvl(count, 0) AS slack", "cluster"
        )
        return self.of(self.pairs, updated, self.hot)

    def unravel(self, block_pairs: int) -> Iterator[DataFrame]:
        """Yield the materialized nodes removed in each round, until none has negative slack."""
        graph = self
        while graph.n_short:
            lookups = _member_lookups_by_kind(graph.members, "slack", "cluster")
            pairs, metrics = materialize_with_metrics(
                attach(
                    graph.pairs.select(*USER_MOVIE_KEY), "inner", self.hot, **lookups
                ),
                size="count(1)",
            )
            if metrics["size"] <= block_pairs:
                yield graph._leaving(pairs.coalesce(1))
                return
            clusters = _summarize_clusters(pairs)
            large_clusters = clusters.filter(F.col("size") > block_pairs)
            removed = graph._leaving(
                _partition_into_blocks(
                    pairs, math.ceil(metrics["size"] / block_pairs), large_clusters
                )
            )
            yield removed
            # Up to three clusters merge along a path, and the result should still fit in a block.
            mergeable = clusters.filter(F.col("size") < block_pairs / 3)
            merged = attach(graph.members, cluster=mergeable).selectExpr(
                *_MEMBER, "slack", "nvl(next_name, cluster) AS cluster"
            )
            graph = replace(graph, pairs=pairs, members=merged).without(removed)

    def _leaving(self, blocks: DataFrame) -> DataFrame:
        """Materialize the nodes with negative slack and those removed by block-local cascades."""
        cascaded = blocks.mapInArrow(
            _cascade_removals, "kind string, id bigint"
        ).distinct()
        return materialize(
            self.members.filter("slack < 0").select(_MEMBER).union(cascaded)
        )


def _member_lookups_by_kind(members: DataFrame, *columns: str) -> dict[str, DataFrame]:
    """Split nodes into lookup tables keyed by `user_id` and `movie_id`, with `<kind>_<column>`."""
    return {
        f"{kind}_id": members.filter(F.col("kind") == kind).selectExpr(
            *(f"{name} AS {kind}_{name}" for name in ("id", *columns))
        )
        for kind in _KINDS
    }


def _summarize_clusters(pairs: DataFrame) -> DataFrame:
    """Materialize each `cluster` with its `size` in pairs and `next_name`, its label if merged.

    The label is the minimum hash over the cluster and its neighbours, some of which will share it.
    """
    endpoints = "stack(2, user_cluster, movie_cluster, movie_cluster, user_cluster) AS (cluster, other)"
    min_hash = "least(xxhash64(cluster), min(xxhash64(other))) AS next_name"
    by_cluster = pairs.selectExpr(endpoints).groupBy("cluster")
    return materialize(by_cluster.agg(*sql_columns("count(1) / 2 AS size", min_hash)))


def _partition_into_blocks(
    pairs: DataFrame, n_blocks: int, large_clusters: DataFrame
) -> DataFrame:
    """Range-partition pairs by cluster, splitting only `large_clusters` (fewer than `n_blocks`)."""
    clustered = pairs.withColumn("cluster", F.least("user_cluster", "movie_cluster"))
    with_sizes = clustered.join(
        F.broadcast(large_clusters.select("cluster", "size")), "cluster", "left"
    )
    split_key = F.when(F.isnotnull("size"), F.struct(USER_MOVIE_KEY))
    return with_sizes.repartitionByRange(n_blocks, "cluster", split_key)


def _cascade_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate removals within one block and yield the nodes whose slack becomes negative."""
    if not (batch_list := list(batches)):
        return
    block = pa.Table.from_batches(batch_list)
    users, movies = (np.unique_all(block[key].to_numpy()) for key in USER_MOVIE_KEY)
    ids = np.append(users.values, movies.values)
    n_users = len(users.values)
    slack = np.append(
        block["user_slack"].to_numpy()[users.indices],
        block["movie_slack"].to_numpy()[movies.indices],
    )
    endpoints = np.append(users.inverse_indices, n_users + movies.inverse_indices)
    offsets = np.concatenate([[0], users.counts, movies.counts]).cumsum()
    adjacency = pa.LargeListArray.from_arrays(
        offsets, np.roll(endpoints, len(block))[endpoints.argsort()]
    )

    met_minimum = slack >= 0
    frontier = np.flatnonzero(~met_minimum)
    while len(frontier):
        affected, decrements = np.unique_counts(
            adjacency.take(frontier).flatten().to_numpy()
        )
        frontier = affected[(0 <= slack[affected]) & (slack[affected] < decrements)]
        slack[affected] -= decrements
    cascaded = np.flatnonzero(met_minimum & (slack < 0))
    kinds = pa.array(_KINDS).take((cascaded >= n_users).astype(int))
    yield pa.record_batch({"kind": kinds, "id": ids[cascaded].astype(np.int64)})


def _peel_shells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute core numbers for the pairs in one partition, peeling shells in ascending order."""
    if not (batch_list := list(batches)):
        return
    block = pa.Table.from_batches(batch_list)
    users, movies = (
        block[key].combine_chunks().dictionary_encode() for key in USER_MOVIE_KEY
    )
    ids = np.append(users.dictionary, movies.dictionary)
    n_users = len(users.dictionary)
    user_indices = users.indices.to_numpy()
    movie_indices = movies.indices.to_numpy()
    degrees = np.append(np.bincount(user_indices), np.bincount(movie_indices))
    neighbours = np.append(
        movie_indices[user_indices.argsort()] + n_users,
        user_indices[movie_indices.argsort()],
    )
    adjacency = pa.LargeListArray.from_arrays(
        np.append(0, degrees.cumsum()), neighbours
    )

    coreness = np.zeros_like(degrees)
    remaining = np.arange(len(ids))
    while len(remaining):
        level = degrees[remaining].min()
        frontier = remaining[degrees[remaining] == level]
        while len(frontier):
            coreness[frontier] = level
            affected, decrements = np.unique_counts(
                adjacency.take(frontier).flatten().to_numpy()
            )
            degrees[affected] -= decrements
            frontier = affected[
                (coreness[affected] == 0) & (degrees[affected] <= level)
            ]
        remaining = remaining[coreness[remaining] == 0]
    kinds = pa.array(_KINDS).take((np.arange(len(ids)) >= n_users).astype(int))
    yield pa.record_batch(
        {"kind": kinds, "id": ids.astype(np.int64), "bound": coreness}
    )
