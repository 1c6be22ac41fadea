"""Distributed k-core decomposition by iteratively lowering upper bounds (Montresor et al., 2013).

A node's core number is at most the h-index of its neighbours' bounds. Users and movies alternately
lower their bounds to that h-index, and at convergence the bounds are exact. The core for given
minimum degrees is computed the same way with only two bound values, `INSIDE` and `OUTSIDE`.

The pairs are shuffled once per side and stored in packed blocks. An update sends only the bounds
that have decreased since the blocks were written, in one compressed message per pair of blocks. A
node too large for one block is sliced across several. Each slice reports a histogram of its
neighbours' bounds, and the driver updates the node's bound from those small histograms.

Most rounds are spent on a few high shells that converge slowly. A level that has lost no pair in a
full round is final, so iteration can stop early, leaving only the pairs above it to be processed.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from types import SimpleNamespace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from halfstar.operators.packed import (
    block_number,
    joined_ranges,
    packed,
    packed_schema,
    positions,
    slice_counts,
    unpacked,
)
from halfstar.session import run_concurrently, partition_count_for_size
from halfstar.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
    write_bucketed,
)
from halfstar.sources.tables import USER_MOVIE_KEY

OUTSIDE, INSIDE = 1, 2

# A round updates the users and then the movies. Each Spark query runs several rounds.
ROUNDS_PER_QUERY = 3

# Checkpoint the blocks after these queries, which makes later messages nearly empty.
REWRITES = (2, 8)

# `codes` holds each node's neighbours as indices into `heard`, their bounds grouped by source
# block. `routes` lists the nodes whose bounds are sent to each block of the other side. A stored
# bound of 0 stands for the initial upper bound.
_BLOCK = packed_schema(
    "ids",
    "lengths",
    "bounds",
    "codes",
    "heard",
    "heard_starts",
    "routes",
    "route_starts",
)
_MESSAGE = pa.schema(
    {
        "block": pa.int32(),
        "source": pa.int64(),
        "bounds": pa.binary(),
        "fall": pa.int64(),
        "levels": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
    }
)
_MESSAGE_DDL = (
    "block int, source bigint, bounds binary, fall bigint,"
    " levels array<bigint>, counts array<bigint>"
)
_MEMBER_DDL = "id bigint, bound bigint, n_partners bigint, support bigint"

# Sentinel block ids that route the histograms of each side's sliced nodes to the driver.
_DRIVER = {"user": -1, "movie": -2}

# Sentinel block id for the pair counts by level. A pair's level is the lower of its two bounds.
_CENSUS = -3


@dataclass(frozen=True)
class PackedGraph:
    """Distinct pairs partitioned into `blocks` by user and by movie, plus the `sliced` nodes."""

    blocks: Sequence[DataFrame]
    sliced: Sequence[Mapping[int, int]]
    n_pairs: int

    @classmethod
    def of(cls, pairs: DataFrame, n_pairs: int, rows_per_block: int) -> Self:
        """Build the graph from a materialized table of distinct, non-null pairs."""
        spark = pairs.sparkSession
        n_blocks = partition_count_for_size(n_pairs, rows_per_block)
        sliced = run_concurrently(
            spark,
            *(partial(slice_counts, pairs, k, rows_per_block) for k in USER_MOVIE_KEY)
        )
        block_ids = [
            block_number(USER_MOVIE_KEY[i], USER_MOVIE_KEY[1 - i], n_blocks, sliced[i])
            for i in (0, 1)
        ]

        def write_blocks(i: int) -> DataFrame:
            blocks = (
                pairs.select(
                    USER_MOVIE_KEY[i],
                    USER_MOVIE_KEY[1 - i],
                    block_ids[i],
                    block_ids[1 - i],
                )
                .toDF("id", "partner", "block", "across")
                .repartitionById(n_blocks, "block")
                .groupBy("block")
                .applyInArrow(lambda rows: _pack_block(rows, n_blocks), _BLOCK)
            )
            return write_bucketed(
                blocks, "block", scratch_path(spark, "graph"), n_blocks
            )

        return cls(
            run_concurrently(spark, partial(write_blocks, 0), partial(write_blocks, 1)),
            sliced,
            n_pairs,
        )

    def settle(self, max_rounds: int, min_degrees: Sequence[int]) -> DataFrame | None:
        """Compute core membership, returning `kind`, `id`, `n_partners`, `bound` and `support`.

        `bound` says whether the node is `INSIDE` the core for the user and movie `min_degrees`.
        `support` counts its neighbours with an equal or higher bound. Returns None if the bounds
        have not converged after `max_rounds`.
        """
        return self._lower(max_rounds, min_degrees)[0]

    def narrow(
        self, max_rounds: int, floor: int, max_unresolved: int
    ) -> tuple[DataFrame | None, int | None]:
        """Like `settle`, but return core number bounds no lower than `floor`, and a new floor.

        Bounds up to the new floor are exact. The remaining nodes have at least that core number and
        at most `max_unresolved` pairs among them. The new floor is None if all bounds are exact.
        """
        return self._lower(max_rounds, None, floor, max_unresolved)

    def _lower(
        self,
        max_rounds: int,
        min_degrees: Sequence[int] | None,
        floor: int = 0,
        max_unresolved: int = 0,
    ) -> tuple[DataFrame | None, int | None]:
        max_bound, level_counts = (
            INSIDE if min_degrees else max(math.isqrt(self.n_pairs), floor)
        ), Counter()
        users, movies = (
            _GraphSide(
                blocks,
                _BoundUpdateRule(
                    kind, max_bound, floor, min_degree, dict.fromkeys(sliced, max_bound)
                ),
            )
            for kind, blocks, sliced, min_degree in zip(
                _DRIVER, self.blocks, self.sliced, min_degrees or (None, None)
            )
        )
        spark = users.blocks.sparkSession
        messages = spark.createDataFrame(_MESSAGE.empty_table(), _MESSAGE_DDL)
        total_decrease = 0
        for query_number in range(1, math.ceil(max_rounds / ROUNDS_PER_QUERY) + 1):
            messages = messages.filter("block >= 0")
            for rounds_left in reversed(range(ROUNDS_PER_QUERY)):
                messages = movies.turn(
                    users.turn(messages, not rounds_left), not rounds_left
                )
            messages, metrics = materialize_with_metrics(
                messages, fall="nvl(sum(fall), 0)"
            )
            counts = (
                messages.filter("block < 0").collect()
                if any(self.sliced) or not min_degrees
                else []
            )
            prev_state = (total_decrease, users.rule, movies.rule)
            total_decrease = metrics["fall"]
            users, movies = (
                replace(side, rule=side.rule.after(counts)) for side in (users, movies)
            )
            if prev_state == (total_decrease, users.rule, movies.rule):
                return _update_members(users, movies, messages), None
            prev_level_counts, level_counts = level_counts, _count_pairs_by_level(
                counts
            )
            if prev_level_counts:
                lowered_bounds = [
                    *users.rule.fallen(prev_state[1]),
                    *movies.rule.fallen(prev_state[2]),
                ]
                final_level = min(
                    [*(level_counts - prev_level_counts), *lowered_bounds],
                    default=max_bound,
                )
                if (
                    sum(
                        size
                        for level, size in level_counts.items()
                        if level > final_level
                    )
                    <= max_unresolved
                ):
                    return _update_members(users, movies, messages), final_level
            if query_number in REWRITES and not min_degrees:
                users, movies = _checkpoint_sides(
                    users, movies, messages.filter("block >= 0")
                )
                messages, total_decrease = messages.limit(0), 0
        return None, None


@dataclass(frozen=True)
class _BoundUpdateRule:
    """Per-block bound updates for one side. `sliced` holds the bounds computed on the driver."""

    kind: str
    top: int
    floor: int
    minimum: int | None
    sliced: Mapping[int, int]

    def after(self, counts: Sequence[Row]) -> Self:
        """Return a copy with the sliced nodes' bounds recomputed from their histograms."""
        histograms, bounds = defaultdict(Counter), {}
        for row in counts:
            if row.block == _DRIVER[self.kind]:
                histograms[row.source].update(dict(zip(row.levels, row.counts)))
        for node_id, histogram in histograms.items():
            if self.minimum is None:
                levels, sizes = zip(*sorted(histogram.items(), reverse=True))
                bounds[node_id] = int(
                    np.minimum(levels, np.cumsum(sizes)).max(initial=self.floor)
                )
            else:
                bounds[node_id] = (
                    INSIDE if histogram[INSIDE] >= self.minimum else OUTSIDE
                )
        return replace(self, sliced=bounds)

    def fallen(self, earlier: Self) -> list[int]:
        """Return the bounds of sliced nodes that have decreased since the `earlier` rule."""
        return [
            bound
            for node_id, bound in self.sliced.items()
            if bound < earlier.sliced[node_id]
        ]

    def turn(self, with_counts: bool, stored: pa.Table, messages: pa.Table) -> pa.Table:
        """Return a block's outgoing messages (0 means unchanged). Driver messages pass through."""
        if not len(stored):
            return messages
        block = unpacked(stored)
        bounds, neighbour_bounds = self._lowered(block, messages)
        decreases = (self._filled(block.bounds) - bounds).take(block.routes)
        changed = np.flatnonzero(decreases != 0)
        updates = np.zeros_like(decreases)
        updates[changed] = bounds[block.routes[changed]]
        outgoing = []
        for target in np.flatnonzero(
            np.diff(np.searchsorted(changed, block.route_starts))
        ):
            segment = slice(*block.route_starts[target : target + 2])
            payload = pa.compress(updates[segment], "zstd", asbytes=True)
            decrease = int(decreases[segment].sum())
            outgoing.append(
                {
                    "block": target,
                    "source": block.block,
                    "bounds": payload,
                    "fall": decrease,
                }
            )
        for node_id, index in self._slices(block).items() if with_counts else ():
            slice_bounds = neighbour_bounds[block.lengths[:index].sum() :][
                : block.lengths[index]
            ]
            levels, counts = (
                array.tolist() for array in np.unique(slice_bounds, return_counts=True)
            )
            outgoing.append(
                {
                    "block": _DRIVER[self.kind],
                    "source": node_id,
                    "levels": levels,
                    "counts": counts,
                }
            )
        if with_counts and self.kind == "movie" and self.minimum is None:
            level_counts = np.bincount(
                np.minimum(neighbour_bounds, np.repeat(bounds, block.lengths))
            )
            levels = np.flatnonzero(level_counts)
            outgoing.append(
                {"block": _CENSUS, "levels": levels, "counts": level_counts[levels]}
            )
        return pa.Table.from_pylist(outgoing, _MESSAGE)

    def rewrite(self, stored: pa.Table, messages: pa.Table) -> pa.Table:
        """Apply messages to the block. `late` ones update neighbour bounds but not yet its own."""
        block = unpacked(stored)
        block.bounds, _ = self._lowered(block, messages.filter(~pc.field("late")))
        block.heard = self._heard(block, messages)
        return packed(**vars(block))

    def members(self, stored: pa.Table, messages: pa.Table) -> pa.Table:
        """Return one row per node or node slice in the block."""
        block = unpacked(stored)
        bounds, neighbour_bounds = self._lowered(block, messages)
        columns = (
            block.ids,
            bounds,
            block.lengths,
            _support(neighbour_bounds, bounds, block.lengths),
        )
        names = ["id", "bound", "n_partners", "support"]
        return pa.table([column.astype(np.int64) for column in columns], names)

    def _filled(self, bounds: np.ndarray) -> np.ndarray:
        filled = bounds.astype(np.min_scalar_type(self.top))
        filled[filled == 0] = self.top
        return filled

    def _slices(self, block: SimpleNamespace) -> dict[int, int]:
        indices = positions(block.ids, np.array(list(self.sliced), np.int64))
        return {
            node_id: index for node_id, index in zip(self.sliced, indices) if index >= 0
        }

    def _heard(self, block: SimpleNamespace, messages: pa.Table) -> np.ndarray:
        received_bounds = self._filled(block.heard)
        for source, payload in zip(
            messages["source"].to_pylist(), messages["bounds"].to_pylist()
        ):
            segment = received_bounds[slice(*block.heard_starts[source : source + 2])]
            updates = np.frombuffer(
                pa.decompress(payload, segment.nbytes, "zstd"), segment.dtype
            )
            changed = np.flatnonzero(updates != 0)
            segment[changed] = np.minimum(segment[changed], updates[changed])
        return received_bounds

    def _lowered(
        self, block: SimpleNamespace, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated node bounds and their neighbours' bounds, grouped by node."""
        neighbour_bounds = self._heard(block, messages).take(block.codes)
        bounds = self._filled(block.bounds)
        support = _support(neighbour_bounds, bounds, block.lengths)
        if self.minimum is None:
            unsupported = np.flatnonzero((support < bounds) & (bounds > self.floor))
            lengths = block.lengths[unsupported]
            edge_indices = joined_ranges(
                block.lengths.cumsum()[unsupported] - lengths, lengths
            )
            bounds[unsupported] = np.maximum(
                _h_indices(neighbour_bounds[edge_indices], lengths), self.floor
            )
        else:
            bounds[support < self.minimum] = OUTSIDE
        for node_id, index in self._slices(block).items():
            bounds[index] = self.sliced[node_id]
        return bounds, neighbour_bounds


@dataclass(frozen=True)
class _GraphSide:
    """One side of the bipartite graph (users or movies). Applies its update rule to every block."""

    blocks: DataFrame
    rule: _BoundUpdateRule

    def turn(self, messages: DataFrame, with_counts: bool = False) -> DataFrame:
        return self._apply(partial(self.rule.turn, with_counts), messages, _MESSAGE_DDL)

    def rewrite(self, messages: DataFrame) -> Self:
        blocks = self._apply(self.rule.rewrite, messages, _BLOCK)
        path = scratch_path(messages.sparkSession, "graph")
        return replace(
            self, blocks=write_bucketed(blocks, "block", path, self.blocks.count())
        )

    def members(self, messages: DataFrame) -> DataFrame:
        slices = self._apply(self.rule.members, messages, _MEMBER_DDL)
        totals = (F.sum(name).alias(name) for name in ("n_partners", "support"))
        return (
            slices.groupBy("id", "bound")
            .agg(*totals)
            .withColumn("kind", F.lit(self.rule.kind))
        )

    def _apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        messages: DataFrame,
        schema: str,
    ) -> DataFrame:
        cogrouped = self.blocks.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda stored, incoming: func(stored, incoming), schema
        )


def _update_members(
    users: _GraphSide, movies: _GraphSide, messages: DataFrame
) -> DataFrame:
    """Run one more round and materialize the nodes of both sides."""
    messages = messages.filter("block >= 0")
    return materialize(
        users.members(messages).union(movies.members(users.turn(messages)))
    )


def _count_pairs_by_level(counts: Sequence[Row]) -> Counter:
    """Sum the per-block pair counts for each level."""
    level_counts = Counter()
    for row in counts:
        if row.block == _CENSUS:
            level_counts.update(dict(zip(row.levels, row.counts)))
    return level_counts


def _checkpoint_sides(
    users: _GraphSide, movies: _GraphSide, messages: DataFrame
) -> list[_GraphSide]:
    """Run one more round and rewrite each side's blocks with all updates from the other side."""
    user_messages = materialize(users.turn(messages)).withColumn("late", F.lit(False))
    movie_messages = movies.turn(user_messages).withColumn("late", F.lit(True))
    return run_concurrently(
        messages.sparkSession,
        partial(
            users.rewrite,
            messages.withColumn("late", F.lit(False)).union(movie_messages),
        ),
        partial(movies.rewrite, user_messages),
    )


def _pack_block(rows: pa.Table, n_blocks: int) -> pa.Table:
    """Pack a block's pairs. Sender and receiver both sort nodes by id, so messages can omit ids."""
    ids, node_indices, lengths = np.unique(
        rows["id"].to_numpy(), return_inverse=True, return_counts=True
    )
    _, neighbour_indices = np.unique(rows["partner"].to_numpy(), return_inverse=True)
    block_prefixes = rows["across"].to_numpy().astype(np.int64) << 32
    start_keys = np.arange(n_blocks + 1) << 32
    sender_keys, codes = np.unique(
        block_prefixes | neighbour_indices, return_inverse=True
    )
    routes, _ = np.unique(block_prefixes | node_indices, return_counts=True)
    return packed(
        rows["block"][0].as_py(),
        ids=ids,
        lengths=lengths.astype(np.int32),
        bounds=np.zeros(len(ids), np.uint8),
        codes=np.sort(node_indices << 32 | codes).astype(np.int32),
        heard=np.zeros(len(sender_keys), np.uint8),
        heard_starts=np.searchsorted(sender_keys, start_keys),
        routes=routes.astype(np.int32),
        route_starts=np.searchsorted(routes, start_keys),
    )


def _support(
    neighbour_bounds: np.ndarray, bounds: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count each node's neighbours whose bound is at least its own."""
    meets_bound = neighbour_bounds >= np.repeat(bounds, lengths)
    return np.add.reduceat(meets_bound, lengths.cumsum() - lengths, dtype=np.int32)


def _h_indices(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each segment's h-index: the largest h such that h of its values are at least h."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    descending = (segment_ids << 32) - np.sort((segment_ids << 32) - values)
    ranks = joined_ranges(np.ones_like(lengths), lengths)
    return np.bincount(segment_ids[descending >= ranks], minlength=len(lengths))
