"""Recursive partitioning for the Jaccard join: split regions by pivots until each fits in a task.

The `members` table has one row per region and shingle set: `region`, `doc_id`, `n_shingles`,
`shared` (shingles that may occur in other sets, rarest first), their mean `commonness`, `resident`,
the set's `weight`, and the region's `load` (the sum of its members' weights).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns
from halfstar.llm.arrays import find, counts_to_offsets, is_run_start
from halfstar.llm.signatures import part_signatures, rare_signatures
from halfstar.llm.voronoi import (
    GAIN,
    Sets,
    meets_jaccard_threshold,
    self_join_region,
    place,
    union_components,
)
from halfstar.operators.ranking import top_per_group
from halfstar.operators.skew import attach
from halfstar.sources.scratch import materialize, materialize_with_metrics

# Maximum load that a task joins at a time, and the fixed overhead per set, both in shingles.
MAX_LOAD = 1 << 19
SET_WEIGHT = 256

# Flag a region as `sprawls` if pivots cannot split it and comparing it needs more tasks than this.
SPRAWL = 4

N_PIVOTS = 32
MEMBER = ["doc_id", "n_shingles", "shared", "commonness", "resident"]


def weight(max_load: int) -> Column:
    """Return a set's contribution to region load, capped so that any eight sets fit in a task."""
    return F.least(F.col("n_shingles") + SET_WEIGHT, F.lit(max(max_load // 8, 1)))


def find_similar_pairs(
    members: DataFrame, threshold: Fraction, max_load: int
) -> DataFrame:
    """Return distinct pairs that meet `threshold`: `left_id` <= `right_id`, and `similarity`."""

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matches in _join_regions(batches, threshold):
            for left, right, similarity in matches:
                min_ids, max_ids = np.sort([ids[left], ids[right]], axis=0)
                yield pa.record_batch(
                    {"left_id": min_ids, "right_id": max_ids, "similarity": similarity}
                )

    partitioned, _ = _divide(members, threshold, max_load, use_cores=False)
    return partitioned.mapInArrow(
        emit_pairs, "left_id long, right_id long, similarity double"
    ).distinct()


def find_spanning_edges(
    members: DataFrame, threshold: Fraction, max_load: int
) -> DataFrame:
    """Return a few edges per member, with the same connected components as `find_similar_pairs`."""

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nodes, parents = [], []
        for ids, matches in _join_regions(batches, threshold):
            roots = np.arange(len(ids))
            for left, right, _ in matches:
                roots = union_components(roots, left, right)
            nodes += ids.tolist()
            parents += ids[roots].tolist()
            if len(nodes) >= 10_000:
                yield pa.record_batch({"doc_id": nodes, "root": parents})
                nodes, parents = [], []
        if nodes:
            yield pa.record_batch({"doc_id": nodes, "root": parents})

    partitioned, core_edges = _divide(members, threshold, max_load, use_cores=True)
    return reduce(
        DataFrame.union,
        core_edges,
        partitioned.mapInArrow(build_spanning_forests, "doc_id long, root long"),
    )


def _join_regions(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple]:
    for region in _iter_regions(batches):
        matches = self_join_region(
            Sets.of(region), region["resident"].to_numpy(), threshold
        )
        yield region["doc_id"].to_numpy(), matches


def _iter_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per region from batches that are sorted by region."""
    chunks, current_region = [], None
    for batch in batches:
        regions = batch["region"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(regions)), len(batch)]
        ):
            if chunks and regions[start] != current_region:
                yield pa.Table.from_batches(chunks)
                chunks = []
            chunks.append(batch[start:end])
            current_region = regions[start]
    if chunks:
        yield pa.Table.from_batches(chunks)


def _divide(
    members: DataFrame, threshold: Fraction, max_load: int, use_cores: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Split regions until each fits in a task. Return members sorted by region, and core edges."""
    finalized, core_edges = [], []
    while True:
        members, metrics = materialize_with_metrics(
            members, n_large=f"count_if(load > {max_load})"
        )
        finalized.append(
            members.filter(F.col("load") <= max_load).select("region", *MEMBER)
        )
        if not metrics["n_large"]:
            break
        oversized = members.filter(F.col("load") > max_load)
        assigned = materialize(
            _assign_voronoi_cells(oversized, threshold, max_load, use_cores)
        )
        core_edges.append(assigned.filter("core IS NOT NULL").select("doc_id", "core"))
        plans, metrics = materialize_with_metrics(
            _plan_region_splits(assigned, max_load),
            n_split="count_if(splits)",
            n_sprawling="count_if(sprawls)",
        )
        planned = attach(assigned, "inner", region=plans)
        members = _split_into_cells(planned.filter("splits"))
        unsplit = planned.filter("NOT splits")
        for signature_fn in (
            rare_signatures,
            partial(part_signatures, max_load=max_load),
        ):
            if metrics["n_sprawling"] and not unsplit.filter("sprawls").isEmpty():
                high_cost = unsplit.filter("sprawls").withColumn(
                    "content", F.xxhash64(*MEMBER)
                )
                new_members, replaced_regions = _partition_by_signature(
                    high_cost, signature_fn(high_cost, threshold)
                )
                members = members.union(new_members)
                unsplit = unsplit.join(replaced_regions, "region", "left_anti")
        finalized.append(_split_into_tiles(unsplit, max_load))
        if not metrics["n_split"] + metrics["n_sprawling"]:
            break
    result = reduce(DataFrame.unionByName, finalized)
    return (
        result.repartition("region").sortWithinPartitions("region", "doc_id"),
        core_edges,
    )


def _assign_voronoi_cells(
    members: DataFrame, threshold: Fraction, max_load: int, use_cores: bool
) -> DataFrame:
    """Add each member's primary cell (`own`), the `cells` it is replicated to, and its `core`.

    Each region is processed in slices, with the pivots replicated to every slice. A region's core
    is the largest connected component of pivots plus all members similar to one of them. It is
    identified by the id of one of those pivots.
    """

    def assign_cells(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        rows = rows.drop_columns("slice")
        pivots = pivots.sort_by("place")
        sets, pivot_sets = Sets.of(rows), Sets.of(pivots)
        intersection, union = np.zeros((2, 0, len(pivots)))
        if len(rows):
            intersection, union = sets.compare(pivot_sets)
        primary_cell, cell_mask = place(
            1 - intersection / union, rows["resident"].to_numpy(), threshold
        )
        pivot_adjacency = meets_jaccard_threshold(
            *pivot_sets.compare(pivot_sets), threshold
        )
        components = union_components(
            np.arange(len(pivots)), *np.nonzero(pivot_adjacency)
        )
        largest = np.bincount(components).argmax()
        in_core = use_cores & meets_jaccard_threshold(intersection, union, threshold)[
            :, components == largest
        ].any(axis=1)
        core = pa.array(
            np.full(len(rows), pivots["doc_id"][largest].as_py()), mask=~in_core
        )
        offsets = counts_to_offsets(cell_mask.sum(axis=1)).astype(np.int32)
        cells = pa.ListArray.from_arrays(offsets, np.nonzero(cell_mask)[1])
        new_cols = {"own": primary_cell, "cells": cells, "core": core}
        input_cols = dict(zip(rows.column_names, rows.columns))
        return pa.table(
            input_cols
            | {"shared": _move_pivot_shingles_last(sets, pivot_sets.shared[0])}
            | new_cols
        )

    members = members.select("region", *MEMBER, "weight", "load")
    n_slices = F.ceil(F.col("load") / max_load)
    row_hash = F.xxhash64("region", "doc_id", "shared")
    # Pivots with frequent shingles are central to the densest cluster; random ones cover the rest.
    central_pivots = top_per_group(
        members, "region", [F.desc("commonness"), row_hash], N_PIVOTS // 2
    )
    random_pivots = top_per_group(members, "region", [row_hash], N_PIVOTS // 2)
    pivots = central_pivots.union(
        random_pivots.withColumn("place", F.col("place") + N_PIVOTS)
    )
    pivots = pivots.withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    slices = members.withColumn("slice", F.pmod(row_hash, n_slices)).groupBy(
        "region", "slice"
    )
    return slices.cogroup(
        pivots.toDF(*pivots.columns).groupBy("region", "slice")
    ).applyInArrow(
        assign_cells,
        f"{members.schema.toDDL()}, own long, cells array<long>, core long",
    )


def _move_pivot_shingles_last(sets: Sets, pivot_shingles: np.ndarray) -> pa.Array:
    """Move a pivot's shingles last in each set: they are locally frequent even if globally rare."""
    pivot_shingles = np.sort(pivot_shingles)
    packed = []
    for shingles in sets.shared:
        match_idx, _ = find(pivot_shingles, shingles)
        packed.append(
            np.delete(shingles, match_idx).tobytes() + shingles[match_idx].tobytes()
        )
    return pa.array(packed, pa.binary())


def _plan_region_splits(assigned: DataFrame, max_load: int) -> DataFrame:
    """Compute each region's `splits` and `sprawls` flags, `cell_loads` and non-core load."""
    is_primary_cell = F.col("cell") == F.col("own")
    cells = (
        assigned.withColumn("cell", F.explode("cells"))
        .groupBy("region", "load", "cell")
        .agg(
            F.when(
                F.bool_or(is_primary_cell & F.col("resident")), F.sum("weight")
            ).alias("cell_load"),
            F.sum(F.when(is_primary_cell & F.isnotnull("core"), F.col("weight"))).alias(
                "core_load"
            ),
        )
    )
    cost_ratio = F.coalesce(
        F.sum(F.pow(F.col("cell_load") / F.col("load"), 2)), F.lit(0)
    )
    non_core_load = F.first("load") - F.coalesce(F.sum("core_load"), F.lit(0))
    n_tasks = (non_core_load / max_load) * (F.first("load") / max_load)
    return cells.groupBy("region").agg(
        (cost_ratio <= GAIN).alias("splits"),
        ((cost_ratio > GAIN) & (n_tasks > SPRAWL)).alias("sprawls"),
        F.map_from_entries(F.collect_list(F.struct("cell", "cell_load"))).alias(
            "cell_loads"
        ),
        non_core_load.alias("loose_load"),
    )


def _split_into_cells(planned: DataFrame) -> DataFrame:
    """Turn each cell with at least one `resident` member into a new region."""
    return (
        planned.withColumn("cell", F.explode("cells"))
        .withColumns(
            {
                "region": F.xxhash64("region", "cell"),
                "resident": F.expr("resident AND cell = own"),
                "load": F.expr("cell_loads[cell]"),
            }
        )
        .filter("load IS NOT NULL")
        .select("region", *MEMBER, "weight", "load")
    )


def _partition_by_signature(
    members: DataFrame, signatures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Create one region per signature. Return the new members and the ids of replaced regions.

    Signatures with identical members are deduplicated, and those with only core members are
    dropped. A region is left unchanged if partitioning would not save enough comparisons.
    """
    member_keys = ["doc_id", "content"]
    digests = (
        F.bit_xor(F.xxhash64(F.lit(n), *member_keys)).alias(f"digest_{n}")
        for n in (0, 1)
    )
    totals = sql_columns(
        "count(1) AS n_holders",
        "sum(weight) AS group_load",
        "sum(weight / load) * sum(if(core IS NULL, weight / loose_load, 0)) AS work",
    )
    groups = materialize(
        signatures.groupBy("region", "signature")
        .agg(*digests, *totals)
        .filter("n_holders > 1 AND work > 0")
        .groupBy("region", "group_load", "digest_0", "digest_1")
        .agg(*sql_columns("min(signature) AS signature", "max(work) AS work"))
    )
    skipped_regions = (
        groups.groupBy("region")
        .agg(F.sum("work").alias("work"))
        .filter(f"work > {GAIN}")
    )
    replaced_regions = materialize(
        members.select("region").distinct().join(skipped_regions, "region", "left_anti")
    )
    assignments = signatures.join(
        groups.join(replaced_regions, "region"), ["region", "signature"]
    )
    new_members = members.join(
        assignments.select("region", *member_keys, "signature", "group_load"),
        ["region", *member_keys],
    ).selectExpr(
        "xxhash64(region, signature) AS region", *MEMBER, "weight", "group_load AS load"
    )
    return new_members, replaced_regions


def _split_into_tiles(planned: DataFrame, max_load: int) -> DataFrame:
    """Hash regions that pivots cannot split into slices, and create one region per slice pair.

    The core is already connected, so core slices are paired only with non-core slices. In a large
    cluster of near-duplicates, almost all members belong to the core.
    """
    n_non_core = F.ceil(2 * F.col("loose_load") / max_load)
    n_core = F.ceil(2 * (F.col("load") - F.col("loose_load")) / max_load)
    row_hash = F.xxhash64("doc_id", "shared")
    is_non_core = F.isnull("core")
    slice_id = F.when(is_non_core, F.pmod(row_hash, n_non_core)).otherwise(
        n_non_core + F.pmod(row_hash, n_core)
    )
    n_partners = F.when(is_non_core, n_non_core + n_core).otherwise(n_non_core)
    tile_id = F.xxhash64(
        "region", F.least("slice", "partner"), F.greatest("slice", "partner")
    )
    return (
        planned.filter(n_non_core > 0)
        .withColumn("slice", slice_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(tile_id.alias("region"), *MEMBER)
    )
