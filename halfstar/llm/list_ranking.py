"""Distributed list ranking: compute positions in a linked list by repeated contraction.

Each round partitions the nodes into blocks and contracts every chain within a block into one node
that carries the chain's total weight. Nodes with adjacent ids share a block. A node whose successor
has the higher hash is partitioned by the successor's id, so each round removes about a third of the
links even if the ids are unrelated to the list order. Total work is therefore linear in the length
of the list. Positions are then propagated back from the last round to the first.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import find
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize_with_metrics

# The block size is the number of nodes per shuffle partition, clamped to these bounds.
MIN_BLOCK, MAX_BLOCK = 64, 1 << 19

# Each block consists of about this many runs of consecutive ids.
RUNS_PER_BLOCK = 8

# Each node's offset within its chain. The chain's `next` and `weight` are set only on the head.
CHAINS_SCHEMA = "id long, head long, offset long, next long, weight long"


def rank_list(links: DataFrame, max_block: int = MAX_BLOCK) -> DataFrame:
    """Return each `id` and its zero-based `position` in a linked list of (`id`, `next`) rows.

    Ids must be unique and non-negative, and the last node's `next` must be null. Raises
    `ValueError` if the links do not form a single list. Empty input returns an empty result.
    """
    nodes, metrics = materialize_with_metrics(
        links.selectExpr("bigint(id) AS id", "bigint(next) AS next", "1L AS weight"),
        n="count(*)",
    )
    n_nodes = n_remaining = metrics["n"]
    nodes_per_partition = math.ceil(
        n_nodes / get_shuffle_partitions(links.sparkSession)
    )
    block_size = min(max(nodes_per_partition, MIN_BLOCK), max_block)
    rounds = []
    while n_remaining > 1:
        n_blocks = math.ceil(n_remaining / block_size)
        blocks = _assign_blocks(
            nodes, len(rounds), n_blocks, math.ceil(block_size / RUNS_PER_BLOCK)
        )
        chains, metrics = materialize_with_metrics(
            blocks.groupBy("block").applyInArrow(_contract_block, CHAINS_SCHEMA),
            n="count(weight)",
            n_links="count(next)",
            weight="sum(weight)",
        )
        n_remaining = metrics["n"]
        is_stalled = n_remaining > 1 and (
            n_blocks == 1 or len(rounds) > 8 * n_nodes.bit_length()
        )
        if is_stalled or (metrics["n_links"], metrics["weight"]) != (
            n_remaining - 1,
            n_nodes,
        ):
            raise ValueError("The links do not form one list")
        rounds.append(chains)
        nodes = chains.filter("weight IS NOT NULL").select("id", "next", "weight")

    positions = nodes.selectExpr("id", "0L AS position")
    for chains in reversed(rounds):
        positions = chains.join(
            positions.withColumnRenamed("id", "head"), "head"
        ).selectExpr("id", "position + offset AS position")
    return positions


def _assign_blocks(
    nodes: DataFrame, seed: int, n_blocks: int, run_length: int
) -> DataFrame:
    use_successor = (
        f"next IS NOT NULL AND xxhash64({seed}, next) > xxhash64({seed}, id)"
    )
    partition_key = f"if({use_successor}, next, id) div {run_length}"
    return nodes.withColumn(
        "block", F.expr(f"pmod(xxhash64({partition_key}, {seed}), {n_blocks})")
    )


def _contract_block(block: pa.Table) -> pa.Table:
    """Compute one block's `CHAINS_SCHEMA` rows by pointer jumping towards each chain's head."""
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    weights = block["weight"].to_numpy()
    indices = np.arange(len(block))
    predecessors, successors = find(ids, block["next"].fill_null(-1).to_numpy())
    heads = indices.copy()
    offsets = np.zeros_like(weights)
    heads[successors], offsets[successors] = predecessors, weights[predecessors]
    for _ in range(len(block).bit_length()):
        heads, offsets = heads[heads], offsets + offsets[heads]
    chain_ends = np.delete(indices, predecessors)
    tails = indices.copy()
    tails[heads[chain_ends]] = chain_ends
    has_predecessor = np.isin(indices, successors)
    return pa.table(
        {
            "id": ids,
            "head": ids[heads],
            "offset": offsets,
            "next": block["next"].take(pa.array(tails, mask=has_predecessor)),
            "weight": pa.array((offsets + weights)[tails], mask=has_predecessor),
        }
    )
