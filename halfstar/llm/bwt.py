"""Burrows-Wheeler transforms (BWTs) of small shards, merged by interleave refinement.

The merge follows Holt and McMillan (2014). As in the variant of Egidi and Manzini (2017), it also
tracks where adjacent suffixes stop sharing a prefix, and prunes rows that are already resolved.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from halfstar.llm.arrays import counts_to_offsets, is_run_start

# At this shard size, three ranks and a position fit in one 64-bit sort key.
MAX_SHARD_BYTES = 1 << 16

# Each refinement step reads five symbols, leaving 24 bits of a 64-bit key for a row or an index.
STEP, ROW_BITS = 5, 24
ROW_MASK = (1 << ROW_BITS) - 1

# Resolved rows are pruned at this step interval, and after the final step.
STEPS_PER_SWEEP = 8


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The byte preceding each sorted rotation of a shard, and the row of each text position."""

    symbols: np.ndarray
    row_of: np.ndarray

    def moves(self, step: int) -> np.ndarray:
        """Return each row's `step` preceding bytes, packed above its `step`-fold LF mapping."""
        last_to_first = np.empty(len(self.symbols), np.int64)
        last_to_first[np.argsort(self.symbols, kind="stable")] = np.arange(
            len(self.symbols)
        )
        lf_tables = {1: self.symbols.astype(np.int64) << ROW_BITS | last_to_first}
        while (depth := max(lf_tables)) < step:
            increment = min(depth, step - depth)
            extension = lf_tables[increment].take(
                lf_tables[depth] & ROW_MASK, mode="clip"
            )
            symbols = (extension & ~ROW_MASK) << 8 * depth | lf_tables[
                depth
            ] & ~ROW_MASK
            lf_tables[depth + increment] = symbols | extension & ROW_MASK
        return lf_tables[step]


def transform(shard: bytes) -> BurrowsWheelerTransform:
    """Compute a shard's BWT by sorting its rotations, using prefix tripling to break ties."""
    size = len(shard)
    if not 0 < size <= MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds 1 to {MAX_SHARD_BYTES} bytes")
    prefixes = np.ndarray(
        size, ">u8", shard + (shard[:8] * 8)[:8], strides=(1,)
    ).astype(np.uint64)
    tied_rows = np.arange(size)
    keys = prefixes >> 16 << 16 | tied_rows.view(np.uint64)
    depth = 6
    row_of = np.empty(size, np.int64)
    rank = np.empty(size, np.uint64)
    while True:
        keys.sort()
        positions = (keys & 0xFFFF).view(np.int64)
        is_start = is_run_start(keys >> 16)
        first_rows = np.maximum.accumulate(tied_rows * is_start).view(np.uint64)
        row_of[positions], rank[positions] = tied_rows, first_rows
        tied = _non_singleton_positions(is_start)
        if not len(tied) or depth >= size:
            break
        tied_rows = tied_rows[tied]
        positions = positions[tied]
        keys = positions.view(np.uint64) | first_rows[tied] << 48
        keys |= rank.take(positions + depth, mode="wrap") << 32
        keys |= rank.take(positions + 2 * depth, mode="wrap") << 16
        depth *= 3
    symbols = np.empty(size, np.uint8)
    symbols[row_of] = np.frombuffer(shard[-1:] + shard[:-1], np.uint8)
    return BurrowsWheelerTransform(symbols, row_of)


def find_repeated_intervals(
    transforms: Sequence[BurrowsWheelerTransform], starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partially merge the BWTs to find which of the `starts` begin duplicate substrings.

    `starts` are offsets into the concatenated shards, each with at least `length` bytes left in
    its shard. Returns, in merged suffix order, the indices of the starts that share a prefix of
    `length` bytes with another, and a mask of the first entry in each interval of equal prefixes.

    The interleave is initialized in shard order, at the rows where the substrings end. Each step
    applies the LF mapping to every row and stable-sorts the rows by the symbols read, extending
    the sorted prefix by that many bytes. Adjacent rows share the new prefix if they read the same
    symbols and shared the previous one. A row that shares it with neither neighbour can never
    match later, so it is pruned. The original text is not read.
    """
    offsets = counts_to_offsets([len(bwt.symbols) for bwt in transforms])
    if offsets[-1] > ROW_MASK:
        raise ValueError(f"One merge holds at most {ROW_MASK} bytes")
    steps = [STEP] * (length // STEP) + [length % STEP] * (length % STEP > 0)
    lf_tables = {
        step: np.concatenate(
            [bwt.moves(step) + offset for bwt, offset in zip(transforms, offsets)]
        )
        for step in set(steps)
    }
    end_rows = [
        np.roll(bwt.row_of, -length) + offset
        for bwt, offset in zip(transforms, offsets)
    ]
    rows = np.concatenate(end_rows)[starts]
    indices = np.arange(len(starts))
    start_indices = indices.astype(np.int32)
    interval_ids = np.zeros(len(starts), np.int64)
    for step_number, step in enumerate(steps, start=1):
        lf_entries = lf_tables[step].take(rows, mode="clip")
        keys = lf_entries & ~ROW_MASK | indices[: len(rows)]
        keys.view(np.uint64).sort()
        order = keys & ROW_MASK
        packed = (interval_ids << ROW_BITS | lf_entries & ROW_MASK).take(
            order, mode="clip"
        )
        is_start = is_run_start(keys >> ROW_BITS, packed >> ROW_BITS)
        rows = packed & ROW_MASK
        start_indices = start_indices.take(order, mode="clip")
        if (len(steps) - step_number) % STEPS_PER_SWEEP == 0:
            tied = _non_singleton_positions(is_start)
            rows = rows[tied]
            start_indices = start_indices[tied]
            is_start = is_start[tied]
        interval_ids = np.cumsum(is_start.astype(np.int64))
    return start_indices, is_start


def _non_singleton_positions(is_start: np.ndarray) -> np.ndarray:
    """Return the positions that belong to a run of length two or more."""
    is_singleton = is_start.copy()
    is_singleton[:-1] &= is_start[1:]
    return np.flatnonzero(~is_singleton)
