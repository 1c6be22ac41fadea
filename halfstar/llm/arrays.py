"""Small NumPy and Arrow routines for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row is taken to weigh besides its text, so that empty texts also fill a batch.
ROW_OVERHEAD_BYTES = 64


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups of these sizes, the number of its group."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges `start, ..., start + count - 1`, one after another."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in any column. The first row does."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as maximal spans, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the `values` that a sorted array holds, and their places in it."""
    if not len(ordered):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.searchsorted(ordered, values)
    present = np.flatnonzero(ordered.take(places, mode="clip") == values)
    return present, places[present]


class HashSet:
    """Sorted distinct hashes, with a table of their low bits that turns most other values away."""

    def __init__(self, ordered: np.ndarray):
        self.ordered = ordered
        self._mask = (1 << min(len(ordered).bit_length() + 6, 24)) - 1
        self._taken = np.zeros(self._mask + 1, bool)
        self._taken[ordered & self._mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the `values` that are in the set, and their places in `ordered`."""
        likely = np.flatnonzero(self._taken[(values & self._mask).view(np.int64)])
        present, places = find(self.ordered, values[likely])
        return likely[present], places


def estimate_row_bytes(column: pa.Array) -> np.ndarray:
    """The weight of each row of a text or binary column."""
    return (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows that each weigh less than `limit` without their last row."""
    starts = np.flatnonzero(is_run_start(counts_to_offsets(weights)[:-1] // limit))
    return pairwise([*starts.tolist(), len(weights)])


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `max_bytes` of `text`. No text is ever cut."""
    for batch in batches:
        for start, end in split_by_weight(estimate_row_bytes(batch["text"]), max_bytes):
            yield batch.slice(start, end - start)


def build_struct_lists(
    owners: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """A list of structs for each of `n_rows` rows, from fields that are ordered by their row."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = np.searchsorted(owners, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, structs)
