"""Corpus-wide hash counts, joined back to the documents without shuffling any text.

The corpus is written once in blocks of a few megabytes, bucketed by block. Each block emits its
distinct hashes, sorted and packed, as count requests and receives one byte per hash in the same
order. This shuffles about six bytes per hash and no positions. It also limits skew: a hash that
occurs in a third of all documents is still sent only once per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.llm.arrays import counts_to_offsets, is_run_start, estimate_row_bytes
from halfstar.sources.files import resolve_hadoop_path
from halfstar.sources.scratch import (
    resolve_bucket_count,
    materialize_with_metrics,
    scratch_path,
    write_bucketed,
)

BLOCK_BYTES = 4 << 20
BLOCK_BYTES_CONF_KEY = "spark.halfstar.blockBytes"

# Lower bound on the target stored bytes per hash range; this is about a million hashes.
STORED_BYTES_PER_RANGE = 2 << 20

COUNT_REQUEST_SCHEMA = (
    "hash_range long, block long, keys binary, checks binary, tallies binary"
)
COUNT_RESPONSE_SCHEMA = (
    "hash_range long, block long, tallies binary, any_repeated boolean"
)

# Bitmasks for a one-byte tally: the top bit is a flag, and the low seven bits hold a count that
# is exact up to 64 and log-scaled above that.
MARK, COUNT = 0x80, 0x7F


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus stored bucketed by `block`. Hashes are partitioned into `2 ** range_bits` ranges."""

    rows: DataFrame
    range_bits: int
    discard: Callable[[], object]

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply a function to each block, passing its rows in a deterministic order."""
        by_block = self.rows.groupBy("block")
        return by_block.applyInArrow(lambda rows: func(rows.sort_by("place")), schema)

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply a function to each block cogrouped with `other_df`. Only `other_df` is shuffled."""
        cogrouped = self.rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, other: func(rows.sort_by("place"), other), schema
        )


def get_block_bytes(spark: SparkSession) -> int:
    """Return the block size from `spark.halfstar.blockBytes`, defaulting to `BLOCK_BYTES`.

    Every block writes to every hash range, so larger corpora should use larger blocks.
    """
    return int(spark.conf.get(BLOCK_BYTES_CONF_KEY, str(BLOCK_BYTES)))


def store_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockedCorpus:
    """Write a DataFrame with a `text` column to scratch in blocks of about `block_bytes`."""
    schema = StructType([*docs.schema, *StructType.fromDDL("block long, place long")])

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        total_bytes = 0
        for batch in batches:
            offsets = total_bytes + counts_to_offsets(estimate_row_bytes(batch["text"]))
            total_bytes = offsets[-1]
            block, block_offset = np.divmod(offsets[:-1], block_bytes)
            yield pa.record_batch(
                [*batch.columns, base_id + block, block_offset], schema.names
            )

    spark = docs.sparkSession
    path = scratch_path(spark, "blocks")
    rows = write_bucketed(
        docs.mapInArrow(assign_blocks, schema), "block", path, compression="zstd"
    )
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stored_bytes = fs.getContentSummary(hadoop_path).getLength()
    bytes_per_range = max(STORED_BYTES_PER_RANGE, block_bytes // 2)
    n_ranges = max(stored_bytes // bytes_per_range, 3 * resolve_bucket_count(spark))
    return BlockedCorpus(
        rows, min(n_ranges.bit_length(), 32), lambda: fs.delete(hadoop_path, True)
    )


class BlockHashes:
    """The hashes of one block, in the order used by count requests and responses.

    A hash is keyed by its range plus 32 more bits, so collisions can overcount but never undercount,
    and every block sees the same count. `checks` adds 64 more bits to distinguish hashes.
    """

    def __init__(
        self, hashes: np.ndarray, range_bits: int, checks: np.ndarray | None = None
    ):
        keys = hashes >> (32 - range_bits)
        self._order, self._starts = _group(keys, checks)
        unique_indices = self._order[self._starts]
        self._keys = keys[unique_indices]
        self._checks = (
            np.zeros(0, np.uint64) if checks is None else checks[unique_indices]
        )

    def questions(self, rows: pa.Table, tallies: np.ndarray | None = None) -> pa.Table:
        """Build the requests for `count_hashes`. Each hash counts as 1 unless `tallies` is set."""
        if tallies is None:
            tallies = np.ones(len(self._order), np.uint8)
        totals = _sum_counts(tallies[self._order], self._starts)
        hash_ranges = (self._keys >> 32).view(np.int64)
        starts = np.flatnonzero(is_run_start(hash_ranges))
        bounds = [*starts.tolist(), len(hash_ranges)]
        return pa.table(
            {
                "hash_range": hash_ranges[starts],
                "block": np.full(len(starts), rows["block"][0].as_py()),
                "keys": _pack_arrays(self._keys.astype(np.uint32), bounds),
                "checks": _pack_arrays(self._checks, bounds),
                "tallies": _pack_arrays(totals, bounds),
            }
        )

    def tallies(self, responses: pa.Table) -> np.ndarray:
        """Return the corpus-wide tally of each hash from this block's `count_hashes` responses."""
        totals = _unpack_arrays(responses.sort_by("hash_range")["tallies"], np.uint8)
        return _broadcast_group_totals(totals, self._order, self._starts)


def count_hashes(questions: DataFrame) -> tuple[DataFrame, bool]:
    """Return materialized responses to all count requests, and whether any hash is duplicated."""
    responses, metrics = materialize_with_metrics(
        questions.groupBy("hash_range").applyInArrow(
            _answer_count_requests, COUNT_RESPONSE_SCHEMA
        ),
        n_repeated="count_if(any_repeated)",
    )
    return responses.drop("any_repeated"), metrics["n_repeated"] > 0


def _answer_count_requests(questions: pa.Table) -> pa.Table:
    checks = _unpack_arrays(questions["checks"], np.uint64)
    order, starts = _group(
        _unpack_arrays(questions["keys"], np.uint32), checks if len(checks) else None
    )
    totals = _sum_counts(_unpack_arrays(questions["tallies"], np.uint8)[order], starts)
    tallies = _broadcast_group_totals(totals, order, starts)
    bounds = counts_to_offsets(
        [len(packed) for packed in questions["tallies"].to_pylist()]
    )
    return pa.table(
        {
            "hash_range": questions["hash_range"],
            "block": questions["block"],
            "tallies": _pack_arrays(tallies, bounds.tolist()),
            "any_repeated": np.maximum.reduceat(tallies & COUNT, bounds[:-1]) > 1,
        }
    )


def _group(
    keys: np.ndarray, checks: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the start offset of each run of equal keys."""
    if checks is None:
        order = np.argsort(keys)
        return order, np.flatnonzero(is_run_start(keys[order]))
    order = np.lexsort((checks, keys))
    return order, np.flatnonzero(is_run_start(keys[order], checks[order]))


def _broadcast_group_totals(
    totals: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    values = np.empty(len(order), totals.dtype)
    values[order] = np.repeat(totals, np.diff(starts, append=len(order)))
    return values


def _sum_counts(tallies: np.ndarray, starts: np.ndarray) -> np.ndarray:
    counts = np.diff(
        counts_to_offsets(tallies & COUNT)[np.append(starts, len(tallies))]
    )
    large_groups = np.flatnonzero(counts > 64)
    counts[large_groups] = 58 + np.log2(counts[large_groups])
    flagged_groups = (
        np.searchsorted(starts, np.flatnonzero(tallies & MARK), "right") - 1
    )
    counts[flagged_groups] |= MARK
    return counts.astype(np.uint8)


def _pack_arrays(values: np.ndarray, bounds: list[int]) -> pa.Array:
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(bounds)], pa.binary()
    )


def _unpack_arrays(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
