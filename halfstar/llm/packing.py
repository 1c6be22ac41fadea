"""Order-preserving packing of documents into training sequences, using dynamic programming.

The cost of a sequence is its padding plus a cut penalty: zero at a document boundary, low at a
sentence boundary and high mid-sentence. The minimum cost at each cut is a sliding-window minimum
over the cuts up to one sequence length earlier, which a monotonic queue gives in constant time.

The corpus is split into equal-sized shards using prefix sums of the text sizes, and each shard is
packed optimally and independently. Sequences with a power-of-two length need no padding, so a
shard's remainder goes into a short unpadded sequence instead of a half-empty full-length one.
"""

import math
import re
import zlib
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    find,
    counts_to_offsets,
    ranges,
    rebatch_by_text_bytes,
)
from halfstar.llm.sharing import share
from halfstar.llm.tables import select_id_and_text
from halfstar.llm.tokens import Encoder
from halfstar.operators.running import with_running_totals
from halfstar.sources.scratch import materialize_with_metrics

SHARD_BYTES = 2 << 20

# Documents are shuffled by section, a contiguous range of whole shards. Section boundaries are
# broadcast, as in range partitioning. The number of sections does not affect the result.
MAX_SECTIONS = 1 << 18

# Tokens between candidate mid-sentence cuts. Cuts closer than this to the sentence end are skipped.
INNER_CUT_STEP = 16

SENTENCE_END = re.compile(r"""[.!?]["')\]]*(</w>)?$""")

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long,"
    " offset long, padding long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    sentence_penalty: int = 8,
    inner_penalty: int = 64,
    short_penalty: int | None = None,
    with_ids: bool = True,
    shard_bytes: int = SHARD_BYTES,
    max_sections: int = MAX_SECTIONS,
) -> DataFrame:
    """Pack documents, each terminated by `end_id`, into sequences of at most `capacity` tokens.

    Penalties are measured in padding tokens. `sentence_penalty` applies to cuts between sentences,
    `inner_penalty` to mid-sentence cuts, and `short_penalty` to short sequences left unpadded
    because their length is a power of two. `short_penalty` defaults to a quarter of the capacity,
    which yields at most one short sequence per shard.

    Returns one row per document piece: `doc_id`, `start` and `length` within the document,
    `ids_crc32` (checksum of the token ids as little-endian 32-bit integers), `doc_tokens`,
    `sequence_id`, `offset` within the sequence, the sequence's `padding` (zero for power-of-two
    lengths), and `ids` if `with_ids` is set. Sequence ids increase with document ids but are not
    contiguous. The result is independent of the input partitioning.

    Null and empty texts encode to `end_id` alone, and texts are never truncated. Null ids sort
    first, rows with the same id are ordered shortest first, and duplicate rows are all packed.
    Other columns are ignored. Empty input produces an empty result.
    """
    encoder = Encoder(tokenizer_path)
    if capacity < 1 or not 0 <= end_id < encoder.n_ids:
        raise ValueError("capacity must be positive, and end_id an id of the tokenizer")
    ends_sentence = np.zeros(encoder.n_ids, bool)
    ends_sentence[
        [n for token, n in encoder.spellings().items() if SENTENCE_END.search(token)]
    ] = 1
    if short_penalty is None:
        short_penalty = capacity // 4
    penalties = sentence_penalty, inner_penalty, short_penalty
    packer = _SequencePacker(
        capacity, *penalties, ends_sentence, encoder.id_type, with_ids
    )
    docs = _add_sort_key(docs)
    layout = _Layout.of(docs, shard_bytes, max_sections)
    broadcast = share(docs.sparkSession, (encoder, layout))
    shard_size = layout.shard_size

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, layout = broadcast.value
        for batch in rebatch_by_text_bytes(batches, 4 << 20):
            ids, offsets = encoder.encode(batch["text"])
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            yield pa.record_batch(
                {
                    "section": layout.sections(batch["key"]),
                    **{name: batch[name] for name in ("key", "size", "doc_id")},
                    "ids": [
                        ids[start:end].tobytes() for start, end in pairwise(offsets)
                    ],
                }
            )

    schema = PIECES_SCHEMA + ", ids array<int>" * with_ids
    return (
        docs.mapInArrow(
            encode_batches,
            "section long, key string, size long, doc_id long, ids binary",
        )
        .repartition("section")
        .sortWithinPartitions("key")
        .drop("key")
        .mapInArrow(lambda batches: packer.pack(batches, shard_size), schema)
    )


def find_optimal_cuts(
    positions: Sequence[int],
    penalties: Sequence[int],
    capacity: int,
    short_penalty: int,
) -> list[int]:
    """Return the cuts, from the first to the last position, that minimize padding plus penalties.

    `positions` must be ascending and at most `capacity` apart. A sequence with a power-of-two
    length costs the lesser of `short_penalty` and the padding it would otherwise need.
    """
    # A cut at j following one at i costs total[i] + capacity - (positions[j] - positions[i]), so
    # the best i in the window minimizes total[i] + positions[i]. The queue tracks the candidates.
    costs = [positions[0]]
    predecessors = [0]
    queue = deque([0])
    short_spans = _power_of_two_pairs(np.asarray(positions), capacity)
    short_end, short_start = next(short_spans)
    for end in range(1, len(positions)):
        position = positions[end]
        while position - positions[queue[0]] > capacity:
            queue.popleft()
        start = queue[0]
        cost = costs[start] + capacity
        while short_end == end:
            unpadded_cost = (
                costs[short_start] + position - positions[short_start] + short_penalty
            )
            if unpadded_cost < cost:
                start, cost = short_start, unpadded_cost
            short_end, short_start = next(short_spans)
        cost += penalties[end]
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(end)
        costs.append(cost)
        predecessors.append(start)
    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return [positions[cut] for cut in reversed(cuts)]


def _power_of_two_pairs(
    positions: np.ndarray, capacity: int
) -> Iterator[tuple[int, int]]:
    """Return (end, start) indices of positions a power of two apart, sorted by end, then (0, 0)."""
    gaps = [1 << power for power in range((capacity - 1).bit_length())]
    pairs = [find(positions, positions - gap) for gap in reversed(gaps)]
    ends, starts = np.hstack([np.zeros((2, 1), np.int64), *pairs])
    order = np.roll(np.argsort(ends, kind="stable"), -1)
    return zip(ends[order].tolist(), starts[order].tolist())


def _add_sort_key(docs: DataFrame) -> DataFrame:
    """Add `size` in bytes and a `key` that sorts documents by id, size and text hash."""
    unsigned_id = "nvl('1' || lpad(hex(doc_id ^ (1L << 63)), 16, '0'), repeat('0', 17))"
    tiebreaker = "lpad(hex(size), 8, '0') || lpad(hex(xxhash64(text)), 16, '0')"
    size = F.expr(f"nvl(octet_length(text), 0L) + {ROW_OVERHEAD_BYTES}")
    sized_docs = select_id_and_text(docs).withColumn("size", size)
    return sized_docs.selectExpr("*", f"{unsigned_id} || {tiebreaker} AS key")


@dataclass(frozen=True)
class _Layout:
    """Partition layout: the shard size, plus the first key and byte offset of each section.

    A document is assigned to the shard that contains its last byte.
    """

    shard_size: int
    first_keys: np.ndarray
    bytes_before: np.ndarray

    @staticmethod
    def of(docs: DataFrame, shard_bytes: int, max_sections: int) -> "_Layout":
        key_sizes = docs.groupBy("key", "size").agg(F.sum("size").alias("with_copies"))
        key_sizes, metrics = materialize_with_metrics(
            key_sizes, n_bytes="nvl(sum(with_copies), 1)"
        )
        n_shards = math.ceil(metrics["n_bytes"] / shard_bytes)
        shard_size = math.ceil(metrics["n_bytes"] / n_shards)
        section_size = shard_size * math.ceil(n_shards / max_sections)
        boundaries = (
            with_running_totals(key_sizes, ["key"], so_far=F.col("with_copies"))
            .selectExpr("key", "size", "so_far - with_copies AS before")
            .filter(
                f"before = 0 OR (before - 1) div {section_size} < (before + size - 1) div {section_size}"
            )
            .toArrow()
            .sort_by("key")
        )
        return _Layout(
            shard_size,
            np.array(boundaries["key"], bytes),
            boundaries["before"].to_numpy(),
        )

    def sections(self, keys: pa.Array) -> np.ndarray:
        """Return the section of each key, identified by the section's starting byte offset."""
        return self.bytes_before[
            self.first_keys.searchsorted(np.array(keys, bytes), "right") - 1
        ]


def _assign_shards(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[tuple]:
    """Yield (shard, document id, serialized token ids) for each row of the sorted sections."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for byte_offset, section_rows in groupby(rows, lambda row: row[0]):
        for _, size, doc_id, ids in section_rows:
            byte_offset += size
            yield (byte_offset - 1) // shard_size, doc_id, ids


@dataclass(frozen=True)
class _SequencePacker:
    capacity: int
    sentence_penalty: int
    inner_penalty: int
    short_penalty: int
    ends_sentence: np.ndarray
    id_type: np.dtype
    with_ids: bool

    def pack(
        self, batches: Iterator[pa.RecordBatch], shard_size: int
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(
            _assign_shards(batches, shard_size), lambda row: row[0]
        ):
            _, doc_ids, packed = map(list, zip(*shard_rows))
            yield self._pieces(doc_ids, packed, shard << 32)

    def _pieces(
        self, doc_ids: list, packed: list[bytes], first_sequence_id: int
    ) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(packed), self.id_type).astype("<u4")
        doc_starts = counts_to_offsets(list(map(len, packed))) // self.id_type.itemsize
        candidates = self._possible_cuts(ids, doc_starts)
        cuts = np.array(
            find_optimal_cuts(*candidates, self.capacity, self.short_penalty)
        )
        bounds = np.union1d(cuts, doc_starts)
        doc_idx = np.searchsorted(doc_starts, bounds[:-1], "right") - 1
        seq_idx = np.searchsorted(cuts, bounds[:-1], "right") - 1
        seq_lengths = np.diff(cuts)[seq_idx]
        pieces = {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_idx),
            "start": bounds[:-1] - doc_starts[doc_idx],
            "length": np.diff(bounds),
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in pairwise(bounds.tolist())
            ],
            "doc_tokens": np.diff(doc_starts)[doc_idx],
            "sequence_id": first_sequence_id + seq_idx,
            "offset": bounds[:-1] - cuts[seq_idx],
            "padding": np.where(
                seq_lengths & (seq_lengths - 1), self.capacity - seq_lengths, 0
            ),
        }
        if self.with_ids:
            pieces["ids"] = pa.ListArray.from_arrays(
                bounds.astype(np.int32), ids.astype(np.int32)
            )
        return pa.record_batch(pieces)

    def _possible_cuts(
        self, ids: np.ndarray, doc_starts: np.ndarray
    ) -> tuple[list, list]:
        """Return the candidate cut positions and their penalties."""
        mid_sentence, sentence_end, document_end = 1, 2, 3
        cut_types = np.insert(self.ends_sentence[ids], 0, False) * np.uint8(
            sentence_end
        )
        cut_types[doc_starts] = document_end
        boundaries = np.flatnonzero(cut_types)
        step = min(INNER_CUT_STEP, (self.capacity + 1) // 2)
        n_inner = np.maximum(np.diff(boundaries) // step - 1, 0)
        cut_types[np.repeat(boundaries[:-1], n_inner) + ranges(1, n_inner) * step] = (
            mid_sentence
        )
        positions = np.flatnonzero(cut_types)
        penalties = np.array([0, self.inner_penalty, self.sentence_penalty, 0])[
            cut_types[positions]
        ]
        return positions.tolist(), penalties.tolist()
