"""Remove later occurrences of long byte strings, found by merging Burrows-Wheeler transforms.

A single merge of all shards would have to hold the whole corpus, so the suffixes are first
partitioned into many small merges in a way that co-locates equal strings:

1. A string's anchor (minimizer) is the smallest hash of its 32-byte substrings. Adjacent strings
   usually share an anchor and form a segment. A segment whose anchor occurs only once in the corpus
   cannot repeat.
2. The remaining segments are shuffled by anchor. Each task splits its input into shards, transforms
   them, and merges the transforms (`halfstar.llm.bwt`). In each interval of equal strings, all but
   the earliest are duplicates.
3. The duplicate spans are joined back to the stored texts.

Hashes only determine partitioning; duplicates are identified by comparing bytes. Two measures limit
the skew caused by frequent passages. Segments are deduplicated within a block, and again if they
exceed the merge size. An anchor that occurs in very many distinct segments is treated as a hot key
and dropped, and each of its strings is partitioned by its own hash instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from halfstar.llm import bwt
from halfstar.llm.arrays import (
    split_by_weight,
    merge_spans,
    mix,
    counts_to_offsets,
    is_run_start,
    counts_to_group_ids,
    ranges,
    build_struct_lists,
)
from halfstar.llm.blocks import (
    BLOCK_BYTES,
    COUNT,
    MARK,
    COUNT_REQUEST_SCHEMA,
    BlockHashes,
    count_hashes,
    store_blocks,
)
from halfstar.llm.tables import select_id_and_text
from halfstar.llm.text import TextBuffer, sliding_uint64
from halfstar.sources.scratch import materialize, releasing_shuffles

ANCHOR_BYTES = 32
MAX_LENGTH = 4096

# Maximum strings per segment; only periodic text has longer runs with the same anchor.
SEGMENT_STRINGS = 256

# Approximate number of distinct segments at which an anchor counts as skewed.
CROWD = 2048

# Segments overlap and take four times the size of their text in a shuffle, so use several passes.
N_WAVES = 4

# Sized so that the anchor scan and each merge fit in the CPU cache.
SCAN_BYTES = 1 << 15
SHARD_BYTES = 1 << 15
MERGE_BYTES = 1 << 17

STRINGS_AT_A_TIME = 1 << 17

# A skewed `anchor` is null. A segment with null `bytes` is already known to be a duplicate.
SEGMENTS = "anchor long, doc_id long, block long, start long, end long, bytes binary"
CORPUS_ORDER = [("doc_id", "ascending"), ("block", "ascending"), ("start", "ascending")]
SPAN = ["block", "start", "end"]
RESULT = (
    "doc_id long, kept binary, n_bytes long, n_removed long,"
    " spans array<struct<start: long, end: long>>"
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = CROWD,
    n_waves: int = N_WAVES,
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs earlier in the corpus.

    Earlier means in a smaller `doc_id`, or at a lower offset in the same text. Overlapping
    occurrences count, and substrings never span texts. `block_bytes`, `crowd` (the skew threshold)
    and `n_waves` (the number of shuffle passes) affect performance only, not the result.

    Returns one row per input row: `doc_id`, the `kept` UTF-8 bytes (a removal may split a
    character), `n_bytes`, `n_removed`, and the maximal removed `spans`. Other columns are ignored.
    Null texts are treated as empty, and texts are never truncated. Null ids sort last; rows with
    the same id are processed in read order, so one of several duplicate rows keeps its text. Empty
    input returns an empty result.
    """
    if not 8 <= length <= MAX_LENGTH:
        raise ValueError(f"length must be between 8 and {MAX_LENGTH}")
    blocks = store_blocks(select_id_and_text(docs), block_bytes)
    extractor = _SegmentExtractor(length, crowd, blocks.range_bits)
    with releasing_shuffles(docs.sparkSession):
        anchor_counts, _ = count_hashes(blocks.map(extractor.ask, COUNT_REQUEST_SCHEMA))
        segments = blocks.map_with(anchor_counts, extractor.segments, SEGMENTS)
        # Stored in text order, overlapping segments compress to a fraction of their size.
        segments = materialize(
            segments.mapInArrow(
                partial(_split_skewed_segments, length=length), SEGMENTS
            ),
            compression="zstd",
        )
        repeats = [
            materialize(
                segments.filter(f"pmod(anchor, {n_waves}) = {wave}")
                .repartition("anchor")
                .sortWithinPartitions("anchor")
                .mapInArrow(
                    partial(_find_repeated_spans, length=length),
                    "block long, start long, end long",
                ),
                compression="zstd",
            )
            for wave in range(n_waves)
        ]
    return blocks.map_with(reduce(DataFrame.union, repeats), _remove_spans, RESULT)


@dataclass(frozen=True)
class _SegmentExtractor:
    """Extracts a block's segments, first to count their anchors and then to shuffle them."""

    length: int
    crowd: int
    range_bits: int

    def ask(self, rows: pa.Table) -> pa.Table:
        _, _, anchors, anchor_counts = self._runs(TextBuffer(rows["text"]))
        return BlockHashes(anchors, self.range_bits).questions(rows, anchor_counts)

    def segments(self, rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = TextBuffer(rows["text"])
        run_starts, run_lengths, anchors, _ = self._runs(texts)
        anchor_counts = BlockHashes(anchors, self.range_bits).tallies(answers)
        n_segments = np.where(
            anchor_counts & COUNT > 1, -(-run_lengths // SEGMENT_STRINGS), 0
        )
        run_ids = counts_to_group_ids(n_segments)
        offsets = ranges(0, n_segments) * SEGMENT_STRINGS
        starts = run_starts[run_ids] + offsets
        ends = (
            starts
            + np.minimum(run_lengths[run_ids] - offsets, SEGMENT_STRINGS)
            + self.length
            - 1
        )
        anchors = pa.array(
            anchors[run_ids].view(np.int64), mask=anchor_counts[run_ids] >= MARK
        )
        doc_keys = rows.select(["doc_id", "block"]).take(texts.owners(starts))
        payloads = [
            texts.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return _build_shuffle_segments(anchors, doc_keys, starts, ends, payloads)

    def _runs(self, texts: TextBuffer) -> tuple[np.ndarray, ...]:
        """Find the runs of consecutive strings that share an anchor.

        Returns each run's start, number of strings, anchor, and anchor count with its `MARK` flag.
        """
        is_valid_start = np.ones(len(texts.raw), bool)
        tail_sizes = np.minimum(texts.sizes + 1, self.length)
        is_valid_start[ranges(texts.offsets[1:] - tail_sizes, tail_sizes)] = False
        padded = texts.raw + bytes(self.length)
        chunk_runs = [
            self._scan(padded, is_valid_start[start : start + SCAN_BYTES], start)
            for start in range(0, len(is_valid_start), SCAN_BYTES)
        ]
        return tuple(np.concatenate(column) for column in zip(*chunk_runs))

    def _scan(
        self, raw: bytes, is_valid_start: np.ndarray, offset: int
    ) -> tuple[np.ndarray, ...]:
        width = min(ANCHOR_BYTES, max(self.length // 2, 8))
        uint64_windows = sliding_uint64(
            raw[offset : offset + len(is_valid_start) + self.length - 1]
        )[:-7]
        hashes = _ngram_hashes(uint64_windows, width)
        min_hashes = _sliding_minimum(hashes, self.length - width + 1)
        is_new_run = is_run_start(min_hashes, is_valid_start)
        starts = np.flatnonzero(is_new_run)
        run_lengths = np.diff(starts, append=len(is_valid_start))

        # If an anchor leaves the window and the minimum is unchanged, it occurs twice in the run.
        anchor_counts = np.ones(len(starts), np.uint8)
        repeat_positions = np.flatnonzero(
            (hashes[: len(min_hashes) - 1] == min_hashes[:-1]) & ~is_new_run[1:]
        )
        anchor_counts[np.searchsorted(starts, repeat_positions, "right") - 1] = 2

        # One in `crowd` distinct segments flags its anchor as skewed, regardless of duplicates.
        prefix_sums = np.cumsum(hashes)
        ends = starts + run_lengths - 1 + self.length - width
        anchor_counts[
            mix(prefix_sums[ends] - prefix_sums[starts] + hashes[starts]) % self.crowd
            == 0
        ] |= MARK
        valid = is_valid_start[starts]
        return (
            starts[valid] + offset,
            run_lengths[valid],
            mix(min_hashes[starts[valid]]),
            anchor_counts[valid],
        )


def _ngram_hashes(uint64_windows: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` bytes at each position. A cheap hash is enough for partitioning."""
    hashes = uint64_windows * 0x9E3779B97F4A7C15
    size = 8
    hashes ^= hashes >> 32
    while size < width:
        shift = min(size, width - size)
        hashes = hashes[:-shift] * (0xBF58476D1CE4E5B9 + size) + hashes[shift:]
        size = size + shift
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        shift = min(size, width - size)
        values = np.minimum(values[:-shift], values[shift:])
        size += shift
    return values


def _split_skewed_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Split segments with a skewed anchor into individual strings, each keyed by its own hash."""
    for batch in batches:
        yield batch.filter(batch["anchor"].is_valid())
        skewed = pa.table(batch.filter(batch["anchor"].is_null()))
        counts = skewed["end"].to_numpy() - skewed["start"].to_numpy() - length + 1
        for first, last in split_by_weight(counts, STRINGS_AT_A_TIME):
            chunk, n_strings = skewed[first:last], counts[first:last]
            strings = [
                payload[start : start + length]
                for payload in chunk["bytes"].to_pylist()
                for start in range(len(payload) - length + 1)
            ]
            anchors = np.fromiter(
                map(xxhash.xxh3_64_intdigest, strings), np.uint64
            ).view(np.int64)
            doc_keys = chunk.select(["doc_id", "block"]).take(
                counts_to_group_ids(n_strings)
            )
            starts = ranges(chunk["start"].to_numpy(), n_strings)
            yield from _build_shuffle_segments(
                anchors, doc_keys, starts, starts + length, strings
            ).to_batches()


def _build_shuffle_segments(
    anchors: pa.Array | np.ndarray,
    doc_keys: pa.Table,
    starts: np.ndarray,
    ends: np.ndarray,
    payloads: list[bytes],
) -> pa.Table:
    """Build a `SEGMENTS` table, merging later duplicates into a few spans with null `bytes`."""
    columns = [
        anchors,
        *doc_keys.columns,
        starts,
        ends,
        pa.array(payloads, pa.binary()),
    ]
    distinct, duplicates = _deduplicate_segments(
        pa.table(columns, ["anchor", "doc_id", *SPAN, "bytes"])
    )
    blocks, starts, ends = (duplicates[name].to_numpy() for name in SPAN)
    tables = [distinct]
    for block in np.unique(blocks):
        first, last = merge_spans(starts[blocks == block], ends[blocks == block])
        nulls = pa.nulls(len(first))
        block_ids = np.full(len(first), block)
        tables.append(
            pa.table(
                [block_ids ^ first, nulls, block_ids, first, last, nulls],
                distinct.schema,
            )
        )
    return pa.concat_tables(tables)


def _deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Deduplicate segments on `bytes`, returning the first occurrences and the later duplicates."""
    segments = segments.sort_by(CORPUS_ORDER)
    codes = segments["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_first = is_run_start(np.maximum.accumulate(codes))
    return segments.filter(is_first), segments.filter(~is_first)


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in segments sorted by anchor, one bounded-size merge at a time."""
    pending = []
    for batch in batches:
        yield batch.filter(batch["bytes"].is_null()).select(SPAN)
        incoming = pa.table(batch.filter(batch["bytes"].is_valid()))
        if not len(incoming):
            continue
        segments = pa.concat_tables([*pending, incoming])
        group_starts = np.flatnonzero(is_run_start(segments["anchor"].to_numpy()))
        sizes = np.add.reduceat(
            segments["end"].to_numpy() - segments["start"].to_numpy(), group_starts
        )
        *complete_chunks, (first_pending, _) = split_by_weight(sizes, MERGE_BYTES)
        for first, last in complete_chunks:
            yield _merge(segments[group_starts[first] : group_starts[last]], length)
        remainder = segments[group_starts[first_pending] :]
        if sizes[-1] > MERGE_BYTES:
            remainder, duplicates = _deduplicate_segments(remainder)
            yield from duplicates.select(SPAN).to_batches()
        pending = [remainder]
    for remainder in pending:
        yield _merge(remainder, length)


def _merge(segments: pa.Table, length: int) -> pa.RecordBatch:
    """Return the spans of the duplicate strings: all but the earliest in each BWT interval."""
    segments = segments.sort_by(CORPUS_ORDER)
    payloads = segments["bytes"].to_pylist()
    segment_starts = segments["start"].to_numpy()
    sizes = segments["end"].to_numpy() - segment_starts
    shards = (
        b"".join(payloads[first:last])
        for first, last in split_by_weight(sizes, SHARD_BYTES)
    )
    offsets = counts_to_offsets(sizes)
    string_starts = ranges(offsets[:-1], sizes - length + 1)
    matches, is_interval_start = bwt.find_repeated_intervals(
        list(map(bwt.transform, shards)), string_starts, length
    )

    is_repeat = np.zeros(offsets[-1], bool)
    is_repeat[string_starts[matches]] = True
    is_repeat[
        string_starts[np.minimum.reduceat(matches, np.flatnonzero(is_interval_start))]
    ] = False
    edges = np.flatnonzero(np.diff(is_repeat, prepend=False))
    segment_indices = np.searchsorted(offsets, edges[0::2], "right") - 1
    shift = segment_starts[segment_indices] - offsets[segment_indices]
    block = segments["block"].to_numpy()[segment_indices]
    return pa.record_batch(
        [block, edges[0::2] + shift, edges[1::2] + shift + length - 1], SPAN
    )


def _remove_spans(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    texts = TextBuffer(rows["text"])
    starts, ends = merge_spans(repeats["start"].to_numpy(), repeats["end"].to_numpy())
    row = texts.owners(starts)
    offsets = texts.offsets[row]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "kept": pa.array(texts.without(starts, ends), pa.binary()).fill_null(b""),
            "n_bytes": texts.sizes,
            "n_removed": np.bincount(row, ends - starts, len(rows)).astype(np.int64),
            "spans": build_struct_lists(
                row, len(rows), start=starts - offsets, end=ends - offsets
            ),
        }
    )
