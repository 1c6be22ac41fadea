"""Vectorized word splitting, shingling and 64-bit hashing for batches of texts."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from halfstar.llm.arrays import (
    mix,
    counts_to_offsets,
    is_run_start,
    counts_to_group_ids,
    ranges,
)

# Words longer than this are rare and are hashed individually.
LONG_WORD_BYTES = 48


class TextBuffer:
    """Newline-terminated texts concatenated into one UTF-8 buffer. Nulls are treated as empty."""

    def __init__(self, values: pa.Array | pa.ChunkedArray | Sequence[bytes | None]):
        if isinstance(values, pa.Array | pa.ChunkedArray):
            values = values.cast(pa.large_binary()).to_pylist()
        self.values = values
        self.sizes = np.array([len(value or b"") for value in values], np.int64)
        self.offsets = counts_to_offsets(self.sizes + 1)
        self.raw = b"\n".join([*(value or b"" for value in values), b""])

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def without(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes | None]:
        """Return the texts with the given byte spans removed. Spans must be sorted and disjoint."""
        result = list(self.values)
        text_indices = self.owners(starts)
        for first, last in pairwise(
            [*np.flatnonzero(is_run_start(text_indices)), len(text_indices)]
        ):
            row = text_indices[first]
            keep_starts = [self.offsets[row], *ends[first:last]]
            keep_ends = [*starts[first:last], self.offsets[row + 1] - 1]
            result[row] = b"".join(
                self.raw[start:end] for start, end in zip(keep_starts, keep_ends)
            )
        return result


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 <= 4)


def sliding_uint64(raw: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))


def hash_spans(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span. Spans must be non-empty."""
    uint64_windows = sliding_uint64(raw)
    lengths = ends - starts
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    hashes = mix(
        uint64_windows[starts] & masks.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        bytes_remaining = lengths[pending] - offset
        chunks = uint64_windows[starts[pending] + offset] & masks.take(
            bytes_remaining, mode="clip"
        )
        hashes[pending] = mix(mix(hashes[pending]) ^ chunks)
        pending = pending[bytes_remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(raw[starts[index] : ends[index]])
    return hashes


def extend_window_hashes(hashes: np.ndarray, size: int, length: int) -> np.ndarray:
    """Combine the hashes of all `size`-element windows into hashes of `length`-element windows."""
    while size < length:
        shift = min(size, length - size)
        hashes = mix(hashes[:-shift] * 0x9E3779B97F4A7C15 + hashes[shift:])
        size += shift
    return hashes


class WordSpans:
    """Word boundaries for a batch of texts.

    `starts` and `ends` hold each word's byte span. `counts` and `first` hold each text's word count
    and the index of its first word.
    """

    def __init__(self, texts: TextBuffer, lower: bool = False, is_separator=is_space):
        self.raw = texts.raw.lower() if lower else texts.raw
        separator_mask = is_separator(np.frombuffer(self.raw, np.uint8))
        edges = np.flatnonzero(np.diff(separator_mask, prepend=True))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.first = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.raw, self.starts, self.ends)


def shingles(
    hashes: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word hashes and per-text word counts to ordered shingle hashes and shingle counts.

    A text with fewer than `size` words yields a single shingle of all its words, or none if empty.
    """
    padding = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    padded = np.insert(hashes, np.repeat(np.cumsum(counts), padding), 0)
    n_shingles = np.maximum(counts + padding - size + 1, 0)
    starts = ranges(counts_to_offsets(counts + padding)[:-1], n_shingles)
    return extend_window_hashes(padded, 1, size)[starts], n_shingles


def distinct_hashes_per_text(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, and the distinct count per text."""
    hashes = hashes.copy()
    text_indices = counts_to_group_ids(counts)
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    is_first = is_run_start(hashes, text_indices)
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(counts))


def lowercase_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word `shingles` of a text column, lowercasing ASCII letters only."""
    words = WordSpans(TextBuffer(column), lower=True)
    return shingles(words.hashes(), words.counts, size)
