"""Remove repeated word sequences, found by doubling the window length at each level.

A window can only repeat if both its halves do. The first level therefore counts all short windows,
and each later level counts only the windows, up to twice as long, whose halves both repeat.
Iteration stops when no candidates remain or the target length is reached, since every longer repeat
is covered by repeats of that length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.llm.arrays import (
    merge_spans,
    mix,
    counts_to_group_ids,
    build_struct_lists,
)
from halfstar.llm.blocks import (
    BLOCK_BYTES,
    COUNT_REQUEST_SCHEMA,
    BlockHashes,
    count_hashes,
    store_blocks,
)
from halfstar.llm.tables import select_id_and_text
from halfstar.llm.text import TextBuffer, WordSpans, extend_window_hashes

RESULT = (
    "doc_id long, text string, n_words long, n_removed long,"
    " spans array<struct<start: long, end: long>>"
)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    shortest: int = 8,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including the first, and overlapping occurrences within a document count. The first
    level uses windows of at least `shortest` words; the last compares more than 96 bits of hash.

    Returns one row per input row: `doc_id`, the remaining `text` with its original spacing,
    `n_words`, `n_removed`, the removed `spans` as word positions, and the `carry` columns that do
    not collide with result columns. Other columns are ignored. Null texts stay null and have no
    words, texts are never truncated, and repeated rows count as duplicates regardless of their id.
    Empty input returns an empty result.
    """
    if min(window, shortest) < 1:
        raise ValueError("window and shortest must be positive")
    schema = StructType.fromDDL(RESULT)
    carry = [name for name in carry if name.lower() not in schema.names]
    passthrough_cols = [F.struct(*carry).alias("carried")] if carry else []
    blocks = store_blocks(select_id_and_text(docs, *passthrough_cols), block_bytes)
    levels = _WindowLevels(window_lengths(window, shortest), blocks.range_bits)

    all_counts = None
    for level in range(len(levels.lengths)):
        if all_counts is None:
            requests = blocks.map(
                lambda rows: levels.ask(rows, None, 0), COUNT_REQUEST_SCHEMA
            )
        else:
            requests = blocks.map_with(
                all_counts,
                lambda rows, counts: levels.ask(rows, counts, level),
                COUNT_REQUEST_SCHEMA,
            )
        level_counts, has_repeats = count_hashes(requests)
        level_counts = level_counts.withColumn("level", F.lit(level))
        all_counts = (
            level_counts if all_counts is None else all_counts.unionByName(level_counts)
        )
        if not has_repeats:
            break

    passthrough_fields = [blocks.rows.schema["carried"]] if carry else []
    result = blocks.map_with(
        all_counts,
        lambda rows, counts: levels.cut(rows, counts),
        StructType([*schema, *passthrough_fields]),
    )
    return result.select(*schema.names, *(["carried.*"] if carry else []))


def window_lengths(window: int, shortest: int) -> list[int]:
    """Return each level's window length: twice the previous, minus one if the halves overlap."""
    lengths = [window]
    while lengths[0] > 1 and (half := (lengths[0] + 1) // 2) >= shortest:
        lengths.insert(0, half)
    return lengths


@dataclass(frozen=True)
class _WindowLevels:
    """Stateless per-block logic for each level. Recomputes candidates from earlier hash counts."""

    lengths: list[int]
    range_bits: int

    def ask(self, rows: pa.Table, answers: pa.Table | None, level: int) -> pa.Table:
        _, block_hashes = self._candidates(
            WordSpans(TextBuffer(rows["text"])), answers, level
        )
        return block_hashes.questions(rows)

    def cut(self, rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = TextBuffer(rows["text"])
        words = WordSpans(texts)
        last_level = len(self.lengths) - 1
        starts, block_hashes = self._candidates(words, answers, last_level)
        starts = starts[
            block_hashes.tallies(answers.filter(pc.field("level") == last_level)) > 1
        ]

        # Leave a one-position gap between texts so that spans do not merge across them.
        text_indices = counts_to_group_ids(words.counts)
        padded_starts = starts + text_indices[starts]
        first, end = merge_spans(
            padded_starts, padded_starts + self.lengths[last_level]
        )
        row = (
            np.searchsorted(words.first + np.arange(len(rows) + 1), first, "right") - 1
        )
        first, end = first - row, end - row

        next_word = np.append(words.starts, len(texts.raw))[end]
        deduplicated = texts.without(
            words.starts[first], np.minimum(next_word, texts.offsets[row + 1] - 1)
        )
        result = {
            "doc_id": rows["doc_id"],
            "text": pa.array(deduplicated, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(row, end - first, len(rows)).astype(np.int64),
            "spans": build_struct_lists(
                row,
                len(rows),
                start=first - words.first[row],
                end=end - words.first[row],
            ),
        }
        if "carried" in rows.column_names:
            result["carried"] = rows["carried"]
        return pa.table(result)

    def _candidates(
        self, words: WordSpans, answers: pa.Table | None, level: int
    ) -> tuple[np.ndarray, BlockHashes]:
        """Return the start positions and hashes of the candidate windows at `level`."""
        window_hashes, size = words.hashes(), 1
        words_remaining = np.repeat(words.first[1:], words.counts) - np.arange(
            len(window_hashes)
        )
        starts = np.arange(len(window_hashes))
        is_repeat = np.ones(len(window_hashes), bool)
        for current_level, length in enumerate(self.lengths[: level + 1]):
            starts = starts[words_remaining[starts] >= length]
            starts = starts[is_repeat[starts + length - size]]
            half = max(size, (length + 1) // 2)
            half_hashes = extend_window_hashes(window_hashes, size, half)
            window_hashes = extend_window_hashes(half_hashes, half, length)
            size = length
            checksums = None
            if length == self.lengths[-1]:
                checksums = (
                    mix(half_hashes[starts]) + half_hashes[starts + length - half]
                )
            block_hashes = BlockHashes(
                window_hashes[starts], self.range_bits, checksums
            )
            if current_level < level:
                starts = starts[
                    block_hashes.tallies(
                        answers.filter(pc.field("level") == current_level)
                    )
                    > 1
                ]
                is_repeat[:] = False
                is_repeat[starts] = True
        return starts, block_hashes
