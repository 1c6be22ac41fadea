"""A size-bounded Bloom filter over 64-bit hashes, built with Spark and probed with NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.sharing import share

FILTER_BYTES = 32 << 20
KEYS_PER_WORD = 4

# A key's upper 32 bits select a word; the six bits at each of these offsets select a bit in it.
BIT_SHIFTS = (8, 14, 20)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with about 1% false positives, or more once it reaches its size limit."""

    words: np.ndarray

    @staticmethod
    def of(keys_df: DataFrame, max_bytes: int = FILTER_BYTES) -> "BloomFilter":
        """Build a filter from a materialized table's `key` column, collecting only the filter."""
        n_words = max(min(keys_df.count() // KEYS_PER_WORD + 1024, max_bytes // 8), 1)
        word = f"int(shiftrightunsigned(key, 32) * {n_words} >> 32) AS word"
        bits = " | ".join(
            f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in BIT_SHIFTS
        )
        word_bits = (
            keys_df.groupBy(F.expr(word))
            .agg(F.expr(f"bit_or({bits}) AS bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
        return BloomFilter(words.view(np.uint64))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Test unsigned hashes, ignoring the lowest byte. False means definitely not present."""
        words = self.words[((hashes >> 32) * len(self.words) >> 32).view(np.int64)]
        might_contain = np.ones(len(hashes), np.uint64)
        for shift in BIT_SHIFTS:
            might_contain &= words >> (hashes >> shift & 63)
        return might_contain.astype(bool)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose `column` occurs in the materialized `keys_df`, plus some false positives.

    `df` is not shuffled, so a subsequent join only shuffles the rows that pass the filter.
    """
    key = F.xxhash64(column).alias("key")
    shared_filter = share(df.sparkSession, BloomFilter.of(keys_df.select(key)))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_candidate = shared_filter.value.holds(
                batch[0].to_numpy().view(np.uint64)
            )
            yield batch.remove_column(0).filter(is_candidate)

    return df.select(key.alias("_key"), "*").mapInArrow(filter_batches, df.schema)
