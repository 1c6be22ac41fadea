"""Benchmark contamination detection using size-partitioned MinHash and exact verification.

A short item in a long document has a Jaccard similarity near 0, so plain MinHash misses it. As in
LSH Ensemble (Zhu et al., 2016), sets are partitioned by size so that containment implies
similarity. Partition sizes are powers of two, and for each partition a document is split into
chunks of that many shingles. An item is a candidate if it shares a MinHash value with any chunk.

A chunk is less than twice the size of the item. If a fraction `t` of the item appears anywhere in
the document, even non-contiguously, each hash function matches with probability at least `t / 3`.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    HashSet,
    find,
    mix,
    counts_to_offsets,
    is_run_start,
    counts_to_group_ids,
    ranges,
    rebatch_by_text_bytes,
)
from halfstar.llm.bloom import bloom_prefilter
from halfstar.llm.sharing import share
from halfstar.llm.tables import select_id_and_text
from halfstar.llm.text import (
    TextBuffer,
    WordSpans,
    distinct_hashes_per_text,
    lowercase_shingles,
    shingles,
)
from halfstar.operators.skew import attach
from halfstar.sources.scratch import materialize

# Bytes of item text per broadcast index. Larger benchmarks need one corpus scan per index,
# and each index is released before the next is built.
INDEX_BYTES = 8 << 20

# Items with at most this many shingles are smaller than their signature, so are indexed by shingle.
SMALL_ITEM_THRESHOLD = 8

MATCHES_SCHEMA = (
    "doc_id long, item_id long, n_shared long, n_item_shingles long, containment double"
)


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_chance: float = 1e-9,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Find document-item pairs where the document has at least `threshold` of the item's shingles.

    `items` has `item_id` and `text`. Tokenization and shingling follow `jaccard_components`. Every
    pair is verified, and the false negative probability per pair is at most `miss_chance`.

    Returns `doc_id`, `item_id`, `n_shared`, `n_item_shingles` and `containment`. Other columns are
    ignored, and texts are never truncated. Null and blank texts match nothing, and an item shorter
    than one shingle matches wherever its words appear consecutively. Null ids are passed through.
    Items are deduplicated, while each duplicate document produces its own pairs. The result is
    empty if either input is empty.
    """
    if not (0 < threshold <= 1 and 0 < miss_chance < 1):
        raise ValueError("threshold must lie in (0, 1], and miss_chance in (0, 1)")
    n_hashes = math.ceil(math.log(miss_chance) / math.log(1 - threshold / 3))
    items = _distinct_items(items)
    total_bytes = (
        items.select(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    n_indexes = total_bytes // index_bytes + 1

    def search_shard(shard_id: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_indexes)) == shard_id
        )
        item_texts = shard_items.filter("text IS NOT NULL").toArrow()
        broadcast_indexes = share(
            docs.sparkSession, _build_item_indexes(item_texts, shingle_words, n_hashes)
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches):
                words = WordSpans(TextBuffer(batch["text"]), lower=True)
                hashes = words.hashes()
                for index in broadcast_indexes.value:
                    doc_shingles = shingles(hashes, words.counts, index.shingle_words)
                    yield from index.matches(batch["doc_id"], *doc_shingles, threshold)

        try:
            return materialize(
                select_id_and_text(docs).mapInArrow(search_batches, MATCHES_SCHEMA)
            )
        finally:
            broadcast_indexes.destroy()

    return reduce(DataFrame.union, map(search_shard, range(n_indexes)))


def find_residual_matches(
    docs: DataFrame, items: DataFrame, matches: DataFrame, shingle_words: int = 5
) -> DataFrame:
    """Recheck earlier `matches` against edited documents and return those that still overlap.

    Removing part of an item can drop containment below the threshold while still leaking test
    data. Returns `doc_id`, `item_id` and `n_shared` where a text still contains any item shingle.
    Null document ids cannot be joined. Other edge cases are handled as in `find_benchmark_items`.
    """

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_columns = (
                batch[name].cast("binary").to_pylist() for name in ("item_text", "text")
            )
            counts = [
                _count_shared_shingles(*pair, shingle_words)
                for pair in zip(*text_columns)
            ]
            yield batch.select(["doc_id", "item_id"]).append_column(
                "n_shared", pa.array(counts)
            )

    item_key = F.expr("nvl(string(item_id), '') AS item")
    item_texts = materialize(
        _distinct_items(items).select(item_key, F.col("text").alias("item_text"))
    )
    candidates = materialize(
        attach(
            matches.select("doc_id", "item_id", item_key).distinct(), item=item_texts
        )
    )
    pairs = attach(
        bloom_prefilter(select_id_and_text(docs), candidates, "doc_id"),
        "inner",
        doc_id=candidates,
    )
    overlap_counts = pairs.mapInArrow(
        count_shared, "doc_id long, item_id long, n_shared long"
    )
    return overlap_counts.filter("n_shared > 0")


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `contaminated`, `n_items` matched and the maximum `containment` per row of `docs`.

    Rows with the same id share their matches. The join is null-safe, so this includes null ids.
    """
    match_stats = matches.groupBy(F.col("doc_id").alias("matched_id")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("containment").alias("best"),
    )
    return (
        docs.select("doc_id")
        .join(match_stats, F.col("doc_id").eqNullSafe(F.col("matched_id")), "left")
        .selectExpr(
            "doc_id",
            "best IS NOT NULL AS contaminated",
            "nvl(n_items, 0) AS n_items",
            "nvl(best, 0) AS containment",
        )
    )


def _distinct_items(items: DataFrame) -> DataFrame:
    return items.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()


def _count_shared_shingles(
    item_text: bytes | None, doc_text: bytes | None, shingle_words: int
) -> int:
    words = WordSpans(TextBuffer([item_text, doc_text]), lower=True)
    shingle_size = int(np.clip(words.counts[0], 1, shingle_words))
    hashes, counts = shingles(words.hashes(), words.counts, shingle_size)
    return len(np.intersect1d(*np.split(hashes, counts[:1])))


def _build_item_indexes(
    items: pa.Table, shingle_words: int, n_hashes: int
) -> list["ItemIndex"]:
    """Build one index for items of at least `shingle_words` words, and one per shorter length."""
    shingle_sizes = np.minimum(
        WordSpans(TextBuffer(items["text"])).counts, shingle_words
    )
    distinct_sizes = np.unique(shingle_sizes[shingle_sizes > 0]).tolist()
    return [
        ItemIndex(items.filter(shingle_sizes == size), size, n_hashes)
        for size in distinct_sizes
    ]


class ItemIndex:
    """Inverted index from MinHash keys to a bounded set of items, stored with their shingles."""

    def __init__(self, items: pa.Table, shingle_words: int, n_hashes: int):
        self.ids = items["item_id"].combine_chunks()
        self.shingle_words = shingle_words
        self.multipliers = (
            mix(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        self.shingles, self.sizes = distinct_hashes_per_text(
            *lowercase_shingles(items["text"], shingle_words)
        )
        self.offsets = counts_to_offsets(self.sizes)

        chunk_sizes = np.where(
            self.sizes > SMALL_ITEM_THRESHOLD, 1 << np.frexp(self.sizes - 1)[1], 1
        )
        self.partitions = {}
        for chunk_size in np.unique(chunk_sizes[self.sizes > 0]).tolist():
            item_indices = np.flatnonzero(chunk_sizes == chunk_size)
            item_shingles = self.shingles[
                ranges(self.offsets[item_indices], self.sizes[item_indices])
            ]
            ((keys, text_indices),) = self._signatures(
                item_shingles, self.sizes[item_indices], [chunk_size]
            )
            order = np.argsort(keys, axis=None)
            starts = np.flatnonzero(is_run_start(keys.ravel()[order]))
            self.partitions[chunk_size] = (
                HashSet(keys.ravel()[order[starts]]),
                np.append(starts, len(order)),
                item_indices[text_indices[order // keys.shape[1]]].astype(np.int32),
            )

    def matches(
        self,
        doc_ids: pa.Array,
        hashes: np.ndarray,
        counts: np.ndarray,
        threshold: float,
    ) -> Iterator[pa.RecordBatch]:
        """Yield verified matches (`MATCHES_SCHEMA`) given the `shingles` of a document batch."""
        offsets, verified = counts_to_offsets(counts), []
        for row, item_indices in self._candidates(hashes, counts):
            sizes = self.sizes[item_indices]
            doc_shingles = np.sort(hashes[offsets[row] : offsets[row + 1]])
            matched, _ = find(
                doc_shingles, self.shingles[ranges(self.offsets[item_indices], sizes)]
            )
            n_shared = np.bincount(
                counts_to_group_ids(sizes)[matched], minlength=len(item_indices)
            )
            pairs = np.stack(
                [np.full(len(item_indices), row), item_indices, n_shared, sizes]
            )
            verified.append(pairs[:, n_shared / sizes >= threshold])
        if verified:
            rows, item_indices, n_shared, sizes = np.ascontiguousarray(
                np.hstack(verified)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(rows),
                    "item_id": self.ids.take(item_indices),
                    "n_shared": n_shared,
                    "n_item_shingles": sizes,
                    "containment": n_shared / sizes,
                }
            )

    def _candidates(self, hashes: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        """Yield (row, candidate item indices) for each text that shares a key with any item."""
        hits = {}
        signatures = self._signatures(hashes, counts, list(self.partitions))
        for (key_set, offsets, postings), (keys, text_indices) in zip(
            self.partitions.values(), signatures
        ):
            matched, key_indices = key_set.find(keys.ravel())
            rows = text_indices[matched // keys.shape[1]]
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(rows)), len(rows)]
            ):
                hits.setdefault(rows[start], []).append(
                    (offsets, postings, key_indices[start:end])
                )
        for row, lookups in hits.items():
            is_candidate = np.zeros(len(self.sizes), bool)
            for offsets, postings, key_indices in lookups:
                key_indices = np.unique(key_indices)
                n_postings = offsets[key_indices + 1] - offsets[key_indices]
                is_candidate[postings[ranges(offsets[key_indices], n_postings)]] = True
            yield row, np.flatnonzero(is_candidate)

    def _signatures(
        self, hashes: np.ndarray, counts: np.ndarray, chunk_sizes: list[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each chunk size (ascending), yield every chunk's row of keys and its text index."""
        min_hashes, current_size = None, 1
        hash_prefixes = np.arange(len(self.multipliers), dtype=np.uint64) << 32
        for chunk_size in chunk_sizes:
            if chunk_size == 1:
                yield hashes[:, None], counts_to_group_ids(counts)
                continue
            if min_hashes is None:
                current_size = 2 * SMALL_ITEM_THRESHOLD
                positions, counts = _chunk_positions(counts, current_size)
                values = hashes.astype(np.uint32)[positions]
                min_hashes = np.array(
                    [
                        (values * multiplier).min(axis=0)
                        for multiplier in self.multipliers
                    ]
                ).T.copy()
            while current_size < chunk_size:
                (left, right), counts = _chunk_positions(counts, 2)
                min_hashes = np.minimum(min_hashes[left], min_hashes[right])
                current_size = 2 * current_size
            yield min_hashes | hash_prefixes, counts_to_group_ids(counts)


def _chunk_positions(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return element positions (one column of `size` per chunk) and the chunk count per text.

    A text's final chunk is padded by repeating its last position.
    """
    n_chunks = -(-counts // size)
    offsets = counts_to_offsets(counts)
    text_indices = counts_to_group_ids(n_chunks)
    positions = (
        offsets[text_indices] + ranges(0, n_chunks) * size + np.arange(size)[:, None]
    )
    return np.minimum(positions, offsets[text_indices + 1] - 1), n_chunks
