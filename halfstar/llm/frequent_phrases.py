"""Mine all frequent phrases in a corpus by sampling and verification (Toivonen, 1996).

Candidates are the phrases that are frequent in a sample at a lowered threshold. Their negative
border consists of the non-candidate n-grams whose two (n-1)-grams are both candidates. A full pass
counts the candidates and the border. If no border phrase is frequent, no phrase beyond it can be.
Otherwise the frequent border phrases (failures) become candidates and the new border is counted,
until there are no failures. Every missed phrase contains a failure from the first pass, so later
passes scan only the text segments that contain one.

The border is never materialized: tasks detect border phrases on the fly. Candidates are broadcast
as a size-bounded Bloom filter, whose false positives only add candidates. Phrases are counted by
95-bit fingerprint. Only frequent fingerprints are resolved to text, each from the smallest of three
nested corpus subsets that contains it, to avoid emitting common phrases repeatedly.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    mix,
    is_run_start,
    counts_to_group_ids,
    rebatch_by_text_bytes,
)
from halfstar.llm.bloom import FILTER_BYTES, BloomFilter
from halfstar.llm.sharing import share
from halfstar.llm.text import TextBuffer, WordSpans
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
    releasing_shuffles,
)

log = logging.getLogger(__name__)

# Characters that end a text segment. Phrases never span segments.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

# Lowercases ASCII letters, and maps delimiters to newlines and tabs to spaces.
NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", b"\n" * len(PHRASE_DELIMITERS) + b" "
).lower()

SAMPLE_FRACTION = 0.1

# The sample threshold is this many standard deviations below a frequent phrase's expected count.
SAFETY_FACTOR = 2

# Occurrences a task buffers before pre-aggregating and flushing them, and the bytes of input text
# per hash range.
MAX_BUFFERED_KEYS = 1 << 21
TEXT_BYTES_PER_RANGE = 4 << 20

TEXT_BYTES_EXPR = "nvl(sum(octet_length(text)), 0)"

# Two independent hashes identify a phrase. The lowest bit of the first flags border phrases.
FINGERPRINT_COLUMNS = ["key", "check"]
ENTRY_DTYPE = np.dtype([("key", "<i8"), ("check", "<i4"), ("count", "<u4")])


@dataclass(frozen=True)
class FrequentPhrases:
    """Phrase mining results and per-pass statistics.

    `counts` is a materialized DataFrame of `lang`, `phrase` (space-separated words), `n_words` and
    `count`. Each language also has an empty-phrase row with its total word count.
    `failures` is the number of frequent border phrases in each pass, so it always ends in 0.
    """

    counts: DataFrame
    failures: list[int]


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    sample_share: float = SAMPLE_FRACTION,
    filter_bytes: int = FILTER_BYTES,
) -> FrequentPhrases:
    """Find all phrases of up to `max_words` words that occur at least `min_count` times per `lang`.

    Each `text` is lowercased (ASCII only), split into segments at punctuation and line breaks, and
    tokenized on spaces and tabs. Overlapping occurrences are all counted. `sample_share` and
    `filter_bytes` affect only performance, never the result.

    A null language becomes `und`, and null or blank texts have no words. Duplicate rows are each
    counted, texts are never truncated, and other columns are ignored. Empty input returns no rows.
    """
    if min_count < 1 or max_words < 1 or not 0 <= sample_share <= 1:
        raise ValueError(
            "min_count and max_words must be positive, and sample_share in [0, 1]"
        )
    miner = _PhraseMiner(max_words, filter_bytes)
    texts = docs.selectExpr("nvl(string(lang), 'und') AS lang", "string(text) AS text")
    texts = texts.withColumn("seed", F.xxhash64("lang"))
    expected = min_count * sample_share
    sample_threshold = max(
        math.ceil(expected - SAFETY_FACTOR * math.sqrt(expected * (1 - sample_share))),
        1,
    )

    with releasing_shuffles(docs.sparkSession):
        observed_texts, observation = observe_metrics(texts, n_bytes=TEXT_BYTES_EXPR)
        sample, metrics = materialize_with_metrics(
            observed_texts.sample(sample_share, 0), size=TEXT_BYTES_EXPR
        )
        candidates = miner.count(sample, metrics["size"], None, sample_threshold)
        candidate_filter = miner.filter_of(candidates)
        frequent = pass_counts = miner.count(
            texts, observation.get["n_bytes"], candidate_filter, min_count
        )
        failures, segments = [], None
        while n_failures := pass_counts.filter("on_border").count():
            log.info("%d phrases on the border are frequent", n_failures)
            failures.append(n_failures)
            if segments is None:
                failure_filter = miner.filter_of(pass_counts.filter("on_border"))
                segments, metrics = materialize_with_metrics(
                    miner.pieces_with(texts, candidate_filter, failure_filter),
                    size=TEXT_BYTES_EXPR,
                )
            candidate_filter.destroy()
            candidate_filter = miner.filter_of(candidates.union(frequent))
            pass_counts = miner.count(
                segments, metrics["size"], candidate_filter, min_count
            )
            frequent = frequent.union(pass_counts)
        candidate_filter.destroy()
        # Take the max: later passes may recount a phrase over only the segments with a failure.
        fingerprint_counts = materialize(
            frequent.groupBy(FINGERPRINT_COLUMNS).agg(F.max("count").alias("count"))
        )
        counts = miner.spell(
            fingerprint_counts, [sample.sample(SAMPLE_FRACTION, 1), sample, texts]
        )
    return FrequentPhrases(counts, [*failures, 0])


@dataclass(frozen=True)
class _PhraseMiner:
    """Mining passes over a DataFrame of `lang`, `text` and `seed` (the hash of the language)."""

    max_words: int
    filter_bytes: int

    def filter_of(self, keys: DataFrame) -> Broadcast:
        return share(keys.sparkSession, BloomFilter.of(keys, self.filter_bytes))

    def count(
        self,
        texts: DataFrame,
        n_bytes: int,
        candidate_filter: Broadcast | None,
        min_count: int,
    ) -> DataFrame:
        """Count candidate and border phrases, and materialize those that reach `min_count`.

        Returns fingerprints with `count` and `on_border`. With no filter, all phrases are counted.
        """
        n_ranges = max(
            n_bytes // TEXT_BYTES_PER_RANGE,
            2 * get_shuffle_partitions(texts.sparkSession),
        )

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys, checks = [], []
            for batch in rebatch_by_text_bytes(batches):
                for level in _SegmentedWords(batch).levels(
                    self.max_words, candidate_filter and candidate_filter.value
                ):
                    on_border = ~level.is_proposed & (level.n_words < self.max_words)
                    keys.append(level.hashes >> 1 << 1 | on_border)
                    checks.append(level.checks)
                if sum(map(len, keys)) >= MAX_BUFFERED_KEYS:
                    yield from _pack_entries(_flush_occurrences(keys, checks), n_ranges)
            if keys:
                yield from _pack_entries(_flush_occurrences(keys, checks), n_ranges)

        def merge_counts(partial_counts: pa.Table) -> pa.Table:
            entries = _unpack_entries(partial_counts["entries"].to_pylist())
            # Prefilter by key: few reach the threshold, and only those need grouping by `check`.
            key_indices = np.unique_inverse(entries["key"]).inverse_indices
            entries = entries[
                np.bincount(key_indices, entries["count"])[key_indices] >= min_count
            ]
            table = pa.table({name: entries[name] for name in ENTRY_DTYPE.names})
            totals = table.group_by(FINGERPRINT_COLUMNS, use_threads=False).aggregate(
                [("count", "sum")]
            )
            counts = totals["count_sum"].cast(pa.int64())
            return totals.select(FINGERPRINT_COLUMNS).append_column("count", counts)

        return materialize(
            texts.mapInArrow(count_partition, "hash_range long, entries binary")
            .groupBy("hash_range")
            .applyInArrow(merge_counts, "key long, check int, count long")
            .filter(f"count >= {min_count}")
            .selectExpr(
                "key & -2 AS key", "check", "count", "(key & 1) = 1 AS on_border"
            )
        )

    def pieces_with(
        self, texts: DataFrame, candidate_filter: Broadcast, failure_filter: Broadcast
    ) -> DataFrame:
        """Return the segments that contain a frequent border phrase, one per row."""

        def extract_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches):
                segments, hits = _SegmentedWords(batch), []
                for level in segments.levels(
                    self.max_words - 1, candidate_filter.value
                ):
                    border = np.flatnonzero(~level.is_proposed)
                    hits.append(
                        level.starts[
                            border[failure_filter.value.holds(level.hashes[border])]
                        ]
                    )
                rows, segment_texts = segments.around(np.concatenate(hits))
                yield batch.select(["lang", "seed"]).take(rows).append_column(
                    "text", segment_texts
                )

        return texts.mapInArrow(extract_segments, "lang string, seed long, text binary")

    def spell(
        self, fingerprint_counts: DataFrame, sources: Sequence[DataFrame]
    ) -> DataFrame:
        """Resolve fingerprints to phrase text and materialize the `counts` table.

        The last source must be the full corpus.
        """
        frequent_filter = self.filter_of(fingerprint_counts)
        unresolved = fingerprint_counts
        resolved = []
        for texts in sources:
            unresolved_filter = (
                self.filter_of(unresolved) if resolved else frequent_filter
            )
            phrase_lookup = self._sightings(texts, frequent_filter, unresolved_filter)
            joined = materialize(
                unresolved.join(phrase_lookup, FINGERPRINT_COLUMNS, "full")
            )
            resolved.append(joined.dropna(subset=["phrase", "count"]))
            unresolved = joined.filter("phrase IS NULL").select(
                fingerprint_counts.columns
            )
        word_totals = joined.filter("n_words = 0").withColumn("count", F.col("size"))
        counts = reduce(DataFrame.union, resolved, word_totals)
        return materialize(counts.select("lang", "phrase", "n_words", "count"))

    def _sightings(
        self, texts: DataFrame, frequent_filter: Broadcast, unresolved_filter: Broadcast
    ) -> DataFrame:
        """Return unresolved phrases with their fingerprints, and word counts (`size`) by language."""

        def extract_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches, 4 << 20):
                segments = _SegmentedWords(batch)
                _, first_rows, lang_indices, _ = np.unique_all(segments.seeds)
                word_totals = np.bincount(lang_indices, segments.words.counts)
                yield _build_occurrence_batch(
                    batch["lang"].take(first_rows),
                    pa.repeat(b"", len(first_rows)),
                    size=word_totals,
                )
                for level in segments.levels(self.max_words, frequent_filter.value):
                    hits = np.flatnonzero(level.is_proposed)
                    hits = hits[unresolved_filter.value.holds(level.hashes[hits])]
                    hits = hits[np.argsort(level.hashes[hits])]
                    hits = hits[is_run_start(level.hashes[hits], level.checks[hits])]
                    yield _build_occurrence_batch(
                        batch["lang"].take(segments.rows[level.starts[hits]]),
                        segments.spelled(level.starts[hits], level.n_words),
                        n_words=level.n_words,
                        key=level.hashes[hits] >> 1 << 1,
                        check=level.checks[hits],
                    )

        schema = (
            "lang string, bytes binary, n_words int, key long, check int, size long"
        )
        return (
            texts.mapInArrow(extract_phrases, schema)
            .groupBy(
                *FINGERPRINT_COLUMNS,
                "lang",
                F.expr("string(bytes) AS phrase"),
                "n_words",
            )
            .agg(F.sum("size").alias("size"))
        )


@dataclass(frozen=True)
class _NgramLevel:
    """Occurrences of candidate and border phrases of one length, ordered by starting word index."""

    n_words: int
    starts: np.ndarray
    hashes: np.ndarray
    checks: np.ndarray
    is_proposed: np.ndarray


class _SegmentedWords:
    """A tokenized batch of texts, with the row index and segment id of each word."""

    def __init__(self, batch: pa.RecordBatch):
        texts = TextBuffer(batch["text"])
        texts.raw = texts.raw.translate(NORMALIZATION_TABLE)
        self.words = WordSpans(texts)
        self.seeds = batch["seed"].to_numpy().view(np.uint64)
        self.rows = counts_to_group_ids(self.words.counts)
        self.breaks = np.flatnonzero(np.frombuffer(texts.raw, np.uint8) == ord("\n"))
        self.numbers = counts_to_group_ids(
            np.diff(self.words.starts.searchsorted(self.breaks), prepend=0)
        )

    def levels(
        self, max_words: int, candidate_filter: BloomFilter | None
    ) -> Iterator[_NgramLevel]:
        """Yield, for each length n, the n-grams whose two (n-1)-grams are both candidates."""
        word_hashes = self.words.hashes()
        seeds = self.seeds[self.rows]
        starts = np.arange(len(word_hashes))
        hashes = mix(word_hashes + seeds)
        checks = word_checks = (
            (word_hashes ^ seeds) * 0x9E3779B97F4A7C15 >> 32
        ).astype(np.uint32)
        same_segment = np.diff(self.numbers) == 0
        for n_words in range(1, max_words + 1):
            is_candidate = (
                candidate_filter.holds(hashes)
                if candidate_filter
                else np.ones(len(starts), bool)
            )
            yield _NgramLevel(n_words, starts, hashes, checks, is_candidate)
            is_adjacent = (np.diff(starts) == 1) & same_segment[starts[:-1]]
            left = np.flatnonzero(is_candidate[:-1] & is_candidate[1:] & is_adjacent)
            starts = starts[left]
            hashes = mix(hashes[left] * 0x9E3779B97F4A7C15 + hashes[left + 1])
            checks = checks[left] * 0x9E3779B1 + word_checks[starts + n_words]

    def around(self, word_indices: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the row index and text of each segment that contains any of the given words."""
        segment_ids, first_indices = np.unique(
            self.numbers[word_indices], return_index=True
        )
        bounds = zip(
            np.append(0, self.breaks)[segment_ids].tolist(),
            self.breaks[segment_ids].tolist(),
        )
        segments = [self.words.raw[start:end] for start, end in bounds]
        return self.rows[word_indices[first_indices]], pa.array(segments, pa.binary())

    def spelled(self, starts: np.ndarray, n_words: int) -> pa.Array:
        """Return the space-separated text of the phrases that start at the given word indices."""
        offsets = np.append(
            0, np.column_stack([self.words.starts, self.words.ends])
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.words.raw)]
        gaps_and_words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        words = (gaps_and_words.take(2 * (starts + i) + 1) for i in range(n_words))
        return pc.binary_join_element_wise(*words, b" ")


def _build_occurrence_batch(
    langs: pa.Array, phrases: pa.Array, **values: np.ndarray | int
) -> pa.RecordBatch:
    """Build a record batch for `_PhraseMiner._sightings`. Omitted numeric columns default to 0."""
    dtypes = {"n_words": np.int32, "key": np.int64, "check": np.int32, "size": np.int64}
    columns = {
        name: np.full(len(langs), values.get(name, 0), dtypes[name]) for name in dtypes
    }
    return pa.record_batch({"lang": langs, "bytes": phrases, **columns})


def _flush_occurrences(keys: list[np.ndarray], checks: list[np.ndarray]) -> np.ndarray:
    """Drain both buffers, sort by key and run-length encode into an `ENTRY_DTYPE` array."""
    columns = [np.concatenate(keys), np.concatenate(checks)]
    keys.clear()
    checks.clear()
    columns[1] = columns[1][columns[0].argsort()]
    columns[0].sort()
    starts = np.flatnonzero(is_run_start(*columns))
    entries = np.empty(len(starts), ENTRY_DTYPE)
    entries["key"], entries["check"] = (column[starts] for column in columns)
    entries["count"] = np.diff(starts, append=len(columns[0]))
    return entries


def _pack_entries(entries: np.ndarray, n_ranges: int) -> Iterator[pa.RecordBatch]:
    """Serialize entries by hash range, byte-transposed (all first bytes, then all second, etc.).

    The high bytes of sorted keys and small counts then form runs, which compress well.
    """
    for chunk in np.array_split(entries, 8):
        hash_ranges = ((chunk["key"].view(np.uint64) >> 32) * n_ranges >> 32).view(
            np.int64
        )
        starts = np.flatnonzero(is_run_start(hash_ranges))
        byte_planes = chunk.view(np.uint8).reshape(-1, ENTRY_DTYPE.itemsize).T
        packed = [
            byte_planes[:, start:end].tobytes()
            for start, end in pairwise([*starts, len(chunk)])
        ]
        columns = [hash_ranges[starts], pa.array(packed, pa.binary())]
        yield pa.record_batch(columns, ["hash_range", "entries"])


def _unpack_entries(packed: Sequence[bytes]) -> np.ndarray:
    byte_planes = [
        np.frombuffer(chunk, np.uint8).reshape(ENTRY_DTYPE.itemsize, -1)
        for chunk in packed
    ]
    return np.hstack(byte_planes).T.copy().view(ENTRY_DTYPE).ravel()
