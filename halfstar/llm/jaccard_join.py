"""Exact Jaccard similarity join of documents' shingle sets, using metric-space partitioning.

The join splits regions around pivots (`halfstar.llm.regions`). Pivots cannot separate unrelated
texts, which are all at distance 1 from each other, so the initial regions are derived from
corpus-wide shingle counts instead. Two similar sets must share one of the rarest shingles of each
(prefix filtering). Sets connected by such shingles start in the same region, so no matching pair
crosses regions. Small groups are pooled into load-balanced regions, which the pivots then split.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm import regions
from halfstar.llm.arrays import counts_to_offsets
from halfstar.llm.blocks import (
    BLOCK_BYTES,
    COUNT_REQUEST_SCHEMA,
    BlockHashes,
    BlockedCorpus,
    count_hashes,
    store_blocks,
)
from halfstar.llm.components import connected_components
from halfstar.llm.signatures import prefix_filter_shingles
from halfstar.llm.tables import select_id_and_text
from halfstar.llm.text import distinct_hashes_per_text, lowercase_shingles
from halfstar.llm.voronoi import meets_jaccard_threshold
from halfstar.operators.skew import attach
from halfstar.sources.scratch import materialize, materialize_with_metrics

# Small groups are pooled into regions of about this fraction of a task's maximum load.
POOL_FRACTION = 1 / 16

# `fingerprint` and `shared` are null for a document that cannot match any other.
SHINGLE_SETS_SCHEMA = (
    "doc_id long, n_shingles long, commonness double, fingerprint string, shared binary"
)


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_load: int = regions.MAX_LOAD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each document is represented
    by the 64-bit hashes of its distinct shingles; a text shorter than `shingle_words` forms a
    single shingle. `max_load` is the number of shingles that a task joins at a time.

    Returns one row per input row: `doc_id`, `n_shingles`, and `component_id`, the smallest id in
    the component. Other columns are ignored, and texts are never truncated. Null or blank texts
    match nothing. Rows with a null id also match nothing and get a null component. Rows with the
    same id are treated as one node. Empty input returns an empty result.
    """
    join = _Join.prepare(docs, threshold, shingle_words, max_load, block_bytes)
    edges = regions.find_spanning_edges(
        join.first_regions(max_load), join.threshold, max_load
    )
    components = connected_components(edges.union(join.copies()))
    labelled = join.sets.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "nvl(component, doc_id) AS component_id"
    )


def jaccard_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_load: int = regions.MAX_LOAD,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents with a duplicate set.

    Each set is represented by its smallest document id. The first DataFrame has `left_id`,
    `right_id` and `similarity`; the second maps each duplicate `doc_id` to its `representative`.
    Shingling and edge cases are as in `jaccard_components`, which is much cheaper on large groups
    of near-duplicates.
    """
    join = _Join.prepare(docs, threshold, shingle_words, max_load, block_bytes)
    return (
        regions.find_similar_pairs(
            join.first_regions(max_load), join.threshold, max_load
        ),
        join.copies(),
    )


@dataclass(frozen=True)
class _Join:
    """Materialized join inputs: all rows' shingle `sets`, and the `distinct` candidate sets."""

    threshold: Fraction
    sets: DataFrame
    distinct: DataFrame

    @staticmethod
    def prepare(
        docs: DataFrame,
        threshold: float,
        shingle_words: int,
        max_load: int,
        block_bytes: int,
    ) -> "_Join":
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and shingle_words be positive"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        blocks = store_blocks(select_id_and_text(docs), block_bytes)
        shingle_sets = _build_shingle_sets(blocks, exact_threshold, shingle_words)
        blocks.discard()
        distinct_sets = (
            shingle_sets.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("representative"),
                F.first(regions.weight(max_load)).alias("weight"),
                F.first(prefix_filter_shingles(exact_threshold)).alias("rarest"),
            )
        )
        return _Join(exact_threshold, shingle_sets, materialize(distinct_sets))

    def copies(self) -> DataFrame:
        fingerprints = self.sets.select("doc_id", "fingerprint").filter(
            "fingerprint IS NOT NULL"
        )
        with_representative = attach(
            fingerprints,
            fingerprint=self.distinct.select("fingerprint", "representative"),
        )
        return with_representative.filter("doc_id != representative").select(
            "doc_id", "representative"
        )

    def first_regions(self, max_load: int) -> DataFrame:
        postings = self.distinct.selectExpr(
            "representative AS doc_id", "explode(rarest) AS shingle"
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("doc_id").alias("leader"), F.count("*").alias("n_holders")
        )
        edges = attach(postings, "inner", shingle=shingle_stats.filter("n_holders > 1"))
        components = connected_components(edges.select("doc_id", "leader"))
        assignments = materialize(
            self.distinct.join(
                components, F.col("representative") == F.col("node"), "left"
            )
            .withColumn("region", F.coalesce("component", "representative"))
            .selectExpr("region", "fingerprint", "representative AS doc_id", "weight")
        )
        loads = assignments.groupBy("region").agg(
            F.sum("weight").alias("load"), F.count("*").alias("n_sets")
        )
        pool_load = max_load * POOL_FRACTION
        loads, metrics = materialize_with_metrics(
            loads.filter("n_sets > 1"),
            pooled=f"nvl(sum(if(load <= {pool_load}, load, 0)), 0)",
        )
        pool_expr = f"xxhash64('pool', pmod(xxhash64(region), {int(metrics['pooled'] / pool_load) + 1}))"
        set_contents = self.sets.select(
            "fingerprint", "n_shingles", "commonness", "shared"
        )
        return (
            attach(assignments, "inner", region=loads)
            .join(set_contents.dropDuplicates(["fingerprint"]), "fingerprint")
            .withColumn(
                "region", F.expr(f"if(load <= {pool_load}, {pool_expr}, region)")
            )
            .withColumn("resident", F.lit(True))
            .select("region", *regions.MEMBER, "weight", "load")
        )


def _build_shingle_sets(
    blocks: BlockedCorpus, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Materialize a `SHINGLE_SETS_SCHEMA` table with one row per input row."""
    range_bits = blocks.range_bits

    def build_count_requests(rows: pa.Table) -> pa.Table:
        hashes, _ = distinct_hashes_per_text(
            *lowercase_shingles(rows["text"], shingle_words)
        )
        return BlockHashes(hashes, range_bits).questions(rows)

    def summarize_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, sizes = distinct_hashes_per_text(
            *lowercase_shingles(rows["text"], shingle_words)
        )
        counts = BlockHashes(hashes, range_bits).tallies(responses)
        return _summarize_shingle_sets(rows["doc_id"], hashes, sizes, counts, threshold)

    responses, _ = count_hashes(blocks.map(build_count_requests, COUNT_REQUEST_SCHEMA))
    return materialize(blocks.map_with(responses, summarize_block, SHINGLE_SETS_SCHEMA))


def _summarize_shingle_sets(
    ids: pa.ChunkedArray,
    hashes: np.ndarray,
    sizes: np.ndarray,
    counts: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    offsets = counts_to_offsets(sizes)
    n_shared = np.diff(counts_to_offsets(counts > 1)[offsets])
    is_candidate = (
        (sizes > 0)
        & meets_jaccard_threshold(n_shared, sizes, threshold)
        & ids.is_valid().to_numpy()
    )
    fingerprints = [None] * len(sizes)
    shared_hashes = [None] * len(sizes)
    for row in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[row], offsets[row + 1])
        hashes_by_frequency = hashes[doc_slice][
            np.argsort(counts[doc_slice], kind="stable")
        ]
        fingerprints[row] = xxhash.xxh3_128_hexdigest(hashes[doc_slice])
        shared_hashes[row] = hashes_by_frequency[-n_shared[row] :].tobytes()
    return pa.table(
        {
            "doc_id": ids,
            "n_shingles": sizes,
            "commonness": np.diff(counts_to_offsets(counts)[offsets])
            / np.maximum(sizes, 1),
            "fingerprint": pa.array(fingerprints, pa.string()),
            "shared": pa.array(shared_hashes, pa.binary()),
        }
    )
