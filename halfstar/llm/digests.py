"""Checksums of id lists that may not fit in memory."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.running import with_running_totals

IDS_PER_CHUNK = 4096


def id_list_digests(
    df: DataFrame, key_col: str, id_col: str, chunk_ids: int = IDS_PER_CHUNK
) -> DataFrame:
    """Compute the hex `sha256` of each string key's ascending, comma-separated decimal ids.

    The lists are sorted and serialized in chunks across the cluster. SHA-256 is sequential, so each
    key's chunks are then streamed through a single hasher, with at most one batch in memory.
    """
    numbered = with_running_totals(
        df.select(key_col, id_col), [id_col], [key_col], place=F.lit(1)
    )
    chunks = numbered.groupBy(
        key_col, F.expr(f"(place - 1) div {chunk_ids} AS chunk")
    ).agg(F.expr(f"array_join(sort_array(collect_list({id_col})), ',') AS listed"))

    def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, group in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256()
            for _, chunk_index, text in group:
                digest.update((f",{text}" if chunk_index else text).encode())
            yield {key_col: key, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = hash_lists(batches)
        while batch := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(batch)

    sorted_chunks = chunks.repartition(key_col).sortWithinPartitions(key_col, "chunk")
    return sorted_chunks.mapInArrow(hash_partition, f"{key_col} string, sha256 string")
