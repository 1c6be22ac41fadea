"""Pack batches of rows into compressed columnar payloads to reduce shuffle size.

A shuffle serializes narrow rows of ids and ratings one by one, at about twice their columnar size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

# Approximate number of rows a task buffers at a time, and rows per batch returned to Spark.
CHUNK_ROWS = 1_000_000
BATCH_ROWS = 50_000


def sealed(rows: pa.Table) -> bytes:
    """Serialize the rows as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def sealed_tightly(rows: pa.Table) -> bytes:
    """Serialize numeric and numeric-list columns as Parquet: smaller than IPC, but slower to read.

    Integer columns use delta encoding if they are sorted, and byte stream split otherwise.
    """
    encodings = {}
    for field, column in zip(rows.schema, rows.columns):
        if pa.types.is_integer(field.type) and (np.diff(column.to_numpy()) >= 0).all():
            encodings[field.name] = "DELTA_BINARY_PACKED"
        elif pa.types.is_integer(field.type) or pa.types.is_float32(field.type):
            encodings[field.name] = "BYTE_STREAM_SPLIT"
        elif field.type in (pa.list_(pa.int64()), pa.list_(pa.float32())):
            encodings[f"{field.name}.list.element"] = "BYTE_STREAM_SPLIT"
    sink = pa.BufferOutputStream()
    options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(rows, sink, compression="zstd", column_encoding=encodings, **options)
    return sink.getvalue().to_pybytes()


def deserialize_batches(payloads: pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    """Yield the record batches in a column of Arrow IPC or Parquet payloads, skipping nulls."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for payload in payloads.drop_null():
        data = payload.as_py()
        if data.startswith(b"PAR1"):
            table = pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)
            yield from table.combine_chunks().to_batches()
        else:
            yield from pa.ipc.open_stream(data, options=options)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine the batches into non-empty tables of about `CHUNK_ROWS` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def serialize_by_partition(
    rows: DataFrame,
    partition_id: Column,
    columns: Iterable[str],
    payload_col: str,
    sort_col: str | None = None,
) -> DataFrame:
    """Pack `columns` into binary payloads by target partition, returning `part` and `payload_col`.

    If `sort_col` is given, each payload is sorted by it and written as Parquet instead of IPC.
    """
    sort_keys = [(key, "ascending") for key in ("_part", sort_col) if key]
    serialize = sealed_tightly if sort_col else sealed

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sorted_chunk = chunk.sort_by(sort_keys)
            partition_ids, sizes = np.unique_counts(sorted_chunk["_part"].to_numpy())
            data, offsets = sorted_chunk.drop_columns("_part"), sizes.cumsum() - sizes
            payloads = [
                serialize(data.slice(*slice_args)) for slice_args in zip(offsets, sizes)
            ]
            yield pa.record_batch(
                {"part": partition_ids, payload_col: pa.array(payloads, pa.binary())}
            )

    keyed_df = rows.select(*columns, partition_id.cast("int").alias("_part"))
    return keyed_df.mapInArrow(pack_batches, f"part int, {payload_col} binary")
