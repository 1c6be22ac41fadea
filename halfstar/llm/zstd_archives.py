"""Read and write Zstandard archives: a dictionary in a skippable frame, then one frame per record.

The layout follows the IIPC's "Zstandard Compression for WARC Files". I/O goes through Spark, so
archives can be stored on any file system it supports and failed tasks leave no partial output.

Spark cannot split binary files, so tasks open large archives directly. A first pass scans the
headers to split each archive into frame-aligned byte ranges, which are then decoded in parallel.
"""

import struct
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import chain, repeat
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.sources.files import resolve_hadoop_path, matches_descending
from halfstar.sources.scratch import materialize

# Magic numbers for data frames, the dictionary frame and skippable frames, in on-disk byte order.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
SKIPPABLE_FRAME_MAGICS = tuple(
    bytes([first_byte]) + b"\x2a\x4d\x18" for first_byte in range(0x50, 0x60)
)

ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
RANGE_BYTES = 64 << 20
WINDOW_BYTES = 4 << 20
SEARCH_BYTES = 64 << 10

# Maps Spark URI schemes to PyArrow schemes for the file systems that tasks can open directly.
SEEKABLE_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}

# Frames that decompress to more than this are too large for a Spark row and are reported as errors.
MAX_RECORD_BYTES = 1 << 30

RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record": pa.binary(),
        "error": pa.string(),
    }
)

# The fields of `RECORDS_SCHEMA` after `archive`: (offset, length, record, error).
Frame = tuple[int, int, bytes | None, str | None]


class FileBytes:
    """A buffered view of an open file that supports `bytes`-style slicing and searching."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._start = 0
        self._window = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, part: slice) -> bytes:
        start, end, _ = part.indices(self._size)
        if start < self._start or end > self._start + len(self._window):
            n_bytes = min(max(end - start, WINDOW_BYTES), self._size - start)
            self._start, self._window = start, self._file.read_at(n_bytes, start)
        return self._window[start - self._start : end - self._start]

    def startswith(self, magic: bytes | tuple[bytes, ...], start: int = 0) -> bool:
        """Return whether the bytes at `start` match `magic` (one magic number or any in a tuple)."""
        return self[start : start + len(FRAME_MAGIC)].startswith(magic)

    def find(self, magic: bytes, start: int) -> int:
        """Return the first offset of `magic` at or after `start`, or -1 if it is not found."""
        for offset in range(start, self._size, SEARCH_BYTES):
            if (
                index := self[offset : offset + SEARCH_BYTES + len(magic)].find(magic)
            ) >= 0:
                return offset + index
        return -1


FileContent = bytes | FileBytes


def write_archives(
    records: DataFrame, path: str, suffix: str, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write the binary `record` column to a new directory, in files of up to about `archive_bytes`.

    Each task trains a dictionary on its first records and stores it at the start of each file.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = (value.as_py() for batch in batches for value in batch["record"])
        for content in _build_archives(values, archive_bytes):
            yield pa.record_batch({"content": [content]})

    # The text writer preserves raw bytes but needs a line separator, so use an empty skippable frame.
    line_separator = (SKIPPABLE_FRAME_MAGICS[0] + bytes(4)).decode()
    archives_df = records.select("record").mapInArrow(
        compress_partition, "content binary"
    )
    writer = archives_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep=line_separator)
    for part_file in matches_descending(records.sparkSession, f"{path}/part-*.txt"):
        file_system, source_path = resolve_hadoop_path(records.sparkSession, part_file)
        _, target_path = resolve_hadoop_path(
            records.sparkSession, part_file.removesuffix(".txt") + suffix
        )
        if not file_system.rename(source_path, target_path):
            raise OSError(f"Could not give {part_file} its suffix")


def read_archives(
    spark: SparkSession, path: str, range_bytes: int | None = RANGE_BYTES
) -> DataFrame:
    """Return one row per frame with `archive`, `offset`, `length` and either `record` or `error`.

    Files larger than `range_bytes` are split into ranges and read in parallel, producing the same
    rows. If `range_bytes` is None or 0, or the scheme is not in `SEEKABLE_SCHEMES`, each task loads
    one whole compressed file at a time, so files must be smaller than 2 GB.
    """
    files_df = spark.read.format("binaryFile").load(path)
    schema = from_arrow_schema(RECORDS_SCHEMA)

    def read_whole_files(df: DataFrame) -> DataFrame:
        contents_df = df.select("path", "content")
        return contents_df.mapInArrow(
            lambda batches: _batch_frames(_decode_files(batches)), schema
        )

    if (
        not range_bytes
        or resolve_hadoop_path(spark, path)[0].getUri().getScheme()
        not in SEEKABLE_SCHEMES
    ):
        return read_whole_files(files_df)
    large_files_df = files_df.where(F.col("length") > range_bytes).select("path")
    if large_files_df.isEmpty():
        return read_whole_files(files_df)

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with _open_file(uri) as content:
                starts, stops = zip(*split_frame_ranges(content, range_bytes))
            yield pa.record_batch(
                {"path": [uri] * len(starts), "start": starts, "stop": stops}
            )

    ranges_df = materialize(
        large_files_df.mapInArrow(split_files, "path string, start long, stop long")
    )
    repartitioned_df = ranges_df.repartition(ranges_df.count())
    decoded_df = repartitioned_df.mapInArrow(
        lambda batches: _batch_frames(_decode_ranges(batches)), schema
    )
    return read_whole_files(files_df.where(F.col("length") <= range_bytes)).union(
        decoded_df
    )


def decode_frames(
    content: FileContent, start: int = 0, stop: int | None = None
) -> Iterator[Frame]:
    """Yield (offset, length, record, error) for each frame in a file or `split_frame_ranges` range.

    The dictionary may be compressed or absent, and other skippable frames are ignored. Corrupt
    data yields an error, and decoding resumes at the next frame.
    """
    decoder = _load_decoder_or_default(content)
    while start < (len(content) if stop is None else stop):
        try:
            end = _find_frame_end(content, start)
            if content.startswith(FRAME_MAGIC, start):
                yield start, end - start, _decompress_frame(
                    decoder, content[start:end]
                ), None
            elif start == 0:
                decoder = _load_decoder(content)
        except zstandard.ZstdError as error:
            end = _find_next_frame(content, start)
            yield start, end - start, None, f"bad frame: {error}"
        start = end


def split_frame_ranges(
    content: FileContent, range_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) byte ranges covering a file. All but the first start at a valid frame.

    Frames are decompressed for validation only at split points, or when the end offset computed
    from their headers is not the start of another data frame.
    """
    decoder = _load_decoder_or_default(content)
    range_start = 0
    offset = 0
    while offset < len(content):
        try:
            end, should_split = (
                _find_frame_end(content, offset),
                offset - range_start >= range_bytes,
            )
            if content.startswith(FRAME_MAGIC, offset) and (
                should_split or not content.startswith(FRAME_MAGIC, end)
            ):
                _decompress_frame(decoder, content[offset:end])
                if should_split:
                    yield range_start, offset
                    range_start = offset
        except zstandard.ZstdError:
            end = _find_next_frame(content, offset)
        offset = end
    yield range_start, len(content)


@contextmanager
def _open_file(name: str) -> Iterator[FileBytes]:
    scheme, location = name.split(":", 1)
    file_system, path = FileSystem.from_uri(
        f"{SEEKABLE_SCHEMES[scheme]}:{quote(location, safe='/:@')}"
    )
    with file_system.open_input_file(path) as file:
        yield FileBytes(file)


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Frame]]:
    for path, content in chain.from_iterable(zip(*batch.columns) for batch in batches):
        yield from zip(repeat(path.as_py()), decode_frames(content.as_py()))


def _decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Frame]]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_file(row["path"]) as content:
            yield from zip(
                repeat(row["path"]), decode_frames(content, row["start"], row["stop"])
            )


def _batch_frames(frames: Iterator[tuple[str, Frame]]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path, frame in frames:
        rows.append(dict(zip(RECORDS_SCHEMA.names, (path, *frame))))
        n_bytes += len(rows[-1]["record"] or b"") + 256
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _load_decoder(content: FileContent) -> zstandard.ZstdDecompressor:
    """Create a decoder that uses the file's dictionary, if it has one."""
    default_decoder = zstandard.ZstdDecompressor()
    if not content.startswith(DICTIONARY_FRAME_MAGIC):
        return default_decoder
    payload = content[8 : _find_frame_end(content, 0)]
    dictionary = (
        _decompress_frame(default_decoder, payload)
        if payload.startswith(FRAME_MAGIC)
        else payload
    )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _load_decoder_or_default(content: FileContent) -> zstandard.ZstdDecompressor:
    """Load the file's decoder, falling back to a default decoder if the dictionary is corrupt.

    The dictionary error is reported when the first range is decoded.
    """
    with suppress(zstandard.ZstdError):
        return _load_decoder(content)
    return zstandard.ZstdDecompressor()


def _find_next_frame(content: FileContent, start: int) -> int:
    offset = content.find(FRAME_MAGIC, start + 1)
    return len(content) if offset < 0 else offset


def _find_frame_end(content: FileContent, start: int) -> int:
    """Compute a frame's end offset from its frame and block headers (RFC 8878)."""
    if content.startswith(SKIPPABLE_FRAME_MAGICS, start):
        end = start + 8 + int.from_bytes(content[start + 4 : start + 8], "little")
    else:
        frame_header = content[start : start + 18]
        checksum_bytes = 4 * zstandard.get_frame_parameters(frame_header).has_checksum
        end = start + zstandard.frame_header_size(frame_header)
        is_last_block = False
        while not is_last_block and end <= len(content):
            block_header = int.from_bytes(content[end : end + 3], "little")
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle_block else block_header >> 3)
        end += checksum_bytes
    if end > len(content):
        raise zstandard.ZstdError("the file ends inside it")
    return end


def _decompress_frame(decoder: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    """Decompress a frame, streaming it if its size is unknown to avoid over-allocating memory."""
    size = zstandard.frame_content_size(frame)
    chunks = None
    if size < 0:
        chunks = _take(decoder.read_to_iter(frame), MAX_RECORD_BYTES + 1)
        size = sum(map(len, chunks))
    if size > MAX_RECORD_BYTES:
        raise zstandard.ZstdError(f"it holds more than {MAX_RECORD_BYTES} bytes")
    return decoder.decompress(frame) if chunks is None else b"".join(chunks)


def _build_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    training_records = _take(records, TRAINING_BYTES)
    if not training_records:
        return
    # Training needs several samples, so repeat them if there are too few. Truncate long records,
    # since the remaining bytes do not improve the dictionary.
    samples = [record[:DICTIONARY_BYTES] for record in training_records] * (
        1 + 8 // len(training_records)
    )
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=8, split_point=1
    )
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    encoder = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = map(encoder.compress, chain(training_records, records))
    while archive_frames := _take(frames, archive_bytes):
        yield b"".join(
            [
                DICTIONARY_FRAME_MAGIC,
                struct.pack("<I", len(compressed_dict)),
                compressed_dict,
                *archive_frames,
            ]
        )


def _take(values: Iterator[bytes], n_bytes: int) -> list[bytes]:
    """Take values until their total size reaches or exceeds `n_bytes`, or the iterator ends."""
    batch = []
    for value in values:
        batch.append(value)
        n_bytes -= len(value)
        if n_bytes <= 0:
            break
    return batch
