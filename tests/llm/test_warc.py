"""WARC tests: write/read round trips, and manually built and parsed archives.

All pages, URLs and corrupted bytes are synthetic.
"""

import base64
import hashlib
import random
import struct
import tracemalloc
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from halfstar.llm.warc import read_warc, resolve_revisits, write_warc
from halfstar.llm.zstd_archives import FileBytes, decode_frames, split_frame_ranges
from halfstar.sources.tables import create_local_table
from tests.llm.support import random_text

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1_base32(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block=b"text", version="WARC/1.0", end=b"\r\n\r\n", **overrides):
    fields = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:example:1>",
        "WARC_Date": "2020-01-02T03:04:05Z",
        "WARC_Target_URI": "http://example.com/",
        "Content_Length": len(block),
    } | overrides
    lines = [
        f"{name.replace('_', '-')}: {v}" for name, v in fields.items() if v is not None
    ]
    return "\r\n".join([version, *lines, "", ""]).encode() + block + end


def make_skippable_frame(magic, data):
    return struct.pack("<II", magic, len(data)) + data


@pytest.fixture(scope="module")
def dictionary():
    rng = random.Random(0)
    return zstandard.train_dictionary(
        2048, [record(random_text(rng, 30).encode()) for _ in range(200)]
    )


def round_trip(spark, rows, base_dir, **options):
    conflicting_cols = (
        f"'junk' AS {name}" for name in ("payload", "record", "content", "original")
    )
    pages_df = (
        create_local_table(spark, rows, PAGES_SCHEMA)
        .repartition(3)
        .selectExpr("*", *conflicting_cols)
    )
    write_warc(pages_df, str(base_dir / "out"), **options)
    return resolve_revisits(read_warc(spark, str(base_dir / "out"))).collect()


def test_round_trip_preserves_every_page(spark, tmp_path, no_broadcast):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(1, 300)) for _ in range(200)] + [
        "<p>common</p>"
    ] * 600
    texts += [
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "\x00日本語🙂",
        random_text(rng, 300_000),
        "z" * 10**6,
    ]
    rng.shuffle(texts)
    rows = [(i - 9, f"http://example.com/{i}", text) for i, text in enumerate(texts)]
    max_id_by_text = {text or "": page_id for page_id, _, text in rows}
    actual = round_trip(spark, rows, tmp_path, archive_bytes=20_000)
    assert len(actual) == len(rows) and len({row.archive for row in actual}) > 5
    for row, (page_id, url, text) in zip(
        sorted(actual, key=lambda row: row.page_id), rows
    ):
        payload = (text or "").encode()
        original_id = max_id_by_text[text or ""]
        assert (row.page_id, row.url, row.payload, row.error) == (
            page_id,
            url,
            payload,
            None,
        )
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            sha1_base32(payload),
        )
        expected = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        assert (row.record_type, row.original_id) == expected


def test_round_trip_handles_edge_case_rows_and_small_payloads(spark, tmp_path):
    injected_url = "http://example.com/é x\r\nWARC-Type: revisit"
    rows = [
        (None, None, "shared"),
        (1, "", "shared"),
        (1, "", "shared"),
        (None, injected_url, "alone"),
    ]
    rows += [(2, "u", "ab"), (3, "u", "ab"), (4, "u", "aé"), (5, "u", "aé")]
    actual = round_trip(spark, rows, tmp_path, min_revisit_bytes=3)
    assert not any(row.error for row in actual)
    assert sorted(
        (r.page_id or 0, r.url, r.record_type, r.original_id) for r in actual
    ) == [
        (0, "about:blank", "revisit", 1),
        (0, "http://example.com/é%20x%0D%0AWARC-Type:%20revisit", "response", None),
        *[(1, "about:blank", "response", None)] * 2,
        *((2, "u", "response", None), (3, "u", "response", None)),
        *((4, "u", "revisit", 5), (5, "u", "response", None)),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip(spark, [], tmp_path) == []


def test_written_files_have_the_standard_layout(spark, tmp_path):
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    (row,) = round_trip(
        spark,
        [(1, "http://example.com/", "<p>é</p>")],
        tmp_path,
        captured_at=captured_at,
    )
    assert row.archive.endswith(".warc.zst") and row.date == "2020-01-02T00:00:00Z"
    content = Path(row.archive.removeprefix("file:")).read_bytes()
    assert struct.unpack_from("<II", content) == (0x184D2A5D, row.offset - 8)
    assert content[row.offset + row.length :] == make_skippable_frame(0x184D2A50, b"")

    embedded_dict = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : row.offset])
    )
    frame = content[row.offset : row.offset + row.length]
    assert zstandard.get_frame_parameters(frame).dict_id == embedded_dict.dict_id() != 0
    header, body = (
        zstandard.ZstdDecompressor(embedded_dict)
        .decompress(frame)
        .split(b"\r\n\r\n", 1)
    )
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and int(fields["Content-Length"]) == len(body) - 4
    assert body.startswith(b"HTTP/1.1 200") and body.endswith(
        "\r\n\r\n<p>é</p>\r\n\r\n".encode()
    )
    assert fields["WARC-Block-Digest"] == f"sha1:{sha1_base32(body[:-4])}"


@pytest.mark.parametrize("stored", [None, bytes, zstandard.compress])
@pytest.mark.parametrize("sized", [True, False])
def test_decodes_frames_from_other_writers(dictionary, stored, sized):
    random_bytes = random.Random(1).randbytes(200_000)
    records = [
        record(),
        record(random_bytes + zstandard.compress(b"inner") + random_bytes[::-1]),
    ]
    records.append(record(bytes(500_000)))
    compressor = zstandard.ZstdCompressor(
        dict_data=stored and dictionary, write_content_size=sized
    )
    dict_frame = (
        make_skippable_frame(0x184D2A5D, stored(dictionary.as_bytes()))
        if stored
        else b""
    )
    content = dict_frame + make_skippable_frame(0x184D2A5E, b"index").join(
        map(compressor.compress, records)
    )
    assert [frame[2:] for frame in decode_frames(content)] == [
        (data, None) for data in records
    ]


def test_frame_without_content_size_has_low_peak_memory():
    frame = zstandard.ZstdCompressor(write_content_size=False).compress(record())
    tracemalloc.start()
    actual = list(decode_frames(frame))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [(0, len(frame), record(), None)] and peak < 1 << 20


@pytest.mark.parametrize("sized", [True, False])
def test_reports_oversized_and_corrupt_frames_and_continues(monkeypatch, sized):
    monkeypatch.setattr("halfstar.llm.zstd_archives.MAX_RECORD_BYTES", 1 << 18)
    compressor = zstandard.ZstdCompressor(write_content_size=sized, write_checksum=True)
    records = [
        bytes(1 << 18),
        bytes((1 << 18) + 1),
        bytes(1 << 24),
        b"",
        b"garbled",
        record(),
    ]
    content = b"".join(map(compressor.compress, records)).replace(
        b"garbled", b"gXrbled"
    )
    actual = [frame[2] for frame in decode_frames(content)]
    assert actual == [records[0], None, None, b"", None, record()]


def test_corrupt_frame_does_not_affect_other_frames(dictionary):
    records = [record(f"page {i}".encode() * 9) for i in range(3)]
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    first, second, third = map(compressor.compress, records)
    prefix = make_skippable_frame(0x184D2A5D, dictionary.as_bytes()) + first
    corrupted = [
        second[:n] + bytes([second[n] ^ 0x55]) + second[n + 1 :]
        for n in range(len(second))
    ]
    for middle in corrupted + [second[:n] for n in range(1, len(second))]:
        actual = list(decode_frames(prefix + middle + third))
        assert [frame[2] for frame in actual] == [records[0], None, records[2]]
        assert actual[1][:2] == (len(prefix), len(middle)) and actual[1][3].startswith(
            "bad frame"
        )
    for n_bytes in range(1, len(second)):
        assert [frame[2] for frame in decode_frames(prefix + second[:n_bytes])] == [
            records[0],
            None,
        ]
    assert [frame[2] for frame in decode_frames(first + second)] == [None, None]


def test_headers_lengths_and_digests_are_validated(spark, tmp_path):
    body = b"\xff\xf0\r\n\r\n\xe2"
    http = {
        "block": b"HTTP/1.1 200 \xf0\r\n\r\n" + body,
        "Content_Type": "application/http",
    }
    revisit = {"WARC_Type": "revisit", "WARC_Refers_To": "<urn:example:gone>"}
    cases = [
        (record(**http, WARC_Payload_Digest=f"sha1:{sha1_base32(body)}"), body),
        (
            record(body, WARC_Block_Digest=f"SHA1:{hashlib.sha1(body).hexdigest()}"),
            body,
        ),
        (record(b"", Content_Length=None, content_length="\r\n\t0 "), b""),
        (
            record(
                WARC_Type="warcinfo", WARC_Target_URI=None, WARC_Block_Digest="md5:0"
            ),
            b"text",
        ),
        (record(version="WARC/2.0"), "not a WARC record"),
        (b"WARC/1.1\r\nWARC-Type: resource", "header does not end"),
        (record(Note="one\r\ntwo"), "malformed header line"),
        (record(WARC_Record_ID=None), "missing or malformed WARC-Record-ID"),
        (record(WARC_Date="yesterday"), "missing or malformed WARC-Date"),
        (record(Content_Length="-4"), "missing or malformed Content-Length"),
        (record(WARC_Target_URI=None), "missing WARC-Target-URI"),
        (record(**revisit), "missing WARC-Profile"),
        (record(**revisit, WARC_Profile="any"), "its response is missing"),
        (record(b"", end=b""), "record does not end in a blank line"),
        (record(Content_Length=5), "wrong Content-Length"),
        (record() * 2, "wrong Content-Length"),
        (
            record(WARC_Block_Digest=f"sha1:{sha1_base32(body)}"),
            "wrong WARC-Block-Digest",
        ),
        (record(**http, WARC_Payload_Digest="sha1:AAAA"), "wrong WARC-Payload-Digest"),
    ]
    frames = [zstandard.compress(content) for content, _ in cases]
    (tmp_path / "cases.warc.zst").write_bytes(b"".join(frames) + frames[0][:-1])
    actual = resolve_revisits(read_warc(spark, str(tmp_path))).sort("offset").collect()
    expected = [outcome for _, outcome in cases] + [
        "bad frame: the file ends inside it"
    ]
    assert [row.error or row.payload for row in actual] == expected
    assert all(row.payload is None for row in actual if row.error)


@pytest.mark.parametrize("range_bytes", [1, 700])
def test_range_reads_match_whole_file_read(dictionary, monkeypatch, range_bytes):
    monkeypatch.setattr("halfstar.llm.zstd_archives.WINDOW_BYTES", 64)
    monkeypatch.setattr("halfstar.llm.zstd_archives.SEARCH_BYTES", 16)
    rng = random.Random(4)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    # Random bytes are stored uncompressed, so the embedded frame looks like a top-level frame.
    nested = rng.randbytes(150) + zstandard.compress(b"inner") + rng.randbytes(150)
    records = [
        rng.choice([nested, record(random_text(rng, 40).encode())]) for _ in range(20)
    ]
    dict_frame = make_skippable_frame(
        0x184D2A5D, zstandard.compress(dictionary.as_bytes())
    )
    archive = dict_frame + b"".join(map(compressor.compress, records))
    assert len(list(split_frame_ranges(archive, range_bytes))) > 5
    for n in range(0, len(archive), 7):
        corrupted = archive[:n] + bytes([archive[n] ^ 0x55]) + archive[n + 1 :]
        for content in (corrupted, archive[:n] + archive[n + 90 :], archive[:n]):
            file = FileBytes(pa.BufferReader(content))
            parts = [
                decode_frames(file, *bounds)
                for bounds in split_frame_ranges(file, range_bytes)
            ]
            assert [frame for part in parts for frame in part] == list(
                decode_frames(content)
            )


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    rng = random.Random(5)
    output_dir = str(tmp_path / "crawl 100%")
    rows = [(page_id, "u", random_text(rng, 200)) for page_id in range(400)]
    write_warc(create_local_table(spark, rows, PAGES_SCHEMA).coalesce(1), output_dir)
    Path(output_dir, "small.warc.zst").write_bytes(zstandard.compress(record()))
    actual = (
        read_warc(spark, output_dir, 20_000)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert len(actual) == 401 and len({row[-1] for row in actual}) > 5
    assert sorted(row[:-1] for row in actual) == sorted(
        read_warc(spark, output_dir, None).collect()
    )


def test_reads_archive_larger_than_2_gb(spark, tmp_path):
    first, last = (zstandard.compress(record(block)) for block in (b"first", b"last"))
    # Write a sparse file so the skippable frame between the two records uses no disk space.
    with open(tmp_path / "huge.warc.zst", "wb") as file:
        file.write(first + struct.pack("<II", 0x184D2A50, 2**31))
        offset = file.seek(2**31, 1)
        file.write(last)
    result_df = read_warc(spark, str(tmp_path)).select("offset", "payload", "error")
    assert sorted(result_df.collect()) == [(0, b"first", None), (offset, b"last", None)]
