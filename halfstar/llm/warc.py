"""Read and write Zstandard-compressed WARC 1.1 files, deduplicating payloads with revisit records.

Records are built, parsed and validated with column expressions. Only compression and decompression
run in Python (`halfstar.llm.zstd_archives`).
"""

import re
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.zstd_archives import (
    ARCHIVE_BYTES,
    RANGE_BYTES,
    read_archives,
    write_archives,
)
from halfstar.operators.skew import attach
from halfstar.sources.scratch import materialize

CRLF, BLANK_LINE = "\r\n", "\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# A custom extension field. The standard requires other readers to ignore it.
PAGE_ID_FIELD = "WARC-Page-ID"

# Fields required in every record, and the patterns their values must match.
MANDATORY_FIELD_PATTERNS = {
    "WARC-Type": r"^[\w-]+$",
    "WARC-Record-ID": r"^<[^\s<>]+>$",
    "WARC-Date": r"^\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?$",
    "Content-Length": r"^\d{1,18}$",
}

# The base32 alphabets used by Spark's `conv` and by RFC 4648.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.zst` files in a new directory.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id becomes a response, and the others become revisits
    that refer to it and have no payload. All records are dated `captured_at` (default: now).

    Null HTML is treated as empty, and long pages are not truncated. A null or empty URL becomes
    `about:blank`; whitespace in a URL is percent-encoded to prevent header injection. Null ids sort
    lowest. Duplicate rows produce duplicate records of the same type. Other columns are ignored.
    Empty input produces a directory with no records.
    """
    pages = pages.select(
        F.col("page_id").cast("long"),
        _target_uri(F.col("url").cast("string")).alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    duplicate_payloads = materialize(
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .filter("n_pages > 1")
    )
    date = F.lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    records = _build_records(attach(pages, content=duplicate_payloads), date)
    write_archives(records, path, ".warc.zst", archive_bytes)


def read_warc(
    spark: SparkSession, path: str, range_bytes: int | None = RANGE_BYTES
) -> DataFrame:
    """Read Zstandard WARC files from a directory or glob pattern, one row per record.

    Returns the `archive` with the `offset` and `length` of the record's frame, `record_type`,
    `record_id`, `date`, `url`, `page_id`, `refers_to` (a record id), and the `payload` with its
    `payload_bytes` and `payload_digest` (base32 SHA-1). The payload is the raw HTTP body, or the
    whole block for non-HTTP records. It is null for revisits.

    No records are dropped. A corrupt frame, or a record with an invalid header, length or SHA-1
    digest, has the reason in `error` and a null payload. Duplicates are preserved, and an empty
    file or directory yields no rows. Files larger than `range_bytes` are split across tasks; see
    `read_archives`.
    """
    is_revisit = _header_field("WARC-Type").eqNullSafe("revisit")
    is_http = F.lower(_header_field("Content-Type")).startswith("application/http")
    http_header_bytes = F.when(
        is_http, F.length(_extract_header("block")) + 4
    ).otherwise(0)
    records = (
        read_archives(spark, path, range_bytes)
        .withColumn("head", _extract_header("record"))
        .withColumn(
            "header", F.regexp_replace(F.make_valid_utf8("head"), r"\r\n[ \t]+", " ")
        )
        .withColumn("rest", F.expr("substr(record, length(head) + 5)"))
        .withColumn("block", F.expr("substr(rest, 1, length(rest) - 4)"))
        .withColumn(
            "payload", F.when(~is_revisit, F.substr("block", http_header_bytes + 1))
        )
        .withColumns({"block_sha1": F.sha1("block"), "payload_sha1": F.sha1("payload")})
        .withColumn(
            "error",
            F.coalesce("error", *(F.when(*check) for check in _validation_checks())),
        )
    )
    is_valid = F.isnull("error")
    return records.select(
        *("archive", "offset", "length"),
        _header_field("WARC-Type").alias("record_type"),
        _header_field("WARC-Record-ID").alias("record_id"),
        _header_field("WARC-Date").alias("date"),
        _header_field("WARC-Target-URI").alias("url"),
        _header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        _header_field("WARC-Refers-To").alias("refers_to"),
        F.when(is_valid, F.col("payload")).alias("payload"),
        F.when(is_valid, F.length("payload").cast("long")).alias("payload_bytes"),
        F.when(is_valid, _hex_to_base32("payload_sha1")).alias("payload_digest"),
        "error",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill the payload columns of each revisit from `read_warc` with those of its response.

    Adds `original_id`, which is the response's `page_id` for revisits and null otherwise. A revisit
    whose response is missing or invalid gets an `error`. The input is materialized once, so drop
    `payload` first if only its size and digest are needed.
    """
    records = materialize(records)
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    is_valid_revisit = F.expr("record_type <=> 'revisit' AND error IS NULL")
    referenced_ids = (
        records.filter(is_valid_revisit).selectExpr("refers_to AS record_id").distinct()
    )
    originals = materialize(
        records.filter("payload_bytes IS NOT NULL")
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(F.struct("page_id", *payload_columns)).alias("original"))
    )
    resolved = attach(
        records.filter(is_valid_revisit), refers_to=originals
    ).withColumns(
        {
            **{name: F.col("original")[name] for name in payload_columns},
            "original_id": F.col("original.page_id"),
            "error": F.when(F.isnull("original"), "its response is missing"),
        }
    )
    return records.filter(~is_valid_revisit).unionByName(
        resolved.drop("original"), allowMissingColumns=True
    )


def _target_uri(url: Column) -> Column:
    def percent_encode(text: Column, char: str) -> Column:
        return F.replace(text, F.lit(char), F.lit(f"%{ord(char):02X}"))

    return reduce(
        percent_encode, "\t\n\v\f\r ", F.when(url != "", url).otherwise("about:blank")
    )


def _build_records(pages: DataFrame, date: Column) -> DataFrame:
    """Build a binary `record` per page, as a revisit if its `original` is a different page."""
    is_revisit = F.col("revisits")
    content_hash = F.col("content")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), content_hash, date),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        PAGE_ID_FIELD: F.col("page_id"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(F.col("original.page_id"), content_hash, date)
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("payload_sha1")),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("block_sha1")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    record = F.concat(
        _build_header("WARC/1.1", fields), "block", F.lit(BLANK_LINE.encode())
    )
    is_duplicate = F.expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    return (
        pages.withColumn("revisits", is_duplicate)
        .withColumn(
            "block",
            F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload")),
        )
        .withColumns({"payload_sha1": F.sha1("payload"), "block_sha1": F.sha1("block")})
        .select(record.alias("record"))
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a binary header terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(CRLF, F.lit(first_line), *lines, F.lit(CRLF)).cast("binary")


def _record_id(*key_columns: Column) -> Column:
    """Build a name-based UUID, so revisits can derive their response's id and retries match."""
    digest = F.md5(F.concat_ws(" ", *key_columns))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.+)"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(sha1_hex: str) -> Column:
    parts = (
        F.lpad(F.conv(F.substring(sha1_hex, n, 10), 16, 32), 8, "0")
        for n in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32_DIGITS)


def _extract_header(column: str) -> Column:
    return F.substring_index(F.col(column).cast("string"), BLANK_LINE, 1).cast("binary")


def _header_field(name: str) -> Column:
    """Return a field of `header` by case-insensitive name, or null if it is missing or empty."""
    value = F.regexp_extract("header", rf"(?i)\r\n{re.escape(name)}:([^\r\n]*)", 1)
    return F.nullif(F.btrim(value, F.lit(" \t")), F.lit(""))


def _validation_checks() -> list[tuple[Column, str]]:
    """Return (failure condition, error message) pairs for a decoded record, in priority order."""

    def has_digest_mismatch(field: str, sha1_hex: str) -> Column:
        declared = F.upper(
            F.regexp_extract(_header_field(field), "(?i)^sha-?1:(.+)", 1)
        )
        return F.isnotnull(sha1_hex) & ~declared.isin(
            "", _hex_to_base32(sha1_hex), F.upper(sha1_hex)
        )

    header = F.col("header")
    record_type = _header_field("WARC-Type")
    return [
        (~header.rlike(r"^WARC/1\.[01]\r\n"), "not a WARC record"),
        (F.length("head") == F.length("record"), "header does not end"),
        (header.rlike(r"\r\n(?![!-9;-~]+:)"), "malformed header line"),
        *(
            (
                ~_header_field(name).rlike(pattern).eqNullSafe(True),
                f"missing or malformed {name}",
            )
            for name, pattern in MANDATORY_FIELD_PATTERNS.items()
        ),
        (
            ~record_type.isin("warcinfo", "metadata")
            & _header_field("WARC-Target-URI").isNull(),
            "missing WARC-Target-URI",
        ),
        (
            (record_type == "revisit") & _header_field("WARC-Profile").isNull(),
            "missing WARC-Profile",
        ),
        (
            F.expr("substr(rest, -4) != X'0D0A0D0A'"),
            "record does not end in a blank line",
        ),
        (
            _header_field("Content-Length").try_cast("long") != F.length("block"),
            "wrong Content-Length",
        ),
        (
            has_digest_mismatch("WARC-Block-Digest", "block_sha1"),
            "wrong WARC-Block-Digest",
        ),
        (
            has_digest_mismatch("WARC-Payload-Digest", "payload_sha1"),
            "wrong WARC-Payload-Digest",
        ),
    ]
