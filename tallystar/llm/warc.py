"""Write indexed WARC 1.1 archives and read records back through the index.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and digest. Readers filter
the index like any other table. The selected records are sorted and nearby ones are coalesced into a single range read,
so the rest of the archive is skipped. Existing archives without an index can be indexed in a single pass.

The index is the source of truth for which files belong to an archive. Each task attempt writes uniquely named files,
so a failed or speculative attempt can only leave orphan files that the index does not reference.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    sha2,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallystar.operators.joins import hot_keys, salted_join
from tallystar.sources import files
from tallystar.sources.scratch import working_tables

INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

FILE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20
"""Maximum size of a coalesced range read, and therefore the size of the file splits assigned to tasks."""
GAP_BYTES = 64 << 10
"""Largest gap between records that is cheaper to read through than to skip with another request."""

_PLACEHOLDER_URL = "about:invalid"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
_BATCH_ROWS = 256
_BATCH_BYTES = 16 << 20
_INFLATE_BYTES = 16 << 10


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    return FileSystem.from_uri(quote(folder, safe="/:@").replace("s3a://", "s3://", 1))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches, flushing on row count or payload size to bound memory use with large pages."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if len(buffer) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_message(start_line: str, headers: dict, body: bytes) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    record = _build_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _build_warcinfo_member(name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tallystar\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_member(page: dict, digest: str, date: str) -> bytes:
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or _PLACEHOLDER_URL, safe=_URL_SAFE_CHARACTERS
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    body = page["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    if page["record_type"] == "revisit":
        body = b""
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["refers_to"], digest)
        headers["Refers-To-Page-ID"] = page["refers_to"]
    return _build_gzip_member(
        headers, _build_message("HTTP/1.1 200 OK", http_headers, body)
    )


def _parse_int_field(headers: dict[str, str], name: str) -> int | None:
    return (
        int(headers[name]) if re.fullmatch("-?[0-9]+", headers.get(name, "")) else None
    )


def _parse_record_metadata(headers: dict[str, str]) -> dict:
    """Extract record metadata from WARC headers. Digests other than base32 SHA-1 are ignored."""
    digest_match = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "").upper()
    )
    url = headers.get("warc-target-uri", _PLACEHOLDER_URL).strip("<>")
    return {
        "page_id": _parse_int_field(headers, "page-id"),
        "url": None if url == _PLACEHOLDER_URL else url,
        "record_type": headers["warc-type"],
        "payload_digest": digest_match and digest_match[1],
    }


def parse_record(member: bytes) -> dict:
    """Decode one gzip member. Raise ``ValueError`` if it is corrupt or its payload fails the digest check."""
    try:
        headers, body = _parse_message(zlib.decompress(member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError(f"Damaged WARC record: {error}") from error
    record = _parse_record_metadata(headers)
    block = body[: int(headers["content-length"])]
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _parse_message(block) if is_http else ({}, block)
    if record["record_type"] == "revisit":
        size = _parse_int_field(http_headers, "content-length")
        return record | {
            "refers_to": _parse_int_field(headers, "refers-to-page-id"),
            "payload": None,
            "payload_bytes": size,
        }
    digest = _digest(payload)
    if record["payload_digest"] not in (None, digest):
        raise ValueError(
            f"Damaged WARC record: {headers['warc-record-id']} does not match its digest"
        )
    return record | {
        "refers_to": None,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _write_files(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write one task's pages, rolling over to a new file at ``file_bytes``, and yield their index rows."""
    for first_page in pages:
        file_system, path = _resolve_filesystem(folder)
        file_system.create_dir(path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=RANGE_BYTES
        ) as stream:
            offset = stream.write(_build_warcinfo_member(name, date))
            for page in chain([first_page], pages):
                digest = _digest(page["payload"])
                length = stream.write(_build_page_member(page, digest, date))
                yield page | {
                    "file": name,
                    "offset": offset,
                    "length": length,
                    "payload_digest": digest,
                }
                offset += length
                if offset >= file_bytes:
                    break


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to a new archive and return its index.

    The payload is the untruncated UTF-8 html, or empty if html is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest page id becomes the ``response``, and the others become
    ``revisit`` records that refer to it. Rows tied for that id are all responses, and null ids rank lowest. In WARC
    records, characters that are invalid in a URI are percent-encoded and an empty URL is treated as null; the index
    keeps the original URL. Other columns are ignored, and empty input produces an empty index.

    The index is stored at ``<folder>/index``. The folder must be on a file system accessible to both Spark and Arrow.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds an archive")
    target_path = files.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _write_files(_rows(batches), target_path, date, file_bytes), INDEX_SCHEMA
        )

    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    captures = pages.select(
        col("page_id").cast("bigint"), col("url").cast("string"), payload
    )
    captures = captures.withColumn("content", sha2("payload", 256))
    with working_tables(spark) as stage:
        content_hashes = stage(
            captures.where(F.length("payload") >= min_revisit_bytes).select(
                "content", "page_id"
            )
        )
        groups = content_hashes.groupBy("content").agg(
            F.max("page_id").alias("response_id"), count("*").alias("pages")
        )
        duplicates = stage(groups.where("pages > 1").drop("pages"))
        joined = salted_join(
            captures,
            duplicates,
            "content",
            hot_keys(content_hashes, "content"),
            "page_id",
            "left",
        )
        refers_to = nullif(col("response_id"), col("page_id"))
        record_type = (
            when(refers_to.isNull(), "response")
            .otherwise("revisit")
            .alias("record_type")
        )
        records = joined.select(
            "page_id", "url", "payload", record_type, refers_to.alias("refers_to")
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def scan_members(stream: pa.NativeFile) -> Iterator[dict]:
    """Yield each record's offset, length and metadata. Only headers are buffered, so records can be any size."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_INFLATE_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        compressed_size = 0
        uncompressed_size = 0
        header_buffer = b""
        while not decompressor.eof:
            if not (pending := pending or stream.read(_INFLATE_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            chunk = decompressor.decompress(pending)
            header_buffer += b"" if _BLANK_LINE in header_buffer else chunk
            compressed_size = (
                compressed_size + len(pending) - len(decompressor.unused_data)
            )
            uncompressed_size = uncompressed_size + len(chunk)
            pending = decompressor.unused_data
        headers, body_prefix = _parse_message(header_buffer)
        if uncompressed_size - (len(header_buffer) - len(body_prefix)) - len(
            _BLANK_LINE
        ) != _parse_int_field(headers, "content-length"):
            raise ValueError(
                f"the gzip member at byte {offset} is not exactly one record"
            )
        yield _parse_record_metadata(headers) | {
            "offset": offset,
            "length": compressed_size,
        }
        offset += compressed_size


def _scan_files(file_entries: Iterator[dict], folder: str) -> Iterator[dict]:
    for entry in file_entries:
        file_system, path = _resolve_filesystem(folder)
        with file_system.open_input_stream(
            f"{path}/{entry['file']}", None, RANGE_BYTES
        ) as stream:
            try:
                yield from (entry | record for record in scan_members(stream))
            except (ValueError, zlib.error) as error:
                raise ValueError(f"Cannot index {entry['file']}: {error}") from error


def index_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Index records of every type in all ``.warc.gz`` files under ``folder``, such as the output of a web crawl.

    Persist the result and pass any subset of it to ``read_records``. Missing header fields are null, and a folder with
    no matching files produces an empty index. The job fails if a file is corrupt or is not compressed per record.
    """
    source_path = files.qualify_path(spark, folder)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _scan_files(_rows(batches), source_path), INDEX_SCHEMA
        )

    # With the content column pruned, binaryFile only lists the files and distributes them across tasks by size.
    file_listing = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    relative_paths = file_listing.select(
        substr("path", lit(len(source_path.rstrip("/")) + 2)).alias("file")
    )
    return relative_paths.mapInArrow(scan_partition, from_arrow_schema(INDEX_SCHEMA))


def coalesce_ranges(
    byte_ranges: Iterable[tuple[int, int]], gap_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges that are close enough to fetch in a single read."""
    group: list[tuple[int, int]] = []
    for start, end in byte_ranges:
        if group and (
            start - group[-1][1] > gap_bytes or end - group[0][0] > RANGE_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _read_files(entries: Iterator[dict], folder: str, gap_bytes: int) -> Iterator[dict]:
    for name, file_entries in groupby(entries, itemgetter("file")):
        file_system, path = _resolve_filesystem(folder)
        with file_system.open_input_file(f"{path}/{name}") as archive:
            for group in coalesce_ranges(
                map(itemgetter("offset", "end"), file_entries), gap_bytes
            ):
                read_start, read_end = group[0][0], group[-1][1]
                data = archive.read_at(read_end - read_start, read_start)
                yield from (
                    parse_record(data[start - read_start : end - read_start])
                    for start, end in group
                )


def read_records(
    index_df: DataFrame, folder: str, gap_bytes: int = GAP_BYTES
) -> DataFrame:
    """Read the record for each row of ``index_df``, which may be any subset of the index of the archive in ``folder``.

    Revisit records have a null ``payload``; their ``payload_bytes`` and ``payload_digest`` describe the page in
    ``refers_to``. Payloads are returned as stored, without decoding any HTTP encoding. A corrupt record fails the job.
    """
    spark = index_df.sparkSession
    source_path = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _read_files(_rows(batches), source_path, gap_bytes), RECORD_SCHEMA
        )

    # Index rows are much smaller than their records, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = index_df.selectExpr("file", "offset", "offset + length AS end")
    partitioned = entries.repartition(
        num_partitions, "file", expr(f"offset DIV {RANGE_BYTES}")
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
