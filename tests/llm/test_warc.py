import gzip
import re
from pathlib import Path

import pyarrow as pa
import pytest

from tallystar.llm import queries, warc
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import assert_matches_sql, write_and_read_table, write_table

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages, some of which contain injected WARC headers and record delimiters.
ROWS = [
    *((i, f"https://example.org/{i}", f"<p>página {i}</p>") for i in range(40)),
    *((100 + i, "https://example.org/gone", "<h1>Not found</h1>") for i in range(25)),
    (124, "https://example.org/gone", "<h1>Not found</h1>"),
    (None, "https://example.org/gone", "<h1>Not found</h1>"),
    (None, "", "no id"),
    (200, None, None),
    (201, "https://example.org/a b\r\nWARC-Type: revisit", ""),
    (
        202,
        "https://example.org/é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00😀",
    ),
    (203, "https://example.org/long", "".join(map(str, range(400_000)))),
]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_pages_round_trip_as_response_or_revisit_records(
    spark, tmp_path, as_if_large, rows
):
    folder = write_table(tmp_path, rows, PAGE_SCHEMA, "pages")
    assert_matches_sql(
        queries.archived_pages(spark, folder), "archived_pages", folder, "pages"
    )


def test_reads_only_selected_records(spark, tmp_path):
    folder = tmp_path / "an archive"
    pages = write_and_read_table(spark, tmp_path, ROWS, ddl=PAGE_SCHEMA, name="pages")
    index = warc.write_archive(pages, str(folder), min_revisit_bytes=1, file_bytes=4000)
    entries = index.collect()
    with pytest.raises(FileExistsError):
        warc.write_archive(pages, str(folder))

    rebuilt_index = warc.index_archive(spark, str(folder)).where(
        "record_type != 'warcinfo'"
    )
    assert_same_rows(rebuilt_index.drop("url").collect(), index.drop("url").collect())

    archives = {
        path.name: bytearray(path.read_bytes()) for path in folder.glob("*.warc.gz")
    }
    assert len(archives) > 2
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in archives.values()
    )
    decompressed = b"".join(map(gzip.decompress, archives.values()))
    [referenced_id] = set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed))
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + referenced_id in decompressed

    selected_ids = [3, 5, 21, 200, 201, 202, 203]
    for entry in entries:
        if entry.page_id not in selected_ids:
            # Corrupt unselected records so that any attempt to decode them fails.
            archives[entry.file][entry.offset : entry.offset + entry.length] = bytes(
                entry.length
            )
    for name, data in archives.items():
        Path(folder, name).write_bytes(data)
    records = warc.read_records(
        index.where(index.page_id.isin(selected_ids)), str(folder)
    )
    expected = [
        (page_id, (html or "").encode())
        for page_id, _, html in ROWS
        if page_id in selected_ids
    ]
    assert_same_rows(collect_sorted_rows(records, "page_id", "payload"), expected)
    with pytest.raises(ValueError, match="Damaged"):
        warc.parse_record(bytes(100))


def make_legacy_warc_record(record_type: str, content_type: str, block: bytes) -> bytes:
    """Build a legacy-style WARC record with no digest, a bracketed URL and inconsistent header formatting."""
    header = f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Target-URI: <http://example.org/{record_type}>\r\n"
    return (
        f"{header}Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_indexes_and_reads_legacy_crawl_files(spark, tmp_path):
    records = [
        make_legacy_warc_record(
            "request", "application/http", b"GET / HTTP/1.0\r\n\r\n"
        ),
        make_legacy_warc_record(
            "response",
            "application/http",
            b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\nodd\r\n\r\n\xff<p>",
        ),
        make_legacy_warc_record("resource", "text/plain", b"one\r\n\r\ntwo"),
        make_legacy_warc_record("revisit", "application/http", b""),
    ]
    assert warc.index_archive(spark, str(tmp_path)).isEmpty()
    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "0.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    filtered_index = warc.index_archive(spark, str(tmp_path)).where(
        "url != 'http://example.org/request'"
    )
    actual = collect_sorted_rows(
        warc.read_records(filtered_index, str(tmp_path)),
        "record_type",
        "payload",
        "payload_bytes",
    )
    assert_same_rows(
        actual,
        [
            ("response", b"\xff<p>", 4),
            ("resource", b"one\r\n\r\ntwo", 10),
            ("revisit", None, None),
        ],
    )


def test_rejects_truncated_or_multi_record_gzip_members():
    record = make_legacy_warc_record("resource", "text/plain", b"text")
    # Deliberately corrupted files.
    for data, error_pattern in (
        (gzip.compress(record)[:-3], "cut off"),
        (gzip.compress(2 * record), "exactly one"),
    ):
        with pytest.raises(ValueError, match=error_pattern):
            list(warc.scan_members(pa.BufferReader(data)))


def test_coalesces_nearby_ranges_up_to_size_limit():
    byte_ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, warc.RANGE_BYTES + 37)]
    assert list(warc.coalesce_ranges(byte_ranges, gap_bytes=5)) == [
        byte_ranges[:3],
        byte_ranges[3:4],
        byte_ranges[4:],
    ]


def test_large_payloads_flush_batch_early(monkeypatch):
    monkeypatch.setattr(warc, "_BATCH_BYTES", 100)
    payloads = [b"a" * 60, None, b"b" * 60, b"c" * 500, *[b""] * 300]
    batches = list(
        warc._to_record_batches(
            ({"payload": payload} for payload in payloads), warc.RECORD_SCHEMA
        )
    )
    assert list(map(len, batches)) == [3, 1, 256, 44]
    assert pa.concat_batches(batches)["payload"].to_pylist() == payloads
