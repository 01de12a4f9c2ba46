"""Test WARC round trips, the on-disk format and compatibility with third-party archives."""

import gzip
import hashlib
import tracemalloc
from datetime import datetime, timezone

import pytest

from roadflow.llm import warc
from roadflow.llm.page_archive import build_page_chunks, parse_page_id
from tests.llm.samples import table

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic archive with lower-case and folded headers, and a payload that looks like a record.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nwarc-record-id: <urn:a>\r\n"
    b"content-length: 0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:b>\r\nWARC-Target-URI: file:///a\r\n"
    b"\t b\r\nContent-Length: 12\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:c>\r\nWARC-Refers-To: <urn:gone>\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
)


def sha1(payload: bytes) -> str:
    return hashlib.sha1(payload).hexdigest()


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    multi_chunk_html = "HTTP/1.1 200\r\n\r\nWARC/1.1\r\n漢" * 20_000
    html_by_id = {
        1: large_html,
        9: large_html,
        5: large_html,
        2: small_html,
        3: small_html,
        4: None,
        6: "",
        -7: multi_chunk_html,
    }
    rows = [
        (i, f"http://example.com/{i}\r\nWARC-Type: x" if i % 2 else None, html)
        for i, html in html_by_id.items()
    ]
    pages = table(
        spark,
        [*rows, rows[0], (2, None, "a lesser version"), (None, None, "no id")],
        PAGES_SCHEMA,
    )
    archives = warc.write_archives(
        build_page_chunks(pages, chunk_bytes=777), f"{tmp_path}/out 1%", 3
    )
    chunks = warc.read_chunks(archives, chunk_bytes=1000)

    records = warc.summarise_records(chunks).select(
        parse_page_id("record_id"),
        "record_type",
        parse_page_id("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    payloads = {i: (html or "").encode() for i, html in sorted(html_by_id.items())}
    assert sorted(records.collect()) == [
        (
            i,
            *(("revisit", 9) if i in (1, 5) else ("response", None)),
            len(payload),
            sha1(payload),
        )
        for i, payload in payloads.items()
    ]
    reassembled = b""
    for chunk in (
        chunks.filter(parse_page_id("record_id") == -7).orderBy("chunk_no").collect()
    ):
        reassembled += chunk.data
        assert len(chunk.data) <= 1000 and chunk.running_sha1 == sha1(reassembled)
    assert reassembled == payloads[-7]


def test_written_and_copied_archives_match_warc_spec(spark, tmp_path):
    crawl_time = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)
    chunks = build_page_chunks(
        table(spark, [(1, "http://example.com/", "abc")], PAGES_SCHEMA), crawl_time
    )
    archives = warc.write_archives(chunks.union(chunks), f"{tmp_path}/first")
    warc.write_archives(warc.read_chunks(archives, chunk_bytes=2), f"{tmp_path}/copy")
    expected = (
        b"WARC/1.1\r\nWARC-Record-ID: <urn:roadflow:page:1>\r\nWARC-Type: response\r\n"
        b"WARC-Date: 2025-04-01T12:00:00Z\r\nWARC-Target-URI: http://example.com/\r\n"
        b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
        b"Content-Type: application/http; msgtype=response\r\nContent-Length: 81\r\n\r\n"
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3\r\n\r\n"
        b"abc\r\n\r\n"
    )
    actual = [gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.gz")]
    assert actual == [expected] * 2


def test_reads_plain_and_gzipped_third_party_archives(spark, tmp_path):
    (tmp_path / "a plain.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    records = warc.summarise_records(
        warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    )
    expected = [
        ("urn:a", "warcinfo", None, None, 1, 0, sha1(b"")),
        ("urn:b", "resource", "file:///a b", None, 1, 12, sha1(b"WARC/1.0\r\n\r\n")),
        ("urn:c", "revisit", None, "urn:gone", 1, None, None),
    ]
    assert sorted(records.collect()) == sorted(expected * 2)


def test_records_without_id_are_not_deduplicated_on_copy(spark, tmp_path):
    (tmp_path / "bare.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n" * 2
    )
    chunks = warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    assert (
        warc.write_archives(chunks, f"{tmp_path}/copy", archives=1).first().n_records
        == 2
    )


def test_oversized_record_is_streamed_with_bounded_memory(tmp_path):
    with gzip.open(tmp_path / "large.warc.gz", "wb", compresslevel=1) as archive:
        archive.write(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % (100 << 20))
        archive.writelines(bytes(1 << 20) for _ in range(100))
    tracemalloc.start()
    batches = warc._read_archive(str(tmp_path / "large.warc.gz"), warc.CHUNK_BYTES)
    bytes_read = sum(len(data) for batch in batches for data in batch["data"])
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == 100 << 20 and peak_memory < 16 << 20


def test_raises_on_truncated_archive_missing_chunk_or_existing_output(spark, tmp_path):
    # Deliberately truncate the archive in the middle of a payload.
    (tmp_path / "cut.warc").write_bytes(
        THIRD_PARTY_WARC[: THIRD_PARTY_WARC.index(b"12\r\n\r\n") + 9]
    )
    with pytest.raises(Exception, match="cut.warc: the last record is cut off"):
        warc.read_chunks(warc.list_archives(spark, str(tmp_path))).collect()
    chunks = build_page_chunks(
        table(spark, [(1, None, "abcdef")], PAGES_SCHEMA), chunk_bytes=2
    )
    with pytest.raises(Exception, match="do not add up"):
        warc.write_archives(chunks.filter("chunk_no != 1"), f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/*.gz"))
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, str(tmp_path))


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = warc.write_archives(
        build_page_chunks(table(spark, [], PAGES_SCHEMA)), f"{tmp_path}/out"
    )
    assert warc.summarise_records(warc.read_chunks(archives)).collect() == []


def test_archive_count_scales_beyond_shuffle_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SLICE_BYTES", 1024)
    pages = table(
        spark, [(page_id, None, None) for page_id in range(64 * 12)], PAGES_SCHEMA
    )
    archives = warc.write_archives(build_page_chunks(pages), f"{tmp_path}/out")
    assert archives.selectExpr("count(*)", "sum(n_records)").first() == (12, 64 * 12)
