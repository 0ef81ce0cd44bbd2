"""Tests for writing and reading WARC archives, including deliberately corrupted ones."""

import base64
import hashlib
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PySparkException

from tests.llm.texts import generate_text
from tests.support import create_df
from walkshed.llm import warc_format
from walkshed.llm.warc import read_archives, read_pages, write_archives
from walkshed.llm.warc_format import build_archive, iter_records, serialise_record
from walkshed.sources.files import Folder

PAGES_SCHEMA = "page_id long, url string, html string, payload string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-01",
}
RECORD = serialise_record(HEADERS, b"made-up block")


def skippable_frame(magic, content):
    return magic + struct.pack("<I", len(content)) + content


def test_round_trip_with_revisits_and_edge_case_rows(spark, out, monkeypatch):
    monkeypatch.delattr(Folder, "rename")
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\0"
    long_text = generate_text("long", 40_000)
    pages = [
        (1, warc_like_text),
        (5, warc_like_text),
        (3, warc_like_text),
        (None, warc_like_text),
        (6, None),
        (7, ""),
        (8, long_text),
    ]
    pages += [(9, "twin"), (9, "twin"), *((n, generate_text(n)) for n in range(10, 60))]
    rows = [
        (n, None if n == 6 else f"http://example.org/{n} \r\n", html, "mine")
        for n, html in pages
    ]
    write_archives(create_df(spark, rows, PAGES_SCHEMA), out, archive_bytes=8000)
    actual = read_pages(spark, out).collect()

    refers_to = {1: 5, 3: 5, None: 5, 6: 7}
    assert (
        len(actual) == len(pages) and len(list(Path(out).glob("pages.warc.zst-*"))) > 4
    )
    for row in actual:
        payload = (dict(pages)[row.page_id] or "").encode()
        assert (
            row.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert (row.payload_bytes, row.refers_to) == (
            len(payload),
            refers_to.get(row.page_id),
        )
        expected = (
            ("revisit", None)
            if row.page_id in refers_to
            else ("response", payload.decode())
        )
        assert (row.record_type, row.html) == expected
        assert row.url in ("about:blank", f"http://example.org/{row.page_id}%20%0D%0A")
    headers = [record.headers for record in read_archives(spark, out).collect()]
    response_ids = {
        h["warc-record-id"] for h in headers if h["warc-type"] == "response"
    }
    assert {
        h["warc-refers-to"] for h in headers if h["warc-type"] == "revisit"
    } <= response_ids
    assert len({h["warc-record-id"] for h in headers}) == len(pages)


def test_third_party_archives_derive_page_ids_from_record_ids(spark, tmp_path):
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "<urn:x:2>",
        "WARC-Refers-To": "<urn:x:1>",
    }
    header_overrides = [
        {"WARC-Type": "warcinfo"},
        {"WARC-Type": "response"},
        revisit_headers,
    ]
    (tmp_path / "a.warc.zst").write_bytes(
        build_archive([serialise_record(HEADERS | h, b"") for h in header_overrides])
    )

    response, revisit = (
        read_pages(spark, str(tmp_path)).orderBy("record_type").collect()
    )
    assert (
        response.refers_to is None
        and None is not response.page_id == revisit.refers_to != revisit.page_id
    )


def test_small_payloads_skip_dedup_and_are_readable_by_standard_zstd(spark, out):
    write_archives(
        create_df(spark, [(1, "a", "abc", ""), (2, "b", "abc", "")], PAGES_SCHEMA),
        out,
        4,
    )

    content = b""
    for data in map(Path.read_bytes, Path(out).glob("pages.warc.zst-*")):
        magic, size = struct.unpack_from("<II", data)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + size])
        )
        content += decompressor.stream_reader(data, read_across_frames=True).read()
        assert magic == 0x184D2A5D
    assert (
        content.count(b"WARC-Type: response")
        == content.count(b"\r\n\r\nabc\r\n\r\n")
        == 2
    )


def test_reads_archives_with_compressed_or_absent_dictionary():
    archive = build_archive([RECORD, RECORD])
    dict_end = 8 + int.from_bytes(archive[4:8], "little")
    with_compressed_dict = skippable_frame(
        warc_format.DICTIONARY_MAGIC, zstandard.compress(archive[8:dict_end])
    )
    with_compressed_dict += archive[dict_end:]
    without_dict = skippable_frame(warc_format.SKIPPABLE_MAGIC, b"note").join(
        [zstandard.compress(RECORD)] * 2
    )

    for variant in (archive, with_compressed_dict, without_dict):
        assert [record.payload for record in iter_records(variant)] == [
            b"made-up block"
        ] * 2
    assert all(
        record.error for record in iter_records(archive[dict_end:])
    ) and not list(iter_records(b""))


@pytest.mark.parametrize(
    "record, error",
    [
        (RECORD.replace(b"WARC/1.1", b"WARC/9"), "version"),
        (RECORD.replace(b"WARC-Date", b"Day"), "lacks warc-date"),
        (RECORD.replace(b"WARC-Date:", b"WARC Date"), "malformed"),
        (RECORD.replace(b"Length: 13", b"Length: 12"), "length"),
        (RECORD.replace(b"Length: 13", b"Length: -1"), "length"),
        (RECORD[:-2], "length"),
        (RECORD * 2, "length"),
        (RECORD.replace(b"made-up", b"altered"), "block-digest"),
        (
            serialise_record(
                {**HEADERS, "WARC-Payload-Digest": "sha1:" + "A" * 32}, b""
            ),
            "payload-digest",
        ),
    ],
)
def test_reports_invalid_record_without_affecting_others(record, error):
    first, invalid, last = iter_records(build_archive([RECORD, record, RECORD]))
    assert (
        first.error is last.error is invalid.payload is None and error in invalid.error
    )


def test_reports_corrupt_and_truncated_frames(spark, tmp_path):
    valid = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    corrupt = valid[:-1] + bytes([valid[-1] ^ 1])
    (tmp_path / "a.warc.zst").write_bytes(
        corrupt + valid + b"junk" + valid + valid[:-9]
    )

    records = sorted(
        read_archives(spark, str(tmp_path)).collect(), key=lambda record: record.offset
    )
    assert [record.error is None for record in records] == [
        False,
        True,
        False,
        True,
        False,
    ]
    with pytest.raises(PySparkException, match="a.warc.zst at 0"):
        read_pages(spark, str(tmp_path)).collect()
