"""A Spark source and sink for Zstandard WARC archives, on any storage that Spark supports."""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, sha2, unhex

from walkshed.llm import corpus, warc_format
from walkshed.llm.corpus import Columns, split_batches
from walkshed.operators.frames import broadcast_if_small
from walkshed.sources.scratch import materialize

ARCHIVE_BYTES = 16 << 20
# Spark appends a part number and its own suffix to the base name. Renaming would cost one driver
# call per file and could fail partway through, so the reader accepts both name patterns.
_OUTPUT_FILE_NAME = "pages.warc.zst"
_ARCHIVE_GLOB = "{*.warc.zst,*.warc.zst-*}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = """file string, offset long, headers map<string,string>,
    http_headers map<string,string>, payload binary, error string"""
# Spark's text writer ends a row with a line feed. This header makes that byte a skippable frame.
_LINE_FEED_FRAME = warc_format.SKIPPABLE_MAGIC + struct.pack("<I", 1)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into a DataFrame with one row per record.

    Columns: ``file``, the frame's ``offset``, ``headers`` and ``http_headers`` (lowercase keys),
    ``payload`` and ``error``. The version, required headers, length, checksum and digests are
    validated. An invalid record has an ``error`` and no content, and later records are still read.
    The dictionary may be uncompressed, compressed or absent. Empty files produce no rows. Each task
    loads one compressed file at a time, so files must fit in task memory and be under 2 GB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", _ARCHIVE_GLOB)
        .load(path)
    )
    return corpus.map_batches(
        files.select("path", "content"), _read_files, _RECORD_SCHEMA
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records as one row per page. A corrupt record fails the job.

    Columns: ``page_id``, ``url``, the full payload's ``payload_bytes`` and ``payload_digest``,
    ``record_type``, ``refers_to`` (a revisit's original page) and ``html`` (responses only). For
    archives written by other tools, ``page_id`` is a 64-bit hash of the record id.
    """
    assert_no_error = (
        "assert_true(error IS NULL, concat(file, ' at ', offset, ': ', error)) IS NULL"
    )
    records = read_archives(spark, path).filter(assert_no_error)

    def page_id_expr(page_id_header: str, record_id_header: str) -> str:
        page_id = f"headers['{page_id_header}']"
        record_id = f"headers['{record_id_header}']"
        return f"nvl2({page_id}, try_cast({page_id} AS bigint), nvl2({record_id}, xxhash64({record_id}), NULL))"

    return records.filter(
        "nvl(headers['warc-type'] IN ('response', 'revisit'), true)"
    ).selectExpr(
        f"{page_id_expr('warc-page-id', 'warc-record-id')} AS page_id",
        "headers['warc-target-uri'] AS url",
        """IF(headers['warc-type'] = 'revisit', bigint(http_headers['content-length']),
            length(payload)) AS payload_bytes""",
        "substring_index(headers['warc-payload-digest'], ':', -1) AS payload_digest",
        "headers['warc-type'] AS record_type",
        f"{page_id_expr('warc-refers-to-page-id', 'warc-refers-to')} AS refers_to",
        "IF(headers['warc-type'] = 'response', string(payload), NULL) AS html",
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits. Rows tied for the largest id are all
    responses, and null ids sort lowest. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and other columns are ignored. Every record has a unique id.

    The directory must not already exist. Each archive holds about ``archive_bytes`` before
    compression. Spark commits the files, so task retries do not create duplicates. Pages are never
    truncated, and empty input produces no records.
    """
    pages = pages.selectExpr(
        "page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    pages = corpus.ensure_min_partitions(pages).withColumn(
        "digest", unhex(sha2("payload", 256))
    )
    responses = materialize(
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest", "page_id")
        .count()
        .groupBy("digest")
        .agg(
            expr("max(struct(page_id, count)) AS response"),
            F.sum("count").alias("copies"),
        )
        .filter("copies > 1")
    )
    joined = pages.join(
        broadcast_if_small(responses, 256 * responses.count()), "digest", "left"
    )
    records = joined.selectExpr(
        "page_id",
        "url",
        "payload",
        "nullif(response.page_id, page_id) AS refers_to",
        "response.count <=> 1 AS has_one_response",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    build = partial(_build_archives, date=date, archive_bytes=archive_bytes)
    archives = corpus.map_batches(records, build, "archive binary")
    options = {"maxRecordsPerFile": 1, "mapreduce.output.basename": _OUTPUT_FILE_NAME}
    archives.selectExpr("string(archive)").write.options(**options).text(
        output_dir, "none"
    )


def _batch_by_size(items: Iterable, size_fn, target_size: int) -> Iterator[list]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _build_archives(
    batches: Iterator[pa.RecordBatch], date: str, archive_bytes: int
) -> Iterator[Columns]:
    records = (
        _build_record(date, **row)
        for batch in split_batches(batches)
        for row in batch.to_pylist()
    )
    for chunk in _batch_by_size(records, len, archive_bytes):
        yield [[warc_format.build_archive(chunk) + _LINE_FEED_FRAME]]


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    refers_to: int | None,
    has_one_response: bool,
) -> bytes:
    digest = warc_format.format_sha1_digest(payload)
    # A response and its revisits may be written by different tasks, so its record id is derived
    # from values they share. If several responses tie, revisits reference only the page id.
    response_key = f"{date} {page_id if refers_to is None else refers_to} {digest}"
    response_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, response_key).urn}>"
        if has_one_response
        else None
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": (refers_to is None and response_id)
        or f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        ),
        "WARC-Page-ID": "" if page_id is None else page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    raw_http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if refers_to is None:
        return warc_format.serialise_record(headers, raw_http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": response_id,
        "WARC-Refers-To-Page-ID": refers_to,
    }
    return warc_format.serialise_record(headers | revisit_headers, raw_http_headers)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            records = warc_format.iter_records(content.as_py())
            for chunk in _batch_by_size(
                records, lambda r: 1024 + len(r.payload or b""), 4 << 20
            ):
                columns = zip(*(vars(record).values() for record in chunk))
                yield [path.as_py()] * len(chunk), *map(list, columns)
