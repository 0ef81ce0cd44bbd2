"""WARC 1.1 records in Zstandard archives: a dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import zstandard

# Magic numbers for a Zstandard frame, the dictionary frame and a generic skippable frame.
# Skippable frame magic numbers, including the dictionary's, differ only in the lowest four bits.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
SKIPPABLE_MAGIC = struct.pack("<I", 0x184D2A50)
REQUIRED_FIELDS = ("warc-record-id", "warc-date", "warc-type", "content-length")

DICTIONARY_BYTES = 32 << 10
_TRAINING_SAMPLES = 256
_SAMPLE_BYTES = 8 << 10
_READ_BYTES = 8 << 10
_FIELD_NAME = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")


@dataclass(frozen=True)
class Record:
    """A parsed WARC record with lowercase header names. ``error`` is set for a corrupt frame."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialise_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, adding the block's length and digest and omitting None-valued headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def build_archive(records: Sequence[bytes]) -> bytes:
    """Compress serialised records into an archive, using a dictionary trained on a sample."""
    step = len(records) / _TRAINING_SAMPLES
    samples = [records[int(i * step)][:_SAMPLE_BYTES] for i in range(_TRAINING_SAMPLES)]
    dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8, f=16)
    compressor = zstandard.ZstdCompressor(
        level=3, dict_data=dictionary, write_checksum=True
    )
    dictionary_frame = (
        DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary.as_bytes()
    )
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def iter_records(archive: bytes) -> Iterator[Record]:
    """Yield each record in an archive. After a corrupt frame, reading resumes at the next one."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        start = offset
        try:
            if (
                archive[start + 1 : start + 4] == SKIPPABLE_MAGIC[1:]
                and archive[start] >> 4 == 5
            ):
                content, offset = _read_skippable_frame(archive, start)
                if archive.startswith(DICTIONARY_MAGIC, start):
                    decompressor = _create_decompressor(content)
            else:
                content, offset = _decompress_frame(decompressor, archive, start)
                yield _parse_record(content, start)
        except (ValueError, zstandard.ZstdError) as error:
            yield Record(start, error=str(error))
            if offset == start and (offset := archive.find(FRAME_MAGIC, start + 1)) < 0:
                return


def _read_skippable_frame(archive: bytes, start: int) -> tuple[bytes, int]:
    end = start + 8 + int.from_bytes(archive[start + 4 : start + 8], "little")
    if end > len(archive):
        raise ValueError("the skippable frame is cut off")
    return archive[start + 8 : end], end


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(FRAME_MAGIC):
        dictionary, _ = _decompress_frame(zstandard.ZstdDecompressor(), dictionary, 0)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, data: bytes, start: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``start`` and return its content and end offset."""
    stream, chunks = decompressor.decompressobj(), []
    for offset in range(start, len(data), _READ_BYTES):
        chunks.append(stream.decompress(data[offset : offset + _READ_BYTES]))
        if stream.eof:
            return b"".join(chunks), min(offset + _READ_BYTES, len(data)) - len(
                stream.unused_data
            )
    raise ValueError("the frame is cut off")


def _parse_record(content: bytes, offset: int) -> Record:
    raw_headers, _, body = content.partition(b"\r\n\r\n")
    version, *lines = _unfold_header_lines(raw_headers)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("the record has no WARC version")
    headers = _fields(lines)
    if not all(":" in line for line in lines) or not all(
        map(_FIELD_NAME.fullmatch, headers)
    ):
        raise ValueError("a header line is malformed")
    if missing := [name for name in REQUIRED_FIELDS if not headers.get(name)]:
        raise ValueError(f"the record lacks {', '.join(missing)}")
    block = body[:-4]
    content_length = headers["content-length"]
    if not (
        body.endswith(b"\r\n\r\n")
        and content_length.isdecimal()
        and int(content_length) == len(block)
    ):
        raise ValueError("the block does not have its stated length")

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(b"\r\n\r\n")
        http_headers = _fields(_unfold_header_lines(raw_http_headers)[1:])
    _check_digest(headers, "warc-block-digest", block)
    can_verify_payload = (
        "warc-truncated" not in headers and "transfer-encoding" not in http_headers
    )
    if can_verify_payload and headers["warc-type"] in ("response", "resource"):
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(offset, headers, http_headers, payload)


def _unfold_header_lines(raw_headers: bytes) -> list[str]:
    """Split raw headers into lines, unfolding continuation lines that start with whitespace."""
    return re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )


def _fields(lines: list[str]) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _check_digest(headers: dict[str, str], name: str, data: bytes) -> None:
    """Verify a base32 SHA-1 digest header. Other digest formats are not checked."""
    expected = headers.get(name, "").lower()
    if (
        re.fullmatch("sha1:[a-z2-7]{32}", expected)
        and expected != format_sha1_digest(data).lower()
    ):
        raise ValueError(f"the {name} does not match")
