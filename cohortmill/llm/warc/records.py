"""Serialization and parsing of WARC records and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
CHUNK_HEADER = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
STATUS_LINE = re.compile(rb"HTTP/[\d.]+ (\d{3})")
# Maximum size of a single Spark row.
MAX_BLOCK_BYTES = 2**31 - 1


class CorruptArchiveError(ValueError):
    """Raised when an archive or record is malformed or does not match its headers."""


class Segment(NamedTuple):
    number: int | None
    total_length: int | None
    block: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + 2 * CRLF
    )


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(headers, block)` for each record in a plain or gzipped archive. Header names are lowercased."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content[:2] == GZIP_MAGIC
        else io.BytesIO(content)
    )
    try:
        for line in iter(stream.readline, b""):
            if not line.strip():
                continue
            headers = _read_fields(stream) if line.startswith(b"WARC/") else {}
            length = parse_int(headers.get("content-length"))
            if length is None or not 0 <= length <= MAX_BLOCK_BYTES:
                raise CorruptArchiveError("no record starts where one should")
            block = stream.read(length)
            if len(block) < length:
                raise CorruptArchiveError("the archive ends inside a record")
            yield headers, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError("the archive's compression is broken") from error


def join_segments(segments: Sequence[Segment]) -> bytes:
    """Reassemble a logical record's block from its deduplicated segments, given in any order."""
    sorted_segments = sorted(segments, key=lambda segment: segment.number or 0)
    if [segment.number for segment in sorted_segments] != list(
        range(1, len(sorted_segments) + 1)
    ):
        raise CorruptArchiveError("a segment is missing or exists in two versions")
    if sorted_segments[-1].total_length is None:
        raise CorruptArchiveError("the last segment is missing")
    block = b"".join(segment.block for segment in sorted_segments)
    if len(block) != sorted_segments[-1].total_length:
        raise CorruptArchiveError("the segments do not add up to the total length")
    return block


def format_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Serialize a chunked HTTP response. If `payload` is None, omit the body, as revisit records do."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return head
    return head + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in [*split_bytes(payload, chunk_bytes), b""]
    )


def parse_response(block: bytes) -> tuple[int | None, bytes, bool]:
    """Parse an HTTP response into `(status, raw_body, is_chunked)`. A non-HTTP block is returned as the body."""
    stream = io.BytesIO(block)
    status_match = STATUS_LINE.match(stream.readline())
    if not status_match:
        return None, block, False
    is_chunked = (
        _read_fields(stream).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return int(status_match[1]), stream.read(), is_chunked


def dechunk(body: bytes) -> bytes:
    """Decode chunked transfer encoding, discarding any chunk extensions and trailers."""
    chunks, offset = [], 0
    while header := CHUNK_HEADER.match(body, offset):
        size = int(header[1], 16)
        if not size:
            return b"".join(chunks)
        offset = header.end() + size + len(CRLF)
        if body[offset - len(CRLF) : offset] != CRLF:
            break
        chunks.append(body[header.end() : header.end() + size])
    raise CorruptArchiveError("the chunked framing is broken")


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(digest: str | None) -> str | None:
    """Convert a labelled Base32 or Base16 SHA-1 digest to lowercase hex. Return None for any other input."""
    match = re.fullmatch(
        r"SHA-?1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", (digest or "").upper()
    )
    return match and (
        base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    )


def parse_int(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if the value is missing, invalid or out of range."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the first empty line, treating indented lines as continuations."""
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and headers:
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers
