"""Write pages to WARC archives."""

from __future__ import annotations

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.tasks import Columns, map_batches
from cohortmill.llm.warc.records import (
    split_bytes,
    format_digest,
    format_record,
    format_response,
)
from cohortmill.operators.joins import join_lookup, join_wide
from cohortmill.runtime import run_concurrently, materialize
from cohortmill.sources.files import Folder

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Writer settings. Sizes are uncompressed bytes; blocks over `segment_bytes` use continuation records."""

    min_revisit_bytes: int = 1000
    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 256 << 20
    compression_level: int = 1
    captured_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


def write_archives(
    pages: DataFrame, path: str, layout: ArchiveLayout | None = None
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to `.warc.gz` files in `path`, which must not exist.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest (ID, URL)
    is stored as a response record and the others as revisit records. Each record is a separate gzip member.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and a null ID is omitted and sorts
    lowest. Invalid URL characters are percent-encoded. Duplicate rows get the same record ID.
    Other columns are ignored, and empty input produces a directory with no records.
    """
    layout = layout or ArchiveLayout()
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    page = F.struct(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.xxhash64(payload),
    )
    page = page.cast("struct<id: bigint, url: string, payload_hash: bigint>")
    captures = pages.select(page.alias("page"), payload.alias("payload"))
    captures = join_wide(captures, _find_revisits(captures, layout), "page", "left")
    members = map_batches(
        captures, partial(_build_gzip_members, layout=layout), "member binary"
    )

    # Use Spark's text writer for its commit protocol, which makes task retries safe on any file system.
    # It always appends a line separator, so use that to supply the trailing zero byte of each gzip member.
    writer = members.select(F.col("member").cast("string")).write
    writer.option(
        "maxRecordsPerFile", max(layout.file_bytes // layout.segment_bytes, 1)
    )
    writer.text(path, compression="none", lineSep="\0")
    folder = Folder(pages.sparkSession, path)
    run_concurrently(
        pages.sparkSession,
        lambda name: folder.move(name, f"{name.removesuffix('.txt')}.warc.gz"),
        folder.matching("part-*.txt"),
    )


def _find_revisits(captures: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Map each `page` with a duplicate payload to its `original`, shuffling digests instead of payloads."""
    content_key = F.struct(F.unhex(F.sha1("payload")), "page.payload_hash")
    candidates = captures.filter(F.octet_length("payload") >= layout.min_revisit_bytes)
    candidates = materialize(candidates.select("page", content_key.alias("content")))
    originals = candidates.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("pages")
    )
    duplicates = join_lookup(
        candidates, originals.filter(F.col("pages") > 1), ["content"]
    )
    return (
        duplicates.filter(F.col("page") != F.col("original"))
        .select("page", "original")
        .distinct()
    )


def _build_gzip_members(batch: pa.RecordBatch, layout: ArchiveLayout) -> Columns:
    date = layout.captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = []
    for capture in batch.to_pylist():
        for record in _build_records(date=date, layout=layout, **capture):
            member = gzip.compress(record, layout.compression_level, mtime=0)
            # Strip the trailing zero byte, which the writer adds back. It is the high byte of the record length,
            # so records of 16 MiB or more need an empty member appended to end in zero.
            members.append(
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            )
    return {"member": members}


def _build_records(
    page: dict, payload: bytes, original: dict | None, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    sha1 = hashlib.sha1(payload).digest()
    common_headers = {"WARC-Date": date, "WARC-Target-URI": _target_uri(page)}
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, sha1),
        **common_headers,
        "WARC-Payload-Digest": format_digest(sha1),
        "Page-ID": page["id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, sha1),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    block = format_response(None if original else payload, layout.chunk_bytes)
    first_segment, *remaining_segments = split_bytes(block, layout.segment_bytes)
    yield format_record(
        headers | {"WARC-Segment-Number": 1 if remaining_segments else None},
        first_segment,
    )
    for segment_number, segment in enumerate(remaining_segments, 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page, sha1, segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(remaining_segments) + 1 else None
            ),
        }
        yield format_record(continuation_headers, segment)


def _record_id(page: dict, sha1: bytes, segment_number: int = 1) -> str:
    """Build a deterministic record ID so a revisit can reference a response written by another task."""
    name = repr((page["id"], page["url"], sha1.hex(), segment_number))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)
