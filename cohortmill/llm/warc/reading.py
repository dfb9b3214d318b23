"""Read WARC files and reassemble segmented records."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm.tasks import Columns, map_partitions
from cohortmill.llm.warc import records
from cohortmill.llm.warc.records import CorruptArchiveError, Segment, parse_int
from cohortmill.operators.joins import join_lookup
from cohortmill.runtime import materialize

RECORD_COLUMNS = {
    "record_id": "string",
    "record_type": "string",
    "page_id": "bigint",
    "url": "string",
    "refers_to_record": "string",
    "http_status": "int",
    "payload": "binary",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "n_segments": "int",
    "problem": "string",
}
SEGMENT_COLUMNS = {
    "origin": "string",
    "number": "bigint",
    "total_length": "bigint",
    "block": "binary",
    "fields": "string",
}
BYTES_PER_BATCH = 4 << 20


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of `.warc` and `.warc.gz` files into one row per logical record; see `RECORD_COLUMNS`.

    A record's segments may be spread across files, out of order or duplicated. They are grouped by
    origin, sorted by number and validated against the total length. Chunked transfer encoding is decoded,
    and the payload is validated against its declared SHA-1. An invalid record is returned with `problem`
    set and a null payload; a corrupt file yields its readable records plus one such error row.

    Each task holds one file in memory at a time. Files are scanned twice, once for unsegmented records and
    once for segments, so that only the segments are shuffled.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path", "content")
    unsegmented = map_partitions(
        files,
        lambda batches: _batch_rows(_read_unsegmented_records(batches), RECORD_COLUMNS),
        _to_ddl(RECORD_COLUMNS),
    )
    segments = map_partitions(
        files,
        lambda batches: _batch_rows(_read_segments(batches), SEGMENT_COLUMNS),
        _to_ddl(SEGMENT_COLUMNS),
    )
    grouped = (
        segments.repartition("origin")
        .distinct()
        .groupBy("origin")
        .agg(
            F.max("fields").alias("fields"),
            F.collect_list(F.struct(*Segment._fields)).alias("segments"),
        )
    )
    reassembled = map_partitions(
        grouped,
        lambda batches: _batch_rows(_reassemble_records(batches), RECORD_COLUMNS),
        _to_ddl(RECORD_COLUMNS),
    )
    return unsegmented.union(reassembled)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Deduplicate records and join each revisit to its response's payload columns and page id (as `refers_to`).

    `problem` is set on revisits whose response is missing or corrupt. The rows are materialized and
    shuffled, so drop `payload` first if only sizes and digests are needed.
    """
    records_df = materialize(records_df.distinct())
    payload_columns = [
        name for name in ("payload", "payload_bytes") if name in records_df.columns
    ]
    join_keys = ["refers_to_record", "payload_digest"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records_df.filter(is_revisit).drop(*payload_columns)
    responses = (
        records_df.filter(~is_revisit & F.col("problem").isNull())
        .select(
            F.col("record_id").alias(join_keys[0]),
            join_keys[1],
            F.col("page_id").alias("refers_to"),
            *payload_columns,
        )
        .join(revisits.select(*join_keys).distinct(), join_keys, "left_semi")
        .dropDuplicates(join_keys)
    )
    unresolved_error = F.when(
        F.col("payload_bytes").isNull(), "the revisited response is missing"
    )
    resolved = join_lookup(revisits, responses, join_keys, "left").withColumn(
        "problem", F.coalesce("problem", unresolved_error)
    )
    return records_df.filter(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _read_unsegmented_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for file in _rows(batches):
        try:
            for fields, block in records.parse_archive(file["content"]):
                if not _get_origin_id(fields):
                    yield _decode_record(
                        fields,
                        [
                            Segment(
                                1, None if _is_segment(fields) else len(block), block
                            )
                        ],
                    )
        except CorruptArchiveError as error:
            yield {"problem": f"{error}: {file['path']}"}


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for file in _rows(batches):
        # Safe to suppress: `_read_unsegmented_records` hits the same error and reports it.
        with suppress(CorruptArchiveError):
            for fields, block in records.parse_archive(file["content"]):
                if origin := _get_origin_id(fields):
                    yield {
                        "origin": origin,
                        "number": parse_int(fields.get("warc-segment-number")),
                        "total_length": parse_int(
                            fields.get("warc-segment-total-length")
                        ),
                        "block": block,
                        "fields": (
                            None if _is_continuation(fields) else json.dumps(fields)
                        ),
                    }


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for group in _rows(batches):
        fields = (
            json.loads(group["fields"])
            if group["fields"]
            else {"warc-record-id": group["origin"]}
        )
        yield _decode_record(
            fields, [Segment(**segment) for segment in group["segments"]]
        )


def _is_continuation(fields: dict[str, str]) -> bool:
    return fields.get("warc-type") == "continuation"


def _is_segment(fields: dict[str, str]) -> bool:
    return _is_continuation(fields) or "warc-segment-number" in fields


def _get_origin_id(fields: dict[str, str]) -> str | None:
    """Return the id of the logical record that a segment belongs to, or None for an unsegmented record."""
    if _is_segment(fields):
        return fields.get(
            "warc-segment-origin-id" if _is_continuation(fields) else "warc-record-id"
        )
    return None


def _decode_record(fields: dict[str, str], segments: Sequence[Segment]) -> dict:
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": records.parse_digest(fields.get("warc-payload-digest")),
        "n_segments": len(segments),
    }
    try:
        row["http_status"], body, is_chunked = records.parse_response(
            records.join_segments(segments)
        )
        if row["record_type"] == "revisit":
            return row
        payload = records.dechunk(body) if is_chunked else body
        digest = hashlib.sha1(payload).hexdigest()
        # Some crawlers compute the digest before decoding the chunked transfer encoding.
        if (
            row["payload_digest"] not in (None, digest)
            and row["payload_digest"] != hashlib.sha1(body).hexdigest()
        ):
            raise CorruptArchiveError("the payload does not match its digest")
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    except CorruptArchiveError as error:
        return row | {"problem": str(error)}


def _batch_rows(rows: Iterable[dict], columns: Iterable[str]) -> Iterator[Columns]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row.values() if isinstance(value, (bytes, str))
        )
        if batch_bytes >= BYTES_PER_BATCH:
            yield {name: [row.get(name) for row in batch] for name in columns}
            batch, batch_bytes = [], 0
    yield {name: [row.get(name) for row in batch] for name in columns}


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
