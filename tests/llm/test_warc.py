"""Tests for WARC round trips and corruption reporting. All pages and corrupt records are synthetic."""

import gzip
import random
import zlib

import pytest
from pyspark.sql import functions as F

from cohortmill.llm import queries
from cohortmill.llm.warc import read_records, resolve_revisits, write_archives
from cohortmill.llm.warc.records import (
    CorruptArchiveError,
    dechunk,
    format_digest,
    format_record,
    parse_archive,
)
from cohortmill.llm.warc.writing import ArchiveLayout
from cohortmill.runtime import create_local_df
from tests.comparing import assert_df_equal, collect_sorted_rows
from tests.llm.corpus import generate_words, run_reference_sql, with_clashing_columns

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS + b"5;note=x\r\nhello\r\nA\r\n, archives\r\n0\r\nA: b\r\n\r\n"
)


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id bigint, url string, html string")


def make_segmented_records(
    record_id: str, total: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    """Split `CHUNKED_RESPONSE` into three WARC records with segment boundaries inside its HTTP chunks."""
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    return [
        format_record(
            {
                "WARC-Type": "response",
                "WARC-Record-ID": record_id,
                "WARC-Segment-Number": 1,
            },
            CHUNKED_RESPONSE[:50],
        ),
        format_record(
            continuation_headers | {"WARC-Segment-Number": 2}, CHUNKED_RESPONSE[50:70]
        ),
        format_record(
            continuation_headers
            | {"WARC-Segment-Number": 3, "WARC-Segment-Total-Length": total},
            CHUNKED_RESPONSE[70:],
        ),
    ]


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return members


def test_sample_pages_match_reference_sql(spark, data_dir):
    valid_df = queries.archive_pages(spark, data_dir).filter(F.col("problem").isNull())
    assert_df_equal(
        valid_df.drop("n_segments", "problem"),
        run_reference_sql(data_dir, "page_payloads"),
    )


def test_edge_case_pages_round_trip_across_segments_and_files(
    spark, tmp_path, as_if_large
):
    long_text = " ".join(generate_words("long", 20_000))
    html_bodies = [
        None,
        "",
        "\0é😀",
        "\r\n0\r\n\r\nWARC/1.1\r\n",
        long_text,
        long_text,
        *["é" * 500] * 3,
        *["x" * 999] * 2,
    ]
    rows = [
        (page_id, f"http://example.test/{page_id}", html)
        for page_id, html in enumerate(html_bodies)
    ]
    rows += [
        rows[5],
        rows[6],
        (None, None, "é" * 500),
        (-1, "http://example.test/a b\r\nWARC-Type: x", "y"),
    ]
    layout = ArchiveLayout(chunk_bytes=100, segment_bytes=700, file_bytes=50_000)
    write_archives(
        with_clashing_columns(make_pages_df(spark, rows), "original"),
        f"{tmp_path}/out",
        layout,
    )

    records_by_page_id = {
        row.page_id: row
        for row in resolve_revisits(read_records(spark, f"{tmp_path}/out")).collect()
    }
    assert {
        page_id: bytes(row.payload).decode()
        for page_id, row in records_by_page_id.items()
    } == {row[0]: row[2] or "" for row in rows}
    revisits = {
        page_id: row.refers_to
        for page_id, row in records_by_page_id.items()
        if row.record_type == "revisit"
    }
    assert revisits == {4: 5, 6: 8, 7: 8, None: 8}
    assert {row.problem for row in records_by_page_id.values()} == {None}
    assert records_by_page_id[5].n_segments > 200
    assert (records_by_page_id[None].url, records_by_page_id[-1].url) == (
        "about:blank",
        "http://example.test/a%20b%0D%0AWARC-Type:%20x",
    )

    members = [
        member
        for path in tmp_path.glob("out/*.warc.gz")
        for member in split_gzip_members(path.read_bytes())
    ]
    assert {len(list(parse_archive(member))) for member in members} == {1}


def test_reassembles_out_of_order_segments_and_reports_all_errors(spark, tmp_path):
    response_headers = {"WARC-Type": "response"}
    records = [
        *make_segmented_records("sound") * 2,
        *make_segmented_records("gap")[::2],
        *make_segmented_records("headless")[1:],
        *make_segmented_records("endless")[:2],
        *make_segmented_records("short", total=len(CHUNKED_RESPONSE) + 1),
        *[
            *make_segmented_records("forked"),
            make_segmented_records("forked")[1].replace(b"hello", b"HELLO"),
        ],
        format_record(
            response_headers | {"WARC-Record-ID": "unframed"}, CHUNKED_RESPONSE[:-12]
        ),
        format_record(
            response_headers
            | {
                "WARC-Record-ID": "altered",
                "WARC-Payload-Digest": format_digest(bytes(20)),
            },
            CHUNKED_RESPONSE,
        ),
        format_record(
            {"WARC-Type": "warcinfo", "WARC-Record-ID": "\r\n\tfolded"},
            b"software: none",
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "plain.warc").write_bytes(b"".join(records[:8]))
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[8:])) + gzip.compress(records[0])[:30]
    )

    file_error_row, *record_rows = collect_sorted_rows(
        read_records(spark, str(tmp_path)), "record_id", "payload", "problem"
    )
    assert file_error_row[2].startswith(
        "the archive's compression is broken"
    ) and file_error_row[2].endswith("cut.warc.gz")
    assert record_rows == [
        ("altered", None, "the payload does not match its digest"),
        ("endless", None, "the last segment is missing"),
        ("folded", b"software: none", None),
        ("forked", None, "a segment is missing or exists in two versions"),
        ("gap", None, "a segment is missing or exists in two versions"),
        ("headless", None, "a segment is missing or exists in two versions"),
        ("short", None, "the segments do not add up to the total length"),
        ("sound", b"hello, archives", None),
        ("unframed", None, "the chunked framing is broken"),
    ]


def test_revisit_reports_missing_original_response(spark, tmp_path):
    (tmp_path / "only.warc").write_bytes(
        format_record({"WARC-Type": "revisit", "WARC-Refers-To": "lost"}, b"")
    )
    resolved_df = resolve_revisits(read_records(spark, str(tmp_path)))
    assert collect_sorted_rows(resolved_df, "payload", "problem") == [
        (None, "the revisited response is missing")
    ]


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nhell\r\n0\r\n\r\n",
        b"-1\r\n\r\n",
        b"1\r\na\r\n",
        b"f" * 16 + b"\r\na",
    ],
)
def test_dechunk_rejects_malformed_chunked_encoding(body):
    with pytest.raises(CorruptArchiveError):
        dechunk(body)


def test_record_larger_than_16_mib_is_valid_gzip(spark, tmp_path):
    large_page_df = spark.range(1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat('x', int(id) + 17000000) AS html"
    )
    write_archives(
        large_page_df, f"{tmp_path}/out", ArchiveLayout(segment_bytes=1 << 30)
    )
    assert collect_sorted_rows(
        read_records(spark, f"{tmp_path}/out"), "payload_bytes", "n_segments"
    ) == [(17_000_000, 1)]


def test_empty_input_writes_no_records_and_existing_output_path_raises(spark, tmp_path):
    write_archives(make_pages_df(spark, []), f"{tmp_path}/out")
    assert resolve_revisits(read_records(spark, f"{tmp_path}/out")).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_archives(make_pages_df(spark, []), f"{tmp_path}/out")
