"""Test WARC round trips and parsing of handcrafted archives. The pages and corruption are synthetic."""

import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from stopwise.llm.warc import build_payload_index, read_archives, write_archives
from stopwise.llm.warc_format import (
    HTTP_RESPONSE_HEADER,
    WarcFormatError,
    extract_http_payload,
    encode_record,
)
from stopwise.sources.literal import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_rows

SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE = (
    HTTP_RESPONSE_HEADER
    + b"5;note=1\r\nhello\r\nA\r\n, \r\nworld!\r\n0\r\nTrailer: x\r\n\r\n"
)


def make_segment_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    if segment_number == 1:
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": origin_id,
            "Content-Type": "application/http",
        }
    else:
        headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id}{segment_number}",
        }
        headers["WARC-Segment-Origin-ID"] = origin_id
    return encode_record(
        {
            **headers,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": total_length,
        },
        block,
    )


def test_decodes_and_validates_chunked_transfer_encoding():
    assert extract_http_payload(CHUNKED_RESPONSE) == b"hello, \r\nworld!"
    assert (
        extract_http_payload(b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\n0\r\n")
        == b"0\r\n"
    )
    for body in (b"5\r\nhello\r\n", b"4\r\nhello\r\n0\r\n\r\n", b"-1\r\n", b""):
        with pytest.raises(WarcFormatError):
            extract_http_payload(HTTP_RESPONSE_HEADER + body)


def test_edge_case_pages_round_trip_across_multiple_files(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n\0" * 20
    rows = [
        (5, "http://a/", warc_like_html),
        *[(3, "http://a/\r\nWARC-Type: x", warc_like_html)] * 2,
        (None, None, warc_like_html),
        (6, None, None),
        (7, "u", ""),
        (8, "u", "x" * 99),
        (9, "u", "x" * 99),
        (10, "u", "é" * 50),
        (11, "u", "é" * 50),
        (-12, "u", random.Random(1).randbytes(500_000).hex()),
    ]
    archive_dir = tmp_path / "archives"
    pages_df = with_conflicting_columns(create_literal_df(spark, rows, SCHEMA))
    write_archives(
        pages_df,
        str(archive_dir),
        segment_bytes=301,
        chunk_bytes=7,
        records_per_file=1000,
    )
    files = sorted(archive_dir.glob("warc-*.txt"))
    assert len(files) > 5
    assert all(
        gzip.decompress(file.read_bytes()).endswith(b"\r\n\r\n") for file in files
    )

    original_ids = {5: 3, None: 3, 11: 10}
    expected = Counter()
    for page_id, _, html in rows:
        body = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        expected[
            page_id,
            record_type,
            len(body),
            hashlib.sha256(body).hexdigest(),
            original_ids.get(page_id),
        ] += 1
    assert (
        Counter(
            map(
                tuple,
                build_payload_index(read_archives(spark, str(archive_dir))).collect(),
            )
        )
        == expected
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages_df, str(archive_dir))

    incomplete_dir = tmp_path / "unfinished"
    incomplete_dir.mkdir()
    (incomplete_dir / files[0].name).write_bytes(files[0].read_bytes())
    with pytest.raises(FileNotFoundError, match="not written to the end"):
        read_archives(spark, str(incomplete_dir))


def test_segments_are_reassembled_in_order_and_validated(spark, tmp_path):
    a = CHUNKED_RESPONSE[:30]
    b = CHUNKED_RESPONSE[30:-20]
    c = CHUNKED_RESPONSE[-20:]
    size = len(CHUNKED_RESPONSE)
    first_file_records = [
        make_segment_record("whole", 3, c, size),
        make_segment_record("whole", 2, b),
        make_segment_record("gap", 1, a),
        make_segment_record("short", 1, a),
        make_segment_record("open", 1, a),
        make_segment_record("forked", 1, a),
        make_segment_record("forked", 2, b + c, size),
    ]
    second_file_records = [
        make_segment_record("whole", 1, a),
        make_segment_record("whole", 2, b),
        make_segment_record("gap", 3, c, size),
        make_segment_record("short", 2, c, size),
        make_segment_record("orphan", 2, c, size),
        make_segment_record("forked", 2, c + b, size),
        encode_record({"WARC-Record-ID": "info"}, b"x"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(
        b"".join(first_file_records) + make_segment_record("cut", 1, a)[:40]
    )
    (tmp_path / "two.warc").write_bytes(gzip.decompress(b"".join(second_file_records)))
    rows = collect_rows(read_archives(spark, str(tmp_path)))
    assert len(rows) == 8
    assert {
        row["record_id"]: row["payload"] or row["problem"].split(":")[0] for row in rows
    } == {
        "whole": b"hello, \r\nworld!",
        "info": b"x",
        "gap": "missing segments",
        "open": "missing segments",
        "orphan": "missing segments",
        "short": "wrong total length",
        "forked": "conflicting segments",
        None: "damaged archive",
    }


def test_handles_empty_input(spark, tmp_path):
    write_archives(create_literal_df(spark, [], SCHEMA), str(tmp_path / "none"))
    assert (
        build_payload_index(read_archives(spark, str(tmp_path / "none"))).count() == 0
    )
