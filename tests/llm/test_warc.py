"""Tests for lossless WARC round trips and error reporting. All corrupt records are synthetic."""

import gzip
import random

import pytest

from erario.llm.warc import read_warc, resolve_revisits, write_warc
from erario.llm.warc_format import (
    FormatError,
    encode_chunked,
    encode_record,
    extract_http_payload,
)
from tests.llm.corpus import make_documents_df

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_segmented_records(record_id, block, size=20, total=None):
    """Split a content block into a WARC response record and its continuation records."""
    first, *rest = (
        block[offset : offset + size] for offset in range(0, len(block), size)
    )
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    records = [encode_record(response_headers | {"WARC-Segment-Number": 1}, first)]
    for segment_number, segment in enumerate(rest, 2):
        headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                (total or len(block)) if segment_number > len(rest) else None
            ),
        }
        records.append(encode_record(headers, segment))
    return records


@pytest.mark.parametrize("segment_bytes, chunk_bytes", [(50, 7), (16_384, 4096)])
def test_round_trip_preserves_page_payloads(
    spark, tmp_path, segment_bytes, chunk_bytes
):
    edge_case_html = "ñ😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n"
    rows = [
        (3, "http://example.org/a b\r\nX: y", edge_case_html),
        (1, None, edge_case_html),
        (None, "http://example.org/", edge_case_html),
        (5, "http://example.org/", None),
        (6, "http://example.org/", ""),
        *[(7, "http://example.org/", "twice " * 30)] * 2,
        (8, "http://example.org/", "long é" * 40_000),
    ]
    archive_dir = tmp_path / "archives"
    write_warc(
        make_documents_df(spark, rows, PAGES_SCHEMA),
        str(archive_dir),
        segment_bytes,
        chunk_bytes,
    )
    records = resolve_revisits(
        read_warc(spark, str(archive_dir)), "page_id", "payload"
    ).collect()

    payloads = [(row.page_id, bytes((row.original or row).payload)) for row in records]
    expected = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert sorted(payloads, key=repr) == sorted(expected, key=repr)
    revisits = [row for row in records if row.record_type == "revisit"]
    assert {row.page_id: row.original.page_id for row in revisits} == {
        3: 1,
        None: 1,
        6: 5,
    }
    urls = {row.page_id: row.url for row in records}
    assert (urls[1], urls[3]) == ("about:blank", "http://example.org/a%20b%0D%0AX:%20y")
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and b"WARC-Type: continuation" in decompressed
    )


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_warc(
        make_documents_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "a"),
        min_revisit_bytes=4,
    )
    revisits = (
        read_warc(spark, str(tmp_path / "a"))
        .filter("record_type = 'revisit'")
        .collect()
    )
    assert [row.page_id for row in revisits] == [4]


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    payload = bytes(range(256))
    block = CHUNKED_RESPONSE_HEADERS + encode_chunked(payload, 33)
    gap_records = make_segmented_records("gap", block)
    headless_records = make_segmented_records("headless", block)
    records = [
        *make_segmented_records("whole", block),
        *make_segmented_records("whole", block)[1:3],
        *gap_records[:2],
        *gap_records[3:],
        *headless_records[1:],
        *make_segmented_records("cut", block)[:-1],
        *make_segmented_records("length", block, total=len(block) + 1),
        *make_segmented_records("conflict", block),
        make_segmented_records("conflict", block[::-1])[2],
        *make_segmented_records("framing", block[:-5]),
        encode_record(
            {"WARC-Record-ID": "digest", "WARC-Payload-Digest": "sha1:" + "A" * 32}, b""
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    valid_record = encode_record({"WARC-Record-ID": "\r\n folded"}, b"kept")
    (tmp_path / "c.warc").write_bytes(
        valid_record + encode_record({}, b"0123456789")[:-9]
    )

    actual = read_warc(spark, str(tmp_path)).collect()
    assert len(actual) == 10
    assert {row.record_id: row.problem or row.payload for row in actual} == {
        "whole": payload,
        **dict.fromkeys(["gap", "headless", "cut"], "missing segment"),
        "length": "wrong total length",
        "conflict": "conflicting segments",
        "framing": "broken chunk framing",
        "digest": "wrong payload digest",
        "folded": b"kept",
        None: "damaged archive",
    }


def test_corrupt_gzip_does_not_affect_earlier_records_or_other_archives(
    spark, tmp_path
):
    def make_gzip_member(record_id):
        return gzip.compress(
            encode_record({"WARC-Record-ID": record_id}, random.randbytes(200_000))
        )

    (tmp_path / "cut.warc.gz").write_bytes(
        make_gzip_member("a") + make_gzip_member("lost")[:-500]
    )
    (tmp_path / "gap.warc.gz").write_bytes(
        make_gzip_member("b") + b"junk" + make_gzip_member("lost")
    )
    (tmp_path / "sound.warc.gz").write_bytes(make_gzip_member("c"))
    records = read_warc(spark, str(tmp_path)).collect()
    outcomes = sorted(row.problem or row.record_id for row in records)
    assert outcomes == ["a", "b", "c", "damaged archive", "damaged archive"]


def test_chunk_extensions_and_trailers_are_dropped():
    body = b"2;a=b\r\nab\r\nA\r\n0123456789\r\n0\r\nX: y\r\n\r\n"
    assert extract_http_payload(CHUNKED_RESPONSE_HEADERS + body) == b"ab0123456789"
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n2\r\nab") == b"2\r\nab"
    with pytest.raises(FormatError):
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + b"3\r\nab\r\n0\r\n\r\n")


def test_handles_empty_input(spark, tmp_path):
    write_warc(make_documents_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert (
        resolve_revisits(read_warc(spark, str(tmp_path / "none")), "page_id").collect()
        == []
    )
