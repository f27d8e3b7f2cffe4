"""Write web pages to WARC archives, and read archives back into complete payloads.

A record may be split into segments stored in any order across files. Only segmented records are
shuffled: their segments are grouped by origin id, sorted by segment number, validated against the
declared total length and reassembled. The chunked HTTP body is then decoded.
"""

import gzip
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct
from pyspark.sql.pandas.types import from_arrow_schema

from erario.llm import warc_format
from erario.llm.byte_streams import read_file_chunks, streams
from erario.llm.documents import with_text_key
from erario.llm.texts import SLICE_BYTES, slice_batches
from erario.llm.warc_format import FormatError, number
from erario.operators.joins import skewed_lookup_join
from erario.sources import files

_HTTP_HEADERS = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "origin": pa.string(),
        "number": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4_096,
    min_revisit_bytes: int = 0,
    archive_megabytes: int = 64,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest id is written as a
    response and the others as revisit records. Blocks larger than ``segment_bytes`` are split into
    continuation records, so page size is unlimited. Each record is a separate gzip member, as other
    tools expect.

    Null HTML is treated as empty and a null URL as ``about:blank``. A null id sorts last and is
    omitted from the headers. Rows with the same id and payload are all written as duplicate
    records. Other columns are ignored, and empty input produces an empty archive.
    """
    if not 0 < segment_bytes <= 1 << 23 or chunk_bytes < 1:
        raise ValueError("Sizes must be positive, and segment_bytes at most 8 MiB")
    payloads = with_text_key(pages, "page_id", "html", pages["url"])
    duplicates = (
        payloads.where(octet_length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
        .where("first < last")
        .drop("last")
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encode_page = partial(
        _encode_page_records,
        date=date,
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )

    # Spark's text writer supports any file system and commits safely, but appends a separator to
    # each row. A gzip member under 16 MiB ends in a zero byte, so use that byte as the separator.
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            records = itertools.chain.from_iterable(map(encode_page, batch.to_pylist()))
            members = b"".join(gzip.compress(record, 1, mtime=0) for record in records)
            yield pa.record_batch({"members": [members[:-1]]})

    encoded = skewed_lookup_join(payloads, duplicates, ["digest"]).mapInArrow(
        encode_batches, "members binary"
    )
    rows_per_file = max(1, (archive_megabytes << 20) // SLICE_BYTES)
    writer = encoded.select(col("members").cast("string")).write
    writer.option("maxRecordsPerFile", rows_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    _rename_archives(pages.sparkSession, output_dir)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path``, returning one row per logical record.

    Archives are streamed, so a task holds one record at a time regardless of archive size.

    The columns are ``archive``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to``
    (the referenced record id), ``payload`` and ``payload_digest`` (base32 SHA-1). Revisit records
    have a digest but no payload; see ``resolve_revisits``. Missing fields are null.

    Corrupt records are returned with ``problem`` set and a null payload. This covers missing or
    conflicting segments, length or digest mismatches, invalid framing and the unreadable remainder
    of an archive. Duplicate records are preserved, and empty archives produce no rows.
    """
    archives = read_file_chunks(spark, path)
    unsegmented = archives.mapInArrow(
        _parse_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    reassembled = (
        archives.mapInArrow(_parse_segments, from_arrow_schema(_SEGMENT_SCHEMA))
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
        .mapInArrow(_reassemble_records, from_arrow_schema(_RECORD_SCHEMA))
    )
    return unsegmented.unionByName(reassembled)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the referenced record, or null if none."""
    referenced_ids = records.select(col("refers_to").alias("record_id")).distinct()
    originals = (
        records.join(referenced_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min(struct(*columns)).alias("original"))
    )
    return skewed_lookup_join(records.drop("original"), originals, ["refers_to"])


def _encode_page_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    def make_record_id(page_key: int, segment_number: int = 1) -> str:
        name = f"{page_key}/{page['digest'].hex()}/{segment_number}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"

    payload = page["text"].encode()
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARS),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["owner"]),
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["doc_id"],
    }
    if page["first"] in (None, page["owner"]):
        block = _HTTP_HEADERS + warc_format.encode_chunked(payload, chunk_bytes)
    else:
        block = _HTTP_HEADERS
        fields["WARC-Type"], fields["WARC-Profile"] = (
            "revisit",
            _IDENTICAL_PAYLOAD_PROFILE,
        )
        fields["WARC-Refers-To"] = make_record_id(page["first"])

    first, *rest = (
        block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)
    )
    yield warc_format.encode_record(
        fields | {"WARC-Segment-Number": 1 if rest else None}, first
    )
    for segment_number, segment in enumerate(rest, 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(page["owner"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(rest) else None
            ),
        }
        yield warc_format.encode_record(continuation_fields, segment)


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    """Rename Spark's ``.txt`` output files to ``.warc.gz``."""
    for name in files.list_names(spark, output_dir):
        if name.endswith(".txt"):
            filesystem, source_path = files.get_fs_and_path(
                spark, f"{output_dir}/{name}"
            )
            _, target_path = files.get_fs_and_path(
                spark, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
            )
            filesystem.rename(source_path, target_path)


def _iter_raw_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, dict | None, bytes]]:
    """Yield (archive, fields, block) per record; fields is None for an unreadable remainder."""
    for archive, stream in streams(batches):
        try:
            for fields, block in warc_format.decode_records(stream):
                yield archive, fields, block
        except (FormatError, EOFError, gzip.BadGzipFile, zlib.error):
            yield archive, None, b""


def _parse_unsegmented_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        for archive, fields, block in _iter_raw_records(batches):
            if fields is None:
                yield {"archive": archive, "problem": "damaged archive"}
            elif "warc-segment-number" not in fields:
                yield _extract_metadata(archive, fields) | _decode_payload(
                    fields, block
                )

    return _to_record_batches(iter_rows(), _RECORD_SCHEMA, "payload")


def _parse_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "archive": archive,
            "origin": fields.get("warc-segment-origin-id")
            or fields.get("warc-record-id", archive),
            "number": number(fields, "warc-segment-number"),
            "fields": list(fields.items()),
            "block": block,
        }
        for archive, fields, block in _iter_raw_records(batches)
        if fields and "warc-segment-number" in fields
    )
    return _to_record_batches(rows, _SEGMENT_SCHEMA, "block")


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        row for batch in slice_batches(batches, "block") for row in batch.to_pylist()
    )
    records = itertools.starmap(
        _reassemble_segments, itertools.groupby(segments, itemgetter("origin"))
    )
    return _to_record_batches(
        itertools.chain.from_iterable(records), _RECORD_SCHEMA, "payload"
    )


def _reassemble_segments(origin: str, segments: Iterable[dict]) -> Iterator[dict]:
    """Reassemble a record from sorted segments, repeating it for each duplicate first segment."""
    by_number, n_copies, has_conflict = {}, 0, False
    for segment in segments:
        has_conflict |= (
            by_number.setdefault(segment["number"], segment)["block"]
            != segment["block"]
        )
        n_copies += segment["number"] == 1
    ordered = list(by_number.values())
    fields = dict(ordered[0]["fields"])
    block = b"".join(row["block"] for row in ordered)
    total_length = number(dict(ordered[-1]["fields"]), "warc-segment-total-length")
    if has_conflict:
        result = {"problem": "conflicting segments"}
    elif total_length is None or list(by_number) != list(range(1, len(ordered) + 1)):
        result = {"problem": "missing segment"}
    elif total_length != len(block):
        result = {"problem": "wrong total length"}
    else:
        result = _decode_payload(fields, block)
    record = (
        _extract_metadata(ordered[0]["archive"], fields)
        | {"record_id": origin}
        | result
    )
    return itertools.repeat(record, max(n_copies, 1))


def _extract_metadata(archive: str, fields: dict[str, str]) -> dict:
    return {
        "archive": archive,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": number(fields, "page-id"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
    }


def _decode_payload(fields: dict[str, str], block: bytes) -> dict:
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    expected_digest = (
        expected_digest if algorithm == "SHA1" and len(expected_digest) == 32 else None
    )
    if fields.get("warc-type") == "revisit":
        return {"payload_digest": expected_digest}
    try:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = warc_format.extract_http_payload(block) if is_http else block
    except FormatError as error:
        return {"problem": str(error)}
    digest = warc_format.sha1_base32(payload)
    if expected_digest not in (None, digest):
        return {"problem": "wrong payload digest"}
    return {"payload": payload, "payload_digest": digest}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by row count and the total bytes in ``binary_col``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get(binary_col) or b"")
        if batch_bytes >= SLICE_BYTES or len(batch) >= 4096:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
