"""Spark tasks that split CSV files and archives into chunks, then realign and parse the chunks."""

import codecs
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import BinaryIO
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.sources.records import CsvChunk, QuoteScanner

Batches = Iterator[pa.RecordBatch]

# Chunk metadata covers both possible starting states.
# If the chunk starts at a record boundary: ``records`` is the record count, ``common_width`` is the
# field count if all records share one, ``header`` is the first record, and ``opens`` is whether the
# chunk ends inside a quoted field.
# If it starts inside a quoted field: ``closes`` is whether any record ends in the chunk, and
# ``stays_open`` is whether the chunk ends inside a quoted field.
CHUNK_SCHEMA = pa.schema(
    {
        "file_no": pa.int64(),
        "member_no": pa.int64(),
        "piece_no": pa.int64(),
        "content": pa.binary(),
        "problem": pa.string(),
        "records": pa.int64(),
        "common_width": pa.int64(),
        "header": pa.list_(pa.string()),
        "opens": pa.bool_(),
        "closes": pa.bool_(),
        "stays_open": pa.bool_(),
    }
)
CHUNK_KEY = ["file_no", "member_no", "piece_no"]
NOT_AN_ARCHIVE = "not_an_archive"

# What the standard library raises for corrupt, encrypted or unsupported archives.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def cut_cells(batches: Batches, separator: str, zipped: bool, size: int) -> Batches:
    """Split the files in the ``content`` column into ``CHUNK_SCHEMA`` rows.

    Archive members are decompressed one chunk at a time.
    """

    def generate_chunks() -> Iterator[dict]:
        for batch in batches:
            for file_no, content in zip(batch["file_no"].to_pylist(), batch["content"]):
                stream = io.BytesIO(content.as_py())
                chunks = (
                    _split_archive(stream, size)
                    if zipped
                    else _split_text(stream, 0, size)
                )
                yield from (chunk | {"file_no": file_no} for chunk in chunks)

    return _add_chunk_metadata(generate_chunks(), separator, size)


def cut_lines(
    batches: Batches, numbers: Mapping[str, int], separator: str, size: int
) -> Batches:
    """Group lines into ``CHUNK_SCHEMA`` rows.

    Each input line carries the ``uri`` and ``block`` that Spark read it from.
    """

    def generate_chunks() -> Iterator[dict]:
        counters = {}
        for batch in batches:
            line_ends = np.cumsum(pc.binary_length(batch["line"]).to_numpy() + 1)
            keys = (
                batch["uri"].dictionary_encode().indices,
                batch["block"],
                line_ends // size,
            )
            boundaries = np.flatnonzero(
                np.diff(np.stack(keys), prepend=-1, append=-1).any(axis=0)
            )
            for start, end in zip(boundaries, boundaries[1:]):
                uri = batch["uri"][start].as_py()
                block = batch["block"][start].as_py()
                # A block's chunk count is less than twice its size in bytes, so chunk numbers
                # increase monotonically within a file.
                chunk_no = next(counters.setdefault((uri, block), count(2 * block)))
                lines = pa.ListArray.from_arrays(
                    [start, end], batch["line"].cast(pa.binary())
                )
                content = pc.binary_join(lines, b"\n")[0].as_py() + b"\n"
                file_no = numbers[unquote(urlparse(uri).path)]
                yield {
                    "file_no": file_no,
                    "member_no": 0,
                    "piece_no": chunk_no,
                    "content": content,
                }

    return _add_chunk_metadata(generate_chunks(), separator, size)


def describe(batches: Batches, separator: str, size: int) -> Batches:
    """Add ``CHUNK_SCHEMA`` metadata to rows that have the ``CHUNK_KEY`` and ``content`` columns."""
    return _add_chunk_metadata(_rows(batches), separator, size)


def split_at_records(batches: Batches, separator: str) -> Batches:
    """Split each chunk into a leading record fragment, complete records, and a trailing fragment.

    Fragments of the same record share a ``piece_no``. ``opened_in`` identifies the chunk where the
    record began. If it is unterminated (``never_ends``), only its first fragment is emitted.
    """
    for row in _rows(batches):
        content = row["content"]
        scan = QuoteScanner(row["content"], separator, row["starts_open"])
        start = scan.line_ends.min(initial=len(content)) if row["starts_open"] else 0
        end = scan.line_ends.max(initial=start)
        parts = list(
            enumerate([content[start:end], content[end:]], 2 * row["piece_no"])
        )
        if start and not row["never_ends"]:
            parts.append((2 * row["opened_in"] + 1, content[:start]))
        keys = {
            "file_no": row["file_no"],
            "member_no": row["member_no"],
            "order": row["piece_no"],
        }
        if rows := [
            keys | {"piece_no": number, "content": part}
            for number, part in parts
            if part
        ]:
            yield pa.RecordBatch.from_pylist(rows)


def parse(batches: Batches, separator: str, schema: pa.Schema, size: int) -> Batches:
    """Parse chunks into data records, given the header ``width`` and column ``positions`` to select.

    Small chunks are parsed together, so that many small files cost no more than one large one.
    """
    for batch in batches:
        for chunks in _batch_chunks(batch, size):
            yield from _parse_chunks(chunks, separator, schema)


def _batch_chunks(chunks: pa.RecordBatch, size: int) -> Batches:
    """Group consecutive chunks into batches of about ``size`` bytes.

    A chunk with a quoted field that is never closed (``opens``) ends its batch.
    """
    lengths = pc.binary_length(chunks["content"]).to_numpy()
    has_unclosed_quote = chunks["opens"].to_numpy(zero_copy_only=False)
    start, batch_bytes = 0, 0
    for end, length in enumerate(map(int, lengths), 1):
        batch_bytes += length
        if (
            end == len(chunks)
            or has_unclosed_quote[end - 1]
            or batch_bytes + int(lengths[end]) > size
        ):
            yield chunks[start:end]
            start, batch_bytes = end, 0


def _parse_chunks(chunks: pa.RecordBatch, separator: str, schema: pa.Schema) -> Batches:
    contents = chunks["content"].to_pylist()
    file_no, has_header, prior_record_count, width = (
        chunks[name].to_numpy(zero_copy_only=False)
        for name in ("file_no", "has_header", "before", "width")
    )
    csv_chunk = CsvChunk(b"".join(contents), separator)
    boundaries = csv_chunk.records_before(np.cumsum([0, *map(len, contents)]))
    chunk_idx = np.repeat(np.arange(len(chunks)), np.diff(boundaries))
    offsets = prior_record_count + 1 - has_header - boundaries[:-1]
    record_numbers = np.arange(len(chunk_idx)) + offsets[chunk_idx]

    is_data = record_numbers > prior_record_count[chunk_idx]
    csv_chunk.keep(is_data)
    chunk_idx, record_numbers = chunk_idx[is_data], record_numbers[is_data]
    is_valid = csv_chunk.widths == width[chunk_idx]
    reasons = pc.if_else(is_valid, pa.scalar(None, pa.string()), "field_count")
    metadata = [file_no[chunk_idx], record_numbers, reasons, csv_chunk.texts(~is_valid)]
    positions = chunks["positions"].flatten().to_numpy().reshape(len(chunks), -1)
    yield pa.record_batch(
        metadata + csv_chunk.columns((pos[chunk_idx] for pos in positions.T), is_valid),
        schema,
    )
    if csv_chunk.ends_open:
        first_line = csv_chunk.rest().partition(b"\n")[0].decode()
        metadata = [
            file_no[-1],
            boundaries[-1] + offsets[-1],
            "unclosed_quote",
            first_line,
        ]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, metadata))], schema)


def _rows(batches: Batches) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _split_archive(stream: BinaryIO, size: int) -> Iterator[dict]:
    try:
        with zipfile.ZipFile(stream) as archive:
            for member_no, member in enumerate(archive.infolist()):
                with archive.open(member) as member_stream:
                    if member.filename.lower().endswith(".csv"):
                        yield from _split_text(member_stream, member_no, size)
                    # Read non-CSV members to EOF as well to verify their checksums.
                    while member_stream.read(io.DEFAULT_BUFFER_SIZE):
                        pass
    except _ARCHIVE_ERRORS:
        yield {"member_no": -1, "piece_no": 0, "problem": NOT_AN_ARCHIVE}


def _split_text(stream: BinaryIO, member_no: int, size: int) -> Iterator[dict]:
    for chunk_no, content in enumerate(
        iter(lambda: stream.read(size) + stream.readline(), b"")
    ):
        content = content if chunk_no else content.removeprefix(codecs.BOM_UTF8)
        content = content if content.endswith(b"\n") else content + b"\n"
        yield {"member_no": member_no, "piece_no": chunk_no, "content": content}


def _add_chunk_metadata(chunks: Iterable[dict], separator: str, size: int) -> Batches:
    rows, batch_bytes = [], 0
    for chunk in chunks:
        rows.append(
            chunk if "problem" in chunk else chunk | _facts(chunk["content"], separator)
        )
        batch_bytes += len(chunk.get("content", b""))
        if batch_bytes >= size:
            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _facts(content: bytes, separator: str) -> dict:
    try:
        content.decode()
    except UnicodeDecodeError:
        return {"content": None, "problem": "not_utf8"}
    scan = QuoteScanner(content, separator)
    in_quote_scan = QuoteScanner(content, separator, starts_open=True)
    field_counts = scan.count_fields(separator)
    widths = field_counts[field_counts > 0]
    record_ends = scan.line_ends[field_counts > 0]
    return {
        "records": len(widths),
        "common_width": (
            widths[0] if len(widths) and np.all(widths == widths[0]) else None
        ),
        "header": (
            CsvChunk(content[: record_ends[0]], separator).header()
            if len(widths)
            else None
        ),
        "opens": scan.ends_open,
        "closes": len(in_quote_scan.line_ends) > 0,
        "stays_open": in_quote_scan.ends_open,
    }
