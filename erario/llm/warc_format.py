"""Encode and decode WARC 1.1 records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"


class FormatError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def decode_records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (names lowercased) and block, decompressing gzip on the fly."""
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise FormatError("no record begins here")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(
                lines.pop().rstrip() + line if lines and line[:1].isspace() else line
            )
        pairs = (line.decode(errors="replace").partition(":") for line in lines)
        fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
        yield fields, _read_block(stream, number(fields, "content-length"))


def number(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a header field as a signed 64-bit integer, or return None if missing or invalid."""
    text = fields.get(name, "")
    is_int64 = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def encode_chunked(payload: bytes, size: int) -> bytes:
    """Apply HTTP chunked transfer encoding, with at most ``size`` bytes per chunk."""
    chunks = (
        payload[offset : offset + size] for offset in range(0, len(payload), size)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping chunk framing, extensions and trailers."""
    headers, separator, body = message.partition(b"\r\n\r\n")
    if not separator:
        raise FormatError("unfinished HTTP header")
    if not _CHUNKED_ENCODING_PATTERN.search(headers):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[size_match.end() : offset - 2])
    raise FormatError("broken chunk framing")


def sha1_base32(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used in ``WARC-Payload-Digest``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_block(stream: BinaryIO, length: int | None) -> bytes:
    """Read a block in chunks, so a corrupt length can't allocate more than the archive contains."""
    if length is None or length < 0:
        raise FormatError("a record lacks its length")
    chunks = []
    while length:
        chunks.append(stream.read(min(length, 1 << 20)))
        if not chunks[-1]:
            raise FormatError("a record ends early")
        length -= len(chunks[-1])
    return b"".join(chunks)
