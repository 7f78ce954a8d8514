"""Byte-level encoding and parsing of WARC 1.1 records and the HTTP responses they contain."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from io import BytesIO

HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_CRLF = b"\r\n"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message describes the problem."""


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting fields whose value is None."""
    header_fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in header_fields.items()
        if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + 2 * _CRLF,
        compresslevel=1,
        mtime=0,
    )


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` for each record in a plain or gzipped archive, with lowercased field names."""
    stream = (
        gzip.GzipFile(fileobj=BytesIO(archive))
        if archive.startswith(b"\x1f\x8b")
        else BytesIO(archive)
    )
    try:
        while version := stream.readline():
            if not version.strip():
                continue
            fields = {}
            while line := stream.readline().strip():
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip(" \t")
            length = number(fields.get("content-length"))
            if (
                not version.startswith(b"WARC/")
                or length is None
                or not 0 <= length < 1 << 31
            ):
                raise WarcFormatError("damaged archive")
            block = stream.read(length)
            if len(block) < length:
                raise WarcFormatError("damaged archive")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcFormatError("damaged archive") from error


def number(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, returning None if it is missing or invalid."""
    if (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(1 << 63) <= int(value) < 1 << 63
    ):
        return int(value)
    return None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply HTTP chunked transfer encoding to a payload."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding any chunked transfer encoding. Trailers are dropped."""
    header, separator, body = message.partition(2 * _CRLF)
    if not separator:
        raise WarcFormatError("bad HTTP header")
    if not _CHUNKED_HEADER_PATTERN.search(header):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != _CRLF:
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    raise WarcFormatError("bad chunk framing")
