"""Encode and decode WARC 1.1 records of HTTP responses, each compressed as a separate gzip member."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
STATUS_LINE = "HTTP/1.1 200 OK"
BLANK_LINE = b"\r\n\r\n"
GZIP_FORMAT, GZIP_LEVEL = 31, 3
READ_BYTES = 1 << 15


def encode(headers: Mapping[str, object], payload_bytes: int, body: bytes) -> bytes:
    """Serialize and compress one record, omitting null headers. `body` is empty for a revisit."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    block = _encode_headers(STATUS_LINE, http_headers) + body
    content_headers = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = (
        _encode_headers(VERSION, {**headers, **content_headers}) + block + BLANK_LINE
    )
    return zlib.compress(record, GZIP_LEVEL, GZIP_FORMAT)


def decode(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an uncompressed record into its headers and content block."""
    headers, remainder = parse_headers(record)
    length = int(headers.get("content-length", -1))
    if (
        not record.startswith(b"WARC/")
        or length < 0
        or remainder[length:] != BLANK_LINE
    ):
        raise ValueError("not exactly one WARC record")
    return headers, remainder[:length]


def parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers after the start line, keyed by lowercase name, and the remaining bytes."""
    header_bytes, _, remainder = message.partition(BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, remainder


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and decompressed content.

    Only one member is held in memory at a time.
    """
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(READ_BYTES)):
                raise ValueError(f"cut off in the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE
