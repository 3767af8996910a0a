"""Helpers for WARC records (ISO 28500) in a seekable stream, uncompressed or as gzip members."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 8192


def gzip_member(record: bytes) -> bytes:
    compressor = zlib.compressobj(1, zlib.DEFLATED, _GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def find_record_end(
    stream: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the end offset of the candidate record at `offset`, or None if it is malformed."""
    stream.seek(offset)
    if compressed:
        return None if _skip_gzip_member(stream) is None else stream.tell()
    headers = _read_headers(stream)
    if headers is None or stream.tell() + int(headers["content-length"]) > file_size:
        return None
    stream.seek(stream.tell() + int(headers["content-length"]))
    return stream.tell() if stream.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def parse_records(
    data: bytes, compressed: bool
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (keyed by lowercase name) and payload of each record in `data`.

    `data` must start and end on record boundaries. HTTP headers are stripped from the payload.
    """
    data = zlib.decompress(data, _GZIP_WBITS) if compressed else data
    stream = io.BytesIO(data)
    while stream.tell() < len(data):
        headers = _read_headers(stream)
        block = (
            stream.read(min(int(headers["content-length"]), len(data)))
            if headers
            else b""
        )
        if headers is None or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                "a gzip member holds something other than whole WARC records"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(_BLANK_LINE)[2] if is_http else block


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    if stream.read(len(_VERSIONS[0])) not in _VERSIONS:
        return None
    headers, name = {}, ""
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if line.startswith((" ", "\t")) and headers:
            headers[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        name = name.lower()
        headers[name] = value.strip(" \t\r\n")
    length = headers.get("content-length", "")
    return headers if length.isdecimal() and len(length) < 20 else None


def _skip_gzip_member(stream: BinaryIO) -> int | None:
    """Skip one gzip member; return its decompressed size, or None if it is corrupt or truncated."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    size = 0
    while not decompressor.eof:
        chunk = stream.read(_READ_BYTES)
        if not chunk:
            return None
        try:
            size += len(decompressor.decompress(chunk))
        except zlib.error:
            return None
    stream.seek(stream.tell() - len(decompressor.unused_data))
    return size
