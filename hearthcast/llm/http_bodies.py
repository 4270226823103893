"""Parse the status and media type of archived HTTP messages, and decode their bodies.

Crawlers store responses in wire format: often chunked, and usually compressed.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping

import pyarrow as pa

# Maps HTTP encoding names to the Arrow codecs that decompress them.
_CODECS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}

_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")
_READ_SIZE_BYTES = 1 << 16


def parse_status_code(headers: Mapping[str, str]) -> int | None:
    """Return the status code of a response, or None for any other message."""
    match = _STATUS_LINE.match(headers.get(":start", ""))
    return int(match[1]) if match else None


def parse_media_type(headers: Mapping[str, str]) -> str | None:
    """Return the lowercased content type without parameters, such as ``text/html``."""
    return headers.get("content-type", "").partition(";")[0].strip().lower() or None


def decoded_body(
    headers: Mapping[str, str], payload: bytes, max_bytes: int
) -> bytes | None:
    """Decode the payload's transfer and content encodings, in reverse order of application.

    Returns None if an encoding is unsupported, or if the payload is corrupt, is truncated or
    decompresses to more than ``max_bytes``.
    """
    encodings = ",".join(
        headers.get(name, "") for name in ("content-encoding", "transfer-encoding")
    )
    try:
        for encoding in reversed(re.findall(r"[^,\s]+", encodings.lower())):
            if encoding == "chunked":
                payload = _decode_chunked(payload)
            elif encoding == "deflate":
                payload = _inflate(payload, max_bytes)
            elif encoding in _CODECS:
                payload = _decompress(payload, _CODECS[encoding], max_bytes)
            elif encoding != "identity":
                return None
    except (ValueError, OSError, zlib.error):
        return None
    return payload


def _decode_chunked(payload: bytes) -> bytes:
    chunks, offset = [], 0
    while header := _CHUNK_START.match(payload, offset):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        if not (terminator := _CHUNK_END.match(payload, header.end() + size)):
            break
        chunks.append(payload[header.end() : terminator.start()])
        offset = terminator.end()
    raise ValueError("a chunk does not have the size that it states")


def _inflate(payload: bytes, max_bytes: int) -> bytes:
    """Decompress deflate data, which servers send both with and without a zlib header."""
    header = int.from_bytes(payload[:2])
    has_header = header >> 8 & 15 == zlib.DEFLATED and header % 31 == 0
    decompressor = zlib.decompressobj(zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS)
    body = decompressor.decompress(payload, max_bytes + 1)
    if len(body) > max_bytes or not decompressor.eof:
        raise ValueError("the body is too large or cut short")
    return body


def _decompress(payload: bytes, codec: str, max_bytes: int) -> bytes:
    body = bytearray()
    with pa.CompressedInputStream(pa.BufferReader(payload), codec) as stream:
        while chunk := stream.read(_READ_SIZE_BYTES):
            body += chunk
            if len(body) > max_bytes:
                raise ValueError("the body is too large")
    return bytes(body)
