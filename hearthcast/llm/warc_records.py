"""Serialize and parse WARC records (ISO 28500), reading headers eagerly and content lazily."""

from __future__ import annotations

import gzip
import io
import math
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

from hearthcast.sources.schemas import SourceError

Headers = dict[str, str]

_MAX_LINE_BYTES = 1 << 20
_HEAD_BYTES = 2048

# Header of a gzip member whose only extra field, "sl", holds its compressed and uncompressed sizes.
# Wget also writes this field. It lets readers skip a record without decompressing it.
_MEMBER_HEADER_FORMAT = "<4s6s6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_MAGIC = b"\x1f\x8b\x08\x04"
_SIZE_FIELD = b"\x0c\x00sl\x08\x00"


def serialize_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, optionally as its own gzip member. Line breaks in headers are escaped."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        f"{k}: {v}".replace("\r", "%0D").replace("\n", "%0A") for k, v in fields.items()
    )
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    if not compress:
        return record
    body = zlib.compress(record, level=3, wbits=-zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record))
    sizes = (_MEMBER_HEADER_BYTES + len(body), len(record))
    return (
        struct.pack(
            _MEMBER_HEADER_FORMAT, _MAGIC, b"\0\0\0\0\0\xff", _SIZE_FIELD, *sizes
        )
        + body
    )


def read_records(
    file: BinaryIO, start: int, end: int
) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a callable that reads its content.

    The offsets ``start`` and ``end`` must be on record boundaries. Content that is not requested
    before advancing to the next record is skipped. For uncompressed files and gzip members with a
    size field, skipped content is never read.
    """
    file_size = file.seek(0, io.SEEK_END)
    while start < end:
        file.seek(start)
        head = file.read(_HEAD_BYTES)
        padded = head.ljust(_MEMBER_HEADER_BYTES)
        magic, _, extra_field, member_size, _ = struct.unpack_from(
            _MEMBER_HEADER_FORMAT, padded
        )
        if (magic, extra_field) != (
            _MAGIC,
            _SIZE_FIELD,
        ) or not 0 < member_size <= file_size - start:
            file.seek(start)
            if not head.startswith(_MAGIC[:2]):
                yield from _iter_records(file, end)
            elif end == file_size:
                yield from _iter_records(gzip.GzipFile(fileobj=file))
            else:
                raise SourceError(
                    "gzip members that do not state their size cannot be split"
                )
            return
        yield _read_gzip_member(file, start, member_size, head)
        start += member_size


def split_http(block: bytes) -> tuple[Headers, bytes]:
    """Split an HTTP message into headers and raw body. The start line is stored as ``:start``."""
    stream = io.BytesIO(block)
    start_line = stream.readline().strip().decode(errors="replace")
    return {":start": start_line} | _read_headers(stream), stream.read()


def _read_gzip_member(
    file: BinaryIO, start: int, member_size: int, head: bytes
) -> tuple[Headers, Callable[[], bytes]]:
    def read_full_record() -> tuple[Headers, Callable[[], bytes]]:
        file.seek(start)
        return next(_iter_records(io.BytesIO(gzip.decompress(file.read(member_size)))))

    decompressed_head = zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(
        head, _HEAD_BYTES
    )
    if b"\r\n\r\n" not in decompressed_head:
        return read_full_record()
    return (
        next(_iter_records(io.BytesIO(decompressed_head)))[0],
        lambda: read_full_record()[1](),
    )


def _iter_records(
    stream: BinaryIO, stop: float = math.inf
) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    def read_content() -> bytes:
        block = stream.read(length)
        if len(block) < length:
            raise SourceError("the last record is cut short")
        return block

    while stream.tell() < stop and (line := stream.readline(_MAX_LINE_BYTES)):
        if line.isspace():
            continue
        headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
        if not headers.get("content-length", "").isdecimal():
            raise SourceError(f"no record with a length starts at {line[:40]!r}")
        length = int(headers["content-length"])
        content_end = stream.tell() + length
        yield headers, read_content
        stream.seek(content_end)
        if not stream.read(1).isspace():
            raise SourceError("a record does not end where its length says")


def _read_headers(stream: BinaryIO) -> Headers:
    """Parse headers up to the first empty line, joining folded lines and repeated fields."""
    headers: Headers = {}
    name = ""
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip(
        "\r\n"
    ):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
