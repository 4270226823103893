"""All HTTP messages in these tests, including the corrupt ones, are synthetic."""

import gzip
import zlib

import pyarrow as pa
import pytest

from hearthcast.llm.http_bodies import decoded_body
from tests.llm.corpus import generate_prose

BODY = generate_prose(1, 30_000).encode() + b"\r\n0\r\n\r\n"
COMPRESSORS = {
    "gzip": gzip.compress,
    "deflate": zlib.compress,
    "Deflate": lambda body: zlib.compress(body, wbits=-zlib.MAX_WBITS),
    "br": lambda body: pa.compress(body, "brotli", asbytes=True),
    "zstd": lambda body: pa.compress(body, "zstd", asbytes=True),
    "deflate, identity, gzip": lambda body: gzip.compress(zlib.compress(body)),
}


def encode_chunked(body, chunk_size=999):
    chunks = [
        body[offset : offset + chunk_size] for offset in range(0, len(body), chunk_size)
    ]
    return b"".join(
        b"%X;a=b\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


@pytest.mark.parametrize("coding", COMPRESSORS)
def test_compressed_chunked_body_round_trips(coding):
    headers = {"content-encoding": coding, "transfer-encoding": "chunked"}
    assert (
        decoded_body(headers, encode_chunked(COMPRESSORS[coding](BODY)), len(BODY))
        == BODY
    )


@pytest.mark.parametrize("coding", COMPRESSORS)
def test_truncated_mislabelled_or_oversized_body_returns_none(coding):
    headers = {"content-encoding": coding}
    compressed = COMPRESSORS[coding](BODY)
    assert decoded_body(headers, compressed[:-50], len(BODY)) is None
    assert decoded_body(headers, BODY, len(BODY)) is None
    assert decoded_body(headers, compressed, len(BODY) - 1) is None


@pytest.mark.parametrize(
    "stored", [b"3\r\nabc\r\n", b"2\r\nabc\r\n0\r\n\r\n", b"ff\r\na", b"<p>"]
)
def test_malformed_chunked_body_returns_none(stored):
    assert decoded_body({"transfer-encoding": "chunked"}, stored, 99) is None


def test_plain_body_ignores_size_limit_and_unknown_encoding_returns_none():
    assert decoded_body({}, BODY, 1) == BODY
    assert decoded_body({"content-encoding": "compress"}, BODY, len(BODY)) is None
