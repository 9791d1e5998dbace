"""Decode raw HTTP bodies, which crawlers store in wire format, to text."""

import re
import zlib

import pyarrow as pa

_CHUNKED = re.compile(r"\ntransfer-encoding:.*chunked", re.IGNORECASE)
_COMPRESSED = re.compile(
    r"\ncontent-encoding:[ \t]*(gzip|x-gzip|deflate|br|zstd)", re.IGNORECASE
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,8})(?:;[^\n]*)?[ \r]*\n")
# Browsers scan this many bytes of a page for a charset declaration.
_CHARSET_SNIFF_BYTES = 1024
# A body that decompresses to more than this is treated as a decompression bomb.
_MAX_DECOMPRESSED_BYTES = 256 << 20
_GZIP_OR_ZLIB = 32 + zlib.MAX_WBITS


def decode_bodies(headers: pa.Array, bodies: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_decode_body, headers.to_pylist(), bodies.to_pylist())), pa.string()
    )


def _decode_body(headers: str, body: bytes) -> str | None:
    if _CHUNKED.search(headers):
        body = _dechunk_body(body)
    if _COMPRESSED.search(headers) and (body := _decompress_body(body)) is None:
        return None
    charset_match = _CHARSET.search(headers) or _CHARSET.search(
        body[:_CHARSET_SNIFF_BYTES].decode("latin-1")
    )
    try:
        return (
            body.decode(charset_match[1] if charset_match else "utf-8", "replace")
            .encode()
            .decode()
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def _dechunk_body(body: bytes) -> bytes:
    """Decode a chunked body. Some crawlers dechunk but keep the header; those bodies are returned unchanged."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes) -> bytes | None:
    decompressor = zlib.decompressobj(_GZIP_OR_ZLIB)
    try:
        decompressed = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
    except zlib.error:
        return None
    return decompressed if decompressor.eof else None
