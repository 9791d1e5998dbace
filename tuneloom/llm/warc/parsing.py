"""Parse a WARC byte stream into records, resynchronizing after corrupt data."""

import re
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"

_VERSION = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_PADDING = b"\0\r\n"
_HEAD = re.compile(rb"WARC/[\d.]+\r\n(?:[^\r\n]*+(?<!WARC/1\.[01])\r\n)+")
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d{1,20})", re.IGNORECASE)
_HOLDS_HTTP = re.compile(rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE)
# Many servers end their header lines with a bare line feed.
_HTTP_END = re.compile(rb"\n\r?\n|\Z")
_PIECE_BYTES = 1 << 16
# Deflate compression ratios can reach about 1000:1, so decompress in small chunks.
_INFLATED_AT_ONCE = 1 << 14
_MAX_UNCHECKED_BYTES = 32 << 20
_MAX_HEAD_BYTES = 16 << 20
_MAX_VALUE_BYTES = (1 << 31) - 1
_SHOWN_BYTES = 4096


class Record(NamedTuple):
    head: bytes
    payload: bytes


class CorruptRecord(NamedTuple):
    offset: int
    reason: str
    first_bytes: bytes


def parse_file(
    chunks: Iterator[bytes], packed: bool = False
) -> Iterator[Record | CorruptRecord]:
    """Parse a file into records, decompressing it first if `packed` is set or it starts with the gzip magic bytes."""
    first_chunk, offset = next(chunks, b""), 0
    chunks = chain([first_chunk], chunks)
    parts = (
        _decompress_members(_Lookahead(chunks))
        if packed or first_chunk.startswith(_GZIP_MAGIC)
        else chunks
    )
    for is_corrupt, group in groupby(
        parts, lambda part: isinstance(part, CorruptRecord)
    ):
        if is_corrupt:
            yield from group
        else:
            buffer = _Lookahead(group, offset)
            yield from _parse_records(buffer)
            offset = buffer.offset


def _parse_records(buffer: "_Lookahead") -> Iterator[Record | CorruptRecord]:
    """Parse records delimited by Content-Length alone, since payloads can contain arbitrary bytes.

    If that fails, resynchronize at the next version line, which may lie within the declared length.
    """
    while buffer.holds(1):
        if buffer.data[0] in BLANK_LINE:
            buffer.skip(1)
            continue
        head = bytes(buffer.data[: buffer.end_of(BLANK_LINE, _MAX_HEAD_BYTES)])
        length_match = _HEAD.fullmatch(head) and _CONTENT_LENGTH.search(head)
        end = len(head) + int(length_match[1]) if length_match else _MAX_VALUE_BYTES
        if (
            end < _MAX_VALUE_BYTES
            and buffer.holds(end + len(BLANK_LINE))
            and buffer.data.startswith(BLANK_LINE, end)
        ):
            head_end = (
                _HTTP_END.search(buffer.data, len(head), end).end()
                if _HOLDS_HTTP.search(head)
                else len(head)
            )
            yield Record(
                bytes(buffer.data[:head_end]), bytes(buffer.data[head_end:end])
            )
            buffer.skip(end + len(BLANK_LINE))
        else:
            offset = buffer.offset
            first_bytes = bytes(buffer.data[:_SHOWN_BYTES])
            buffer.skip(1)
            buffer.skip_to(_VERSION)
            reason = "cut-off WARC record" if length_match else "malformed WARC header"
            yield CorruptRecord(offset, reason, first_bytes[: buffer.offset - offset])


def _decompress_members(buffer: "_Lookahead") -> Iterator[bytes | CorruptRecord]:
    """Decompress gzip members in order. After a corrupt member, scan forward from its start for the next one."""
    while buffer.holds(1):
        if buffer.data[0] in _PADDING:
            buffer.skip(1)
            continue
        offset = buffer.offset
        first_bytes = bytes(buffer.data[:_SHOWN_BYTES])
        try:
            yield from _decompress_member(buffer)
        except (zlib.error, EOFError):
            buffer.skip(min(len(buffer.data), 1))
            buffer.skip_to(_GZIP_MAGIC)
            yield CorruptRecord(
                offset, "broken gzip member", first_bytes[: buffer.offset - offset]
            )


def _decompress_member(buffer: "_Lookahead") -> Iterator[bytes]:
    """Decompress one member, buffering it until its checksum is verified unless it is too large or truncated."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    n_read = 0
    while not decompressor.eof and buffer.holds(n_read + 1):
        if len(content) + n_read > _MAX_UNCHECKED_BYTES:
            yield bytes(content)
            buffer.skip(n_read)
            content, n_read = bytearray(), 0
        chunk = buffer.data[n_read : n_read + _INFLATED_AT_ONCE]
        content += decompressor.decompress(chunk)
        n_read += len(chunk) - len(decompressor.unused_data)
    yield bytes(content)
    if not decompressor.eof:
        raise EOFError("the file ends within a gzip member")
    buffer.skip(n_read)


class _Lookahead:
    """Lazily filled lookahead buffer. `data` holds the unconsumed bytes, starting at stream position `offset`."""

    def __init__(self, chunks: Iterator[bytes], offset: int = 0):
        self._pieces = chunks
        self.data = bytearray()
        self.offset = offset

    def holds(self, n_bytes: int) -> bool:
        while (
            len(self.data) < n_bytes and (chunk := next(self._pieces, None)) is not None
        ):
            self.data += chunk
        return len(self.data) >= n_bytes

    def end_of(self, marker: bytes, max_bytes: int) -> int:
        """Return the index just past the first `marker`, or 0 if it is not found within roughly `max_bytes`."""
        start = 0
        while (index := self.data.find(marker, start)) < 0:
            start = max(len(self.data) - len(marker), 0)
            if len(self.data) > max_bytes or not self.holds(len(self.data) + 1):
                return 0
        return index + len(marker)

    def skip(self, n_bytes: int) -> None:
        del self.data[:n_bytes]
        self.offset += n_bytes

    def skip_to(self, marker: bytes) -> None:
        while (
            not (end := self.end_of(marker, _PIECE_BYTES))
            and len(self.data) > _PIECE_BYTES
        ):
            self.skip(len(self.data) - len(marker))
        self.skip(end - len(marker) if end else len(self.data))
