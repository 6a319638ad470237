"""Read and write individual WARC records (ISO 28500), uncompressed or as one gzip member each.

Gzip members written here store their size in the `sl` extra field, which other readers ignore.
This makes it possible to seek past a record after decompressing only its headers.
"""

import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_SIZED_GZIP_HEADER = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_HEADER_CHUNK_BYTES = 1024
_MAX_HEADER_BYTES = 1 << 20
_MAX_CHUNK_BYTES = 1 << 20


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or contains an invalid WARC record."""


def encode_record(
    headers: Mapping[str, str | None], block: bytes, level: int | None
) -> bytes:
    """Serialize a record, as a gzip member if a compression `level` is given.

    Headers set to None are omitted, and line breaks in values are percent-encoded.
    """
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    record = (
        "\r\n".join(["WARC/1.1", *escaped_lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )
    if level is None:
        return record
    compressed = zlib.compress(record, level, wbits=-15)
    sizes = struct.pack(
        "<II", len(_SIZED_GZIP_HEADER) + len(compressed) + 16, len(record)
    )
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    return _SIZED_GZIP_HEADER + sizes + compressed + trailer


def parse_http_message(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP message into its status code (responses only), headers and raw body."""
    raw_headers, _, body = block.partition(_BLANK_LINE)
    first_line, headers = _parse_headers(raw_headers)
    protocol, _, rest = first_line.partition(" ")
    has_status = protocol.startswith("HTTP/") and rest[:3].isdecimal()
    return int(rest[:3]) if has_status else None, headers, body


class WarcRecord:
    """A record at `offset` in a seekable file. Headers are read eagerly and the block lazily.

    Header names are lowercased.
    """

    def __init__(self, file: BinaryIO, offset: int):
        self.offset = offset
        self._file = file
        file.seek(offset)
        prefix = file.read(len(_SIZED_GZIP_HEADER) + 4)
        file.seek(offset)
        self._inflater = (
            zlib.decompressobj(wbits=31) if prefix.startswith(_GZIP_MAGIC) else None
        )
        has_size_field = prefix.startswith(_SIZED_GZIP_HEADER)
        self._stored_size = (
            int.from_bytes(prefix[-4:], "little") if has_size_field else None
        )

        buffer = b""
        while _BLANK_LINE not in buffer and len(buffer) < _MAX_HEADER_BYTES:
            buffer += self._more(_HEADER_CHUNK_BYTES)
        raw_headers, _, self._block_so_far = buffer.partition(_BLANK_LINE)
        version, self.headers = _parse_headers(raw_headers)
        length = self.headers.get("content-length", "")
        if not version.startswith("WARC/") or not length.isdecimal():
            raise DamagedArchiveError(f"No WARC record at byte {offset}")
        self._block_size = int(length)
        self._unread = (
            len(raw_headers) + self._block_size + 2 * len(_BLANK_LINE) - len(buffer)
        )
        if not self._inflater:
            self._stored_size = len(buffer) + self._unread

    def block(self) -> bytes:
        """Read the record's content block, decompressing it if needed."""
        chunks = [self._block_so_far]
        remaining = self._block_size - len(self._block_so_far)
        while remaining > 0:
            # Read past the block to reach the gzip trailer, which triggers checksum validation.
            chunks.append(
                self._more(min(remaining + _HEADER_CHUNK_BYTES, _MAX_CHUNK_BYTES))
            )
            remaining -= len(chunks[-1])
            self._unread -= len(chunks[-1])
        self._block_so_far = b"".join(chunks)
        return self._block_so_far[: self._block_size]

    def end(self) -> int:
        """Return the next record's offset, decompressing a gzip member if it has no size field."""
        if self._stored_size:
            return self.offset + self._stored_size
        while not self._inflater.eof and self._unread >= 0:
            self._unread -= len(
                self._more(min(self._unread + _HEADER_CHUNK_BYTES, _MAX_CHUNK_BYTES))
            )
        if self._unread < 0:
            raise DamagedArchiveError(
                f"The gzip member at byte {self.offset} has several records"
            )
        return self._file.tell() - len(self._inflater.unused_data)

    def _more(self, size: int) -> bytes:
        inflater = self._inflater
        chunk = (inflater and inflater.unconsumed_tail) or self._file.read(size)
        if not chunk or (inflater and inflater.eof):
            raise DamagedArchiveError(f"The record at byte {self.offset} is cut off")
        try:
            return inflater.decompress(chunk, size) if inflater else chunk
        except zlib.error as error:
            raise DamagedArchiveError(
                f"The record at byte {self.offset}: {error}"
            ) from error


def records(file: BinaryIO, size: int) -> Iterator[WarcRecord]:
    """Yield the records in a file of `size` bytes.

    A record's block can only be read before the iterator advances.
    """
    offset = 0
    while offset < size:
        record = WarcRecord(file, offset)
        yield record
        offset = record.end()
    if offset > size:
        raise DamagedArchiveError("The last record is cut off")


def _parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    first_line, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    return first_line, {name.lower(): value.strip(" \t") for name, _, value in fields}
