"""Serialize and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose "sl" extra field holds the compressed and uncompressed sizes, as in GNU Wget.
_SIZED_GZIP_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_SIZES_STRUCT = struct.Struct("<II")
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 14


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length``. Line breaks in headers are percent-encoded."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A") + "\r\n"
        for name, value in fields.items()
    )
    return b"".join([_VERSION, "".join(lines).encode(), b"\r\n", block, _RECORD_END])


def compress_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that declares its size, so readers can skip it."""
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    size = len(_SIZED_GZIP_HEADER) + len(deflated) + 2 * _MEMBER_SIZES_STRUCT.size
    trailer = _MEMBER_SIZES_STRUCT.pack(zlib.crc32(record), len(record))
    return b"".join(
        [
            _SIZED_GZIP_HEADER,
            _MEMBER_SIZES_STRUCT.pack(size, len(record)),
            deflated,
            trailer,
        ]
    )


def split_http_message(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head, without the blank line, and its raw body."""
    head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return head.decode("latin-1"), b"".join(body)


class WarcRecord:
    """A record with parsed headers. Its block can only be read until the scan advances."""

    def __init__(self, offset: int, headers: dict[str, str], stream: BinaryIO) -> None:
        self.offset = offset
        self.headers = headers
        self._stream = stream
        self._lower = {name.lower(): value for name, value in headers.items()}
        length = self.header("Content-Length") or ""
        if not length.isdecimal():
            raise ValueError(f"the record at byte {offset} has no length")
        self.length = self._unread = int(length)

    def header(self, name: str) -> str | None:
        """Return the value of a header, matching its name case-insensitively."""
        return self._lower.get(name.lower())

    def read_block(self) -> bytes:
        """Read the block, decompressing it if necessary."""
        return self._read(self._unread)

    def discard_block(self) -> None:
        """Consume the rest of the block without keeping it in memory."""
        while self._unread:
            self._read(min(self._unread, 1 << 20))

    def _read(self, n_bytes: int) -> bytes:
        content = self._stream.read(n_bytes)
        if len(content) < n_bytes:
            raise ValueError(f"the record at byte {self.offset} is cut off")
        self._unread -= n_bytes
        return content


def scan(file: BinaryIO, start: int, end: int) -> Iterator[WarcRecord]:
    """Yield the records that begin in a byte range. ``start`` must be a record boundary.

    Unread blocks are skipped by seeking, unless their gzip member does not declare its size.
    """
    file.seek(start)
    gzipped = file.read(2) == _GZIP_MAGIC
    offset = start
    while offset < end:
        file.seek(offset)
        if gzipped:
            offset += yield from _iter_member_records(file, offset)
        elif headers := _read_headers(file):
            record = WarcRecord(offset, headers, file)
            block_start = file.tell()
            yield record
            offset = block_start + record.length + len(_RECORD_END)
        else:
            return
    if offset > end + (0 if gzipped else len(_RECORD_END)):
        raise ValueError("the last record is cut off")


def _iter_member_records(file: BinaryIO, offset: int) -> Iterator[WarcRecord]:
    """Yield the records of one gzip member, and return its compressed size."""
    member = _GzipMemberReader(file)
    stream = io.BufferedReader(member, 1024)
    while headers := _read_headers(stream):
        record = WarcRecord(offset, headers, stream)
        block_start = stream.tell()
        yield record
        is_only_record = (
            block_start + record.length + len(_RECORD_END) == member.stated_content
        )
        if is_only_record and stream.tell() == block_start:
            return member.stated_size
        record.discard_block()
    return member.consumed


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at a file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._input = file.read(len(_SIZED_GZIP_HEADER) + _MEMBER_SIZES_STRUCT.size)
        self.consumed = len(self._input)
        self._produced = 0
        has_sizes = (
            self._input[3:4] == b"\x04"
            and self._input[10:-8] == _SIZED_GZIP_HEADER[10:]
        )
        sizes = (
            _MEMBER_SIZES_STRUCT.unpack(self._input[-8:]) if has_sizes else (None, None)
        )
        self.stated_size, self.stated_content = sizes

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._produced

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            if not self._input:
                self._input = self._file.read(_READ_BYTES)
                self.consumed += len(self._input)
            if not self._input:
                raise ValueError("a gzip member is cut off")
            content = self._inflater.decompress(self._input, len(buffer))
            self._input = self._inflater.unconsumed_tail
            self.consumed -= len(self._inflater.unused_data)
        buffer[: len(content)] = content
        self._produced += len(content)
        return len(content)


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, joining repeated ones with commas; ``None`` at EOF."""
    while (line := stream.readline(64)) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        remaining_bytes -= len(line)
        if not line.endswith(b"\n"):
            raise ValueError("a record's headers do not end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip()
        else:
            name, _, value = (part.strip(" \t\r\n") for part in text.partition(":"))
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers:
        raise ValueError("a record has no headers")
    return headers
