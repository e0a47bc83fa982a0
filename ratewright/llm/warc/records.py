"""Encode and read WARC records. Headers are parsed first so that filtered-out content can be skipped.

Each gzip member written here stores its length in the conventional `sl` (skip length) extra field, which lets a
reader seek past a record without decompressing it. Other gzip files are decompressed and discarded in small chunks.
"""

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
# Deflate, FEXTRA flag, no timestamp, unknown OS; followed by a 12-byte extra field holding only the `sl` subfield.
GZIP_HEADER_PREFIX = GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
SKIP_FIELD = b"\x0c\x00sl\x08\x00"
GZIP_HEADER_BYTES = 24
GZIP_TRAILER_BYTES = 8

RECORD_END = b"\r\n\r\n"
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
HEADER_CHUNK_BYTES = 512
CONTENT_CHUNK_BYTES = 2**16
MAX_HEADER_BYTES = 2**24

Headers = dict[str, str]


class MalformedArchiveError(ValueError):
    """Raised when a WARC record is truncated or corrupt."""


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, computing its Content-Length. Line breaks in headers are percent-encoded."""
    fields = [
        f"{name}: {value}"
        for name, value in headers.items()
        if name.lower() != "content-length"
    ]
    lines = [VERSION, *fields, f"Content-Length: {len(block)}"]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"".join([header_text.encode(), RECORD_END, block, RECORD_END])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a single gzip member with a skip-length field."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = compressor.compress(record) + compressor.flush()
    lengths = struct.pack(
        "<II", GZIP_HEADER_BYTES + len(body) + GZIP_TRAILER_BYTES, len(record)
    )
    return b"".join(
        [
            GZIP_HEADER_PREFIX,
            SKIP_FIELD,
            lengths,
            body,
            struct.pack("<II", zlib.crc32(record), len(record)),
        ]
    )


def split_http(headers: Headers, block: bytes) -> tuple[str | None, bytes]:
    """Split a content block into its HTTP header section and payload. A non-HTTP block is all payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    http_head, *payload = BLANK_LINE.split(block, maxsplit=1)
    return http_head.decode("latin-1"), b"".join(payload)


def read_records(
    file: BinaryIO, predicate: Callable[[Headers], bool], include_blocks: bool = True
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield the headers and content block of each record that matches `predicate`.

    The file may be plain or gzipped, and must be seekable. Header names are lowercased.
    """
    is_gzipped = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    file.seek(0)
    stream = _GzipStream(file) if is_gzipped else _PlainStream(file)
    buffer = b""
    while parsed := _read_headers(stream, buffer):
        headers, buffer = parsed
        length = int(headers["content-length"])
        block_prefix = buffer[:length]
        buffer = buffer[length:]
        is_match = predicate(headers)
        if is_match and include_blocks:
            yield headers, b"".join(
                [block_prefix, *_read_exactly(stream, length - len(block_prefix))]
            )
        else:
            stream.skip(length - len(block_prefix))
            if is_match:
                yield headers, None


class _PlainStream:
    def __init__(self, file: BinaryIO):
        self._file = file

    def read(self, max_bytes: int) -> bytes:
        return self._file.read(max_bytes)

    def skip(self, length: int) -> None:
        if length:
            self._file.seek(length - 1, 1)
            if not self._file.read(1):
                raise MalformedArchiveError("the file ends inside a record")


class _GzipStream:
    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = None
        self._member_end: int | None = None
        self._member_left = 0

    def read(self, max_bytes: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(max_bytes, HEADER_CHUNK_BYTES)
            )
            try:
                data = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise MalformedArchiveError(str(error)) from error
            self._member_left -= len(data)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not compressed and not data:
                raise MalformedArchiveError("the file ends inside a gzip member")
            if data:
                return data
        return b""

    def skip(self, length: int) -> None:
        if (
            self._inflater
            and self._member_end
            and self._member_left == length + len(RECORD_END)
        ):
            self._file.seek(self._member_end - 1)
            self._inflater = None
            if not self._file.read(1):
                raise MalformedArchiveError("the file ends inside a gzip member")
        else:
            for _ in _read_exactly(self, length):
                pass

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(GZIP_HEADER_BYTES)
        self._file.seek(start)
        self._member_end = None
        if len(header) == GZIP_HEADER_BYTES and header.startswith(
            SKIP_FIELD, len(GZIP_HEADER_PREFIX)
        ):
            compressed_length, self._member_left = struct.unpack_from(
                "<II", header, len(GZIP_HEADER_PREFIX) + len(SKIP_FIELD)
            )
            self._member_end = start + compressed_length
        self._inflater = zlib.decompressobj(GZIP_WBITS) if header else None
        return bool(header)


def _read_exactly(stream: _PlainStream | _GzipStream, length: int) -> Iterator[bytes]:
    while length:
        data = stream.read(min(length, CONTENT_CHUNK_BYTES))
        if not data:
            raise MalformedArchiveError("the file ends inside a record")
        length -= len(data)
        yield data


def _read_headers(
    stream: _PlainStream | _GzipStream, buffer: bytes
) -> tuple[Headers, bytes] | None:
    """Return the next record's headers and any bytes buffered past them, or None at end of file."""
    buffer = buffer.lstrip(b"\r\n")
    while not (separator := BLANK_LINE.search(buffer)):
        chunk = stream.read(max(HEADER_CHUNK_BYTES, len(buffer)))
        if not chunk and not buffer:
            return None
        if not chunk or len(buffer) > MAX_HEADER_BYTES:
            raise MalformedArchiveError("the headers of a record do not end")
        buffer = (buffer + chunk).lstrip(b"\r\n")

    unfolded = re.sub(
        r"\r?\n[ \t]+", " ", buffer[: separator.start()].decode(errors="replace")
    )
    version, *lines = unfolded.split("\n")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise MalformedArchiveError(f"not the start of a record: {version[:40]!r}")
    return headers, buffer[separator.end() :]
