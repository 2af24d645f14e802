"""WARC 1.1 (ISO 28500) record serialization, and archive scanning that parses headers and reads blocks lazily."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
# A gzip header with one extra field, "sl": the member's compressed and uncompressed sizes, so readers can skip it.
_MEMBER_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_HEADER_BYTES = len(_MEMBER_START) + 8
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]|\A | \Z")
_HEADER_STEP = 512


class Record(NamedTuple):
    """Headers keyed by lowercase name, and a lazy block reader that is only valid until the scan advances."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def serialize_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize WARC or HTTP headers plus a blank line, omitting None values and percent-encoding unsafe characters."""
    lines = [
        f"{name}: {_UNSAFE_IN_HEADER.sub(lambda match: f'%{ord(match[0]):02X}', str(value))}"
        for name, value in headers.items()
        if value is not None
    ]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    """Parse WARC or HTTP headers into the first line and a dict of fields."""
    first_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return first_line.strip(), {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in fields
        if colon
    }


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and compress a record as a standalone gzip member."""
    record = (
        serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    compressed = zlib.compress(record, level, wbits=-15)
    sizes = struct.pack("<II", _MEMBER_HEADER_BYTES + len(compressed) + 8, len(record))
    return (
        _MEMBER_START
        + sizes
        + compressed
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable, optionally gzipped archive. Raises ValueError, EOFError or zlib.error if corrupt.

    For members with a size field, only the headers are decompressed. Others must be decompressed to find their end.
    """
    while _has_size_field(prefix := file.read(_MEMBER_HEADER_BYTES)):
        size = int.from_bytes(prefix[-8:-4], "little")
        yield _read_member_record(prefix + _read_exactly(file, size - len(prefix)))
    file.seek(-len(prefix), io.SEEK_CUR)
    yield from _scan_uncompressed_records(
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix[:2] == _MEMBER_START[:2]
        else file
    )


def _has_size_field(prefix: bytes) -> bool:
    return len(prefix) == _MEMBER_HEADER_BYTES and (prefix[:4], prefix[10:16]) == (
        _MEMBER_START[:4],
        _MEMBER_START[10:],
    )


def _read_member_record(member: bytes) -> Record:
    decompressor = zlib.decompressobj(wbits=31)
    buffer = decompressor.decompress(member, _HEADER_STEP)
    while _BLANK_LINE not in buffer and (
        chunk := decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
    ):
        buffer += chunk
    raw_headers, _, block_prefix = buffer.partition(_BLANK_LINE)
    headers, length = _parse_warc_headers(raw_headers)

    def read_block() -> bytes:
        block = block_prefix + decompressor.decompress(decompressor.unconsumed_tail)
        if not decompressor.eof or len(block) < length:
            raise EOFError("a gzip member ends inside its record")
        return block[:length]

    return Record(headers, read_block)


def _scan_uncompressed_records(file: BinaryIO) -> Iterator[Record]:
    while raw_headers := file.readline():
        if not raw_headers.strip():
            continue
        while (line := file.readline()).strip(b"\r\n"):
            raw_headers += line
        headers, length = _parse_warc_headers(raw_headers)
        block_end = file.tell() + length
        yield Record(headers, partial(_read_exactly, file, length))
        file.seek(block_end)
        _read_exactly(file, 1)


def _parse_warc_headers(raw_headers: bytes) -> tuple[dict[str, str], int]:
    version, headers = parse_headers(raw_headers)
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"no WARC record starts with {raw_headers[:40]!r}")
    return headers, int(headers["content-length"])


def _read_exactly(file: BinaryIO, size: int) -> bytes:
    data = file.read(max(size, 0))
    if len(data) != size:
        raise EOFError("the archive ends inside a record")
    return data
