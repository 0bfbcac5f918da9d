"""Serialize and parse individual WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

WARC_VERSION = "WARC/1.1"
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

GZIP_WBITS = zlib.MAX_WBITS + 16
GZIP_LEVEL = 1
READ_CHUNK_BYTES = 4_096

HEADER_LINES_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)*"
)
HEADER_FIELD_PATTERN = re.compile(r"\r\n([\w-]+):[ \t]*([^\r\n]*)")


class WarcRecord(NamedTuple):
    """A parsed record: header ``fields`` keyed by lowercase name, ``block`` if requested, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting ``None`` fields and percent-encoding line breaks in values."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join(
            line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
        ).encode()
        + BLANK_LINE
    )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    return {
        name.lower(): value for name, value in HEADER_FIELD_PATTERN.findall(unfolded)
    }


def parse_integer_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a field as a signed 64-bit integer, or return ``None`` if it is missing or invalid."""
    value = fields.get(name, "").strip()
    return (
        int(value)
        if re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        else None
    )


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    record = (
        format_header(WARC_VERSION, {**fields, "Content-Length": len(block)})
        + block
        + BLANK_LINE
    )
    return zlib.compress(record, GZIP_LEVEL, GZIP_WBITS) if compress else record


def read_record(
    file: BinaryIO, file_size: int, offset: int, compressed: bool, with_block: bool
) -> WarcRecord | None:
    """Read the record at byte ``offset``, or return ``None`` if no complete, well-formed record starts there."""
    file.seek(offset)
    stream = GzipMemberReader(file) if compressed else file
    header, block_prefix = _read_header(stream)
    fields = parse_header_fields(header)
    length = parse_integer_field(fields, "content-length")
    if length is None or length < 0:
        return None
    if compressed:
        body = block_prefix + stream.read(
            length + len(BLANK_LINE) + 1 - len(block_prefix)
        )
        is_complete = stream.finished and body[length:] == BLANK_LINE
        return (
            WarcRecord(fields, body[:length] if with_block else b"", stream.end)
            if is_complete
            else None
        )
    block_end = offset + len(header) + length
    if block_end + len(BLANK_LINE) > file_size:
        return None
    file.seek(block_end - length if with_block else block_end)
    block = file.read(length) if with_block else b""
    return (
        WarcRecord(fields, block, block_end + len(BLANK_LINE))
        if file.read(len(BLANK_LINE)) == BLANK_LINE
        else None
    )


class GzipMemberReader:
    """Reader for the single gzip member at a file's current position.

    Corrupt or truncated data ends the stream without raising and leaves ``finished`` false.
    """

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(GZIP_WBITS)

    @property
    def finished(self) -> bool:
        return self._inflater.eof

    @property
    def end(self) -> int:
        return self._file.tell() - len(self._inflater.unused_data)

    def read(self, size: int) -> bytes:
        content = bytearray()
        while len(content) < size and not self.finished:
            if not (
                data := self._inflater.unconsumed_tail
                or self._file.read(READ_CHUNK_BYTES)
            ):
                break
            try:
                content += self._inflater.decompress(
                    data, min(size - len(content), 2**30)
                )
            except zlib.error:
                break
        return bytes(content)


def _read_header(stream: BinaryIO | GzipMemberReader) -> tuple[bytes, bytes]:
    """Return the header, including its blank line, and any bytes read past it. Both are empty if it is malformed."""
    data = b""
    while chunk := stream.read(max(READ_CHUNK_BYTES, len(data))):
        data += chunk
        if not (header_match := HEADER_LINES_PATTERN.match(data)):
            break
        if data.startswith(b"\r\n", header_match.end()):
            return data[: header_match.end() + 2], data[header_match.end() + 2 :]
        if data.find(b"\n", header_match.end()) >= 0:
            break
    return b"", b""
