"""Decode one layer of URL, Unicode, base64 or compressed encoding, tracking each byte's source offsets."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Base64 length of the shortest secret: "token=" followed by eight characters.
MIN_BASE64_DIGITS = 19

PERCENT_ESCAPE_PATTERN = re.compile(rb"%[0-9A-Fa-f]{2}")
FORM_ESCAPE_PATTERN = re.compile(PERCENT_ESCAPE_PATTERN.pattern + rb"|\+")
# Backslash escapes, HTML character references, and UTF-8 encoded full-width ASCII and invisible characters.
UNICODE_ESCAPE_PATTERN = re.compile(
    rb"""[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|\\["'/\\]"""
    rb"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon);"
    rb"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xc2\xad"
)
# ASCII as UTF-16 in either byte order, which is how Windows tools encode scripts and settings.
UTF16_PATTERN = re.compile(rb"(?:[\t\n\r -~]\x00){13,}[ -~]?")
NULL_BYTE_PATTERN = re.compile(rb"\x00")
# Standard and URL-safe base64, either wrapped at MIME or PEM line widths or unwrapped.
BASE64_DIGIT_PATTERN = rb"[A-Za-z0-9+/_-]"
BASE64_RUN_PATTERN = rb"%b{%d,}" % (BASE64_DIGIT_PATTERN, MIN_BASE64_DIGITS)
BASE64_PATTERN = re.compile(
    rb"(?:%b{64}(?:%b{12})?\r?\n)+%b*|%b"
    % (*[BASE64_DIGIT_PATTERN] * 3, BASE64_RUN_PATTERN)
)
URLSAFE_TO_STANDARD_BASE64 = bytes.maketrans(b"-_", b"+/")
LINE_BREAK_PATTERN = re.compile(rb"\r?\n")

COMPRESSION_MAGIC_PATTERN = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)"
    rb"|(?P<zstd>\x28\xb5\x2f\xfd)"
)


class ZstdStreamDecompressor:
    """Adapts Zstandard to the interface of the other decompressors.

    ``DECOMPRESS_CHUNK_BYTES`` of input expand to at most about 2 MB.
    """

    def __init__(self) -> None:
        self._frame = zstandard.ZstdDecompressor().decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, data: bytes, max_length: int) -> bytes:
        content = self._frame.decompress(data)
        self.eof, self.unused_data = self._frame.eof, self._frame.unused_data
        return content[:max_length]


DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS + 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": ZstdStreamDecompressor,
}
# Decompress in chunks so that a corrupt stream still yields the data before the corruption.
DECOMPRESS_CHUNK_BYTES = 64

# Matches any text that at least one decoder applies to.
ANY_ENCODING_PATTERN = b"|".join(
    (
        PERCENT_ESCAPE_PATTERN.pattern,
        UNICODE_ESCAPE_PATTERN.pattern,
        UTF16_PATTERN.pattern,
        BASE64_RUN_PATTERN,
        COMPRESSION_MAGIC_PATTERN.pattern,
    )
)


class DecodedSegment(NamedTuple):
    """Decoded ``content``, with a ``source`` function that maps a decoded span back to its span in the input."""

    encoding: str
    content: bytes
    source: Callable[[int, int], Span]


def decode_one_layer(data: bytes, max_bytes: int) -> Iterator[DecodedSegment]:
    """Yield every single-layer decoding of a segment of ``data``. Decompressed size is capped at ``max_bytes``."""
    for start, end in _find_matching_line_spans(PERCENT_ESCAPE_PATTERN, data):
        yield _substitute("url", PERCENT_ESCAPE_PATTERN, _unquote, data, start, end)
        if data.find(b"+", start, end) >= 0:
            yield _substitute("url", FORM_ESCAPE_PATTERN, _unquote, data, start, end)
    for start, end in _find_matching_line_spans(UNICODE_ESCAPE_PATTERN, data):
        yield _substitute(
            "unicode", UNICODE_ESCAPE_PATTERN, _unescape, data, start, end
        )
    if NULL_BYTE_PATTERN.search(data):
        for match in UTF16_PATTERN.finditer(data):
            yield _substitute(
                "utf-16", NULL_BYTE_PATTERN, lambda _: b"", data, *match.span()
            )
    for match in BASE64_PATTERN.finditer(data):
        segment = _substitute(
            "base64", LINE_BREAK_PATTERN, lambda _: b"", data, *match.span()
        )
        # A match may start with unrelated characters, as in a URL path, so try all four alignments.
        for offset in range(min(4, len(segment.content) - MIN_BASE64_DIGITS + 1)):
            yield _decode_base64(segment, offset)
    for match in COMPRESSION_MAGIC_PATTERN.finditer(data):
        yield _decompress(match.lastgroup, data, match.start(), max_bytes)


def _find_matching_line_spans(pattern: re.Pattern, data: bytes) -> Iterator[Span]:
    end = 0
    while match := pattern.search(data, end):
        line_break = data.find(b"\n", match.end())
        end = line_break if line_break >= 0 else len(data)
        yield data.rfind(b"\n", 0, match.start()) + 1, end


def _substitute(
    encoding: str,
    pattern: re.Pattern,
    replace: Callable[[bytes], bytes],
    data: bytes,
    start: int,
    end: int,
) -> DecodedSegment:
    """Replace the matches within a span. Output chunks alternate between unchanged input and replacements."""
    content, starts, source_starts = bytearray(), [0], [start]
    for match in pattern.finditer(data, start, end):
        for chunk in (data[source_starts[-1] : match.start()], replace(match[0])):
            content += chunk
            starts.append(len(content))
        source_starts += match.span()
    content += data[source_starts[-1] : end]

    def get_source_span(offset: int) -> Span:
        index = bisect_right(starts, offset) - 1
        source_offset = source_starts[index] + offset - starts[index]
        return (
            (source_starts[index], source_starts[index + 1])
            if index % 2
            else (source_offset, source_offset + 1)
        )

    return DecodedSegment(
        encoding,
        bytes(content),
        lambda low, high: (get_source_span(low)[0], get_source_span(high - 1)[1]),
    )


def _unquote(escape: bytes) -> bytes:
    return b" " if escape == b"+" else binascii.unhexlify(escape[1:])


def _unescape(escape: bytes) -> bytes:
    text = escape.decode()
    if text[0] == "&":
        decoded = html.unescape(text)
    elif len(text) == 1:
        decoded = (
            ""
            if unicodedata.category(text) == "Cf"
            else unicodedata.normalize("NFKC", text)
        )
    elif len(text) == 2:
        decoded = text[1]
    else:
        decoded = chr(min(int(text[2:].strip("{}"), 16), 0x10FFFF))
    return decoded.encode(errors="replace")


def _decode_base64(segment: DecodedSegment, offset: int) -> DecodedSegment:
    payload = segment.content[offset:].translate(URLSAFE_TO_STANDARD_BASE64)
    content = binascii.a2b_base64(
        payload[: len(payload) - (len(payload) % 4 == 1)] + b"=="
    )
    return DecodedSegment(
        "base64",
        content,
        lambda low, high: segment.source(
            offset + low * 4 // 3, offset + (high * 4 + 2) // 3
        ),
    )


def _decompress(
    encoding: str, data: bytes, start: int, max_bytes: int
) -> DecodedSegment:
    """Decompress a stream. Any byte may depend on all preceding bytes, so every span maps to the whole stream."""
    decompressor, content, end = DECOMPRESSORS[encoding](), bytearray(), start
    while end < len(data) and len(content) < max_bytes and not decompressor.eof:
        chunk = data[end : end + DECOMPRESS_CHUNK_BYTES]
        try:
            content += decompressor.decompress(chunk, max_bytes - len(content))
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            break
        end += len(chunk) - len(decompressor.unused_data)
    return DecodedSegment(encoding, bytes(content), lambda low, high: (start, end))
