"""Detect credentials in text, including inside arbitrarily nested URL, Unicode, base64 and compressed encodings."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_intdigest

from tablewright.llm.decoding import (
    ANY_ENCODING_PATTERN,
    DecodedSegment,
    Span,
    decode_one_layer,
)
from tablewright.llm.texts import map_text_batches

# Match assignments to credential-like names, cloud access keys and long hexadecimal strings.
SECRET_PATTERNS = {
    "assign": re.compile(
        rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(rb"(AKIA[A-Z0-9]{12,})"),
    "hex": re.compile(rb"([0-9a-f]{32,})"),
}
SECRET_KINDS = tuple(SECRET_PATTERNS)
MIN_VALUE_LENGTH = 8

# Limit the total size of one text's layers: well above what legitimate encodings need, but stops decompression bombs.
MAX_DECODED_BYTES = 16 * 2**20
MAX_EXPANSION_RATIO = 32

# Mapping spans back from deep layers is slower, so a layer's size is counted again for each such interval of depth.
DEPTH_PENALTY_INTERVAL = 64

SCAN_RESULT_TYPE = (
    "struct<findings: array<struct<kind: string, start: bigint, end: bigint, encodings: array<string>>>, "
    "complete: boolean>"
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: list[str]


class Layer(NamedTuple):
    """Decoded ``content`` and the decoding ``steps`` that produced it from the original text."""

    content: bytes
    steps: tuple[DecodedSegment, ...]

    def original_span(self, start: int, end: int) -> Span:
        for step in reversed(self.steps):
            start, end = step.source(start, end)
        return start, end

    def identity(self) -> tuple[int, int, int]:
        return xxh3_128_intdigest(self.content), *self.original_span(
            0, len(self.content)
        )

    def secrets(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, kind_index, end)`` for each match in this layer, with offsets into the original text."""
        for kind_index, pattern in enumerate(SECRET_PATTERNS.values()):
            for match in pattern.finditer(self.content):
                if len(match[1]) >= MIN_VALUE_LENGTH:
                    start, end = self.original_span(*match.span())
                    yield start, kind_index, end

    def inner_layers(self, max_bytes: int) -> Iterator["Layer"]:
        return (
            Layer(step.content, (*self.steps, step))
            for step in decode_one_layer(self.content, max_bytes)
        )


def find_secrets(
    docs_df: DataFrame,
    text: str = "text",
    output_column: str = "secrets",
    max_decoded_bytes: int = MAX_DECODED_BYTES,
) -> DataFrame:
    """Add a struct column ``output_column`` with the ``findings`` for each full text. Requires no shuffle.

    Each finding has a ``kind``, the ``start`` and exclusive ``end`` of the match in code points of the original text,
    and its enclosing ``encodings``, outermost first. Findings are sorted by start, kind and end. The secret itself is
    not included in the result. Null and empty texts have no findings, and each row is scanned independently.

    ``complete`` is false if a text's layers exceed ``MAX_EXPANSION_RATIO`` times its size plus ``max_decoded_bytes``,
    as with a decompression bomb. The result then contains all plaintext findings and any encoded ones detected before
    the limit was reached, and the text should not be treated as clean.
    """
    # Prefilter with a single finite-automaton regex pass to skip texts that have nothing to detect or decode.
    prefilter = b"|".join(
        [
            *(pattern.pattern for pattern in SECRET_PATTERNS.values()),
            ANY_ENCODING_PATTERN,
        ]
    ).decode()

    def scan_batch(texts: pa.Array) -> Iterator[tuple[list[Finding], bool]]:
        for value, has_match in zip(
            texts, pc.match_substring_regex(texts, prefilter).to_pylist()
        ):
            yield (
                scan_text(value.as_py(), max_decoded_bytes) if has_match else ([], True)
            )

    return docs_df.withColumn(
        output_column, map_text_batches(scan_batch, text, SCAN_RESULT_TYPE)
    )


def scan_text(
    text: bytes, max_decoded_bytes: int = MAX_DECODED_BYTES
) -> tuple[list[Finding], bool]:
    """Scan the text and all its decoded layers until decoding yields no new layers.

    Layers are deduplicated by content and source span. This merges different decoding orders and breaks cycles, such
    as an archive that contains itself. The traversal is depth-first: the stack holds an iterator of pending inner
    layers for each layer on the current path, so they are decoded one at a time.
    """
    matches = {}
    seen = set()
    byte_budget = max_decoded_bytes + MAX_EXPANSION_RATIO * len(text)
    stack = [iter([Layer(text, ())])]
    while stack and byte_budget >= 0:
        layer = next(stack[-1], None)
        if layer is None:
            stack.pop()
        elif layer.content and (layer_key := layer.identity()) not in seen:
            seen.add(layer_key)
            byte_budget -= len(layer.content) * (
                1 + len(layer.steps) // DEPTH_PENALTY_INTERVAL
            )
            for match_key in layer.secrets():
                encodings = [step.encoding for step in layer.steps]
                matches[match_key] = min(
                    matches.get(match_key, encodings), encodings, key=len
                )
            stack.append(layer.inner_layers(byte_budget + 1))
    char_offsets = _byte_to_char_offsets(
        text, (offset for start, _, end in matches for offset in (start, end))
    )
    findings = [
        Finding(
            SECRET_KINDS[kind], char_offsets[a], char_offsets[b], matches[a, kind, b]
        )
        for a, kind, b in sorted(matches)
    ]
    return findings, byte_budget >= 0


def _byte_to_char_offsets(text: bytes, byte_offsets: Iterable[int]) -> dict[int, int]:
    """Map each byte offset to its character offset."""
    char_offsets, prev_offset = {0: 0}, 0
    for offset in sorted(set(byte_offsets)):
        char_offsets[offset] = char_offsets[prev_offset] + len(
            text[prev_offset:offset].decode(errors="replace")
        )
        prev_offset = offset
    return char_offsets
