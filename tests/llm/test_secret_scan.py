import base64
import bz2
import gzip
import lzma
import zlib
from itertools import product
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import inline, size

from tablewright.llm.secret_scan import find_secrets, scan_text
from tests.llm.corpora import DOC_SCHEMA, LONG_TEXT, generate_text
from tests.support import assert_rows

# All credentials here are fake test values.
SECRET = "password=not-a-real-one"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2

# Zstandard stores short inputs as raw literals, so padding is needed to trigger entropy coding.
FILLER_TEXT = generate_text("filler", 200)

ENCODERS = {
    ("url",): lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    ("unicode",): lambda text: "".join(
        f"\\u{ord(character):04x}" for character in text
    ),
    ("base64",): lambda text: base64.b64encode(text.encode()).decode(),
    ("base64", "gzip"): lambda text: base64.urlsafe_b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    ("base64", "zlib"): lambda text: base64.b64encode(
        zlib.compress(text.encode())
    ).decode(),
    ("base64", "zstd"): lambda text: base64.b64encode(
        zstandard.compress(f"{text} {FILLER_TEXT}".encode())
    ).decode(),
    ("base64", "utf-16"): lambda text: base64.b64encode(
        text.encode("utf-16-le")
    ).decode(),
    ("url", "bzip2"): lambda text: quote(bz2.compress(text.encode())),
    ("base64", "xz"): lambda text: base64.encodebytes(
        lzma.compress(f"{text}{' ' * 99}".encode())
    )
    .decode()
    .strip(),
}


def scan_excerpts(text):
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in scan_text(text.encode())[0]
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        (f"ü😀 {SECRET} ü", [("assign", SECRET)]),
        ("""x "API_Key" : 'abcd1234' """, [("assign", """API_Key" : 'abcd1234""")]),
        ("token=1234567 ſecret=12345678 token\t=12345678", []),
        ("token=secret: 12345678", []),
        (f"{ACCESS_KEY[:15]} {ACCESS_KEY[:16]}", [("access", ACCESS_KEY[:16])]),
        (
            f"{'a' * 31} secret:{'b' * 32}",
            [("assign", f"secret:{'b' * 32}"), ("hex", "b" * 32)],
        ),
    ],
)
def test_detects_plaintext_secrets(text, expected):
    assert scan_excerpts(text) == expected


@pytest.mark.parametrize("outer, inner", list(product(ENCODERS, repeat=2)))
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(outer, inner):
    blob = ENCODERS[outer](ENCODERS[inner](SECRET))
    findings, complete = scan_text(f"Ünï {blob} end".encode())
    (nested_finding,) = (
        finding for finding in findings if finding.encodings == [*outer, *inner]
    )
    assert complete and (nested_finding.kind, nested_finding.start) == ("assign", 4)
    assert 0.9 * len(blob) <= nested_finding.end - 4 <= len(blob)


@pytest.mark.parametrize(
    "before, hidden, after",
    [
        ("a%20b%C3%BC%26", quote(quote(quote(SECRET))), "%26c"),
        ("q=", quote_plus("token = 'abcd1234"), "%27"),
        ("&#65; ", "pass&#x77;ord&equals;&quot;abcd1234", "&quot;"),
        ("é", "ｔｏｋｅｎ＝ab​cd1234", " é"),
        (
            "example.com/p/YWJjZGUg",
            base64.b64encode(f"{ACCESS_KEY}0".encode()).decode(),
            "IGFiY2Rl",
        ),
    ],
)
def test_spans_cover_only_the_encoded_secret(before, hidden, after):
    assert [excerpt for _, excerpt in scan_excerpts(before + hidden + after)] == [
        hidden
    ]


def test_decoding_depth_is_unlimited_and_duplicate_blobs_are_each_reported():
    nested_secret = SECRET.replace("=", "%" + "25" * 60 + "3D")
    assert [
        excerpt
        for kind, excerpt in scan_excerpts(f"{nested_secret}\n{nested_secret}")
        if kind == "assign"
    ] == [nested_secret] * 2


def test_equivalent_decoding_paths_are_deduplicated():
    text = "token%" + "25" * 14 + "3D&" + "amp;" * 14 + "quot;abcd1234"
    assert scan_text(text.encode(), max_decoded_bytes=30_000)[1]
    assert scan_excerpts(text) == [("assign", text)]


@pytest.mark.parametrize(
    "name, compress", [("gzip", gzip.compress), ("zstd", zstandard.compress)]
)
def test_decompression_bomb_is_flagged_and_its_prefix_is_scanned(name, compress):
    bomb = base64.b64encode(compress(SECRET.encode() + b" " * 5_000_000))
    findings, complete = scan_text(bomb, max_decoded_bytes=100_000)
    assert not complete and ["base64", name] in [
        finding.encodings for finding in findings
    ]


@pytest.mark.parametrize("codec", ["utf-16", "utf-16-le", "utf-16-be"])
def test_detects_minimum_length_secret_in_either_byte_order(codec):
    findings, _ = scan_text(base64.b64encode("token=abcd1234".encode(codec)))
    assert [(finding.kind, finding.encodings) for finding in findings] == [
        ("assign", ["base64", "utf-16"])
    ]


@given(st.integers(4, 60), st.binary(max_size=80))
def test_corrupt_zstandard_frames_do_not_raise(prefix_length, suffix):
    text = base64.b64encode(
        zstandard.compress(SECRET.encode() * 9)[:prefix_length] + suffix
    )
    assert all(
        0 <= finding.start < finding.end <= len(text) for finding in scan_text(text)[0]
    )


@given(
    st.lists(
        st.sampled_from(
            [*"% 25 \\ ud800 U99999999 &# 0; x^ é".split(), "A" * 19, "\n", SECRET]
        )
    )
)
def test_malformed_encodings_do_not_raise(fragments):
    text = "".join(fragments)
    assert all(
        0 <= finding.start < finding.end <= len(text)
        for finding in scan_text(text.encode())[0]
    )


def test_prefilter_accepts_all_secret_kinds_and_encodings(table):
    texts = [
        SECRET.upper(),
        ACCESS_KEY,
        "f" * 32,
        "ｔoken=abcd1234",
        "to\xadken=abcd1234",
    ]
    texts += [encode(SECRET) for encode in ENCODERS.values()]
    assert find_secrets(table(enumerate(texts), DOC_SCHEMA)).filter(
        size("secrets.findings") > 0
    ).count() == len(texts)


def test_preserves_edge_case_rows_and_detects_secret_at_end_of_long_text(
    odd_docs, table
):
    docs = odd_docs.replace(LONG_TEXT, f"{LONG_TEXT} {ACCESS_KEY}", ["text"])
    scanned = find_secrets(docs)
    assert_rows(scanned.drop("secrets"), docs)
    start = len(LONG_TEXT) + 1
    assert_rows(
        scanned.select("doc_id", inline("secrets.findings")),
        [(6, "access", start, start + 20, [])],
    )
    assert find_secrets(table([], DOC_SCHEMA)).collect() == []
