import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from tablewright.llm.warc import read_warc, write_warc
from tests.llm.corpora import LONG_TEXT, generate_text
from tests.support import assert_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def build_warc_record(url, block):
    """Build a raw WARC record with a folded header line."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip(spark, table, tmp_path, as_if_large, compress):
    embedded_records = (
        "\r\n\r\n"
        + build_warc_record("quoted", b"x").decode() * 30
        + build_warc_record("quoted", b"ends with its host")[:-4].decode()
    )
    htmls = [
        None,
        "",
        "a" * 99,
        "a" * 99,
        "é" * 50,
        "é" * 50,
        embedded_records,
        embedded_records,
        "\x00\r\n",
        LONG_TEXT,
    ]
    htmls += [generate_text(n % 20, 80) for n in range(30)]
    pages = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    output_dir = str(tmp_path / "two words")
    write_warc(
        table(pages[::-1], PAGE_SCHEMA).selectExpr("*", "1 AS digest", "1 AS payload"),
        output_dir,
        compress,
    )

    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        canonical_id = htmls.index(html) if len(payload) >= 100 else page_id
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        expected.append(
            (
                page_id,
                url,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *record_fields,
            )
        )
    records = read_warc(spark, output_dir, split_bytes=100_000).toArrow()
    columns = [
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_rows(records.select(columns), expected)
    page_id_by_record_id = {
        row["record_id"]: row["page_id"] for row in records.to_pylist()
    }
    assert len(page_id_by_record_id) == len(pages)
    assert all(
        page_id_by_record_id.get(row["refers_to_record"]) == row["refers_to"]
        for row in records.to_pylist()
    )


def test_ignores_records_embedded_in_payloads_regardless_of_split_boundaries(
    spark, tmp_path
):
    embedded_record = build_warc_record("fake", b"quoted")
    blocks = [
        b"",
        embedded_record * 9,
        b"plain",
        embedded_record + embedded_record[:-4],
        gzip.compress(embedded_record) * 5,
        b"WARC/1.0\r\n" * 20,
        b"\xff" * 300,
    ]
    records = [build_warc_record(str(n), block) for n, block in enumerate(blocks)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(record, compresslevel=0) for record in records)
    )
    (tmp_path / "empty.warc").touch()
    actual = read_warc(spark, str(tmp_path), split_bytes=97).select("url", "payload")
    assert_rows(actual, [(str(n), block) for n, block in enumerate(blocks)] * 2)


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    # The second record is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(
        build_warc_record("whole", b"a")
        + build_warc_record("cut", build_warc_record("fake", b"b") + b"rest")[:-6]
    )
    assert_rows(
        read_warc(spark, str(tmp_path), strict=False).select("url"), [("whole",)]
    )
    with pytest.raises(PythonException, match="no valid WARC record"):
        read_warc(spark, str(tmp_path)).collect()


def test_handles_edge_case_ids_and_urls(spark, table, tmp_path):
    html, long_url = "x" * 100, "u" * 20_000
    pages = [
        (-1, None, html),
        (-1, None, html),
        (None, "a\r\nWARC-Type: b", html),
        (2, long_url, html),
    ]
    write_warc(table(pages, PAGE_SCHEMA), str(tmp_path))
    expected = [(-1, "about:blank", None)] * 2 + [
        (None, "a%0D%0AWARC-Type: b", -1),
        (2, long_url, -1),
    ]
    assert_rows(
        read_warc(spark, str(tmp_path)).select("page_id", "url", "refers_to"), expected
    )
    with pytest.raises(FileExistsError):
        write_warc(table(pages, PAGE_SCHEMA), str(tmp_path))


def test_empty_table_round_trips(spark, table, tmp_path):
    write_warc(table([], PAGE_SCHEMA), str(tmp_path / "new"))
    assert read_warc(spark, str(tmp_path / "new")).collect() == []
