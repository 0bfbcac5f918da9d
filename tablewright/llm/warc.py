"""Write pages as WARC archives, and read archives of any size with multiple tasks per file.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. The reader therefore
validates record boundaries: tasks emit every candidate in their split with the offset of its successor, and only
candidates reachable from the start of the file count as records. Pointer jumping resolves this in O(log n) steps,
first over arrays within each split and then with joins across splits. Only offsets are shuffled, never payloads.

Tasks open archives through ``pyarrow.fs``, which supports shared mounts, HDFS and the common object stores.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, sequence, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.llm.texts import batch_by_size, encode_utf8
from tablewright.llm.warc_records import (
    BLANK_LINE,
    GZIP_MAGIC,
    PLAIN_MAGIC,
    WarcRecord,
    format_header,
    format_record,
    parse_integer_field,
    parse_header_fields,
    read_record,
)
from tablewright.operators.joins import measured_join
from tablewright.sources.files import get_hadoop_fs_and_path
from tablewright.sources.scratch import stored

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The default split size targets two splits per core, clamped to these bounds.
MIN_SPLIT_BYTES = 2**20
MAX_SPLIT_BYTES = 64 * 2**20
BUFFER_BYTES = 2**18
BATCH_BYTES = 4 * 2**20
RECORD_OVERHEAD = 512

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new or empty ``output_dir``.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response and the others as revisit records that refer
    to it. All rows with that smallest id are responses, and a null id is never referenced. A null or empty URL is
    written as ``about:blank``.

    Each task writes one hidden temporary file and then renames it, so a retried task overwrites its earlier output.
    """
    hadoop_fs, hadoop_path = get_hadoop_fs_and_path(pages.sparkSession, output_dir)
    if (
        hadoop_fs.exists(hadoop_path)
        and hadoop_fs.listStatusIterator(hadoop_path).hasNext()
    ):
        raise FileExistsError(f"{output_dir} is not empty")
    hadoop_fs.mkdirs(hadoop_path)
    output_uri = hadoop_fs.makeQualified(hadoop_path).toString()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
        fs, base_path = _resolve_filesystem(output_uri)
        temp_path = f"{base_path}/.{filename}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as file:
            for index, page in enumerate(_rows(chain([first_batch], batches))):
                file.write(
                    format_record(
                        *_build_page_record(date, f"{filename}#{index}", **page),
                        compress,
                    )
                )
        fs.move(temp_path, f"{base_path}/{filename}")
        yield pa.record_batch({"name": [filename]})

    payloads = pages.select(
        "page_id",
        "url",
        encode_utf8("html").alias("payload"),
        sha2(encode_utf8("html"), 256).alias("digest"),
    )
    originals = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    measured_join(payloads, originals, ["digest"], "left").mapInArrow(
        write_partition, "name string"
    ).count()


def read_warc(
    spark: SparkSession,
    path: str,
    with_payload: bool = True,
    strict: bool = True,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read the archives at ``path``, one row per record. ``*.gz`` files must contain one gzip member per record.

    ``payload`` is the content block without its HTTP header. ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are
    computed from it; a revisit record has no payload, so its headers supply the original's values. ``page_id`` and
    ``refers_to`` are populated for archives written by :func:`write_warc`.

    An invalid or truncated record fails the read; with ``strict=False`` the rest of that file is skipped instead.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", col("length").alias("size"))
        .where("size > 0")
    )
    total_bytes, max_file_bytes = (
        value or 1 for value in files.agg(F.sum("size"), F.max("size")).first()
    )
    if split_bytes is None:
        split_bytes = min(
            max(
                total_bytes // (2 * spark.sparkContext.defaultParallelism),
                MIN_SPLIT_BYTES,
            ),
            MAX_SPLIT_BYTES,
        )
    n_partitions = -(-total_bytes // max(split_bytes, MIN_SPLIT_BYTES))

    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    candidates = splits.repartition(n_partitions).mapInArrow(
        partial(_find_candidate_offsets, split_bytes=split_bytes),
        "path string, offset bigint, exit bigint",
    )
    start_offsets = _find_split_start_offsets(
        files,
        stored(candidates, "warc-candidates"),
        longest_chain=(max_file_bytes - 1) // split_bytes,
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _record_to_row(split["path"], offset, record, with_payload)
            for split in _rows(batches)
            for offset, record in _read_split_records(
                **split, split_bytes=split_bytes, strict=strict
            )
        )
        for batch in batch_by_size(
            rows, lambda row: len(row["payload"] or b"") + RECORD_OVERHEAD, BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)

    return start_offsets.repartition(n_partitions).mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def _find_candidate_offsets(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate record offsets, with the offset at which each candidate's chain exits the split."""
    for split in _rows(batches):
        path, start, compressed = (
            split["path"],
            split["start"],
            split["path"].endswith(".gz"),
        )
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        with _open_archive(path) as file:
            file.seek(start)
            data = file.read(min(split_bytes + len(magic) - 1, split["size"] - start))
            magic_offsets = [
                start + match.start() for match in re.finditer(re.escape(magic), data)
            ]
            records = (
                (
                    offset,
                    read_record(
                        file, split["size"], offset, compressed, with_block=False
                    ),
                )
                for offset in magic_offsets
            )
            links = [(offset, record.successor) for offset, record in records if record]
        if links:
            offsets, successors = np.array(links).T
            yield pa.record_batch(
                {
                    "path": [path] * len(links),
                    "offset": offsets,
                    "exit": _resolve_exit_offsets(offsets, successors),
                }
            )


def _resolve_exit_offsets(offsets: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Apply pointer jumping until no pointer targets any of ``offsets``, which must be sorted in ascending order."""
    while True:
        target_indices = np.searchsorted(offsets, pointers).clip(max=len(offsets) - 1)
        has_target = offsets[target_indices] == pointers
        if not has_target.any():
            return pointers
        pointers = np.where(has_target, pointers[target_indices], pointers)


def _find_split_start_offsets(
    files: DataFrame, candidates: DataFrame, longest_chain: int
) -> DataFrame:
    """Return ``path``, ``size`` and ``offset`` for the first real record in each split that has one.

    After ``n`` iterations, ``reachable`` holds every offset fewer than ``2**n`` split exits from offset 0, and each
    row of ``jumps`` spans ``2**n`` exits.
    """
    join_keys = ["path", "offset"]
    reachable = files.withColumn("offset", lit(0).cast("long"))
    entry_offsets = (
        candidates.select("path", col("exit").alias("offset"))
        .union(reachable.select(join_keys))
        .distinct()
    )
    jumps = candidates.join(entry_offsets, join_keys, "left_semi")
    for _ in range(longest_chain.bit_length()):
        jumps = stored(jumps, "warc-jumps")
        reachable = stored(
            reachable.union(
                reachable.join(jumps, join_keys).select("path", "size", "exit")
            ),
            "warc-entries",
        )
        next_jumps = jumps.toDF("path", "exit", "beyond")
        jumps = jumps.join(next_jumps, ["path", "exit"]).select(
            *join_keys, col("beyond").alias("exit")
        )
    return reachable.where(col("offset") < col("size"))


def _read_split_records(
    path: str, size: int, offset: int, split_bytes: int, strict: bool
) -> Iterator[tuple[int, WarcRecord]]:
    """Yield ``(offset, record)`` pairs from a verified ``offset`` to the end of its split."""
    split_end = min(size, (offset // split_bytes + 1) * split_bytes)
    with _open_archive(path) as file:
        while offset < split_end and (
            record := read_record(
                file, size, offset, path.endswith(".gz"), with_block=True
            )
        ):
            yield offset, record
            offset = record.successor
    if strict and offset < split_end:
        raise ValueError(f"{path} has no valid WARC record at byte {offset}")


def _build_page_record(
    date: str,
    record_location: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> tuple[dict, bytes]:
    """Build the WARC header fields and content block for a page.

    The record id of a revisited response is derived from its payload digest, so revisit records can compute it too.
    """
    original_record_id = (
        _make_record_id(date, f"{digest}/{original}") if original is not None else None
    )
    is_revisit = original not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            original_record_id
            if original_record_id and not is_revisit
            else _make_record_id(date, f"{digest}/{record_location}")
        ),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not is_revisit:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_record_id,
        "WARC-Refers-To-Page-ID": original,
    }
    return fields | revisit_fields | {"WARC-Truncated": "length"}, http_header


def _make_record_id(date: str, name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{name}').urn}>"


def _record_to_row(
    path: str, offset: int, record: WarcRecord, with_payload: bool
) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        algorithm, _, value = fields.get("warc-payload-digest", "").partition(":")
        payload = None
        size = parse_integer_field(parse_header_fields(http_header), "content-length")
        digest = value if algorithm == "sha256" else None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "path": path,
        "offset": offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": parse_integer_field(fields, "warc-page-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": parse_integer_field(fields, "warc-refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if with_payload else None,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def _open_archive(uri: str) -> io.BufferedReader:
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), BUFFER_BYTES)
