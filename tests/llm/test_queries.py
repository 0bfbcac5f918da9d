"""Check the corpus reports against simple reference implementations on the supplied test data."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablewright.llm import queries, sql
from tablewright.llm.__main__ import main
from tests.llm.test_decontamination import tokenize
from tests.llm.test_line_dedup import brute_force_dedup as without_repeated_runs
from tests.llm.test_simhash import within_hamming_distance, brute_force_components
from tests.support import assert_matches_sql, assert_rows


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(medium_dir):
    return column(medium_dir, "documents", "text")


def test_document_licenses(spark, medium_dir, texts):
    markers = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU G",
        "mit": "MIT Li",
        "proprietary": "All rights",
    }
    expected = [
        (doc_id, [family for family, marker in markers.items() if marker in text])
        for doc_id, text in texts.items()
    ]
    assert_rows(
        queries.document_licenses(spark, medium_dir).select("doc_id", "licenses"),
        expected,
    )


def test_quality_scores(spark, medium_dir, texts):
    labels = column(medium_dir, "labels", "quality")
    scored = queries.quality_scores(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in scored} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in texts
    }
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95


def test_chat_perspectives_via_cli(spark, medium_dir, tmp_path):
    main(["chat_perspectives", "--input", medium_dir, "--output", str(tmp_path)])
    examples = spark.read.parquet(str(tmp_path)).collect()
    loss_texts = [
        (row.conv_id, row.assistant, row.text[start:end])
        for row in examples
        for start, end in row.loss_spans
    ]
    turns = pq.read_table(
        f"{medium_dir}/conversations.parquet", filters=[("role", "!=", "system")]
    ).to_pylist()
    assert_rows(
        loss_texts,
        [
            (turn["conv_id"], turn["role"], turn["text"] + "<|im_end|>")
            for turn in turns
        ],
    )


def test_deduplicated_lines(spark, small_dir):
    expected = without_repeated_runs(
        column(small_dir, "documents", "text").items(), min_lines=3, min_words=50
    )
    assert_rows(
        queries.deduplicated_lines(spark, small_dir).drop("removed_runs"), expected
    )


def test_secret_spans(spark, medium_dir, texts):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    expected = []
    for doc_id, text in texts.items():
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        serialized_spans = (
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in rules),
                sha256(serialized_spans),
            )
        )
    assert_rows(
        queries.secret_spans(spark, medium_dir).drop("spans", "complete"), expected
    )


def test_embedding_neighbors(spark, medium_dir):
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector in column(medium_dir, "embeddings", "embedding").items()
    }
    expected = {
        (query_id, neighbor_id)
        for query_id in vectors
        if query_id % 100 == 0
        for neighbor_id in sorted(
            vectors,
            key=lambda vec_id: np.linalg.norm(vectors[vec_id] - vectors[query_id]),
        )[1:11]
    }
    actual = queries.embedding_neighbors(spark, medium_dir).collect()
    assert len(actual) == len(expected) and sum(
        (row.query_id, row.vec_id) in expected for row in actual
    ) >= 0.9 * len(expected)
    assert all(
        row.score
        == pytest.approx(np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]))
        for row in actual
    )


def test_archived_pages(spark, medium_dir):
    assert_matches_sql(
        queries.archived_pages(spark, medium_dir), sql.ARCHIVED_PAGES_SQL, medium_dir
    )


def test_simhash_groups(spark, medium_dir, texts):
    groups = queries.simhash_groups(spark, medium_dir).collect()
    fingerprints = {
        row.doc_id: int(row.fingerprint, 16)
        for row in groups
        if re.fullmatch("[0-9a-f]{16}", row.fingerprint)
    }
    edges = [
        (a, b)
        for a in texts
        for b in texts
        if a < b and within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    assert edges and {
        row.doc_id: row.component_id for row in groups
    } == brute_force_components(texts, edges)


def test_source_mix(spark, medium_dir, texts):
    sources = column(medium_dir, "documents", "source")
    mixed = queries.source_mix(spark, medium_dir).collect()
    targets = {}
    sampled_words = Counter()
    variance = Counter()
    for row in mixed:
        assert row.size == len(texts[row.doc_id].encode().split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        targets[sources[row.doc_id]] = row.target
        sampled_words[sources[row.doc_id]] += row.taken
        variance[sources[row.doc_id]] += row.size**2 / 4
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in mixed))
    assert all(
        abs(sampled_words[source] - target) < 4 * variance[source] ** 0.5
        for source, target in targets.items()
    )


def test_benchmark_overlap(spark, medium_dir, texts):
    ngram_index = {}
    for item_id, item in column(medium_dir, "benchmark", "text").items():
        words = tokenize(item)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(
                str(item_id)
            )
    expected = []
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_items |= item_ids
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_items),
                sha256(sorted(matched_items)),
                bool(matched_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_overlap(spark, medium_dir).drop("longest_match"), expected
    )
