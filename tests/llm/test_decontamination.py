import random
import re
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablewright.llm.decontamination import (
    _make_search_function,
    count_matched_words,
    find_overlaps,
    remove_contaminated,
)
from tablewright.llm.suffix_array import (
    build_suffix_array,
    find_maximal_matches,
    tokenize_texts,
)
from tests.llm.corpora import DOC_SCHEMA, LONG_TEXT
from tests.support import assert_rows, get_physical_plan

ITEM_SCHEMA = "item_id bigint, text string"
SMALL_SHARD_OPTIONS = {"shard_bytes": 200, "block_bytes": 100}


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_matches(doc, item, window):
    """Yield (document offset, item offset, length) for each maximal match."""
    for doc_start in range(len(doc)):
        for item_start in range(len(item)):
            pairs = [*zip(doc[doc_start:], item[item_start:]), (0, 1)]
            length = next(i for i, (a, b) in enumerate(pairs) if a != b)
            if length >= min(window, len(item)) and not (
                doc_start and item_start and doc[doc_start - 1] == item[item_start - 1]
            ):
                yield doc_start, item_start, length


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(tokens):
    tokens = [*tokens, 3]
    assert build_suffix_array(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


def test_suffix_array_peak_memory_is_bounded_on_long_repeats():
    n_words, n_copies = 70_000, 3
    tokens = np.append(np.tile(np.arange(n_words), n_copies), n_words)
    tracemalloc.start()
    try:
        suffix_array = build_suffix_array(tokens)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(suffix_array, np.argsort(tokens, kind="stable"))
    assert peak_bytes < 56 * len(tokens)


def test_task_holds_one_suffix_array_at_a_time(table, monkeypatch):
    array_refs = []

    def build_with_release_check(tokens):
        assert all(ref() is None for ref in array_refs)
        suffix_array = build_suffix_array(tokens)
        array_refs.append(weakref.ref(suffix_array))
        return suffix_array

    monkeypatch.setattr(
        "tablewright.llm.decontamination.build_suffix_array", build_with_release_check
    )
    search = _make_search_function(
        table([], DOC_SCHEMA),
        (((7,), *tokenize_texts([b"b c"])),),
        window=2,
        shard_bytes=1,
    )
    assert list(search(pa.array([b"a b c", b"c b", b"b c"]))) == [
        (3, [(1, 2, 7, 0)]),
        (2, []),
        (2, [(0, 2, 7, 0)]),
    ]
    assert len(array_refs) == 3


texts_strategy = st.lists(st.text("aAbÉ ,|\n", max_size=40), min_size=1, max_size=4)


@settings(deadline=None, max_examples=300)
@given(texts_strategy, texts_strategy, st.integers(1, 4))
def test_maximal_matches_equal_brute_force(docs, items, window):
    shard, tokenized_items = (
        tokenize_texts([text.encode() for text in texts]) for texts in (docs, items)
    )
    doc_offsets, item_offsets, lengths = find_maximal_matches(
        shard, build_suffix_array(shard.tokens), tokenized_items, window
    )
    assert shard.lengths.tolist() == [len(tokenize(doc)) for doc in docs]
    assert sorted(
        zip(*shard.locate(doc_offsets), *tokenized_items.locate(item_offsets), lengths)
    ) == sorted(
        (doc_index, start, item_index, item_start, length)
        for doc_index, doc in enumerate(docs)
        for item_index, item in enumerate(items)
        for start, item_start, length in brute_force_matches(
            tokenize(doc), tokenize(item), window
        )
    )


@pytest.mark.parametrize(
    "sizes", [{}, SMALL_SHARD_OPTIONS, {**SMALL_SHARD_OPTIONS, "blocks_per_pass": 2}]
)
def test_overlaps_do_not_depend_on_shards_or_blocks(table, sizes):
    rng = random.Random(1)
    docs = [(n, " ".join(rng.choices("abcd", k=n))) for n in range(40)]
    items = [(n, " ".join(rng.choices("abcd", k=2 * n))) for n in range(7)] + [
        (None, "d d d"),
        (9, None),
    ]
    overlaps = find_overlaps(
        table(docs, DOC_SCHEMA), table(items, ITEM_SCHEMA), window=5, **sizes
    ).select("doc_id", "overlap.*")
    for doc_id, n_words, matches, n_matched in overlaps.withColumn(
        "n_hit", count_matched_words(col("matches"))
    ).collect():
        expected = {
            (start, length, item_id, item_start)
            for item_id, item in items
            for start, item_start, length in brute_force_matches(
                tokenize(docs[doc_id][1]), tokenize(item), 5
            )
        }
        assert (n_words, set(matches)) == (doc_id, expected)
        assert n_matched == len(
            {i for start, length, *_ in expected for i in range(start, start + length)}
        )


def test_multiple_blocks_share_one_corpus_scan(table):
    items = table([(n, f"item {n} " * 9) for n in range(5)], ITEM_SCHEMA)
    overlaps = find_overlaps(
        table([(1, "item 4 " * 9)], DOC_SCHEMA), items, **SMALL_SHARD_OPTIONS
    )
    assert (
        overlaps.inputFiles() == []
        and get_physical_plan(overlaps).count("ArrowEvalPython") == 1
    )
    assert {match.item_id for match in overlaps.first().overlap.matches} == {4}


def test_matches_do_not_cross_document_boundaries(table):
    docs = table([(1, "one two"), (2, "three four")], DOC_SCHEMA).coalesce(1)
    assert (
        remove_contaminated(docs, table([(1, "two three")], ITEM_SCHEMA)).count() == 2
    )


def test_match_at_end_of_long_text_removes_only_that_document(odd_docs, table):
    passage = ", ".join(LONG_TEXT.split()[-10:]).replace("a", "A")
    clean_docs = remove_contaminated(
        odd_docs, table([(1, f"Question: {passage}?")], ITEM_SCHEMA)
    )
    assert_rows(clean_docs, odd_docs.filter(~col("doc_id").eqNullSafe(6)))
    assert "Exchange" not in get_physical_plan(clean_docs)


def test_handles_empty_inputs(odd_docs, table):
    assert_rows(remove_contaminated(odd_docs, table([], ITEM_SCHEMA)), odd_docs)
    assert (
        remove_contaminated(
            table([], DOC_SCHEMA), table([(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
