import random

import pytest

from tablewright.llm.line_dedup import remove_repeated_runs, winnow_lines
from tests.llm.corpora import DOC_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows


def brute_force_dedup(docs, min_lines, min_words):
    """Deduplicate by comparing every run of consecutive non-blank lines with all runs that start earlier."""
    seen_runs = set()
    for doc_id, text in sorted(docs):
        lines, removed_lines = text.split("\n"), set()
        non_blank_lines = [
            (line_no, tuple(line.split()))
            for line_no, line in enumerate(lines)
            if line.split()
        ]
        for first in range(len(non_blank_lines)):
            for last in range(first, len(non_blank_lines)):
                run = tuple(words for _, words in non_blank_lines[first : last + 1])
                if run in seen_runs and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_words
                ):
                    removed_lines.update(
                        range(non_blank_lines[first][0], non_blank_lines[last][0] + 1)
                    )
                seen_runs.add(run)
        yield doc_id, "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        )


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 6), (5, 50)])
def test_winnowing_dedup_matches_brute_force(table, as_if_large, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b", "c c", "d d d d", "e e e e e e", "f", ""]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in rng.sample(range(99), 70)
    ]
    deduplicated = remove_repeated_runs(table(docs, DOC_SCHEMA), min_lines, min_words)
    assert_rows(
        deduplicated.select("doc_id", "text"),
        brute_force_dedup(docs, min_lines, min_words),
    )


def test_fingerprints_are_sparse_and_cover_every_window():
    *_, selected = winnow_lines(
        generate_text(1, 4_000, line_words=4).encode(), min_lines=9, min_words=99
    )
    assert (
        max(
            current - previous
            for previous, current in zip([-1, *selected], [*selected, 1_000])
        )
        <= 9
    )
    assert len(selected) < 250


def test_removes_long_duplicate_with_adjacent_matching_lines_and_keeps_short_duplicates(
    table,
):
    paragraph = generate_text(1, 51, line_words=51)
    docs = [
        (1, f"Menu\nTitle\n{paragraph}\nEnd"),
        (2, f"Own\nTitle\n\n{paragraph}\nEnd\nMenu"),
        (3, "Menu\nTitle"),
    ]
    expected = [
        (*docs[0], []),
        (2, "Own\nMenu", [{"first": 1, "last": 4}]),
        (*docs[2], []),
    ]
    assert_rows(remove_repeated_runs(table(docs, DOC_SCHEMA)), expected)


def test_handles_edge_case_rows(odd_docs):
    deduplicated = remove_repeated_runs(odd_docs).cache()
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(doc_id, "" if doc_id == 5 else text) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert_rows(deduplicated.drop("text", "removed_runs"), odd_docs.drop("text"))


def test_handles_empty_input(table):
    assert remove_repeated_runs(table([], DOC_SCHEMA)).collect() == []
