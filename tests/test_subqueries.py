"""Test that quantified comparisons follow SQL's three-valued logic."""

from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from tablewright.operators.subqueries import (
    COMPARISONS,
    AllComparison,
    compare_all,
    relational_divide,
    get_extreme_rows_per_group,
    filter_not_in,
    get_keys_where_all_match,
)
from tests.support import assert_rows


def evaluate_sql_all(value, op, members):
    results = [
        None if None in (value, member) else COMPARISONS[op][0](value, member)
        for member in members
    ]
    return False if False in results else None if None in results else True


def test_correlated_all_matches_sql_semantics_for_small_sets(table):
    groups = [
        members for size in range(4) for members in combinations([None, 1, 3, 5], size)
    ]
    cases = list(product(range(len(groups)), [None, 0, 1, 4, 5, 6]))
    subquery_df = table(
        [
            (group_id, member)
            for group_id, group in enumerate(groups)
            for member in group
        ],
        "g int, v int",
    )
    comparisons = {
        f"is_{i}": AllComparison("v", op) for i, op in enumerate(COMPARISONS)
    }
    expected = [
        (
            group_id,
            value,
            *(evaluate_sql_all(value, op, groups[group_id]) for op in COMPARISONS),
        )
        for group_id, value in cases
    ]
    assert_rows(
        compare_all(table(cases, "g int, v int"), subquery_df, comparisons, by=["g"]),
        expected,
    )


@pytest.mark.parametrize(
    ("members", "expected"),
    [([], True), ([1, 3], True), ([1, None], None), ([5, None], False)],
)
def test_uncorrelated_all(table, members, expected):
    subquery_df = table([(member,) for member in members], "v int")
    assert_rows(
        compare_all(
            table([(4,)], "v int"), subquery_df, {"above": AllComparison("v", ">")}
        ),
        [(4, expected)],
    )


@pytest.mark.parametrize(
    ("others", "kept"), [([1, 1], [9, 9]), ([1, None], []), ([], [1, 9, 9, None])]
)
def test_not_in_is_null_aware(table, others, kept):
    df = table([(1,), (9,), (9,), (None,)], "v int")
    assert_rows(
        filter_not_in(df, table([(v,) for v in others], "v int"), "v"),
        [(v,) for v in kept],
    )


def test_keys_where_all_match_ignores_null_predicate_results(table):
    purchases_df = table(
        [(1, 1980), (2, 1980), (2, None), (3, None), (4, 1980), (4, 1981)],
        "buyer int, year int",
    )
    assert_rows(
        get_keys_where_all_match(purchases_df, ["buyer"], col("year") == 1980),
        [(1,), (2,)],
    )


@pytest.mark.parametrize(
    ("required", "expected"),
    [(["a", "b", "b", None], [(1, 2)]), ([], [(1, 0), (2, 0), (3, 0)])],
)
def test_relational_division_counts_distinct_items(table, required, expected):
    links_df = table(
        [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (2, "a"), (2, None), (None, "b")],
        "k int, item string",
    )
    candidates_df = table([(1,), (2,), (3,)], "k int")
    items_df = table([(item,) for item in required], "item string")
    assert_rows(
        relational_divide(candidates_df, links_df, items_df, "k", "item"), expected
    )


def test_extreme_rows_per_group_keep_ties_and_skip_nulls(table):
    df = table(
        [("a", 1, 5), ("a", 2, 5), ("a", 3, 1), ("b", 4, None), (None, 5, 9)],
        "g string, id int, v int",
    )
    assert_rows(get_extreme_rows_per_group(df, ["g"], "v"), [("a", 1, 5), ("a", 2, 5)])
    assert_rows(
        get_extreme_rows_per_group(df, ["g"], "v", largest=False), [("a", 3, 1)]
    )
