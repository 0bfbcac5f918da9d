"""Tests comparing functional dependency and key discovery with a brute-force search."""

import random
from itertools import combinations, permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.operators import dependencies
from tablewright.operators.column_sets import Candidates
from tablewright.plans.wine.queries import approx_dependency_screen
from tablewright.sources.tables import load_table
from tests.support import assert_rows

COLUMN_NAMES = ("a", "b", "c", "d", "e", "f g")
SCHEMA = "a int, b string, c double, d int, e string, `f g` int"


def list_column_subsets(n_columns):
    return [
        subset
        for size in range(1, n_columns + 1)
        for subset in combinations(range(n_columns), size)
    ]


def has_functional_dependency(records, lhs, rhs):
    def count_distinct(positions):
        return len({tuple(record[i] for i in positions) for record in records})

    return count_distinct(lhs) == count_distinct((*lhs, *rhs))


def minimal(subsets):
    return [
        subset
        for subset in subsets
        if not any(set(other) < set(subset) for other in subsets)
    ]


def named(positions):
    return tuple(COLUMN_NAMES[i] for i in positions)


@pytest.fixture(scope="module")
def records():
    """Generate rows where ``a -> b`` and ``(c, d) -> e`` hold, and a single row violates ``a -> "f g"``."""
    rng, rows = random.Random(11), []
    for _ in range(120):
        a = rng.randrange(30)
        c = rng.choice([0.5, 1.5, None])
        d = rng.randrange(6)
        rows.append(
            (a or None, ["x", "X", "", None][a % 4], c, d, f"{c}{d // 2}", a % 7)
        )
    return [*rows, *rows[:10], (*rows[0][:5], 99)]


@pytest.fixture(params=["one block", "counterexamples far apart", "large"])
def wide(request, table, records):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return table(records, SCHEMA).repartition(1 if request.param == "one block" else 16)


def test_finds_all_minimal_dependencies(wide, records):
    expected = {
        (named(lhs), COLUMN_NAMES[rhs])
        for rhs in range(6)
        for lhs in minimal(
            [
                lhs
                for lhs in list_column_subsets(6)
                if rhs not in lhs and has_functional_dependency(records, lhs, [rhs])
            ]
        )
    }
    assert set(dependencies.discover_dependencies(wide)) == expected
    assert (("a",), "b") in expected and (("a",), "f g") not in expected


def test_finds_all_candidate_keys_and_superkeys(wide, records):
    superkeys = [
        lhs
        for lhs in list_column_subsets(6)
        if has_functional_dependency(records, lhs, range(6))
    ]
    assert sorted(dependencies.find_candidate_keys(wide)) == sorted(
        map(named, minimal(superkeys))
    )
    assert_rows(
        dependencies.find_superkeys(wide), [(list(named(key)),) for key in superkeys]
    )


def test_attribute_closures_contain_exactly_the_determined_columns(wide, records):
    determinants = [(0,), (2, 3), (0, 2, 3), tuple(range(6))]
    expected = {
        named(lhs): named(
            rhs for rhs in range(6) if has_functional_dependency(records, lhs, [rhs])
        )
        for lhs in determinants
    }
    assert dependencies.compute_attribute_closures(wide, list(expected)) == expected


def test_low_support_detection_uses_exact_counts(table):
    df = table(
        [(n, n % 10, n % 5) for n in range(200)] * 2, "id int, tenth int, fifth int"
    )
    discovered = dependencies.discover_dependencies(df)
    assert set(discovered) - set(
        dependencies.find_low_support_dependencies(df, discovered, 20)
    ) == {(("tenth",), "fifth")}
    assert (
        dependencies.find_low_support_dependencies(df, discovered, 20.01) == discovered
    )


def test_signed_zeros_and_nans_are_normalized(table):
    df = table(
        [(1, 0.0), (1, -0.0), (2, float("nan")), (2, -float("nan")), (3, None)],
        "k int, v double",
    )
    assert set(dependencies.discover_dependencies(df.coalesce(1))) == {
        (("k",), "v"),
        (("v",), "k"),
    }


def test_check_dependencies_counts_violating_groups_and_rows(table):
    df = table(
        [(1, "x", 1), (1, None, 1), (1, None, 1), (None, "y", 2), (None, "y", 2)],
        "k int, v string, w int",
    )
    actual = dependencies.check_dependencies(df, {("k",): ["v", "w"]})
    assert_rows(actual, [("k", "v", 2, 1, 3, False), ("k", "w", 2, 0, 0, True)])


@given(st.sets(st.integers(0, 63)))
def test_refute_keeps_minimal_sets_not_contained_in_any_agree_set(agree_sets):
    candidates = Candidates.minimal(63, [63])
    candidates.refute(agree_sets)
    unrefuted = [
        x for x in range(1, 64) if not any(x & a == x for a in agree_sets - {63})
    ]
    assert candidates.by_target[63] == {
        x for x in unrefuted if not any(y != x and y & x == y for y in unrefuted)
    }


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir"])
def test_approx_screen_is_within_tolerance_and_has_no_false_negatives(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    columns = load_table(spark, data_dir, "wine_purchases").toArrow().to_pydict()
    estimates = approx_dependency_screen(spark, data_dir).collect()
    assert {(row.lhs, row.rhs) for row in estimates} == set(permutations(columns, 2))
    for row in estimates:
        lhs_distinct = len(set(columns[row.lhs]))
        pair_distinct = len(set(zip(columns[row.lhs], columns[row.rhs])))
        assert (row.lhs_distinct, row.pair_distinct) == pytest.approx(
            (lhs_distinct, pair_distinct), rel=0.05, abs=2
        )
        assert row.is_candidate or lhs_distinct != pair_distinct
