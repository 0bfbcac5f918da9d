"""Tests for distinct partner counts and hop counts, compared with brute-force results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tablewright.operators.memberships import (
    compute_hop_counts,
    expand_one_hop,
    count_distinct_partners,
)
from tests.support import assert_rows, counted_jobs

SCHEMA = "team int, person int"


def brute_force_partners(memberships):
    members_by_team = defaultdict(set)
    partners = {person: set() for _, person in memberships if person is not None}
    for team, person in memberships:
        if team is not None and person is not None:
            members_by_team[team].add(person)
    for members in members_by_team.values():
        for person in members:
            partners[person] |= members - {person}
    return partners


@pytest.fixture
def links():
    """Return (team, person) pairs with many large teams, one person in most teams, duplicates and nulls."""
    rng = random.Random(5)
    teams = [
        rng.sample(range(300), rng.choice([1, 2, 3, 6, 40, 90])) for _ in range(80)
    ]
    pairs = [(team, person) for team, members in enumerate(teams) for person in members]
    return (
        pairs
        + pairs[:50]
        + [(team, 0) for team in range(70)]
        + [(1, None), (None, 400), (None, 401), (None, 2)]
    )


@pytest.mark.parametrize(
    "limits", [{}, {"roster_length": 5}, {"roster_length": 50, "names_per_task": 100}]
)
def test_partner_counts_are_exact_on_every_code_path(table, links, limits):
    expected = [
        (person, len(partners))
        for person, partners in brute_force_partners(links).items()
    ]
    assert_rows(
        count_distinct_partners(table(links, SCHEMA), "team", "person", **limits),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_partner_counts_avoid_pair_explosion_for_large_overlapping_groups(spark):
    people_df = spark.range(150_000).withColumnRenamed("id", "person")
    first_team_df = people_df.filter("person < 100000").withColumn("team", lit(-1))
    second_team_df = people_df.filter("person >= 50000").withColumn("team", lit(-2))
    small_teams_df = people_df.withColumn("team", col("person") % 100_000)
    counts_df = count_distinct_partners(
        first_team_df.union(second_team_df).union(small_teams_df), "team", "person"
    )
    assert_rows(
        counts_df.groupBy("partners").count(), [(100_000, 100_000), (149_999, 50_000)]
    )


def test_partner_counts_avoid_pair_explosion_for_chain_of_large_groups(spark):
    """Each team of 20,000 shares 5,000 members with the next; a self-join would produce 16 billion pairs."""
    memberships_df = spark.range(800_000).selectExpr(
        "id DIV 20000 AS team", "id - 5000 * (id DIV 20000) AS person"
    )
    counts_df = count_distinct_partners(memberships_df, "team", "person")
    assert_rows(
        counts_df.groupBy("partners").count(),
        [(34_999, 39 * 5_000), (19_999, 800_000 - 78 * 5_000)],
    )


def test_long_chain_traversal_runs_few_jobs_per_hop(spark, table):
    chain_df = table(
        [(team, team + offset) for team in range(40) for offset in (0, 1)], SCHEMA
    )
    with counted_jobs(spark) as jobs:
        assert_rows(
            compute_hop_counts(chain_df, ["team"], "person", 0),
            [(person, person) for person in range(41)],
        )
    assert len(jobs) <= 115


def test_expand_one_hop_includes_seed_and_removes_duplicates(table):
    memberships_df = table([(1, 5), (1, 5), (1, 6), (1, None), (2, 6), (2, 7)], SCHEMA)
    assert_rows(
        expand_one_hop(memberships_df, ["team"], "person", table([(5,)], "person int")),
        [(1, 5), (1, 6)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_hop_counts_use_shortest_path_in_cycle_and_are_null_for_disconnected_nodes(
    table,
):
    cycle_rows = [
        (team, (team + offset) % 13) for team in range(13) for offset in (0, 1)
    ]
    disconnected_rows = [(50, 100), (50, 101), (50, None), (0, None)]
    expected = [(person, min(person, 13 - person)) for person in range(13)] + [
        (100, None),
        (101, None),
    ]
    assert_rows(
        compute_hop_counts(
            table(cycle_rows + cycle_rows + disconnected_rows, SCHEMA),
            ["team"],
            "person",
            0,
        ),
        expected,
    )


def test_hop_counts_are_null_when_source_node_is_missing(table):
    assert_rows(
        compute_hop_counts(table([(1, 1), (1, 2)], SCHEMA), ["team"], "person", 0),
        [(1, None), (2, None)],
    )
