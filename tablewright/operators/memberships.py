"""Graph operators on a bipartite member-to-group edge table, such as actors to films or stops to bus services.

Two members are partners when they share a group. These operators avoid self-joining on the group key, because the
output would be quadratic in the size of the largest group.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tablewright.operators.joins import SALT_COLUMN, Salting, measured_join, skew_join
from tablewright.operators.sizing import MIN_SPLIT_BYTES, estimate_input_bytes
from tablewright.operators.subqueries import get_keys_where_all_match
from tablewright.session import bind_to_session
from tablewright.sources.scratch import checkpoint

# Group members are shuffled in arrays of at most roughly this length. Groups with more members are treated as large.
MEMBERS_PER_CHUNK = 1_000

# After this many BFS levels, the search unions them into one table and prunes the edges it has already traversed.
BFS_LEVELS_PER_BATCH = 16

# If a member's groups exceed this total size, its neighbors are deduplicated across multiple tasks instead of one.
MEMBERS_PER_TASK = 100_000


def expand_one_hop(
    links: DataFrame, group: Sequence[str], member: str, seeds: DataFrame
) -> DataFrame:
    """Return the distinct edges of every group that contains one of the ``seeds``, including the seeds' own edges."""
    links = links.select(*group, member).filter(col(member).isNotNull())
    seed_groups = (
        measured_join(links, seeds.select(member), [member], "left_semi")
        .select(*group)
        .distinct()
    )
    return measured_join(links, seed_groups, group, "left_semi").distinct()


def compute_hop_counts(
    links: DataFrame, group: Sequence[str], member: str, origin: int | str
) -> DataFrame:
    """Return each member's shortest distance from ``origin``, counted in groups, as ``hops`` (null if unreachable).

    Runs a breadth-first search over the groups until no new group is found. The edges are pre-partitioned by group
    and by member, so each iteration shuffles only its frontier. Every frontier is checkpointed.
    """
    links = remaining_links = links.select(*group, member).filter(
        col(member).isNotNull()
    )
    frontier = checkpoint(links.filter(col(member) == origin).select(*group).distinct())
    visited, hops = frontier.withColumn("hops", lit(1)), 1
    session = _create_fixed_plan_session(links)
    while True:
        levels = _expand_frontier(remaining_links, group, member, frontier, session)
        with_hops = (
            level.withColumn("hops", lit(depth))
            for depth, level in enumerate(levels, hops + 1)
        )
        visited, hops = checkpoint(
            reduce(DataFrame.union, with_hops, visited).hint("rebalance")
        ), hops + len(levels)
        if len(levels) < BFS_LEVELS_PER_BATCH:
            break
        frontier = levels[-1]
        expanded_groups = visited.filter(col("hops") < hops).select(*group)
        remaining_links = skew_join(links, expanded_groups, group, "left_anti")
    member_hops = when(col(member) == origin, 0).otherwise(col("hops"))
    return (
        skew_join(links, visited, group, "left")
        .groupBy(member)
        .agg(F.min(member_hops).alias("hops"))
    )


def _create_fixed_plan_session(links: DataFrame) -> SparkSession:
    """Create a session without AQE or broadcast joins. BFS iterations share one plan, and each runs as a single job."""
    spark = links.sparkSession
    session = links.sparkSession.newSession()
    num_partitions = min(
        math.ceil(estimate_input_bytes(links) / MIN_SPLIT_BYTES),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", max(num_partitions, 1))
    return session


def _expand_frontier(
    links: DataFrame,
    group: Sequence[str],
    member: str,
    frontier: DataFrame,
    session: SparkSession,
) -> list[DataFrame]:
    """Return up to ``BFS_LEVELS_PER_BATCH`` BFS levels after ``frontier``.

    ``links`` must not contain groups from levels before the frontier.
    """
    by_group = _CachedAdjacency(links, group, [member], session)
    by_member = _CachedAdjacency(links, [member], group, session)
    levels = [bind_to_session(frontier, session)]
    try:
        while len(levels) <= BFS_LEVELS_PER_BATCH:
            neighbors = by_member.of(by_group.of(levels[-1])).withColumn(
                "is_new", lit(True)
            )
            # Edges are undirected, so any neighbor that was already visited is in one of the last two levels.
            visited = reduce(DataFrame.union, levels[-2:]).withColumn(
                "is_new", lit(False)
            )
            next_level = checkpoint(
                get_keys_where_all_match(neighbors.union(visited), group, col("is_new"))
            )
            if next_level.isEmpty():
                break
            levels.append(next_level)
    finally:
        by_group.release()
        by_member.release()
    return [bind_to_session(level, links.sparkSession) for level in levels[1:]]


class _CachedAdjacency:
    """Cached edges, salted, partitioned and sorted by ``source`` for repeated neighbor lookups."""

    def __init__(
        self,
        links: DataFrame,
        source: Sequence[str],
        target: Sequence[str],
        session: SparkSession,
    ):
        self._keys = [*source, SALT_COLUMN]
        self._target = target
        self._salting = Salting.measure(links, source)
        salted_links = bind_to_session(self._salting.scatter(links), session)
        self._links = (
            salted_links.repartition(*self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )

    def of(self, nodes: DataFrame) -> DataFrame:
        """Return the targets of all outgoing edges of ``nodes``, including duplicates."""
        salted_nodes = self._salting.replicate(nodes).distinct()
        return self._links.join(salted_nodes, self._keys, "left_semi").select(
            *self._target
        )

    def release(self) -> None:
        self._links.unpersist()


def count_distinct_partners(
    links: DataFrame,
    group: str,
    member: str,
    roster_length: int = MEMBERS_PER_CHUNK,
    names_per_task: int = MEMBERS_PER_TASK,
) -> DataFrame:
    """Return the exact number of distinct ``partners`` that each member shares a group with.

    The count is the size of the union of the member's groups, minus one. That size is the sum of two parts:

    * Large groups are never expanded into member pairs. Members with the same set of large groups form an equivalence
      class, and the sizes of all classes that share a group with it are summed once per class.
    * Each remaining group is collected into a small array of members. Each member's arrays are merged and
      deduplicated, excluding members already counted in the first part.
    """
    edges = links.select(col(group).alias("group"), col(member).alias("member")).dropna(
        subset=["member"]
    )
    # Group sizes only select between exact strategies, so counting duplicate edges does not affect the result.
    group_sizes = edges.dropna().groupBy("group").agg(count("*").alias("size"))
    sized_edges = checkpoint(skew_join(edges, group_sizes, ["group"]).distinct())
    is_large = col("size") > roster_length
    limits = roster_length, names_per_task

    partial_counts = [edges.select("member", lit(0).alias("reach"))]
    if sized_edges.filter(is_large).isEmpty():
        partial_counts.append(_compute_neighborhood_sizes(sized_edges, *limits))
    else:
        large_groups = sort_array(collect_set("group")).alias("large")
        member_classes = checkpoint(
            sized_edges.filter(is_large).groupBy("member").agg(large_groups)
        )
        partial_counts.append(
            skew_join(
                member_classes,
                _count_large_group_union_members(member_classes, *limits),
                ["large"],
            ).select("member", "reach")
        )
        small_group_edges = skew_join(
            sized_edges.filter(~is_large), member_classes, ["member"], "left"
        )
        tagged_edges = checkpoint(
            small_group_edges.select(
                "group", "size", struct("member", "large").alias("member")
            )
        )
        partial_counts.append(
            _compute_neighborhood_sizes(
                tagged_edges, *limits, weight=_no_shared_large_group_indicator
            ).select("member.member", "reach")
        )

    partner_count = greatest(F.sum("reach") - 1, lit(0)).alias("partners")
    return (
        reduce(DataFrame.unionByName, partial_counts)
        .groupBy(col("member").alias(member))
        .agg(partner_count)
    )


def _no_shared_large_group_indicator(name: Column) -> Column:
    return when(arrays_overlap(name["large"], "member.large"), 0).otherwise(1)


def _count_large_group_union_members(
    member_classes: DataFrame, roster_length: int, names_per_task: int
) -> DataFrame:
    """For each distinct set of ``large`` groups, count the members that belong to at least one of them."""
    representative = struct(F.min("member"), count("*").alias("n")).alias("member")
    classes = checkpoint(member_classes.groupBy("large").agg(representative))
    edges = classes.select(explode("large").alias("group"), "member")
    sized_edges = checkpoint(
        skew_join(
            edges, edges.groupBy("group").agg(count("*").alias("size")), ["group"]
        )
    )
    return classes.join(
        _compute_neighborhood_sizes(
            sized_edges, roster_length, names_per_task, lambda name: name["n"]
        ),
        "member",
    ).drop("member")


def _compute_neighborhood_sizes(
    edges: DataFrame,
    roster_length: int,
    names_per_task: int,
    weight: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """For each member, count the distinct members of its groups, or sum their ``weight`` if one is given.

    Groups are hash-partitioned into chunks. Each pair of chunks in a group has its own join key, which avoids hot keys.
    """
    num_chunks = ceil(col("size") / roster_length)
    chunked_edges = edges.withColumn("page", pmod(xxhash64("member"), num_chunks))
    chunk_ids = explode(sequence(lit(0), num_chunks - 1))
    chunks = chunked_edges.groupBy("group", "size", "page").agg(
        collect_list("member").alias("names")
    )
    replicated_chunks = chunks.select(
        "group", "names", col("page").alias("roster"), chunk_ids.alias("page")
    )
    skewed_members = (
        edges.groupBy("member")
        .agg((F.sum("size") > names_per_task).alias("is_busy"))
        .filter("is_busy")
    )
    replicated_edges = measured_join(
        chunked_edges, skewed_members, ["member"], "left"
    ).withColumn("roster", chunk_ids)
    joined = replicated_edges.join(
        replicated_chunks.hint("merge"), ["group", "page", "roster"]
    )

    def count_neighbors(neighbors: Column) -> Column:
        if weight is None:
            return array_size(neighbors).alias("reach")
        return aggregate(
            neighbors, lit(0).cast("long"), lambda acc, name: acc + weight(name)
        ).alias("reach")

    distinct_neighbors = array_distinct(flatten(collect_list("names"))).alias("names")
    non_skewed = (
        joined.filter(col("is_busy").isNull()).groupBy("member").agg(distinct_neighbors)
    )
    skewed = (
        joined.filter("is_busy")
        .select("member", explode("names").alias("name"))
        .distinct()
    )
    return non_skewed.union(skewed.select("member", array("name"))).select(
        "member", count_neighbors(col("names"))
    )
