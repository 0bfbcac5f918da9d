"""Connect 64-bit fingerprints within a small Hamming distance, using a hierarchical index in Gray code order.

Fingerprints adjacent in Gray order share most of their leading bits, regardless of range boundaries. Each index node
covers one range and stores a ``mask`` of the bits common to all its fingerprints, with their values in ``pattern``.
The bits that are set in both masks and differ between the patterns give a lower bound on the distance between the
fingerprints of two nodes. Masks only gain bits with depth, so the bound never decreases, and a node pair is pruned
once it exceeds the threshold (the HA-index of Tang et al., 2015).

For any two fingerprints, one 32-bit half contains at most half of the differing bits. The index is therefore built
twice, once with each half leading, and each traversal allows only half the maximum distance in its leading half. No
matches are lost, and at a distance of three bits the candidates per node drop from O(log^3 n) to O(log n).

Levels above the shards are DataFrames, traversed with joins. Levels within a shard are arrays, traversed by one task
per candidate shard pair. Each task returns a spanning forest instead of every edge it finds.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    struct,
)

from tablewright.llm.components import EDGE_SCHEMA, UnionFind
from tablewright.session import map_concurrently
from tablewright.sources.scratch import stored

# Target one shard per core within these bounds. Larger shards are replicated to fewer shard pairs.
MIN_SHARD_SIZE, MAX_SHARD_SIZE = 2**12, 2**20
HALF_BITS = 32
TABLE_FAN_OUT = 32
ARRAY_FAN_OUT = 4
NODE_PAIR_BATCH_SIZE = 2**12

SHARD_SCHEMA = "serial bigint, mask bigint, pattern bigint, fingerprints binary"


class IndexLevel(NamedTuple):
    """One level of a shard's index, with ``count`` nodes. Node ``n`` is at ``[n % fan-out, n // fan-out]``."""

    mask: np.ndarray
    pattern: np.ndarray
    count: int


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Build ``(node, parent)`` edges between the distinct values of ``fingerprint``.

    Two values are connected if and only if a path joins them in which each step has a Hamming distance of at most
    ``max_distance``.
    """
    spark = fingerprints.sparkSession
    if shard_size is None:
        rows_per_core = fingerprints.count() // spark.sparkContext.defaultParallelism
        shard_size = min(max(rows_per_core, MIN_SHARD_SIZE), MAX_SHARD_SIZE)
    variants = fingerprints, fingerprints.select(_swap_halves("fingerprint"))
    edges, swapped_edges = map_concurrently(
        spark, lambda df: _links(df, max_distance, shard_size), variants
    )
    return edges.union(
        swapped_edges.select(_swap_halves("node"), _swap_halves("parent"))
    )


def with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add ``rank``, the position of ``fingerprint`` in Gray code order, offset by -2**63 to fit a signed long."""
    ranked = fingerprints.withColumn("rank", col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    return ranked.withColumn("rank", col("rank").bitwiseXOR(lit(-(2**63))))


def find_similar_pairs(
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
    max_leading_distance: int = HALF_BITS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of fingerprint pairs from two shards that are within ``max_distance`` of each other.

    Pairs differ in at most ``max_leading_distance`` bits of the leading half. Pass one array twice for a self-join.
    """
    depth = next(
        d for d in itertools.count(1) if ARRAY_FAN_OUT**d >= max(len(left), len(right))
    )
    left_levels = _build_index_levels(left, depth)
    right_levels = _build_index_levels(right, depth)
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        left_level = left_levels[level]
        right_level = right_levels[level]
        diff_bits = left_level.pattern.take(a, axis=1)[
            :, None
        ] ^ right_level.pattern.take(b, axis=1)
        if level + 1 < depth:
            diff_bits &= left_level.mask.take(a, axis=1)[:, None]
            diff_bits &= right_level.mask.take(b, axis=1)
        is_candidate = np.bitwise_count(diff_bits) <= max_distance
        is_candidate &= np.bitwise_count(diff_bits >> HALF_BITS) <= max_leading_distance
        children, pair = np.divmod(np.flatnonzero(is_candidate), len(a))
        a, b = (
            a[pair] * ARRAY_FAN_OUT + children // ARRAY_FAN_OUT,
            b[pair] * ARRAY_FAN_OUT + children % ARRAY_FAN_OUT,
        )
        is_valid = (b < right_level.count) & (
            a <= b if left is right else a < left_level.count
        )
        a, b = a[is_valid], b[is_valid]
        if level + 1 == depth:
            yield left[a], right[b]
        else:
            batches = (
                slice(start, start + NODE_PAIR_BATCH_SIZE)
                for start in range(0, len(a), NODE_PAIR_BATCH_SIZE)
            )
            stack += [(level + 1, a[batch], b[batch]) for batch in batches]


def _swap_halves(column: str) -> Column:
    return (
        shiftleft(column, HALF_BITS)
        .bitwiseOR(shiftrightunsigned(column, HALF_BITS))
        .alias(column)
    )


def _links(fingerprints: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Build spanning forests over similar pairs whose leading halves differ in at most ``max_distance // 2`` bits."""
    shards, n_shards = _build_shards(fingerprints, shard_size)
    pairs = _find_candidate_shard_pairs(shards, n_shards, max_distance)
    joined = pairs.withColumn(
        "shard", explode(array_distinct(array("left", "right")))
    ).join(shards, "shard")

    def build_spanning_forest(shard_pair: pa.Table) -> pa.Table:
        shard_arrays = [
            np.frombuffer(buffer, np.int64)
            for buffer in shard_pair["fingerprints"].to_pylist()
        ]
        forest = UnionFind(np.sort(np.concatenate(shard_arrays)))
        for left, right in find_similar_pairs(
            shard_arrays[0], shard_arrays[-1], max_distance, max_distance // 2
        ):
            forest.unite(
                np.searchsorted(forest.nodes, left),
                np.searchsorted(forest.nodes, right),
            )
        return pa.table(forest.links())

    n_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = joined.select("left", "right", "fingerprints").repartition(
        n_partitions, "left", "right"
    )
    return repartitioned.groupBy("left", "right").applyInArrow(
        build_spanning_forest, EDGE_SCHEMA
    )


def _build_index_levels(fingerprints: np.ndarray, depth: int) -> list[IndexLevel]:
    """Build a shard's index levels, ordered from the root's children down to the individual fingerprints."""
    ones = fingerprints.view(np.uint64)
    zeros, levels = ~ones, []
    for _ in range(depth):
        count = len(ones)
        layout = np.arange(0, count, ARRAY_FAN_OUT) + np.arange(ARRAY_FAN_OUT)[:, None]
        ones = ones.take(layout, mode="clip")
        zeros = zeros.take(layout, mode="clip")
        levels.append(IndexLevel(ones | zeros, ones, count))
        ones = np.bitwise_and.reduce(ones)
        zeros = np.bitwise_and.reduce(zeros)
    return levels[::-1]


def _build_shards(fingerprints: DataFrame, shard_size: int) -> tuple[DataFrame, int]:
    """Return one row per Gray order range, with ascending ``shard`` ids, and an exclusive upper bound on the ids."""

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for serial, shard in enumerate(_split_by_rank_prefix(batches, shard_size)):
            ones = np.bitwise_and.reduce(shard)
            zeros = np.bitwise_and.reduce(~shard)
            row = {
                "serial": serial,
                "mask": ones | zeros,
                "pattern": ones,
                "fingerprints": shard.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])

    ordered = (
        with_gray_rank(fingerprints.select("fingerprint"))
        .repartitionByRange("rank")
        .sortWithinPartitions("rank")
    )
    shards = stored(
        ordered.mapInArrow(serialize_shards, SHARD_SCHEMA).withColumn(
            "task", spark_partition_id()
        ),
        "shards",
    )
    n_tasks, stride = (
        (max_id or 0) + 1
        for max_id in shards.agg(F.max("task"), F.max("serial")).first()
    )
    return (
        shards.withColumn("shard", col("task").cast("long") * stride + col("serial")),
        n_tasks * stride,
    )


def _split_by_rank_prefix(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[np.ndarray]:
    """Split rank-sorted fingerprints at the highest differing rank bit, which gives each shard the widest mask."""
    ranks = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        ranks = np.append(ranks, batch["rank"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        while len(ranks) > shard_size:
            start_rank = int(ranks[0])
            end_rank = int(ranks[shard_size])
            split_bit = ((start_rank ^ end_rank) % 2**64).bit_length() - 1
            split_index = np.searchsorted(ranks, end_rank >> split_bit << split_bit)
            yield fingerprints[:split_index]
            ranks = ranks[split_index:]
            fingerprints = fingerprints[split_index:]
    if len(fingerprints):
        yield fingerprints


def _find_candidate_shard_pairs(
    shards: DataFrame, n_shards: int, max_distance: int
) -> DataFrame:
    """Traverse the index top-down to find the shard pairs (``left <= right``) that may contain a match."""
    diff_bits = expr("(a.pattern ^ b.pattern) & a.mask & b.mask")
    leading_diff_bits = shiftrightunsigned(diff_bits, HALF_BITS)
    is_candidate = (bit_count(diff_bits) <= max_distance) & (
        bit_count(leading_diff_bits) <= max_distance // 2
    )
    spans = [1]
    while spans[-1] * TABLE_FAN_OUT < n_shards:
        spans.append(spans[-1] * TABLE_FAN_OUT)
    pairs = shards.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "id AS left", "id AS right"
    )
    for span in reversed(spans):
        common_bits = shards.groupBy(expr(f"shard DIV {span}").alias("id")).agg(
            expr("bit_and(pattern) | bit_and(mask & ~pattern)").alias("mask"),
            bit_and("pattern").alias("pattern"),
        )
        nodes = common_bits.select(
            expr(f"id DIV {TABLE_FAN_OUT}"), struct("id", "mask", "pattern")
        )
        pairs = (
            pairs.join(nodes.toDF("left", "a"), "left")
            .join(nodes.toDF("right", "b"), "right")
            .filter(is_candidate & (col("a.id") <= col("b.id")))
            .selectExpr("a.id AS left", "b.id AS right")
        )
    return pairs
