"""Connected components of a graph given as an edge list with integer node IDs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tablewright.operators.joins import skew_join
from tablewright.operators.sizing import coalesce_batches
from tablewright.sources.scratch import stored

EDGE_SCHEMA = "node bigint, parent bigint"
EDGE_BYTES = 16
EDGES_PER_TASK = 2**19


class UnionFind:
    """Vectorized union-find over ascending ``nodes``. Edges are passed as arrays of indices into ``nodes``."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes
        self.parent = np.arange(len(nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while left.size:
            left = self._roots(left)
            right = self._roots(right)
            is_disjoint = left != right
            left, right = (
                np.maximum(left, right)[is_disjoint],
                np.minimum(left, right)[is_disjoint],
            )
            np.minimum.at(self.parent, left, right)

    def links(self) -> pa.RecordBatch:
        """Return a minimal edge list that preserves the components, linking each non-root node to the smallest one."""
        roots = self.nodes[self._roots(np.arange(len(self.nodes)))]
        has_parent = roots != self.nodes
        return pa.record_batch(
            {"node": self.nodes[has_parent], "parent": roots[has_parent]}
        )

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        parents = self.parent[indices]
        while not np.array_equal(grandparents := self.parent[parents], parents):
            self.parent[indices] = parents = grandparents
        return parents


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given ``(node, parent)`` edges, return each non-root node with its component's smallest node as ``parent``.

    Each iteration contracts blocks of about ``links_per_task`` edges locally, then rewires edges across partitions
    with a small-star and a large-star step (Kiveris et al., 2014). Both use only partial min aggregations and salted
    joins, so neither a giant component nor a high-degree node is ever collected into a single task.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, links_per_task * EDGE_BYTES):
            nodes, endpoints = np.unique(
                np.concatenate([block["node"], block["parent"]]), return_inverse=True
            )
            union_find = UnionFind(nodes)
            union_find.unite(*endpoints.reshape(2, -1))
            yield union_find.links()

    while True:
        edges = stored(edges, "links")
        n_partitions = max(1, math.ceil(edges.count() / links_per_task))
        edges = stored(
            edges.coalesce(n_partitions).mapInArrow(contract_edges, EDGE_SCHEMA),
            "links",
        )
        if _is_star_forest(edges):
            return edges
        edges = _large_star(stored(_small_star(edges), "links"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_child").alias("is_child")
    )
    return degrees.filter((col("is_child") == 1) & (col("degree") > 1)).isEmpty()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined_df = skew_join(edges, _get_min_parents(edges), ["node"])
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its parent's smallest parent, if there is one."""
    joined_df = skew_join(
        edges,
        _get_min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))
