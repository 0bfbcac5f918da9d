"""Gini decision trees and random forests for wide, sparse vectors, with cost proportional to the nonzero entries.

MLlib's trees densify every row, which takes O(rows * vocabulary) time and memory. This module builds an inverted index
once per block of rows. At each tree level, tasks compute histograms for the active nodes' candidate features, and
Spark aggregates them and selects each node's best split. Only one row per node is collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lead,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tablewright.learning.extra_trees import POISSON_CDF
from tablewright.learning.fitting import VectorTable
from tablewright.learning.tree_cuts import Cuts
from tablewright.learning.tree_models import SparseTreesModel, Tree, assign_leaf_slots
from tablewright.learning.vectors import get_active_entries
from tablewright.operators.sizing import coalesce_batches
from tablewright.session import map_concurrently
from tablewright.sources.scratch import checkpoint
from tablewright.sources.tables import values_table

SUPPORTED_PARAMS = {"numTrees", "maxDepth", "maxBins", "seed"}

MAX_ROWS_PER_TASK = 150_000

# Target sizes of the row blocks a task indexes and the histogram batches it emits, respectively.
BLOCK_BYTES, COUNT_BATCH_BYTES = 16 * 2**20, 2**20

# Lookup table of bootstrap weights, indexed by 16 bits of a (row, tree) hash.
TIMES_DRAWN = np.searchsorted(POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16).astype(
    np.uint8
)


def fit_sparse_trees(
    vectors: VectorTable,
    id_column: str,
    classifiers: Sequence[Estimator],
    on: Column | bool = True,
) -> list[Model]:
    """Fit each ``DecisionTreeClassifier`` or ``RandomForestClassifier``, as a sparse alternative to ``vectors.fit``.

    A single tree matches MLlib's result. A forest uses the same algorithm but its own random sampling, which depends
    only on the seed and the ids. Classifiers with the same ``seed`` and ``maxBins`` share an index.
    """
    set_params = {
        param.name
        for classifier in classifiers
        for param in classifier.params
        if classifier.isSet(param)
    }
    if unsupported := set_params - SUPPORTED_PARAMS:
        raise ValueError(
            f"Sparse trees do not support {', '.join(sorted(unsupported))}."
        )
    train_df = vectors.rows.filter(lit(on))
    spark = train_df.sparkSession
    n_rows = train_df.count()
    if not n_rows:
        return [vectors.fit(classifier, on) for classifier in classifiers]
    keyed_df = train_df.select(
        xxhash64(id_column).alias("key"),
        col("label").cast("int"),
        *get_active_entries("features"),
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK)
    )
    indexes = {}
    for binning in {
        (classifier.getMaxBins(), classifier.getSeed()) for classifier in classifiers
    }:
        cuts = Cuts.learn(train_df, n_rows, vectors.n_features, *binning)
        indexes[binning] = _Index.build(
            keyed_df.coalesce(n_tasks), cuts, max(vectors.n_classes, 2)
        )

    def fit(classifier: Estimator) -> Model:
        n_trees = classifier.getNumTrees() if classifier.hasParam("numTrees") else 1
        seed = classifier.getSeed()
        index = indexes[classifier.getMaxBins(), seed]
        rng = np.random.default_rng(abs(seed))
        roots = _grow(index, n_trees, classifier.getMaxDepth(), rng)
        return SparseTreesModel(
            trees=[root.pruned().as_tree(index.cuts) for root in roots]
        )

    return map_concurrently(spark, fit, classifiers)


@dataclass
class _Node:
    """A node with per-class row counts. Rows on the outer side of ``cut`` (away from zero) go to the second child."""

    counts: list[int]
    cut: int = -1
    children: Sequence["_Node"] = ()

    @property
    def prediction(self) -> int:
        return self.counts.index(max(self.counts))

    def pruned(self) -> "_Node":
        """Return a copy that collapses subtrees whose leaves all predict the same class, as MLlib does."""
        children = [child.pruned() for child in self.children]
        if all(
            not child.children and child.prediction == self.prediction
            for child in children
        ):
            return _Node(self.counts)
        return _Node(self.counts, self.cut, children)

    def as_tree(self, cuts: Cuts) -> Tree:
        tree, nodes_by_slot = Tree([], []), [self]
        for slot, node in enumerate(nodes_by_slot):
            while node.children:
                tree.splits.append(
                    (slot, int(cuts.feature[node.cut]), float(cuts.threshold[node.cut]))
                )
                node, outer_child = node.children
                nodes_by_slot.append(outer_child)
            tree.counts.append(node.counts)
        return tree


@dataclass
class _TreeRoutingState:
    """Routing state of a :class:`Tree` in training: each split's slot and cuts, and an optional bootstrap ``salt``."""

    salt: np.uint64 | None
    splits: list[tuple[int, range]] = field(default_factory=list)

    def weights(self, keys: np.ndarray) -> np.ndarray:
        if self.salt is None:
            return np.ones(len(keys), np.uint8)
        return TIMES_DRAWN.take((keys * self.salt >> 48).view(np.int64))


class _HistogramRequest(NamedTuple):
    """Histograms to compute for one tree: active node ids, their slots, and a row of candidate features per node."""

    route: _TreeRoutingState
    nodes: np.ndarray
    slots: np.ndarray
    features: np.ndarray


def _grow(
    index: "_Index", n_trees: int, max_depth: int, rng: np.random.Generator
) -> list[_Node]:
    cuts = index.cuts
    n_features = len(index.cuts.middle)
    n_candidates = math.ceil(math.sqrt(n_features)) if n_trees > 1 else n_features
    routes = [
        _TreeRoutingState(salt | 1 if n_trees > 1 else None)
        for salt in rng.integers(2**64, size=n_trees, dtype=np.uint64)
    ]
    roots = [_Node(counts) for counts in index.class_totals(routes)]
    frontier = [{0: root} for root in roots]
    for _ in range(max_depth):
        requests, active_nodes = [], []
        for tree_id, nodes in enumerate(frontier):
            impure_slots = [
                slot
                for slot, node in nodes.items()
                if max(node.counts) < sum(node.counts)
            ]
            # Cap each request at n_features candidates, so a task gathers at most about one block of data for it.
            for slots in batched(impure_slots, n_features // n_candidates):
                candidates = np.array(
                    [
                        rng.choice(n_features, n_candidates, replace=False)
                        for _ in slots
                    ],
                    np.int32,
                )
                requests.append(
                    _HistogramRequest(
                        routes[tree_id],
                        len(active_nodes) + np.arange(len(slots)),
                        np.array(slots),
                        candidates,
                    )
                )
                active_nodes += [(tree_id, slot, nodes[slot]) for slot in slots]
        if not active_nodes:
            break
        frontier = [{} for _ in roots]
        for node_id, cut, counts in index.best_splits(
            requests, [node.counts for *_, node in active_nodes]
        ):
            tree_id, slot, node = active_nodes[node_id]
            outer_child = _Node(counts)
            inner_child = _Node([total - n for total, n in zip(node.counts, counts)])
            node.cut, node.children = cut, (inner_child, outer_child)
            routes[tree_id].splits.append((slot, cuts.outwards(cut)))
            frontier[tree_id] |= {
                slot: inner_child,
                len(routes[tree_id].splits): outer_child,
            }
    return roots


@dataclass(frozen=True)
class _Index:
    """Inverted index. ``table`` has one row per block, with row keys, labels and a posting list per (cut, class)."""

    table: DataFrame
    cuts: Cuts
    n_classes: int

    @classmethod
    def build(cls, rows: DataFrame, cuts: Cuts, n_classes: int) -> "_Index":
        def bin_features(batch: pa.RecordBatch) -> pa.RecordBatch:
            cut_ids = cuts.outermost(
                *(batch[name].flatten().to_numpy() for name in ("indices", "values"))
            )
            offsets = batch["indices"].offsets.to_numpy()
            row_cuts = pa.ListArray.from_arrays(
                offsets - offsets[0], cut_ids.astype(np.int32)
            )
            return batch.select(["key", "label"]).append_column("cuts", row_cuts)

        def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in coalesce_batches(map(bin_features, batches), BLOCK_BYTES):
                cut_ids = block["cuts"].flatten().to_numpy()
                labels = block["label"].to_numpy()
                row_indices = (
                    block["cuts"].value_parent_indices().to_numpy()[cut_ids >= 0]
                )
                list_ids = (
                    cut_ids[cut_ids >= 0] * np.int64(n_classes) + labels[row_indices]
                )
                starts = (
                    np.bincount(
                        list_ids + 1, minlength=len(cuts.feature) * n_classes + 1
                    )
                    .cumsum()
                    .astype(np.int32)
                )
                arrays = (
                    block["key"].to_numpy(),
                    labels,
                    starts,
                    np.sort(list_ids << 32 | row_indices).astype(np.int32),
                )
                yield pa.record_batch(
                    [[array.tobytes()] for array in arrays], names=_Block._fields
                )

        schema = ", ".join(f"{name} binary" for name in _Block._fields)
        return cls(checkpoint(rows.mapInArrow(index_blocks, schema)), cuts, n_classes)

    def class_totals(self, routes: Sequence[_TreeRoutingState]) -> list[list[int]]:
        """Return the per-class row counts of each tree's sample."""
        n_classes = self.n_classes

        def count_classes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _Block.read(batches):
                counts = np.ravel(
                    [
                        np.bincount(block.labels, route.weights(block.keys), n_classes)
                        for route in routes
                    ]
                )
                yield pa.record_batch(
                    {"cell": np.arange(len(counts)), "n": counts.astype(np.int64)}
                )

        totals = (
            self.table.mapInArrow(count_classes, "cell bigint, n bigint")
            .groupBy("cell")
            .sum("n")
            .collect()
        )
        return np.reshape([n for _, n in sorted(totals)], (-1, n_classes)).tolist()

    def best_splits(
        self, requests: Sequence[_HistogramRequest], totals: Sequence[Sequence[int]]
    ) -> list[Row]:
        """Return the node id, best cut and outer-side class counts for each node with a positive-gain split."""
        spark = self.table.sparkSession
        classes = [f"n{label}" for label in range(self.n_classes)]
        broadcast_state = spark.sparkContext.broadcast((self.cuts, requests))

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cuts, task_requests = broadcast_state.value
            histograms = (
                block.count(request, cuts, classes)
                for block in _Block.read(batches)
                for request in task_requests
            )
            return coalesce_batches(histograms, COUNT_BATCH_BYTES)

        schema = "node int, cut int, middle int, " + ", ".join(
            f"{name} int" for name in classes
        )
        nodes_df = values_table(
            spark, enumerate(totals), "node int, totals array<bigint>"
        )
        try:
            return sorted(
                _find_best_gini_splits(
                    self.table.mapInArrow(compute_histograms, schema), nodes_df, classes
                ).collect()
            )
        finally:
            broadcast_state.destroy()


class _Block(NamedTuple):
    """One row of the index. Posting list ``i = cut * n_classes + label`` is ``members[starts[i] : starts[i + 1]]``."""

    keys: np.ndarray
    labels: np.ndarray
    starts: np.ndarray
    members: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Block"]:
        for batch in batches:
            for row in zip(*batch.columns):
                keys, *other_arrays = (
                    np.frombuffer(value.as_buffer(), np.int32) for value in row
                )
                yield cls(keys.view(np.uint64), *other_arrays)

    def count(
        self, request: _HistogramRequest, cuts: Cuts, classes: Sequence[str]
    ) -> pa.RecordBatch:
        """Compute class counts per node and candidate cut, binning each feature value by its outermost cut."""
        route = request.route
        features = request.features.ravel()
        n_classes = len(classes)
        cut_offsets = self.starts[::n_classes]
        split_rows = [
            (slot, self.members[cut_offsets[outer.start] : cut_offsets[outer.stop]])
            for slot, outer in route.splits
        ]
        row_slots = assign_leaf_slots(len(self.keys), split_rows)

        n_cuts = cuts.first[features + 1] - cuts.first[features]
        cut_ids = _concat_ranges(cuts.first[features], n_cuts)
        node_indices = np.repeat(
            np.arange(len(features)) // request.features.shape[1], n_cuts
        )
        list_ids = (cut_ids[:, None] * n_classes + np.arange(n_classes)).ravel()
        sizes = self.starts[list_ids + 1] - self.starts[list_ids]
        row_indices = self.members.take(_concat_ranges(self.starts[list_ids], sizes))
        postings_per_node = np.bincount(
            node_indices.repeat(n_classes), sizes, len(request.slots)
        ).astype(np.int64)
        in_node = np.flatnonzero(
            row_slots.take(row_indices)
            == request.slots.astype(row_slots.dtype).repeat(postings_per_node)
        )
        cum_weights = np.r_[
            0,
            route.weights(self.keys.take(row_indices.take(in_node))).cumsum(
                dtype=np.int64
            ),
        ]
        counts = np.diff(
            cum_weights[np.searchsorted(in_node, sizes.cumsum())], prepend=0
        ).reshape(-1, n_classes)

        nonzero = np.flatnonzero(sum(counts.T))
        columns = (
            request.nodes[node_indices[nonzero]],
            cut_ids[nonzero],
            cuts.middle[cuts.feature[cut_ids[nonzero]]],
            *counts[nonzero].T,
        )
        return pa.record_batch(
            [column.astype(np.int32) for column in columns],
            ["node", "cut", "middle", *classes],
        )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    indices = np.repeat(starts - (sizes.cumsum() - sizes), sizes)
    indices += np.arange(len(indices))
    return indices


def _find_best_gini_splits(
    counts_df: DataFrame, nodes_df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Select the cut with the highest positive Gini gain for each node, breaking ties by lowest cut id."""
    cut = col("cut")
    is_negative = col("cut") < col("middle")
    inward_window = Window.partitionBy("node", "middle", is_negative).orderBy(
        when(is_negative, cut).otherwise(-cut)
    )
    cumulative_window = inward_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Cuts with none of the node's rows between them produce equivalent splits.
    min_equivalent_cut = when(is_negative, cut).otherwise(
        coalesce(lead(cut).over(inward_window) + 1, "middle")
    )
    histogram_df = (
        counts_df.repartition("node")
        .groupBy("node", "cut", "middle")
        .agg(*(F.sum(n).alias(n) for n in classes))
    )
    outer_counts = [F.sum(n).over(cumulative_window).alias(n) for n in classes]
    splits_df = histogram_df.select(
        "node",
        is_negative.alias("is_left"),
        min_equivalent_cut.alias("cut"),
        *outer_counts,
    )

    def gini(class_counts: Sequence[Column]) -> Column:
        proportions = [try_divide(count, sum(class_counts)) for count in class_counts]
        return sum((-p * p for p in proportions), lit(1.0))

    totals = [col("totals")[label] for label in range(len(classes))]
    left = [
        when(col("is_left"), col(n)).otherwise(total - col(n))
        for total, n in zip(totals, classes)
    ]
    right = [total - n for total, n in zip(totals, left)]
    gain = (
        gini(totals)
        - sum(left) / sum(totals) * gini(left)
        - sum(right) / sum(totals) * gini(right)
    )
    sort_key = struct(
        coalesce(-gain, lit(0.0)).alias("change"),
        "cut",
        F.array(*classes).alias("beyond"),
    )
    best_df = (
        splits_df.join(broadcast(nodes_df), "node")
        .groupBy("node")
        .agg(F.min(sort_key).alias("best"))
    )
    return best_df.filter(col("best.change") < 0).select(
        "node", "best.cut", "best.beyond"
    )
