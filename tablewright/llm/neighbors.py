"""Approximate nearest neighbor search by Euclidean distance, using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample, then every vector is assigned to a leaf. Each query probes its most promising
leaves, and the number of probes is increased until a sample of the queries reaches the target recall. Adjacent leaves
are packed into cells of bounded size, and an oversized leaf is split across several cells. Each query is shuffled once
to every cell in which it probes a leaf, and is streamed against that cell's vectors. Duplicate vectors are pruned to
those that can win the tie-break, which avoids an all-pairs comparison within large groups of duplicates.

Vectors are excluded if they are null or zero, contain a null or non-finite value, differ from the most common dimension
or have a null id. Rows with duplicate ids are separate candidates; for queries, only the smallest vector per id is used.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.llm.kmeans_tree import KMeansTree
from tablewright.llm.vectors import to_matrix, squared_distances
from tablewright.operators.joins import skew_join
from tablewright.sources.scratch import stored

log = logging.getLogger(__name__)

SEED = 42
MAX_SAMPLE_NUMBERS = 2**22
QUERY_BATCH_SIZE = 256

# Target one cell per shuffle partition, within these size bounds. Larger cells reduce query replication.
MIN_CELL_ROWS, MAX_CELL_ROWS = 2**7, 2**14

# Upper bound on the relative rounding error of a matrix product. All possible top-k candidates are re-ranked exactly.
ROUNDING_TOLERANCE = 1e-9

NEIGHBOR_SCHEMA = "query_id bigint, id bigint, distance double, leaf int"
PROBE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "cell": pa.int64(),
        "visited": pa.list_(pa.int32()),
    }
)


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the resulting recall on the sample relative to brute force."""

    visits: int
    recall: float


@dataclass(frozen=True)
class Layout:
    """Leaf-to-cell mapping: the tree plus the vector count, first cell and cell count of each leaf."""

    tree: KMeansTree
    sizes: np.ndarray
    first_cells: np.ndarray
    cell_counts: np.ndarray

    @classmethod
    def pack(cls, tree: KMeansTree, sizes: np.ndarray, cell_rows: int) -> "Layout":
        first_cells = np.zeros_like(sizes)
        cell_counts = np.maximum(1, -(-sizes // cell_rows))
        cell, rows_in_cell = 0, 0
        for leaf, size in enumerate(sizes):
            if rows_in_cell + size > cell_rows:
                cell, rows_in_cell = cell + 1, 0
            first_cells[leaf] = cell
            cell = cell + cell_counts[leaf] - 1
            rows_in_cell = rows_in_cell + size
        return cls(tree, sizes, first_cells, cell_counts)

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        return (leaf for leaf in self.tree.best_bins(query) if self.sizes[leaf])

    def route(self, query: np.ndarray, visits: int, k: int) -> dict[int, list[int]]:
        """Group the best ``visits`` leaves by cell, adding more until they cover ``k`` vectors besides the query."""
        leaves_by_cell, n_candidates = {}, 0
        for n_visited, leaf in enumerate(self.best_bins(query), start=1):
            for cell_offset in range(self.cell_counts[leaf]):
                leaves_by_cell.setdefault(
                    self.first_cells[leaf] + cell_offset, []
                ).append(leaf)
            n_candidates += self.sizes[leaf]
            if n_visited >= visits and n_candidates > k:
                break
        return leaves_by_cell


@dataclass(frozen=True)
class VectorIndex:
    """An index made of a ``layout`` and materialized ``rows`` with the columns ``id``, ``vector`` and ``leaf``."""

    layout: Layout
    rows: DataFrame
    cell_rows: int

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        sample_rows: int = 32_768,
        branching: int = 16,
        leaf_size: int = 32,
        cell_rows: int | None = None,
    ) -> "VectorIndex":
        """Build an index over the output of :func:`filter_valid_vectors`.

        The tree is fitted on a hash sample of at most ``sample_rows`` vectors and ``MAX_SAMPLE_NUMBERS`` values, with
        up to ``leaf_size`` sampled vectors per leaf. Each task buffers about ``cell_rows`` vectors at a time.
        """
        dim_counts_df = vectors_df.groupBy(F.size("vector").alias("width")).count()
        dim, row_count = dim_counts_df.orderBy(desc("count"), "width").first() or (1, 0)
        vectors_df = vectors_df.where(F.size("vector") == dim)
        sample = _sample_by_hash(
            vectors_df, row_count, min(sample_rows, math.ceil(MAX_SAMPLE_NUMBERS / dim))
        )
        tree = KMeansTree.fit(
            to_matrix(sample["vector"], dim), branching, leaf_size, SEED
        )

        def assign_leaves(batch: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(to_matrix(batch, dim)))

        index_df = stored(
            vectors_df.withColumn("leaf", arrow_udf(assign_leaves, "int")("vector")),
            "vector-index",
        )
        if cell_rows is None:
            cell_rows = min(
                max(row_count // _get_shuffle_partitions(index_df), MIN_CELL_ROWS),
                MAX_CELL_ROWS,
            )
        return cls._laid_out(tree, index_df, cell_rows)

    @classmethod
    def _laid_out(
        cls, tree: KMeansTree, index_df: DataFrame, cell_rows: int
    ) -> "VectorIndex":
        sizes = np.zeros(len(tree.children), np.int64)
        for leaf, size in index_df.groupBy("leaf").count().collect():
            sizes[leaf] = size
        return cls(Layout.pack(tree, sizes, cell_rows), index_df, cell_rows)

    def with_ties_settled(self, k: int) -> "VectorIndex":
        """Return an index with excess duplicate vectors pruned, without changing any query's ``k`` nearest neighbors.

        Ties are broken by smallest id and a query excludes only its own id, so each group of duplicates only needs its
        ``k + 1`` smallest ids, at most ``k`` times each. Hashes are only a prefilter; vectors are compared by value.
        """
        df = self.rows.withColumn("hash", xxhash64("vector"))
        hot_keys_df = stored(
            df.groupBy("hash").count().where(col("count") > k + 1).select("hash"),
            "vector-copies",
        )
        if hot_keys_df.isEmpty():
            return self
        cold_df, hot_df = (
            skew_join(df, hot_keys_df, ["hash"], how).drop("hash")
            for how in ("left_anti", "left_semi")
        )
        pruned_df = (
            hot_df.groupBy("id", "vector", "leaf")
            .count()
            .withColumn(
                "place", row_number().over(Window.partitionBy("vector").orderBy("id"))
            )
            .where(col("place") <= k + 1)
            .withColumn("repeat", explode(sequence(lit(1), least("count", lit(k)))))
        )
        index_df = cold_df.unionByName(
            stored(pruned_df.select(cold_df.columns), "vector-winners")
        )
        return self._laid_out(self.layout.tree, index_df, self.cell_rows)

    def calibrate(
        self,
        queries_df: DataFrame,
        k: int,
        recall: float,
        sample_rows: int = QUERY_BATCH_SIZE,
    ) -> Calibration:
        """Find how many leaves to probe to reach ``recall`` on a hash sample of at most ``sample_rows`` queries.

        Ground-truth neighbors are computed in a single brute-force pass over all rows.
        """
        dim = self.layout.tree.width
        sample = _sample_by_hash(queries_df, queries_df.count(), sample_rows)
        ids = sample["id"].to_numpy()
        points = to_matrix(sample["vector"], dim)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                candidates = Candidates.of(batch, dim)
                yield candidates.nearest(
                    ids, points, squared_distances(points, candidates.points), k
                )

        ground_truth_df = _select_top_k(
            self.rows.mapInArrow(search_brute_force, NEIGHBOR_SCHEMA), k
        )
        true_leaves = dict(
            ground_truth_df.groupBy("query_id").agg(collect_list("leaf")).collect()
        )
        hits_per_probe = np.zeros(np.count_nonzero(self.layout.sizes))
        for query_id, point in zip(ids, points):
            hits_per_leaf = np.bincount(
                true_leaves.get(query_id, []), minlength=len(self.layout.sizes)
            )
            hits_per_probe += hits_per_leaf[list(self.layout.best_bins(point))]
        if not hits_per_probe.any():
            return Calibration(1, 1.0)
        recalls = np.cumsum(hits_per_probe) / hits_per_probe.sum()
        last_probe = int(np.searchsorted(recalls, min(recall, 1.0)))
        return Calibration(last_probe + 1, float(recalls[last_probe]))

    def search(self, queries_df: DataFrame, k: int, visits: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``id`` and exact ``distance`` for the top ``k`` in the probed leaves."""
        layout, dim = self.layout, self.layout.tree.width

        def assign_cells(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(
                layout.first_cells[leaves]
                + hashes.to_numpy() % layout.cell_counts[leaves]
            )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                chunk for batch in batches for chunk in _split_query_batch(batch)
            ):
                probes = [
                    {"id": query_id, "vector": point, "cell": cell, "visited": leaves}
                    for query_id, point in zip(
                        chunk["id"].to_pylist(), to_matrix(chunk["vector"], dim)
                    )
                    for cell, leaves in layout.route(point, visits, k).items()
                ]
                yield pa.RecordBatch.from_pylist(probes, PROBE_SCHEMA)

        index_df = self.rows.withColumn(
            "cell", arrow_udf(assign_cells, "bigint")("leaf", xxhash64("id", "vector"))
        )
        n_partitions = _get_shuffle_partitions(queries_df)
        probes_df = queries_df.repartition(n_partitions, "id").mapInArrow(
            route_queries, from_arrow_schema(PROBE_SCHEMA)
        )
        df = index_df.unionByName(probes_df, allowMissingColumns=True).withColumn(
            "is_query", isnull("leaf")
        )
        cells_df = df.repartitionById(
            n_partitions, col("cell").cast("int")
        ).sortWithinPartitions("cell", "is_query", "leaf")
        neighbors_df = cells_df.mapInArrow(
            lambda batches: _search_cells(batches, dim, k), NEIGHBOR_SCHEMA
        )
        return _select_top_k(neighbors_df, k).select(
            "query_id", "rank", "id", "distance"
        )


class Candidates(NamedTuple):
    """Indexed vectors held in memory by a single task."""

    ids: np.ndarray
    points: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dim: int) -> "Candidates":
        return cls(
            batch["id"].to_numpy(),
            to_matrix(batch["vector"], dim),
            batch["leaf"].to_numpy(),
        )

    def distances_within(
        self, queries: np.ndarray, probed_leaves: pa.Array
    ) -> np.ndarray:
        """Return squared distances within each query's leaves, inf elsewhere. Requires ascending ``self.leaves``."""
        sq_dists = np.full((len(queries), len(self.ids)), np.inf)
        leaves = probed_leaves.flatten().to_numpy()
        query_indices = pc.list_parent_indices(probed_leaves).to_numpy()
        for leaf in np.unique(leaves):
            rows = query_indices[leaves == leaf]
            cols = slice(*np.searchsorted(self.leaves, [leaf, leaf + 1]))
            sq_dists[rows, cols] = squared_distances(queries[rows], self.points[cols])
        return sq_dists

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        approx_sq_dists: np.ndarray,
        k: int,
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` by exact distance, then id, skipping self-matches and non-finite estimates."""
        top_indices = [np.empty(0, np.int64)]
        distances = [np.empty(0)]
        for query_id, query, row in zip(query_ids, queries, approx_sq_dists):
            shortlist = np.flatnonzero((row < np.inf) & (self.ids != query_id))
            if len(shortlist) > k:
                kth_dist = np.partition(row[shortlist], k - 1)[k - 1]
                shortlist = shortlist[
                    row[shortlist]
                    <= kth_dist + ROUNDING_TOLERANCE * (abs(kth_dist) + query @ query)
                ]
            exact_dists = np.sqrt(np.square(self.points[shortlist] - query).sum(axis=1))
            top_k = np.lexsort((self.ids[shortlist], exact_dists))[:k]
            top_indices.append(shortlist[top_k])
            distances.append(exact_dists[top_k])
        repeated_query_ids = np.repeat(query_ids, list(map(len, top_indices[1:])))
        indices = np.concatenate(top_indices)
        columns = [
            repeated_query_ids,
            self.ids[indices],
            np.concatenate(distances),
            self.leaves[indices],
        ]
        return pa.record_batch(columns, ["query_id", "id", "distance", "leaf"])


def filter_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a non-zero vector of finite values."""
    is_finite = forall(vector_column, lambda x: F.abs(x) < math.inf)
    valid_df = df.where(
        col(id_column).isNotNull() & is_finite & exists(vector_column, lambda x: x != 0)
    )
    return valid_df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )


def find_nearest_neighbors(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    **index_options: int,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbors as ``query_id``, ``rank``, ``id`` and ``distance``.

    Vectors with the query's own id are excluded, and ties are broken by smallest id. If a query has fewer than ``k``
    candidates, all of them are returned. ``index_options`` are passed to :meth:`VectorIndex.build`.
    """
    index = VectorIndex.build(
        filter_valid_vectors(vectors_df, id_column, vector_column), **index_options
    ).with_ties_settled(k)
    valid_df = filter_valid_vectors(queries_df, id_column, vector_column).where(
        F.size("vector") == index.layout.tree.width
    )
    unique_queries_df = stored(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")), "vector-queries"
    )
    calibration = index.calibrate(unique_queries_df, k, recall)
    n_leaves = np.count_nonzero(index.layout.sizes)
    log.info(
        "Visiting %d of %d leaves gave a recall of %.3f",
        calibration.visits,
        n_leaves,
        calibration.recall,
    )
    return index.search(unique_queries_df, k, calibration.visits)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sample_by_hash(vectors_df: DataFrame, row_count: int, limit: int) -> pa.Table:
    """Sample up to ``limit`` of the ``row_count`` rows, taking the smallest hashes in ascending order."""
    scaled_hash = shiftrightunsigned(xxhash64(lit(SEED), "id", "vector"), 11) / 2.0**53
    return (
        vectors_df.where(scaled_hash * row_count < 2 * limit)
        .orderBy(scaled_hash)
        .limit(limit)
        .toArrow()
    )


def _select_top_k(neighbors_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return neighbors_df.withColumn("rank", rank).where(col("rank") <= k)


def _split_query_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, QUERY_BATCH_SIZE)
        for offset in range(0, len(batch), QUERY_BATCH_SIZE)
    )


def _search_cells(
    batches: Iterator[pa.RecordBatch], dim: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Search each cell in a partition. A cell's vectors must be sorted by leaf and directly precede its queries."""
    current_cell, vector_batches = None, []
    for batch in batches:
        group_keys = 2 * batch["cell"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(group_keys, prepend=-1)), len(batch)]
        ):
            rows, (cell, is_query) = batch.slice(start, end - start), divmod(
                group_keys[start], 2
            )
            if cell != current_cell:
                current_cell, vector_batches = cell, []
            if not is_query:
                vector_batches.append(rows)
            elif vector_batches:
                candidates = Candidates.of(pa.concat_batches(vector_batches), dim)
                for chunk in _split_query_batch(rows):
                    points = to_matrix(chunk["vector"], dim)
                    approx_sq_dists = candidates.distances_within(
                        points, chunk["visited"]
                    )
                    yield candidates.nearest(
                        chunk["id"].to_numpy(), points, approx_sq_dists, k
                    )
