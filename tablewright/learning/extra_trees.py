"""Extremely randomized trees (Geurts, Ernst and Wehenkel, 2006) as an MLlib estimator.

MLlib has no such estimator and limits tree depth to 30. Rows are hash-partitioned into patches, and each patch trains
a subset of the trees, following Louppe and Geurts, "Ensembles on Random Patches" (2012). Fitting shuffles the rows at
most once, and scoring requires no shuffle.
"""

import io
import logging
import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tablewright.learning.splits import deterministic_uniform
from tablewright.learning.tree_arrays import (
    TreeEnsemble,
    find_leaves,
    grow_trees,
    concat_trees,
    compute_leaf_votes,
)
from tablewright.sources.tables import values_table

log = logging.getLogger(__name__)

DEFAULT_SPLIT_ROWS = 10_000

# CDF of Poisson(1), the distribution of the number of times a row appears in a bootstrap sample.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])

MODEL_CHUNK_BYTES = 2**20

# Trees are trained and traversed in groups of about this many (tree, row) pairs to fit in the CPU cache.
PAIRS_PER_GROUP = 2**16


class ExtraTreesClassifier(
    Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
):
    """Extra-trees classifier: each node tries one random threshold per sampled feature and keeps the best by entropy.

    Features are vectors or numeric arrays, and labels are zero-based. Training is deterministic regardless of input
    partitioning. A dataset of up to ``patchRows`` rows forms a single patch shared by all trees.

    ``splitRows`` caps the number of rows used to select each tree's splits. This bounds task memory and limits the
    model to 32 bytes per such row per tree. For larger patches, splits are selected from a hash-based sample, and a
    second pass over all rows computes the leaf class distributions using bootstrap weights.
    """

    idCol = Param(
        Params._dummy(),
        "idCol",
        "column that identifies a row",
        TypeConverters.toString,
    )
    numTrees = Param(
        Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt
    )
    maxDepth = Param(
        Params._dummy(),
        "maxDepth",
        "most splits between root and leaf",
        TypeConverters.toInt,
    )
    bootstrap = Param(
        Params._dummy(),
        "bootstrap",
        "draw rows with replacement",
        TypeConverters.toBoolean,
    )
    patchRows = Param(
        Params._dummy(),
        "patchRows",
        "preferred most rows in a patch",
        TypeConverters.toInt,
    )
    maxPatches = Param(
        Params._dummy(),
        "maxPatches",
        "this many first trees see every row",
        TypeConverters.toInt,
    )
    splitRows = Param(
        Params._dummy(),
        "splitRows",
        "most rows that choose a tree's splits",
        TypeConverters.toInt,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            idCol="id", numTrees=100, maxDepth=2**30, bootstrap=False, seed=0
        )
        self._setDefault(
            patchRows=8_192, maxPatches=2**30, splitRows=DEFAULT_SPLIT_ROWS
        )._set(**params)

    def _fit(self, dataset: DataFrame) -> "ExtraTreesModel":
        spark = dataset.sparkSession
        n_trees = self.getOrDefault(self.numTrees)
        train_df = dataset.select(
            col(self.getOrDefault(self.idCol)).alias("id"),
            _to_float_array(dataset, self.getFeaturesCol()).alias("features"),
            col(self.getLabelCol()).cast("int").alias("label"),
        )
        n_rows, max_label = train_df.agg(count("*"), F.max("label")).first()
        if not n_rows:
            trees = grow_trees(
                np.zeros((1, 1), np.float32),
                np.zeros(1, int),
                1,
                n_trees,
                0,
                False,
                [0],
            )
            return self._copyValues(ExtraTreesModel(spark, trees))

        # Round up to a power of two to distribute patches evenly across cores.
        target_patches = (
            2 ** ((n_rows - 1) // self.getOrDefault(self.patchRows)).bit_length()
        )
        n_patches = min(target_patches, n_trees, self.getOrDefault(self.maxPatches))
        patch_rows = min(n_rows / n_patches, self.getOrDefault(self.splitRows))
        log.info(
            "About %d of %d rows choose the splits of %d trees",
            round(patch_rows * n_patches),
            n_rows,
            n_trees,
        )
        plan = _TrainingPlan(
            n_classes=max_label + 1,
            n_trees=n_trees,
            patches=n_patches,
            trees_per_group=math.ceil(PAIRS_PER_GROUP / patch_rows),
            tasks_per_patch=math.ceil(
                min(spark.sparkContext.defaultParallelism, n_trees) / n_patches
            ),
            max_depth=self.getOrDefault(self.maxDepth),
            bootstrap=self.getOrDefault(self.bootstrap),
            seed=self.getSeed(),
        )
        train_df = train_df.withColumn(
            "patch", pmod(xxhash64("id", lit(plan.seed)), lit(n_patches)).cast("int")
        )
        if patch_rows == n_rows / n_patches:
            trees = plan.run(train_df)
        else:
            sample_trees = plan.run(
                train_df.filter(
                    deterministic_uniform("id", ~plan.seed)
                    < patch_rows * n_patches / n_rows
                )
            )
            trees = _compute_leaf_distributions(sample_trees, train_df, plan)
        return self._copyValues(ExtraTreesModel(spark, trees))


class ExtraTreesModel(Model, HasFeaturesCol, HasPredictionCol, MLReadable, MLWritable):
    """Predicts the class with the highest mean probability across trees, breaking ties by lowest class index."""

    def __init__(self, spark: SparkSession, trees: TreeEnsemble):
        super().__init__()
        self.numTrees = len(trees.roots)
        self.depth = int(trees.depths.max())
        self._arrays = spark.sparkContext.broadcast(tuple(trees))

    def staged_predictions(
        self, dataset: DataFrame, tree_counts: Sequence[int]
    ) -> Column:
        """Compute, in one pass, an array of predictions from the first n trees for each n in ascending ``tree_counts``."""
        broadcast_trees = self._arrays
        bounds = [0, *tree_counts]

        @arrow_udf("array<int>")
        def predict(features: pa.Array) -> pa.Array:
            trees = TreeEnsemble(*broadcast_trees.value)
            x = _to_feature_matrix(features)
            votes = [
                _sum_votes(trees, trees.roots[start:stop], x)
                for start, stop in zip(bounds, bounds[1:])
            ]
            labels = np.cumsum(votes, axis=0).argmax(axis=2).T.astype(np.int32)
            return pa.FixedSizeListArray.from_arrays(
                labels.ravel(), labels.shape[1]
            ).cast(pa.list_(pa.int32()))

        return predict(_to_float_array(dataset, self.getFeaturesCol()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = self.staged_predictions(dataset, [self.numTrees])[0]
        return dataset.withColumn(self.getPredictionCol(), prediction.cast("double"))

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def to_bytes(self) -> bytes:
        """Serialize the trees as a NumPy ``.npz`` archive."""
        archive = io.BytesIO()
        np.savez(archive, **TreeEnsemble(*self._arrays.value)._asdict())
        return archive.getvalue()


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        data = self.instance.to_bytes()
        chunks = (
            (start, data[start : start + MODEL_CHUNK_BYTES])
            for start in range(0, len(data), MODEL_CHUNK_BYTES)
        )
        values_table(
            self.sparkSession, chunks, "start bigint, piece binary"
        ).write.parquet(f"{path}/stages/trees")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> ExtraTreesModel:
        chunks = (
            self.sparkSession.read.parquet(f"{path}/stages/trees")
            .toArrow()
            .sort_by("start")["piece"]
        )
        model = ExtraTreesModel(
            self.sparkSession,
            TreeEnsemble(**np.load(io.BytesIO(b"".join(chunks.to_pylist())))),
        )
        self.getAndSetParams(model, self.loadMetadata(path, self.sparkSession))
        return model


@dataclass(frozen=True)
class _TrainingPlan:
    """Assigns trees to patches and tasks. Tree ``t`` is trained on patch ``t % patches``.

    If there are fewer patches than cores, each patch is replicated across several tasks. Each group of trees has its
    own seed, so the result is independent of task assignment.
    """

    n_classes: int
    n_trees: int
    patches: int
    trees_per_group: int
    tasks_per_patch: int
    max_depth: int
    bootstrap: bool
    seed: int

    def run(self, df: DataFrame) -> TreeEnsemble:
        n_tasks = self.patches * self.tasks_per_patch
        replicated_df = df.withColumn(
            "task", explode(sequence("patch", lit(n_tasks - 1), lit(self.patches)))
        )
        by_task = replicated_df.repartitionById(n_tasks, "task").groupBy("task")
        groups = by_task.applyInArrow(
            lambda table: self._grow(table), "numbers array<int>, arrays binary"
        ).toArrow()
        ensembles = [
            TreeEnsemble(*pickle.loads(payload))
            for payload in groups["arrays"].to_pylist()
        ]
        return concat_trees(ensembles, np.concatenate(groups["numbers"].to_pylist()))

    def _grow(self, table: pa.Table) -> pa.Table:
        replica, patch = divmod(table["task"][0].as_py(), self.patches)
        table = table.sort_by("id")
        x = _to_feature_matrix(table["features"].combine_chunks())
        y = table["label"].to_numpy()
        groups = list(
            batched(range(patch, self.n_trees, self.patches), self.trees_per_group)
        )
        groups = groups[replica :: self.tasks_per_patch]
        ensembles = (
            grow_trees(
                x,
                y,
                self.n_classes,
                len(group),
                self.max_depth,
                self.bootstrap,
                [abs(self.seed), group[0]],
            )
            for group in groups
        )
        payloads = pa.array(
            [pickle.dumps(tuple(trees)) for trees in ensembles], pa.binary()
        )
        return pa.table(
            {"numbers": pa.array(groups, pa.list_(pa.int32())), "arrays": payloads}
        )


def _compute_leaf_distributions(
    trees: TreeEnsemble, df: DataFrame, plan: _TrainingPlan
) -> TreeEnsemble:
    """Recompute leaf class distributions by routing each row through its patch's trees, without shuffling the rows."""
    broadcast_trees = df.sparkSession.sparkContext.broadcast(tuple(trees))

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = TreeEnsemble(*broadcast_trees.value)
        for batch in batches:
            tree_ids = batch["patch"].to_numpy()[:, None] + np.arange(
                0, len(forest.roots), plan.patches
            )
            rows, cols = np.nonzero(tree_ids < len(forest.roots))
            leaves = find_leaves(
                forest,
                _to_feature_matrix(batch["features"]),
                rows,
                forest.roots[tree_ids[rows, cols]],
            )
            yield batch.select(["key", "label"]).take(rows).append_column(
                "leaf", pa.array(leaves)
            )

    keyed_df = df.select(
        xxhash64("id", lit(plan.seed)).alias("key"), "label", "features", "patch"
    )
    leaves_df = keyed_df.mapInArrow(assign_leaves, "key bigint, label int, leaf int")
    # Leaf ids are unique across trees, so hashing in the leaf resamples each row independently per tree.
    draws_df = leaves_df.withColumn("key", xxhash64("key", "leaf")).withColumn(
        "draw", deterministic_uniform("key", plan.seed)
    )
    row_weight = (
        sum((col("draw") > p).cast("int") for p in POISSON_CDF.tolist())
        if plan.bootstrap
        else lit(1)
    )
    counts = (
        draws_df.groupBy("leaf", "label").agg(F.sum(row_weight), count("*")).toArrow()
    )
    broadcast_trees.unpersist()
    leaves, labels, n_sampled, n_rows = (column.to_numpy() for column in counts.columns)
    # Fall back to unweighted counts for leaves with no rows in the bootstrap sample.
    weights = np.where(np.bincount(leaves, n_sampled)[leaves] > 0, n_sampled, n_rows)
    outcome, votes = compute_leaf_votes(
        len(trees.left), trees.votes.shape[1], leaves, labels, weights
    )
    return trees._replace(outcome=outcome, votes=votes)


def _sum_votes(trees: TreeEnsemble, roots: np.ndarray, x: np.ndarray) -> np.ndarray:
    total = np.zeros((len(x), trees.votes.shape[1]), np.int64)
    group_size = math.ceil(PAIRS_PER_GROUP / len(x))
    for start in range(0, len(roots), group_size):
        group = roots[start : start + group_size]
        leaves = find_leaves(
            trees, x, np.tile(np.arange(len(x)), len(group)), np.repeat(group, len(x))
        )
        total += (
            trees.votes.take(trees.outcome.take(leaves), axis=0)
            .reshape(len(group), len(x), -1)
            .sum(0, np.int64)
        )
    return total


def _to_float_array(dataset: DataFrame, features_column: str) -> Column:
    if isinstance(dataset.schema[features_column].dataType, ArrayType):
        return col(features_column).cast("array<float>")
    return vector_to_array(col(features_column), "float32")


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    """Build a matrix with one row per array, normalizing missing values and -0.0 to 0 so equal rows match bitwise."""
    values = features.flatten().to_numpy(zero_copy_only=False)
    return np.nan_to_num(values + 0).reshape(len(features), -1)
