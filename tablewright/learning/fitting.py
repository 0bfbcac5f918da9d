"""Training helpers for MLlib's iterative classifiers: deterministic partitioning and handling of degenerate inputs."""

import math
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tablewright.learning.vectors import drop_vector_range
from tablewright.sources.scratch import checkpoint

MAX_ROWS_PER_PARTITION = 1_000_000

# Each gradient step is a separate job with little work per row, so tasks need this many rows to amortize the overhead.
MIN_ROWS_PER_GRADIENT_TASK = 50_000


def partition_by_id(df: DataFrame, id_column: str, n_rows: int) -> DataFrame:
    """Repartition by id, scaling the partition count with sqrt(n_rows) in powers of two until the row cap applies."""
    n_partitions = max(
        2 ** math.isqrt(n_rows // 1_000).bit_length(),
        math.ceil(n_rows / MAX_ROWS_PER_PARTITION),
    )
    return df.repartition(n_partitions, id_column)


@dataclass(frozen=True)
class VectorTable:
    """Checkpointed ``rows`` with a ``features`` vector column and a zero-based ``label`` column."""

    rows: DataFrame
    n_rows: int
    n_features: int
    n_classes: int

    @classmethod
    def store(
        cls, df: DataFrame, id_column: str, n_rows: int, n_features: int, n_classes: int
    ) -> "VectorTable":
        """Checkpoint ``df`` with partitioning and sort order determined only by the ids and ``n_rows``.

        MLlib seeds its sampling per partition, so this makes training reproducible on any cluster.
        """
        checkpointed_df = checkpoint(
            partition_by_id(df, id_column, n_rows).sortWithinPartitions(id_column)
        )
        return cls(checkpointed_df, n_rows, n_features, n_classes)

    def without(self, positions: range) -> "VectorTable":
        """Drop a range of features from every vector. At least one feature must remain."""
        if not positions:
            return self
        df = self.rows.withColumn(
            "features", drop_vector_range("features", self.n_features, positions)
        )
        return replace(self, rows=df, n_features=self.n_features - len(positions))

    def fit(self, classifier: Estimator, on: Column | bool = True) -> Model:
        """Fit ``classifier`` on the rows matching the predicate ``on``.

        The model includes all classes, even those absent from the data. If no rows match, it always predicts class 0.
        """
        train_df = self.rows.filter(lit(on))
        if train_df.isEmpty():
            dummy_df = train_df.sparkSession.createDataFrame(
                [(Vectors.sparse(self.n_features, []), 0)], ["features", "label"]
            )
            train_df = train_df.unionByName(dummy_df, allowMissingColumns=True)
        if isinstance(classifier, LogisticRegression):
            train_df = train_df.coalesce(self.n_rows // MIN_ROWS_PER_GRADIENT_TASK + 1)
        metadata = {"ml_attr": {"type": "nominal", "num_vals": max(self.n_classes, 2)}}
        labelled_df = train_df.withColumn(
            "label", col("label").cast("double")
        ).withMetadata("label", metadata)
        return classifier.fit(self._described(labelled_df))

    def _described(self, df: DataFrame) -> DataFrame:
        return df.withMetadata("features", {"ml_attr": {"num_attrs": self.n_features}})
