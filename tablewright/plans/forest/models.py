"""Cover type classifiers. All learned state, including imputation means, comes from the training rows only."""

import json
import threading
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit

from tablewright.learning.evaluation import MAX_CLASSES
from tablewright.learning.extra_trees import (
    DEFAULT_SPLIT_ROWS,
    ExtraTreesClassifier,
    ExtraTreesModel,
)
from tablewright.learning.fitting import VectorTable
from tablewright.operators.imputation import compute_column_means
from tablewright.operators.sizing import spread
from tablewright.plans.forest.plots import (
    ID,
    LABEL,
    BASE_FEATURE_SET,
    RAW_FEATURES,
    IMPUTED_FEATURE_SET,
    DISTANCE_FEATURE_SET,
    FeatureSet,
)
from tablewright.sources.files import write_model
from tablewright.sources.tables import values_table

SEED = 42
DEFAULT_FOREST_DEPTH = 7


def logistic_regression() -> Estimator:
    """Build a multinomial logistic regression with light L2 regularization."""
    return LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-4)


def random_forest(n_trees: int, max_depth: int = DEFAULT_FOREST_DEPTH) -> Estimator:
    """Build a bootstrapped random forest that picks the best Gini split among a random third of the features.

    Most features are sparse indicators. Sampling a third instead of the usual square root makes shallow trees more
    accurate than much deeper ones, which matters because each level costs a pass over the data.
    """
    return RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=SEED,
        cacheNodeIds=True,
    )


def extra_trees(n_trees: int, max_depth: int = 350, **params) -> Estimator:
    """Build an extremely randomized trees classifier with entropy splits."""
    return ExtraTreesClassifier(
        idCol=ID, numTrees=n_trees, maxDepth=max_depth, seed=SEED, **params
    )


@dataclass(frozen=True)
class ModelSpec:
    """A classifier factory and the feature set to train on."""

    classifier: Callable[[], Estimator]
    features: FeatureSet = BASE_FEATURE_SET


def build_candidate_specs(
    forest_depth: int = DEFAULT_FOREST_DEPTH, split_rows: int = DEFAULT_SPLIT_ROWS
) -> dict[str, ModelSpec]:
    """Return the candidate model specs by name. ``split_rows`` caps the rows used to choose an extra tree's splits."""
    return {
        "logistic": ModelSpec(logistic_regression),
        "forest_10": ModelSpec(partial(random_forest, 10, forest_depth)),
        "forest_100": ModelSpec(partial(random_forest, 100, forest_depth)),
        "extra_100": ModelSpec(partial(extra_trees, 100, splitRows=split_rows)),
        "extra_100_distance": ModelSpec(
            partial(extra_trees, 100, splitRows=split_rows), DISTANCE_FEATURE_SET
        ),
        "extra_400_repaired": ModelSpec(
            partial(extra_trees, 400, splitRows=split_rows), IMPUTED_FEATURE_SET
        ),
    }


def build_final_model_spec(
    n_trees: int = 450, max_depth: int = 350, **params
) -> ModelSpec:
    """Return the spec for extra trees on the imputed feature set. ``params`` are passed to the estimator."""
    return ModelSpec(
        partial(extra_trees, n_trees, max_depth, **params), IMPUTED_FEATURE_SET
    )


class TrainingSet:
    """Training rows and the statistics shared by all models: column means, class labels and row count."""

    def __init__(self, plots: DataFrame):
        self.plots = plots
        self.means = compute_column_means(plots, RAW_FEATURES)
        class_counts = dict(
            plots.groupBy(LABEL).count().orderBy(LABEL).take(MAX_CLASSES + 1)
        )
        if len(class_counts) > MAX_CLASSES:
            raise ValueError(f"{LABEL} has more than {MAX_CLASSES} distinct values.")
        self.classes = list(class_counts)
        self.n_rows = sum(class_counts.values())
        self._vectors: dict[FeatureSet, VectorTable] = {}
        self._vectors_lock = threading.Lock()

    def fit(self, spec: ModelSpec) -> "CoverModel":
        """Fit the spec's classifier on all rows. MLlib classifiers share one materialized table per feature set."""
        classifier = spec.classifier()
        feature_set = spec.features
        label_index = array_position(_build_class_array(self.classes), col(LABEL)) - 1
        assembled = feature_set.assemble(self.plots, self.means).withColumn(
            "label", label_index
        )
        if isinstance(classifier, ExtraTreesClassifier):
            return CoverModel(
                self.means, self.classes, feature_set, classifier.fit(assembled)
            )
        with self._vectors_lock:
            if feature_set not in self._vectors:
                dimensions = self.n_rows, len(feature_set.names), len(self.classes)
                self._vectors[feature_set] = VectorTable.store(
                    _with_feature_vectors(assembled), ID, *dimensions
                )
        return CoverModel(
            self.means,
            self.classes,
            feature_set,
            self._vectors[feature_set].fit(classifier),
        )


@dataclass(frozen=True)
class CoverModel:
    """A fitted classifier with the imputation means and class labels from its training set.

    ``summary`` holds additional metadata to persist with the model, such as hyperparameters and metrics.
    """

    means: Mapping[str, float | None]
    classes: list[int]
    features: FeatureSet
    classifier: Model
    summary: Mapping[str, float] = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite ``path`` with this extra-trees model. Metadata is written last so a partial save cannot load."""
        write_model(spark, self.classifier, path)
        metadata = dict(
            means=self.means,
            classes=self.classes,
            features=asdict(self.features),
            summary=self.summary,
        )
        values_table(spark, [(json.dumps(metadata),)], "value string").write.text(
            f"{path}/stages/recipe"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CoverModel":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(spark.read.text(f"{path}/stages/recipe").first()[0])
        return cls(
            **metadata
            | {
                "features": FeatureSet(**metadata["features"]),
                "classifier": ExtraTreesModel.load(path),
            }
        )

    def assemble(self, plots: DataFrame) -> DataFrame:
        """Assemble the ``features`` column with the same preprocessing as in training."""
        assembled = self.features.assemble(spread(plots), self.means)
        return (
            assembled
            if isinstance(self.classifier, ExtraTreesModel)
            else _with_feature_vectors(assembled)
        )

    def cover_type(self, index: Column) -> Column:
        """Map a class index back to its cover type."""
        return get(_build_class_array(self.classes), index.cast("int"))

    def predict(self, plots: DataFrame) -> DataFrame:
        """Add the predicted cover type as ``prediction`` and drop the raw feature columns."""
        passthrough_columns = [
            name for name in plots.columns if name not in RAW_FEATURES
        ]
        prediction = self.cover_type(col("prediction")).alias("prediction")
        return self.classifier.transform(self.assemble(plots)).select(
            *passthrough_columns, prediction
        )


def _build_class_array(classes: list[int]) -> Column:
    """Return an array literal of the cover types, ordered by class index."""
    return lit(classes).cast("array<int>")


def _with_feature_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))
