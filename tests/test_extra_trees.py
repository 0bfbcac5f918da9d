"""Tests for extremely randomized trees: individual trees, distributed training and the model size limit."""

import io

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql.functions import array, col, when

from tablewright.learning.evaluation import Evaluation
from tablewright.learning.extra_trees import ExtraTreesClassifier
from tablewright.learning.tree_arrays import (
    VOTE_SCALE,
    TreeEnsemble,
    find_leaves,
    grow_trees,
)
from tests.support import assert_rows

SCHEMA = "id bigint, features array<double>, label int"


def predict_tree_probabilities(trees, x, tree_index=0):
    leaves = find_leaves(
        trees, x, np.arange(len(x)), np.full(len(x), trees.roots[tree_index])
    )
    return trees.votes[trees.outcome[leaves]] / VOTE_SCALE


def generate_checkerboard(n_rows, seed):
    """Generate XOR data, which is not linearly separable, with two informative features and two noise features."""
    x = np.random.default_rng(seed).normal(size=(n_rows, 4)).astype(np.float32)
    return x, ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(int)


@pytest.fixture
def board(table):
    def build_dataset(n_rows, seed):
        x, y = generate_checkerboard(n_rows, seed)
        return table(zip(range(n_rows), x.tolist(), y.tolist()), SCHEMA)

    return build_dataset


def test_fully_grown_trees_reproduce_training_labels():
    x, y = generate_checkerboard(500, seed=1)
    trees = grow_trees(x, y, 2, 3, max_depth=350, bootstrap=False, seed=[1])
    assert all(
        (predict_tree_probabilities(trees, x, tree_index)[np.arange(500), y] == 1).all()
        for tree_index in range(3)
    )


def test_bootstrapped_trees_misclassify_some_training_rows():
    x, y = generate_checkerboard(500, seed=1)
    assert (
        0.7
        < np.mean(
            predict_tree_probabilities(
                grow_trees(x, y, 2, 1, 350, bootstrap=True, seed=[1]), x
            ).argmax(1)
            == y
        )
        < 1
    )


def test_trees_respect_max_depth_and_can_exceed_depth_30():
    x = np.eye(120, dtype=np.float32)
    y = np.arange(120) % 2
    assert (
        grow_trees(x, y, 2, 1, max_depth=4, bootstrap=False, seed=[1]).depths.max() == 4
    )
    assert (
        grow_trees(x, y, 2, 1, max_depth=350, bootstrap=False, seed=[1]).depths.max()
        >= 60
    )


def test_identical_rows_with_different_labels_share_a_leaf():
    x = np.float32([[1, 5], [1, 5], [1, 5], [1, 5], [2, 5]])
    y = np.array([0, 1, 1, 1, 2])
    assert predict_tree_probabilities(grow_trees(x, y, 3, 1, 350, False, [1]), x)[
        [0, 4]
    ].tolist() == [[0.25, 0.75, 0], [0, 0, 1]]


def test_selects_split_with_lowest_entropy():
    y = np.arange(400) % 2
    x = np.column_stack(
        [y, np.random.default_rng(0).integers(2, size=(400, 3))]
    ).astype(np.float32)
    stumps = grow_trees(x, y, 2, 400, max_depth=1, bootstrap=False, seed=[1])
    assert np.mean(stumps.feature[stumps.roots] == 0) == pytest.approx(2 / 4, abs=0.1)


def test_constant_features_are_excluded_from_split_candidates():
    y = np.arange(40) % 2
    x = np.column_stack([np.zeros((40, 70)), np.arange(40) // 20, y]).astype(np.float32)
    stumps = grow_trees(x, y, 2, 50, max_depth=1, bootstrap=False, seed=[1])
    assert set(stumps.feature[stumps.roots]) == {71}


def test_training_on_patches_is_accurate_and_independent_of_partitioning(board):
    train_df = board(3_000, seed=1)
    test_df = board(500, seed=2)
    classifier = ExtraTreesClassifier(numTrees=30, patchRows=1_000)
    predictions = classifier.fit(train_df).transform(test_df)
    assert Evaluation.of(predictions, "label").accuracy > 0.9
    assert_rows(
        classifier.fit(train_df.repartition(5)).transform(test_df.repartition(3)),
        predictions,
    )


def test_staged_predictions_use_first_n_trees(board):
    model = ExtraTreesClassifier(numTrees=9, maxDepth=4).fit(board(300, seed=1))
    test_df = board(200, seed=2)
    multi_stage = model.staged_predictions(test_df, [1, 9])
    single_stage = model.staged_predictions(test_df, [1])
    results = (
        model.transform(test_df)
        .select(multi_stage[0], single_stage[0], multi_stage[1], "prediction")
        .collect()
    )
    assert all(row[0] == row[1] and row[2] == row[3] for row in results)
    assert any(row[0] != row[2] for row in results)


def test_rows_outside_split_sample_contribute_to_leaf_votes(spark):
    """The 60 rows used to choose splits are too few to detect a 55% majority, so leaf votes must use all 20,000."""
    feature_value = col("id") % 8
    is_majority = (col("id") / 8).cast("int") % 20 < 11
    label = (feature_value + when(is_majority, 0).otherwise(1)) % 2
    features = array(feature_value.cast("double")).alias("features")
    df = spark.range(20_000).select(
        "id", features, (2 * feature_value + label).alias("label")
    )
    predictions = (
        ExtraTreesClassifier(numTrees=1, splitRows=60)
        .fit(df)
        .transform(df.filter("id < 8"))
    )
    assert_rows(
        predictions.select("id", "prediction"), [(n, 2 * n + n % 2) for n in range(8)]
    )


@pytest.mark.parametrize("bootstrap", [False, True])
def test_bootstrap_weights_apply_to_rows_outside_split_sample(spark, bootstrap):
    df = spark.range(400).selectExpr("id", "array(1.0D) AS features", "id % 2 AS label")
    model = ExtraTreesClassifier(numTrees=30, splitRows=50, bootstrap=bootstrap).fit(df)
    trees = TreeEnsemble(**np.load(io.BytesIO(model.to_bytes())))
    probabilities = [
        predict_tree_probabilities(trees, np.float32([[1]]), tree_index)[0, 0]
        for tree_index in range(30)
    ]
    assert np.std(probabilities) == pytest.approx(0.5 / 400**0.5 * bootstrap, abs=0.01)


def test_training_terminates_with_missing_and_extreme_values(table):
    values = [0.0, -0.0, None, float("nan"), float("inf"), -3e38, 3e38]
    df = table([(n, [value], n % 2) for n, value in enumerate(values)], SCHEMA)
    predictions = ExtraTreesClassifier(numTrees=2).fit(df).transform(df)
    assert predictions.filter("id > 3 AND label = prediction").count() == 3


def test_supports_mllib_tuning_with_vector_features(board):
    classifier = ExtraTreesClassifier(numTrees=5)
    evaluator = MulticlassClassificationEvaluator()
    param_grid = [{classifier.maxDepth: 1}, {classifier.maxDepth: 50}]
    tuner = TrainValidationSplit(
        estimator=classifier, estimatorParamMaps=param_grid, evaluator=evaluator, seed=1
    )
    assert (
        tuner.fit(
            board(600, seed=1).withColumn("features", array_to_vector(col("features")))
        ).bestModel.depth
        > 1
    )
