"""Test decision trees and random forests on high-dimensional sparse vectors against MLlib."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from tablewright.learning import sparse_trees
from tablewright.learning.evaluation import Evaluation
from tablewright.learning.fitting import VectorTable
from tablewright.learning.sparse_trees import fit_sparse_trees
from tablewright.plans.campaigns import training
from tests.support import assert_rows

ID_COLUMN = "project_id"


def generate_sparse_table(spark, n_rows, n_features, n_classes=2):
    """Generate sparse vectors with mixed-sign values, labelled by a noisy sum of the first three features."""
    rng, rows = random.Random(1), []
    for row_id in range(n_rows):
        values = {
            rng.randrange(n_features): rng.choice([-1.0, 1.0, 2.0]) for _ in range(4)
        }
        values |= {
            feature: round(rng.gauss(0, 2), feature)
            for feature in range(3)
            if rng.random() < 0.7
        }
        score = sum(values.get(feature, 0) for feature in range(3)) + rng.gauss(0, 1)
        rows.append(
            (
                row_id,
                min((score > -1) + (score > 2), n_classes - 1),
                Vectors.sparse(n_features, values),
            )
        )
    return VectorTable.store(
        spark.createDataFrame(rows, [ID_COLUMN, "label", "features"]),
        ID_COLUMN,
        n_rows,
        n_features,
        n_classes,
    )


def trees(model):
    return model.getOrDefault(model.trees)


def probabilities(model, vectors):
    return np.array(
        [
            row.probability
            for row in model.transform(vectors.rows).select("probability").collect()
        ]
    )


@pytest.mark.parametrize(("n_rows", "n_classes"), [(25, 2), (14_000, 3)])
def test_decision_tree_matches_mllib(spark, monkeypatch, n_rows, n_classes):
    monkeypatch.setattr(sparse_trees, "BLOCK_BYTES", 1)
    vectors = generate_sparse_table(spark, n_rows, 40, n_classes)
    tree = training.decision_tree()
    is_train = col(ID_COLUMN) % 9 > 0
    (actual,), expected = fit_sparse_trees(
        vectors, ID_COLUMN, [tree], is_train
    ), vectors.fit(tree, is_train)
    assert 2 * len(trees(actual)[0].splits) + 1 == expected.numNodes
    assert_rows(
        *(
            model.transform(vectors.rows).select(ID_COLUMN, "prediction")
            for model in (actual, expected)
        )
    )
    assert np.array_equal(
        probabilities(actual, vectors), probabilities(expected, vectors)
    )


def test_random_forest_matches_mllib_accuracy_and_is_deterministic_and_persistable(
    spark, configure, monkeypatch, tmp_path
):
    vectors = generate_sparse_table(spark, 3_000, 9)
    forest = training.random_forest(100)
    is_train = col(ID_COLUMN) % 2 == 0
    (actual,), expected = fit_sparse_trees(
        vectors, ID_COLUMN, [forest], is_train
    ), vectors.fit(forest, is_train)
    scores = [
        Evaluation.of(model.transform(vectors.rows.filter(~is_train)), "label").accuracy
        for model in (actual, expected)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=0.02)
    assert (
        np.abs(probabilities(actual, vectors) - probabilities(expected, vectors)).mean()
        < 0.03
    )
    assert (
        len(trees(actual)) == 100
        and 16 < max(len(tree.counts) for tree in trees(actual)) <= 32
    )

    monkeypatch.setattr(sparse_trees, "BLOCK_BYTES", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    PipelineModel(fit_sparse_trees(vectors, ID_COLUMN, [forest], is_train)).save(
        str(tmp_path / "forest")
    )
    loaded_model = PipelineModel.load(str(tmp_path / "forest"))
    assert np.array_equal(
        probabilities(loaded_model, vectors), probabilities(actual, vectors)
    )


def test_all_zero_vectors_produce_single_leaf(spark):
    df = spark.createDataFrame(
        [(n, int(n > 0), Vectors.sparse(5, [])) for n in range(3)],
        [ID_COLUMN, "label", "features"],
    )
    (model,) = fit_sparse_trees(
        VectorTable.store(df, ID_COLUMN, 3, 5, 2), ID_COLUMN, [training.decision_tree()]
    )
    assert trees(model) == [([], [[1, 2]])]
    assert_rows(model.transform(df).select("prediction"), [(1.0,)] * 3)


def test_rejects_unsupported_params(spark):
    with pytest.raises(ValueError, match="impurity"):
        fit_sparse_trees(
            generate_sparse_table(spark, 5, 5),
            ID_COLUMN,
            [DecisionTreeClassifier(impurity="entropy")],
        )


def test_campaign_forest_does_not_densify_wide_vectors(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier,
        "_fit",
        lambda *_: pytest.fail("The rows were made dense."),
    )
    model = training.fit_classifier(
        generate_sparse_table(spark, 1_000, 200_000), training.random_forest(10)
    )
    assert len(trees(model)) == 10 and model.getThresholds()[1] > 0.5


def test_campaign_tree_does_not_densify_wide_vectors(spark, monkeypatch):
    monkeypatch.setattr(
        DecisionTreeClassifier,
        "_fit",
        lambda *_: pytest.fail("The rows were made dense."),
    )
    vectors = generate_sparse_table(spark, 1_000, 200_000)
    model = training.fit_classifier(vectors, training.decision_tree())
    assert Evaluation.of(model.transform(vectors.rows), "label").accuracy > 0.8
