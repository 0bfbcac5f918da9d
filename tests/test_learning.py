"""Tests for data splits, feature encoding and metrics, compared with MLlib equivalents where available."""

import math
import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.linalg import Vectors

from tablewright.learning.evaluation import Evaluation, class_scores, confusion_matrix
from tablewright.learning.features import (
    FeatureEncoder,
    FeatureExtractor,
    encode_categories,
    tf_idf,
)
from tablewright.learning.fitting import VectorTable
from tablewright.learning.splits import held_out, assign_stratified_folds
from tablewright.sources.tables import load_table
from tests.support import assert_rows

SCHEMA = "id int, text string, size double, town string"
TRAINING_ROWS = [
    (1, "Red red kite", 2.0, "b"),
    (2, "the red fox", 0.0, "b"),
    (3, None, 1.0, "a"),
    (4, "kite,red", 3.0, "c"),
]


def collect_feature_vectors(model, df):
    return {
        row.id: row.features.toArray().tolist() for row in model.transform(df).collect()
    }


def fit_feature_pipeline(train_df, min_df):
    extractor = FeatureExtractor(numberCols=["size"], categoryCols=["town"])
    return Pipeline(stages=[extractor, FeatureEncoder(minDF=min_df)]).fit(train_df)


def test_holdout_split_depends_only_on_id_and_seed(spark):
    def collect_holdout_ids(df, seed):
        return {row.id for row in df.filter(held_out("id", 0.1, seed)).collect()}

    holdout_ids = collect_holdout_ids(spark.range(20_000), seed=1)
    assert holdout_ids == collect_holdout_ids(
        spark.range(19_999, -1, -1).repartition(7), seed=1
    )
    assert len(holdout_ids) == pytest.approx(2_000, abs=170)
    assert len(
        holdout_ids & collect_holdout_ids(spark.range(20_000), seed=2)
    ) == pytest.approx(200, abs=60)


def test_fold_sizes_differ_by_at_most_one_row_per_class(table):
    labelled_df = table(
        [(n, 0 if n < 1 else 1 if n < 9 else 2) for n in range(500)],
        "id int, label int",
    )
    folds_df = assign_stratified_folds(labelled_df, "id", "label", 3, seed=1)
    sizes = Counter((row.label, row.fold) for row in folds_df.collect())
    assert [[sizes[label, fold] for fold in (1, 2, 3)] for label in range(3)] == [
        [1, 0, 0],
        [3, 3, 2],
        [164, 164, 163],
    ]
    assert_rows(
        assign_stratified_folds(labelled_df.repartition(5), "id", "label", 3, seed=1),
        folds_df,
    )


def test_tf_idf_matches_mllib(spark, small_dir):
    texts_df = (
        load_table(spark, small_dir, "campaigns")
        .select("project_id", "text")
        .distinct()
        .fillna("")
    )
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+"),
        StopWordsRemover(inputCol="tokens", outputCol="kept"),
        CountVectorizer(inputCol="kept", outputCol="counts", minDF=5),
        IDF(inputCol="counts", outputCol="weights"),
    ]
    model = Pipeline(stages=stages).fit(texts_df)
    vocabulary = model.stages[2].vocabulary
    expected = [
        (row.project_id, vocabulary[index], int(tf), float(row.weights[int(index)]))
        for row in model.transform(texts_df).collect()
        for index, tf in zip(row.counts.indices, row.counts.values)
    ]
    assert_rows(tf_idf(texts_df, "project_id", "text", 5).drop("df"), expected)


def test_vectors_concatenate_tf_idf_numeric_and_drop_last_one_hot_features(table):
    red_idf = math.log(5 / 4)
    kite_idf = math.log(5 / 3)
    model = fit_feature_pipeline(table(TRAINING_ROWS, SCHEMA), min_df=2)
    vectors = collect_feature_vectors(
        model,
        table(
            [*TRAINING_ROWS, (5, "unseen kite", None, "z"), (6, None, 0.0, None)],
            SCHEMA,
        ),
    )
    assert vectors[1] == pytest.approx([2 * red_idf, kite_idf, 2, 1, 0])
    assert vectors[3] == pytest.approx([0, 0, 1, 0, 1])
    assert vectors[4] == pytest.approx([red_idf, kite_idf, 3, 0, 0])
    assert vectors[5] == pytest.approx([0, kite_idf, 0, 0, 0])
    assert vectors[6] == [0] * 5


@pytest.mark.parametrize("min_df", [3, 99])
def test_increasing_min_df_matches_refitting(table, min_df):
    train_df = table(TRAINING_ROWS, SCHEMA)
    model = fit_feature_pipeline(train_df, min_df=1)
    extractor, full_encoder = model.stages
    pruned_encoder = full_encoder.with_min_df(min_df)
    vector_table = VectorTable.store(
        model.transform(train_df),
        "id",
        len(TRAINING_ROWS),
        full_encoder.vector_size(),
        n_classes=2,
    )
    sliced_rows = vector_table.without(
        range(pruned_encoder.vocabulary_size(), full_encoder.vocabulary_size())
    ).rows.collect()
    refitted_vectors = collect_feature_vectors(
        fit_feature_pipeline(train_df, min_df), train_df
    )
    assert {
        row.id: row.features.toArray().tolist() for row in sliced_rows
    } == refitted_vectors
    assert (
        collect_feature_vectors(PipelineModel([extractor, pruned_encoder]), train_df)
        == refitted_vectors
    )


def test_dropping_features_does_not_materialize_all_indices_on_driver(spark):
    size = 300_000
    rows = [
        (1, Vectors.sparse(size, {4: 1.0, 5: 2.0, 7: 3.0, 8: 4.0, size - 1: 5.0})),
        (2, Vectors.sparse(size, [])),
    ]
    vector_table = VectorTable(
        spark.createDataFrame(rows, ["id", "features"]), 2, size, n_classes=2
    )
    tracemalloc.start()
    try:
        sliced_table = vector_table.without(range(5, 8))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * size
    expected = {
        1: Vectors.sparse(size - 3, {4: 1.0, 5: 4.0, size - 4: 5.0}),
        2: Vectors.sparse(size - 3, []),
    }
    assert dict(sliced_table.rows.collect()) == expected


def test_single_category_has_empty_one_hot_vector(table):
    df = table([(1, "x", None), (2, None, None)], "id int, one string, none string")
    expected = [(1, "one", "x", 0, 0, None), (2, "one", None, None, 0, None)]
    expected += [(1, "none", None, None, 0, None), (2, "none", None, None, 0, None)]
    assert_rows(encode_categories(df, "id", ["one", "none"]), expected)


@pytest.fixture
def predictions(table):
    """Return predictions where class 1 is never predicted and class 4 is never the true label."""
    rng = random.Random(4)
    rows = [(rng.choice([1, 2, 2, 3]), rng.choice([2, 3, 4])) for _ in range(200)]
    return table(rows, "label double, prediction double")


def test_classification_metrics_match_mllib(predictions):
    def evaluate_with_mllib(metric, label=0.0):
        return MulticlassClassificationEvaluator(
            metricName=metric, metricLabel=label
        ).evaluate(predictions)

    expected_overall = pytest.approx(
        (evaluate_with_mllib("accuracy"), evaluate_with_mllib("f1"))
    )
    metrics = Evaluation.of(predictions, "label")
    metrics_by_class = {
        row.class_label: row
        for row in class_scores(predictions, "label", "prediction").collect()
    }
    assert (metrics.accuracy, metrics.weighted_f1) == expected_overall
    assert all(
        (row.accuracy, row.weighted_f1) == expected_overall
        for row in metrics_by_class.values()
    )
    expected_class_two = [
        evaluate_with_mllib(f"{name}ByLabel", 2.0)
        for name in ("precision", "recall", "fMeasure")
    ]
    assert metrics_by_class[2][4:7] == pytest.approx(expected_class_two)
    assert metrics_by_class[1][4:7] == metrics_by_class[4][4:7] == (0, 0, 0)


def test_confusion_matrix_includes_zero_counts(predictions):
    counts = Counter(map(tuple, predictions.collect()))
    expected = [
        (actual, predicted, counts[actual, predicted])
        for actual in range(1, 5)
        for predicted in range(1, 5)
    ]
    assert_rows(confusion_matrix(predictions, "label", "prediction"), expected)
    assert str(Evaluation.of(predictions, "label")).splitlines()[-1].split() == [
        "4.0",
        "0",
        "0",
        "0",
        "0",
    ]
