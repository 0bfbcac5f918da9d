"""Tests for the cover type models, evaluated on holdout accuracy."""

import logging
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tablewright.learning.evaluation import Evaluation
from tablewright.plans.forest import models, plots, queries, training, tuning
from tablewright.sources.files import write_csv
from tablewright.sources.tables import load_table
from tests.support import assert_rows, write_tables


@pytest.fixture(scope="module")
def labelled(spark, learnable_dir):
    return plots.filter_training_plots(load_table(spark, learnable_dir, "forest_plots"))


@pytest.fixture(scope="module")
def floor(labelled):
    """Return the accuracy threshold: the majority-class baseline plus 0.1."""
    return (
        labelled.groupBy("cover_type")
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
        + 0.1
    )


def test_missing_and_invalid_features_are_imputed_with_given_means(spark, tmp_path):
    plot = {
        "plot_id": 1,
        "aspect": -5,
        "hillshade_3pm": -7,
        **dict(zip(plots.WATER_DISTANCE_COLUMNS, (-1, 4))),
    }
    raw_df = load_table(
        spark, write_tables(tmp_path, forest_plots=[plot]), "forest_plots"
    )
    means = dict.fromkeys(plots.RAW_FEATURES, 3.0) | {"slope": None}

    def get_feature_values(feature_set):
        values = dict(
            zip(
                feature_set.names,
                feature_set.assemble(raw_df, means).first().features,
                strict=True,
            )
        )
        return [
            values.get(name)
            for name in (
                "elevation",
                "aspect",
                "slope",
                "hillshade_3pm",
                "distance_to_hydro",
            )
        ]

    assert get_feature_values(plots.BASE_FEATURE_SET) == [3, -5, 0, -7, None]
    assert get_feature_values(plots.DISTANCE_FEATURE_SET) == [3, -5, 0, -7, 17]
    assert get_feature_values(plots.IMPUTED_FEATURE_SET) == [3, 3, 0, -7, 25]


@pytest.mark.parametrize(
    "report",
    [
        queries.forest_logistic_baseline,
        queries.forest_random_forest,
        queries.forest_extra_trees,
    ],
)
def test_models_beat_majority_class_baseline(
    spark, learnable_dir, labelled, floor, report, caplog
):
    with caplog.at_level(logging.INFO, "tablewright"):
        predictions_df = report(spark, learnable_dir)
    assert_rows(
        predictions_df.select("plot_id", "cover_type"),
        labelled.select("plot_id", "cover_type"),
    )
    metrics = Evaluation.of(predictions_df.filter("is_test"), "cover_type")
    assert metrics.accuracy > floor and {
        row.test_accuracy for row in predictions_df.collect()
    } == {metrics.accuracy}
    assert metrics.n_rows / labelled.count() == pytest.approx(0.2, abs=0.03)
    assert str(metrics) in caplog.text


def test_forest_training_is_independent_of_partitioning_and_holdout_rows(
    spark, messy_dir
):
    original_df = plots.filter_training_plots(
        load_table(spark, messy_dir, "forest_plots")
    )
    changes = {
        name: when(training.is_test(), 99).otherwise(col(name))
        for name in ("cover_type", "slope")
    }
    modified_df = original_df.withColumns(changes)
    first_df, second_df = (
        training.train_and_test(df, models.build_candidate_specs()["forest_10"])
        .filter("NOT is_test")
        .drop("test_accuracy")
        for df in (original_df, modified_df.repartition(5))
    )
    assert_rows(first_df, second_df)


def test_feature_importances_are_ranked_and_sum_to_one(spark, learnable_dir):
    importances = (
        queries.forest_feature_importance(spark, learnable_dir)
        .orderBy("position")
        .collect()
    )
    assert {row.feature for row in importances} == set(
        plots.RAW_FEATURES
    ) and importances[0].feature == "elevation"
    assert importances == sorted(
        importances, key=lambda row: (-row.importance, row.feature)
    )
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert {
        row.importance for row in importances if row.feature.startswith("wilderness")
    } == {0}


def test_candidates_are_compared_on_same_split(spark, learnable_dir, labelled, floor):
    results = queries.forest_compare_models(spark, learnable_dir).collect()
    assert [row.n_features for row in results] == [54] * 4 + [55] * 2
    assert {row.n_rows for row in results} == {labelled.count()}
    assert {row.n_test for row in results} == {
        labelled.filter(training.is_test()).count()
    }
    assert all(row.accuracy == row.n_correct / row.n_test > floor for row in results)
    assert all(
        row.is_best == (row.accuracy == max(other.accuracy for other in results))
        for row in results
    )


def test_shared_candidate_features_are_materialized_once(labelled, monkeypatch):
    store_calls = []
    original_store = models.VectorTable.store
    monkeypatch.setattr(
        models.VectorTable,
        "store",
        lambda *args: store_calls.append(args) or original_store(*args),
    )
    spec = models.build_candidate_specs(forest_depth=1)["forest_10"]
    first, second = training.compare_models(
        models.TrainingSet(labelled), labelled, [spec, spec]
    )
    assert len(store_calls) == 1 and first == second


def test_cross_validation_evaluates_full_parameter_grid(
    spark, learnable_dir, labelled, floor
):
    trials = queries.forest_cross_validation(spark, learnable_dir).collect()
    assert {trial[:3] for trial in trials} == set(
        product((425, 450), (350, 400, 450), (True, False))
    )
    assert all(
        trial.mean_accuracy == pytest.approx((trial.accuracy_1 + trial.accuracy_2) / 2)
        for trial in trials
    )
    (best_trial,) = (trial for trial in trials if trial.is_best)
    assert (
        floor
        < best_trial.mean_accuracy
        == max(trial.mean_accuracy for trial in trials)
        < 0.95
    )
    assert best_trial.n_rows == labelled.count()


def test_cross_validation_fits_separate_forest_when_max_depth_is_reached(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(tuning, "TREE_COUNTS", (20,))
    monkeypatch.setattr(tuning, "DEPTH_LIMITS", (1, 350))
    trials, best_trial, _ = tuning.cross_validate(
        plots.filter_training_plots(load_table(spark, small_dir, "forest_plots"))
    )
    assert best_trial.max_depth == 350
    assert all(
        trial.mean_accuracy < best_trial.mean_accuracy
        for trial in trials
        if trial.max_depth == 1
    )


def test_forest_uses_configured_max_depth(labelled):
    model = models.TrainingSet(labelled).fit(
        models.build_candidate_specs(forest_depth=2)["forest_10"]
    )
    assert max(tree.depth for tree in model.classifier.trees) == 2


def test_saved_best_model_overwrites_existing_model_and_matches_fitted_predictions(
    spark, small_dir, tmp_path
):
    plots_df = load_table(spark, small_dir, "forest_plots")
    (tmp_path / "model" / "stages" / "recipe").mkdir(parents=True)
    model = training.run_tuning(plots_df, str(tmp_path / "model"))
    scores_df = training.run_scoring(
        plots.filter_scoring_plots(plots_df),
        str(tmp_path / "model"),
        str(tmp_path / "scores"),
    )
    expected = [
        (*row, *model.summary.values())
        for row in model.predict(plots.filter_scoring_plots(plots_df)).collect()
    ]
    assert scores_df.columns == [
        "plot_id",
        "prediction",
        "n_trees",
        "max_depth",
        "bootstrap",
        "n_rows",
        "mean_accuracy",
    ]
    assert_rows(scores_df, expected)


def test_submission_predicts_unseen_plots_and_overwrites_existing_output(
    spark, labelled, floor, tmp_path
):
    paths = [str(tmp_path / name) for name in ("training", "scoring", "submission")]
    holdout_df = labelled.filter(training.is_test())
    for df, path in zip(
        (
            labelled.filter(~training.is_test()),
            holdout_df.drop("cover_type"),
            spark.range(3),
        ),
        paths,
    ):
        write_csv(df, path)
    submission_df = training.run_submission(spark, *paths).withColumnRenamed(
        "cover_type", "prediction"
    )
    assert submission_df.count() == holdout_df.count()
    assert (
        Evaluation.of(holdout_df.join(submission_df, "plot_id"), "cover_type").accuracy
        > floor
    )
    assert {
        file.read_text().splitlines()[0]
        for file in (tmp_path / "submission").glob("*.csv")
    } == {"Id,Cover_Type"}


@pytest.mark.parametrize("name", ["logistic", "forest_10", "extra_100"])
@pytest.mark.parametrize("labels", [[], [-4, -4]], ids=["no rows", "one class"])
def test_models_handle_degenerate_training_sets(spark, tmp_path, name, labels):
    records = [
        {"plot_id": n, "cover_type": label} for n, label in enumerate([*labels, None])
    ]
    plots_df = load_table(
        spark, write_tables(tmp_path, forest_plots=records), "forest_plots"
    )
    model = models.TrainingSet(plots.filter_training_plots(plots_df)).fit(
        models.build_candidate_specs()[name]
    )
    assert_rows(
        model.predict(plots.filter_scoring_plots(plots_df)),
        [(len(labels), -4 if labels else None)],
    )
