"""Tests for campaign data cleaning, model training and scoring."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from tablewright.learning.evaluation import Evaluation
from tablewright.plans.campaigns import queries, sql, training
from tablewright.plans.campaigns.cleaning import (
    clean_campaigns,
    deduplicate_campaigns,
    run_preparation,
)
from tablewright.sources.files import write_csv
from tablewright.sources.tables import load_table
from tests.support import assert_matches_sql, assert_rows, write_tables


@pytest.fixture(scope="module")
def prepared(spark, learnable_dir):
    return deduplicate_campaigns(
        clean_campaigns(load_table(spark, learnable_dir, "campaigns"))
    )


def test_preparation_reads_csv_and_overwrites_output(
    spark, small_dir, messy_dir, tmp_path
):
    for data_dir in (small_dir, messy_dir):
        write_csv(load_table(spark, data_dir, "campaigns"), str(tmp_path / "export"))
        actual = run_preparation(
            spark, str(tmp_path / "export"), str(tmp_path / "prepared")
        )
        assert_matches_sql(actual, sql.PREPARED_CAMPAIGNS, data_dir)


def test_cleans_misaligned_and_empty_country_and_currency_codes(spark, tmp_path):
    raw_codes = [
        ("False", "US"),
        ("False", ""),
        ("FR", "EUR"),
        ("", "EURO"),
        (None, None),
    ]
    records = [
        {"project_id": n, "country": country, "currency": currency}
        for n, (country, currency) in enumerate(raw_codes)
    ]
    cleaned = clean_campaigns(
        load_table(spark, write_tables(tmp_path, campaigns=records), "campaigns")
    )
    assert_rows(
        cleaned.select("country2", "currency2"),
        [("US", None), ("FR", "EUR"), *[(None, None)] * 3],
    )


def test_split_holds_out_ten_percent_of_each_class(spark, learnable_dir):
    split = queries.split_train_test(spark, learnable_dir).toArrow().to_pandas()
    assert split.project_id.is_unique
    for subset in (
        split,
        split[split.final_status == 0],
        split[split.final_status == 1],
    ):
        assert (
            abs(subset.is_test.sum() - len(subset) / 10) <= 1.2 * len(subset) ** 0.5 + 1
        )


def test_logistic_weights_minimize_regularized_loss(spark, learnable_dir, prepared):
    feature_values = (
        queries.campaign_feature_vectors(spark, learnable_dir).toArrow().to_pandas()
    )
    matrix = feature_values.pivot(
        index="project_id", columns="feature", values="feature_value"
    ).fillna(0)
    y = (
        prepared.toArrow()
        .to_pandas()
        .set_index("project_id")
        .final_status[matrix.index]
        .to_numpy()
    )
    coefficients = (
        queries.campaign_logistic_weights(spark, learnable_dir)
        .toArrow()
        .to_pandas()
        .set_index("feature")
    )
    stddevs = matrix.std()
    assert coefficients.stddev_value[matrix.columns].to_numpy() == pytest.approx(
        stddevs.to_numpy()
    )

    x = np.column_stack([matrix / stddevs, np.ones(len(y))])
    penalty = np.r_[np.full(len(stddevs), 0.1), 0]

    def objective(weights):
        return (
            np.mean(np.logaddexp(0, x @ weights) - y * (x @ weights))
            + penalty @ weights**2 / 2
        )

    best_weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ best_weights))
        hessian = x.T * (p * (1 - p)) @ x / len(y) + np.diag(penalty)
        gradient = x.T @ (p - y) / len(y) + penalty * best_weights
        newton_step = np.linalg.solve(hessian, gradient)
        best_weights = min(
            (best_weights - newton_step / 2**halvings for halvings in range(8)),
            key=objective,
        )
    actual_weights = np.r_[
        coefficients.weight[matrix.columns] * stddevs, coefficients.weight["intercept"]
    ]
    assert objective(actual_weights) == pytest.approx(objective(best_weights), rel=1e-4)


def test_tuning_scores_all_twelve_candidates_on_one_split(spark, learnable_dir):
    trials = (
        queries.tune_campaign_holdout(spark, learnable_dir)
        .orderBy("candidate")
        .collect()
    )
    assert [trial[1:3] for trial in trials] == list(
        product((55, 75, 95), (1e-7, 1e-5, 1e-3, 0.1))
    )
    ((n_fit, n_validation),) = {(trial.n_fit, trial.n_validation) for trial in trials}
    assert n_fit / (n_fit + n_validation) == pytest.approx(0.7, abs=0.04)
    vocab_sizes = [trial.vocabulary_size for trial in trials]
    assert (
        vocab_sizes == sorted(vocab_sizes, reverse=True) and len(set(vocab_sizes)) == 3
    )
    best_trial = max(trials, key=lambda trial: trial.validation_f1)
    assert [trial for trial in trials if trial.is_best] == [
        best_trial
    ] and best_trial.validation_f1 > 0.64


@pytest.mark.parametrize(
    ("report", "floor"),
    [
        (queries.train_campaign_classifier, 0.64),
        (queries.campaign_decision_tree, 0.6),
        (queries.campaign_random_forest, 0.58),
    ],
)
def test_tuned_models_exceed_minimum_f1_on_test_set(
    spark, learnable_dir, prepared, report, floor
):
    predictions = report(spark, learnable_dir)
    labelled = prepared.where("final_status IN (0, 1)").dropna(
        subset=training.NUMERIC_COLUMNS
    )
    columns = ("project_id", "final_status", "is_test")
    assert_rows(
        predictions.select(*columns),
        labelled.withColumn("is_test", training.is_test()).select(*columns),
    )
    score = Evaluation.of(predictions.where("is_test"), "final_status").weighted_f1
    assert score > floor and {row.test_f1 for row in predictions.collect()} == {score}


@pytest.mark.parametrize(
    "classifier", [training.decision_tree, lambda: training.random_forest(10)]
)
def test_trees_separate_similar_goal_amounts(spark, tmp_path, classifier):
    timestamps = {"deadline": "900000", "created_at": "0", "launched_at": "3600"}
    records = [
        {
            "project_id": n,
            "goal": str(5_000 + n % 2 * 100),
            "final_status": n % 2,
            **timestamps,
        }
        for n in range(60)
    ]
    campaigns = clean_campaigns(
        load_table(spark, write_tables(tmp_path, campaigns=records), "campaigns")
    )
    model, vectors = training.fit_model(
        training.build_labelled_examples(campaigns), classifier()
    )
    assert Evaluation.of(model.stages[-1].transform(vectors), "label").accuracy == 1


def test_held_out_rows_do_not_leak_into_training(prepared):
    def fit_coefficients(campaigns):
        examples = training.build_labelled_examples(campaigns)
        model, _ = training.fit_model(
            examples, training.logistic_regression(), fit_on=~training.is_test()
        )
        return model.stages[-1].coefficients.toArray()

    overrides = {"final_status": lit(1), "text": lit("leak"), "country2": lit("XX")}
    modified = prepared.withColumns(
        {k: when(training.is_test(), v).otherwise(col(k)) for k, v in overrides.items()}
    )
    assert fit_coefficients(modified) == pytest.approx(fit_coefficients(prepared))


def test_saved_model_scores_match_in_memory_model(prepared, tmp_path):
    model, _ = training.fit_model(
        training.build_labelled_examples(prepared), training.logistic_regression()
    )
    model.save(str(tmp_path / "model"))
    assert len(PipelineModel.load(str(tmp_path / "model")).stages) == 3
    scores = training.run_scoring(
        prepared, str(tmp_path / "model"), str(tmp_path / "scores")
    ).collect()

    unlabelled = prepared.where("final_status IS NULL")
    expected = model.transform(
        unlabelled.dropna(subset=training.NUMERIC_COLUMNS)
    ).collect()
    assert len(scores) == unlabelled.count() > len(expected)
    actual = {row.project_id: row.probability for row in scores if row.scored}
    assert actual == pytest.approx(
        {row.project_id: row.probability[1] for row in expected}
    )
    assert all(
        row.prediction == (int(row.probability > 0.3) if row.scored else None)
        for row in scores
    )


@pytest.mark.usefixtures("as_if_large")
def test_training_handles_single_class_and_empty_vocabulary(spark, tmp_path):
    common_fields = {
        "goal": "5",
        "deadline": "900000",
        "created_at": "0",
        "launched_at": "3600",
    }
    records = [
        {"project_id": n, "final_status": 1 if n else None, **common_fields}
        for n in range(4)
    ]
    assert_rows(
        queries.score_open_campaigns(spark, write_tables(tmp_path, campaigns=records)),
        [(0, True, 1.0, 1)],
    )


def test_training_on_empty_input_returns_no_predictions(spark, empty_dir):
    assert queries.campaign_decision_tree(spark, empty_dir).collect() == []
