"""Holdout evaluation of cover type models, and jobs that persist models and write predictions."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.learning.evaluation import Evaluation
from tablewright.learning.extra_trees import DEFAULT_SPLIT_ROWS
from tablewright.learning.splits import held_out
from tablewright.plans.forest.models import (
    SEED,
    CoverModel,
    ModelSpec,
    TrainingSet,
    build_final_model_spec,
)
from tablewright.plans.forest.plots import (
    ID,
    LABEL,
    RAW_FEATURES,
    filter_scoring_plots,
    filter_training_plots,
)
from tablewright.plans.forest.tuning import cross_validate
from tablewright.session import map_concurrently
from tablewright.sources.files import read_csv, write_csv
from tablewright.sources.scratch import checkpoint
from tablewright.sources.tables import SCHEMAS, UNLABELLED_PLOT_SCHEMA

log = logging.getLogger(__name__)

TEST_FRACTION = 0.2


def is_test() -> Column:
    """Return a predicate for the reproducible random 20% test split, which must be excluded from training."""
    return held_out(ID, TEST_FRACTION, SEED)


def train_and_test(plots: DataFrame, spec: ModelSpec) -> DataFrame:
    """Fit on the 80% training split, predict all plots and log the confusion matrix for the test split."""
    model = TrainingSet(plots.filter(~is_test())).fit(spec)
    predictions = checkpoint(model.predict(plots.withColumn("is_test", is_test())))
    evaluation = Evaluation.of(predictions.filter("is_test"), LABEL)
    log.info(
        "Test accuracy %.4f. Test rows by cover type and prediction:\n%s",
        evaluation.accuracy,
        evaluation,
    )
    return predictions.withColumn("test_accuracy", lit(evaluation.accuracy))


def compare_models(
    training_set: TrainingSet, test_plots: DataFrame, specs: Sequence[ModelSpec]
) -> list[Evaluation]:
    """Fit all specs concurrently on the same training set, and evaluate each on the test plots."""

    def evaluate(spec: ModelSpec) -> Evaluation:
        return Evaluation.of(training_set.fit(spec).predict(test_plots), LABEL)

    return map_concurrently(test_plots.sparkSession, evaluate, specs)


def run_submission(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    output_path: str,
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Fit the final ensemble on the training CSV, and overwrite ``output_path`` with predictions for the scoring CSV.

    The submission is a CSV with the header ``Id,Cover_Type``. Returns its rows as ``plot_id`` and ``cover_type``.
    """
    labelled = read_csv(spark, training_path, SCHEMAS["forest_plots"], multi_line=False)
    unlabelled = read_csv(spark, scoring_path, UNLABELLED_PLOT_SCHEMA, multi_line=False)
    model = TrainingSet(checkpoint(filter_training_plots(labelled))).fit(
        build_final_model_spec(splitRows=split_rows)
    )
    return _write_submission(model, unlabelled, output_path)


def run_tuning(
    plots: DataFrame, model_path: str, split_rows: int = DEFAULT_SPLIT_ROWS
) -> CoverModel:
    """Cross-validate, refit the best model on all training plots and save it, overwriting ``model_path``."""
    _, _, model = cross_validate(filter_training_plots(plots), split_rows)
    model.save(plots.sparkSession, model_path)
    log.info("Saved the best cover type model to %s: %s", model_path, model.summary)
    return model


def run_scoring(plots: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Score the unlabelled plots with a saved model, and overwrite ``output_path`` with the submission.

    Returns the submission rows as ``plot_id`` and ``prediction``, with the model's hyperparameters and metrics.
    """
    model = CoverModel.load(plots.sparkSession, model_path)
    unlabelled = filter_scoring_plots(plots) if LABEL in plots.columns else plots
    predictions = _write_submission(model, unlabelled, output_path).withColumnRenamed(
        LABEL, "prediction"
    )
    return predictions.withColumns(
        {name: lit(value) for name, value in model.summary.items()}
    )


def _write_submission(
    model: CoverModel, plots: DataFrame, output_path: str
) -> DataFrame:
    write_csv(
        model.predict(plots.select(ID, *RAW_FEATURES)).toDF("Id", "Cover_Type"),
        output_path,
    )
    return read_csv(
        plots.sparkSession, output_path, f"{ID} bigint, {LABEL} int", multi_line=False
    )
