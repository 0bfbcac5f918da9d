"""Cross-validated grid search over the extra-trees hyperparameters: tree count, maximum depth and bootstrap."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from tablewright.learning.extra_trees import DEFAULT_SPLIT_ROWS
from tablewright.learning.splits import assign_stratified_folds
from tablewright.plans.forest.models import (
    SEED,
    CoverModel,
    TrainingSet,
    build_final_model_spec,
)
from tablewright.plans.forest.plots import ID, LABEL
from tablewright.session import map_concurrently

FOLDS = 2

# Hyperparameter grid for the extra-trees classifier.
TREE_COUNTS = (425, 450)
DEPTH_LIMITS = (350, 400, 450)
BOOTSTRAP_CHOICES = (True, False)


@dataclass(frozen=True)
class Trial:
    """One extra-trees hyperparameter combination and its validation accuracy on each fold."""

    n_trees: int
    max_depth: int
    bootstrap: bool
    accuracies: Sequence[float]

    @property
    def mean_accuracy(self) -> float:
        return fmean(self.accuracies)


def cross_validate(
    plots: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS
) -> tuple[list[Trial], Trial, CoverModel]:
    """Run a grid search on stratified folds. Returns all trials, the best trial and its model refitted on all rows."""
    with_folds = assign_stratified_folds(plots, ID, LABEL, FOLDS, SEED)
    folds = range(1, FOLDS + 1)

    def evaluate_fold(fold: int) -> dict[tuple, float]:
        training_set = TrainingSet(with_folds.filter(col("fold") != fold))
        validation_plots = with_folds.filter(col("fold") == fold)
        evaluate_grid = partial(
            _evaluate_param_grid, training_set, validation_plots, split_rows
        )
        results = map_concurrently(plots.sparkSession, evaluate_grid, BOOTSTRAP_CHOICES)
        return {
            params: accuracy
            for result in results
            for params, accuracy in result.items()
        }

    fold_scores = map_concurrently(plots.sparkSession, evaluate_fold, folds)
    param_grid = product(TREE_COUNTS, DEPTH_LIMITS, BOOTSTRAP_CHOICES)
    trials = [
        Trial(*params, [scores[params] for scores in fold_scores])
        for params in param_grid
    ]
    best = max(trials, key=lambda trial: trial.mean_accuracy)
    full_training_set = TrainingSet(plots)
    best_params = {
        "n_trees": best.n_trees,
        "max_depth": best.max_depth,
        "bootstrap": best.bootstrap,
    }
    summary = best_params | {
        "n_rows": full_training_set.n_rows,
        "mean_accuracy": best.mean_accuracy,
    }
    return (
        trials,
        best,
        replace(
            full_training_set.fit(
                build_final_model_spec(**best_params, splitRows=split_rows)
            ),
            summary=summary,
        ),
    )


def _evaluate_param_grid(
    training: TrainingSet, held_back: DataFrame, split_rows: int, bootstrap: bool
) -> dict[tuple, float]:
    """Return the validation accuracy for each tree count and depth limit, fitting as few forests as possible.

    A smaller forest is a prefix of the largest, and a fitted forest is reused for any depth limit it does not exceed.
    """
    params = {
        "bootstrap": bootstrap,
        "maxPatches": min(TREE_COUNTS),
        "splitRows": split_rows,
    }
    scores, fitted_depth = {}, None
    for max_depth in sorted(DEPTH_LIMITS, reverse=True):
        if fitted_depth is None or fitted_depth > max_depth:
            model = training.fit(
                build_final_model_spec(max(TREE_COUNTS), max_depth, **params)
            )
            fitted_depth, accuracies = (
                model.classifier.depth,
                _compute_staged_accuracies(model, held_back),
            )
        scores |= {
            (n_trees, max_depth, bootstrap): accuracy
            for n_trees, accuracy in zip(TREE_COUNTS, accuracies)
        }
    return scores


def _compute_staged_accuracies(model: CoverModel, plots: DataFrame) -> list[float]:
    assembled = model.assemble(plots)
    predictions = assembled.select(
        LABEL,
        model.classifier.staged_predictions(assembled, TREE_COUNTS).alias("stages"),
    )
    correct_flags = (
        (model.cover_type(col("stages")[i]) == col(LABEL)).cast("int")
        for i in range(len(TREE_COUNTS))
    )
    return [
        accuracy or 0.0
        for accuracy in predictions.agg(*map(avg, correct_flags)).first()
    ]
