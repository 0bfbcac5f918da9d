"""Queries over ``forest_plots``, which contains both the labelled training set and the unlabelled scoring set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, try_divide

from tablewright.functions.numbers import equal_width_bin
from tablewright.learning.extra_trees import DEFAULT_SPLIT_ROWS
from tablewright.operators.imputation import (
    impute_global_mean,
    impute_group_mean,
    is_negative,
)
from tablewright.operators.profiling import (
    approx_quantiles,
    count_violations,
    histogram,
    pairwise_histogram,
    get_value_ranges,
)
from tablewright.plans.forest import plots, training, tuning
from tablewright.plans.forest.models import (
    DEFAULT_FOREST_DEPTH,
    TrainingSet,
    build_candidate_specs,
)
from tablewright.plans.forest.plots import ID, LABEL, IMPUTED_MEASURES
from tablewright.sources.scratch import create_scratch_dir
from tablewright.sources.tables import PLOT_MEASURES, load_table, values_table

# The measures in which negative values occur.
CHECKED_MEASURES = tuple(
    name for name in PLOT_MEASURES if name not in ("elevation", "hillshade_noon")
)
QUANTILE_PERCENTS = (1, 25, 50, 75, 99)


def forest_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute histograms of each measure and the label over the labelled plots, for outlier detection."""
    return histogram(
        plots.filter_labelled_plots(_load_plots(spark, data_dir)),
        (*PLOT_MEASURES, LABEL),
        bins,
    )


def forest_pair_profile(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for each pair of measures by cover type, as input for a pair plot."""
    return pairwise_histogram(
        _load_training_plots(spark, data_dir), PLOT_MEASURES, LABEL, bins
    )


def approx_forest_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each measure in the training and scoring sets, for a quick outlier check."""
    tagged = _load_plots(spark, data_dir).withColumn(
        "dataset", plots.build_dataset_name_column()
    )
    return approx_quantiles(tagged, PLOT_MEASURES, QUANTILE_PERCENTS, by=["dataset"])


def forest_negatives_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative and null values per measure and cover type."""
    counts = _count_negatives(
        plots.filter_labelled_plots(_load_plots(spark, data_dir)), LABEL
    )
    return counts.select("feature", LABEL, "n_plots", "n_negative", "n_null")


def forest_negatives_by_elevation(
    spark: SparkSession, data_dir: str, bands: int = 10
) -> DataFrame:
    """Count negative values per measure, dataset and elevation band. Null elevations fall in band -1."""
    all_plots = _load_plots(spark, data_dir)
    band = equal_width_bin(
        col("elevation"),
        *get_value_ranges(all_plots, ["elevation"])["elevation"],
        bands,
    )
    tagged = all_plots.withColumns(
        {"counted": plots.build_dataset_name_column(), "band": coalesce(band, lit(-1))}
    )
    # If a band occurs in only one dataset, emit zero counts for the other.
    in_dataset = (col("counted") == col("dataset")).cast("int")
    return (
        _count_negatives(tagged, "counted", "band")
        .withColumn("dataset", explode(lit(["train", "score"])))
        .groupBy("feature", "dataset", "band")
        .agg(
            *(
                F.sum(in_dataset * col(name)).alias(name)
                for name in ("n_plots", "n_negative")
            )
        )
        .withColumn("negative_share", try_divide("n_negative", "n_plots"))
    )


def forest_impute_class_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute negative measures in the training set with the class mean, and add the distance to water.

    For exploratory analysis only: the imputed values leak the label, so no model is trained on them.
    """
    measures = _load_training_plots(spark, data_dir).select(
        ID, LABEL, *IMPUTED_MEASURES
    )
    return plots.with_distance_to_water(
        impute_group_mean(measures, IMPUTED_MEASURES, by=[LABEL])
    )


def forest_impute_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute negative measures in the scoring set with the training means, and add the distance to water."""
    measures = plots.filter_scoring_plots(_load_plots(spark, data_dir)).select(
        ID, *IMPUTED_MEASURES
    )
    imputed = impute_global_mean(
        measures, IMPUTED_MEASURES, fit_on=_load_training_plots(spark, data_dir)
    )
    return plots.with_distance_to_water(imputed)


def forest_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test a multiclass logistic regression, returning one prediction per training plot."""
    return training.train_and_test(
        _load_training_plots(spark, data_dir), build_candidate_specs()["logistic"]
    )


def forest_random_forest(
    spark: SparkSession, data_dir: str, depth: int = DEFAULT_FOREST_DEPTH
) -> DataFrame:
    """Train and test a 100-tree random forest, returning one prediction per training plot."""
    return training.train_and_test(
        _load_training_plots(spark, data_dir),
        build_candidate_specs(depth)["forest_100"],
    )


def forest_extra_trees(
    spark: SparkSession, data_dir: str, split_rows: int = DEFAULT_SPLIT_ROWS
) -> DataFrame:
    """Train and test 100 extremely randomized trees, returning one prediction per training plot."""
    return training.train_and_test(
        _load_training_plots(spark, data_dir),
        build_candidate_specs(split_rows=split_rows)["extra_100"],
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, depth: int = DEFAULT_FOREST_DEPTH
) -> DataFrame:
    """Rank features by their normalized impurity-based importance in the 100-tree random forest."""
    training_set = TrainingSet(
        _load_training_plots(spark, data_dir).filter(~training.is_test())
    )
    model = training_set.fit(build_candidate_specs(depth)["forest_100"])
    importances = zip(
        model.features.names, model.classifier.featureImportances.toArray().tolist()
    )
    ranked = sorted(importances, key=lambda item: (-item[1], item[0]))
    rows = [(*item, position) for position, item in enumerate(ranked, 1)]
    return values_table(spark, rows, "feature string, importance double, position int")


def forest_compare_models(
    spark: SparkSession,
    data_dir: str,
    depth: int = DEFAULT_FOREST_DEPTH,
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Compare model families, the distance feature and negative-value imputation on the same test split."""
    labelled = _load_training_plots(spark, data_dir)
    specs = build_candidate_specs(depth, split_rows)
    training_set = TrainingSet(labelled.filter(~training.is_test()))
    evaluations = training.compare_models(
        training_set, labelled.filter(training.is_test()), list(specs.values())
    )
    max_correct = max(evaluation.n_correct for evaluation in evaluations)
    rows = [
        (
            name,
            len(spec.features.names),
            training_set.n_rows + evaluation.n_rows,
            evaluation.n_rows,
            evaluation.n_correct,
            evaluation.accuracy,
            evaluation.weighted_f1,
            evaluation.n_correct == max_correct,
        )
        for (name, spec), evaluation in zip(specs.items(), evaluations)
    ]
    schema = (
        "candidate string, n_features int, n_rows bigint, n_test bigint, n_correct bigint, accuracy double, "
        "weighted_f1 double, is_best boolean"
    )
    return values_table(spark, rows, schema)


def forest_cross_validation(
    spark: SparkSession, data_dir: str, split_rows: int = DEFAULT_SPLIT_ROWS
) -> DataFrame:
    """Report two-fold cross-validation accuracy across the extra-trees parameter grid, and refit the best model."""
    trials, best, best_model = tuning.cross_validate(
        _load_training_plots(spark, data_dir), split_rows
    )
    n_rows = best_model.summary["n_rows"]
    rows = [
        (
            trial.n_trees,
            trial.max_depth,
            trial.bootstrap,
            n_rows,
            *trial.accuracies,
            trial.mean_accuracy,
            trial is best,
        )
        for trial in trials
    ]
    schema = (
        "n_trees int, max_depth int, bootstrap boolean, n_rows bigint, accuracy_1 double, accuracy_2 double, "
        "mean_accuracy double, is_best boolean"
    )
    return values_table(spark, rows, schema)


def forest_saved_model_scores(
    spark: SparkSession, data_dir: str, split_rows: int = DEFAULT_SPLIT_ROWS
) -> DataFrame:
    """Tune and save the cover type model, then reload it to score the unlabelled plots."""
    scratch_dir = create_scratch_dir(spark, "cover-model")
    training.run_tuning(
        _load_plots(spark, data_dir), f"{scratch_dir}/model", split_rows
    )
    predictions = training.run_scoring(
        _load_plots(spark, data_dir),
        f"{scratch_dir}/model",
        f"{scratch_dir}/predictions",
    )
    return predictions.withColumn("n_rows", col("n_rows").cast("long"))


def _load_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "forest_plots")


def _load_training_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return plots.filter_training_plots(_load_plots(spark, data_dir))


def _count_negatives(df: DataFrame, *by: str) -> DataFrame:
    counts = count_violations(df, CHECKED_MEASURES, is_negative, by)
    return counts.withColumnsRenamed(
        {"column_name": "feature", "n_rows": "n_plots", "n_invalid": "n_negative"}
    )
