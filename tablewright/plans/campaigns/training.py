"""Tune, train, save and apply the model that predicts whether a campaign gets funded.

A saved model is one MLlib ``PipelineModel``: feature extractor, feature encoder and classifier. Text is tokenized
once per job and encoded once per split: vectors for higher ``min_df`` values are sliced from those for the lowest.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from operator import call

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    forall,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tablewright.learning.evaluation import Evaluation
from tablewright.learning.features import (
    FeatureEncoder,
    FeatureEncoderModel,
    FeatureExtractor,
)
from tablewright.learning.fitting import VectorTable, partition_by_id
from tablewright.learning.sparse_trees import fit_sparse_trees
from tablewright.learning.splits import held_out
from tablewright.operators.sizing import spread
from tablewright.plans.campaigns.cleaning import ID_COLUMN
from tablewright.session import map_concurrently
from tablewright.sources.files import write_model, write_parquet
from tablewright.sources.scratch import checkpoint
from tablewright.sources.tables import values_table

log = logging.getLogger(__name__)

NUMERIC_COLUMNS = ("days_campaign", "hours_prepa", "goal")
CATEGORICAL_COLUMNS = ("country2", "currency2")
MODEL_INPUT_COLUMNS = ("text", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)

SEED = 12345
TEST_FRACTION = 0.1
VALIDATION_FRACTION = 0.3

# Minimum document frequencies to search: how many campaigns must contain a term for it to enter the vocabulary.
MIN_DF_GRID = (55, 75, 95)

# Probability above which a campaign is predicted as funded. Set below 0.5 because only a third are funded.
FUNDED_THRESHOLD = 0.3
DEFAULT_REG_PARAM = 0.1
TREE_DEPTH = 5

# MLlib's trees use four bytes per row per feature. Above this many cells, fit all rows with the sparse implementation.
MAX_DENSE_CELLS = 2**25


def logistic_regression(reg_param: float = DEFAULT_REG_PARAM) -> Estimator:
    """Build a logistic regression with an intercept and L2 regularization on standardized features."""
    return LogisticRegression(
        regParam=reg_param, threshold=FUNDED_THRESHOLD, tol=1e-6, maxIter=300
    )


def decision_tree() -> Estimator:
    """Build a decision tree classifier that splits on Gini impurity."""
    return DecisionTreeClassifier(maxDepth=TREE_DEPTH, seed=SEED)


def random_forest(n_trees: int) -> Estimator:
    """Build a random forest of bootstrapped trees that split on Gini impurity."""
    return RandomForestClassifier(numTrees=n_trees, maxDepth=TREE_DEPTH, seed=SEED)


def fit_classifier(
    vectors: VectorTable, classifier: Estimator, on: Column | bool = True
) -> Model:
    """Fit a classifier on the rows where ``on`` is true."""
    return fit_classifiers(vectors, [classifier], on)[0]


def fit_classifiers(
    vectors: VectorTable, classifiers: Sequence[Estimator], on: Column | bool = True
) -> list[Model]:
    """Fit classifiers of the same type concurrently on the rows where ``on`` is true.

    Most terms are uninformative, so the probability averaged over many shallow trees stays close to the base rate
    of funded campaigns and rarely reaches 0.5. Random forests therefore use that rate as their decision threshold.
    """
    is_tree_based = isinstance(
        classifiers[0], DecisionTreeClassifier | RandomForestClassifier
    )
    if is_tree_based and vectors.n_rows * vectors.n_features > MAX_DENSE_CELLS:
        models = fit_sparse_trees(vectors, ID_COLUMN, classifiers, on)
    else:
        models = map_concurrently(
            vectors.rows.sparkSession, partial(vectors.fit, on=on), classifiers
        )
    if isinstance(classifiers[0], RandomForestClassifier):
        n_funded, n_rows = (
            vectors.rows.filter(lit(on))
            .agg(count_if(col("label") == 1), count("*"))
            .first()
        )
        base_rate = (n_funded + 1) / (n_rows + 2)
        for model in models:
            model.setThresholds([1 - base_rate, base_rate])
    return models


@dataclass(frozen=True)
class ModelFamily:
    """A classifier factory and its hyperparameter grid. Each ``settings`` entry holds kwargs for ``build``."""

    build: Callable[..., Estimator]
    settings: Sequence[Mapping[str, float]]


MODEL_FAMILIES = {
    "logistic": ModelFamily(
        logistic_regression,
        [{"reg_param": penalty} for penalty in (1e-7, 1e-5, 1e-3, 1e-1)],
    ),
    "tree": ModelFamily(decision_tree, [{}]),
    "forest": ModelFamily(
        random_forest, [{"n_trees": n_trees} for n_trees in (10, 100, 1000)]
    ),
}


@dataclass(frozen=True)
class Trial:
    """Validation results for one hyperparameter combination."""

    min_df: int
    setting: Mapping[str, float]
    n_fit: int
    vocabulary_size: int
    validation: Evaluation


def is_test() -> Column:
    """Return a flag for the test set, a reproducible random 10% of campaigns held out from training."""
    return held_out(ID_COLUMN, TEST_FRACTION, SEED)


def build_labelled_examples(prepared: DataFrame) -> DataFrame:
    """Return labelled campaigns with no null numeric inputs, checkpointed as ID, ``label`` and feature ``entries``."""
    valid = prepared.filter(col("final_status").isin(0, 1)).dropna(
        subset=NUMERIC_COLUMNS
    )
    labelled = valid.select(
        ID_COLUMN, col("final_status").alias("label"), *MODEL_INPUT_COLUMNS
    )
    return checkpoint(_build_feature_extractor().transform(spread(labelled)))


def fit_feature_encoder(
    examples: DataFrame, min_df: int = MIN_DF_GRID[0]
) -> FeatureEncoderModel:
    """Fit an encoder that learns the vocabulary, term weights and categories from ``examples``."""
    return FeatureEncoder(minDF=min_df).fit(examples)


def run_trials(training: DataFrame, family: ModelFamily) -> list[Trial]:
    """Grid search ``min_df`` and classifier settings: fit on about 70% of ``training`` and validate on the rest."""
    spark = training.sparkSession
    is_validation = held_out(ID_COLUMN, VALIDATION_FRACTION, SEED + 1)
    base_encoder = fit_feature_encoder(
        training.filter(~is_validation), min(MIN_DF_GRID)
    )
    base_vectors = _vectorize(training, base_encoder)

    def run_trials_for_min_df(min_df: int) -> list[Trial]:
        n_terms = base_encoder.with_min_df(min_df).vocabulary_size()
        vectors = base_vectors.without(range(n_terms, base_encoder.vocabulary_size()))

        def evaluate(model: Model) -> Evaluation:
            return Evaluation.of(
                model.transform(vectors.rows.filter(is_validation)), "label"
            )

        models = fit_classifiers(
            vectors,
            [family.build(**params) for params in family.settings],
            on=~is_validation,
        )
        results = zip(family.settings, map_concurrently(spark, evaluate, models))
        return [
            Trial(min_df, params, base_encoder.fitted_rows(), n_terms, metrics)
            for params, metrics in results
        ]

    return list(
        chain.from_iterable(map_concurrently(spark, run_trials_for_min_df, MIN_DF_GRID))
    )


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest support-weighted F1, choosing the first on a tie."""
    return max(trials, key=lambda trial: trial.validation.weighted_f1)


def fit_model(
    examples: DataFrame,
    classifier: Estimator,
    min_df: int = MIN_DF_GRID[0],
    fit_on: Column | bool = True,
) -> tuple[PipelineModel, DataFrame]:
    """Fit the encoder and classifier where ``fit_on`` is true. Return the pipeline and vectors for all examples."""
    encoder = fit_feature_encoder(examples.filter(lit(fit_on)), min_df)
    vectors = _vectorize(examples, encoder)
    return (
        PipelineModel(
            [
                _build_feature_extractor(),
                encoder,
                fit_classifier(vectors, classifier, fit_on),
            ]
        ),
        vectors.rows,
    )


def describe_weights(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return a logistic model's intercept and each feature's ``weight`` and standard deviation over ``examples``."""
    spark, (_, encoder, regression) = examples.sparkSession, model.stages
    n_rows, n_nonzero = examples.count(), count("*")
    # Only non-zero values are stored; the second term adds the zeros' contribution to the sum of squared deviations.
    sum_squares = (
        var_pop("feature_value") * n_nonzero
        + avg("feature_value") ** 2 * n_nonzero * (n_rows - n_nonzero) / n_rows
    )
    feature_stats = (
        encoder.explode(examples).groupBy("position").agg(sum_squares.alias("squares"))
    )
    weights = values_table(
        spark,
        enumerate(regression.coefficients.toArray().tolist()),
        "position int, weight double",
    )
    features = encoder.table.join(weights, "position").join(
        feature_stats, "position", "left"
    )
    stddev = sqrt(try_divide(coalesce("squares", lit(0)), lit(n_rows - 1))).alias(
        "stddev_value"
    )
    intercept = values_table(
        spark, [("intercept", regression.intercept)], "feature string, weight double"
    )
    return features.select("feature", stddev, "weight").unionByName(
        intercept, allowMissingColumns=True
    )


def tune_and_test(
    prepared: DataFrame, family: ModelFamily
) -> tuple[PipelineModel, DataFrame]:
    """Select the best hyperparameters, refit on the full training set and log the test metrics.

    Returns the model and its predictions for all examples, with the selected hyperparameters and test F1 as columns.
    """
    examples = build_labelled_examples(prepared)
    training = examples.filter(~is_test())

    def encode_for_refit() -> tuple[FeatureEncoderModel, VectorTable]:
        refit_encoder = fit_feature_encoder(training, min(MIN_DF_GRID))
        return refit_encoder, _vectorize(examples, refit_encoder)

    tasks = partial(run_trials, training, family), encode_for_refit
    trials, (base_encoder, base_vectors) = map_concurrently(
        prepared.sparkSession, call, tasks
    )
    best_trial = select_best_trial(trials)
    encoder = base_encoder.with_min_df(best_trial.min_df)
    vectors = base_vectors.without(
        range(encoder.vocabulary_size(), base_encoder.vocabulary_size())
    )
    classifier = fit_classifier(
        vectors, family.build(**best_trial.setting), on=~is_test()
    )
    model = PipelineModel([_build_feature_extractor(), encoder, classifier])
    scored = classifier.transform(vectors.rows).withColumns(
        {"final_status": col("label"), "is_test": is_test()}
    )
    predictions = checkpoint(
        scored.select(
            ID_COLUMN, "final_status", "is_test", *_build_prediction_columns()
        )
    )
    test_metrics = Evaluation.of(predictions.filter("is_test"), "final_status")
    summary = {
        "min_df": best_trial.min_df,
        **best_trial.setting,
        "test_f1": test_metrics.weighted_f1,
    }
    log.info(
        "Best candidate and its test F1: %s. Test rows by final_status and prediction:\n%s",
        summary,
        test_metrics,
    )
    return model, predictions.withColumns(
        {name: lit(value) for name, value in summary.items()}
    )


def run_training(
    spark: SparkSession, input_path: str, model_path: str, family: str = "logistic"
) -> DataFrame:
    """Tune on the prepared Parquet table, overwrite the model at ``model_path`` and return the predictions."""
    model, predictions = tune_and_test(
        spark.read.parquet(input_path), MODEL_FAMILIES[family]
    )
    write_model(spark, model, model_path)
    return predictions


def run_scoring(prepared: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Score the unlabelled campaigns with a saved model, overwrite ``output_path`` with the scores and return them.

    Campaigns with a null numeric input are kept in the result with ``scored`` set to false.
    """
    unlabelled = prepared.filter(col("final_status").isNull()).select(
        ID_COLUMN, *MODEL_INPUT_COLUMNS
    )
    flagged = unlabelled.withColumn(
        "scored", forall(array(*NUMERIC_COLUMNS), lambda value: value.isNotNull())
    )
    scores = (
        PipelineModel.load(model_path)
        .transform(flagged)
        .select(ID_COLUMN, "scored", *_build_prediction_columns())
    )
    masked = scores.withColumns(
        {name: when(col("scored"), col(name)) for name in ("probability", "prediction")}
    )
    return write_parquet(masked, output_path)


def _build_feature_extractor() -> FeatureExtractor:
    return FeatureExtractor(
        textCol="text", numberCols=NUMERIC_COLUMNS, categoryCols=CATEGORICAL_COLUMNS
    )


def _vectorize(examples: DataFrame, encoder: FeatureEncoderModel) -> VectorTable:
    # Partition by ID first so that encoding needs no further shuffle when the vocabulary is broadcast.
    encoded = encoder.transform(
        partition_by_id(examples, ID_COLUMN, encoder.fitted_rows())
    )
    return VectorTable.store(
        encoded, ID_COLUMN, encoder.fitted_rows(), encoder.vector_size(), n_classes=2
    )


def _build_prediction_columns() -> list[Column]:
    return [
        vector_to_array(col("probability"))[1].alias("probability"),
        col("prediction").cast("int"),
    ]
