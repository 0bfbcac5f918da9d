"""Queries on ``campaigns``, a crowdfunding export whose fields are raw strings from the source CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, count, count_if

from tablewright.functions.numbers import lenient_int
from tablewright.functions.text import remove_stop_words, tokenize
from tablewright.learning.features import encode_categories, tf_idf
from tablewright.operators.profiling import profile_numbers, value_counts
from tablewright.operators.sizing import spread
from tablewright.plans.campaigns import training
from tablewright.plans.campaigns.cleaning import (
    ID_COLUMN,
    MISALIGNED_COUNTRY_VALUE,
    clean_campaigns,
    deduplicate_campaigns,
    build_cleaned_code_columns,
)
from tablewright.plans.campaigns.training import (
    CATEGORICAL_COLUMNS,
    MODEL_FAMILIES,
    MIN_DF_GRID,
    MODEL_INPUT_COLUMNS,
)
from tablewright.sources.files import write_model, write_parquet
from tablewright.sources.scratch import checkpoint, create_scratch_dir
from tablewright.sources.tables import load_table, values_table

NUMERIC_FIELDS = (
    "goal",
    "backers_count",
    "deadline",
    "state_changed_at",
    "created_at",
    "launched_at",
)
CATEGORICAL_FIELDS = ("disable_communication", "keywords", "country", "currency")


def profile_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of parseable values and summary statistics for each numeric field of the raw export."""
    parsed = load_table(spark, data_dir, "campaigns").select(
        *(lenient_int(name).alias(name) for name in NUMERIC_FIELDS)
    )
    return profile_numbers(parsed, NUMERIC_FIELDS)


def campaign_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full frequency tables for the raw categorical fields, ranked by descending count."""
    return value_counts(load_table(spark, data_dir, "campaigns"), CATEGORICAL_FIELDS)


def campaign_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count campaigns per cleaned country and currency, including how many each cleaning rule affected."""
    codes = deduplicate_campaigns(
        load_table(spark, data_dir, "campaigns").select(
            ID_COLUMN, "country", "currency"
        )
    )
    return (
        codes.withColumns(build_cleaned_code_columns())
        .groupBy(*CATEGORICAL_COLUMNS)
        .agg(
            count("*").alias("n"),
            count_if(col("country") == MISALIGNED_COUNTRY_VALUE).alias(
                "country_repaired"
            ),
            count_if((col("currency") != "") & col("currency2").isNull()).alias(
                "currency_nulled"
            ),
        )
    )


def campaign_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's lowercase tokens, with counts before and after removing English stop words."""
    tokenized = _load_campaign_texts(spark, data_dir).withColumn(
        "tokens", tokenize("text")
    )
    return tokenized.withColumn("kept", remove_stop_words("tokens")).select(
        ID_COLUMN,
        array_size("tokens").alias("n_tokens"),
        array_size("kept").alias("n_kept"),
        array_join("kept", " ").alias("kept_tokens"),
    )


def campaign_tf_idf(
    spark: SparkSession, data_dir: str, min_df: int = MIN_DF_GRID[0]
) -> DataFrame:
    """Compute per-campaign term frequencies and TF-IDF weights for terms found in at least ``min_df`` campaigns."""
    return tf_idf(_load_campaign_texts(spark, data_dir), ID_COLUMN, "text", min_df)


def campaign_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each campaign's country and currency by frequency and one-hot encode them."""
    return encode_categories(
        _load_prepared_campaigns(spark, data_dir, *CATEGORICAL_COLUMNS),
        ID_COLUMN,
        CATEGORICAL_COLUMNS,
    )


def campaign_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled campaign's non-zero features, indexed as TF-IDF, then numeric, then one-hot features."""
    examples = training.build_labelled_examples(_load_model_inputs(spark, data_dir))
    return training.fit_feature_encoder(examples).explode(examples.drop("label"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 10% of campaigns to the test set."""
    campaigns = deduplicate_campaigns(
        load_table(spark, data_dir, "campaigns").select(ID_COLUMN, "final_status")
    )
    return campaigns.withColumn("is_test", training.is_test())


def campaign_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all labelled campaigns and return each feature's weight and standard deviation."""
    examples = training.build_labelled_examples(_load_model_inputs(spark, data_dir))
    model, _ = training.fit_model(examples, training.logistic_regression())
    return training.describe_weights(model, examples)


def tune_campaign_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression's validation score for each ``min_df`` and ``reg_param`` combination."""
    examples = training.build_labelled_examples(
        _load_model_inputs(spark, data_dir).filter(~training.is_test())
    )
    trials = training.run_trials(examples, MODEL_FAMILIES["logistic"])
    best_trial = training.select_best_trial(trials)
    rows = [
        (
            trial_number,
            trial.min_df,
            trial.setting["reg_param"],
            trial.n_fit,
            trial.validation.n_rows,
            trial.vocabulary_size,
            trial.validation.weighted_f1,
            trial is best_trial,
        )
        for trial_number, trial in enumerate(trials, 1)
    ]
    schema = (
        "candidate int, min_df int, reg_param double, n_fit bigint, n_validation bigint, vocabulary_size int, "
        "validation_f1 double, is_best boolean"
    )
    return values_table(spark, rows, schema)


def train_campaign_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared table, then tune, test and save the logistic model. Return one row per labelled campaign."""
    scratch_dir = create_scratch_dir(spark, "campaign-training")
    write_parquet(
        spread(_load_model_inputs(spark, data_dir)), f"{scratch_dir}/prepared"
    )
    return training.run_training(
        spark, f"{scratch_dir}/prepared", f"{scratch_dir}/model"
    )


def campaign_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and test a decision tree classifier. Return one row per labelled campaign."""
    _, predictions = training.tune_and_test(
        _load_model_inputs(spark, data_dir), MODEL_FAMILIES["tree"]
    )
    return predictions.drop("probability")


def campaign_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and test a random forest classifier. Return one row per labelled campaign."""
    _, predictions = training.tune_and_test(
        _load_model_inputs(spark, data_dir), MODEL_FAMILIES["forest"]
    )
    return predictions.drop("probability")


def score_open_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all labelled campaigns, save the model, then reload it to score the unlabelled campaigns."""
    prepared = checkpoint(_load_model_inputs(spark, data_dir))
    scratch_dir = create_scratch_dir(spark, "campaign-scoring")
    model, _ = training.fit_model(
        training.build_labelled_examples(prepared), training.logistic_regression()
    )
    write_model(spark, model, f"{scratch_dir}/model")
    return training.run_scoring(
        prepared, f"{scratch_dir}/model", f"{scratch_dir}/scores"
    )


def _load_campaign_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        deduplicate_campaigns(
            load_table(spark, data_dir, "campaigns").select(ID_COLUMN, "text")
        )
    )


def _load_prepared_campaigns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return deduplicate_campaigns(
        clean_campaigns(load_table(spark, data_dir, "campaigns")).select(
            ID_COLUMN, *columns
        )
    )


def _load_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_prepared_campaigns(
        spark, data_dir, *MODEL_INPUT_COLUMNS, "final_status"
    )
