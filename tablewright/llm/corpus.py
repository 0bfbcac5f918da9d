"""Corpus table readers and the settings shared by the reports and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tablewright.llm import mixing
from tablewright.operators.sizing import spread

HELD_OUT_ONE_IN = 5

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPETITIONS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and ``extra_cols`` for all documents, with enough partitions to use every core."""
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation holdout set; false for a null ID."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % HELD_OUT_ONE_IN == 0, lit(False)
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` for the labelled documents outside the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col("quality").alias("label"))
    )


def compute_mix_rates(docs: DataFrame, size: Column | str) -> DataFrame:
    """Compute source sampling rates for ``MIX_SHARE`` times the corpus size, with round-robin ``SOURCE_WEIGHTS``."""
    weighted_sources = mixing.assign_round_robin_weights(
        mixing.compute_source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.compute_sampling_rates(weighted_sources, MIX_SHARE, MAX_REPETITIONS)
