"""Reports on the ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, length, lit, substring

from tablewright.functions.text import count_matching, split_at_spaces
from tablewright.operators.sizing import spread
from tablewright.plans.words.counting import (
    NUM_TOP_WORDS,
    count_lower_case_words,
    get_top_words,
)
from tablewright.sources.tables import load_table


def top_words(spark: SparkSession, data_dir: str, k: int = NUM_TOP_WORDS) -> DataFrame:
    """Return the ``k`` most frequent words across all documents, ignoring case."""
    return get_top_words(
        count_lower_case_words(load_table(spark, data_dir, "documents")), k
    )


def count_matching_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's space-separated tokens, and those of length >= 2 whose first and last characters match."""
    documents = spread(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    tokenized = documents.withColumn(
        "tokens", split_at_spaces(coalesce("text", lit("")))
    )
    return tokenized.select(
        "doc_id",
        array_size("tokens").alias("n_tokens"),
        count_matching("tokens", _has_same_first_and_last_char).alias("n_matching"),
    )


def _has_same_first_and_last_char(token: Column) -> Column:
    return token.endswith(substring(token, 1, 1)) & (length(token) >= 2)
