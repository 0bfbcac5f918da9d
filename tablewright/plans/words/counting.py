"""Word counting. Text is split on spaces and line breaks only, not on punctuation or other whitespace."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, lower

from tablewright.functions.text import split_words
from tablewright.operators.ordering import get_top_k_rows
from tablewright.operators.sizing import spread
from tablewright.sources.files import read_lines, write_parquet

log = logging.getLogger(__name__)

NUM_TOP_WORDS = 20


def explode_words(texts: DataFrame) -> DataFrame:
    """Explode the ``text`` column into one ``word`` row per occurrence."""
    return spread(texts.select("text")).select(
        explode(split_words("text")).alias("word")
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return each word with its case-sensitive count ``n``, lowercase form and case-insensitive count ``n_lower``.

    Lowercasing happens after aggregation, so it runs once per distinct word instead of once per occurrence.
    """
    counts = _count_case_sensitive(texts).withColumn("word_lower", lower("word"))
    return counts.withColumn(
        "n_lower", F.sum("n").over(Window.partitionBy("word_lower"))
    )


def count_lower_case_words(texts: DataFrame) -> DataFrame:
    """Return each lowercased ``word`` with its count ``n``."""
    return _aggregate_lowercase_counts(_count_case_sensitive(texts))


def get_top_words(counts: DataFrame, k: int = NUM_TOP_WORDS) -> DataFrame:
    """Return the top ``k`` words by count ``n``, breaking ties in code point order."""
    return get_top_k_rows(counts.select("word", "n"), [desc("n"), "word"], k)


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count the words in UTF-8 text files, write all counts to Parquet and log the most frequent words."""
    counts = write_parquet(count_words(read_lines(spark, input_path)), output_path)
    for label, df in (
        ("as written", counts),
        ("in lower case", _aggregate_lowercase_counts(counts)),
    ):
        summary = ", ".join(
            f"{row.word} ({row.n})" for row in get_top_words(df).collect()
        )
        log.info("Most frequent words, %s: %s", label, summary)
    return counts


def _count_case_sensitive(texts: DataFrame) -> DataFrame:
    return explode_words(texts).groupBy("word").agg(count("*").alias("n"))


def _aggregate_lowercase_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(lower("word").alias("word")).agg(F.sum("n").alias("n"))
