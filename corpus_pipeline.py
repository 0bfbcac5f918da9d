"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and mix the sources.

spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tablewright.functions.expressions import unique_column_name
from tablewright.llm.corpus import compute_mix_rates, read_training_labels, read_table
from tablewright.llm.decontamination import remove_contaminated
from tablewright.llm.line_dedup import remove_repeated_runs
from tablewright.llm.mixing import mix_sources
from tablewright.llm.quality import filter_by_quality
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.llm.texts import word_count
from tablewright.operators.sizing import spread
from tablewright.session import get_session
from tablewright.sources.scratch import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. All documents are kept if there are no training labels."""
    return filter_by_quality(spread(docs), read_training_labels(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines and drop documents left blank as a result. Null and empty texts are kept."""
    removed_runs_col = unique_column_name(docs, "removed_runs")
    cleaned = remove_repeated_runs(spread(docs), output=removed_runs_col)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars",
            when(size(removed_runs_col) > 0, length("text")).otherwise(col("n_chars")),
        )
    return cleaned.filter(
        (size(removed_runs_col) == 0) | col("text").rlike(r"\S")
    ).drop(removed_runs_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near duplicates. Null and empty texts form a single group."""
    return drop_near_duplicates(spread(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    return remove_contaminated(spread(docs), read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix with one row per document ``copy``. Sources with no words are excluded."""
    return mix_sources(docs, compute_mix_rates(spread(docs), word_count("text")))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Build a training mix from raw documents."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
