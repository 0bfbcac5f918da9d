"""Report queries that run each operator with its production settings on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tablewright.llm.chat import render_per_speaker
from tablewright.llm.corpus import (
    is_held_out,
    compute_mix_rates,
    read_training_labels,
    read_table,
    read_documents,
)
from tablewright.llm.decontamination import count_matched_words, find_overlaps
from tablewright.llm.licenses import (
    fit_license_model,
    load_notice_examples,
    scan_licenses,
)
from tablewright.llm.line_dedup import remove_repeated_runs
from tablewright.llm.mixing import count_copies
from tablewright.llm.neighbors import find_nearest_neighbors
from tablewright.llm.quality import QUALITY_THRESHOLD, score_documents
from tablewright.llm.secret_scan import SECRET_KINDS, find_secrets
from tablewright.llm.simhash import find_near_duplicate_groups
from tablewright.llm.texts import word_count
from tablewright.llm.warc import read_warc, write_warc
from tablewright.operators.sizing import spread
from tablewright.sources.scratch import create_scratch_dir, stored

QUERY_ONE_IN = 100


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document, with the matching notice paragraphs."""
    licenses_df = scan_licenses(
        read_documents(spark, data_dir), fit_license_model(load_notice_examples(spark))
    )
    return licenses_df.select("doc_id", "license", "licenses", "notices")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained on the labels that are not held out."""
    scores_df = score_documents(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training example per participant, with loss masks."""
    return render_per_speaker(read_table(spark, data_dir, "conversations"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed, and the positions of those runs."""
    return remove_repeated_runs(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document. The counts and ``base_sha256`` cover only plaintext secrets."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("plain", lambda x: x["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    secrets_df = find_secrets(read_documents(spark, data_dir)).select(
        "doc_id", "secrets.*"
    )
    return secrets_df.withColumn(
        "plain", F.filter("findings", lambda x: size(x["encodings"]) == 0)
    ).select(
        "doc_id",
        *map(count_findings, SECRET_KINDS),
        sha2(format_spans(col("plain")), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        "complete",
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbors of each embedding whose id is a multiple of 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    neighbors_df = find_nearest_neighbors(
        embeddings_df, embeddings_df.filter(col("vec_id") % QUERY_ONE_IN == 0)
    )
    return neighbors_df.toDF("query_id", "rank", "vec_id", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return the metadata of each record."""
    archive_dir = create_scratch_dir(spark, "archives")
    write_warc(spread(read_table(spark, data_dir, "pages")), archive_dir)
    records_df = read_warc(spark, archive_dir, with_payload=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copies and words each document contributes to the training mix, with the target for its source."""
    sizes_df = read_documents(spark, data_dir, "source").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    sizes_df = stored(sizes_df, "sizes")
    mix_df = count_copies(sizes_df, compute_mix_rates(sizes_df, "size"))
    sampled_words = col("size") * col("mix.copies")
    return mix_df.select(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        sampled_words.alias("taken"),
        "mix.copies",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched word count, matched items and longest match length."""
    overlaps_df = find_overlaps(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(
        array_distinct(array_compact(col("matches.item_id").cast("array<string>")))
    )
    return overlaps_df.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        count_matched_words(col("matches")).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )
