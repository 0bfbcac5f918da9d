"""Group near-duplicate documents by SimHash fingerprint (Charikar, 2002) and keep one document per group."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tablewright.functions.expressions import quoted, unique_column_name
from tablewright.llm.components import connected_components
from tablewright.llm.gray_index import build_fingerprint_edges
from tablewright.llm.texts import map_texts
from tablewright.operators.joins import skew_join
from tablewright.sources.scratch import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
HASH_BATCH_SIZE = 2**15


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words`` words is treated
    as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[offset : offset + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply :func:`text_fingerprint` to each full text, returning 0 for nulls."""
    return map_texts(
        partial(text_fingerprint, shingle_words=shingle_words), text, "bigint"
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are near duplicates if the Hamming distance between their fingerprints is at most ``max_distance``.
    Fingerprints are deduplicated first, so exact duplicates add no search cost. Null and empty texts are duplicates of
    each other. Duplicate rows are preserved. ``component_id`` ignores null ids, and is null if the group has no others.
    """
    simhash_df = docs_df.select(
        col(id_column).alias("id"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(
        stored(simhash_df, "fingerprints"), max_distance
    ).withColumnRenamed("id", id_column)


def group_fingerprints(
    simhash_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int | None = None,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with the columns ``id`` and ``fingerprint``."""
    counts_df = simhash_df.groupBy("fingerprint").agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    distinct_df = stored(counts_df, "distinct-fingerprints")
    roots_df = connected_components(
        build_fingerprint_edges(distinct_df, max_distance, shard_size)
    ).toDF("fingerprint", "root")
    members_df = roots_df.union(roots_df.select("root", "root").distinct())
    groups_df = (
        distinct_df.join(members_df, "fingerprint", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
        )
    )
    groups_df = stored(groups_df, "grouped-fingerprints")
    component_ids_df = groups_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = skew_join(groups_df, component_ids_df, ["root"]).select(
        "fingerprint", "component_id"
    )
    labeled_df = skew_join(simhash_df, lookup_df, ["fingerprint"], "left")
    return labeled_df.select(
        "id", "fingerprint", coalesce("component_id", "id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_duplicate_groups` group: the one with the smallest id.

    Documents are keyed by id and text, so different texts with the same id are separate documents, ordered by text
    hash. Null ids sort last. If a document appears in several rows, one of them is chosen deterministically.

    Only the keys of the rows to drop are joined to the texts. The texts are shuffled, with hot keys salted, only if
    those keys are too large to broadcast.
    """
    doc_key = struct(
        isnull(id_column).alias("last"),
        col(id_column).alias("id"),
        xxhash64(text).alias("hash"),
    )
    simhash_df = docs_df.select(
        doc_key.alias("id"), fingerprint(text, shingle_words).alias("fingerprint")
    )
    simhash_df = stored(simhash_df, "fingerprints")
    is_canonical = (col("id") == col("component_id")).alias("stays")
    counts_df = (
        group_fingerprints(simhash_df, max_distance).groupBy("id", is_canonical).count()
    )
    duplicates_df = stored(
        counts_df.filter(~col("stays") | (col("count") > 1)), "surplus-documents"
    )
    join_key = unique_column_name(docs_df, "identity")

    def filter_docs(lookup_df: DataFrame, how: str) -> DataFrame:
        keys_df, all_keys_df = (
            df.select(col("id").alias(join_key)) for df in (lookup_df, simhash_df)
        )
        return skew_join(
            docs_df.withColumn(join_key, doc_key),
            keys_df,
            [join_key],
            how,
            keys_from=all_keys_df,
        )

    unique_df = filter_docs(duplicates_df, "left_anti").drop(join_key)
    repeated_df = duplicates_df.filter("stays")
    if repeated_df.isEmpty():
        return unique_df
    row = struct(*map(quoted, docs_df.columns))
    deduped_df = (
        filter_docs(repeated_df, "left_semi")
        .groupBy(join_key)
        .agg(min_by(row, xxhash64(to_json(row))).alias("row"))
    )
    return unique_df.union(deduped_df.select("row.*"))
