"""Detect benchmark contamination in training documents with suffix arrays, and remove the affected documents.

Each task splits its partition into shards of whole documents, builds a word-level suffix array per shard, and searches
it for every benchmark suffix. Words are compared exactly, not by hash, and the corpus is never shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from tablewright.functions.expressions import unique_column_name
from tablewright.llm.suffix_array import (
    TokenizedTexts,
    build_suffix_array,
    find_maximal_matches,
    tokenize_texts,
)
from tablewright.llm.texts import map_text_batches, batch_by_size, encode_utf8
from tablewright.sources.scratch import stored

MIN_MATCH_WORDS = 10
SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_PASS = 16

# Per-text overhead in bytes, so that empty texts also count toward the shard and block size limits.
TEXT_OVERHEAD = 16


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = MIN_MATCH_WORDS,
    text: str = "text",
    output: str = "overlap",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """Add a struct column ``output`` with each document's ``n_words`` and exact ``matches`` against benchmark items.

    ``benchmark`` must have ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII characters, with
    A-Z lowercased. Matches are maximal and span at least ``window`` words, or an entire shorter item. Each match
    has ``start`` (a 0-based word offset in the document), ``length``, ``item_id`` and ``item_start``.

    The benchmark is split into blocks of at most ``block_bytes`` to bound memory use per search. Up to
    ``blocks_per_pass`` blocks are broadcast together and matched against the same suffix arrays; a larger benchmark
    requires additional passes over the corpus.

    Null texts have no words and match nothing. Each document and item is processed independently, regardless of ID.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    result_type = (
        "struct<n_words: bigint, matches: array<struct<start: bigint, length: bigint, "
        f"item_id: {benchmark.select('item_id').dtypes[0][1]}, item_start: bigint>>>"
    )
    search_exprs = (
        map_text_batches(
            _make_search_function(docs, blocks, window, shard_bytes), text, result_type
        )
        for blocks in batched(
            _iter_benchmark_blocks(benchmark, block_bytes), blocks_per_pass
        )
    )
    overlaps_df = docs.withColumn(output, next(search_exprs))
    for search_expr in search_exprs:
        all_matches = concat(col(output)["matches"], search_expr["matches"])
        overlaps_df = stored(overlaps_df, "overlaps").withColumn(
            output, col(output).withField("matches", all_matches)
        )
    return overlaps_df


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = MIN_MATCH_WORDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_overlaps` finds no match."""
    overlap_col = unique_column_name(docs, "overlap")
    overlaps_df = find_overlaps(docs, benchmark, window, text, overlap_col)
    return overlaps_df.filter(size(col(overlap_col)["matches"]) == 0).drop(overlap_col)


def count_matched_words(matches: Column) -> Column:
    """Count the words in a document that are covered by at least one match."""

    def accumulate_coverage(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["start"] + match["length"])
        n_words = acc["words"] + max_end - greatest(acc["reach"], match["start"])
        return struct(n_words.alias("words"), max_end.alias("reach"))

    initial_value = struct(
        lit(0).cast("long").alias("words"), lit(0).cast("long").alias("reach")
    )
    return aggregate(sort_array(matches), initial_value, accumulate_coverage)["words"]


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple]:
    """Yield each block as its item IDs followed by the fields of its ``TokenizedTexts``.

    An empty benchmark yields one block containing a single empty item.
    """

    def encode_block(items: list[tuple]) -> tuple:
        ids, texts = zip(*items)
        return ids, *tokenize_texts(texts)

    items = (
        (row[0], bytes(row[1]))
        for row in benchmark.select("item_id", encode_utf8("text")).toLocalIterator()
    )
    batches = batch_by_size(
        items, lambda item: len(item[1]) + TEXT_OVERHEAD, block_bytes
    )
    yield encode_block(next(batches, [(None, b"")]))
    yield from map(encode_block, batches)


def _make_search_function(
    docs: DataFrame, blocks: tuple[tuple, ...], window: int, shard_bytes: int
) -> Callable[[pa.Array], Iterator[tuple]]:
    broadcast_blocks = docs.sparkSession.sparkContext.broadcast(blocks)

    def search_batch(batch: pa.Array) -> Iterator[tuple]:
        for texts in batch_by_size(
            (x.as_py() for x in batch),
            lambda text: len(text) + TEXT_OVERHEAD,
            shard_bytes,
        ):
            yield from _search_shard(texts, broadcast_blocks.value, window)

    return search_batch


def _search_shard(
    texts: list[bytes], blocks: tuple[tuple, ...], window: int
) -> Iterator[tuple]:
    """Return each text's word count and matches. The shard's index is freed before the next one is built."""
    shard = tokenize_texts(texts)
    matches = [[] for _ in texts]
    # Arrow's memory pool would otherwise retain freed pages while the worker is idle, so NumPy could not reuse them.
    pa.default_memory_pool().release_unused()
    suffix_array = build_suffix_array(shard.tokens)
    for item_ids, *fields in blocks:
        items = TokenizedTexts(*fields)
        shard_pos, block_pos, lengths = find_maximal_matches(
            shard, suffix_array, items, window
        )
        for doc, start, item, item_start, length in zip(
            *shard.locate(shard_pos), *items.locate(block_pos), lengths
        ):
            matches[doc].append((start, length, item_ids[item], item_start))
    return zip(shard.lengths, matches)
