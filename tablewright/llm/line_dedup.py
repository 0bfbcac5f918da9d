"""Deduplicate runs of consecutive lines by winnowing line hashes (Schleimer et al., 2003).

1. Each shortest run that reaches ``min_lines`` or ``min_words`` is a window, and its minimum line hash is a
   fingerprint. Identical qualifying runs contain an identical window, so they are guaranteed to share a fingerprint.
2. Positions are joined on fingerprint, which filters out the many whose fingerprint is unique.
3. The remaining positions are extended line by line in both directions. Each extension is joined to its earliest
   occurrence, since pairwise comparison would be quadratic for a common line. Extensions can stop at ``min_lines``
   lines, because the next fingerprint covers the continuation of a longer match.
4. Overlapping matches in each document are merged into runs and removed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from tablewright.functions.expressions import let, unique_column_name
from tablewright.llm.texts import map_texts
from tablewright.operators.joins import skew_join
from tablewright.sources.scratch import stored

MIN_LINES = 3
MIN_WORDS = 50

LINE_ARRAYS = ("numbers", "hashes", "words")
WINNOWED_TYPE = "struct<numbers: array<int>, hashes: array<bigint>, words: array<int>, selected: array<int>>"


def winnow_lines(
    text: bytes, min_lines: int, min_words: int
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Return the line numbers, hashes and word counts of non-blank lines, and the indices of the window minima."""
    line_numbers = []
    hashes = []
    word_counts = []
    selected = set()
    for line_number, line in enumerate(text.split(b"\n")):
        if tokens := line.split():
            line_numbers.append(line_number)
            hashes.append(xxh3_64_intdigest(b" ".join(tokens)) - 2**63)
            word_counts.append(len(tokens))
    for start in range(len(hashes)):
        min_index, n_words = start, 0
        for end in range(start, len(hashes)):
            n_words += word_counts[end]
            if hashes[end] <= hashes[min_index]:
                min_index = end
            if n_words >= min_words or end - start + 1 == min_lines:
                selected.add(min_index)
                break
    return line_numbers, hashes, word_counts, sorted(selected)


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text: str = "text",
    output: str = "removed_runs",
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_words`` words from ``text``.

    The first occurrence of every line is kept, ordered by document id and then line number. Lines are split on LF and
    compared by 64-bit hash and word count. Whitespace differences and blank lines are ignored when matching, and
    blank lines inside a run are removed with it. ``output`` lists the removed runs as zero-based ``first`` and
    ``last`` line numbers in the original text.

    All rows are returned, and null texts stay null. Rows with the same id and text are treated as one document and
    get the same result. Null ids sort last, and different texts with the same id are ordered by hash.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    doc_keys = [coalesce(col(id_column).cast("long"), lit(2**63 - 1)), xxhash64(text)]
    winnowed = map_texts(
        partial(winnow_lines, min_lines=min_lines, min_words=min_words),
        text,
        WINNOWED_TYPE,
    )
    lines = (
        docs.select(*doc_keys, winnowed)
        .toDF("doc", "variant", "lines")
        .select("doc", "variant", "lines.*")
    )
    # Span at least two lines, so that blank lines between adjacent duplicates are covered.
    max_span = max(min_lines, 2)
    positions = _find_duplicate_fingerprint_positions(
        stored(lines, "line-hashes"), max_span
    )
    duplicates = _find_duplicate_lines(
        stored(_extensions(positions, max_span, min_lines, min_words), "extensions")
    )

    doc_col, variant_col, lines_col = (
        unique_column_name(docs, f"{output}_{name}") for name in duplicates.columns
    )
    # The duplicates table grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting the texts.
    duplicates = (
        stored(duplicates, "repeated-lines")
        .toDF(doc_col, variant_col, lines_col)
        .hint("shuffle_hash")
    )
    joined = docs.join(
        duplicates,
        [doc_keys[0] == col(doc_col), doc_keys[1] == col(variant_col)],
        "left",
    )
    cleaned = when(col(lines_col).isNull(), col(text)).otherwise(
        _remove_lines(col(text), col(lines_col))
    )
    runs = _to_line_ranges(coalesce(col(lines_col), array()))
    return joined.withColumns({text: cleaned, output: runs}).drop(
        doc_col, variant_col, lines_col
    )


def _find_duplicate_fingerprint_positions(lines: DataFrame, max_span: int) -> DataFrame:
    """Return selected positions with a duplicate fingerprint, each with context lines and its offset ``at`` in them."""
    selected = lines.withColumn("place", explode("selected"))
    start = greatest(col("place") - (max_span - 1), lit(0))
    positions = selected.select(
        get("hashes", "place").alias("fingerprint"),
        "doc",
        "variant",
        (col("place") - start).alias("at"),
        *(
            F.slice(name, start + 1, col("place") - start + max_span).alias(name)
            for name in LINE_ARRAYS
        ),
    )
    duplicate_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .select("fingerprint")
    )
    return skew_join(positions, duplicate_fingerprints, ["fingerprint"], "left_semi")


def _extensions(
    positions: DataFrame, max_span: int, min_lines: int, min_words: int
) -> DataFrame:
    """Enumerate the runs of up to ``max_span`` lines around each position that meet the line or word threshold."""
    max_end = least(col("top") + max_span, size("hashes")) - 1
    extended = positions.withColumn("top", explode(sequence(lit(0), "at"))).withColumn(
        "bottom", explode(sequence("at", max_end))
    )
    n_lines = col("bottom") - col("top") + 1
    hashes, word_counts = (
        F.slice(name, col("top") + 1, n_lines) for name in ("hashes", "words")
    )
    meets_threshold = (n_lines >= min_lines) | (
        aggregate(word_counts, lit(0), lambda acc, n: acc + n) >= min_words
    )
    return extended.filter(meets_threshold).select(
        "fingerprint",
        xxhash64(hashes, word_counts).alias("extension"),
        "doc",
        "variant",
        get("numbers", "top").alias("first"),
        get("numbers", "bottom").alias("last"),
    )


def _find_duplicate_lines(extensions: DataFrame) -> DataFrame:
    """For each document, return the sorted line numbers covered by extensions that have an earlier occurrence."""
    keys = ["fingerprint", "extension"]
    position = struct("doc", "variant", "first")
    earliest = extensions.groupBy(keys).agg(
        F.min(position).alias("earliest"), count("*").alias("occurrences")
    )
    matches = skew_join(
        extensions, earliest.filter(col("occurrences") > 1), keys
    ).filter(position > col("earliest"))
    line_numbers = sort_array(
        array_distinct(flatten(collect_set(sequence("first", "last"))))
    )
    return matches.groupBy("doc", "variant").agg(line_numbers.alias("lines"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    return let(split(text, "\n"), join_remaining_lines)


def _to_line_ranges(line_numbers: Column) -> Column:
    starts = F.filter(
        line_numbers, lambda number, i: ~get(line_numbers, i - 1).eqNullSafe(number - 1)
    )
    ends = F.filter(
        line_numbers, lambda number, i: ~get(line_numbers, i + 1).eqNullSafe(number + 1)
    )
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("first"), end.alias("last"))
    )
