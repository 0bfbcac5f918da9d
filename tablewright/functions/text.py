"""Column expressions for text cleaning and tokenization."""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tablewright.functions.expressions import let

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Regex character class for all Unicode whitespace, including no-break spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# A token is a run of ASCII word characters, so accented letters separate tokens.
ASCII_TOKEN_PATTERN = "[a-z0-9_]+"


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(
        text,
        rf"^{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def remove_whitespace(text: Column | str) -> Column:
    """Remove all Unicode whitespace."""
    return regexp_replace(text, WHITESPACE_PATTERN, "")


def clean_text(text: Column | str) -> Column:
    """Replace no-break spaces with regular spaces and trim the text."""
    return trim_whitespace(replace(text, lit(NO_BREAK_SPACE), lit(" ")))


def first_word(text: Column | str) -> Column:
    """Return the trimmed text up to its first space, or null if the text is blank."""
    return empty_to_null(substring_index(trim_whitespace(text), " ", 1))


def split_at_spaces(text: Column | str) -> Column:
    """Split on regular spaces and drop empty tokens. Other whitespace and punctuation are preserved."""
    return array_remove(split(text, " "), "")


def split_words(text: Column | str) -> Column:
    """Split the text like :func:`split_at_spaces`, but also on line breaks."""
    space = lit(" ")
    return split_at_spaces(replace(replace(text, lit("\n"), space), lit("\r"), space))


def tokenize(text: Column | str, pattern: str = ASCII_TOKEN_PATTERN) -> Column:
    """Return all matches of ``pattern`` in the lowercased text, or an empty array for null text."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(pattern), 0)


def remove_stop_words(
    tokens: Column | str, stop_words: Sequence[str] | None = None
) -> Column:
    """Remove stop words, preserving token order and duplicates. Defaults to MLlib's English stop words."""
    excluded_words = list(
        _load_english_stop_words() if stop_words is None else stop_words
    )
    return F.filter(tokens, lambda token: ~token.isin(excluded_words))


def term_counts(tokens: Column | str) -> Column:
    """Return an array with one ``(term, tf)`` struct per distinct token, computed per row without a shuffle."""

    def run_length_encode(terms: Column) -> Column:
        run_ends = transform(
            terms,
            lambda term, index: when(~term.eqNullSafe(get(terms, index + 1)), index),
        )
        return let(
            array_compact(run_ends),
            lambda run_ends: transform(run_ends, partial(encode_run, terms, run_ends)),
        )

    def encode_run(
        terms: Column, run_ends: Column, end: Column, run_index: Column
    ) -> Column:
        previous_end = coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(terms[end].alias("term"), (end - previous_end).alias("tf"))

    return let(sort_array(tokens), run_length_encode)


def count_matching(
    items: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Count the array elements that satisfy ``predicate``. Return 0 for a null array."""
    return coalesce(array_size(F.filter(items, predicate)), lit(0))


@cache
def _load_english_stop_words() -> tuple[str, ...]:
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))
