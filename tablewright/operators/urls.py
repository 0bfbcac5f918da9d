"""Resolve links against a base URL, as defined in RFC 3986 section 5.2."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    when,
)

SCHEME_PATTERN = "(?:[A-Za-z][A-Za-z0-9+.-]*+:)?"
AUTHORITY_PATTERN = "(?://[^/?#]*+)?"


def resolve_urls(df: DataFrame, base: str, link: str, name: str) -> DataFrame:
    """Resolve ``link`` against the ``base`` URL and add the absolute URL as column ``name``.

    Dot segments are removed; no other normalization is applied. The result is null if neither URL has a scheme, or
    if the host has an unmatched square bracket.
    """
    base_parts = _parse_url_components(base)
    link_parts = _parse_url_components(link)
    origin, path, query, fragment = (col(f"_{part}") for part in link_parts)
    inherits_origin = origin == ""
    inherits_path = inherits_origin & (path == "")
    base_dir = when(
        (base_parts["path"] == "") & base_parts["origin"].contains("//"), "/"
    ).otherwise(regexp_extract(base_parts["path"], "(?s)^.*/", 0))
    merged = df.withColumns(
        {f"_{part}": value for part, value in link_parts.items()}
    ).withColumns(
        {
            "_same_path": inherits_path,
            "_origin": when(inherits_origin, base_parts["origin"])
            .when(
                origin.startswith("//"),
                concat(regexp_extract(base, f"^{SCHEME_PATTERN}", 0), origin),
            )
            .otherwise(origin),
            "_path": when(inherits_path, base_parts["path"])
            .when(inherits_origin & ~path.startswith("/"), concat(base_dir, path))
            .otherwise(path),
            "_query": when(
                inherits_path & (query == ""), base_parts["query"]
            ).otherwise(query),
        }
    )
    may_have_dot_segments = ~col("_same_path") & (
        path.startswith(".") | path.contains("/.")
    )
    normalized_path = when(may_have_dot_segments, _remove_dot_segments(path)).otherwise(
        path
    )
    is_valid = (
        (origin != "")
        & ~origin.startswith("//")
        & (origin.contains("[") == origin.contains("]"))
    )
    return merged.select(
        *df.columns,
        when(is_valid, concat(origin, normalized_path, query, fragment)).alias(name),
    )


def _parse_url_components(url: str) -> dict[str, Column]:
    """Split a URL into origin (scheme and authority), path, query and fragment.

    Components keep their delimiters, so a missing component can be distinguished from an empty one.
    """
    origin = regexp_extract(url, f"^{SCHEME_PATTERN}{AUTHORITY_PATTERN}", 0)
    without_fragment = substring_index(url, "#", 1)
    without_query = substring_index(without_fragment, "?", 1)
    return {
        "origin": origin,
        "path": substr(without_query, length(origin) + 1),
        "query": substr(without_fragment, length(without_query) + 1),
        "fragment": substr(url, length(without_fragment) + 1),
    }


def _remove_dot_segments(path: Column) -> Column:
    without_leading_dots = regexp_replace(path, r"^(?:\.\.?(?:/|\z))++", "")
    terminated_path = regexp_replace(without_leading_dots, r"(/\.\.?)\z", "$1/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_extract(acc, "(?s)^(.*)/", 1)
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", parent)
            .otherwise(concat(acc, segment))
        )

    return aggregate(split(terminated_path, "(?=/)"), lit(""), apply_segment)
