"""Column expressions for cleaning, mapping and assigning category codes."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    create_map,
    lit,
    try_element_at,
    when,
)


def recode(rules: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default`` if none matches.

    A null condition does not match.
    """
    (condition, value), *remaining_rules = rules
    case_expr = when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def map_lookup(key: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small literal map. Return null for a null or missing key."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def find_first_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Return the first keyword, in ``keywords`` order, that the text contains, or null if none matches."""
    return recode([(text.contains(keyword), keyword) for keyword in keywords])


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as an array. Explode it to apply multiple filters in one scan."""
    return array_remove(
        array(
            *(
                when(condition, name).otherwise("")
                for name, condition in conditions.items()
            )
        ),
        "",
    )


def replace_sentinel(value: Column, sentinel: Any, fallback: Column) -> Column:
    """Replace ``sentinel`` with ``fallback``. The sentinel marks a field that shifted into an adjacent column."""
    return when(value == sentinel, fallback).otherwise(value)


def nullify_invalid_code(code: Column, length: int) -> Column:
    """Return the code if it has exactly ``length`` characters, otherwise null."""
    return when(F.length(code) == length, code)
