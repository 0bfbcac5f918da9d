"""Helpers for composing expressions.

Operators that apply the same expression to dozens of columns build it as a SQL string, which takes one call to Spark
instead of one call per node of the expression tree.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, transform


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is referenced repeatedly or in lambdas."""
    return transform(array(value), func)[0]
