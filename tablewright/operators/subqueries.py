"""DataFrame equivalents of SQL subquery patterns: ALL, NOT IN, universal quantification and relational division.

Each operator aggregates the subquery first, which avoids comparing every outer row with every subquery row.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
)

from tablewright.operators.joins import measured_join, skew_join
from tablewright.sources.scratch import checkpoint

# Maps each operator to its comparison function and the aggregate that computes the bound to compare against.
COMPARISONS = {
    ">": (operator.gt, F.max),
    ">=": (operator.ge, F.max),
    "<": (operator.lt, F.min),
    "<=": (operator.le, F.min),
}


@dataclass(frozen=True)
class AllComparison:
    """The SQL predicate ``column <op> ALL (SELECT column FROM members WHERE among)``."""

    column: str
    op: str
    among: Column | bool = True

    def summary(self) -> Column:
        """Return an aggregate struct with the subquery's bound (its minimum or maximum) and null count."""
        in_subquery = lit(self.among)
        value = col(self.column)
        bound = COMPARISONS[self.op][1](when(in_subquery, value))
        return struct(
            bound.alias("hardest"),
            count_if(in_subquery & value.isNull()).alias("nulls"),
        )

    def verdict(self, summary: Column) -> Column:
        """Evaluate the predicate using three-valued logic. A null summary represents an empty subquery."""
        bound_check = summary["hardest"].isNull() | COMPARISONS[self.op][0](
            col(self.column), summary["hardest"]
        )
        null_check = when(coalesce(summary["nulls"], lit(0)) == 0, True)
        return bound_check & null_check


def compare_all(
    df: DataFrame,
    members: DataFrame,
    comparisons: Mapping[str, AllComparison],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean column for each ``ALL`` comparison against ``members``, optionally correlated on ``by``.

    As in SQL, an empty subquery gives true. Otherwise any false comparison gives false; failing that, any null
    comparison gives null.
    """
    summaries = [
        comparison.summary().alias(name) for name, comparison in comparisons.items()
    ]
    if by:
        with_summaries = measured_join(
            df, members.groupBy(*by).agg(*summaries), by, "left"
        )
    else:
        with_summaries = df.withColumns(
            {name: members.agg(s).scalar() for name, s in zip(comparisons, summaries)}
        )
    result_columns = [
        comparison.verdict(col(name)).alias(name)
        for name, comparison in comparisons.items()
    ]
    return with_summaries.select(*df.columns, *result_columns)


def filter_not_in(df: DataFrame, subquery_df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column NOT IN (SELECT column FROM subquery_df)`` is true.

    Any null in the subquery removes every row, and an empty subquery keeps every row. Spark's built-in ``NOT IN``
    broadcasts the subquery regardless of its size; this implementation shuffles it when it is large.
    """
    excluded_values = subquery_df.select(column).distinct()
    has_null = subquery_df.agg(bool_or(col(column).isNull())).scalar()
    candidates = df.filter(has_null.isNull() | (~has_null & col(column).isNotNull()))
    return skew_join(candidates, excluded_values, [column], "left_anti").select(
        *df.columns
    )


def get_keys_where_all_match(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the keys where ``condition`` is true for at least one row and false for none. Null results are ignored."""
    return (
        df.groupBy(*keys)
        .agg(bool_and(condition).alias("_only"))
        .filter("_only")
        .drop("_only")
    )


def relational_divide(
    candidates: DataFrame, links: DataFrame, required: DataFrame, key: str, item: str
) -> DataFrame:
    """Return the candidates whose ``key`` is linked to every ``item`` in ``required`` (relational division).

    Duplicate links count once and null items are ignored. If no items are required, every candidate qualifies.
    Adds an ``n_required`` column with the number of required items.
    """
    required_items = checkpoint(required.select(item).dropna().distinct())
    n_required = required_items.count()
    if n_required:
        matched_links = measured_join(
            links.select(key, item), required_items, [item], "left_semi"
        )
        qualifying_keys = (
            matched_links.distinct()
            .groupBy(key)
            .count()
            .filter(col("count") == n_required)
            .select(key)
        )
        candidates = measured_join(
            candidates, qualifying_keys, [key], "left_semi"
        ).select(*candidates.columns)
    return candidates.withColumn("n_required", lit(n_required).cast("bigint"))


def filter_groups_having(
    df: DataFrame, by: Sequence[str], aggregate: Column, having: Column
) -> DataFrame:
    """Return the rows of groups whose aliased ``aggregate`` satisfies ``having``, adding the aggregate as a column."""
    return measured_join(df, df.groupBy(*by).agg(aggregate).filter(having), by)


def get_extreme_rows_per_group(
    df: DataFrame, by: Sequence[str], column: str, largest: bool = True
) -> DataFrame:
    """Return the rows with each group's maximum or minimum value. Keeps ties; excludes null values and null keys."""
    extremes = df.groupBy(*by).agg((F.max if largest else F.min)(column).alias(column))
    return measured_join(df, extremes, [*by, column], "left_semi").select(*df.columns)
