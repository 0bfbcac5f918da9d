"""Normalize a wide table into narrower tables and check whether the decomposition is lossless."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, mul, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from tablewright.operators.dependencies import Columns, FunctionalDependency
from tablewright.operators.joins import measured_join


@dataclass(frozen=True)
class Relation:
    """A table in a schema design. Rows with a null in any key column are excluded unless ``null_keys`` is set."""

    name: str
    key: Columns
    attributes: Columns
    null_keys: bool = False

    @property
    def columns(self) -> Columns:
        return self.key + self.attributes

    def admits(self) -> Column:
        """Return the predicate that selects the wide-table rows included in this table."""
        return (
            lit(True)
            if self.null_keys
            else reduce(and_, (col(name).isNotNull() for name in self.key))
        )

    def project(self, wide_df: DataFrame) -> DataFrame:
        """Select this table's columns from the qualifying rows of ``wide_df``, keeping duplicates."""
        return wide_df.filter(self.admits()).select(*self.columns)


@dataclass(frozen=True)
class Design:
    """A set of deduplicated dimension tables and a fact table that keeps duplicates.

    A dimension key with conflicting attributes keeps one row per variant; conflicts are not resolved.
    """

    dimensions: tuple[Relation, ...]
    fact: Relation

    @property
    def relations(self) -> tuple[Relation, ...]:
        return (*self.dimensions, self.fact)

    def split(self, wide_df: DataFrame) -> dict[str, DataFrame]:
        """Return the dimension and fact tables, keyed by name, as views of ``wide_df``."""
        tables = {
            dimension.name: dimension.project(wide_df).distinct()
            for dimension in self.dimensions
        }
        return {**tables, self.fact.name: self.fact.project(wide_df)}


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, prepending ``table_name`` and filling missing columns with null."""
    labeled_tables = (
        table.select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True),
        labeled_tables,
    )


def repeated_keys(design: Design, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate dimension keys as ``table_name``, ``key`` (JSON) and ``variants`` (the row count)."""

    def find_duplicate_keys(dimension: Relation) -> DataFrame:
        duplicates = _count_rows_per_key(dimension, tables[dimension.name]).filter(
            col("variants") > 1
        )
        return duplicates.select(
            to_json(struct(*dimension.key)).alias("key"), "variants"
        )

    return union_tables(
        {
            dimension.name: find_duplicate_keys(dimension)
            for dimension in design.dimensions
        }
    )


def audit_decomposition(wide_df: DataFrame, design: Design) -> DataFrame:
    """Count the rows dropped by a star schema decomposition, and the lost and spurious rows after rejoining it.

    The rejoin is counted without being materialized, since conflicting variants of a hot key cause join fan-out.
    Each fact row yields one row per combination of its keys' variants. Exactly one matches the original, unless the
    row has a non-null attribute with a null key, which no dimension stores; then it is lost. The rest are spurious.
    """
    tables = design.split(wide_df)
    joined = wide_df
    for dimension in design.dimensions:
        duplicates = _count_rows_per_key(dimension, tables[dimension.name]).filter(
            col("variants") > 1
        )
        joined = measured_join(
            joined,
            duplicates.withColumnRenamed("variants", f"_{dimension.name}"),
            dimension.key,
            "left",
        )
    is_retained = design.fact.admits()
    fanout = reduce(
        mul,
        (
            coalesce(col(f"_{dimension.name}"), lit(1))
            for dimension in design.dimensions
        ),
    )
    orphan_checks = (
        ~d.admits() & col(name).isNotNull()
        for d in design.dimensions
        for name in d.attributes
    )
    totals = joined.agg(
        count("*").alias("source_rows"),
        count_if(~is_retained).alias("dropped_rows"),
        coalesce(F.sum(when(is_retained, fanout)), lit(0)).alias("rejoined_rows"),
        count_if(is_retained & reduce(or_, orphan_checks)).alias("lost_rows"),
    )
    return totals.withColumn(
        "spurious_rows",
        expr("rejoined_rows - (source_rows - dropped_rows - lost_rows)"),
    )


def _count_rows_per_key(dimension: Relation, table: DataFrame) -> DataFrame:
    return table.groupBy(*dimension.key).agg(count("*").alias("variants"))


def synthesize_design(
    name: str, columns: Sequence[str], dependencies: Sequence[FunctionalDependency]
) -> Design:
    """Synthesize a lossless 3NF design that preserves the given minimal dependencies (Bernstein, 1976).

    Redundant dependencies are dropped, and each remaining determinant becomes a dimension. The fact table holds a
    candidate key of the full relation. Null keys are kept, so a null-safe rejoin returns every row.
    """
    cover = sorted(dependencies, key=lambda dependency: len(dependency.lhs))
    for dependency in cover[::-1]:
        reduced_cover = [other for other in cover if other != dependency]
        if dependency.rhs in _compute_attribute_closure(dependency.lhs, reduced_cover):
            cover = reduced_cover

    dimensions: list[Relation] = []
    for lhs in dict.fromkeys(dependency.lhs for dependency in cover):
        attributes = tuple(column for column in columns if (lhs, column) in cover)
        dimension = Relation(
            f"{name}_by_{'_'.join(lhs)}", lhs, attributes, null_keys=True
        )
        if not any(
            set(dimension.columns) <= set(other.columns) for other in dimensions
        ):
            dimensions = [
                other
                for other in dimensions
                if not set(other.columns) <= set(dimension.columns)
            ]
            dimensions.append(dimension)

    return Design(
        tuple(dimensions),
        Relation(f"{name}_facts", _key(columns, cover), (), null_keys=True),
    )


def decompose_design(
    name: str, columns: Sequence[str], dependencies: Sequence[FunctionalDependency]
) -> Design:
    """Build a lossless design in Boyce-Codd normal form (and therefore 3NF), given all minimal dependencies.

    While a table has a dependency whose determinant is not a superkey, the determinant and its closure are split into
    a new table, shortest determinant first. Unlike :func:`synthesize_design`, this adds no table for a dependency
    whose columns end up in different tables, since it causes no redundancy there.
    """

    def project_dependencies(table: Sequence[str]) -> list[FunctionalDependency]:
        return [
            dependency
            for dependency in dependencies
            if {*dependency.lhs, dependency.rhs} <= set(table)
        ]

    def decompose(table: Sequence[str]) -> list[Sequence[str]]:
        table_dependencies = project_dependencies(table)
        closures = {
            lhs: _compute_attribute_closure(lhs, table_dependencies)
            for lhs, _ in table_dependencies
        }
        non_superkeys = [
            lhs for lhs, closure in closures.items() if len(closure) < len(table)
        ]
        if not non_superkeys:
            return [table]
        determinant = min(
            non_superkeys, key=lambda lhs: (len(lhs), -len(closures[lhs]))
        )
        remaining_columns = [
            column
            for column in table
            if column in determinant or column not in closures[determinant]
        ]
        return decompose(remaining_columns) + decompose(
            [column for column in table if column in closures[determinant]]
        )

    def build_relation(table: Sequence[str], is_fact: bool = False) -> Relation:
        key = _key(table, project_dependencies(table))
        suffix = "facts" if is_fact else f"by_{'_'.join(key)}"
        return Relation(
            f"{name}_{suffix}",
            key,
            tuple(column for column in table if column not in key),
            null_keys=True,
        )

    fact, *dimensions = decompose(columns)
    return Design(
        tuple(map(build_relation, reversed(dimensions))),
        build_relation(fact, is_fact=True),
    )


def _key(
    columns: Sequence[str], dependencies: Sequence[FunctionalDependency]
) -> Columns:
    """Find a candidate key. Columns with the smallest closures are dropped first, to prefer identifier columns."""
    key = list(columns)
    for column in sorted(
        reversed(columns),
        key=lambda column: len(_compute_attribute_closure([column], dependencies)),
    ):
        reduced_key = [other for other in key if other != column]
        if column in _compute_attribute_closure(reduced_key, dependencies):
            key = reduced_key
    return tuple(key)


def _compute_attribute_closure(
    columns: Iterable[str], dependencies: Sequence[FunctionalDependency]
) -> set[str]:
    closure = set(columns)
    new_attributes = {
        rhs for lhs, rhs in dependencies if closure.issuperset(lhs)
    } - closure
    return (
        _compute_attribute_closure(closure | new_attributes, dependencies)
        if new_attributes
        else closure
    )
