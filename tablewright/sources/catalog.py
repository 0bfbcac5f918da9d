"""Helpers for managing Spark catalog tables and running SQL queries against them."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import quoted, string_literal
from tablewright.session import map_concurrently
from tablewright.sources.files import (
    list_committed_dirs,
    get_hadoop_fs_and_path,
    validate_overwrite_path,
)
from tablewright.sources.scratch import create_scratch_dir
from tablewright.sources.tables import values_table


class Database:
    """A catalog database of external Parquet tables under one location. Use ``database[name]`` to read a table."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        # Qualify the path: unlike other writers, the catalog resolves relative paths against the warehouse directory.
        fs, path = get_hadoop_fs_and_path(spark, location)
        self.spark = spark
        self.name = name
        self.location = fs.makeQualified(path).toString()
        # DROP DATABASE deletes the database directory, so make it a sibling of the table directories, not their parent.
        db_location = string_literal(f"{self.location}/_catalog")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {db_location}"
        )

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession, prefix: str) -> Iterator["Database"]:
        """Yield an empty temporary database and drop it from the catalog on exit.

        Its files are retained until the application ends, so DataFrames read from it remain valid.
        """
        database = cls(
            spark,
            f"{prefix}_{uuid.uuid4().hex[:12]}",
            create_scratch_dir(spark, prefix),
        )
        try:
            yield database
        finally:
            spark.sql(f"DROP DATABASE {quoted(database.name)} CASCADE")

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def create_table_as(self, table: str, df: DataFrame) -> None:
        """Create or replace the table with the contents of ``df``.

        The table path is set explicitly, so files left by an interrupted run are also overwritten.
        """
        table_path = f"{self.location}/{table}"
        validate_overwrite_path(self.spark, table_path)
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table)}")
        df.write.saveAsTable(
            self._qualified(table), "parquet", "overwrite", path=table_path
        )

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or replace several tables concurrently and return the saved tables keyed by name."""
        map_concurrently(
            self.spark, lambda table: self.create_table_as(table, tables[table]), tables
        )
        return {table: self[table] for table in tables}

    def create_table(self, table: str, schema: str) -> None:
        """Create an empty table with the given schema, replacing any existing table."""
        self.create_table_as(table, values_table(self.spark, [], schema))

    def insert_into(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table, matching columns by name."""
        df.select(*map(quoted, self[table].columns)).write.insertInto(
            self._qualified(table)
        )

    def table_names(self) -> list[str]:
        """Return the sorted names of this database's tables, excluding temporary views."""
        rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def describe(self) -> DataFrame:
        """Return one row per table column with its position, data type and nullability from the catalog."""
        rows = [
            (
                table.lower(),
                position,
                column.name.lower(),
                column.dataType,
                column.nullable,
            )
            for table in self.table_names()
            for position, column in enumerate(
                self.spark.catalog.listColumns(self._qualified(table))
            )
        ]
        schema = "table_name string, position int, column_name string, data_type string, is_nullable boolean"
        return values_table(self.spark, rows, schema)

    def _qualified(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"


def load_stored_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Load the committed tables under a database location, keyed by name, without using the catalog."""
    return {
        name: spark.read.parquet(f"{location}/{name}")
        for name in list_committed_dirs(spark, location)
    }


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped temporary view named after its key."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run a SQL query against them.

    Named markers such as ``:buyer`` are bound to values from ``parameters`` without string interpolation.
    """
    register_temp_views(tables)
    return spark.sql(query, args=dict(parameters or {}))
