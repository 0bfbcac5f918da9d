"""Helpers for building small tables and comparing results."""

import math
import random
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.tables import SCHEMAS

# Per table: the number of leading non-nullable columns (default 1), and the hot keys assigned to a third of the rows.
REQUIRED_COLUMNS = {
    "route_stops": 3,
    "web_responses": 3,
    "wine_harvests": 0,
    "wine_purchases": 0,
}
HOT_KEY_VALUES = {
    "campaigns": {"country": "GB"},
    "castings": {"movie_id": 7, "actor_id": 1},
    "countries": {"continent": "Europe"},
    "events": {"user_id": 1},
    "goals": {"game_id": 3},
    "movies": {"yr": 1980},
    "route_stops": {"stop_id": 149},
    "web_responses": {"url": "https://quotes.example/stocks/VELM.XA"},
    "wine_harvests": {"np": 4},
    "wine_purchases": {"nv": 45},
}
TABLES_WITH_DUPLICATES = (
    "campaigns",
    "castings",
    "events",
    "goals",
    "route_stops",
    "wine_harvests",
    "wine_purchases",
)


def write_messy_copy(source_dir: str, target_dir: Path) -> None:
    """Copy all tables in random row order, injecting hot keys, duplicate rows and nulls in every nullable column."""
    for name in SCHEMAS:
        table, rng = pq.read_table(f"{source_dir}/{name}.parquet"), random.Random(name)
        records = list(
            {tuple(record.values()): record for record in table.to_pylist()}.values()
        )
        for record in records:
            record |= {
                column: value
                for column, value in HOT_KEY_VALUES.get(name, {}).items()
                if rng.random() < 1 / 3
            }
            nullable_columns = table.column_names[REQUIRED_COLUMNS.get(name, 1) :]
            record |= {
                column: None for column in nullable_columns if rng.random() < 0.04
            }
        if name in TABLES_WITH_DUPLICATES:
            records += rng.choices(records, k=len(records) // 10)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), target_dir / f"{name}.parquet"
        )


def write_tables(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write the named input tables to ``data_dir`` as Parquet. Rows are tuples or dicts of the non-null columns."""
    for name, records in tables.items():
        pq.write_table(build_arrow_table(name, records), data_dir / f"{name}.parquet")
    return str(data_dir)


def build_arrow_table(name: str, records: Iterable[Sequence | Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that tolerates floating-point rounding errors."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result),
        key=lambda row: [f"{v:.6g}" if isinstance(v, float) else repr(v) for v in row],
    )


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats to nine significant digits."""
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[:20],
        expected_rows[:20],
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected_table = connection.sql(sql).to_arrow_table()
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert_rows(actual_table, expected_table)


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by unregistering all shuffle outputs and removing all cached blocks."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _is_close(a, b) -> bool:
    return a == b or (
        isinstance(a, float)
        and b is not None
        and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    )
