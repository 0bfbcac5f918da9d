"""Order-dependent operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from tablewright.operators.joins import measured_join
from tablewright.sources.scratch import checkpoint

SortKeys = Sequence[Column | str]

# Consecutive rows are compared within blocks of this size, regardless of how many rows a key has.
BLOCK_ROWS = 10_000


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def matching_first(condition: Column) -> Column:
    """Return a sort key that puts rows matching ``condition`` first. Null is treated as false."""
    return ~matching_last(condition)


def matching_last(condition: Column) -> Column:
    """Return a sort key that puts rows matching ``condition`` last. Null is treated as false."""
    return condition.eqNullSafe(True)


def add_row_number(
    df: DataFrame, order_by: SortKeys, by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group, sorted by ``order_by``. Null is a valid group key.

    A ``row_number`` window would send a whole group to one task. Here the table is range-partitioned, so a large
    group spans many partitions. The row number is the position within the partition plus the rows in earlier ones.
    """
    numbered = _add_global_row_number(df, [*by, *order_by], name)
    if not by:
        return numbered
    keyed = numbered.withColumn("_group", struct(*by))
    group_starts = keyed.groupBy("_group").agg(F.min(name).alias("_start"))
    position = col(name) - col("_start") + 1
    return measured_join(keyed, group_starts, ["_group"]).select(
        *df.columns, position.alias(name)
    )


def _add_global_row_number(df: DataFrame, order_by: SortKeys, name: str) -> DataFrame:
    # The source partition ID breaks ties, so even duplicate rows can be split across range partitions.
    # Every action resamples the range bounds, so checkpoint to keep them stable between counting and numbering.
    partitioned = checkpoint(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    # Only one row per partition is collected to the driver.
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    start_positions = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = {
        index: position - first_id
        for (index, first_id, _), position in zip(partition_stats, start_positions)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return partitioned.select(
        *df.columns, expr(f"_row + array({offsets_sql})[_range]").alias(name)
    )


def get_top_k_rows(df: DataFrame, order_by: SortKeys, k: int) -> DataFrame:
    """Return the first ``k`` sorted rows with a leading ``position`` column. Each task emits at most ``k`` rows."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def merge_sorted(tables: Sequence[DataFrame], order_by: SortKeys) -> DataFrame:
    """Union the tables, keeping duplicates, and prepend each row's ``position`` in the overall sort order."""
    merged = reduce(DataFrame.unionByName, tables)
    return add_row_number(merged, order_by).select("position", *merged.columns)


def drop_consecutive_duplicates(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortKeys,
    column: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep each key's first row and every row whose ``column`` differs from the previous row (null-safe).

    The sorted table is split into blocks to bound the window partition size. Each block also gets a copy of the
    preceding row, so ``lag`` works across block boundaries.
    """
    numbered = add_row_number(df, [*by, *order_by], name="_position")
    block_id = expr(f"_position DIV {block_rows}")
    next_row_block_id = expr(f"(_position + 1) DIV {block_rows}")
    key_and_value = struct(*by, column)
    return (
        numbered.withColumn("_block", explode(sequence(block_id, next_row_block_id)))
        .withColumn(
            "_previous",
            lag(key_and_value).over(Window.partitionBy("_block").orderBy("_position")),
        )
        .filter(
            (col("_block") == block_id) & ~key_and_value.eqNullSafe(col("_previous"))
        )
        .select(*df.columns)
    )


def occurs_in_first_rows(
    df: DataFrame, by: Sequence[str], order_by: SortKeys, condition: Column, n: int
) -> DataFrame:
    """Return whether any of each key's first ``n`` rows match ``condition`` (``occurs``), and its total ``n_rows``.

    Spark also applies the rank limit before the shuffle, so a hot key sends at most ``n`` rows from each task.
    """
    ranked = df.withColumn(
        "_rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    top_rows = ranked.filter(col("_rank") <= n).select(
        *by, condition.alias("_hit"), lit(0).alias("_counted")
    )
    all_rows = df.select(*by, lit(False).alias("_hit"), lit(1).alias("_counted"))
    aggregates = [bool_or("_hit").alias("occurs"), F.sum("_counted").alias("n_rows")]
    return top_rows.unionByName(all_rows).groupBy(*by).agg(*aggregates)
