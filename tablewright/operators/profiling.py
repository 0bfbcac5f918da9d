"""Data profiling: the summary statistics behind common exploratory plots.

Each operator profiles all requested columns in a single scan and shuffles only partial aggregates. Binning requires
an additional scan to find the minimum and maximum values.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
)

from tablewright.functions.expressions import quoted, string_literal
from tablewright.functions.numbers import equal_width_bin
from tablewright.operators.ordering import add_row_number
from tablewright.operators.sizing import coalesce_for_sketches

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def profile_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row count, non-null count, mean, sample standard deviation, minimum and maximum."""

    def build_metrics(value: Column) -> Mapping[str, Column]:
        return {
            "n_rows": count("*"),
            "n_values": count(value),
            "mean_value": avg(value),
            "stddev_value": stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return _aggregate_per_column(df, columns, build_metrics)


def count_violations(
    df: DataFrame,
    columns: Sequence[str],
    is_invalid: Callable[[Column], Column],
    by: Sequence[str],
) -> DataFrame:
    """Return ``n_rows``, ``n_invalid`` and ``n_null`` for each group and column."""

    def build_metrics(value: Column) -> Mapping[str, Column]:
        return {
            "n_rows": count("*"),
            "n_invalid": count_if(is_invalid(value)),
            "n_null": count_if(value.isNull()),
        }

    return _aggregate_per_column(df, columns, build_metrics, by)


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Return one row per group, column and percentile, using mergeable sketches. All-null columns produce no rows."""
    probabilities = lit([percentile / 100 for percentile in percentiles])

    def build_metrics(value: Column) -> Mapping[str, Column]:
        return {
            "n_values": count(value),
            "quantiles": percentile_approx(value, probabilities, QUANTILE_ACCURACY),
        }

    summaries = _aggregate_per_column(
        coalesce_for_sketches(df), columns, build_metrics, by
    )
    exploded = summaries.select(
        "*", posexplode("quantiles").alias("at", "quantile_value")
    )
    percentile = lit(list(percentiles))[col("at")].alias("pct")
    return exploded.select(*by, "column_name", percentile, "n_values", "quantile_value")


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[Column], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot to one row per column. This avoids exploding the input rows."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            *(value.alias(key) for key, value in build_metrics(df[name]).items()),
        )
        for name in columns
    ]
    return (
        df.groupBy(*by)
        .agg(array(*summaries).alias("_summaries"))
        .select(*by, inline("_summaries"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's full frequency table, including nulls. ``position`` ranks values by descending count."""
    unpivoted = df.unpivot([], list(columns), "column_name", "field_value")
    counts = unpivoted.groupBy("column_name", "field_value").agg(count("*").alias("n"))
    return add_row_number(
        counts, [desc("n"), asc_nulls_last("field_value")], by=["column_name"]
    )


def get_value_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Return each column's ``(minimum, maximum)``. Both are None if the column has no non-null values."""
    min_max_row = df.selectExpr(
        *(f"array(min({name}), max({name}))" for name in map(quoted, columns))
    ).first()
    return {name: tuple(bounds) for name, bounds in zip(columns, min_max_row)}


def histogram(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Count values in ``bins`` equal-width bins per column, including empty bins. All-null columns produce no rows."""
    ranges = get_value_ranges(df, columns)
    bin_indices = array(
        *(equal_width_bin(df[name], *ranges[name], bins) for name in columns)
    )
    counts = (
        df.select(posexplode(bin_indices).alias("at", "bin"))
        .dropna()
        .groupBy("at", "bin")
        .count()
    )
    all_bins = (
        counts.groupBy("at")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    )
    low, high = (
        lit([float(ranges[name][bound] or 0) for name in columns])[col("at")]
        for bound in (0, 1)
    )
    return all_bins.select(
        _lookup_name_by_index(columns, "at").alias("column_name"),
        "bin",
        ((bins * low + col("bin") * (high - low)) / bins).alias("lower_edge"),
        coalesce(try_element_at("counts", "bin"), lit(0)).alias("n"),
    )


def pairwise_histogram(
    df: DataFrame, columns: Sequence[str], label: str, bins: int
) -> DataFrame:
    """Compute a 2D histogram for every pair of columns, grouped by ``label``. Empty cells are omitted."""
    ranges = get_value_ranges(df, columns)
    pairs = list(combinations(columns, 2))
    binned = df.select(
        label,
        *(
            equal_width_bin(df[name], *ranges[name], bins).alias(name)
            for name in columns
        ),
    )
    cell_indices_sql = ", ".join(
        f"{quoted(x)} * {bins} + {quoted(y)}" for x, y in pairs
    )
    counts = (
        binned.select(
            label, expr(f"posexplode(array({cell_indices_sql})) AS (_pair, _cell)")
        )
        .filter(col("_cell").isNotNull())
        .groupBy(label, "_pair", "_cell")
        .agg(count("*").alias("n"))
    )
    return counts.select(
        _lookup_name_by_index([x for x, _ in pairs], "_pair").alias("feature_x"),
        _lookup_name_by_index([y for _, y in pairs], "_pair").alias("feature_y"),
        label,
        (col("_cell") / bins).cast("int").alias("bin_x"),
        (col("_cell") % bins).alias("bin_y"),
        "n",
    )


def _lookup_name_by_index(names: Sequence[str], index_column: str) -> Column:
    return expr(f"array({', '.join(map(string_literal, names))})[{index_column}]")
