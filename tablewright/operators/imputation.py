"""Mean imputation for invalid values. Means ignore nulls but include the invalid values themselves."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, struct, when

from tablewright.functions.expressions import quoted
from tablewright.operators.joins import measured_join

Test = Callable[[Column], Column]


def is_negative(value: Column) -> Column:
    """Flag negative values as invalid (the default predicate). Zero and null are not flagged."""
    return value < 0


def compute_column_means(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute the mean of each column in one scan. A column with no non-null values maps to ``None``.

    The columns are unpivoted first, since dozens of separate aggregates generate a method too large for the JVM to
    compile.
    """
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (place, value)"
    )
    means = dict(unpivoted.groupBy("place").avg("value").collect())
    return {name: means.get(i) for i, name in enumerate(columns)}


def impute_global_mean(
    df: DataFrame,
    columns: Sequence[str],
    fit_on: DataFrame,
    is_invalid: Test = is_negative,
) -> DataFrame:
    """Replace invalid values with the column mean from ``fit_on``, so rows of ``df`` do not affect each other."""
    means = compute_column_means(fit_on, columns)
    return df.withColumns(
        {name: _impute_column(name, lit(means[name]), is_invalid) for name in columns}
    )


def impute_group_mean(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    is_invalid: Test = is_negative,
) -> DataFrame:
    """Replace invalid values with the column mean of the row's group. Null is a valid grouping key."""
    keyed = df.withColumn("_group", struct(*by))
    means = df.groupBy(*by).agg(
        struct(*(avg(name).alias(name) for name in columns)).alias("_means")
    )
    joined = measured_join(
        keyed, means.select(struct(*by).alias("_group"), "_means"), ["_group"]
    )
    imputed = joined.withColumns(
        {
            name: _impute_column(name, col("_means")[name], is_invalid)
            for name in columns
        }
    )
    return imputed.select(*df.columns)


def _impute_column(name: str, mean: Column, is_invalid: Test) -> Column:
    value = col(name).cast("double")
    return when(is_invalid(value), mean).otherwise(value)
