"""Deterministic dataset splits based on row ids, independent of row order, file layout and cluster size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tablewright.operators.ordering import add_row_number


def deterministic_uniform(id_column: str, seed: int) -> Column:
    """Hash the id and seed to a uniform pseudorandom value in ``[0, 1)``."""
    return shiftrightunsigned(xxhash64(lit(seed), id_column), 11) / 2.0**53


def held_out(id_column: str, fraction: float, seed: int) -> Column:
    """Flag about ``fraction`` of the ids for the holdout set. Rows with the same id are always in the same split."""
    return deterministic_uniform(id_column, seed) < fraction


def assign_stratified_folds(
    df: DataFrame, id_column: str, label_column: str, n_folds: int, seed: int
) -> DataFrame:
    """Assign a 1-based ``fold`` round-robin in pseudorandom order. Within a class, fold sizes differ by at most one."""
    numbered_df = add_row_number(
        df,
        [deterministic_uniform(id_column, seed), id_column],
        by=[label_column],
        name="fold",
    )
    return numbered_df.withColumn("fold", ((col("fold") - 1) % n_folds + 1).cast("int"))
