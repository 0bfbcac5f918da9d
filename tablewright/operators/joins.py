"""Equi-joins that keep partitions balanced when the join keys are skewed.

Spark's adaptive skew handling only applies when both sides of a join come directly from a shuffle, which excludes
the common case of joining to an aggregate. These joins salt hot keys explicitly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tablewright.functions.expressions import unique_column_name
from tablewright.operators.sizing import (
    broadcast_limit,
    coalesce_for_sketches,
    is_broadcastable,
    measure_size_bytes,
)
from tablewright.sources.scratch import checkpoint

SALT_COLUMN = "_salt"

# Minimum fraction of rows for a key to count as hot, which caps the number of salted keys at 1,000.
MIN_HOT_KEY_FRACTION = 0.001

JOIN_TYPES = ("inner", "left", "right", "left_semi", "left_anti")


@dataclass(frozen=True)
class Salting:
    """A predicate matching a table's hot keys, and the number of salt buckets per hot key."""

    is_hot: Column
    pieces: int

    @classmethod
    def measure(cls, rows: DataFrame, on: Sequence[str]) -> "Salting":
        """Detect keys that would fill over half a shuffle partition, using a single-pass sketch of bounded size."""
        if is_broadcastable(rows):
            return cls(lit(False), 1)
        n_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_hash = xxhash64(
            *(
                col(name).try_cast(rows.schema[name].dataType.simpleString())
                for name in on
            )
        )
        hot_keys = coalesce_for_sketches(rows.select(key_hash.alias("key"))).freqItems(
            ["key"], max(0.5 / n_buckets, MIN_HOT_KEY_FRACTION)
        )
        return cls(key_hash.isin(hot_keys.first()[0]), n_buckets)

    def scatter(self, rows: DataFrame, salt_column: str = SALT_COLUMN) -> DataFrame:
        """Assign rows with hot keys to salt buckets. The salt is deterministic, so task retries are safe."""
        bucket = pmod(xxhash64(spark_partition_id(), "*"), lit(self.pieces)).cast("int")
        return rows.withColumn(salt_column, when(self.is_hot, bucket).otherwise(0))

    def replicate(self, lookup: DataFrame, salt_column: str = SALT_COLUMN) -> DataFrame:
        """Replicate lookup rows with hot keys across all salt buckets."""
        max_bucket = when(self.is_hot, self.pieces - 1).otherwise(0)
        return lookup.withColumn(salt_column, explode(sequence(lit(0), max_bucket)))


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` of any size that has few rows per key.

    Equivalent to ``rows.join(lookup, on, how)``. Hot keys are salted unless one side is broadcastable. Detecting them
    takes a pass over ``rows``; if that is expensive to compute, pass the source table of its join keys as
    ``keys_from``. A right join reads ``rows`` three times, so it checkpoints them instead.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    on = list(on)
    if is_broadcastable(rows) or (how != "right" and is_broadcastable(lookup)):
        return rows.join(lookup, on, how)
    if how == "right":
        rows = checkpoint(rows)
        unmatched = lookup.join(rows.select(*on).distinct(), on, "left_anti")
        return skew_join(rows, lookup, on).unionByName(
            unmatched, allowMissingColumns=True
        )
    salting = Salting.measure(rows if keys_from is None else keys_from, on)
    salt_column = unique_column_name(rows.join(lookup, on), SALT_COLUMN)
    return (
        salting.scatter(rows, salt_column)
        .join(salting.replicate(lookup, salt_column), [*on, salt_column], how)
        .drop(salt_column)
    )


def measured_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup that is usually much smaller than its source, such as group totals.

    The lookup is materialized and measured first. If it fits the session's broadcast threshold, it is broadcast to
    avoid shuffling ``rows``; otherwise this falls back to :func:`skew_join`. If either side already comes from a small
    source, Spark chooses the join strategy.
    """
    if how == "right" or is_broadcastable(rows) or is_broadcastable(lookup):
        return skew_join(rows, lookup, on, how)
    lookup = checkpoint(lookup)
    can_broadcast = measure_size_bytes(lookup) <= broadcast_limit(rows.sparkSession)
    return (
        rows.join(broadcast(lookup), list(on), how)
        if can_broadcast
        else skew_join(rows, lookup, on, how)
    )
