"""A streaming sink that upserts into a plain Parquet table with one row per key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from tablewright.sources.files import list_entry_names
from tablewright.sources.tables import values_table


@dataclass(frozen=True)
class KeyedTable:
    """A table hash-partitioned on ``key`` into ``buckets`` partitions. ``merge`` reduces rows to one per key.

    Each batch rewrites only the affected buckets, in two steps: stage the merged rows under the batch ID, then
    overwrite the target partitions. Replays are idempotent, even after a failure during or between the steps: a fully
    staged batch only repeats the overwrite. Staging replaces the previous batch, so old versions do not accumulate.
    """

    path: str
    schema: str
    key: str
    merge: Callable[[DataFrame], DataFrame]
    buckets: int

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table."""
        spark = batch_df.sparkSession
        if self._staged_batch(spark) < batch_id:
            self._stage(batch_df, batch_id)
        if self._staged_batch(spark) == batch_id:
            staged_df = spark.read.schema(f"{self.schema}, bucket int").parquet(
                f"{self.path}/_staged/batch={batch_id}"
            )
            staged_df.write.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, "overwrite", "bucket"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the stored rows, as any Parquet reader would see them between batches."""
        return self._by_bucket(spark).drop("bucket")

    def _by_bucket(self, spark: SparkSession) -> DataFrame:
        schema = f"{self.schema}, bucket int"
        has_partitions = any(
            name.startswith("bucket=") for name in list_entry_names(spark, self.path)
        )
        return (
            spark.read.schema(schema).parquet(self.path)
            if has_partitions
            else values_table(spark, [], schema)
        )

    def _stage(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket = pmod(xxhash64(self.key), lit(self.buckets)).cast("int")
        batch_df.persist()
        try:
            if affected_buckets := batch_df.agg(collect_set(bucket)).first()[0]:
                existing_df = (
                    self._by_bucket(batch_df.sparkSession)
                    .filter(col("bucket").isin(affected_buckets))
                    .drop("bucket")
                )
                merged_df = self.merge(batch_df.unionByName(existing_df)).withColumns(
                    {"batch": lit(batch_id), "bucket": bucket}
                )
                writer = merged_df.hint("rebalance", "bucket").write.option(
                    "partitionOverwriteMode", "static"
                )
                writer.parquet(f"{self.path}/_staged", "overwrite", ["batch", "bucket"])
        finally:
            batch_df.unpersist()

    def _staged_batch(self, spark: SparkSession) -> int:
        """Return the ID of the fully staged batch, or -1 if there is none."""
        names = list_entry_names(spark, f"{self.path}/_staged")
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
        return batch_ids[0] if batch_ids and "_SUCCESS" in names else -1
