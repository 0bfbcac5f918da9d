"""Input size estimation for partitioning, batching and broadcast decisions."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id, struct, to_json

# Minimum compressed input size that justifies a separate task.
MIN_BYTES_PER_TASK = 256 * 2**10

# By default, Spark sizes file splits within this range, aiming for one split per core.
MIN_SPLIT_BYTES = 4 * 2**20
MAX_SPLIT_BYTES = 128 * 2**20

# Cap the number of partial sketches, because a single task merges them.
MAX_SKETCHES = 4_096


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the files and materialized results that ``df`` reads, without running a job."""
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(plan_leaves.apply(index).stats().sizeInBytes())
        for index in range(plan_leaves.size())
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Return the total size of the rows serialized as JSON. Requires a full scan."""
    renamed = df.toDF(*map(str, range(len(df.columns))))
    return renamed.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative where broadcasting is switched off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated input size of ``df`` is within the session's broadcast threshold."""
    return estimate_input_bytes(df) <= broadcast_limit(df.sparkSession)


def spread(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work, but only if the scan would leave most cores idle.

    This applies to inputs with only a few small files or Parquet row groups, never to large tables.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    if input_bytes > cores * MAX_SPLIT_BYTES:
        return df
    target_tasks = min(cores, math.ceil(input_bytes / MIN_BYTES_PER_TASK))
    files = df.inputFiles()
    scan_tasks = max(len(files), 1)
    if 2 * scan_tasks <= target_tasks and input_bytes > cores * MIN_SPLIT_BYTES:
        scan_tasks = (
            _count_non_empty_splits(df.sparkSession, files)
            if files and files[0].endswith(".parquet")
            else target_tasks
        )
    return df.repartition(target_tasks) if 2 * scan_tasks <= target_tasks else df


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce to at most ``MAX_SKETCHES`` partitions without a shuffle, so that one sketch covers many files."""
    return df.coalesce(MAX_SKETCHES)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's Arrow batches until each reaches ``min_bytes``. The last batch may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _count_non_empty_splits(spark: SparkSession, parquet_files: list[str]) -> int:
    """Count the input splits that contain rows. No data columns are selected, so only Parquet footers are read."""
    return (
        spark.read.parquet(*parquet_files)
        .select(spark_partition_id())
        .distinct()
        .count()
    )
