"""Helpers for reading a directory as a file stream and running streaming queries over it."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablewright.sources.files import CSV_OPTIONS, read_delimited_records

# RocksDB stores state on disk, so state size can exceed executor memory.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

FORMAT_OPTIONS = {"parquet": {}, "csv": {**CSV_OPTIONS, "multiLine": True}}


@dataclass(frozen=True)
class Feed:
    """Configuration for a job that streams files from ``input_path`` and keeps tables and checkpoints in ``output_path``.

    Without ``poll_seconds``, a run processes the files available at startup and then stops.
    ``state_partitions`` overrides the session's shuffle partition count and cannot change after the first run.
    ``table_buckets`` is the bucket count for keyed tables and must also stay the same across runs.
    """

    input_path: str
    output_path: str
    files_per_batch: int = 1_000
    file_format: str = "parquet"
    poll_seconds: int | None = None
    state_partitions: int | None = None
    table_buckets: int = 16

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the input files as a streaming DataFrame with the given schema."""
        reader = spark.readStream.options(
            **FORMAT_OPTIONS[self.file_format], maxFilesPerTrigger=self.files_per_batch
        )
        if self.file_format == "csv":
            return read_delimited_records(
                reader, self.input_path, StructType.fromDDL(schema)
            )
        return reader.load(self.input_path, self.file_format, schema)

    def table_path(self, table: str) -> str:
        """Return the output directory for ``table``."""
        return f"{self.output_path}/{table}"

    def append(
        self, spark: SparkSession, streams: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Append each stream to its named Parquet table with exactly-once semantics and return the tables."""
        paths = {table: self.table_path(table) for table in streams}
        sinks = {
            table: streams[table]
            .writeStream.format("parquet")
            .option("path", paths[table])
            for table in streams
        }
        self.run(spark, sinks)
        return {
            table: spark.read.schema(stream.schema).parquet(paths[table])
            for table, stream in streams.items()
        }

    def run(self, spark: SparkSession, writers: Mapping[str, DataStreamWriter]) -> None:
        """Run one streaming query per table until all terminate or one fails.

        Each query has its own checkpoint, so every table resumes from its own last batch after a restart.
        """
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        queries = []
        try:
            with _temporary_spark_conf(spark, self._state_settings(spark)):
                for table, writer in writers.items():
                    checkpoint_path = f"{self.output_path}/_checkpoints/{table}"
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()

    def _state_settings(self, spark: SparkSession) -> dict[str, str]:
        settings = (
            {}
            if spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
            else dict(ROCKSDB_STATE_STORE_SETTINGS)
        )
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the stream by ``keys`` with no state expiry, treating null as a regular key value.

    Spark's streaming deduplication shuffles every row, so duplicates are first dropped map-side. A hot key is
    then shuffled once per Arrow batch instead of once per row.
    """
    keys = list(keys)
    return stream.mapInArrow(
        partial(_deduplicate_within_batches, keys), stream.schema
    ).dropDuplicates(keys)


def _deduplicate_within_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the first row per key within each Arrow batch.

    Only one batch is held at a time, because each running query has its own Python workers and their memory adds up.
    """
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_row", pa.array(np.arange(len(batch)))
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(first_indices["_row_min"].combine_chunks())


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the previous values on exit.

    A streaming query copies the session configuration at startup, so the overrides are only needed while it starts.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
