"""Shared helpers for streaming jobs: reading an input directory and writing micro-batches to a stored table.

Spark's checkpoint tracks which files were read and retries an interrupted batch. Every job's batch handler is
idempotent, so no row is lost or double-counted after a restart.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casetally.session import default_settings, is_local, get_file_listing_config
from casetally.sources.tables import SCHEMAS
from casetally.storage.stored_table import StoredTable

# By default, Spark silently skips files modified more than a week before the newest file it has seen,
# and moving or copying a file often preserves its modification time.
FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": True}


def _get_state_store_config(spark: SparkSession) -> dict[str, str | int | bool]:
    """Return the state store config. Reports arrive weeks late and must not be dropped, so no watermark evicts state.

    State is therefore kept on disk in RocksDB, with changelog checkpointing to upload only each batch's changes.
    """
    prefix = "spark.sql.streaming.stateStore"
    config = {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": True,
        f"{prefix}.rocksdb.trackTotalNumberOfRows": False,
    }
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 would overload a single machine.
        config["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
        # Hadoop already writes checksum files on the local file system.
        config["spark.sql.streaming.checkpoint.fileChecksum.enabled"] = False
    return config


def read_table_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream a table from the Parquet files that land in ``folder`` or its subdirectories."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(folder)
    )


def each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output: str,
    mode: str = "update",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch and checkpoints under ``output``."""
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))


@dataclass(frozen=True)
class StreamJob:
    """A stored table and the streaming writers that update it."""

    table: StoredTable
    writers: tuple[DataStreamWriter, ...]

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the queries with any Spark trigger, such as ``processingTime="10 minutes"``."""
        with default_settings(
            self.table.spark, _get_state_store_config(self.table.spark)
        ):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop the queries, and return the table."""
        with default_settings(
            self.table.spark, get_file_listing_config(self.table.spark)
        ):
            queries = self.start(availableNow=True)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()
        return self.table.read()


def create_upsert_job(
    updates_df: DataFrame,
    keys: Sequence[str],
    shard: Column | None,
    output: str,
    delete: Column | None = None,
) -> StreamJob:
    """Create a job that upserts the changed rows of a streaming aggregation into ``<output>/table``."""
    table = StoredTable(
        updates_df.sparkSession,
        f"{output}/table",
        updates_df.schema.toNullable().toDDL(),
        shard,
    )
    return StreamJob(
        table,
        (
            each_batch(
                updates_df, lambda batch_df: table.merge(batch_df, keys, delete), output
            ),
        ),
    )
