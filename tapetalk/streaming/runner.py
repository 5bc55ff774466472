"""Streaming query runner and two exactly-once sinks: Parquet and ``foreachBatch``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapetalk.session import is_local, with_defaults
from tapetalk.stores.batches import BatchId

log = logging.getLogger(__name__)

BATCH_INTERVAL = "spark.tapetalk.batchInterval"
_DEFAULT_BATCH_INTERVAL = "30 seconds"

_POLL_SECONDS = 0.05

_STREAMING = "spark.sql.streaming"
_CLASSES = "org.apache.spark.sql.execution.streaming"

# Keep state on executor disks rather than on the heap, and checkpoint only the changelog.
LARGE_STATE_SETTINGS = {
    f"{_STREAMING}.stateStore.providerClass": f"{_CLASSES}.state.RocksDBStateStoreProvider",
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, query startup and commit overhead exceed the cost of processing a small batch.
_LOCAL_CHECKPOINT_SETTINGS = {
    # The default manager spawns several processes for every file that it renames on a local disk.
    f"{_STREAMING}.checkpointFileManagerClass": (
        f"{_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop's local file system already keeps a checksum of every file.
    f"{_STREAMING}.checkpoint.fileChecksum.enabled": "false",
    # An isolated query would recompile its code and launch new Python workers on every start.
    "spark.sql.artifact.isolation.enabled": "false",
}


def _get_default_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default query settings, which apply unless the session overrides them."""
    # Merge session windows before the shuffle so that a hot key does not overload one task.
    defaults = {f"{_STREAMING}.sessionWindow.merge.sessions.in.local.partition": "true"}
    if not is_local(spark):
        return defaults | LARGE_STATE_SETTINGS
    cores = spark.sparkContext.defaultParallelism
    return (
        defaults
        | _LOCAL_CHECKPOINT_SETTINGS
        | {"spark.sql.shuffle.partitions": str(cores)}
    )


def to_parquet(
    df: DataFrame, path: str, checkpoint: str, partition_cols: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a writer that appends a stream to Parquet. The sink's commit log hides partially written batches."""
    writer = df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint
    )
    return writer.partitionBy(*partition_cols) if partition_cols else writer


def for_each_batch(
    df: DataFrame, write_fn: Callable[[DataFrame, BatchId], None], checkpoint: str
) -> DataStreamWriter:
    """Build a writer that calls ``write_fn`` with each micro-batch and an ID that is stable across replays.

    The batch ID includes the query ID, so batches from a new checkpoint are never mistaken for replays.
    """

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_fn(batch_df, BatchId(query_id, batch_number))
        log.info("Batch %d of %s is stored.", batch_number, checkpoint)

    return df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )


def run(
    spark: SparkSession, *writers: DataStreamWriter, follow: bool = False
) -> list[StreamingQuery]:
    """Run queries concurrently until all available data is processed, or indefinitely if ``follow`` is set.

    The first failure stops all queries and is raised. Returns the stopped queries so that callers
    can inspect their progress reports.
    """
    interval = spark.conf.get(BATCH_INTERVAL, _DEFAULT_BATCH_INTERVAL)
    trigger = {"processingTime": interval} if follow else {"availableNow": True}
    queries: list[StreamingQuery] = []
    try:
        with with_defaults(spark, _get_default_settings(spark)):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
    return queries
