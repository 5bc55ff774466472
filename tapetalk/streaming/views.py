"""Base classes and helpers for streaming materialized views."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapetalk.stores.batches import BatchId
from tapetalk.stores.versioned import VersionedTable
from tapetalk.streaming.runner import for_each_batch, run


class LiveView(ABC):
    """A materialized view maintained by streaming queries, with data and checkpoints under ``path``."""

    SCHEMA: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.checkpoint = f"{path}/checkpoint"

    @abstractmethod
    def writers(self, *inputs: DataFrame) -> list[DataStreamWriter]:
        """Return the unstarted stream writers that populate the view from its input streams and tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""

    def update(self, *inputs: DataFrame, follow: bool = False) -> list[StreamingQuery]:
        """Process data that arrived since the last update. If ``follow`` is set, keep the queries running."""
        return run(self.spark, *self.writers(*inputs), follow=follow)


def append_stateful(
    table: VersionedTable, batch_df: DataFrame, batch_id: BatchId
) -> None:
    """Append a micro-batch idempotently. A replayed batch must still execute so the query's state advances."""
    if table.has(batch_id):
        batch_df.write.format("noop").mode("append").save()
    else:
        table.append(batch_df, batch_id)


class MergedView(LiveView):
    """A view with one row per key, into which every micro-batch is merged exactly once.

    Each batch writes one row per changed key without reading existing data.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = VersionedTable(
            spark, f"{path}/rows", self.SCHEMA, combine=self.combine
        )

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce any subset of the stored and new rows to one row per key."""

    def merge(self, changes: DataFrame, batch_id: BatchId) -> None:
        append_stateful(self.table, changes, batch_id)

    def _merging(self, changes: DataFrame) -> DataStreamWriter:
        return for_each_batch(changes, self.merge, self.checkpoint)

    def read(self) -> DataFrame:
        return self.table.read()
