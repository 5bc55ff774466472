"""Scratch directories, tables and replays for queries that run a job end to end."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tapetalk.session import is_local
from tapetalk.sources.replay import Replay, compute_time_boundaries
from tapetalk.sources.tables import Tables
from tapetalk.sources.topics import FolderTopic
from tapetalk.stores.relational import Database
from tapetalk.stores.scratch import new_scratch_path

DATABASE_URL = "spark.tapetalk.jdbc.url"
DATABASE_CLASS = "spark.tapetalk.jdbc.class"
REPLAY_DELIVERIES = "spark.tapetalk.replayDeliveries"


class Workspace:
    """A per-run scratch directory on shared storage, with access to the input tables."""

    def __init__(self, spark: SparkSession, folder: str, purpose: str):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self._root = new_scratch_path(spark, purpose)

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def topic(self, name: str = "topic") -> FolderTopic:
        return FolderTopic(self.path(name))

    def replay(
        self,
        df: DataFrame,
        time_col: str,
        boundaries: Sequence[date | datetime] | None = None,
        name: str = "topic",
    ) -> Replay:
        """Create a replay of ``df``, split at ``boundaries`` or into roughly equal batches by default."""
        if boundaries is None:
            boundaries = compute_time_boundaries(
                df, time_col, int(self.spark.conf.get(REPLAY_DELIVERIES, "2"))
            )
        return Replay(df, time_col, self.path(name), boundaries)

    def database(self) -> Database:
        """Return the configured database, falling back to an embedded one in local mode.

        An embedded database is visible only to its own process, so clusters must configure a JDBC URL.
        """
        url = self.spark.conf.get(DATABASE_URL, None)
        if url:
            return Database.at(url, self.spark.conf.get(DATABASE_CLASS, None))
        if not is_local(self.spark):
            raise RuntimeError(
                f"Set {DATABASE_URL} to a database that every executor can reach."
            )
        return Database.embedded(self.spark, "tapetalk")

    @staticmethod
    def table_name(prefix: str) -> str:
        return f"{prefix}_{uuid4().hex[:12]}"
