"""A Parquet table with atomic, idempotent batch commits.

Each batch is written to a new folder, followed by a small commit file listing the folders that make
up the table. Readers see the previous snapshot until that file exists, so interrupted batches are
never visible. Replayed batches are ignored.

Updates are appended and merged on read, so write cost scales with the size of the change. A
partition's small folders are periodically compacted into one.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapetalk.stores.batches import BatchId
from tapetalk.stores.files import Folder

_PREFIX = "partition"

Combine = Callable[[DataFrame], DataFrame]


class _CommitLog:
    """A table's sequentially numbered commit files."""

    def __init__(self, folder: Folder):
        self._folder, self.count = folder, 0

    @staticmethod
    def _name(version: int) -> str:
        return f"commits/{version:010d}.json"

    def _is_free(self, version: int) -> bool:
        return not self._folder.has(self._name(version))

    def latest(self) -> dict:
        """Return the latest snapshot, using exponential search to avoid listing every commit."""
        offset = 0
        while not self._is_free(self.count + offset):
            offset = 2 * offset + 1
        self.count += bisect_left(
            range(self.count, self.count + offset), True, key=self._is_free
        )
        if not self.count:
            return {"partitions": {}, "batches": {}}
        return json.loads(self._folder.read_text(self._name(self.count - 1)))

    def add(self, version: int, snapshot: dict) -> None:
        self._folder.create_text(self._name(version), json.dumps(snapshot))


class VersionedTable:
    """A versioned table at ``path``. Concurrent writers are not supported.

    ``partition`` gives each row a short, non-null partition value such as its month. Every commit
    lists these values, so there should be thousands at most. ``combine`` reduces rows to one per key
    and must return the same result whether or not its input is already partially aggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        combine: Combine | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._commits = _CommitLog(self._folder)
        self._empty = spark.createDataFrame([], schema).limit(0)
        self._partition = lit("all") if partition is None else partition.cast("string")
        self._combine = combine or (lambda df: df)

    def has(self, batch_id: BatchId | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id is not None and batch_id.number <= self._commits.latest()[
            "batches"
        ].get(batch_id.writer, -1)

    def is_empty(self) -> bool:
        return not self._commits.latest()["partitions"]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the given partitions."""
        manifest = self._commits.latest()["partitions"]
        selected_folders = [
            manifest.get(value, [])
            for value in (manifest if partitions is None else partitions)
        ]
        df = self._rows_in([name for names in selected_folders for name in names])
        return (
            self._combined(df)
            if any(len(names) > 1 for names in selected_folders)
            else df
        )

    def append(
        self, df: DataFrame, batch_id: BatchId | None = None, most_folders: int = 16
    ) -> None:
        """Append new or updated rows, compacting any partition with at least ``most_folders`` folders."""
        if not self.has(batch_id):
            fragmented = (
                names
                for names in self._commits.latest()["partitions"].values()
                if len(names) >= most_folders
            )
            to_compact = [
                name for names in fragmented for name in self._worth_gathering(names)
            ]
            self._commit(
                df.select(*self._empty.columns).union(self._rows_in(to_compact)),
                to_compact,
                batch_id,
            )

    def replace(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Overwrite the table with ``df``."""
        if not self.has(batch_id):
            self._commit(df, _get_data_folders(self._commits.latest()), batch_id)

    def _worth_gathering(self, folder_names: list[str]) -> list[str]:
        """Select the newest folders for compaction, stopping before one that is over twice their combined size."""
        sizes = [self._folder.size(name) for name in folder_names]
        start = max(len(folder_names) - 2, 0)
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return folder_names[start:]

    def _rows_in(self, folder_names: list[str]) -> DataFrame:
        paths = [f"{self._folder.path}/{name}" for name in folder_names]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._combine(df).select(*self._empty.columns)

    def _commit(
        self, df: DataFrame, replaced_folders: list[str], batch_id: BatchId | None
    ) -> None:
        snapshot = self._commits.latest()
        version = self._commits.count
        batch_dir = f"data/{version:010d}-{uuid4().hex[:8]}"
        output_df = self._combined(df).withColumn(_PREFIX, self._partition)
        output_df.write.partitionBy(_PREFIX).parquet(f"{self._folder.path}/{batch_dir}")

        partitions: dict[str, list[str]] = {}
        retained_folders = sorted(
            set(_get_data_folders(snapshot)) - set(replaced_folders)
        )
        for name in [
            *retained_folders,
            *(
                f"{batch_dir}/{partition}"
                for partition in self._folder.names(batch_dir)
            ),
        ]:
            partitions.setdefault(name.partition(f"/{_PREFIX}=")[2], []).append(name)
        batches = snapshot["batches"] | (
            {} if batch_id is None else {batch_id.writer: batch_id.number}
        )
        self._commits.add(version, {"partitions": partitions, "batches": batches})


def _get_data_folders(snapshot: dict) -> list[str]:
    return [name for names in snapshot["partitions"].values() for name in names]


def find_unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the unreferenced data folders of the table at ``path``, or of the tables directly under it.

    In-progress batches are excluded. Nothing is deleted here, since only the owner of a store knows
    when all readers have finished.
    """
    folder = Folder(spark, path)
    tables = [
        Folder(spark, f"{folder.path}/{name}")
        for name in folder.names()
        if folder.has(f"{name}/data")
    ]
    unused = []
    for table in [folder] if folder.has("data") else tables:
        commits = _CommitLog(table)
        referenced = set(_get_data_folders(commits.latest()))
        batch_dirs = (
            f"data/{name}"
            for name in table.names("data")
            if int(name.partition("-")[0]) < commits.count
        )
        data_folders = (
            f"{batch_dir}/{partition}"
            for batch_dir in batch_dirs
            for partition in table.names(batch_dir)
        )
        unused += [
            f"{table.path}/{name}" for name in data_folders if name not in referenced
        ]
    return unused
