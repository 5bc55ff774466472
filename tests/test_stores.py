"""Tests for atomic, idempotent batch writes to relational and versioned tables."""

from __future__ import annotations

from datetime import date
from math import inf, nan
from uuid import uuid4

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tapetalk.stores import scratch
from tapetalk.stores.batches import BatchId
from tapetalk.stores.relational import Database
from tapetalk.stores.versioned import VersionedTable, find_unused_folders
from tests.builders import frame
from tests.compare import assert_rows

QUOTE_SCHEMA = "ticker string, current_price double, change double, change_percent double, date date"
QUOTE = ("AAPL", 1.5, 0.0, 0.0, date(2024, 10, 1))
COUNTS_SCHEMA = "day string, total bigint"


@pytest.fixture
def database(spark):
    return Database.embedded(spark, uuid4().hex)


def test_credentials_are_read_from_environment_and_hidden_from_repr(monkeypatch):
    # Dummy password for testing only.
    monkeypatch.setenv("TAPETALK_DB_PASSWORD", "sesame")
    database = Database.at("jdbc:postgresql://host/db?password=sesame")
    assert database.properties["password"] == "sesame" and "sesame" not in repr(
        database
    )


def make_counts_table(spark, path, combine=None) -> VersionedTable:
    return VersionedTable(spark, str(path), COUNTS_SCHEMA, col("day"), combine)


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("total").alias("total"))


def test_append_writes_only_changed_keys_and_skips_replayed_batch(spark, tmp_path):
    table = make_counts_table(spark, tmp_path, add_up)
    table.append(frame(spark, COUNTS_SCHEMA, [("mon", 1), ("tue", 2)]), BatchId("a", 0))
    initial_files = set(table.read().inputFiles())
    for _ in range(2):
        changes = frame(spark, COUNTS_SCHEMA, [("tue", 2), ("tue", 3), ("wed", 1)])
        make_counts_table(spark, tmp_path, add_up).append(changes, BatchId("a", 1))

    assert_rows(table.read(), [("mon", 1), ("tue", 7), ("wed", 1)])
    assert_rows(
        spark.read.parquet(*set(table.read().inputFiles()) - initial_files),
        [("tue", 5), ("wed", 1)],
    )
    assert find_unused_folders(spark, str(tmp_path)) == []


def test_compaction_skips_large_folder_and_reports_replaced_folders_as_unused(
    spark, tmp_path
):
    table = make_counts_table(spark, tmp_path / "rows")
    table.append(frame(spark, COUNTS_SCHEMA, [("mon", n) for n in range(20_000)]))
    large_batch_files = set(table.read().inputFiles())
    for _ in range(3):
        table.append(frame(spark, COUNTS_SCHEMA, [("mon", 0)]), most_folders=3)

    current_files = table.read().inputFiles()
    unused_folders = find_unused_folders(spark, str(tmp_path))
    assert large_batch_files < set(current_files) and table.read().count() == 20_003
    assert len(unused_folders) == 2 and not any(
        folder in file for folder in unused_folders for file in current_files
    )


def test_repeated_appends_trigger_compaction(spark, tmp_path):
    for n in range(7):
        make_counts_table(spark, tmp_path).append(
            frame(spark, COUNTS_SCHEMA, [("mon", n)]), most_folders=3
        )
    result = make_counts_table(spark, tmp_path).read()
    assert_rows(result, [("mon", n) for n in range(7)])
    assert len({file.rpartition("/")[0] for file in result.inputFiles()}) == 1


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    rows = frame(spark, COUNTS_SCHEMA, [("mon", 1)])
    table.append(rows)
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(
            table.read().filter(raise_error("lost").cast("boolean")), BatchId("a", 0)
        )
    assert_rows(table.read(), [("mon", 1)])
    assert not table.has(BatchId("a", 0))


def test_intermediate_results_are_written_to_shared_folder(spark):
    [file] = scratch.stored(spark.range(1, numPartitions=1)).inputFiles()
    assert scratch.shared_folder(spark).removeprefix("file:") in file


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(spark)
