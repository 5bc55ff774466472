"""Test consumers across restarts, crashes and failures. All messages are synthetic."""

from __future__ import annotations

import time
from math import nan
from uuid import uuid4

import pytest
from tapetalk.plans import delivery, delivery_sql
from tapetalk.schemas import MESSAGES
from tapetalk.sources.topics import FolderTopic
from tapetalk.stores.relational import Database
from tests.builders import Feed
from tests.compare import assert_matches_sql, collect_rows


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "topic", MESSAGES)


@pytest.fixture
def topic(feed):
    return FolderTopic(str(feed.folder))


@pytest.fixture
def database(spark):
    return Database.embedded(spark, uuid4().hex)


def test_sentiment_table_and_lake_contain_all_messages(spark, awkward_folder, duck):
    stored_df = delivery.sentiment_to_table_and_lake(spark, awkward_folder)
    assert_matches_sql(
        stored_df.drop("row_id"),
        duck(awkward_folder),
        delivery_sql.STORED_SENTIMENT_RECORDS,
    )
    for store in ("table", "lake"):
        ids = [
            row_id
            for (row_id,) in collect_rows(
                stored_df.filter(stored_df.store == store), "row_id"
            )
        ]
        assert len(set(ids) - {None}) == (len(ids) if store == "table" else 0)


def test_compaction_reports_row_and_file_counts_per_month(spark, awkward_folder, duck):
    report_df = delivery.quote_lake_compaction(spark, awkward_folder)
    file_count_cols = ("files_before", "files_after")
    assert_matches_sql(
        report_df.drop(*file_count_cols),
        duck(awkward_folder),
        delivery_sql.COMPACTED_ROW_COUNTS,
    )
    assert all(
        before >= after >= 1
        for before, after in collect_rows(report_df, *file_count_cols)
    )
