"""Tests for watchlist and lexicon loading, topics and stream replay."""

from __future__ import annotations

from datetime import timedelta

import pytest
from tapetalk.schemas import MESSAGES
from tapetalk.sources.lexicon import load_lexicon
from tapetalk.sources.replay import Replay, compute_time_boundaries
from tapetalk.sources.topics import (
    KafkaTopic,
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tapetalk.sources.watchlist import load_watchlist
from tests.builders import NOON, frame, make_message
from tests.compare import assert_rows, collect_rows


def test_watchlist_preserves_file_order(spark, tmp_path):
    path = tmp_path / "stocks.json"
    path.write_text(
        '{\n "ZZ": "Old",\n "A.B": "Café & Co",\n "ZZ": "New"\n}', encoding="utf-8"
    )
    assert_rows(
        load_watchlist(spark, str(path)), [("ZZ", "New", 0), ("A.B", "Café & Co", 1)]
    )


@pytest.mark.parametrize(
    "text", [None, "", '{"A": "cut', '["A"]', '{"A": "B"} more', '{"A": "B"},"x":1']
)
def test_missing_or_malformed_watchlist_is_logged_and_loads_empty(
    spark, tmp_path, caplog, text
):
    path = tmp_path / "stocks.json"
    if text is not None:
        path.write_text(text)
    assert load_watchlist(spark, str(path)).isEmpty()
    assert str(path) in caplog.text


def test_loads_lexicon_from_tab_separated_word_list(spark, tmp_path):
    path = tmp_path / "words.txt"
    path.write_bytes(
        b'good\t1.0\t0.5\t[1, 1]\r\n":)\t2.0\r\n\r\nheading\tvalence\ngood\t1.9\n'
    )
    assert_rows(
        load_lexicon(spark, str(path)), [("good", "word", 1.9), ('":)', "word", 2.0)]
    )


def test_open_topic_selects_type_by_uri_scheme():
    assert open_topic("kafka://one:9092,two:9092/quotes") == KafkaTopic(
        "one:9092,two:9092", "quotes"
    )
    assert open_topic("s3a://bucket/quotes") == FolderTopic("s3a://bucket/quotes")
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://one:9092")


def test_kafka_writer_sets_acks_all_and_retries():
    options = KafkaTopic(
        "one:9092", "quotes", {"kafka.security.protocol": "SSL"}
    ).writer_options()
    assert (
        options.items()
        >= {
            "kafka.acks": "all",
            "kafka.retries": "5",
            "kafka.security.protocol": "SSL",
        }.items()
    )


def test_converts_kafka_records_to_messages_in_utc(spark):
    records = spark.sql(
        "SELECT X'41' AS key, X'42' AS value, 2 AS partition, 7L AS offset, "
        "TIMESTAMP '2024-10-01 12:00:00Z' AS timestamp, "
        "CAST(NULL AS array<struct<key string, value binary>>) AS headers"
    )
    assert from_kafka_records(records).dtypes == frame(spark, MESSAGES, []).dtypes
    assert_rows(from_kafka_records(records), [(7, 2, b"A", b"B", NOON)])


def test_kafka_record_round_trip_preserves_send_time(spark):
    sent_at = NOON.replace(microsecond=123_456)
    records = to_kafka_records(frame(spark, MESSAGES, [make_message(0, b"B", sent_at)]))
    consumed = records.selectExpr(
        "*", "2 AS partition", "7L AS offset", "current_timestamp() AS timestamp"
    )
    assert_rows(from_kafka_records(consumed), [(7, 2, None, b"B", sent_at)])


def test_folder_topic_offsets_increase_across_batches(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    batch = frame(
        spark, "msg_key binary, msg_value binary", [(None, b"1"), (b"A", b"2")]
    )
    first, second = (
        collect_rows(topic.publish(batch), "msg_offset", "msg_partition")
        for _ in range(2)
    )
    assert max(first)[0] < min(second)[0]
    assert len({*first, *second}) == topic.retained(spark).count() == 4


def test_replay_delivers_rows_exactly_once_in_order(spark, tmp_path):
    df = frame(
        spark,
        MESSAGES,
        [make_message(n, b"", NOON + timedelta(hours=n // 2)) for n in range(12)],
    )
    replay = Replay(
        df, "sent_at", str(tmp_path), compute_time_boundaries(df, "sent_at", 3)
    )
    snapshots = [
        sorted(collect_rows(spark.read.parquet(replay.folder), "msg_offset"))
        for _ in replay
    ]
    assert 0 < len(snapshots[0]) < len(snapshots[1]) < len(snapshots[2]) == 12
    assert all(offsets == [(n,) for n in range(len(offsets))] for offsets in snapshots)
