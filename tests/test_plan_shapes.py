"""Tests for physical plan properties that core query performance depends on."""

from __future__ import annotations

import re

import pytest

from tapetalk.plans import forum, prices, signals, stages, topics
from tests.sessions import session_with


@pytest.fixture
def plan_of(spark, awkward_folder, capsys):
    def explain_query(query, session=None) -> str:
        query(
            session
            or session_with(spark, {"spark.sql.maxMetadataStringLength": "2000"}),
            awkward_folder,
        ).explain()
        return capsys.readouterr().out

    return explain_query


def test_bar_scan_pushes_down_month_filter_and_prunes_columns(plan_of):
    [scan] = [
        line
        for line in plan_of(stages.monthly_price_changes).splitlines()
        if "price_bars" in line
    ]
    assert (
        "GreaterThanOrEqual(ts,2024-10-01T00:00)" in scan
        and "LessThan(ts,2024-11-01T00:00)" in scan
    )
    assert (
        "ReadSchema: struct<seq:bigint,ticker:string,ts:timestamp_ntz,close_price:double>"
        in scan
    )


def test_bars_are_partially_aggregated_before_shuffle(plan_of):
    assert "partial_max_by" in plan_of(prices.daily_returns).rpartition("Exchange")[2]


def test_comment_is_scanned_once_for_mentions_and_once_for_scoring(plan_of):
    assert plan_of(forum.daily_sentiment_history).count("regexp_extract_all(body") == 2


@pytest.mark.parametrize(
    "query",
    [
        forum.comment_mentions,
        forum.daily_sentiment_history,
        stages.daily_stock_sentiment,
    ],
)
def test_text_is_not_shuffled_when_auto_broadcast_is_disabled(
    spark, awkward_folder, capsys, query
):
    query(
        session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        awkward_folder,
    ).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        "body" in columns or "_tokens" in columns for columns in shuffle_inputs
    )
    assert not re.search(r"Keys \[\d+\]: .*candidates", plan)
    assert not re.search(r"BroadcastExchange\nInput .*post_id", plan)


def test_message_is_parsed_once(plan_of):
    assert plan_of(topics.decode_quotes).count("from_json(") == 1


@pytest.mark.parametrize(
    "query", [signals.price_sentiment_daily, forum.comment_scores_full_rules]
)
def test_core_queries_avoid_python_udfs_cross_joins_and_single_partitions(
    plan_of, query
):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(query)
    )


def test_lexicon_above_threshold_is_not_broadcast(plan_of, large_spark):
    assert "Broadcast" in plan_of(forum.comment_scores)
    assert "Broadcast" not in plan_of(forum.comment_scores, large_spark)
