"""Queries that replay archived tables through the live views and return their final contents.

Replays are used to rebuild a view from historical data. Each table is replayed in batches in its
original arrival order, and the view restarts from its checkpoint between batches.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from tapetalk.operators.bars import daily_closes
from tapetalk.plans.workspace import Workspace
from tapetalk.sources.replay import Replay
from tapetalk.stores.scratch import stored
from tapetalk.streaming.comments import (
    FirstHourResponse,
    LiveSentiment,
    SlidingMentions,
    ThreadBursts,
)
from tapetalk.streaming.consumers import DistinctQuotes
from tapetalk.streaming.prices import LiveQuotes, PriceAlerts
from tapetalk.streaming.runner import run
from tapetalk.streaming.upserts import (
    LatestQuotes,
    LatestSentiment,
    QuotesWithSentiment,
)
from tapetalk.streaming.views import LiveView

_COMMENT_TIMES = (
    "comment_id",
    "post_id",
    "is_placeholder",
    "created_utc",
    "fetched_at",
)


def _rebuild_view(
    workspace: Workspace, kind: type[LiveView], *inputs: Replay | DataFrame
) -> DataFrame:
    """Build a new view from replayed streams and any static tables, advancing the replays in lockstep."""
    view = kind(workspace.spark, workspace.path("view"))
    writers = view.writers(
        *(
            source.stream() if isinstance(source, Replay) else source
            for source in inputs
        )
    )
    for _ in zip_longest(*(source for source in inputs if isinstance(source, Replay))):
        run(workspace.spark, *writers)
    return view.read()


def quote_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest quote per ticker and date from each micro-batch of the topic.

    Retries and reruns produce duplicates. The record with the latest ``sent_at`` is kept, and
    ``message_count`` tracks how many were received. Invalid messages are quarantined and never
    overwrite existing records.
    """
    workspace = Workspace(spark, folder, "latest-quotes")
    return _rebuild_view(
        workspace,
        LatestQuotes,
        workspace.replay(workspace.tables.quote_messages, "sent_at"),
    )


def sentiment_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest sentiment record per stock and day from each micro-batch of the topic.

    Each producer run resends about 30 days, so readers of the append-only stores would count a day
    multiple times. Records with an invalid date, mean or count are quarantined.
    """
    workspace = Workspace(spark, folder, "latest-sentiment")
    return _rebuild_view(
        workspace,
        LatestSentiment,
        workspace.replay(workspace.tables.sentiment_messages, "sent_at"),
    )


def stream_quote_sentiment_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the quote and sentiment streams into one current record per stock and day.

    Unmatched records are retained without a timeout until the other side arrives. A newer message
    on either side updates the joined record.
    """
    workspace = Workspace(spark, folder, "joined-topics")
    quotes = workspace.replay(workspace.tables.quote_messages, "sent_at", name="quotes")
    sentiment = workspace.replay(
        workspace.tables.sentiment_messages, "sent_at", name="sentiment"
    )
    return _rebuild_view(workspace, QuotesWithSentiment, quotes, sentiment)


def stream_quote_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate retried messages in the quote stream.

    Duplicates have identical payload bytes and ``sent_at``. The same quote with a different
    ``sent_at`` comes from a rerun and is kept.
    """
    workspace = Workspace(spark, folder, "distinct-quotes")
    return _rebuild_view(
        workspace,
        DistinctQuotes,
        workspace.replay(workspace.tables.quote_messages, "sent_at"),
    )


def stream_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quotes incrementally as daily closes arrive, without waiting for the month to end."""
    workspace = Workspace(spark, folder, "live-quotes")
    return _rebuild_view(
        workspace,
        LiveQuotes,
        workspace.replay(stored(daily_closes(workspace.tables.bars)), "trade_date"),
    )


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert whenever a ticker moves at least 5% from its anchor price.

    The anchor price starts at the ticker's first close and resets to the close that triggers each
    alert. This also detects gradual drift that a day-over-day comparison would miss.
    """
    workspace = Workspace(spark, folder, "price-alerts")
    bars = workspace.tables.bars.select("ticker", "ts", "seq", "close_price")
    return _rebuild_view(workspace, PriceAlerts, workspace.replay(bars, "ts"))


def stream_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily sentiment per stock incrementally from the comment stream.

    A late-arriving comment updates the day it was created, so the view always matches the batch
    result for the comments ingested so far.
    """
    workspace = Workspace(spark, folder, "live-sentiment")
    comments = workspace.replay(
        workspace.tables.comments.select(*_COMMENT_TIMES, "body"), "fetched_at"
    )
    return _rebuild_view(
        workspace,
        LiveSentiment,
        comments,
        workspace.tables.watchlist,
        workspace.tables.lexicon,
    )


def stream_sliding_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments and mentions per stock in one-hour windows that slide every 15 minutes.

    The counts reveal intraday spikes. Comments fetched more than a day after creation are dropped.
    """
    workspace = Workspace(spark, folder, "sliding-mentions")
    comments = workspace.replay(
        workspace.tables.comments.select(*_COMMENT_TIMES, "body"), "fetched_at"
    )
    return _rebuild_view(
        workspace, SlidingMentions, comments, workspace.tables.watchlist
    )


def stream_thread_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each post's comment stream, splitting on inactivity gaps longer than 30 minutes.

    Sessions show when a thread becomes active again. An out-of-order comment may merge two sessions.
    """
    workspace = Workspace(spark, folder, "thread-bursts")
    comments = workspace.replay(
        workspace.tables.comments.select(*_COMMENT_TIMES), "fetched_at"
    )
    return _rebuild_view(workspace, ThreadBursts, comments)


def stream_post_first_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the first-hour comment count and time to first reply for each post in the stream.

    These are early indicators of a post's popularity. Posts without replies have a count of 0.
    """
    workspace = Workspace(spark, folder, "first-hour")
    posts = workspace.replay(
        workspace.tables.posts.drop("title"), "fetched_at", name="posts"
    )
    comments = workspace.replay(
        workspace.tables.comments.select(*_COMMENT_TIMES),
        "fetched_at",
        posts.cuts,
        "comments",
    )
    return _rebuild_view(workspace, FirstHourResponse, posts, comments)
