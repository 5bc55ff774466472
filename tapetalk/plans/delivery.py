"""Queries that run the producers and consumers and return the published or stored records.

Retained topics are replayed in several batches, with each consumer stopping and resuming between them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapetalk.functions.times import to_calendar_date, parse_date_lenient
from tapetalk.jobs import producers
from tapetalk.jobs.consumers import (
    QuoteStores,
    SentimentStores,
    consume,
    run_price_chain,
    run_sentiment_chain,
)
from tapetalk.jobs.quote_upkeep import compact_quote_lake, reconcile_quote_stores
from tapetalk.operators import quality
from tapetalk.operators.messages import QUOTE_COLUMNS, decode_quotes, decode_sentiment
from tapetalk.operators.quotes import QUOTE_KEY, QUOTE_VALUE_COLUMNS
from tapetalk.plans.forum import sentiment_inputs
from tapetalk.plans.workspace import Workspace
from tapetalk.sources.replay import split_by_time
from tapetalk.sources.topics import FolderTopic
from tapetalk.stores import layouts

QUOTE_MONTH = (2024, 10)
CHAIN_MONTHS = ((2024, 9), (2024, 10))
RECENT_POSTS = producers.PostWindow("stocks", as_of=date(2024, 11, 15), days=30)
FRIDAY_RUNS = tuple(date(2024, 8, 2) + timedelta(weeks=week) for week in range(16))
SUBSCRIBED_ON = date(2024, 10, 1)
RESTARTED_ON = date(2024, 11, 1)
REPUBLISHED_ON = date(2024, 10, 1)

_SENTIMENT_RECORD = ["stock", "comment_date", "average_sentiment", "comment_count"]


def _quote_stores(
    workspace: Workspace, lake: bool = False, table: bool = False
) -> QuoteStores:
    return QuoteStores(
        workspace.path("checkpoints"),
        lake=workspace.path("lake") if lake else None,
        table=(
            layouts.quote_table(workspace.database(), workspace.table_name("quotes"))
            if table
            else None
        ),
        rejects=workspace.path("rejects") if table else None,
    )


def _sentiment_stores(workspace: Workspace) -> SentimentStores:
    table = layouts.sentiment_table(
        workspace.database(), workspace.table_name("sentiment")
    )
    return SentimentStores(workspace.path("checkpoints"), workspace.path("lake"), table)


def _consume_quotes(
    workspace: Workspace, lake: bool = False, table: bool = False
) -> QuoteStores:
    stores = _quote_stores(workspace, lake, table)
    for _ in workspace.replay(workspace.tables.quote_messages, "sent_at"):
        consume(workspace.spark, workspace.topic(), stores)
    return stores


def _union_labelled_stores(**stores: DataFrame) -> DataFrame:
    union_df, *other_dfs = (
        df.select(lit(name).alias("store"), "*") for name, df in stores.items()
    )
    for df in other_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def _read_sentiment_stores(spark: SparkSession, stores: SentimentStores) -> DataFrame:
    table_df = stores.table.read(spark).withColumnRenamed("id", "row_id")
    lake_df = layouts.read_sentiment_lake(spark, stores.lake)
    return layouts.with_plain_names(
        _union_labelled_stores(table=table_df, lake=lake_df)
    )


def publish_monthly_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one month of quotes for the tracked stocks and return the decoded messages.

    A quote holds a day's last valid close and its change from the previous close. The change resets to 0
    at the start of each month, so months can be published independently.
    """
    workspace = Workspace(spark, folder, "quote-producer")
    messages = producers.publish_quotes(
        workspace.tables.bars,
        workspace.tables.watchlist,
        *QUOTE_MONTH,
        workspace.topic(),
    )
    return decode_quotes(messages, number_type="double").select(
        *QUOTE_KEY, *QUOTE_VALUE_COLUMNS
    )


def publish_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily sentiment for a forum's recent posts and return the decoded messages.

    The mean is weighted by mention count, while the comment count includes each comment once.
    Messages are keyed by stock to preserve per-stock ordering.
    """
    workspace = Workspace(spark, folder, "sentiment-producer")
    messages = producers.publish_sentiment(
        workspace.tables.posts,
        *sentiment_inputs(workspace.tables),
        RECENT_POSTS,
        workspace.topic(),
    )
    return decode_sentiment(messages).select(*_SENTIMENT_RECORD)


def backfill_sentiment_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill sixteen weekly point-in-time runs and return the decoded messages.

    Each run uses only data fetched before its run time, so the same stock and date can recur with
    different values. Backtests need this to avoid look-ahead bias.
    """
    workspace = Workspace(spark, folder, "sentiment-backfill")
    messages = producers.publish_past_sentiment_runs(
        workspace.tables.posts,
        *sentiment_inputs(workspace.tables),
        RECENT_POSTS.forum,
        FRIDAY_RUNS,
        workspace.topic(),
    )
    return decode_sentiment(messages).select(
        to_calendar_date("sent_at").alias("run_date"), *_SENTIMENT_RECORD
    )


def sentiment_topic_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the retained sentiment messages to a new 12-partition topic and return its contents.

    Each stock maps to one partition with its messages in send order, so a consumer can treat the last
    message for a key as current. Republishing takes two runs; the second appends to the first.
    """
    workspace = Workspace(spark, folder, "sentiment-republish")
    topic = FolderTopic(workspace.path("topic"), partitions=12)
    for messages in split_by_time(
        workspace.tables.sentiment_messages, "sent_at", [REPUBLISHED_ON]
    ):
        producers.republish(messages, topic)
    position_columns = (
        "source_partition",
        "source_offset",
        "msg_partition",
        "msg_offset",
    )
    return topic.retained(spark, with_origin=True).select(
        *position_columns, "msg_key", "msg_value", "sent_at"
    )


def quotes_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the quote topic into a lake partitioned by month and return the stored rows.

    The lake holds one row per message, including malformed ones. Quotes are partitioned by quote date,
    even when they arrive late.
    """
    stores = _consume_quotes(Workspace(spark, folder, "quote-lake"), lake=True)
    return layouts.read_quote_lake(spark, stores.lake).toDF(
        *QUOTE_COLUMNS, "part_year", "part_month"
    )


def quotes_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the valid quotes into a relational table and return the stored rows.

    Each batch is one transaction. Quotes that violate the table's constraints are first routed to a
    rejects folder so they cannot roll back the valid rows in their batch.
    """
    stores = _consume_quotes(Workspace(spark, folder, "quote-table"), table=True)
    return stores.table.read(spark).withColumnRenamed("date", "quote_date")


def quote_lake_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the quote lake's columns, data types, row count and missing values.

    The profile is computed from the stored files to verify the consumer's output.
    """
    stores = _consume_quotes(Workspace(spark, folder, "quote-lake"), lake=True)
    return quality.profile(layouts.inspect_quote_lake(spark, stores.lake))


def quote_lake_month_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of one monthly partition of the quote lake.

    Rows are ordered by date, ticker and the value columns. Only that partition's files are read.
    """
    stores = _consume_quotes(Workspace(spark, folder, "quote-lake"), lake=True)
    month_df = layouts.of_month(
        layouts.read_quote_lake(spark, stores.lake), *QUOTE_MONTH
    )
    quotes = layouts.with_plain_names(month_df).select(*QUOTE_COLUMNS)
    return quality.preview(quotes, ["date_text", "ticker", *QUOTE_VALUE_COLUMNS])


def quote_lake_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the quote lake and return monthly row and file counts before and after.

    Micro-batches produce small files and retries produce duplicate rows; the compacted copy has neither.
    Rows without a date are reported under the month ``unknown``.
    """
    workspace = Workspace(spark, folder, "quote-compaction")
    return compact_quote_lake(
        spark, _consume_quotes(workspace, lake=True).lake, workspace.path("compacted")
    )


def quote_store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Populate the quote lake and table and return the records that differ between them.

    When both stores are intact, only quotes rejected by the table appear. Any other mismatch indicates
    a missing or duplicate row in one store.
    """
    stores = _consume_quotes(
        Workspace(spark, folder, "quote-stores"), lake=True, table=True
    )
    return reconcile_quote_stores(spark, stores.lake, stores.table)


def sentiment_to_table_and_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sentiment topic into a relational table and a lake and return the rows from both.

    Each store has its own checkpoint, so either can lag and catch up independently. Both hold one row
    per message, and the table assigns each row a ``row_id``.
    """
    workspace = Workspace(spark, folder, "sentiment-stores")
    stores = _sentiment_stores(workspace)
    for _ in workspace.replay(workspace.tables.sentiment_messages, "sent_at"):
        consume(spark, workspace.topic(), stores)
    return _read_sentiment_stores(spark, stores)


def sentiment_from_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribe to the sentiment topic at its latest offsets and store all subsequent messages.

    The starting offsets are persisted and reused on restart, so messages published while the consumer
    was down are not skipped.
    """
    workspace = Workspace(spark, folder, "sentiment-subscription")
    stores = SentimentStores(
        workspace.path("checkpoints"), workspace.path("lake"), with_positions=True
    )
    for _ in workspace.replay(
        workspace.tables.sentiment_messages, "sent_at", [SUBSCRIBED_ON, RESTARTED_ON]
    ):
        consume(spark, workspace.topic(), stores, from_end=True)
    return layouts.with_plain_names(
        layouts.read_sentiment_lake(spark, stores.lake, with_positions=True)
    )


def bars_to_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Run the price pipeline end to end on two months of bars and return the rows from all quote stores.

    Every quote appears once in the ``lake``, and once more in either the ``table`` or its ``rejects``.
    """
    workspace = Workspace(spark, folder, "price-chain")
    stores = _quote_stores(workspace, lake=True, table=True)
    run_price_chain(
        workspace.tables.bars,
        workspace.tables.watchlist,
        CHAIN_MONTHS,
        workspace.topic(),
        stores,
    )

    output_columns = [
        *QUOTE_KEY,
        *(col(name).cast("float") for name in QUOTE_VALUE_COLUMNS),
    ]
    lake_df = layouts.with_plain_names(layouts.read_quote_lake(spark, stores.lake))
    return _union_labelled_stores(
        lake=lake_df.withColumn("quote_date", parse_date_lenient("date_text")).select(
            *output_columns
        ),
        table=stores.table.read(spark)
        .withColumnRenamed("date", "quote_date")
        .select(*output_columns),
        rejects=decode_quotes(layouts.read_rejects(spark, stores.rejects)).select(
            *output_columns
        ),
    )


def threads_to_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sentiment pipeline end to end on nested reply trees and return the rows from both stores.

    Every node of a recent post's latest tree counts as a comment. Both stores hold the same records.
    """
    workspace = Workspace(spark, folder, "sentiment-chain")
    tables = workspace.tables
    stores = _sentiment_stores(workspace)
    run_sentiment_chain(
        tables.posts,
        tables.threads,
        tables.watchlist,
        tables.lexicon,
        RECENT_POSTS,
        workspace.topic(),
        stores,
    )
    return _read_sentiment_stores(spark, stores).select(
        "store", "stock", "date_text", "average_sentiment", "comment_count"
    )
