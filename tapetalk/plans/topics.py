"""Queries over the messages retained in the quote and sentiment topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapetalk.operators import messages, quality
from tapetalk.operators.messages import (
    POSITION_COLUMNS,
    QUOTE_COLUMNS,
    SENTIMENT_COLUMNS,
)
from tapetalk.operators.quotes import (
    QUOTE_KEY,
    QUOTE_VALUE_COLUMNS,
    find_inconsistent_changes,
)
from tapetalk.operators.revisions import (
    newest,
    find_comment_count_decreases,
    version_history,
)
from tapetalk.operators.sentiment import DAY_KEY
from tapetalk.plans.workspace import Workspace
from tapetalk.sources.tables import Tables
from tapetalk.stores.layouts import read_rejects
from tapetalk.streaming.upserts import SENTIMENT_VALUES


def decode_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every quote message, returning null fields for malformed payloads.

    A type mismatch nulls only the affected field. Numbers are cast to 32 bits to match the storage schema.
    """
    decoded = messages.decode_quotes(Tables(spark, folder).quote_messages)
    return decoded.select(*POSITION_COLUMNS, *QUOTE_COLUMNS, "quote_date")


def decode_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the key and fields of every sentiment message, returning nulls for malformed data.

    Dates and ranges are not validated, so the result reflects the values as sent.
    """
    decoded = messages.decode_sentiment(Tables(spark, folder).sentiment_messages)
    return decoded.select(
        *POSITION_COLUMNS,
        messages.decode_utf8("msg_key").alias("key_text"),
        *SENTIMENT_COLUMNS,
    )


def topic_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily message volume, size, and malformed and duplicate counts per topic partition.

    Use this to detect partition skew, producers sending invalid payloads, and retry storms.
    """
    tables = Tables(spark, folder)
    quotes = quality.topic_health(
        tables.quote_messages, messages.decode_quotes, QUOTE_COLUMNS
    )
    sentiment = quality.topic_health(
        tables.sentiment_messages, messages.decode_sentiment, SENTIMENT_COLUMNS
    )
    return quotes.select(lit("quotes").alias("topic"), "*").unionByName(
        sentiment.select(lit("sentiment").alias("topic"), "*")
    )


def quote_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return quote messages that violate the relational table's constraints.

    Each row has the first matching reject reason and the raw payload, so it can be fixed and resent.
    """
    workspace = Workspace(spark, folder, "quote-rejects")
    decoded = messages.decode_quotes(workspace.tables.quote_messages)
    messages.filter_rejected(decoded, messages.quote_constraint_error()).write.parquet(
        workspace.path("quarantine")
    )
    return read_rejects(spark, workspace.path("quarantine"))


def quote_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find quotes whose latest version has a change inconsistent with the published prices.

    A mismatch means the previous day's quote was lost, or a rerun revised only one of the two days.
    """
    valid_quotes = messages.filter_valid(
        messages.decode_quotes(Tables(spark, folder).quote_messages),
        messages.quote_validation_error(),
    )
    return find_inconsistent_changes(
        newest(valid_quotes, QUOTE_KEY, QUOTE_VALUE_COLUMNS)
    )


def shrunken_sentiment_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days whose latest sentiment record has a lower comment count than an earlier one.

    Each run reads only recent posts, so older days lose comments as posts leave the lookback window.
    For these days, prefer the record with the highest comment count over the latest one.
    """
    decoded = messages.decode_sentiment(Tables(spark, folder).sentiment_messages)
    return find_comment_count_decreases(
        messages.filter_valid(decoded, messages.sentiment_validation_error())
    )


def sentiment_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 history of each stock's daily sentiment and read it back.

    Later runs revise a day as comments arrive. ``valid_from`` and ``valid_to`` give the interval
    during which each version was current for consumers of the topic.
    """
    workspace = Workspace(spark, folder, "sentiment-revisions")
    decoded = messages.decode_sentiment(workspace.tables.sentiment_messages)
    history = version_history(
        messages.filter_valid(decoded, messages.sentiment_validation_error()),
        DAY_KEY,
        SENTIMENT_VALUES,
    )
    history.write.parquet(workspace.path("history"))
    return spark.read.schema(history.schema).parquet(workspace.path("history"))
