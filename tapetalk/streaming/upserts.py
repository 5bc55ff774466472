"""Upsert tables that keep the latest record per stock and day as records are republished to the topics.

The table is the only state. Merging takes the maximum by send order, so results are independent of
arrival order and micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import DataStreamWriter

from tapetalk.operators.messages import (
    filter_valid,
    decode_quotes,
    decode_sentiment,
    quote_validation_error,
    sentiment_validation_error,
)
from tapetalk.operators.quotes import QUOTE_KEY, QUOTE_VALUE_COLUMNS
from tapetalk.operators.revisions import newest, versioned_struct
from tapetalk.operators.sentiment import DAY_KEY
from tapetalk.stores.layouts import read_rejects
from tapetalk.streaming.consumers import rejects_writer
from tapetalk.streaming.views import MergedView

SENTIMENT_VALUES = ["average_sentiment", "comment_count"]

_MESSAGE_METADATA_SCHEMA = "sent_at timestamp_ntz, msg_offset bigint, msg_partition int"
_QUOTE_SCHEMA = f"{_MESSAGE_METADATA_SCHEMA}, current_price float, change float, change_percent float"
_SENTIMENT_SCHEMA = (
    f"{_MESSAGE_METADATA_SCHEMA}, average_sentiment double, comment_count int"
)


class _LatestRecords(MergedView):
    """Base class for single-topic views that quarantine invalid messages."""

    def _setting_aside(
        self, decoded: DataFrame, validation_error: Column
    ) -> DataStreamWriter:
        return rejects_writer(
            decoded,
            validation_error,
            f"{self.path}/rejects",
            f"{self.path}/rejects-checkpoint",
        )

    def rejects(self) -> DataFrame:
        return read_rejects(self.spark, f"{self.path}/rejects")


class LatestQuotes(_LatestRecords):
    """The latest valid quote and the number of valid messages for each ticker and date."""

    SCHEMA = f"ticker string, quote_date date, {_QUOTE_SCHEMA}, message_count bigint"

    def combine(self, df: DataFrame) -> DataFrame:
        return newest(
            df,
            QUOTE_KEY,
            QUOTE_VALUE_COLUMNS,
            F.sum("message_count").alias("message_count"),
        )

    def writers(self, quote_messages: DataFrame) -> list[DataStreamWriter]:
        quotes = decode_quotes(quote_messages)
        validation_error = quote_validation_error()
        valid_quotes = filter_valid(quotes, validation_error).withColumn(
            "message_count", lit(1).cast("bigint")
        )
        return [
            self._merging(valid_quotes),
            self._setting_aside(quotes, validation_error),
        ]

    def read(self) -> DataFrame:
        return self.table.read().select(
            *QUOTE_KEY, *QUOTE_VALUE_COLUMNS, "sent_at", "message_count"
        )


class LatestSentiment(_LatestRecords):
    """The latest valid sentiment record for each stock and day."""

    SCHEMA = f"stock string, comment_date date, {_SENTIMENT_SCHEMA}"

    def combine(self, df: DataFrame) -> DataFrame:
        return newest(df, DAY_KEY, SENTIMENT_VALUES)

    def writers(self, sentiment_messages: DataFrame) -> list[DataStreamWriter]:
        records = decode_sentiment(sentiment_messages)
        validation_error = sentiment_validation_error()
        return [
            self._merging(filter_valid(records, validation_error)),
            self._setting_aside(records, validation_error),
        ]

    def read(self) -> DataFrame:
        return self.table.read().select(*DAY_KEY, *SENTIMENT_VALUES, "sent_at")


class QuotesWithSentiment(MergedView):
    """The latest quote and sentiment joined into one record per stock and day.

    A stream-stream join would match every revision on one side with every revision on the other and
    require unbounded state. Instead, each side upserts its own struct in the day's row, which becomes
    visible once both structs are populated.
    """

    SCHEMA = f"stock string, calendar_date date, quote struct<{_QUOTE_SCHEMA}>, talk struct<{_SENTIMENT_SCHEMA}>"
    _KEY = ("stock", "calendar_date")

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEY).agg(
            F.max("quote").alias("quote"), F.max("talk").alias("talk")
        )

    def writers(
        self, quote_messages: DataFrame, sentiment_messages: DataFrame
    ) -> list[DataStreamWriter]:
        quotes = filter_valid(decode_quotes(quote_messages), quote_validation_error())
        quotes = quotes.select(*QUOTE_KEY, versioned_struct(QUOTE_VALUE_COLUMNS)).toDF(
            *self._KEY, "quote"
        )
        sentiment = filter_valid(
            decode_sentiment(sentiment_messages), sentiment_validation_error()
        )
        sentiment = sentiment.select(*DAY_KEY, versioned_struct(SENTIMENT_VALUES)).toDF(
            *self._KEY, "talk"
        )
        return [self._merging(quotes.unionByName(sentiment, allowMissingColumns=True))]

    def read(self) -> DataFrame:
        matched_df = self.table.read().filter(
            col("quote").isNotNull() & col("talk").isNotNull()
        )
        return matched_df.select(
            *self._KEY,
            "quote.current_price",
            "quote.change_percent",
            "talk.average_sentiment",
            "talk.comment_count",
            greatest("quote.sent_at", "talk.sent_at").alias("updated_at"),
        )
