"""Queries that expose individual producer and consumer stages for debugging and tracing data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit

from tapetalk.functions.times import to_calendar_date, month_bounds, year_and_month
from tapetalk.jobs.producers import quotes_of_month, sentiment_of_window
from tapetalk.operators import bars, comments, messages, quotes
from tapetalk.operators.mentions import with_matches
from tapetalk.operators.talk import daily_mention_counts
from tapetalk.plans.delivery import QUOTE_MONTH, RECENT_POSTS
from tapetalk.plans.forum import sentiment_inputs
from tapetalk.plans.prices import load_tracked_bars
from tapetalk.sources.tables import Tables


def price_bar_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw bars for the month that the quote producer reads."""
    return bars.bars_between(Tables(spark, folder).bars, *month_bounds(*QUOTE_MONTH))


def tracked_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw bars for stocks on the watchlist."""
    tables = Tables(spark, folder)
    return load_tracked_bars(tables).select(*tables.bars.columns)


def skip_missing_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw bars that have a finite close."""
    return bars.usable_bars(Tables(spark, folder).bars)


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Generate all calendar dates for each month that has bars."""
    bar_dates = Tables(spark, folder).bars.select(to_calendar_date("ts").alias("day"))
    return bars.month_calendar(bar_dates, "day")


def previous_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return each daily close with the previous close used to compute its change."""
    return quotes.with_previous_close(bars.daily_closes(Tables(spark, folder).bars))


def price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unrounded change and percent change for each daily close."""
    return quotes.with_changes(previous_close(spark, folder))


def monthly_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quotes that the quote producer would publish."""
    tables = Tables(spark, folder)
    return quotes_of_month(tables.bars, tables.watchlist, *QUOTE_MONTH)


def post_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post listings from the forum that the sentiment producer reads."""
    return comments.forum_posts(Tables(spark, folder).posts, RECENT_POSTS.forum)


def recent_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 30 days of post listings from the sentiment producer's forum."""
    return RECENT_POSTS.select(Tables(spark, folder).posts)


def comments_of_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw comments on the posts selected by ``recent_posts``."""
    tables = Tables(spark, folder)
    return comments.filter_by_posts(
        tables.comments, recent_posts(spark, folder)
    ).select(*tables.comments.columns)


def drop_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Drop placeholders from the raw comments and add each comment's UTC date."""
    return comments.drop_comment_stubs(Tables(spark, folder).comments)


def all_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ticker (``symbol``) or company (``name``) match in a comment."""
    tables = Tables(spark, folder)
    matched = with_matches(
        comments.select_comment_texts(comments.drop_comment_stubs(tables.comments)),
        tables.watchlist,
    )
    match_type_map = create_map(lit("symbol"), "by_symbol", lit("name"), "by_name")
    matches_by_type = matched.select(
        "comment_id", explode(match_type_map).alias("scan", "stocks")
    )
    return matches_by_type.select(
        "comment_id", "scan", explode("stocks").alias("stock")
    )


def daily_comment_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments and mentions per stock and day."""
    tables = Tables(spark, folder)
    return daily_mention_counts(tables.comments, tables.watchlist)


def daily_stock_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily sentiment that the sentiment producer would publish."""
    tables = Tables(spark, folder)
    return sentiment_of_window(tables.posts, *sentiment_inputs(tables), RECENT_POSTS)


def message_text(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the key and value of each sentiment message as UTF-8."""
    return Tables(spark, folder).sentiment_messages.select(
        *messages.POSITION_COLUMNS,
        messages.decode_utf8("msg_key").alias("key_text"),
        messages.decode_utf8("msg_value").alias("value_text"),
    )


def year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quote message's date and its derived year and month partition columns."""
    decoded = messages.decode_quotes(Tables(spark, folder).quote_messages)
    return decoded.select(
        *messages.POSITION_COLUMNS,
        "date_text",
        "quote_date",
        *year_and_month("quote_date"),
    )
