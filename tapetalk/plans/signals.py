"""Queries that relate prices to forum mentions and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapetalk.operators import signals
from tapetalk.operators.bars import daily_returns, positive_closes
from tapetalk.operators.comments import drop_undated, drop_comment_stubs
from tapetalk.operators.mentions import find_mentions
from tapetalk.operators.quotes import monthly_quotes
from tapetalk.operators.sentiment import daily_sentiment, daily_totals, dated_mentions
from tapetalk.plans.forum import mention_spikes, sentiment_inputs
from tapetalk.plans.prices import load_tracked_bars
from tapetalk.sources.tables import Tables


def price_sentiment_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Join daily quotes with daily sentiment for each tracked stock.

    The full outer join keeps days with only comments (e.g. weekends) and days with only a price.
    ``coverage`` indicates which sides are present.
    """
    tables = Tables(spark, folder)
    quotes = monthly_quotes(load_tracked_bars(tables))
    return signals.join_quotes_and_sentiment(
        quotes, daily_sentiment(*sentiment_inputs(tables))
    )


def sentiment_before_trading_day(spark: SparkSession, folder: str) -> DataFrame:
    """Join each tracked stock's daily returns with sentiment since the previous trading day.

    For example, Monday uses comments from Friday through Sunday. Same-day comments are excluded to
    avoid look-ahead bias when training and evaluating forecasts.
    """
    tables = Tables(spark, folder)
    returns = daily_returns(load_tracked_bars(tables))
    return signals.with_prior_sentiment(
        returns, daily_totals(*sentiment_inputs(tables))
    )


def mention_price_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each mention to the latest price within a seven-day lookback.

    This is the price the author could have seen. Unmatched mentions are kept with null price columns.
    """
    tables = Tables(spark, folder)
    mentions = find_mentions(
        drop_undated(drop_comment_stubs(tables.comments)),
        tables.watchlist,
        "created_utc",
    )
    return signals.price_at_mention(mentions, load_tracked_bars(tables))


def sentiment_return_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lead-lag correlations between each stock's sentiment and returns.

    Lags range from -3 to +3 trading days. A positive lag pairs sentiment with a later return.
    """
    tables = Tables(spark, folder)
    return signals.lead_lag(
        daily_returns(load_tracked_bars(tables)),
        daily_sentiment(*sentiment_inputs(tables)),
    )


def spike_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forward returns over 1, 5 and 10 trading days after each mention spike.

    Returns are measured from the last close on or before the spike date.
    """
    spikes = mention_spikes(spark, folder).select(
        "stock", "comment_date", "comment_count"
    )
    closes = positive_closes(load_tracked_bars(Tables(spark, folder)))
    return signals.with_forward_returns(
        spikes, closes, [1, 5, 10], spread_by="comment_count"
    )


def sentiment_bucket_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate returns by month and prior sentiment bucket: positive, neutral, negative or no comments.

    If sentiment is predictive, the differences between buckets should be consistent across months.
    """
    return signals.returns_by_sentiment(sentiment_before_trading_day(spark, folder))


def author_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each author's hit rate: how often their sentiment predicted the price direction.

    An author's net bullish or bearish sentiment per stock and day counts as one call, evaluated five
    trading days later. Authors with fewer than three evaluated calls are excluded.
    """
    tables = Tables(spark, folder)
    mentions = dated_mentions(*sentiment_inputs(tables), "author_id")
    return signals.author_hit_rates(
        mentions, positive_closes(load_tracked_bars(tables))
    )


def big_move_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most upvoted comments about a stock on each day it moved at least 5%.

    These comments usually identify the news behind the move.
    """
    tables = Tables(spark, folder)
    mentions = dated_mentions(*sentiment_inputs(tables), "upvotes")
    return signals.comments_on_big_moves(
        daily_returns(load_tracked_bars(tables)), mentions
    )


def sentiment_return_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each stock's returns on market returns and prior sentiment.

    ``sentiment_beta`` is the sentiment coefficient after controlling for the market return.
    """
    market_returns = signals.market_returns(daily_returns(Tables(spark, folder).bars))
    return signals.regress_returns(
        sentiment_before_trading_day(spark, folder), market_returns
    )


def sentiment_strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a trailing seven-day sentiment strategy against a benchmark of all tracked stocks.

    Positions use only comments fetched before the decision time, so late-arriving data cannot
    introduce look-ahead bias.
    """
    tables = Tables(spark, folder)
    return signals.backtest(
        daily_returns(load_tracked_bars(tables)),
        dated_mentions(*sentiment_inputs(tables), "fetched_at"),
    )
