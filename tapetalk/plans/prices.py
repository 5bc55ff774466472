"""Queries over price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapetalk.jobs.quote_upkeep import backfill_quotes, restate_quotes
from tapetalk.operators import bars, correlation, price_stats, quality, quotes
from tapetalk.plans.workspace import Workspace
from tapetalk.sources.tables import Tables
from tapetalk.stores.layouts import MONTH_PARTITIONS, read_quote_history


def load_tracked_bars(tables: Tables) -> DataFrame:
    return bars.tracked_bars(tables.bars, tables.watchlist)


def daily_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last valid close per ticker and day, with its timestamp and the daily bar count.

    A close is valid if it is finite. Timestamp ties are resolved by keeping the latest ingested bar.
    """
    return bars.daily_close_details(Tables(spark, folder).bars)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's unrounded change and return relative to its previous positive close.

    Unlike published quotes, returns span month boundaries. They are the basis for all price statistics.
    """
    return bars.daily_returns(Tables(spark, folder).bars)


def monthly_quotes_keep_nan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quotes for tracked stocks, preserving missing closes as NaN.

    A NaN close propagates to the next day's change. This reproduces series that were published without
    cleaning, for reconciliation.
    """
    return quotes.monthly_quotes(
        load_tracked_bars(Tables(spark, folder)), keep_nan=True
    )


def backfill_monthly_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill quotes for all tickers and months, and return the stored history.

    The backfill runs in a single pass, whereas the producer would need one run per month.
    """
    workspace = Workspace(spark, folder, "quote-backfill")
    backfill_quotes(workspace.tables.bars, workspace.path("quotes"))
    return read_quote_history(spark, workspace.path("quotes")).drop(*MONTH_PARTITIONS)


def late_bar_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill quotes from on-time bars, then apply and return the corrections from late-arriving bars.

    A bar is late if it was fetched more than a day after its event time. It may insert a missing quote
    or update an existing one, and in either case also changes the next quote in the month.
    """
    workspace = Workspace(spark, folder, "quote-restatement")
    backfill_quotes(
        workspace.tables.bars.filter(~quotes.is_late_bar()), workspace.path("quotes")
    )
    return restate_quotes(workspace.tables.bars, workspace.path("quotes"))


def wide_bars_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot downloaded frames from one column per ticker to one row per frame and ticker.

    The column ``close_brk_b`` maps to the ticker ``BRK-B``. Null and non-finite closes are dropped.
    """
    return bars.unpivot_frames(Tables(spark, folder).wide_bars)


def quotes_from_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily quotes from wide-format frames, for sources that do not provide individual bars."""
    return quotes.monthly_quotes(bars.frames_to_bars(Tables(spark, folder).wide_bars))


def ticker_day_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each tracked ticker has a close on each calendar day.

    ``status`` distinguishes a failed download (``missing`` or ``unusable``) from a ``closed`` market.
    """
    tables = Tables(spark, folder)
    return bars.coverage_grid(tables.bars, tables.watchlist)


def trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of consecutive missing trading days for each ticker.

    A price change across a gap spans several days, so the closes before and after it are included.
    """
    return bars.trading_gaps(Tables(spark, folder).bars)


def bar_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate, invalid, inconsistent, restated and late bars per ticker.

    Tracked tickers with no bars are included with zero counts so that feed outages are visible.
    """
    tables = Tables(spark, folder)
    return quality.bar_quality(tables.bars, tables.watchlist)


def weekly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bars into weekly OHLCV candles per ticker.

    Weeks start on Monday. A restated bar replaces the original, so volume is not double-counted.
    """
    return bars.weekly_candles(Tables(spark, folder).bars)


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's monthly return, volatility and rank.

    The return is measured from the last close before the month. Rank 1 is the month's highest return.
    """
    return price_stats.monthly_performance(daily_returns(spark, folder))


def rolling_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling means, standard deviation, high and low of each ticker's closes.

    Windows cover the last 5 or 20 positive closes. Each statistic is null until its window is full.
    """
    return price_stats.rolling_stats(bars.positive_closes(Tables(spark, folder).bars))


def top_daily_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day.

    All tickers are ranked, so the result also identifies candidates for the watchlist.
    """
    return price_stats.top_movers(daily_returns(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date.

    This is the largest peak-to-trough loss. Dates are null for events that did not occur.
    """
    return price_stats.max_drawdown(bars.positive_closes(Tables(spark, folder).bars))


def price_macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages (EMAs) and the MACD of each ticker's closes.

    ``macd`` is the 12-day EMA minus the 26-day EMA, and ``signal_line`` is the 9-day EMA of ``macd``.
    """
    return price_stats.macd(bars.positive_closes(Tables(spark, folder).bars))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of daily returns per month.

    The quantiles show how unusual a move was for its month, and are estimated without a full sort.
    """
    return price_stats.return_quantiles(daily_returns(spark, folder))


def watchlist_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-weighted daily index of the tracked stocks.

    The index has a base value of 100 and serves as the benchmark for individual stocks. Counts of
    advancing and declining stocks measure its breadth.
    """
    return price_stats.equal_weight_index(
        bars.daily_returns(load_tracked_bars(Tables(spark, folder)))
    )


def return_correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for tracked stocks.

    Each pair requires at least 20 overlapping days of returns. Missing days are never imputed.
    """
    tables = Tables(spark, folder)
    returns = bars.daily_returns(load_tracked_bars(tables))
    return correlation.return_correlations(returns, tables.watchlist.count())


def co_moving_stock_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group tracked stocks into connected components of the return correlation graph.

    A correlation of at least 0.6 forms an edge. Each group is labeled with its alphabetically first
    ticker and identifies holdings that do not diversify one another.
    """
    tables = Tables(spark, folder)
    return correlation.co_moving_groups(
        bars.daily_returns(load_tracked_bars(tables)), tables.watchlist
    )
