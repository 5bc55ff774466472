"""Derive daily closes, returns and coverage from raw price bars.

Bars can be duplicated, late, restated and skewed towards a few tickers. Every step here first reduces
them with a partial aggregate. The result has one row per ticker and day, so downstream per-ticker
windows are bounded by the number of calendar days.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    trunc,
    when,
)

from tapetalk.functions.numbers import finite_or_null, is_finite
from tapetalk.functions.times import (
    to_calendar_date,
    days_of_month,
    timestamp_literal,
    truncate_to_month,
)
from tapetalk.operators.joins import join_lookup
from tapetalk.stores.scratch import checkpointed

CLOSE_PREFIX = "close_"


def trade_date_window():
    """Return a window partitioned by ticker and ordered by ascending trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def bars_between(
    bars: DataFrame, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Return bars from ``start`` (inclusive) to ``end`` (exclusive)."""
    return bars.filter(
        (col("ts") >= timestamp_literal(start)) & (col("ts") < timestamp_literal(end))
    )


def tracked_bars(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return bars whose ticker exactly matches a watchlist entry."""
    return join_lookup(
        bars, watchlist.select("ticker"), ["ticker"], "left_semi", spread_by="seq"
    )


def usable_bars(bars: DataFrame) -> DataFrame:
    """Return bars with a finite close, including zero and negative closes."""
    return bars.filter(is_finite("close_price"))


def unpivot_frames(frames: DataFrame) -> DataFrame:
    """Unpivot frames with one ``close_<ticker>`` column per ticker into one row per finite close."""
    ticker_by_column = {
        name: name.removeprefix(CLOSE_PREFIX).upper().replace("_", "-")
        for name in frames.columns
        if name.startswith(CLOSE_PREFIX)
    }
    close_cols = [
        col(f"`{name}`").cast("double").alias(ticker)
        for name, ticker in ticker_by_column.items()
    ]
    unpivoted = frames.distinct().unpivot(
        ["frame_id", "ts"], close_cols, "ticker", "close_price"
    )
    return usable_bars(unpivoted).select("frame_id", "ticker", "ts", "close_price")


def frames_to_bars(frames: DataFrame) -> DataFrame:
    """Convert downloaded frames to bars. For equal timestamps, the frame ingested later takes precedence."""
    return unpivot_frames(frames).withColumnRenamed("frame_id", "seq")


def _last_of_day(value_col: str) -> Column:
    return max_by(value_col, struct("ts", "seq"))


def last_closes(bars: DataFrame) -> DataFrame:
    """Return the latest close per ticker and day, usable or not, breaking ties by highest ``seq``."""
    by_day = bars.groupBy("ticker", to_calendar_date("ts").alias("trade_date"))
    return by_day.agg(_last_of_day("close_price").alias("close_price"))


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last usable close per ticker and day."""
    return last_closes(usable_bars(bars))


def daily_close_details(bars: DataFrame) -> DataFrame:
    """Return daily closes with the closing bar's timestamp and the number of distinct usable bars."""
    return (
        usable_bars(bars)
        .select("ticker", "ts", "seq", "close_price")
        .distinct()
        .groupBy("ticker", to_calendar_date("ts").alias("trade_date"))
        .agg(
            _last_of_day("close_price").alias("close_price"),
            F.max("ts").alias("close_ts"),
            count("*").alias("bar_count"),
        )
    )


def positive_closes(bars: DataFrame) -> DataFrame:
    """Return only positive daily closes, since ratios are meaningless for zero or negative prices."""
    return daily_closes(bars).filter(col("close_price") > 0)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute returns between each ticker's consecutive positive closes, across gaps and month boundaries."""
    close = col("close_price")
    prev_close = col("prev_close")
    return (
        positive_closes(bars)
        .withColumns(
            {
                "prev_date": lag("trade_date").over(trade_date_window()),
                "prev_close": lag("close_price").over(trade_date_window()),
            }
        )
        .filter(prev_close.isNotNull())
        .withColumns(
            {"change": close - prev_close, "daily_return": close / prev_close - 1}
        )
    )


def weekly_candles(bars: DataFrame) -> DataFrame:
    """Aggregate bars into weekly OHLCV candles per ticker. Restated bars are deduplicated first."""
    ohlcv = struct("open_price", "high_price", "low_price", "close_price", "volume")
    latest_bars = (
        usable_bars(bars)
        .groupBy("ticker", "ts")
        .agg(max_by(ohlcv, "seq").alias("bar"))
        .select("ticker", "ts", "bar.*")
    )
    return latest_bars.groupBy(
        "ticker", trunc(to_calendar_date("ts"), "week").alias("week_start")
    ).agg(
        min_by("open_price", when(is_finite("open_price"), col("ts"))).alias(
            "open_price"
        ),
        F.max(finite_or_null("high_price")).alias("high_price"),
        F.min(finite_or_null("low_price")).alias("low_price"),
        max_by("close_price", "ts").alias("close_price"),
        coalesce(F.sum("volume"), lit(0)).alias("volume"),
        count("*").alias("bar_count"),
    )


def month_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return every ``calendar_date``, including weekends, of the months present in ``date_col``."""
    months = df.select(truncate_to_month(date_col).alias("month")).distinct()
    return months.select(explode(days_of_month("month")).alias("calendar_date"))


def coverage_grid(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Report whether each tracked ticker has a close on each calendar day, and the reason if not.

    The status is ``unusable`` if the ticker has bars but no finite close, ``missing`` if only other
    tickers have bars that day, and ``closed`` if no ticker does.
    """
    open_days = checkpointed(
        bars.select(to_calendar_date("ts").alias("calendar_date")).distinct()
    )
    calendar = month_calendar(open_days, "calendar_date").join(
        open_days.withColumn("is_open", lit(True)), "calendar_date", "left"
    )
    all_days = calendar.agg(collect_list(struct("calendar_date", "is_open"))).scalar()
    observed_days = (
        tracked_bars(bars, watchlist)
        .groupBy("ticker", to_calendar_date("ts").alias("calendar_date"))
        .agg(bool_or(is_finite("close_price")).alias("usable"))
    )
    is_usable = col("usable")
    status = (
        when(is_usable, "ok")
        .when(~is_usable, "unusable")
        .when(col("is_open"), "missing")
        .otherwise("closed")
    )
    return (
        watchlist.select("ticker", all_days.alias("days"))
        .select("ticker", inline("days"))
        .join(observed_days, ["ticker", "calendar_date"], "left")
        .select(
            "ticker",
            "calendar_date",
            coalesce(is_usable, lit(False)).alias("has_data"),
            status.alias("status"),
        )
    )


def trading_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of missing market days between each ticker's consecutive closes.

    A market day is one on which any ticker has a close.
    """
    calendar_window = Window.orderBy("trade_date")
    market_days = (
        usable_bars(bars)
        .select(to_calendar_date("ts").alias("trade_date"))
        .distinct()
        .select(
            "trade_date",
            row_number().over(calendar_window).alias("day_no"),
            lag("trade_date").over(calendar_window).alias("day_before"),
            lead("trade_date").over(calendar_window).alias("day_after"),
        )
    )
    # With only one row per date, both the unpartitioned window above and this broadcast stay small.
    closes = daily_closes(bars).join(broadcast(market_days), "trade_date")
    ticker_window = trade_date_window()
    return closes.select(
        "ticker",
        lag("day_after").over(ticker_window).alias("gap_start"),
        col("day_before").alias("gap_end"),
        (col("day_no") - lag("day_no").over(ticker_window) - 1).alias("missed_days"),
        lag("close_price").over(ticker_window).alias("close_before"),
        col("close_price").alias("close_after"),
    ).filter(col("missed_days") > 0)
