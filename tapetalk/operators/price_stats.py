"""Statistics over the daily closes and returns produced by :mod:`tapetalk.operators.bars`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    first,
    max_by,
    min_by,
    percentile_approx,
    product,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from tapetalk.functions.times import truncate_to_month
from tapetalk.operators.bars import trade_date_window
from tapetalk.operators.ordered import with_row_number, top_n_per_group

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Standard MACD spans, in trading days.
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9


def _count(condition: Column) -> Column:
    return count_if(condition).cast("int")


def monthly_performance(returns: DataFrame) -> DataFrame:
    """Compute each ticker's monthly return and volatility, ranked by return within each month."""
    daily_return = col("daily_return")
    month_return = (
        max_by("close_price", "trade_date") / min_by("prev_close", "trade_date") - 1
    )
    monthly_stats = returns.groupBy(
        "ticker", truncate_to_month("trade_date").alias("month_start")
    ).agg(
        count("*").cast("int").alias("return_days"),
        _count(daily_return > 0).alias("up_days"),
        _count(daily_return < 0).alias("down_days"),
        month_return.alias("month_return"),
        stddev_samp(daily_return).alias("volatility"),
    )
    ranked = with_row_number(
        monthly_stats, ["month_start"], [desc("month_return"), "ticker"], "month_rank"
    )
    return ranked.select(*monthly_stats.columns, col("month_rank").cast("int"))


def rolling_stats(closes: DataFrame) -> DataFrame:
    """Add rolling means, standard deviation, high and low over 5 or 20 closes; null until a window is full."""
    row_number = F.row_number().over(trade_date_window())

    def rolling_agg(days: int, agg_func) -> Column:
        frame = trade_date_window().rowsBetween(1 - days, Window.currentRow)
        return when(row_number >= days, agg_func("close_price").over(frame))

    return closes.withColumns(
        {
            "mean_5": rolling_agg(5, avg),
            "mean_20": rolling_agg(20, avg),
            "stddev_20": rolling_agg(20, stddev_samp),
            "high_20": rolling_agg(20, F.max),
            "low_20": rolling_agg(20, F.min),
        }
    )


def top_movers(returns: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` gainers and losers for each day."""
    daily_return = col("daily_return")
    movers = returns.filter(daily_return != 0).withColumn(
        "side", when(daily_return > 0, "gain").otherwise("loss")
    )
    order_by = [F.abs(daily_return).desc(), "ticker"]
    return top_n_per_group(
        movers, ["trade_date", "side"], order_by, n, "mover_rank"
    ).select(
        "trade_date", "side", "mover_rank", "ticker", "close_price", "daily_return"
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    close = col("close_price")
    trade_date = col("trade_date")
    drawdowns = closes.withColumn(
        "peak", F.max(close).over(trade_date_window())
    ).withColumn("drawdown", 1 - close / col("peak"))
    drawdown_window = Window.partitionBy("ticker").orderBy(
        desc("drawdown"), "trade_date"
    )
    worst_drawdown = first(struct("drawdown", "peak", "trade_date")).over(
        drawdown_window
    )
    has_drawdown = col("worst.drawdown") > 0
    at_peak = has_drawdown & (close >= col("worst.peak"))
    trough_date = col("worst.trade_date")
    return (
        drawdowns.withColumn("worst", worst_drawdown)
        .groupBy("ticker")
        .agg(
            F.max("drawdown").alias("max_drawdown"),
            F.min(when(at_peak, trade_date)).alias("peak_date"),
            F.min(when(has_drawdown, trough_date)).alias("trough_date"),
            F.min(when(at_peak & (trade_date > trough_date), trade_date)).alias(
                "recovery_date"
            ),
        )
    )


def equal_weight_index(returns: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute an equal-weighted index by compounding each day's mean return."""
    daily_return = col("daily_return")
    daily_stats = returns.groupBy("trade_date").agg(
        count("*").cast("int").alias("member_count"),
        _count(daily_return > 0).alias("risers"),
        _count(daily_return < 0).alias("fallers"),
        avg(daily_return).alias("mean_return"),
    )
    # An unpartitioned window is safe here because there is only one row per trading day.
    growth = product(1 + col("mean_return")).over(Window.orderBy("trade_date"))
    return daily_stats.withColumn("index_level", base_level * growth)


def return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of daily returns per month, with relative rank error at most 1/``accuracy``."""
    estimates = percentile_approx(
        "daily_return", list(RETURN_QUANTILES.values()), accuracy
    )
    return (
        returns.groupBy(truncate_to_month("trade_date").alias("month_start"))
        .agg(count("*").alias("return_count"), estimates.alias("estimates"))
        .select(
            "month_start",
            "return_count",
            *(
                col("estimates")[i].alias(name)
                for i, name in enumerate(RETURN_QUANTILES)
            ),
        )
    )


def macd(closes: DataFrame) -> DataFrame:
    """Compute each ticker's fast and slow exponential moving averages (EMAs), MACD and signal line.

    EMAs are recursive and cannot be expressed as window functions. Each ticker's history is collected
    into one row, and NumPy steps through the days, vectorized across all tickers in a batch.
    """
    history = sort_array(collect_list(struct("trade_date", "close_price")))
    return (
        closes.groupBy("ticker")
        .agg(history.alias("days"))
        .mapInArrow(
            _macd_of_batches,
            "ticker string, trade_date date, ema_12 double, ema_26 double, macd double, "
            "signal_line double",
        )
    )


def _macd_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["days"].value_lengths().to_numpy()
        days = batch["days"].flatten()
        closes = days.field("close_price").to_numpy()
        fast_ema = _exponential_moving_average(closes, lengths, FAST_SPAN)
        slow_ema = _exponential_moving_average(closes, lengths, SLOW_SPAN)
        yield pa.record_batch(
            {
                "ticker": batch["ticker"].take(
                    np.repeat(np.arange(len(lengths)), lengths)
                ),
                "trade_date": days.field("trade_date"),
                "ema_12": fast_ema,
                "ema_26": slow_ema,
                "macd": fast_ema - slow_ema,
                "signal_line": _exponential_moving_average(
                    fast_ema - slow_ema, lengths, SIGNAL_SPAN
                ),
            }
        )


def _exponential_moving_average(
    values: np.ndarray, lengths: np.ndarray, span: int
) -> np.ndarray:
    """Compute the EMA of each series concatenated in ``values``, seeded with its first value."""
    ema = values.copy()
    offsets = np.cumsum(lengths) - lengths
    for step in range(1, lengths.max(initial=0)):
        idx = offsets[lengths > step] + step
        ema[idx] = ema[idx - 1] + (values[idx] - ema[idx - 1]) * 2 / (span + 1)
    return ema
