"""Forecast next-day comment volume for each stock.

Volume has weekly seasonality and spikes. The forecast therefore blends the stock's rolling median, which
is robust to spikes, with the previous day's count and scales it by a weekday factor. Training estimates
the weekday factors and selects the window length and blend weight with the lowest mean absolute error.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    reverse,
    sequence,
    sort_array,
    try_element_at,
    unix_date,
    weekday,
)

from tapetalk.stores.scratch import checkpointed

HISTORY_DAYS = (7, 14, 28)
YESTERDAY_WEIGHTS = (0.0, 0.1, 0.25, 0.5, 1.0)


@dataclass(frozen=True)
class VolumeModel:
    """Volume forecast parameters. ``weekday_factors`` start with Monday and average 1."""

    weekday_factors: tuple[float, ...]
    history_days: int
    yesterday_weight: float

    def prediction(self) -> Column:
        """Return the forecast expression for the output of :func:`_with_history_features`."""
        level = col(f"median_{self.history_days}")
        blend = level + (col("yesterday") - level) * self.yesterday_weight
        return greatest(blend * col("factor"), lit(0.0))


def forecast_volume(
    counts: DataFrame, watchlist: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Train on all days before ``first_day``, then make one-day-ahead forecasts through ``last_day``.

    ``counts`` has a ``comment_count`` per ``stock`` and ``comment_date``; missing days count as 0.
    """
    day = col("comment_date")
    counts = checkpointed(counts.filter(day <= last_day))
    daily_totals = dict(
        counts.filter(day < first_day)
        .groupBy(day)
        .agg(F.sum("comment_count"))
        .collect()
    )
    train_start = min(daily_totals, default=first_day)
    factors = _weekday_factors(daily_totals, train_start, first_day)

    grid = _build_relevant_day_grid(counts, watchlist, first_day, last_day).filter(
        day.between(train_start, last_day)
    )
    grid = grid.join(counts, ["stock", "comment_date"], "left").fillna(
        0, ["comment_count"]
    )
    features = checkpointed(_with_history_features(grid, factors))

    candidates = [
        VolumeModel(factors, *params)
        for params in product(HISTORY_DAYS, YESTERDAY_WEIGHTS)
    ]
    mae_exprs = (
        F.round(avg(F.abs(m.prediction() - col("comment_count"))), 9)
        for m in candidates
    )
    scores = [
        mae or 0.0 for mae in features.filter(day < first_day).agg(*mae_exprs).first()
    ]
    model = candidates[scores.index(min(scores))]
    return features.filter(day >= first_day).select(
        "stock",
        day.alias("forecast_date"),
        col("comment_count").alias("actual_count"),
        model.prediction().alias("predicted_count"),
    )


def _build_relevant_day_grid(
    counts: DataFrame, watchlist: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build a date spine per watchlist stock, covering the longest lookback around each mention and forecast date.

    Every model correctly predicts 0 on other days. Skipping them means an outlier date adds weeks, not centuries.
    """
    block_days = max(HISTORY_DAYS)
    stocks = watchlist.select(col("ticker").alias("stock"))
    forecast_dates = stocks.withColumn(
        "comment_date", explode(sequence(lit(first_day), lit(last_day)))
    )
    block = floor(unix_date("comment_date") / block_days).cast("int")
    block_start = date_from_unix_date(col("block") * block_days)
    return (
        forecast_dates.union(
            counts.join(stocks, "stock").select("stock", "comment_date")
        )
        .select("stock", explode(sequence(block - 1, block + 1)).alias("block"))
        .distinct()
        .select(
            "stock",
            explode(sequence(block_start, block_start + (block_days - 1))).alias(
                "comment_date"
            ),
        )
    )


def _weekday_factors(
    daily_totals: dict[date, int], start: date, end: date
) -> tuple[float, ...]:
    """Return the ratio of each weekday's mean to the overall mean, smoothed by adding one average day to each."""
    by_weekday: list[list[int]] = [[] for _ in range(7)]
    for offset in range((end - start).days):
        day = start + timedelta(days=offset)
        by_weekday[day.weekday()].append(daily_totals.get(day, 0))
    overall_mean = (
        sum(daily_totals.values()) / (end - start).days if daily_totals else 1.0
    )
    return tuple(
        (sum(totals) + overall_mean) / (len(totals) + 1) / overall_mean
        for totals in by_weekday
    )


def _with_history_features(grid: DataFrame, factors: tuple[float, ...]) -> DataFrame:
    """Add the weekday factor, plus the one-day lag and trailing medians of the seasonally adjusted counts."""
    lookback_window = (
        Window.partitionBy("stock")
        .orderBy("comment_date")
        .rowsBetween(-max(HISTORY_DAYS), -1)
    )
    factor = lit(list(factors))[weekday("comment_date")]
    history = col("history")

    def rolling_median(days: int) -> Column:
        sorted_counts = sort_array(F.slice(reverse(history), 1, days))
        size = least(F.size(history), lit(days))
        lower, upper = (
            get(sorted_counts, (n / 2).cast("int")) for n in (size - 1, size)
        )
        return coalesce((lower + upper) / 2, lit(0.0))

    return (
        grid.withColumn("factor", factor)
        .withColumn(
            "history",
            collect_list(col("comment_count") / col("factor")).over(lookback_window),
        )
        .withColumn("yesterday", coalesce(try_element_at(history, lit(-1)), lit(0.0)))
        .withColumns({f"median_{days}": rolling_median(days) for days in HISTORY_DAYS})
        .drop("history")
    )
