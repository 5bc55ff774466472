"""Signals that combine prices and sentiment.

Both sides are aggregated to one row per stock and day before joining, so these joins have no hot
keys. Individual mentions and author calls are matched to prices with the range-partitioned as-of
join instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    desc_nulls_last,
    explode,
    inline,
    lead,
    lit,
    max_by,
    product,
    sequence,
    signum,
    struct,
    try_divide,
    when,
)

from tapetalk.functions.numbers import (
    SCORE_UNITS,
    mean_score,
    pearson,
    has_multiple_values,
)
from tapetalk.functions.times import (
    to_calendar_date,
    from_epoch,
    hours,
    truncate_to_month,
    floor_epoch_seconds,
)
from tapetalk.operators.bars import trade_date_window, usable_bars
from tapetalk.operators.ordered import (
    RANGE_ID_COLUMN,
    asof_join,
    assign_range_ids,
    with_running_sum,
    top_n_per_group,
)
from tapetalk.operators.scoring import POLARITY_THRESHOLD_UNITS
from tapetalk.operators.sentiment import merge_totals, mention_totals

_POLARITY_THRESHOLD = POLARITY_THRESHOLD_UNITS / SCORE_UNITS
_COLLINEARITY_THRESHOLD = 0.999999


def join_quotes_and_sentiment(quotes: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Full outer join daily quotes and daily sentiment on stock and date."""
    join_keys = ["stock", "calendar_date"]
    prices = quotes.withColumnsRenamed(
        {"ticker": "stock", "quote_date": "calendar_date"}
    )
    daily_sentiment = sentiment.select(
        "stock",
        col("comment_date").alias("calendar_date"),
        "average_sentiment",
        "comment_count",
    )
    coverage = (
        when(col("comment_count").isNull(), "price_only")
        .when(col("current_price").isNull(), "talk_only")
        .otherwise("both")
    )
    return (
        prices.join(daily_sentiment, join_keys, "full")
        .withColumn("coverage", coverage)
        .fillna(0, ["comment_count"])
    )


def with_prior_sentiment(returns: DataFrame, totals: DataFrame) -> DataFrame:
    """Add to each return the sentiment from its previous trading day up to, but excluding, its trade date.

    ``totals`` are daily totals. A typical Monday covers Friday to Sunday, so there is no look-ahead.
    """
    lookback_date = explode(sequence("prev_date", date_sub("trade_date", 1)))
    return (
        returns.withColumn("comment_date", lookback_date)
        .join(
            totals.withColumnRenamed("stock", "ticker"),
            ["ticker", "comment_date"],
            "left",
        )
        .groupBy("ticker", "trade_date", "daily_return")
        .agg(
            coalesce(F.sum("comment_count"), lit(0)).alias("comment_count"),
            mean_score(F.sum("weighted_units"), F.sum("mention_count")).alias(
                "prior_sentiment"
            ),
        )
    )


def returns_by_sentiment(returns: DataFrame) -> DataFrame:
    """Summarise daily returns by month and prior sentiment bucket, including the exact median.

    ``returns`` is the output of :func:`with_prior_sentiment`. The buckets are ``positive``,
    ``neutral``, ``negative`` and ``silent`` (no mentions).
    """
    sentiment = F.round("prior_sentiment", 9)
    daily_return = col("daily_return")
    bucket = (
        when(sentiment.isNull(), "silent")
        .when(sentiment >= _POLARITY_THRESHOLD, "positive")
        .when(sentiment <= -_POLARITY_THRESHOLD, "negative")
        .otherwise("neutral")
    )
    keys = ["month_start", "bucket"]
    order_by = ["daily_return", "ticker", "trade_date"]
    bucketed = returns.select(
        truncate_to_month("trade_date").alias("month_start"),
        bucket.alias("bucket"),
        *order_by,
    )
    partitioned = assign_range_ids(bucketed, keys, order_by)
    summary = partitioned.groupBy(*keys).agg(
        count("*").alias("stock_days"),
        avg(daily_return).alias("mean_return"),
        avg((daily_return > 0).cast("int")).alias("up_share"),
    )
    is_median_row = F.abs(2 * col("place") - col("stock_days") - 1) <= 1
    # The summary has at most four rows per month, so it is safe to broadcast.
    return (
        with_running_sum(partitioned, keys, order_by, lit(1), "place")
        .drop(RANGE_ID_COLUMN)
        .join(broadcast(summary), keys)
        .filter(is_median_row)
        .groupBy(*summary.columns)
        .agg(avg(daily_return).alias("median_return"))
        .select(*keys, "stock_days", "mean_return", "median_return", "up_share")
    )


def price_at_mention(
    mentions: DataFrame, bars: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """As-of join each mention to the latest valid bar at or before the second it was written.

    ``mentions`` must have ``created_utc``. A bar older than ``max_age_days`` is treated as missing.
    """
    written_at = from_epoch(floor_epoch_seconds("created_utc")).alias("written_at")
    prices = (
        usable_bars(bars)
        .groupBy(col("ticker").alias("stock"), col("ts").alias("bar_ts"))
        .agg(max_by("close_price", "seq").alias("close_price"))
    )
    events = mentions.select("comment_id", "stock", written_at)
    matched = asof_join(
        events, prices, "stock", "written_at", "bar_ts", spread_by="comment_id"
    )
    is_fresh = col("written_at") - col("bar_ts") <= hours(24 * max_age_days)
    return matched.withColumns(
        {name: when(is_fresh, col(name)) for name in ("bar_ts", "close_price")}
    )


def lead_lag(
    returns: DataFrame, sentiment: DataFrame, max_lag: int = 3, min_pairs: int = 10
) -> DataFrame:
    """Correlate each stock's daily sentiment with its returns up to ``max_lag`` trading days later or earlier."""
    shifted_returns = array(
        *(
            struct(
                lit(lag).alias("lag_days"),
                lead("daily_return", lag)
                .over(trade_date_window())
                .alias("other_return"),
            )
            for lag in range(-max_lag, max_lag + 1)
        )
    )
    returns_with_lags = returns.select(
        col("ticker").alias("stock"),
        col("trade_date").alias("comment_date"),
        shifted_returns.alias("lags"),
    )
    return (
        returns_with_lags.join(sentiment, ["stock", "comment_date"])
        .select("stock", "average_sentiment", inline("lags"))
        .filter(col("other_return").isNotNull())
        .groupBy("stock", "lag_days")
        .agg(
            count("*").cast("int").alias("pair_count"),
            pearson("average_sentiment", "other_return").alias("correlation"),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def with_forward_returns(
    events: DataFrame, closes: DataFrame, horizons: Sequence[int], spread_by: str
) -> DataFrame:
    """Add the latest close on or before each event's ``comment_date``, and the forward returns from it.

    ``return_<n>`` runs to the stock's n-th close after that day, and is null if there is none.
    """
    close = col("close_price")
    forward_returns = closes.select(
        col("ticker").alias("stock"),
        col("trade_date").alias("base_date"),
        close.alias("base_close"),
        *(
            (lead(close, n).over(trade_date_window()) / close - 1).alias(f"return_{n}")
            for n in horizons
        ),
    )
    return asof_join(
        events,
        forward_returns,
        "stock",
        "comment_date",
        "base_date",
        spread_by=spread_by,
    )


def author_hit_rates(
    mentions: DataFrame, closes: DataFrame, horizon: int = 5, min_calls: int = 3
) -> DataFrame:
    """Compute how often each author's daily sentiment on a stock matched the sign of its forward return.

    ``mentions`` must be scored and have ``author_id`` and ``comment_date``.
    """
    total_units = F.sum("score_units")
    direction = col("direction")
    calls = (
        mentions.filter(col("author_id").isNotNull())
        .groupBy("author_id", "stock", "comment_date")
        .agg(
            when(
                F.abs(total_units) >= POLARITY_THRESHOLD_UNITS * count("*"),
                signum(total_units),
            ).alias("direction")
        )
        .filter(direction.isNotNull())
    )
    gain = direction * col(f"return_{horizon}")
    return (
        with_forward_returns(calls, closes, [horizon], "author_id")
        .filter(gain.isNotNull())
        .groupBy("author_id")
        .agg(
            count("*").alias("call_count"),
            count_if(gain > 0).alias("hit_count"),
            (count_if(gain > 0) / count("*")).alias("hit_rate"),
            avg(gain).alias("mean_gain"),
        )
        .filter(col("call_count") >= min_calls)
    )


def comments_on_big_moves(
    returns: DataFrame, mentions: DataFrame, min_move: float = 0.05, top_n: int = 3
) -> DataFrame:
    """Return the most upvoted comments about a stock on each day that it moved by ``min_move`` or more.

    ``mentions`` must be scored and have ``comment_date`` and ``upvotes``.
    """
    join_keys = ["ticker", "trade_date"]
    comments = mentions.withColumnsRenamed(
        {"stock": "ticker", "comment_date": "trade_date"}
    )
    top_comments = top_n_per_group(
        comments,
        join_keys,
        [desc_nulls_last("upvotes"), "comment_id"],
        top_n,
        "comment_rank",
    )
    return top_comments.join(
        returns.filter(F.abs("daily_return") >= min_move), join_keys
    ).select(
        *join_keys,
        "comment_rank",
        "daily_return",
        "comment_id",
        "upvotes",
        mean_score("score_units").alias("score"),
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute the equal-weighted mean return for each trading day."""
    return returns.groupBy("trade_date").agg(avg("daily_return").alias("market_return"))


def regress_returns(
    returns: DataFrame, market: DataFrame, min_days: int = 20
) -> DataFrame:
    """Regress each ticker's return on the market return and its prior sentiment, using least squares.

    ``returns`` is the output of :func:`with_prior_sentiment`. The normal equations are solved from
    covariances computed in one pass. The fit is null where a series is constant or the regressors
    are collinear.
    """
    variables = {"y": "daily_return", "m": "market_return", "s": "prior_sentiment"}
    # Market returns have one row per date, so they are safe to broadcast.
    observations = returns.filter(col("prior_sentiment").isNotNull()).join(
        broadcast(market), "trade_date"
    )
    moments = observations.groupBy("ticker").agg(
        count("*").cast("int").alias("day_count"),
        (
            has_multiple_values(variables["y"])
            & has_multiple_values(variables["m"])
            & has_multiple_values(variables["s"])
        ).alias("all_vary"),
        *(avg(name).alias(alias) for alias, name in variables.items()),
        *(
            covar_pop(variables[a], variables[b]).alias(a + b)
            for a, b in ("yy", "mm", "ss", "ms", "my", "sy")
        ),
    )
    y, m, s, yy, mm, ss, ms, my, sy = map(col, "y m s yy mm ss ms my sy".split())
    is_solvable = col("all_vary") & (ms * ms <= _COLLINEARITY_THRESHOLD * mm * ss)
    market_beta = try_divide(my * ss - sy * ms, mm * ss - ms * ms)
    sentiment_beta = try_divide(sy * mm - my * ms, mm * ss - ms * ms)
    estimates: dict[str, Column] = {
        "intercept": y - market_beta * m - sentiment_beta * s,
        "market_beta": market_beta,
        "sentiment_beta": sentiment_beta,
        "r_squared": try_divide(market_beta * my + sentiment_beta * sy, yy),
    }
    return moments.filter(col("day_count") >= min_days).select(
        "ticker",
        "day_count",
        *(when(is_solvable, value).alias(name) for name, value in estimates.items()),
    )


def backtest(
    returns: DataFrame, mentions: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Backtest a long/short strategy on point-in-time sentiment.

    ``mentions`` must have ``comment_date`` and ``fetched_at``. A position is set at the start of
    ``prev_date``, using comments from the preceding ``lookback_days`` that had been fetched by then.
    It is long if they are bullish and short if they are bearish. Positions are equal-weighted, with
    no transaction costs.
    """
    totals_by_fetch_date = mention_totals(
        mentions,
        "stock",
        "comment_date",
        to_calendar_date("fetched_at").alias("fetched_on"),
    )
    signal_dates = sequence(
        date_add("comment_date", 1), date_add("comment_date", lookback_days)
    )
    available_totals = totals_by_fetch_date.withColumn(
        "prev_date", explode(signal_dates)
    ).filter("fetched_on < prev_date")
    units = col("weighted_units")
    threshold = col("mention_count") * POLARITY_THRESHOLD_UNITS
    positions = merge_totals(
        available_totals, col("stock").alias("ticker"), "prev_date"
    ).withColumn("side", when(units >= threshold, 1).when(units <= -threshold, -1))
    side = col("side")
    daily_return = col("daily_return")
    portfolio_returns = (
        returns.join(positions, ["ticker", "prev_date"], "left")
        .groupBy("trade_date")
        .agg(
            count_if(side > 0).cast("int").alias("long_count"),
            count_if(side < 0).cast("int").alias("short_count"),
            coalesce(avg(side * daily_return), lit(0.0)).alias("strategy_return"),
            avg(daily_return).alias("held_return"),
        )
    )

    def compound_returns(return_col: str) -> Column:
        # The unpartitioned window is safe because there is only one row per trading day.
        return product(1 + col(return_col)).over(Window.orderBy("trade_date"))

    equity_curves = {
        "equity": compound_returns("strategy_return"),
        "benchmark_equity": compound_returns("held_return"),
    }
    return portfolio_returns.withColumns(equity_curves).drop("held_return")
