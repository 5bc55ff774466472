"""Daily quotes: closing prices and their change from the previous close in the same month."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, when

from tapetalk.functions.numbers import finite_or_null, round_to_cents
from tapetalk.functions.times import hours, truncate_to_month
from tapetalk.operators.bars import daily_closes, last_closes

QUOTE_SCHEMA = "ticker string, quote_date date, current_price double, change double, change_percent double"
QUOTE_KEY = ["ticker", "quote_date"]
QUOTE_VALUE_COLUMNS = ["current_price", "change", "change_percent"]

LATE_THRESHOLD_HOURS = 24


def base_price(prev_close: Column, close: Column) -> Column:
    """Return the previous close, falling back to the current close if it is null or zero."""
    return when(prev_close != 0, prev_close).otherwise(close)


def with_previous_close(closes: DataFrame, across_months: bool = False) -> DataFrame:
    """Add ``prev_close``, the baseline for each day's change. By default it resets each month."""
    partition_cols = (
        ["ticker"] if across_months else ["ticker", truncate_to_month("trade_date")]
    )
    prev_close = lag("close_price").over(
        Window.partitionBy(*partition_cols).orderBy("trade_date")
    )
    return closes.withColumn("prev_close", prev_close).withColumn(
        "prev_close", base_price(col("prev_close"), col("close_price"))
    )


def with_changes(closes: DataFrame) -> DataFrame:
    """Add the unrounded ``change`` and ``change_percent`` relative to ``prev_close``."""
    prev_close = col("prev_close")
    change = col("close_price") - prev_close
    change_percent = when(prev_close == 0, 0.0).otherwise(change / prev_close * 100)
    return closes.withColumns({"change": change, "change_percent": change_percent})


def closes_to_quotes(closes: DataFrame) -> DataFrame:
    """Convert closes with ``prev_close`` to quotes, rounding only after computing the changes."""
    return with_changes(closes).select(
        "ticker",
        col("trade_date").alias("quote_date"),
        round_to_cents(col("close_price")).alias("current_price"),
        round_to_cents(col("change")).alias("change"),
        round_to_cents(col("change_percent")).alias("change_percent"),
    )


def monthly_quotes(
    bars: DataFrame, keep_nan: bool = False, across_months: bool = False
) -> DataFrame:
    """Return one quote for each ticker and day that has a close.

    Invalid bars are skipped. With ``keep_nan``, a day whose last bar is invalid gets a NaN close
    instead, which propagates to the next day's changes, as in series published without cleaning.
    """
    if keep_nan:
        close_or_nan = coalesce(finite_or_null("close_price"), lit(math.nan))
        closes = last_closes(bars).withColumn("close_price", close_or_nan)
    else:
        closes = daily_closes(bars)
    return closes_to_quotes(with_previous_close(closes, across_months))


def find_inconsistent_changes(quotes: DataFrame) -> DataFrame:
    """Return quotes whose ``change`` does not match the difference from the previous price.

    ``quotes`` must have one row per ticker and date. A one-cent rounding difference is tolerated.
    """
    closes = quotes.select(
        "ticker",
        col("quote_date").alias("trade_date"),
        round_to_cents(col("current_price").cast("double")).alias("close_price"),
        round_to_cents(col("change").cast("double")).alias("stated_change"),
    )
    stated = col("stated_change")
    implied = round_to_cents(col("change"))
    return (
        with_changes(with_previous_close(closes))
        .filter(round_to_cents(F.abs(stated - implied)) > 0.01)
        .select(
            "ticker",
            col("trade_date").alias("quote_date"),
            stated,
            implied.alias("implied_change"),
        )
    )


def is_late_bar() -> Column:
    return col("fetched_at") > col("ts") + hours(LATE_THRESHOLD_HOURS)


def quote_corrections(old_quotes: DataFrame, new_quotes: DataFrame) -> DataFrame:
    """Return the inserts and updates in ``new_quotes`` relative to ``old_quotes``."""

    def nest_values(quotes: DataFrame, struct_col: str) -> DataFrame:
        return quotes.select(*QUOTE_KEY, struct(*QUOTE_VALUE_COLUMNS).alias(struct_col))

    suffixes = dict(zip(QUOTE_VALUE_COLUMNS, ("price", "change", "percent")))
    return (
        nest_values(new_quotes, "new")
        .join(nest_values(old_quotes, "old"), QUOTE_KEY, "left")
        .filter(~col("new").eqNullSafe(col("old")))
        .select(
            *QUOTE_KEY,
            when(col("old").isNull(), "insert").otherwise("update").alias("action"),
            *(
                col(side)[field].alias(f"{side}_{suffix}")
                for side in ("old", "new")
                for field, suffix in suffixes.items()
            ),
        )
    )


def apply_corrections(quotes: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the output of :func:`quote_corrections` into ``quotes``."""
    corrected = corrections.select(
        *QUOTE_KEY,
        col("new_price").alias("current_price"),
        col("new_change").alias("change"),
        col("new_percent").alias("change_percent"),
    )
    return quotes.join(corrections, QUOTE_KEY, "left_anti").unionByName(corrected)
