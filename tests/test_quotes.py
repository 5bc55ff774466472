"""Tests for daily closes and quotes, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date, timedelta
from math import copysign, inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col

from tapetalk.functions.numbers import round_to_cents
from tapetalk.operators.bars import daily_closes, month_calendar, unpivot_frames
from tapetalk.operators.quotes import monthly_quotes
from tapetalk.schemas import PRICE_BARS
from tests.builders import NOON, bar, frame
from tests.compare import assert_rows, collect_rows

# Each row is (date, close, expected price, expected change, expected percent change).
SERIES = {
    "a gap is bridged": [
        ("2024-10-01", 100.0, 100.0, 0.0, 0.0),
        ("2024-10-02", 110.0, 110.0, 10.0, 10.0),
        ("2024-10-07", 99.0, 99.0, -11.0, -10.0),
    ],
    "every month of every year starts afresh": [
        ("2023-10-31", 50.0, 50.0, 0.0, 0.0),
        ("2024-10-31", 99.0, 99.0, 0.0, 0.0),
        ("2024-11-01", 120.0, 120.0, 0.0, 0.0),
    ],
    "a close of zero is no base": [
        ("2024-10-01", 10.0, 10.0, 0.0, 0.0),
        ("2024-10-02", 0.0, 0.0, -10.0, -100.0),
        ("2024-10-03", 0.0, 0.0, 0.0, 0.0),
        ("2024-10-04", 5.0, 5.0, 0.0, 0.0),
    ],
    "rounding comes last": [
        ("2024-10-01", 1.004, 1.0, 0.0, 0.0),
        ("2024-10-02", 1.006, 1.01, 0.0, 0.2),
    ],
    "the double is rounded, not its text": [("2024-10-01", 1.015, 1.01, 0.0, 0.0)],
}


def make_bars(spark, closes):
    return frame(
        spark,
        PRICE_BARS,
        [bar(seq, "AAPL", *row[:2]) for seq, row in enumerate(closes)],
    )


def assert_quotes(quotes, series):
    assert_rows(
        quotes,
        [("AAPL", date.fromisoformat(day), *values) for day, _, *values in series],
    )


@pytest.mark.parametrize("series", SERIES.values(), ids=SERIES)
def test_monthly_quotes(spark, series):
    assert_quotes(monthly_quotes(make_bars(spark, series)), series)


def test_computes_changes_across_months_when_enabled(spark):
    series = [
        ("2024-10-31", 100.0, 100.0, 0.0, 0.0),
        ("2024-11-01", 120.0, 120.0, 20.0, 20.0),
    ]
    assert_quotes(monthly_quotes(make_bars(spark, series), across_months=True), series)


@pytest.mark.parametrize("unusable", [nan, None, inf])
def test_invalid_close_is_skipped_or_propagates_nan_to_next_day(spark, unusable):
    first = ("2024-10-01", 200.0, 200.0, 0.0, 0.0)
    last = ("2024-10-04", 220.5, 220.5, 10.5, 5.0)
    nan_series = [
        first,
        ("2024-10-02", unusable, nan, nan, nan),
        ("2024-10-03", 210.0, 210.0, nan, nan),
        last,
    ]
    bars = make_bars(spark, nan_series)
    assert_quotes(monthly_quotes(bars, keep_nan=True), nan_series)
    assert_quotes(
        monthly_quotes(bars), [first, ("2024-10-03", 210.0, 210.0, 10.0, 5.0), last]
    )


def test_rounding_matches_numpy_without_negative_zero(spark):
    values = spark.range(-20_000, 20_001).select((col("id") / 1000).alias("value"))
    raw, rounded = np.array(
        collect_rows(values.select("value", round_to_cents(col("value"))))
    ).T
    assert (rounded == raw.round(2)).all()
    assert all(copysign(1, zero) == 1 for zero in rounded[rounded == 0])


def test_daily_close_uses_latest_valid_bar(spark):
    bars = [
        bar(9, "AAPL", "2024-10-01 10:00", 1.0),
        bar(2, "AAPL", "2024-10-01 16:00", 2.0),
        bar(3, "AAPL", "2024-10-01 16:00", 3.0),
        bar(4, "AAPL", "2024-10-01 23:59:59.999999", nan),
    ]
    assert_rows(
        daily_closes(frame(spark, PRICE_BARS, bars * 2)),
        [("AAPL", date(2024, 10, 1), 3.0)],
    )


@pytest.mark.parametrize(
    "day, length",
    [(date(2024, 2, 9), 29), (date(2023, 2, 1), 28), (date(2024, 12, 31), 31)],
)
def test_month_calendar_includes_every_day(spark, day, length):
    calendar = month_calendar(frame(spark, "day date", [(day,), (day,)]), "day")
    assert_rows(
        calendar, [(day.replace(day=1) + timedelta(days=n),) for n in range(length)]
    )


def test_unpivots_single_ticker_frame(spark):
    frames = frame(
        spark,
        "frame_id bigint, ts timestamp_ntz, close_brk_b double",
        [(1, NOON, 0.0), (2, NOON, nan)],
    )
    assert_rows(unpivot_frames(frames), [(1, "BRK-B", NOON, 0.0)])
