"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    last_day,
    lit,
    sequence,
    substring,
    trunc,
    unix_micros,
    when,
)

from tapetalk.functions.numbers import as_column

SECONDS_PER_DAY = 86_400

# Epoch seconds at the start of the years 1 and 10000.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800

TIME_OF_DAY = r"\d\d?(?::\d\d?(?::\d\d?(?:\.\d+)?)?)?(?: ?[AP]M)?(?: ?(?:Z|UTC|GMT|[+-]\d\d(?::?\d\d)?))?"
_LENIENT_DATE_PATTERN = (
    rf"^\s*(?!0000)\d{{4}}(?:-\d\d?(?:-\d\d?(?:(?:T| +){TIME_OF_DAY})?)?)?\s*\z"
)


def to_utc(dt: date | datetime) -> datetime:
    """Convert to a timezone-aware UTC datetime. Dates map to midnight; naive datetimes are assumed UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: date | datetime) -> Column:
    return lit(to_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_bounds(year: int, month: int) -> tuple[date, date]:
    """Return the first day of the month and the first day of the next month."""
    return date(year, month, 1), date(year + month // 12, month % 12 + 1, 1)


def hours(count: int) -> Column:
    return expr(f"INTERVAL {count} HOURS")


def floor_epoch_seconds(epoch: Column | str) -> Column:
    """Floor epoch seconds to a bigint. Returns null for null, NaN or values outside the years 1 to 9999."""
    epoch = as_column(epoch)
    return when(
        (epoch >= _MIN_EPOCH_SECONDS) & (epoch < _MAX_EPOCH_SECONDS_EXCLUSIVE),
        floor(epoch),
    )


def utc_date(epoch: Column | str) -> Column:
    """Convert epoch seconds to a UTC date. Returns null whenever :func:`floor_epoch_seconds` does."""
    return date_from_unix_date(
        floor(floor_epoch_seconds(epoch) / SECONDS_PER_DAY).cast("int")
    )


def from_epoch(seconds: Column | str) -> Column:
    """Convert integer epoch seconds to a ``timestamp_ntz``."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + as_column(seconds) * expr(
        "INTERVAL 1 SECOND"
    )


def to_epoch(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to exact decimal epoch seconds."""
    return (as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(18, 6)"
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    micros = unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01'") + micros


def to_calendar_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def date_text(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return as_column(date_col).cast("string")


def month_text(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(date_text(date_col), 1, 7)


def year_and_month(date_col: Column | str) -> tuple[Column, Column]:
    """Return the zero-padded ``Year`` and ``Month`` partition columns for a date."""
    date_str = date_text(date_col)
    return substring(date_str, 1, 4).alias("Year"), substring(date_str, 6, 2).alias(
        "Month"
    )


def days_of_month(date_col: Column | str) -> Column:
    """Return an array of all dates in the given date's month."""
    return sequence(truncate_to_month(date_col), last_day(date_col))


def parse_date_lenient(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd``, allowing surrounding whitespace, single-digit fields, a trailing time and
    a missing day or month. Returns null for other formats and invalid calendar dates.
    """
    text = as_column(text)
    return when(text.rlike(_LENIENT_DATE_PATTERN), text.try_cast("date"))


def parse_date_strict(text: Column | str) -> Column:
    """Parse a valid date in exact ``yyyy-MM-dd`` format, returning null otherwise."""
    text = as_column(text)
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
