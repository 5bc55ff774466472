"""Encode, decode and validate JSON quote and sentiment messages.

All transformations are stateless, so they support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    when,
)

from tapetalk.functions.json_text import parse_object, normalize_json
from tapetalk.functions.numbers import is_finite
from tapetalk.functions.times import date_text, parse_date_lenient, parse_date_strict
from tapetalk.operators.sizes import ensure_parallelism
from tapetalk.schemas import QUOTE_FIELDS, SENTIMENT_FIELDS

MAX_TICKER_LENGTH = 10

QUOTE_COLUMNS = [name for _, name, _ in QUOTE_FIELDS]
SENTIMENT_COLUMNS = [name for _, name, _ in SENTIMENT_FIELDS]
POSITION_COLUMNS = ["msg_partition", "msg_offset"]

# Sort columns that order messages for the same record from oldest to newest.
SEND_ORDER = ["sent_at", "msg_offset", "msg_partition"]

Fields = tuple[tuple[str, str, str], ...]


def wire_columns(fields: Fields) -> list[Column]:
    """Return the decoded columns aliased to their wire-format names."""
    return [col(name).alias(wire_name) for wire_name, name, _ in fields]


def wire_schema(fields: Fields) -> str:
    return ", ".join(f"`{wire_name}` {data_type}" for wire_name, _, data_type in fields)


def _encode_payload(fields: Fields) -> Column:
    return to_json(struct(*wire_columns(fields))).cast("binary").alias("msg_value")


def encode_quotes(quotes: DataFrame) -> DataFrame:
    """Encode each quote as a message with a null key."""
    null_key = lit(None).cast("binary").alias("msg_key")
    formatted = quotes.withColumn("date_text", date_text("quote_date"))
    return formatted.select(null_key, _encode_payload(QUOTE_FIELDS))


def encode_sentiment(sentiment: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode one message per stock and day, keyed by stock."""
    key = col("stock").cast("binary").alias("msg_key")
    formatted = sentiment.withColumn("date_text", date_text("comment_date"))
    return formatted.select(key, _encode_payload(SENTIMENT_FIELDS), *extra_cols)


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def _decode(messages: DataFrame, fields: Fields) -> DataFrame:
    string_fields = [
        wire_name for wire_name, _, data_type in fields if data_type == "string"
    ]
    json_text = normalize_json("make_valid_utf8(string(msg_value))", string_fields)
    record = parse_object(json_text, f"struct<{wire_schema(fields)}, _seal string>")
    # Wrap the expression in a generator so downstream filters do not re-parse each message.
    columns = inline(array(expr(record))).alias(
        *(name for _, name, _ in fields), "_seal"
    )
    return ensure_parallelism(messages).select("*", columns).drop("_seal")


def decode_quotes(messages: DataFrame, number_type: str = "float") -> DataFrame:
    """Add the five quote fields and ``quote_date``. Malformed messages are kept with null fields.

    Consumers store 32-bit floats; pass ``double`` to preserve the precision that was sent.
    """
    fields = tuple(
        (wire_name, name, number_type if data_type == "float" else data_type)
        for wire_name, name, data_type in QUOTE_FIELDS
    )
    return _decode(messages, fields).withColumn(
        "quote_date", parse_date_lenient("date_text")
    )


def decode_sentiment(messages: DataFrame) -> DataFrame:
    """Add the four sentiment fields and ``comment_date``, which is null for malformed dates."""
    return _decode(messages, SENTIMENT_FIELDS).withColumn(
        "comment_date", parse_date_strict("date_text")
    )


def has_no_fields(columns: list[str]) -> Column:
    """Return whether all of the given columns are null."""
    return coalesce(
        *(when(col(name).isNotNull(), False) for name in columns), lit(True)
    )


def _first_validation_error(
    columns: list[str], field_checks: dict[str, Column]
) -> Column:
    checks = {
        "empty": coalesce(length("msg_value"), lit(0)) == 0,
        "no_fields": has_no_fields(columns),
        **field_checks,
    }
    return coalesce(*(when(condition, reason) for reason, condition in checks.items()))


def _quote_value_checks() -> dict[str, Column]:
    return {
        "bad_price": ~is_finite("current_price"),
        "bad_change": ~is_finite("change"),
        "bad_percent": ~is_finite("change_percent"),
        "bad_date": col("quote_date").isNull(),
    }


def quote_constraint_error() -> Column:
    """Return the reason a decoded quote violates the relational table's constraints, or null if none."""
    too_long = length("ticker") > MAX_TICKER_LENGTH
    return _first_validation_error(
        QUOTE_COLUMNS, {"ticker_too_long": too_long, **_quote_value_checks()}
    )


def quote_validation_error() -> Column:
    """Return the first validation error for a decoded quote, or null if it is valid."""
    return _first_validation_error(
        QUOTE_COLUMNS, {"no_ticker": col("ticker").isNull(), **_quote_value_checks()}
    )


def sentiment_validation_error() -> Column:
    """Return the first validation error for a decoded sentiment record, or null if it is valid."""
    mean = col("average_sentiment")
    count = col("comment_count")
    field_checks = {
        "no_stock": col("stock").isNull(),
        "bad_date": col("comment_date").isNull(),
        "bad_sentiment": mean.isNull() | ~mean.between(-1, 1),
        "bad_count": count.isNull() | (count < 1),
    }
    return _first_validation_error(SENTIMENT_COLUMNS, field_checks)


def filter_valid(decoded: DataFrame, error: Column) -> DataFrame:
    return decoded.filter(error.isNull())


def filter_rejected(decoded: DataFrame, error: Column) -> DataFrame:
    """Return invalid messages with their rejection ``reason`` and raw payload."""
    rejected = decoded.withColumn("reason", error).filter(col("reason").isNotNull())
    return rejected.select(*POSITION_COLUMNS, "reason", "msg_value", "sent_at")
