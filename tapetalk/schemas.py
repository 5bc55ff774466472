"""Schemas for the landing tables and the two message formats. All timestamps are UTC."""

WATCHLIST = "ticker string, company string, list_pos bigint"

LEXICON = "token string, kind string, valence double"

PRICE_BARS = (
    "seq bigint, ticker string, ts timestamp_ntz, open_price double, high_price double, "
    "low_price double, close_price double, volume bigint, fetched_at timestamp_ntz"
)

DAILY_CLOSES = "ticker string, trade_date date, close_price double"

POSTS = (
    "post_id bigint, forum string, created_utc double, author_id bigint, title string, "
    "upvotes int, fetched_at timestamp_ntz"
)

COMMENTS = (
    "comment_id bigint, post_id bigint, parent_id bigint, author_id bigint, created_utc double, "
    "body string, is_placeholder boolean, upvotes int, fetched_at timestamp_ntz"
)

COMMENT_EDITS = (
    "comment_id bigint, fetched_at timestamp_ntz, is_removed boolean, body string"
)

COMMENT_LABELS = "comment_id bigint, stance string"

MESSAGES = "msg_offset bigint, msg_partition int, msg_key binary, msg_value binary, sent_at timestamp_ntz"

# Fields of each message format, as (JSON field name, column name, type).
QUOTE_FIELDS = (
    ("Ticker", "ticker", "string"),
    ("Current Price", "current_price", "float"),
    ("Change", "change", "float"),
    ("Change (%)", "change_percent", "float"),
    ("Date", "date_text", "string"),
)
SENTIMENT_FIELDS = (
    ("date", "date_text", "string"),
    ("stock", "stock", "string"),
    ("average_sentiment", "average_sentiment", "double"),
    ("comment_count", "comment_count", "int"),
)


def threads(depth: int) -> str:
    """Build the schema for reply trees nested ``depth`` levels deep."""
    node_fields = (
        "comment_id bigint, created_utc double, body string, is_placeholder boolean"
    )
    replies_type = f"array<struct<{node_fields}>>"
    for _ in range(depth - 1):
        replies_type = f"array<struct<{node_fields}, replies {replies_type}>>"
    return f"post_id bigint, fetched_at timestamp_ntz, replies {replies_type}"
