"""DuckDB SQL equivalents of the individual pipeline stages."""

from tapetalk.plans import delivery_sql as delivery
from tapetalk.plans import forum_sql as forum
from tapetalk.plans import prices_sql as prices
from tapetalk.plans import topics_sql as topics

PRICE_BAR_SCAN = (
    "SELECT * FROM price_bars WHERE ts >= '2024-10-01' AND ts < '2024-11-01'"
)

TRACKED_BARS = f"SELECT * FROM price_bars WHERE {prices.TRACKED_FILTER}"

SKIP_MISSING_BARS = "SELECT * FROM price_bars WHERE isfinite(close_price)"

MONTH_CALENDAR = prices.MONTH_CALENDAR

PREVIOUS_CLOSE = prices.with_previous_close(prices.closes_sql())

PRICE_CHANGE = prices.with_changes(prices.closes_sql())

MONTHLY_PRICE_CHANGES = delivery.PUBLISH_MONTHLY_QUOTES

POST_SCAN = "SELECT * FROM forum_posts WHERE forum = 'stocks'"

RECENT_POSTS = delivery.RECENT_POSTS

COMMENTS_OF_POSTS = f"SELECT * FROM forum_comments WHERE {delivery.RECENT_POSTS_FILTER}"

DROP_PLACEHOLDERS = f"""
SELECT *, {forum.WRITTEN_AT}::DATE AS comment_date FROM forum_comments WHERE NOT is_placeholder
"""

ALL_MENTIONS = forum.matches_sql(forum.COMMENTS)

DAILY_COMMENT_COUNT = forum.DAILY_COUNTS

DAILY_STOCK_SENTIMENT = forum.daily_sentiment_sql(
    f"SELECT * FROM ({forum.COMMENTS}) WHERE {delivery.RECENT_POSTS_FILTER}"
)

MESSAGE_TEXT = f"""
SELECT msg_partition, msg_offset, key_text, payload AS value_text FROM ({topics.SENTIMENT})
"""

YEAR_MONTH = f"""
SELECT msg_partition, msg_offset, date_text, quote_date, strftime(quote_date, '%Y') AS "Year",
    strftime(quote_date, '%m') AS "Month"
FROM ({topics.QUOTES})
"""
