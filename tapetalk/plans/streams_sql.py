"""DuckDB SQL for the expected contents of the live views after all input has been processed."""

from tapetalk.plans import forum_sql as forum
from tapetalk.plans import prices_sql as prices
from tapetalk.plans import topics_sql as topics

_ORDER_BY_LATEST = f"ORDER BY {topics.NEWEST_FIRST}"
_ON_TIME_FILTER = "fetched_at BETWEEN written_at AND written_at + INTERVAL 24 HOUR"
_ON_TIME_COMMENTS = f"SELECT * FROM ({forum.COMMENTS}) WHERE {_ON_TIME_FILTER}"

QUOTE_UPSERT_LATEST = f"""
SELECT ticker, quote_date, current_price, change, change_percent, sent_at,
    count(*) OVER (PARTITION BY ticker, quote_date) AS message_count
FROM ({topics.VALID_QUOTES})
QUALIFY row_number() OVER (PARTITION BY ticker, quote_date {_ORDER_BY_LATEST}) = 1
"""

SENTIMENT_UPSERT_LATEST = f"""
SELECT stock, comment_date, average_sentiment, comment_count, sent_at
FROM ({topics.VALID_SENTIMENT})
QUALIFY row_number() OVER (PARTITION BY stock, comment_date {_ORDER_BY_LATEST}) = 1
"""

STREAM_QUOTE_SENTIMENT_JOIN = f"""
SELECT stock, quote_date AS calendar_date, current_price, change_percent, average_sentiment,
    comment_count, greatest(q.sent_at, s.sent_at) AS updated_at
FROM ({QUOTE_UPSERT_LATEST}) q
JOIN ({SENTIMENT_UPSERT_LATEST}) s ON ticker = stock AND quote_date = comment_date
"""

STREAM_QUOTE_DEDUP = f"""
SELECT sent_at, ticker, current_price, change, change_percent, date_text
FROM ({topics.QUOTES}) WHERE msg_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sent_at, msg_value) = 1
"""

STREAM_PRICE_CHANGES = prices.BACKFILL_MONTHLY_QUOTES

STREAM_PRICE_ALERTS = """
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts, seq) AS n
    FROM (SELECT DISTINCT seq, ticker, ts, close_price FROM price_bars
        WHERE isfinite(close_price) AND close_price > 0)),
anchors AS (
    SELECT ticker, n, close_price AS price, NULL::DOUBLE AS anchor_price FROM bars WHERE n = 1
    UNION ALL
    SELECT b.ticker, min(b.n), arg_min(close_price, b.n), price
    FROM anchors a JOIN bars b ON b.ticker = a.ticker AND b.n > a.n
        AND (close_price >= price * 1.05::DOUBLE OR close_price <= price * 0.95::DOUBLE)
    GROUP BY b.ticker, price)
SELECT seq, ticker, ts, CASE WHEN price > anchor_price THEN 'up' ELSE 'down' END AS direction,
    anchor_price, close_price
FROM anchors JOIN bars USING (ticker, n) WHERE n > 1
"""

STREAM_DAILY_SENTIMENT = forum.DAILY_SENTIMENT_HISTORY

STREAM_SLIDING_MENTIONS = f"""
SELECT stock, window_start, count(*) AS comment_count, sum(mention_count)::BIGINT AS mention_count
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, written_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ({forum.mentions_sql(_ON_TIME_COMMENTS)}))
GROUP BY stock, window_start
"""

STREAM_THREAD_BURSTS = f"""
WITH marked AS (
    SELECT post_id, written_at, (written_at > lag(written_at) OVER (
        PARTITION BY post_id ORDER BY written_at) + INTERVAL 30 MINUTE) IS TRUE AS after_pause
    FROM ({_ON_TIME_COMMENTS}))
SELECT post_id, min(written_at) AS first_at, max(written_at) AS last_at, count(*) AS comment_count
FROM (SELECT *, sum(after_pause::INT) OVER (PARTITION BY post_id ORDER BY written_at) AS burst FROM marked)
GROUP BY post_id, burst
"""

STREAM_POST_FIRST_HOUR = f"""
SELECT p.post_id, posted_at, count(comment_id) AS comment_count,
    date_diff('second', posted_at, min(written_at)) AS first_reply_seconds
FROM (
    SELECT DISTINCT post_id, written_at AS posted_at
    FROM (SELECT *, {forum.WRITTEN_AT} AS written_at FROM forum_posts) WHERE {_ON_TIME_FILTER}) p
LEFT JOIN ({_ON_TIME_COMMENTS}) c
    ON c.post_id = p.post_id AND written_at >= posted_at AND written_at < posted_at + INTERVAL 1 HOUR
GROUP BY p.post_id, posted_at
"""
