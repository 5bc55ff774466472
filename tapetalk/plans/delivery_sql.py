"""DuckDB SQL equivalents of the producer and consumer queries."""

from tapetalk.plans import forum_sql as forum
from tapetalk.plans import prices_sql as prices
from tapetalk.plans import topics_sql as topics


def tracked_quotes_sql(start: str, end: str) -> str:
    predicate = f"{prices.TRACKED_FILTER} AND ts >= '{start}' AND ts < '{end}'"
    return prices.quotes_sql(prices.closes_sql(predicate))


RECENT_POSTS = """
SELECT * FROM forum_posts
WHERE forum = 'stocks' AND isfinite(created_utc) AND created_utc >= epoch(TIMESTAMP '2024-10-16')
"""
RECENT_POSTS_FILTER = f"post_id IN (SELECT post_id FROM ({RECENT_POSTS}))"

PUBLISH_MONTHLY_QUOTES = tracked_quotes_sql("2024-10-01", "2024-11-01")

PUBLISH_DAILY_SENTIMENT = f"""
SELECT stock, comment_date, average_sentiment, comment_count::INT AS comment_count
FROM ({forum.daily_sentiment_sql(f"SELECT * FROM ({forum.COMMENTS}) WHERE {RECENT_POSTS_FILTER}")})
"""

BACKFILL_SENTIMENT_RUNS = f"""
SELECT run::DATE AS run_date, stock, comment_date, {forum.WEIGHTED_MEAN} AS average_sentiment,
    count(*)::INT AS comment_count
FROM ({forum.DATED_MENTIONS}) m
JOIN generate_series(TIMESTAMP '2024-08-02', TIMESTAMP '2024-11-15', INTERVAL 7 DAY) runs(run)
    ON m.fetched_at < run
WHERE EXISTS (
    SELECT 1 FROM forum_posts p
    WHERE p.post_id = m.post_id AND forum = 'stocks' AND p.fetched_at < run
        AND isfinite(p.created_utc) AND p.created_utc >= epoch(run - INTERVAL 30 DAY))
GROUP BY run, stock, comment_date
"""

QUOTES_TO_LAKE = f"""
SELECT ticker, current_price, change, change_percent, date_text,
    strftime(quote_date, '%Y') AS part_year, strftime(quote_date, '%m') AS part_month
FROM ({topics.QUOTES})
"""

QUOTES_TO_TABLE = f"""
SELECT ticker, current_price::DOUBLE AS current_price, change::DOUBLE AS change,
    change_percent::DOUBLE AS change_percent, quote_date
FROM ({topics.QUOTES}) WHERE {topics.QUOTE_REJECT_REASON} IS NULL
"""

_LAKE_COLUMNS = (
    ("Ticker", "ticker", "string"),
    ("Current Price", "current_price", "float"),
    ("Change", "change", "float"),
    ("Change (%)", "change_percent", "float"),
    ("Date", "date_text", "string"),
    ("Year", "part_year", "string"),
    ("Month", "part_month", "string"),
)

QUOTE_LAKE_PROFILE = f"WITH lake AS ({QUOTES_TO_LAKE}) " + " UNION ALL ".join(f"""
    SELECT '{label}' AS column_name, {position} AS column_pos, '{data_type}' AS data_type,
        count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER ({f"isnan({name})" if data_type == "float" else "false"}) AS nan_count
    FROM lake
    """ for position, (label, name, data_type) in enumerate(_LAKE_COLUMNS, start=1))

QUOTE_LAKE_MONTH_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY date_text, ticker, current_price, change, change_percent))::INT
        AS row_pos,
    ticker, current_price, change, change_percent, date_text
FROM ({QUOTES_TO_LAKE}) WHERE part_year = '2024' AND part_month = '10' QUALIFY row_pos <= 5
"""

COMPACTED_ROW_COUNTS = f"""
SELECT coalesce(part_year || '-' || part_month, 'unknown') AS month_text,
    sum(copies)::BIGINT AS rows_before, count(*) AS rows_after
FROM (SELECT *, count(*) AS copies FROM ({QUOTES_TO_LAKE}) GROUP BY ALL) GROUP BY 1
"""

QUOTE_STORE_RECONCILIATION = f"""
SELECT ticker, quote_date, current_price, change, change_percent, count(*) AS lake_rows,
    count(*) FILTER ({topics.QUOTE_REJECT_REASON} IS NULL) AS table_rows
FROM ({topics.QUOTES}) GROUP BY ALL HAVING lake_rows <> table_rows
"""

STORED_SENTIMENT_RECORDS = f"""
SELECT unnest(['table', 'lake']) AS store, date_text, stock, average_sentiment, comment_count
FROM ({topics.SENTIMENT})
"""

SENTIMENT_FROM_LATEST = f"""
SELECT msg_partition, msg_offset, date_text, stock, average_sentiment, comment_count
FROM ({topics.SENTIMENT})
QUALIFY (msg_offset <= max(msg_offset) FILTER (sent_at < '2024-10-01') OVER (PARTITION BY msg_partition))
    IS NOT TRUE
"""

BARS_TO_STORES = f"""
SELECT unnest(['lake', CASE WHEN length(ticker) > 10 THEN 'rejects' ELSE 'table' END]) AS store,
    ticker, quote_date, current_price::FLOAT AS current_price, change::FLOAT AS change,
    change_percent::FLOAT AS change_percent
FROM ({tracked_quotes_sql("2024-09-01", "2024-11-01")})
"""

_THREAD_COMMENTS = f"""
SELECT row_number() OVER (ORDER BY created_utc, body) AS comment_id, body,
    {forum.WRITTEN_AT}::DATE AS comment_date
FROM ({forum.THREAD_FLATTEN}) WHERE {RECENT_POSTS_FILTER}
"""

THREADS_TO_STORES = f"""
SELECT unnest(['table', 'lake']) AS store, stock, comment_date::VARCHAR AS date_text, average_sentiment,
    comment_count::INT AS comment_count
FROM ({forum.daily_sentiment_sql(_THREAD_COMMENTS)})
"""
