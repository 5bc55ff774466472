"""DuckDB SQL equivalents of the price queries, using views named after the source tables."""

TRACKED_FILTER = "ticker IN (SELECT ticker FROM watchlist)"


def _round_to_cents(value: str) -> str:
    scaled = f"(({value}) * 100)"
    is_tie = f"abs({scaled} - trunc({scaled})) = 0.5"
    return f"(CASE WHEN {is_tie} THEN 2 * round({scaled} / 2) ELSE round({scaled}) END / 100 + 0.0)"


def closes_sql(condition: str = "true") -> str:
    return f"""
    SELECT ticker, ts::DATE AS trade_date, arg_max(close_price, (ts, seq)) AS close_price
    FROM price_bars WHERE isfinite(close_price) AND {condition} GROUP BY ALL
    """


def with_previous_close(closes: str) -> str:
    return f"""
    SELECT *, coalesce(nullif(lag(close_price) OVER (
        PARTITION BY ticker, date_trunc('month', trade_date) ORDER BY trade_date), 0),
        close_price) AS prev_close
    FROM ({closes})
    """


def with_changes(closes: str) -> str:
    return f"""
    SELECT *, close_price - prev_close AS change,
        CASE WHEN prev_close = 0 THEN 0 ELSE (close_price - prev_close) / prev_close * 100 END
            AS change_percent
    FROM ({with_previous_close(closes)})
    """


def quotes_sql(closes: str) -> str:
    return f"""
    SELECT ticker, trade_date AS quote_date, {_round_to_cents("close_price")} AS current_price,
        {_round_to_cents("change")} AS change, {_round_to_cents("change_percent")} AS change_percent
    FROM ({with_changes(closes)})
    """


POSITIVE_CLOSES = f"SELECT * FROM ({closes_sql()}) WHERE close_price > 0"

DAILY_CLOSES = """
SELECT ticker, ts::DATE AS trade_date, arg_max(close_price, (ts, seq)) AS close_price,
    max(ts) AS close_ts, count(DISTINCT seq) AS bar_count
FROM price_bars WHERE isfinite(close_price) GROUP BY ALL
"""

DAILY_RETURNS = f"""
SELECT *, close_price - prev_close AS change, close_price / prev_close - 1 AS daily_return
FROM (
    SELECT *, lag(trade_date) OVER days AS prev_date, lag(close_price) OVER days AS prev_close
    FROM ({POSITIVE_CLOSES}) WINDOW days AS (PARTITION BY ticker ORDER BY trade_date))
WHERE prev_close IS NOT NULL
"""

TRACKED_RETURNS = f"SELECT * FROM ({DAILY_RETURNS}) WHERE {TRACKED_FILTER}"

MONTHLY_QUOTES_KEEP_NAN = quotes_sql(f"""
    SELECT ticker, ts::DATE AS trade_date,
        arg_max(CASE WHEN isfinite(close_price) THEN close_price ELSE 'NaN'::DOUBLE END, (ts, seq))
            AS close_price
    FROM price_bars WHERE {TRACKED_FILTER} GROUP BY ALL
    """)

BACKFILL_MONTHLY_QUOTES = quotes_sql(closes_sql())

LATE_BAR_RESTATEMENT = f"""
SELECT ticker, quote_date, CASE WHEN o.current_price IS NULL THEN 'insert' ELSE 'update' END AS action,
    o.current_price AS old_price, o.change AS old_change, o.change_percent AS old_percent,
    n.current_price AS new_price, n.change AS new_change, n.change_percent AS new_percent
FROM ({BACKFILL_MONTHLY_QUOTES}) n
LEFT JOIN ({quotes_sql(closes_sql("fetched_at <= ts + INTERVAL 24 HOUR"))}) o
    USING (ticker, quote_date)
WHERE o.current_price IS DISTINCT FROM n.current_price OR o.change IS DISTINCT FROM n.change
    OR o.change_percent IS DISTINCT FROM n.change_percent
"""

WIDE_BARS_UNPIVOT = """
SELECT frame_id, replace(upper(name[7:]), '_', '-') AS ticker, ts, close_price
FROM (UNPIVOT (SELECT DISTINCT * FROM wide_bars) ON COLUMNS('^close_') INTO NAME name VALUE close_price)
WHERE isfinite(close_price)
"""

QUOTES_FROM_FRAMES = quotes_sql(f"""
    SELECT ticker, ts::DATE AS trade_date, arg_max(close_price, (ts, frame_id)) AS close_price
    FROM ({WIDE_BARS_UNPIVOT}) GROUP BY ALL
    """)

MONTH_CALENDAR = """
SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS calendar_date
FROM (SELECT DISTINCT date_trunc('month', ts) AS first_day FROM price_bars)
"""

TICKER_DAY_GRID = f"""
WITH seen AS (
    SELECT ticker, ts::DATE AS calendar_date, count(*) FILTER (isfinite(close_price)) > 0 AS usable
    FROM price_bars GROUP BY ALL)
SELECT ticker, calendar_date, coalesce(usable, false) AS has_data,
    CASE WHEN usable THEN 'ok' WHEN NOT usable THEN 'unusable'
        WHEN calendar_date IN (SELECT calendar_date FROM seen) THEN 'missing' ELSE 'closed' END AS status
FROM (SELECT ticker, unnest((SELECT list(calendar_date) FROM ({MONTH_CALENDAR}))) AS calendar_date
    FROM watchlist)
LEFT JOIN seen USING (ticker, calendar_date)
"""

TRADING_GAPS = f"""
WITH closes AS ({closes_sql()}),
steps AS (
    SELECT ticker, lag(trade_date) OVER days AS day_before, trade_date AS day_after,
        lag(close_price) OVER days AS close_before, close_price AS close_after
    FROM closes WINDOW days AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::INT AS missed_days,
    close_before, close_after
FROM steps JOIN (SELECT DISTINCT trade_date FROM closes)
    ON trade_date > day_before AND trade_date < day_after
GROUP BY ticker, day_before, close_before, close_after
"""

BAR_QUALITY_REPORT = f"""
SELECT ticker, {TRACKED_FILTER} AS is_tracked, count(seq) AS row_count, count(DISTINCT seq) AS bar_count,
    count(DISTINCT seq) FILTER (isfinite(close_price) IS NOT TRUE) AS missing_close,
    count(DISTINCT seq) FILTER (isfinite(close_price) AND close_price <= 0) AS nonpositive_close,
    count(DISTINCT seq) FILTER (isfinite(high_price) AND isfinite(low_price) AND high_price < low_price)
        AS inverted_range,
    count(DISTINCT seq) - count(DISTINCT ts) AS restated_bars,
    count(DISTINCT seq) FILTER (fetched_at > ts + INTERVAL 24 HOUR) AS late_bars
FROM price_bars FULL JOIN watchlist USING (ticker) GROUP BY ALL
"""

WEEKLY_CANDLES = """
SELECT ticker, date_trunc('week', ts)::DATE AS week_start,
    arg_min(open_price, ts) FILTER (isfinite(open_price)) AS open_price,
    max(high_price) FILTER (isfinite(high_price)) AS high_price,
    min(low_price) FILTER (isfinite(low_price)) AS low_price,
    arg_max(close_price, ts) AS close_price, coalesce(sum(volume), 0)::BIGINT AS volume,
    count(*) AS bar_count
FROM (
    SELECT * FROM price_bars WHERE isfinite(close_price)
    QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY seq DESC) = 1)
GROUP BY ALL
"""

MONTHLY_PERFORMANCE = f"""
SELECT *, (row_number() OVER (PARTITION BY month_start ORDER BY month_return DESC, ticker))::INT
    AS month_rank
FROM (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start, count(*)::INT AS return_days,
        (count(*) FILTER (daily_return > 0))::INT AS up_days,
        (count(*) FILTER (daily_return < 0))::INT AS down_days,
        arg_max(close_price, trade_date) / arg_min(prev_close, trade_date) - 1 AS month_return,
        stddev_samp(daily_return) AS volatility
    FROM ({DAILY_RETURNS}) GROUP BY ALL)
"""

ROLLING_PRICE_STATS = f"""
SELECT *,
    CASE WHEN count(*) OVER five = 5 THEN avg(close_price) OVER five END AS mean_5,
    CASE WHEN count(*) OVER twenty = 20 THEN avg(close_price) OVER twenty END AS mean_20,
    CASE WHEN count(*) OVER twenty = 20 THEN stddev_samp(close_price) OVER twenty END AS stddev_20,
    CASE WHEN count(*) OVER twenty = 20 THEN max(close_price) OVER twenty END AS high_20,
    CASE WHEN count(*) OVER twenty = 20 THEN min(close_price) OVER twenty END AS low_20
FROM ({POSITIVE_CLOSES})
WINDOW five AS (PARTITION BY ticker ORDER BY trade_date ROWS 4 PRECEDING),
    twenty AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
"""

TOP_DAILY_MOVERS = f"""
SELECT trade_date, CASE WHEN daily_return > 0 THEN 'gain' ELSE 'loss' END AS side,
    (row_number() OVER (
        PARTITION BY trade_date, daily_return > 0 ORDER BY abs(daily_return) DESC, ticker))::INT
        AS mover_rank,
    ticker, close_price, daily_return
FROM ({DAILY_RETURNS}) WHERE daily_return <> 0 QUALIFY mover_rank <= 10
"""

MAX_DRAWDOWN = f"""
WITH falls AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak,
        1 - close_price / peak AS drawdown
    FROM ({POSITIVE_CLOSES})),
troughs AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, trade_date) = 1)
SELECT ticker, drawdown AS max_drawdown,
    (SELECT min(trade_date) FROM falls f
        WHERE t.drawdown > 0 AND f.ticker = t.ticker AND f.close_price = t.peak) AS peak_date,
    CASE WHEN drawdown > 0 THEN trade_date END AS trough_date,
    (SELECT min(trade_date) FROM falls f WHERE t.drawdown > 0 AND f.ticker = t.ticker
        AND f.close_price >= t.peak AND f.trade_date > t.trade_date) AS recovery_date
FROM troughs t
"""

PRICE_MACD = f"""
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n FROM ({POSITIVE_CLOSES})),
averages AS (
    SELECT ticker, trade_date, n, close_price AS fast, close_price AS slow, 0::DOUBLE AS signal_line
    FROM closes WHERE n = 1
    UNION ALL
    SELECT c.ticker, c.trade_date, c.n, fast + (close_price - fast) * 2 / 13 AS next_fast,
        slow + (close_price - slow) * 2 / 27 AS next_slow,
        signal_line + (next_fast - next_slow - signal_line) * 2 / 10
    FROM averages a JOIN closes c ON c.ticker = a.ticker AND c.n = a.n + 1)
SELECT ticker, trade_date, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal_line
FROM averages
"""

WATCHLIST_INDEX = f"""
SELECT *, 100 * product(1 + mean_return) OVER (ORDER BY trade_date) AS index_level
FROM (
    SELECT trade_date, count(*)::INT AS member_count,
        (count(*) FILTER (daily_return > 0))::INT AS risers,
        (count(*) FILTER (daily_return < 0))::INT AS fallers, avg(daily_return) AS mean_return
    FROM ({TRACKED_RETURNS}) GROUP BY ALL)
"""


def pearson(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


RETURN_CORRELATION_PAIRS = f"""
WITH returns AS ({TRACKED_RETURNS})
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*)::INT AS common_days,
    {pearson("a.daily_return", "b.daily_return")} AS correlation
FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.ticker < b.ticker
GROUP BY 1, 2 HAVING count(*) >= 20
"""

CO_MOVING_STOCK_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS other
    FROM ({RETURN_CORRELATION_PAIRS}) WHERE correlation >= 0.6),
reach AS (
    SELECT ticker AS origin, ticker FROM watchlist
    UNION
    SELECT origin, other FROM reach JOIN links USING (ticker))
SELECT origin AS ticker, min(reach.ticker) AS group_ticker, count(*)::INT AS group_size,
    (SELECT count(*) FROM links WHERE links.ticker = origin)::INT AS link_count
FROM reach GROUP BY origin
"""
