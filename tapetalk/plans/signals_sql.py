"""DuckDB SQL equivalents of the queries that relate prices to forum mentions and sentiment."""

from tapetalk.plans import forum_sql as forum
from tapetalk.plans import prices_sql as prices

PRICE_SENTIMENT_DAILY = f"""
SELECT coalesce(ticker, stock) AS stock, coalesce(quote_date, comment_date) AS calendar_date,
    current_price, change, change_percent, average_sentiment, coalesce(comment_count, 0) AS comment_count,
    CASE WHEN t.stock IS NULL THEN 'price_only' WHEN ticker IS NULL THEN 'talk_only' ELSE 'both' END
        AS coverage
FROM ({prices.quotes_sql(prices.closes_sql(prices.TRACKED_FILTER))})
FULL JOIN ({forum.DAILY_SENTIMENT_HISTORY}) t ON ticker = stock AND quote_date = comment_date
"""

SENTIMENT_BEFORE_TRADING_DAY = f"""
SELECT ticker, trade_date, daily_return, count(comment_id) AS comment_count,
    {forum.WEIGHTED_MEAN} AS prior_sentiment
FROM ({prices.TRACKED_RETURNS}) LEFT JOIN ({forum.DATED_MENTIONS})
    ON stock = ticker AND comment_date >= prev_date AND comment_date < trade_date
GROUP BY ticker, trade_date, daily_return
"""

MENTION_PRICE_ASOF = f"""
SELECT comment_id, stock, written_at, max(ts) AS bar_ts, arg_max(close_price, (ts, seq)) AS close_price
FROM ({forum.MENTIONS}) LEFT JOIN price_bars
    ON ticker = stock AND isfinite(close_price) AND ts BETWEEN written_at - INTERVAL 7 DAY AND written_at
WHERE written_at IS NOT NULL GROUP BY comment_id, stock, written_at
"""

SENTIMENT_RETURN_LEAD_LAG = f"""
WITH returns AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n
    FROM ({prices.DAILY_RETURNS}))
SELECT stock, (other.n - own.n)::INT AS lag_days, count(*)::INT AS pair_count,
    {prices.pearson("average_sentiment", "other.daily_return")} AS correlation
FROM ({forum.DAILY_SENTIMENT_HISTORY})
JOIN returns own ON own.ticker = stock AND own.trade_date = comment_date
JOIN returns other ON other.ticker = stock AND other.n BETWEEN own.n - 3 AND own.n + 3
GROUP BY 1, 2 HAVING count(*) >= 10
"""


def _with_base_and_forward_closes(events: str) -> str:
    return f"""
    WITH closes AS MATERIALIZED ({prices.POSITIVE_CLOSES})
    SELECT *,
        (SELECT max(trade_date) FROM closes WHERE ticker = stock AND trade_date <= comment_date) AS base_date,
        (SELECT arg_max(close_price, trade_date) FROM closes
            WHERE ticker = stock AND trade_date <= comment_date) AS base_close,
        (SELECT list(close_price ORDER BY trade_date) FROM closes
            WHERE ticker = stock AND trade_date > comment_date) AS later
    FROM ({events})
    """


SPIKE_FORWARD_RETURNS = f"""
SELECT stock, comment_date, comment_count, base_date, base_close, later[1] / base_close - 1 AS return_1,
    later[5] / base_close - 1 AS return_5, later[10] / base_close - 1 AS return_10
FROM ({_with_base_and_forward_closes(forum.MENTION_SPIKES)})
"""

SENTIMENT_BUCKET_RETURNS = f"""
SELECT date_trunc('month', trade_date)::DATE AS month_start,
    CASE WHEN prior_sentiment IS NULL THEN 'silent' WHEN round(prior_sentiment, 9) >= 0.05 THEN 'positive'
        WHEN round(prior_sentiment, 9) <= -0.05 THEN 'negative' ELSE 'neutral' END AS bucket,
    count(*) AS stock_days, avg(daily_return) AS mean_return, median(daily_return) AS median_return,
    avg((daily_return > 0)::INT) AS up_share
FROM ({SENTIMENT_BEFORE_TRADING_DAY}) GROUP BY 1, 2
"""

_CALLS = f"""
SELECT author_id, stock, comment_date, sign(sum(units)) AS direction
FROM ({forum.DATED_MENTIONS}) WHERE author_id IS NOT NULL
GROUP BY author_id, stock, comment_date HAVING abs(sum(units)) >= 500 * count(*)
"""

AUTHOR_TRACK_RECORD = f"""
SELECT author_id, count(*) AS call_count, count(*) FILTER (gain > 0) AS hit_count,
    hit_count / call_count AS hit_rate, avg(gain) AS mean_gain
FROM (SELECT *, direction * (later[5] / base_close - 1) AS gain FROM ({_with_base_and_forward_closes(_CALLS)}))
WHERE gain IS NOT NULL GROUP BY author_id HAVING count(*) >= 3
"""

BIG_MOVE_COMMENTS = f"""
SELECT ticker, trade_date, (row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY upvotes DESC NULLS LAST, comment_id))::INT AS comment_rank,
    daily_return, comment_id, upvotes, units / 10000 AS score
FROM ({prices.DAILY_RETURNS}) JOIN ({forum.DATED_MENTIONS}) ON stock = ticker AND comment_date = trade_date
WHERE abs(daily_return) >= 0.05 QUALIFY comment_rank <= 3
"""

SENTIMENT_RETURN_REGRESSION = f"""
WITH days AS MATERIALIZED (
    SELECT ticker, daily_return AS y, market AS m, prior_sentiment AS s
    FROM ({SENTIMENT_BEFORE_TRADING_DAY})
    JOIN (SELECT trade_date, avg(daily_return) AS market FROM ({prices.DAILY_RETURNS}) GROUP BY 1)
        USING (trade_date)
    WHERE prior_sentiment IS NOT NULL),
off_market AS (
    SELECT *, s - regr_slope(s, m) OVER (PARTITION BY ticker) * m AS s_rest FROM days),
with_sentiment AS (
    SELECT *, regr_slope(y, s_rest) OVER (PARTITION BY ticker) AS beta FROM off_market),
fits AS (
    SELECT ticker, count(*)::INT AS day_count,
        min(y) < max(y) AND {prices.pearson("m", "s")} ^ 2 <= 0.999999 AS solvable,
        regr_intercept(y - beta * s, m) AS intercept, regr_slope(y - beta * s, m) AS market_beta,
        any_value(beta) AS sentiment_beta,
        1 - (regr_syy(y - beta * s, m) - market_beta * regr_sxy(y - beta * s, m)) / regr_syy(y, m)
            AS r_squared
    FROM with_sentiment GROUP BY ticker HAVING count(*) >= 20)
SELECT ticker, day_count, CASE WHEN solvable THEN intercept END AS intercept,
    CASE WHEN solvable THEN market_beta END AS market_beta,
    CASE WHEN solvable THEN sentiment_beta END AS sentiment_beta,
    CASE WHEN solvable THEN r_squared END AS r_squared
FROM fits
"""

SENTIMENT_STRATEGY_BACKTEST = f"""
WITH positions AS (
    SELECT trade_date, daily_return, CASE WHEN sum(units * mention_count) >= 500 * sum(mention_count) THEN 1
        WHEN sum(units * mention_count) <= -500 * sum(mention_count) THEN -1 END AS side
    FROM ({prices.TRACKED_RETURNS}) LEFT JOIN ({forum.DATED_MENTIONS})
        ON stock = ticker AND comment_date >= prev_date - 7 AND comment_date < prev_date AND fetched_at < prev_date
    GROUP BY ticker, trade_date, daily_return)
SELECT trade_date, (count(*) FILTER (side > 0))::INT AS long_count, (count(*) FILTER (side < 0))::INT AS short_count,
    coalesce(avg(side * daily_return), 0) AS strategy_return,
    product(1 + strategy_return) OVER (ORDER BY trade_date) AS equity,
    product(1 + avg(daily_return)) OVER (ORDER BY trade_date) AS benchmark_equity
FROM positions GROUP BY trade_date
"""
