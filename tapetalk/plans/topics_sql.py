"""DuckDB SQL equivalents of the queries over retained topic messages."""

from tapetalk.functions.times import TIME_OF_DAY


def _decode_utf8(column: str) -> str:
    """Build SQL that decodes UTF-8 bytes, falling back to per-character decoding for invalid input."""
    continuation = "(?:[89AB].)"
    char_pattern = f"(?:C[2-9A-F]|D.){continuation}?|E.{continuation}{{0,2}}|F[0-4]{continuation}{{0,3}}|.."
    return f"""coalesce(try(decode({column})), array_to_string(list_transform(
        regexp_extract_all(hex({column}), '{char_pattern}'),
        lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), ''))"""


def _parse_payloads(table: str) -> str:
    return f"""
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM (SELECT *, {_decode_utf8("msg_value")} AS payload FROM {table})
    """


def _text(field: str) -> str:
    return f"""json_extract_string(doc, '$."{field}"')"""


def _number(field: str) -> str:
    is_number = f"""json_type(doc, '$."{field}"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"""
    is_non_finite = f"{_text(field)} IN ('NaN', 'Infinity', '-Infinity')"
    return f"CASE WHEN {is_number} OR {is_non_finite} THEN {_text(field)}::DOUBLE END"


def _float32(field: str) -> str:
    """Build SQL that casts a field to a 32-bit float, overflowing to signed infinity."""
    return f"coalesce(try_cast({_number(field)} AS FLOAT), sign({_number(field)}) * 'inf'::FLOAT)"


QUOTES = rf"""
SELECT * EXCLUDE (parts),
    try_cast(nullif(nullif(parts.y, ''), '0000') || '-' || coalesce(nullif(parts.m, ''), '1')
        || '-' || coalesce(nullif(parts.d, ''), '1') AS DATE) AS quote_date
FROM (
    SELECT *, {_text("Ticker")} AS ticker, {_float32("Current Price")} AS current_price,
        {_float32("Change")} AS change, {_float32("Change (%)")} AS change_percent,
        {_text("Date")} AS date_text,
        regexp_extract(date_text, '^\s*(\d{{4}})(?:-(\d\d?)(?:-(\d\d?)(?:(?:T| +){TIME_OF_DAY})?)?)?\s*$',
            ['y', 'm', 'd']) AS parts,
        coalesce(ticker, current_price::VARCHAR, change::VARCHAR, change_percent::VARCHAR, date_text)
            IS NULL AS is_unreadable
    FROM ({_parse_payloads("quote_messages")}))
"""

SENTIMENT = rf"""
SELECT *, {_decode_utf8("msg_key")} AS key_text, {_text("date")} AS date_text, {_text("stock")} AS stock,
    {_number("average_sentiment")} AS average_sentiment,
    CASE WHEN json_type(doc, '$.comment_count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({_text("comment_count")} AS INT) END AS comment_count,
    CASE WHEN regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d') AND date_text >= '0001'
        THEN try_cast(date_text AS DATE) END AS comment_date,
    coalesce(date_text, stock, average_sentiment::VARCHAR, comment_count::VARCHAR) IS NULL AS is_unreadable
FROM ({_parse_payloads("sentiment_messages")})
"""

NEWEST_FIRST = "sent_at DESC, msg_offset DESC, msg_partition DESC"

QUOTE_REJECT_REASON = """
CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN is_unreadable THEN 'no_fields'
    WHEN length(ticker) > 10 THEN 'ticker_too_long'
    WHEN isfinite(current_price) IS NOT TRUE THEN 'bad_price'
    WHEN isfinite(change) IS NOT TRUE THEN 'bad_change'
    WHEN isfinite(change_percent) IS NOT TRUE THEN 'bad_percent'
    WHEN quote_date IS NULL THEN 'bad_date' END
"""

VALID_QUOTES = f"""
SELECT * FROM ({QUOTES}) WHERE ticker IS NOT NULL AND quote_date IS NOT NULL
    AND isfinite(current_price) AND isfinite(change) AND isfinite(change_percent)
"""

VALID_SENTIMENT = f"""
SELECT * FROM ({SENTIMENT}) WHERE stock IS NOT NULL AND comment_date IS NOT NULL
    AND average_sentiment BETWEEN -1 AND 1 AND comment_count >= 1
"""

DECODE_QUOTES = f"""
SELECT msg_partition, msg_offset, ticker, current_price, change, change_percent, date_text, quote_date
FROM ({QUOTES})
"""

DECODE_SENTIMENT = f"""
SELECT msg_partition, msg_offset, key_text, date_text, stock, average_sentiment, comment_count
FROM ({SENTIMENT})
"""

TOPIC_HEALTH = " UNION ALL ".join(f"""
    SELECT '{topic}' AS topic, msg_partition, sent_at::DATE AS sent_date, count(*) AS message_count,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        count(*) - count(msg_key) AS keyless_count, count(*) FILTER (is_unreadable) AS unreadable_count,
        count(msg_value) FILTER (copy_no > 1) AS repeat_count
    FROM (SELECT *, row_number() OVER (PARTITION BY msg_partition, msg_value ORDER BY msg_offset) AS copy_no
        FROM ({decoded}))
    GROUP BY 2, 3
    """ for topic, decoded in (("quotes", QUOTES), ("sentiment", SENTIMENT)))

QUOTE_REJECTS = f"""
SELECT msg_partition, msg_offset, {QUOTE_REJECT_REASON} AS reason, msg_value, sent_at
FROM ({QUOTES}) WHERE reason IS NOT NULL
"""

QUOTE_CHANGE_AUDIT = f"""
WITH cents AS (
    SELECT ticker, quote_date, round_even(current_price::DOUBLE * 100, 0) AS price,
        round_even(change::DOUBLE * 100, 0) AS stated
    FROM ({VALID_QUOTES})
    QUALIFY row_number() OVER (PARTITION BY ticker, quote_date ORDER BY {NEWEST_FIRST}) = 1),
compared AS (
    SELECT *, price - coalesce(nullif(lag(price) OVER (
        PARTITION BY ticker, date_trunc('month', quote_date) ORDER BY quote_date), 0), price) AS implied
    FROM cents)
SELECT ticker, quote_date, stated / 100 + 0.0 AS stated_change, implied / 100 + 0.0 AS implied_change
FROM compared WHERE abs(stated - implied) > 1
"""

SHRUNKEN_SENTIMENT_DAYS = f"""
SELECT stock, comment_date,
    first(average_sentiment ORDER BY comment_count DESC, {NEWEST_FIRST}) AS fullest_sentiment,
    max(comment_count) AS fullest_count,
    first(average_sentiment ORDER BY {NEWEST_FIRST}) AS newest_sentiment,
    first(comment_count ORDER BY {NEWEST_FIRST}) AS newest_count
FROM ({VALID_SENTIMENT}) GROUP BY stock, comment_date HAVING newest_count < fullest_count
"""

SENTIMENT_REVISION_HISTORY = f"""
WITH marked AS (
    SELECT *, (average_sentiment IS DISTINCT FROM lag(average_sentiment) OVER sends
        OR comment_count IS DISTINCT FROM lag(comment_count) OVER sends)::INT AS opens
    FROM ({VALID_SENTIMENT})
    WINDOW sends AS (PARTITION BY stock, comment_date ORDER BY sent_at, msg_offset, msg_partition)),
numbered AS (
    SELECT *, (sum(opens) OVER (
        PARTITION BY stock, comment_date ORDER BY sent_at, msg_offset, msg_partition))::INT AS version_no
    FROM marked)
SELECT stock, comment_date, version_no, average_sentiment, comment_count, min(sent_at) AS valid_from,
    lead(min(sent_at)) OVER (PARTITION BY stock, comment_date ORDER BY version_no) AS valid_to,
    count(*) AS message_count
FROM numbered GROUP BY stock, comment_date, version_no, average_sentiment, comment_count
"""
