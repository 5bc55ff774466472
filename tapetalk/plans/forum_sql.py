"""DuckDB SQL equivalents of the forum queries, over views named after the source tables.

The SQL builders take a comments subquery with a unique ``comment_id`` and a ``body`` column.
"""

WORD_PATTERN = r"[\pL\pN_]"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"

EPOCH_SECONDS = (
    "CASE WHEN created_utc >= -62135596800 AND created_utc < 253402300800 "
    "THEN floor(created_utc)::BIGINT END"
)
WRITTEN_AT = f"make_timestamp(({EPOCH_SECONDS}) * 1000000)"

COMMENTS = f"""
SELECT DISTINCT *, {WRITTEN_AT} AS written_at, {WRITTEN_AT}::DATE AS comment_date
FROM forum_comments WHERE NOT is_placeholder
"""


def tokens_sql(comments_query: str) -> str:
    return f"""
    SELECT comment_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS written,
        lower(written) AS token
    FROM (
        SELECT comment_id, list_filter(list_transform(regexp_split_to_array(body, '{WHITESPACE_PATTERN}'),
            lambda part: regexp_replace(part, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')),
            lambda part: part <> '') AS parts
        FROM ({comments_query}))
    """


def matches_sql(comments_query: str) -> str:
    """Build SQL returning one row per match: find all occurrences, then skip overlaps left to right per scan."""
    return f"""
    WITH RECURSIVE terms AS (
        SELECT 'symbol' AS scan, ticker AS term, ticker AS stock, list_pos FROM watchlist
        UNION ALL
        SELECT 'name', lower(company), arg_min(ticker, list_pos), min(list_pos)
        FROM watchlist GROUP BY lower(company)),
    texts AS MATERIALIZED (
        SELECT comment_id, unnest(['symbol', 'name']) AS scan, unnest([body, lower(body)]) AS content
        FROM ({comments_query})),
    occurrences AS (
        SELECT comment_id, texts.scan, content, term, stock, list_pos, instr(content, term) AS place
        FROM texts JOIN terms ON texts.scan = terms.scan AND term <> '' AND contains(content, term)
        UNION ALL
        SELECT * REPLACE (place + instr(substr(content, place + 1), term) AS place)
        FROM occurrences WHERE contains(substr(content, place + 1), term)),
    candidates AS MATERIALIZED (
        SELECT comment_id, scan, place, arg_min(stock, list_pos) AS stock,
            place + arg_min(length(term), list_pos) AS free_from
        FROM occurrences
        WHERE NOT regexp_matches(
            substr(' ' || content, place, 1) || substr(content, place + length(term), 1), '{WORD_PATTERN}')
        GROUP BY comment_id, scan, place),
    taken AS (
        SELECT DISTINCT comment_id, scan, NULL::VARCHAR AS stock, 0::BIGINT AS free_from FROM candidates
        UNION ALL
        SELECT c.comment_id, c.scan, arg_min(c.stock, place), arg_min(c.free_from, place)
        FROM taken t JOIN candidates c
            ON c.comment_id = t.comment_id AND c.scan = t.scan AND c.place >= t.free_from
        GROUP BY 1, 2)
    SELECT comment_id, scan, stock FROM taken WHERE stock IS NOT NULL
    """


def mentions_sql(comments_query: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT comment_id, stock, (count(*) FILTER (scan = 'symbol'))::INT AS symbol_count,
            (count(*) FILTER (scan = 'name'))::INT AS name_count, count(*)::INT AS mention_count
        FROM ({matches_sql(comments_query)}) GROUP BY ALL)
    JOIN ({comments_query}) USING (comment_id)
    """


def scores_sql(comments_query: str) -> str:
    return rf"""
    WITH looked_up AS (
        SELECT *, CASE WHEN kind = 'degree' THEN valence ELSE 0 END AS degree,
            CASE WHEN kind = 'negation' THEN -0.74::DOUBLE ELSE 1 END AS flip
        FROM ({tokens_sql(comments_query)})
        LEFT JOIN (SELECT * FROM lexicon WHERE isfinite(valence)) USING (token)),
    in_context AS (
        SELECT *, lag(degree, 1, 0) OVER w + 0.95 * lag(degree, 2, 0) OVER w
                + 0.9 * lag(degree, 3, 0) OVER w AS boost,
            lag(flip, 1, 1) OVER w * lag(flip, 2, 1) OVER w * lag(flip, 3, 1) OVER w AS flips,
            min(place) FILTER (token = 'but') OVER (PARTITION BY comment_id) AS but
        FROM looked_up WINDOW w AS (PARTITION BY comment_id ORDER BY place)),
    sums AS (
        SELECT comment_id, count(valence)::INT AS hit_count,
            coalesce(sum((abs(valence) + boost + CASE WHEN written = upper(written)
                    AND written <> token AND regexp_matches(body, '\p{{Ll}}') THEN 0.733 ELSE 0 END)
                * sign(valence) * flips
                * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END), 0) AS total,
            any_value(length(body) - length(replace(body, '!', ''))) AS exclamations,
            any_value(length(body) - length(replace(body, '?', ''))) AS questions
        FROM ({comments_query}) LEFT JOIN (SELECT * FROM in_context WHERE kind = 'word') USING (comment_id)
        GROUP BY comment_id),
    emphasised AS (
        SELECT *, CASE WHEN abs(total) <= 1e-9 THEN 0 ELSE total + sign(total) * (
            0.292 * least(exclamations, 4)
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END)
        END AS s FROM sums)
    SELECT comment_id, round(s / sqrt(s * s + 15) * 10000)::BIGINT AS units, hit_count FROM emphasised
    """


def scored_mentions_sql(comments_query: str) -> str:
    return f"SELECT * FROM ({mentions_sql(comments_query)}) JOIN ({scores_sql(comments_query)}) USING (comment_id)"


WEIGHTED_MEAN = "sum(units * mention_count) / sum(mention_count) / 10000"


def daily_sentiment_sql(comments_query: str) -> str:
    return f"""
    SELECT stock, comment_date, {WEIGHTED_MEAN} AS average_sentiment, count(*) AS comment_count,
        sum(mention_count)::BIGINT AS mention_count
    FROM ({scored_mentions_sql(comments_query)}) WHERE comment_date IS NOT NULL GROUP BY stock, comment_date
    """


MENTIONS = mentions_sql(COMMENTS)
SCORES = scores_sql(COMMENTS)
SCORED_MENTIONS = scored_mentions_sql(COMMENTS)
DATED_MENTIONS = f"SELECT * FROM ({SCORED_MENTIONS}) WHERE comment_date IS NOT NULL"

LATEST_POSTS = """
SELECT * FROM forum_posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
"""

THREAD_FLATTEN = """
WITH trees AS (
    SELECT * FROM forum_threads WHERE replies IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1),
level0 AS (SELECT post_id, NULL::BIGINT AS parent_id, unnest(replies) AS node FROM trees),
level1 AS (SELECT post_id, l.node.comment_id AS parent_id, unnest(l.node.replies) AS node FROM level0 l),
level2 AS (SELECT post_id, l.node.comment_id AS parent_id, unnest(l.node.replies) AS node FROM level1 l),
level3 AS (SELECT post_id, l.node.comment_id AS parent_id, unnest(l.node.replies) AS node FROM level2 l)
""" + " UNION ALL ".join(
    f"""
    SELECT post_id, node.comment_id, parent_id, {depth} AS depth, node.created_utc, node.body
    FROM level{depth} WHERE node IS NOT NULL AND node.is_placeholder IS NOT TRUE
    """ for depth in range(4)
)

COMMENT_MENTIONS = f"""
SELECT comment_id, stock, comment_date, symbol_count, name_count, mention_count FROM ({MENTIONS})
"""

COMMENT_SCORES = f"SELECT comment_id, units / 10000 AS score, hit_count FROM ({SCORES})"

DAILY_SENTIMENT_HISTORY = daily_sentiment_sql(COMMENTS)

SCORE_LABEL_AGREEMENT = f"""
SELECT stance,
    CASE WHEN units >= 500 THEN 'bullish' WHEN units <= -500 THEN 'bearish' ELSE 'neutral' END AS scored_as,
    count(*) AS comment_count, count(*) / sum(count(*)) OVER (PARTITION BY stance) AS stance_share,
    sum(units) / count(*) / 10000 AS mean_score
FROM ({SCORES}) JOIN comment_labels USING (comment_id) GROUP BY 1, 2
"""

CRAWL_QUALITY_REPORT = """
WITH marked AS (
    SELECT *, CASE WHEN NOT is_placeholder THEN comment_id END AS real_id,
        post_id NOT IN (SELECT post_id FROM forum_posts) AS lacks_post,
        parent_id NOT IN (SELECT comment_id FROM forum_comments) AS lacks_parent
    FROM forum_comments)
SELECT fetched_at::DATE AS fetch_date, count(*) AS row_count,
    count(DISTINCT comment_id) FILTER (is_placeholder) AS placeholder_count,
    count(DISTINCT real_id) AS comment_count,
    count(DISTINCT real_id) FILTER (isfinite(created_utc) IS NOT TRUE) AS no_time,
    count(DISTINCT real_id) FILTER (coalesce(body, '') IN ('', '[deleted]', '[removed]')) AS no_text,
    count(DISTINCT real_id) FILTER (lacks_post) AS no_post,
    count(DISTINCT real_id) FILTER (lacks_parent) AS no_parent,
    count(DISTINCT real_id) FILTER (isfinite(created_utc) AND epoch(fetched_at) - created_utc > 86400)
        AS late_count
FROM marked GROUP BY 1
"""

_EDITED_COMMENTS = f"""
SELECT c.comment_id, post_id, comment_date,
    CASE WHEN e.comment_id IS NULL THEN c.body ELSE e.body END AS body,
    e.comment_id IS NOT NULL AS is_edited, coalesce(e.fetched_at, c.fetched_at) AS updated_at
FROM ({COMMENTS}) c LEFT JOIN (
    SELECT * FROM comment_edits
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1) e
    ON e.comment_id = c.comment_id AND e.fetched_at > c.fetched_at
WHERE e.is_removed IS NOT TRUE
"""

COMMENT_EDIT_MERGE = f"SELECT * EXCLUDE (comment_date) FROM ({_EDITED_COMMENTS})"

SENTIMENT_INCREMENTAL_REFRESH = daily_sentiment_sql(_EDITED_COMMENTS)

DAILY_COUNTS = f"""
SELECT stock, comment_date, count(*) AS comment_count, sum(mention_count)::BIGINT AS mention_count
FROM ({MENTIONS}) WHERE comment_date IS NOT NULL GROUP BY stock, comment_date
"""

TOP_MENTIONED_DAILY = f"""
SELECT comment_date, (row_number() OVER (
        PARTITION BY comment_date ORDER BY comment_count DESC, mention_count DESC, stock))::INT AS day_rank,
    stock, comment_count, mention_count,
    comment_count / sum(comment_count) OVER (PARTITION BY comment_date) AS talk_share
FROM ({DAILY_COUNTS}) QUALIFY day_rank <= 10
"""

MENTION_SPIKES = f"""
WITH counts AS ({DAILY_COUNTS}),
compared AS (
    SELECT *, (SELECT coalesce(sum(comment_count), 0) FROM counts b
        WHERE b.stock = c.stock AND c.comment_date - b.comment_date BETWEEN 1 AND 14) AS earlier
    FROM counts c)
SELECT stock, comment_date, comment_count, earlier / 14 AS baseline,
    comment_count / nullif(earlier / 14, 0) AS spike_ratio
FROM compared
WHERE comment_count >= 5 AND comment_count * 14 >= 3 * earlier
    AND comment_date - (SELECT min(comment_date) FROM counts) >= 14
"""

ROLLING_SENTIMENT = f"""
WITH mentions AS ({DATED_MENTIONS}),
weeks AS (
    SELECT stock, window_end, count(*) AS comment_count, {WEIGHTED_MEAN} AS sentiment_7d
    FROM (SELECT *, comment_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS window_end FROM mentions)
    WHERE window_end <= (SELECT max(comment_date) FROM mentions) GROUP BY stock, window_end)
SELECT w.*, p.sentiment_7d AS previous_7d
FROM weeks w LEFT JOIN weeks p ON p.stock = w.stock AND p.window_end = w.window_end - 7
"""

SENTIMENT_ROLLUP = f"""
SELECT * REPLACE (coalesce(forum, 'ALL') AS forum, coalesce(stock, 'ALL') AS stock,
    coalesce(month_text, 'ALL') AS month_text)
FROM (
    SELECT grouping(forum, stock, month_text)::INT AS total_level, forum, stock, month_text,
        count(DISTINCT comment_id) AS comment_count, sum(mention_count)::BIGINT AS mention_count,
        {WEIGHTED_MEAN} AS average_sentiment
    FROM (SELECT *, strftime(comment_date, '%Y-%m') AS month_text FROM ({DATED_MENTIONS}))
    JOIN (SELECT post_id, forum FROM ({LATEST_POSTS})) USING (post_id)
    GROUP BY CUBE (forum, stock, month_text) HAVING count(*) > 0)
"""

SENTIMENT_WEIGHTINGS = f"""
WITH mentions AS (SELECT *, 1 + greatest(coalesce(upvotes, 0), 0)::BIGINT AS votes FROM ({DATED_MENTIONS})),
authors AS (
    SELECT stock, comment_date, avg(own_mean) AS by_author, count(*) AS author_count
    FROM (SELECT stock, comment_date, author_id, avg(units) / 10000 AS own_mean
        FROM mentions WHERE author_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT stock, comment_date, {WEIGHTED_MEAN} AS by_mention, avg(units) / 10000 AS by_comment,
    sum(units * votes) / sum(votes) / 10000 AS by_votes,
    any_value(CASE WHEN abs(by_author) <= 1e-12 THEN 0 ELSE by_author END) AS by_author,
    coalesce(any_value(author_count), 0) AS author_count
FROM mentions LEFT JOIN authors USING (stock, comment_date) GROUP BY stock, comment_date
"""

SENTIMENT_DRIVER_WORDS = f"""
SELECT stock, CASE WHEN weight > 0 THEN 'positive' ELSE 'negative' END AS side,
    (row_number() OVER (PARTITION BY stock, weight > 0 ORDER BY abs(weight) DESC, token))::INT AS word_rank,
    token, use_count, weight
FROM (
    SELECT stock, token, count(*) AS use_count, round(count(*) * valence, 6) AS weight
    FROM ({MENTIONS}) JOIN ({tokens_sql(COMMENTS)}) USING (comment_id) JOIN lexicon USING (token)
    WHERE kind = 'word' AND isfinite(valence) GROUP BY stock, token, valence)
WHERE weight <> 0 QUALIFY word_rank <= 5
"""

POST_DISCUSSION_SUMMARY = f"""
SELECT post_id, forum, upvotes, coalesce(comment_count, 0) AS comment_count,
    coalesce(author_count, 0) AS author_count, mean_score, top_stock
FROM ({LATEST_POSTS})
LEFT JOIN (
    SELECT post_id, count(*) AS comment_count, count(DISTINCT author_id) AS author_count,
        sum(units) / count(*) / 10000 AS mean_score
    FROM ({COMMENTS}) JOIN ({SCORES}) USING (comment_id) GROUP BY post_id) USING (post_id)
LEFT JOIN (
    SELECT post_id, stock AS top_stock FROM ({MENTIONS}) GROUP BY post_id, stock
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY count(*) DESC, stock) = 1) USING (post_id)
"""

STOCK_CO_MENTIONS = f"""
WITH named AS (SELECT comment_id, stock, count(*) OVER (PARTITION BY stock) AS size FROM ({MENTIONS}))
SELECT a.stock AS stock_a, b.stock AS stock_b, count(*) AS both_count,
    count(*) / (a.size + b.size - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT comment_id) FROM named) / (a.size * b.size) AS lift
FROM named a JOIN named b ON a.comment_id = b.comment_id AND a.stock < b.stock
GROUP BY a.stock, b.stock, a.size, b.size
"""

UNTRACKED_CASHTAGS = rf"""
WITH pieces AS (
    SELECT comment_id, post_id, author_id, regexp_extract_all(body, '(?s){WORD_PATTERN}+|.') AS parts
    FROM ({COMMENTS}) WHERE contains(body, '$')),
tags AS (
    SELECT comment_id, post_id, author_id, unnest(list_filter(parts, lambda part, i:
        i > 1 AND parts[i - 1] = '$' AND regexp_full_match(part, '[A-Z]{{1,10}}')
        AND (i = 2 OR NOT regexp_matches(parts[i - 2], '{WORD_PATTERN}')))) AS symbol
    FROM pieces)
SELECT symbol, count(*) AS use_count, count(DISTINCT comment_id) AS comment_count,
    count(DISTINCT post_id) AS post_count, count(DISTINCT author_id) AS author_count
FROM tags WHERE symbol NOT IN (SELECT regexp_extract(ticker, '^[^-.]*') FROM watchlist) GROUP BY symbol
"""

LEXICON_EXPANSION = f"""
WITH sided AS (SELECT * FROM ({COMMENTS}) JOIN comment_labels USING (comment_id)),
counts AS (
    SELECT token AS term, count(DISTINCT comment_id) FILTER (stance = 'bullish') AS bullish_count,
        count(DISTINCT comment_id) FILTER (stance = 'bearish') AS bearish_count
    FROM ({tokens_sql("SELECT * FROM sided")}) JOIN sided USING (comment_id)
    WHERE token NOT IN (SELECT token FROM lexicon) GROUP BY token)
SELECT *, ln((bullish_count + 1) * (SELECT count(*) + 2 FROM sided WHERE stance = 'bearish')
    / ((bearish_count + 1) * (SELECT count(*) + 2 FROM sided WHERE stance = 'bullish'))) AS leaning
FROM counts WHERE bullish_count + bearish_count >= 10
"""

_REPLIES = f"""
WITH real AS ({COMMENTS})
SELECT c.comment_id, c.post_id, c.parent_id, c.author_id, p.comment_id AS parent,
    p.author_id AS parent_author
FROM real c LEFT JOIN real p ON p.comment_id = c.parent_id AND p.post_id = c.post_id
"""

REPLY_TREE_DEPTHS = f"""
WITH RECURSIVE links AS MATERIALIZED ({_REPLIES}),
placed AS (
    SELECT comment_id, comment_id AS root_id, 0 AS depth, parent_id IS NOT NULL AS is_orphaned
    FROM links WHERE parent IS NULL
    UNION ALL
    SELECT l.comment_id, root_id, depth + 1, is_orphaned FROM placed p JOIN links l ON l.parent = p.comment_id)
SELECT comment_id, post_id, root_id, depth, is_orphaned FROM links LEFT JOIN placed USING (comment_id)
"""

REPLY_SUBTREE_SENTIMENT = f"""
WITH RECURSIVE rooted AS MATERIALIZED (
    SELECT comment_id, parent, units
    FROM ({_REPLIES}) JOIN ({SCORES}) USING (comment_id)
    WHERE comment_id IN (SELECT comment_id FROM ({REPLY_TREE_DEPTHS}) WHERE depth IS NOT NULL)),
below AS (
    SELECT parent AS ancestor, units, 1 AS steps FROM rooted WHERE parent IS NOT NULL
    UNION ALL
    SELECT parent, b.units, steps + 1 FROM below b JOIN rooted ON comment_id = ancestor
    WHERE parent IS NOT NULL)
SELECT comment_id, count(*) FILTER (steps = 1) AS reply_count, count(*) AS descendant_count,
    max(steps) AS height, r.units / 10000 AS own_score, sum(b.units) / count(*) / 10000 AS descendant_score
FROM rooted r JOIN below b ON ancestor = comment_id GROUP BY comment_id, r.units
"""

AUTHOR_INFLUENCE_RANK = (
    f"""
    WITH links AS MATERIALIZED (
        SELECT author_id AS source, parent_author AS target, count(*) AS weight,
            count(*) / sum(count(*)) OVER (PARTITION BY author_id) AS share
        FROM ({_REPLIES}) WHERE author_id <> parent_author GROUP BY 1, 2),
    authors AS MATERIALIZED (
        SELECT author_id, count(*) OVER () AS n, author_id NOT IN (SELECT source FROM links) AS is_sink
        FROM (SELECT source AS author_id FROM links UNION SELECT target FROM links)),
    rank0 AS (SELECT *, 1 / n AS influence FROM authors)
    """
    + "".join(f""",
        rank{iteration + 1} AS MATERIALIZED (
            SELECT authors.*, 0.15 / n + 0.85 * (coalesce(flow, 0)
                + (SELECT coalesce(sum(influence), 0) FROM rank{iteration} WHERE is_sink) / n) AS influence
            FROM authors LEFT JOIN (
                SELECT target, sum(share * influence) AS flow
                FROM links JOIN rank{iteration} ON source = author_id GROUP BY target) ON target = author_id)
        """ for iteration in range(20))
    + """
    SELECT author_id, influence,
        (SELECT coalesce(sum(weight), 0) FROM links WHERE target = author_id)::BIGINT AS replies_received
    FROM rank20
    """
)
