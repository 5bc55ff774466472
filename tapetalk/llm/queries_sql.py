"""DuckDB reference SQL for the deduplication queries, operating directly on text rather than hashes."""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"'[^\x20\x09-\x0D]+'"

_WORDS = f"""
split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS own FROM documents),
words AS (SELECT doc_id, len(own) AS n_words, unnest(own) AS word, generate_subscripts(own, 1) AS place FROM split)"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE {_WORDS},
shingles AS (
    SELECT DISTINCT doc_id, translate(concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w),
                                      '{ascii_uppercase}', '{ascii_lowercase}') AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE a <> b AND 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)),
reach AS (SELECT doc_id, doc_id AS reached FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON reached = a)
SELECT doc_id, n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGES = f"""
WITH {_WORDS},
passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words QUALIFY place + 19 <= n_words),
later AS (
    SELECT doc_id, place FROM passages QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(own) AS n_words, len(own) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

TEXTS_WITHOUT_RECURRING_LINES = rf"""
WITH split AS (SELECT doc_id, md5(text) AS text_id, string_split(text, chr(10)) AS own FROM documents WHERE text <> ''),
numbered AS (SELECT doc_id, text_id, unnest(own) AS line, generate_subscripts(own, 1) AS line_no FROM split),
worded AS (SELECT *, regexp_extract_all(line, {_WORD}) AS plain FROM numbered),
masked AS (
    SELECT *, [CASE WHEN regexp_matches(word, '[0-9]') THEN '<*>' ELSE word END FOR word IN plain] AS fields
    FROM worded),
lines AS (
    SELECT doc_id, text_id, line_no, line,
           CASE WHEN regexp_matches(array_to_string(fields, ''), '\pL') THEN fields ELSE plain END AS tokens
    FROM masked),
shapes AS (SELECT tokens, count(DISTINCT text_id) AS weight FROM lines GROUP BY tokens),
cells AS (SELECT tokens, weight, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM shapes),
supported AS (SELECT *, sum(weight) OVER (PARTITION BY len(tokens), tokens[:2], place, token) AS support FROM cells),
levels AS (
    SELECT tokens, support AS level FROM supported
    QUALIFY row_number() OVER (PARTITION BY tokens ORDER BY support DESC) = (7 * len(tokens) + 9) // 10),
templates AS (
    SELECT tokens, string_agg(if(support >= 5 AND 2 * support > level, token, '<*>'), ' ' ORDER BY place) AS template
    FROM supported JOIN levels USING (tokens) WHERE level >= 5 GROUP BY tokens),
recurring AS (
    SELECT template FROM lines JOIN templates USING (tokens) GROUP BY template HAVING count(DISTINCT text_id) >= 5),
judged AS (SELECT * FROM lines LEFT JOIN (templates JOIN recurring USING (template)) USING (tokens))
SELECT doc_id, count(line_no) AS n_lines, count(template) AS n_dropped,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (template IS NULL), left(any_value(text), 0)) AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
