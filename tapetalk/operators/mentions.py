"""Detect mentions of watchlist stocks in comments.

Each body is scanned twice, left to right and without overlaps: case-sensitively for tickers and
case-insensitively for company names. Terms are literal and match whole words only. Watchlist order
breaks ties at the same position, and a shared company name resolves to its first-listed ticker.

Matching works the same for any watchlist size. A bounded-size, map-side filter extracts a few
candidate phrases from each text. Only those are joined to the watchlist, which avoids shuffling
the text or its common words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    collect_set,
    expr,
    lower,
    min_by,
    posexplode_outer,
    sort_array,
)

from tapetalk.functions.text import WORD_CHARACTER, fold_case, pieces
from tapetalk.operators.comments import aggregate_comment_parts, select_comment_texts
from tapetalk.operators.filters import KeyFilter
from tapetalk.operators.joins import join_dictionary

MATCH_COLUMNS = ("by_symbol", "by_name")

# Greedily select one scan's non-overlapping hits, in order of start position and then priority.
_SELECT_MATCHES_SQL = """
aggregate(
    filter(_hits, hit -> hit.scan = '{scan}'),
    struct(0 AS end, CAST(array() AS array<string>) AS tickers),
    (taken, hit) -> if(hit.start < taken.end, taken,
        struct(hit.end AS end, array_append(taken.tickers, hit.ticker) AS tickers))
).tickers AS {scan}
"""


class MentionMatcher:
    """Two-phase matcher that lets a job process and drop the comment text between phases."""

    def __init__(self, watchlist: DataFrame):
        unpivot_expr = (
            "stack(2, 'by_symbol', ticker, 'by_name', company) AS (scan, term)"
        )
        terms = watchlist.selectExpr("list_pos", "ticker", unpivot_expr).filter(
            "term <> ''"
        )
        self._terms = terms.selectExpr(
            f"{fold_case('term')} AS _folded", "struct(scan, list_pos, ticker) AS _term"
        )
        prefix_key = _prefix_hash("pieces[0]")
        keys = f"explode(array({prefix_key}, xxhash64({prefix_key}, size(pieces)), {_phrase_hash('term')}))"
        self._filter = KeyFilter.of(
            terms.selectExpr("term", f"{pieces('term')} AS pieces"),
            keys,
            "size(pieces)",
        )

    def screen(self, comments: DataFrame) -> DataFrame:
        """Filter to comments that may mention a stock, and add the possible matches as ``candidates``.

        A phrase must pass the filter on its first token, its first token plus length, and its full text.
        This step is stateless, so it supports both batch and streaming DataFrames.
        """
        might_contain = self._filter.may_hold
        lengths = [
            length
            for low, high in self._filter.ranges
            for length in range(low, high + 1)
        ] or [1]
        keys = f"""transform(_pieces, piece -> if(piece = ' ', {_prefix_hash("' '")}, {_prefix_hash("piece")}))"""
        candidate_lengths = f"filter(array({', '.join(map(str, lengths))}), length -> {might_contain('xxhash64(key, length)')})"
        phrase = "array_join(transform(sequence(start, start + length - 1), place -> get(_pieces, place)), '')"
        spans = f"""flatten(array_compact(transform({keys}, (key, start) ->
            CASE WHEN {might_contain("key")} AND {_is_non_word("start - 1")}
                THEN transform({candidate_lengths}, length -> struct(start, start + length AS end, {phrase} AS phrase)) END)))"""
        candidates = f"""filter({spans}, stretch -> {might_contain(_phrase_hash("stretch.phrase"))}
            AND stretch.end <= size(_pieces) AND {_is_non_word("stretch.end")})"""
        # Wrap each expression in a generator so Spark does not re-evaluate it at every reference.
        return (
            comments.selectExpr(
                "*", f"explode_outer(array({pieces('body')})) AS _pieces"
            )
            .selectExpr(
                "* EXCEPT (_pieces)",
                f"explode_outer(array({candidates})) AS candidates",
            )
            .filter("array_size(candidates) > 0")
        )

    def resolve(self, screened: DataFrame, longest_first: bool = False) -> DataFrame:
        """Replace ``candidates`` with the ``by_symbol`` and ``by_name`` arrays, with one ticker per match.

        Unmatched comments are dropped, and the rest are deduplicated. With ``longest_first``,
        the longest term takes priority and watchlist order only breaks ties.
        """
        exploded = screened.selectExpr(
            "* EXCEPT (candidates)",
            "posexplode_outer(candidates) AS (_place, _candidate)",
        )
        exploded = exploded.withColumn("_folded", expr(fold_case("_candidate.phrase")))
        priority = (
            "-_candidate.end AS reach, _term.list_pos"
            if longest_first
            else "_term.list_pos"
        )
        hit = expr(f"""
            CASE WHEN _term.scan = 'by_name' OR _term.ticker = _candidate.phrase
                THEN struct(_candidate.start, {priority}, _term.ticker, _term.scan, _candidate.end) END
        """)
        comment_cols = [name for name in screened.columns if name != "candidates"]
        hits = sort_array(collect_set(hit)).alias("_hits")
        grouped = aggregate_comment_parts(
            join_dictionary(exploded, self._terms, "_folded", "left"),
            comment_cols,
            hits,
        )
        match_exprs = (_SELECT_MATCHES_SQL.format(scan=scan) for scan in MATCH_COLUMNS)
        return grouped.filter("size(_hits) > 0").selectExpr(*comment_cols, *match_exprs)


def _prefix_hash(token: str) -> str:
    return f"xxhash64({fold_case(token)})"


def _phrase_hash(phrase: str) -> str:
    """Hash the phrase twice so that single-word terms get independent prefix and phrase checks."""
    return f"xxhash64({_prefix_hash(phrase)})"


def _is_non_word(position: str) -> str:
    return f"nvl(get(_pieces, {position}), '') NOT RLIKE r'{WORD_CHARACTER}'"


def with_canonical_tickers(watchlist: DataFrame) -> DataFrame:
    """Add ``name_owner``: the first-listed ticker with the same lowercased company name."""
    normalized = watchlist.withColumn("_name", lower("company"))
    canonical_tickers = normalized.groupBy("_name").agg(
        min_by("ticker", "list_pos").alias("name_owner")
    )
    return normalized.join(canonical_tickers, "_name", "left").drop("_name")


def with_matches(
    comments: DataFrame,
    watchlist: DataFrame,
    keep_text: bool = False,
    longest_first: bool = False,
) -> DataFrame:
    """Return one row per comment that mentions a stock, with the tickers matched by each scan.

    ``body`` is dropped before the shuffle unless ``keep_text`` is set.
    """
    matcher = MentionMatcher(watchlist)
    screened = matcher.screen(comments)
    return matcher.resolve(
        screened if keep_text else screened.drop("body"), longest_first
    )


def explode_by_stock(matched: DataFrame) -> DataFrame:
    """Explode each matched comment into one row per stock, with its match counts.

    ``is_first_stock`` flags one row per comment, so summing it gives the comment count.
    """
    return matched.select(
        "*", posexplode_outer(mentioned_stocks()).alias("_place", "stock")
    ).selectExpr(
        "* EXCEPT (by_symbol, by_name, _place)",
        "size(by_symbol) - size(array_remove(by_symbol, stock)) AS symbol_count",
        "size(by_name) - size(array_remove(by_name, stock)) AS name_count",
        "symbol_count + name_count AS mention_count",
        "_place = 0 AS is_first_stock",
    )


def mentioned_stocks() -> Column:
    """Return the distinct stocks mentioned in a matched comment."""
    return array_union(*MATCH_COLUMNS)


def find_mentions(
    comments: DataFrame, watchlist: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per comment and mentioned stock, including the comment's ``extra_cols``.

    Duplicate comments are counted once, and comment text is not shuffled.
    """
    return explode_by_stock(
        with_matches(select_comment_texts(comments, *extra_cols), watchlist)
    )
