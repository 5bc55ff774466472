"""Lexicon-based sentiment scoring, implemented as a join between tokens and the lexicon.

The rules follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text" (ICWSM 2014): capitalisation, degree modifiers, negation, contrast
and punctuation. Tokens are joined to the lexicon and aggregated map-side, so only one small row
per comment is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    lower,
    rlike,
    when,
)

from tapetalk.functions.numbers import SCORE_UNITS, is_finite, mean_score
from tapetalk.functions.text import is_all_caps, tokens
from tapetalk.operators.comments import (
    is_first_part,
    aggregate_comment_parts,
    select_comment_texts,
)
from tapetalk.operators.joins import join_dictionary
from tapetalk.operators.mentions import MentionMatcher, explode_by_stock

# The published VADER weights. Degree modifiers are weighted by how many tokens they precede the word by.
CAPITALS_BOOST = 0.733
DEGREE_WEIGHTS = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
PER_EXCLAMATION, MOST_EXCLAMATIONS = 0.292, 4
PER_QUESTION, MANY_QUESTIONS = 0.18, 0.96
NORMALISATION_ALPHA = 15.0

# Minimum absolute score (0.05, in score units) to classify as bullish or bearish.
POLARITY_THRESHOLD_UNITS = 500

_EPSILON = 1e-9
_SATURATION_LIMIT = 1e9

# Takes comments and a lexicon, and replaces ``body`` with ``score_units``.
Scorer = Callable[[DataFrame, DataFrame], DataFrame]


def lexicon_entries(lexicon: DataFrame, *kinds: str) -> DataFrame:
    """Return entries of the given kinds (``word``, ``degree`` or ``negation``) with a finite valence."""
    return lexicon.filter(col("kind").isin(*kinds) & is_finite("valence"))


def score_comments(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``body`` with ``score_units`` (ten-thousandths) and ``hit_count``.

    The other columns must uniquely identify a comment, as rows are deduplicated on them.
    A comment without text or lexicon words scores 0.
    """
    keys = [name for name in comments.columns if name != "body"]
    degree_sql = " + ".join(
        f"{weight}D * nvl(_degree{offset}, 0)"
        for offset, weight in DEGREE_WEIGHTS.items()
    )
    negation_sql = " * ".join(f"nvl(_negation{offset}, 1)" for offset in DEGREE_WEIGHTS)
    magnitude_sql = f"abs(valence) + if(_shouted, {CAPITALS_BOOST}D, 0) + {degree_sql}"
    valence = expr(
        f"({magnitude_sql}) * sign(valence) * {negation_sql}"
    ) * contrast_factor("_place", "_but")
    totals = aggregate_comment_parts(
        _lexicon_hits(comments, lexicon),
        keys,
        F.sum(valence).alias("_sum"),
        count("valence").alias("_hits"),
        count_if(is_first_part("_place")).alias("_copies"),
        F.max("_emphasis").alias("_emphasis"),
    )
    scored = totals.withColumn(
        "score_units", normalised_units("_sum / _copies", "_emphasis")
    )
    return scored.selectExpr(
        *keys, "score_units", "int(_hits DIV _copies) AS hit_count"
    )


def _lexicon_hits(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return a row for each lexicon match, with its modifiers, and for each comment's first token."""
    words = lexicon_entries(lexicon, "word").selectExpr("token AS _word", "valence")
    modifiers = lexicon_entries(lexicon, "degree", "negation").selectExpr(
        "token",
        "if(kind = 'degree', valence, 0)",
        f"if(kind = 'negation', {NEGATION_FACTOR}D, 1)",
    )
    comment_features = {
        "_tokens": tokens("body"),
        "_emphasis": punctuation_emphasis("body"),
        "_has_lower_case": rlike("body", lit(r"\p{Ll}")),
    }
    token_features = {
        "_word": lower("_token"),
        "_shouted": col("_has_lower_case") & is_all_caps(col("_token")),
        **{
            f"_before{offset}": expr(f"lower(get(_tokens, _place - {offset}))")
            for offset in DEGREE_WEIGHTS
        },
    }
    all_tokens = (
        comments.withColumns(comment_features)
        .withColumn(
            "_but", when(rlike("body", lit("[bB][uU][tT]")), first_but_index("_tokens"))
        )
        .selectExpr("*", "posexplode_outer(_tokens) AS (_place, _token)")
        .withColumns(token_features)
    )
    hits = join_dictionary(all_tokens, words, "_word", "left").filter(
        isnotnull("valence") | is_first_part("_place")
    )
    for offset in DEGREE_WEIGHTS:
        modifier_lookup = modifiers.toDF(
            f"_before{offset}", f"_degree{offset}", f"_negation{offset}"
        )
        hits = join_dictionary(hits, modifier_lookup, f"_before{offset}", "left")
    return hits


def scored_matches(
    texts: DataFrame,
    matcher: MentionMatcher,
    lexicon: DataFrame,
    scorer: Scorer = score_comments,
) -> DataFrame:
    """Return comments that mention a stock, with matches and score. Most others are dropped before scoring."""
    return matcher.resolve(scorer(matcher.screen(texts), lexicon))


def scored_mentions(
    comments: DataFrame,
    watchlist: DataFrame,
    lexicon: DataFrame,
    *extra_cols: str,
    scorer: Scorer = score_comments,
) -> DataFrame:
    """Return one row per comment and mentioned stock, with the comment-level ``score_units``.

    ``extra_cols`` lists additional columns to pass through.
    """
    return explode_by_stock(
        scored_matches(
            select_comment_texts(comments, *extra_cols),
            MentionMatcher(watchlist),
            lexicon,
            scorer,
        )
    )


def with_score(scored: DataFrame) -> DataFrame:
    """Add ``score``, ranging from -1 to 1."""
    return scored.withColumn("score", mean_score("score_units"))


def first_but_index(tokens_col: str) -> Column:
    """Return the zero-based index of the first "but", or -1 if there is none."""
    return expr(
        f"array_position(split(lower(array_join({tokens_col}, ' ')), ' '), 'but') - 1"
    )


def contrast_factor(index_col: str, but_index_col: str) -> Column:
    """Return a multiplier that downweights tokens before the first "but" and upweights those after it."""
    return expr(f"""
        CASE WHEN {index_col} < {but_index_col} THEN {BEFORE_BUT}D
             WHEN {index_col} > {but_index_col} AND {but_index_col} >= 0 THEN {AFTER_BUT}D ELSE 1 END
    """)


def punctuation_emphasis(text_col: str) -> Column:
    """Compute how much exclamation and question marks add to the magnitude of a non-zero valence sum."""
    exclamations, questions = (
        f"if(contains({text_col}, '{mark}'), octet_length({text_col}) - octet_length(replace({text_col}, '{mark}')), 0)"
        for mark in "!?"
    )
    return expr(f"""
        least({exclamations}, {MOST_EXCLAMATIONS}) * {PER_EXCLAMATION}D
        + CASE WHEN {questions} > 3 THEN {MANY_QUESTIONS}D
               WHEN {questions} > 1 THEN {questions} * {PER_QUESTION}D ELSE 0 END
    """)


def normalised_units(valence_sum: str, emphasis: str) -> Column:
    """Apply emphasis to a valence sum and normalise it to [-1, 1], in integer ten-thousandths."""
    magnitude = f"least(abs({valence_sum}) + {emphasis}, {_SATURATION_LIMIT}D)"
    units = f"sign({valence_sum}) * rint({magnitude} / sqrt({magnitude} * {magnitude} + {NORMALISATION_ALPHA}D) * {SCORE_UNITS})"
    return expr(
        f"bigint(if(abs({valence_sum}) > {_EPSILON}D AND NOT isnan({valence_sum}), {units}, 0))"
    )
