"""Sentiment scoring with the complete rule set of the reference VADER implementation.

In addition to the rules in :mod:`tapetalk.operators.scoring`, this replaces emoji with their names,
preserves emoticons, handles idioms, and special-cases "no", "least", "never so" and "without doubt".
The query plan is similar: words are joined to the lexicon within their input partitions, and neighbours
are looked up only for matches. Scores have not been validated against the reference implementation,
and emoji use Unicode names rather than VADER's descriptions, so do not mix the two in one series.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    exists,
    get,
    inline,
    lit,
    lower,
    max_by,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tapetalk.functions.constants import nested_literal, bucketed_lookup
from tapetalk.functions.text import NON_WHITESPACE, TOKEN_EDGE, is_all_caps
from tapetalk.operators.comments import is_first_part, aggregate_comment_parts
from tapetalk.operators.joins import join_dictionary
from tapetalk.operators.scoring import (
    CAPITALS_BOOST,
    DEGREE_WEIGHTS,
    NEGATION_FACTOR,
    contrast_factor,
    first_but_index,
    lexicon_entries,
    normalised_units,
    punctuation_emphasis,
)

# VADER's published word lists and weights. Entries in the supplied lexicon take precedence.
DEGREE_STEP = 0.293
INTENSIFIERS = """absolutely amazingly awfully completely considerable considerably decidedly deeply
    effing enormous enormously entirely especially exceptional exceptionally extreme extremely
    fabulously flippin flipping frackin fracking frickin fricking friggin frigging fuckin fucking
    fuggin fugging fully greatly hella highly hugely incredible incredibly intensely major majorly
    more most particularly purely quite really remarkably so substantially thoroughly total totally
    tremendous tremendously uber unbelievably unusually utter utterly very""".split()
DAMPENERS = """almost barely hardly kind-of kinda kindof less little marginal marginally occasional
    occasionally partly scarce scarcely slight slightly somewhat sort-of sorta sortof""".split()
DAMPENING_PHRASES = ("just enough", "kind of", "sort of")
NEGATIONS = """aint arent cannot cant couldnt darent despite didnt doesnt dont hadnt hasnt havent isnt
    mightnt mustnt neednt neither never none nope nor not nothing nowhere oughtnt rarely seldom shant
    shouldnt uh-uh uhuh wasnt werent without wont wouldnt""".split()
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}
EMOTICONS = {
    ":'(": -2.2,
    ":(": -1.9,
    ":)": 2.0,
    ":-(": -1.5,
    ":-)": 1.3,
    ":/": -1.4,
    ";)": 0.9,
    "<3": 1.9,
}
NEVER_SO_FACTOR = 1.25

# Default valences for sentiment words in common emoji names, used when the lexicon lacks them.
EMOJI_WORDS = {
    "angry": -2.3,
    "confused": -1.3,
    "crying": -2.1,
    "disappointed": -2.1,
    "fearful": -2.2,
    "frowning": -1.4,
    "grinning": 1.5,
    "joy": 2.8,
    "relieved": 1.6,
    "smiling": 2.0,
    "weary": -1.1,
    "worried": -1.2,
}

# Unicode pictograph blocks, as inclusive code point ranges.
EMOJI_BLOCKS = (
    (0x2600, 0x27BF),
    (0x1F300, 0x1F6FF),
    (0x1F900, 0x1F9FF),
    (0x1FA70, 0x1FAFF),
)

_EMOJI = "".join(rf"\x{{{first:x}}}-\x{{{last:x}}}" for first, last in EMOJI_BLOCKS)

# Strip surrounding punctuation only if at least three characters remain, to preserve emoticons.
_CORE = f"{TOKEN_EDGE}{NON_WHITESPACE}+{TOKEN_EDGE}"
_WORD = rf"(?:\p{{Punct}}++(?={_CORE}))?+({_CORE}|{NON_WHITESPACE}+)\p{{Punct}}*"

_IDIOM_WORDS = sorted({word for idiom in IDIOMS for word in idiom.split()})
_NEIGHBOURS = {-3: "_back3", -2: "_back2", -1: "_back1", 1: "_next1", 2: "_next2"}


def replace_emoji_with_names(text: Column) -> Column:
    """Replace each emoji with its lowercase Unicode name."""
    characters = (
        chr(code) for first, last in EMOJI_BLOCKS for code in range(first, last + 1)
    )
    emoji_names = {
        c: " " + unicodedata.name(c).lower()
        for c in characters
        if unicodedata.name(c, "")
    }
    segments = regexp_extract_all(text, lit(f"[{_EMOJI}]|[^{_EMOJI}]+"), 0)
    replaced = transform(
        segments,
        lambda segment: coalesce(bucketed_lookup(segment, emoji_names), segment),
    )
    return when(text.rlike(f"[{_EMOJI}]"), array_join(replaced, "")).otherwise(text)


def _vocabulary(lexicon: DataFrame) -> DataFrame:
    """Merge the lexicon with the defaults into one row per token, with its ``valence``, ``degree`` and ``negates``."""
    built_in = [
        *((token, "degree", DEGREE_STEP) for token in INTENSIFIERS),
        *((token, "degree", -DEGREE_STEP) for token in DAMPENERS),
        *((token, "negation", 0.0) for token in NEGATIONS),
        *(
            (token, "word", valence)
            for token, valence in (EMOTICONS | EMOJI_WORDS).items()
        ),
    ]
    rows = [dict(zip(("token", "kind", "valence"), entry)) for entry in built_in]
    defaults = inline(
        nested_literal(rows, "array<struct<token string, kind string, valence double>>")
    )
    overrides = lexicon_entries(lexicon, "word", "degree", "negation").withColumn(
        "is_own", lit(True)
    )
    entries = overrides.unionByName(
        lexicon.sparkSession.range(1).select(defaults, lit(False).alias("is_own"))
    )

    def resolve_valence(kind: str) -> Column:
        return max_by("valence", when(col("kind") == kind, col("is_own")))

    return entries.groupBy("token").agg(
        struct(
            resolve_valence("word").alias("valence"),
            resolve_valence("degree").alias("degree"),
            resolve_valence("negation").isNotNull().alias("negates"),
        ).alias("entry")
    )


def _word(offset: int) -> Column:
    """Return the lowercase word at ``offset`` from the matched word, or an empty string if out of bounds."""
    return col(_NEIGHBOURS[offset] if offset else "_word")


def _entry(offset: int) -> Column:
    return col(f"{_NEIGHBOURS[offset]}_entry" if offset else "_word_entry")


def _phrase(start_offset: int, end_offset: int) -> Column:
    return concat_ws(" ", *map(_word, range(start_offset, end_offset + 1)))


def _signed_increment(valence: Column, amount: Column | float) -> Column:
    return when(valence > 0, 1.0).otherwise(-1.0) * amount


def _base_valence() -> Column:
    """Return the valence after the "no" and all-caps rules. Before a sentiment word, "no" acts only as a negation."""
    valence = _entry(0)["valence"]
    after_no = (
        (_word(-1) == "no")
        | (_word(-2) == "no")
        | ((_word(-3) == "no") & _word(-1).isin("or", "nor"))
    )
    negates_next = (_word(0) == "no") & _entry(1)["valence"].isNotNull()
    adjusted = (
        when(after_no, valence * NEGATION_FACTOR)
        .when(negates_next, 0.0)
        .otherwise(valence)
    )
    return adjusted + when(
        col("_shouted0"), _signed_increment(adjusted, CAPITALS_BOOST)
    ).otherwise(0.0)


def _apply_neighbour_modifiers(valence: Column, distance: int) -> Column:
    """Apply the word ``distance`` positions back as a degree modifier, then as a negation."""
    degree = _entry(-distance)["degree"]
    caps_boost = when(
        col(f"_shouted{distance}"), _signed_increment(valence, CAPITALS_BOOST)
    ).otherwise(0.0)
    boost = coalesce(
        when(valence < 0, -degree).otherwise(degree) + caps_boost, lit(0.0)
    )

    modifier = _word(-distance)
    intervening_words = [_word(-step) for step in range(1, distance)]
    is_so_or_this = [word.isin("so", "this") for word in intervening_words]
    factor = when(lit(False), 1.0)
    if intervening_words:
        # At distance 3, VADER accepts "so" or "this" directly before the scored word even without "never".
        is_never_so = (modifier == "never") & is_so_or_this[-1]
        factor = factor.when(
            is_never_so | is_so_or_this[0] if distance == 3 else is_never_so,
            NEVER_SO_FACTOR,
        )
        factor = factor.when(
            (modifier == "without") & lit("doubt").isin(*intervening_words), 1.0
        )
    factor = factor.when(
        _entry(-distance)["negates"] | modifier.contains("n't"), NEGATION_FACTOR
    ).otherwise(1.0)
    return (valence + boost * DEGREE_WEIGHTS[distance]) * factor


def _apply_idioms(valence: Column) -> Column:
    """Override the valence with that of a nearby idiom, then lower it if a dampening phrase precedes the word."""
    idioms = nested_literal(IDIOMS, "map<string, double>")
    spans_by_precedence = (
        (0, 2),
        (0, 1),
        (-1, 0),
        (-2, 0),
        (-2, -1),
        (-3, -1),
        (-3, -2),
    )
    idiom_valences = array_compact(
        array(*(idioms[_phrase(*span)] for span in spans_by_precedence))
    )
    has_idiom_word = _word(-2).isin(_IDIOM_WORDS) | _word(0).isin(_IDIOM_WORDS)
    adjusted = coalesce(when(has_idiom_word, get(idiom_valences, 0)), valence)
    is_dampened = _phrase(-3, -2).isin(*DAMPENING_PHRASES) | _phrase(-2, -1).isin(
        *DAMPENING_PHRASES
    )
    return adjusted - when(is_dampened, DEGREE_STEP).otherwise(0.0)


def _with_valences(tokens: DataFrame) -> DataFrame:
    """Add ``_valence`` by applying each rule in order. Neighbours with their own valence do not act as modifiers."""
    valence = col("_valence")

    def can_modify(distance: int) -> Column:
        return (_word(-distance) != "") & _entry(-distance)["valence"].isNull()

    tokens = tokens.withColumn("_valence", _base_valence())
    for distance in (1, 2, 3):
        adjusted = when(
            can_modify(distance), _apply_neighbour_modifiers(valence, distance)
        )
        tokens = tokens.withColumn("_valence", adjusted.otherwise(valence))
    tokens = tokens.withColumn(
        "_valence", when(can_modify(3), _apply_idioms(valence)).otherwise(valence)
    )

    after_least = can_modify(1) & (_word(-1) == "least") & ~_word(-2).isin("at", "very")
    factor = when(after_least, NEGATION_FACTOR).otherwise(1.0) * contrast_factor(
        "_place", "_but"
    )
    is_scored = (
        _entry(0)["valence"].isNotNull()
        & _entry(0)["degree"].isNull()
        & (_phrase(0, 1) != "kind of")
    )
    return tokens.withColumn(
        "_valence", when(is_scored, valence * factor).otherwise(0.0)
    )


def score_comments_fully(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``body`` with ``score_units`` and the ``positive``, ``neutral`` and ``negative`` proportions.

    The remaining columns must uniquely identify a comment; rows that share this key are deduplicated.
    """
    key_cols = [name for name in comments.columns if name != "body"]
    position, words = col("_place"), col("_words")
    vocabulary = _vocabulary(lexicon)

    def join_vocabulary(df: DataFrame, word_col: str) -> DataFrame:
        return join_dictionary(
            df, vocabulary.toDF(word_col, f"{word_col}_entry"), word_col, "left"
        )

    def has_caps_emphasis(distance: int) -> Column:
        return col("_mixed_case") & is_all_caps(get(words, position - distance))

    def get_neighbour(offset: int) -> Column:
        return lower(coalesce(get(words, position + offset), lit("")))

    tokens = (
        comments.select(
            *key_cols,
            replace_emoji_with_names(coalesce("body", lit(""))).alias("_text"),
        )
        .select(
            *key_cols,
            regexp_extract_all("_text", lit(_WORD), 1).alias("_words"),
            punctuation_emphasis("_text").alias("_emphasis"),
        )
        .withColumns(
            {
                "_size": size(words),
                "_but": first_but_index("_words"),
                "_mixed_case": exists(words, lambda word: ~is_all_caps(word)),
            }
        )
        .select("*", posexplode_outer(words).alias("_place", "_word"))
        .withColumns(
            {"_word": lower("_word")}
            | {name: get_neighbour(offset) for offset, name in _NEIGHBOURS.items()}
            | {
                f"_shouted{distance}": has_caps_emphasis(distance)
                for distance in range(4)
            }
        )
        .drop("_words")
    )
    tokens = join_vocabulary(tokens, "_word").filter(
        _entry(0)["valence"].isNotNull() | is_first_part("_place")
    )
    for offset in (-3, -2, -1, 1):
        tokens = join_vocabulary(tokens, _NEIGHBOURS[offset])

    valence = col("_valence")
    num_copies = count_if(is_first_part("_place"))
    totals = aggregate_comment_parts(
        _with_valences(tokens),
        key_cols,
        F.max("_emphasis").alias("_emphasis"),
        (F.sum(valence) / num_copies).alias("_sum"),
        (F.sum(when(valence > 0, valence + 1).otherwise(0.0)) / num_copies).alias(
            "_up"
        ),
        (F.sum(when(valence < 0, 1 - valence).otherwise(0.0)) / num_copies).alias(
            "_down"
        ),
        (F.max("_size") - count_if(valence != 0) / num_copies).alias("_flat"),
    )
    positive_sum = col("_up")
    negative_sum = col("_down")
    emphasis = col("_emphasis")
    weights = {
        "positive": positive_sum
        + when(positive_sum - negative_sum > 1e-9, emphasis).otherwise(0.0),
        "neutral": col("_flat"),
        "negative": negative_sum
        + when(negative_sum - positive_sum > 1e-9, emphasis).otherwise(0.0),
    }
    total_weight = weights["positive"] + weights["neutral"] + weights["negative"]
    proportions = (
        coalesce(F.round(try_divide(weight, total_weight), 3), lit(0.0)).alias(name)
        for name, weight in weights.items()
    )
    return totals.select(
        *key_cols,
        normalised_units("_sum", "_emphasis").alias("score_units"),
        *proportions,
    )
